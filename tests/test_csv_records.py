import csv
import os
import random

import pytest

from estatelens.sources import files
from estatelens.sources.csv_records import read_csv_records
from estatelens.sources.schemas import L, S, struct_schema

SCHEMA = struct_schema(("id", L), ("cell", S), ("note", S))


@pytest.fixture()
def small_splits(spark):
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    spark.conf.set("spark.sql.files.openCostInBytes", "0")
    yield
    for key, value in before.items():
        spark.conf.set(key, value)


def made_up_rows(seed):
    """Rows with quotes, commas and line breaks in cells, some of them longer than several splits."""
    rng = random.Random(seed)
    rows = []
    for i in range(400):
        words = rng.choices(["a", "São", '"', '""', ",", "\n", "\r\n", "\n\n", " ", "end\n"], k=rng.randrange(12))
        if i % 97 == 5:
            words *= 400
        rows.append((i, "".join(words) or None, rng.choice([None, "x", "line\nbreak"])))
    return rows


def write(path, rows, encoding="utf-8", header=("id", "cell", "note"), end="\n"):
    with open(path, "w", encoding=encoding, newline="") as f:
        writer = csv.writer(f, lineterminator=end)
        writer.writerow(header)
        writer.writerows(["" if v is None else v for v in row] for row in rows)


@pytest.mark.parametrize("end", ["\n", "\r\n"])
def test_one_large_file_is_read_by_many_tasks(spark, scratch, small_splits, end):
    rows = made_up_rows(1)
    write(os.path.join(scratch, "one.csv"), rows, end=end, header=("id", "a\nlong " * 300, "note"))
    found = read_csv_records(spark, scratch, SCHEMA)
    assert found.rdd.getNumPartitions() > 10
    assert sorted(map(tuple, found.collect())) == sorted(rows)


def test_large_reports_read_as_small_ones(spark, scratch, small_splits):
    rows = [(i, c and c.replace("\r", ""), n) for i, c, n in made_up_rows(2)]
    path = os.path.join(scratch, "report")
    files.write_report_csv(spark.createDataFrame(rows, SCHEMA).coalesce(2), path)
    small, large = (files.read_report_csv(spark, path, SCHEMA, size) for size in (1 << 30, 1000))
    assert sorted(map(tuple, small.collect())) == sorted(map(tuple, large.collect())) == sorted(rows)
    text = files.read_report_csv(spark, path, large_file=1000)
    assert text.columns == ["id", "cell", "note"]
    assert {r.id for r in text.collect()} == {str(i) for i in range(400)}


def test_encodings_of_large_files(spark, scratch, small_splits):
    rows = made_up_rows(3)
    write(os.path.join(scratch, "a.csv"), rows[:200])
    write(os.path.join(scratch, "b.log"), rows[200:], encoding="latin-1")
    write(os.path.join(scratch, "c.txt"), rows)
    assert sorted(map(tuple, files.read_csv_any_encoding(spark, scratch, SCHEMA).collect())) == sorted(rows)


def test_many_splits_that_begin_in_a_cell(spark, scratch, small_splits, monkeypatch):
    monkeypatch.setattr("estatelens.sources.csv_records.BROADCAST_MAX_ROWS", 0)
    rows = made_up_rows(4)
    write(os.path.join(scratch, "one.csv"), rows)
    assert sorted(map(tuple, read_csv_records(spark, scratch, SCHEMA).collect())) == sorted(rows)
