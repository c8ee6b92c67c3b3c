"""Properties: the normalization rule on generated hostile text, and results that do not depend
on how many shuffle partitions a run uses."""

import os
import random

from estatelens.functions.text import flatten_control_chars, normalize_query_text
from estatelens.plans import capacity_jobs as cj
from estatelens.plans import usage_jobs as uj
from tests.test_functions import python_rule

ALPHABET = ["a", "B", "1", "'", "-", "--", "/", "*", "/*", "*/", " ", "  ", "\t", "\n", "\r", "\r\n",
            "\xa0", " ", "\x1c", "É", "ß", "select", "FROM"]


def generated_texts(n, seed=7):
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 30))) for _ in range(n)]


def test_normalization_matches_python_rule_on_generated_text(spark):
    texts = generated_texts(3000)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, q string")
    got = {r.i: r.n for r in df.select("i", normalize_query_text("q").alias("n")).collect()}
    assert all(got[i] == python_rule(t) for i, t in enumerate(texts))


def test_flatten_keeps_length_and_drops_controls(spark):
    texts = generated_texts(500, seed=11)
    df = spark.createDataFrame([(t,) for t in texts], "q string")
    for original, flat in zip(texts, [r[0] for r in df.select(flatten_control_chars("q")).collect()]):
        assert len(flat) == len(original) and not any(c in flat for c in "\r\n\t")


def rows(df):
    return sorted(tuple(str(v) for v in r) for r in df.collect())


def test_results_do_not_depend_on_partitioning(spark, data_dir):
    root = os.path.join(data_dir, "sf0.01")
    jobs = [cj.instance_storage_report_job, cj.fleet_capacity_totals_job, uj.normalized_query_counts_job,
            uj.query_usage_report_job, uj.usage_by_workgroup_database_job]
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        results = []
        for parts in ("1", "13"):
            spark.conf.set("spark.sql.shuffle.partitions", parts)
            results.append([rows(job(spark, root)) for job in jobs])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]
