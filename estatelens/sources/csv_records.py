"""Reads CSV files with line breaks inside cells by many tasks, however large a single file is.

Spark cuts a large file into splits at line ends, and a line end may lie inside a quoted cell. Whether
it does follows from the number of quotes before it in the file: quotes inside cells are doubled, so
an odd number means that a cell is open. One pass counts the quotes of every split; the next one
puts lines together to records, knowing how its split begins. Only records that reach over the end of
a split are put together across tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.operators.common import BROADCAST_MAX_ROWS, cut_lineage

_PARSED = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
# A piece is a whole record, or the part of one that an earlier split began, or the begin of one that goes on.
WHOLE, GOES_ON_HERE, GOES_ON_LATER = range(3)
_PIECES = "file string, split long, kind int, header boolean, record string"


def _lines(spark: SparkSession, path: str, patterns: Iterable[str] | None) -> DataFrame:
    reader = spark.read.option("lineSep", "\n")
    if patterns is not None:
        reader = reader.option("pathGlobFilter", "{" + ",".join(patterns) + "}")
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split")]
    return reader.text(path).select("value", *place)


def _splits(lines: DataFrame) -> DataFrame:
    """For each split of each file: whether it begins and ends ``inside`` a cell, and whether its file is valid UTF-8.

    There is one row for each split, so a file's rows are few even when it is very large.
    """
    quotes = F.octet_length("value") - F.octet_length(F.replace("value", F.lit('"'), F.lit("")))
    per_split = lines.groupBy("file", "split").agg(
        F.sum(quotes).alias("quotes"), F.bool_and(F.is_valid_utf8("value")).alias("valid")
    )
    in_order = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    after = F.sum("quotes").over(in_order)
    return per_split.select(
        "file", "split",
        ((after - F.col("quotes")) % 2 == 1).alias("begins_inside"),
        (after % 2 == 1).alias("ends_inside"),
        F.min("valid").over(Window.partitionBy("file")).alias("utf8"),
    )


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Puts the lines of each split together to records.

    Takes the lines as bytes with ``file``, ``split``, ``begins_inside`` and ``latin``; the lines of a split come in
    order. The first record of a file is its header.
    """
    place, lines, kind, header, latin = None, [], WHOLE, False, False
    found: list[tuple] = []

    def close(as_kind: int, ended: bool) -> None:
        record = b"\n".join(lines)
        if ended:
            record = record.removesuffix(b"\r")
        if record or as_kind != WHOLE:
            found.append((*place, as_kind, header, record.decode("latin-1" if latin else "utf-8", "replace")))

    for batch in batches:
        files, splits = batch.column(1), batch.column(2)
        odd = pc.count_substring(batch.column(0), '"').to_numpy() % 2
        change = np.ones(len(odd) + 1, bool)
        if len(odd):
            changed = pc.or_(pc.not_equal(files[1:], files[:-1]), pc.not_equal(splits[1:], splits[:-1]))
            change[1:-1] = changed.to_numpy(zero_copy_only=False)
        bounds = np.flatnonzero(change).tolist()
        for first, end in zip(bounds, bounds[1:]):
            here = (files[first].as_py(), splits[first].as_py())
            if here != place:
                if lines:
                    close(kind or GOES_ON_LATER, ended=False)
                place, lines, latin = here, [], batch.column(4)[first].as_py()
                header = here[1] == 0
                kind = GOES_ON_HERE if batch.column(3)[first].as_py() else WHOLE
                inside = int(kind == GOES_ON_HERE)
            after = (inside + np.cumsum(odd[first:end])) % 2
            values = batch.column(0)[first:end].to_pylist()
            for value, open_cell in zip(values, after.tolist()):
                lines.append(value)
                if not open_cell:
                    close(kind, ended=True)
                    lines, kind, header = [], WHOLE, False
            inside = int(after[-1])
        if found:
            yield _batch(found)
            found = []
    if lines:
        close(kind or GOES_ON_LATER, ended=False)
        yield _batch(found)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.string(), pa.int64(), pa.int32(), pa.bool_(), pa.string()]
    columns = [pa.array(c, t) for c, t in zip(zip(*rows), types)]
    return pa.RecordBatch.from_arrays(columns, [f.split()[0] for f in _PIECES.split(", ")])


def _with_begin(lines: DataFrame, splits: DataFrame, every_split: bool) -> DataFrame:
    """Lines with what is known of their split. Splits that are not listed begin outside cells, in UTF-8."""
    known = splits.select("file", "split", "begins_inside", (~F.col("utf8")).alias("latin"))
    how = "left" if every_split else "inner"
    if known.count() <= BROADCAST_MAX_ROWS:
        joined = lines.join(F.broadcast(known), ["file", "split"], how)
    else:  # lines are shuffled, so their order has to be made again
        numbered = lines.withColumn("line", F.monotonically_increasing_id())
        joined = numbered.join(known.hint("merge"), ["file", "split"], how).repartition("file", "split")
        joined = joined.sortWithinPartitions("file", "split", "line")
    no = F.lit(False)
    return joined.select(
        F.col("value").cast("binary"), "file", "split",
        F.coalesce("begins_inside", no).alias("begins_inside"), F.coalesce("latin", no).alias("latin"),
    )


def read_csv_records(
    spark: SparkSession, path: str, schema: T.StructType, patterns: Iterable[str] | None = None, latin_1: bool = False
) -> DataFrame:
    """Reads CSV files with a header under a declared schema; every split of a large file is a task of its own.

    Cells may hold line breaks, and quotes inside them are doubled. With ``latin_1`` a file that is not wholly
    valid UTF-8 is read as Latin-1. ``patterns`` restrict the names of the files.
    """
    lines = _lines(spark, path, patterns)
    splits = cut_lineage(_splits(lines))
    special = F.col("begins_inside") | (~F.col("utf8") if latin_1 else F.lit(False))
    told = splits if latin_1 else splits.withColumn("utf8", F.lit(True))
    pieces = _with_begin(lines, told.filter(special), every_split=True).mapInArrow(_pieces, _PIECES)
    records = pieces.filter((F.col("kind") == WHOLE) & ~F.col("header")).select("record")
    over_ends = told.filter("begins_inside OR ends_inside")
    if not over_ends.isEmpty():
        parts = _with_begin(lines, over_ends, every_split=False).mapInArrow(_pieces, _PIECES).filter(F.col("kind") != WHOLE)
        in_order = Window.partitionBy("file").orderBy("split", "kind")
        number = F.sum(F.when(F.col("kind") == GOES_ON_LATER, 1).otherwise(0)).over(in_order)
        joined = parts.withColumn("number", number).groupBy("file", "number").agg(
            F.array_sort(F.collect_list(F.struct("split", "kind", "record"))).alias("parts"),
            F.bool_or("header").alias("header"),
        )
        text = F.array_join(F.transform("parts", lambda p: p["record"]), "\n")
        records = records.union(joined.filter("NOT header").select(text.alias("record")))
    return records.select(F.from_csv("record", _ddl(schema), _PARSED).alias("row")).select("row.*")


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
