"""Which tables the logged queries read."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.sql_tables import tables_read
from estatelens.operators.usage import TS, is_complete, text_digest

_NAMES = pa.list_(pa.struct([("database", pa.string()), ("table_name", pa.string())]))


def _named_tables(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = [[{"database": d, "table_name": t} for d, t in tables_read(q)] for q in batch.column(1).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(names, _NAMES)], ["digest", "names"])


def table_usage(log: DataFrame) -> DataFrame:
    """Executions, workgroups and the last read of every table that complete executions read.

    A table without a database belongs to that of the execution. Each distinct query text is looked at
    once. Executions are first counted per text, database and workgroup, so that the counts are what
    is joined to the texts, not the executions.
    """
    complete = log.filter(is_complete())
    texts = complete.select("query").distinct().select(text_digest(), "query")
    named = texts.mapInArrow(_named_tables, "digest string, names array<struct<database:string,table_name:string>>")
    runs = complete.select("id", text_digest(), "database", "workgroup", TS).distinct()
    runs = runs.groupBy("digest", F.lower("database").alias("used"), "workgroup").agg(
        F.count(F.lit(1)).alias("executions"), F.max(TS).alias("last_read")
    )
    # A query may name one table both with and without its database.
    resolved = F.transform(
        "names", lambda n: F.struct(F.coalesce(n["database"], F.col("used")).alias("database"), n["table_name"].alias("table_name"))
    )
    reads = runs.join(named.filter(F.size("names") > 0), "digest").select(
        F.explode(F.array_distinct(resolved)).alias("read"), "workgroup", "executions", "last_read"
    )
    return reads.groupBy("read.database", "read.table_name").agg(
        F.sum("executions").alias("executions"),
        F.count_distinct("workgroup").alias("workgroups"),
        F.max("last_read").alias("last_read"),
    )
