"""Continuously maintained query-log and bucket-metric results with Structured Streaming.

Landed files are read as a stream in arrival order. Executions are de-duplicated by id in
Spark's state store with no watermark, so a copy that lands days later is still recognised and
no execution is ever dropped for being late. Progress lives in a checkpoint folder; a stopped
query restarted on the same checkpoint resumes where it committed, without loss or double counts.

Aggregates run in update mode. Each micro-batch appends the groups it changed, with their new
totals, as one batch folder of the result table (overwritten if the batch is replayed, so a
replay is harmless); ``read_stream_result`` keeps the newest row of each group.
"""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estatelens.functions.text import normalize_query_text
from estatelens.functions.time import utc_date, utc_hour_start
from estatelens.operators.usage import TS, is_complete
from estatelens.sources.schemas import SCHEMAS

EXECUTION_COLUMNS = (
    "id", "workgroup", "database", "statement_type", TS, "query", "sp_connection_name", "region", "account_id",
)
POINT_KEYS = ("sp_connection_name", "region", "namespace", "metric_name", "bucket_name", "storage_type", "ts", "value")


STATE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
# Landed files taken per micro-batch.
FILES_PER_TRIGGER = 100


def prefer_disk_backed_state(spark: SparkSession) -> None:
    """Keeps streaming state in RocksDB unless the session names a provider itself.

    The set of seen execution ids only grows, so state must live on local disk with its changes
    logged to the checkpoint, rather than in executor memory.
    """
    if spark.conf.get(STATE_PROVIDER_KEY, None) is None:
        spark.conf.set(STATE_PROVIDER_KEY, ROCKSDB_PROVIDER)


def read_landing_stream(
    spark: SparkSession, source_dir: str, table: str, files_per_trigger: int = FILES_PER_TRIGGER
) -> DataFrame:
    """Landed Parquet files of ``table`` read as a stream, oldest file first, under the declared schema."""
    prefer_disk_backed_state(spark)
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(source_dir)
    )


def _run(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def land_executions(
    spark: SparkSession, source_dir: str, landed_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Lands each execution of the query-log stream once into an append-only Parquet table.

    Repeats are dropped whenever they land; the file sink's commit log makes every micro-batch
    visible exactly once, also across restarts.
    """
    stream = read_landing_stream(spark, source_dir, "query_execution").select(*EXECUTION_COLUMNS)
    landed = stream.dropDuplicates(["id"])
    writer = landed.writeStream.format("parquet").outputMode("append").option("path", landed_dir)
    return _run(writer, checkpoint, available_now)


def _append_updates(result_dir: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        path = os.path.join(result_dir, f"batch={batch_id}")
        batch.write.mode("overwrite").parquet(path)

    return write


def _run_aggregate(agg: DataFrame, result_dir: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = agg.writeStream.outputMode("update").foreachBatch(_append_updates(result_dir))
    return _run(writer, checkpoint, available_now)


def complete_unique_executions(stream: DataFrame) -> DataFrame:
    """Complete executions of a query-log stream, each id once however late its copies land."""
    return stream.filter(is_complete()).dropDuplicates(["id"])


def usage_by_day_stream(spark: SparkSession, source_dir: str, result_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Complete executions per UTC day, maintained as the log arrives."""
    ex = complete_unique_executions(read_landing_stream(spark, source_dir, "query_execution"))
    agg = ex.groupBy(utc_date(TS).alias("date")).agg(F.count(F.lit(1)).alias("executions"))
    return _run_aggregate(agg, result_dir, checkpoint, available_now)


def usage_by_workgroup_hour_stream(spark: SparkSession, source_dir: str, result_dir: str, checkpoint: str,
                                   available_now: bool = True) -> StreamingQuery:
    """Complete executions per workgroup and UTC hour, maintained as the log arrives."""
    ex = complete_unique_executions(read_landing_stream(spark, source_dir, "query_execution"))
    agg = ex.groupBy("workgroup", utc_hour_start(TS).alias("hour_start")).agg(F.count(F.lit(1)).alias("executions"))
    return _run_aggregate(agg, result_dir, checkpoint, available_now)


def normalized_query_counts_stream(spark: SparkSession, source_dir: str, result_dir: str, checkpoint: str,
                                   available_now: bool = True) -> StreamingQuery:
    """Complete executions per normalized query text, maintained as the log arrives."""
    ex = complete_unique_executions(read_landing_stream(spark, source_dir, "query_execution"))
    agg = ex.groupBy(normalize_query_text("query").alias("query_norm")).agg(F.count(F.lit(1)).alias("executions"))
    return _run_aggregate(agg, result_dir, checkpoint, available_now)


def bucket_daily_average_stream(spark: SparkSession, source_dir: str, result_dir: str, checkpoint: str,
                                available_now: bool = True) -> StreamingQuery:
    """Points and average value per bucket metric and UTC day, maintained as points arrive.

    Exact repeated points count once. The state keeps a count and a sum per group, so the
    average is exact whatever order points land in.
    """
    points = read_landing_stream(spark, source_dir, "bucket_metric_points").dropDuplicates(list(POINT_KEYS))
    agg = points.groupBy(
        F.col("sp_connection_name").alias("profile_discovery"), "region", "namespace", "metric_name", "bucket_name",
        "storage_type", utc_date("ts").alias("date"),
    ).agg(F.count(F.lit(1)).alias("points"), F.avg("value").alias("average_value"))
    return _run_aggregate(agg, result_dir, checkpoint, available_now)


def _newest_per_group(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row of the highest ``batch`` per group, by aggregation (partial, no sort)."""
    values = [c for c in rows.columns if c not in keys]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*values), F.col("batch")).alias("__v"))
    return newest.select(*keys, *[F.col(f"__v.{c}").alias(c) for c in values])


def compacted_dir(result_dir: str) -> str:
    """Where compacted snapshots of an update-mode result are kept."""
    return result_dir.rstrip("/") + "_compacted"


def compact_stream_result(spark: SparkSession, result_dir: str, keys: Sequence[str]) -> str:
    """Writes the current result as one snapshot ``upto=<last batch>`` next to the batch folders.

    Readers then combine the newest snapshot with only the batches after it, so reading stays
    cheap however long the stream runs. Batch folders are left in place; retention is the
    owner's choice.
    """
    rows = _all_result_rows(spark, result_dir)
    upto = rows.agg(F.max("batch")).first()[0]
    path = os.path.join(compacted_dir(result_dir), f"upto={upto}")
    _newest_per_group(rows.filter(F.col("batch") <= upto), keys).withColumn("batch", F.lit(upto)).write.mode(
        "overwrite"
    ).parquet(path)
    return path


def _all_result_rows(spark: SparkSession, result_dir: str) -> DataFrame:
    batches = spark.read.parquet(result_dir)
    try:
        snaps = spark.read.parquet(compacted_dir(result_dir))
    except AnalysisException:
        return batches
    upto = snaps.agg(F.max("upto")).first()[0]
    snapshot = snaps.filter(F.col("upto") == upto).drop("upto")
    return snapshot.unionByName(batches.filter(F.col("batch") > upto))


def read_stream_result(spark: SparkSession, result_dir: str, keys: Sequence[str]) -> DataFrame:
    """The current result of an update-mode aggregate: the newest row of each group."""
    return _newest_per_group(_all_result_rows(spark, result_dir), keys).drop("batch")


def read_landed(spark: SparkSession, landed_dir: str) -> DataFrame:
    """The landed execution table (files committed by the stream only)."""
    return spark.read.parquet(landed_dir).select(*EXECUTION_COLUMNS)


LANDED_EXECUTIONS_SQL = """
SELECT DISTINCT id, workgroup, database, statement_type, submission_date_time, query, sp_connection_name, region, account_id
FROM query_execution
"""

STREAM_USAGE_BY_DAY_SQL = """
SELECT (DATE '1970-01-01' + CAST(floor(epoch(submission_date_time) / 86400) AS INTEGER)) AS date, count(DISTINCT id) AS executions
FROM query_execution
WHERE coalesce(workgroup, '') <> '' AND coalesce(database, '') <> '' AND coalesce(query, '') <> ''
GROUP BY 1
"""

STREAM_USAGE_BY_WORKGROUP_HOUR_SQL = """
SELECT workgroup, to_timestamp(floor(epoch(submission_date_time) / 3600) * 3600) AS hour_start, count(DISTINCT id) AS executions
FROM query_execution
WHERE coalesce(workgroup, '') <> '' AND coalesce(database, '') <> '' AND coalesce(query, '') <> ''
GROUP BY 1, 2
"""

STREAM_BUCKET_DAILY_AVERAGE_SQL = """
SELECT sp_connection_name AS profile_discovery, region, namespace, metric_name, bucket_name, storage_type,
       (DATE '1970-01-01' + CAST(floor(epoch(ts) / 86400) AS INTEGER)) AS date, count(*) AS points, avg(value) AS average_value
FROM (SELECT DISTINCT * FROM bucket_metric_points)
GROUP BY ALL
"""
