"""Outcome labels for table-collection attempts and record counts of collected tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Error texts that decide an attempt's label.
EXPIRED_TOKEN = "ExpiredTokenException"
ACCESS_DENIED = "AccessDeniedException"


def classify_collection_log(attempts: DataFrame, force: bool = False) -> DataFrame:
    """Labels each attempt ``ok``, ``no_data``, ``denied``, ``fatal`` or ``ignored``; first match wins.

    ``attempts`` has ``table_name, exit_code, error_output, row_count``. A zero exit code is
    ``ok`` with rows and ``no_data`` without. An expired token is ``fatal`` even when forced; a
    denied access is ``denied``; any other error is ``ignored`` when forced, else ``fatal``.
    """
    err = F.coalesce(F.col("error_output"), F.lit(""))
    status = (
        F.when((F.col("exit_code") == 0) & (F.coalesce(F.col("row_count"), F.lit(0)) > 0), "ok")
        .when(F.col("exit_code") == 0, "no_data")
        .when(err.contains(EXPIRED_TOKEN), "fatal")
        .when(err.contains(ACCESS_DENIED), "denied")
        .otherwise("ignored" if force else "fatal")
    )
    return attempts.withColumn("status", status)


def record_counts_by_connection(
    df: DataFrame, table_name: str, copy_key: Sequence[str] | None = None, rows_unique: bool = False
) -> DataFrame:
    """``table_name, profile_discovery, records, distinct_records`` per collecting connection.

    What is hashed to count distinct rows follows what the table promises: with ``rows_unique``
    every row is distinct and nothing is shuffled beyond the partial counts; with a ``copy_key``
    rows that agree on it are copies, so distinct keys are counted (only the key moves);
    otherwise whole rows are compared.
    """
    conn = F.col("sp_connection_name").alias("profile_discovery")
    if rows_unique:
        counts = df.groupBy(conn).agg(F.count(F.lit(1)).alias("records"))
        counts = counts.withColumn("distinct_records", F.col("records"))
    elif copy_key:
        counts = df.groupBy(conn).agg(
            F.count(F.lit(1)).alias("records"), F.count_distinct(*[F.col(k) for k in copy_key]).alias("distinct_records")
        )
    else:
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        counts = per_row.groupBy(conn).agg(
            F.sum("__n").cast("long").alias("records"), F.count(F.lit(1)).alias("distinct_records")
        )
    return counts.select(F.lit(table_name).alias("table_name"), "profile_discovery", "records", "distinct_records")


def collection_status(attempts: DataFrame, force: bool = False) -> DataFrame:
    """Every landed collection attempt with its outcome label and the records it brought."""
    return classify_collection_log(attempts, force).select(
        "attempt_id", "table_name", F.col("sp_connection_name").alias("profile_discovery"),
        "exit_code", "row_count", "status",
    )


def collection_gaps(attempts: DataFrame, connections: DataFrame) -> DataFrame:
    """Tables that a connection still lacks after all its attempts, so that the next run collects only those.

    Every table that any connection was asked for is expected of each. One successful attempt is enough,
    also if it brought no rows; attempts have no order, so a later failure changes nothing.
    """
    tried = classify_collection_log(attempts).groupBy("sp_connection_name", "table_name").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("status") == "denied").alias("denied"),
        F.bool_or(F.col("exit_code") == 0).alias("collected"),
    )
    # The names of all tables that exist: some hundreds, however many connections there are.
    names = attempts.agg(F.collect_set("table_name").alias("names")).scalar()
    expected = connections.select(F.col("connection").alias("sp_connection_name")).distinct().withColumn("names", names)
    expected = expected.select("sp_connection_name", F.explode("names").alias("table_name"))
    lacking = expected.join(tried, ["sp_connection_name", "table_name"], "left").filter(~F.coalesce("collected", F.lit(False)))
    attempted, denied = (F.coalesce(c, F.lit(0)) for c in ("attempts", "denied"))
    return lacking.select(
        F.col("sp_connection_name").alias("profile_discovery"), "table_name",
        attempted.alias("attempts"), denied.alias("denied"), (attempted - denied).alias("failed"),
    )
