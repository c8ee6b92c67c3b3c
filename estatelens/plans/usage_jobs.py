"""Jobs over the query-execution log: usage breakdowns, normalized texts and look-back reports.

Look-back reports are as of an explicit date, or by default as of midnight UTC after the newest
landed execution, so the same landed data always gives the same report.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.functions.time import parse_submission_time
from estatelens.operators import approx
from estatelens.operators import usage as use
from estatelens.operators.table_usage import table_usage
from estatelens.plans.common import as_of_or_end_of_data, publish, table
from estatelens.sources.files import fresh_folder
from estatelens.sources.schemas import SCHEMAS

LOG = "query_execution"


def _log(spark: SparkSession, root: str) -> DataFrame:
    return table(spark, root, LOG)


def usage_period_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """First and last submission and the number of complete executions of the whole log."""
    return use.usage_period_summary(_log(spark, root))


def usage_by_workgroup_job(spark: SparkSession, root: str) -> DataFrame:
    """Complete executions per workgroup, most first."""
    return use.usage_by_workgroup(_log(spark, root))


def usage_by_database_job(spark: SparkSession, root: str) -> DataFrame:
    """Complete executions per database, most first."""
    return use.usage_by_database(_log(spark, root))


def usage_by_statement_type_job(spark: SparkSession, root: str) -> DataFrame:
    """Complete executions per statement type, most first."""
    return use.usage_by_statement_type(_log(spark, root))


def usage_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Complete executions per UTC day, newest first."""
    return use.usage_by_day(_log(spark, root))


def usage_by_workgroup_database_job(spark: SparkSession, root: str) -> DataFrame:
    """Complete executions per workgroup and database, most first."""
    return use.usage_by_workgroup_database(_log(spark, root))


def usage_by_connection_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Complete executions and workgroups per connection and UTC day."""
    return use.usage_by_connection_day(_log(spark, root))


def workgroup_daily_usage_job(spark: SparkSession, root: str) -> DataFrame:
    """Complete executions, databases and DDL statements per workgroup and UTC day."""
    return use.workgroup_daily_usage(_log(spark, root))


def workgroup_last_use_job(
    spark: SparkSession, root: str, as_of: datetime | str | None = None, days: object = use.DEFAULT_DAYS
) -> DataFrame:
    """Last complete execution per workgroup, with the idle ones of the look-back window first."""
    log = _log(spark, root)
    return use.workgroup_last_use(log, as_of_or_end_of_data(log, use.TS, as_of), days)


def normalized_query_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Complete executions per normalized query text."""
    return use.normalized_query_counts(_log(spark, root))


def top_queries_job(spark: SparkSession, root: str, k: int = use.DEFAULT_TOP) -> DataFrame:
    """The ``k`` most executed normalized queries with a 100-character preview."""
    return use.top_queries(_log(spark, root), k)


def table_usage_report_job(spark: SparkSession, root: str) -> DataFrame:
    """Which tables the logged queries read, how often, from how many workgroups and when last."""
    return table_usage(_log(spark, root))


def distinct_query_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Executions per database and exact query text (control characters flattened)."""
    return use.logged_query_counts(_log(spark, root))


def query_log_quality_job(spark: SparkSession, root: str) -> DataFrame:
    """Repeated, incomplete and comment-only row counts of the query log."""
    return use.query_log_quality(_log(spark, root))


def text_log_ingest_job(spark: SparkSession, log: DataFrame, out: str | None = None) -> DataFrame:
    """The typed log of one whose submission times are text; landed copies of an execution count once.

    One write splits the log below ``out``: executions with a time under ``readable=true``, which
    are returned, the others with their text in ``submission_text`` under ``readable=false``.
    """
    typed = log.select(
        "id", "workgroup", "database", "statement_type", parse_submission_time(use.TS).alias(use.TS), "query",
        F.col(use.TS).alias("submission_text"),
    ).distinct()
    path = out or fresh_folder(spark, "typed-log")
    typed.withColumn("readable", F.col(use.TS).isNotNull()).write.partitionBy("readable").parquet(path)
    landed = spark.read.schema(T.StructType([*typed.schema, T.StructField("readable", T.BooleanType())])).parquet(path)
    return landed.filter("readable").drop("submission_text", "readable")


def latest_executions_job(
    spark: SparkSession, root: str, as_of: datetime | str | None = None,
    days: object = use.DEFAULT_DAYS, limit: int | None = use.DEFAULT_LIMIT,
) -> DataFrame:
    """The newest executions of the look-back window, capped at ``limit``."""
    log = _log(spark, root)
    return use.latest_executions(log, as_of_or_end_of_data(log, use.TS, as_of), days, limit)


def query_usage_report_job(
    spark: SparkSession, root: str, as_of: datetime | str | None = None,
    days: object = use.DEFAULT_DAYS, limit: int | None = use.DEFAULT_LIMIT, out: str | None = None,
) -> DataFrame:
    """Period summary and six breakdowns of the look-back window, as one long table.

    Written as CSV to ``out`` when given, unless no usable rows remain.
    """
    log = _log(spark, root)
    report = use.query_usage_report(log, as_of_or_end_of_data(log, use.TS, as_of), days, limit)
    return publish(report, out, only_if_rows=True)


def full_usage_report_job(
    spark: SparkSession, root: str, as_of: datetime | str | None = None,
    days: object = use.DEFAULT_DAYS, out: str | None = None,
) -> DataFrame:
    """The query usage report over every execution of the look-back window, with whole query texts."""
    log = _log(spark, root)
    report = use.full_usage_report(log, as_of_or_end_of_data(log, use.TS, as_of), days)
    return publish(report, out, only_if_rows=True)


def land_log_by_connection(log: DataFrame, path: str) -> None:
    """Stores a query log with a folder for each connection, so that reports on some of them read only theirs.

    Rows are first brought together by connection; one with very many rows is written by several tasks.
    """
    log.hint("rebalance", F.col("sp_connection_name")).write.partitionBy("sp_connection_name").parquet(path)


def account_usage_report_job(
    spark: SparkSession, root: str, names: Sequence[str] | None = None, as_of: datetime | str | None = None,
    days: object = use.DEFAULT_DAYS, log_path: str | None = None, out: str | None = None,
) -> DataFrame:
    """The full usage report of each chosen connection apart; by default of all connections with a profile.

    ``log_path`` is a log stored by ``land_log_by_connection``; without it the landed log is read.
    The report date is taken from the whole log, so all connections share one window. An unknown
    name, or a connection without counted executions, gives no row.
    """
    log = _log(spark, root) if log_path is None else spark.read.schema(SCHEMAS[LOG]).parquet(log_path)
    as_of = as_of_or_end_of_data(log, use.TS, as_of)
    chosen = use.filter_connections(log, names) if names else use.filter_profiled_connections(log, table(spark, root, "connections"))
    return publish(use.account_usage_report(chosen, as_of, days), out, only_if_rows=True)


def connection_usage_report_job(
    spark: SparkSession, root: str, names: Sequence[str] | None = None, as_of: datetime | str | None = None,
    days: object = use.DEFAULT_DAYS, limit: int | None = use.DEFAULT_LIMIT,
) -> DataFrame:
    """The query usage report over the named connections; no names means every connection.

    The restriction comes first, so the cap counts only the chosen connections' executions; an
    unknown name selects nothing. The report date defaults to the end of the whole log.
    """
    log = _log(spark, root)
    return use.connection_usage_report(log, names, as_of_or_end_of_data(log, use.TS, as_of), days, limit)


def approx_distinct_queries_by_day_job(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct normalized queries per UTC day."""
    return approx.approx_distinct_queries_by_day(_log(spark, root))


def approx_top_queries_job(spark: SparkSession, root: str, k: int = use.DEFAULT_TOP) -> DataFrame:
    """Estimated most frequent normalized queries from mergeable per-partition summaries."""
    return approx.approx_top_queries(_log(spark, root), k)


def approx_daily_usage_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 95th percentile of daily executions per workgroup."""
    return approx.approx_daily_usage_quantiles(_log(spark, root))


# Complete executions, one per id, stated independently of the Spark code.
COMPLETE_CTE = """
complete AS (
  SELECT DISTINCT * FROM query_execution
  WHERE coalesce(workgroup, '') <> '' AND coalesce(database, '') <> '' AND coalesce(query, '') <> '')
"""

# The normalization rule in DuckDB's regex dialect; \\s there is ASCII only, so Unicode spaces are listed.
NORMALIZE_SQL_EXPR = (
    "trim(regexp_replace(regexp_replace(regexp_replace(lower(query), '/\\*(.|\\n)*?\\*/', '', 'g'), "
    "'--[^\\n]*', '', 'g'), "
    "'[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]+', ' ', 'g'))"
)

UTC_DATE_EXPR = "(DATE '1970-01-01' + CAST(floor(epoch(submission_date_time) / 86400) AS INTEGER))"

USAGE_PERIOD_SUMMARY_SQL = f"""
WITH {COMPLETE_CTE}
SELECT min(submission_date_time) AS first_time, max(submission_date_time) AS last_time, count(*) AS executions
FROM complete
"""

USAGE_BY_WORKGROUP_SQL = f"""
WITH {COMPLETE_CTE}
SELECT workgroup, count(*) AS executions FROM complete GROUP BY workgroup ORDER BY executions DESC, workgroup
"""

USAGE_BY_DATABASE_SQL = f"""
WITH {COMPLETE_CTE}
SELECT database, count(*) AS executions FROM complete GROUP BY database ORDER BY executions DESC, database
"""

USAGE_BY_STATEMENT_TYPE_SQL = f"""
WITH {COMPLETE_CTE}
SELECT statement_type, count(*) AS executions FROM complete WHERE statement_type IS NOT NULL
GROUP BY statement_type ORDER BY executions DESC, statement_type
"""

USAGE_BY_DAY_SQL = f"""
WITH {COMPLETE_CTE}
SELECT {UTC_DATE_EXPR} AS date, count(*) AS executions FROM complete GROUP BY 1 ORDER BY date DESC
"""

USAGE_BY_WORKGROUP_DATABASE_SQL = f"""
WITH {COMPLETE_CTE}
SELECT workgroup, database, count(*) AS executions FROM complete
GROUP BY workgroup, database ORDER BY executions DESC, workgroup, database
"""

USAGE_BY_CONNECTION_DAY_SQL = f"""
WITH {COMPLETE_CTE}
SELECT sp_connection_name AS profile_discovery, {UTC_DATE_EXPR} AS date, count(*) AS executions,
       count(DISTINCT workgroup) AS workgroups
FROM complete GROUP BY 1, 2
"""

WORKGROUP_DAILY_USAGE_SQL = f"""
WITH {COMPLETE_CTE}
SELECT workgroup, {UTC_DATE_EXPR} AS date, count(*) AS executions, count(DISTINCT database) AS databases,
       count(*) FILTER (WHERE statement_type = 'DDL') AS ddl
FROM complete GROUP BY 1, 2
"""

NORMALIZED_QUERY_COUNTS_SQL = f"""
WITH {COMPLETE_CTE}
SELECT {NORMALIZE_SQL_EXPR} AS query_norm, count(*) AS executions FROM complete GROUP BY 1
"""

TOP_QUERIES_SQL = f"""
WITH {COMPLETE_CTE},
c AS (SELECT {NORMALIZE_SQL_EXPR} AS q, count(*) AS n FROM complete GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY n DESC, q) AS INTEGER) AS rank,
       CASE WHEN length(q) > 100 THEN substring(q, 1, 100) || '...' ELSE q END AS preview, n AS executions
FROM c ORDER BY n DESC, q LIMIT 10
"""

DISTINCT_QUERY_COUNTS_SQL = """
SELECT coalesce(database, '') AS database,
       replace(replace(replace(query, chr(13), ' '), chr(10), ' '), chr(9), ' ') AS query,
       count(*) AS executions
FROM (SELECT DISTINCT * FROM query_execution) WHERE coalesce(query, '') <> ''
GROUP BY 1, 2
"""

QUERY_LOG_QUALITY_SQL = f"""
WITH d AS (SELECT DISTINCT * FROM query_execution),
c AS (
  SELECT (SELECT count(*) FROM query_execution) AS rows, count(*) AS distinct_rows,
    count(*) FILTER (WHERE coalesce(workgroup, '') = '') AS missing_workgroup,
    count(*) FILTER (WHERE coalesce(database, '') = '') AS missing_database,
    count(*) FILTER (WHERE coalesce(query, '') = '') AS missing_query,
    count(*) FILTER (WHERE statement_type IS NULL) AS missing_statement_type,
    count(*) FILTER (WHERE coalesce(query, '') <> '' AND {NORMALIZE_SQL_EXPR} = '') AS comment_only,
    count(*) FILTER (WHERE coalesce(workgroup, '') = '' OR coalesce(database, '') = '' OR coalesce(query, '') = '') AS incomplete
  FROM d)
SELECT * FROM (
  SELECT 'rows' AS check_name, rows AS value FROM c
  UNION ALL SELECT 'distinct_rows', distinct_rows FROM c
  UNION ALL SELECT 'repeated_rows', rows - distinct_rows FROM c
  UNION ALL SELECT 'missing_workgroup', missing_workgroup FROM c
  UNION ALL SELECT 'missing_database', missing_database FROM c
  UNION ALL SELECT 'missing_query', missing_query FROM c
  UNION ALL SELECT 'missing_statement_type', missing_statement_type FROM c
  UNION ALL SELECT 'comment_only', comment_only FROM c
  UNION ALL SELECT 'incomplete', incomplete FROM c
  UNION ALL SELECT 'complete', distinct_rows - incomplete FROM c)
"""

# The default report date: midnight UTC after the newest landed execution.
AS_OF_EXPR = "(SELECT to_timestamp((floor(epoch(max(submission_date_time)) / 86400) + 1) * 86400) FROM query_execution)"

LATEST_EXECUTIONS_SQL = f"""
SELECT id, workgroup, database, statement_type, submission_date_time, query
FROM (SELECT DISTINCT id, workgroup, database, statement_type, submission_date_time, query FROM query_execution)
WHERE submission_date_time >= {AS_OF_EXPR} - INTERVAL 30 DAY
ORDER BY submission_date_time DESC, id LIMIT 10000
"""

WORKGROUP_LAST_USE_SQL = f"""
WITH d AS (
  SELECT DISTINCT id, sp_connection_name, region, workgroup, submission_date_time,
         coalesce(database, '') <> '' AND coalesce(query, '') <> '' AS complete
  FROM query_execution WHERE coalesce(workgroup, '') <> ''),
g AS (
  SELECT sp_connection_name, region, workgroup,
         count(*) FILTER (WHERE complete) AS executions,
         count(*) FILTER (WHERE complete AND submission_date_time >= {AS_OF_EXPR} - INTERVAL 30 DAY) AS recent_executions,
         max(submission_date_time) FILTER (WHERE complete) AS last_execution
  FROM d GROUP BY ALL)
SELECT *,
       CAST((DATE '1970-01-01' + CAST(floor(epoch({AS_OF_EXPR}) / 86400) AS INTEGER))
            - (DATE '1970-01-01' + CAST(floor(epoch(last_execution) / 86400) AS INTEGER)) AS INTEGER) AS days_since_last,
       recent_executions = 0 AS idle
FROM g
"""

QUERY_USAGE_REPORT_SQL = f"""
WITH w AS ({LATEST_EXECUTIONS_SQL}),
k AS (SELECT * FROM w WHERE coalesce(workgroup, '') <> '' AND coalesce(database, '') <> '' AND coalesce(query, '') <> ''),
t AS (SELECT {NORMALIZE_SQL_EXPR} AS q, count(*) AS n FROM k GROUP BY 1),
rep AS (
  SELECT 'summary' AS section, strftime(min(submission_date_time) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS key1,
         strftime(max(submission_date_time) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS key2,
         count(*) AS executions, CAST(NULL AS INTEGER) AS rank FROM k HAVING count(*) > 0
  UNION ALL SELECT 'workgroup', workgroup, NULL, count(*), NULL FROM k GROUP BY workgroup
  UNION ALL SELECT 'database', database, NULL, count(*), NULL FROM k GROUP BY database
  UNION ALL SELECT 'statement_type', statement_type, NULL, count(*), NULL FROM k WHERE statement_type IS NOT NULL GROUP BY statement_type
  UNION ALL SELECT 'day', CAST({UTC_DATE_EXPR} AS VARCHAR), NULL, count(*), NULL FROM k GROUP BY 2
  UNION ALL SELECT 'workgroup_database', workgroup, database, count(*), NULL FROM k GROUP BY workgroup, database
  UNION ALL SELECT * FROM (
    SELECT 'top_query', CASE WHEN length(q) > 100 THEN substring(q, 1, 100) || '...' ELSE q END, NULL, n,
           CAST(row_number() OVER (ORDER BY n DESC, q) AS INTEGER)
    FROM t ORDER BY n DESC, q LIMIT 10))
SELECT * FROM rep
"""

# Every execution of the window counts, and top queries show their whole text.
FULL_USAGE_REPORT_SQL = QUERY_USAGE_REPORT_SQL.replace("LIMIT 10000", "").replace(
    "CASE WHEN length(q) > 100 THEN substring(q, 1, 100) || '...' ELSE q END", "q"
)

# With no names given the report covers every connection.
CONNECTION_USAGE_REPORT_SQL = QUERY_USAGE_REPORT_SQL

# The report of each connection with a profile, over one window for all of them.
ACCOUNT_USAGE_REPORT_SQL = f"""
WITH k AS (
  SELECT DISTINCT id, workgroup, database, statement_type, submission_date_time, query, sp_connection_name AS p
  FROM query_execution
  WHERE submission_date_time >= {AS_OF_EXPR} - INTERVAL 30 DAY
    AND coalesce(workgroup, '') <> '' AND coalesce(database, '') <> '' AND coalesce(query, '') <> ''
    AND sp_connection_name IN (SELECT connection FROM connections WHERE coalesce(profile, '') <> '')),
t AS (
  SELECT p, q, n, row_number() OVER (PARTITION BY p ORDER BY n DESC, q) AS r
  FROM (SELECT p, {NORMALIZE_SQL_EXPR} AS q, count(*) AS n FROM k GROUP BY 1, 2))
SELECT p AS profile_discovery, 'summary' AS section,
       strftime(min(submission_date_time) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS key1,
       strftime(max(submission_date_time) AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S') AS key2,
       count(*) AS executions, CAST(NULL AS INTEGER) AS rank FROM k GROUP BY p
UNION ALL SELECT p, 'workgroup', workgroup, NULL, count(*), NULL FROM k GROUP BY p, workgroup
UNION ALL SELECT p, 'database', database, NULL, count(*), NULL FROM k GROUP BY p, database
UNION ALL SELECT p, 'statement_type', statement_type, NULL, count(*), NULL FROM k WHERE statement_type IS NOT NULL GROUP BY p, statement_type
UNION ALL SELECT p, 'day', CAST({UTC_DATE_EXPR} AS VARCHAR), NULL, count(*), NULL FROM k GROUP BY 1, 3
UNION ALL SELECT p, 'workgroup_database', workgroup, database, count(*), NULL FROM k GROUP BY p, workgroup, database
UNION ALL SELECT p, 'top_query', q, NULL, n, CAST(r AS INTEGER) FROM t WHERE r <= 10
"""
