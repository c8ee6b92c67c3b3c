"""Jobs for bucket regions and sizes, and for monthly cost roll-ups.

Bucket sizes are as of an explicit date, or by default as of midnight UTC after the newest
landed metric point.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import buckets as bk
from estatelens.operators import costs as co
from estatelens.plans.common import as_of_or_end_of_data, publish, table

COSTS = "cost_by_service_usage_type_monthly"


def _points_and_date(spark: SparkSession, root: str, as_of: datetime | str | None):
    points = table(spark, root, "bucket_metric_points")
    return points, as_of_or_end_of_data(points, "ts", as_of)


def bucket_regions_job(spark: SparkSession, root: str) -> DataFrame:
    """Each bucket's resolved region, flagged where it disagrees with the inventory."""
    return bk.bucket_regions(table(spark, root, "s3_bucket"))


def bucket_daily_average_job(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Daily average standard-storage bytes per bucket over the two days before ``as_of``."""
    points, day = _points_and_date(spark, root, as_of)
    daily = bk.daily_metric_average(points, day)
    return daily.select(
        F.col("sp_connection_name").alias("profile_discovery"), "region", "bucket_name", "period_start",
        "points", "average_bytes",
    )


def bucket_size_report_job(
    spark: SparkSession, root: str, as_of: datetime | str | None = None, out: str | None = None
) -> DataFrame:
    """Standard-storage GiB per bucket with a TOTAL row; written as CSV to ``out`` when given."""
    points, day = _points_and_date(spark, root, as_of)
    return publish(bk.bucket_size_report(table(spark, root, "s3_bucket"), points, day), out)


def bucket_size_by_account_job(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> DataFrame:
    """Sized buckets and their GiB per account."""
    points, day = _points_and_date(spark, root, as_of)
    return bk.bucket_size_by_account(table(spark, root, "s3_bucket"), points, day)


def bucket_size_trend_job(spark: SparkSession, root: str) -> DataFrame:
    """Daily standard-storage bytes per bucket with the change from its previous day."""
    return bk.bucket_size_trend(table(spark, root, "bucket_metric_points"))


def cost_change_drivers_job(spark: SparkSession, root: str) -> DataFrame:
    """Why each account's bill changed from month to month: how much comes from usage and how much from price."""
    return co.cost_change_drivers(table(spark, root, "cost_by_service_usage_type_monthly"))


def service_cost_share_job(spark: SparkSession, root: str) -> DataFrame:
    """Each service's share of its account's monthly USD unblended cost."""
    return co.service_cost_share(table(spark, root, COSTS))


def monthly_cost_by_region_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly USD cost per connection and region."""
    return co.monthly_cost_by_region(table(spark, root, COSTS))


def monthly_cost_by_service_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly USD unblended cost per service."""
    return co.monthly_cost_by_service(table(spark, root, COSTS))


def cost_by_account_month_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly USD cost per account with its month-over-month change."""
    return co.cost_by_account_month(table(spark, root, COSTS))


# The default sizing date: midnight UTC after the newest landed metric point.
BUCKET_AS_OF_EXPR = "(SELECT to_timestamp((floor(epoch(max(ts)) / 86400) + 1) * 86400) FROM bucket_metric_points)"

BUCKET_DAILY_CTE = f"""
p AS (
  SELECT DISTINCT * FROM bucket_metric_points
  WHERE namespace = 'AWS/S3' AND metric_name = 'BucketSizeBytes' AND storage_type = 'StandardStorage'
    AND ts >= {BUCKET_AS_OF_EXPR} - INTERVAL 3 DAY AND ts < {BUCKET_AS_OF_EXPR} - INTERVAL 1 DAY),
daily AS (
  SELECT sp_connection_name, region, bucket_name,
         to_timestamp(epoch({BUCKET_AS_OF_EXPR} - INTERVAL 3 DAY)
           + floor((epoch(ts) - epoch({BUCKET_AS_OF_EXPR} - INTERVAL 3 DAY)) / 86400) * 86400) AS period_start,
         count(*) AS points, avg(value) AS average_bytes
  FROM p GROUP BY ALL)
"""

BUCKET_SIZES_CTE = f"""
{BUCKET_DAILY_CTE},
b AS (
  SELECT title, sp_connection_name, account_id,
         CASE WHEN location_constraint IS NULL OR location_constraint IN ('', 'None') THEN 'us-east-1'
              ELSE location_constraint END AS region
  FROM s3_bucket),
latest AS (SELECT sp_connection_name, region, bucket_name, arg_max(average_bytes, period_start) AS avg_bytes FROM daily GROUP BY ALL),
sizes AS (
  SELECT b.sp_connection_name AS profile_discovery, b.title AS bucket_name, b.region, b.account_id,
         CAST(CAST(trunc(l.avg_bytes * 100.0 / 1073741824.0) AS DECIMAL(20,0)) / 100 AS DECIMAL(20,2)) AS size_gb
  FROM b JOIN latest l ON l.sp_connection_name = b.sp_connection_name AND l.bucket_name = b.title AND l.region = b.region)
"""

BUCKET_REGIONS_SQL = """
SELECT title, location_constraint,
       CASE WHEN location_constraint IS NULL OR location_constraint IN ('', 'None') THEN 'us-east-1' ELSE location_constraint END AS resolved_region,
       region AS inventory_region,
       (CASE WHEN location_constraint IS NULL OR location_constraint IN ('', 'None') THEN 'us-east-1' ELSE location_constraint END) <> region AS mismatch
FROM s3_bucket
"""

BUCKET_DAILY_AVERAGE_SQL = f"""
WITH {BUCKET_DAILY_CTE}
SELECT sp_connection_name AS profile_discovery, region, bucket_name, period_start, points, average_bytes FROM daily
"""

BUCKET_SIZE_REPORT_SQL = f"""
WITH {BUCKET_SIZES_CTE}
SELECT profile_discovery, bucket_name, region, size_gb FROM sizes
UNION ALL
SELECT 'TOTAL', NULL, NULL, CAST(coalesce(sum(size_gb), 0) AS DECIMAL(20,2)) FROM sizes
"""

BUCKET_SIZE_BY_ACCOUNT_SQL = f"""
WITH {BUCKET_SIZES_CTE}
SELECT account_id, count(*) AS buckets, CAST(sum(size_gb) AS DECIMAL(20,2)) AS size_gb FROM sizes GROUP BY account_id
"""

MONTHLY_COST_BY_REGION_SQL = f"""
SELECT sp_connection_name AS profile_discovery, region, period_start, max(period_end) AS period_end,
       coalesce(bool_or(estimated), false) AS estimated,
       sum(unblended_cost_amount) FILTER (WHERE unblended_cost_unit = 'USD') AS unblended_cost,
       sum(net_unblended_cost_amount) FILTER (WHERE net_unblended_cost_unit = 'USD') AS net_unblended_cost,
       sum(amortized_cost_amount) FILTER (WHERE amortized_cost_unit = 'USD') AS amortized_cost
FROM {COSTS} GROUP BY sp_connection_name, region, period_start
"""

MONTHLY_COST_BY_SERVICE_SQL = f"""
SELECT service, period_start, count(DISTINCT account_id) AS accounts, count(DISTINCT usage_type) AS usage_types,
       sum(unblended_cost_amount) FILTER (WHERE unblended_cost_unit = 'USD') AS unblended_cost
FROM {COSTS} GROUP BY service, period_start
"""

COST_BY_ACCOUNT_MONTH_SQL = f"""
WITH m AS (
  SELECT account_id, period_start,
         sum(unblended_cost_amount) FILTER (WHERE unblended_cost_unit = 'USD') AS unblended_cost,
         sum(amortized_cost_amount) FILTER (WHERE amortized_cost_unit = 'USD') AS amortized_cost
  FROM {COSTS} GROUP BY account_id, period_start)
SELECT m.account_id, m.period_start, m.unblended_cost, m.amortized_cost, m.unblended_cost - p.unblended_cost AS change
FROM m LEFT JOIN m p ON p.account_id = m.account_id
  AND CAST(p.period_start AT TIME ZONE 'UTC' AS DATE) = CAST((m.period_start AT TIME ZONE 'UTC') - INTERVAL 1 MONTH AS DATE)
"""

BUCKET_SIZE_TREND_SQL = """
WITH d AS (
  SELECT sp_connection_name, region, bucket_name,
         (DATE '1970-01-01' + CAST(floor(epoch(ts) / 86400) AS INTEGER)) AS date, avg(value) AS average_bytes
  FROM (SELECT DISTINCT * FROM bucket_metric_points
        WHERE namespace = 'AWS/S3' AND metric_name = 'BucketSizeBytes' AND storage_type = 'StandardStorage')
  GROUP BY ALL)
SELECT sp_connection_name AS profile_discovery, region, bucket_name, date, average_bytes,
       average_bytes - lag(average_bytes) OVER (PARTITION BY sp_connection_name, region, bucket_name ORDER BY date) AS change_bytes
FROM d
"""

SERVICE_COST_SHARE_SQL = f"""
WITH s AS (
  SELECT account_id, period_start, service,
         sum(unblended_cost_amount) FILTER (WHERE unblended_cost_unit = 'USD') AS unblended_cost
  FROM {COSTS} GROUP BY account_id, period_start, service)
SELECT account_id, period_start, service, unblended_cost,
       CASE WHEN sum(unblended_cost) OVER (PARTITION BY account_id, period_start) <> 0
            THEN unblended_cost / sum(unblended_cost) OVER (PARTITION BY account_id, period_start) END AS share
FROM s
"""

COST_CHANGE_DRIVERS_SQL = """
WITH f AS (
  SELECT DISTINCT account_id, service, usage_type, period_start AT TIME ZONE 'UTC' AS m,
         CASE WHEN unblended_cost_unit = 'USD' THEN unblended_cost_amount END AS cost,
         usage_quantity_amount AS q, usage_quantity_unit AS u, true AS there
  FROM cost_by_service_usage_type_monthly),
j AS (
  SELECT account_id, service, usage_type, m, CASE WHEN b.there THEN b.cost ELSE 0 END AS p0, CASE WHEN n.there THEN n.cost ELSE 0 END AS p1,
         CASE WHEN n.q > 0 AND b.q > 0 AND n.u = b.u AND n.cost IS NOT NULL THEN b.cost * (n.q / b.q - 1) END AS ue
  FROM f n FULL JOIN (SELECT * REPLACE (m + INTERVAL 1 MONTH AS m) FROM f) b USING (account_id, service, usage_type, m)
  WHERE m > (SELECT min(m) FROM f) AND m <= (SELECT max(m) FROM f))
SELECT account_id, service, usage_type, m AT TIME ZONE 'UTC' AS period_start, CAST(p0 AS DECIMAL(20, 2)) AS previous_cost,
       CAST(p1 AS DECIMAL(20, 2)) AS cost, CAST(p1 - p0 AS DECIMAL(20, 2)) AS change,
       CAST(ue AS DECIMAL(20, 2)) AS usage_effect, CAST(p1 - p0 - ue AS DECIMAL(20, 2)) AS price_effect
FROM j
"""
