"""Object-storage bucket regions and sizes from daily storage metric points."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.numbers import bytes_to_gib
from estatelens.functions.time import as_utc, timestamp_literal, utc_date

DEFAULT_REGION = "us-east-1"
PERIOD_SECONDS = 86400
# The metric that sizes a bucket: standard-storage bytes from the object-storage namespace.
SIZE_NAMESPACE = "AWS/S3"
SIZE_METRIC = "BucketSizeBytes"
SIZE_STORAGE_TYPE = "StandardStorage"


def default_bucket_region(col: Column | str, default: str = DEFAULT_REGION) -> Column:
    """A bucket's region from its raw location answer: NULL, '' and 'None' mean ``default``."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isNull() | c.isin("", "None"), F.lit(default)).otherwise(c)


def bucket_regions(buckets: DataFrame) -> DataFrame:
    """Each bucket's resolved region next to the inventory's, flagging disagreements."""
    resolved = default_bucket_region("location_constraint")
    return buckets.select(
        "title", "location_constraint", resolved.alias("resolved_region"),
        F.col("region").alias("inventory_region"),
        F.coalesce(resolved != F.col("region"), F.lit(True)).alias("mismatch"),
    )


def flatten_bucket_listing(pages: DataFrame) -> DataFrame:
    """One ``profile, bucket_name`` row per ``Buckets[].Name`` of landed bucket listing pages."""
    rows = pages.select("profile", F.explode("Buckets").alias("b"))
    return rows.select("profile", F.col("b.Name").alias("bucket_name")).filter(F.col("bucket_name").isNotNull())


def size_window(as_of: datetime | str) -> tuple[datetime, datetime]:
    """The metric range ``[as_of - 3 days, as_of - 1 day)`` used to size buckets."""
    end = as_utc(as_of)
    return end - timedelta(days=3), end - timedelta(days=1)


def filter_bucket_metrics(points: DataFrame, as_of: datetime | str) -> DataFrame:
    """Standard-storage size points of the sizing range (exact, case-sensitive matches)."""
    start, end = size_window(as_of)
    return points.filter(
        (F.col("namespace") == SIZE_NAMESPACE)
        & (F.col("metric_name") == SIZE_METRIC)
        & (F.col("storage_type") == SIZE_STORAGE_TYPE)
        & (F.col("ts") >= timestamp_literal(start))
        & (F.col("ts") < timestamp_literal(end))
    )


def daily_metric_average(points: DataFrame, as_of: datetime | str) -> DataFrame:
    """Average size per bucket and 86,400-second period counted from the range start.

    Exact repeated points count once. Columns: ``sp_connection_name, region, bucket_name,
    period_start, points, average_bytes``.
    """
    start, _ = size_window(as_of)
    start_secs = int(start.timestamp())
    kept = filter_bucket_metrics(points, as_of).distinct()
    period = F.timestamp_seconds(
        F.lit(start_secs)
        + F.floor((F.unix_seconds("ts") - F.lit(start_secs)) / F.lit(PERIOD_SECONDS)) * F.lit(PERIOD_SECONDS)
    )
    return kept.groupBy("sp_connection_name", "region", "bucket_name", period.alias("period_start")).agg(
        F.count(F.lit(1)).alias("points"), F.avg("value").alias("average_bytes")
    )


def bucket_size_trend(points: DataFrame) -> DataFrame:
    """Daily standard-storage bytes per bucket over all landed points, with the change from the
    bucket's previous day that has points (NULL on its first day).

    Exact repeated points count once; a day's value is the mean of its points. The window runs
    per bucket over its days only, a month of rows however large the metric table is.
    """
    kept = points.filter(
        (F.col("namespace") == SIZE_NAMESPACE)
        & (F.col("metric_name") == SIZE_METRIC)
        & (F.col("storage_type") == SIZE_STORAGE_TYPE)
    ).distinct()
    daily = kept.groupBy("sp_connection_name", "region", "bucket_name", utc_date("ts").alias("date")).agg(
        F.avg("value").alias("average_bytes")
    )
    w = Window.partitionBy("sp_connection_name", "region", "bucket_name").orderBy("date")
    return daily.select(
        F.col("sp_connection_name").alias("profile_discovery"), "region", "bucket_name", "date", "average_bytes",
        (F.col("average_bytes") - F.lag("average_bytes").over(w)).alias("change_bytes"),
    )


def pick_bucket_datapoint(daily: DataFrame) -> DataFrame:
    """One daily average per connection, region and bucket: the one of the latest period with data."""
    return daily.groupBy("sp_connection_name", "region", "bucket_name").agg(
        F.max_by("average_bytes", "period_start").alias("average_bytes")
    )


def bucket_size_total(sizes: DataFrame) -> DataFrame:
    """The sum of the already truncated bucket sizes as ``DECIMAL(20, 2)``; 0.00 when there are none."""
    return sizes.agg(F.coalesce(F.sum("size_gb"), F.lit(0)).cast("decimal(20,2)").alias("size_gb"))


def bucket_sizes(buckets: DataFrame, points: DataFrame, as_of: datetime | str) -> DataFrame:
    """Size in GiB per bucket from the latest daily average of its own connection, name and region.

    Buckets without points in the range give no row. Columns: ``profile_discovery, bucket_name,
    region, size_gb, account_id``.
    """
    latest = pick_bucket_datapoint(daily_metric_average(points, as_of))
    located = buckets.select(
        "sp_connection_name", F.col("title").alias("bucket_name"),
        default_bucket_region("location_constraint").alias("region"), "account_id",
    )
    sized = located.join(latest, ["sp_connection_name", "bucket_name", "region"], "inner")
    return sized.select(
        F.col("sp_connection_name").alias("profile_discovery"), "bucket_name", "region",
        bytes_to_gib("average_bytes").alias("size_gb"), "account_id",
    )


def join_bucket_sizes(listing: DataFrame, locations: DataFrame, daily: DataFrame) -> DataFrame:
    """Sizes of listed buckets: each gets its region from its location answer, then the latest
    daily average of that profile, bucket and region. Buckets without a datapoint drop out.

    ``listing`` has ``profile, bucket_name``; ``locations`` has ``profile, bucket_name, location``;
    ``daily`` is ``daily_metric_average`` output keyed by ``sp_connection_name`` as the profile.
    """
    located = listing.join(locations, ["profile", "bucket_name"], "left").select(
        "profile", "bucket_name", default_bucket_region("location").alias("region")
    )
    latest = pick_bucket_datapoint(daily).withColumnRenamed("sp_connection_name", "profile")
    sized = located.join(latest, ["profile", "bucket_name", "region"], "inner")
    return sized.select(
        F.col("profile").alias("profile_discovery"), "bucket_name", "region", bytes_to_gib("average_bytes").alias("size_gb")
    )


def bucket_size_report(buckets: DataFrame, points: DataFrame, as_of: datetime | str) -> DataFrame:
    """Per-bucket standard-storage GiB with a last ``TOTAL`` row (0.00 when there is no bucket)."""
    sizes = bucket_sizes(buckets, points, as_of).drop("account_id")
    total = bucket_size_total(sizes).select(
        F.lit("TOTAL").alias("profile_discovery"), F.lit(None).cast("string").alias("bucket_name"),
        F.lit(None).cast("string").alias("region"), "size_gb",
    )
    return sizes.unionByName(total)


def bucket_size_by_account(buckets: DataFrame, points: DataFrame, as_of: datetime | str) -> DataFrame:
    """Sized buckets and their summed GiB per account."""
    return bucket_sizes(buckets, points, as_of).groupBy("account_id").agg(
        F.count(F.lit(1)).alias("buckets"), F.sum("size_gb").cast("decimal(20,2)").alias("size_gb")
    )
