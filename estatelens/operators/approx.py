"""Approximate query-log statistics with bounded memory per task.

Distinct counts use Spark's HyperLogLog++ aggregate, percentiles its quantile-summary
aggregate, and heavy hitters its frequent-items summary.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.text import normalize_query_text
from estatelens.functions.time import utc_date
from estatelens.operators.usage import DEFAULT_TOP, TS, executions, is_complete, text_digest

# Relative standard deviation asked of the distinct-count sketch (1%).
DISTINCT_RSD = 0.01
# Quantile sketch accuracy: the rank error is at most 1 / accuracy of the values summarized.
QUANTILE_ACCURACY = 10000


def approx_distinct_queries_by_day(log: DataFrame) -> DataFrame:
    """Estimated number of distinct normalized texts per UTC day, over complete executions.

    Repeats do not change a distinct count, so no de-duplication shuffle is needed; each task
    sends only a small sketch per day.
    """
    rows = log.filter(is_complete()).select(utc_date(TS).alias("date"), normalize_query_text("query").alias("q"))
    return rows.groupBy("date").agg(F.approx_count_distinct("q", DISTINCT_RSD).cast("double").alias("distinct_queries"))


def approx_daily_usage_quantiles(log: DataFrame) -> DataFrame:
    """Days with executions and approximate median and 95th percentile of daily executions per workgroup."""
    daily = executions(log, ["workgroup", TS]).groupBy("workgroup", utc_date(TS).alias("date")).agg(
        F.count(F.lit(1)).alias("n")
    )
    q = F.percentile_approx("n", [0.5, 0.95], QUANTILE_ACCURACY)
    return daily.groupBy("workgroup").agg(F.count(F.lit(1)).alias("days"), q.alias("q")).select(
        "workgroup", "days", F.col("q")[0].cast("long").alias("p50"), F.col("q")[1].cast("long").alias("p95")
    )


def summary_size(k: int) -> int:
    """Texts tracked by the summary of a top-``k`` answer.

    A summary of ``m`` texts misjudges a count by less than ``3 N / m``. ``m >= 100 k`` keeps that
    within a tenth of ``N / k``, and ``m >= 4 k * k`` keeps every text above ``N / k`` ahead of all
    texts that could displace it.
    """
    return max(100 * k, 4 * k * k)


def approx_top_queries(log: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """At most ``k`` normalized texts with estimated execution counts.

    Every text with more than ``N / k`` of the ``N`` complete executions is returned, and none with
    fewer than ``N / (10 k)``: texts estimated below ``N / (5 k)`` are left out. The frequent-items
    summary reads digests of the texts; only the ``k`` found are joined back to their texts.
    """
    complete, text = log.filter(is_complete()), normalize_query_text("query").alias("query_norm")
    rows = complete.select("id", text).select("id", text_digest("query_norm"))
    summary = rows.distinct().agg(
        F.expr(f"approx_top_k(digest, {int(k)}, {summary_size(k)})").alias("top"), F.count(F.lit(1)).alias("n")
    )
    heavy = summary.select(F.explode("top").alias("t"), "n").select(
        F.col("t.item").alias("digest"), F.col("t.count").alias("executions"), "n"
    ).filter(F.col("executions") * 5 * k >= F.col("n"))
    # At most k rows.
    texts = complete.select("query").distinct().select(text).distinct()
    found = texts.withColumn("digest", text_digest("query_norm")).join(F.broadcast(heavy), "digest")
    return found.select("query_norm", "executions").orderBy(F.col("executions").desc(), "query_norm")
