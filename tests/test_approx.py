"""Approximate statistics checked against exact answers over the sf0.01 query log."""

import os

from pyspark.sql import functions as F

from estatelens.functions.text import normalize_query_text
from estatelens.functions.time import utc_date
from estatelens.operators import approx
from estatelens.operators import usage as use
from estatelens.plans.common import table


def log(spark, data_dir):
    return table(spark, os.path.join(data_dir, "sf0.01"), "query_execution")


def test_distinct_per_day_within_five_percent(spark, data_dir):
    lg = log(spark, data_dir)
    est = {r.date: r.distinct_queries for r in approx.approx_distinct_queries_by_day(lg).collect()}
    exact_df = lg.filter(use.is_complete()).groupBy(utc_date(use.TS).alias("date")).agg(
        F.count_distinct(normalize_query_text("query")).alias("n"))
    exact = {r.date: r.n for r in exact_df.collect()}
    assert set(est) == set(exact)
    assert all(abs(est[d] - exact[d]) <= 0.05 * exact[d] for d in exact)


def test_heavy_hitter_bounds(spark, data_dir):
    lg = log(spark, data_dir)
    k = 10
    exact = {r.query_norm: r.executions for r in use.normalized_query_counts(lg).collect()}
    n = sum(exact.values())
    got = {r.query_norm: r.executions for r in approx.approx_top_queries(lg, k).collect()}
    assert len(got) <= k
    assert {t for t, c in exact.items() if c > n / k} <= set(got)
    assert all(exact[t] >= n / (10 * k) and abs(c - exact[t]) <= n / (10 * k) for t, c in got.items())


def test_daily_quantiles_rank_error(spark, data_dir):
    lg = log(spark, data_dir)
    ex = use.executions(lg, ["workgroup", use.TS])
    daily = ex.groupBy("workgroup", utc_date(use.TS).alias("d")).count().collect()
    per = {}
    for r in daily:
        per.setdefault(r.workgroup, []).append(r["count"])
    got = {r.workgroup: r for r in approx.approx_daily_usage_quantiles(lg).collect()}
    assert set(got) == set(per)
    for wg, counts in per.items():
        counts.sort()
        days = len(counts)
        assert got[wg].days == days
        tol = max(1, int(0.01 * days))
        for q, value in ((0.5, got[wg].p50), (0.95, got[wg].p95)):
            target = q * (days - 1)
            ranks = [i for i, c in enumerate(counts) if c == value]
            assert ranks and min(abs(i - target) for i in ranks) <= tol + 1
