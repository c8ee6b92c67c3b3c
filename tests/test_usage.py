from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from estatelens.operators import approx
from estatelens.operators import usage as use
from tests.helpers import frame

AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)


def log(spark):
    def ts(s):
        return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)

    rows = [
        ("e1", "etl", "sales", "DML", ts("2024-01-28T23:59:59"), "select 0"),
        ("e2", "etl", "sales", "DML", ts("2024-01-29T00:00:00"), "SELECT 1"),
        ("e3", "etl", "sales", None, ts("2024-01-30T08:00:00"), "select 1 -- again"),
        ("e4", "bi", "ops", "DDL", ts("2024-01-30T09:00:00"), "drop table t"),
        ("e5", "bi", None, "DML", ts("2024-01-30T10:00:00"), "select 2"),
        ("e4", "bi", "ops", "DDL", ts("2024-01-30T09:00:00"), "drop table t"),  # a repeat landing later
    ]
    common = {"account_id": "000000000001", "region": "us-east-1", "sp_connection_name": "c1"}
    return frame(spark, "query_execution", [
        dict(id=i, workgroup=w, database=d, statement_type=s, submission_date_time=t, query=q, **common)
        for i, w, d, s, t, q in rows
    ])


def rows(df):
    return {(r.section, r.key1, r.key2, r.executions, r.rank) for r in df.collect()}


def test_account_report_is_the_full_report_of_each_account(spark):
    """With a copy, a missing database and a missing statement type in each log; no rows, no report."""
    one = log(spark)
    two = one.filter("id != 'e2'").withColumns({"id": F.concat(F.lit("x"), "id"), "sp_connection_name": F.lit("c2")})
    both = use.account_usage_report(one.union(two), AS_OF, days=2)
    for name, own in (("c1", one), ("c2", two)):
        assert rows(both.filter(F.col("profile_discovery") == name)) == rows(use.full_usage_report(own, AS_OF, days=2))
    assert use.account_usage_report(one.limit(0), AS_OF).count() == 0


def test_usage_report_window_and_sections(spark):
    got = rows(use.query_usage_report(log(spark), AS_OF, days=2))
    assert got == {
        ("summary", "2024-01-29 00:00:00", "2024-01-30 09:00:00", 3, None),
        ("workgroup", "etl", None, 2, None), ("workgroup", "bi", None, 1, None),
        ("database", "sales", None, 2, None), ("database", "ops", None, 1, None),
        ("statement_type", "DDL", None, 1, None), ("statement_type", "DML", None, 1, None),
        ("day", "2024-01-30", None, 2, None), ("day", "2024-01-29", None, 1, None),
        ("workgroup_database", "etl", "sales", 2, None), ("workgroup_database", "bi", "ops", 1, None),
        ("top_query", "select 1", None, 2, 1), ("top_query", "drop table t", None, 1, 2),
    }


def test_limit_applies_before_dropping_incomplete(spark):
    got = rows(use.query_usage_report(log(spark), AS_OF, days=2, limit=2))
    assert ("summary", "2024-01-30 09:00:00", "2024-01-30 09:00:00", 1, None) in got


def test_invalid_days_fall_back_to_thirty(spark):
    assert use.lookback_days("x") == 30 and use.lookback_days(0) == 30 and use.lookback_days(-3) == 30
    assert use.latest_executions(log(spark), AS_OF, days="abc").count() == 5


def test_no_usable_rows_gives_no_report(spark):
    assert use.query_usage_report(log(spark), datetime(2030, 1, 1, tzinfo=timezone.utc), days=1).count() == 0


def test_breakdowns_sum_to_summary(spark):
    total = use.usage_period_summary(log(spark)).first().executions
    for fn in (use.usage_by_workgroup, use.usage_by_database, use.usage_by_day, use.usage_by_workgroup_database):
        assert sum(r.executions for r in fn(log(spark)).collect()) == total


def test_top_queries_rank_and_ties(spark):
    got = [tuple(r) for r in use.top_queries(log(spark), k=2).collect()]
    assert got == [(1, "select 1", 2), (2, "drop table t", 1)]


def test_query_log_quality(spark):
    got = {r.check_name: r.value for r in use.query_log_quality(log(spark)).collect()}
    assert got == {
        "rows": 6, "distinct_rows": 5, "repeated_rows": 1, "missing_workgroup": 0, "missing_database": 1,
        "missing_query": 0, "missing_statement_type": 1, "comment_only": 0, "incomplete": 1, "complete": 4,
    }


def test_approx_top_queries_finds_heavy_hitters(spark):
    heavy = {r.query_norm: r.executions for r in approx.approx_top_queries(log(spark), k=2).collect()}
    assert heavy["select 1"] == 2


def test_approx_top_queries_bounds_on_a_skewed_log(spark):
    texts = ["hot"] * 500 + [f"t{i}" for i in range(300)] + ["warm"] * 120
    rows = [{"id": str(i), "workgroup": "w", "database": "d", "query": t} for i, t in enumerate(texts)]
    found = approx.approx_top_queries(frame(spark, "query_execution", rows + rows[:50]), k=3).collect()
    counts = {r.query_norm: r.executions for r in found}
    assert set(counts) == {"hot", "warm"}
    assert abs(counts["hot"] - 500) <= len(texts) / 30 and abs(counts["warm"] - 120) <= len(texts) / 30


def test_top_queries_fetches_all_ties_of_the_last_place(spark):
    texts = ["b", "a", "d", "c", "e", "e"]
    rows = [{"id": str(i), "workgroup": "w", "database": "d", "query": t} for i, t in enumerate(texts)]
    got = [tuple(r) for r in use.top_queries(frame(spark, "query_execution", rows + rows), 3).collect()]
    assert got == [(1, "e", 2), (2, "a", 1), (3, "b", 1)]
    assert use.top_queries(frame(spark, "query_execution", []), 3).collect() == []


def test_breakdowns_come_most_first_with_ties_by_key(spark):
    rows = [{"id": str(i), "workgroup": w, "database": "d", "query": "q"} for i, w in enumerate("caabbbz")]
    got = [tuple(r) for r in use.usage_by_workgroup(frame(spark, "query_execution", rows)).collect()]
    assert got == [("b", 3), ("a", 2), ("c", 1), ("z", 1)]


def test_connection_restriction(spark):
    lg = log(spark)
    other = lg.limit(1).selectExpr("'e9' AS id", "workgroup", "database", "statement_type",
                                   "submission_date_time", "query", "'c2' AS sp_connection_name", "region", "account_id")
    both = lg.unionByName(other)
    only_c2 = rows(use.connection_usage_report(both, ["c2"], AS_OF, days=3))
    assert ("summary", "2024-01-28 23:59:59", "2024-01-28 23:59:59", 1, None) in only_c2
    assert use.connection_usage_report(both, ["nobody"], AS_OF, days=3).count() == 0
    assert rows(use.connection_usage_report(both, [], AS_OF, days=3)) == rows(use.query_usage_report(both, AS_OF, days=3))


def test_latest_executions_ties_and_no_cap(spark):
    lg = log(spark)
    same = lg.filter("id = 'e5'").selectExpr("'e0' AS id", "workgroup", "database", "statement_type",
                                             "submission_date_time", "query", "sp_connection_name", "region", "account_id")
    both = lg.unionByName(same)
    capped = [r.id for r in use.latest_executions(both, AS_OF, days=3, limit=2).collect()]
    assert capped == ["e0", "e5"]
    everything = [r.id for r in use.latest_executions(both, AS_OF, days=3, limit=None).collect()]
    assert everything == ["e0", "e5", "e4", "e3", "e2", "e1"]


def test_workgroup_last_use_flags_idle_workgroups(spark):
    common = {"account_id": "000000000001", "region": "us-east-1", "sp_connection_name": "c1"}
    extra = frame(spark, "query_execution", [
        dict(id=i, workgroup=w, database=d, submission_date_time=datetime(2024, 1, 10, tzinfo=timezone.utc),
             query=q, **common)
        for i, w, d, q in [("e6", "old", "sales", "select 3"), ("e7", "broken", None, "select 4"),
                           ("e8", "", "sales", "select 5"), ("e9", "broken", "sales", "")]
    ])
    got = [
        (r.workgroup, r.executions, r.recent_executions, r.days_since_last, r.idle)
        for r in use.workgroup_last_use(log(spark).unionByName(extra), AS_OF, days=2).collect()
    ]
    assert got == [
        ("broken", 0, 0, None, True),
        ("old", 1, 0, 21, True),
        ("etl", 3, 2, 1, False),
        ("bi", 1, 1, 1, False),
    ]


def test_newest_hours_leave_out_older_rows(spark):
    """Made-up executions: three an hour, each landed twice."""
    start = datetime(2026, 12, 1, tzinfo=timezone.utc)
    rows = [dict(id=f"{h:02}-{i}", submission_date_time=start + timedelta(hours=h, minutes=i)) for h in range(20) for i in range(3)]
    both = frame(spark, "query_execution", rows + rows)
    assert {r.id[:2] for r in use.newest_hours(both, 7).collect()} == {"19", "18", "17"}
    assert use.newest_hours(both, 61).count() == 120
    found = [r.id for r in use.latest_executions(both, start + timedelta(days=1), days=1, limit=7).collect()]
    assert found == sorted((r["id"] for r in rows), reverse=True)[:7]
