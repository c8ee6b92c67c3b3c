import os
from datetime import datetime, timezone

from estatelens.streaming import jobs as sj
from tests.helpers import frame


def batch(spark, rows):
    common = {"account_id": "000000000001", "region": "us-east-1", "sp_connection_name": "c1"}
    return frame(spark, "query_execution", [
        dict(id=i, workgroup=w, database="db", statement_type="DML",
             submission_date_time=datetime.fromisoformat(t).replace(tzinfo=timezone.utc), query=q, **common)
        for i, w, t, q in rows
    ])


def test_restart_keeps_each_execution_once(spark, scratch):
    src, out, ckpt = (os.path.join(scratch, p) for p in ("src", "out", "ckpt"))
    landed, lck = os.path.join(scratch, "landed"), os.path.join(scratch, "lck")
    first = [("a", "w1", "2024-01-01T10:00:00", "select 1"), ("b", "w1", "2024-01-01T11:00:00", "select 2"),
             ("b", "w1", "2024-01-01T11:00:00", "select 2")]
    # a copy of "a" lands days later, after a restart, next to an execution from the earliest day
    second = [("a", "w1", "2024-01-01T10:00:00", "select 1"), ("c", "w2", "2023-12-30T09:00:00", "SELECT 1"),
              ("d", "", "2024-01-02T00:00:00", "select 3")]
    batch(spark, first).coalesce(1).write.mode("append").parquet(src)
    sj.usage_by_day_stream(spark, src, out, ckpt).awaitTermination()
    sj.land_executions(spark, src, landed, lck).awaitTermination()
    batch(spark, second).coalesce(1).write.mode("append").parquet(src)
    sj.usage_by_day_stream(spark, src, out, ckpt).awaitTermination()
    sj.land_executions(spark, src, landed, lck).awaitTermination()
    got = {(str(r.date), r.executions) for r in sj.read_stream_result(spark, out, ["date"]).collect()}
    assert got == {("2024-01-01", 2), ("2023-12-30", 1)}
    sj.compact_stream_result(spark, out, ["date"])
    third = [("e", "w1", "2024-01-01T12:00:00", "select 9"), ("b", "w1", "2024-01-01T11:00:00", "select 2")]
    batch(spark, third).coalesce(1).write.mode("append").parquet(src)
    sj.usage_by_day_stream(spark, src, out, ckpt).awaitTermination()
    got = {(str(r.date), r.executions) for r in sj.read_stream_result(spark, out, ["date"]).collect()}
    assert got == {("2024-01-01", 3), ("2023-12-30", 1)}
    ids = sorted(r.id for r in sj.read_landed(spark, landed).collect())
    assert ids == ["a", "b", "c", "d"]


def test_a_chosen_state_store_stays(spark):
    before, own = spark.conf.get(sj.STATE_PROVIDER_KEY, None), "org.apache.spark.sql.execution.streaming.state.HDFSBackedStateStoreProvider"
    try:
        spark.conf.set(sj.STATE_PROVIDER_KEY, own)
        sj.prefer_disk_backed_state(spark)
        assert spark.conf.get(sj.STATE_PROVIDER_KEY) == own
        spark.conf.unset(sj.STATE_PROVIDER_KEY)
        sj.prefer_disk_backed_state(spark)
        assert spark.conf.get(sj.STATE_PROVIDER_KEY) == sj.ROCKSDB_PROVIDER
    finally:
        spark.conf.set(sj.STATE_PROVIDER_KEY, before or sj.ROCKSDB_PROVIDER)
