from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import Row

from estatelens.operators import buckets as bk
from estatelens.operators import listings as ls
from estatelens.operators import scope as sc
from estatelens.operators.collection import classify_collection_log
from tests.helpers import frame

AS_OF = datetime(2024, 1, 31, tzinfo=timezone.utc)


def ts(s):
    return datetime.fromisoformat(s).replace(tzinfo=timezone.utc)


def test_bucket_size_report(spark):
    buckets = frame(spark, "s3_bucket", [
        dict(title=t, sp_connection_name="p", account_id="0001", region=r, location_constraint=loc)
        for t, loc, r in [("a", "None", "us-east-1"), ("b", "eu-west-1", "eu-west-1"), ("c", "", "us-east-1"),
                          ("d", "us-west-2", "us-west-2"), ("e", "us-west-2", "us-west-2")]
    ])
    pts = [("a", "us-east-1", "2024-01-28T00:00:00", 1.0), ("a", "us-east-1", "2024-01-29T00:00:00", 2147483647.0),
           ("b", "eu-west-1", "2024-01-28T00:00:00", 0.0), ("b", "eu-west-1", "2024-01-28T00:00:00", 1073741824.0),
           ("b", "eu-west-1", "2024-01-28T00:00:00", 1073741824.0),
           ("c", "us-east-1", "2024-01-29T00:00:00", 10737418.0), ("d", "us-west-2", "2024-01-30T00:00:00", 5.0)]
    points = frame(spark, "bucket_metric_points", [
        dict(sp_connection_name="p", region=r, namespace="AWS/S3", metric_name="BucketSizeBytes", bucket_name=b,
             storage_type="StandardStorage", ts=ts(t), value=v) for b, r, t, v in pts
    ] + [dict(sp_connection_name="p", region="us-west-2", namespace="AWS/S3", metric_name="BucketSizeBytes",
              bucket_name="e", storage_type="GlacierStorage", ts=ts("2024-01-29T00:00:00"), value=9.0)])
    got = {(r.bucket_name, r.region, r.size_gb) for r in bk.bucket_size_report(buckets, points, AS_OF).collect()}
    assert got == {("a", "us-east-1", Decimal("1.99")), ("b", "eu-west-1", Decimal("0.50")),
                   ("c", "us-east-1", Decimal("0.00")), (None, None, Decimal("2.49"))}
    empty = bk.bucket_size_report(buckets, points.limit(0), AS_OF).collect()
    assert [(r.profile_discovery, r.size_gb) for r in empty] == [("TOTAL", Decimal("0.00"))]


def test_region_scope_and_workgroups(spark):
    conns = frame(spark, "connections", [
        dict(connection="c1", profile="p1", account_id="1", regions=["us-east-*", "us-east-1", None]),
        dict(connection="c2", profile="p2", account_id="2", regions=[]),
        dict(connection="c3", profile="p3", account_id="3", regions=None),
        dict(connection="c4", profile="p4", account_id="4", regions=["ca-central-*"]),
        dict(connection="c5", profile=None, account_id="5", regions=["us-west-*"]),
        dict(connection="c6", profile="", account_id="6", regions=["us-west-*"]),
    ])
    scope = sc.expand_region_scope(conns)
    got = sorted((r.connection, r.region) for r in scope.collect())
    assert got == [("c1", "us-east-1"), ("c1", "us-east-2"), ("c2", "sa-east-1"), ("c3", "sa-east-1"), ("c4", "ca-central-*")]
    listing = spark.createDataFrame([("c1", "us-east-1", "etl"), ("c1", "us-east-1", ""), ("c9", "us-east-1", "x")],
                                    "sp_connection_name string, region string, workgroup string")
    wg = sorted(tuple(r) for r in sc.workgroups_with_default(scope, listing).collect())
    assert ("c1", "us-east-1", "etl") in wg and ("c1", "us-east-2", "primary") in wg
    assert not any(w == "x" for _, _, w in wg)


def test_query_frequency_from_pages(spark):
    pages = spark.createDataFrame([
        Row(profile="p", region="r", workgroup="w", QueryExecutionIds=["q1", "q2", "None"], NextToken="t"),
        Row(profile="p", region="r", workgroup="w", QueryExecutionIds=["q3", "q4", "q5", "q6", ""], NextToken=None),
        Row(profile="p", region="r", workgroup="w", QueryExecutionIds=None, NextToken=None),
    ], "profile string, region string, workgroup string, QueryExecutionIds array<string>, NextToken string")
    docs = spark.createDataFrame([
        ("p", "r", "q1", ("select\t1", ("sales",))), ("p", "r", "q2", ("select 1", ("sales",))),
        ("p", "r", "q3", ("SELECT 1", ("sales",))), ("p", "r", "q4", ("show tables", (None,))),
        ("p", "r", "q5", (None, ("sales",))),
    ], "profile string, region string, id string, QueryExecution struct<Query:string, QueryExecutionContext:struct<Database:string>>")
    got = {tuple(r) for r in ls.query_frequency_report(pages, docs).collect()}
    assert got == {("sales", "select 1", 2), ("sales", "SELECT 1", 1), ("", "show tables", 1)}


def test_job_with_only_a_name(spark):
    pages = frame(spark, "job_pages", [
        dict(profile="p", region="eu-west-1", jobs=[Row(Name="only-name", **{k: None for k in (
            "Description", "Role", "CreatedOn", "LastModifiedOn", "GlueVersion", "PythonVersion", "MaxConcurrentRuns",
            "WorkerType", "NumberOfWorkers", "MaxRetries", "Timeout", "JobMode", "ExecutionClass", "JobBookmarkOption")})]),
        dict(profile="p", region="eu-west-2", jobs=[]),
        dict(profile="p", region="eu-west-3", jobs=None),
    ])
    out = [tuple(r) for r in ls.flatten_etl_jobs(pages).collect()]
    assert out == [("only-name",) + (None,) * 14 + ("eu-west-1",)]


def test_collection_labels(spark):
    attempts = spark.createDataFrame([
        ("t1", 0, None, 5), ("t2", 0, None, 0), ("t3", 1, "AccessDeniedException", None),
        ("t4", 1, "ExpiredTokenException and AccessDeniedException", None), ("t5", 2, "boom", None),
    ], "table_name string, exit_code int, error_output string, row_count long")
    plain = [r.status for r in classify_collection_log(attempts).orderBy("table_name").collect()]
    forced = [r.status for r in classify_collection_log(attempts, force=True).orderBy("table_name").collect()]
    assert plain == ["ok", "no_data", "denied", "fatal", "fatal"]
    assert forced == ["ok", "no_data", "denied", "fatal", "ignored"]


def test_record_counts_each_way(spark):
    from estatelens.operators.collection import record_counts_by_connection

    df = spark.createDataFrame(
        [("c1", "a", 1), ("c1", "a", 1), ("c1", "b", 2), ("c2", "z", 9)], "sp_connection_name string, k string, v long"
    )
    whole = {tuple(r) for r in record_counts_by_connection(df, "t").collect()}
    keyed = {tuple(r) for r in record_counts_by_connection(df, "t", ["k"]).collect()}
    assert whole == keyed == {("t", "c1", 3, 2), ("t", "c2", 1, 1)}
    unique = {tuple(r) for r in record_counts_by_connection(df.distinct(), "t", rows_unique=True).collect()}
    assert unique == {("t", "c1", 2, 2), ("t", "c2", 1, 1)}


def test_api_pages_read_as_nested_json(spark, scratch):
    import json
    import os

    from estatelens.plans.collection_jobs import query_frequency_report_job

    pages, docs = os.path.join(scratch, "pages.json"), os.path.join(scratch, "docs.json")
    with open(pages, "w") as f:
        f.write(json.dumps({"profile": "p", "region": "r", "workgroup": "w", "QueryExecutionIds": ["q1", "q2", "None", ""],
                            "NextToken": "t", "Extra": {"ignored": 1}}) + "\n")
        f.write(json.dumps({"profile": "p", "region": "r", "workgroup": "w"}) + "\n")
    with open(docs, "w") as f:
        f.write(json.dumps({"profile": "p", "region": "r", "id": "q1",
                            "QueryExecution": {"Query": "select\n1", "QueryExecutionContext": {"Database": "db"}}}) + "\n")
        f.write(json.dumps({"profile": "p", "region": "other", "id": "q2",
                            "QueryExecution": {"Query": "select 2", "QueryExecutionContext": {}}}) + "\n")
    out = os.path.join(scratch, "freq")
    got = [tuple(r) for r in query_frequency_report_job(spark, pages, docs, out=out).collect()]
    assert got == [("db", "select 1", 1)]
    assert os.path.isdir(out)
