import json
import os
from datetime import datetime, timezone
from decimal import Decimal

from pyspark.sql import Row
from pyspark.sql import functions as F

from estatelens.functions.time import parse_submission_time
from estatelens.operators import buckets as bk
from estatelens.operators.capacity import load_shape_catalog, normalize_headers
from estatelens.operators.scope import union_accounts, union_regions
from estatelens.plans.collection_jobs import volume_snapshot_merge_job
from estatelens.plans.usage_jobs import text_log_ingest_job
from estatelens.sources.files import row_count_summary
from estatelens.sources.tables import scan_resource_table


def test_catalog_csv_with_loose_headers(spark, scratch):
    path = os.path.join(scratch, "catalog.csv")
    with open(path, "w") as f:
        f.write('Name, API Name ,Memory, vCPUs ,Price\nSmall,c.small,"1,536 GiB",2 vCPUs,$1 hourly\n'
                "Odd,c.odd,n/a,n/a,unavailable\nPlain,db.p,16,4,1\n")
    raw = spark.read.option("header", "true").csv(path)
    assert normalize_headers(raw).columns == ["name", "api name", "memory", "vcpus", "price"]
    with_units = {r.instance_type: (r.vcpu, r.memory_gb) for r in load_shape_catalog(raw, "Memory", True).collect()}
    assert with_units["c.small"] == (2.0, 1.0) and with_units["c.odd"] == (None, None)
    plain = {r.instance_type: (r.vcpu, r.memory_gb) for r in load_shape_catalog(raw, "Memory", False).collect()}
    assert plain["db.p"] == (4.0, 16.0) and plain["c.small"] == (None, None)


def test_union_accounts_and_regions(spark):
    a = spark.createDataFrame([("x", 1)], "id string, n long")
    b = spark.createDataFrame([("y", "extra")], "id string, note string")
    out = union_accounts({"prod_1": a, "dev_2": b})
    got = sorted((r.id, r.sp_connection_name, r.n, r.note) for r in out.collect())
    assert got == [("x", "prod_1", 1, None), ("y", "dev_2", None, "extra")]
    regions = union_regions({"us-east-1": a, "eu-west-1": a})
    assert sorted(r.region for r in regions.collect()) == ["eu-west-1", "us-east-1"]


def test_bucket_listing_pages(spark):
    pages = spark.createDataFrame([
        Row(profile="p", Buckets=[Row(Name="a"), Row(Name="b"), Row(Name=None)]),
        Row(profile="p", Buckets=None),
    ], "profile string, Buckets array<struct<Name:string>>")
    listing = bk.flatten_bucket_listing(pages)
    locations = spark.createDataFrame([("p", "a", "None"), ("p", "b", "eu-west-1")], "profile string, bucket_name string, location string")
    daily = spark.createDataFrame([
        ("p", "us-east-1", "a", datetime(2024, 1, 28, tzinfo=timezone.utc), 1, 1073741823.0),
        ("p", "us-east-1", "a", datetime(2024, 1, 29, tzinfo=timezone.utc), 1, 2147483648.0),
        ("p", "us-west-2", "b", datetime(2024, 1, 29, tzinfo=timezone.utc), 1, 5.0),
    ], "sp_connection_name string, region string, bucket_name string, period_start timestamp, points long, average_bytes double")
    got = [tuple(r) for r in bk.join_bucket_sizes(listing, locations, daily).collect()]
    assert got == [("p", "a", "us-east-1", Decimal("2.00"))]


def test_row_count_summary_counts_records(spark):
    multi = spark.createDataFrame([("line one\nline two",), ("x",)], "c string")
    empty = spark.createDataFrame([], "c string")
    got = [tuple(r) for r in row_count_summary({"b": multi, "a": empty, "c": multi}).collect()]
    assert got == [("b.csv", 2), ("c.csv", 2)]


def test_parse_submission_time(spark):
    df = spark.createDataFrame([("2024-01-30 10:00:00",), ("not a time",), (None,)], "t string")
    got = [r[0] for r in df.select(parse_submission_time("t")).collect()]
    assert got[0] == datetime(2024, 1, 30, 10, 0) and got[1] is None and got[2] is None


def test_submission_times_do_not_follow_the_session_zone(spark):
    texts = [("2024-01-30 10:00:00",), ("2024-01-30",), ("2024-01-30T10:00:00.5+02:00",), ("2024-01-30 10:00:00 UTC",)]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Sao_Paulo")
    try:
        got = [r[0] for r in spark.createDataFrame(texts, "t string").select(F.unix_millis(parse_submission_time("t"))).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [1706608800000, 1706572800000, 1706601600500, 1706608800000]


def test_scan_json_and_csv_tables(spark, scratch):
    folder = os.path.join(scratch, "landed")
    os.makedirs(os.path.join(folder, "s3_bucket"))
    with open(os.path.join(folder, "s3_bucket", "part.json"), "w") as f:
        f.write(json.dumps({"title": "b1", "account_id": "012345678901", "region": "us-east-1"}) + "\n")
    os.makedirs(os.path.join(folder, "odd_table"))
    with open(os.path.join(folder, "odd_table", "part.csv"), "w") as f:
        f.write("account_id,name\n000000000042,x\n")
    js = scan_resource_table(spark, folder, "s3_bucket", "json").first()
    assert (js.title, js.account_id, js.location_constraint) == ("b1", "012345678901", None)
    csv = scan_resource_table(spark, folder, "odd_table", "csv").first()
    assert csv.account_id == "000000000042"


def test_snapshots_with_differing_columns_become_one_inventory(spark, scratch):
    full = spark.createDataFrame([("v1", 8, "gp3", True, "a"), ("v1", 8, "gp3", True, "a")],
                                 "volume_id string, size long, volume_type string, encrypted boolean, sp_connection_name string")
    part = spark.createDataFrame([("v2", 9, "007")], "volume_id string, size long, sp_connection_name string")
    for df in (full, part):
        df.write.mode("append").partitionBy("sp_connection_name").parquet(f"{scratch}/in")
    got = volume_snapshot_merge_job(spark, f"{scratch}/in", f"{scratch}/out")
    found = got.select("volume_id", "size", "volume_type", "encrypted", "profile_discovery")
    assert sorted(tuple(r) for r in found.collect()) == [("v1", 8, "gp3", True, "a"), ("v2", 9, None, None, "007")]


def test_text_log_sets_unreadable_times_aside(spark, scratch):
    rows = [("1", "2024-01-30T10:00:00Z"), ("1", "2024-01-30T10:00:00Z"), ("2", "unknown"), ("3", None)]
    log = spark.createDataFrame([(i, "w", "d", None, t, "q") for i, t in rows],
                                "id string, workgroup string, database string, statement_type string, submission_date_time string, query string")
    got = text_log_ingest_job(spark, log, f"{scratch}/log")
    assert got.columns == log.columns and dict(got.dtypes)["submission_date_time"] == "timestamp"
    assert [(r.id, r.submission_date_time) for r in got.collect()] == [("1", datetime(2024, 1, 30, 10))]
    aside = spark.read.parquet(f"{scratch}/log/readable=false")
    assert sorted((r.id, r.submission_text) for r in aside.collect()) == [("2", "unknown"), ("3", None)]
    assert text_log_ingest_job(spark, log.limit(0), f"{scratch}/none").count() == 0
