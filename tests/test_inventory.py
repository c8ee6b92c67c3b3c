"""Curated inventory reports over hand-built resource rows: columns, their order and their values."""

import os

from estatelens.operators import inventory as inv
from estatelens.plans.collection_jobs import write_report_bundle
from estatelens.sources.files import read_report_csv
from estatelens.sources.schemas import COST_MEASURES


def test_file_systems(spark):
    df = spark.createDataFrame(
        [("conn", "111", "r1", "shared", "fs-1", 9, "generalPurpose", "bursting", '{"ValueInIA": 5, "ValueInStandard": 7}')],
        "sp_connection_name string, account_id string, region string, title string, file_system_id string, "
        "number_of_mount_targets long, performance_mode string, throughput_mode string, size_in_bytes string",
    )
    got = inv.file_systems(df)
    assert got.columns == [
        "region", "title", "file_system_id", "number_of_mount_targets", "performance_mode", "throughput_mode",
        "size_bytes_archive", "size_bytes_ia", "size_bytes_standard", "account_id", "profile_discovery",
    ]
    assert [tuple(r) for r in got.collect()] == [
        ("r1", "shared", "fs-1", 9, "generalPurpose", "bursting", None, "5", "7", "111", "conn")
    ]


def test_load_balancers(spark):
    df = spark.createDataFrame(
        [("conn", "111", "arn:1", "web", "internal", "network", "r1")],
        "sp_connection_name string, account_id string, arn string, title string, scheme string, type string, region string",
    )
    expected = ("r1", "arn:1", "web", "internal", "network", "111", "conn")
    for report in (inv.application_load_balancers, inv.network_load_balancers):
        assert report(df).columns == ["region", "arn", "title", "scheme", "type", "account_id", "profile_discovery"]
        assert [tuple(r) for r in report(df).collect()] == [expected]
    classic = inv.classic_load_balancers(df.drop("type"))
    assert [tuple(r) for r in classic.collect()] == [(*expected[:4], "classic", *expected[5:])]


def test_cost_by_region_monthly(spark):
    measures = [(f"{m}_amount", f"{m}_unit") for m in COST_MEASURES]
    fields = ["region string", "period_end string", "period_start string", "estimated boolean", "sp_connection_name string"]
    values = ["r1", "2024-02-01", "2024-01-01", True, "conn"]
    for number, (amount, unit) in enumerate(reversed(measures)):
        fields += [f"{unit} string", f"{amount} double"]
        values += [f"unit {number}", float(number)]
    got = inv.cost_by_region_monthly(spark.createDataFrame([tuple(values)], ", ".join(fields)))
    assert got.columns == [
        "profile_discovery", "estimated", "period_start", "period_end", "region", *[c for pair in measures for c in pair]
    ]
    last = len(measures) - 1
    pairs = [x for i in range(len(measures)) for x in (float(last - i), f"unit {last - i}")]
    assert [tuple(r) for r in got.collect()] == [("conn", True, "2024-01-01", "2024-02-01", "r1", *pairs)]


def test_report_bundle_writes_reports_with_rows(spark, scratch):
    reports = {
        "b": spark.createDataFrame([("x", 1), ("y", 2)], "k string, n long"),
        "a": spark.createDataFrame([("z",)], "k string"),
        "none": spark.createDataFrame([], "k string"),
    }
    assert [tuple(r) for r in write_report_bundle(spark, reports, scratch).collect()] == [("a.csv", 1), ("b.csv", 2)]
    assert sorted(tuple(r) for r in read_report_csv(spark, os.path.join(scratch, "b.csv")).collect()) == [("x", "1"), ("y", "2")]
    assert not os.path.exists(os.path.join(scratch, "none.csv"))
