"""Physical plan checks: no pair-producing joins, no Python in the hot path, pushed filters."""

import os
import re

import pytest

from estatelens.plans import bucket_cost_jobs as bc
from estatelens.plans import capacity_jobs as cj
from estatelens.plans import usage_jobs as uj


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


JOBS = [
    cj.instance_storage_report_job, cj.attached_volume_edges_job, cj.storage_per_instance_job,
    cj.unattached_volumes_job, cj.volume_storage_by_account_region_job, cj.unknown_shapes_job,
    cj.fleet_capacity_totals_job, cj.compute_capacity_report_job, bc.bucket_size_report_job,
    uj.query_usage_report_job, uj.normalized_query_counts_job, uj.usage_by_day_job,
    cj.unattached_volume_cost_job, cj.db_capacity_by_engine_job, uj.workgroup_last_use_job,
    cj.cache_capacity_by_engine_job,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_pair_joins_or_python(spark, data_dir, job):
    text = plan_text(job(spark, os.path.join(data_dir, "sf0.01")))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"):
        assert bad not in text


def test_lookback_filter_reaches_the_scan(spark, data_dir):
    df = uj.latest_executions_job(spark, os.path.join(data_dir, "sf0.01"), as_of="2027-01-01T00:00:00Z", days=7)
    text = plan_text(df)
    assert "PushedFilters: [IsNotNull(submission_date_time), GreaterThanOrEqual(submission_date_time" in text


def test_catalog_join_is_broadcast_and_scan_is_pruned(spark, data_dir):
    df = cj.compute_capacity_report_job(spark, os.path.join(data_dir, "sf0.01"))
    text = plan_text(df)
    assert "BroadcastHashJoin" in text
    usage = uj.usage_by_workgroup_job(spark, os.path.join(data_dir, "sf0.01"))
    assert "ReadSchema: struct<id:string,workgroup:string,database:string,query:string>" in plan_text(usage)


def test_storage_rates_filter_reaches_the_scan_and_attachments_stay_out_of_the_shuffle(spark, data_dir):
    text = plan_text(cj.unattached_volume_cost_job(spark, os.path.join(data_dir, "sf0.01")))
    assert "EqualTo(usage_quantity_unit,GB-Mo)" in text
    for line in text.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "attachments" not in line


def test_workgroup_last_use_shuffles_no_query_text(spark, data_dir):
    text = plan_text(uj.workgroup_last_use_job(spark, os.path.join(data_dir, "sf0.01"), as_of="2027-01-01T00:00:00Z"))
    for line in text.splitlines():
        if "Exchange hashpartitioning" in line:
            assert "query#" not in line and "database#" not in line


@pytest.mark.parametrize("job", [uj.normalized_query_counts_job, uj.distinct_query_counts_job, uj.top_queries_job,
                                 uj.approx_top_queries_job], ids=lambda j: j.__name__)
def test_query_texts_do_not_move_with_every_execution(spark, data_dir, job):
    for line in plan_text(job(spark, os.path.join(data_dir, "sf0.01"))).splitlines():
        if "Exchange hashpartitioning" in line:
            keys = line.split("hashpartitioning(")[1]
            assert not ("id#" in keys and "query" in keys)


def test_unattached_volumes_shuffle_no_attachment_text(spark, data_dir):
    for line in plan_text(cj.unattached_volumes_job(spark, os.path.join(data_dir, "sf0.01"))).splitlines():
        if "Exchange hashpartitioning" in line or "HashAggregate(keys=[" in line:
            assert "attachments#" not in line.split("functions=")[0]


@pytest.mark.parametrize("job", [uj.top_queries_job, uj.full_usage_report_job, uj.account_usage_report_job])
def test_no_query_text_moves_with_every_execution(spark, data_dir, job):
    exchanges = [line for line in plan_text(job(spark, os.path.join(data_dir, "sf0.01"))).splitlines() if "Exchange hash" in line]
    assert exchanges
    assert not any("id#" in line and "query#" in line for line in exchanges)


def test_account_report_reads_the_log_for_executions_and_for_texts_only(spark, data_dir):
    """Breakdowns and top queries count the same executions."""
    report = uj.account_usage_report_job(spark, os.path.join(data_dir, "sf0.01"))
    report.collect()
    ran = plan_text(report).split("== Initial Plan ==")[0]
    assert sum("FileScan" in line and "submission_date_time#" in line for line in ran.splitlines()) == 2


def test_account_report_reads_only_folders_of_chosen_connections(spark, data_dir, scratch):
    root, path = os.path.join(data_dir, "sf0.01"), os.path.join(scratch, "log")
    uj.land_log_by_connection(spark.read.parquet(os.path.join(root, "query_execution.parquet")), path)
    report = uj.account_usage_report_job(spark, root, log_path=path)
    assert "dynamicpruningexpression(sp_connection_name" in plan_text(report)
    assert sorted(report.collect(), key=str) == sorted(uj.account_usage_report_job(spark, root).collect(), key=str)
    name = report.first()["profile_discovery"]
    alone = uj.account_usage_report_job(spark, root, [name, name, "unknown"], log_path=path)
    assert re.search(r"PartitionFilters: \[[^\]]*sp_connection_name", plan_text(alone))
    assert sorted(alone.collect(), key=str) == sorted(report.filter(report["profile_discovery"] == name).collect(), key=str)
