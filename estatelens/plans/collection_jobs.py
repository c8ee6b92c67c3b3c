"""Jobs for collection scope, ETL job listings, bulk export, report bundles and CSV round trips."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import listings as ls
from estatelens.operators.collection import collection_gaps, collection_status, record_counts_by_connection
from estatelens.operators import scope as sc
from estatelens.operators.inventory import COMPUTE_INSTANCE_COLUMNS, buckets, compute_instances, file_systems, node_groups, service_usage_costs
from estatelens.operators.reports import (
    cache_capacity_report,
    compute_capacity_report,
    db_capacity_report,
    instance_storage_report,
)
from estatelens.operators.buckets import bucket_size_report
from estatelens.operators.snapshots import read_refreshed, refresh_regions
from estatelens.plans.common import as_of_or_end_of_data, publish, table
from estatelens.sources import files
from estatelens.sources.schemas import L, S, SCHEMAS, struct_schema
from estatelens.sources.tables import read_api_pages, read_table

# Tables a full inventory export covers by default.
EXPORT_TABLES = (
    "connections", "ec2_instance", "ebs_volume", "rds_db_instance", "elasticache_cluster", "eks_node_group",
    "cost_by_service_usage_type_monthly", "s3_bucket", "bucket_metric_points", "job_pages", "query_execution",
    "instance_shapes",
)

# Resource tables whose rows carry the collecting connection.
CONNECTION_TABLES = (
    "ec2_instance", "ebs_volume", "rds_db_instance", "elasticache_cluster", "eks_node_group",
    "cost_by_service_usage_type_monthly", "s3_bucket", "bucket_metric_points", "query_execution",
)

COMPUTE_INSTANCES_SCHEMA = struct_schema(
    *[(c, L if c in ("cpu_options_core_count", "cpu_options_threads_per_core") else S) for c in COMPUTE_INSTANCE_COLUMNS]
)


def region_scope_job(spark: SparkSession, root: str) -> DataFrame:
    """Connection-region scope rows from the connections table (wildcards and default expanded)."""
    return sc.expand_region_scope(table(spark, root, "connections"))


def instances_in_scope_job(spark: SparkSession, root: str) -> DataFrame:
    """Instances of the connections and regions in scope."""
    scope = sc.expand_region_scope(table(spark, root, "connections"))
    return sc.instances_in_scope(table(spark, root, "ec2_instance"), scope)


def etl_job_report_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """One row per ETL job of the landed listing pages; written as CSV when ``out`` is given and jobs exist."""
    return publish(ls.flatten_etl_jobs(table(spark, root, "job_pages")), out, only_if_rows=True)


def query_frequency_report_job(
    spark: SparkSession, id_pages_path: str, documents_path: str, out: str | None = None
) -> DataFrame:
    """Executions per database and query text from landed id listing pages and execution documents.

    Both are JSON Lines read under declared nested schemas. Written as CSV to ``out`` when given
    and rows exist.
    """
    pages = read_api_pages(spark, id_pages_path, "execution_id_pages")
    docs = read_api_pages(spark, documents_path, "execution_documents")
    return publish(ls.query_frequency_report(pages, docs), out, only_if_rows=True)


def etl_jobs_by_profile_region_job(spark: SparkSession, root: str) -> DataFrame:
    """ETL job counts per profile and region."""
    return ls.etl_jobs_by_profile_region(table(spark, root, "job_pages"))


# What each resource table promises about repeated rows: a key whose equal rows are copies, or
# that no row repeats at all. Tables missing here are compared row by row.
COPY_KEYS = {"ec2_instance": ("instance_id",), "ebs_volume": ("volume_id",), "query_execution": ("id",)}
UNIQUE_ROW_TABLES = (
    "rds_db_instance", "elasticache_cluster", "eks_node_group", "cost_by_service_usage_type_monthly", "s3_bucket",
)


def collection_status_job(spark: SparkSession, root: str) -> DataFrame:
    """Every landed collection attempt with its outcome label."""
    return collection_status(table(spark, root, "collection_attempt"))


def collection_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    """Tables that each connection still lacks after all collection attempts."""
    return collection_gaps(table(spark, root, "collection_attempt"), table(spark, root, "connections"))


def regional_refresh_job(spark: SparkSession, inventory: str, collected: Mapping[str, DataFrame]) -> DataFrame:
    """Brings the instance inventory stored at ``inventory`` up to date for the regions that were collected again.

    Returns the refreshed inventory; only the folders of those regions are written.
    """
    refresh_regions(collected, inventory)
    instances = read_refreshed(spark, inventory, SCHEMAS["ec2_instance"], "instance_id")
    return instances.select(
        "instance_id", "title", "instance_type", "instance_state", "region", "account_id",
        F.col("sp_connection_name").alias("profile_discovery"),
    )


def inventory_counts_by_connection_job(spark: SparkSession, root: str) -> DataFrame:
    """Records and distinct records per resource table and connection.

    Distinct rows are counted the cheapest way each table's promises allow; partial aggregation
    keeps a hot connection from landing in one task.
    """
    out = None
    for name in CONNECTION_TABLES:
        counts = record_counts_by_connection(
            read_table(spark, root, name), name, COPY_KEYS.get(name), rows_unique=name in UNIQUE_ROW_TABLES
        )
        out = counts if out is None else out.unionByName(counts)
    return out


def export_inventory(spark: SparkSession, root: str, tables: Sequence[str], out: str) -> DataFrame:
    """Bulk export: every listed table written whole as ``<out>/<table>.csv``, with a summary.

    Blank and ``#`` entries are ignored and a name listed twice is exported once. Values are
    unchanged; nested values are written as JSON text. Empty tables write nothing. A restarted
    run with the same ``out`` skips tables already exported.
    """
    names = files.listed_tables(tables)
    return files.export_tables(spark, [(n, read_table(spark, root, n)) for n in names], out)


def inventory_export_job(spark: SparkSession, root: str, tables: Sequence[str] = EXPORT_TABLES, out: str | None = None) -> DataFrame:
    """Bulk export of the inventory tables into a fresh folder of the shared work area."""
    return export_inventory(spark, root, tables, out or files.fresh_folder(spark, "inventory-export"))


def volume_snapshot_merge_job(spark: SparkSession, snapshots: str, out: str | None = None) -> DataFrame:
    """One volume inventory from the snapshots of many accounts, whose columns may differ.

    ``snapshots`` holds a folder ``sp_connection_name=<name>`` for each connection. All are read in
    one scan under the declared columns, so a column that a snapshot lacks is NULL for its rows.
    Exact repeats count once. The merged table is written to ``out``.
    """
    volumes = spark.read.schema(SCHEMAS["ebs_volume"]).parquet(snapshots).select(
        "volume_id", "size", "volume_type", "state", "encrypted", "attachments", "region", "account_id",
        F.col("sp_connection_name").alias("profile_discovery"),
    )
    path = out or files.fresh_folder(spark, "volume-inventory")
    volumes.distinct().write.parquet(path)
    return spark.read.parquet(path)


def csv_report_roundtrip_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The compute instance report written as CSV with a header and read back under its declared schema."""
    path = out or files.fresh_folder(spark, "compute-instances-csv")
    files.write_report_csv(compute_instances(table(spark, root, "ec2_instance")), path)
    return files.read_report_csv(spark, path, COMPUTE_INSTANCES_SCHEMA)


def discovery_reports(spark: SparkSession, root: str, as_of: datetime | str | None = None) -> dict[str, DataFrame]:
    """The curated inventory, capacity, bucket and cost reports built from the landed tables.

    Capacity reports carry catalog vCPU and memory and a TOTAL row; the bucket report sizes
    buckets as of ``as_of`` (by default midnight after the newest metric point).
    """
    def t(name: str) -> DataFrame:
        return table(spark, root, name)

    points = t("bucket_metric_points")
    day = as_of_or_end_of_data(points, "ts", as_of)
    return {
        "compute_capacity_report": compute_capacity_report(t("ec2_instance"), t("instance_shapes")),
        "db_capacity_report": db_capacity_report(t("rds_db_instance"), t("instance_shapes")),
        "cache_capacity_report": cache_capacity_report(t("elasticache_cluster"), t("instance_shapes")),
        "instance_storage_report": instance_storage_report(t("ec2_instance"), t("ebs_volume"), t("instance_shapes")),
        "bucket_size_report": bucket_size_report(t("s3_bucket"), points, day),
        "node_groups": node_groups(t("eks_node_group")),
        "buckets": buckets(t("s3_bucket")),
        "file_systems": file_systems(t("efs_file_system")),
        "service_usage_costs": service_usage_costs(t("cost_by_service_usage_type_monthly")),
    }


def write_report_bundle(spark: SparkSession, reports: dict[str, DataFrame], out: str) -> DataFrame:
    """Writes each report as ``<out>/<name>.csv`` and returns the record-count summary."""
    return files.export_tables(spark, sorted(reports.items()), out)


def discovery_report_bundle_job(
    spark: SparkSession, root: str, out: str | None = None, extra: dict[str, DataFrame] | None = None
) -> DataFrame:
    """All curated reports written as one bundle; returns the ``file, lines`` summary.

    ``extra`` adds curated reports of resources whose tables are landed elsewhere (database
    clusters, load balancers, region-level costs).
    """
    reports = {**discovery_reports(spark, root), **(extra or {})}
    target = out or files.fresh_folder(spark, "discovery-bundle")
    return write_report_bundle(spark, reports, target)


INVENTORY_COUNTS_BY_CONNECTION_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}' AS table_name, sp_connection_name AS profile_discovery, sum(c) AS records, count(*) AS distinct_records "
    f"FROM (SELECT *, count(*) AS c FROM {n} GROUP BY ALL) GROUP BY sp_connection_name"
    for n in CONNECTION_TABLES
)

COLLECTION_STATUS_SQL = """
SELECT attempt_id, table_name, sp_connection_name AS profile_discovery, exit_code, row_count,
       CASE WHEN exit_code = 0 AND row_count > 0 THEN 'ok' WHEN exit_code = 0 THEN 'no_data'
            WHEN error_output LIKE '%ExpiredTokenException%' THEN 'fatal'
            WHEN error_output LIKE '%AccessDeniedException%' THEN 'denied' ELSE 'fatal' END AS status
FROM collection_attempt
"""

COLLECTION_GAPS_SQL = f"""
WITH a AS ({COLLECTION_STATUS_SQL}),
g AS (SELECT profile_discovery, table_name, count(*) AS attempts, count(*) FILTER (WHERE status = 'denied') AS denied,
             count(*) FILTER (WHERE exit_code = 0) AS good FROM a GROUP BY ALL),
e AS (SELECT DISTINCT c.connection AS profile_discovery, t.table_name FROM connections c, collection_attempt t)
SELECT e.profile_discovery, e.table_name, coalesce(attempts, 0) AS attempts, coalesce(denied, 0) AS denied,
       coalesce(attempts - denied, 0) AS failed
FROM e LEFT JOIN g USING (profile_discovery, table_name) WHERE coalesce(good, 0) = 0
"""

REGION_SCOPE_SQL = """
WITH c AS (SELECT * FROM connections WHERE coalesce(profile, '') <> ''),
e AS (
  SELECT connection, profile, unnest(CASE WHEN len(list_filter(regions, lambda r: r IS NOT NULL)) > 0
                                          THEN list_filter(regions, lambda r: r IS NOT NULL) ELSE ['sa-east-1'] END) AS r
  FROM c),
w(pattern, region) AS (VALUES
  ('us-east-*', 'us-east-1'), ('us-east-*', 'us-east-2'), ('us-west-*', 'us-west-1'), ('us-west-*', 'us-west-2'),
  ('ap-southeast-*', 'ap-southeast-1'), ('ap-southeast-*', 'ap-southeast-2'),
  ('eu-west-*', 'eu-west-1'), ('eu-west-*', 'eu-west-2'), ('eu-west-*', 'eu-west-3'),
  ('ap-northeast-*', 'ap-northeast-1'), ('ap-northeast-*', 'ap-northeast-2'), ('ap-northeast-*', 'ap-northeast-3'),
  ('eu-central-*', 'eu-central-1'), ('sa-east-*', 'sa-east-1'))
SELECT DISTINCT e.connection, e.profile, coalesce(w.region, e.r) AS region
FROM e LEFT JOIN w ON w.pattern = e.r
"""

INSTANCES_IN_SCOPE_SQL = f"""
WITH s AS ({REGION_SCOPE_SQL})
SELECT DISTINCT i.instance_id, i.instance_type, i.instance_state, i.account_id, i.region, i.sp_connection_name AS profile_discovery
FROM ec2_instance i WHERE EXISTS (SELECT 1 FROM s WHERE s.connection = i.sp_connection_name AND s.region = i.region)
"""

ETL_JOB_REPORT_SQL = """
SELECT j.Name AS name, j.Description AS description, j.Role AS role, j.CreatedOn AS created_on,
       j.LastModifiedOn AS last_modified_on, j.GlueVersion AS glue_version, j.PythonVersion AS python_version,
       j.MaxConcurrentRuns AS max_concurrent_runs, j.WorkerType AS worker_type, j.NumberOfWorkers AS number_of_workers,
       j.MaxRetries AS max_retries, j.Timeout AS timeout, j.JobMode AS job_mode, j.ExecutionClass AS execution_class,
       j.JobBookmarkOption AS bookmark_option, region
FROM (SELECT region, unnest(jobs) AS j FROM (SELECT DISTINCT * FROM job_pages))
"""

ETL_JOBS_BY_PROFILE_REGION_SQL = """
SELECT profile, region, count(*) AS jobs, count(*) FILTER (WHERE j.ExecutionClass = 'FLEX') AS flex_jobs,
       count(*) FILTER (WHERE j.JobBookmarkOption = 'job-bookmark-enable') AS bookmarked,
       max(j.NumberOfWorkers) AS max_workers
FROM (SELECT profile, region, unnest(jobs) AS j FROM (SELECT DISTINCT * FROM job_pages))
GROUP BY profile, region
"""

INVENTORY_EXPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{n}.csv' AS file, count(*) AS lines FROM {n} HAVING count(*) > 0" for n in sorted(EXPORT_TABLES)
) + "\nORDER BY file"

CSV_REPORT_ROUNDTRIP_SQL = "SELECT " + ", ".join(
    c if c in ("cpu_options_core_count", "cpu_options_threads_per_core") else f"nullif({c}, '') AS {c}"
    for c in COMPUTE_INSTANCE_COLUMNS
) + """
FROM (SELECT region, placement_availability_zone AS az, title, architecture, platform, platform_details,
             instance_id, instance_state, instance_type, cpu_options_core_count, cpu_options_threads_per_core,
             root_device_type, block_device_mappings, hypervisor, tags, virtualization_type, account_id,
             key_name, sp_connection_name AS profile_discovery
      FROM (SELECT DISTINCT * FROM ec2_instance))
"""
