"""Jobs for shape catalogs, attached storage and fleet capacity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import capacity as cap
from estatelens.operators import costs as co
from estatelens.operators import reports as rep
from estatelens.plans.common import publish, table


def shape_catalog_job(spark: SparkSession, root: str) -> DataFrame:
    """The raw shape catalog parsed into numeric vCPU and memory per shape."""
    return cap.shape_catalog(table(spark, root, "instance_shapes"))


def attached_volume_edges_job(spark: SparkSession, root: str) -> DataFrame:
    """Instance-to-volume edges, keeping instances without volumes."""
    return cap.attached_volume_edges(table(spark, root, "ec2_instance"), table(spark, root, "ebs_volume"))


def storage_per_instance_job(spark: SparkSession, root: str) -> DataFrame:
    """Attached volume count and GiB per individual instance."""
    return cap.storage_per_instance(table(spark, root, "ec2_instance"), table(spark, root, "ebs_volume"))


def unattached_volumes_job(spark: SparkSession, root: str) -> DataFrame:
    """Volumes attached to no instance of the inventory, with the reason."""
    return cap.unattached_volumes(table(spark, root, "ebs_volume"), table(spark, root, "ec2_instance"))


def unattached_volume_cost_job(spark: SparkSession, root: str) -> DataFrame:
    """Monthly USD of unattached volumes per account, region and type, priced by the cost facts."""
    unattached = cap.unattached_volume_sizes(table(spark, root, "ebs_volume"), table(spark, root, "ec2_instance"))
    return co.unattached_volume_cost(unattached, table(spark, root, "cost_by_service_usage_type_monthly"))


def volume_storage_by_account_region_job(spark: SparkSession, root: str) -> DataFrame:
    """Volume count and GiB per account and region, attached and unattached."""
    return cap.volume_storage_by_account_region(table(spark, root, "ebs_volume"), table(spark, root, "ec2_instance"))


def volume_encryption_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Encrypted and unencrypted volumes and GiB per account, region and volume type."""
    return cap.volume_encryption_summary(table(spark, root, "ebs_volume"))


def capacity_by_account_region_job(spark: SparkSession, root: str) -> DataFrame:
    """Instances, vCPU and memory per account and region from the compute catalog."""
    shapes = table(spark, root, "instance_shapes")
    return cap.capacity_by_account_region(table(spark, root, "ec2_instance"), cap.catalog_for(shapes, "compute"))


def instance_state_summary_job(spark: SparkSession, root: str) -> DataFrame:
    """Instances and distinct types per account, region and state."""
    return cap.instance_state_summary(table(spark, root, "ec2_instance"))


def node_group_shapes_job(spark: SparkSession, root: str) -> DataFrame:
    """Node group instance types with the compute catalog's vCPU and memory."""
    shapes = table(spark, root, "instance_shapes")
    return cap.node_group_shapes(table(spark, root, "eks_node_group"), cap.catalog_for(shapes, "compute"))


def stopped_instance_storage_job(spark: SparkSession, root: str) -> DataFrame:
    """Volumes and GiB attached to stopped instances per account and region."""
    return cap.stopped_instance_storage(table(spark, root, "ec2_instance"), table(spark, root, "ebs_volume"))


def unknown_shapes_job(spark: SparkSession, root: str) -> DataFrame:
    """Shape names used by the fleet that their catalog lacks."""
    uses = cap.shape_uses(
        table(spark, root, "ec2_instance"), table(spark, root, "rds_db_instance"),
        table(spark, root, "elasticache_cluster"), table(spark, root, "eks_node_group"),
    )
    return cap.unknown_shapes(uses, table(spark, root, "instance_shapes"))


def fleet_capacity_totals_job(spark: SparkSession, root: str) -> DataFrame:
    """Total vCPU and memory per resource kind."""
    return rep.fleet_capacity_totals(
        table(spark, root, "ec2_instance"), table(spark, root, "rds_db_instance"),
        table(spark, root, "elasticache_cluster"), table(spark, root, "instance_shapes"),
    )


def db_capacity_by_engine_job(spark: SparkSession, root: str) -> DataFrame:
    """Database instances, accounts, allocated GiB, vCPU and memory per engine and version."""
    return rep.db_capacity_by_engine(table(spark, root, "rds_db_instance"), table(spark, root, "instance_shapes"))


def cache_capacity_by_engine_job(spark: SparkSession, root: str) -> DataFrame:
    """Cache clusters, accounts, nodes and node-weighted vCPU and memory per engine and version."""
    return rep.cache_capacity_by_engine(table(spark, root, "elasticache_cluster"), table(spark, root, "instance_shapes"))


def instance_storage_report_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Attached storage, vCPU and memory per group of alike instances, with a TOTAL row.

    Sorted by title with TOTAL last; written as a CSV dataset to ``out`` when given.
    """
    report = rep.instance_storage_report(
        table(spark, root, "ec2_instance"), table(spark, root, "ebs_volume"), table(spark, root, "instance_shapes")
    )
    return publish(report, out)


def compute_capacity_report_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every instance with catalog vCPU and memory, plus a TOTAL row; written to ``out`` when given."""
    report = rep.compute_capacity_report(table(spark, root, "ec2_instance"), table(spark, root, "instance_shapes"))
    return publish(report, out)


def db_capacity_report_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every database instance with catalog vCPU and memory, plus a TOTAL row; written to ``out`` when given."""
    report = rep.db_capacity_report(table(spark, root, "rds_db_instance"), table(spark, root, "instance_shapes"))
    return publish(report, out)


def cache_capacity_report_job(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Every cache cluster with catalog vCPU and memory, plus a TOTAL row; written to ``out`` when given."""
    report = rep.cache_capacity_report(table(spark, root, "elasticache_cluster"), table(spark, root, "instance_shapes"))
    return publish(report, out)


# Parsed shapes, stated independently: units mean first digit run / first digits-and-dots run.
SHAPES_CTE = """
shapes AS (
  SELECT api_name AS instance_type, catalog,
    CASE WHEN catalog IN ('compute', 'cache')
         THEN CAST(TRY_CAST(regexp_extract(vcpus, '([0-9]+)', 1) AS DECIMAL(38,6)) AS DOUBLE)
         ELSE CAST(TRY_CAST(vcpus AS DECIMAL(38,6)) AS DOUBLE) END AS vcpu,
    CASE WHEN catalog IN ('compute', 'cache')
         THEN CAST(TRY_CAST(regexp_extract(memory, '([0-9.]+)', 1) AS DECIMAL(38,6)) AS DOUBLE)
         ELSE CAST(TRY_CAST(memory AS DECIMAL(38,6)) AS DOUBLE) END AS memory_gb
  FROM instance_shapes)
"""

# Attachment pairs stated as a containment test on the parsed id list.
PAIRS_CTE = """
inst AS (SELECT DISTINCT * FROM ec2_instance),
vols AS (SELECT DISTINCT * FROM ebs_volume),
pairs AS (
  SELECT i.instance_id, v.volume_id, v.size
  FROM inst i JOIN vols v
    ON list_contains(json_extract_string(v.attachments, '$[*].InstanceId'), i.instance_id))
"""

SHAPE_CATALOG_SQL = f"WITH {SHAPES_CTE} SELECT * FROM shapes"

ATTACHED_VOLUME_EDGES_SQL = f"""
WITH {PAIRS_CTE}
SELECT instance_id, volume_id, size FROM pairs
UNION ALL
SELECT instance_id, NULL, NULL FROM inst WHERE instance_id NOT IN (SELECT instance_id FROM pairs)
"""

STORAGE_PER_INSTANCE_SQL = f"""
WITH {PAIRS_CTE}
SELECT i.instance_id, i.account_id, i.region, i.instance_state,
       count(p.volume_id) AS volumes, CAST(coalesce(sum(p.size), 0) AS BIGINT) AS total_volume_size_gb
FROM inst i LEFT JOIN pairs p ON p.instance_id = i.instance_id
GROUP BY ALL
"""

UNATTACHED_VOLUMES_SQL = f"""
WITH {PAIRS_CTE}
SELECT volume_id, size, volume_type, state, account_id, region,
       CASE WHEN coalesce(len(list_filter(json_extract_string(attachments, '$[*].InstanceId'), lambda x: x IS NOT NULL)), 0) = 0
            THEN 'no_attachment' ELSE 'instance_absent' END AS reason
FROM vols WHERE volume_id NOT IN (SELECT volume_id FROM pairs)
"""

UNATTACHED_VOLUME_COST_SQL = f"""
WITH {PAIRS_CTE},
un AS (
  SELECT account_id, region, volume_type, count(*) AS volumes, CAST(sum(size) AS BIGINT) AS size_gb
  FROM vols WHERE volume_id NOT IN (SELECT volume_id FROM pairs) GROUP BY ALL),
billed AS (
  SELECT account_id, region, period_start,
         CASE regexp_extract(usage_type, 'VolumeUsage(\\.[A-Za-z0-9]+)?$', 1)
           WHEN '' THEN 'standard' WHEN '.piops' THEN 'io1'
           ELSE substr(regexp_extract(usage_type, 'VolumeUsage(\\.[A-Za-z0-9]+)?$', 1), 2) END AS volume_type,
         sum(usage_quantity_amount) AS gb_months,
         sum(unblended_cost_amount) FILTER (WHERE unblended_cost_unit = 'USD') AS usd
  FROM cost_by_service_usage_type_monthly
  WHERE usage_quantity_unit = 'GB-Mo' AND regexp_matches(usage_type, 'VolumeUsage(\\.[A-Za-z0-9]+)?$')
  GROUP BY ALL),
rates AS (
  SELECT account_id, region, volume_type, max(period_start) AS rate_month,
         arg_max(usd / gb_months, period_start) AS usd_per_gb_month
  FROM billed WHERE gb_months > 0 AND usd > 0 GROUP BY ALL)
SELECT u.account_id, u.region, u.volume_type, u.volumes, u.size_gb, r.rate_month, r.usd_per_gb_month,
       u.size_gb * r.usd_per_gb_month AS monthly_cost
FROM un u LEFT JOIN rates r
  ON r.account_id = u.account_id AND r.region = u.region AND r.volume_type = u.volume_type
"""

VOLUME_STORAGE_BY_ACCOUNT_REGION_SQL = f"""
WITH {PAIRS_CTE}
SELECT account_id, region, count(*) AS volumes, CAST(sum(size) AS BIGINT) AS size_gb,
       CAST(coalesce(sum(size) FILTER (WHERE volume_id IN (SELECT volume_id FROM pairs)), 0) AS BIGINT) AS attached_gb,
       CAST(sum(size) - coalesce(sum(size) FILTER (WHERE volume_id IN (SELECT volume_id FROM pairs)), 0) AS BIGINT) AS unattached_gb
FROM vols GROUP BY account_id, region
"""

VOLUME_ENCRYPTION_SUMMARY_SQL = """
SELECT account_id, region, volume_type, count(*) AS volumes, CAST(coalesce(sum(size), 0) AS BIGINT) AS size_gb,
       count(*) FILTER (WHERE encrypted) AS encrypted_volumes,
       CAST(coalesce(sum(size) FILTER (WHERE encrypted), 0) AS BIGINT) AS encrypted_gb,
       count(*) FILTER (WHERE NOT encrypted) AS unencrypted_volumes,
       CAST(coalesce(sum(size) FILTER (WHERE NOT encrypted), 0) AS BIGINT) AS unencrypted_gb,
       count(*) FILTER (WHERE encrypted IS NULL) AS unknown_volumes,
       CASE WHEN coalesce(sum(size), 0) > 0
            THEN CAST(coalesce(sum(size) FILTER (WHERE encrypted), 0) AS DOUBLE) / sum(size) END AS encrypted_share
FROM (SELECT DISTINCT volume_id, size, volume_type, encrypted, account_id, region FROM ebs_volume)
GROUP BY account_id, region, volume_type
"""

CAPACITY_BY_ACCOUNT_REGION_SQL = f"""
WITH {SHAPES_CTE}, inst AS (SELECT DISTINCT * FROM ec2_instance)
SELECT i.account_id, i.region, count(*) AS instances,
       count(*) FILTER (WHERE i.instance_state = 'running') AS running,
       count(*) FILTER (WHERE s.vcpu IS NULL) AS unknown_shape,
       sum(s.vcpu) AS vcpu, sum(s.memory_gb) AS memory_gb
FROM inst i LEFT JOIN (SELECT * FROM shapes WHERE catalog = 'compute') s ON s.instance_type = i.instance_type
GROUP BY i.account_id, i.region
"""

INSTANCE_STATE_SUMMARY_SQL = """
SELECT account_id, region, instance_state, count(*) AS instances, count(DISTINCT instance_type) AS types
FROM (SELECT DISTINCT * FROM ec2_instance) GROUP BY ALL
"""

NODE_GROUP_SHAPES_SQL = f"""
WITH {SHAPES_CTE}
SELECT g.arn, g.cluster_name, g.nodegroup_name, t.instance_type,
       TRY_CAST(json_extract_string(g.scaling_config, '$.DesiredSize') AS BIGINT) AS desired_size,
       s.vcpu, s.memory_gb
FROM eks_node_group g,
     LATERAL (SELECT unnest(json_extract_string(g.instance_types, '$[*]')) AS instance_type) t
LEFT JOIN (SELECT * FROM shapes WHERE catalog = 'compute') s ON s.instance_type = t.instance_type
"""

UNKNOWN_SHAPES_SQL = """
WITH uses AS (
  SELECT 'instance' AS source, 'compute' AS catalog, instance_type AS shape, account_id FROM (SELECT DISTINCT * FROM ec2_instance)
  UNION ALL SELECT 'database', 'database', class, account_id FROM rds_db_instance
  UNION ALL SELECT 'cache', 'cache', cache_node_type, account_id FROM elasticache_cluster
  UNION ALL SELECT 'node_group', 'compute', t.shape, g.account_id
    FROM eks_node_group g, LATERAL (SELECT unnest(json_extract_string(g.instance_types, '$[*]')) AS shape) t)
SELECT source, shape, count(*) AS uses, count(DISTINCT account_id) AS accounts
FROM uses u
WHERE shape IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM instance_shapes s WHERE s.catalog = u.catalog AND s.api_name = u.shape)
GROUP BY source, shape
"""

FLEET_CAPACITY_TOTALS_SQL = f"""
WITH {SHAPES_CTE},
r AS (
  SELECT 'instance' AS kind, instance_type AS shape, 'compute' AS catalog FROM (SELECT DISTINCT * FROM ec2_instance)
  UNION ALL SELECT 'database', class, 'database' FROM rds_db_instance
  UNION ALL SELECT 'cache', cache_node_type, 'cache' FROM elasticache_cluster)
SELECT r.kind, count(*) AS resources, count(s.instance_type) AS matched,
       sum(s.vcpu) AS vcpu, sum(s.memory_gb) AS memory_gb
FROM r LEFT JOIN shapes s ON s.instance_type = r.shape AND s.catalog = r.catalog
GROUP BY r.kind
"""

DB_CAPACITY_BY_ENGINE_SQL = f"""
WITH {SHAPES_CTE}
SELECT d.engine, d.engine_version, count(*) AS instances, count(DISTINCT d.account_id) AS accounts,
       CAST(sum(d.allocated_storage) AS BIGINT) AS allocated_storage_gib,
       count(*) FILTER (WHERE s.vcpu IS NULL) AS unknown_class, sum(s.vcpu) AS vcpu, sum(s.memory_gb) AS memory_gb
FROM rds_db_instance d LEFT JOIN (SELECT * FROM shapes WHERE catalog = 'database') s ON s.instance_type = d.class
GROUP BY d.engine, d.engine_version
"""

CACHE_CAPACITY_BY_ENGINE_SQL = f"""
WITH {SHAPES_CTE}
SELECT c.engine, c.engine_version, count(*) AS clusters, count(DISTINCT c.account_id) AS accounts,
       CAST(sum(c.num_cache_nodes) AS BIGINT) AS nodes, count(*) FILTER (WHERE s.vcpu IS NULL) AS unknown_node_type,
       sum(s.vcpu * c.num_cache_nodes) AS vcpu, sum(s.memory_gb * c.num_cache_nodes) AS memory_gb
FROM elasticache_cluster c LEFT JOIN (SELECT * FROM shapes WHERE catalog = 'cache') s ON s.instance_type = c.cache_node_type
GROUP BY c.engine, c.engine_version
"""

COMPUTE_CAPACITY_REPORT_SQL = f"""
WITH {SHAPES_CTE},
d AS (
  SELECT i.region, i.placement_availability_zone AS az, i.title, i.architecture, i.platform, i.platform_details,
         i.instance_id, i.instance_state, i.instance_type, s.vcpu, s.memory_gb, i.cpu_options_core_count,
         i.cpu_options_threads_per_core, i.root_device_type, i.block_device_mappings, i.hypervisor, i.tags,
         i.virtualization_type, i.account_id, i.key_name, i.sp_connection_name AS profile_discovery
  FROM (SELECT DISTINCT * FROM ec2_instance) i
  LEFT JOIN (SELECT * FROM shapes WHERE catalog = 'compute') s ON s.instance_type = i.instance_type)
SELECT * FROM d
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'TOTAL', sum(vcpu), sum(memory_gb),
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM d
"""

DB_CAPACITY_REPORT_SQL = f"""
WITH {SHAPES_CTE},
d AS (
  SELECT r.region, r.availability_zone, r.title, r.db_cluster_identifier, r.db_name, r.db_instance_identifier,
         r.status, r.class AS instance_type, s.vcpu, s.memory_gb, r.allocated_storage AS allocated_storage_gib,
         r.storage_type, r.iops, r.engine, r.engine_version, r.license_model, r.backup_retention_period,
         r.account_id, r.sp_connection_name AS profile_discovery
  FROM rds_db_instance r
  LEFT JOIN (SELECT * FROM shapes WHERE catalog = 'database') s ON s.instance_type = r.class)
SELECT * FROM d
UNION ALL
SELECT NULL, NULL, NULL, NULL, NULL, NULL, NULL, 'TOTAL', sum(vcpu), sum(memory_gb),
       NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL, NULL FROM d
"""

CACHE_CAPACITY_REPORT_SQL = f"""
WITH {SHAPES_CTE},
d AS (
  SELECT c.region, c.preferred_availability_zone, c.title, c.num_cache_nodes, c.cache_node_type AS instance_type,
         s.vcpu, s.memory_gb, c.engine, c.engine_version, c.account_id, c.sp_connection_name AS profile_discovery
  FROM elasticache_cluster c
  LEFT JOIN (SELECT * FROM shapes WHERE catalog = 'cache') s ON s.instance_type = c.cache_node_type)
SELECT * FROM d
UNION ALL
SELECT NULL, NULL, NULL, NULL, 'TOTAL', sum(vcpu), sum(memory_gb), NULL, NULL, NULL, NULL FROM d
"""

INSTANCE_STORAGE_REPORT_SQL = f"""
WITH {SHAPES_CTE}, {PAIRS_CTE},
per AS (SELECT instance_id, sum(size) AS size FROM pairs GROUP BY instance_id),
g AS (
  SELECT i.title, i.instance_type, i.platform_details AS operating_system, i.instance_state,
         to_json(map_from_entries(list_sort(map_entries(CAST(json(i.tags) AS MAP(VARCHAR, VARCHAR)))))) AS tags,
         CAST(sum(coalesce(p.size, 0)) AS BIGINT) AS total_volume_size_gb
  FROM inst i LEFT JOIN per p ON p.instance_id = i.instance_id
  GROUP BY ALL),
d AS (
  SELECT g.title, g.instance_type, s.vcpu, s.memory_gb, g.operating_system, g.total_volume_size_gb,
         g.instance_state, g.tags
  FROM g LEFT JOIN (SELECT * FROM shapes WHERE catalog = 'compute') s ON s.instance_type = g.instance_type)
SELECT * FROM d
UNION ALL
SELECT NULL, 'TOTAL', sum(vcpu), sum(memory_gb), NULL, NULL, NULL, NULL FROM d
"""

STOPPED_INSTANCE_STORAGE_SQL = f"""
WITH {PAIRS_CTE},
per AS (SELECT instance_id, count(*) AS volumes, sum(size) AS size FROM pairs GROUP BY instance_id)
SELECT i.account_id, i.region, count(*) AS stopped_instances,
       CAST(coalesce(sum(p.volumes), 0) AS BIGINT) AS volumes, CAST(coalesce(sum(p.size), 0) AS BIGINT) AS size_gb
FROM inst i LEFT JOIN per p ON p.instance_id = i.instance_id
WHERE i.instance_state = 'stopped'
GROUP BY i.account_id, i.region
"""
