"""Declared schemas of the landed snapshot tables.

Landed tables are always read under these schemas, never inferred: account ids stay text with
their leading zeros, JSON stays text until an operator parses the keys it needs, and times are
UTC instants.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
D = T.DoubleType()
B = T.BooleanType()
TS = T.TimestampType()


def struct_schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    """A schema of nullable fields from ``(name, type)`` pairs."""
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COMMON = (("sp_connection_name", S), ("region", S), ("account_id", S))

# Measures of the monthly cost facts, in their published order.
COST_MEASURES = (
    "usage_quantity",
    "net_unblended_cost",
    "net_amortized_cost",
    "blended_cost",
    "unblended_cost",
    "amortized_cost",
    "normalized_usage",
)

JOB_FIELDS = (
    ("Name", S),
    ("Description", S),
    ("Role", S),
    ("CreatedOn", S),
    ("LastModifiedOn", S),
    ("GlueVersion", S),
    ("PythonVersion", S),
    ("MaxConcurrentRuns", L),
    ("WorkerType", S),
    ("NumberOfWorkers", L),
    ("MaxRetries", L),
    ("Timeout", L),
    ("JobMode", S),
    ("ExecutionClass", S),
    ("JobBookmarkOption", S),
)
JOB_STRUCT = struct_schema(*JOB_FIELDS)

SCHEMAS: dict[str, T.StructType] = {
    "instance_shapes": struct_schema(
        ("api_name", S), ("catalog", S), ("name", S), ("vcpus", S), ("memory", S),
        ("network_performance", S), ("price", S),
    ),
    "connections": struct_schema(
        ("connection", S), ("profile", S), ("account_id", S), ("regions", T.ArrayType(S)),
    ),
    "ec2_instance": struct_schema(
        ("instance_id", S), ("title", S), ("instance_type", S), ("instance_state", S),
        ("placement_availability_zone", S), ("architecture", S), ("platform", S),
        ("platform_details", S), ("cpu_options_core_count", L), ("cpu_options_threads_per_core", L),
        ("root_device_type", S), ("block_device_mappings", S), ("hypervisor", S), ("tags", S),
        ("virtualization_type", S), ("key_name", S), *COMMON,
    ),
    "ebs_volume": struct_schema(
        ("volume_id", S), ("size", L), ("volume_type", S), ("state", S), ("encrypted", B),
        ("attachments", S), *COMMON,
    ),
    "rds_db_instance": struct_schema(
        ("db_instance_identifier", S), ("title", S), ("availability_zone", S),
        ("db_cluster_identifier", S), ("db_name", S), ("status", S), ("class", S),
        ("allocated_storage", L), ("storage_type", S), ("iops", L), ("engine", S),
        ("engine_version", S), ("license_model", S), ("backup_retention_period", L), *COMMON,
    ),
    "elasticache_cluster": struct_schema(
        ("cache_cluster_id", S), ("title", S), ("preferred_availability_zone", S),
        ("num_cache_nodes", L), ("cache_node_type", S), ("engine", S), ("engine_version", S),
        ("cache_cluster_status", S), *COMMON,
    ),
    "eks_node_group": struct_schema(
        ("arn", S), ("title", S), ("status", S), ("cluster_name", S), ("nodegroup_name", S),
        ("scaling_config", S), ("ami_type", S), ("capacity_type", S), ("release_version", S),
        ("version", S), ("instance_types", S), ("disk_size", L), *COMMON,
    ),
    "cost_by_service_usage_type_monthly": struct_schema(
        ("account_id", S), ("sp_connection_name", S), ("region", S), ("service", S),
        ("usage_type", S), ("estimated", B), ("period_start", TS), ("period_end", TS),
        *[(f"{m}_{part}", D if part == "amount" else S) for m in COST_MEASURES for part in ("amount", "unit")],
    ),
    "s3_bucket": struct_schema(
        ("title", S), ("sp_connection_name", S), ("account_id", S), ("region", S),
        ("location_constraint", S), ("creation_date", TS), ("versioning_enabled", B),
    ),
    "bucket_metric_points": struct_schema(
        ("sp_connection_name", S), ("region", S), ("namespace", S), ("metric_name", S),
        ("bucket_name", S), ("storage_type", S), ("ts", TS), ("value", D),
    ),
    "job_pages": struct_schema(
        ("profile", S), ("region", S), ("jobs", T.ArrayType(JOB_STRUCT)), ("next_token", S),
    ),
    "efs_file_system": struct_schema(
        ("file_system_id", S), ("title", S), ("number_of_mount_targets", L), ("performance_mode", S),
        ("throughput_mode", S), ("size_in_bytes", S), *COMMON,
    ),
    "collection_attempt": struct_schema(
        ("attempt_id", S), ("table_name", S), ("sp_connection_name", S), ("exit_code", L),
        ("error_output", S), ("row_count", L),
    ),
    "query_execution": struct_schema(
        ("id", S), ("workgroup", S), ("database", S), ("statement_type", S),
        ("submission_date_time", TS), ("query", S), *COMMON,
    ),
}

# Tables that the bulk export knows how to read under a declared schema.
INVENTORY_TABLES = tuple(SCHEMAS)

# Landed API responses, one JSON document per line, each tagged with the profile and region (and
# workgroup for execution listings) it was collected for.
NAME_STRUCT = struct_schema(("Name", S))
API_SCHEMAS: dict[str, T.StructType] = {
    "workgroup_pages": struct_schema(
        ("profile", S), ("region", S), ("WorkGroups", T.ArrayType(NAME_STRUCT)), ("NextToken", S),
    ),
    "execution_id_pages": struct_schema(
        ("profile", S), ("region", S), ("workgroup", S), ("QueryExecutionIds", T.ArrayType(S)), ("NextToken", S),
    ),
    "execution_documents": struct_schema(
        ("profile", S), ("region", S), ("id", S),
        ("QueryExecution", struct_schema(
            ("Query", S), ("QueryExecutionContext", struct_schema(("Database", S))),
        )),
    ),
    "bucket_pages": struct_schema(("profile", S), ("Buckets", T.ArrayType(NAME_STRUCT))),
    "bucket_locations": struct_schema(("profile", S), ("bucket_name", S), ("location", S)),
}
