"""Curated inventory reports: fixed column lists over resource tables.

Each function is a projection with the report's published column names and order. None of
them filters or sorts; de-duplication of landed repeats is done where a report asks for it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.json import (
    explode_json_objects,
    explode_json_strings,
    json_array_size,
    json_field_text,
    json_string_array,
)
from estatelens.functions.time import parse_submission_time
from estatelens.operators.common import distinct_by_key
from estatelens.sources.schemas import COST_MEASURES


def profile_discovery():
    """The collecting connection, published as ``profile_discovery``."""
    return F.col("sp_connection_name").alias("profile_discovery")


COMPUTE_INSTANCE_COLUMNS = (
    "region", "az", "title", "architecture", "platform", "platform_details", "instance_id",
    "instance_state", "instance_type", "cpu_options_core_count", "cpu_options_threads_per_core",
    "root_device_type", "block_device_mappings", "hypervisor", "tags", "virtualization_type",
    "account_id", "key_name", "profile_discovery",
)


def compute_instances(df: DataFrame) -> DataFrame:
    """Nineteen columns per compute instance; the two JSON columns pass through as text.

    Landed repeats of an instance (same ``instance_id``) count once.
    """
    deduped = distinct_by_key(df, ["instance_id"])
    return deduped.select(
        "region", F.col("placement_availability_zone").alias("az"), "title", "architecture",
        "platform", "platform_details", "instance_id", "instance_state", "instance_type",
        "cpu_options_core_count", "cpu_options_threads_per_core", "root_device_type",
        "block_device_mappings", "hypervisor", "tags", "virtualization_type", "account_id",
        "key_name", profile_discovery(),
    )


def db_instances(df: DataFrame) -> DataFrame:
    """Seventeen lower-case columns per managed database instance."""
    return df.select(
        "region", "availability_zone", "title", "db_cluster_identifier", "db_name",
        "db_instance_identifier", "status", "class",
        F.col("allocated_storage").alias("allocated_storage_gib"), "storage_type", "iops", "engine",
        "engine_version", "license_model", "backup_retention_period", "account_id", profile_discovery(),
    )


def db_clusters(df: DataFrame) -> DataFrame:
    """Seven columns per database cluster; ``nodes`` is the length of its ``members`` JSON array."""
    return df.select(
        "region", "title", "status", "engine", json_array_size("members").alias("nodes"),
        "account_id", profile_discovery(),
    )


def cache_clusters(df: DataFrame) -> DataFrame:
    """Nine columns per in-memory cache cluster."""
    return df.select(
        "region", "preferred_availability_zone", "title", "num_cache_nodes", "cache_node_type",
        "engine", "engine_version", "account_id", profile_discovery(),
    )


ATTACHMENT = "struct<InstanceId:string,Device:string,State:string,AttachTime:string,DeleteOnTermination:boolean>"


def volume_attachments(df: DataFrame) -> DataFrame:
    """One row for each object of a volume's attachments, with all its fields; landed copies of a volume count once.

    Keys are case-sensitive, and one that is missing gives NULL. Objects that are equal are all kept.
    """
    volumes = df.select("volume_id", "attachments", "region", "account_id", profile_discovery()).distinct()
    objects = volumes.select("*", explode_json_objects("attachments", ATTACHMENT).alias("attached"))
    return objects.select(
        "volume_id",
        F.col("attached.InstanceId").alias("instance_id"),
        F.col("attached.Device").alias("device"),
        F.col("attached.State").alias("state"),
        parse_submission_time("attached.AttachTime").alias("attach_time"),
        F.col("attached.DeleteOnTermination").alias("delete_on_termination"),
        "region", "account_id", "profile_discovery",
    )


def file_systems(df: DataFrame) -> DataFrame:
    """Eleven columns per network file system, with bytes per storage tier as JSON text."""
    return df.select(
        "region", "title", "file_system_id", "number_of_mount_targets", "performance_mode",
        "throughput_mode",
        json_field_text("size_in_bytes", "ValueInArchive").alias("size_bytes_archive"),
        json_field_text("size_in_bytes", "ValueInIA").alias("size_bytes_ia"),
        json_field_text("size_in_bytes", "ValueInStandard").alias("size_bytes_standard"),
        "account_id", profile_discovery(),
    )


def node_groups(df: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Sixteen columns, one row per container node group and listed instance type.

    Scaling bounds are the JSON text of ``DesiredSize``, ``MaxSize`` and ``MinSize``. A NULL or
    empty ``instance_types`` gives no row unless ``keep_empty`` keeps one with a NULL type.
    """
    return df.select(
        "region", "title", "status", "cluster_name", "nodegroup_name",
        json_field_text("scaling_config", "DesiredSize").alias("scaling_desiredsize"),
        json_field_text("scaling_config", "MaxSize").alias("scaling_maxsize"),
        json_field_text("scaling_config", "MinSize").alias("scaling_minsize"),
        "ami_type", "capacity_type", "release_version", "version",
        (explode_json_strings("instance_types") if not keep_empty else F.explode_outer(json_string_array("instance_types"))).alias("instance_types"),
        "disk_size", "account_id", profile_discovery(),
    )


def load_balancers(df: DataFrame, lb_type: str | None = None) -> DataFrame:
    """Seven columns per load balancer; ``lb_type`` replaces ``type`` (classic ones have none)."""
    type_col = F.lit(lb_type).alias("type") if lb_type else F.col("type")
    return df.select("region", "arn", "title", "scheme", type_col, "account_id", profile_discovery())


def application_load_balancers(df: DataFrame) -> DataFrame:
    """Seven columns per application load balancer."""
    return load_balancers(df)


def network_load_balancers(df: DataFrame) -> DataFrame:
    """Seven columns per network load balancer."""
    return load_balancers(df)


def classic_load_balancers(df: DataFrame) -> DataFrame:
    """Seven columns per classic load balancer, ``type`` set to ``classic``."""
    return load_balancers(df, "classic")


def buckets(df: DataFrame) -> DataFrame:
    """Four columns per object-storage bucket; ``region`` is the inventory's region."""
    return df.select(profile_discovery(), "title", "region", "account_id")


def _measures() -> list:
    return [F.col(f"{m}_{p}") for m in COST_MEASURES for p in ("amount", "unit")]


def service_usage_costs(df: DataFrame) -> DataFrame:
    """Monthly cost per account, service and usage type with its seven amount and unit pairs."""
    return df.select(
        "account_id", profile_discovery(), "estimated", "period_start", "period_end", "region", "service",
        "usage_type", *_measures(),
    )


def cost_by_service_usage_monthly(df: DataFrame) -> DataFrame:
    """The monthly cost report per account, service and usage type (see ``service_usage_costs``)."""
    return service_usage_costs(df)


def cost_by_region_monthly(df: DataFrame) -> DataFrame:
    """Monthly cost per connection and region with the seven amount and unit pairs."""
    return df.select(profile_discovery(), "estimated", "period_start", "period_end", "region", *_measures())
