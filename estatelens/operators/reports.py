"""End-to-end capacity reports: inventory rows enriched with catalog vCPU and memory, plus TOTAL.

Each report is one lazy plan: scan, de-duplicate, broadcast join to a checked shape catalog,
and a TOTAL row from a global aggregation of the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.operators.capacity import (
    capacity_totals,
    catalog_for,
    enrich_with_shapes,
    instance_storage,
    shape_lookups,
)
from estatelens.operators.common import append_total_row, decimal_sum, distinct_by_key, order_most_first
from estatelens.operators.inventory import cache_clusters, compute_instances, db_instances

TOTAL = "TOTAL"
CAPACITY = ["vcpu", "memory_gb"]


def sort_with_total_last(df: DataFrame, *keys: str) -> DataFrame:
    """Sorts by ``keys`` ascending with NULL last, and puts the TOTAL row after everything."""
    is_total = F.coalesce(F.col("instance_type") == TOTAL, F.lit(False)) & F.col("title").isNull()
    return df.orderBy(is_total.asc(), *[F.col(k).asc_nulls_last() for k in keys])


def sort_by_title(storage: DataFrame) -> DataFrame:
    """The storage report sorted by title ascending (NULL last), ties by the other keys, TOTAL last."""
    return sort_with_total_last(storage, "title", "instance_type", "operating_system", "instance_state", "tags")


def instance_storage_report(instances: DataFrame, volumes: DataFrame, shapes: DataFrame) -> DataFrame:
    """Attached storage, vCPU and memory per group of alike instances, with a fleet TOTAL row.

    Alike instances (same title, type, operating system, state and tags) merge into one row, so
    the TOTAL counts a scaling group's shape once; ``compute_capacity_report`` gives the true
    per-instance totals. Rows are sorted by title (NULL last) and TOTAL comes last.
    """
    storage = instance_storage(instances, volumes)
    enriched = enrich_with_shapes(storage, catalog_for(shapes, "compute"), "instance_type")
    report = append_total_row(enriched, "instance_type", CAPACITY, TOTAL)
    return sort_by_title(report)


def compute_capacity_report(instances: DataFrame, shapes: DataFrame) -> DataFrame:
    """Every distinct instance with catalog vCPU and memory, plus a TOTAL row over all of them."""
    enriched = enrich_with_shapes(compute_instances(instances), catalog_for(shapes, "compute"), "instance_type")
    return append_total_row(enriched, "instance_type", CAPACITY, TOTAL)


def db_capacity_report(databases: DataFrame, shapes: DataFrame) -> DataFrame:
    """Every database instance with vCPU and memory of its class, plus a TOTAL row."""
    enriched = enrich_with_shapes(db_instances(databases), catalog_for(shapes, "database"), "class")
    return append_total_row(enriched, "instance_type", CAPACITY, TOTAL)


def cache_capacity_report(caches: DataFrame, shapes: DataFrame) -> DataFrame:
    """Every cache cluster with vCPU and memory of its node type, plus a TOTAL row.

    Node counts multiply nothing: the figures are per node type, as the catalog gives them.
    """
    enriched = enrich_with_shapes(cache_clusters(caches), catalog_for(shapes, "cache"), "cache_node_type")
    return append_total_row(enriched, "instance_type", CAPACITY, TOTAL)


def fleet_capacity_totals(
    instances: DataFrame, databases: DataFrame, caches: DataFrame, shapes: DataFrame
) -> DataFrame:
    """Resources, matched resources, vCPU and memory per kind: instance, database and cache.

    The sums equal the TOTAL rows of the three capacity reports.
    """
    inst = distinct_by_key(instances.select("instance_id", "instance_type"), ["instance_id"])
    kinds = [
        ("instance", inst, "instance_type", "compute"),
        ("database", databases.select("class"), "class", "database"),
        ("cache", caches.select("cache_node_type"), "cache_node_type", "cache"),
    ]
    lookups = shape_lookups(shapes)
    out = None
    for kind, df, shape_col, catalog in kinds:
        lookup = lookups.get(catalog)
        if lookup is None:
            lookup = catalog_for(shapes, catalog)
        enriched = enrich_with_shapes(df, lookup, shape_col, flag="matched")
        row = capacity_totals(enriched).select(F.lit(kind).alias("kind"), "*")
        out = row if out is None else out.unionByName(row)
    return out


def db_capacity_by_engine(databases: DataFrame, shapes: DataFrame) -> DataFrame:
    """Database instances, accounts, allocated GiB, vCPU and memory per engine and version.

    Classes the database catalog lacks add no vCPU or memory and are counted in
    ``unknown_class``. Most instances first, ties by engine and version.
    """
    enriched = enrich_with_shapes(
        databases.select("engine", "engine_version", "class", "allocated_storage", "account_id"),
        catalog_for(shapes, "database"), "class",
    )
    per = enriched.groupBy("engine", "engine_version").agg(
        F.count(F.lit(1)).alias("instances"),
        F.count_distinct("account_id").alias("accounts"),
        F.sum("allocated_storage").cast("long").alias("allocated_storage_gib"),
        F.count(F.when(F.col("vcpu").isNull(), 1)).alias("unknown_class"),
        decimal_sum("vcpu").alias("vcpu"),
        decimal_sum("memory_gb").alias("memory_gb"),
    )
    return order_most_first(per, "instances", "engine", "engine_version")


def cache_capacity_by_engine(caches: DataFrame, shapes: DataFrame) -> DataFrame:
    """Cache clusters, accounts, nodes, vCPU and memory per engine and engine version.

    vCPU and memory are the node type's figures times the cluster's node count, so they size the
    whole cache estate. A node type the cache catalog lacks (or NULL) adds none and is counted in
    ``unknown_node_type``; a NULL node count adds no nodes and no capacity. Most clusters first,
    ties by engine and version.
    """
    enriched = enrich_with_shapes(
        caches.select("engine", "engine_version", "cache_node_type", "num_cache_nodes", "account_id"),
        catalog_for(shapes, "cache"), "cache_node_type",
    )
    nodes = F.col("num_cache_nodes").cast("decimal(20,0)")
    per = enriched.groupBy("engine", "engine_version").agg(
        F.count(F.lit(1)).alias("clusters"),
        F.count_distinct("account_id").alias("accounts"),
        F.sum("num_cache_nodes").cast("long").alias("nodes"),
        F.count(F.when(F.col("vcpu").isNull(), 1)).alias("unknown_node_type"),
        F.sum(F.col("vcpu").cast("decimal(28,6)") * nodes).cast("double").alias("vcpu"),
        F.sum(F.col("memory_gb").cast("decimal(28,6)") * nodes).cast("double").alias("memory_gb"),
    )
    return order_most_first(per, "clusters", "engine", "engine_version")
