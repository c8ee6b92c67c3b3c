"""Shape catalogs, attached storage and vCPU / memory capacity of the fleet.

Instances carry a shape name; a shape catalog gives each shape its vCPU and memory as raw
catalog text. Volumes name the instances they are attached to inside a JSON array. The
operators here turn both into exact, skew-tolerant joins and aggregations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.json import (
    attachment_instance_ids,
    canonical_json_object,
    explode_json_strings,
    json_field_text,
)
from estatelens.functions.numbers import coerce_number, extract_quantity
from estatelens.operators.common import BROADCAST_MAX_ROWS, checked_dimension, decimal_sum, distinct_by_key

# Catalogs whose vCPU and memory texts carry units ("4 vCPUs", "0.5 GiB"); the others hold plain numbers.
CATALOGS_WITH_UNITS = ("compute", "cache")


def shape_catalog(raw: DataFrame) -> DataFrame:
    """Parses the raw shape catalog into ``instance_type, catalog, vcpu, memory_gb``.

    With units, vCPU is the first run of digits and memory the first run of digits and dots;
    without, each is the whole text read as a number. Anything else is NULL. Prices are dropped.
    """
    units = F.col("catalog").isin(*CATALOGS_WITH_UNITS)
    return raw.select(
        F.col("api_name").alias("instance_type"),
        F.col("catalog"),
        F.when(units, extract_quantity("vcpus", integer=True)).otherwise(coerce_number("vcpus")).alias("vcpu"),
        F.when(units, extract_quantity("memory")).otherwise(coerce_number("memory")).alias("memory_gb"),
    )


def normalize_headers(df: DataFrame) -> DataFrame:
    """Column names trimmed and lower-cased, as catalog files spell their headers loosely."""
    return df.toDF(*[c.strip().lower() for c in df.columns])


def load_shape_catalog(raw: DataFrame, memory_col: str, has_units: bool) -> DataFrame:
    """A shape catalog read from a CSV with headers (``API Name``, ``vCPUs`` and a memory column).

    Returns ``instance_type, vcpu, memory_gb``. With units, vCPU is the first run of digits and
    memory the first run of digits and dots; without, the whole text read as a number.
    """
    df = normalize_headers(raw)
    mem = memory_col.strip().lower()
    if has_units:
        vcpu, memory = extract_quantity("vcpus", integer=True), extract_quantity(mem)
    else:
        vcpu, memory = coerce_number("vcpus"), coerce_number(mem)
    return df.select(F.col("api name").alias("instance_type"), vcpu.alias("vcpu"), memory.alias("memory_gb"))


def arrange_shape_columns(df: DataFrame, shape_col: str) -> DataFrame:
    """Renames the shape column ``instance_type`` and puts ``vcpu, memory_gb`` right after it."""
    rest = [c for c in df.columns if c not in ("vcpu", "memory_gb")]
    ordered = []
    for c in rest:
        if c == shape_col:
            ordered += [F.col(c).alias("instance_type"), F.col("vcpu"), F.col("memory_gb")]
        else:
            ordered.append(F.col(c))
    return df.select(*ordered)


def shape_lookups(shapes: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> dict[str, DataFrame]:
    """Parsed, checked lookups of every catalog of a raw shape table, from one small aggregation.

    A shape name repeated within a catalog would multiply the rows that join to it, so it is an
    error. A catalog of at most ``max_rows`` rows is marked for broadcast; a larger one joins by
    shuffle.
    """
    stats = shapes.groupBy("catalog").agg(
        F.count(F.lit(1)).alias("n"), F.count("api_name").alias("named"), F.count_distinct("api_name").alias("k")
    ).collect()
    lookups = {}
    for row in stats:
        if row["named"] != row["k"]:
            raise ValueError(f"catalog {row['catalog']!r} repeats shape names")
        dim = shape_catalog(shapes.filter(F.col("catalog") == row["catalog"])).drop("catalog")
        lookups[row["catalog"]] = F.broadcast(dim) if row["n"] <= max_rows else dim
    return lookups


def catalog_for(shapes: DataFrame, catalog: str) -> DataFrame:
    """The parsed rows of one catalog (``compute``, ``database`` or ``cache``) as a checked lookup.

    A catalog without rows gives an empty lookup, so every shape is unknown.
    """
    rows = shapes.filter(F.col("catalog") == catalog)
    lookup = shape_lookups(rows).get(catalog)
    if lookup is not None:
        return lookup
    return F.broadcast(shape_catalog(rows).drop("catalog"))


def enrich_with_shapes(df: DataFrame, catalog: DataFrame, shape_col: str, flag: str | None = None) -> DataFrame:
    """Adds ``vcpu, memory_gb`` from a parsed catalog by exact shape name.

    The shape column is renamed ``instance_type`` and followed by ``vcpu, memory_gb``; unknown and
    NULL shapes get NULL. A frame without ``shape_col`` is returned unchanged. With ``flag``, a
    boolean column of that name tells whether a catalog row matched.
    """
    if shape_col not in df.columns:
        return df
    dim = catalog.select(
        F.col("instance_type").alias("__shape"), "vcpu", "memory_gb",
        *([F.lit(True).alias(flag)] if flag else []),
    )
    joined = df.join(dim, df[shape_col] == dim["__shape"], "left").drop("__shape")
    if flag:
        joined = joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))
    return arrange_shape_columns(joined, shape_col)


def volume_instance_pairs(volumes: DataFrame) -> DataFrame:
    """Distinct ``instance_id, volume_id, size`` pairs named by the volumes' attachment arrays.

    A volume that lists an instance twice gives one pair; a volume on two instances gives two.
    Repeated volume rows give the same pairs and collapse here.
    """
    exploded = volumes.select(
        F.explode(attachment_instance_ids("attachments")).alias("instance_id"), "volume_id", "size"
    )
    return distinct_by_key(exploded, ["instance_id", "volume_id"])


def instance_ids(instances: DataFrame) -> DataFrame:
    """Distinct instance ids of the inventory."""
    return instances.select("instance_id").distinct()


def join_attached_volumes(instances: DataFrame, volumes: DataFrame) -> DataFrame:
    """Each distinct instance row with every volume attached to it (``volume_id, size``).

    A volume matches when any attachment's ``InstanceId`` equals the instance id; a pair matches
    once, a shared volume matches each of its instances, and an instance without volumes keeps
    one row with NULL volume columns. Written as an inner join plus an anti join rather than one
    outer join: an instance that owns a third of all volumes then only lengthens the probe side,
    which adaptive execution can split, and the anti join sees the volume side already reduced to
    distinct instance ids.
    """
    inst = instances.distinct()
    pairs = volume_instance_pairs(volumes)
    matched = pairs.join(inst, "instance_id", "inner")
    owners = pairs.select("instance_id").distinct()
    lonely = inst.join(owners, "instance_id", "left_anti").select(
        "*", F.lit(None).cast("string").alias("volume_id"), F.lit(None).cast("long").alias("size")
    )
    return matched.unionByName(lonely)


def attached_volume_edges(instances: DataFrame, volumes: DataFrame) -> DataFrame:
    """Edge table ``instance_id, volume_id, size``; instances without volumes keep one NULL edge."""
    return join_attached_volumes(instances.select("instance_id"), volumes).select("instance_id", "volume_id", "size")


def storage_by_instance(volumes: DataFrame) -> DataFrame:
    """``instance_id, volumes, total_volume_size_gb`` summed over distinct attached pairs.

    Aggregated before any join, so a hot instance is combined map-side into one row per task.
    """
    return volume_instance_pairs(volumes).groupBy("instance_id").agg(
        F.count(F.lit(1)).alias("volumes"), F.sum("size").alias("total_volume_size_gb")
    )


def storage_per_instance(instances: DataFrame, volumes: DataFrame) -> DataFrame:
    """Attached volume count and GiB per individual instance; 0 and 0 when it has none."""
    inst = distinct_by_key(
        instances.select("instance_id", "account_id", "region", "instance_state"), ["instance_id"]
    )
    per = storage_by_instance(volumes)
    return inst.join(per, "instance_id", "left").select(
        "instance_id", "account_id", "region", "instance_state",
        F.coalesce(F.col("volumes"), F.lit(0)).cast("long").alias("volumes"),
        F.coalesce(F.col("total_volume_size_gb"), F.lit(0)).cast("long").alias("total_volume_size_gb"),
    )


def instance_storage(instances: DataFrame, volumes: DataFrame) -> DataFrame:
    """Attached GiB per group of alike instances.

    Instances that agree on title, type, operating system (``platform_details``), state and tags
    form one group; tags compare as JSON objects, so key order and spacing do not matter, while
    NULL and ``{}`` stay apart. ``instance_id`` is not a key: alike instances of a scaling group
    merge into one row. Output columns: ``title, instance_type, operating_system,
    total_volume_size_gb, instance_state, tags`` (tags as compact JSON with sorted keys).
    """
    inst = distinct_by_key(
        instances.select(
            "instance_id", "title", "instance_type", "platform_details", "instance_state", "tags"
        ),
        ["instance_id"],
    )
    per = storage_by_instance(volumes).select("instance_id", "total_volume_size_gb")
    keyed = inst.join(per, "instance_id", "left").select(
        "title", "instance_type", F.col("platform_details").alias("operating_system"),
        "instance_state", canonical_json_object("tags").alias("tags"),
        F.coalesce(F.col("total_volume_size_gb"), F.lit(0)).alias("size"),
    )
    grouped = keyed.groupBy("title", "instance_type", "operating_system", "instance_state", "tags").agg(
        F.sum("size").cast("long").alias("total_volume_size_gb")
    )
    return grouped.select(
        "title", "instance_type", "operating_system", "total_volume_size_gb", "instance_state", "tags"
    )


def stopped_instance_storage(instances: DataFrame, volumes: DataFrame) -> DataFrame:
    """Volumes and GiB attached to stopped instances, per account and region of the instances.

    Storage of a stopped machine is still paid for; this finds it. A volume shared by two
    stopped instances counts once per instance, as attached storage does everywhere else.
    """
    stopped = distinct_by_key(
        instances.filter(F.col("instance_state") == "stopped").select("instance_id", "account_id", "region"),
        ["instance_id"],
    )
    per = storage_by_instance(volumes)
    joined = stopped.join(per, "instance_id", "left")
    return joined.groupBy("account_id", "region").agg(
        F.count(F.lit(1)).alias("stopped_instances"),
        F.coalesce(F.sum("volumes"), F.lit(0)).cast("long").alias("volumes"),
        F.coalesce(F.sum("total_volume_size_gb"), F.lit(0)).cast("long").alias("size_gb"),
    )


def attached_volume_ids(instances: DataFrame, volumes: DataFrame) -> DataFrame:
    """Distinct ids of volumes attached to at least one instance of the inventory."""
    pairs = volume_instance_pairs(volumes).select("instance_id", "volume_id")
    return pairs.join(instance_ids(instances), "instance_id", "left_semi").select("volume_id").distinct()


def unattached_volumes(volumes: DataFrame, instances: DataFrame) -> DataFrame:
    """Volumes attached to no instance of the inventory, with the reason.

    ``no_attachment``: the array is NULL, empty or has no ``InstanceId`` key; ``instance_absent``:
    it names only instances missing from the inventory. Only that reason is shuffled, not the
    attachment text.
    """
    reason = F.when(F.size(attachment_instance_ids("attachments")) == 0, "no_attachment").otherwise("instance_absent")
    vols = distinct_by_key(
        volumes.select("volume_id", "size", "volume_type", "state", "account_id", "region", reason.alias("reason")),
        ["volume_id"],
    )
    attached = attached_volume_ids(instances, volumes)
    return vols.join(attached, "volume_id", "left_anti")


def unattached_volume_sizes(volumes: DataFrame, instances: DataFrame) -> DataFrame:
    """``volume_id, size, volume_type, account_id, region`` of each volume attached to no instance.

    The narrow form of ``unattached_volumes`` for roll-ups: no attachment text is shuffled.
    """
    vols = distinct_by_key(
        volumes.select("volume_id", "size", "volume_type", "account_id", "region"), ["volume_id"]
    )
    return vols.join(attached_volume_ids(instances, volumes), "volume_id", "left_anti")


def volume_storage_by_account_region(volumes: DataFrame, instances: DataFrame) -> DataFrame:
    """Volume count and GiB per account and region, split into attached and unattached GiB."""
    vols = distinct_by_key(volumes.select("volume_id", "size", "account_id", "region"), ["volume_id"])
    attached = attached_volume_ids(instances, volumes).withColumn("__attached", F.lit(True))
    flagged = vols.join(attached, "volume_id", "left")
    out = flagged.groupBy("account_id", "region").agg(
        F.count(F.lit(1)).alias("volumes"),
        F.sum("size").cast("long").alias("size_gb"),
        F.coalesce(F.sum(F.when(F.col("__attached"), F.col("size"))), F.lit(0)).cast("long").alias("attached_gb"),
    )
    return out.select(
        "account_id", "region", "volumes", "size_gb", "attached_gb",
        (F.col("size_gb") - F.col("attached_gb")).alias("unattached_gb"),
    )


def volume_encryption_summary(volumes: DataFrame) -> DataFrame:
    """Volumes and GiB per account, region and volume type, split by encryption at rest.

    Unencrypted storage is what a security review or a migration has to re-key first. A volume
    whose flag was not landed counts as ``unknown_volumes`` and on neither side; the share is
    the encrypted part of the group's GiB, NULL when the group holds no GiB.
    """
    vols = distinct_by_key(
        volumes.select("volume_id", "size", "volume_type", "encrypted", "account_id", "region"), ["volume_id"]
    )
    enc = F.col("encrypted")
    out = vols.groupBy("account_id", "region", "volume_type").agg(
        F.count(F.lit(1)).alias("volumes"),
        F.coalesce(F.sum("size"), F.lit(0)).cast("long").alias("size_gb"),
        F.count(F.when(enc, 1)).alias("encrypted_volumes"),
        F.coalesce(F.sum(F.when(enc, F.col("size"))), F.lit(0)).cast("long").alias("encrypted_gb"),
        F.count(F.when(~enc, 1)).alias("unencrypted_volumes"),
        F.coalesce(F.sum(F.when(~enc, F.col("size"))), F.lit(0)).cast("long").alias("unencrypted_gb"),
        F.count(F.when(enc.isNull(), 1)).alias("unknown_volumes"),
    )
    share = F.when(F.col("size_gb") > 0, F.col("encrypted_gb") / F.col("size_gb"))
    return out.withColumn("encrypted_share", share)


def capacity_by_account_region(instances: DataFrame, compute: DataFrame) -> DataFrame:
    """Instance count, running count, unknown shapes, vCPU and memory per account and region."""
    inst = distinct_by_key(
        instances.select("instance_id", "account_id", "region", "instance_state", "instance_type"),
        ["instance_id"],
    )
    enriched = enrich_with_shapes(inst, compute, "instance_type")
    return enriched.groupBy("account_id", "region").agg(
        F.count(F.lit(1)).alias("instances"),
        F.count(F.when(F.col("instance_state") == "running", 1)).alias("running"),
        F.count(F.when(F.col("vcpu").isNull(), 1)).alias("unknown_shape"),
        decimal_sum("vcpu").alias("vcpu"),
        decimal_sum("memory_gb").alias("memory_gb"),
    )


def instance_state_summary(instances: DataFrame) -> DataFrame:
    """Instances and distinct instance types per account, region and state."""
    inst = distinct_by_key(
        instances.select("instance_id", "account_id", "region", "instance_state", "instance_type"),
        ["instance_id"],
    )
    return inst.groupBy("account_id", "region", "instance_state").agg(
        F.count(F.lit(1)).alias("instances"), F.count_distinct("instance_type").alias("types")
    )


def node_group_types(node_groups: DataFrame) -> DataFrame:
    """One row per node group and element of its ``instance_types`` JSON array, repeats kept.

    A NULL or empty array gives no row. The element is in column ``instance_type``.
    """
    return node_groups.withColumn("instance_type", explode_json_strings("instance_types"))


def node_group_shapes(node_groups: DataFrame, compute: DataFrame) -> DataFrame:
    """Node group instance types with desired size and the compute catalog's vCPU and memory."""
    rows = node_group_types(node_groups).select(
        "arn", "cluster_name", "nodegroup_name", "instance_type",
        json_field_text("scaling_config", "DesiredSize").try_cast("long").alias("desired_size"),
    )
    enriched = enrich_with_shapes(rows, compute, "instance_type")
    return enriched.select(
        "arn", "cluster_name", "nodegroup_name", "instance_type", "desired_size", "vcpu", "memory_gb"
    )


def shape_uses(
    instances: DataFrame, databases: DataFrame, caches: DataFrame, node_groups: DataFrame
) -> DataFrame:
    """Every shape name used by the fleet: ``source, catalog, shape, account_id``, NULL names left out."""
    inst = distinct_by_key(instances.select("instance_id", "instance_type", "account_id"), ["instance_id"])
    parts = [
        inst.select(F.lit("instance").alias("source"), F.lit("compute").alias("catalog"),
                    F.col("instance_type").alias("shape"), "account_id"),
        databases.select(F.lit("database").alias("source"), F.lit("database").alias("catalog"),
                         F.col("class").alias("shape"), "account_id"),
        caches.select(F.lit("cache").alias("source"), F.lit("cache").alias("catalog"),
                      F.col("cache_node_type").alias("shape"), "account_id"),
        node_group_types(node_groups).select(F.lit("node_group").alias("source"), F.lit("compute").alias("catalog"),
                                             F.col("instance_type").alias("shape"), "account_id"),
    ]
    uses = parts[0]
    for p in parts[1:]:
        uses = uses.unionByName(p)
    return uses.filter(F.col("shape").isNotNull())


def unknown_shapes(uses: DataFrame, shapes: DataFrame) -> DataFrame:
    """Shapes that their catalog lacks: ``source, shape, uses, accounts``."""
    known = shapes.select("catalog", F.col("api_name").alias("shape"))
    missing = uses.join(known, ["catalog", "shape"], "left_anti")
    return missing.groupBy("source", "shape").agg(
        F.count(F.lit(1)).alias("uses"), F.count_distinct("account_id").alias("accounts")
    )


def capacity_totals(enriched: DataFrame, flag: str = "matched") -> DataFrame:
    """Resource count, matched count and summed vCPU and memory of an enriched frame (NULL when none)."""
    return enriched.agg(
        F.count(F.lit(1)).alias("resources"),
        F.count(F.when(F.col(flag), 1)).alias("matched"),
        decimal_sum("vcpu").alias("vcpu"),
        decimal_sum("memory_gb").alias("memory_gb"),
    )
