"""Collection scope: which connections, regions and workgroups a run covers."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.text import is_blank
from estatelens.operators.common import distinct_by_key

# Region used when a connection lists no region.
DEFAULT_SCOPE_REGION = "sa-east-1"

# Region wildcards a connection may list, and the regions each stands for.
REGION_WILDCARDS: dict[str, tuple[str, ...]] = {
    "us-east-*": ("us-east-1", "us-east-2"),
    "us-west-*": ("us-west-1", "us-west-2"),
    "ap-southeast-*": ("ap-southeast-1", "ap-southeast-2"),
    "eu-west-*": ("eu-west-1", "eu-west-2", "eu-west-3"),
    "ap-northeast-*": ("ap-northeast-1", "ap-northeast-2", "ap-northeast-3"),
    "eu-central-*": ("eu-central-1",),
    "sa-east-*": ("sa-east-1",),
}

# Workgroup assumed where a connection and region list none.
DEFAULT_WORKGROUP = "primary"


def expand_region_scope(
    connections: DataFrame,
    wildcards: Mapping[str, Sequence[str]] = REGION_WILDCARDS,
    default_region: str = DEFAULT_SCOPE_REGION,
) -> DataFrame:
    """One ``connection, profile, region`` row per connection and distinct region of its list.

    Connections without a profile are skipped; a NULL or empty list means ``default_region``;
    wildcards expand exactly (case-sensitive) and any other element passes through unchanged;
    NULL elements are ignored. The wildcard table is a literal map, so no join is needed.
    """
    pairs = [x for pattern, regions in wildcards.items() for x in (F.lit(pattern), F.array(*[F.lit(r) for r in regions]))]
    table = F.create_map(*pairs)
    listed = F.filter(F.coalesce(F.col("regions"), F.array().cast("array<string>")), lambda r: r.isNotNull())
    regions = F.when(F.size(listed) == 0, F.array(F.lit(default_region))).otherwise(listed)
    expanded = F.flatten(F.transform(regions, lambda r: F.coalesce(F.element_at(table, r), F.array(r))))
    scoped = connections.filter(~is_blank("profile")).select(
        "connection", "profile", F.explode(F.array_distinct(expanded)).alias("region")
    )
    return scoped.distinct()


def union_accounts(frames_by_connection: Mapping[str, DataFrame]) -> DataFrame:
    """One table over many accounts; each row keeps the name of the connection it came from.

    Frames may have different columns (accounts answer with different table versions); a column
    a frame lacks is NULL in its rows.
    """
    tagged = [df.withColumn("sp_connection_name", F.lit(name)) for name, df in frames_by_connection.items()]
    return _union_all(tagged)


def union_regions(frames_by_region: Mapping[str, DataFrame]) -> DataFrame:
    """Per-region results appended into one table, each row tagged with its region."""
    return _union_all([df.withColumn("region", F.lit(name)) for name, df in frames_by_region.items()])


def _union_all(frames: Sequence[DataFrame]) -> DataFrame:
    if not frames:
        raise ValueError("nothing to union")
    out = frames[0]
    for df in frames[1:]:
        out = out.unionByName(df, allowMissingColumns=True)
    return out


def restrict_to_scope(df: DataFrame, scope: DataFrame) -> DataFrame:
    """Rows whose connection and region are in scope (a semi join; rows are never repeated)."""
    keys = scope.select(F.col("connection").alias("sp_connection_name"), "region").distinct()
    return df.join(keys, ["sp_connection_name", "region"], "left_semi")


def instances_in_scope(instances: DataFrame, scope: DataFrame) -> DataFrame:
    """Instances of in-scope connections and regions, each once."""
    inst = distinct_by_key(
        instances.select("instance_id", "instance_type", "instance_state", "account_id", "region", "sp_connection_name"),
        ["instance_id"],
    )
    return restrict_to_scope(inst, scope).select(
        "instance_id", "instance_type", "instance_state", "account_id", "region",
        F.col("sp_connection_name").alias("profile_discovery"),
    )


def workgroups_with_default(scope: DataFrame, workgroups: DataFrame, default: str = DEFAULT_WORKGROUP) -> DataFrame:
    """Workgroups per scope row; a connection and region listing none gets ``default``.

    ``workgroups`` has ``sp_connection_name, region, workgroup``; rows outside the scope add nothing.
    """
    listed = workgroups.select(
        F.col("sp_connection_name").alias("connection"), "region", "workgroup"
    ).filter(~is_blank("workgroup")).distinct()
    joined = scope.select("connection", "region").join(listed, ["connection", "region"], "left")
    return joined.select("connection", "region", F.coalesce(F.col("workgroup"), F.lit(default)).alias("workgroup"))
