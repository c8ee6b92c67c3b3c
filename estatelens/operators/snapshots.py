"""Inventory snapshots over time: refreshing some regions of a stored one, and what changed between two."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens.functions.json import canonical_json_object
from estatelens.operators.scope import union_regions


def refresh_regions(collected: Mapping[str, DataFrame], path: str) -> None:
    """Replaces the collected regions of the inventory stored at ``path`` by what arrived for them.

    ``collected`` holds a frame for each region that was collected again, empty if nothing is there any
    more. The inventory has a folder for each region, and those of all other regions stay as they
    are. Applying the same collection again gives the same inventory.
    """
    rows = union_regions(collected)
    # A row of NULLs marks each collected region, so that one without resources is replaced as well.
    spark = rows.sparkSession
    marks = spark.createDataFrame([(region,) for region in collected], "region string")
    marked = rows.unionByName(marks, allowMissingColumns=True)
    regions = marked.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("region")
    regions.parquet(path)


def read_refreshed(spark: SparkSession, path: str, schema: T.StructType, key: str) -> DataFrame:
    """The inventory stored by ``refresh_regions``. ``key`` names a column that every resource has."""
    return spark.read.schema(schema).parquet(path).filter(F.col(key).isNotNull())


def inventory_changes(before: DataFrame, after: DataFrame, key: str, json_columns: Sequence[str] = ()) -> DataFrame:
    """What changed between two snapshots: ``change`` is ``added``, ``removed`` or ``changed``.

    Resources are matched by ``key``. A changed one has a row for each column that differs, with both values as text.
    NULL equals NULL alone. ``json_columns`` hold JSON objects, whose key order and spacing don't matter.
    Both snapshots have the same columns; repeated rows of a resource count once.
    """
    columns = [c for c in before.columns if c != key]

    def packed(df: DataFrame, name: str) -> DataFrame:
        return df.select(key, F.struct(*columns).alias(name)).distinct()

    def compared(side: str, column: str):
        value = F.col(f"{side}.{column}")
        return F.coalesce(canonical_json_object(value), value) if column in json_columns else value

    both = packed(before, "old").join(packed(after, "new"), key, "full_outer")
    text = "struct<column_name:string,old_value:string,new_value:string>"
    differing = [
        F.when(
            ~F.equal_null(compared("old", c), compared("new", c)),
            F.struct(F.lit(c), F.col(f"old.{c}").cast("string"), F.col(f"new.{c}").cast("string")).cast(text),
        )
        for c in columns
    ]
    one_sided = F.col("old").isNull() | F.col("new").isNull()
    fields = F.when(one_sided, F.array(F.lit(None).cast(text))).otherwise(F.array_compact(F.array(*differing)))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.select(key, change.alias("change"), F.explode(fields).alias("field")).select(key, "change", "field.*")
