"""Building blocks shared by the operators: de-duplication, dimension joins and TOTAL rows."""

from __future__ import annotations

import os
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Largest dimension, in rows, that a join may ship to every task instead of shuffling.
BROADCAST_MAX_ROWS = 200_000


def distinct_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per key, for tables whose rows that agree on ``keys`` are exact copies.

    Under that promise the distinct rows of the projection are exactly one row per key. A plain
    ``distinct`` plans a hash aggregate with no buffers, where de-duplicating on the key alone
    would keep the first value of every other column and fall back to a sort-based aggregate.
    Project the needed columns first, so that the shuffle carries only them.
    """
    missing = [k for k in keys if k not in df.columns]
    if missing:
        raise ValueError(f"key columns {missing} are not in the frame")
    return df.distinct()


def cut_lineage(df: DataFrame) -> DataFrame:
    """Writes ``df`` once as a Parquet table in the cluster's shared work folder and reads it back.

    For an intermediate result that several branches of a plan read: they then scan the written
    table instead of each recomputing it, and a lost executor only costs re-reading files.
    Without a shared folder ``df`` is returned as it is and the branches recompute it. All tables
    of an application lie in its folder ``intermediate-<application id>``, which may be deleted
    once the application has ended.
    """
    spark = df.sparkSession
    folder = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not folder:
        return df
    path = os.path.join(folder, f"intermediate-{spark.sparkContext.applicationId}", uuid.uuid4().hex)
    df.write.parquet(path)
    return spark.read.parquet(path)


def checked_dimension(dim: DataFrame, key: str, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """A lookup table made safe to join on ``key``, broadcast only when it is proven small.

    One aggregation counts rows and distinct keys. A repeated key would multiply the rows that
    join to it, so it is an error. A dimension of at most ``max_rows`` rows is marked for
    broadcast; a larger one is returned as it is and joins by shuffle.
    """
    stats = dim.agg(F.count(F.lit(1)).alias("n"), F.count_distinct(F.col(key)).alias("k")).first()
    n, k = int(stats["n"]), int(stats["k"])
    non_null = dim.filter(F.col(key).isNotNull()).count() if n != k else n
    if non_null != k:
        raise ValueError(f"lookup key {key!r} repeats: {non_null} rows with a key, {k} distinct keys")
    return F.broadcast(dim) if n <= max_rows else dim


def append_total_row(
    df: DataFrame,
    label_col: str,
    sum_cols: Sequence[str],
    label: str = "TOTAL",
) -> DataFrame:
    """Adds one last row holding ``label`` in ``label_col``, the sums of ``sum_cols`` and NULL elsewhere.

    The row is there even when ``df`` has no rows; its sums are then NULL.
    """
    fields = {f.name: f.dataType for f in df.schema.fields}
    total = df.agg(
        *[(decimal_sum(c) if isinstance(fields[c], T.DoubleType) else F.sum(F.col(c))).alias(c) for c in sum_cols]
    )
    cols: list[Column] = []
    for name, dtype in fields.items():
        if name == label_col:
            cols.append(F.lit(label).cast(dtype).alias(name))
        elif name in sum_cols:
            cols.append(F.col(name).cast(dtype).alias(name))
        else:
            cols.append(F.lit(None).cast(dtype).alias(name))
    return df.unionByName(total.select(*cols))


def decimal_sum(col: str) -> Column:
    """A sum that does not depend on the order rows arrive in: summed as a decimal, then a double."""
    return F.sum(F.col(col).cast("decimal(38,15)")).cast("double")


def order_most_first(df: DataFrame, count_col: str, *keys: str) -> DataFrame:
    """Sorts by ``count_col`` descending, then by ``keys`` ascending (binary order, NULL last)."""
    return df.orderBy(F.col(count_col).desc(), *[F.col(k).asc_nulls_last() for k in keys])
