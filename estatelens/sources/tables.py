"""Readers of landed snapshot tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from estatelens.sources.schemas import API_SCHEMAS, SCHEMAS


def table_path(root: str, name: str) -> str:
    """Location of a landed table below ``root``: ``<root>/<name>.parquet``."""
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """All rows and columns of one landed table, read under its declared schema.

    Known tables always get their declared schema; any other table is read with the schema its
    files carry (the bulk export passes such tables through unchanged).
    """
    reader = spark.read.format(fmt)
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    path = table_path(root, name) if fmt == "parquet" else os.path.join(root, name)
    return reader.load(path)


def scan_resource_table(spark: SparkSession, root: str, table: str, fmt: str = "parquet") -> DataFrame:
    """All rows and columns of one resource table landed as Parquet, JSON Lines or CSV.

    Parquet lives at ``<root>/<table>.parquet``; JSON and CSV at ``<root>/<table>`` (a file or a
    folder). Known tables keep their declared schema; CSV of other tables is read as text, never
    inferred, so identifiers keep their leading zeros.
    """
    if fmt == "parquet":
        return read_table(spark, root, table)
    path = os.path.join(root, table)
    reader = spark.read.schema(SCHEMAS[table]) if table in SCHEMAS else spark.read
    if fmt == "json":
        return reader.json(path)
    if fmt == "csv":
        return reader.options(header="true", escape='"', multiLine="true").csv(path)
    raise ValueError(f"unsupported format {fmt!r}")


def read_tables(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    """Several landed tables, in the order asked for."""
    return [read_table(spark, root, n) for n in names]


def read_api_pages(spark: SparkSession, path: str, kind: str) -> DataFrame:
    """Landed API responses of one kind (see ``API_SCHEMAS``), JSON Lines under a declared nested schema.

    Only the fields the schema names are parsed; anything else in the documents is skipped.
    """
    return spark.read.schema(API_SCHEMAS[kind]).json(path)
