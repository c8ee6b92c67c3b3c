"""Builds small landed-shaped frames for tests from a few given columns."""

from pyspark.sql import Row

from estatelens.sources.schemas import SCHEMAS


def frame(spark, table, rows):
    """A frame with ``table``'s declared schema; columns not given are NULL."""
    schema = SCHEMAS[table]
    full = [Row(**{f.name: r.get(f.name) for f in schema.fields}) for r in rows]
    return spark.createDataFrame(full, schema)
