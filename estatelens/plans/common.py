"""Helpers shared by the jobs: reading tables and choosing the report date."""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.functions.time import as_utc, next_midnight
from estatelens.sources.files import write_if_not_empty, write_report_csv
from estatelens.sources.tables import read_table


def table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A landed table of ``root`` under its declared schema."""
    return read_table(spark, root, name)


def as_of_or_end_of_data(df: DataFrame, ts_col: str, as_of: datetime | str | None) -> datetime:
    """The report date: ``as_of`` when given, else midnight UTC after the newest ``ts_col``.

    Reports never read the clock. Without an explicit date a report is as of the end of the
    landed data, which Parquet statistics answer with one small aggregation.
    """
    if as_of is not None:
        return as_utc(as_of)
    # As a number: a collected timestamp would come in the time zone of this process.
    newest = df.agg(F.unix_micros(F.max(ts_col)).alias("m")).first()["m"]
    if newest is None:
        return as_utc("1970-01-01T00:00:00")
    return next_midnight(datetime(1970, 1, 1, tzinfo=timezone.utc) + timedelta(microseconds=newest))


def publish(df: DataFrame, out: str | None, only_if_rows: bool = False) -> DataFrame:
    """Writes ``df`` as a CSV dataset with a header at ``out`` (overwriting) when a path is given.

    With ``only_if_rows`` a report without rows leaves no output. Returns ``df`` unchanged.
    """
    if out is not None:
        if only_if_rows:
            write_if_not_empty(df, out)
        else:
            write_report_csv(df, out)
    return df
