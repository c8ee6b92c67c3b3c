"""CSV report files: writing, reading back under a declared schema, mixed encodings and exports.

Reports are written with Spark's own CSV writer as datasets (one folder, several part files,
each with the header), so no report ever passes through one task or the Spark driver process.
"""

from __future__ import annotations

import os
import uuid
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from estatelens.sources.csv_records import read_csv_records

# Options that make a written CSV read back unchanged: quotes are doubled inside quoted
# cells, outer spaces are kept, and an empty string is written as an empty cell.
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
    "encoding": "UTF-8",
}
CSV_READ_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "multiLine": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "mode": "PERMISSIVE",
}
LATIN_1 = "ISO-8859-1"
# Bytes of a CSV file that one task may read alone.
LARGE_FILE = 128 << 20


def shared_work_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for intermediate tables and checkpoints.

    Read from ``spark.checkpoint.dir`` or the context's checkpoint folder; where neither is set, it
    is the warehouse. A machine-local folder would not be visible to other executors.
    """
    chosen = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return chosen or spark.conf.get("spark.sql.warehouse.dir")


def fresh_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder below the shared work folder, for one run's output."""
    return os.path.join(shared_work_dir(spark), f"{purpose}-{uuid.uuid4().hex}")


def nested_as_json(df: DataFrame) -> DataFrame:
    """Arrays, maps and structs become JSON text, which CSV can hold."""
    nested = (T.ArrayType, T.MapType, T.StructType)
    return df.select(
        *[F.to_json(F.col(f.name)).alias(f.name) if isinstance(f.dataType, nested) else F.col(f.name)
          for f in df.schema.fields]
    )


def write_report_csv(df: DataFrame, path: str) -> None:
    """Overwrites a CSV dataset with a header; nested columns are written as JSON text."""
    nested_as_json(df).write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_report_csv(
    spark: SparkSession, path: str, schema: T.StructType | None = None, large_file: int = LARGE_FILE
) -> DataFrame:
    """Reads a CSV dataset with a header and quoted, possibly multi-line cells.

    With a schema the types are declared; without one every column is text, never inferred,
    so account ids keep their leading zeros. Spark reads a file with multi-line cells in one task, so
    a dataset with a file of more than ``large_file`` bytes goes through ``read_csv_records``.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS)
    if schema is None:
        schema = reader.csv(path).schema
    sizes = spark.read.format("binaryFile").load(path).agg(F.max("length").alias("largest"))
    if (sizes.first()["largest"] or 0) > large_file:
        return read_csv_records(spark, path, schema)
    return reader.schema(schema).csv(path)


def write_if_not_empty(df: DataFrame, path: str) -> int:
    """Writes ``df`` as a CSV dataset unless it has no rows; returns the records written.

    The records are counted while they are written.
    """
    if df.isEmpty():
        return 0
    written = Observation()
    write_report_csv(df.observe(written, F.count(F.lit(1)).alias("records")), path)
    return written.get["records"]


def row_count_summary(reports: dict[str, DataFrame]) -> DataFrame:
    """``file, lines`` per report that has rows (``file`` is ``<name>.csv``), ordered by file.

    Records are counted, so a multi-line cell counts once. All reports are counted in one job of
    name-tagged, unioned counts.
    """
    counts = [df.select(F.lit(f"{name}.csv").alias("file")) for name, df in sorted(reports.items())]
    if not counts:
        return SparkSession.getActiveSession().createDataFrame([], SUMMARY_SCHEMA)
    union = counts[0]
    for c in counts[1:]:
        union = union.unionByName(c)
    return union.groupBy("file").agg(F.count(F.lit(1)).alias("lines")).orderBy("file")


def read_csv_any_encoding(
    spark: SparkSession, folder: str, schema: T.StructType, patterns: Iterable[str] = ("*.csv", "*.log")
) -> DataFrame:
    """Reads CSV files of a folder, decoding each wholly valid UTF-8 file as UTF-8 and the rest as Latin-1.

    Files are checked and read in splits by many tasks; no list of files is made.
    """
    return read_csv_records(spark, folder, schema, patterns, latin_1=True)


def listed_tables(tables: Iterable[str]) -> list[str]:
    """Table names of an export list: blank and ``#`` entries are ignored, repeats kept once."""
    out: list[str] = []
    for t in tables:
        name = (t or "").strip()
        if name and not name.startswith("#") and name not in out:
            out.append(name)
    return out


def _exported_tables(spark: SparkSession, counts_dir: str) -> set[str]:
    """Tables whose export finished in an earlier run into the same folder."""
    try:
        done = spark.read.parquet(counts_dir).select("table").distinct().collect()
    except AnalysisException:
        return set()
    return {r["table"] for r in done}


SUMMARY_SCHEMA = T.StructType([T.StructField("file", T.StringType()), T.StructField("lines", T.LongType())])


def export_tables(
    spark: SparkSession, frames: Sequence[tuple[str, DataFrame]], out: str, parallel: int = 4
) -> DataFrame:
    """Writes each named frame as ``<out>/<name>.csv`` and returns the ``file, lines`` summary.

    An empty frame writes nothing and gets no summary row. Each finished table records its count
    under ``<out>/_counts``, so a restarted run skips tables already exported. The summary, one
    row per written table ordered by file, is written to ``<out>/_summary`` and does not list
    itself.
    """
    counts_dir = os.path.join(out, "_counts")
    finished = _exported_tables(spark, counts_dir)

    def export_one(name: str, df: DataFrame) -> None:
        if name in finished:
            return
        lines = write_if_not_empty(df, os.path.join(out, f"{name}.csv"))
        marker = spark.createDataFrame([(f"{name}.csv", lines)], SUMMARY_SCHEMA)
        marker.write.mode("overwrite").parquet(os.path.join(counts_dir, f"table={name}"))

    # Tables are independent, so their jobs are submitted side by side and share the cluster.
    with ThreadPoolExecutor(max_workers=max(1, min(parallel, len(frames)))) as pool:
        for done in [pool.submit(export_one, name, df) for name, df in frames]:
            done.result()
    files = [f"{n}.csv" for n, _ in frames]
    if not files:
        return spark.createDataFrame([], SUMMARY_SCHEMA)
    counts = spark.read.parquet(counts_dir).select("file", "lines")
    summary = counts.filter(F.col("file").isin(files) & (F.col("lines") > 0)).orderBy("file")
    summary_path = os.path.join(out, "_summary")
    write_report_csv(summary, summary_path)
    return read_report_csv(spark, summary_path, SUMMARY_SCHEMA).orderBy("file")
