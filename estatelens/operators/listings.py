"""Landed API listing pages: execution ids, execution documents, workgroups and ETL jobs.

A listing page holds an array and a continuation token. Each operator explodes the array of
every page into rows, so pages of all accounts and regions are flattened in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.functions.text import is_blank
from estatelens.operators.usage import distinct_query_counts

# Published ETL job columns and the job fields they come from.
JOB_COLUMNS = (
    ("name", "Name"),
    ("description", "Description"),
    ("role", "Role"),
    ("created_on", "CreatedOn"),
    ("last_modified_on", "LastModifiedOn"),
    ("glue_version", "GlueVersion"),
    ("python_version", "PythonVersion"),
    ("max_concurrent_runs", "MaxConcurrentRuns"),
    ("worker_type", "WorkerType"),
    ("number_of_workers", "NumberOfWorkers"),
    ("max_retries", "MaxRetries"),
    ("timeout", "Timeout"),
    ("job_mode", "JobMode"),
    ("execution_class", "ExecutionClass"),
    ("bookmark_option", "JobBookmarkOption"),
)


def flatten_workgroups(pages: DataFrame) -> DataFrame:
    """One ``profile, region, workgroup`` row per non-empty ``WorkGroups[].Name`` of all pages."""
    rows = pages.select("profile", "region", F.explode("WorkGroups").alias("wg"))
    return rows.select("profile", "region", F.col("wg.Name").alias("workgroup")).filter(~is_blank("workgroup"))


def flatten_execution_ids(pages: DataFrame) -> DataFrame:
    """One row per element of ``QueryExecutionIds``; a page without the array gives none."""
    return pages.select("profile", "region", "workgroup", F.explode("QueryExecutionIds").alias("id"))


def filter_valid_execution_ids(ids: DataFrame) -> DataFrame:
    """Drops ids that are NULL, empty or the word ``None``."""
    return ids.filter(F.col("id").isNotNull() & ~F.col("id").isin("", "None"))


def execution_details(docs: DataFrame) -> DataFrame:
    """``profile, region, id, database, query`` from per-execution documents."""
    return docs.select(
        "profile", "region", "id",
        F.col("QueryExecution.QueryExecutionContext.Database").alias("database"),
        F.col("QueryExecution.Query").alias("query"),
    )


def join_execution_details(ids: DataFrame, details: DataFrame) -> DataFrame:
    """Looks each listed id up in its own profile and region; ids without a document drop out."""
    return ids.join(details, ["profile", "region", "id"], "inner")


def query_frequency_report(id_pages: DataFrame, docs: DataFrame) -> DataFrame:
    """Executions per database and query text, from id listing pages and execution documents."""
    ids = filter_valid_execution_ids(flatten_execution_ids(id_pages))
    return distinct_query_counts(join_execution_details(ids, execution_details(docs)))


def flatten_etl_jobs(pages: DataFrame) -> DataFrame:
    """One row per ETL job of the landed listing pages, tagged with the page's region.

    Exact repeated pages count once; NULL or empty job lists give no row; a missing field is NULL
    and times stay text.
    """
    jobs = pages.distinct().select("region", F.explode("jobs").alias("job"))
    return jobs.select(*[F.col(f"job.{src}").alias(dst) for dst, src in JOB_COLUMNS], "region")


def etl_jobs_by_profile_region(pages: DataFrame) -> DataFrame:
    """Jobs, flex jobs, bookmarked jobs and the largest worker count per profile and region."""
    jobs = pages.distinct().select("profile", "region", F.explode("jobs").alias("job"))
    return jobs.groupBy("profile", "region").agg(
        F.count(F.lit(1)).alias("jobs"),
        F.count(F.when(F.col("job.ExecutionClass") == "FLEX", 1)).alias("flex_jobs"),
        F.count(F.when(F.col("job.JobBookmarkOption") == "job-bookmark-enable", 1)).alias("bookmarked"),
        F.max("job.NumberOfWorkers").alias("max_workers"),
    )
