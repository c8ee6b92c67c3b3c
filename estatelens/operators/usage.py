"""Query-log usage: completeness, look-back windows, breakdowns, normalized texts and rankings.

The query log has one row per execution; landed copies of an execution share its ``id`` and
are exact repeats, so every count first keeps one row per id. Projections come first, so the
de-duplication shuffle carries only the columns a result needs.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.text import (
    flatten_control_chars,
    is_blank,
    normalize_query_text,
    preview_text,
)
from estatelens.functions.time import as_utc, timestamp_literal, utc_date, utc_date_text, utc_text
from estatelens.operators.common import (
    BROADCAST_MAX_ROWS,
    checked_dimension,
    cut_lineage,
    distinct_by_key,
    order_most_first,
)

DEFAULT_DAYS = 30
DEFAULT_LIMIT = 10000
DEFAULT_TOP = 10
TS = "submission_date_time"


def lookback_days(days: object) -> int:
    """The look-back in days; anything that is not a positive whole number means 30."""
    if isinstance(days, bool):
        return DEFAULT_DAYS
    if isinstance(days, int):
        return days if days > 0 else DEFAULT_DAYS
    if isinstance(days, str) and days.strip().isdigit():
        value = int(days.strip())
        return value if value > 0 else DEFAULT_DAYS
    return DEFAULT_DAYS


def is_complete() -> Column:
    """An execution is complete when workgroup, database and query are each neither NULL nor ''."""
    return ~(is_blank("workgroup") | is_blank("database") | is_blank("query"))


def drop_incomplete_executions(log: DataFrame) -> DataFrame:
    """Drops rows lacking workgroup, database or query (NULL or ''); statement type may be missing."""
    return log.filter(is_complete())


def filter_has_query(details: DataFrame) -> DataFrame:
    """Drops executions without query text; those without a database stay."""
    return details.filter(~is_blank("query"))


def executions(log: DataFrame, columns: Sequence[str], complete_only: bool = True) -> DataFrame:
    """One row per execution id with only ``columns`` (and ``id``), optionally complete ones only.

    Completeness is a property of the row, so the filter runs first, and only ``id`` and the
    asked columns reach the de-duplication shuffle; query text travels only when asked for.
    """
    df = log.filter(is_complete()) if complete_only else log
    return distinct_by_key(df.select("id", *[c for c in columns if c != "id"]), ["id"])


def filter_lookback(log: DataFrame, as_of: datetime | str, days: object = DEFAULT_DAYS) -> DataFrame:
    """Rows submitted at or after ``as_of`` minus ``days`` days; there is no upper bound."""
    cutoff = as_utc(as_of) - timedelta(days=lookback_days(days))
    return log.filter(F.col(TS) >= timestamp_literal(cutoff))


def filter_connections(log: DataFrame, names: Sequence[str] | None = None) -> DataFrame:
    """Keeps every connection when ``names`` is empty or None, else only the named ones (exact)."""
    if not names:
        return log
    return log.filter(F.col("sp_connection_name").isin(list(names)))


def filter_profiled_connections(log: DataFrame, connections: DataFrame) -> DataFrame:
    """Keeps the executions of connections that have a profile, so that are collected.

    Where the log is stored in a folder for each connection, Spark reads only the folders of those
    that remain once the connections table has been filtered.
    """
    chosen = connections.filter(~is_blank("profile")).select(F.col("connection").alias("sp_connection_name")).distinct()
    return log.join(checked_dimension(chosen, "sp_connection_name"), "sp_connection_name", "left_semi")


def newest_hours(recent: DataFrame, limit: int) -> DataFrame:
    """The rows of the newest hours that hold at least ``limit`` executions between them, or all rows.

    Rows are counted per hour, a short list read from the time column alone, so that everything after
    reads only the newest row groups. Landed copies are taken off by counting the ids of those hours.
    """
    hour = F.floor(F.unix_seconds(TS) / 3600)
    counted = recent.groupBy(hour.alias("hour")).agg(F.count(F.lit(1)).alias("rows"))
    rows, wanted = 0, limit
    for start, in_hour in counted.orderBy(F.desc("hour")).collect():
        rows += in_hour
        if rows >= wanted:
            since = datetime.fromtimestamp(start * 3600, tz=timezone.utc)
            newest = recent.filter(F.col(TS) >= timestamp_literal(since))
            found = newest.select("id").distinct().count()
            if found >= limit:
                return newest
            wanted = rows + limit - found
    return recent


def latest_executions(
    log: DataFrame, as_of: datetime | str, days: object = DEFAULT_DAYS, limit: int | None = DEFAULT_LIMIT
) -> DataFrame:
    """The newest executions of the look-back window, ties by id; ``limit=None`` keeps them all.

    Incomplete rows are kept. With a limit, only the newest hours that can matter are read. The newest
    ``limit`` ids are chosen from the narrow ``(id, time)`` pairs first, and only those executions' full rows are fetched. Their ids are
    broadcast up to ``BROADCAST_MAX_ROWS``; query texts of the rest of the window then never move.
    """
    cols = ["id", "workgroup", "database", "statement_type", TS, "query"]
    recent = filter_lookback(log.select(*cols), as_of, days)
    if limit is None:
        return distinct_by_key(recent, ["id"]).orderBy(F.col(TS).desc(), F.col("id").asc())
    recent = newest_hours(recent, limit)
    newest = (
        distinct_by_key(recent.select("id", TS), ["id"])
        .orderBy(F.col(TS).desc(), F.col("id").asc())
        .limit(limit)
    )
    ids = newest.select("id")
    rows = distinct_by_key(recent.join(F.broadcast(ids) if limit <= BROADCAST_MAX_ROWS else ids, "id", "left_semi"), ["id"])
    return rows.orderBy(F.col(TS).desc(), F.col("id").asc())


def usage_period_summary(log: DataFrame) -> DataFrame:
    """``first_time, last_time, executions`` over complete executions; NULL, NULL, 0 when none."""
    ex = executions(log, [TS])
    return ex.agg(
        F.min(TS).alias("first_time"), F.max(TS).alias("last_time"), F.count(F.lit(1)).alias("executions")
    )


def usage_by(log: DataFrame, *keys: str) -> DataFrame:
    """Complete executions per ``keys``, most first, ties by the keys ascending."""
    ex = executions(log, list(keys))
    counted = ex.groupBy(*keys).agg(F.count(F.lit(1)).alias("executions"))
    return order_most_first(counted, "executions", *keys)


def usage_by_workgroup(log: DataFrame) -> DataFrame:
    """Complete executions per workgroup, most first."""
    return usage_by(log, "workgroup")


def usage_by_database(log: DataFrame) -> DataFrame:
    """Complete executions per database, most first."""
    return usage_by(log, "database")


def usage_by_statement_type(log: DataFrame) -> DataFrame:
    """Complete executions per statement type, most first; missing types are left out."""
    return usage_by(log.filter(F.col("statement_type").isNotNull()), "statement_type")


def usage_by_workgroup_database(log: DataFrame) -> DataFrame:
    """Complete executions per workgroup and database pair, most first."""
    return usage_by(log, "workgroup", "database")


def usage_by_day(log: DataFrame) -> DataFrame:
    """Complete executions per UTC calendar day, newest day first; idle days do not appear."""
    ex = executions(log, [TS]).select(utc_date(TS).alias("date"))
    return ex.groupBy("date").agg(F.count(F.lit(1)).alias("executions")).orderBy(F.col("date").desc())


def usage_by_connection_day(log: DataFrame) -> DataFrame:
    """Complete executions and distinct workgroups per connection and UTC day."""
    ex = executions(log, ["sp_connection_name", "workgroup", TS])
    return ex.groupBy(F.col("sp_connection_name").alias("profile_discovery"), utc_date(TS).alias("date")).agg(
        F.count(F.lit(1)).alias("executions"), F.count_distinct("workgroup").alias("workgroups")
    )


def workgroup_daily_usage(log: DataFrame) -> DataFrame:
    """Complete executions, distinct databases and DDL statements per workgroup and UTC day."""
    ex = executions(log, ["workgroup", "database", "statement_type", TS])
    return ex.groupBy("workgroup", utc_date(TS).alias("date")).agg(
        F.count(F.lit(1)).alias("executions"),
        F.count_distinct("database").alias("databases"),
        F.count(F.when(F.col("statement_type") == "DDL", 1)).alias("ddl"),
    )


def workgroup_last_use(log: DataFrame, as_of: datetime | str, days: object = DEFAULT_DAYS) -> DataFrame:
    """When each workgroup of each connection and region last ran a complete execution.

    Every workgroup named by a row of the log appears, also one with incomplete rows only.
    ``executions`` counts its complete executions, ``recent_executions`` those of the look-back
    window, ``last_execution`` is the newest complete one (NULL when none) and
    ``days_since_last`` the UTC days from it to ``as_of``. ``idle`` marks workgroups without a
    complete execution in the window: collection targets that nobody uses. Idle ones come
    first, longest unused first.
    """
    keys = ["sp_connection_name", "region", "workgroup"]
    when = as_utc(as_of)
    cutoff = when - timedelta(days=lookback_days(days))
    ex = distinct_by_key(
        log.filter(~is_blank("workgroup")).select("id", *keys, TS, is_complete().alias("complete")), ["id"]
    )
    done = F.col("complete")
    per = ex.groupBy(*keys).agg(
        F.count(F.when(done, 1)).alias("executions"),
        F.count(F.when(done & (F.col(TS) >= timestamp_literal(cutoff)), 1)).alias("recent_executions"),
        F.max(F.when(done, F.col(TS))).alias("last_execution"),
    )
    out = per.select(
        *keys, "executions", "recent_executions", "last_execution",
        F.datediff(F.lit(when.date()), utc_date("last_execution")).alias("days_since_last"),
        (F.col("recent_executions") == 0).alias("idle"),
    )
    return out.orderBy(
        F.col("idle").desc(), F.col("last_execution").asc_nulls_first(), *[F.col(k).asc() for k in keys]
    )


def text_digest(text_col: str = "query") -> Column:
    """A short text that stands for a long one where rows move between tasks."""
    return F.md5(F.col(text_col).cast("binary")).alias("digest")


def text_counts(
    rows: DataFrame, keys: Sequence[str], text_col: str, as_text: Column | None = None, unique: DataFrame | None = None
) -> DataFrame:
    """Executions per ``keys`` and text, for rows with an ``id`` whose copies agree.

    Copies are removed on the id and a digest of the text, so texts do not move with every
    execution: each task sends its distinct texts once, to be joined back to the counts. With
    ``as_text`` executions are counted per that form of the text, made once for each distinct text.
    ``unique`` is for callers that have one row per execution already, with ``keys`` and ``digest``.
    """
    ids = rows.select("id", *keys, text_digest(text_col)).distinct() if unique is None else unique
    counts = ids.groupBy(*keys, "digest").agg(F.count(F.lit(1)).alias("executions"))
    texts = rows.select(text_col).distinct()
    # Every digest has its text. An inner join would filter the digests of ``unique`` where its rows are
    # made, and they would be made again for the caller's other counts.
    how = "inner" if unique is None else "left"
    if as_text is None:
        texts = texts.select(text_digest(text_col), text_col)
        return counts.join(texts, "digest", how).select(*keys, text_col, "executions")
    texts = texts.select(text_digest(text_col), as_text.alias("query_norm"))
    joined = counts.join(texts, "digest", how).groupBy(*keys, "query_norm")
    return joined.agg(F.sum("executions").alias("executions"))


def normalized_query_counts(log: DataFrame, keys: Sequence[str] = (), unique: DataFrame | None = None) -> DataFrame:
    """Complete executions per normalized query text (case, comments and spacing ignored), and per ``keys`` if given.

    The hot dashboard text is combined map-side by the partial aggregation, so it never
    concentrates raw rows in one task. Each distinct text is normalized once. ``unique`` is as in ``text_counts``.
    """
    return text_counts(log.filter(is_complete()), keys, "query", normalize_query_text("query"), unique)


def rank_top(counts: DataFrame, k: int = DEFAULT_TOP, text_col: str = "query_norm") -> DataFrame:
    """The ``k`` most executed texts ranked 1..k, ties by text ascending; ranks are all different.

    Ranking is applied after the limit, so the window only ever sees ``k`` rows.
    """
    top = counts.orderBy(F.col("executions").desc(), F.col(text_col).asc()).limit(k)
    order = Window.orderBy(F.col("executions").desc(), F.col(text_col).asc())
    return top.withColumn("rank", F.row_number().over(order))


def rank_top_queries(counts: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """The ``k`` most executed normalized texts of ``query_norm, executions`` counts, ranked 1..k."""
    return rank_top(counts, k, "query_norm")


def top_queries(log: DataFrame, k: int = DEFAULT_TOP) -> DataFrame:
    """The ``k`` most executed normalized queries: ``rank, preview, executions``."""
    ranked = rank_top_queries(normalized_query_counts(log), k)
    return ranked.select(F.col("rank").cast("int"), preview_text("query_norm").alias("preview"), "executions")


def distinct_query_counts(details: DataFrame) -> DataFrame:
    """Executions per database and exact query text.

    Query text keeps its case and comments; only carriage returns, line feeds and tabs become
    spaces. Executions without query text are dropped; a missing database counts as ''.
    """
    rows = filter_has_query(details).select(
        F.coalesce(F.col("database"), F.lit("")).alias("database"),
        flatten_control_chars("query").alias("query"),
    )
    return rows.groupBy("database", "query").agg(F.count(F.lit(1)).alias("executions"))


def logged_query_counts(log: DataFrame) -> DataFrame:
    """``distinct_query_counts`` of the query log, whose landed copies of an execution count once."""
    rows = filter_has_query(log).select(
        "id", F.coalesce(F.col("database"), F.lit("")).alias("database"), flatten_control_chars("query").alias("query")
    )
    return text_counts(rows, ["database"], "query")


def query_log_quality(log: DataFrame) -> DataFrame:
    """Ten data-quality counts of the query log, one ``check_name, value`` row each.

    Each row is reduced to its id and six flags before anything moves; copies of an execution
    agree on every column, so grouping by id and flags is grouping by id. A global aggregation
    then counts rows, distinct rows and the flagged ones among the distinct rows. No query text
    is shuffled.
    """
    incomplete = is_blank("workgroup") | is_blank("database") | is_blank("query")
    flags = log.select(
        "id",
        is_blank("workgroup").alias("no_workgroup"),
        is_blank("database").alias("no_database"),
        is_blank("query").alias("no_query"),
        F.col("statement_type").isNull().alias("no_type"),
        (~is_blank("query") & (normalize_query_text("query") == "")).alias("comment_only"),
        incomplete.alias("incomplete"),
    )
    per_id = flags.groupBy(*flags.columns).agg(F.count(F.lit(1)).alias("copies"))
    counts = per_id.agg(
        F.coalesce(F.sum("copies"), F.lit(0)).cast("long").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count(F.when(F.col("no_workgroup"), 1)).alias("missing_workgroup"),
        F.count(F.when(F.col("no_database"), 1)).alias("missing_database"),
        F.count(F.when(F.col("no_query"), 1)).alias("missing_query"),
        F.count(F.when(F.col("no_type"), 1)).alias("missing_statement_type"),
        F.count(F.when(F.col("comment_only"), 1)).alias("comment_only"),
        F.count(F.when(F.col("incomplete"), 1)).alias("incomplete"),
    )
    counts = counts.select(
        "rows", "distinct_rows", (F.col("rows") - F.col("distinct_rows")).alias("repeated_rows"),
        "missing_workgroup", "missing_database", "missing_query", "missing_statement_type",
        "comment_only", "incomplete", (F.col("distinct_rows") - F.col("incomplete")).alias("complete"),
    )
    return counts.unpivot([], counts.columns, "check_name", "value")


def _breakdowns(rows: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Period summary and five breakdowns of complete executions, one row each, from one aggregation.

    With ``by`` there is a summary and a set of breakdowns for each of its values.
    """
    keys = ["workgroup", "database", "statement_type", "day"]
    sets = [[], ["workgroup"], ["database"], ["statement_type"], ["day"], ["workgroup", "database"]]
    grouped = rows.withColumn("day", utc_date_text(TS)).groupingSets([[*by, *s] for s in sets], *by, *keys).agg(
        F.count(F.lit(1)).alias("executions"),
        F.min(TS).alias("first_time"),
        F.max(TS).alias("last_time"),
        F.grouping_id().alias("gid"),
    )
    # grouping_id bits, highest first: workgroup, database, statement_type, day (1 = not grouped)
    section = (
        F.when(F.col("gid") == 15, "summary")
        .when(F.col("gid") == 7, "workgroup")
        .when(F.col("gid") == 11, "database")
        .when(F.col("gid") == 13, "statement_type")
        .when(F.col("gid") == 14, "day")
        .when(F.col("gid") == 3, "workgroup_database")
    )
    key1 = (
        F.when(F.col("gid") == 15, utc_text("first_time"))
        .when(F.col("gid").isin(7, 3), F.col("workgroup"))
        .when(F.col("gid") == 11, F.col("database"))
        .when(F.col("gid") == 13, F.col("statement_type"))
        .when(F.col("gid") == 14, F.col("day"))
    )
    key2 = F.when(F.col("gid") == 15, utc_text("last_time")).when(F.col("gid") == 3, F.col("database"))
    missing = (F.col("executions") == 0) | ((F.col("gid") == 13) & F.col("statement_type").isNull())
    return grouped.filter(~missing).select(
        *by, section.alias("section"), key1.alias("key1"), key2.alias("key2"), "executions",
        F.lit(None).cast("int").alias("rank"),
    )


def _top_section(ranked: DataFrame, text: Column, by: Sequence[str] = ()) -> DataFrame:
    return ranked.select(
        *by, F.lit("top_query").alias("section"), text.alias("key1"), F.lit(None).cast("string").alias("key2"),
        "executions", F.col("rank").cast("int"),
    )


def query_usage_report(
    log: DataFrame,
    as_of: datetime | str,
    days: object = DEFAULT_DAYS,
    limit: int = DEFAULT_LIMIT,
    k: int = DEFAULT_TOP,
) -> DataFrame:
    """Period summary and six breakdowns of the newest executions of the look-back window as one long table.

    Rows are ``section, key1, key2, executions, rank``. The window keeps the ``limit`` newest
    executions first and drops incomplete ones after that, so an incomplete execution can take a
    slot. The chosen executions are written once to the shared checkpoint folder when one is set.
    No usable rows, no output. Top queries show a preview of their text.
    """
    window = latest_executions(log, as_of, days, limit).filter(is_complete())
    kept = cut_lineage(window.select("id", "workgroup", "database", "statement_type", TS, "query"))
    top = rank_top(normalized_query_counts(kept), k)
    return _breakdowns(kept).unionByName(_top_section(top, preview_text("query_norm")))


def full_usage_report(
    log: DataFrame, as_of: datetime | str, days: object = DEFAULT_DAYS, k: int = DEFAULT_TOP
) -> DataFrame:
    """The same sections over every complete execution of the look-back window, with whole query texts.

    Copies of an execution are removed on its id and the grouped columns; query texts are counted
    by digest, so none of them moves with every execution.
    """
    window = filter_lookback(log, as_of, days).filter(is_complete())
    rows = distinct_by_key(window.select("id", "workgroup", "database", "statement_type", TS), ["id"])
    top = rank_top(normalized_query_counts(window), k)
    return _breakdowns(rows).unionByName(_top_section(top, F.col("query_norm")))


def account_usage_report(
    log: DataFrame, as_of: datetime | str, days: object = DEFAULT_DAYS, k: int = DEFAULT_TOP
) -> DataFrame:
    """The full usage report of every connection of ``log`` apart, tagged with ``profile_discovery``.

    All connections share one aggregation. The breakdowns and the top queries count the same rows, so
    copies of an execution are removed once for both. The ``k`` leading texts of a connection are first
    chosen in each task, so a connection with very many texts is not sorted whole.
    """
    by = ["profile_discovery"]
    window = filter_lookback(log, as_of, days).filter(is_complete())
    window = window.withColumnRenamed("sp_connection_name", by[0])
    rows = distinct_by_key(window.select("id", *by, "workgroup", "database", "statement_type", TS, text_digest()), ["id"])
    order = Window.partitionBy(*by).orderBy(F.col("executions").desc(), F.col("query_norm").asc())
    top = normalized_query_counts(window, by, rows).withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
    return _breakdowns(rows, by).unionByName(_top_section(top, F.col("query_norm"), by))


def connection_usage_report(
    log: DataFrame,
    names: Sequence[str] | None,
    as_of: datetime | str,
    days: object = DEFAULT_DAYS,
    limit: int = DEFAULT_LIMIT,
) -> DataFrame:
    """The query usage report over the chosen connections only (all when ``names`` is empty)."""
    return query_usage_report(filter_connections(log, names), as_of, days, limit)
