"""Draws documents that resemble a target collection, by importance resampling on hashed word runs.

Runs of words fall into buckets by their CRC-32. A bucket's gain says how much likelier it is in the
target than in the corpus, a document's weight is the mean gain of its runs, and noise of a Gumbel
distribution turns "the highest scores" into a draw without replacement.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.prefix_crc import crc32_between, running_registers
from estatelens.llm.storage import stored
from estatelens.llm.words import LETTER_WORDS, LOWER_ASCII, split_words, text_blocks


def _normalised(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words in lower case, each with one space after it, and where they now start and end."""
    lengths = ends - starts
    inside = np.zeros(len(data) + 1, np.int8)
    inside[starts] += 1
    np.subtract.at(inside, ends, 1)
    letters = LOWER_ASCII[data[np.cumsum(inside[:-1], dtype=np.int8) > 0]]
    text = np.full(len(letters) + len(starts), ord(" "), np.uint8)
    text[np.arange(len(letters)) + np.repeat(np.arange(len(starts)), lengths)] = letters
    new_ends = np.cumsum(lengths + 1) - 1
    return text, new_ends - lengths, new_ends


def feature_buckets(texts: pa.Array, longest: int, buckets: int) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """For runs of rows: the bucket of each of their features, the row each belongs to (from 0), and the words of each row.

    Features are all runs of 1 to ``longest`` words of a text.
    """
    for _, data, offsets in text_blocks(texts):
        words = split_words(data, offsets, LETTER_WORDS, LOWER_ASCII)
        n_words = np.diff(words.bounds)
        text, starts, ends = _normalised(data, words.starts, words.ends)
        running = running_registers(text)
        rows = np.repeat(np.arange(len(n_words)), n_words)
        found, owners = [], []
        for size in range(1, longest + 1):
            first = np.arange(max(len(rows) - size + 1, 0))
            first = first[rows[first] == rows[first + size - 1]]
            found.append(crc32_between(running, starts[first], ends[first + size - 1]) % np.uint32(buckets))
            owners.append(rows[first])
        yield np.concatenate(found), np.concatenate(owners), n_words


def feature_counts(docs: DataFrame, longest: int, buckets: int, text_col: str = "text") -> np.ndarray:
    """Features of all texts in each bucket. Every task sends at most one row a bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for found, _, _ in feature_buckets(batch.column(0), longest, buckets):
                total += np.bincount(found, minlength=buckets)
        full = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(full), pa.array(total[full])], ["bucket", "features"])

    texts = docs.select(F.col(text_col).cast("string").alias("text"))
    rows = texts.mapInArrow(count, "bucket long, features long").groupBy("bucket").agg(F.sum("features")).collect()
    counts = np.zeros(buckets, np.int64)
    for bucket, features in rows:
        counts[bucket] = features
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log of how much likelier each bucket is in the target, rounded down; one is added to each count."""
    ratio = (target + 1.0) * (corpus.sum() + len(corpus)) / ((corpus + 1.0) * (target.sum() + len(target)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def importance_weights(
    docs: DataFrame, gains: np.ndarray, longest: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """For each document: the id, ``n_words``, ``n_features`` and ``weight``, the mean gain rounded down (no features: 0)."""
    shared = docs.sparkSession.sparkContext.broadcast(gains)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        gain = shared.value
        for batch in batches:
            done = 0
            for found, owners, n_words in feature_buckets(batch.column(1), longest, len(gain)):
                features = np.bincount(owners, minlength=len(n_words))
                total = np.zeros(len(n_words), np.int64)
                np.add.at(total, owners, gain[found])
                ids = batch.column(0).slice(done, len(n_words))
                weights = np.where(features > 0, total // np.maximum(features, 1), 0)
                columns = [ids, pa.array(n_words), pa.array(features), pa.array(weights)]
                yield pa.RecordBatch.from_arrays(columns, ["id", "n_words", "n_features", "weight"])
                done += len(n_words)

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = texts.mapInArrow(weigh, "id long, n_words long, n_features long, weight long")
    return found.withColumnRenamed("id", id_col)


def ranked(df: DataFrame, *order) -> DataFrame:
    """Adds ``rank``, each row's place from 1 on in the whole sorted table, without sorting it in one task."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = stored(
        df.repartitionByRange(parts, *order).sortWithinPartitions(*order).withColumn("place", F.monotonically_increasing_id())
    )
    # The upper bits of a place number the partition, the lower 33 the row within it.
    part = F.shiftright("place", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("rows"))
    # One row for each partition, so the running total is over a short list.
    before = F.sum("rows").over(Window.orderBy("part")) - F.col("rows")
    sizes = sizes.select("part", before.alias("before"))
    row = F.col("place").bitwiseAND((1 << 33) - 1)
    joined = placed.withColumn("part", part).join(F.broadcast(sizes), "part")
    return joined.withColumn("rank", F.col("before") + row + 1).drop("part", "before", "place")


def draw_like_target(
    docs: DataFrame,
    target: DataFrame,
    percent: int,
    longest: int = 2,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Draws ``percent`` of the documents with ``least_words`` words or more, likelier the more they resemble ``target``.

    Words are runs of ASCII letters, digits and non-ASCII characters; only A-Z are put in lower case. Returns
    one row for each input row: the id, ``n_features``, ``weight``, ``score`` and ``rank``, which counts the
    drawn documents from the highest score on (ties: smaller id first) and is null for all others. The
    noise depends on ``seed`` and the id alone. Null and empty texts have no words and a weight of 0. Rows
    that repeat an id are drawn each on their own; a null id gets the noise of an empty one and comes last among ties.
    Other columns are not read. ``target`` needs only the column of texts.
    """
    gains = bucket_gains(
        feature_counts(docs, longest, buckets, text_col), feature_counts(target, longest, buckets, text_col)
    )
    weights = importance_weights(docs.select(id_col, text_col), gains, longest, id_col, text_col)
    name = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0**32
    noise = F.floor(-1000 * F.log(-F.log(uniform)))
    scored = weights.select(
        id_col,
        "n_features",
        "weight",
        (F.col("weight") + noise).cast("long").alias("score"),
        (F.col("n_words") >= least_words).alias("long_enough"),
    )
    # Documents that are too short come after all others, so ranks count only those that can be drawn.
    placed = ranked(scored, F.desc("long_enough"), F.desc("score"), F.asc_nulls_last(id_col))
    pool = placed.agg(F.count_if("long_enough")).first()[0]
    drawn = F.when(F.col("rank") <= percent * pool // 100, F.col("rank"))
    return placed.select(id_col, "n_features", "weight", "score", drawn.alias("rank"))
