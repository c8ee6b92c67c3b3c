"""Near-duplicate documents by b-bit MinHash.

Each document's set of word shingles is summarised by 512 minima. Bands of whole minima propose
candidates; only the low bits of the minima are kept and packed, and the share of agreeing bit
groups, corrected for chance agreement, estimates the similarity of a candidate pair. Pairs that
pass a generous estimate are confirmed on their full shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.llm.components import connected_components
from estatelens.llm.words import LOWER_ASCII, SPACED_WORDS, split_words, text_blocks, window_hashes
from estatelens.operators.common import cut_lineage

HASHES = 512
#: Minima in a band, and bands: they miss a pair of similarity 0.8 with a probability of 3 in a million.
BAND_ROWS, BANDS = 6, 42
#: Low bits kept of each minimum.
BITS = 4
#: How far an estimate may lie below the wanted similarity: 4.5 standard deviations at 0.8.
MARGIN = 0.083

_FACTORS = np.random.default_rng(7).integers(1, 2**31, HASHES, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_PLANES = HASHES // 64


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """The distinct hashed shingles of each text, sorted; a shorter text is one shingle, an empty one has none."""
    for _, data, offsets in text_blocks(texts):
        words = split_words(data, offsets, SPACED_WORDS, LOWER_ASCII)
        for row in range(len(offsets) - 1):
            own = words.hashes[words.of(row)]
            yield np.unique(window_hashes(own, min(size, max(len(own), 1))))


def _minima(sets: list[np.ndarray]) -> np.ndarray:
    """HASHES minima of every set; all sets have members."""
    values = (np.concatenate(sets) >> np.uint64(32)).astype(np.uint32)
    begins = np.concatenate([[0], np.cumsum([len(s) for s in sets])[:-1]])
    return np.stack([np.minimum.reduceat(values * f, begins) for f in _FACTORS], axis=1)


def _packed(minima: np.ndarray) -> np.ndarray:
    """Bit planes of the low bits: BITS times HASHES / 64 longs a row."""
    # The lowest bits of a product with an odd factor depend on few input bits, so mix first.
    low = (minima * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    planes = [np.packbits((low >> np.uint32(k)) & np.uint32(1), axis=1).view(np.int64) for k in range(BITS)]
    return np.concatenate(planes, axis=1)


def _bands(minima: np.ndarray) -> np.ndarray:
    """One long for each band; equal only for equal minima of the same band."""
    rows = minima[:, : BANDS * BAND_ROWS].astype(np.uint64).reshape(len(minima), BANDS, BAND_ROWS)
    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), rows.shape[:2]).copy()
    for k in range(BAND_ROWS):
        keys = (keys ^ rows[:, :, k]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def _longs(values: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(np.arange(0, values.size + 1, values.shape[1]), pa.int32()), pa.array(values.reshape(-1))
    )


def signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """``id``, ``n_shingles``, a digest of the whole shingle set, packed low bits and band keys of each row."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                sets = list(shingle_sets(part.column("text"), shingle))
                # An empty set gets the signature of a made-up member, which no later step reads.
                minima = _minima([s if len(s) else np.zeros(1, np.uint64) for s in sets])
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([hashlib.blake2b(s.tobytes(), digest_size=16).digest() for s in sets], pa.binary()),
                        _longs(_packed(minima)),
                        _longs(_bands(minima)),
                    ],
                    ["id", "n_shingles", "digest", "low_bits", "bands"],
                )

    return docs.mapInArrow(
        sign, "id long, n_shingles long, digest binary, low_bits array<long>, bands array<long>"
    )


def estimated_similarity(a: Column, b: Column) -> Column:
    """Similarity of two packed signatures: the share of equal bit groups less what chance makes equal."""
    equal = F.lit(0)
    for word in range(_PLANES):
        differ = F.lit(0).cast("long")
        for plane in range(BITS):
            at = plane * _PLANES + word
            differ = differ.bitwiseOR(a[at].bitwiseXOR(b[at]))
        equal = equal + (F.lit(64) - F.bit_count(differ))
    chance = 2.0**-BITS
    return (equal / HASHES - chance) / (1 - chance)


def _confirmed(pairs: DataFrame, docs: DataFrame, shingle: int, percent: int) -> DataFrame:
    """The pairs ``a``, ``b`` whose full shingle sets are similar enough."""
    pairs = cut_lineage(pairs)
    wanted = pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct()

    def full_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                sets = list(shingle_sets(part.column("text"), shingle))
                ends = np.cumsum([0] + [len(s) for s in sets])
                members = pa.ListArray.from_arrays(
                    pa.array(ends, pa.int32()), pa.array(np.concatenate(sets).view(np.int64))
                )
                yield pa.RecordBatch.from_arrays([part.column("id"), members], ["id", "members"])

    # The wanted ids grow with the corpus, so they are never broadcast.
    sets = cut_lineage(docs.join(wanted.hint("merge"), "id", "left_semi").mapInArrow(full_sets, "id long, members array<long>"))
    shared = F.size(F.array_intersect("members_a", "members_b"))
    return (
        pairs.join(sets.select(F.col("id").alias("a"), F.col("members").alias("members_a")), "a")
        .join(sets.select(F.col("id").alias("b"), F.col("members").alias("members_b")), "b")
        .filter(100 * shared >= percent * (F.size("members_a") + F.size("members_b") - shared))
        .select("a", "b")
    )


def near_duplicate_groups(
    docs: DataFrame, shingle: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Groups documents that are linked by near-equal texts.

    Two documents are linked when their sets of ``shingle`` consecutive words (split at ASCII
    white space, A-Z lower-cased) share at least ``percent`` per cent of their union. Returns one
    row for each input row: the id, ``n_shingles`` (size of its set), ``component_id`` (smallest
    id reachable by links, its own included) and ``kept`` (it is that smallest id).

    Null or empty texts have no shingles and are linked with nothing. A text with fewer words than
    a shingle is one shingle. Rows that repeat an id are one document with several texts. A null id
    is linked with nothing, has a null component and is kept. Other columns are not read.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    signed = cut_lineage(signatures(texts, shingle))
    known = signed.filter("id is not null and n_shingles > 0")

    # Equal sets first: one document stands for all its copies from here on.
    firsts = known.groupBy("digest").agg(F.min("id").alias("first"))
    copies = known.select("id", "digest").join(firsts, "digest").filter("id != first")
    copies = cut_lineage(copies.select(F.col("id").alias("a"), F.col("first").alias("b")))
    stand_ins = known.join(firsts, (known.digest == firsts.digest) & (known.id == firsts["first"]), "left_semi")
    members = Window.partitionBy("band")
    in_bands = stand_ins.select("id", F.posexplode("bands").alias("place", "band"))
    met = in_bands.withColumns({"hub": F.min("id").over(members), "last": F.max("id").over(members)})
    met = cut_lineage(met.filter("hub < last").select("band", "place", "id", "hub"))

    # Only texts of documents that share a band are asked for below, so the others move once.
    texts = cut_lineage(texts.join(met.select("id").distinct().hint("merge"), "id", "left_semi"))

    # Then each document against two of those that are smallest in its bands, the one it shares most
    # bands with and the smallest of all, which joins most of a large group at one or two pairs a member.
    # Pairs name members of bands only, and these are no copies, so signatures are read as they were written.
    low_bits = known.select("id", "low_bits")
    least = percent / 100 - MARGIN
    shared = met.filter("id != hub").groupBy("id", "hub").count()
    nearest = shared.groupBy("id").agg(F.max(F.struct("count", -F.col("hub")))["col2"].alias("near"), F.min("hub").alias("low"))
    pairs = nearest.select(F.explode(F.array_distinct(F.array(-F.col("near"), "low"))).alias("a"), F.col("id").alias("b"))
    pairs = pairs.join(low_bits.select(F.col("id").alias("b"), F.col("low_bits").alias("bits_b")), "b").join(
        low_bits.select(F.col("id").alias("a"), F.col("low_bits").alias("bits_a")), "a"
    )
    pairs = pairs.filter(estimated_similarity(F.col("bits_a"), F.col("bits_b")) >= least).select("a", "b")
    links = cut_lineage(_confirmed(pairs, texts, shingle, percent).union(copies))
    groups = connected_components(links)

    # Last, all remaining candidates: members of a band that are still in different groups. A pair is
    # taken in the first band it shares, when the sizes of its sets allow the similarity at all.
    placed = met.join(groups, met.id == groups.node, "left").select(
        "band", "place", "id", F.coalesce("component", "id").alias("component")
    )
    split = placed.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).filter("x < y")
    details = known.select("id", "n_shingles", "low_bits", "bands")
    placed = cut_lineage(placed.join(split.select("band"), "band").join(details, "id"))
    # Both sides use the same columns, so that they share one exchange.
    a, b = placed.alias("a"), placed.alias("b")
    fewer, more = F.least("a.n_shingles", "b.n_shingles"), F.greatest("a.n_shingles", "b.n_shingles")
    rest = a.join(
        b,
        (F.col("a.band") == F.col("b.band"))
        & (F.col("a.component") < F.col("b.component"))
        & (100 * fewer >= percent * more)
        & (estimated_similarity(F.col("a.low_bits"), F.col("b.low_bits")) >= least)
        & ~F.arrays_overlap(F.slice("a.bands", 1, F.col("a.place")), F.slice("b.bands", 1, F.col("b.place"))),
    ).select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    more = cut_lineage(_confirmed(rest, texts, shingle, percent))
    groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(more))
    return (
        signed.select("id", "n_shingles")
        .join(groups, signed.id == groups.node, "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_col), F.lit(True)))
    )
