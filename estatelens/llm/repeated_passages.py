"""Removes passages that an earlier document holds already, found by recompression.

Words get global names, and in two rounds neighbouring names are joined into one: a name's own bits
say whether it may be the left or the right part of a pair, so equal word sequences are cut and named
alike wherever they stand, but for a few words at their ends. Runs of one word keep its name. Every
window of words therefore has a symbol well inside it that all its copies share. Windows whose symbol
occurs elsewhere are compared by a 64-bit hash of all their words.

Documents are dealt into blocks. Names and windows travel once for each block that has them, so one
that every document holds costs no more than the number of blocks.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.words import SPACED_WORDS, mix, split_words, text_blocks, window_hashes

#: Words that may be named differently at an end of a window: one in the first round, two in the second.
EDGE = 3
LONGEST_SYMBOL = 4
#: The shortest window with room for a whole symbol between its ends, wherever the symbols begin.
SHORTEST_WINDOW = 2 * EDGE + 2 * LONGEST_SYMBOL - 1

_NONE = np.iinfo(np.int64).max


def _joined(names: np.ndarray, begins: np.ndarray, rows: np.ndarray, level: int) -> tuple[np.ndarray, ...]:
    """One round: joins each left name with a right one after it in the same text."""
    right = (names >> np.uint64(40 + level)) & np.uint64(1) == 1
    first = np.flatnonzero(~right[:-1] & right[1:] & (rows[:-1] == rows[1:]))
    names = names.copy()
    names[first] = mix(names[first] * np.uint64(0x9E3779B97F4A7C15) + names[first + 1] + np.uint64(level))
    keep = np.ones(len(names), bool)
    keep[first + 1] = False
    return names[keep], begins[keep], rows[keep]


def window_symbols(words: np.ndarray, rows: np.ndarray, size: int) -> np.ndarray:
    """For the window of ``size`` words from each place on: its longest inner symbol, of equally long ones the highest.

    ``rows`` numbers the texts that the words belong to. Windows that leave their text have no meaning.
    """
    names, begins = words, np.arange(len(words))
    own = rows
    for level in range(2):
        names, begins, own = _joined(names, begins, own, level)
    lengths = np.zeros(len(words), np.uint64)
    symbols = np.zeros(len(words), np.uint64)
    lengths[begins] = np.diff(begins, append=len(words))
    symbols[begins] = names >> np.uint64(3) | lengths[begins] << np.uint64(61)
    room = size - 2 * EDGE
    best = np.zeros(max(len(words) - size + 1, 0), np.uint64)
    for at in range(room):
        here = slice(EDGE + at, EDGE + at + len(best))
        np.maximum(best, np.where(lengths[here] <= room - at, symbols[here], np.uint64(0)), out=best)
    return best


class _Block:
    """The windows of the texts of a block: where they begin, their symbols, hashes and documents."""

    def __init__(self, table: pa.Table, size: int) -> None:
        self.ids = table["place"].combine_chunks().to_numpy()
        self.texts = table["text"].combine_chunks()
        starts, symbols, hashes, owners, self.bounds, done = [], [], [], [], [0], 0
        for first, data, offsets in text_blocks(self.texts):
            words = split_words(data, offsets, SPACED_WORDS)
            rows = np.repeat(np.arange(len(offsets) - 1), np.diff(words.bounds))
            windows = window_hashes(words.hashes, size)
            inside = np.flatnonzero(rows[: len(windows)] == rows[size - 1 :]) if len(windows) else np.zeros(0, int)
            starts.append(inside + done)
            symbols.append(window_symbols(words.hashes, rows, size)[inside])
            hashes.append(windows[inside])
            owners.append(rows[inside] + first)
            self.bounds += (words.bounds[1:] + done).tolist()
            done += len(rows)
        self.n_words = done
        self.starts, self.owners = (np.concatenate([np.zeros(0, int), *parts]) for parts in (starts, owners))
        self.symbols, self.hashes = (np.concatenate([np.zeros(0, np.uint64), *parts]) for parts in (symbols, hashes))

    def lowest(self, chosen: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Distinct hashes of some windows, the lowest document of each, and which hash each window has."""
        found, which = np.unique(self.hashes[chosen], return_inverse=True)
        low = np.full(len(found), _NONE)
        np.minimum.at(low, which, self.ids[self.owners[chosen]])
        return found, low, which


def _member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are in the sorted array ``known``."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def _union(table: pa.Table) -> np.ndarray:
    return np.sort(np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64))


_DEALT = "bucket int, block int, keys binary, lows binary"


def _deal(block: int, keys: np.ndarray, lows: np.ndarray, buckets: int) -> pa.Table:
    """Sends sorted keys, each with a number, to buckets by their hash: one row a bucket."""
    bucket = (mix(keys) % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(bucket, kind="stable")
    keys, lows, cuts = keys[order], lows[order], np.searchsorted(bucket[order], np.arange(buckets + 1))
    full = np.flatnonzero(np.diff(cuts))
    return pa.table(
        {
            "bucket": pa.array(full, pa.int32()),
            "block": pa.array([block] * len(full), pa.int32()),
            "keys": pa.array([keys[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary()),
            "lows": pa.array([lows[cuts[b] : cuts[b + 1]].tobytes() for b in full], pa.binary()),
        }
    )


def _answers(wanted: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray], kind: type):
    """For a bucket: tells each block which of its keys are ``wanted``, given all blocks' keys and numbers."""

    def work(table: pa.Table) -> pa.Table:
        parts = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
        keys, lows = np.concatenate(parts), np.frombuffer(b"".join(table["lows"].to_pylist()), kind)
        distinct, which = np.unique(keys, return_inverse=True)
        hit = wanted(distinct, which, lows)
        ends = np.cumsum([len(p) for p in parts])
        answers = [keys[e - len(p) : e][hit[e - len(p) : e]].tobytes() for p, e in zip(parts, ends, strict=True)]
        return pa.table({"block": table["block"], "keys": pa.array(answers, pa.binary())}).filter(
            pa.array([bool(a) for a in answers])
        )

    return work


def _elsewhere(distinct: np.ndarray, which: np.ndarray, documents: np.ndarray) -> np.ndarray:
    """Symbols that more than one document holds; each block says whether it has one or more."""
    return np.bincount(which, documents, len(distinct))[which] > 1


def _earlier(distinct: np.ndarray, which: np.ndarray, lows: np.ndarray) -> np.ndarray:
    """Windows whose lowest document is in another block."""
    low = np.full(len(distinct), _NONE)
    np.minimum.at(low, which, lows)
    return low[which] < lows


def remove_repeated_passages(
    docs: DataFrame, window: int = 13, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Texts without the passages that a document with a smaller id holds as well.

    A word (a run of anything but ASCII white space) goes if ``window`` consecutive words around it
    also stand in a document with a smaller id, before anything is removed. Returns one row for each
    input row: the id, ``n_words``, ``n_removed`` and ``kept``, the words left, joined by one space.
    Null and empty texts have no words. A null id counts as larger than all others; rows that repeat
    an id do not remove each other's words. Other columns are not read.

    Blocks are as many as the session's shuffle partitions, so size these for texts to fit in memory.
    """
    if window < SHORTEST_WINDOW:
        raise ValueError(f"a window needs at least {SHORTEST_WINDOW} words")
    blocks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    place = F.coalesce("id", F.lit(_NONE))
    texts = texts.withColumn("place", place).withColumn("block", F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int"))
    texts = texts.groupBy("block")

    def symbols(table: pa.Table) -> pa.Table:
        block = _Block(table, window)
        order = np.lexsort((block.owners, block.symbols))
        keys, owners = block.symbols[order], block.owners[order]
        found, first = np.unique(keys, return_index=True)
        last = np.append(first[1:], len(keys)) - 1
        several = (owners[first] != owners[last]).astype(np.uint8) + np.uint8(1) if len(keys) else np.zeros(0, np.uint8)
        return _deal(table["block"][0].as_py(), found, several, blocks)

    def windows(table: pa.Table, shared: pa.Table) -> pa.Table:
        if not len(table) or not len(shared):
            return _deal(0, np.zeros(0, np.uint64), np.zeros(0, np.int64), blocks)
        block = _Block(table, window)
        found, low, _ = block.lowest(np.flatnonzero(_member(block.symbols, _union(shared))))
        return _deal(table["block"][0].as_py(), found, low, blocks)

    def kept(table: pa.Table, repeated: pa.Table) -> pa.Table:
        block = _Block(table, window)
        everything = np.arange(len(block.hashes))
        found, low, which = block.lowest(everything)
        gone = _member(found, _union(repeated))[which] | (low[which] < block.ids[block.owners])
        # Each removed window covers its words: count the windows that are open at every word.
        change = np.zeros(block.n_words + 1, np.int64)
        np.add.at(change, block.starts[gone], 1)
        np.add.at(change, block.starts[gone] + window, -1)
        covered = np.cumsum(change)[:-1] > 0
        total = np.concatenate([[0], np.cumsum(covered)])
        bounds = np.array(block.bounds)
        left = []
        for row, text in enumerate(block.texts):
            words = (text.as_py() or "").encode().split()
            stay = ~covered[bounds[row] : bounds[row + 1]]
            left.append(b" ".join(w for w, s in zip(words, stay.tolist(), strict=True) if s).decode())
        return pa.table(
            {
                "id": table["id"],
                "n_words": np.diff(bounds),
                "n_removed": total[bounds[1:]] - total[bounds[:-1]],
                "kept": pa.array(left, pa.string()),
            }
        )

    answer = "block int, keys binary"
    shared = texts.applyInArrow(symbols, _DEALT).groupBy("bucket").applyInArrow(_answers(_elsewhere, np.uint8), answer)
    dealt = texts.cogroup(shared.groupBy("block")).applyInArrow(windows, _DEALT)
    repeated = dealt.groupBy("bucket").applyInArrow(_answers(_earlier, np.int64), answer)
    found = texts.cogroup(repeated.groupBy("block")).applyInArrow(
        kept, "id long, n_words long, n_removed long, kept string"
    )
    return found.withColumnRenamed("id", id_col)
