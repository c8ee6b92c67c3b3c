"""Finds passages of benchmark items in documents.

The runs of consecutive words of all items form a hashed set that every task gets. Documents are
scanned window by window against it, hits are verified on the words themselves, and documents or
passages that hit can be removed.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.pieces import change_texts
from estatelens.llm.words import LETTER_WORDS, LOWER_ASCII, Words, split_words, text_blocks, window_hashes
from estatelens.operators.common import cut_lineage

#: Text of items, in bytes, that one scan sends to every task; more items take further scans.
SCAN_BYTES = 16 << 20
_SMALL = 1 << 20


class ItemWindows:
    """All windows of ``size`` words of some items; an item of fewer words is one window."""

    def __init__(self, items: list[tuple[str, str]], size: int) -> None:
        self._texts: dict[bytes, set[str]] = defaultdict(set)
        hashes: dict[int, set[int]] = defaultdict(set)
        names = [name for name, _ in items]
        for first, data, offsets in text_blocks(pa.array([text for _, text in items], pa.string())):
            words = split_words(data, offsets, LETTER_WORDS, LOWER_ASCII)
            for row in range(len(offsets) - 1):
                own = words.of(row)
                length = min(size, own.stop - own.start)
                if length:
                    hashes[length].update(window_hashes(words.hashes[own], length).tolist())
                for k in range(own.start, own.stop - length + 1 if length else own.start):
                    self._texts[self._window(words, k, length)].add(names[first + row])
        self._sets = {}
        for length, found in hashes.items():
            known = np.array(sorted(found), np.uint64)
            near = np.zeros(_SMALL, bool)
            near[(known % np.uint64(_SMALL)).astype(np.int64)] = True
            self._sets[length] = known, near

    @staticmethod
    def _window(words: Words, start: int, length: int) -> bytes:
        spans = range(start, start + length)
        return b" ".join(LOWER_ASCII[words.data[words.starts[k] : words.ends[k]]].tobytes() for k in spans)

    def scan(self, words: Words) -> tuple[np.ndarray, list[set[str]]]:
        """Which words of a block lie in an occurrence of a window, and the items that occur in each text."""
        hit = np.zeros(len(words.hashes), bool)
        items: list[set[str]] = [set() for _ in range(len(words.bounds) - 1)]
        for length, (known, near) in self._sets.items():
            windows = window_hashes(words.hashes, length)
            places = np.flatnonzero(near[(windows & np.uint64(_SMALL - 1)).astype(np.int64)])
            at = np.minimum(np.searchsorted(known, windows[places]), len(known) - 1)
            places = places[known[at] == windows[places]]
            rows = np.searchsorted(words.bounds, places, side="right") - 1
            inside = places + length <= words.bounds[rows + 1]
            for place, row in zip(places[inside].tolist(), rows[inside].tolist(), strict=True):
                if names := self._texts.get(self._window(words, place, length)):
                    hit[place : place + length] = True
                    items[row] |= names
        return hit, items


def _item_windows(benchmark: DataFrame, size: int, item_col: str, text_col: str) -> Iterator[ItemWindows]:
    """The windows of all items, in as many parts as their size asks for."""
    items = benchmark.select(F.col(item_col).cast("string").alias("item"), F.col(text_col).cast("string").alias("text"))
    items = items.filter("item is not null and text is not null")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = total // SCAN_BYTES + 1
    for part in range(parts):
        own = items.filter(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        yield ItemWindows([(row.item, row.text) for row in own.toLocalIterator()], size)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``id_col``, ``n_words``, ``n_hit`` (words inside a passage of an item) and ``items`` of each document.

    Words are runs of letters, digits and non-ASCII characters, A-Z lower-cased. An item occurs in
    a document when ``window`` of its consecutive words do, or all its words if it has fewer.
    ``items`` is sorted. Null or empty texts have no words; items without an id or without words
    never occur. Every input row gives one row, repeated and null ids included; other columns are
    not read.
    """
    found = docs.select(
        F.col(id_col).alias("id"),
        F.col(text_col).cast("string").alias("text"),
        F.lit(None).cast("binary").alias("hit"),
        F.array().cast("array<string>").alias("items"),
    )
    id_type = found.schema["id"].dataType.simpleString()
    for scanned, windows in enumerate(_item_windows(benchmark, window, item_col, item_text_col)):
        shared = docs.sparkSession.sparkContext.broadcast(windows)
        # A further scan adds its hits to those of the scans before.
        found = (cut_lineage(found) if scanned else found).mapInArrow(
            _scan(shared), f"id {id_type}, text string, hit binary, items array<string>, n_words long, n_hit long"
        ).select("id", "text", "hit", "items", "n_words", "n_hit")
    return found.select(F.col("id").alias(id_col), "n_words", "n_hit", "items")


def _scan(shared):
    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_blocks(batch.column(1)):
                part = batch.slice(first, len(offsets) - 1)
                words = split_words(data, offsets, LETTER_WORDS, LOWER_ASCII)
                hit, items = shared.value.scan(words)
                sizes = np.diff(words.bounds)
                before = part.column(2).to_pylist()
                for row in [r for r, bits in enumerate(before) if bits]:
                    hit[words.of(row)] |= np.unpackbits(np.frombuffer(before[row], np.uint8), count=sizes[row]).astype(bool)
                total = np.concatenate([[0], np.cumsum(hit)])
                counts = total[words.bounds[1:]] - total[words.bounds[:-1]]
                bits = [np.packbits(hit[words.of(r)]).tobytes() if counts[r] else None for r in range(len(part))]
                names = [sorted(a | set(b)) for a, b in zip(items, part.column(3).to_pylist(), strict=True)]
                columns = [
                    part.column(0),
                    part.column(1),
                    pa.array(bits, pa.binary()),
                    pa.array(names, pa.list_(pa.string())),
                    pa.array(sizes, pa.int64()),
                    pa.array(counts, pa.int64()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["id", "text", "hit", "items", "n_words", "n_hit"])

    return work


def remove_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    whole_documents: bool = True,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """``docs`` without the documents that hold a passage of a benchmark item, or without the passages alone."""
    for windows in _item_windows(benchmark, window, item_col, item_text_col):
        shared = docs.sparkSession.sparkContext.broadcast(windows)

        def setup(shared=shared):
            def clean(texts: list[str]) -> tuple[list[bool], list[str]]:
                keep, changed = [], []
                for _, data, offsets in text_blocks(pa.array(texts, pa.string())):
                    words = split_words(data, offsets, LETTER_WORDS, LOWER_ASCII)
                    hit, _ = shared.value.scan(words)
                    for row in range(len(offsets) - 1):
                        own = np.flatnonzero(hit[words.of(row)]) + words.bounds[row]
                        keep.append(not (whole_documents and len(own)))
                        left = np.ones(offsets[row + 1] - offsets[row], bool)
                        for k in own:
                            left[words.starts[k] - offsets[row] : words.ends[k] - offsets[row]] = False
                        changed.append(data[offsets[row] : offsets[row + 1]][left].tobytes().decode())
                return keep, changed

            return clean

        docs = change_texts(docs, text_col, setup)
    return docs
