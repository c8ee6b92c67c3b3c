"""Compresses vectors to a few bytes: every part of a vector is replaced by the nearest entry of a codebook.

The entries of a codebook are found through a tree. A node holds some entries as split points and gives
every other entry to the nearest of them. It also stores how near and how far the entries below each split
point lie from all the others. A part's distances to the split points then rule out whole subtrees.
Distances are compared as exact integers; their roots, which rule out subtrees, are rounded so that no
entry as near as the best one is ever skipped.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.llm.storage import stored
from estatelens.operators.common import BROADCAST_MAX_ROWS

#: Components are multiplied by this and rounded down.
SCALE = 1024
#: Greatest size of a component after that; larger ones are set to it, so that all sums stay exact.
LARGEST = 2**27
#: Up to this size, squared distances are exact in doubles as well, which multiply faster.
_EXACT_IN_DOUBLES = 2**20
#: Entries that a node keeps without splitting them further.
_LEAF = 12


def _squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distances of all points to all entries, exact."""
    if max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0)) <= _EXACT_IN_DOUBLES:
        points, entries = points.astype(float), entries.astype(float)
    norms = (points * points).sum(1)[:, None] + (entries * entries).sum(1)[None, :]
    return (norms - 2 * (points @ entries.T)).astype(np.int64)


def _root(squared: np.ndarray, up: bool) -> np.ndarray:
    """Distances, rounded up or down by more than the error of the root."""
    return np.sqrt(squared.astype(float)) * (1 + 1e-12 if up else 1 - 1e-12)


@dataclass
class _Node:
    """Entries of a codebook: split points, a child for each, and the distances from split points to children."""

    splits: np.ndarray
    nearest: np.ndarray | None = None
    farthest: np.ndarray | None = None
    children: list[_Node | None] = field(default_factory=list)


class EntryTree:
    """Finds the nearest of a codebook's entries, the lowest index among equally near ones."""

    def __init__(self, entries: np.ndarray) -> None:
        self.entries = entries
        self.top = self._node(np.arange(len(entries)))

    def _node(self, members: np.ndarray) -> _Node:
        if len(members) <= _LEAF:
            return _Node(members)
        # Split points lie far apart: each next one is the member farthest from those chosen.
        wanted, chosen = round(len(members) ** 0.5), [0]
        away = _squared(self.entries[members], self.entries[members[:1]])
        while len(chosen) < wanted and away.min(1).max() > 0:
            chosen.append(int(away.min(1).argmax()))
            away = np.hstack([away, _squared(self.entries[members], self.entries[members[chosen[-1:]]])])
        if len(chosen) == 1:  # all members are equal
            return _Node(members)
        owner = away.argmin(1)
        node = _Node(members[chosen], np.zeros((len(chosen),) * 2), np.zeros((len(chosen),) * 2))
        rest = np.setdiff1d(np.arange(len(members)), chosen)
        for child in range(len(chosen)):
            below = rest[owner[rest] == child]
            node.children.append(self._node(members[below]) if len(below) else None)
            if len(below):
                node.nearest[:, child] = _root(away[below].min(0), up=False)
                node.farthest[:, child] = _root(away[below].max(0), up=True)
        return node

    def find(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each point, the index of its entry and the squared distance to it."""
        index = np.full(len(points), len(self.entries))
        squared = np.full(len(points), np.iinfo(np.int64).max)
        self._visit(self.top, points, np.arange(len(points)), index, squared)
        return index, squared

    def _visit(self, node: _Node, points: np.ndarray, rows: np.ndarray, index: np.ndarray, squared: np.ndarray) -> None:
        away = _squared(points[rows], self.entries[node.splits])
        least = away.min(1)
        # Split points are in no order: of the equally near ones the lowest index counts.
        first = np.where(away == least[:, None], node.splits, len(self.entries)).min(1)
        better = (least < squared[rows]) | ((least == squared[rows]) & (first < index[rows]))
        index[rows[better]], squared[rows[better]] = first[better], least[better]
        if not node.children:
            return
        low, high = _root(away, up=False), _root(away, up=True)
        for child, below in enumerate(node.children):
            if below is None:
                continue
            reach = _root(squared[rows], up=True)[:, None]
            open_rows = ((low - reach <= node.farthest[:, child]) & (high + reach >= node.nearest[:, child])).all(1)
            if open_rows.any():
                self._visit(below, points, rows[open_rows], index, squared)


def _whole_numbers(vectors: pa.Array, parts: int) -> np.ndarray:
    """Scaled vectors of one length, cut into parts: row, part, place."""
    values = vectors.flatten().to_numpy(zero_copy_only=False).astype(float).reshape(len(vectors), parts, -1)
    return np.clip(np.floor(values * SCALE), -LARGEST, LARGEST).astype(np.int64)


def _usable(vector: Column, parts: int) -> Column:
    """Vectors of finite numbers that can be cut into equal parts."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0) & (F.size(vector) % parts == 0), F.lit(False))


def _better_codebooks(vectors: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Moves every entry to the mean, rounded down, of the parts that are nearest to it; unused ones stay.

    Tasks send sums for each entry and place, so what is collected has the size of the codebooks.
    """
    parts, size, width = codebooks.shape
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(entries) for entries in shared.value]
        sums, counts = np.zeros((parts * size, width), np.int64), np.zeros(parts * size, np.int64)
        for batch in batches:
            points = _whole_numbers(batch.column(0), parts)
            for part, tree in enumerate(trees):
                entry = part * size + tree.find(points[:, part])[0]
                np.add.at(sums, entry, points[:, part])
                counts += np.bincount(entry, minlength=parts * size)
        used = np.flatnonzero(counts)
        places = np.tile(np.arange(width), len(used))
        columns = [np.repeat(used, width), places, sums[used].ravel(), np.repeat(counts[used], width)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["entry", "place", "total", "members"])

    found = vectors.mapInArrow(add_up, "entry long, place long, total long, members long")
    # Sums of very many large components can pass 64 bits.
    total = F.sum(F.col("total").cast("decimal(38,0)"))
    better = codebooks.reshape(parts * size, width).copy()
    for entry, place, total, members in found.groupBy("entry", "place").agg(total, F.sum("members")).collect():
        better[entry, place] = int(total) // members
    return better.reshape(codebooks.shape)


def learn_codebooks(
    vectors: DataFrame, parts: int = 4, size: int = 256, rounds: int = 4, id_col: str = "vec_id", vector_col: str = "embedding"
) -> np.ndarray:
    """A codebook of ``size`` entries for each of ``parts`` equal parts of the vectors: part, entry, place.

    Entries start as the parts of the vectors with the smallest ids and are moved ``rounds`` times to
    the middle of the parts that are nearest to them, over all vectors. Fewer vectors give fewer
    entries, none give none. Vectors that ``vector_codes`` leaves out are left out here too.
    """
    kept = vectors.filter(_usable(F.col(vector_col), parts)).select(id_col, F.col(vector_col).alias("vector"))
    first = kept.orderBy(F.asc_nulls_last(id_col), "vector").limit(size).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    width = len(first[0]["vector"])
    same = [row["vector"] for row in first if len(row["vector"]) == width]
    codebooks = _whole_numbers(pa.array(same, pa.list_(pa.float64())), parts).transpose(1, 0, 2)
    kept = kept.filter(F.size("vector") == width).select("vector")
    for _ in range(rounds):
        codebooks = _better_codebooks(kept, codebooks)
    return codebooks


def codebook_digest(codebooks: np.ndarray) -> str:
    """SHA-256 of all components in decimal, by part, entry and place, joined by commas."""
    return hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest()


def vector_codes(
    vectors: DataFrame, codebooks: np.ndarray, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label"
) -> DataFrame:
    """The code of each vector: the id, the label, ``code`` and ``error``.

    ``code`` holds the indexes of the nearest entries, part by part, in two hexadecimal digits each, and
    ``error`` is the squared distance of the scaled vector to them. Vectors that are null or empty, hold null or
    non-finite components, or differ in length from the codebooks are left out. Repeated rows are
    coded each on their own. Other columns are not read.
    """
    parts, size, width = codebooks.shape
    if size > 256:
        raise ValueError("codes of two digits need codebooks of at most 256 entries")
    shared = vectors.sparkSession.sparkContext.broadcast(codebooks)
    digits = np.array([f"{i:02x}" for i in range(256)])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [EntryTree(entries) for entries in shared.value]
        for batch in batches:
            points = _whole_numbers(batch.column(2), parts)
            found = [tree.find(points[:, part]) for part, tree in enumerate(trees)]
            code = [digits[index] for index, _ in found]
            joined = [*map("".join, zip(*code, strict=True))]
            columns = [batch.column(0), batch.column(1), pa.array(joined, pa.string()), pa.array(sum(e for _, e in found))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "label", "code", "error"])

    vector = F.col(vector_col)
    kept = vectors.filter(_usable(vector, parts) & (F.size(vector) == parts * width))
    kept = kept.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"), vector)
    found = kept.mapInArrow(encode, "id long, label long, code string, error long")
    return found.withColumnsRenamed({"id": id_col, "label": label_col})


def with_label_errors(codes: DataFrame, label_col: str = "label") -> DataFrame:
    """Adds ``label_error``, the errors of all vectors with the same label; null labels count as one label."""
    codes = stored(codes)
    totals = codes.groupBy(F.col(label_col).alias("same_label")).agg(F.sum("error").alias("label_error"))
    # Labels are few as a rule. With more of them, Spark joins by shuffle and splits a label that has very many rows.
    few = totals.limit(BROADCAST_MAX_ROWS + 1).count() <= BROADCAST_MAX_ROWS
    totals = F.broadcast(totals) if few else totals.hint("merge")
    return codes.join(totals, codes[label_col].eqNullSafe(totals["same_label"]), "left").drop("same_label")
