"""Links vectors that point the same way, by counting collisions on one-dimensional projections.

Vectors are sorted along many projections, each within coarse cells of a few others. Every vector
looks at the neighbours in a window around its own place; a pair that lies within such windows on
enough of all projections is verified by its cosine. The width of the windows and the wanted count
follow from how far two vectors of the least cosine can lie apart. Cells are always looked at whole;
one that a dense topic fills beyond what a task should hold is dealt into blocks, and every two of
them form a cell of their own, so that all its pairs still meet.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.components import connected_components
from estatelens.llm.words import mix
from estatelens.operators.common import cut_lineage

PROJECTIONS = 64
#: The chance to miss a pair of just the least cosine, over all sorted orders.
MISS = 1e-4
#: Unrelated vectors that may share a vector's cell in one order.
STRANGERS = 50
#: Vectors that a cell may hold before it is dealt into blocks of half as many.
CELL_VECTORS = 16_384
#: Vectors of one component that are compared at once when links are counted.
BLOCK = 1024


@dataclass(frozen=True)
class Layout:
    """How ``count`` vectors are laid out so that pairs of ``cosine`` meet."""

    cosine: float
    count: int

    @property
    def spread(self) -> float:
        """Standard deviation of a pair's distance on a projection, for directions of norm one a component."""
        return math.sqrt(2 - 2 * self.cosine)

    @property
    def window(self) -> float:
        return 3 * self.spread

    @property
    def collisions(self) -> int:
        """Windows that a pair shares at least: six standard deviations below what pairs of the least cosine share."""
        share = math.erf(3 / math.sqrt(2))
        return math.floor(PROJECTIONS * share - 6 * math.sqrt(PROJECTIONS * share * (1 - share)) - 1)

    @property
    def cell(self) -> float:
        return 6 * self.spread

    @property
    def shared_coordinates(self) -> int:
        """Coordinates of a cell; unrelated vectors agree on one with a chance of about a half."""
        return max(2, math.ceil(math.log(max(self.count, 1) / STRANGERS, 2)) if self.count > STRANGERS else 2)

    @property
    def orders(self) -> int:
        meet = (1 - math.sqrt(2 / math.pi) * self.spread / self.cell) ** self.shared_coordinates * 0.99
        return math.ceil(math.log(MISS) / math.log(1 - meet))


def _directions(size: int, count: int, seed: int) -> np.ndarray:
    return np.random.default_rng([seed, size]).standard_normal((size, count))


def _unit(vectors: np.ndarray) -> np.ndarray:
    rows = vectors.astype(np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)  # no overflow for very long vectors
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Ids and components, as bytes, of the vectors that have a direction."""
    for batch in batches:
        ids, found = [], []
        for key, row in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
            if key is not None and row.is_valid and len(row.values):
                vector = np.asarray(row.values.to_numpy(zero_copy_only=False), np.float64)
                if np.isfinite(vector).all() and vector.any():
                    ids.append(key)
                    found.append((vector + 0.0).tobytes())
        yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), pa.array(found, pa.binary())], ["id", "vector"])


def _by_size(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and matrix of the vectors of each length."""
    sizes = np.array([len(v.as_buffer()) for v in vectors])
    for size in np.unique(sizes):
        rows = np.flatnonzero(sizes == size)
        yield rows, np.frombuffer(b"".join(vectors[r].as_py() for r in rows.tolist())).reshape(len(rows), -1)


def _cells(layout: Layout, vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For every order: row numbers, the cell of each vector and its place along the order's projection."""
    for rows, found in _by_size(vectors):
        unit = _unit(found)
        for order in range(layout.orders):
            values = unit @ _directions(unit.shape[1], layout.shared_coordinates + 1, order)
            shift = np.random.default_rng([order, 1]).random(layout.shared_coordinates)
            corners = np.floor(values[:, 1:] / layout.cell + shift).astype(np.int64)
            cells = np.full(len(unit), order * 100_003 + unit.shape[1], np.uint64)
            for k in range(corners.shape[1]):
                cells = mix(cells * np.uint64(0x9E3779B97F4A7C15) + corners[:, k].view(np.uint64))
            yield rows, cells, values[:, 0]


def _tallied(layout: Layout):
    """How many vectors of a batch each cell holds."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, cells, _ in _cells(layout, batch.column(0)):
                found, counts = np.unique(cells, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(counts)], ["cell", "n"])

    return work


def _dense_cells(vectors: DataFrame, layout: Layout, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The cells of more than ``most`` vectors, in rising order, and how many blocks each is dealt into."""
    if layout.count <= most:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    tallies = vectors.select("vector").mapInArrow(_tallied(layout), "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n"))
    found = tallies.filter(F.col("n") > most).toArrow()
    cells, counts = found["cell"].to_numpy().view(np.uint64), found["n"].to_numpy()
    order = np.argsort(cells)
    return cells[order], -(-2 * counts[order] // most)


def _placed(layout: Layout, dense: Broadcast):
    """For every order: the cell of each vector and its place; of a dense cell, one cell for each two blocks."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, blocks = dense.value
        for batch in batches:
            if not len(batch):
                continue
            names = mix(batch.column(0).to_numpy().view(np.uint64))
            for rows, cells, places in _cells(layout, batch.column(1)):
                at = np.searchsorted(known, cells)
                is_dense = np.append(known, np.uint64(0))[at] == cells
                is_dense &= at < len(known)
                count = np.where(is_dense, np.append(blocks, 1)[at], 1)
                own = (names[rows] % count.astype(np.uint64)).astype(np.int64)
                for step in range(max(1, count.max() - 1)):
                    chosen = np.flatnonzero((count > step + 1) | (step == 0))
                    a, n = own[chosen], count[chosen]
                    b = (a + step + 1) % n
                    pair = (np.minimum(a, b) * n + np.maximum(a, b)).astype(np.uint64)
                    cell = np.where(n > 1, mix(cells[chosen] + mix(pair + np.uint64(1))), cells[chosen])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(cell.view(np.int64)), pa.array(places[chosen]), *batch.take(pa.array(rows[chosen])).columns],
                        ["cell", "place", "id", "vector"],
                    )

    return work


def _whole_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same sorted rows, cut only where a cell ends."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not len(batch):
            continue
        cells = batch.column(0).to_numpy()
        first, last = (int(np.searchsorted(cells, cells[-1], side)) for side in ("left", "right"))
        if held and held[0].column(0)[0].as_py() != cells[0]:
            yield pa.concat_batches(held)
            held = []
        if first:
            yield pa.concat_batches([*held, batch.slice(0, first)])
            held = []
        held.append(batch.slice(first, last - first))
    if held:
        yield pa.concat_batches(held)


def _met(layout: Layout):
    """Verified pairs among the vectors of sorted cells; a vector gives one for each group it meets."""

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _whole_cells(batches):
            cells, places, ids = (batch.column(k).to_numpy() for k in range(3))
            for rows, vectors in _by_size(batch.column(3)):
                unit = _unit(vectors)
                spots = (unit @ _directions(unit.shape[1], PROJECTIONS, 1_000_003)).astype(np.float32)
                cell, place, names = cells[rows], places[rows], ids[rows]
                group = np.arange(len(rows))  # grows together along the pairs given so far
                left = np.arange(len(rows) - 1)
                step = 1
                while len(left):
                    left = left[left + step < len(rows)]
                    right = left + step
                    near = (cell[left] == cell[right]) & (place[right] - place[left] <= layout.window)
                    left, right = left[near], right[near]
                    apart = group[left] != group[right]
                    a, b = left[apart], right[apart]
                    shared = (np.abs(spots[a] - spots[b]) <= layout.window).sum(axis=1)
                    a, b = a[shared >= layout.collisions], b[shared >= layout.collisions]
                    close = np.einsum("ij,ij->i", unit[a], unit[b]) >= layout.cosine
                    a, b = a[close], b[close]
                    if len(a):
                        np.minimum.at(group, b, group[a])
                        group = group[group]
                        yield pa.RecordBatch.from_arrays([pa.array(names[a]), pa.array(names[b])], ["a", "b"])
                    step += 1

    return work


def _counted(cosine: float):
    """Of two blocks of a component, how many vectors of the right one each of the left one is linked with."""

    def work(table: pa.Table) -> pa.Table:
        table = table.combine_chunks()
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        is_left = table["is_left"].to_numpy(zero_copy_only=False)
        unit = _unit(np.frombuffer(b"".join(table["vector"].to_pylist())).reshape(len(ids), -1))
        links = (unit[is_left] @ unit[~is_left].T >= cosine) | (ids[is_left][:, None] == ids[~is_left])
        return pa.table({"id": ids[is_left], "links": (links @ copies[~is_left]).astype(np.int64)})

    return work


def vector_links(
    vectors: DataFrame, cosine: float = 0.95, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Which vectors point nearly the same way: ``id_col``, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked when their cosine, in double precision, is at least ``cosine``.
    ``n_links`` counts the other vectors linked directly, ``component_id`` is the smallest id
    reachable by links, and ``kept`` says that it is the vector's own. Vectors that are null, empty,
    zero or hold null or non-finite values are linked with nothing, as are null ids; vectors of
    different lengths are not linked. Every input row gives one row. Rows that repeat an id count as
    one vector if they are equal; otherwise each of them links the id. Other columns are not read.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    usable = cut_lineage(rows.mapInArrow(_usable, "id long, vector binary").distinct())
    # Equal vectors are one from here on.
    firsts = cut_lineage(usable.groupBy("vector").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")))
    layout = Layout(cosine, firsts.count())
    dense = vectors.sparkSession.sparkContext.broadcast(_dense_cells(firsts, layout, CELL_VECTORS))
    placed = firsts.select(F.col("first").alias("id"), "vector").mapInArrow(
        _placed(layout, dense), "cell long, place double, id long, vector binary"
    )
    # No cell lies in two partitions, where its vectors would not meet.
    ordered = placed.repartitionByRange("cell").sortWithinPartitions("cell", "place")
    pairs = ordered.mapInArrow(_met(layout), "a long, b long").distinct()
    same = usable.join(firsts.select("vector", "first"), "vector").select(F.col("id").alias("a"), F.col("first").alias("b"))
    groups = connected_components(pairs.union(same.filter("a != b")))
    groups = groups.union(groups.select("component", "component").distinct())

    # Links lie within components, so these are counted block by block without listing pairs.
    members = firsts.join(groups, firsts["first"] == groups.node).select(
        "component", F.col("first").alias("id"), "vector", "copies", F.octet_length("vector").alias("size")
    )
    sizes = members.groupBy("component", "size").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks"))
    members = members.join(sizes, ["component", "size"]).withColumn("own", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))
    sides = [
        members.withColumn("other", others).select(
            "component", "size", F.col(x).alias("x"), F.col(y).alias("y"), "id", "vector", "copies", F.lit(is_left).alias("is_left")
        )
        for x, y, is_left in (("own", "other", True), ("other", "own", False))
    ]
    counted = sides[0].union(sides[1]).groupBy("component", "size", "x", "y").applyInArrow(_counted(cosine), "id long, links long")
    counted = counted.groupBy("id").agg(F.sum("links").alias("links"))
    links = (
        usable.join(firsts, "vector")
        .join(counted.withColumnRenamed("id", "first"), "first", "left")
        .groupBy("id")
        .agg(F.max(F.coalesce("links", "copies") - 1).alias("n_links"))
    )
    found = rows.select("id").join(links, "id", "left").join(groups, F.col("id") == groups.node, "left")
    return found.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component", "id").alias("component_id"),
    ).withColumn("kept", F.coalesce(F.col("component_id") == F.col(id_col), F.lit(True)))
