"""Removes long strings that occur more than once in a corpus, found with run-length compressed indexes.

A text is cut into stretches, each of all the windows of ``length`` bytes that share an anchor: the short string
inside with the lowest hash. Equal windows have equal anchors, so only stretches whose anchor also stands
elsewhere can hold a repeat, and those that are copies of each other are looked at once. What differs
around a shared anchor goes to tasks that index many such stretches at once.

For an anchor with more places than one index should hold, blocks of windows are counted instead, and single
windows only where blocks are alike but not equal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.run_length_index import RunLengthIndex
from estatelens.llm.storage import stored
from estatelens.llm.words import byte_runs, text_blocks

#: Places of an anchor up to which its stretches go into one index.
INDEXED_PLACES = 2048
#: Bytes of text that fill an index; the stretches of one anchor stay together.
INDEX_BYTES = 1 << 19
#: Texts that are cut or put together at once.
_ROWS = 256

_PLACE = ["doc", "digest_of_text"]
_POSITION = np.uint64((1 << 31) - 1)


def _anchor_size(length: int) -> int:
    return max(length // 3, 1)


def _anchor_place(window: np.ndarray, length: int) -> int:
    """Where the anchor of one window is in it, chosen as in ``_stretches``."""
    return int(np.argmin(byte_runs(window, _anchor_size(length)) & ~_POSITION))


def _stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """First window, end (after the last one's last byte) and anchor of each stretch of the texts in ``data``."""
    anchor = _anchor_size(length)
    hashes = byte_runs(data, anchor)
    if len(data) < length:
        return np.zeros(0, int), np.zeros(0, int), np.zeros(0, np.uint64)
    # Of equal anchors in a window the first one counts, so its place belongs to what is compared.
    lowest = (hashes & ~_POSITION) | np.arange(len(hashes), dtype=np.uint64)
    wanted, width = length - anchor + 1, 1
    while width < wanted:
        step = min(width, wanted - width)
        lowest, width = np.minimum(lowest[:-step], lowest[step:]), width + step
    at = (lowest & _POSITION).astype(np.int64)
    windows = np.arange(len(at))
    ends = np.repeat(offsets[1:], np.diff(offsets))[: len(at)]
    inside = windows + length <= ends
    change = np.ones(len(at) + 1, bool)
    change[1:-1] = (at[1:] != at[:-1]) | (ends[1:] != ends[:-1]) | (inside[1:] != inside[:-1])
    bounds = np.flatnonzero(change)
    first, last = bounds[:-1], bounds[1:]
    return first[inside[first]], last[inside[first]] + length - 1, hashes[at[first[inside[first]]]]


def _few_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(0, batch.num_rows, _ROWS):
            yield batch.slice(row, _ROWS)


def _table(names: str, *columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names.split())


def _cut(texts: DataFrame, length: int) -> DataFrame:
    """One row for each stretch: its text, ``first`` and ``end`` byte in it, ``anchor`` and a ``digest`` of its bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_blocks(batch.column(2)):
                first, end, anchors = _stretches(data, offsets, length)
                owner = np.searchsorted(offsets, first, side="right") - 1
                view = memoryview(data)
                spans = zip(first.tolist(), end.tolist(), strict=True)
                digests = np.array([xxhash.xxh3_64_intdigest(view[a:b]) for a, b in spans], np.uint64)
                keys = [batch.column(k).take(pa.array(owner + row)) for k in range(2)]
                places = [first - offsets[owner], end - offsets[owner], anchors.view(np.int64), digests.view(np.int64)]
                yield _table("doc digest_of_text first end anchor digest", *keys, *places)

    return texts.mapInArrow(cut, "doc long, digest_of_text long, first long, end long, anchor long, digest long")


def _with_bytes(stretches: DataFrame, texts: DataFrame) -> DataFrame:
    """Adds the ``bytes`` of each stretch. Every text is joined once, to the list of its stretches."""
    wanted = F.collect_list(F.struct("anchor", "digest", "copies", "first", "end")).alias("wanted")
    joined = texts.join(stretches.groupBy(*_PLACE).agg(wanted), _PLACE).select("text", "wanted")

    def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            for text, rows in zip(batch.column(0), batch.column(1), strict=True):
                data, rows = text.as_buffer(), pa.Table.from_batches([pa.RecordBatch.from_struct_array(rows.values)])
                spans = zip(rows["first"].to_pylist(), rows["end"].to_pylist(), strict=True)
                pieces = pa.array([data[a:b].to_pybytes() for a, b in spans], pa.binary())
                columns = [rows[name].combine_chunks() for name in ("anchor", "digest", "copies")]
                yield _table("anchor digest copies bytes", *columns, pieces)

    return joined.mapInArrow(slices, "anchor long, digest long, copies long, bytes binary")


def _indexed(stretches: DataFrame, length: int) -> DataFrame:
    """Parts of stretches that repeat, ``since`` and ``until``, found by indexes over all stretches with the same anchors."""

    def repeats(anchors: np.ndarray, digests: np.ndarray, texts: list[bytes]) -> pa.RecordBatch:
        index = RunLengthIndex(texts)
        edges = np.flatnonzero(np.diff(index.repeated(length), prepend=False, append=False))
        since, last = edges[::2], edges[1::2] - 1
        owner = index.owner[since]
        start = index.starts[owner]
        return _table("anchor digest since until", anchors[owner], digests[owner], since - start, last + length - start)

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors, digests, texts = np.zeros(0, np.int64), np.zeros(0, np.int64), []
        for batch in batches:
            anchors = np.concatenate([anchors, batch.column(0).to_numpy()])
            digests = np.concatenate([digests, batch.column(1).to_numpy()])
            texts += batch.column(2).to_pylist()
            sizes = np.cumsum([len(t) for t in texts])
            # The last anchor may go on in the next batch.
            ends = np.flatnonzero(np.diff(anchors)) + 1
            done = 0
            while len(ends) and sizes[-1] - (sizes[done - 1] if done else 0) > INDEX_BYTES:
                full = np.searchsorted(sizes[ends - 1], (sizes[done - 1] if done else 0) + INDEX_BYTES)
                end = int(ends[min(full, len(ends) - 1)])
                if end <= done:
                    break
                yield repeats(anchors[done:end], digests[done:end], texts[done:end])
                done = end
            anchors, digests, texts = anchors[done:], digests[done:], texts[done:]
        if texts:
            yield repeats(anchors, digests, texts)

    sent = stretches.select("anchor", "digest", "bytes").repartition("anchor").sortWithinPartitions("anchor")
    return sent.mapInArrow(find, "anchor long, digest long, since long, until long")


def _counted(stretches: DataFrame, length: int) -> DataFrame:
    """The same for anchors with very many places, by counts that Spark combines before it shuffles.

    The windows of a stretch are dealt into blocks by where the anchor is in them, so equal windows are in equal blocks.
    A block is told by its ``core``, which all its windows share, and the few bytes ``before`` and ``after`` it.
    Equal blocks repeat as a whole, and a core that stands once has no repeat. Single windows are only counted in
    blocks with the same core and different bytes around it, once for each such block.
    """
    size = math.isqrt(length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (few for many in batches for few in _few_rows([many])):
            rows = []
            for anchor, digest, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                at = _anchor_place(np.frombuffer(text, np.uint8, length), length)
                for place in range((at + length - len(text)) // size * size, at + 1, size):
                    begin, end = at - place, at - place + length - size + 1
                    core = xxhash.xxh3_128_digest(text[begin:end])
                    rows.append((anchor, digest, begin, core, text[max(begin - size + 1, 0) : begin], text[end : end + size - 1]))
            if rows:
                yield _table("anchor digest begin core before after", *map(pa.array, zip(*rows, strict=True)))

    schema = "anchor long, digest long, begin long, core binary, before binary, after binary"
    block, window = ["core", "before", "after"], ["core", "head", "tail"]
    blocks = stored(stretches.select("anchor", "digest", "bytes").mapInArrow(cut, schema))
    forms = stored(blocks.groupBy(*block).agg(F.count(F.lit(1)).alias("places")))
    # A window begins ``lead`` bytes before the core.
    least, most = F.lit(size - 1) - F.length("after"), F.length("before")
    differing = forms.groupBy("core").agg(F.count(F.lit(1)).alias("forms")).filter("forms > 1")
    single = forms.join(differing.hint("merge"), "core", "left_semi").select(*block, F.explode(F.sequence(least, most)).alias("lead"))
    single = single.withColumns({
        "head": F.substring("before", F.length("before") - F.col("lead") + 1, F.col("lead")),
        "tail": F.substring("after", F.lit(1), F.lit(size - 1) - F.col("lead")),
    })
    several = stored(single.groupBy(*window).agg(F.count(F.lit(1)).alias("places")).filter("places > 1"))
    shared = single.join(several.hint("merge"), window, "left_semi").groupBy(*block)
    repeated = forms.filter("places > 1").select(*block, least.alias("least"), most.alias("most")).union(
        shared.agg(F.min("lead").alias("least"), F.max("lead").alias("most")))
    # All windows of a stretch overlap, so those that repeat cover one part of it.
    found = blocks.join(repeated.hint("merge"), block).groupBy("anchor", "digest")
    return found.agg(F.min(F.col("begin") - F.col("most")).alias("since"), (F.max(F.col("begin") - F.col("least")) + length).alias("until"))


def _without(texts: DataFrame, repeats: DataFrame) -> DataFrame:
    """Cuts all repeated parts, which may overlap, out of their texts."""
    parts = repeats.groupBy(*_PLACE).agg(F.collect_list(F.struct("since", "until")).alias("parts"))
    joined = texts.join(parts, _PLACE, "left").select("id", F.coalesce("text", F.lit("")).alias("text"), "parts")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _few_rows(batches):
            rows = []
            for text, parts in zip(batch.column(1), batch.column(2), strict=True):
                data = np.frombuffer(text.as_buffer(), np.uint8)
                if not parts.is_valid:
                    rows.append((len(data), 0, 0, data.tobytes()))
                    continue
                change = np.zeros(len(data) + 1, np.int64)
                np.add.at(change, parts.values.field("since").to_numpy(), 1)
                np.add.at(change, parts.values.field("until").to_numpy(), -1)
                gone = np.cumsum(change[:-1]) > 0
                spans = int(np.count_nonzero(np.diff(gone, prepend=False) & gone))
                rows.append((len(data), int(gone.sum()), spans, data[~gone].tobytes()))
            columns = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True)]
            yield _table("id n_bytes n_removed n_spans kept", batch.column(0), *columns)

    return joined.mapInArrow(cut, "id long, n_bytes long, n_removed long, n_spans long, kept binary")


def remove_repeated_strings(
    docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Texts without every string of ``length`` bytes that also begins anywhere else, in the same text or another.

    All occurrences go, and repeats are judged on the texts as they come. Returns one row for each input row: the id,
    ``n_bytes`` of the UTF-8 text, ``n_removed``, ``n_spans`` (removed stretches) and ``kept``, the bytes left;
    a cut may fall inside a character. Null and empty texts have no bytes. Repeated rows are copies of each other, so
    they lose whatever is long enough. Other columns are not read.
    """
    text = F.col(text_col).cast("string")
    texts = docs.select(
        F.col(id_col).cast("long").alias("id"),
        # A row is known by its id and text, so that rows with the same id or none stay apart.
        F.coalesce(F.col(id_col).cast("long"), F.lit(0)).alias("doc"),
        F.xxhash64(text).alias("digest_of_text"),
        text.alias("text"),
    )
    stretches = _cut(texts.select(*_PLACE, "text"), length)
    different = F.min("digest") != F.max("digest")
    anchors = stretches.groupBy("anchor").agg(F.count(F.lit(1)).alias("places"), different.alias("mixed"))
    # Stored first: adaptive execution splits an anchor with very many places only in a join of tables.
    anchors = stored(anchors.filter("places > 1"))
    shared = stored(stretches.join(anchors.hint("merge"), "anchor"))
    copied = shared.filter("NOT mixed").select(*_PLACE, F.col("first").alias("since"), F.col("end").alias("until"))

    # Stretches around one anchor that differ somewhere: each text is looked at once, however many copies it has.
    mixed = shared.filter("mixed")
    sample = [F.first(c).alias(c) for c in (*_PLACE, "first", "end", "places")]
    once = stored(mixed.groupBy("anchor", "digest").agg(F.count(F.lit(1)).alias("copies"), *sample))
    whole = once.filter("copies > 1").select("anchor", "digest", F.lit(0).alias("since"), (F.col("end") - F.col("first")).alias("until"))
    few, many = (_with_bytes(once.filter(c), texts) for c in (f"places <= {INDEXED_PLACES}", f"places > {INDEXED_PLACES}"))
    parts = whole.union(_indexed(few, length)).union(_counted(many, length))
    found = mixed.join(parts.hint("merge"), ["anchor", "digest"])
    found = found.select(*_PLACE, (F.col("first") + F.col("since")).alias("since"), (F.col("first") + F.col("until")).alias("until"))
    return _without(texts, copied.union(found)).withColumnRenamed("id", id_col)
