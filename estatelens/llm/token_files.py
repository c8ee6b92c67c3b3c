"""Token ids on disk: one concatenated array in id order, with Elias-Fano coded document boundaries.

A data set of blocks, each a row of a Parquet file that holds the ids of many documents back to
back. Where documents end, and which ids they have, are rising sequences, stored in near-minimal
space: the low bits of each value as they are and the high bits in unary. Parquet carries the
blocks so that Spark's committers and any storage it can reach serve them.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from estatelens.llm.byte_pairs import byte_letters
from estatelens.llm.piece_arrays import PieceArrays

#: Token ids after which a block is closed; a longer document fills a block of its own.
BLOCK_TOKENS = 1 << 19
#: Every so many values, the place of a value's high bits is noted for direct access.
SAMPLE = 256

_BLOCK = (
    "part int, block int, start_in_part long, tokens long, documents long, null_ids long, first_id long, "
    "doc_ids binary, ends binary, width int, ids binary"
)


class EliasFano:
    """A rising sequence of unsigned integers; ``select(i)`` gives a value without unpacking the others."""

    def __init__(self, data: bytes) -> None:
        head = np.frombuffer(data, "<u8", 3)
        self.count, self.low_width, high_bytes = (int(x) for x in head)
        samples = -(-self.count // SAMPLE)
        self._samples = np.frombuffer(data, "<u4", samples, 24)
        self._high = np.frombuffer(data, np.uint8, high_bytes, 24 + 4 * samples)
        self._low = np.frombuffer(data, np.uint8, -1, 24 + 4 * samples + high_bytes)

    @staticmethod
    def encode(values: np.ndarray) -> bytes:
        values = np.asarray(values, np.uint64)
        count = len(values)
        top = int(values[-1]) if count else 0
        width = max((top // count).bit_length() - 1, 0) if count else 0
        places = (values >> np.uint64(width)).astype(np.int64) + np.arange(count)
        high = np.zeros(int(places[-1]) + 1 if count else 0, np.uint8)
        high[places] = 1
        low = (values[:, None] >> np.arange(width, dtype=np.uint64)) & np.uint64(1)
        high, low = np.packbits(high), np.packbits(low.astype(np.uint8).reshape(-1))
        head = np.array([count, width, len(high)], "<u8")
        return b"".join(x.tobytes() for x in (head, places[::SAMPLE].astype("<u4"), high, low))

    def select(self, i: int) -> int:
        if not 0 <= i < self.count:
            raise IndexError(i)
        place = int(self._samples[i // SAMPLE])
        byte, left = place // 8, i % SAMPLE + int(self._high[place // 8] >> (8 - place % 8)).bit_count()
        while (ones := int(self._high[byte]).bit_count()) <= left:
            byte, left = byte + 1, left - ones
        place = 8 * byte + int(np.flatnonzero(np.unpackbits(self._high[byte : byte + 1]))[left])
        at = i * self.low_width
        bits = np.unpackbits(self._low[at // 8 : (at + self.low_width + 7) // 8])[at % 8 :][: self.low_width]
        return ((place - i) << self.low_width) + sum(int(bit) << k for k, bit in enumerate(bits))

    def values(self) -> np.ndarray:
        places = np.flatnonzero(np.unpackbits(self._high))[: self.count].astype(np.uint64)
        high = (places - np.arange(self.count, dtype=np.uint64)) << np.uint64(self.low_width)
        bits = np.unpackbits(self._low, count=self.count * self.low_width).reshape(self.count, self.low_width)
        return high + (bits.astype(np.uint64) << np.arange(self.low_width, dtype=np.uint64)).sum(axis=1, dtype=np.uint64)


@cache
def _table(tokenizer: str) -> tuple[PieceArrays, int]:
    """The tokenizers library behind arrays of pieces, and the bytes that an id needs."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs one task on each core
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)
    width = 2 if library.get_vocab_size() <= 1 << 16 else 4
    added = {t.content: i.to_bytes(width, "little") for i, t in library.get_added_tokens_decoder().items()}
    # Words are cut and spelled in the vocabulary's letters here, so the library's merge model gets them as they are.
    letters = str.maketrans({chr(byte): letter for letter, byte in byte_letters().items()})
    merge = library.model.tokenize

    def encode_words(words: list[str]) -> list[bytes]:
        # No text holds the byte 255, whose letter is its own.
        spelled = b"\xff".join(map(str.encode, words)).decode("latin-1").translate(letters).split("\xff") if words else []
        rows = [[t.id for t in merge(word)] for word in spelled]
        data = np.array(list(chain.from_iterable(rows)), f"<u{width}").tobytes()
        ends = np.cumsum([width * len(row) for row in rows]).tolist()
        return [data[a:b] for a, b in zip([0, *ends], ends, strict=False)]

    return PieceArrays(encode_words, added, width), width


def _block(ids: list[int | None], rows: list[bytes], width: int) -> list:
    known = np.array([i for i in ids if i is not None], np.int64)
    first = int(known[0]) if len(known) else 0
    ends = np.cumsum([len(r) // width for r in rows])
    above = known.view(np.uint64) - np.uint64(first % 2**64)
    columns = [int(ends[-1]), len(ids), len(ids) - len(known), first, EliasFano.encode(above), EliasFano.encode(ends)]
    return [*columns, width, b"".join(rows)]


def write_token_files(
    docs: DataFrame, path: str, tokenizer: str, end_id: int = 0, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Writes the token ids of all texts to the new folder ``path`` in ascending order of ``id_col``.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file on the driver. Each document
    ends with ``end_id``, so a null or empty text holds that alone. Null ids come first; rows that
    repeat an id are ordered by their texts. Other columns are not read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, width = _table(shared.value)
        end = end_id.to_bytes(width, "little")
        names = [f.split()[0] for f in _BLOCK.split(", ")]
        kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
        types = [kinds[f.split()[1]] for f in _BLOCK.split(", ")]
        part, number, start, ids, rows, size = TaskContext.get().partitionId(), 0, 0, [], [], 0

        def closed() -> pa.RecordBatch:
            row = [part, number, start, *_block(ids, rows, width)]
            return pa.RecordBatch.from_arrays([pa.array([x], t) for x, t in zip(row, types, strict=True)], names)

        for batch in batches:
            for doc_id, tokens in zip(batch.column(0).to_pylist(), table.encode(batch.column(1)), strict=True):
                ids.append(doc_id)
                rows.append(tokens + end)
                size += len(rows[-1]) // width
                if size >= BLOCK_TOKENS:
                    yield closed()
                    number, start, ids, rows, size = number + 1, start + size, [], [], 0
        if ids:
            yield closed()

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    ordered = texts.repartitionByRange("id").sortWithinPartitions("id", "text")
    ordered.mapInArrow(blocks, _BLOCK).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """The documents of a folder of token files: ``doc_id``, ``start``, ``n_tokens`` and ``tokens``.

    ``start`` counts the ids of all documents before; ``tokens`` are little-endian unsigned 32-bit integers.
    """
    files = spark.read.schema(_BLOCK).parquet(path)
    # One row for each written part, so the running total is over a short list.
    parts = files.groupBy("part").agg(F.sum("tokens").alias("size"))
    before = F.sum("size").over(Window.orderBy("part")) - F.col("size")
    parts = parts.select("part", before.alias("start_of_part"))

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                known, bounds, nulls = EliasFano(row["doc_ids"]), EliasFano(row["ends"]), row["null_ids"]
                ids, found, start = np.frombuffer(row["ids"], f"<u{row['width']}"), [], 0
                for place in range(bounds.count):
                    end = bounds.select(place)
                    doc_id = None if place < nulls else row["first_id"] + known.select(place - nulls)
                    found.append((doc_id, row["start"] + start, end - start, ids[start:end].astype("<u4").tobytes()))
                    start = end
                columns = zip(zip(*found, strict=True), [pa.int64()] * 3 + [pa.binary()], strict=True)
                names = ["doc_id", "start", "n_tokens", "tokens"]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in columns], names)

    found = files.join(parts, "part").withColumn("start", F.col("start_of_part") + F.col("start_in_part"))
    found = found.select("start", "null_ids", "first_id", "doc_ids", "ends", "width", "ids")
    return found.mapInArrow(documents, "doc_id long, start long, n_tokens long, tokens binary")
