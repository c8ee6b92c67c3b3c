"""Byte-pair encoding and decoding by a walk over a trie of distinct words.

The encoding of a word is that of one of its prefixes plus a last token, so a trie node needs only
its last token: the one token ending there that may follow the last token of the node where it
begins. Words that share a prefix share its nodes, which are worked out once.
"""

from __future__ import annotations

import json
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.pieces import PieceTable, map_texts

NEVER = 1 << 60


@cache
def byte_letters() -> dict[str, int]:
    """The letters that stand for single bytes in byte-level vocabularies.

    Printable Latin-1 characters stand for themselves, other bytes in order for the characters from 256 on.
    """
    printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = [byte for byte in range(256) if byte not in printable]
    return {chr(b): b for b in printable} | {chr(256 + k): b for k, b in enumerate(others)}


class BytePairs:
    """A byte-level vocabulary with its merges, from the text of a tokenizer's JSON file."""

    def __init__(self, text: str) -> None:
        found = json.loads(text)
        vocabulary, letters = found["model"]["vocab"], byte_letters()
        def to_bytes(token: str) -> bytes:
            return bytes(letters[c] for c in token)

        self.specials = {t["content"]: t["id"] for t in found["added_tokens"]}
        self.ids = {to_bytes(t): i for t, i in vocabulary.items() if t not in self.specials}
        self.bytes_of = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.specials.items()}
        self.merged: dict[tuple[int, int], int] = {}  # the rank of a merge
        self.parts: dict[int, tuple[int, int, int]] = {}  # a token's left and right part, and its rank
        for rank, pair in enumerate(found["model"]["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            a, b, whole = vocabulary[left], vocabulary[right], vocabulary[left + right]
            self.merged[a, b] = rank
            self.parts.setdefault(whole, (a, b, rank))
        self._reach: dict[bytes, int] = {}  # the longest token by its last two bytes
        for token in self.ids:
            self._reach[token[-2:]] = max(self._reach.get(token[-2:], 1), len(token))
        self._fits: dict[tuple[int, int], bool] = {}

    def may_follow(self, a: int, b: int) -> bool:
        """Whether token ``b`` can stand after ``a``: no merge joins them while they are being built.

        Looks back in time from the finished tokens to single bytes. At each moment the two symbols
        at the seam would have merged if their merge ranks before what became of either.
        """
        key, a_ends, b_ends, fits = (a, b), NEVER, NEVER, True
        while True:
            rank = self.merged.get((a, b), NEVER)
            if rank < a_ends and rank <= b_ends and rank != NEVER:
                fits = False
                break
            left, right = self.parts.get(a), self.parts.get(b)
            if right and (not left or right[2] >= left[2]):
                b, b_ends = right[0], right[2]
            elif left:
                a, a_ends = left[1], left[2]
            else:
                break
        if len(self._fits) > 500_000:
            self._fits.clear()
        self._fits[key] = fits
        return fits

    def encode_words(self, words: list[str]) -> list[bytes]:
        """The token ids of each of some distinct words, as little-endian unsigned 32-bit integers.

        Sorted words come in the order of a depth-first walk over their trie. ``path`` holds the last
        token and the depth at which it begins for each node on the way to the current word.
        """
        found, path, before = {}, [(0, 0)], b""
        ids, reach, may_follow, fits = self.ids, self._reach, self.may_follow, self._fits
        encoded = [word.encode() for word in words]
        for word in sorted(encoded):
            shared = 0
            for x, y in zip(before, word, strict=False):
                if x != y:
                    break
                shared += 1
            del path[shared + 1 :]
            for end in range(shared + 1, len(word) + 1):
                far = end - reach.get(word[max(end - 2, 0) : end], 1)
                for begin in range(far if far > 0 else 0, end):
                    token = ids.get(word[begin:end])
                    if token is not None:
                        seam = (path[begin][0], token)
                        if begin == 0 or (fits[seam] if seam in fits else may_follow(*seam)):
                            path.append((token, begin))
                            break
            tokens, at = [], len(word)
            while at:
                token, at = path[at]
                tokens.append(token)
            found[word] = np.array(tokens[::-1], "<u4").tobytes()
            before = word
        return [found[word] for word in encoded]


@cache
def _loaded(text: str) -> tuple[BytePairs, PieceTable]:
    pairs = BytePairs(text)
    return pairs, PieceTable(pairs.encode_words, {t: i.to_bytes(4, "little") for t, i in pairs.specials.items()})


def encode_texts(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and ``tokens``: the token ids of each text as little-endian unsigned 32-bit integers.

    ``tokenizer`` is the path of a byte-level tokenizer's JSON file on the driver. Its special
    strings become their special ids. A null or empty text has no tokens. Every input row gives one
    row, repeated and null ids included; other columns are not read.
    """
    shared = _shared(docs, tokenizer)
    found = map_texts(docs, id_col, text_col, pa.binary(), "binary", lambda: _loaded(shared.value)[1].encode)
    return found.withColumnRenamed("value", "tokens")


def decode_tokens(encoded: DataFrame, tokenizer: str, id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """``id_col``, ``tokens`` and ``decoded``: the text that each row of token ids stands for.

    Special ids give their strings. Bytes that are not UTF-8 become replacement characters, ids
    outside the vocabulary are left out, and null or no tokens give the empty text.
    """
    shared = _shared(encoded, tokenizer)

    def work(batches):
        table = _loaded(shared.value)[0].bytes_of
        rows = np.array([table.get(i, b"") for i in range(max(table) + 1)], object)
        for batch in batches:
            for first in range(0, len(batch), 256):
                part = batch.slice(first, 256)
                texts = []
                for tokens in part.column(1):
                    ids = np.frombuffer(tokens.as_py() or b"", "<u4")
                    texts.append(b"".join(rows[ids[ids < len(rows)]].tolist()).decode("utf-8", "replace"))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["id", "tokens", "decoded"])

    rows = encoded.select(F.col(id_col).alias("id"), F.col(tokens_col).alias("tokens"))
    id_type = rows.schema["id"].dataType.simpleString()
    return rows.mapInArrow(work, f"id {id_type}, tokens binary, decoded string").withColumnRenamed("id", id_col)


def _shared(df: DataFrame, tokenizer: str):
    """The tokenizer's file, a few MB, sent once to each executor."""
    with open(tokenizer, encoding="utf-8") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())
