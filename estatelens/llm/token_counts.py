"""Counts tokens by merging the symbols of many words at once.

The symbols of all new words lie in one flat array. In each round every word applies its
lowest-ranked pair wherever it occurs; when no word has a pair left, the surviving symbols are
its tokens.
"""

from __future__ import annotations

import json
import unicodedata
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from estatelens.llm.byte_pairs import byte_letters
from estatelens.llm.pieces import LONGEST_PIECE, MOST_PIECES, has_new_letters, map_texts, special_splitter

WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+")
#: Sigma has one lower-case form here, and two letters have forms newer than Python's tables.
LOWER_FIRST = str.maketrans("\u03a3\ua7cb\ua7dc", "\u03c3\u0264\u019b")
NO_RANK = np.int64(1 << 40)


@cache
def _library(text: str):
    """The tokenizers library, for texts with letters that it classes in its own way."""
    from tokenizers import Tokenizer

    return Tokenizer.from_str(text)


class WordMerges:
    """Merges of a lower-casing vocabulary whose words end in a marked symbol, from a tokenizer's JSON text."""

    def __init__(self, text: str) -> None:
        self._text = text
        found = json.loads(text)
        model = found["model"]
        vocabulary, mark = model["vocab"], model["end_of_word_suffix"]
        self.specials = [t["content"] for t in found["added_tokens"]]
        letters = {byte: letter for letter, byte in byte_letters().items()}
        self._inner = np.array([vocabulary[letters[b]] for b in range(256)], np.int64)
        self._final = np.array([vocabulary[letters[b] + mark] for b in range(256)], np.int64)
        merges = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        pairs = np.array([vocabulary[a] << 32 | vocabulary[b] for a, b in merges], np.int64)
        results = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self._order = np.argsort(pairs, kind="stable")
        self._pairs, self._results = pairs[self._order], results
        self._known: dict[str, int] = {}
        self._split = special_splitter(self.specials)

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        at = np.minimum(np.searchsorted(self._pairs, pairs), len(self._pairs) - 1)
        return np.where(self._pairs[at] == pairs, self._order[at], NO_RANK)

    def count_symbols(self, words: list[bytes]) -> np.ndarray:
        """How many symbols of each word survive all merges; words are not empty."""
        sizes = np.array([len(w) for w in words], np.int64)
        left = sizes.copy()
        data = np.frombuffer(b"".join(words), np.uint8)
        symbols, owners = self._inner[data], np.repeat(np.arange(len(words)), sizes)
        last = np.cumsum(sizes) - 1
        symbols[last] = self._final[data[last]]
        ranks = self._ranks(symbols[:-1], symbols[1:]) if len(symbols) > 1 else np.zeros(0, np.int64)
        ranks = np.append(ranks, NO_RANK)  # of each symbol with the next
        ranks[last] = NO_RANK
        while len(symbols):
            begins = np.flatnonzero(np.diff(owners, prepend=-1))
            lengths = np.diff(begins, append=len(owners))
            lowest = np.minimum.reduceat(ranks, begins)
            busy = np.repeat(lowest < NO_RANK, lengths)
            lowest = np.repeat(lowest, lengths)[busy]
            symbols, owners, ranks = symbols[busy], owners[busy], ranks[busy]
            hit = np.flatnonzero(ranks == lowest)
            if not len(hit):
                break
            # Where equal symbols overlap, the leftmost pair merges and the one after it waits.
            run = np.cumsum(np.diff(hit, prepend=-2) != 1)
            place = np.arange(len(hit)) - np.searchsorted(run, run)
            hit = hit[place % 2 == 0]
            symbols[hit] = self._results[ranks[hit]]
            left -= np.bincount(owners[hit], minlength=len(left))
            keep = np.ones(len(symbols), bool)
            keep[hit + 1] = False
            changed = np.zeros(len(symbols), bool)
            changed[hit] = True
            symbols, owners, ranks, changed = symbols[keep], owners[keep], ranks[keep], changed[keep]
            fresh = np.flatnonzero(changed[:-1] | changed[1:])
            same = owners[fresh] == owners[fresh + 1]
            ranks[fresh] = np.where(same, self._ranks(symbols[fresh], symbols[fresh + 1]), NO_RANK)
            ranks[-1] = NO_RANK
        return left

    def _count_pieces(self, pieces: list[str]) -> list[int]:
        words: list[bytes] = []
        begins, extra = [], []
        for piece in pieces:
            begins.append(len(words))
            if has_new_letters(piece):
                extra.append(len(_library(self._text).encode(piece, add_special_tokens=False).ids))
                continue
            extra.append(0)
            for part in self._split(piece):
                if part in self.specials:
                    extra[-1] += 1
                    continue
                part = unicodedata.normalize("NFC", part).translate(LOWER_FIRST).lower()
                words += [w.encode() for w in WORDS.findall(part)]
        distinct = list(set(words))
        sizes = dict(zip(distinct, self.count_symbols(distinct).tolist(), strict=True)) if distinct else {}
        sums = np.cumsum([0] + [sizes[w] for w in words])
        return (sums[[*begins[1:], len(words)]] - sums[begins] + np.array(extra)).tolist()

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text. No token spans a space, so texts are counted piece by piece."""
        rows = [text.split(" ") for text in texts]
        new = list(set().union(*rows).difference(self._known))
        if len(self._known) + len(new) > MOST_PIECES:
            self._known = {}
            new = list(set().union(*rows))
        known = self._known
        if new:
            known.update(zip(new, self._count_pieces(new), strict=True))
        found = [sum(map(known.__getitem__, row)) for row in rows]
        for piece in new:
            if len(piece) > LONGEST_PIECE:
                del known[piece]
        return found


@cache
def _loaded(text: str) -> WordMerges:
    return WordMerges(text)


def count_tokens(docs: DataFrame, tokenizer: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_bytes`` (of the text in UTF-8) and ``n_tokens`` of each text.

    ``tokenizer`` is the path of a word-end tokenizer's JSON file on the driver. Special strings in
    a text count as one token each. A null or empty text has none. Every input row gives one row,
    repeated and null ids included; other columns are not read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def setup():
        merges = _loaded(shared.value)
        return lambda texts: [
            {"n_bytes": len(text.encode()), "n_tokens": n} for text, n in zip(texts, merges.count(texts), strict=True)
        ]

    kind = pa.struct([("n_bytes", pa.int64()), ("n_tokens", pa.int64())])
    found = map_texts(docs, id_col, text_col, kind, "struct<n_bytes:long,n_tokens:long>", setup)
    return found.select(F.col(id_col), "value.n_bytes", "value.n_tokens")
