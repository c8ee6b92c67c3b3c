"""Tokenising many texts piece by piece, each distinct piece once.

Texts repeat most of their words. A text is cut where its tokenizer cuts in any case, before a
space that begins a word, and only pieces not met before are tokenised. The table of pieces is
kept for all batches that a Python worker reads, and started anew when it is full, so memory is
bounded and results do not depend on it.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Iterator
from functools import cache

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level tokenizers cut text into words before merging.
WORD_PATTERN = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
#: Anything but the letters of Latin, Greek and Cyrillic, which all versions of Unicode class alike.
_MAY_BE_NEW = re.compile("[^\0-\u052f]")
_LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
#: Pieces remembered by a worker, and the length up to which they are.
MOST_PIECES, LONGEST_PIECE = 600_000, 64
#: Characters of text handled together.
BLOCK_CHARS = 1 << 20


def _library_words(text: str) -> list[str]:
    """The words of a text as the tokenizers library itself cuts them; slow."""
    from tokenizers.pre_tokenizers import ByteLevel

    return [text[a:b] for _, (a, b) in ByteLevel(add_prefix_space=False).pre_tokenize_str(text)]


@cache
def _new_letters() -> re.Pattern:
    """Letters and digits of newer versions of Unicode, which the tokenizers library takes for signs."""
    every = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    found = []
    for before, pattern in (("a", r"\p{L}"), ("1", r"\p{N}")):
        letters = regex.findall(pattern, every)
        words = _library_words("".join(f"{before}{letter}\n" for letter in letters))
        found += set(letters).difference(word[1] for word in words if len(word) == 2)
    return re.compile("[" + re.escape("".join(sorted(found))) + "]" if found else r"(?!)")


def has_new_letters(text: str) -> bool:
    """Whether the library has to cut a text itself."""
    return _MAY_BE_NEW.search(text) is not None and _new_letters().search(text) is not None


def cut_words(text: str) -> list[str]:
    """The words of a text, as byte-level tokenizers of the library cut them."""
    return _library_words(text) if has_new_letters(text) else WORD_PATTERN.findall(text)


def special_splitter(specials: Iterable[str]) -> Callable[[str], list[str]]:
    """Cuts a text at the tokenizer's special strings, which come out as parts of their own."""
    found = sorted(specials, key=len, reverse=True)
    if not found:
        return lambda text: [text]
    pattern = re.compile("(" + "|".join(map(re.escape, found)) + ")")
    return lambda text: [part for part in pattern.split(text) if part]


class PieceTable:
    """Token bytes of texts, made from those of their pieces, and these from those of their words.

    ``encode_words`` gives the token ids of distinct words as bytes, ``specials`` those of the
    special strings. A key without a space stands for itself after a space; a key that begins with
    a space stands for what follows.
    """

    #: Words remembered.
    most_words = MOST_PIECES // 2

    def __init__(self, encode_words: Callable[[list[str]], Iterable[bytes]], specials: dict[str, bytes]) -> None:
        self._encode_words, self._specials = encode_words, specials
        self._known: dict[str, bytes] = {}
        self._words: dict[str, bytes] = {}
        self._split = special_splitter(specials)

    def _learn(self, words: set[str]) -> list[str]:
        """Adds words to the table; returns those too long to stay there."""
        known = self._words
        new = list(words.difference(known, self._specials))
        if len(known) + len(new) > self.most_words:
            known.clear()
            new = list(words.difference(self._specials))
        known.update(zip(new, self._encode_words(new), strict=True))
        known.update(self._specials)
        return [word for word in new if len(word) > LONGEST_PIECE]

    def _encode(self, pieces: list[str]) -> list[bytes]:
        rows, plain = [], not has_new_letters("".join(pieces))
        for piece in pieces:
            if plain and piece[1:].isalpha() and (piece[0] == " " or piece[0].isalpha()):
                rows.append((piece,))
                continue
            row: list[str] = []
            for part in self._split(piece):
                row += [part] if part in self._specials else WORD_PATTERN.findall(part) if plain else cut_words(part)
            rows.append(row)
        passing, known = self._learn(set().union(*rows)), self._words
        found = [known[row[0]] if len(row) == 1 else b"".join(map(known.__getitem__, row)) for row in rows]
        for word in passing:
            del known[word]
        return found

    def _keys(self, text: str) -> list[str]:
        if not _LOOSE_SPACE.search(text):
            keys = text.split(" ")
            keys[0] = " " + keys[0]
            return keys
        words = []
        for part in self._split(text):
            words += cut_words(part) if len(self._split(part + " ")) == 1 else [part]
        return [w[1:] if len(w) > 1 and w[0] == " " and not w[1].isspace() else " " + w for w in words]

    def encode(self, texts: list[str]) -> list[bytes]:
        keys = [self._keys(text) for text in texts]
        known = self._known
        new = list(set().union(*keys).difference(known))
        if len(known) + len(new) > MOST_PIECES:
            known = {}
            new = list(set().union(*keys))
        raw = [key[1:] if key[:1] == " " else " " + key for key in new]
        known.update(zip(new, self._encode(raw), strict=True))
        found = [b"".join(map(known.__getitem__, row)) for row in keys]
        for key in new:
            if len(key) > LONGEST_PIECE:
                del known[key]
        self._known = known if len(known) <= MOST_PIECES else {}
        return found


def text_runs(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    """Runs of rows of about BLOCK_CHARS characters, with the first row's number. Null is the empty text."""
    first, run, size = 0, [], 0
    for row, text in enumerate(texts):
        run.append(text.as_py() or "")
        size += len(run[-1])
        if size >= BLOCK_CHARS:
            yield first, run
            first, run, size = row + 1, [], 0
    if run:
        yield first, run


def map_texts(
    docs: DataFrame,
    id_col: str,
    text_col: str,
    outcome: pa.DataType,
    kind: str,
    setup: Callable[[], Callable[[list[str]], list]],
) -> DataFrame:
    """Applies a function of many texts to a column: ``id_col`` and a column ``value`` of SQL type ``kind``.

    ``setup`` is called once a task and returns the function.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = setup()
        for batch in batches:
            for first, texts in text_runs(batch.column(1)):
                ids = batch.column(0).slice(first, len(texts))
                yield pa.RecordBatch.from_arrays([ids, pa.array(function(texts), outcome)], ["id", "value"])

    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    id_type = texts.schema["id"].dataType.simpleString()
    return texts.mapInArrow(work, f"id {id_type}, value {kind}").withColumnRenamed("id", id_col)


def change_texts(
    docs: DataFrame, text_col: str, setup: Callable[[], Callable[[list[str]], tuple[list[bool], list[str]]]]
) -> DataFrame:
    """The rows of ``docs`` that a function of many texts keeps, with the texts it gives and all other columns.

    ``setup`` is called once a task and returns the function, which says for each text whether its
    row stays and what the text becomes. A null text counts as empty and stays null.
    """

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = setup()
        for batch in batches:
            at = batch.schema.get_field_index(text_col)
            for first, texts in text_runs(batch.column(at)):
                part = batch.slice(first, len(texts))
                keep, changed = function(texts)
                null = part.column(at).is_null().to_pylist()
                new = pa.array([None if gone else t for gone, t in zip(null, changed, strict=True)], part.schema.field(at).type)
                columns = [new if i == at else column for i, column in enumerate(part.columns)]
                yield pa.RecordBatch.from_arrays(columns, schema=part.schema).filter(pa.array(keep, pa.bool_()))

    return docs.mapInArrow(work, docs.schema)
