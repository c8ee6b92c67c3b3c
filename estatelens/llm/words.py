"""Vectorised splitting and hashing of the words of many UTF-8 texts at once.

Every word pattern used by the corpus operators excludes only ASCII characters, so whether a
character belongs to a word can be read from single bytes: all bytes of a non-ASCII character
are 128 or more and always belong to a word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that are hashed together; a longer text is hashed alone.
BLOCK_BYTES = 1 << 20
#: Longer words get a cryptographic hash, as sums of powers modulo 2**64 agree for some long words.
LONG_WORD = 256

_BYTES = np.arange(256)
_UPPER = (_BYTES >= ord("A")) & (_BYTES <= ord("Z"))
LOWER_ASCII = np.where(_UPPER, _BYTES + 32, _BYTES).astype(np.uint8)
SAME_BYTES = _BYTES.astype(np.uint8)

#: Words are runs of anything but ASCII white space.
SPACED_WORDS = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))
#: Words are runs of ASCII letters and digits and of all non-ASCII characters.
LETTER_WORDS = (
    (_BYTES >= 128) | _UPPER | ((_BYTES >= ord("a")) & (_BYTES <= ord("z"))) | ((_BYTES >= 48) & (_BYTES <= 57))
)

_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_powers: dict[str, np.ndarray] = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def mix(x: np.ndarray) -> np.ndarray:
    """Spreads the bits of 64-bit values, one to one."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _powers_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64."""
    if len(_powers["up"]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        for name, base in (("up", _BASE), ("down", pow(_BASE, -1, 2**64))):
            row = np.full(size, base, np.uint64)
            row[0] = 1
            _powers[name] = np.multiply.accumulate(row)
        if size > 16 * BLOCK_BYTES:  # serve a huge text once, don't keep its tables
            up, down = _powers["up"], _powers["down"]
            _powers.update(up=np.ones(1, np.uint64), down=np.ones(1, np.uint64))
            return up, down
    return _powers["up"], _powers["down"]


@dataclass
class Words:
    """The words of a block of texts: byte spans in ``data``, hashes, and where each text's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    bounds: np.ndarray

    def of(self, row: int) -> slice:
        return slice(self.bounds[row], self.bounds[row + 1])


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cuts a string column into runs of rows of about ``block_bytes``: first row, bytes, row offsets. Null is empty."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    if not len(texts):
        return
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + block_bytes, side="right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, fold: np.ndarray = SAME_BYTES) -> np.ndarray:
    """A hash of the bytes of each span; equal for equal bytes, wherever they stand."""
    up, down = _powers_to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[fold][data] * up[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def split_words(data: np.ndarray, offsets: np.ndarray, word_bytes: np.ndarray, fold: np.ndarray = SAME_BYTES) -> Words:
    """Finds and hashes the words of texts that lie back to back in ``data``.

    ``word_bytes`` says which bytes belong to words, ``fold`` maps bytes before hashing. Equal
    words have equal hashes in every process.
    """
    n = len(data)
    inside = np.zeros(n + 2, bool)
    inside[1:-1] = word_bytes[data]
    begin = inside[1:] & ~inside[:-1]
    end = inside[:-1] & ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < n)]
    begin[edges] = inside[edges + 1]
    end[edges] = inside[edges]
    starts, ends = np.flatnonzero(begin), np.flatnonzero(end)
    hashes = span_hashes(data, starts, ends, fold)
    for k in np.flatnonzero(ends - starts > LONG_WORD):
        digest = hashlib.blake2b(fold[data[starts[k] : ends[k]]].tobytes(), digest_size=8).digest()
        hashes[k] = int.from_bytes(digest, "little")
    return Words(data, starts, ends, hashes, np.searchsorted(starts, offsets))


def byte_runs(data: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive bytes; fewer bytes give none."""
    if len(data) < size:
        return np.zeros(0, np.uint64)
    up, down = _powers_to(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[: len(data)], out=sums[1:])
    return mix((sums[size:] - sums[:-size]) * down[: len(sums) - size])


def window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive values; fewer values give none."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(0xD6E8FEB86659FD93) + words[k : k + n]
    return mix(total)
