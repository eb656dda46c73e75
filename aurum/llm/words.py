"""Words, word hashes and shingles of whole Arrow columns of text, without a Python loop per word.

A word is a run of ASCII letters, digits and non-ASCII characters; A-Z counts as a-z. All functions
work on the UTF-8 bytes of a slice of texts at once. A null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2^64
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    x = values.astype(np.uint64, copy=True)
    x ^= x >> np.uint64(30)
    x *= np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    code = np.arange(256)
    upper = (code >= 65) & (code <= 90)
    lowered = np.where(upper, code + 32, code)
    inside = (code >= 128) | ((lowered >= 97) & (lowered <= 122)) | ((code >= 48) & (code <= 57))
    return inside, mix((lowered + 1).astype(np.uint64) * np.uint64(_BASE))


IN_WORD, BYTE_VALUE = _byte_tables()
_powers = {"up": np.ones(1, np.uint64), "down": np.ones(1, np.uint64)}


def _power(direction: str, length: int) -> np.ndarray:
    """base^0 .. base^(length-1) modulo 2^64, upwards or for the inverse; grown by doubling and kept."""
    table = _powers[direction]
    base = _BASE if direction == "up" else _INVERSE
    while len(table) < length:
        table = np.concatenate([table, table * np.uint64(pow(base, len(table), 1 << 64))])
        _powers[direction] = table
    return table[:length]


@dataclass
class Words:
    """Words of several texts in order: text i has the words first[i] .. first[i + 1]."""

    first: np.ndarray
    hashes: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a column into runs of whole texts of about `limit` bytes, each with its first row number."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    sizes = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False))
    start = 0
    while start < len(texts):
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + limit, side="right")))
        yield start, texts.slice(start, end - start)
        start = end


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts on end, and where each text starts (one more offset than texts)."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = texts.buffers()[2]
    if data is None or offsets[-1] == offsets[0]:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def word_hashes(texts: pa.Array) -> Words:
    """A 64-bit hash of every word: a polynomial of its byte values, taken from prefix sums."""
    data, offsets = utf8_bytes(texts)
    if not len(data):
        return Words(np.zeros(len(offsets), np.int64), np.zeros(0, np.uint64))
    inside = IN_WORD[data]
    opens = inside.copy()
    opens[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = offsets[(offsets > 0) & (offsets < len(data))]  # a word never runs on into the next text
    opens[edges] |= inside[edges]
    closes[edges - 1] |= inside[edges - 1]
    starts, ends = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(BYTE_VALUE[data] * _power("up", len(data)), out=sums[1:])
    hashes = mix((sums[ends] - sums[starts]) * _power("down", len(data))[starts])
    return Words(np.searchsorted(starts, offsets), hashes)


def word_hash(word: str) -> int:
    """The hash `word_hashes` gives to one word."""
    return int(word_hashes(pa.array([word])).hashes[0])


def shingle_hashes(words: Words, size: int, short: bool = True) -> Words:
    """Hashes of every run of `size` words within a text.

    With `short`, a text of 1 to size - 1 words has one shingle made of all its words; without, none.
    """
    counts = words.counts()
    least = np.minimum(counts, 1) if short else 0
    made = np.maximum(counts - size + 1, least)
    first = np.concatenate([[0], np.cumsum(made)]).astype(np.int64)
    at = np.arange(first[-1]) + np.repeat(words.first[:-1] - first[:-1], made)
    if not len(at):
        return Words(first, np.zeros(0, np.uint64))
    ends = np.repeat(words.first[1:], made)
    total = np.zeros(len(at), np.uint64)
    for k in range(size):
        here = at + k
        known = words.hashes[np.minimum(here, len(words.hashes) - 1)]
        total = total * np.uint64(_BASE) + np.where(here < ends, known, np.uint64(k + 1))
    return Words(first, mix(total))
