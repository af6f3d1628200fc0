"""Array work on columns of texts, for use inside Spark tasks.

A column of texts is handled as one array of UTF-8 bytes with the offsets of its texts, so
that a task splits and hashes millions of words without a Python loop over them. White space
means the six ASCII characters tab to carriage return and space.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

#: Bytes of text that are worked on at once; a longer text is worked on alone.
SLICE_BYTES = 4 << 20

WHITE = np.zeros(256, bool)
WHITE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256)
_LOWER[65:91] += 32
_BYTE_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) | np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)


class Texts(NamedTuple):
    data: np.ndarray  # UTF-8 bytes of all texts
    offsets: np.ndarray  # where each text begins, and the end


class Words(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray  # of each text: the number of its first word, and the end


def text_bytes(column: pa.Array) -> Texts:
    """The bytes of a text column; a null counts as an empty text."""
    if not pa.types.is_large_binary(column.type):
        column = column.cast(pa.large_string()).fill_null("")
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]] if offsets[-1] > offsets[0] else np.zeros(0, np.uint8)
    return Texts(data, offsets - offsets[0])


def slices(column: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Cuts a column into row ranges of at most ``size`` bytes, or of one row."""
    ends = text_bytes(column).offsets[1:]
    first, done = 0, 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, done + size, "right")))
        yield first, last
        first, done = last, ends[last - 1]


def counts(mask: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many positions of each text are set in a mask over all bytes."""
    return np.diff(np.concatenate(([0], np.cumsum(mask, dtype=np.int64)))[offsets])


def segments(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the runs of set positions; no run goes over the end of a text."""
    edge = np.zeros(len(inside) + 1, bool)
    edge[offsets] = True
    before = np.concatenate(([False], inside))
    after = np.concatenate((inside, [False]))
    return np.flatnonzero(after & (edge | ~before)), np.flatnonzero(before & (edge | ~after))


def words(texts: Texts) -> Words:
    start, end = segments(~WHITE[texts.data], texts.offsets)
    return Words(start, end, np.searchsorted(start, texts.offsets))


def mixed(values: np.ndarray) -> np.ndarray:
    """Spreads 64-bit values so that near ones differ in all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def segment_hashes(data: np.ndarray, start: np.ndarray, end: np.ndarray, lower: bool = False) -> np.ndarray:
    """64-bit hashes of the byte segments, which are in order and not empty; ``lower`` folds A-Z."""
    if not len(start):
        return np.zeros(0, np.uint64)
    codes = _BYTE_CODES[_LOWER] if lower else _BYTE_CODES
    length = end - start
    powers = np.cumprod(np.full(int(length.max()), _STEP))
    first = np.cumsum(length) - length
    place = np.arange(int(length.sum())) - np.repeat(first, length)
    values = codes[data[np.repeat(start, length) + place]] * powers[place]
    return mixed(np.add.reduceat(values, first) + length.astype(np.uint64))


def distinct_words(texts: Texts, found: Words) -> tuple[pa.Array, np.ndarray]:
    """The different words as bytes, and the number of each word among them."""
    ends = np.concatenate(([0], np.cumsum(found.end - found.start)))
    solid = texts.data[~WHITE[texts.data]]
    coded = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(solid)]).dictionary_encode()
    return coded.dictionary, coded.indices.to_numpy()


def word_hashes(texts: Texts, found: Words, lower: bool = False) -> np.ndarray:
    """64-bit hashes of all words, each different one hashed once."""
    words, number = distinct_words(texts, found)
    data, offsets = text_bytes(words.view(pa.large_binary()))
    return segment_hashes(data, offsets[:-1], offsets[1:], lower)[number]


def windows(hashes: np.ndarray, width: int) -> np.ndarray:
    """A hash of each ``width`` neighbouring values, by the place of the first."""
    if len(hashes) < width:
        return np.zeros(0, np.uint64)
    total = np.zeros(len(hashes) - width + 1, np.uint64)
    for k in range(width):
        total = total * _STEP + hashes[k : len(hashes) - width + 1 + k]
    return mixed(total)


def gathered(values: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Joins the pieces of ``values`` that begin at ``start``."""
    first = np.cumsum(length) - length
    return values[np.arange(int(length.sum())) + np.repeat(start - first, length)]
