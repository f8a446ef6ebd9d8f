"""Hashed word shingles of whole texts, computed for many texts at once."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# White space in the sense of all shingle operators: blank and \t \n \v \f \r.
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[32, *range(9, 14)]] = True
LOWER = np.arange(256, dtype=np.uint64)
LOWER[ord("A"):ord("Z") + 1] += np.uint64(32)

BASE = np.uint64(0x9E3779B97F4A7C15)
BASE_INVERSE = np.uint64(pow(int(BASE), -1, 1 << 64))
SLICE_BYTES = 1 << 20


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values; different values stay different."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def reseeded(hashes: np.ndarray, number: int) -> np.ndarray:
    """The values of another hash function for the same elements."""
    return mix(hashes + np.uint64(number * int(BASE) % (1 << 64)))


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch so that each part holds about ``SLICE_BYTES`` of text, one row at least."""
    sizes = np.cumsum(pc.binary_length(batch.column(column)).fill_null(0).to_numpy(zero_copy_only=False))
    start = 0
    while start < batch.num_rows:
        before = sizes[start - 1] if start else 0
        end = max(start + 1, int(np.searchsorted(sizes, before + SLICE_BYTES, side="right")))
        yield batch.slice(start, end - start)
        start = end


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word of ``texts`` and where each text's words start.

    Words are runs without white space, with A-Z in lower case. Text ``i`` has
    the words ``starts[i]`` to ``starts[i + 1]``; null has none. A word's hash is
    a polynomial of its bytes, from differences of running sums.
    """
    joined = pc.fill_null(texts, "").cast(pa.large_binary())
    offsets = np.frombuffer(joined.buffers()[1], dtype=np.int64)[joined.offset:joined.offset + len(joined) + 1]
    data = np.frombuffer(joined.buffers()[2] or b"", dtype=np.uint8)[offsets[0]:offsets[-1]]
    offsets = offsets - offsets[0]
    if not len(data):
        return np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64)
    inside = ~IS_SPACE[data]
    begins, ends = inside.copy(), inside.copy()
    begins[1:] &= ~inside[:-1]
    ends[:-1] &= ~inside[1:]
    first = offsets[:-1][offsets[:-1] < len(data)]
    begins[first] = inside[first]
    last = offsets[1:][offsets[1:] > 0] - 1
    ends[last] = inside[last]
    begins, ends = np.flatnonzero(begins), np.flatnonzero(ends)

    powers = np.full(len(data), BASE)
    powers[0] = 1
    np.multiply.accumulate(powers, out=powers)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((LOWER[data] + np.uint64(1)) * powers, out=sums[1:])
    inverse = np.full(len(data), BASE_INVERSE)
    inverse[0] = 1
    np.multiply.accumulate(inverse, out=inverse)
    return mix((sums[ends + 1] - sums[begins]) * inverse[begins]), np.searchsorted(begins, offsets)


def shingle_hashes(words: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each run of ``length`` words and where each text's shingles start.

    A text with fewer words has one shingle, the whole text; one without words
    has none.
    """
    counts = np.diff(starts)
    shingles = np.where(counts >= length, counts - length + 1, np.minimum(counts, 1))
    offsets = np.concatenate([[0], np.cumsum(shingles)])
    place = np.arange(offsets[-1]) + np.repeat(starts[:-1] - offsets[:-1], shingles)
    end = np.repeat(starts[1:], shingles)
    hashes = np.zeros(len(place), dtype=np.uint64)
    padded = np.concatenate([words, np.zeros(length, dtype=np.uint64)])
    for i in range(length):
        hashes = mix(hashes * BASE + np.where(place + i < end, padded[place + i], np.uint64(i)))
    return hashes, offsets
