"""Hash whole columns of text at once: words and word shingles as 64-bit numbers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE = 5
CHUNK_BYTES = 2_000_000
# Hashing words and shingles takes many numbers for every byte.
HASHED_BYTES = 500_000
SPACE = np.zeros(256, bool)
SPACE[[9, 10, 11, 12, 13, 32]] = True
# A byte's value in a word hash: A-Z count as a-z, white space as nothing.
VALUE = np.arange(1, 257, dtype=np.uint64)
VALUE[65:91] = VALUE[97:123]
VALUE[SPACE] = 0


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of each number over all 64."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def weights(n: int) -> np.ndarray:
    """``n`` fixed odd factors, one for each place."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def byte_columns(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """UTF-8 bytes of consecutive texts and their bounds, about ``size`` at a time; null is empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(bounds, bounds[i] + size, "right")) - 1)
        yield data[bounds[i]:bounds[j]], bounds[i:j + 1] - bounds[i]
        i = j


def word_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words, and where each text's words begin among them."""
    space = SPACE[data]
    first = ~space
    after = np.ones(len(data), bool)
    after[1:] = space[:-1]
    after[bounds[:-1][bounds[:-1] < len(data)]] = True
    starts = np.flatnonzero(first & after)
    cuts = np.searchsorted(starts, bounds)
    if not len(starts):
        return np.zeros(0, np.uint64), cuts
    length = np.diff(np.append(starts, len(data)))
    place = np.arange(starts[0], len(data)) - np.repeat(starts, length)
    values = VALUE[data[starts[0]:]] * weights(int(length.max()))[place]
    return mix(np.add.reduceat(values, starts - starts[0])), cuts


def shingle_sets(texts: pa.Array, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """Each text's distinct shingles of ``size`` words as sorted hashes.

    A text with fewer words has its whole sequence as the only shingle, one
    without words has none.
    """
    factor = weights(size)
    for data, bounds in byte_columns(texts, HASHED_BYTES):
        w, cuts = word_hashes(data, bounds)
        n = max(len(w) - size + 1, 0)
        joined = np.zeros(n, np.uint64)
        for j in range(size):
            joined += w[j:j + n] * factor[j]
        joined = mix(joined)
        for a, b in zip(cuts[:-1], cuts[1:]):
            if b - a >= size:
                yield np.unique(joined[a:b - size + 1])
            elif b > a:
                yield mix((w[a:b] * factor[:b - a]).sum(keepdims=True) + np.uint64(b - a))
            else:
                yield np.zeros(0, np.uint64)
