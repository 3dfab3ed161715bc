"""Hashed word shingles of whole text columns."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from streamlens.llm.common import text_bytes

# Fixed pseudo-random odd multipliers: one a byte value, one a word's place in a shingle.
_RANDOM = np.random.default_rng(20240229)
_BYTES = _RANDOM.integers(0, 2**64, 256, np.uint64) | np.uint64(1)
_PLACES = _RANDOM.integers(0, 2**64, 64, np.uint64) | np.uint64(1)
_STEP = np.uint64(0xD1342543DE82EF95)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over all their bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def string_hashes(words: pa.Array) -> np.ndarray:
    """64-bit hashes of strings; the empty string's is 0."""
    raw, starts = text_bytes(pa.chunked_array([words]))
    sizes = np.diff(starts)
    powers = np.multiply.accumulate(np.full(int(sizes.max(initial=0)) + 1, _STEP))
    place = np.arange(len(raw)) - np.repeat(starts[:-1], sizes)
    sums = np.append(np.uint64(0), np.cumsum(_BYTES[raw] * powers[place], dtype=np.uint64))
    return mix(sums[starts[1:]] - sums[starts[:-1]])


def word_hashes(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs without ASCII white space, A-Z lower-cased), and each word's row."""
    column = pa.concat_arrays(pc.fill_null(texts, "").cast(pa.large_string()).chunks)
    lists = pc.ascii_split_whitespace(pc.ascii_lower(column))
    coded = lists.flatten().dictionary_encode()
    hashes = string_hashes(coded.dictionary)[coded.indices.to_numpy(zero_copy_only=False)]
    row = pc.list_parent_indices(lists).to_numpy(zero_copy_only=False)
    return (hashes, row) if hashes.all() else (hashes[hashes != 0], row[hashes != 0])


def shingles(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles of ``size`` words in text order, and each row's start among them.

    A text with fewer words has one shingle, its whole sequence; without words it has none.
    """
    words, row = word_hashes(texts)
    counts = np.bincount(row, minlength=len(texts))
    values = words * _PLACES[0]
    for k in range(1, min(size, len(words))):
        same = row[k:] == row[: len(row) - k]
        values[: len(words) - k] += np.where(same, words[k:] * _PLACES[k], np.uint64(0))
    place = np.arange(len(words)) - (np.cumsum(counts) - counts)[row]
    whole = (place + size <= counts[row]) | (place == 0)
    return mix(values[whole]), np.append(0, np.cumsum(np.bincount(row[whole], minlength=len(texts))))


def shingle_sets(texts: pa.ChunkedArray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingles of each row in rising order, and each row's start among them."""
    values, starts = shingles(texts, size)
    new = np.ones(len(values), bool)
    for lo, hi in zip(starts, starts[1:], strict=False):
        values[lo:hi].sort()
    new[1:] = values[1:] != values[:-1]
    new[starts[:-1][np.diff(starts) > 0]] = True
    return values[new], np.append(0, np.cumsum(new))[starts]
