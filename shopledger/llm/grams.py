"""Hashed word and character n-grams of whole Arrow batches, as NumPy arrays.

All texts of a slice lie in one byte buffer, each followed by a line break, so
a few array operations serve thousands of texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
_SPACES = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
# Letters in lower case and bytes of other scripts; everything else counts as a space.
_LETTERS = np.where(((_LOWER >= 97) & (_LOWER < 123)) | (_LOWER > 127), _LOWER, 32).astype(np.uint8)
_BYTE_HASH = np.random.default_rng(1).integers(1, 1 << 63, 256, np.uint64) | np.uint64(1)
_BASE, _MIX = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xBF58476D1CE4E5B9)
_BASE_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))


def slices(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of about ``size`` bytes of text each."""
    total = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        stop = max(at + 1, int(np.searchsorted(total, (total[at - 1] if at else 0) + size, "right")))
        yield at, stop
        at = stop


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, bounds)`` of all texts, each with a line break after it; null counts as empty."""
    joined = pc.binary_join_element_wise(pc.fill_null(texts, "").cast(pa.large_string()), pa.scalar("", pa.large_string()),
                                         pa.scalar("\n", pa.large_string()))
    _, offsets, data = joined.buffers()
    bounds = np.frombuffer(offsets, np.int64)[joined.offset:joined.offset + len(joined) + 1]
    return np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def letter_trigrams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """``(codes, bounds)``: hashed runs of three letters or gaps; ``buckets`` is a power of two."""
    data, bounds = text_bytes(texts)
    letters = np.append(_LETTERS[data], [32, 32]).astype(np.uint32)
    codes = letters[:-2] * np.uint32(0x9E3779B1) + letters[1:-1] * np.uint32(0x85EBCA77) + letters[2:] * np.uint32(0xC2B2AE3D)
    return ((codes ^ (codes >> np.uint32(15))) * np.uint32(0x2C1B3C6D) >> np.uint32(33 - buckets.bit_length())), bounds


def word_grams(texts: pa.Array, buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """``(codes, owner)``: hashed lower-cased words and word pairs with the row they come from.

    Words take the lower half of the buckets, pairs the upper half.
    """
    data, bounds = text_bytes(texts)
    inside = np.concatenate([[False], ~_SPACES[data]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, stops = edges[::2], edges[1::2]
    # A polynomial over the bytes of each word, as the difference of two prefix sums.
    powers = np.full(len(data), _BASE, np.uint64)
    powers[:1] = 1
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE_HASH[_LOWER[data]] * np.cumprod(powers), dtype=np.uint64)])
    powers[1:] = _BASE_INVERSE
    words = (sums[stops] - sums[starts]) * np.cumprod(powers)[starts]
    words = (words ^ (words >> np.uint64(31))) * _MIX
    owner = np.searchsorted(bounds, starts, "right") - 1
    together = owner[1:] == owner[:-1]
    pairs = ((words[:-1] ^ (words[:-1] >> np.uint64(29))) * _BASE + words[1:])[together] * _MIX
    half = buckets // 2
    shift = np.uint64(65 - half.bit_length())
    codes = np.concatenate([words >> shift, (pairs >> shift) + np.uint64(half)]).astype(np.int64)
    return codes, np.concatenate([owner, owner[1:][together]])
