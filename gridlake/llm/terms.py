"""Stable 64-bit hashes of words and of n-grams of words, for use inside tasks."""

from __future__ import annotations

import numpy as np
import xxhash

# Odd multipliers of a multiply-and-shift mixer.
MIX_A = np.uint64(0x9E3779B97F4A7C15)
MIX_B = np.uint64(0xBF58476D1CE4E5B9)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """One hash for each word. Hashing anew is faster than remembering the hashes of a large vocabulary."""
    return np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), ">u8").astype(np.uint64)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in order. On long arrays of hashes, this is several times as fast as np.unique."""
    values = np.sort(values)
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def mix(values: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    values = (values ^ (values >> np.uint64(31))) * MIX_A
    values = (values ^ (values >> np.uint64(29))) * MIX_B
    return values ^ (values >> np.uint64(32))


def ngram_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """One hash for each run of ``width`` words, in order. A shorter text is one run."""
    width = min(width, len(hashes))
    if not width:
        return np.empty(0, np.uint64)
    count = len(hashes) - width + 1
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total = mix(total + hashes[k:k + count])
    return total


# Bytes that ``span_hashes`` turns into numbers at once.
SPAN_BYTES = 1_000_000


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """One hash for each stretch of bytes, taken from running sums over all of them.

    For millions of short words, this is several times as fast as hashing one after the other.
    Stretches are in order and don't overlap."""
    factor, inverse = int(MIX_A), pow(int(MIX_A), -1, 2 ** 64)
    values = mix(np.arange(1, 257, dtype=np.uint64))
    result, at = np.empty(len(starts), np.uint64), 0
    while at < len(starts):
        base = starts[at]
        end = max(at + 1, int(np.searchsorted(ends, base + SPAN_BYTES, "right")))
        size = int(ends[end - 1] - base)
        powers = np.cumprod(np.full(size, factor, np.uint64))
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values[data[base:base + size]] * powers)])
        first, last = starts[at:end] - base, ends[at:end] - base
        back = np.cumprod(np.full(size, inverse, np.uint64))[first]
        result[at:end] = mix((sums[last] - sums[first]) * back + (last - first).astype(np.uint64))
        at = end
    return result
