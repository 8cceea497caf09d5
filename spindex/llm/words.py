"""Hashes of the words of many texts at once, on their UTF-8 bytes.

A word is a run of ASCII letters, digits and characters beyond ASCII; A-Z count as a-z.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 1 << 21
BASE = np.uint64(0x9E3779B97F4A7C15)
INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))

IN_WORD = np.zeros(256, bool)
for _first, _last in ((48, 58), (65, 91), (97, 123), (128, 256)):
    IN_WORD[_first:_last] = True
VALUES = np.random.Generator(np.random.PCG64(7)).integers(1, 1 << 63, 256, np.uint64)
VALUES[65:91] = VALUES[97:123]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


def run_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of values[s:e] for every s, e; it does not depend on where the run lies."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers(BASE, len(values)), out=sums[1:])
    return mix((sums[ends] - sums[starts]) * powers(INVERSE, len(values) + 1)[starts])


@dataclass
class Words:
    """Words of consecutive texts; words of text i are first[i]:first[i + 1]."""

    data: np.ndarray  # UTF-8 bytes of all texts
    text_at: np.ndarray  # byte at which each text starts, and the end
    hashes: np.ndarray
    starts: np.ndarray  # first byte of each word
    ends: np.ndarray
    first: np.ndarray


def hash_words(texts: pa.Array) -> Words:
    texts = texts.cast(pa.large_binary())
    at = np.frombuffer(texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[at[0] : at[-1]]
    at = at - at[0]
    inside = IN_WORD[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    cuts = at[:-1][at[:-1] < len(data)]
    begins[cuts] = inside[cuts]  # a text starts a new word, whatever stands before it
    starts = np.flatnonzero(begins)
    stops = inside.copy()
    stops[:-1] &= ~inside[1:] | begins[1:]
    ends = np.flatnonzero(stops) + 1
    hashes = np.empty(len(starts), np.uint64)
    w = 0
    while w < len(starts):  # in slices, as the sums take many times the bytes
        z = max(w + 1, int(np.searchsorted(starts, starts[w] + SLICE_BYTES)))
        low, high = starts[w], ends[z - 1]
        hashes[w:z] = run_hashes(VALUES[data[low:high]], starts[w:z] - low, ends[w:z] - low)
        w = z
    return Words(data, at, hashes, starts, ends, np.searchsorted(starts, at))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES):
    """Cut a column of texts into (start, slice) of about ``limit`` bytes each."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    sizes = texts.cast(pa.large_binary())
    at = np.frombuffer(sizes.buffers()[1], np.int64, len(texts) + 1, 8 * sizes.offset) if len(texts) else [0]
    i = 0
    while i < len(texts):
        j = max(i + 1, int(np.searchsorted(at, at[i] + limit, "right")) - 1)
        yield i, texts.slice(i, j - i)
        i = j
