"""Elias-Fano coding of a non-decreasing sequence, read back in numpy batches."""

from __future__ import annotations

import numpy as np

_ONE = np.uint64(1)


def encode(values: np.ndarray) -> dict[str, np.ndarray]:
    """Low bits of each value packed side by side, and its high bits in unary.

    Takes about ``2 + log2(largest / count)`` bits a value."""
    values = values.astype(np.uint64)
    count = len(values)
    top = int(values[-1]) if count else 0
    width = max((top // max(count, 1)).bit_length() - 1, 0)
    at = np.arange(count, dtype=np.uint64)
    ones = (values >> np.uint64(width)) + at
    high = np.zeros(((int(ones[-1]) if count else 0) // 64 + 1) * 64, np.uint8)
    high[ones.astype(np.int64)] = 1
    words = np.packbits(high, bitorder="little").view("<u8")
    before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
    low = np.zeros(count * width // 64 + 2, np.uint64)
    if width:
        part = values & np.uint64((1 << width) - 1)
        word, shift = (at * np.uint64(width) // np.uint64(64)).astype(np.int64), at * np.uint64(width) % np.uint64(64)
        starts = np.flatnonzero(np.diff(word, prepend=-1))
        low[word[starts]] |= np.bitwise_or.reduceat(part << shift, starts)
        spill = np.where(shift + np.uint64(width) > 64, part >> (np.uint64(64) - shift).clip(max=63), 0).astype(np.uint64)
        low[word[starts] + 1] |= np.bitwise_or.reduceat(spill, starts)
    return {"low": low, "high": words, "before": before, "width": np.array([width], np.int64)}


def get(coded: dict[str, np.ndarray], at: np.ndarray) -> np.ndarray:
    """The values at positions ``at``."""
    width = int(coded["width"][0])
    word = np.searchsorted(coded["before"], at, side="right") - 1
    rest = (at - coded["before"][word]).astype(np.int64)
    bits = coded["high"][word].astype(np.uint64)
    place = np.zeros(len(at), np.uint64)
    for step in (32, 16, 8, 4, 2, 1):  # find the one with ``rest`` ones before it
        part = np.bitwise_count(bits >> place & np.uint64((1 << step) - 1)).astype(np.int64)
        skip = part <= rest
        rest -= np.where(skip, part, 0)
        place += np.where(skip, step, 0).astype(np.uint64)
    value = (word.astype(np.uint64) * np.uint64(64) + place - at.astype(np.uint64)) << np.uint64(width)
    if width:
        bit = at.astype(np.uint64) * np.uint64(width)
        first, shift = (bit // np.uint64(64)).astype(np.int64), bit % np.uint64(64)
        low = coded["low"][first] >> shift
        spill = coded["low"][first + 1] << (np.uint64(64) - shift).clip(max=63)
        low |= np.where(shift + np.uint64(width) > 64, spill, 0).astype(np.uint64)
        value |= low & np.uint64((1 << width) - 1)
    return value.astype(np.int64)
