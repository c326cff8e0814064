"""XXH64 of many slices of one buffer at once, with numpy."""

from __future__ import annotations

import numpy as np
import xxhash

# The primes of the XXH64 definition.
P1, P2, P3, P4, P5 = (np.uint64(p) for p in (
    11400714785074694791, 14029467366897019727, 1609587929392839161,
    9650029242287828579, 2870177450012600261))

# Longer slices are rare (a word of hundreds of letters) and hashed one by one.
LONGEST = 256


def _rotate(x: np.ndarray, bits: int) -> np.ndarray:
    return (x << np.uint64(bits)) | (x >> np.uint64(64 - bits))


def _round(lane: np.ndarray, value: np.ndarray) -> np.ndarray:
    return _rotate(lane + value * P2, 31) * P1


def _same_length(data: bytes, starts: np.ndarray, size: int, seed: int) -> np.ndarray:
    """Hashes of the slices of ``size`` bytes beginning at ``starts``."""
    seed = np.uint64(seed)
    # data ends with eight spare bytes, so a whole lane can be read anywhere.
    lanes = np.ndarray((len(data) - 7,), "<u8", data, strides=(1,))
    halves = np.ndarray((len(data) - 3,), "<u4", data, strides=(1,))
    single = np.frombuffer(data, np.uint8)
    at = 0
    if size >= 32:
        acc = [np.full(len(starts), s, np.uint64) for s in (seed + P1 + P2, seed + P2, seed, seed - P1)]
        while at + 32 <= size:
            for k in range(4):
                acc[k] = _round(acc[k], lanes[starts + at + 8 * k])
            at += 32
        h = _rotate(acc[0], 1) + _rotate(acc[1], 7) + _rotate(acc[2], 12) + _rotate(acc[3], 18)
        for lane in acc:
            h = (h ^ _round(np.uint64(0), lane)) * P1 + P4
    else:
        h = np.full(len(starts), seed + P5, np.uint64)
    h = h + np.uint64(size)
    while at + 8 <= size:
        h = _rotate(h ^ _round(np.uint64(0), lanes[starts + at]), 27) * P1 + P4
        at += 8
    if at + 4 <= size:
        h = _rotate(h ^ (halves[starts + at].astype(np.uint64) * P1), 23) * P2 + P3
        at += 4
    while at < size:
        h = _rotate(h ^ (single[starts + at].astype(np.uint64) * P5), 11) * P1
        at += 1
    h = (h ^ (h >> np.uint64(33))) * P2
    h = (h ^ (h >> np.uint64(29))) * P3
    return h ^ (h >> np.uint64(32))


def xxh64_slices(data: bytes, starts: np.ndarray, ends: np.ndarray, seed: int) -> np.ndarray:
    """The unsigned XXH64 of every ``data[start:end]``."""
    out = np.empty(len(starts), np.uint64)
    sizes = np.minimum(ends - starts, LONGEST + 1).astype(np.uint16)
    by_size = np.argsort(sizes, kind="stable")
    ordered = sizes[by_size]
    padded = data + bytes(8)
    with np.errstate(over="ignore"):
        first = 0
        while first < len(ordered) and ordered[first] <= LONGEST:
            last = np.searchsorted(ordered, ordered[first], side="right")
            rows = by_size[first:last]
            out[rows] = _same_length(padded, starts[rows], int(ordered[first]), seed)
            first = last
    for row in by_size[first:]:
        out[row] = xxhash.xxh64_intdigest(data[starts[row]:ends[row]], seed)
    return out
