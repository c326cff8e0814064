"""Word boundaries of many texts at once, with numpy."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

# Text handled in one step, which bounds a task's memory.
STEP_BYTES = 2_000_000

_SPACE = np.zeros(256, bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


class Words(NamedTuple):
    """The words of several texts in one buffer, one space after each word."""

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray   # per text the number of its first word
    count: np.ndarray   # per text how many words it has


def find_words(texts: list[bytes]) -> Words:
    # Every text ends in a space, so words never run from one into the next.
    raw = np.frombuffer(b"".join(t + b" " for t in texts), np.uint8)
    sizes = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    space = _SPACE[raw]
    # Of a run of separators only the first stays.
    stays = ~space
    stays[1:] |= space[1:] & ~space[:-1]
    text_ends = np.cumsum(stays)[np.cumsum(sizes) - 1]
    tidy = np.where(space, np.uint8(32), raw)[stays]
    ends = np.flatnonzero(tidy == 32)
    starts = np.concatenate([[0], ends[:-1] + 1])
    filled = ends > starts
    starts, ends = starts[filled], ends[filled]
    first = np.searchsorted(starts, np.concatenate([[0], text_ends[:-1]]))
    return Words(tidy.tobytes(), starts, ends, first, np.diff(np.append(first, len(starts))))


def in_steps(texts: list[bytes]) -> Iterator[tuple[int, list[bytes]]]:
    """``texts`` in stretches of bounded size, each with the number of its first."""
    begin, size = 0, 0
    for k, text in enumerate(texts):
        size += len(text)
        if size >= STEP_BYTES:
            yield begin, texts[begin:k + 1]
            begin, size = k + 1, 0
    if begin < len(texts):
        yield begin, texts[begin:]
