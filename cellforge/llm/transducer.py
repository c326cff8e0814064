"""A minimal acyclic transducer: a sorted vocabulary as an automaton that numbers its terms."""

from __future__ import annotations

import io
from collections.abc import Iterable

import numpy as np

FINAL = -1


class Transducer:
    """Maps each term of a sorted vocabulary to its place in it.

    States with the same continuations are one state.  Every arc carries how
    many terms come before those behind it, so the numbers along a term's path
    add up to its place.
    """

    def __init__(self, keys: np.ndarray, targets: np.ndarray, skipped: np.ndarray, final: np.ndarray, start: int):
        self.keys, self.targets, self.skipped, self.final, self.start = keys, targets, skipped, final, start

    @classmethod
    def build(cls, terms: Iterable[bytes]) -> Transducer:
        """From terms in ascending order, each once.

        Only the path of the last term is open.  Where the next one leaves it,
        the part behind is complete and is merged with an equal state.
        """
        known: dict[tuple, int] = {}
        sizes: list[int] = []                    # per state the terms that can follow it
        path: list[list[tuple[int, int]]] = [[]]   # arcs (byte, state) of the open states; FINAL marks an end

        def close(depth: int, last: bytes) -> None:
            while len(path) > depth + 1:
                arcs = tuple(path.pop())
                state = known.setdefault(arcs, len(known))
                if state == len(sizes):
                    sizes.append(sum(1 if byte == FINAL else sizes[to] for byte, to in arcs))
                path[-1].append((last[len(path) - 1], state))

        last = b""
        for term in terms:
            shared = next((k for k, (a, b) in enumerate(zip(term, last)) if a != b), min(len(term), len(last)))
            close(shared, last)
            path.extend([] for _ in range(len(term) - shared))
            path[-1].append((FINAL, 0))
            last = term
        close(0, last)
        start = known.setdefault(tuple(path[0]), len(known))
        rows, final = [], np.zeros(len(known), bool)
        for arcs, state in known.items():
            before = 0
            for byte, to in arcs:
                if byte == FINAL:
                    final[state], before = True, before + 1
                else:
                    rows.append((state << 8 | byte, to, before))
                    before += sizes[to]
        table = np.array(sorted(rows), np.int64).reshape(-1, 3)
        return cls(table[:, 0], table[:, 1], table[:, 2], final, start)

    def dump(self) -> bytes:
        file = io.BytesIO()
        np.savez(file, keys=self.keys, targets=self.targets, skipped=self.skipped, final=self.final, start=self.start)
        return file.getvalue()

    @classmethod
    def load(cls, data: bytes) -> Transducer:
        with np.load(io.BytesIO(data)) as parts:
            return cls(parts["keys"], parts["targets"], parts["skipped"], parts["final"], int(parts["start"]))

    def ordinals(self, terms: list[bytes]) -> np.ndarray:
        """The place of each term, or -1; all terms are read in step."""
        found = np.full(len(terms), -1, np.int64)
        if not len(self.keys):
            return found
        text = np.frombuffer(b"".join(terms) + b"\0", np.uint8)
        sizes = np.fromiter(map(len, terms), np.int64, len(terms))
        at = np.cumsum(sizes) - sizes
        term, state, number = np.arange(len(terms)), np.full(len(terms), self.start), np.zeros(len(terms), np.int64)
        depth = 0
        while len(term):
            ended = sizes[term] == depth
            whole = ended & self.final[state]
            found[term[whole]] = number[whole]
            term, state, number = term[~ended], state[~ended], number[~ended]
            key = state << 8 | text[at[term] + depth]
            arc = np.minimum(np.searchsorted(self.keys, key), len(self.keys) - 1)
            goes = self.keys[arc] == key
            term, state, number = term[goes], self.targets[arc[goes]], number[goes] + self.skipped[arc[goes]]
            depth += 1
        return found
