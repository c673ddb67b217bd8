"""Sorted runs of byte strings, front-coded for the exchange and merged by their common prefixes."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings that agree in their first `known` bytes."""
    end = min(len(a), len(b))
    differing = int.from_bytes(a[known:end]) ^ int.from_bytes(b[known:end])
    return end - (differing.bit_length() + 7) // 8


@dataclass
class Run:
    """Strings in ascending order and the bytes each shares with the one before it."""

    strings: list[bytes]
    shared: list[int]

    @classmethod
    def of(cls, ascending: list[bytes]) -> Run:
        return cls(ascending, [0, *map(common_prefix, ascending, ascending[1:])][:len(ascending)])


def front_code(run: Run) -> tuple[np.ndarray, np.ndarray, bytes]:
    """Shared and own bytes of each string, and all own bytes compressed."""
    tails = [s[n:] for s, n in zip(run.strings, run.shared)]
    own = np.fromiter(map(len, tails), np.uint64, len(tails))
    return np.array(run.shared, np.uint64), own, pa.compress(b"".join(tails), "zstd", asbytes=True)


def front_decode(shared: np.ndarray, own: np.ndarray, packed: bytes) -> Run:
    tails = pa.decompress(packed, int(own.sum()), "zstd", asbytes=True)
    strings, last, at = [], b"", 0
    for n, size in zip(shared.tolist(), own.tolist()):
        last = last[:n] + tails[at:at + size]
        strings.append(last)
        at += size
    return Run(strings, shared.tolist())


def merge(runs: list[Run]) -> tuple[np.ndarray, np.ndarray]:
    """Order of all strings, numbered run after run, and the bytes each shares with the one before it.

    A loser tree holds the next string of every run with the length of the
    prefix it shares with the last string put out. Of two strings the one with
    the longer such prefix is smaller; only equal lengths need a look at bytes,
    and that starts behind the prefix.
    """
    leaves = 1 << max(0, len(runs) - 1).bit_length()
    heads = [r.strings[0] if r.strings else b"" for r in runs] + [b""] * (leaves - len(runs))
    shared = [0 if r.strings else -1 for r in runs] + [-1] * (leaves - len(runs))
    bases = np.cumsum([0, *(len(r.strings) for r in runs)]).tolist()
    taken = [0] * leaves

    def duel(a: int, b: int) -> tuple[int, int]:
        """The run with the smaller next string, then the other."""
        known = shared[a]
        if known != shared[b]:
            return (a, b) if known > shared[b] else (b, a)
        if known < 0:
            return a, b
        left, right = heads[a], heads[b]
        same = common_prefix(left, right, known)
        if left[same:same + 1] <= right[same:same + 1]:
            shared[b] = same
            return a, b
        shared[a] = same
        return b, a

    losers = [0] * leaves
    winners = [0] * leaves + list(range(leaves))
    for node in range(leaves - 1, 0, -1):
        winners[node], losers[node] = duel(winners[2 * node], winners[2 * node + 1])
    best = winners[1]
    order, prefixes = np.empty(bases[-1], np.int64), np.empty(bases[-1], np.int64)
    for i in range(bases[-1]):
        at = taken[best]
        order[i], prefixes[i] = bases[best] + at, shared[best]
        taken[best] = at = at + 1
        run = runs[best]
        if at < len(run.strings):
            heads[best], shared[best] = run.strings[at], run.shared[at]
        else:
            shared[best] = -1
        node = (best + leaves) >> 1
        while node:
            best, losers[node] = duel(best, losers[node])
            node >>= 1
    return order, prefixes
