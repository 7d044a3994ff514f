"""Sorted runs of byte strings: front-coded for the exchange, and merged by a
loser tree that compares no byte twice.

In a front-coded run each string is stored as the length of the prefix it
shares with the string before it, and the rest. The tree keeps, for every run's
next string, the length of its common prefix with the string put out last. Of
two strings the one with the longer such prefix comes first; only if both are
equally long are they compared, and only from there on.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np


def common_prefix(x: bytes, y: bytes, known: int = 0) -> int:
    """Length of the common prefix, given that ``known`` bytes of it are equal."""
    end = min(len(x), len(y))
    while known + 32 <= end and x[known : known + 32] == y[known : known + 32]:
        known += 32
    while known < end and x[known] == y[known]:
        known += 1
    return known


def front_code(strings: Sequence[bytes]) -> dict[str, bytes]:
    """A sorted run as shared lengths, lengths of the rests, and the rests."""
    shared = [0, *map(common_prefix, strings, strings[1:])][: len(strings)]
    rests = [s[n:] for s, n in zip(strings, shared, strict=True)]
    lengths = np.array(list(map(len, rests)), "<u4")
    return {"shared": np.array(shared, "<u4").tobytes(), "lengths": lengths.tobytes(), "rests": b"".join(rests)}


def decode_run(run: dict[str, bytes]) -> Iterator[tuple[int, bytes]]:
    """(shared length, string) of a front-coded run, in order."""
    at, last = 0, b""
    for n, length in zip(np.frombuffer(run["shared"], "<u4").tolist(), np.frombuffer(run["lengths"], "<u4").tolist(), strict=True):
        last = last[:n] + run["rests"][at : at + length]
        at += length
        yield n, last


def merge_runs(runs: Sequence[dict[str, bytes]]) -> Iterator[tuple[int, int]]:
    """(run, common prefix with the string before) of all strings in sorted order."""
    size = 1 << max(len(runs) - 1, 0).bit_length()
    readers = [decode_run(r) for r in runs]
    heads: list[bytes | None] = [None] * size  # None: the run has ended
    prefix = [0] * size
    for i, reader in enumerate(readers):
        heads[i] = next(reader, (0, None))[1]

    def play(a: int, b: int) -> tuple[int, int]:
        """(winner, loser) of two runs' next strings."""
        x, y = heads[a], heads[b]
        if y is None or x is None:
            return (b, a) if x is None else (a, b)
        if prefix[a] != prefix[b]:
            return (a, b) if prefix[a] > prefix[b] else (b, a)
        n = common_prefix(x, y, prefix[a])
        if x[n : n + 1] <= y[n : n + 1]:
            prefix[b] = n
            return a, b
        prefix[a] = n
        return b, a

    losers = [0] * size
    winners = [*[0] * size, *range(size)]
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1]
    while heads[winner] is not None:
        yield winner, prefix[winner]
        prefix[winner], heads[winner] = next(readers[winner], (0, None))
        node = (winner + size) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
