"""Byte-level BPE over words seen before: each distinct word is encoded once."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

import numpy as np

# A word with the white space before it. No pre-token of a byte-level
# vocabulary crosses from a word into the white space after it, or from a letter
# or digit into a full stop or comma, so such units can be encoded on their own.
UNIT = re.compile(
    r"[ \t-\r]*+[^ \t-\r.,]++(?:(?<=[^\W_])|[^ \t-\r]*+)"  # up to a stop after a letter, else to white space
    r"|[ \t-\r]*+[^ \t-\r]++|[ \t-\r]++"
)
# White space by some definitions only; a text that has any is encoded in one go.
RARE_CODES = (
    *range(0x1C, 0x20), 0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200C), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000, 0xFEFF
)
RARE_SPACE = re.compile("[" + "".join(map(chr, RARE_CODES)) + "]")
DISTINCT_UNITS = 1 << 19
LONGEST_KEPT = 64


class WordCache:
    """``encode(text)`` gives the text's ids as little-endian integers of ``dtype``.

    ``encode_each`` maps a list of texts to their lists of ids.
    """

    def __init__(self, encode_each: Callable[[list[str]], Sequence[Sequence[int]]], dtype: str):
        self.encode_each, self.dtype = encode_each, np.dtype(dtype)
        self.known: dict[str, bytes] = {}

    def encode(self, text: str) -> bytes:
        units, known = [text] if RARE_SPACE.search(text) else UNIT.findall(text), self.known
        new = list(set(units).difference(known))
        if new:
            lists = self.encode_each(new)
            flat = np.array([i for ids in lists for i in ids], self.dtype).tobytes()
            ends = [0, *(np.cumsum([len(ids) for ids in lists]) * self.dtype.itemsize).tolist()]
            known.update((u, flat[a:b]) for u, a, b in zip(new, ends, ends[1:], strict=False))
        out = b"".join(map(known.__getitem__, units))
        full = len(known) > DISTINCT_UNITS  # frequent words come early; the rest is encoded each time
        for u in new:
            if full or len(u) > LONGEST_KEPT:
                del known[u]
        return out


def of_worker(shared, build: Callable[[bytes], WordCache]) -> WordCache:
    """The cache of this Python worker, kept in the broadcast dictionary
    ``shared`` (which holds the vocabulary as ``definition``), so that tasks
    that follow each other in one worker go on with it."""
    if "cache" not in shared.value:
        shared.value["cache"] = build(shared.value["definition"])
    return shared.value["cache"]
