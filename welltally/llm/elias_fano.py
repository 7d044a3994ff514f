"""Elias-Fano code of a non-decreasing sequence of non-negative integers.

Each value is split: its low bits are stored as they are, its high part as a
run of zeros ended by a one in a bit vector. That takes about 2 + log2(u / n)
bits a value. A sampled select directory (the position of every 256th one)
finds a single value without reading the rest.
"""

from __future__ import annotations

import struct

import numpy as np

STEP = 256
HEADER = "<QQBQ"


def encode(values: np.ndarray) -> bytes:
    values = np.asarray(values, np.uint64)
    n = len(values)
    top = int(values[-1]) if n else 0
    low_bits = max(0, (top // n).bit_length() - 1) if n else 0
    ones = (values >> np.uint64(low_bits)).astype(np.int64) + np.arange(n)
    high = np.zeros((int(ones[-1]) + 8) // 8 * 8 if n else 0, np.uint8)
    high[ones] = 1
    low = (values[:, None] >> np.arange(low_bits, dtype=np.uint64)) & np.uint64(1)
    packed = np.packbits(high, bitorder="little").tobytes()
    directory = ones[::STEP].astype("<u8").tobytes()
    return (
        struct.pack(HEADER, n, top, low_bits, len(packed))
        + directory
        + packed
        + np.packbits(low.astype(np.uint8).ravel(), bitorder="little").tobytes()
    )


class EliasFano:
    """Reads an encoded sequence; ``seq[i]`` selects one value."""

    def __init__(self, data: bytes):
        self.n, self.top, self.low_bits, size = struct.unpack_from(HEADER, data)
        at = struct.calcsize(HEADER)
        self.directory = np.frombuffer(data, "<u8", (self.n + STEP - 1) // STEP, at)
        at += self.directory.nbytes
        self.high = np.frombuffer(data, np.uint8, size, at)
        self.low = np.frombuffer(data, np.uint8, offset=at + size)

    def __len__(self) -> int:
        return self.n

    def _low(self, i: int) -> int:
        start = i * self.low_bits
        chunk = int.from_bytes(self.low[start // 8 : (start + self.low_bits + 7) // 8].tobytes(), "little")
        return (chunk >> (start % 8)) & ((1 << self.low_bits) - 1)

    def __getitem__(self, i: int) -> int:
        if not 0 <= i < self.n:
            raise IndexError(i)
        position, left = int(self.directory[i // STEP]), i % STEP
        byte = position // 8
        found = -int(np.unpackbits(self.high[byte : byte + 1], bitorder="little")[: position % 8].sum())
        while True:
            bits = np.flatnonzero(np.unpackbits(self.high[byte : byte + 64], bitorder="little"))
            if found + len(bits) > left:
                return (byte * 8 + int(bits[left - found]) - i) << self.low_bits | self._low(i)
            found, byte = found + len(bits), byte + 64

    def values(self) -> np.ndarray:
        """The whole sequence."""
        ones = np.flatnonzero(np.unpackbits(self.high, bitorder="little"))
        out = (ones - np.arange(self.n)).astype(np.uint64) << np.uint64(self.low_bits)
        if self.low_bits:
            bits = np.unpackbits(self.low, bitorder="little", count=self.n * self.low_bits).reshape(self.n, -1)
            for k in range(self.low_bits):
                out |= bits[:, k].astype(np.uint64) << np.uint64(k)
        return out
