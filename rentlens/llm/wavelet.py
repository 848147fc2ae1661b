"""A wavelet matrix: a sequence of integers as bit planes that answer questions
about it without being unpacked.

Plane after plane holds one bit of every value, the highest first. Below each
plane the values are reordered, those with a 0 before those with a 1, so a
position is followed down by counting bits (rank) and up by finding them (select).
Values are stored by their rank of frequency, which leaves the upper planes nearly
empty, and each plane is compressed by itself.
"""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa

MAGIC = b"WAVELET1"


def pack(header: dict, arrays: dict[str, np.ndarray]) -> bytes:
    """A JSON header and named arrays as one string of bytes, each compressed."""
    parts = {name: pa.compress(np.ascontiguousarray(a).tobytes(), "zstd", asbytes=True) for name, a in arrays.items()}
    head = json.dumps({**header, "arrays": [[name, a.dtype.str, len(a), len(parts[name])] for name, a in arrays.items()]}).encode()
    return b"".join([MAGIC, len(head).to_bytes(8, "little"), head, *parts.values()])


def unpack(data: bytes) -> tuple[dict, dict[str, np.ndarray]]:
    """What :func:`pack` was given. Bytes after the last array are ignored."""
    if data[: len(MAGIC)] != MAGIC:
        raise ValueError("not a wavelet file")
    at = len(MAGIC) + 8
    end = at + int.from_bytes(data[len(MAGIC) : at], "little")
    header, arrays = json.loads(data[at:end]), {}
    for name, dtype, n, size in header.pop("arrays"):
        raw = pa.decompress(data[end : end + size], n * np.dtype(dtype).itemsize, "zstd") if n else b""
        arrays[name], end = np.frombuffer(raw, dtype), end + size
    return header, arrays


class BitPlane:
    """Bits with counts before each 64 of them."""

    def __init__(self, words: np.ndarray, n: int):
        self.words, self.n = words, n
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])
        self.zeros = n - int(self.before[-1])

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.packbits(bits, bitorder="little")
        return cls(np.pad(packed, (0, -len(packed) % 8)).view("<u8"), len(bits))

    def bits(self) -> np.ndarray:
        return np.unpackbits(self.words.view(np.uint8), count=self.n, bitorder="little").view(bool)

    def get(self, at: np.ndarray) -> np.ndarray:
        return (self.words[at >> 6] >> (at & 63).astype(np.uint64)).astype(np.int64) & 1

    def rank(self, at: np.ndarray) -> np.ndarray:
        """Ones before each position."""
        at = np.asarray(at, np.int64)
        low = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[at >> 6] + np.bitwise_count(np.append(self.words, np.uint64(0))[at >> 6] & low)

    def select(self, k: np.ndarray, bit: int) -> np.ndarray:
        """The positions of the ``k``-th (from 0) bits equal to ``bit``."""
        low, high = np.zeros(len(k), np.int64), np.full(len(k), self.n, np.int64)
        while (low < high).any():
            middle = (low + high) // 2
            ones = self.rank(middle + (low < high))
            enough = (ones if bit else middle + (low < high) - ones) > k
            low, high = np.where((low < high) & ~enough, middle + 1, low), np.where((low < high) & enough, middle, high)
        return low


class WaveletMatrix:
    """See the module's docstring. ``symbols[v]`` is the integer stored as ``v``."""

    def __init__(self, symbols: np.ndarray, planes: list[BitPlane], n: int):
        self.symbols, self.planes, self.n = symbols, planes, n

    @classmethod
    def of(cls, values: np.ndarray) -> WaveletMatrix:
        counts = np.bincount(values)
        used = np.flatnonzero(counts)
        symbols = used[np.argsort(-counts[used], kind="stable")].astype(np.uint32)
        codes = np.zeros(len(counts), np.uint16 if len(symbols) <= 1 << 16 else np.uint32)
        codes[symbols] = np.arange(len(symbols))
        left, planes = codes[values], []
        for shift in reversed(range(max(0, len(symbols) - 1).bit_length())):
            bits = (left >> shift & 1).astype(bool)
            planes.append(BitPlane.of(bits))
            left = left[np.concatenate([np.flatnonzero(~bits), np.flatnonzero(bits)])]
        return cls(symbols, planes, len(values))

    def arrays(self) -> dict[str, np.ndarray]:
        return {"symbols": self.symbols, **{f"plane{i}": p.words for i, p in enumerate(self.planes)}}

    @classmethod
    def read(cls, arrays: dict[str, np.ndarray], n: int) -> WaveletMatrix:
        planes = sum(name.startswith("plane") for name in arrays)
        return cls(arrays["symbols"], [BitPlane(arrays[f"plane{i}"], n) for i in range(planes)], n)

    def values(self) -> np.ndarray:
        """The whole sequence."""
        codes = np.zeros(self.n, np.uint16 if len(self.symbols) <= 1 << 16 else np.uint32)
        for level, plane in enumerate(reversed(self.planes)):
            bits, above = plane.bits(), np.empty_like(codes)
            above[np.flatnonzero(~bits)] = codes[: plane.zeros]
            above[np.flatnonzero(bits)] = codes[plane.zeros :] | codes.dtype.type(1 << level)
            codes = above
        return self.symbols[codes]

    def access(self, at: np.ndarray) -> np.ndarray:
        """The values at the positions ``at``."""
        at, code = np.asarray(at, np.int64), 0
        for plane in self.planes:
            bit, ones = plane.get(at), plane.rank(at)
            at, code = np.where(bit, plane.zeros + ones, at - ones), 2 * code + bit
        return self.symbols[code + np.zeros_like(at)]

    def _down(self, value: int, *at: int) -> tuple[list[int], np.ndarray] | None:
        """The bits of a value and where the positions ``at`` lie below the last plane."""
        code = np.flatnonzero(self.symbols == value)
        if not len(code):
            return None
        bits, where = [int(code[0]) >> i & 1 for i in reversed(range(len(self.planes)))], np.array(at)
        for bit, plane in zip(bits, self.planes):
            ones = plane.rank(where)
            where = plane.zeros + ones if bit else where - ones
        return bits, where

    def count(self, value: int, begin: int = 0, end: int | None = None) -> int:
        """How often ``value`` appears from ``begin`` up to ``end``."""
        found = self._down(value, begin, self.n if end is None else end)
        return int(found[1][1] - found[1][0]) if found else 0

    def locate(self, value: int) -> np.ndarray:
        """All positions of ``value``, in order."""
        found = self._down(value, 0, self.n)
        if not found:
            return np.zeros(0, np.int64)
        bits, (begin, end) = found
        at = np.arange(begin, end)
        for bit, plane in zip(reversed(bits), reversed(self.planes)):
            at = plane.select(at - plane.zeros if bit else at, bit)
        return at
