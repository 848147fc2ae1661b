"""Array kernels over the UTF-8 bytes of many texts at once.

Executors hand over texts as Arrow columns. These helpers find words and lines
in the raw bytes and give each a 64-bit code, so equal codes mean equal words,
without making a Python string per word. Work goes block by block, so memory
stays bounded however many or long the texts are.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 20

_U = np.uint64


def mix(x: np.ndarray) -> np.ndarray:
    """A bijective scramble of 64-bit integers (the splitmix64 finaliser)."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def seeds(n: int, seed: int) -> np.ndarray:
    """``n`` fixed pseudo-random 64-bit integers."""
    return mix(np.arange(1, n + 1, dtype=np.uint64) * _U(0x9E3779B97F4A7C15) + _U(seed))


#: A code per byte; the folded table gives A-Z the codes of a-z.
EXACT = seeds(256, 11)
FOLDED = EXACT.copy()
FOLDED[ord("A") : ord("Z") + 1] = EXACT[ord("a") : ord("z") + 1]

#: Words are separated by space, tab, line feed, vertical tab, form feed and
#: carriage return, and by nothing else.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

#: ASCII letters and digits, and every byte of a longer character.
IS_LETTER = np.zeros(256, bool)
IS_LETTER[[*b"0123456789", *range(65, 91), *range(97, 123), *range(128, 256)]] = True

_BASE = 0x5851F42D4C957F2D
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, and their inverses, up to ``n``."""
    global _powers
    if len(_powers[0]) < n:
        size = max(n, BLOCK_BYTES + 1)
        tables = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers = tables[0], tables[1]
    return _powers


def text_blocks(column: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a string column into blocks of about ``BLOCK_BYTES``: the first row,
    the texts' bytes end to end, and each text's offset in them (one more
    than there are texts). A null counts as an empty text; a longer text is a
    block by itself."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = column.cast(pa.large_string()).fill_null("")
    n = len(column)
    if not n:
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    i = 0
    while i < n:
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + BLOCK_BYTES, "right")) - 1)
        j = min(j, n)
        yield i, raw[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def runs(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and text number of each longest stretch of bytes that are
    ``inside``; a stretch never spans two texts."""
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    last = inside.copy()
    last[:-1] &= ~inside[1:]
    filled = offsets[:-1] < offsets[1:]
    edge = offsets[:-1][filled]
    first[edge] = inside[edge]
    edge = offsets[1:][filled] - 1
    last[edge] = inside[edge]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(offsets, starts, "right") - 1


def run_codes(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray, table: np.ndarray | None) -> np.ndarray:
    """A 64-bit code of each run, from differences of one running sum of codes
    times powers of a base. ``raw`` holds bytes that ``table`` turns into codes,
    or codes if there is no table. Runs may overlap, but both ends must rise."""
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + BLOCK_BYTES, "right")))
        piece = raw[base : ends[j - 1]]
        power, inverse = _power_tables(len(piece) + 1)
        total = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum((piece if table is None else table[piece]) * power[: len(piece)], out=total[1:])
        a, b = starts[i:j] - base, ends[i:j] - base
        out[i:j] = (total[b] - total[a]) * inverse[a]
        i = j
    return mix(out)


def word_codes(raw: np.ndarray, offsets: np.ndarray, fold: bool = True) -> tuple[np.ndarray, np.ndarray]:
    """The code of every word and the number of the text that holds it."""
    starts, ends, owner = runs(~IS_SPACE[raw], offsets)
    return run_codes(raw, starts, ends, FOLDED if fold else EXACT), owner


def window_codes(codes: np.ndarray, owner: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """A code for every ``width`` codes in a row within one text, and the index
    of its first."""
    n = len(codes) - width + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k, factor in enumerate(seeds(width, 23)):
        total += codes[k : k + n] * (factor | _U(1))
    at = np.flatnonzero(owner[:n] == owner[width - 1 :])
    return mix(total[at]), at


def count_per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many of each text's bytes are flagged."""
    total = np.zeros(len(flags) + 1, np.int64)
    np.cumsum(flags, out=total[1:])
    return total[offsets[1:]] - total[offsets[:-1]]


class CodeIndex:
    """Positions of codes in a fixed sorted set, quick for codes not in it."""

    def __init__(self, codes: np.ndarray):
        self.codes = np.unique(codes.astype(np.uint64))
        self.maybe = np.zeros(1 << 18, bool)
        self.maybe[self.codes & np.uint64((1 << 18) - 1)] = True

    def find(self, codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indices into ``codes`` of those in the set, and their positions in it."""
        if not len(self.codes):
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        hit = np.flatnonzero(self.maybe[codes & np.uint64((1 << 18) - 1)])
        at = np.minimum(np.searchsorted(self.codes, codes[hit]), len(self.codes) - 1)
        same = self.codes[at] == codes[hit]
        return hit[same], at[same]


def firsts(codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Indices of the first appearance of each code in its text, in order."""
    _, at = np.unique(mix(codes + seeds(1, 5)) + mix(owner.astype(np.uint64)), return_index=True)
    return np.sort(at)
