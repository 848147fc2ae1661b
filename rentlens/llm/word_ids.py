"""Token ids of many texts at once, each distinct word encoded once.

The tokenizers used here never join text across white space, so the ids of a
text are those of its words, one after the other. Each worker keeps the words it
has met, as most words of a text are common ones.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import batched, count, islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: Token ids of known words that a worker keeps before it starts anew.
MAX_KEPT = 8_000_000

#: New words encoded at a time, as the tokenizer keeps much about each token.
AT_ONCE = 10_000

#: Bytes of text encoded at a time; a longer text goes alone.
BLOCK_BYTES = 4 << 20


def ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """Indices ``start[i], start[i] + 1, ...`` (``length[i]`` of them) for each i."""
    end = np.cumsum(length, dtype=np.int64)
    return np.repeat(start - (end - length), length) + np.arange(end[-1] if len(end) else 0)


def sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The sum of the first ``lengths[0]`` values, of the next ``lengths[1]``, ..."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    edges = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    return np.diff(total[edges])


class Lists:
    """Lists of integers of any length, end to end in one growing array."""

    def __init__(self, dtype: type):
        self.flat, self.start, self.length, self.n, self.used = np.empty(1 << 16, dtype), np.empty(1 << 12, np.int64), np.empty(1 << 12, np.int32), 0, 0

    def add(self, flat: np.ndarray, length: np.ndarray) -> None:
        fit = lambda a, n: a if n <= len(a) else np.concatenate([a, np.empty(max(len(a), n - len(a)), a.dtype)])
        n, used = self.n + len(length), self.used + len(flat)
        self.flat, self.start, self.length = fit(self.flat, used), fit(self.start, n), fit(self.length, n)
        self.flat[self.used : used], self.length[self.n : n] = flat, length
        self.start[self.n : n] = self.used + np.cumsum(length) - length
        self.n, self.used = n, used

    def take(self, at: np.ndarray) -> np.ndarray:
        """The lists numbered ``at``, end to end."""
        return self.flat[ragged(self.start[at], self.length[at])]


class Numbers:
    """Numbers words from 0 in the order met."""

    def __init__(self):
        self.known = defaultdict(count().__next__)

    def of(self, words: Sequence[str]) -> tuple[np.ndarray, list[str]]:
        """The number of each word, and the words not met before."""
        before = len(self.known)
        numbers = np.fromiter(map(self.known.__getitem__, words), np.int64, len(words))
        return numbers, list(islice(reversed(self.known), len(self.known) - before))[::-1]


class TextIds:
    """Encodes texts with a tokenizer that drops white space."""

    def __init__(self, path: str):
        self.tokenizer = Tokenizer.from_file(path)
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.ids = Numbers(), Lists(np.uint32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The ids of ``texts`` (no nulls), end to end, and how many each has."""
        if self.ids.used > MAX_KEPT:
            self._forget()
        words = pc.ascii_split_whitespace(texts)
        distinct = words.flatten().dictionary_encode()
        numbers, new = self.numbers.of(distinct.dictionary.to_numpy(zero_copy_only=False))
        for part in batched(new, AT_ONCE):
            found = self.tokenizer.encode(part, is_pretokenized=True, add_special_tokens=False)
            self.ids.add(np.array(found.ids, np.uint32), np.bincount(np.array(found.word_ids, np.int64), minlength=len(part)))
        numbers = numbers[distinct.indices.to_numpy()]
        return self.ids.take(numbers), sums(self.ids.length[numbers], pc.list_value_length(words).to_numpy())


@lru_cache(maxsize=1)
def text_ids(path: str) -> TextIds:
    """This worker's encoder."""
    return TextIds(path)


def text_blocks(column: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into blocks of about ``BLOCK_BYTES``, each with the
    number of its first row. A null becomes an empty text."""
    column = column.cast(pa.large_string()).fill_null("")
    held = np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy())])
    first = 0
    while first < len(column):
        end = max(first + 1, int(np.searchsorted(held, held[first] + BLOCK_BYTES, "right")) - 1)
        yield first, column.slice(first, end - first)
        first = end
