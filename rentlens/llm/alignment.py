"""Aligns the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes; where both cut, a group of tokens ends. The
ends of both are merged along a merge path: binary searches on its diagonals find
where equal shares of the work begin, and all shares are then merged side by side.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterable, Iterator, Sequence
from functools import lru_cache
from hashlib import sha256
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding
from tokenizers import Tokenizer

from rentlens.llm.staging import staged
from rentlens.llm.word_ids import AT_ONCE, Lists, Numbers, sums

#: Neither tokenizer joins a space to what stands before it, unless that is white
#: space too. So a text can be cut there, and the parts encoded one by one.
CUT = re.compile(r"(?<=\S) (?!\Z)")

#: How byte-level tokenizers split a text before they join bytes.
BYTE_LEVEL = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Token ids of known parts that a worker keeps before it starts anew.
MAX_KEPT = 3_000_000

#: Documents whose links are looked up at a time.
ROWS = 500

#: Characters aligned at a time; longer texts are cut into such fragments.
FRAGMENT = 1 << 20

#: Token ends merged by each share of the merge path.
SHARE = 256

WHITE_PIECE = "▁"


def common_ends(a: np.ndarray, b: np.ndarray, share: int = SHARE) -> tuple[np.ndarray, np.ndarray]:
    """Positions in ``a`` and in ``b`` of the values that both hold. Both rise
    strictly."""
    n, far = len(a) + len(b), np.iinfo(np.int64).max
    a, b, size = np.append(a, [far] * (share + 1)), np.append(b, [far] * (share + 1)), len(b)
    # The path's point on each diagonal: how many of the first values come from a.
    diagonal = np.arange(0, n, share)
    low, high = np.maximum(0, diagonal - size), np.minimum(diagonal, len(a) - share - 1)
    while (low < high).any():
        middle = (low + high) // 2
        more = (low < high) & (a[middle] <= b[diagonal - middle - 1])
        low, high = np.where(more, middle + 1, low), np.where(more, high, middle)
    i, j, partner = low, diagonal - low, np.full(len(b), -1)
    for _ in range(share):
        from_a = a[i] <= b[j]
        # An end of b equals the end of a before it, even if another share merged that.
        equal = np.flatnonzero(~from_a & (a[i - 1] == b[j]))
        partner[j[equal]] = i[equal] - 1
        i, j = i + from_a, j + ~from_a
    at = np.flatnonzero(partner[:size] >= 0)
    return partner[at], at


def _char_bytes() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable
    ones for themselves, the others numbered from 256."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


def _flat(lists: Iterable[list[int]]) -> tuple[np.ndarray, np.ndarray]:
    lists = list(lists)
    n = np.fromiter(map(len, lists), np.int64, len(lists))
    return np.fromiter(chain.from_iterable(lists), np.int32, n.sum()), n


class Vocabulary:
    """The bytes of a tokenizer's tokens, and their ids as text before ``,`` and
    before what ends the tokens of a group."""

    def __init__(self, tokens: list[bytes], end: str):
        self.tokens, self.lengths = tokens, np.array([len(t) for t in tokens], np.int32)
        self.texts = np.array([f"{i}{mark}".encode() for i in range(len(tokens)) for mark in (",", end)], object)


    def spell(self, ids: np.ndarray, n: np.ndarray, texts: list[bytes]) -> np.ndarray:
        """Which of ``texts`` are spelt by their tokens: the first ``n[0]`` of
        ``ids``, the next ``n[1]``, ..."""
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        same = sums(self.lengths[ids], n) == sizes
        spelt = b"".join(map(self.tokens.__getitem__, ids[np.repeat(same, n)].tolist()))
        differ = np.frombuffer(spelt, np.uint8) != np.frombuffer(b"".join(t for t, s in zip(texts, same) if s), np.uint8)
        same[same] = sums(differ, sizes[same]) == 0
        return same


class Aligner:
    """Encodes texts with a byte-level tokenizer A and a piece tokenizer B."""

    def __init__(self, a_path: str, b_path: str):
        codes, tokenizer = _char_bytes(), Tokenizer.from_file(a_path)
        special = {t.content for t in tokenizer.get_added_tokens_decoder().values()}
        ranks = {bytes(map(codes.__getitem__, token)): i for token, i in tokenizer.get_vocab().items() if token not in special}
        # The same tokens, found several times as fast.
        self.a, self.b = Encoding("A", pat_str=BYTE_LEVEL, mergeable_ranks=ranks, special_tokens={}), SentencePieceProcessor(model_file=b_path)
        tokens = dict(zip(ranks.values(), ranks))
        self.a_words = Vocabulary([tokens.get(i, b"") for i in range(tokenizer.get_vocab_size())], "|")
        piece = lambda i: bytes([int(self.b.id_to_piece(i)[1:-1], 16)]) if self.b.is_byte(i) else self.b.id_to_piece(i).replace(WHITE_PIECE, " ").encode()
        self.b_words = Vocabulary([piece(i) for i in range(self.b.get_piece_size())], ";")
        self._forget()

    def _forget(self) -> None:
        self.numbers, self.a_ids, self.b_ids, self.whole = Numbers(), Lists(np.int32), Lists(np.int32), Lists(bool)

    def _learn(self, parts: Sequence[str]) -> None:
        """Encode parts of texts, each after a space, which B puts there itself."""
        text = [f" {p}" for p in parts]
        a, n_a = _flat(map(self.a.encode_ordinary, text))
        b, n_b = _flat(self.b.encode(list(parts), num_threads=1))
        self.a_ids.add(a, n_a)
        self.b_ids.add(b, n_b)
        text = [t.encode() for t in text]
        self.whole.add(self.a_words.spell(a, n_a, text) & self.b_words.spell(b, n_b, text), np.ones(len(parts), np.int32))

    def align(self, texts: list[str]) -> Iterator[tuple[int, int, np.ndarray, bytes] | None]:
        """For each text its tokens of A and of B, its links and its groups, as
        text. A link is an A and a B token that end together, as one number. None,
        if the tokens of A or B don't make up the text."""
        if self.a_ids.used > MAX_KEPT:
            self._forget()
        parts = [CUT.split(t) for t in texts]
        numbers, new = self.numbers.of(list(chain.from_iterable(parts)))
        for words in batched(new, AT_ONCE):
            self._learn(words)
        n_parts = np.array([len(p) for p in parts], np.int64)
        whole = sums(~self.whole.take(numbers), n_parts) == 0
        numbers, n_parts = numbers[np.repeat(whole, n_parts)], n_parts[whole]
        a, b = self.a_ids.take(numbers), self.b_ids.take(numbers)
        in_a, in_b = common_ends(np.cumsum(self.a_words.lengths[a], dtype=np.int64), np.cumsum(self.b_words.lengths[b], dtype=np.int64))
        links = a[in_a].astype(np.int64) * len(self.b_words.tokens) + b[in_b]
        # In the groups' text, A's tokens of a group come before B's.
        text = np.empty(len(a) + len(b), object)
        a_sizes, b_sizes = np.diff(in_a, prepend=-1), np.diff(in_b, prepend=-1)
        last = np.zeros(len(a), np.int8)
        last[in_a] = 1
        text[np.arange(len(a)) + np.repeat(in_b + 1 - b_sizes, a_sizes)] = self.a_words.texts[2 * a + last]
        last = np.zeros(len(b), np.int8)
        last[in_b] = 1
        text[np.arange(len(b)) + np.repeat(in_a + 1, b_sizes)] = self.b_words.texts[2 * b + last]
        n_a, n_b = sums(self.a_ids.length[numbers], n_parts), sums(self.b_ids.length[numbers], n_parts)
        end_a, end_b = np.cumsum(n_a), np.cumsum(n_b)
        link = np.concatenate([[0], np.searchsorted(in_a, end_a)])
        found = ((int(n_a[k]), int(n_b[k]), links[link[k] : link[k + 1]], b"".join(text[end_a[k] + end_b[k] - n_a[k] - n_b[k] : end_a[k] + end_b[k]]))
                 for k in range(len(n_a)))
        return (next(found) if ok else None for ok in whole)


@lru_cache(maxsize=1)
def aligner(a_path: str, b_path: str) -> Aligner:
    """This worker's aligner."""
    return Aligner(a_path, b_path)


def _fragments(text: str) -> Iterator[str]:
    """A text in parts that can be aligned one by one; a space lies between them."""
    begin = 0
    while len(text) - begin > FRAGMENT and (cut := CUT.search(text, begin + FRAGMENT)):
        yield text[begin : cut.start()]
        begin = cut.end()
    yield text[begin:]


class _Document:
    """What is known of a document while its fragments are aligned."""

    def __init__(self):
        self.whole, self.n_a, self.n_b, self.links, self.groups, self.digest = True, 0, 0, [], [], sha256()

    def add(self, found: tuple[int, int, np.ndarray, bytes] | None, keep: bool) -> None:
        if found is None:
            self.whole = False
            return
        n_a, n_b, links, groups = found
        text = b";" + groups[:-1] if self.links else groups[:-1]
        self.groups.append(text) if keep else self.digest.update(text)
        self.n_a, self.n_b = self.n_a + n_a, self.n_b + n_b
        self.links.append(links)

    def row(self, keep: bool) -> tuple:
        if not self.whole or not self.links:
            return 0, 0, np.zeros(0, np.int64), ""
        return self.n_a, self.n_b, np.concatenate(self.links), b"".join(self.groups).decode() if keep else self.digest.hexdigest()


def aligned_tokens(docs: DataFrame, a_path: str, b_path: str, digests: bool = False) -> DataFrame:
    """The tokens of ``docs (doc_id long, text, ...)`` by tokenizers A (byte-level, a
    ``tokenizers`` file) and B (a ``sentencepiece`` model), both of a space and the text.

    Returns per row ``doc_id``; ``n_a`` and ``n_b``, the numbers of tokens; ``links``,
    one number ``a * size of B + b`` for each A and B token that end together; and
    ``groups``: the ids of A's and B's tokens between two such ends, like
    ``12,7|40;9|3,3``, or with ``digests`` only the text's SHA-256. Null and empty texts
    have no tokens, nor do texts that A's or B's tokens don't spell byte for byte.
    Special tokens in a text are plain text. Each row is treated by itself, so ids may
    repeat or be null; a long text is aligned in parts."""

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tool, keep = aligner(a_path, b_path), not digests
        for batch in batches:
            begin, found, block, size = 0, [], [], 0

            def flush(end: int) -> pa.RecordBatch:
                """Align what waits; rows before ``end`` are then complete."""
                nonlocal begin, size
                for (doc, _), got in zip(block, tool.align([t for _, t in block])):
                    doc.add(got, keep)
                block.clear()
                rows = [doc.row(keep) for doc in found[: end - begin]]
                edges = np.cumsum([0, *(len(r[2]) for r in rows)])
                links = pa.ListArray.from_arrays(pa.array(edges, pa.int32()), pa.array(np.concatenate([np.zeros(0, np.int64), *(r[2] for r in rows)])))
                out = pa.record_batch({"doc_id": batch["doc_id"].slice(begin, len(rows)), "n_a": pa.array([r[0] for r in rows], pa.int64()),
                                       "n_b": pa.array([r[1] for r in rows], pa.int64()), "links": links, "groups": pa.array([r[3] for r in rows], pa.string())})
                del found[: end - begin]
                begin, size = end, 0
                return out

            for i, text in enumerate(batch["text"]):
                found.append(_Document())
                for part in _fragments(text.as_py() or ""):
                    if part:
                        block.append((found[-1], part))
                        size += len(part)
                    if size >= FRAGMENT:
                        yield flush(i)
            yield flush(batch.num_rows)

    return docs.select("doc_id", "text").mapInArrow(stream, "doc_id long, n_a long, n_b long, links array<long>, groups string")


def linked_ids(aligned: DataFrame, b_size: int) -> DataFrame:
    """How often each of ``links`` appears: ``link``, ``n``, and ``best``, if no
    other A token is linked with the same B token more often."""
    counts = aligned.select(F.explode("links").alias("link")).groupBy("link").agg(F.count("*").alias("n"))
    return counts.withColumn("best", F.col("n") == F.max("n").over(Window.partitionBy(F.col("link") % b_size)))


def alignment_report(docs: DataFrame, a_path: str, b_path: str) -> DataFrame:
    """How well A's and B's tokens match in each of ``docs``, with ``n_links``,
    ``n_best`` (links that are their B token's most frequent one in all of ``docs``) and
    ``count_sum`` (how often the links of the document appear there in all).

    The links that appear are sent to all tasks. Of two tokens that end together one
    ends with the other, so there are at most as many different links as the two
    vocabularies have bytes, twice: under two million for the usual ones."""
    aligned = staged(aligned_tokens(docs, a_path, b_path, digests=True), "aligned")
    table = linked_ids(aligned, SentencePieceProcessor(model_file=b_path).get_piece_size()).orderBy("link").toArrow()
    known = docs.sparkSession.sparkContext.broadcast(tuple(table[c].to_numpy() for c in ("link", "n", "best")))

    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        aligner.cache_clear()  # this worker may have aligned texts before
        link, n, best = known.value
        for batch in (whole.slice(i, ROWS) for whole in batches for i in range(0, whole.num_rows, ROWS)):
            links = batch["links"]
            at, length = np.searchsorted(link, links.flatten().to_numpy()), np.diff(links.offsets.to_numpy())
            yield pa.record_batch({**{c: batch[c] for c in ("doc_id", "n_a", "n_b")}, "n_links": pa.array(length, pa.int64()),
                                   "n_best": pa.array(sums(best[at], length)), "count_sum": pa.array(sums(n[at], length)), "groups_sha256": batch["groups"]})

    found = aligned.mapInArrow(stream, "doc_id long, n_a long, n_b long, n_links long, n_best long, count_sum long, groups_sha256 string")
    return found.select("doc_id", "n_a", "n_b", F.col("n_links").alias("n_groups"), "n_links", "n_best", "count_sum", "groups_sha256")


def document_alignment(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of a byte-level and a piece tokenizer match in ``documents``."""
    folder = os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return alignment_report(docs, os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
