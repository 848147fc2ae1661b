"""Documents that leak benchmark items, verbatim or paraphrased.

Passages and items are compared in a latent space: TF-IDF weights of the items'
words, with document frequencies from the whole corpus, are reduced by a
randomised singular value decomposition, so passages that share only related
words come close too. Every passage of every document is searched. An item longer
than a passage is sought by its parts as well, each as long as a passage. What
lies near an item or a part is then checked on the words of the whole item: the
longest common subsequence tells how much of it is there in order, and a looser
match must also hold the item's answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.staging import staged
from rentlens.llm.tokens import FOLDED, IS_LETTER, CodeIndex, firsts, run_codes, runs, seeds, text_blocks

#: Words of a passage, and from one passage's start to the next.
PASSAGE, STRIDE = 32, 8
#: Latent dimensions, and extra ones while they are sought.
RANK, EXTRA = 128, 16
#: Words in more than this share of all documents carry no weight, unless they
#: are among an item's ``RAREST`` words.
MAX_SHARE, RAREST = 0.01, 6
#: Items searched in one pass; more items take more passes. Their vocabulary,
#: some 50 MB of latent places, is all that goes through one machine.
ITEMS = 2000
#: Passages and items (or parts) that are compared at once.
PAIRS = 1 << 23
#: How alike in direction a passage and an item (or part) must be, and how much of
#: the item's length the passage must reach in that direction.
LEAST_COSINE, LEAST_REACH = 0.35, 0.35
#: Shares of an item's words that must appear in order: alone, and with its answer.
COPY, PARAPHRASE = 0.7, 0.5


@dataclass
class Items:
    """Benchmark items as word codes, and the places of items and their parts in
    the latent space; ``whose`` is the item of each place."""

    ids: list
    words: list[np.ndarray]
    answers: list[np.ndarray]
    index: CodeIndex
    idf: np.ndarray | None = None
    space: np.ndarray | None = None
    whose: np.ndarray | None = None
    vectors: np.ndarray | None = None
    lengths: np.ndarray | None = None


def _words(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, owner = runs(IS_LETTER[raw], offsets)
    return run_codes(raw, starts, ends, FOLDED), owner


def _text_words(text: str | None) -> np.ndarray:
    raw = np.frombuffer((text or "").encode("utf-8"), np.uint8)
    return _words(raw, np.array([0, len(raw)]))[0]


def _parts(words: np.ndarray) -> list[np.ndarray]:
    """An item and, if it is longer than a passage, its passage-long parts, the
    last of which ends with it."""
    last = len(words) - PASSAGE
    return [words] + [words[i : i + PASSAGE] for i in [*range(0, last, PASSAGE), last] if last > 0]


def common_words(a: np.ndarray, b: np.ndarray) -> int:
    """Length of the longest common subsequence, one bit per word of ``a``."""
    places: dict[int, int] = {}
    for i, word in enumerate(a.tolist()):
        places[word] = places.get(word, 0) | 1 << i
    full = (1 << len(a)) - 1
    free = full
    for word in b.tolist():
        here = free & places.get(word, 0)
        free = (free + here | free - here) & full
    return len(a) - free.bit_count()


def _passages(items: Items, codes: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word of each passage that holds weighted words, and those words:
    the passage of each and its place in the vocabulary. Passages start every
    ``STRIDE`` words and are ``PASSAGE`` long, within one text."""
    hit, at = items.index.find(codes)
    weighted = items.idf[at] > 0
    hit, at = hit[weighted], at[weighted]
    steps = PASSAGE // STRIDE
    step = np.concatenate([hit // STRIDE - k for k in range(steps)])
    word, place = np.tile(hit, steps), np.tile(at, steps)
    inside = step >= 0
    step, word, place = step[inside], word[inside], place[inside]
    # A passage that begins in an earlier text counts for the text of its word.
    key = step * np.int64(len(codes) + 1) + owner[word]
    order = np.argsort(key, kind="stable")
    first = np.r_[True, key[order][1:] != key[order][:-1]] if len(key) else np.zeros(0, bool)
    return word[order][first], np.cumsum(first) - 1, place[order]


def _document_frequency(index: CodeIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index.codes), np.int64)
        for batch in batches:
            for _, raw, offsets in text_blocks(batch["text"]):
                codes, owner = _words(raw, offsets)
                hit, at = index.find(codes)
                both = np.unique(owner[hit] * np.int64(len(total)) + at)
                total += np.bincount(both % len(total), minlength=len(total)) if len(both) else 0
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["word", "n"])

    return run


def _pair_weights(items: Items, passage: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How much each pair of words, given by their places in the vocabulary, weighs
    in the passages: the entries other than 0 of a' a, summed over passages a of
    length 1."""
    if not len(place):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
    weight = items.idf[place]
    begin = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
    size, squared = np.diff(np.r_[begin, len(place)]), np.add.reduceat(weight**2, begin)
    of = np.repeat(np.arange(len(begin)), size)
    one = np.repeat(np.arange(len(place)), size[of])
    other = np.arange(len(one)) - np.repeat(np.cumsum(size[of]) - size[of], size[of]) + begin[of[one]]
    pairs, at = np.unique(place[one] * np.int64(len(items.idf)) + place[other], return_inverse=True)
    return *np.divmod(pairs, len(items.idf)), np.bincount(at, weight[one] * weight[other] / squared[of[one]])


def _passage_pairs(items: Items):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, raw, offsets in text_blocks(batch["text"]):
                found = _pair_weights(items, *_passages(items, *_words(raw, offsets))[1:])
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["word", "other", "weight"])

    return run


def _times(word: np.ndarray, other: np.ndarray, weight: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """The matrix with these entries times ``basis``."""
    out, order = np.zeros(basis.shape), np.argsort(word, kind="stable")
    for at in range(0, len(order), 1 << 16):
        some = order[at : at + (1 << 16)]
        begin = np.flatnonzero(np.r_[True, word[some][1:] != word[some][:-1]])
        out[word[some][begin]] += np.add.reduceat(weight[some][:, None] * basis[other[some]], begin)
    return out


def _image(basis: np.ndarray):
    """The rows of a matrix, given by its entries, times ``basis``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(basis.shape)
        for batch in batches:
            total += _times(*(batch[c].to_numpy() for c in ("word", "other", "weight")), basis)
        some = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(list(total[some]), pa.list_(pa.float64()))], ["word", "row"])

    return run


def fit_items(docs: DataFrame, benchmark: DataFrame) -> Items:
    """Place ``benchmark (item_id, text[, answer])`` in a latent space fitted on
    its own passages and those of all ``docs (id, text)``. The texts are read once
    for it: the weights of word pairs stand for all passages from then on."""
    rows = benchmark.where("text is not null").collect()
    words = [_text_words(r["text"]) for r in rows]
    named = "answer" in benchmark.columns
    answers = [_text_words(r["answer"]) if named and r["answer"] else w[-max(3, len(w) // 5) :] for r, w in zip(rows, words)]
    items = Items([r["item_id"] for r in rows], words, answers, CodeIndex(np.concatenate([*words, np.zeros(0, np.uint64)])))
    size, total = len(items.index.codes), docs.count()
    if not size or not total:
        return items
    seen = np.zeros(size)
    counts = docs.mapInArrow(_document_frequency(items.index), "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toArrow()
    seen[counts["word"].to_numpy()] = counts["n"].to_numpy()
    # In a corpus of few documents, a word in some of them is not yet common.
    weighted = seen <= max(20, MAX_SHARE * total)
    parts = [part for w in words for part in _parts(w)]
    items.whose = np.repeat(np.arange(len(words)), [len(_parts(w)) for w in words])
    for w in parts:
        at = np.unique(items.index.find(w)[1])
        weighted[at[np.argsort(seen[at], kind="stable")[:RAREST]]] = True
    items.idf = np.where(weighted, np.log((total + 1) / (seen + 1)) + 0.1, 0.0)

    pairs = staged(docs.mapInArrow(_passage_pairs(items), "word long, other long, weight double").groupBy("word", "other").agg(F.sum("weight").alias("weight")), "pairs")
    own = np.concatenate([np.full(len(w), i) for i, w in enumerate(parts)])
    hit, at = items.index.find(np.concatenate(parts))
    hit, at = hit[items.idf[at] > 0], at[items.idf[at] > 0]
    own = _pair_weights(items, own[hit], at)
    rank = min(RANK + EXTRA, size)
    basis = (seeds(size * rank, 31).reshape(size, rank) / 2.0**63 - 1).astype(float)
    for _ in range(2):
        basis = np.linalg.qr(basis)[0]
        image = _times(*own, basis)
        sums = (pairs.mapInArrow(_image(basis), "word long, row array<double>").groupBy("word")
                .agg(F.array(*[F.sum(F.col("row")[i]) for i in range(basis.shape[1])]).alias("row")).toArrow())
        if sums.num_rows:
            image[sums["word"].to_numpy()] += sums["row"].combine_chunks().flatten().to_numpy().reshape(sums.num_rows, -1)
        small, turn = np.linalg.eigh(basis.T @ image)
        basis = image @ turn[:, ::-1]
    items.space = (np.linalg.qr(basis)[0][:, :RANK] * items.idf[:, None]).astype(np.float32)
    items.vectors = np.array([items.space[items.index.find(w)[1]].sum(0) for w in parts], np.float32)
    items.lengths = np.maximum(np.linalg.norm(items.vectors, axis=1), 1e-9)
    items.vectors /= items.lengths[:, None]
    return items


def _search(items: Items):
    def check(codes: np.ndarray, begin: int, end: int, at: int, item: int) -> tuple[float, bool]:
        words = items.words[item]
        slack = len(words) + 4
        near = codes[max(begin, at - slack) : min(end, at + PASSAGE + slack)]
        return common_words(words, near) / len(words), common_words(items.answers[item], near) >= 0.8 * len(items.answers[item])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"]
            for row, raw, offsets in text_blocks(batch["text"]):
                codes, owner = _words(raw, offsets)
                firsts_, passage, place = _passages(items, codes, owner)
                if not len(firsts_):
                    continue
                begin = np.flatnonzero(np.r_[True, passage[1:] != passage[:-1]])
                latent = np.add.reduceat(items.space[place], begin)
                length = np.maximum(np.linalg.norm(latent, axis=1, keepdims=True), 1e-9)
                best: dict[tuple[int, int], tuple] = {}
                checked: dict[tuple[int, int], int] = {}
                step = max(1, min(4096, PAIRS // len(items.vectors)))
                for start in range(0, len(latent), step):
                    along = latent[start : start + step] @ items.vectors.T
                    cosine = along / length[start : start + step]
                    for p, part in zip(*np.nonzero((cosine >= LEAST_COSINE) & (along >= LEAST_REACH * items.lengths))):
                        at, item = int(firsts_[start + p]), int(items.whose[part])
                        text = int(owner[at])
                        # The words around the passage checked last take in the next ones.
                        reach = checked.get((text, item), -len(codes)) + len(items.words[item]) // 2
                        if at < reach or best.get((text, item), (0,))[0] >= COPY:
                            continue
                        checked[text, item] = at
                        share, answered = check(codes, *np.searchsorted(owner, [text, text + 1]), at, item)
                        if share >= COPY or share >= PARAPHRASE and answered:
                            found = (share, answered, float(cosine[p, part]))
                            best[text, item] = max(found, best.get((text, item), found))
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array([row + t for t, _ in best], pa.int64())), pa.array([i for _, i in best], pa.int64()),
                     *(pa.array([b[k] for b in best.values()], t) for k, t in ((2, pa.float64()), (0, pa.float64()), (1, pa.bool_())))],
                    ["id", "item", "cosine", "overlap", "answered"],
                )

    return run


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which documents hold which benchmark items.

    Returns ``id_col``, ``item_id``, ``cosine`` of the passage found and the
    item, ``overlap`` (share of the item's words found in order) and
    ``answered`` (whether the item's answer is there too; without an ``answer``
    column, its closing words). A pair is listed if the overlap is at least
    ``COPY``, or ``PARAPHRASE`` with the answer. Null and empty texts, on either
    side, match nothing; rows that repeat an id are searched one by one."""
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    kind = texts.schema["id"].dataType
    item_kind = benchmark.schema["item_id"].dataType.simpleString()
    parts = max(1, -(-benchmark.count() // ITEMS))
    found = None
    for part in range(parts):
        items = fit_items(texts, benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part))
        schema = f"id {kind.simpleString()}, item long, cosine double, overlap double, answered boolean"
        if items.vectors is None:
            leaks = docs.sparkSession.createDataFrame([], schema)
        else:
            leaks = texts.mapInArrow(_search(items), schema)
        ids = F.array(*[F.lit(i) for i in items.ids]) if items.ids else F.array(F.lit(None))
        leaks = leaks.select(F.col("id").alias(id_col), F.element_at(ids, F.col("item").cast("int") + 1).cast(item_kind).alias("item_id"),
                             "cosine", "overlap", "answered")
        found = leaks if found is None else found.union(leaks)
    return found


def document_leaks(spark, base_dir: str) -> DataFrame:
    """Every pair of a document and an item of ``benchmark`` that it leaks."""
    return benchmark_leaks(spark.read.parquet(f"{base_dir}/documents.parquet"), spark.read.parquet(f"{base_dir}/benchmark.parquet"))
