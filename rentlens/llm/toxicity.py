"""Toxicity of texts, disguised words included.

Writers hide words from filters: "st0pid", "s t u p i d", "stuuupid". Such
disguises are undone as in a noisy channel: every sign of a suspicious word may
stand for itself or for letters that look like it, a repeated letter for fewer
of it, and a character model of the corpus picks the likeliest reading by
Viterbi search. The restored text is then scored by the words and word stems
that mark toxic documents in the labelled part of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.language_id import frequent_ngrams
from rentlens.llm.near_duplicates import shingle_sets
from rentlens.llm.staging import in_sample, staged
from rentlens.llm.tokens import FOLDED, IS_SPACE, CodeIndex, firsts, mix, run_codes, runs, text_blocks

#: Letters that a sign may stand for.
LOOKALIKES = {
    "0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "*": "aeiou",
}
#: Bytes of a word's first letters that make a stem, besides the whole word.
STEMS = (4, 5, 6)
#: Letters in a row that may spell out a single word.
LONGEST_WORD = 40
#: Labelled documents that are learned from, picked by a hash of the id.
#: Of copies, one or two are kept.
MAX_TRAINING = 20_000
MAX_MARKERS = 5000
#: N-grams of the character model, most frequent first.
MAX_NGRAMS = 200_000
#: What a word's end between letters spelt out is favoured by: of two readings, the
#: one with more words is safer, as neighbouring words are also tried as one.
WORD_END = 0.7
_GAP = " "

_SIGN = np.zeros(256, bool)
_SIGN[list("".join(LOOKALIKES).encode())] = True
_ALPHA = np.zeros(256, bool)
_ALPHA[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True


class CharacterModel:
    """Log probability of a letter after two others, smoothed by the share of
    the letter after one."""

    def __init__(self, counts: dict[str, int]):
        self.counts = counts
        self.before: dict[str, int] = {}
        for gram, n in counts.items():
            if len(gram) > 1:
                self.before[gram[:-1]] = self.before.get(gram[:-1], 0) + n

    def cost(self, a: str, b: str, c: str) -> float:
        after_one = (self.counts.get(b + c, 0) + 0.05) / (self.before.get(b, 0) + 5)
        after_two = (self.counts.get(a + b + c, 0) + 5 * after_one) / (self.before.get(a + b, 0) + 5)
        return -math.log(after_two)


def restore(word: str, model: CharacterModel) -> str:
    """The likeliest plain word behind ``word``, read letter by letter. A
    look-alike may also be noise, and a repeated letter may be dropped, each at
    a price. At a gap, as between letters spelt out, a word may end or go on."""
    # Each text is a chain of its letters, last first, so long rows take linear time.
    states: dict[tuple[str, str], tuple[float, tuple | None]] = {(_GAP, _GAP): (0.0, None)}
    last = ""
    for sign in word.lower():
        options = [(sign, 0.0)] if sign.isalpha() else [(c, 0.5) for c in LOOKALIKES.get(sign, "")]
        skip = 0.2 if sign == last else 7.0 if not sign.isalpha() else None
        reached: dict[tuple[str, str], tuple[float, tuple | None]] = {}
        for (a, b), (cost, text) in states.items():
            if sign == _GAP:
                steps = [((a, b), cost, text), ((_GAP, _GAP), cost + model.cost(a, b, _GAP) - WORD_END, (text, _GAP))]
            else:
                steps = [((b, c), cost + price + model.cost(a, b, c), (text, c)) for c, price in options]
            if sign != _GAP and skip is not None:
                steps.append(((a, b), cost + skip, text))
            for state, total, longer in steps:
                if state not in reached or total < reached[state][0]:
                    reached[state] = total, longer
        states, last = reached, sign
    text = min(((cost + model.cost(a, b, _GAP), text) for (a, b), (cost, text) in states.items()), key=lambda x: x[0])[1]
    letters = []
    while text:
        text, letter = text
        letters.append(letter)
    return "".join(reversed(letters))


def _reader(model: CharacterModel):
    """``restore`` with a memory for all but long rows of letters."""
    known = lru_cache(100_000)(lambda word: restore(word, model))
    return lambda word: known(word) if len(word) <= 2 * LONGEST_WORD else restore(word, model)


def disguised(raw: np.ndarray, offsets: np.ndarray) -> list[tuple[int, str]]:
    """Text number and signs of every word that may be disguised: with a
    look-alike before a letter and a letter beside it, a letter three times in
    a row, or spelt out as four or more single letters in a row."""
    starts, ends, owner = runs(~IS_SPACE[raw], offsets)
    if not len(starts):
        return []
    sign, letter = _SIGN[raw], _ALPHA[raw]
    odd = np.zeros(len(raw) + 1, np.int64)
    mixed = np.zeros(len(raw), bool)
    mixed[:-1] = sign[:-1] & letter[1:]
    mixed[2:] |= letter[2:] & (raw[2:] | 32 == raw[1:-1] | 32) & (raw[1:-1] | 32 == raw[:-2] | 32) & (raw[2:] < 128)
    np.cumsum(mixed, out=odd[1:])
    some = np.zeros(len(raw) + 1, np.int64)
    np.cumsum(letter, out=some[1:])
    length = ends - starts
    suspect = (odd[ends] > odd[starts]) & (length >= 3) & (some[ends] - some[starts] >= 2)
    found = [(int(owner[i]), raw[starts[i] : ends[i]].tobytes().decode("utf-8", "ignore").strip(".,;:!?\"'()*#%&")) for i in np.flatnonzero(suspect)]
    points = np.zeros(len(raw) + 1, np.int64)
    np.cumsum((raw & 0xC0) != 0x80, out=points[1:])
    single = (points[ends] - points[starts] == 1) & (letter | sign)[starts]
    edge = np.flatnonzero(np.diff(np.r_[False, single, False].astype(np.int8)))
    for a, b in edge.reshape(-1, 2):
        for cut in np.split(np.arange(a, b), np.flatnonzero(np.diff(owner[a:b])) + 1):
            if len(cut) >= 4:
                word = b"".join(raw[starts[i] : ends[i]].tobytes() for i in cut).decode("utf-8", "ignore")
                # One word, of which the first or last letter may be a word of its own, or several.
                ways = [word, word[1:], word[:-1]] if len(cut) <= LONGEST_WORD else []
                found += [(int(owner[cut[0]]), x) for x in (*ways, _GAP.join(word))]
    return found


def _markers(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Codes of all words and their stems, the text of each, and its word."""
    starts, ends, owner = runs(_ALPHA[raw], offsets)
    codes, whose, word = [run_codes(raw, starts, ends, FOLDED)], [owner], [np.arange(len(starts))]
    for n in STEMS:
        long = np.flatnonzero(ends - starts > n)
        codes.append(run_codes(raw, starts[long], starts[long] + n, FOLDED) ^ np.uint64(n))
        whose.append(owner[long])
        word.append(long)
    return tuple(map(np.concatenate, (codes, whose, word)))


def _restored(raw: np.ndarray, offsets: np.ndarray, read) -> tuple[np.ndarray, np.ndarray]:
    """The restored forms of all disguised words of a block, as texts."""
    plain: list[list[str]] = [[] for _ in offsets[1:]]
    for text, word in disguised(raw, offsets):
        found = read(word).split(_GAP)
        # A word spelt out may have been read as two.
        plain[text] += [*found, *map("".join, zip(found, found[1:]))]
    parts = [(_GAP + _GAP.join(p)).encode("utf-8") for p in plain]
    return np.frombuffer(b"".join(parts), np.uint8), np.cumsum([0, *map(len, parts)])


def _letters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, _, offsets in text_blocks(batch["text"]):
            texts = batch["text"].slice(row, len(offsets) - 1).to_pylist()
            codes, counts = frequent_ngrams(" ".join(x for x in texts if x), None)
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(counts)], ["gram", "n"])


def fit_characters(texts: DataFrame, max_ngrams: int = MAX_NGRAMS) -> CharacterModel:
    """A character model of all of ``texts (text)``."""
    counts = texts.mapInArrow(_letters, "gram long, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    mask = (1 << 21) - 1
    spell = lambda g: "".join(chr(c) for c in (g >> 42 & mask, g >> 21 & mask, g & mask) if c)
    return CharacterModel({spell(r["gram"]): r["n"] for r in counts.orderBy(F.desc("n"), "gram").limit(max_ngrams).collect()})


@dataclass
class Toxicity:
    """What marks toxic documents: codes, their weights, and how a document's
    weight becomes a probability."""

    characters: CharacterModel
    index: CodeIndex
    weights: np.ndarray
    slope: float = 1.0
    offset: float = -3.0

    def scorer(self):
        read = _reader(self.characters)

        def weigh(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            """Each text's sum over distinct marked words of their highest weight."""
            total = np.zeros(len(offsets) - 1)
            for data, ends in ((raw, offsets), _restored(raw, offsets, read)):
                codes, owner, word = _markers(data, ends)
                hit, at = self.index.find(codes)
                order = np.lexsort((-self.weights[at], word[hit]))
                hit, at = hit[order], at[order]
                top = np.r_[True, word[hit][1:] != word[hit][:-1]] if len(hit) else np.zeros(0, bool)
                hit, at = hit[top], at[top]
                once = firsts(codes[hit], owner[hit])
                total += np.bincount(owner[hit[once]], self.weights[at[once]], len(total))
            return np.minimum(total, 30.0)

        return weigh


def _appearances(characters: CharacterModel):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        read = _reader(characters)
        for batch in batches:
            toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            for row, raw, offsets in text_blocks(batch["text"]):
                found = [_markers(raw, offsets)[:2], _markers(*_restored(raw, offsets, read))[:2]]
                codes, owner = (np.concatenate(x) for x in zip(*found))
                once = firsts(codes, owner)
                codes, at = np.unique(codes[once], return_inverse=True)
                bad = np.bincount(at, toxic[row + owner[once]], len(codes)).astype(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(codes.view(np.int64)), pa.array(bad), pa.array(np.bincount(at, minlength=len(codes)))], ["code", "toxic", "n"]
                )

    return run


def _weigh(model: Toxicity, extra: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weigh = model.scorer()
        for batch in batches:
            for row, raw, offsets in text_blocks(batch["text"]):
                yield pa.RecordBatch.from_arrays([batch[extra].slice(row, len(offsets) - 1), pa.array(weigh(raw, offsets))], [extra, "weight"])

    return run


def _origins(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Two least hashes of each text's word triples; copies mostly share one."""
    for batch in batches:
        for row, raw, offsets in text_blocks(batch["text"]):
            n = len(offsets) - 1
            codes, owner = shingle_sets(raw, offsets, 3)
            keys = np.zeros((2, n), np.uint64)
            begin = np.flatnonzero(np.r_[True, owner[1:] != owner[:-1]]) if len(owner) else np.zeros(0, int)
            if len(begin):
                keys[0, owner[begin]] = np.minimum.reduceat(codes, begin)
                keys[1, owner[begin]] = np.minimum.reduceat(mix(codes), begin)
            yield pa.RecordBatch.from_arrays(
                [batch["text"].slice(row, n), batch["toxic"].slice(row, n), *(pa.array(k.view(np.int64)) for k in keys)], ["text", "toxic", "a", "b"])


def fit_toxicity(texts: DataFrame, labelled: DataFrame, max_training: int = MAX_TRAINING) -> Toxicity:
    """Learn the character model from all of ``texts (text)`` and the markers from
    about ``max_training`` rows of ``labelled (id, text, toxic)``.

    A marker must appear in toxic documents far too often for chance, given how
    many words and stems were tried."""
    characters = fit_characters(texts)
    labelled = labelled.where("text is not null and toxic is not null").withColumn("toxic", F.col("toxic").cast("long"))
    rows = labelled.where(in_sample("id", max_training / max(1, labelled.count()))).select("text", "toxic")
    # All words of a toxic text that was copied often would look like markers.
    rows = staged(rows.mapInArrow(_origins, "text string, toxic long, a long, b long").dropDuplicates(["a"]).dropDuplicates(["b"])
                  .select("text", "toxic"), "training")
    sizes = rows.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")).first()
    empty = Toxicity(characters, CodeIndex(np.zeros(0, np.uint64)), np.zeros(0))
    if not 0 < sizes["toxic"] < sizes["n"]:
        return empty
    share = sizes["toxic"] / sizes["n"]
    seen = staged(rows.mapInArrow(_appearances(characters), "code long, toxic long, n long").groupBy("code")
            .agg(F.sum("toxic").alias("toxic"), F.sum("n").alias("n")).where(f"toxic >= 3 and toxic > {2 * share} * n"), "markers")
    # Log-likelihood ratio against the overall share of toxic documents.
    gain = F.expr(f"toxic * ln(toxic / n / {share}) + if(n > toxic, (n - toxic) * ln((n - toxic) / n / {1 - share}), 0)")
    chance = math.log(max(1, seen.count())) + 3
    top = seen.withColumn("gain", gain).where(F.col("gain") > chance).orderBy(F.desc("gain"), "code").limit(MAX_MARKERS).collect()
    if not top:
        return empty
    codes = np.array([r["code"] for r in top], np.int64).view(np.uint64)
    good, bad = sizes["n"] - sizes["toxic"], sizes["toxic"]
    weights = np.array([math.log((r["toxic"] + 0.5) / (bad + 1)) - math.log((r["n"] - r["toxic"] + 0.5) / (good + 1)) for r in top])
    model = Toxicity(characters, CodeIndex(codes), weights[np.argsort(codes)])
    sums = rows.mapInArrow(_weigh(model, "toxic"), "toxic long, weight double").toPandas()
    x, y = np.column_stack([sums["weight"], np.ones(len(sums))]), sums["toxic"].to_numpy(float)
    beta = np.array([0.0, math.log(share / (1 - share))])
    for _ in range(25):  # Newton steps of a ridge-regularised logistic fit
        p = 1 / (1 + np.exp(-x @ beta))
        beta = beta + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(2), x.T @ (y - p) - 0.1 * beta)
    model.slope, model.offset = float(beta[0]), float(beta[1])
    return model


def score_toxicity(docs: DataFrame, model: Toxicity, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 on) for every
    row. Null, empty and clean texts get the score of a text without markers."""
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    weighed = rows.mapInArrow(_weigh(model, "id"), f"id {rows.schema['id'].dataType.simpleString()}, weight double")
    score = 1 / (1 + F.exp(-(F.col("weight") * model.slope + model.offset)))
    return weighed.select(F.col("id").alias(id_col), score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def document_toxicity(spark, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select("doc_id", "toxic").where(~held_out)
    model = fit_toxicity(docs, docs.join(labels, "doc_id").withColumnRenamed("doc_id", "id"))
    return score_toxicity(docs, model).select("doc_id", held_out.alias("held_out"), "score", "predicted")
