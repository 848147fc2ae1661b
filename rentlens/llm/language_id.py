"""Language identification by rank-order profiles of character n-grams.

A language's profile lists its most frequent n-grams of one to three letters,
most frequent first. A document is given the language whose profile ranks the
document's own most frequent n-grams most alike: the out-of-place distance adds
up by how many ranks each n-gram is displaced, and charges the most for one
that the profile lacks.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: N-grams in a profile, of a language as of a document.
PROFILE = 300
#: Labelled documents learned from per language, picked by a hash of their id.
MAX_TRAINING = 5000
_GAP = 0x20
_BITS = 21


@cache
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or a gap for non-letters."""
    table = np.full(0x110000, _GAP, np.uint64)
    for i in range(0x110000):
        c = chr(i)
        if unicodedata.category(c)[0] == "L":
            table[i] = ord(c.lower()[0])
    return table


def frequent_ngrams(text: str, top: int | None = PROFILE) -> tuple[np.ndarray, np.ndarray]:
    """Codes and counts of a text's most frequent n-grams, ties by code. Words
    are padded by a gap on either side; n-grams don't span words."""
    letters = _letters()[np.frombuffer(f" {text} ".encode("utf-32-le", "surrogatepass"), np.uint32)]
    letters = letters[np.r_[True, (letters[1:] != _GAP) | (letters[:-1] != _GAP)]]
    if len(letters) < 3:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    two = letters[:-1] << np.uint64(_BITS) | letters[1:]
    three = two[:-1] << np.uint64(_BITS) | letters[2:]
    grams = np.concatenate([letters[letters != _GAP], two, three[letters[1:-1] != _GAP]])
    grams.sort()
    at = np.flatnonzero(np.r_[True, grams[1:] != grams[:-1]])
    codes, counts = grams[at], np.diff(np.r_[at, len(grams)])
    if top is not None and len(codes) > top:
        order = np.argsort(-counts, kind="stable")[:top]
        return codes[order], counts[order]
    order = np.argsort(-counts, kind="stable")
    return codes[order], counts[order]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        grams: dict[str, list] = {}
        for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            grams.setdefault(lang, []).append(frequent_ngrams(text, None))
        for lang, found in grams.items():
            codes, at = np.unique(np.concatenate([c for c, _ in found]), return_inverse=True)
            counts = np.bincount(at, np.concatenate([n for _, n in found]), len(codes)).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(codes), pa.string()), pa.array(codes.view(np.int64)), pa.array(counts)],
                ["lang", "gram", "n"],
            )


def fit_profiles(labelled: DataFrame, max_training: int = MAX_TRAINING) -> dict[str, list[int]]:
    """Profiles by language, from ``labelled (id, text, lang)``: each
    language's ``PROFILE`` most frequent n-grams in order. At most
    ``max_training`` documents per language are learned from; with fewer, all."""
    sizes = labelled.groupBy("lang").count()
    share = F.least(F.lit(1.0), F.lit(float(max_training)) / F.col("count"))
    picked = (
        labelled.join(F.broadcast(sizes), "lang")
        .where(F.pmod(F.xxhash64("id"), F.lit(1 << 20)) < share * (1 << 20)).select("lang", "text")
    )
    counts = picked.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "gram"))
    rows = counts.withColumn("rank", rank).where(F.col("rank") <= PROFILE).collect()
    profiles: dict[str, list[int]] = {}
    for row in sorted(rows, key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


def _predict(profiles: dict[str, list[int]]):
    langs = sorted(profiles)
    known = np.unique(np.concatenate([np.array(profiles[x], np.int64) for x in langs])) if langs else np.zeros(0, np.int64)
    ranks = np.full((len(known) + 1, len(langs)), -1, np.int64)
    for k, lang in enumerate(langs):
        ranks[np.searchsorted(known, profiles[lang]), k] = np.arange(len(profiles[lang]))
    known = known.view(np.uint64)

    def one(text: str | None) -> tuple[str, float]:
        codes, _ = frequent_ngrams(text or "")
        if not len(codes) or not langs:
            return "und", 0.0
        at = np.searchsorted(known, codes)
        at[known[np.minimum(at, len(known) - 1)] != codes] = len(known)
        placed = ranks[np.minimum(at, len(known))]
        apart = np.where(placed < 0, PROFILE, np.abs(placed - np.arange(len(codes))[:, None]))
        distance = apart.sum(0)
        best = int(distance.argmin())
        return langs[best], 1.0 - float(distance[best]) / (PROFILE * len(codes))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [one(x.as_py()) for x in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["row"], pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())],
                ["row", "lang_pred", "score"],
            )

    return run


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with ``lang_pred`` and ``score`` (0 to 1, higher:
    closer to the profile), judged by the whole text alone; input columns of
    these names are replaced. A null text or one without a letter is ``und``
    with score 0, as is every text if no profile was learned. Ties go to the
    language first in the alphabet."""
    kept = [F.col(f"`{c}`") for c in docs.columns if c.lower() not in ("lang_pred", "score")]
    packed = docs.select(F.struct(*kept).alias("row"), F.col(text_col).alias("text"))
    schema = packed.select("row").schema.add("lang_pred", "string").add("score", "double")
    return packed.mapInArrow(_predict(profiles), schema).select("row.*", "lang_pred", "score")


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from training: a quarter, by checksum of its id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def training_texts(docs: DataFrame) -> DataFrame:
    """``id, text, lang`` of the documents to learn from."""
    return docs.where("text is not null and lang is not null").where(~held_out()).select(F.col("doc_id").alias("id"), "text", "lang")


def document_languages(spark, base_dir: str) -> DataFrame:
    """The language of every document, learned from three quarters of the
    labelled ones."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    found = identify_languages(docs.select("doc_id", "text"), fit_profiles(training_texts(docs)))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
