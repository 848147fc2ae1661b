"""Removal of text that repeats across a corpus.

Texts are cut into units, lines or sentences, and short runs of units in a row
are hashed. A run that appears more than once in the corpus stays where it first
appears, by document id and position; all its later appearances are removed.
Runs overlap, so a long repeated passage is covered run by run and goes as a
whole. Only hashes and positions are shuffled to find repeats. A run that half of
all documents share is reduced to its first place by partial aggregates, and its
other places are looked up where they are instead of being shuffled to one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.staging import staged
from rentlens.llm.tokens import EXACT, IS_SPACE, run_codes, runs, text_blocks, word_codes

#: Lines in a run.
LINES = 3
#: A run of sentences ends once it has two of them and this many words.
RUN_WORDS = 13
#: Sentences of more words are cut after the word of least code among every
#: ``CUT_WITHIN`` words in a row, so that both copies of a passage without full
#: stops are cut alike, and no piece is longer than that.
LONG_SENTENCE, CUT_WITHIN = 24, 8
#: A run that has more than one in this many places of the corpus is frequent, so
#: there are fewer frequent runs than this.
FREQUENT = 10_000

#: Start and end byte and text number of each unit; first unit, end unit and code of each run.
Cut = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def line_runs(raw: np.ndarray, offsets: np.ndarray) -> Cut:
    """Every ``LINES`` lines in a row; lines without a word don't count."""
    starts, ends, owner = runs(raw != 10, offsets)
    solid = np.zeros(len(raw) + 1, np.int64)
    np.cumsum(~IS_SPACE[raw], out=solid[1:])
    worded = solid[ends] > solid[starts]
    starts, ends, owner = starts[worded], ends[worded], owner[worded]
    codes = run_codes(raw, starts, ends, EXACT)
    first = np.arange(max(0, len(codes) - LINES + 1))
    first = first[owner[first] == owner[first + LINES - 1]]
    return starts, ends, owner, first, first + LINES, run_codes(codes, first, first + LINES, None)


def _least(codes: np.ndarray, sentence: np.ndarray) -> np.ndarray:
    """Where the least of every ``CUT_WITHIN`` codes in a row is, the last of
    equal ones, within each sentence that has a number from 0 on."""
    windows = np.arange(max(0, len(codes) - CUT_WITHIN + 1))
    windows = windows[(sentence[windows] >= 0) & (sentence[windows] == sentence[windows + CUT_WITHIN - 1])]
    at = windows.copy()
    for k in range(1, CUT_WITHIN):
        at = np.where(codes[windows + k] <= codes[at], windows + k, at)
    return at


def sentence_runs(raw: np.ndarray, offsets: np.ndarray) -> Cut:
    """From every sentence, and up to every sentence, the shortest run of at least
    two sentences and ``RUN_WORDS`` words, so that a repeated passage is covered
    to both its ends. Several sentences that are a whole text are a run however
    short they are. A sentence ends at a word that ends in a full stop,
    question or exclamation mark, and at a line's end."""
    starts, ends, owner = runs(~IS_SPACE[raw], offsets)
    codes, _ = word_codes(raw, offsets)
    n = len(starts)
    if not n:
        none = np.zeros(0, np.int64)
        return none, none, none, none, none, np.zeros(0, np.uint64)
    lines = np.zeros(len(raw) + 1, np.int64)
    np.cumsum(raw == 10, out=lines[1:])
    last = np.isin(raw[ends - 1], list(b".!?"))
    last[:-1] |= (lines[starts[1:]] > lines[ends[:-1]]) | (owner[1:] != owner[:-1])
    last[-1] = True
    stops = np.flatnonzero(last)
    lengths = np.diff(np.r_[-1, stops])
    last[_least(codes, np.repeat(np.where(lengths > LONG_SENTENCE, np.arange(len(stops)), -1), lengths))] = True
    stops = np.flatnonzero(last) + 1
    begins = np.r_[0, stops[:-1]]
    whose = owner[begins]
    units = np.arange(len(begins))
    end = np.maximum(units + 2, np.searchsorted(stops, begins + RUN_WORDS, "left") + 1)
    start = np.minimum(units - 1, np.searchsorted(begins, stops - RUN_WORDS, "right") - 1)
    onward = units[end <= len(begins)]
    onward = onward[whose[onward] == whose[end[onward] - 1]]
    back = units[start >= 0]
    back = back[(whose[start[back]] == whose[back]) & (end[start[back]] != back + 1)]
    head = np.flatnonzero(np.r_[True, whose[1:] != whose[:-1]])
    tail = np.r_[head[1:], len(begins)]
    short = (tail - head > 1) & (stops[tail - 1] - begins[head] < RUN_WORDS)
    found = [(onward, end[onward]), (start[back], back + 1), (head[short], tail[short])]
    code = np.concatenate([run_codes(codes, begins[a], stops[b - 1], None) for a, b in found])
    first, end = (np.concatenate(x) for x in zip(*found))
    return starts[begins], ends[stops - 1], whose, first, end, code


def _place(owner: np.ndarray, texts: int) -> np.ndarray:
    """How many units of earlier texts precede each text."""
    return np.searchsorted(owner, np.arange(texts))


def _seen_before(code: np.ndarray, whose: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Which runs also stand earlier in their own text."""
    order = np.argsort(first, kind="stable")
    own = code[order] + whose[order].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    again = np.ones(len(code), bool)
    again[order[np.unique(own, return_index=True)[1]]] = False
    return again


def _find(cut: Callable[[np.ndarray, np.ndarray], Cut]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["id"].to_numpy()
            for row, raw, offsets in text_blocks(batch["text"]):
                _, _, owner, first, _, code = cut(raw, offsets)
                whose = owner[first]
                at = first - _place(owner, len(offsets) - 1)[whose]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids[row + whose]), pa.array(at.astype(np.int32)), pa.array(code.view(np.int64)), pa.array(_seen_before(code, whose, first))],
                    ["id", "at", "code", "again"],
                )

    return run


def _without(raw: np.ndarray, cut: Callable[[np.ndarray, np.ndarray], Cut], repeated: np.ndarray) -> tuple[str, int]:
    """One text without its repeated runs, and how many units went. A unit
    takes the white space behind it along."""
    starts, _, _, first, end, code = cut(raw, np.array([0, len(raw)]))
    hit = np.isin(code.view(np.int64) ^ first, repeated)
    edges = np.zeros(len(starts) + 1, np.int64)
    np.add.at(edges, first[hit], 1)
    np.add.at(edges, end[hit], -1)
    gone = np.cumsum(edges[:-1]) > 0
    edges = np.zeros(len(raw) + 1, np.int64)
    np.add.at(edges, starts[gone], 1)
    np.add.at(edges, np.r_[starts[1:], len(raw)][gone], -1)
    return raw[np.cumsum(edges[:-1]) == 0].tobytes().decode("utf-8"), int(gone.sum())


def _strip(cut: Callable[[np.ndarray, np.ndarray], Cut]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, raw, offsets in text_blocks(batch["text"]):
                n = len(offsets) - 1
                texts, repeated = batch["text"].slice(row, n), batch["repeated"].slice(row, n)
                units = np.bincount(cut(raw, offsets)[2], minlength=n)
                removed = np.zeros(n, np.int64)
                if repeated.null_count < n:
                    texts = texts.to_pylist()
                    for k in np.flatnonzero(repeated.is_valid().to_numpy(zero_copy_only=False)):
                        texts[k], removed[k] = _without(raw[offsets[k] : offsets[k + 1]], cut, np.array(repeated[k].as_py()))
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(row, n), pa.array(texts, pa.string()), pa.array(units), pa.array(removed)],
                    ["id", "text", "n_units", "n_removed"],
                )

    return run


def later_places(found: DataFrame) -> DataFrame:
    """The rows of ``found (id, at, code, again)`` whose code also stands in a text
    of lower id, or earlier in their own, which ``again`` tells. Frequent codes, of
    which there are fewer than ``FREQUENT``, are sent to all tasks; no other has
    enough rows to slow a task."""
    origins = staged(found.groupBy("code").agg(F.min("id").alias("origin"), F.max("id").alias("latest"), F.max("again").alias("twice"), F.count("*").alias("places"))
                     .where("origin < latest or twice").select("code", "origin", "places"), "run-origins")
    frequent = F.col("places") * FREQUENT > found.count()
    looked_up = found.join(F.broadcast(origins.where(frequent).select("code", "origin")), "code", "left")
    rare = looked_up.where("origin is null").drop("origin").join(origins.where(~frequent).select("code", "origin"), "code")
    return looked_up.where("origin is not null").unionByName(rare).where("id <> origin or again").select("id", "at", "code")


def remove_repeats(docs: DataFrame, cut: Callable[[np.ndarray, np.ndarray], Cut], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove later appearances of repeated runs from every text.

    Returns ``id_col``, ``text_col`` without them, ``n_units`` (lines or
    sentences that the text had) and ``n_removed``, one row per input row. A
    null text stays null, and a text all of whose units are repeats becomes
    empty. A repeat that overlaps the first appearance takes the lines they share
    along, so of five equal lines one stays. An empty table gives an empty result,
    and texts may be of any length. Rows without id stay as they are; rows that repeat an id count as
    one document, so its copies don't remove each other. Other columns are
    ignored."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    found = staged(rows.where("id is not null and text is not null").mapInArrow(_find(cut), "id long, at int, code long, again boolean"), "runs")
    mark = F.col("code").bitwiseXOR(F.col("at").cast("long"))
    repeated = later_places(found).groupBy("id").agg(F.collect_set(mark).alias("repeated"))
    return (
        rows.join(repeated, "id", "left")
        .mapInArrow(_strip(cut), "id long, text string, n_units long, n_removed long")
        .withColumnsRenamed({"id": id_col, "text": text_col})
    )


def deduplicated_lines(spark, base_dir: str) -> DataFrame:
    """Every document without lines in repeated three-line runs."""
    return remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"), line_runs)


def deduplicated_sentences(spark, base_dir: str) -> DataFrame:
    """Every document without sentences in repeated runs of sentences."""
    return remove_repeats(spark.read.parquet(f"{base_dir}/documents.parquet"), sentence_runs)
