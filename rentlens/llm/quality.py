"""Quality rules: countable signs of bad text, then boosted trees.

Every statistic of a document is taken over its whole text. Fixed limits settle
the clear cases. For the others, gradient-boosted trees judge the statistics.
Their splits may be held monotonic: more symbols or more repetition never
raises a document's score. Trees are stored as plain arrays of nodes, so a whole
batch walks down a tree at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.llm.staging import in_sample, staged
from rentlens.llm.tokens import EXACT, IS_SPACE, count_per_text, firsts, run_codes, runs, text_blocks, window_codes, word_codes

SYMBOLS = np.zeros(256, bool)
SYMBOLS[list(b"#*$%&|<>")] = True
_LETTER = np.zeros(256, bool)
_LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
_UPPER = np.zeros(256, bool)
_UPPER[65:91] = True

WINDOW = 5
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct", "n_upper", "n_other", "n_lines"]

#: What the trees see, and how the score may change with it (-1: only fall).
FEATURES = {
    "symbol_share": -1, "dup_line_share": -1, "repeat_share": -1, "upper_share": -1, "other_share": -1,
    "distinct_share": 1, "word_length": 0, "words": 0,
}
#: Labelled documents that the trees are fitted on, picked by a hash of the id.
MAX_TRAINING = 20_000


def text_statistics(raw: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """``COUNTS`` of each text of a block, one row per text."""
    n = len(offsets) - 1
    solid = ~IS_SPACE[raw]
    codes, owner = word_codes(raw, offsets, fold=False)
    tally = lambda whose: np.bincount(whose, minlength=n)

    windows, at = window_codes(codes, owner, WINDOW)
    _, which, times = np.unique(windows + owner[at].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_inverse=True, return_counts=True)
    edges = np.zeros(len(codes) + 1, np.int64)
    again = at[times[which] > 1]
    np.add.at(edges, again, 1)
    np.add.at(edges, again + WINDOW, -1)
    covered = np.cumsum(edges[:-1]) > 0

    starts, ends, whose = runs(raw != 10, offsets)
    words_before = np.zeros(len(raw) + 1, np.int64)
    np.cumsum(solid, out=words_before[1:])
    worded = words_before[ends] > words_before[starts]
    lines, line_owner = run_codes(raw, starts[worded], ends[worded], EXACT), whose[worded]

    points = (raw & 0xC0) != 0x80
    return np.column_stack([
        tally(owner), count_per_text(solid & points, offsets), count_per_text(SYMBOLS[raw], offsets),
        tally(line_owner) - tally(line_owner[firsts(lines, line_owner)]), tally(owner[covered]),
        tally(owner[firsts(codes, owner)]), count_per_text(_UPPER[raw], offsets),
        count_per_text(solid & ~_LETTER[raw], offsets), tally(line_owner),
    ])


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, raw, offsets in text_blocks(batch["text"]):
            columns = text_statistics(raw, offsets).T
            yield pa.RecordBatch.from_arrays([batch["id"].slice(first, len(offsets) - 1), *map(pa.array, columns)], ["id", *COUNTS])


def features(counts: np.ndarray) -> np.ndarray:
    """``FEATURES`` from rows of ``COUNTS``."""
    c = dict(zip(COUNTS, counts.T.astype(float)))
    words, chars = np.maximum(c["n_words"], 1), np.maximum(c["word_chars"], 1)
    return np.column_stack([
        c["n_symbols"] / chars, c["n_dup_lines"] / np.maximum(c["n_lines"], 1), c["n_repeat_words"] / words, c["n_upper"] / chars,
        c["n_other"] / chars, c["n_distinct"] / np.sqrt(words), chars / words, np.log1p(c["n_words"]),
    ])


@dataclass
class Trees:
    """Boosted trees as node arrays: node i splits on ``feature[i]`` at
    ``limit[i]`` and goes on to ``left[i]`` or the node after it; a leaf has
    feature -1 and adds ``value[i]``. ``roots`` are the trees' first nodes."""

    base: float
    roots: np.ndarray
    feature: np.ndarray
    limit: np.ndarray
    left: np.ndarray
    value: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        """The probability of a good document, for every row of features."""
        total, rows = np.full(len(x), self.base), np.arange(len(x))
        for root in self.roots:
            node = np.full(len(x), root)
            while (inner := self.feature[node] >= 0).any():
                right = x[rows, self.feature[node]] > self.limit[node]
                node = np.where(inner, self.left[node] + right, node)
            total += self.value[node]
        return 1 / (1 + np.exp(-total))


def fit_trees(x: np.ndarray, y: np.ndarray, directions: list[int], trees: int = 40, depth: int = 3, rate: float = 0.3, bins: int = 32) -> Trees:
    """Fit boosted trees for the log-odds of ``y`` on binned features.

    A split on a feature with a direction is refused if its sides' values go
    against it; below the split, the mean of both values bounds what either
    side may reach, so every tree, and their sum, is monotonic."""
    cuts = [np.unique(np.quantile(c, np.linspace(0, 1, bins + 1)[1:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(c, v, "left") for c, v in zip(cuts, x.T)])
    share = np.clip(y.mean(), 1e-3, 1 - 1e-3)
    model = Trees(float(np.log(share / (1 - share))), np.zeros(0, int), *(np.zeros(0, t) for t in (int, float, int, float)))
    total = np.full(len(y), model.base)
    roots, nodes = [], []
    worth = lambda g, h: g / (h + 1.0)
    for _ in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, weight = y - p, p * (1 - p)
        roots.append(len(nodes))
        nodes.append(None)
        open_ = [(roots[-1], np.arange(len(y)), 0, -4.0, 4.0)]
        while open_:
            at, rows, level, low, high = open_.pop()
            g, h = slope[rows].sum(), weight[rows].sum()
            best = (1e-6, None)
            for f in range(x.shape[1]) if level < depth else ():
                size = len(cuts[f]) + 1
                gl = np.bincount(binned[rows, f], slope[rows], size).cumsum()[:-1]
                hl = np.bincount(binned[rows, f], weight[rows], size).cumsum()[:-1]
                a, b = np.clip(worth(gl, hl), low, high), np.clip(worth(g - gl, h - hl), low, high)
                gain = gl * worth(gl, hl) + (g - gl) * worth(g - gl, h - hl) - g * worth(g, h)
                gain[(hl < 2) | (h - hl < 2) | ((b - a) * directions[f] < 0)] = 0
                if len(gain) and gain.max() > best[0]:
                    k = int(gain.argmax())
                    best = (gain[k], (f, k, a[k], b[k]))
            if best[1] is None:
                value = rate * float(np.clip(worth(g, h), low, high))
                nodes[at] = (-1, 0.0, 0, value)
                total[rows] += value
                continue
            f, k, a, b = best[1]
            left = len(nodes)
            nodes[at] = (f, cuts[f][k], left, 0.0)
            nodes += [None, None]
            right = binned[rows, f] > k
            middle = (a + b) / 2
            bounds = {0: ((low, high), (low, high)), 1: ((low, middle), (middle, high)), -1: ((middle, high), (low, middle))}[directions[f]]
            open_ += [(left, rows[~right], level + 1, *bounds[0]), (left + 1, rows[right], level + 1, *bounds[1])]
    if nodes:
        feature, limit, left, value = zip(*nodes)
        model = Trees(model.base, np.array(roots), np.array(feature), np.array(limit), np.array(left), np.array(value))
    return model


def measured(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id`` and ``COUNTS`` of every row's whole text; a null counts as empty."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_measure, "id long, " + ", ".join(f"{c} long" for c in COUNTS))


def fit_quality(counts: DataFrame, labels: DataFrame, max_training: int = MAX_TRAINING) -> Trees:
    """Trees from ``counts`` of documents and ``labels (id, good)``, on at most
    about ``max_training`` of them. Without labels everything is good."""
    labels = labels.where("id is not null and good is not null")
    picked = labels.where(in_sample("id", max_training / max(1, labels.count())))
    rows = counts.join(picked, "id").select(*COUNTS, F.col("good").cast("long").alias("good")).toPandas().to_numpy(np.int64)
    if not len(rows):
        return fit_trees(np.zeros((1, len(FEATURES))), np.ones(1), list(FEATURES.values()), trees=0)
    return fit_trees(features(rows[:, :-1]), rows[:, -1].astype(float), list(FEATURES.values()))


def judge(counts: DataFrame, model: Trees, least_score: float = 0.5) -> DataFrame:
    """Adds ``base_failed`` (fewer than 10 words, or over 20 % of them in
    repeated five-word windows), ``score`` and ``kept``: the base holds and the
    trees give ``least_score`` or more."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                score = model.score(features(np.column_stack([batch[c].to_numpy() for c in COUNTS])))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score)], [*batch.schema.names, "score"])

    failed = F.expr(f"n_words < 10 or 100 * n_repeat_words > 20 * n_words")
    return (counts.mapInArrow(run, "id long, " + ", ".join(f"{c} long" for c in COUNTS) + ", score double")
            .withColumn("base_failed", failed).withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score)))


def document_quality(spark, base_dir: str) -> DataFrame:
    """Statistics and verdict of every document, learned from ``labels.quality``."""
    counts = staged(measured(spark.read.parquet(f"{base_dir}/documents.parquet")), "text-counts")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").select(F.col("doc_id").alias("id"), F.col("quality").alias("good"))
    return judge(counts, fit_quality(counts, labels)).select(
        F.col("id").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "score"
    )
