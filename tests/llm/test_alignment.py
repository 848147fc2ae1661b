"""Token alignments against a plain search for common ends. All texts are made up
for the tests."""

from __future__ import annotations

import os
import random
from collections import Counter
from hashlib import sha256

import numpy as np
import pytest
from tokenizers import Tokenizer

from rentlens.llm import alignment

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = os.path.join(FOLDER, "byte_bpe_50k.json"), os.path.join(FOLDER, "piece_bpe_32k.model")

BYTE_LEVEL = Tokenizer.from_file(PATHS[0])
BYTE_LEVEL.encode_special_tokens = True


@pytest.mark.parametrize("share", [1, 7, 256])
@pytest.mark.parametrize("size", [0, 1, 300, 5000])
def test_merged_ends_equal_the_intersection(size, share):
    rng = np.random.default_rng(size)
    for density in (0.05, 0.5, 1.0):
        a, b = np.flatnonzero(rng.random(size) < density), np.flatnonzero(rng.random(size) < 0.5)
        _, *expected = np.intersect1d(a, b, return_indices=True)
        for found, wanted in zip(alignment.common_ends(a, b, share), expected):
            assert (found == wanted).all()


def aligned(text: str | None) -> tuple[int, int, list[int], str]:
    """Both tokenizers over the whole text, their ends compared one by one."""
    tool = alignment.aligner(*PATHS)
    a, b = (BYTE_LEVEL.encode(f" {text}", add_special_tokens=False).ids, tool.b.encode(text)) if text else ([], [])
    a_bytes, b_bytes = [tool.a_words.tokens[i] for i in a], [tool.b_words.tokens[i] for i in b]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return 0, 0, [], ""
    ends = lambda tokens: np.cumsum([len(t) for t in tokens]).tolist()
    (a_ends, b_ends), groups, links, i, j = (ends(a_bytes), ends(b_bytes)), [], [], 0, 0
    for end in sorted({*a_ends} & {*b_ends}):
        k, m = a_ends.index(end) + 1, b_ends.index(end) + 1
        groups.append("|".join(",".join(map(str, ids)) for ids in (a[i:k], b[j:m])))
        links.append(a[k - 1] * len(tool.b_words.tokens) + b[m - 1])
        i, j = k, m
    return len(a), len(b), links, ";".join(groups)


def texts() -> list[str | None]:
    rng = random.Random(3)
    odd = [None, "", " ", "x", "trail ", " a  b   c", "a \n b\n\n  c\t d\r\n e", "not ▁ here", "<|endoftext|> <s> <0x41>", "a\x85 b\xa0 c\x1c d \x00",
           "漢字 かな 12 ½ 🎉", "é é", "same words", "same words", "z" * 500, " ".join(f"word{i % 90}" for i in range(5000))]
    return odd + ["".join(rng.choice(" \n\t  ab,é字") for _ in range(30)) for _ in range(300)]


@pytest.mark.parametrize("fragment", [50, 1 << 20])
def test_groups_equal_a_plain_search(spark, fragment, monkeypatch):
    tool, expected = alignment.aligner(*PATHS), [aligned(t) for t in texts()]
    monkeypatch.setattr(alignment, "FRAGMENT", fragment)
    found = []
    for text in texts():
        doc = alignment._Document()
        for got in tool.align([p for p in alignment._fragments(text or "") if p]):
            doc.add(got, True)
        n_a, n_b, links, groups = doc.row(True)
        found.append((n_a, n_b, links.tolist(), groups))
    assert found == expected


def test_report_counts_links_over_all_documents(spark, tmp_path):
    rows = [(None if i == 3 else i % 290, t, "x", 1) for i, t in enumerate(texts())]
    spark.createDataFrame(rows, "doc_id long, text string, links string, n_a int").write.parquet(f"{tmp_path}/documents.parquet")
    all_aligned = [(r[0], *aligned(r[1])) for r in rows]
    counts, best = Counter(link for r in all_aligned for link in r[3]), {}
    size = len(alignment.aligner(*PATHS).b_words.tokens)
    for link, n in counts.items():
        best[link % size] = max(n, best.get(link % size, 0))
    expected = [(i, a, b, len(links), len(links), sum(counts[k] == best[k % size] for k in links), sum(counts[k] for k in links),
                 sha256(groups.encode()).hexdigest() if groups else "") for i, a, b, links, groups in all_aligned]
    found = alignment.document_alignment(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"]
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, expected))


def test_an_empty_table_gives_an_empty_report(spark):
    assert alignment.alignment_report(spark.createDataFrame([], "doc_id long, text string"), *PATHS).count() == 0
