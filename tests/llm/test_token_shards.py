"""Wavelet matrices and token shards against plain arrays and the tokenizer
itself. All texts and ids are made up for the tests."""

from __future__ import annotations

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from rentlens.llm import token_shards
from rentlens.llm.wavelet import WaveletMatrix, pack, unpack
from rentlens.session import work_path

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.mark.parametrize("n, symbols", [(0, 1), (1, 1), (64, 2), (1000, 50), (70_000, 69_000)])
def test_wavelet_matrix_answers_like_the_array(n, symbols):
    rng = np.random.default_rng(n)
    values = (rng.zipf(1.3, n) % symbols).astype(np.uint32)
    header, arrays = unpack(pack({"n": n}, WaveletMatrix.of(values).arrays()) + b"\n")
    matrix = WaveletMatrix.read(arrays, header["n"])
    at = rng.integers(0, max(n, 1), 100 if n else 0)
    assert (matrix.values() == values).all()
    assert (matrix.access(at) == values[at]).all()
    for value in [*values[:3], 99_999]:
        assert (matrix.locate(value) == np.flatnonzero(values == value)).all()
        assert matrix.count(value, n // 3, n - n // 4) == (values[n // 3 : n - n // 4] == value).sum()


ROWS = [(5, "Don't STOP, it's 12 o'clock!"), (3, None), (1, ""), (None, "no id"), (4, "same\ttext\x0bx\x85y"), (4, "same\ttext\x0bx\x85y"), (2, "漢字 é É <|endoftext|>"),
        (9, " ".join(f"w{i % 700}" for i in range(30_000))), (8, " \n ")]


@pytest.fixture(scope="module", params=[100, 4_000_000])
def shards(spark, request):
    docs = spark.createDataFrame([(*r, "a", 1) for r in ROWS], "doc_id long, text string, ids string, part int")
    path = work_path(spark, "test-shards", unique=True)
    token_shards.write_token_shards(docs, path, TOKENIZER, shard_ids=request.param)
    return path


def expected() -> list[tuple]:
    tokenizer, start, rows = Tokenizer.from_file(TOKENIZER), 0, []
    for doc_id, text in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        rows.append((doc_id, start, ids))
        start += len(ids)
    return rows


def test_shards_hold_the_tokens_in_order_of_documents(spark, shards):
    found = token_shards.shard_contents(spark, shards).orderBy("start").collect()
    assert [tuple(r) for r in found] == [(i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, start, ids in expected()]
    documents = token_shards.read_token_shards(spark, shards).orderBy("part", "number", "offset").collect()
    assert [(r["doc_id"], r["ids"]) for r in documents] == [(i, ids) for i, _, ids in expected()]


def test_tokens_are_found_and_counted_in_the_shards(spark, shards):
    token = Tokenizer.from_file(TOKENIZER).encode("text", add_special_tokens=False).ids[0]
    places = [(i, at) for i, _, ids in expected() for at, t in enumerate(ids) if t == token]
    assert sorted(map(tuple, token_shards.find_token(spark, shards, token).collect())) == sorted(places)
    counts = {r["token"]: r["n"] for r in token_shards.token_counts(spark, shards, [token, 2]).collect()}
    assert counts == {token: len(places), 2: len(ROWS)}


def test_an_empty_table_makes_no_documents(spark):
    path = work_path(spark, "test-shards", unique=True)
    token_shards.write_token_shards(spark.createDataFrame([], "doc_id long, text string"), path, TOKENIZER)
    assert token_shards.shard_contents(spark, path).count() == 0


def test_the_jobs_table_is_encoded_whole(spark, tmp_path):
    spark.createDataFrame(ROWS, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = token_shards.document_token_shards(spark, str(tmp_path))
    assert found.columns == ["doc_id", "start", "n_tokens", "ids_crc32"]
    assert found.count() == len(ROWS)
