"""Token ids of a corpus in binary shards, each a wavelet matrix.

Documents are laid end to end in the order of their ids. A shard holds whole
documents: their ids and lengths, and all their token ids as a wavelet matrix
(:mod:`rentlens.llm.wavelet`), which is read back whole or asked for single
tokens, counts and places. Spark writes and reads the shard files, so they may
lie in any store, and a lost task leaves no half-written shard.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.llm.staging import staged
from rentlens.llm.wavelet import WaveletMatrix, pack, unpack
from rentlens.llm.word_ids import text_blocks, text_ids
from rentlens.session import work_path

#: A shard ends with the document that brings it to so many token ids.
SHARD_IDS = 4_000_000

END_ID = 2


def _shard(part: int, number: int, docs: list[pa.Array], lengths: list[np.ndarray], ids: list[np.ndarray]) -> bytes:
    doc_ids, ids = pa.concat_arrays(docs), np.concatenate(ids)
    matrix = WaveletMatrix.of(ids)
    return pack({"part": part, "number": number, "ids": len(ids)},
                {"doc_id": doc_ids.fill_null(0).to_numpy(), "has_id": doc_ids.is_valid().to_numpy(zero_copy_only=False),
                 "length": np.concatenate(lengths), **matrix.arrays()})


def write_token_shards(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID, shard_ids: int = SHARD_IDS) -> None:
    """Encode ``docs (doc_id long, text, ...)`` and write shard files to ``path``.

    ``tokenizer`` is the path of a tokenizer file that drops white space, readable
    on every worker. Each document ends with ``end_id``; a null or empty text has
    nothing else. Documents without id come first; rows that share an id follow
    each other, ordered by text. A document is never cut, so a very long one makes
    a shard of its own. An empty table makes no shard."""

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, number, held = text_ids(tokenizer), TaskContext.get().partitionId(), 0, 0
        docs, lengths, all_ids = [], [], []
        for batch in batches:
            for first, texts in text_blocks(batch["text"]):
                ids, n = encoder.encode(texts)
                docs.append(batch["doc_id"].slice(first, len(texts)))
                all_ids.append(np.insert(ids, np.cumsum(n), end_id))
                lengths.append(n + 1)
                held += len(all_ids[-1])
                if held >= shard_ids:
                    yield pa.record_batch({"shard": pa.array([_shard(part, number, docs, lengths, all_ids)], pa.binary())})
                    number, held, docs, lengths, all_ids = number + 1, 0, [], [], []
        if docs:
            yield pa.record_batch({"shard": pa.array([_shard(part, number, docs, lengths, all_ids)], pa.binary())})

    order = ["doc_id", F.xxhash64("text"), "text"]
    rows = docs.select("doc_id", "text").repartitionByRange(*order[:2]).sortWithinPartitions(*order)
    # The text writer stores a row's bytes as they are, here one row a file.
    files = rows.mapInArrow(shards, "shard binary").select(F.col("shard").cast("string"))
    files.write.option("maxRecordsPerFile", 1).text(path)


def _open(data: bytes) -> tuple[dict, dict[str, np.ndarray], WaveletMatrix]:
    header, arrays = unpack(data)
    return header, arrays, WaveletMatrix.read(arrays, header["ids"])


def _shard_files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path).select("content")


def _doc_ids(arrays: dict[str, np.ndarray]) -> pa.Array:
    return pa.array(arrays["doc_id"], mask=~arrays["has_id"])


def read_token_shards(spark: SparkSession, path: str) -> DataFrame:
    """The documents in the shards of ``path``: ``part`` and ``number`` of the
    shard, which order the shards, ``doc_id``, ``offset`` of the document's first
    token in its shard, and ``ids``."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                header, arrays, matrix = _open(data.as_py())
                ends = np.cumsum(arrays["length"])
                edges, docs, ids = np.concatenate([[0], ends]), _doc_ids(arrays), matrix.values().astype(np.int32)
                first = 0
                while first < len(docs):  # so many documents at a time that a batch stays small
                    end = max(first + 1, int(np.searchsorted(edges, edges[first] + (1 << 20), "right")) - 1)
                    n, at = end - first, edges[first : end + 1]
                    yield pa.record_batch({
                        "part": pa.array([header["part"]] * n, pa.int32()), "number": pa.array([header["number"]] * n, pa.int32()),
                        "doc_id": docs.slice(first, n), "offset": pa.array(at[:-1]),
                        "ids": pa.ListArray.from_arrays(pa.array(at - at[0], pa.int32()), pa.array(ids[at[0] : at[-1]])),
                    })
                    first = end

    return _shard_files(spark, path).mapInArrow(documents, "part int, number int, doc_id long, offset long, ids array<int>")


def find_token(spark: SparkSession, path: str, token: int) -> DataFrame:
    """Where ``token`` stands in the shards of ``path``: ``doc_id`` and ``position``
    in the document. Only the token's own places are unpacked."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                _, arrays, matrix = _open(data.as_py())
                at, ends = matrix.locate(token), np.cumsum(arrays["length"])
                doc = np.searchsorted(ends, at, "right")
                yield pa.record_batch({"doc_id": _doc_ids(arrays).take(pa.array(doc)), "position": pa.array(at - (ends - arrays["length"])[doc])})

    return _shard_files(spark, path).mapInArrow(places, "doc_id long, position long")


def token_counts(spark: SparkSession, path: str, tokens: list[int]) -> DataFrame:
    """How often each of ``tokens`` appears in the shards of ``path``."""

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                matrix = _open(data.as_py())[2]
                yield pa.record_batch({"token": pa.array(tokens, pa.int32()), "n": pa.array([matrix.count(t) for t in tokens], pa.int64())})

    return _shard_files(spark, path).mapInArrow(counts, "token int, n long").groupBy("token").agg(F.sum("n").alias("n"))


def shard_contents(spark: SparkSession, path: str) -> DataFrame:
    """One row per document in the shards of ``path``: ``doc_id``, ``start`` (the
    ids of all documents before it), ``n_tokens`` and ``ids_crc32`` of its ids as
    little-endian unsigned 32-bit integers, for checking a copy of the files."""

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for data in batch["content"]:
                header, arrays, matrix = _open(data.as_py())
                ends = np.cumsum(arrays["length"])
                raw, starts = memoryview(matrix.values().astype("<u4")).cast("B"), ends - arrays["length"]
                yield pa.record_batch({
                    "part": pa.array([header["part"]] * len(ends), pa.int32()), "number": pa.array([header["number"]] * len(ends), pa.int32()),
                    "doc_id": _doc_ids(arrays), "offset": pa.array(starts), "n_tokens": pa.array(arrays["length"]),
                    "ids_crc32": pa.array([zlib.crc32(raw[4 * a : 4 * b]) for a, b in zip(starts, ends)], pa.int64()),
                })

    found = staged(_shard_files(spark, path).mapInArrow(digests, "part int, number int, doc_id long, offset long, n_tokens long, ids_crc32 long"), "token-digests")
    # A shard starts after the shards before it in its part and after all earlier parts.
    before = lambda window: F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    shards = found.groupBy("part", "number").agg(F.sum("n_tokens").alias("n"))
    parts = shards.groupBy("part").agg(F.sum("n").alias("n")).select("part", before(Window.orderBy("part")).alias("begin"))
    starts = shards.select("part", "number", before(Window.partitionBy("part").orderBy("number")).alias("within")).join(parts, "part")
    return (found.join(starts, ["part", "number"])
            .select("doc_id", (F.col("begin") + F.col("within") + F.col("offset")).alias("start"), "n_tokens", "ids_crc32"))


def document_token_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """``documents`` written as token shards and read back from the files."""
    path = work_path(spark, "token-shards", unique=True)
    write_token_shards(spark.read.parquet(f"{base_dir}/documents.parquet"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return shard_contents(spark, path)
