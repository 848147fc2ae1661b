"""From raw documents to shards for training, in five stages.

Each stage takes ``(spark, docs, sf_dir)``, the documents that the stage before
it kept and the folder of the tables, and returns documents with the same
columns; the last adds the shard and the slot in it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rentlens.llm.decontamination import benchmark_leaks
from rentlens.llm.language_id import fit_profiles, identify_languages, training_texts
from rentlens.llm.mixing import flattened_weights, mix_sources
from rentlens.llm.near_duplicates import near_duplicates
from rentlens.llm.sharding import sharded
from rentlens.llm.staging import staged

#: Documents less like every known language are no prose in any of them.
LEAST_LANGUAGE_SCORE = 0.2


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the corpus has labels for. Null texts, texts
    without a letter and texts unlike every language go."""
    found = identify_languages(docs, fit_profiles(training_texts(docs)))
    return found.where(f"lang_pred <> 'und' and score >= {LEAST_LANGUAGE_SCORE}").select(*docs.columns)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies: five-word shingles that
    overlap by 80 % or more. Rows that repeat an id stay or go together."""
    copies = near_duplicates(docs, width=5, percent=80).where("not kept").select("doc_id").distinct()
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def without_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no item of ``benchmark``, copied or paraphrased."""
    leaks = benchmark_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti").select(*docs.columns)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out at random so that large sources don't
    drown small ones, in random order."""
    return mix_sources(docs, flattened_weights(docs)).select(*docs.columns)


def in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their shard and slot; copies share a shard."""
    return sharded(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", without_near_duplicates),
    ("benchmark leaks", without_benchmarks),
    ("source mix", mixed),
    ("shards", in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``, each written and read again by the next."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
