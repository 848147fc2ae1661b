"""Curated tables: the latest snapshot of each listing, the keyed city
dimension and the distinct lexicon, written as Parquet.

Each write goes to a folder that did not exist before and is committed by
Spark's job commit protocol, so a failed or retried job leaves either the
whole table or nothing.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.profile import snapshot_counts
from rentlens.plans.recipes import keyed_cities
from rentlens.sources.schemas import LISTING_COLUMNS, SCORING_COLUMNS
from rentlens.sources.tables import latest_snapshots, read_table

log = logging.getLogger(__name__)


@dataclass
class LoadReport:
    table: str
    rows_read: int
    distinct_ids: int
    exact_repeats: int
    superseded: int


def snapshot_report(raw: DataFrame, table: str) -> LoadReport:
    r = snapshot_counts(raw).first()
    return LoadReport(table, r["rows"], r["distinct_ids"], r["exact_repeats"], r["superseded"])


def write_keyed(df: DataFrame, path: str, key: str) -> DataFrame:
    """Write ``df`` sorted by ``key`` within each file (so row-group
    statistics prune key lookups) and read it back."""
    df.sortWithinPartitions(key).write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def curate_snapshots(spark: SparkSession, base_dir: str, table: str, out_path: str) -> tuple[DataFrame, LoadReport]:
    """Keep the newest snapshot per id of a landed listing table, write it
    keyed by id, and report rows read, repeats and superseded snapshots; the report
    is also written beside the table, to ``<out_path>-report``."""
    raw = read_table(spark, base_dir, table)
    columns = LISTING_COLUMNS if table == "listings" else SCORING_COLUMNS
    report = snapshot_report(raw, table)
    log.info("curating %s: %s", table, report)
    spark.createDataFrame([report]).coalesce(1).write.parquet(f"{out_path}-report")
    curated = write_keyed(latest_snapshots(raw).select(*columns), out_path, "id")
    return curated, report


def curate_cities(spark: SparkSession, base_dir: str, out_path: str) -> DataFrame:
    """Validate the city dimension (a repeated folded name fails before any
    write) and write it keyed by ``city_key``."""
    keyed = keyed_cities(read_table(spark, base_dir, "cities"))
    return write_keyed(keyed.coalesce(1), out_path, "city_key")


def distinct_lexicon(lexicon: DataFrame) -> DataFrame:
    """Distinct (lexicon, sentiment, lower-cased word) triples."""
    return lexicon.select("lexicon", "sentiment", F.lower("word").alias("word")).distinct()
