"""Readers for the landed tables and the latest-snapshot view of listings.

Listing tables hold several snapshots per listing: exact repeats, older
re-scrapes and late rows.  Every job works on the latest snapshot of each
id, computed here as one grouped ``max_by`` so the map side collapses
repeats before the shuffle (a hot id never reaches one task whole).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.sources.schemas import LABEL, SCHEMAS


# DuckDB form of the latest-snapshot view, shared by the reference SQL of
# the jobs: rows sharing id and last_scraped are identical, so any one wins.
LATEST_LISTINGS_SQL = (
    "latest AS (SELECT * FROM listings "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) = 1)"
)
LABELLED_LISTINGS_SQL = LATEST_LISTINGS_SQL + (
    ", labelled AS (SELECT * FROM latest WHERE perfect_rating_score IN ('YES', 'NO'))"
)


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema (never inferred)."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base_dir, name))


def latest_snapshots(df: DataFrame, columns: Sequence[str] | None = None, key: str = "id", order: str = "last_scraped") -> DataFrame:
    """One row per ``key``: the snapshot with the greatest ``order`` value.

    Rows sharing key and order are identical, so ties are harmless.  Only
    ``columns`` (default: all) are carried, which keeps the shuffle narrow.
    """
    cols = list(df.columns) if columns is None else list(dict.fromkeys([key, *columns]))
    carried = [c for c in cols if c != key]
    if not carried:
        return df.select(key).distinct()
    packed = F.struct(*[F.col(c) for c in carried])
    return df.groupBy(key).agg(F.max_by(packed, F.col(order)).alias("_snap")).select(key, *[F.col(f"_snap.{c}").alias(c) for c in carried])


def listings(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest snapshot of every labelled-table listing."""
    return latest_snapshots(read_table(spark, base_dir, "listings"), columns)


def scoring_listings(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest snapshot of every listing to be scored."""
    return latest_snapshots(read_table(spark, base_dir, "scoring_listings"), columns)


def is_labelled() -> Column:
    """Rows whose label is exactly YES or NO."""
    return F.col(LABEL).isin("YES", "NO")


def labelled_listings(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Latest snapshots whose label is exactly YES or NO."""
    cols = None if columns is None else list(dict.fromkeys([*columns, LABEL]))
    return listings(spark, base_dir, cols).filter(is_labelled())
