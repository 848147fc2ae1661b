"""The versions of each listing through time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.session import work_path
from rentlens.sources.schemas import LISTING_COLUMNS
from rentlens.sources.tables import read_table


def versions(snapshots: DataFrame, key: str = "id", order: str = "last_scraped") -> DataFrame:
    """Number the snapshots of each ``key`` by ``order`` and say what changed.

    Rows alike in both are copies and count once. Adds ``version`` from 1,
    ``valid_from``, ``valid_to`` (when the next version begins, null for the newest),
    ``is_current`` and ``changed_columns``, the other columns whose value differs from
    the version before, in alphabetical order; nulls equal each other."""
    through = Window.partitionBy(key).orderBy(order)
    compared = sorted(c for c in snapshots.columns if c not in (key, order))
    before = F.lag(F.struct(*compared)).over(through)
    numbered = snapshots.dropDuplicates([key, order]).withColumns({
        "version": F.row_number().over(through), "valid_from": F.col(order), "valid_to": F.lead(order).over(through), "_before": before})
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"_before.{c}")), F.lit(c)) for c in compared]))
    return numbered.withColumns({
        "is_current": F.col("valid_to").isNull(),
        "changed_columns": F.when(F.col("version") > 1, changed).otherwise(F.array().cast("array<string>")),
    }).drop("_before")


def listing_history(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Every version of every listing with all its columns, written as a table;
    returns when each was valid and what changed in it."""
    path = out_path or work_path(spark, "listing-history", unique=True)
    found = versions(read_table(spark, base_dir, "listings"))
    found.write.parquet(path)
    return spark.read.schema(found.schema).parquet(path).select("id", "version", "valid_from", "valid_to", "is_current", "changed_columns")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

_COMPARED = sorted(c for c in LISTING_COLUMNS if c not in ("id", "last_scraped"))

LISTING_HISTORY_SQL = f"""
WITH snapshots AS (SELECT DISTINCT ON (id, last_scraped) * FROM listings),
numbered AS (SELECT *, CAST(row_number() OVER (PARTITION BY id ORDER BY last_scraped) AS INTEGER) AS version FROM snapshots)
SELECT n.id, n.version, n.last_scraped AS valid_from, a.last_scraped AS valid_to, a.id IS NULL AS is_current,
  CASE WHEN b.id IS NULL THEN CAST([] AS VARCHAR[]) ELSE list_filter([{", ".join(f"CASE WHEN n.{c} IS DISTINCT FROM b.{c} THEN '{c}' END" for c in _COMPARED)}],
    lambda c: c IS NOT NULL) END AS changed_columns
FROM numbered n LEFT JOIN numbered a ON a.id = n.id AND a.version = n.version + 1 LEFT JOIN numbered b ON b.id = n.id AND b.version = n.version - 1
"""
