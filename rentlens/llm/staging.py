"""Intermediate tables in the cluster's shared folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.session import work_path


def staged(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet under ``spark.checkpoint.dir`` and read back:
    its work is done once, its lineage is cut, and lost executors cost nothing."""
    path = work_path(df.sparkSession, f"llm-{name}", unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def in_sample(key: str, share: float) -> Column:
    """Whether a row is in a sample of about ``share`` of all rows, picked by a hash
    of ``key``. However small the share, it is not rounded to 0."""
    return F.pmod(F.xxhash64(key), F.lit(1 << 53)) < F.lit(share * (1 << 53))
