"""Reading CSV exports, with records that can't be read set aside."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Holds the text of a record whose fields don't match the header.
BROKEN = "_broken"


def import_csv(spark: SparkSession, source: str, schema: T.StructType, path: str) -> DataFrame:
    """Read the headed CSV files of ``source`` into rows of ``schema``.

    Quoted fields may hold commas, doubled quotes and line breaks. Each field loses
    its outer spaces and tabs; then an empty field or ``NA`` is null, and ``t`` and ``f``
    are booleans. A record is set aside if it has more or fewer fields than ``schema``
    or one that isn't of its type.

    ``path`` gets the rows (``verdict=read``) and the records set aside
    (``verdict=broken``, with the text in ``record``) under ``records``, and under
    ``report`` how many there are of each. Returns the rows. A file is read by one
    task, as a quoted line break can't be told from the end of a record half-way in:
    export to many files. Columns are taken in the order of ``schema``."""
    texts = T.StructType([*(T.StructField(f.name, T.StringType()) for f in schema), T.StructField(BROKEN, T.StringType())])
    raw = (spark.read.schema(texts).option("header", True).option("enforceSchema", True).option("multiLine", True).option("lineSep", "\n").option("escape", '"')
           .option("mode", "PERMISSIVE").option("columnNameOfCorruptRecord", BROKEN).csv(source))
    field = lambda f: F.nullif(F.nullif(F.btrim(F.col(f.name), F.lit(" \t")), F.lit("")), F.lit("NA"))
    trimmed = raw.select(*[field(f).alias(f.name) for f in schema], BROKEN)
    typed = {f.name: F.col(f.name).try_cast(f.dataType) for f in schema}
    unreadable = F.lit(False)
    for name, value in typed.items():
        unreadable = unreadable | (F.col(name).isNotNull() & value.isNull())
    record = F.coalesce(BROKEN, F.when(unreadable, F.to_csv(F.struct(*[F.col(f.name) for f in schema]))))
    rows = trimmed.select(*[value.alias(name) for name, value in typed.items()], record.alias("record"))
    rows = rows.withColumn("verdict", F.when(F.col("record").isNull(), "read").otherwise("broken"))
    rows.write.partitionBy("verdict").parquet(f"{path}/records")
    written = spark.read.schema(rows.schema).parquet(f"{path}/records")
    written.groupBy("verdict").agg(F.count("*").alias("records")).write.parquet(f"{path}/report")
    return written.where("verdict = 'read'").select(*schema.names)
