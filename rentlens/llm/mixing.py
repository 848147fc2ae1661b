"""Mixing sources to target weights by Poisson replication.

Each document is repeated a Poisson-distributed number of times whose mean is
its source's target rate: the documents wanted of the source over those it has.
The number comes from a hash of the document, so it is the same in every run and
on every machine, and each document is decided alone. The copies are then dealt
out over all partitions in a hashed order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentlens.operators.relational import checked_broadcast

#: A larger mean is drawn as a sum of draws with means up to this.
PIECE = 8.0
#: Steps of a tabled distribution: with mean ``PIECE`` the rest is below 2^-53.
STEPS = 60
#: More sources are joined by a shuffle; a source's table takes half a kilobyte.
MAX_BROADCAST_SOURCES = 10_000
#: Weight of a source: its number of documents to this power.
FLATTENING = 0.5


def flattened_weights(docs: DataFrame, power: float = FLATTENING, source_col: str = "source") -> DataFrame:
    """``source, weight``: large sources lose weight to small ones as ``power``
    goes from 1 (as they are) to 0 (all equal). Documents without source are a
    source of their own."""
    return docs.groupBy(F.col(source_col).alias("source")).count().select("source", F.pow("count", F.lit(power)).alias("weight"))


def mix_sources(docs: DataFrame, weights: DataFrame, total: int | None = None, seed: int = 17,
                id_col: str = "doc_id", text_col: str = "text", source_col: str = "source") -> DataFrame:
    """Repeat documents so that sources make up ``weights (source, weight)`` of
    about ``total`` documents (by default as many as there are), and shuffle.

    Returns the columns of ``docs`` and ``copy``, 1 to the document's number of
    copies; an input column of that name is replaced. A source without weight,
    or with weight 0 or less, gets no document; weights of absent sources don't
    count. Rows alike in id and text are repeated equally often. Nulls are values
    like others, and an empty table stays empty."""
    sizes = docs.groupBy(F.col(source_col).alias("source")).count()
    wanted = sizes.join(weights.where("weight > 0").withColumnsRenamed({"source": "named"}), F.col("source").eqNullSafe(F.col("named")))
    sums = wanted.agg(F.sum("weight").alias("weights"))
    rows = sizes.agg(F.sum("count").alias("rows"))
    rate = (F.lit(total) if total is not None else F.col("rows")) * F.col("weight") / F.col("weights") / F.col("count")
    # The distribution function at 0, 1, 2, ... for one piece of the mean.
    table = F.expr(f"""aggregate(sequence(1, {STEPS}),
        named_struct('p', exp(-mean), 'below', array(exp(-mean))),
        (a, k) -> named_struct('p', a.p * mean / k, 'below', concat(a.below, array(element_at(a.below, -1) + a.p * mean / k))),
        a -> a.below)""")
    rates = checked_broadcast(
        wanted.crossJoin(F.broadcast(sums)).crossJoin(F.broadcast(rows)).withColumn("rate", rate)
        .withColumn("pieces", F.ceil(F.col("rate") / PIECE)).withColumn("mean", F.col("rate") / F.col("pieces"))
        .select(F.col("source").alias("mixed_source"), "pieces", table.alias("below")),
        MAX_BROADCAST_SOURCES,
    )
    kept = [c for c in docs.columns if c.lower() != "copy"]
    packed = docs.select(
        F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"), F.col(source_col).alias("row_source"),
        F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col)).alias("key"),
    )
    draws = F.expr("""aggregate(sequence(1L, pieces), 0L, (n, i) ->
        n + size(filter(below, b -> b <= shiftrightunsigned(xxhash64(key, i), 11) / 9007199254740992D)))""")
    return (
        packed.join(rates, F.col("row_source").eqNullSafe(F.col("mixed_source")))
        .select("row", "key", draws.alias("copies")).where("copies > 0")
        .select("row", "key", F.explode(F.expr("sequence(1L, copies)")).alias("copy"))
        .withColumn("place", F.xxhash64("key", "copy", F.lit("place")))
        .repartition("place").sortWithinPartitions("place").select("row.*", "copy")
    )


def mixed_documents(spark, base_dir: str) -> DataFrame:
    """``documents`` repeated and shuffled so that sources weigh as the square
    root of their sizes."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return mix_sources(docs, flattened_weights(docs))
