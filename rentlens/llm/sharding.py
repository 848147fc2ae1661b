"""Even shards that keep linked documents together.

Copies of a text are one group, and groups of near copies share buckets of their
sketches. Balanced label propagation places the groups: each starts in the shard
that its family names, the least bucket within a few steps, and in every round asks
for the shard that holds most of the documents it shares buckets with. A shard lets
in as many as leave it or find room.

Groups are then laid end to end, shard after shard, near copies side by side, and
cut into equal stretches, one for each shard; a group goes where it begins. Only
the last group of a stretch can be too large for its shard. What the shard can't
hold of it, and documents without links, take the seats left, so all shards end
with equally many documents, give or take one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.near_duplicates import shared_buckets
from rentlens.llm.staging import staged

#: Rounds of label propagation at most; it ends when wishes to move stop getting fewer.
ROUNDS = 8
#: Rows numbered by one task.
PIECE_ROWS = 50_000


def numbered(df: DataFrame, name: str, group: list[str], key: list[str], rows: int) -> DataFrame:
    """Add ``name``, which numbers the rows of each ``group`` from 0 without a
    gap, in a hashed order of ``key``. A group is numbered in pieces, each of
    which starts where those before it end."""
    pieces = max(1, rows // PIECE_ROWS)
    split = df.withColumn("piece", F.pmod(F.xxhash64(*key), F.lit(pieces)))
    before = Window.partitionBy(*group).orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = split.groupBy(*group, "piece").count().withColumn("start", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = Window.partitionBy(*group, "piece").orderBy(F.xxhash64(*key, F.lit(1)), *key)
    return (split.withColumn("at", F.row_number().over(within) - 1).join(starts, [*group, "piece"])
            .withColumn(name, F.col("at") + F.col("start")).drop("piece", "at", "start"))


def _families(ties: DataFrame) -> DataFrame:
    """``hub, family``: the least bucket that a group of ``ties (hub, bucket)`` reaches
    in three steps. Most near copies have it in common, long chains don't."""
    least = ties.select("bucket", F.col("bucket").alias("family"))
    for step in range(3):
        families = staged(ties.join(least.distinct(), "bucket").groupBy("hub").agg(F.min("family").alias("family")), "families")
        least = ties.join(families, "hub").groupBy("bucket").agg(F.min("family").alias("family"))
    return families


def _propagated(groups: DataFrame, ties: DataFrame, shards: int) -> DataFrame:
    """``groups (hub, n, family, shard)`` with the shards they reach when those that
    share a bucket of ``ties (hub, bucket)`` draw each other."""
    wished = None
    for turn in range(ROUNDS):
        held = {r["shard"]: r["n"] for r in groups.groupBy("shard").agg(F.sum("n").alias("n")).collect()}
        met = ties.join(groups, "hub").groupBy("bucket", "shard").agg(F.sum("n").alias("n"))
        votes = staged(met.groupBy("bucket").agg(F.collect_list(F.struct("shard", "n")).alias("votes")), "votes")
        best = (ties.join(votes, "bucket").select("hub", F.inline("votes")).groupBy("hub", "shard").agg(F.sum("n").alias("met"))
                .withColumnRenamed("shard", "to").join(groups, "hub")
                # Near copies settle a draw alike, so they don't swap places.
                .groupBy("hub", "n", "shard").agg(F.max(F.struct("met", F.xxhash64("family", "to").alias("draw"), "to"))["to"].alias("to")))
        wishes = staged(best.where("to <> shard"), "wishes")
        flows = wishes.groupBy("shard", "to").agg(F.sum("n").alias("n")).collect()
        if not flows or wished is not None and sum(r["n"] for r in flows) >= wished:
            break
        wished = sum(r["n"] for r in flows)
        share = []
        for s in range(shards):
            leave, enter = (sum(r["n"] for r in flows if r[side] == s) for side in ("shard", "to"))
            room = sum(held.values()) / shards - held.get(s, 0)
            share.append(F.lit(min(1.0, max(0.0, (leave + room) / max(1, enter)))))
        chance = F.pmod(F.xxhash64("family", F.lit(turn)), F.lit(1 << 30)) / float(1 << 30)
        let_in = chance < F.element_at(F.array(*share), F.col("to") + 1)
        groups = staged(groups.join(wishes.select("hub", "to"), "hub", "left")
                        .withColumn("shard", F.coalesce(F.when(let_in, F.col("to")), "shard")).drop("to"), "groups")
    return groups


def _laid_out(groups: DataFrame, hubs: int, shards: int) -> DataFrame:
    """Add ``start``, the rows of all groups before each of ``groups (hub, n, family,
    shard)``, which lie in the order of their shards and families."""
    pieces = max(1, hubs // shards // PIECE_ROWS)
    split = groups.withColumn("all", F.lit(0)).withColumn("piece", F.col("shard") * pieces + F.pmod(F.xxhash64("family", F.lit("piece")), F.lit(pieces)))
    before = lambda w: F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    sums = split.groupBy("all", "piece").agg(F.sum("n").alias("n")).select("piece", before(Window.partitionBy("all").orderBy("piece")).alias("begin"))
    within = before(Window.partitionBy("piece").orderBy(F.xxhash64("family", F.lit("order")), "family", "hub"))
    return split.withColumn("within", within).join(sums, "piece").select("hub", "n", (F.col("begin") + F.col("within")).alias("start"))


def balanced_shards(members: DataFrame, ties: DataFrame, shards: int) -> DataFrame:
    """Give each row of ``members (key, hub, ...)`` a ``shard`` and a ``slot``.

    Rows that share a ``hub`` are one group, and groups that share a bucket of ``ties
    (hub, bucket)`` are linked; a null hub links nothing. At most one group a shard is
    split. Shard sizes differ by at most one, the first shards
    being the larger, and slots number a shard's rows from 0. ``key`` orders rows
    by its hash; rows alike in all columns are interchangeable. An empty table
    gives an empty result."""
    columns = members.columns
    total = members.count()
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    ties = staged(ties, "ties")
    families = _families(ties)
    sized = members.where("hub is not null").groupBy("hub").agg(F.count("*").alias("n")).join(families, "hub", "left").where("n > 1 or family is not null")
    groups = staged(sized.withColumn("family", F.coalesce("family", "hub"))
                    .withColumn("shard", F.pmod(F.xxhash64("family"), F.lit(shards)).cast("int")), "groups")
    hubs, linked = groups.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    placed = _laid_out(_propagated(groups, ties, shards), hubs, shards)
    homes = staged(placed.withColumn("shard", F.expr(f"cast(start * {shards} div {max(1, linked)} as int)")), "homes")
    held = {r["shard"]: r for r in homes.groupBy("shard").agg(F.sum("n").alias("n"), F.max(F.struct("start", "hub", "n")).alias("last")).collect()}
    large = {s: r["last"] for s, r in held.items() if r["n"] > sizes[s]}
    taken = {s: min(r["n"], sizes[s]) for s, r in held.items()}

    rows = staged(members.join(homes.select("hub", "shard"), "hub", "left"), "shards")
    split = F.coalesce(F.col("hub").isin([last["hub"] for last in large.values()]), F.lit(False))
    whole = numbered(rows.where(F.col("shard").isNotNull() & ~split), "slot", ["shard"], ["hub", "key"], total)
    parts = numbered(rows.where(split), "slot", ["shard"], ["key"], total)
    by_shard = lambda values: F.element_at(F.array(*[F.lit(n) for n in values]), F.col("shard") + 1)
    parts = staged(parts.withColumn("slot", F.col("slot") + by_shard([held[s]["n"] - large[s]["n"] if s in large else 0 for s in range(shards)])), "parts")
    seated = whole.unionByName(parts.where(F.col("slot") < by_shard(sizes)))
    over, loose = parts.where(F.col("slot") >= by_shard(sizes)).drop("slot"), rows.where("shard is null")
    rest = numbered(over.unionByName(loose).withColumn("all", F.lit(0)),
                    "seat", ["all"], ["key"], total)
    # Seats left, shard after shard: the n-th document without one takes the n-th.
    shard, slot, end = F.lit(None).cast("int"), F.lit(None).cast("long"), total - sum(taken.values())
    for s in reversed(range(shards)):
        begin = end - (sizes[s] - taken.get(s, 0))
        here = (F.col("seat") >= begin) & (F.col("seat") < end)
        shard = F.when(here, F.lit(s)).otherwise(shard)
        slot = F.when(here, F.col("seat") - begin + taken.get(s, 0)).otherwise(slot)
        end = begin
    placed = rest.select(*columns, shard.alias("shard"), slot.alias("slot"))
    return seated.select(*columns, "shard", F.col("slot").cast("long").alias("slot")).union(placed)


def _members(docs: DataFrame) -> DataFrame:
    """One small row per document; equal texts share a hub."""
    return docs.select(
        F.col("doc_id"), (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("n_bytes"), F.crc32("text").alias("text_crc32"),
        F.xxhash64("doc_id", "text").alias("key"), F.when(F.col("text").isNotNull(), F.xxhash64("text")).alias("hub"),
    )


def _ties(docs: DataFrame) -> DataFrame:
    """The buckets that different texts share."""
    texts = docs.where("text is not null").select(F.xxhash64("text").alias("id"), "text")
    return shared_buckets(texts).withColumnRenamed("id", "hub")


def shard_plan(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Where each row of ``docs (doc_id, text, ...)`` goes: ``doc_id``,
    ``n_bytes`` (of the text in UTF-8, plus one), ``text_crc32`` (null for a null
    text), ``shard`` and ``slot``. Equal texts stay together, and
    near copies with them, as far as equal shard sizes allow; null texts are linked
    with nothing."""
    return balanced_shards(_members(docs), _ties(docs), shards).drop("key", "hub")


def sharded(docs: DataFrame, shards: int = 16) -> DataFrame:
    """The rows of ``docs`` with their ``shard`` and ``slot``; input columns of
    these names are replaced. Rows alike in id and text are told apart by
    number, so each gets a slot of its own, anywhere in the shard: documents
    that were repeated on purpose don't follow each other."""
    numbered_copies = lambda df: df.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("key")))
    kept = [c for c in docs.columns if c.lower() not in ("shard", "slot")]
    packed = docs.select(F.xxhash64("doc_id", "text").alias("key"), F.struct(*[F.col(f"`{c}`") for c in kept]).alias("row"))
    members = numbered_copies(_members(docs).select("key", "hub")).select(
        F.col("key").alias("same"), "copy", F.xxhash64("key", "copy").alias("key"), "hub")
    plan = balanced_shards(members, _ties(docs), shards).select(F.col("same").alias("key"), "copy", "shard", "slot")
    return numbered_copies(packed).join(plan, ["key", "copy"]).select("row.*", "shard", "slot")


def document_shards(spark, base_dir: str) -> DataFrame:
    """``documents`` in 16 shards with equally many documents, copies and near
    copies of a text together."""
    plan = shard_plan(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return plan.select("doc_id", F.col("n_bytes").alias("size"), "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
                       F.lit(None).cast("int").alias("grown_shard"))
