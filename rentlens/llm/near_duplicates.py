"""Near-duplicate documents through SetSketch registers.

A document is the set of its word shingles. A SetSketch register keeps the
truncated logarithm of the smallest of exponentially distributed shingle
hashes; registers of two documents agree about as often as their sets overlap,
and the register-wise maximum is the sketch of a union, so sketches merge. The
operator

1. sketches every distinct set, in executors, over whole texts;
2. bands register values and pairs each member of a band bucket with the
   bucket's leader, the set that shares buckets with most others;
3. estimates the similarity of a pair jointly from both sketches by maximum
   likelihood and drops pairs far too dissimilar to be links;
4. confirms the others on the full shingle sets, noting how each member's set
   differs from its leader's;
5. finds the links that by-pass a leader from those differences alone, which
   give the exact overlap of any two members of a leader, block by block;
6. labels connected components.

No step gathers a bucket, and identical sets take part once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.components import connected_components
from rentlens.llm.staging import staged
from rentlens.llm.tokens import firsts, mix, seeds, text_blocks, window_codes, word_codes

BANDS, ROWS = 24, 4
REGISTERS = BANDS * ROWS
#: Base of the registers' logarithm: 0.1 % wide steps fill 16 bits.
STEP = 1.001
#: Nats by which the threshold similarity may be less likely than the best one.
DOUBT = 16.0
SIGNED = "id long, size long, hi long, lo long, sketch binary"

_FACTORS = (seeds(REGISTERS, 101) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
_SHIFTS = (seeds(REGISTERS, 103) >> np.uint64(32)).astype(np.uint32)


def shingle_sets(raw: np.ndarray, offsets: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingle codes of each text and the texts they belong to, in
    text order. A text with fewer than ``width`` words is one shingle."""
    codes, owner = word_codes(raw, offsets)
    n_words = np.bincount(owner, minlength=len(offsets) - 1)
    shingles, at = window_codes(codes, owner, width)
    whose = owner[at]
    short = n_words[owner] < width
    if short.any():
        begin = np.flatnonzero(short & (np.r_[-1, owner[:-1]] != owner))
        total = np.add.reduceat(np.where(short, codes * (2 * _place(owner) + 1).astype(np.uint64), 0), begin)
        shingles = np.concatenate([shingles, mix(total + np.uint64(1))])
        whose = np.concatenate([whose, owner[begin]])
        order = np.argsort(whose, kind="stable")
        shingles, whose = shingles[order], whose[order]
    keep = firsts(shingles, whose)
    return shingles[keep], whose[keep]


def _place(owner: np.ndarray) -> np.ndarray:
    """Position of each word in its text."""
    at = np.arange(len(owner))
    return at - np.maximum.accumulate(np.where(np.r_[True, owner[1:] != owner[:-1]], at, 0))


def registers(shingles: np.ndarray, begin: np.ndarray, count: int = REGISTERS) -> np.ndarray:
    """The first ``count`` SetSketch registers (sets x count) of sets that start at ``begin``."""
    x = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.empty((len(begin), count), np.uint32)
    for i in range(count):
        h = x * _FACTORS[i] + _SHIFTS[i]
        h ^= h >> np.uint32(15)
        least[:, i] = np.minimum.reduceat(h * np.uint32(0x2C1B3C6D), begin)
    exponential = -np.log1p(-(least + 0.5) / 2.0**32)
    level = np.floor(1 - np.log(exponential) / np.log(STEP)) + 2**14
    return np.clip(level, 0, 2**16 - 1).astype(np.uint16)


def _sign(width: int, count: int = REGISTERS):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0)
            for first, raw, offsets in text_blocks(batch.column(1)):
                n = len(offsets) - 1
                shingles, whose = shingle_sets(raw, offsets, width)
                sizes = np.bincount(whose, minlength=n)
                hi, lo = np.zeros(n, np.uint64), np.zeros(n, np.uint64)
                sketch = [None] * n
                full = np.flatnonzero(sizes)
                if len(full):
                    begin = np.cumsum(np.r_[0, sizes[full][:-1]])
                    hi[full] = np.add.reduceat(mix(shingles), begin)
                    lo[full] = np.add.reduceat(mix(shingles ^ seeds(1, 7)), begin)
                    for k, row in zip(full, registers(shingles, begin, count)):
                        sketch[k] = row.tobytes()
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(first, n), pa.array(sizes), pa.array(hi.view(np.int64)), pa.array(lo.view(np.int64)),
                     pa.array(sketch, pa.binary())],
                    ["id", "size", "hi", "lo", "sketch"],
                )

    return run


def similarity_doubt(a: np.ndarray, b: np.ndarray, n_a: np.ndarray, n_b: np.ndarray, similarity: float) -> np.ndarray:
    """How many nats less likely ``similarity`` is than the likeliest lower
    one, given two sketches and both set sizes; 0 if none is likelier."""
    higher, lower = (a > b).sum(1), (a < b).sum(1)
    equal = a.shape[1] - higher - lower
    u = n_a / (n_a + n_b)

    def likelihood(j):
        j = np.minimum(j, np.minimum(u, 1 - u) / np.maximum(u, 1 - u))
        share = (1 + j)  # |A or B| = (n_a + n_b) / (1 + J)
        only_a = np.maximum(u * share - j, 1e-9)
        only_b = np.maximum((1 - u) * share - j, 1e-9)
        both = np.maximum(j, 1e-9)
        return higher * np.log(only_a) + lower * np.log(only_b) + equal * np.log(both)

    grid = np.linspace(0.0, similarity, 41)
    best = np.max([likelihood(j) for j in grid], axis=0)
    return best - likelihood(similarity)


def _likely(similarity: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            a, b = (np.frombuffer(b"".join(batch.column(k).to_pylist()), np.uint16).reshape(-1, REGISTERS)
                    for k in ("sketch_a", "sketch_b"))
            n_a, n_b = (batch.column(k).to_numpy(zero_copy_only=False).astype(float) for k in ("size_a", "size_b"))
            fit = similarity_doubt(a, b, n_a, n_b, similarity) <= DOUBT
            fit &= np.minimum(n_a, n_b) >= similarity * np.maximum(n_a, n_b) - 1e-6
            yield batch.select(["a", "b"]).filter(pa.array(fit))

    return run


def _text_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """The shingle set of each text of a column, one at a time."""
    for _, raw, offsets in text_blocks(column):
        shingles, whose = shingle_sets(raw, offsets, width)
        yield from np.split(shingles, np.searchsorted(whose, np.arange(1, len(offsets) - 1)))


def _compare(width: int, percent: int):
    """Confirm pairs of a member ``a`` and its leader ``b`` on their full sets;
    ``differences`` are the shingles that only one of them has."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            linked, sizes, differences = [], [], []
            for a, b in zip(_text_sets(batch["text_a"], width), _text_sets(batch["text_b"], width)):
                apart = np.setxor1d(a, b, assume_unique=True)
                union = (len(a) + len(b) + len(apart)) // 2
                linked.append(100 * (union - len(apart)) >= percent * union)
                sizes.append(len(a))
                differences.append(apart.view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch["a"], batch["b"], pa.array(linked, pa.bool_()), pa.array(sizes, pa.int64()),
                 pa.array(differences, pa.list_(pa.int64()))],
                ["a", "b", "linked", "size", "differences"],
            )

    return run


def _bypass(percent: int):
    """Link members of one leader that are in different components.

    With Dx and Dy the differences from the leader, x and y differ in
    |Dx| + |Dy| - 2 |Dx & Dy| shingles. A group holds one block of members that
    their leader isn't linked with (``loose``) and one block of any members."""

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        loose = group["loose"].to_numpy()
        node, size, root = (group[k].to_numpy() for k in ("node", "size", "root"))
        lists = group["differences"].combine_chunks()
        offsets, codes = lists.offsets.to_numpy(), lists.values.to_numpy()
        length = np.diff(offsets)
        ys = np.flatnonzero(~loose)
        owner = np.repeat(np.arange(len(node)), length)
        held = ~loose[owner]
        order = np.argsort(codes[held], kind="stable")
        code, place = codes[held][order], np.searchsorted(ys, owner[held][order])
        found = []
        for x in np.flatnonzero(loose):
            own = codes[offsets[x] : offsets[x + 1]]
            begin, end = np.searchsorted(code, own, "left"), np.searchsorted(code, own, "right")
            hits = np.repeat(begin - np.r_[0, np.cumsum(end - begin)[:-1]], end - begin) + np.arange((end - begin).sum())
            common = np.bincount(place[hits], minlength=len(ys))
            apart = length[x] + length[ys] - 2 * common
            union = (size[x] + size[ys] + apart) // 2
            fit = ys[(100 * (union - apart) >= percent * union) & (root[ys] != root[x])]
            # One link to each component is enough to join it.
            found += [(node[x], node[y]) for y in fit[np.unique(root[fit], return_index=True)[1]]]
        a, b = np.array(found, np.int64).reshape(-1, 2).T
        return pa.table({"a": pa.array(a), "b": pa.array(b)})

    return run


#: Differences in a block of step 5, about 2 MB.
BLOCK_CODES = 250_000


def bypassing_links(compared: DataFrame, roots: DataFrame, percent: int) -> DataFrame:
    """Links between members of a leader that join two of the components in
    ``roots``. Members go to blocks of bounded size, and each block of loose
    members meets each block of the others once."""
    rooted = compared.join(roots.withColumnRenamed("node", "a"), "a", "left").withColumn("root", F.coalesce("root", "a"))
    blocks = (
        rooted.groupBy("b")
        .agg(F.sum(F.size("differences")).alias("codes"), F.min("linked").alias("all_linked"), F.count("*").alias("n"))
        .where("n > 1 and not all_linked").select("b", F.greatest(F.lit(1), F.ceil(F.col("codes") / BLOCK_CODES)).cast("long").alias("blocks"))
    )
    rows = rooted.join(blocks, "b").withColumn("own", F.pmod(F.xxhash64("a"), "blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    columns = ["b", F.col("a").alias("node"), "size", "root", "differences"]
    loose = rows.where("not linked").select(F.lit(True).alias("loose"), *columns, F.col("own").alias("i"), other.alias("j"))
    every = rows.select(F.lit(False).alias("loose"), *columns, other.alias("i"), F.col("own").alias("j"))
    # Dealt out by block: by leader alone, all blocks of a large group would meet in one task.
    return loose.union(every).repartition("b", "i", "j").groupBy("b", "i", "j").applyInArrow(_bypass(percent), "a long, b long")


def _buckets(bands: int) -> Column:
    """The buckets of a ``sketch``, one for each of its first ``bands`` bands."""
    return F.array(*[F.xxhash64(F.expr(f"substring(sketch, {1 + 2 * ROWS * i}, {2 * ROWS})"), F.lit(i)) for i in range(bands)])


def shared_buckets(texts: DataFrame, width: int = 5, bands: int = 8) -> DataFrame:
    """``id, bucket`` for every bucket that different ids of ``texts (id, text)``
    share. Texts whose sets of ``width``-word shingles overlap by 80 % share one of 8
    with 98 % certainty; pairs are not confirmed."""
    signed = texts.mapInArrow(_sign(width, bands * ROWS), SIGNED).where("size > 0 and id is not null")
    banded = staged(signed.select("id", F.explode(_buckets(bands)).alias("bucket")).distinct(), "buckets")
    return banded.join(banded.groupBy("bucket").count().where("count > 1").select("bucket"), "bucket").select("id", "bucket")


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of ``width``-word shingles overlap by at
    least ``percent`` of their union, directly or through others.

    Returns one row per input row: the id, ``n_shingles`` (set size),
    ``component_id`` (smallest id of the group) and ``kept``, true for the row
    whose id names the group. Words are runs of characters other than ASCII
    white space, with A-Z lower-cased. Null, empty and blank texts have no
    shingles and no links. Rows that repeat an id share its group; a row
    without id is linked with nothing, has no group and is kept. An empty table
    gives an empty result, and other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = staged(texts.mapInArrow(_sign(width), SIGNED), "signatures")
    sets = staged(
        signed.where("size > 0 and id is not null").groupBy("hi", "lo")
        .agg(F.min("id").alias("node"), F.first("size").alias("size"), F.first("sketch").alias("sketch")),
        "sets",
    )
    banded = sets.select("node", F.explode(_buckets(BANDS)).alias("bucket"))
    shared = banded.groupBy("bucket").agg(F.count("*").alias("n")).where("n > 1")
    members = staged(banded.join(shared, "bucket"), "members")
    # The set that meets most others is the likeliest origin of its copies.
    rank = F.struct((-F.col("met")).alias("met"), F.xxhash64("node").alias("h"), F.col("node").alias("node"))
    ranked = members.join(members.groupBy("node").agg(F.sum("n").alias("met")), "node").withColumn("rank", rank)
    leaders = ranked.groupBy("bucket").agg(F.min("rank").alias("lead")).select("bucket", F.col("lead.node").alias("lead"))
    led = (members.join(leaders, "bucket").where("node <> lead")
           .groupBy(F.col("node").alias("a"), F.col("lead").alias("b")).agg(F.max("n").alias("n")))

    def likely(pairs: DataFrame) -> DataFrame:
        side = lambda s: sets.select(F.col("node").alias(s), F.col("size").alias(f"size_{s}"), F.col("sketch").alias(f"sketch_{s}"))
        return pairs.join(side("b"), "b").join(side("a"), "a").mapInArrow(_likely(percent / 100), "a long, b long")

    def with_texts(pairs: DataFrame) -> DataFrame:
        text = lambda s: texts.select(F.col("id").alias(s), F.col("text").alias(f"text_{s}"))
        return pairs.join(text("b"), "b").join(text("a"), "a").select("a", "b", "text_a", "text_b")

    led = staged(led, "led")
    # A member of a larger bucket may be linked past its leader, however unlike the two are.
    compared = staged(
        with_texts(led.where("n > 2").select("a", "b").union(likely(led.where("n = 2"))))
        .mapInArrow(_compare(width, percent), "a long, b long, linked boolean, size long, differences array<long>"),
        "compared",
    )
    links = compared.where("linked").select("a", "b")
    roots = connected_components(links)
    bypass = staged(bypassing_links(compared, roots, percent), "bypass")
    if not bypass.isEmpty():
        # Only components are left to join, so only their roots take part.
        up = lambda df, c: df.join(roots.withColumnRenamed("node", c), c, "left").withColumn(c, F.coalesce("root", c)).drop("root")
        above = connected_components(up(up(bypass, "a"), "b").select("a", "b")).toDF("root", "top")
        nodes = roots.union(above.select("root", "root")).distinct()
        roots = staged(nodes.join(above, "root", "left").select("node", F.coalesce("top", "root").alias("root")), "roots")

    named = sets.select("hi", "lo", "node").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    names = named.groupBy("root").agg(F.min("node").alias("component_id"))
    named = named.join(names, "root").select("hi", "lo", "component_id")
    return (
        signed.select("id", "size", "hi", "lo").join(named, ["hi", "lo"], "left")
        .withColumn("component_id", F.when((F.col("size") > 0) & F.col("id").isNotNull(), F.col("component_id")).otherwise(F.col("id")))
        .select(F.col("id").alias(id_col), F.col("size").alias("n_shingles"), "component_id",
                F.col("component_id").eqNullSafe(F.col("id")).alias("kept"))
    )


def document_near_duplicates(spark, base_dir: str) -> DataFrame:
    """Near-duplicate groups of ``documents``: three-word shingles that overlap
    by 85 % or more."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return near_duplicates(docs, width=3, percent=85)
