"""Factor levels and dummy coding.

Levels are fitted in one pass (distinct values per factor, a bounded table)
and sorted the way the models expect: numbers numerically, booleans false
before true, text by code point.  A fitted encoder turns a table into plain
numeric design columns with the first level of each factor dropped.  What a
value that the encoder never saw means is up to the model: linear scores and
design tables leave it null, trees give it a position of its own, and one-hot
vectors none of the factor's indicators.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rentlens.session import checkpointed


def level_text(df: DataFrame, name: str) -> Column:
    """A factor value as text: booleans ``true``/``false``, whole numbers
    without a fraction, other numbers in shortest decimal form."""
    dtype = df.schema[name].dataType
    c = F.col(name)
    if isinstance(dtype, T.BooleanType):
        return F.when(c, "true").when(~c, "false")
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType)):
        d = c.cast("double")
        return F.when(d == F.floor(d), F.floor(d).cast("long").cast("string")).otherwise(d.cast("string"))
    return c.cast("string")


def _sort_key(df: DataFrame, name: str) -> Column:
    dtype = df.schema[name].dataType
    if isinstance(dtype, (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType)):
        return F.col(name).cast("double")
    return F.lit(None).cast("double")


def fit_levels(df: DataFrame, factors: Sequence[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null levels of each factor, in one pass. They come to
    the driver, as do the coefficients that a model has for each of them."""
    if not factors:
        return {}
    pairs = F.array(*[
        F.struct(F.lit(c).alias("f"), level_text(df, c).alias("level"), _sort_key(df, c).alias("k")) for c in factors
    ])
    levels = df.select(F.inline(pairs)).filter(F.col("level").isNotNull()).distinct()
    rows = levels.collect()
    out: dict[str, list[tuple]] = {c: [] for c in factors}
    for r in rows:
        out[r["f"]].append((r["k"], r["level"]))
    return {c: [lv for _, lv in sorted(vals, key=lambda kv: (kv[0] if kv[0] is not None else 0.0, kv[1].encode("utf-8")))]
            for c, vals in out.items()}


@dataclass
class DesignEncoder:
    """Numeric columns pass through as doubles; each factor becomes one
    indicator per level after the first."""

    numeric: list[str]
    factors: dict[str, list[str]] = field(default_factory=dict)
    factor_order: list[str] = field(default_factory=list)

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], factors: Sequence[str]) -> "DesignEncoder":
        facs = [f for f in features if f in set(factors)]
        nums = [f for f in features if f not in set(factors)]
        return cls(nums, fit_levels(df, facs), list(features))

    def names(self) -> list[str]:
        out = []
        for f in self.factor_order:
            if f in self.factors:
                out += [f"{f}{lv}" for lv in self.factors[f][1:]]
            else:
                out.append(f)
        return out

    def is_numeric(self) -> list[bool]:
        """Which design columns, in ``names()`` order, are numbers and not indicators."""
        out = []
        for f in self.factor_order:
            out += [False] * (len(self.factors[f]) - 1) if f in self.factors else [True]
        return out

    def slots(self) -> list[str]:
        """Positional column names of the design (``_d0``, ``_d1``, ...).
        Display names may differ only in case, which Spark would not tell
        apart, so tables carry these and ``names()`` labels the output."""
        return [f"_d{i}" for i in range(len(self.names()))]

    def columns(self, df: DataFrame) -> list[Column]:
        """Design columns in ``names()`` order (unnamed)."""
        out = []
        for f in self.factor_order:
            if f in self.factors:
                levels = self.factors[f]
                text = level_text(df, f)
                known = text.isin(*levels) if levels else F.lit(False)
                for lv in levels[1:]:
                    out.append(F.when(text == lv, F.lit(1.0)).when(known, F.lit(0.0)))
            else:
                out.append(F.col(f).cast("double"))
        return out

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add ``_c_<factor>`` for each factor: the 0-based position of its
        level, the number of levels for a value never seen in fitting, null for
        null. Levels are looked up by hash, however many there are."""
        from pyspark.ml.feature import StringIndexerModel

        facs = [f for f in self.factor_order if f in self.factors]
        if not facs:
            return df
        lookup = StringIndexerModel.from_arrays_of_labels(
            [self.factors[f] for f in facs], inputCols=[f"_t_{f}" for f in facs], outputCols=[f"_k_{f}" for f in facs], handleInvalid="keep")
        coded = lookup.transform(df.withColumns({f"_t_{f}": level_text(df, f) for f in facs}))
        return coded.withColumns({f"_c_{f}": F.when(F.col(f"_t_{f}").isNotNull(), F.col(f"_k_{f}")) for f in facs}).drop(
            *[f"{kind}{f}" for f in facs for kind in ("_t_", "_k_")])

    def _slot(self, f: str) -> Column:
        """One-hot slot over ``with_codes``: level j >= 1 takes slot j - 1. The
        first level takes the last slot, which the encoder drops, and so does an
        unseen level: it has none of the indicators."""
        code, n = F.col(f"_c_{f}"), len(self.factors[f])
        return F.when((code == 0) | (code >= n), F.lit(float(max(n - 1, 0)))).otherwise(code - 1)

    def indexed(self, df: DataFrame, keep: Sequence[str] = ("id",)) -> DataFrame:
        """``keep``, numbers as doubles and each factor as its one-hot slot
        (plain columns, cheap to checkpoint).  Incomplete rows stay; drop
        them with ``complete_rows`` after materialising, since a null filter
        under many derived columns makes Catalyst's constraint inference
        grow combinatorially."""
        facs = [f for f in self.factor_order if f in self.factors]
        return self.with_codes(df).select(*keep, *[F.col(f).cast("double").alias(f"_n_{f}") for f in self.numeric],
                                          *[self._slot(f).alias(f"_i_{f}") for f in facs])

    def complete_rows(self, indexed: DataFrame) -> DataFrame:
        facs = [f for f in self.factor_order if f in self.factors]
        return indexed.dropna(subset=[f"_n_{f}" for f in self.numeric] + [f"_i_{f}" for f in facs])

    def to_vectors(self, indexed: DataFrame, keep: Sequence[str] = ("id",), out: str = "features") -> DataFrame:
        """``keep`` plus a ``features`` vector in ``names()`` order from an
        ``indexed`` table: factors one-hot with the first level dropped."""
        from pyspark.ml.feature import OneHotEncoder, VectorAssembler

        facs = [f for f in self.factor_order if f in self.factors]
        meta = {f: {"ml_attr": {"type": "nominal", "num_vals": max(len(self.factors[f]), 1)}} for f in facs}
        staged = indexed.select(*[F.col(c).alias(c, metadata=meta[c[3:]]) if c[3:] in meta and c.startswith("_i_") else F.col(c)
                                  for c in indexed.columns])
        if facs:
            # Slot counts come from the column metadata, so fitting reads no rows.
            ohe = OneHotEncoder(inputCols=[f"_i_{f}" for f in facs], outputCols=[f"_v_{f}" for f in facs], dropLast=True)
            staged = ohe.fit(staged.limit(0)).transform(staged)
        parts = [f"_v_{f}" if f in self.factors else f"_n_{f}" for f in self.factor_order]
        return VectorAssembler(inputCols=parts, outputCol=out).transform(staged).select(*keep, out)

    def vectors(self, df: DataFrame, keep: Sequence[str] = ("id",), out: str = "features") -> DataFrame:
        """Complete rows as ``keep`` plus a ``features`` vector, over a
        checkpoint of the index table."""
        return self.to_vectors(self.complete_rows(checkpointed(self.indexed(df, keep))), keep, out)

    def ordered_codes(self, df: DataFrame, keep: Sequence[str] = ("id",), out: str = "features", complete: bool = True) -> DataFrame:
        """``keep`` plus a dense vector in ``factor_order`` with each factor as
        its 0-based level position (ordered codes, for tree models); unseen
        levels share the position after the last.  With ``complete``, the coded
        table is checkpointed and incomplete rows are dropped; otherwise all
        rows stay and the column ``complete`` tells them apart."""
        from pyspark.ml.feature import VectorAssembler

        parts = [F.col(f"_c_{f}") if f in self.factors else F.col(f).cast("double").alias(f"_c_{f}") for f in self.factor_order]
        names = [f"_c_{f}" for f in self.factor_order]
        staged = self.with_codes(df).select(*keep, *parts)
        if complete:
            staged = checkpointed(staged).dropna(subset=names)
        whole = F.lit(True)
        for name in names:
            whole = whole & F.col(name).isNotNull()
        vectors = VectorAssembler(inputCols=names, outputCol=out, handleInvalid="keep").transform(staged.withColumn("complete", whole))
        return vectors.select(*keep, out, *([] if complete else ["complete"]))

    def margin(self, coefficients: Sequence[float], intercept: float) -> Column:
        """Linear predictor, over ``with_codes``, of a model fitted on
        ``vectors``: null when a value is null or its level unseen."""
        total = F.lit(float(intercept))
        k = 0
        for f in self.factor_order:
            if f in self.factors:
                slopes = [0.0, *map(float, coefficients[k:k + len(self.factors[f]) - 1])]
                k += len(slopes) - 1
                total = total + F.get(F.array(*map(F.lit, slopes)), F.col(f"_c_{f}").cast("int"))
            else:
                total = total + F.lit(float(coefficients[k])) * F.col(f).cast("double")
                k += 1
        return total

    def to_json(self) -> str:
        return json.dumps({"numeric": self.numeric, "factors": self.factors, "factor_order": self.factor_order})

    @classmethod
    def from_json(cls, text: str) -> "DesignEncoder":
        return cls(**json.loads(text))


def design_table(df: DataFrame, encoder: DesignEncoder, keep: Sequence[str] = ("id",), named: bool = False) -> DataFrame:
    """``keep`` columns plus one column per design column, named by
    position (see ``slots``) or, with ``named``, by display name."""
    cols = encoder.columns(df)
    labels = encoder.names() if named else encoder.slots()
    return df.select(*keep, *[c.alias(n) for c, n in zip(cols, labels)])
