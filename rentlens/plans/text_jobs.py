"""Text jobs over listing descriptions and house rules: tokens,
vocabularies, top terms, term matrices, polarity and emotion counts."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import text as X
from rentlens.operators.relational import fold_key
from rentlens.sources.schemas import LABEL
from rentlens.sources.tables import LATEST_LISTINGS_SQL as _LATEST
from rentlens.sources.tables import listings, read_table


def _tokens(spark: SparkSession, base_dir: str, field: str, extra=()) -> DataFrame:
    stops = X.stop_word_list(read_table(spark, base_dir, "stop_words"))
    df = listings(spark, base_dir, [field, *extra])
    return X.tokenize_text(df, field, stops).drop(field)


def description_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listing's description words, in order, without stop words."""
    return _tokens(spark, base_dir, "description").select("id", "tokens")


def description_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and document frequency of every description term."""
    return X.build_vocabulary(_tokens(spark, base_dir, "description"))


def house_rules_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Total and document frequency of every house-rules term."""
    return X.build_vocabulary(_tokens(spark, base_dir, "house_rules"))


def description_top_terms(spark: SparkSession, base_dir: str, max_terms: int = 500) -> DataFrame:
    """The 500 most frequent description terms with their rank."""
    return X.prune_vocabulary(description_vocabulary(spark, base_dir), max_terms)


def _term_matrix(spark: SparkSession, base_dir: str, field: str, max_terms: int) -> DataFrame:
    toks = _tokens(spark, base_dir, field)
    terms = X.top_term_list(toks, max_terms=max_terms)
    return X.document_term_matrix(toks, terms)


def description_term_matrix(spark: SparkSession, base_dir: str, max_terms: int = 500) -> DataFrame:
    """(id, term, n) for the top description terms."""
    return _term_matrix(spark, base_dir, "description", max_terms)


def house_rules_term_matrix(spark: SparkSession, base_dir: str, max_terms: int = 500) -> DataFrame:
    """(id, term, n) for the top house-rules terms."""
    return _term_matrix(spark, base_dir, "house_rules", max_terms)


def score_description(toks: DataFrame, lexicon: DataFrame, max_terms: int = 500) -> DataFrame:
    """Add positive_desc, negative_desc and desc_score: polarity words
    among the top terms, counted on each row's tokens."""
    terms = X.top_term_list(toks, max_terms=max_terms)
    polarity = X.build_dictionary(lexicon, "polarity")
    return X.dictionary_lookup(toks, polarity, ["positive", "negative"], terms, suffix="_desc").withColumn(
        "desc_score", F.col("positive_desc") - F.col("negative_desc"))


def description_sentiment(spark: SparkSession, base_dir: str) -> DataFrame:
    """Positive minus negative lexicon words among the top terms."""
    toks = _tokens(spark, base_dir, "description")
    scored = score_description(toks, read_table(spark, base_dir, "lexicon"))
    return scored.select("id", "positive_desc", "negative_desc", "desc_score")


def emotion_dictionary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct (category, word) pairs of the emotion lexicon."""
    return X.build_dictionary(read_table(spark, base_dir, "lexicon"), "emotion", X.EMOTION_CATEGORIES)


def score_emotions(toks: DataFrame, lexicon: DataFrame, max_terms: int = 500) -> DataFrame:
    terms = X.top_term_list(toks, max_terms=max_terms)
    emotions = X.build_dictionary(lexicon, "emotion", X.EMOTION_CATEGORIES)
    return X.dictionary_lookup(toks, emotions, X.EMOTION_CATEGORIES, terms)


def house_rules_emotions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per listing, top house-rules terms in each of ten emotion categories."""
    toks = _tokens(spark, base_dir, "house_rules")
    return score_emotions(toks, read_table(spark, base_dir, "lexicon")).select("id", *X.EMOTION_CATEGORIES)


def sentiment_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Description tone of perfectly rated against other listings."""
    toks = _tokens(spark, base_dir, "description", extra=[LABEL])
    scored = score_description(toks, read_table(spark, base_dir, "lexicon")).filter(F.col(LABEL).isin("YES", "NO"))
    return scored.groupBy(LABEL).agg(
        F.count(F.lit(1)).cast("long").alias("listings"),
        F.avg("desc_score").alias("mean_desc_score"),
        F.avg("positive_desc").alias("mean_positive"),
        F.avg("negative_desc").alias("mean_negative"),
        F.avg((F.col("desc_score") > 0).cast("double")).alias("share_positive"),
    )


def emotion_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """House-rules emotion of perfectly rated against other listings."""
    toks = _tokens(spark, base_dir, "house_rules", extra=[LABEL])
    scored = score_emotions(toks, read_table(spark, base_dir, "lexicon")).filter(F.col(LABEL).isin("YES", "NO"))
    long = scored.select(LABEL, F.inline(F.array(*[F.struct(F.lit(c).alias("category"), F.col(c).alias("n")) for c in X.EMOTION_CATEGORIES])))
    return long.groupBy(LABEL, "category").agg(
        F.count(F.lit(1)).cast("long").alias("listings"),
        F.avg("n").alias("mean_count"),
        F.avg((F.col("n") > 0).cast("double")).alias("share_any"),
    )


# Counters of the frequent-terms sketch: a count is off by at most 3.5 / 65,536 of all terms.
TOP_TERM_COUNTERS = 65_536


def approx_top_terms(spark: SparkSession, base_dir: str, support: float = 0.001, error: float = 0.0005) -> DataFrame:
    """Frequent description terms from one sketch of bounded size.

    A term is reported from half the error below the support on, so every term
    above ``support`` is, and none below ``support - error``. No more terms than
    the sketch is asked for can have such a share."""
    least = support - error / 2.0
    terms = _tokens(spark, base_dir, "description").select(F.explode("tokens").alias("term"))
    top = terms.agg(F.count("*").alias("n"), F.expr(f"approx_top_k(term, {math.ceil(1.0 / least) + 1}, {TOP_TERM_COUNTERS})").alias("top"))
    return top.select("n", F.inline("top")).where(F.col("count") >= F.col("n") * least).select(
        F.col("item").alias("term"), F.col("count").cast("double").alias("estimated_count"))


def approx_distinct_terms_by_city(spark: SparkSession, base_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per folded city: exact listings and a HyperLogLog estimate of the
    distinct description terms (relative standard deviation ``rsd``)."""
    toks = _tokens(spark, base_dir, "description", extra=["city_name"]).withColumn("city_key", fold_key("city_name"))
    exploded = toks.select("city_key", F.posexplode_outer("tokens").alias("pos", "term"))
    return exploded.groupBy("city_key").agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).cast("long").alias("listings"),
        F.approx_count_distinct("term", rsd).cast("double").alias("distinct_terms_estimate"),
    )


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).


# Spark lower-cases with the full Unicode mapping (dotted capital I becomes
# "i" plus a combining dot); DuckDB uses the simple one, so the SQL spells
# that mapping out.
_SQL_LOWER = "lower(replace({c}, '\u0130', 'i\u0307'))"


def _sql_tokens(field: str) -> str:
    """CTEs ``kept_<field>(id, term, pos)``: the field's tokens in order,
    stop words removed."""
    return f"""
raw_{field} AS (
  SELECT id, string_split_regex(regexp_replace({_SQL_LOWER.format(c=field)}, '[^\\p{{L}}\\p{{M}}\\s]', '', 'g'), '\\s+') AS arr
  FROM latest),
tok_{field} AS (SELECT id, unnest(arr) AS term, unnest(range(len(arr))) AS pos FROM raw_{field}),
kept_{field} AS (
  SELECT id, term, pos FROM tok_{field}
  WHERE term <> '' AND term NOT IN (SELECT lower(word) FROM stop_words)),
vocab_{field} AS (SELECT term, count(*) AS term_count, count(DISTINCT id) AS doc_count FROM kept_{field} GROUP BY term),
top_{field} AS (
  SELECT term, term_count, doc_count,
    CAST(row_number() OVER (ORDER BY term_count DESC, term) AS INTEGER) AS term_rank
  FROM vocab_{field} QUALIFY term_rank <= 500)"""


_SQL_DICT = """
dict AS (SELECT DISTINCT lexicon, sentiment AS category, lower(word) AS word FROM lexicon)"""

DESCRIPTION_TOKENS_SQL = f"""
WITH {_LATEST}, {_sql_tokens('description')}
SELECT l.id, coalesce(list(k.term ORDER BY k.pos) FILTER (WHERE k.term IS NOT NULL), []) AS tokens
FROM latest l LEFT JOIN kept_description k USING (id) GROUP BY l.id
"""

DESCRIPTION_VOCABULARY_SQL = f"WITH {_LATEST}, {_sql_tokens('description')}\nSELECT * FROM vocab_description"
HOUSE_RULES_VOCABULARY_SQL = f"WITH {_LATEST}, {_sql_tokens('house_rules')}\nSELECT * FROM vocab_house_rules"
DESCRIPTION_TOP_TERMS_SQL = f"WITH {_LATEST}, {_sql_tokens('description')}\nSELECT * FROM top_description"


def _sql_term_matrix(field: str) -> str:
    return f"""
WITH {_LATEST}, {_sql_tokens(field)}
SELECT id, term, CAST(count(*) AS INTEGER) AS n FROM kept_{field} JOIN top_{field} USING (term) GROUP BY id, term
"""


DESCRIPTION_TERM_MATRIX_SQL = _sql_term_matrix("description")
HOUSE_RULES_TERM_MATRIX_SQL = _sql_term_matrix("house_rules")

_SQL_SENTIMENT = f"""
{_sql_tokens('description')}, {_SQL_DICT},
pw AS (SELECT DISTINCT word FROM dict WHERE lexicon = 'polarity' AND category = 'positive'),
nw AS (SELECT DISTINCT word FROM dict WHERE lexicon = 'polarity' AND category = 'negative'),
hits AS (
  SELECT k.id, count(pw.word) AS pos, count(nw.word) AS neg
  FROM kept_description k JOIN top_description t ON t.term = k.term
  LEFT JOIN pw ON pw.word = k.term LEFT JOIN nw ON nw.word = k.term
  GROUP BY k.id),
scores AS (
  SELECT l.id, l.perfect_rating_score, CAST(coalesce(h.pos, 0) AS INTEGER) AS positive_desc,
    CAST(coalesce(h.neg, 0) AS INTEGER) AS negative_desc, CAST(coalesce(h.pos, 0) - coalesce(h.neg, 0) AS INTEGER) AS desc_score
  FROM latest l LEFT JOIN hits h USING (id))"""

DESCRIPTION_SENTIMENT_SQL = f"""
WITH {_LATEST}, {_SQL_SENTIMENT}
SELECT id, positive_desc, negative_desc, desc_score FROM scores
"""

SENTIMENT_BY_LABEL_SQL = f"""
WITH {_LATEST}, {_SQL_SENTIMENT}
SELECT perfect_rating_score, count(*) AS listings, avg(desc_score) AS mean_desc_score, avg(positive_desc) AS mean_positive,
  avg(negative_desc) AS mean_negative, avg(CASE WHEN desc_score > 0 THEN 1.0 ELSE 0.0 END) AS share_positive
FROM scores WHERE perfect_rating_score IN ('YES', 'NO') GROUP BY 1
"""

EMOTION_DICTIONARY_SQL = f"""
WITH {_SQL_DICT}
SELECT category, word FROM dict
WHERE lexicon = 'emotion' AND category IN ({", ".join(f"'{c}'" for c in X.EMOTION_CATEGORIES)})
GROUP BY category, word
"""

_SQL_EMOTIONS = f"""
{_sql_tokens('house_rules')}, {_SQL_DICT},
cats AS (SELECT unnest([{", ".join(f"'{c}'" for c in X.EMOTION_CATEGORIES)}]) AS category),
hits AS (
  SELECT k.id, d.category, count(*) AS n
  FROM kept_house_rules k JOIN top_house_rules USING (term)
  JOIN dict d ON d.lexicon = 'emotion' AND d.word = k.term
  GROUP BY k.id, d.category),
grid AS (
  SELECT l.id, l.perfect_rating_score, c.category, CAST(coalesce(h.n, 0) AS INTEGER) AS n
  FROM latest l CROSS JOIN cats c LEFT JOIN hits h ON h.id = l.id AND h.category = c.category)"""

HOUSE_RULES_EMOTIONS_SQL = f"""
WITH {_LATEST}, {_SQL_EMOTIONS}
SELECT id, {", ".join(f"CAST(sum(n) FILTER (WHERE category = '{c}') AS INTEGER) AS {c}" for c in X.EMOTION_CATEGORIES)}
FROM grid GROUP BY id
"""

EMOTION_BY_LABEL_SQL = f"""
WITH {_LATEST}, {_SQL_EMOTIONS}
SELECT perfect_rating_score, category, count(*) AS listings, avg(n) AS mean_count,
  avg(CASE WHEN n > 0 THEN 1.0 ELSE 0.0 END) AS share_any
FROM grid WHERE perfect_rating_score IN ('YES', 'NO') GROUP BY 1, 2
"""
