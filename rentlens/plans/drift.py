"""Which columns tell two groups of listings apart: new listings from those that
the models learnt from, and perfectly rated ones from others."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.numeric import text_length
from rentlens.operators.distributions import compare_sides
from rentlens.operators.text import stop_word_list, tokenize_text
from rentlens.plans.audits import CATEGORICAL_PROFILE_COLUMNS, NUMERIC_PROFILE_COLUMNS
from rentlens.plans.cleaning import AMENITY_TAG_FEATURES_SQL
from rentlens.plans.market import DESCRIPTION_LENGTH_SQL, place_key
from rentlens.plans.recipes import AMENITY_TAGS, money_columns, tag_columns, with_tag_tokens
from rentlens.plans.text_jobs import DESCRIPTION_SENTIMENT_SQL, score_description
from rentlens.session import checkpointed
from rentlens.sources.schemas import LABEL
from rentlens.sources.tables import LABELLED_LISTINGS_SQL, is_labelled, labelled_listings, listings, read_table, scoring_listings

NUMERIC = [*NUMERIC_PROFILE_COLUMNS, "price"]
CATEGORICAL = [*[c for c in CATEGORICAL_PROFILE_COLUMNS if c != LABEL], "city_key"]
INPUTS = [*NUMERIC, *CATEGORICAL[:-1], "city_name"]


def _features(df: DataFrame) -> DataFrame:
    """``df`` with the price as a number and cities under one spelling."""
    return df.withColumns({"price": money_columns()["price"], "city_key": place_key("city_name")})


def scoring_drift_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far the listings to be scored differ from the labelled ones, column by
    column, and how many have values that no labelled listing has."""
    old, new = labelled_listings(spark, base_dir, INPUTS), scoring_listings(spark, base_dir, INPUTS)
    both = _features(old.select(*INPUTS, F.lit(True).alias("labelled")).unionByName(new.select(*INPUTS, F.lit(False).alias("labelled"))))
    found = compare_sides(both, F.col("labelled"), NUMERIC, CATEGORICAL)
    missing = lambda side: (1 - F.try_divide(f"{side}_values", f"{side}_rows"))
    return found.select("column_name", "kind", missing("first").alias("labelled_null_share"), missing("second").alias("scoring_null_share"), "distance", "unseen_rows")


def rating_drivers(spark: SparkSession, base_dir: str) -> DataFrame:
    """How far perfectly rated listings differ from others in each feature: the raw
    columns, the amenity tags, and the tone and length of the description."""
    df = with_tag_tokens(listings(spark, base_dir, [*INPUTS, "amenities", "description", LABEL]))
    tags = tag_columns("amenities")
    df = _features(df).withColumns({**{t: tags[t] for t in AMENITY_TAGS}, "desc_n": text_length("description", 0)})
    words = tokenize_text(df, "description", stop_word_list(read_table(spark, base_dir, "stop_words")))
    numeric = [*NUMERIC, *AMENITY_TAGS, "desc_n"]
    kept = checkpointed(words.select("id", LABEL, *numeric, *CATEGORICAL, "tokens"))
    scored = score_description(kept, read_table(spark, base_dir, "lexicon")).where(is_labelled())
    found = compare_sides(scored, F.col(LABEL) == "YES", [*numeric, "desc_score"], CATEGORICAL)
    return found.select(F.col("column_name").alias("feature"), "kind", F.col("first_values").alias("yes_listings"), F.col("second_values").alias("no_listings"), "distance")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

_SQL_PRICE = "CAST(nullif(replace(regexp_extract(price, '([0-9][0-9,]*(\\.[0-9]+)?)', 1), ',', ''), '') AS DOUBLE)"
_SQL_NUMBERS = {c: _SQL_PRICE if c == "price" else f"CAST({c} AS DOUBLE)" for c in NUMERIC}
_SQL_LEVELS = {c: "lower(trim(city_name, ' '))" if c == "city_key" else f"CAST({c} AS VARCHAR)" for c in CATEGORICAL}


def _sql_long(columns: dict[str, str], source: str, side: str, value: str) -> str:
    return " UNION ALL ".join(f"SELECT '{name}' AS column_name, {side} AS first, {sql} AS {value} FROM {source}" for name, sql in columns.items())


# The tables ``numbers`` and ``levels`` (column_name, first, value or level) hold all
# values of both sides. Each value is compared with all others of its column.
SIDES_SQL = """
nsizes AS (SELECT column_name, count(*) FILTER (first) AS ra, count(*) FILTER (NOT first) AS rb, count(value) FILTER (first) AS va,
  count(value) FILTER (NOT first) AS vb, min(value) FILTER (first) AS low, max(value) FILTER (first) AS high FROM numbers GROUP BY 1),
points AS (SELECT DISTINCT column_name, value FROM numbers WHERE value IS NOT NULL),
ngaps AS (
  SELECT column_name, max(gap) AS distance FROM (
    SELECT p.column_name, p.value, abs(count(*) FILTER (first) / nullif(any_value(va), 0) - count(*) FILTER (NOT first) / nullif(any_value(vb), 0)) AS gap
    FROM points p JOIN numbers n ON n.column_name = p.column_name AND n.value <= p.value JOIN nsizes s ON s.column_name = p.column_name GROUP BY 1, 2) GROUP BY 1),
nunseen AS (SELECT n.column_name, count(*) AS unseen FROM numbers n JOIN nsizes USING (column_name)
  WHERE NOT first AND value IS NOT NULL AND (low IS NULL OR value < low OR value > high) GROUP BY 1),
lsizes AS (SELECT column_name, count(*) FILTER (first) AS ra, count(*) FILTER (NOT first) AS rb, count(level) FILTER (first) AS va,
  count(level) FILTER (NOT first) AS vb FROM levels GROUP BY 1),
each AS (SELECT column_name, level, count(*) FILTER (first) AS a, count(*) FILTER (NOT first) AS b FROM levels WHERE level IS NOT NULL GROUP BY 1, 2),
lgaps AS (SELECT column_name, sum(abs(a / nullif(va, 0) - b / nullif(vb, 0))) / 2 AS distance, sum(b) FILTER (a = 0) AS unseen
  FROM each JOIN lsizes USING (column_name) GROUP BY 1),
sides AS (
  SELECT column_name, 'numeric' AS kind, ra, rb, va, vb, distance, coalesce(unseen, 0) AS unseen FROM nsizes LEFT JOIN ngaps USING (column_name) LEFT JOIN nunseen USING (column_name)
  UNION ALL SELECT column_name, 'categorical', ra, rb, va, vb, distance, coalesce(unseen, 0) FROM lsizes LEFT JOIN lgaps USING (column_name))
"""

RATING_DRIVERS_SQL = f"""
WITH {LABELLED_LISTINGS_SQL},
tags AS ({AMENITY_TAG_FEATURES_SQL}), tone AS ({DESCRIPTION_SENTIMENT_SQL}), size AS ({DESCRIPTION_LENGTH_SQL}),
more AS (SELECT perfect_rating_score, tags.*, desc_score, desc_n FROM labelled JOIN tags USING (id) JOIN tone USING (id) JOIN size USING (id)),
numbers AS ({_sql_long(_SQL_NUMBERS, 'labelled', "perfect_rating_score = 'YES'", 'value')}
  UNION ALL {_sql_long({c: c for c in (*AMENITY_TAGS, 'desc_score', 'desc_n')}, 'more', "perfect_rating_score = 'YES'", 'value')}),
levels AS ({_sql_long(_SQL_LEVELS, 'labelled', "perfect_rating_score = 'YES'", 'level')}),
{SIDES_SQL}
SELECT column_name AS feature, kind, va AS yes_listings, vb AS no_listings, distance FROM sides
"""

SCORING_DRIFT_REPORT_SQL = f"""
WITH {LABELLED_LISTINGS_SQL},
new AS (SELECT * FROM scoring_listings QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) = 1),
numbers AS ({_sql_long(_SQL_NUMBERS, 'labelled', 'true', 'value')} UNION ALL {_sql_long(_SQL_NUMBERS, 'new', 'false', 'value')}),
levels AS ({_sql_long(_SQL_LEVELS, 'labelled', 'true', 'level')} UNION ALL {_sql_long(_SQL_LEVELS, 'new', 'false', 'level')}),
{SIDES_SQL}
SELECT column_name, kind, 1 - va / nullif(ra, 0) AS labelled_null_share, 1 - vb / nullif(rb, 0) AS scoring_null_share, distance, CAST(unseen AS BIGINT) AS unseen_rows
FROM sides
"""
