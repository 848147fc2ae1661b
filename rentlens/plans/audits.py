"""Loading, audit and profiling jobs over the listing tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.functions.money import extract_number
from rentlens.operators import profile as P
from rentlens.operators.relational import checked_broadcast, exclude_matching, fold_key
from rentlens.plans.recipes import AMENITY_TAGS, EXCLUDED_COUNTRIES, bucket_columns, keyed_cities, tag_columns, with_tag_tokens
from rentlens.session import work_path
from rentlens.sources import curate
from rentlens.sources.schemas import LABEL, LISTING_COLUMNS, SCORING_COLUMNS
from rentlens.sources.tables import LABELLED_LISTINGS_SQL as _LABELLED
from rentlens.sources.tables import LATEST_LISTINGS_SQL as _LATEST
from rentlens.sources.tables import labelled_listings, listings, read_table, scoring_listings

NUMERIC_PROFILE_COLUMNS = ["accommodates", "bathrooms", "bedrooms", "beds", "guests_included", "minimum_nights",
                           "maximum_nights", "availability_30", "availability_60", "host_listings_count"]
CATEGORICAL_PROFILE_COLUMNS = ["room_type", "bed_type", "property_type", "cancellation_policy", "host_response_time",
                               "country_code", "perfect_rating_score", "host_is_superhost", "host_identity_verified",
                               "instant_bookable", "is_location_exact", "requires_license",
                               "require_guest_phone_verification", "require_guest_profile_picture"]
IMPUTED_COLUMNS = ["security_deposit", "accommodates", "availability_30", "availability_60", "bathrooms", "bedrooms",
                   "beds", "host_listings_count", "host_since", "price", "cleaning_fee", "property_type",
                   "host_is_superhost", "host_identity_verified", "first_review", "description"]


def load_listings(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Latest snapshot per listing, written as the curated listings table."""
    path = out_path or work_path(spark, "curated", "listings", unique=True)
    df, _ = curate.curate_snapshots(spark, base_dir, "listings", path)
    return df


def load_scoring_listings(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Latest snapshot per scoring listing, written as the curated table."""
    path = out_path or work_path(spark, "curated", "scoring_listings", unique=True)
    df, _ = curate.curate_snapshots(spark, base_dir, "scoring_listings", path)
    return df


def load_cities(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """The city dimension keyed by folded name; fails on a repeated key."""
    path = out_path or work_path(spark, "curated", "cities", unique=True)
    return curate.curate_cities(spark, base_dir, path)


def load_lexicon(spark: SparkSession, base_dir: str) -> DataFrame:
    """Distinct lower-cased lexicon triples."""
    return curate.distinct_lexicon(read_table(spark, base_dir, "lexicon"))


def snapshot_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, distinct ids, exact repeats and superseded snapshots per table."""
    parts = [P.snapshot_counts(read_table(spark, base_dir, t)).select(F.lit(t).alias("table_name"), "*") for t in ("listings", "scoring_listings")]
    return parts[0].unionByName(parts[1])


def null_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    """Null count of every listing column over the latest snapshots."""
    return P.null_audit(listings(spark, base_dir), LISTING_COLUMNS)


def missing_value_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """(id, column) for each null in a column the recipes impute."""
    return P.null_rows(listings(spark, base_dir, IMPUTED_COLUMNS), IMPUTED_COLUMNS)


def table_shape(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows and columns of the curated tables and both term matrices."""
    from rentlens.operators.text import build_vocabulary, stop_word_list, tokenize_text

    stops = stop_word_list(read_table(spark, base_dir, "stop_words"))
    lst = listings(spark, base_dir, ["description", "house_rules"])
    n_ids = lst.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    n_scoring = read_table(spark, base_dir, "scoring_listings").select("id").distinct().count()
    rows = [("listings", n_ids, len(LISTING_COLUMNS)), ("scoring_listings", n_scoring, len(SCORING_COLUMNS))]
    for field, name in (("description", "description_term_matrix"), ("house_rules", "house_rules_term_matrix")):
        toks = tokenize_text(lst.select("id", field), field, stops)
        width = build_vocabulary(toks).count()
        rows.append((name, n_ids, min(500, width)))
    return spark.createDataFrame(rows, "object_name string, n_rows bigint, n_columns bigint")


def class_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings per non-null label value."""
    return P.class_counts(listings(spark, base_dir, [LABEL]), LABEL).select(LABEL, F.col("rows").cast("long"))


def exclude_countries(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings whose country code contains neither UY nor MX."""
    return exclude_matching(listings(spark, base_dir, ["country_code"]), "country_code", EXCLUDED_COUNTRIES)


def profile_numeric(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact interpolated quartiles, extremes, mean and nulls per column."""
    return P.profile_numeric(listings(spark, base_dir, NUMERIC_PROFILE_COLUMNS), NUMERIC_PROFILE_COLUMNS)


def profile_numeric_approx(spark: SparkSession, base_dir: str) -> DataFrame:
    """As ``profile_numeric`` with sketch quartiles (rank error 0.1%)."""
    return P.profile_numeric(listings(spark, base_dir, NUMERIC_PROFILE_COLUMNS), NUMERIC_PROFILE_COLUMNS, approx_accuracy=1000)


def profile_categorical(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings per level of each categorical or boolean column."""
    return P.profile_categorical(listings(spark, base_dir, CATEGORICAL_PROFILE_COLUMNS), CATEGORICAL_PROFILE_COLUMNS).select(
        "column_name", "level", F.col("rows").cast("long"))


def price_profile_by_room_type(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parsed nightly price summary per room type."""
    df = listings(spark, base_dir, ["room_type", "price"]).withColumn("p", extract_number("price"))
    return df.groupBy("room_type").agg(
        F.count(F.lit(1)).cast("long").alias("listings"),
        F.count("p").cast("long").alias("priced"),
        F.min("p").alias("min_price"),
        F.percentile("p", [0.25, 0.5, 0.75]).alias("_q"),
        F.max("p").alias("max_price"),
        F.avg("p").alias("mean_price"),
    ).select("room_type", "listings", "priced", "min_price", F.col("_q")[0].alias("q1"), F.col("_q")[1].alias("median"),
             F.col("_q")[2].alias("q3"), "max_price", "mean_price")


def _city_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    return keyed_cities(read_table(spark, base_dir, "cities")).select("city_key", F.lit(True).alias("in_cities"))


def class_balance_by_city(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled listings per folded city with YES/NO counts and whether
    the dimension knows the city."""
    df = labelled_listings(spark, base_dir, ["city_name"]).withColumn("city_key", fold_key("city_name"))
    counts = df.groupBy("city_key").agg(
        F.count(F.lit(1)).cast("long").alias("listings"),
        F.count_if(F.col(LABEL) == "YES").cast("long").alias("yes_rows"),
        F.count_if(F.col(LABEL) == "NO").cast("long").alias("no_rows"),
    )
    known = checked_broadcast(_city_keys(spark, base_dir))
    return counts.join(known, "city_key", "left").select(
        "city_key", "listings", "yes_rows", "no_rows", (F.col("yes_rows") / F.col("listings")).alias("yes_share"),
        F.coalesce("in_cities", F.lit(False)).alias("in_cities"))


def city_match_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each stored city spelling, its folded key, whether it matches, and
    how many listings use it."""
    counts = listings(spark, base_dir, ["city_name"]).groupBy("city_name").agg(F.count(F.lit(1)).cast("long").alias("listings"))
    keyed = counts.withColumn("city_key", fold_key("city_name"))
    known = checked_broadcast(_city_keys(spark, base_dir))
    return keyed.join(known, "city_key", "left").select(
        "city_name", "city_key", F.coalesce("in_cities", F.lit(False)).alias("matched"), "listings")


def amenity_label_lift(spark: SparkSession, base_dir: str) -> DataFrame:
    """YES share with and without each amenity tag among labelled listings."""
    tags = tag_columns("amenities")
    df = with_tag_tokens(labelled_listings(spark, base_dir, ["amenities"])).select(
        (F.col(LABEL) == "YES").cast("int").alias("_y"), *[tags[t].alias(t) for t in AMENITY_TAGS])
    aggs = []
    for t in AMENITY_TAGS:
        has = F.col(t) > 0
        aggs += [F.count_if(has).alias(f"{t}__n"), F.avg(F.when(has, F.col("_y"))).alias(f"{t}__w"), F.avg(F.when(~has, F.col("_y"))).alias(f"{t}__wo")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(t).alias("tag"), F.col(f"{t}__n").cast("long").alias("with_tag"),
                              F.col(f"{t}__w").cast("double").alias("yes_share_with"),
                              F.col(f"{t}__wo").cast("double").alias("yes_share_without")) for t in AMENITY_TAGS])
    return wide.select(F.inline(rows))


LEVEL_BALANCE_COLUMNS = ["host_acceptance_rate", "host_response_rate", "host_response_time", "charges_for_extra",
                         "guests_included", "host_is_superhost", "property_type", "cancellation_group", "room_type", "bed_type"]


def level_balance_by_label(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labelled listings per (feature, level, label)."""
    raw = ["host_acceptance_rate", "host_response_rate", "host_response_time", "extra_people", "guests_included",
           "host_is_superhost", "host_identity_verified", "cancellation_policy", "property_type", "room_type", "bed_type"]
    b = bucket_columns()
    df = labelled_listings(spark, base_dir, raw).select(
        LABEL, *[b[c].alias(c) for c in LEVEL_BALANCE_COLUMNS[:8]], "room_type", "bed_type")
    long = P.unpivot_levels(df, LEVEL_BALANCE_COLUMNS, keep=[LABEL])
    return long.groupBy("column_name", "level", LABEL).agg(F.count(F.lit(1)).cast("long").alias("rows"))


def majority_baseline(spark: SparkSession, base_dir: str) -> DataFrame:
    """The commonest label (NO on a tie) and the accuracy of predicting it."""
    df = labelled_listings(spark, base_dir, [])
    agg = df.agg(F.count_if(F.col(LABEL) == "YES").alias("yes"), F.count(F.lit(1)).alias("n"))
    predicted = F.when(F.col("yes") > F.col("n") - F.col("yes"), "YES").otherwise("NO")
    return agg.select(
        predicted.alias("predicted"), F.col("n").cast("long").alias("rows"),
        (F.greatest(F.col("yes"), F.col("n") - F.col("yes")) / F.col("n")).alias("accuracy"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

_SQL_KEY = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
_SQL_PRICE = "CAST(nullif(replace(regexp_extract(price, '([0-9][0-9,]*(\\.[0-9]+)?)', 1), ',', ''), '') AS DOUBLE)"


def _sql_snapshot_counts(table: str) -> str:
    return (
        f"SELECT '{table}' AS table_name, count(*) AS rows, count(DISTINCT id) AS distinct_ids, "
        f"count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS exact_repeats, "
        f"(SELECT count(*) FROM (SELECT DISTINCT id, last_scraped FROM {table})) - count(DISTINCT id) AS superseded "
        f"FROM {table}"
    )


SNAPSHOT_AUDIT_SQL = _sql_snapshot_counts("listings") + "\nUNION ALL\n" + _sql_snapshot_counts("scoring_listings")

NULL_AUDIT_SQL = f"WITH {_LATEST}\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS null_count, count(*) > count({c}) AS has_null FROM latest"
    for c in LISTING_COLUMNS
)

MISSING_VALUE_ROWS_SQL = f"WITH {_LATEST}\n" + "\nUNION ALL ".join(
    f"SELECT id, '{c}' AS column_name FROM latest WHERE {c} IS NULL" for c in IMPUTED_COLUMNS
)

CLASS_COUNTS_SQL = f"""
WITH {_LATEST}
SELECT perfect_rating_score, count(*) AS rows FROM latest WHERE perfect_rating_score IS NOT NULL GROUP BY 1
"""

EXCLUDE_COUNTRIES_SQL = f"""
WITH {_LATEST}
SELECT id, country_code FROM latest
WHERE NOT coalesce(contains(country_code, 'UY') OR contains(country_code, 'MX'), false)
"""

PROFILE_NUMERIC_SQL = f"WITH {_LATEST}\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST(min({c}) AS DOUBLE) AS min_value, quantile_cont({c}, 0.25) AS q1, "
    f"quantile_cont({c}, 0.5) AS median, avg({c}) AS mean_value, quantile_cont({c}, 0.75) AS q3, "
    f"CAST(max({c}) AS DOUBLE) AS max_value, count(*) - count({c}) AS null_count FROM latest"
    for c in NUMERIC_PROFILE_COLUMNS
)

PROFILE_CATEGORICAL_SQL = f"WITH {_LATEST}\n" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, CAST({c} AS VARCHAR) AS level, count(*) AS rows FROM latest GROUP BY 2"
    for c in CATEGORICAL_PROFILE_COLUMNS
)

PRICE_PROFILE_BY_ROOM_TYPE_SQL = f"""
WITH {_LATEST}, p AS (SELECT room_type, {_SQL_PRICE} AS p FROM latest)
SELECT room_type, count(*) AS listings, count(p) AS priced, min(p) AS min_price, quantile_cont(p, 0.25) AS q1,
  quantile_cont(p, 0.5) AS median, quantile_cont(p, 0.75) AS q3, max(p) AS max_price, avg(p) AS mean_price
FROM p GROUP BY room_type
"""

CLASS_BALANCE_BY_CITY_SQL = f"""
WITH {_LABELLED},
k AS (SELECT DISTINCT {_SQL_KEY.format(c='city')} AS city_key FROM cities),
g AS (
  SELECT {_SQL_KEY.format(c='city_name')} AS city_key, count(*) AS listings,
    count(*) FILTER (WHERE perfect_rating_score = 'YES') AS yes_rows,
    count(*) FILTER (WHERE perfect_rating_score = 'NO') AS no_rows
  FROM labelled GROUP BY 1)
SELECT g.city_key, listings, yes_rows, no_rows, yes_rows / listings AS yes_share, k.city_key IS NOT NULL AS in_cities
FROM g LEFT JOIN k ON g.city_key = k.city_key
"""

CITY_MATCH_COVERAGE_SQL = f"""
WITH {_LATEST},
k AS (SELECT DISTINCT {_SQL_KEY.format(c='city')} AS city_key FROM cities),
g AS (SELECT city_name, {_SQL_KEY.format(c='city_name')} AS city_key, count(*) AS listings FROM latest GROUP BY 1, 2)
SELECT g.city_name, g.city_key, k.city_key IS NOT NULL AS matched, listings
FROM g LEFT JOIN k ON g.city_key = k.city_key
"""

LEVEL_BALANCE_BY_LABEL_SQL = f"""
WITH {_LABELLED},
b AS (
  SELECT perfect_rating_score,
    CASE WHEN host_acceptance_rate IS NULL THEN 'MISSING' WHEN host_acceptance_rate = '100%' THEN 'ALL' ELSE 'SOME' END AS host_acceptance_rate,
    CASE WHEN host_response_rate IS NULL THEN 'MISSING' WHEN host_response_rate = '100%' THEN 'ALL' ELSE 'SOME' END AS host_response_rate,
    CASE WHEN host_response_time IS NULL THEN 'MISSING'
         WHEN host_response_time IN ('within an hour', 'within a few hours', 'within a day') THEN 'Quick' ELSE 'Late' END AS host_response_time,
    CASE WHEN xp > 0 THEN 'YES' WHEN xp <= 0 THEN 'NO' END AS charges_for_extra,
    CASE WHEN guests_included > 0 THEN 'YES' WHEN guests_included <= 0 THEN 'NO' END AS guests_included,
    CAST(coalesce(host_is_superhost, false) AS VARCHAR) AS host_is_superhost,
    CASE WHEN coalesce(property_type, 'Apartment') IN ('Apartment', 'Serviced apartment', 'Loft') THEN 'apartment'
         WHEN property_type IN ('Bed & Breakfast', 'Boutique hotel', 'Hostel') THEN 'hotel'
         WHEN property_type IN ('Townhouse', 'Condominium') THEN 'condo'
         WHEN property_type IN ('Bungalow', 'House') THEN 'house' ELSE 'other' END AS property_type,
    CASE WHEN cancellation_policy = 'super_strict_30' THEN 'strict' ELSE cancellation_policy END AS cancellation_group,
    room_type, bed_type
  FROM (SELECT *, CASE WHEN regexp_full_match(regexp_replace(regexp_replace(extra_people, '[$,]', '', 'g'), '^\\s+|\\s+$', '', 'g'),
                   '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)')
                   THEN CAST(regexp_replace(regexp_replace(extra_people, '[$,]', '', 'g'), '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS xp
        FROM labelled))
""" + "\nUNION ALL ".join(
    f"SELECT '{c}' AS column_name, {c} AS level, perfect_rating_score, count(*) AS rows FROM b GROUP BY 2, 3"
    for c in LEVEL_BALANCE_COLUMNS
)

AMENITY_LABEL_LIFT_SQL = f"""
WITH {_LABELLED},
norm AS (
  SELECT perfect_rating_score,
    lower(regexp_replace(regexp_replace(amenities, '[ \\-_{{}}()]', '', 'g'), '[^\\p{{L}}\\p{{Nd}}]', ' ', 'g')) AS norm
  FROM labelled),
toks AS (
  SELECT perfect_rating_score,
    CASE WHEN norm = '' THEN []
         WHEN suffix(norm, ' ') THEN list_slice(string_split(norm, ' '), 1, len(string_split(norm, ' ')) - 1)
         ELSE string_split(norm, ' ') END AS tokens
  FROM norm),
flags AS (
  SELECT CASE WHEN perfect_rating_score = 'YES' THEN 1.0 ELSE 0.0 END AS y,
    {", ".join(f"coalesce(list_contains(tokens, '{'' if t == 'V1' else t}'), false) AS {t}" for t in AMENITY_TAGS)}
  FROM toks)
""" + "\nUNION ALL ".join(
    f"SELECT '{t}' AS tag, count(*) FILTER (WHERE {t}) AS with_tag, avg(y) FILTER (WHERE {t}) AS yes_share_with, "
    f"avg(y) FILTER (WHERE NOT {t}) AS yes_share_without FROM flags"
    for t in AMENITY_TAGS
)

MAJORITY_BASELINE_SQL = f"""
WITH {_LABELLED},
c AS (SELECT count(*) FILTER (WHERE perfect_rating_score = 'YES') AS yes, count(*) AS n FROM labelled)
SELECT CASE WHEN yes > n - yes THEN 'YES' ELSE 'NO' END AS predicted, n AS rows, greatest(yes, n - yes) / n AS accuracy FROM c
"""

LOAD_LISTINGS_SQL = f"WITH {_LATEST}\nSELECT * FROM latest"

LOAD_SCORING_LISTINGS_SQL = (
    "SELECT * FROM scoring_listings "
    "QUALIFY row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) = 1"
)

LOAD_CITIES_SQL = f"SELECT {_SQL_KEY.format(c='city')} AS city_key, * FROM cities"

LOAD_LEXICON_SQL = "SELECT DISTINCT lexicon, sentiment, lower(word) AS word FROM lexicon"

STREAM_CLASS_COUNTS_BY_CITY_SQL = f"""
WITH {_LABELLED}
SELECT {_SQL_KEY.format(c='city_name')} AS city_key, count(*) AS listings,
  count(*) FILTER (WHERE perfect_rating_score = 'YES') AS yes_rows,
  count(*) FILTER (WHERE perfect_rating_score = 'NO') AS no_rows
FROM labelled GROUP BY 1
"""


def _table_shape_sql() -> str:
    from rentlens.plans.text_jobs import _sql_tokens

    return f"""
WITH {_LATEST}, {_sql_tokens('description')}, {_sql_tokens('house_rules')}
SELECT 'listings' AS object_name, count(DISTINCT id) AS n_rows, CAST({len(LISTING_COLUMNS)} AS BIGINT) AS n_columns FROM listings
UNION ALL SELECT 'scoring_listings', count(DISTINCT id), CAST({len(SCORING_COLUMNS)} AS BIGINT) FROM scoring_listings
UNION ALL SELECT 'description_term_matrix', (SELECT count(*) FROM latest), least(500, (SELECT count(*) FROM vocab_description))
UNION ALL SELECT 'house_rules_term_matrix', (SELECT count(*) FROM latest), least(500, (SELECT count(*) FROM vocab_house_rules))
"""


TABLE_SHAPE_SQL = _table_shape_sql()
