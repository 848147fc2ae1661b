"""Jobs of the full cleaning recipe, each over the latest snapshot of every
listing.  Statistics are fitted on all listings of the table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.functions.numeric import epoch_days, months_since, year_month
from rentlens.functions.text import tag_tokens
from rentlens.functions.categorical import wage_comparison
from rentlens.functions.numeric import unit_price
from rentlens.functions.money import extract_number, clean_currency
from rentlens.operators.impute import center, fill, fit_statistics, median_of, standardize
from rentlens.plans.recipes import (
    CITY_MEAN_COLUMNS,
    MEDIAN_COLUMNS,
    bucket_columns,
    fit_full,
    join_cities,
    keyed_cities,
    money_columns,
    room_columns,
    tag_columns,
    with_tag_tokens,
    AMENITY_TAGS,
)
from rentlens.sources.tables import LATEST_LISTINGS_SQL as _LATEST
from rentlens.sources.tables import listings, read_table


def clean_money_columns(spark: SparkSession, base_dir: str) -> DataFrame:
    """Money text parsed by the three rules; nulls stay null."""
    cols = ["price", "cleaning_fee", "extra_people", "weekly_price", "monthly_price", "security_deposit"]
    df = listings(spark, base_dir, cols)
    exprs = money_columns()
    return df.select("id", *[exprs[c].alias(c) for c in cols])


def categorical_buckets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bucketed host, fee, policy and property categories."""
    cols = ["host_acceptance_rate", "host_response_rate", "host_response_time", "extra_people", "guests_included",
            "host_is_superhost", "host_identity_verified", "cancellation_policy", "property_type"]
    df = listings(spark, base_dir, cols)
    exprs = bucket_columns()
    order = ["host_acceptance_rate", "host_response_rate", "host_response_time", "charges_for_extra", "guests_included",
             "host_is_superhost", "host_identity_verified", "cancellation_group", "property_type"]
    return df.select("id", *[exprs[c].alias(c) for c in order])


def room_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Capped room counts with median fills taken after the caps."""
    df = listings(spark, base_dir, MEDIAN_COLUMNS)
    fitted = fit_full(df, None, groups=("rooms",))
    exprs = room_columns(fitted)
    order = ["accommodates", "availability_30", "availability_60", "bathrooms", "bedrooms", "beds", "host_listings_count"]
    return df.select("id", *[exprs[c].alias(c) for c in order])


def price_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Filled price, price per person, stay bounds and monthly discount."""
    df = listings(spark, base_dir, ["price", "accommodates", "minimum_nights", "maximum_nights", "monthly_price"])
    med = fit_statistics(df, [("accommodates", "median", median_of("accommodates"))])[("accommodates", "median")]
    price = F.coalesce(extract_number("price"), F.lit(0.0))
    monthly = F.coalesce(clean_currency("monthly_price"), F.lit(30.0) * price)
    return df.select(
        "id",
        price.alias("price"),
        unit_price(price, fill(F.col("accommodates"), med)).alias("price_per_person"),
        (F.col("minimum_nights").cast("double") * price).alias("minimum_price"),
        (F.col("maximum_nights").cast("double") * price).alias("maximum_price"),
        monthly.alias("monthly_price"),
        (F.lit(30.0) * price - monthly).alias("monthly_discount"),
    )


def date_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """Host tenure in days (mean-filled) and first-review timing."""
    df = listings(spark, base_dir, ["host_since", "first_review"])
    fitted = fit_full(df, None, groups=("dates",))
    return df.select(
        "id",
        fill(epoch_days("host_since"), fitted.get("host_since", "mean")).alias("host_since_days"),
        center(epoch_days("first_review"), fitted.get("first_review", "mean")).alias("months_diff_scale"),
        year_month("first_review").alias("first_review_month"),
        months_since("first_review").alias("months_diff"),
    )


def city_enrichment(spark: SparkSession, base_dir: str) -> DataFrame:
    """City statistics joined, filled with listing-weighted means, scaled."""
    df = listings(spark, base_dir, ["city_name", "price", "accommodates"])
    cities = keyed_cities(read_table(spark, base_dir, "cities"))
    fitted = fit_full(df, cities, groups=("city", "rooms"), median_columns=["accommodates"])
    joined = join_cities(df, cities)
    price = F.coalesce(extract_number("price"), F.lit(0.0))
    ppp = unit_price(price, fill(F.col("accommodates"), fitted.get("accommodates", "median")))
    filled = {c: fill(F.col(c), fitted.get(c, "mean")) for c in CITY_MEAN_COLUMNS}
    return joined.select(
        "id",
        "city_key",
        standardize(filled["population_2020"], fitted.get("population_2020", "mean"), fitted.get("population_2020", "sd")).alias("population_2020"),
        filled["population_2010"].alias("population_2010"),
        (filled["population_2020"] - filled["population_2010"]).alias("pop_change"),
        standardize(filled["density"], fitted.get("density", "mean"), fitted.get("density", "sd")).alias("density"),
        standardize("rank_2020", fitted.get("rank_2020", "mean"), fitted.get("rank_2020", "sd"), fill_after=2.0).alias("rank_2020"),
        filled["one_adult_no_kids_living_wage"].alias("one_adult_no_kids_living_wage"),
        filled["two_adults_both_working_no_kids_living_wage"].alias("two_adults_both_working_no_kids_living_wage"),
        wage_comparison(F.col("one_adult_no_kids_living_wage"), ppp).alias("fare_high"),
    )


def amenity_tag_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """24 tag counts, amenity count and normalised length per listing."""
    df = with_tag_tokens(listings(spark, base_dir, ["amenities"]))
    exprs = tag_columns("amenities")
    return df.select("id", *[exprs[c].alias(c) for c in ["amenities_count", "amenities_n", *AMENITY_TAGS]])


def amenity_tag_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every amenity token of every listing with its count.  The count
    groups by (id, tag) on data already partitioned by id."""
    df = listings(spark, base_dir, ["amenities"])
    tokens = df.select("id", F.explode(tag_tokens("amenities")).alias("tag"))
    return tokens.groupBy("id", "tag").agg(F.count(F.lit(1)).cast("int").alias("n"))


def _render_level(col, kind: str):
    c = F.col(col)
    if kind == "bool":
        return F.when(c, "true").when(~c, "false")
    if kind == "num":
        return F.when(c == F.floor(c), F.floor(c).cast("long").cast("string")).otherwise(c.cast("string"))
    return c.cast("string")


def factor_levels(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sorted levels of every categorical feature of the full recipe."""
    raw = ["bed_type", "room_type", "cancellation_policy", "instant_bookable", "host_acceptance_rate",
           "host_response_rate", "host_response_time", "extra_people", "guests_included", "host_is_superhost",
           "host_identity_verified", "property_type", "city_name", *MEDIAN_COLUMNS]
    df = listings(spark, base_dir, raw)
    fitted = fit_full(df, None, groups=("rooms",))
    rooms = room_columns(fitted)
    b = bucket_columns()
    staged = df.select(
        "bed_type", "room_type", "cancellation_policy", "instant_bookable",
        *[b[c].alias(c) for c in ["host_acceptance_rate", "host_response_rate", "host_response_time", "charges_for_extra", "guests_included", "host_is_superhost", "property_type"]],
        F.lower(F.regexp_replace("city_name", r"^\s+|\s+$", "")).alias("city_key"),
        *[rooms[c].alias(c) for c in ["bathrooms", "bedrooms", "beds"]],
    )
    kinds = {
        "bed_type": "text", "room_type": "text", "cancellation_policy": "text", "instant_bookable": "bool",
        "host_acceptance_rate": "text", "host_response_rate": "text", "host_response_time": "text",
        "charges_for_extra": "text", "guests_included": "text", "host_is_superhost": "bool", "property_type": "text",
        "city_key": "text", "bathrooms": "num", "bedrooms": "num", "beds": "num",
    }
    pairs = F.array(*[
        F.struct(
            F.lit(c).alias("column_name"),
            _render_level(c, k).alias("level"),
            (F.col(c).cast("double") if k == "num" else F.lit(None).cast("double")).alias("num_key"),
        )
        for c, k in kinds.items()
    ])
    levels = staged.select(F.inline(pairs)).filter(F.col("level").isNotNull()).distinct()
    w = Window.partitionBy("column_name").orderBy(F.col("num_key").asc_nulls_last(), F.col("level"))
    return levels.select("column_name", "level", F.row_number().over(w).cast("int").alias("level_index"))


def fitted_cleaning_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every median, mean and standard deviation the full recipe learns."""
    df = listings(spark, base_dir, ["city_name", "security_deposit", "host_since", "first_review", "amenities", *MEDIAN_COLUMNS])
    cities = keyed_cities(read_table(spark, base_dir, "cities"))
    fitted = fit_full(df, cities)
    wanted = [(c, "median") for c in MEDIAN_COLUMNS]
    wanted += [("security_deposit", "mean"), ("host_since", "mean"), ("first_review", "mean")]
    wanted += [(c, "mean") for c in CITY_MEAN_COLUMNS]
    wanted += [("population_2020", "sd"), ("density", "sd"), ("rank_2020", "mean"), ("rank_2020", "sd"), ("amenities_n", "mean"), ("amenities_n", "sd")]
    rows = [(c, s, fitted.get(c, s)) for c, s in wanted]
    return spark.createDataFrame(rows, "column_name string, statistic string, value double")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).
# Each states what the job above computes, for tests to compare against.


def _sql_fee(c: str) -> str:
    body = f"regexp_replace(regexp_replace({c}, '[$,]', '', 'g'), '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_full_match({body}, '[+-]?([0-9]+\\.?[0-9]*|\\.[0-9]+)') THEN CAST({body} AS DOUBLE) END"


_SQL_PRICE = "CAST(nullif(replace(regexp_extract(price, '([0-9][0-9,]*(\\.[0-9]+)?)', 1), ',', ''), '') AS DOUBLE)"
_SQL_DEPOSIT = "CAST(nullif(regexp_replace(security_deposit, '[^0-9]', '', 'g'), '') AS DOUBLE) / 100"
_SQL_KEY = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
_SQL_ROOMS = """
rooms AS (
  SELECT id,
    CAST(accommodates AS DOUBLE) AS accommodates,
    CAST(availability_30 AS DOUBLE) AS availability_30,
    CAST(availability_60 AS DOUBLE) AS availability_60,
    CAST(CASE WHEN bathrooms > 10 THEN 10 ELSE bathrooms END AS DOUBLE) AS bathrooms,
    CAST(CASE WHEN bedrooms > 10 THEN 10 ELSE bedrooms END AS DOUBLE) AS bedrooms,
    CAST(CASE WHEN beds > 16 THEN 16 ELSE beds END AS DOUBLE) AS beds,
    CAST(host_listings_count AS DOUBLE) AS host_listings_count
  FROM latest),
med AS (
  SELECT quantile_cont(accommodates, 0.5) AS accommodates, quantile_cont(availability_30, 0.5) AS availability_30,
    quantile_cont(availability_60, 0.5) AS availability_60, quantile_cont(bathrooms, 0.5) AS bathrooms,
    quantile_cont(bedrooms, 0.5) AS bedrooms, quantile_cont(beds, 0.5) AS beds,
    quantile_cont(host_listings_count, 0.5) AS host_listings_count
  FROM rooms),
filled AS (
  SELECT r.id,
    coalesce(r.accommodates, m.accommodates) AS accommodates, coalesce(r.availability_30, m.availability_30) AS availability_30,
    coalesce(r.availability_60, m.availability_60) AS availability_60, coalesce(r.bathrooms, m.bathrooms) AS bathrooms,
    coalesce(r.bedrooms, m.bedrooms) AS bedrooms, coalesce(r.beds, m.beds) AS beds,
    coalesce(r.host_listings_count, m.host_listings_count) AS host_listings_count
  FROM rooms r, med m)"""
_SQL_PRICES = """
prices AS (
  SELECT l.id, coalesce(""" + _SQL_PRICE + """, 0) AS price, f.accommodates,
    l.minimum_nights, l.maximum_nights, """ + _sql_fee("monthly_price") + """ AS monthly_raw
  FROM latest l JOIN filled f USING (id)),
ppp AS (
  SELECT *, CASE WHEN accommodates <> 0 THEN round_even(round_even(price * 100, 0) / accommodates, 0) / 100 END AS price_per_person
  FROM prices)"""

CLEAN_MONEY_COLUMNS_SQL = f"""
WITH {_LATEST}
SELECT id, {_SQL_PRICE} AS price, {_sql_fee('cleaning_fee')} AS cleaning_fee, {_sql_fee('extra_people')} AS extra_people,
  {_sql_fee('weekly_price')} AS weekly_price, {_sql_fee('monthly_price')} AS monthly_price, {_SQL_DEPOSIT} AS security_deposit
FROM latest
"""

CATEGORICAL_BUCKETS_SQL = f"""
WITH {_LATEST}
SELECT id,
  CASE WHEN host_acceptance_rate IS NULL THEN 'MISSING' WHEN host_acceptance_rate = '100%' THEN 'ALL' ELSE 'SOME' END AS host_acceptance_rate,
  CASE WHEN host_response_rate IS NULL THEN 'MISSING' WHEN host_response_rate = '100%' THEN 'ALL' ELSE 'SOME' END AS host_response_rate,
  CASE WHEN host_response_time IS NULL THEN 'MISSING'
       WHEN host_response_time IN ('within an hour', 'within a few hours', 'within a day') THEN 'Quick' ELSE 'Late' END AS host_response_time,
  CASE WHEN {_sql_fee('extra_people')} > 0 THEN 'YES' WHEN {_sql_fee('extra_people')} <= 0 THEN 'NO' END AS charges_for_extra,
  CASE WHEN guests_included > 0 THEN 'YES' WHEN guests_included <= 0 THEN 'NO' END AS guests_included,
  coalesce(host_is_superhost, false) AS host_is_superhost,
  coalesce(host_identity_verified, false) AS host_identity_verified,
  CASE WHEN cancellation_policy = 'super_strict_30' THEN 'strict' ELSE cancellation_policy END AS cancellation_group,
  CASE WHEN coalesce(property_type, 'Apartment') IN ('Apartment', 'Serviced apartment', 'Loft') THEN 'apartment'
       WHEN property_type IN ('Bed & Breakfast', 'Boutique hotel', 'Hostel') THEN 'hotel'
       WHEN property_type IN ('Townhouse', 'Condominium') THEN 'condo'
       WHEN property_type IN ('Bungalow', 'House') THEN 'house' ELSE 'other' END AS property_type
FROM latest
"""

ROOM_FEATURES_SQL = f"""
WITH {_LATEST}, {_SQL_ROOMS}
SELECT id, accommodates, availability_30, availability_60, bathrooms, bedrooms, beds, host_listings_count FROM filled
"""

PRICE_FEATURES_SQL = f"""
WITH {_LATEST}, {_SQL_ROOMS}, {_SQL_PRICES}
SELECT id, price, price_per_person,
  CAST(minimum_nights AS DOUBLE) * price AS minimum_price,
  CAST(maximum_nights AS DOUBLE) * price AS maximum_price,
  coalesce(monthly_raw, 30 * price) AS monthly_price,
  30 * price - coalesce(monthly_raw, 30 * price) AS monthly_discount
FROM ppp
"""

DATE_FEATURES_SQL = f"""
WITH {_LATEST},
days AS (
  SELECT id, CAST(date_diff('day', DATE '1970-01-01', host_since) AS DOUBLE) AS hs,
    CAST(date_diff('day', DATE '1970-01-01', first_review) AS DOUBLE) AS fr, first_review
  FROM latest),
m AS (SELECT avg(hs) AS hs, avg(fr) AS fr FROM days)
SELECT d.id, coalesce(d.hs, m.hs) AS host_since_days, d.fr - m.fr AS months_diff_scale,
  strftime(d.first_review, '%Y-%m') AS first_review_month,
  CAST(12 * (2023 - year(d.first_review)) + (4 - month(d.first_review)) AS INTEGER) AS months_diff
FROM days d, m
"""

CITY_ENRICHMENT_SQL = f"""
WITH {_LATEST}, {_SQL_ROOMS}, {_SQL_PRICES},
c AS (SELECT {_SQL_KEY.format(c='city')} AS city_key, * FROM cities),
j AS (
  SELECT p.id, {_SQL_KEY.format(c='l.city_name')} AS city_key, p.price_per_person,
    c.rank_2020, c.population_2020, c.population_2010, c.density,
    c.one_adult_no_kids_living_wage AS w1, c.two_adults_both_working_no_kids_living_wage AS w2
  FROM latest l JOIN ppp p USING (id) LEFT JOIN c ON {_SQL_KEY.format(c='l.city_name')} = c.city_key),
m AS (
  SELECT avg(population_2010) AS p10, avg(population_2020) AS p20, avg(density) AS d, avg(w1) AS w1, avg(w2) AS w2,
    avg(rank_2020) AS r, stddev_samp(rank_2020) AS rs
  FROM j),
f AS (
  SELECT j.*, coalesce(j.population_2020, m.p20) AS fp20, coalesce(j.population_2010, m.p10) AS fp10,
    coalesce(j.density, m.d) AS fd, coalesce(j.w1, m.w1) AS fw1, coalesce(j.w2, m.w2) AS fw2, m.r, m.rs
  FROM j, m),
s AS (SELECT avg(fp20) AS mp, stddev_samp(fp20) AS sp, avg(fd) AS md, stddev_samp(fd) AS sd FROM f)
SELECT id, city_key, (fp20 - mp) / sp AS population_2020, fp10 AS population_2010, fp20 - fp10 AS pop_change,
  (fd - md) / sd AS density, coalesce((rank_2020 - r) / rs, 2) AS rank_2020,
  fw1 AS one_adult_no_kids_living_wage, fw2 AS two_adults_both_working_no_kids_living_wage,
  CASE WHEN w1 IS NULL OR price_per_person IS NULL THEN 'Missing' WHEN w1 > price_per_person THEN 'High' ELSE 'Low' END AS fare_high
FROM f, s
"""

_SQL_TAGS = """
norm AS (
  SELECT id, amenities,
    lower(regexp_replace(regexp_replace(amenities, '[ \\-_{}()]', '', 'g'), '[^\\p{L}\\p{Nd}]', ' ', 'g')) AS norm
  FROM latest),
toks AS (
  SELECT id, amenities, norm,
    CASE WHEN norm = '' THEN []
         WHEN suffix(norm, ' ') THEN list_slice(string_split(norm, ' '), 1, len(string_split(norm, ' ')) - 1)
         ELSE string_split(norm, ' ') END AS tokens
  FROM norm)"""

AMENITY_TAG_FEATURES_SQL = f"""
WITH {_LATEST}, {_SQL_TAGS}
SELECT id,
  CAST(CASE WHEN amenities = '{{}}' THEN 0 ELSE length(amenities) - length(replace(amenities, ',', '')) + 1 END AS INTEGER) AS amenities_count,
  CAST(length(norm) AS INTEGER) AS amenities_n,
  {", ".join(f"CAST(coalesce(len(list_filter(tokens, lambda t: t = '{'' if t == 'V1' else t}')), 0) AS INTEGER) AS {t}" for t in AMENITY_TAGS)}
FROM toks
"""

AMENITY_TAG_COUNTS_SQL = f"""
WITH {_LATEST}, {_SQL_TAGS},
flat AS (SELECT id, unnest(tokens) AS tag FROM toks)
SELECT id, tag, CAST(count(*) AS INTEGER) AS n FROM flat GROUP BY id, tag
"""

FACTOR_LEVELS_SQL = f"""
WITH {_LATEST}, {_SQL_ROOMS}, b AS ({CATEGORICAL_BUCKETS_SQL.replace('WITH ' + _LATEST, '')}),
vals AS (
  SELECT 'bed_type' AS column_name, bed_type AS level, NULL::DOUBLE AS num FROM latest
  UNION ALL SELECT 'room_type', room_type, NULL FROM latest
  UNION ALL SELECT 'cancellation_policy', cancellation_policy, NULL FROM latest
  UNION ALL SELECT 'instant_bookable', CAST(instant_bookable AS VARCHAR), NULL FROM latest
  UNION ALL SELECT 'host_acceptance_rate', host_acceptance_rate, NULL FROM b
  UNION ALL SELECT 'host_response_rate', host_response_rate, NULL FROM b
  UNION ALL SELECT 'host_response_time', host_response_time, NULL FROM b
  UNION ALL SELECT 'charges_for_extra', charges_for_extra, NULL FROM b
  UNION ALL SELECT 'guests_included', guests_included, NULL FROM b
  UNION ALL SELECT 'host_is_superhost', CAST(host_is_superhost AS VARCHAR), NULL FROM b
  UNION ALL SELECT 'property_type', property_type, NULL FROM b
  UNION ALL SELECT 'city_key', {_SQL_KEY.format(c='city_name')}, NULL FROM latest
  UNION ALL SELECT 'bathrooms', NULL, bathrooms FROM filled
  UNION ALL SELECT 'bedrooms', NULL, bedrooms FROM filled
  UNION ALL SELECT 'beds', NULL, beds FROM filled),
lv AS (
  SELECT DISTINCT column_name,
    coalesce(level, CASE WHEN num = floor(num) THEN CAST(CAST(num AS BIGINT) AS VARCHAR) ELSE CAST(num AS VARCHAR) END) AS level, num
  FROM vals WHERE level IS NOT NULL OR num IS NOT NULL)
SELECT column_name, level, CAST(row_number() OVER (PARTITION BY column_name ORDER BY num, level) AS INTEGER) AS level_index FROM lv
"""

FITTED_CLEANING_STATISTICS_SQL = f"""
WITH {_LATEST}, {_SQL_ROOMS}, {_SQL_TAGS},
c AS (SELECT {_SQL_KEY.format(c='city')} AS city_key, * FROM cities),
j AS (SELECT c.* FROM latest l LEFT JOIN c ON {_SQL_KEY.format(c='l.city_name')} = c.city_key),
m AS (SELECT avg(population_2020) AS p20, avg(density) AS d FROM j),
f AS (SELECT coalesce(population_2020, m.p20) AS fp20, coalesce(density, m.d) AS fd FROM j, m)
SELECT 'accommodates' AS column_name, 'median' AS statistic, accommodates AS value FROM med
UNION ALL SELECT 'availability_30', 'median', availability_30 FROM med
UNION ALL SELECT 'availability_60', 'median', availability_60 FROM med
UNION ALL SELECT 'host_listings_count', 'median', host_listings_count FROM med
UNION ALL SELECT 'bathrooms', 'median', bathrooms FROM med
UNION ALL SELECT 'bedrooms', 'median', bedrooms FROM med
UNION ALL SELECT 'beds', 'median', beds FROM med
UNION ALL SELECT 'security_deposit', 'mean', avg({_SQL_DEPOSIT}) FROM latest
UNION ALL SELECT 'host_since', 'mean', avg(date_diff('day', DATE '1970-01-01', host_since)) FROM latest
UNION ALL SELECT 'first_review', 'mean', avg(date_diff('day', DATE '1970-01-01', first_review)) FROM latest
UNION ALL SELECT 'population_2010', 'mean', avg(population_2010) FROM j
UNION ALL SELECT 'population_2020', 'mean', avg(population_2020) FROM j
UNION ALL SELECT 'density', 'mean', avg(density) FROM j
UNION ALL SELECT 'one_adult_no_kids_living_wage', 'mean', avg(one_adult_no_kids_living_wage) FROM j
UNION ALL SELECT 'two_adults_both_working_no_kids_living_wage', 'mean', avg(two_adults_both_working_no_kids_living_wage) FROM j
UNION ALL SELECT 'population_2020', 'sd', stddev_samp(fp20) FROM f
UNION ALL SELECT 'density', 'sd', stddev_samp(fd) FROM f
UNION ALL SELECT 'rank_2020', 'mean', avg(rank_2020) FROM j
UNION ALL SELECT 'rank_2020', 'sd', stddev_samp(rank_2020) FROM j
UNION ALL SELECT 'amenities_n', 'mean', avg(length(norm)) FROM norm
UNION ALL SELECT 'amenities_n', 'sd', stddev_samp(length(norm)) FROM norm
"""
