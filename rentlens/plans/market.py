"""Market reports: how prices move, compare and relate to wages, and how
ratings differ with the size of the host; and the check that keeps impossible
snapshots out of all of them.

Cities are named by ``place_key``. Medians are exact; where a row needs the
median of its peers, prices are counted per group first, so a group costs its
distinct prices and not its listings.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rentlens.functions.money import extract_number
from rentlens.functions.numeric import text_length, unit_price
from rentlens.operators.impute import fill, fit_statistics, median_of
from rentlens.plans.cleaning import PRICE_FEATURES_SQL
from rentlens.session import work_path
from rentlens.sources.schemas import LABEL
from rentlens.sources.tables import LATEST_LISTINGS_SQL as _LATEST
from rentlens.sources.tables import listings, read_table


def place_key(col: str) -> Column:
    """A city name without outer spaces, in lower case."""
    return F.lower(F.trim(F.col(col)))


def description_length(spark: SparkSession, base_dir: str) -> DataFrame:
    """Characters in each listing's description as stored, 0 without one."""
    return listings(spark, base_dir, ["description"]).select("id", text_length("description", 0).alias("desc_n"))


def listing_price_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city, how nightly prices changed from the first to the newest
    snapshot of the listings that were scraped at least twice."""
    at = F.col("last_scraped")
    ends = read_table(spark, base_dir, "listings").groupBy("id").agg(
        F.min(at).alias("first"), F.max(at).alias("newest"), F.min_by("price", at).alias("old"),
        F.max_by(F.struct("price", "city_name"), at).alias("new"))
    drift = ends.where("first < newest").select(
        F.lower(F.trim("new.city_name")).alias("city_key"), extract_number("old").alias("old"), extract_number("new.price").alias("new"))
    change = F.col("new") - F.col("old")
    return drift.withColumn("change", change).groupBy("city_key").agg(
        F.count("*").alias("rescraped"), F.count("change").alias("compared"),
        F.avg(F.when(F.col("change").isNotNull(), F.col("old"))).alias("mean_first_price"), F.avg("change").alias("mean_change"),
        F.median("change").alias("median_change"), F.count_if(F.col("change") > 0).alias("raised"), F.count_if(F.col("change") < 0).alias("lowered"))


def host_band_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listings and their share of perfect ratings by how many listings the
    host has."""
    n = F.col("host_listings_count")
    band = (F.when(n < 1, "0").when(n < 2, "1").when(n < 6, "2-5").when(n < 21, "6-20").when(n < 101, "21-100")
            .when(n.isNotNull(), "101+"))
    return listings(spark, base_dir, ["host_listings_count", LABEL]).groupBy(band.alias("band")).agg(
        F.count("*").alias("listings"), F.count_if(F.col(LABEL).isin("YES", "NO")).alias("labelled"),
        F.count_if(F.col(LABEL) == "YES").alias("yes_rows"),
    ).withColumn("yes_share", F.try_divide("yes_rows", "labelled"))


def comparable_price_gap(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each listing's nightly price against the median of the others with its
    city, room type and number of guests."""
    group = ["city_key", "room_type", "accommodates"]
    priced = listings(spark, base_dir, ["price", "city_name", "room_type", "accommodates"]).select(
        "id", extract_number("price").alias("price"), place_key("city_name").alias("city_key"), "room_type", "accommodates").dropna()
    peers = Window.partitionBy(*group)
    steps = priced.groupBy(*group, "price").agg(F.count("*").alias("n")).select(
        *group, "price", F.sum("n").over(peers.orderBy("price")).alias("place"), F.sum("n").over(peers).alias("total"))
    # Without the price at ``place``, those behind it move up by one.
    lower, upper = F.floor(F.col("total") / 2), F.floor((F.col("total") + 1) / 2)
    nth = lambda k: F.min(F.when(F.col("place") >= k, F.col("price"))).over(peers)
    without_own = lambda k: F.when(k < F.col("place"), nth(k)).otherwise(nth(k + 1))
    medians = steps.select(*group, "price", (F.col("total") - 1).alias("comparables"),
                           F.when(F.col("total") > 1, (without_own(lower) + without_own(upper)) / 2).alias("median_price"))
    return priced.join(medians, [*group, "price"]).select(
        "id", "price", "comparables", "median_price", (F.col("price") - F.col("median_price")).alias("price_gap"))


def city_affordability(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per city of the dimension, the median nightly price per person in hours
    of the local living wage, beside the share of perfect ratings."""
    df = listings(spark, base_dir, ["price", "accommodates", "city_name", LABEL])
    guests = fit_statistics(df, [("accommodates", "median", median_of("accommodates"))])[("accommodates", "median")]
    rated = F.count_if(F.col(LABEL).isin("YES", "NO"))
    per_person = unit_price(extract_number("price"), fill(F.col("accommodates"), guests))
    found = df.withColumn("per_person", per_person).groupBy(place_key("city_name").alias("city_key")).agg(
        F.count("*").alias("listings"), F.count("per_person").alias("priced"), F.median("per_person").alias("median_price_per_person"),
        F.try_divide(F.count_if(F.col(LABEL) == "YES"), rated).alias("yes_share"))
    cities = read_table(spark, base_dir, "cities").select("city", place_key("city").alias("city_key"), "one_adult_no_kids_living_wage")
    return cities.join(found, "city_key", "left").select(
        "city", F.coalesce("listings", F.lit(0)).alias("listings"), F.coalesce("priced", F.lit(0)).alias("priced"), "median_price_per_person",
        F.try_divide("median_price_per_person", "one_adult_no_kids_living_wage").alias("hours_per_night"), "yes_share")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB, tables registered as views under their names).

_SQL_PRICE = "CAST(nullif(replace(regexp_extract(price, '([0-9][0-9,]*(\\.[0-9]+)?)', 1), ',', ''), '') AS DOUBLE)"

DESCRIPTION_LENGTH_SQL = f"WITH {_LATEST}\nSELECT id, CAST(coalesce(length(description), 0) AS INTEGER) AS desc_n FROM latest"

LISTING_PRICE_DRIFT_SQL = f"""
WITH snapshots AS (SELECT DISTINCT id, last_scraped, {_SQL_PRICE} AS price, lower(trim(city_name)) AS city_key FROM listings),
ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY last_scraped) AS up,
    row_number() OVER (PARTITION BY id ORDER BY last_scraped DESC) AS down FROM snapshots),
pairs AS (
  SELECT n.city_key, o.price AS old, n.price - o.price AS change
  FROM ranked n JOIN ranked o ON n.id = o.id AND n.down = 1 AND o.up = 1 AND n.last_scraped > o.last_scraped)
SELECT city_key, count(*) AS rescraped, count(change) AS compared, avg(old) FILTER (WHERE change IS NOT NULL) AS mean_first_price,
  avg(change) AS mean_change, median(change) AS median_change, count(*) FILTER (WHERE change > 0) AS raised,
  count(*) FILTER (WHERE change < 0) AS lowered
FROM pairs GROUP BY city_key
"""

HOST_BAND_PROFILE_SQL = f"""
WITH {_LATEST}
SELECT CASE WHEN host_listings_count < 1 THEN '0' WHEN host_listings_count < 2 THEN '1' WHEN host_listings_count < 6 THEN '2-5'
    WHEN host_listings_count < 21 THEN '6-20' WHEN host_listings_count < 101 THEN '21-100'
    WHEN host_listings_count IS NOT NULL THEN '101+' END AS band,
  count(*) AS listings, count(*) FILTER (WHERE perfect_rating_score IN ('YES', 'NO')) AS labelled,
  count(*) FILTER (WHERE perfect_rating_score = 'YES') AS yes_rows, yes_rows / nullif(labelled, 0) AS yes_share
FROM latest GROUP BY 1
"""

COMPARABLE_PRICE_GAP_SQL = f"""
WITH {_LATEST},
p AS (SELECT id, {_SQL_PRICE} AS price, lower(trim(city_name)) AS city_key, room_type, accommodates FROM latest)
SELECT a.id, a.price, count(b.id) AS comparables, median(b.price) AS median_price, a.price - median(b.price) AS price_gap
FROM p a LEFT JOIN p b ON a.city_key = b.city_key AND a.room_type = b.room_type AND a.accommodates = b.accommodates
  AND a.id <> b.id AND b.price IS NOT NULL
WHERE a.price IS NOT NULL AND a.city_key IS NOT NULL AND a.room_type IS NOT NULL AND a.accommodates IS NOT NULL
GROUP BY a.id, a.price
"""

CITY_AFFORDABILITY_SQL = f"""
WITH {_LATEST}, features AS ({PRICE_FEATURES_SQL}),
l AS (
  SELECT lower(trim(city_name)) AS city_key, perfect_rating_score AS label,
    CASE WHEN {_SQL_PRICE.replace('price,', 'latest.price,', 1)} IS NOT NULL THEN price_per_person END AS per_person
  FROM latest JOIN features USING (id))
SELECT c.city, count(l.city_key) AS listings, count(per_person) AS priced, median(per_person) AS median_price_per_person,
  median(per_person) / nullif(any_value(c.one_adult_no_kids_living_wage), 0) AS hours_per_night,
  count(*) FILTER (WHERE label = 'YES') / nullif(count(*) FILTER (WHERE label IN ('YES', 'NO')), 0) AS yes_share
FROM cities c LEFT JOIN l ON lower(trim(c.city)) = l.city_key GROUP BY c.city
"""


# Facts that no listing can have, by the name of the rule that they break. Days end
# at midnight UTC, as stored, whatever the session's time zone.
IMPOSSIBLE = {
    "nights": "minimum_nights > maximum_nights",
    "availability": "availability_30 > availability_60",
    "review": "first_review < host_since",
    "future": "datediff(greatest(host_since, first_review), date '1970-01-01') > floor(unix_micros(last_scraped) / 86400000000)",
}

QUARANTINE_LISTINGS_SQL = """
WITH snapshots AS (SELECT DISTINCT * FROM listings)
SELECT id, last_scraped, 'nights' AS rule FROM snapshots WHERE minimum_nights > maximum_nights
UNION ALL SELECT id, last_scraped, 'availability' FROM snapshots WHERE availability_30 > availability_60
UNION ALL SELECT id, last_scraped, 'review' FROM snapshots WHERE first_review < host_since
UNION ALL SELECT id, last_scraped, 'future' FROM snapshots
WHERE host_since > CAST(last_scraped AS DATE) OR first_review > CAST(last_scraped AS DATE)
"""


def quarantine_listings(spark: SparkSession, base_dir: str, out_path: str | None = None) -> DataFrame:
    """Check every landed snapshot for impossible facts. One pass writes sound
    snapshots to ``verdict=passed`` and the others, with their broken ``rules``,
    to ``verdict=quarantined``; ``report`` counts both and each rule. Returns a
    row for each snapshot and rule that it breaks."""
    rules = F.array_compact(F.array(*[F.when(F.expr(broken), name) for name, broken in IMPOSSIBLE.items()]))
    snapshots = read_table(spark, base_dir, "listings").dropDuplicates(["id", "last_scraped"]).withColumn("rules", rules)
    checked = snapshots.withColumn("verdict", F.when(F.size("rules") == 0, "passed").otherwise("quarantined"))
    path = out_path or work_path(spark, "quarantine", unique=True)
    checked.write.partitionBy("verdict").parquet(f"{path}/snapshots")
    written = spark.read.schema(checked.schema).parquet(f"{path}/snapshots")
    counted = written.select(F.explode(F.concat(F.array("verdict"), "rules")).alias("outcome"))
    counted.groupBy("outcome").agg(F.count("*").alias("snapshots")).write.parquet(f"{path}/report")
    return written.select("id", "last_scraped", F.explode("rules").alias("rule"))
