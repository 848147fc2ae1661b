"""The four cleaning recipes.

Every recipe is split the same way:

* a per-row stage (parsing, bucketing, caps, tags, the city join) that is a
  pure projection plus one broadcast join;
* ``fit_*``: one aggregation pass that learns fills and scales (medians,
  means, standard deviations) as plain numbers;
* ``apply_*``: a projection that uses those numbers as literals.

Fitting on one table and applying to another (labelled listings to scoring
listings, training rows to validation rows) therefore never refits.
"""

from __future__ import annotations

import json
import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.categorical import (
    POLICY_MERGE,
    cap_upper,
    merge_levels,
    positive_flag,
    property_group,
    rate_bucket,
    response_bucket,
    wage_comparison,
)
from rentlens.functions.money import clean_cents, clean_currency, extract_number
from rentlens.functions.numeric import epoch_days, months_since, text_length, unit_price, year_month
from rentlens.functions.text import count_tags, count_token, normalize_tags, split_tags
from rentlens.operators.impute import center, fill, fit_statistics, mean_of, median_of, sd_of, standardize
from rentlens.operators.relational import checked_broadcast, exclude_matching, fold_key, require_unique

# The 24 amenity tag columns kept as features; V1 counts empty tokens.
AMENITY_TAGS = [
    "wifi", "wirelessinternet", "washer", "tv", "shampoo", "petsallowed", "lockonbedroomdoor",
    "laptopfriendlyworkspace", "kidfriendly", "internet", "iron", "indoorfireplace", "hangers", "hairdryer",
    "freeparkingonpremises", "firstaidkit", "fireextinguisher", "dryer", "cabletv", "en",
    "carbonmonoxidedetector", "breakfast", "airconditioning", "V1",
]

# Room count caps.
ROOM_CAPS = {"bathrooms": 10, "bedrooms": 10, "beds": 16}

# Columns filled with their median by the full recipe (after the caps).
MEDIAN_COLUMNS = ["accommodates", "availability_30", "availability_60", "host_listings_count", "bathrooms", "bedrooms", "beds"]

# City statistics filled with their mean over listing rows after the join.
CITY_MEAN_COLUMNS = ["population_2010", "population_2020", "density", "one_adult_no_kids_living_wage", "two_adults_both_working_no_kids_living_wage"]

CITY_COLUMNS = ["rank_2020", *CITY_MEAN_COLUMNS]

# Countries whose listings the basic and linear recipes leave out.
EXCLUDED_COUNTRIES = ["UY", "MX"]

# Feature lists of the models.
CORE_FEATURES = [
    "availability_30", "bed_type", "cancellation_policy", "cleaning_fee", "guests_included", "host_is_superhost",
    "host_listings_count", "host_response_time", "instant_bookable", "is_location_exact",
    "require_guest_phone_verification", "require_guest_profile_picture", "room_type", "security_deposit",
    "charges_for_extra", "host_acceptance_rate",
]
BASIC_FEATURES = [
    "accommodates", "availability_30", "availability_60", "bed_type", "cancellation_policy", "city_name", "cleaning_fee",
    "guests_included", "host_identity_verified", "host_is_superhost", "host_listings_count", "host_response_time",
    "instant_bookable", "is_location_exact", "price", "require_guest_phone_verification",
    "require_guest_profile_picture", "requires_license", "room_type", "security_deposit", "charges_for_extra",
    "host_acceptance", "property_category",
]
LASSO_FEATURES = [*CORE_FEATURES, "accommodates", "amenities_n", "price_per_person", "property_type"]
FORMULA_1 = [*CORE_FEATURES, "price_per_person", "city_name", "host_identity_verified", "requires_license", "property_category"]
FORMULA_2 = [*CORE_FEATURES, "amenities_n", "price_per_person", "city_name", "property_category", "bathrooms", "bedrooms", "beds"]
NEURAL_NET_FEATURES = [*CORE_FEATURES, "amenities_n", "price_per_person", "city_name", "property_type", "bathrooms", "bedrooms", "beds"]
SVM_FEATURES = ["amenities_n", "price_per_person", "availability_30", "host_is_superhost", "property_type"]
FOREST_FEATURES = [
    *CORE_FEATURES, *AMENITY_TAGS, "first_review", "city_name", "property_type", "price_per_person", "extra_people",
    "availability_60", "accommodates", "amenities_n", "bathrooms", "bedrooms", "beds", "host_since", "minimum_price",
    "requires_license", "minimum_nights", "maximum_nights", "desc_score", "density", "population_2020",
    "one_adult_no_kids_living_wage", "two_adults_both_working_no_kids_living_wage", "rank_2020", "months_diff_scale",
]

# Factor columns of each recipe (levels are fitted, the rest is numeric).
BASIC_FACTORS = [
    "bed_type", "cancellation_policy", "city_name", "guests_included", "host_identity_verified", "host_is_superhost",
    "host_response_time", "instant_bookable", "is_location_exact", "require_guest_phone_verification",
    "require_guest_profile_picture", "requires_license", "room_type", "charges_for_extra", "host_acceptance",
    "property_category",
]


@dataclass
class FittedRecipe:
    """Numbers learnt by a recipe's fit, keyed ``column:statistic``."""

    name: str
    stats: dict[str, float | None] = field(default_factory=dict)
    terms: list[str] = field(default_factory=list)
    positive_words: list[str] = field(default_factory=list)
    negative_words: list[str] = field(default_factory=list)

    def get(self, column: str, statistic: str) -> float | None:
        return self.stats.get(f"{column}:{statistic}")

    def to_json(self) -> str:
        return json.dumps(self.__dict__, sort_keys=True)

    @classmethod
    def from_json(cls, text: str) -> "FittedRecipe":
        return cls(**json.loads(text))


def _put(fitted: FittedRecipe, values: dict[tuple[str, str], float | None]) -> None:
    for (c, s), v in values.items():
        fitted.stats[f"{c}:{s}"] = v


# ----------------------------------------------------------------- cities


def keyed_cities(cities: DataFrame) -> DataFrame:
    """The city dimension with ``city_key`` (outer white space removed, lower
    case).  Fails when two rows share a key."""
    keyed = cities.withColumn("city_key", fold_key("city"))
    require_unique(keyed, "city_key", "cities")
    return keyed.select("city_key", *[c for c in cities.columns])


def join_cities(df: DataFrame, cities_keyed: DataFrame) -> DataFrame:
    """Left join of listings to city statistics on the folded city name.
    The dimension is broadcast after its size check."""
    side = checked_broadcast(cities_keyed.select("city_key", *CITY_COLUMNS))
    keyed = df.withColumn("city_key", fold_key("city_name"))
    return keyed.join(side, "city_key", "left")


# ----------------------------------------------------- per-row full stage


def money_columns() -> dict[str, Column]:
    """The three money rules: first number for price, strip-and-read for
    fees and long-stay prices, digits over 100 for the deposit."""
    return {
        "price": extract_number("price"),
        "cleaning_fee": clean_currency("cleaning_fee"),
        "extra_people": clean_currency("extra_people"),
        "weekly_price": clean_currency("weekly_price"),
        "monthly_price": clean_currency("monthly_price"),
        "security_deposit": clean_cents("security_deposit"),
    }


def bucket_columns() -> dict[str, Column]:
    """Bucketed host, fee, policy and property categories of the full recipe."""
    return {
        "host_acceptance_rate": rate_bucket("host_acceptance_rate"),
        "host_response_rate": rate_bucket("host_response_rate"),
        "host_response_time": response_bucket("host_response_time"),
        "charges_for_extra": positive_flag(clean_currency("extra_people")),
        "guests_included": positive_flag("guests_included"),
        "host_is_superhost": F.coalesce(F.col("host_is_superhost"), F.lit(False)),
        "host_identity_verified": F.coalesce(F.col("host_identity_verified"), F.lit(False)),
        "cancellation_group": merge_levels("cancellation_policy", POLICY_MERGE),
        "property_type": property_group(F.coalesce(F.col("property_type"), F.lit("Apartment"))),
    }


def capped_rooms() -> dict[str, Column]:
    return {c: cap_upper(F.col(c).cast("double"), float(v)) for c, v in ROOM_CAPS.items()}


TAG_NORM, TAG_TOKENS = "_tag_norm", "_tag_tokens"


def with_tag_tokens(df: DataFrame, amenities: str = "amenities") -> DataFrame:
    """Add the normalised amenity text and its tokens once per row, so the
    24 tag counts read one array instead of re-running the regexes."""
    return df.withColumn(TAG_NORM, normalize_tags(F.col(amenities))).withColumn(TAG_TOKENS, split_tags(F.col(TAG_NORM)))


def tag_columns(amenities: str = "amenities") -> dict[str, Column]:
    """24 tag counts, amenity count and normalised length, over the columns
    added by ``with_tag_tokens``."""
    tokens = F.col(TAG_TOKENS)
    out = {"amenities_count": count_tags(amenities), "amenities_n": F.length(F.col(TAG_NORM)).cast("int")}
    for tag in AMENITY_TAGS:
        out[tag] = count_token(tokens, "" if tag == "V1" else tag)
    return out


# ---------------------------------------------------------------- fitting


def fit_rooms(rows: DataFrame, fitted: FittedRecipe, columns=MEDIAN_COLUMNS) -> None:
    """Medians of room and host counts, taken after the caps."""
    capped = rows.select(*[(cap_upper(F.col(c).cast("double"), float(ROOM_CAPS[c])) if c in ROOM_CAPS else F.col(c).cast("double")).alias(c) for c in columns])
    _put(fitted, fit_statistics(capped, [(c, "median", median_of(c)) for c in columns]))


def fit_full(rows: DataFrame, cities_keyed: DataFrame | None, groups=("rooms", "money", "dates", "city", "amenities"), median_columns=MEDIAN_COLUMNS) -> FittedRecipe:
    """Learn every fill and scale of the full recipe in one pass over the
    listings (joined to cities when the city group is wanted)."""
    fitted = FittedRecipe("full")
    base = rows
    specs: list[tuple[str, str, Column]] = []
    if "city" in groups:
        base = join_cities(base, cities_keyed)
    if "rooms" in groups:
        for c in median_columns:
            x = cap_upper(F.col(c).cast("double"), float(ROOM_CAPS[c])) if c in ROOM_CAPS else F.col(c).cast("double")
            specs.append((c, "median", median_of(x)))
    if "money" in groups:
        specs.append(("security_deposit", "mean", mean_of(clean_cents("security_deposit"))))
    if "dates" in groups:
        specs.append(("host_since", "mean", mean_of(epoch_days("host_since"))))
        specs.append(("first_review", "mean", mean_of(epoch_days("first_review"))))
    if "city" in groups:
        for c in CITY_MEAN_COLUMNS:
            specs.append((c, "mean", mean_of(c)))
        for c in ("population_2020", "density"):
            specs.append((c, "sd_raw", sd_of(c)))
            specs.append((c, "n_values", F.count(c).cast("double")))
        specs.append(("rank_2020", "mean", mean_of("rank_2020")))
        specs.append(("rank_2020", "sd", sd_of("rank_2020")))
        specs.append(("_rows", "n", F.count(F.lit(1)).cast("double")))
    if "amenities" in groups:
        n = F.length(normalize_tags(F.col("amenities")))
        specs.append(("amenities_n", "mean", mean_of(n)))
        specs.append(("amenities_n", "sd", sd_of(n)))
    _put(fitted, fit_statistics(base, specs))
    if "city" in groups:
        # Filling with the mean adds zero deviations, so the sample deviation
        # of the filled column follows from the raw one and the two counts.
        total = fitted.get("_rows", "n") or 0.0
        for c in ("population_2020", "density"):
            sd, n = fitted.get(c, "sd_raw"), fitted.get(c, "n_values") or 0.0
            fitted.stats[f"{c}:sd"] = None if sd is None or total < 2 else sd * math.sqrt((n - 1.0) / (total - 1.0))
    return fitted


def fit_description_sentiment(rows: DataFrame, stop_words: list[str], lexicon: DataFrame, fitted: FittedRecipe, max_terms: int = 500) -> None:
    """Top description terms and the polarity words among them."""
    from rentlens.operators.text import build_dictionary, dictionary_words, tokenize_text, top_term_list

    tokens = tokenize_text(rows.select("id", "description"), "description", stop_words)
    fitted.terms = top_term_list(tokens, max_terms=max_terms)
    polarity = build_dictionary(lexicon, "polarity")
    fitted.positive_words = dictionary_words(polarity, "positive", fitted.terms)
    fitted.negative_words = dictionary_words(polarity, "negative", fitted.terms)


# --------------------------------------------------------------- applying


def room_columns(fitted: FittedRecipe) -> dict[str, Column]:
    out = {}
    for c in MEDIAN_COLUMNS:
        x = cap_upper(F.col(c).cast("double"), float(ROOM_CAPS[c])) if c in ROOM_CAPS else F.col(c).cast("double")
        out[c] = fill(x, fitted.get(c, "median"))
    return out


def apply_full(df: DataFrame, fitted: FittedRecipe, cities_keyed: DataFrame | None = None, with_text: bool = False, stop_words: list[str] | None = None) -> DataFrame:
    """Every cleaned column of the full recipe, one row per input row.

    Layers follow the recipe's order of dependence: parse and bucket, fill
    rooms, then prices from filled counts, then city fills and scales.
    """
    parsed = df.withColumns({
        "_price": extract_number("price"),
        "_monthly": clean_currency("monthly_price"),
        "_extra": clean_currency("extra_people"),
        "_deposit": clean_cents("security_deposit"),
        "_fee": clean_currency("cleaning_fee"),
    })
    if cities_keyed is not None:
        parsed = join_cities(parsed, cities_keyed)
    parsed = with_tag_tokens(parsed)
    buckets = bucket_columns()
    rooms = room_columns(fitted)
    layer1 = parsed.withColumns({
        **{k: v for k, v in buckets.items()},
        **rooms,
        **tag_columns("amenities"),
        "price": F.coalesce(F.col("_price"), F.lit(0.0)),
        "extra_people": F.col("_extra"),
        "cleaning_fee": F.coalesce(F.col("_fee"), F.lit(0.0)),
        "security_deposit": fill(F.col("_deposit"), fitted.get("security_deposit", "mean")),
        "host_since": fill(epoch_days("host_since"), fitted.get("host_since", "mean")),
        "months_diff_scale": center(epoch_days("first_review"), fitted.get("first_review", "mean")),
        "first_review_month": year_month("first_review"),
        "months_diff": months_since("first_review"),
        "first_review_days": epoch_days("first_review"),
        "first_review": epoch_days("first_review"),
    })
    layer2 = layer1.withColumns({
        "price_per_person": unit_price(F.col("price"), F.col("accommodates")),
        "minimum_price": F.col("minimum_nights").cast("double") * F.col("price"),
        "maximum_price": F.col("maximum_nights").cast("double") * F.col("price"),
        "monthly_price": F.coalesce(F.col("_monthly"), F.lit(30.0) * F.col("price")),
        "amenities_n_raw": F.col("amenities_n"),
        "amenities_n": standardize(F.col("amenities_n"), fitted.get("amenities_n", "mean"), fitted.get("amenities_n", "sd")),
    })
    layer2 = layer2.withColumn("monthly_discount", F.lit(30.0) * F.col("price") - F.col("monthly_price"))
    if cities_keyed is not None:
        filled = {c: fill(F.col(c), fitted.get(c, "mean")) for c in CITY_MEAN_COLUMNS}
        layer3 = layer2.withColumns({
            "fare_high": wage_comparison(F.col("one_adult_no_kids_living_wage"), F.col("price_per_person")),
            **filled,
        })
        layer3 = layer3.withColumns({
            "pop_change": F.col("population_2020") - F.col("population_2010"),
        })
        layer3 = layer3.withColumns({
            "population_2020": standardize("population_2020", fitted.get("population_2020", "mean"), fitted.get("population_2020", "sd")),
            "density": standardize("density", fitted.get("density", "mean"), fitted.get("density", "sd")),
            "rank_2020": standardize("rank_2020", fitted.get("rank_2020", "mean"), fitted.get("rank_2020", "sd"), fill_after=2.0),
        })
    else:
        layer3 = layer2
    if with_text:
        from rentlens.operators.text import count_in, tokenize_text

        layer3 = tokenize_text(layer3, "description", stop_words or [], out="_desc_tokens")
        layer3 = layer3.withColumns({
            "positive_desc": count_in(F.col("_desc_tokens"), fitted.positive_words),
            "negative_desc": count_in(F.col("_desc_tokens"), fitted.negative_words),
        }).withColumn("desc_score", F.col("positive_desc") - F.col("negative_desc"))
        layer3 = layer3.drop("_desc_tokens")
    return layer3.drop("_price", "_monthly", "_extra", "_deposit", "_fee", TAG_NORM, TAG_TOKENS)


# ---------------------------------------------------- basic / linear / enriched


def fit_basic(rows: DataFrame) -> FittedRecipe:
    """Basic recipe fills: country filter first, then the deposit mean,
    listings-count mean and room medians."""
    kept = exclude_matching(rows, "country_code", EXCLUDED_COUNTRIES)
    fitted = FittedRecipe("basic")
    specs = [
        ("security_deposit", "mean", mean_of(clean_cents("security_deposit"))),
        ("host_listings_count", "mean", mean_of("host_listings_count")),
        *[(c, "median", median_of(c)) for c in ("bedrooms", "beds", "bathrooms")],
    ]
    _put(fitted, fit_statistics(kept, specs))
    return fitted


def apply_basic(df: DataFrame, fitted: FittedRecipe, filter_countries: bool = True) -> DataFrame:
    """The basic recipe's cleaned columns (23 model features and the rest)."""
    rows = exclude_matching(df, "country_code", EXCLUDED_COUNTRIES) if filter_countries else df
    return rows.withColumns({
        "cleaning_fee": F.coalesce(clean_currency("cleaning_fee"), F.lit(0.0)),
        "cancellation_policy": merge_levels("cancellation_policy", {"strict": "strict", "super_strict_30": "strict"}),
        "security_deposit": fill(clean_cents("security_deposit"), fitted.get("security_deposit", "mean")),
        "charges_for_extra": positive_flag(clean_currency("extra_people")),
        "host_is_superhost": F.coalesce(F.col("host_is_superhost"), F.lit(False)),
        "host_acceptance": rate_bucket("host_acceptance_rate"),
        "host_listings_count": fill(F.col("host_listings_count"), fitted.get("host_listings_count", "mean")),
        "host_identity_verified": F.coalesce(F.col("host_identity_verified"), F.lit(False)),
        "guests_included": positive_flag("guests_included"),
        "host_response": rate_bucket("host_response_rate"),
        "host_response_time": response_bucket("host_response_time"),
        "city_name": fold_key("city_name"),
        "price": extract_number("price"),
        "bedrooms": fill(F.col("bedrooms"), fitted.get("bedrooms", "median")),
        "beds": fill(F.col("beds"), fitted.get("beds", "median")),
        "bathrooms": fill(F.col("bathrooms"), fitted.get("bathrooms", "median")),
        "property_category": property_group("property_type"),
        "accommodates": F.col("accommodates").cast("double"),
        "availability_30": F.col("availability_30").cast("double"),
        "availability_60": F.col("availability_60").cast("double"),
    })


def fit_linear(rows: DataFrame) -> FittedRecipe:
    """Linear recipe fills: the deposit mean precedes the country filter;
    medians are taken after it and after the caps."""
    fitted = FittedRecipe("linear")
    _put(fitted, fit_statistics(rows, [("security_deposit", "mean", mean_of(clean_cents("security_deposit")))]))
    kept = exclude_matching(rows, "country_code", EXCLUDED_COUNTRIES)
    caps = capped_rooms()
    specs = [("host_listings_count", "median", median_of("host_listings_count"))]
    specs += [(c, "median", median_of(caps[c])) for c in ("bedrooms", "beds", "bathrooms")]
    _put(fitted, fit_statistics(kept, specs))
    return fitted


def apply_linear(df: DataFrame, fitted: FittedRecipe, filter_countries: bool = True) -> DataFrame:
    """The linear recipe: caps, median fills, unit prices, raw amenity length."""
    rows = exclude_matching(df, "country_code", EXCLUDED_COUNTRIES) if filter_countries else df
    caps = capped_rooms()
    layer1 = rows.withColumns({
        "cleaning_fee": F.coalesce(clean_currency("cleaning_fee"), F.lit(0.0)),
        "cancellation_policy": merge_levels("cancellation_policy", {"strict": "strict", "super_strict_30": "strict"}),
        "security_deposit": fill(clean_cents("security_deposit"), fitted.get("security_deposit", "mean")),
        "charges_for_extra": positive_flag(clean_currency("extra_people")),
        "host_is_superhost": F.coalesce(F.col("host_is_superhost"), F.lit(False)),
        "host_acceptance_rate": rate_bucket("host_acceptance_rate"),
        "host_listings_count": fill(F.col("host_listings_count"), fitted.get("host_listings_count", "median")),
        "host_identity_verified": F.coalesce(F.col("host_identity_verified"), F.lit(False)),
        "guests_included": positive_flag("guests_included"),
        "host_response_rate": rate_bucket("host_response_rate"),
        "host_response_time": response_bucket("host_response_time"),
        "city_name": fold_key("city_name"),
        "_price": extract_number("price"),
        "bedrooms": fill(caps["bedrooms"], fitted.get("bedrooms", "median")),
        "beds": fill(caps["beds"], fitted.get("beds", "median")),
        "bathrooms": fill(caps["bathrooms"], fitted.get("bathrooms", "median")),
        "property_type": F.coalesce(F.col("property_type"), F.lit("Apartment")),
        "amenities_n": text_length("amenities").cast("double"),
        "accommodates": F.col("accommodates").cast("double"),
        "availability_30": F.col("availability_30").cast("double"),
        "availability_60": F.col("availability_60").cast("double"),
    })
    return layer1.withColumns({
        "price_per_bedroom": unit_price(F.col("_price"), F.col("bedrooms")),
        "price": F.coalesce(F.col("_price"), F.lit(0.0)),
        "price_per_person": unit_price(F.coalesce(F.col("_price"), F.lit(0.0)), F.col("accommodates")),
        "property_category": property_group(F.coalesce(F.col("property_type"), F.lit("Apartment"))),
    }).drop("_price")


def fit_enriched(rows: DataFrame, cities_keyed: DataFrame) -> FittedRecipe:
    """Enriched recipe fills: the full recipe's fills except the medians of
    accommodates and availability, with the raw amenity length scaled."""
    fitted = fit_full(rows, cities_keyed, groups=("money", "dates", "city"))
    fit_rooms(rows, fitted, ["host_listings_count", "bathrooms", "bedrooms", "beds"])
    n = text_length("amenities")
    _put(fitted, fit_statistics(rows, [("amenities_n", "mean", mean_of(n)), ("amenities_n", "sd", sd_of(n))]))
    fitted.name = "enriched"
    return fitted


def apply_enriched(df: DataFrame, fitted: FittedRecipe, cities_keyed: DataFrame) -> DataFrame:
    """The enriched recipe: the full recipe's city, date and price columns,
    no tags or text, raw amenity length scaled, city name as lower case."""
    out = apply_full(df.withColumn("_amen_raw", text_length("amenities")), fitted, cities_keyed)
    return out.withColumns({
        "accommodates": F.col("accommodates"),
        "availability_30": F.col("availability_30"),
        "amenities_n": standardize(F.col("_amen_raw"), fitted.get("amenities_n", "mean"), fitted.get("amenities_n", "sd")),
        "city_name": F.lower(F.col("city_name")),
    }).drop("_amen_raw")
