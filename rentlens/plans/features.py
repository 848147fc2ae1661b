"""Model-ready feature tables of the four cleaning recipes.

Each ``prepare_*`` fits a recipe on one table (statistics, levels, the
description vocabulary) and returns a function that applies it to any table
with the same columns, so training rows, validation rows and scoring
listings are cleaned with the same numbers.  The ``features_*`` jobs are the
recipes fitted on, and applied to, the labelled listings.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators.encoding import DesignEncoder, design_table
from rentlens.operators.relational import exclude_matching
from rentlens.operators.text import stop_word_list
from rentlens.plans import recipes as R
from rentlens.sources.schemas import LABEL
from rentlens.sources.tables import labelled_listings, read_table, scoring_listings

# Numeric label used by the trainers: YES is the positive class.
LABEL_VALUE = "label"


def label_value() -> Column:
    return F.when(F.col(LABEL) == "YES", 1.0).when(F.col(LABEL) == "NO", 0.0)


@dataclass
class Recipe:
    """A fitted recipe: what it learnt, the feature list, which of them are factors, and
    the function that cleans a raw listing table."""

    fitted: R.FittedRecipe
    features: list[str]
    factors: list[str]
    apply: Callable[[DataFrame], DataFrame]

    def table(self, raw: DataFrame) -> DataFrame:
        """``id``, label columns when present, and the features."""
        cleaned = self.apply(raw)
        keep = ["id"] + ([LABEL, LABEL_VALUE] if LABEL in raw.columns else [])
        if LABEL in raw.columns:
            cleaned = cleaned.withColumn(LABEL_VALUE, label_value())
        return cleaned.select(*keep, *self.features)


def _distinct(names: list[str]) -> list[str]:
    return list(dict.fromkeys(names))


# Factors among the features of each recipe; everything else is numeric.
BASIC_MODEL_FACTORS = R.BASIC_FACTORS
LINEAR_MODEL_FACTORS = [
    "bed_type", "cancellation_policy", "city_name", "guests_included", "host_identity_verified", "host_is_superhost",
    "host_response_time", "instant_bookable", "is_location_exact", "require_guest_phone_verification",
    "require_guest_profile_picture", "requires_license", "room_type", "charges_for_extra", "host_acceptance_rate",
    "property_type", "property_category", "bathrooms", "bedrooms", "beds",
]
ENRICHED_MODEL_FACTORS = [
    "bed_type", "cancellation_policy", "city_name", "guests_included", "host_is_superhost", "host_response_time",
    "instant_bookable", "is_location_exact", "require_guest_phone_verification", "require_guest_profile_picture",
    "room_type", "charges_for_extra", "host_acceptance_rate", "property_type", "bathrooms", "bedrooms", "beds",
]
FOREST_FACTORS = [
    "bed_type", "cancellation_policy", "city_name", "guests_included", "host_is_superhost", "host_response_time",
    "instant_bookable", "is_location_exact", "require_guest_phone_verification", "require_guest_profile_picture",
    "room_type", "charges_for_extra", "host_acceptance_rate", "property_type", "requires_license",
]

LINEAR_COLUMNS = _distinct([*R.LASSO_FEATURES, *R.FORMULA_1, *R.FORMULA_2])
ENRICHED_COLUMNS = _distinct([
    *R.NEURAL_NET_FEATURES, *R.SVM_FEATURES, "first_review", "city_key", "fare_high", "pop_change",
    "population_2020", "population_2010", "density", "rank_2020", "one_adult_no_kids_living_wage",
    "two_adults_both_working_no_kids_living_wage", "host_since", "months_diff_scale", "minimum_price", "maximum_price",
])
FULL_FEATURES = _distinct(R.FOREST_FEATURES)


def fitted_recipe(fitted: R.FittedRecipe, cities_keyed: DataFrame | None = None, stop_words: Sequence[str] = ()) -> Recipe:
    """The recipe that cleans listings with what ``fitted`` has learnt."""
    if fitted.name == "basic":
        return Recipe(fitted, R.BASIC_FEATURES, BASIC_MODEL_FACTORS, lambda df: R.apply_basic(df, fitted, filter_countries=False))
    if fitted.name == "linear":
        return Recipe(fitted, LINEAR_COLUMNS, LINEAR_MODEL_FACTORS, lambda df: R.apply_linear(df, fitted, filter_countries=False))
    by_key = lambda df: df.withColumn("city_name", F.col("city_key"))
    if fitted.name == "enriched":
        return Recipe(fitted, ENRICHED_COLUMNS, ENRICHED_MODEL_FACTORS, lambda df: by_key(R.apply_enriched(df, fitted, cities_keyed)))
    return Recipe(fitted, FULL_FEATURES, FOREST_FACTORS,
                  lambda df: by_key(R.apply_full(df, fitted, cities_keyed, with_text=True, stop_words=list(stop_words))))


def prepare_basic(train_raw: DataFrame) -> Recipe:
    return fitted_recipe(R.fit_basic(train_raw))


def prepare_linear(train_raw: DataFrame) -> Recipe:
    return fitted_recipe(R.fit_linear(train_raw))


def prepare_enriched(train_raw: DataFrame, cities_keyed: DataFrame) -> Recipe:
    return fitted_recipe(R.fit_enriched(train_raw, cities_keyed), cities_keyed)


def prepare_full(train_raw: DataFrame, cities_keyed: DataFrame, stop_words: list[str], lexicon: DataFrame,
                 max_terms: int = 500) -> Recipe:
    fitted = R.fit_full(train_raw, cities_keyed)
    R.fit_description_sentiment(train_raw, stop_words, lexicon, fitted, max_terms)
    return fitted_recipe(fitted, cities_keyed, stop_words)


def training_rows(raw: DataFrame, recipe_name: str) -> DataFrame:
    """Rows a recipe trains on: the basic and linear recipes leave out
    listings from the excluded countries."""
    if recipe_name in ("basic", "linear"):
        return exclude_matching(raw, "country_code", R.EXCLUDED_COUNTRIES)
    return raw


def cities_keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    return R.keyed_cities(read_table(spark, base_dir, "cities"))


def full_inputs(spark: SparkSession, base_dir: str) -> tuple[DataFrame, list[str], DataFrame]:
    return cities_keyed(spark, base_dir), stop_word_list(read_table(spark, base_dir, "stop_words")), read_table(spark, base_dir, "lexicon")


# ------------------------------------------------------------------ jobs


def features_basic(spark: SparkSession, base_dir: str) -> DataFrame:
    """Basic recipe over labelled listings outside the excluded countries:
    parsed money, buckets, mean and median fills, property categories."""
    raw = training_rows(labelled_listings(spark, base_dir), "basic")
    return prepare_basic(raw).table(raw)


def features_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """Linear recipe: basic cleaning plus room caps, median fills and unit prices.
    Listings of the excluded countries count in the deposit mean only."""
    raw = labelled_listings(spark, base_dir)
    return prepare_linear(raw).table(training_rows(raw, "linear"))


def features_enriched(spark: SparkSession, base_dir: str) -> DataFrame:
    """Enriched recipe: the city join, date features and scaling."""
    raw = labelled_listings(spark, base_dir)
    return prepare_enriched(raw, cities_keyed(spark, base_dir)).table(raw)


def features_full(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 63 forest features: enriched cleaning plus amenity tags and
    description sentiment."""
    raw = labelled_listings(spark, base_dir)
    cities, stops, lexicon = full_inputs(spark, base_dir)
    return prepare_full(raw, cities, stops, lexicon).table(raw)


def prepare_scoring_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The final recipe fitted on labelled listings and applied to the
    latest snapshot of every scoring listing."""
    raw = labelled_listings(spark, base_dir)
    cities, stops, lexicon = full_inputs(spark, base_dir)
    recipe = prepare_full(raw, cities, stops, lexicon)
    return recipe.table(scoring_listings(spark, base_dir))


def design_matrix_linear(spark: SparkSession, base_dir: str) -> DataFrame:
    """The lasso model's 20 features dummy-coded, first sorted level of each
    factor dropped; one numeric column per design column."""
    table = features_linear(spark, base_dir)
    features = R.LASSO_FEATURES
    encoder = DesignEncoder.fit(table, features, LINEAR_MODEL_FACTORS)
    return design_table(table, encoder, keep=("id", LABEL), named=True)
