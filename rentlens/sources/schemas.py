"""Declared schemas of the landed tables. Reads never infer types."""

from __future__ import annotations

from pyspark.sql import types as T

_S, _I, _L, _D, _B = T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(), T.BooleanType()

# Column order of a landed listing snapshot, as exported by the booking site.
LISTING_FIELDS: list[tuple[str, T.DataType]] = [
    ("id", _L),
    ("last_scraped", T.TimestampType()),
    ("perfect_rating_score", _S),
    ("city_name", _S),
    ("country_code", _S),
    ("price", _S),
    ("weekly_price", _S),
    ("monthly_price", _S),
    ("security_deposit", _S),
    ("cleaning_fee", _S),
    ("extra_people", _S),
    ("accommodates", _I),
    ("bathrooms", _D),
    ("bedrooms", _I),
    ("beds", _I),
    ("bed_type", _S),
    ("room_type", _S),
    ("property_type", _S),
    ("amenities", _S),
    ("guests_included", _I),
    ("minimum_nights", _L),
    ("maximum_nights", _L),
    ("availability_30", _I),
    ("availability_60", _I),
    ("host_since", T.DateType()),
    ("host_listings_count", _I),
    ("host_is_superhost", _B),
    ("host_identity_verified", _B),
    ("host_has_profile_pic", _B),
    ("host_response_time", _S),
    ("host_response_rate", _S),
    ("host_acceptance_rate", _S),
    ("instant_bookable", _B),
    ("is_location_exact", _B),
    ("requires_license", _B),
    ("require_guest_phone_verification", _B),
    ("require_guest_profile_picture", _B),
    ("cancellation_policy", _S),
    ("first_review", T.DateType()),
    ("description", _S),
    ("house_rules", _S),
]

LABEL = "perfect_rating_score"


def _struct(fields: list[tuple[str, T.DataType]], required: tuple[str, ...] = ()) -> T.StructType:
    return T.StructType([T.StructField(n, t, n not in required) for n, t in fields])


LISTINGS = _struct(LISTING_FIELDS)
SCORING_LISTINGS = _struct([f for f in LISTING_FIELDS if f[0] != LABEL])

CITIES = _struct(
    [
        ("city", _S),
        ("state", _S),
        ("rank_2020", _L),
        ("population_2020", _L),
        ("population_2010", _L),
        ("density", _D),
        ("one_adult_no_kids_living_wage", _D),
        ("two_adults_both_working_no_kids_living_wage", _D),
    ]
)

LEXICON = _struct([("word", _S), ("sentiment", _S), ("lexicon", _S)])

STOP_WORDS = _struct([("word", _S)])

SCHEMAS: dict[str, T.StructType] = {
    "listings": LISTINGS,
    "scoring_listings": SCORING_LISTINGS,
    "cities": CITIES,
    "lexicon": LEXICON,
    "stop_words": STOP_WORDS,
}

LISTING_COLUMNS = [n for n, _ in LISTING_FIELDS]
SCORING_COLUMNS = [n for n in LISTING_COLUMNS if n != LABEL]
