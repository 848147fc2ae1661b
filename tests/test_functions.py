"""Column functions on small rows built here, odd ones included."""

from __future__ import annotations

from pyspark.sql import functions as F

from rentlens.functions import categorical as C
from rentlens.functions import money as MO
from rentlens.functions import numeric as N
from rentlens.functions import text as TX
from rentlens.operators import text as X
from rentlens.operators.text import tokenize_text


def _one(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {dtype}")
    return [r[0] for r in df.select(fn(F.col("x"))).collect()]


def test_money_rules(spark):
    assert _one(spark, ["$1,200.50", "", None, " $5 ", "abc"], MO.clean_currency) == [1200.5, None, None, 5.0, None]
    assert _one(spark, ["$1,200.50", "$100", "-$5.00", "$", None], MO.clean_cents) == [1200.5, 1.0, 5.0, None, None]
    assert _one(spark, ["$1,129.00", "$85.00 per night", "55.00", "", None], MO.extract_number) == [1129.0, 85.0, 55.0, None, None]


def test_buckets(spark):
    assert _one(spark, ["100%", "0%", None, "N/A"], C.rate_bucket) == ["ALL", "SOME", "MISSING", "SOME"]
    assert _one(spark, ["within a day", "a few days or more", None], C.response_bucket) == ["Quick", "Late", "MISSING"]
    assert _one(spark, ["Loft", "Boat", None], C.property_group) == ["apartment", "other", "other"]
    assert _one(spark, [9.0, 11.0, None], lambda c: C.cap_upper(c, 10.0), "double") == [9.0, 10.0, None]
    assert _one(spark, [0.0, 0.01, None], C.positive_flag, "double") == ["NO", "YES", None]


def test_unit_price_rounds_half_even_on_cents(spark):
    df = spark.createDataFrame([(100.0, 3.0), (1.0, 8.0), (100.0, 0.0), (100.0, None)], "p double, u double")
    got = [r[0] for r in df.select(N.unit_price("p", "u")).collect()]
    assert got == [33.33, 0.12, None, None]


def test_months_since_uses_calendar_months(spark):
    df = spark.createDataFrame([("2023-04-30",), ("2022-12-15",), ("2008-03-01",), (None,)], "d string")
    got = [r[0] for r in df.select(N.months_since(F.to_date("d"))).collect()]
    assert got == [0, 4, 181, None]


def test_amenity_tags(spark):
    rows = ['{TV,"Cable TV",Wifi}', '{"Family/kid friendly"}', "{}", None]
    df = spark.createDataFrame([(r,) for r in rows], "a string")
    out = df.select(TX.tag_tokens(F.col("a")).alias("t"), F.length(TX.normalize_tags(F.col("a"))).alias("n"),
                    TX.count_tags(F.col("a")).alias("c")).collect()
    assert out[0]["t"] == ["tv", "", "cabletv", "", "wifi"] and out[0]["n"] == 17 and out[0]["c"] == 3
    assert out[1]["t"] == ["", "family", "kidfriendly"] and out[1]["n"] == 20 and out[1]["c"] == 1
    assert out[2]["t"] == [] and out[2]["c"] == 0
    assert out[3]["t"] is None and out[3]["c"] is None


def test_word_tokens_drop_digits_punctuation_and_stop_words(spark):
    df = spark.createDataFrame([(1, "Don't miss the 2 well-lit rooms!"), (2, None), (3, "SHOPS shops")], "id long, d string")
    got = {r["id"]: r["tokens"] for r in tokenize_text(df, "d", ["the", "don't"]).collect()}
    assert got[1] == ["dont", "miss", "welllit", "rooms"]
    assert got[2] == []
    assert got[3] == ["shops", "shops"]


def test_word_lists_of_any_length(spark):
    """Made-up words: a lexicon and a stop list of 250,000 words each."""
    words = spark.range(250_000).selectExpr("concat('w', id) as word")
    stops = X.stop_word_list(words.where("word like '%7'"))
    docs = X.tokenize_text(spark.createDataFrame([(1, "wone w"), (2, None)], "id long, text string"), "text", stops)
    assert [r["tokens"] for r in docs.orderBy("id").collect()] == [["wone", "w"], []]
    tokens = spark.createDataFrame([(1, ["w5", "w249999", "w5", "other"]), (2, []), (3, ["w8"])], "id long, tokens array<string>")
    lexicon = words.selectExpr("'good' as category", "word")
    counted = lambda terms: [r["good"] for r in X.dictionary_lookup(tokens, lexicon, ["good"], terms).orderBy("id").collect()]
    assert counted(None) == [3, 0, 1]
    assert counted(["w5", "other"]) == [2, 0, 0]


def test_vocabulary_counts_terms_without_grouping_by_document(spark):
    df = spark.createDataFrame([(1, ["a", "b", "a"]), (2, ["a"]), (3, []), (4, None)], "id long, tokens array<string>")
    vocabulary = X.build_vocabulary(df)
    assert sorted(map(tuple, vocabulary.collect())) == [("a", 3, 2), ("b", 1, 1)]
    assert X.top_term_list(df, max_terms=1) == ["a"]
    matrix = X.document_term_matrix(df, ["a", "c"])
    assert sorted(map(tuple, matrix.collect())) == [(1, "a", 2), (2, "a", 1)]
    assert X.document_term_matrix(df, []).count() == 0
    plan = lambda frame: frame._jdf.queryExecution().optimizedPlan().toString()
    assert plan(vocabulary).count("Aggregate [") == 1 and "Aggregate [" not in plan(matrix)
