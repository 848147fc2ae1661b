"""Named streaming jobs: the curated listings table, per-city label counts,
the description vocabulary and current predictions, each maintained from a
stream of listing snapshots and read back as its current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentlens.operators import metrics as MX
from rentlens.operators.relational import fold_key
from rentlens.operators.text import build_vocabulary, stop_word_list, tokenize_text
from rentlens.plans.modeling import BASIC_INPUTS, logistic_model
from rentlens.plans.saved_models import load_model, save_model
from rentlens.sources.schemas import LABEL, LISTING_COLUMNS
from rentlens.sources.tables import is_labelled, read_table
from rentlens.streaming.snapshots import StreamPaths, finished, merge_to_end, snapshot_stream


def upsert_listing_snapshots(spark: SparkSession, base_dir: str, paths: StreamPaths | None = None,
                             stream: DataFrame | None = None) -> DataFrame:
    """Merge listing snapshots arriving as a stream into the id-keyed table:
    a snapshot replaces the stored row only when it was scraped later."""
    stream = stream if stream is not None else snapshot_stream(spark, base_dir, "listings")
    paths = paths or StreamPaths.fresh(spark, "upsert_listing_snapshots")
    return merge_to_end(stream.select(*LISTING_COLUMNS), paths, "upsert_listing_snapshots")


def stream_class_counts_by_city(spark: SparkSession, base_dir: str, paths: StreamPaths | None = None,
                                stream: DataFrame | None = None) -> DataFrame:
    """Per-city counts of YES and NO listings, each listing counted by its
    newest snapshot alone."""
    stream = stream if stream is not None else snapshot_stream(spark, base_dir, "listings")
    paths = paths or StreamPaths.fresh(spark, "stream_class_counts_by_city")
    kept = merge_to_end(stream.select("id", "last_scraped", fold_key("city_name").alias("city_key"), LABEL), paths, "stream_class_counts_by_city")
    return kept.filter(is_labelled()).groupBy("city_key").agg(
        F.count("*").alias("listings"), F.count_if(F.col(LABEL) == "YES").alias("yes_rows"), F.count_if(F.col(LABEL) == "NO").alias("no_rows"))


def stream_description_vocabulary(spark: SparkSession, base_dir: str, paths: StreamPaths | None = None,
                                  stream: DataFrame | None = None) -> DataFrame:
    """Term and document frequencies of the newest description of every
    listing, maintained as snapshots arrive."""
    stream = stream if stream is not None else snapshot_stream(spark, base_dir, "listings")
    paths = paths or StreamPaths.fresh(spark, "stream_description_vocabulary")
    stops = stop_word_list(read_table(spark, base_dir, "stop_words"))
    tokens = tokenize_text(stream.select("id", "last_scraped", "description"), "description", stops).drop("description")
    return build_vocabulary(merge_to_end(tokens, paths, "stream_description_vocabulary"))


def stream_score_listings(spark: SparkSession, base_dir: str, paths: StreamPaths | None = None,
                          stream: DataFrame | None = None) -> DataFrame:
    """Classify scoring listings as they arrive with the basic logistic model;
    one current prediction per listing. The model is fitted and saved before the
    first start, and every start loads that same model."""
    paths = paths or StreamPaths.fresh(spark, "stream_score_listings")
    models = f"{paths.table}-model"
    if not finished(spark, f"{models}/learnt"):
        save_model(spark, models, *logistic_model(spark, base_dir))
    saved = load_model(spark, models, base_dir)
    stream = stream if stream is not None else snapshot_stream(spark, base_dir, "scoring_listings")
    scored = saved.model.scored(saved.recipe.apply(stream.select(*BASIC_INPUTS)))
    predicted = scored.select("id", "last_scraped", MX.classify(F.col("probability"), 0.5).alias("prediction"))
    return merge_to_end(predicted, paths, "stream_score_listings")
