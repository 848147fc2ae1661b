"""Text analytics: tokens, vocabularies, top terms, document-term counts and
dictionary (lexicon) lookups.

Tokens stay on their listing row as ``array<string>``.  Vocabulary counts
shuffle by term once, with map-side combining, so a very common term never
lands whole in one task.  Dictionary lookups against the pruned vocabulary
are projections: short word lists travel as literals, long ones as a hash set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.functions.text import word_tokens

# Word lists up to this length are searched in the plan itself, longer ones by hash.
LITERAL_LIST_LIMIT = 1_000

# The ten emotion categories of the emotion lexicon, in output order.
EMOTION_CATEGORIES = ["anger", "anticipation", "disgust", "fear", "joy", "negative", "positive", "sadness", "surprise", "trust"]


def stop_word_list(stop_words: DataFrame) -> list[str]:
    """Lower-cased, distinct stop words."""
    return sorted(r["word"] for r in stop_words.select(F.lower("word").alias("word")).distinct().dropna().collect())


def tokenize_text(df: DataFrame, col: str, stop_words: Sequence[str], out: str = "tokens") -> DataFrame:
    """Add ``out``: the text's lower-cased words in order, digits and
    punctuation deleted, stop words dropped.  Null text gives ``[]``."""
    raw = f"_{out}_raw"
    staged = df.withColumn(raw, word_tokens(F.col(col)))
    remover = StopWordsRemover(inputCol=raw, outputCol=out, stopWords=list(stop_words), caseSensitive=True)
    return remover.transform(staged).drop(raw)


def build_vocabulary(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """``(term, term_count, doc_count)`` over all documents, one a row. A row tells
    its distinct terms itself, so counts are kept by term and not by document."""
    cell = lambda n, docs: lambda t: F.struct(t.alias("term"), F.lit(n).alias("n"), F.lit(docs).alias("docs"))
    cells = F.concat(F.transform(tokens, cell(1, 0)), F.transform(F.array_distinct(tokens), cell(0, 1)))
    return df.select(F.inline(cells)).groupBy("term").agg(F.sum("n").cast("long").alias("term_count"), F.sum("docs").cast("long").alias("doc_count"))


def prune_vocabulary(vocab: DataFrame, max_terms: int | None = 500) -> DataFrame:
    """The ``max_terms`` most frequent terms, ties by term, with their rank.
    ``None`` keeps every term."""
    ordered = vocab.orderBy(F.desc("term_count"), F.asc("term"))
    top = ordered.limit(max_terms) if max_terms is not None else ordered
    # The rank window runs over at most max_terms rows after the top-k.
    from pyspark.sql import Window

    w = Window.orderBy(F.desc("term_count"), F.asc("term"))
    return top.withColumn("term_rank", F.row_number().over(w).cast("int"))


def top_term_list(df: DataFrame, tokens: str = "tokens", max_terms: int = 500) -> list[str]:
    """The pruned vocabulary as a list (bounded by ``max_terms``)."""
    counts = df.select(F.explode(tokens).alias("term")).groupBy("term").count()
    return [r["term"] for r in counts.orderBy(F.desc("count"), F.asc("term")).limit(max_terms).collect()]


def document_term_matrix(df: DataFrame, terms: Sequence[str], tokens: str = "tokens", key: str = "id") -> DataFrame:
    """``(key, term, n)`` for in-vocabulary terms only; zero cells absent.
    Every row is a document and counts its own terms among the pruned vocabulary
    (at most a few hundred terms), so nothing is shuffled or held for the counts."""
    known = F.array(*[F.lit(t) for t in terms]).cast("array<string>")
    found = df.select(key, tokens, F.explode(F.array_intersect(tokens, known)).alias("term"))
    return found.select(key, "term", F.size(F.filter(tokens, lambda t: t == F.col("term"))).alias("n"))


def build_dictionary(lexicon: DataFrame, lexicon_name: str, categories: Sequence[str] | None = None) -> DataFrame:
    """Distinct ``(category, word)`` pairs of one lexicon, words lower-cased."""
    rows = lexicon.filter(F.col("lexicon") == lexicon_name)
    if categories is not None:
        rows = rows.filter(F.col("sentiment").isin(*categories))
    return rows.select(F.col("sentiment").alias("category"), F.lower("word").alias("word")).distinct()


def dictionary_words(dictionary: DataFrame, category: str, within: Sequence[str] | None = None) -> list[str]:
    """The words of one category, optionally restricted to a term list. Only words
    of that list leave the lexicon then, however long it is."""
    words = dictionary.filter(F.col("category") == category).select("word").distinct()
    if within is not None:
        terms = dictionary.sparkSession.createDataFrame([(t,) for t in within], "word string")
        words = words.join(F.broadcast(terms), "word", "left_semi")
    return sorted(r["word"] for r in words.dropna().collect())


def count_in(tokens: Column, words: Sequence[str]) -> Column:
    """Occurrences in ``tokens`` of any of ``words``, a short list; 0 for none."""
    if not words:
        return F.lit(0)
    lit = F.array(*[F.lit(w) for w in words])
    return F.coalesce(F.size(F.filter(tokens, lambda t: F.array_contains(lit, t))), F.lit(0)).cast("int")


def dictionary_lookup(df: DataFrame, dictionary: DataFrame, categories: Sequence[str], terms: Sequence[str] | None, tokens: str = "tokens", prefix: str = "", suffix: str = "") -> DataFrame:
    """One count column per category: occurrences of the category's words
    among the tokens, counting only ``terms`` when given."""
    for c in categories:
        words, out = dictionary_words(dictionary, c, terms), f"{prefix}{c}{suffix}"
        if len(words) <= LITERAL_LIST_LIMIT:
            df = df.withColumn(out, count_in(F.col(tokens), words))
            continue
        others = StopWordsRemover(inputCol=tokens, outputCol="_others", stopWords=words, caseSensitive=True).transform(df)
        found = F.coalesce(F.size(tokens) - F.size("_others"), F.lit(0))
        df = others.withColumn(out, found.cast("int")).drop("_others")
    return df
