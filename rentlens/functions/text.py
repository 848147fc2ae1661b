"""Text helpers for amenity tags and free-text tokens."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def normalize_tags(col) -> Column:
    """Amenity text to a space-separated tag string: spaces, ``-``, ``_``,
    braces and parentheses are deleted, every other character that is not a
    Unicode letter or digit becomes one space, then lower case."""
    squeezed = F.regexp_replace(_c(col), r"[ \-_{}()]", "")
    spaced = F.regexp_replace(squeezed, r"[^\p{L}\p{Nd}]", " ")
    return F.lower(spaced)


def split_tags(normalized) -> Column:
    """Split at each single space keeping empty tokens, but drop one
    trailing empty token; the empty string gives no tokens."""
    parts = F.split(_c(normalized), " ", -1)
    return F.when(F.element_at(parts, -1) == "", F.slice(parts, 1, F.size(parts) - 1)).otherwise(parts)


def tag_tokens(col) -> Column:
    """Amenity text straight to its tag tokens (null for null)."""
    return split_tags(normalize_tags(col))


def count_tags(col) -> Column:
    """Amenities listed in the raw text: commas plus one, 0 for ``{}``,
    null for null."""
    c = _c(col)
    return F.when(c == "{}", F.lit(0)).otherwise((F.length(c) - F.length(F.regexp_replace(c, ",", "")) + 1).cast("int"))


def count_token(tokens: Column, tag: str) -> Column:
    """Occurrences of ``tag`` among the tokens; 0 for null tokens."""
    return F.coalesce(F.size(F.filter(tokens, lambda t: t == F.lit(tag))), F.lit(0)).cast("int")


# Characters kept by the word tokenizer: letters, combining marks, spaces.
_NOT_WORD = r"[^\p{L}\p{M}\s]"


def clean_words(col) -> Column:
    """Lower-case the text, then delete digits and every character that is
    not a letter, combining mark or white space (``don't`` -> ``dont``)."""
    return F.regexp_replace(F.lower(_c(col)), _NOT_WORD, "")


def word_tokens(col) -> Column:
    """Words of a text in order, split at white space; null text gives an
    empty array.  Stop words are removed separately."""
    parts = F.split(clean_words(col), r"\s+", -1)
    return F.coalesce(F.filter(parts, lambda t: t != F.lit("")), F.array().cast("array<string>"))
