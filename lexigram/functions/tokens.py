"""Tokenising prose and forming n-grams, as regular-expression expressions.

A token is a maximal run of characters other than space, tab, LF, CR and form
feed, kept exactly as written.  The text is first normalised so that every
run of separators becomes one space; n-grams are then read straight off the
normalised text with an overlapping look-ahead match.  Everything stays in
JVM expressions that whole-stage code generation compiles (no per-element
lambdas), and n-grams never cross the text they came from.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The five separator characters of the word-count rule: space, tab, LF, CR, FF.
SEPARATORS = r"[ \t\n\r\f]+"
TOKEN_PATTERN = r"[^ \t\n\r\f]+"


def normalized(text: Column) -> Column:
    """Tokens separated by single spaces, no leading or trailing space."""
    return F.trim(F.regexp_replace(text, SEPARATORS, " "))


def ngram_pattern(n: int) -> str:
    """Zero-width match at each token start capturing the next n tokens."""
    return r"(?<![^ ])(?=([^ ]+" + r" [^ ]+" * (n - 1) + r"))"


def ngrams_of_normalized(norm: Column, n: int) -> Column:
    """Array of the n-grams of already normalised text."""
    if n == 1:
        return F.regexp_extract_all(norm, F.lit(r"[^ ]+"), 0)
    return F.regexp_extract_all(norm, F.lit(ngram_pattern(n)), 1)


def tokens(text: Column) -> Column:
    """Array of tokens; NULL text gives an empty array."""
    return F.coalesce(
        F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0),
        F.array().cast("array<string>"),
    )


def ngrams(text: Column, orders=(1, 2, 3)) -> Column:
    """Array of all n-grams of the given orders (tokens joined by one space).

    The order of an n-gram is its number of spaces plus one, since tokens
    never contain a space.  NULL text gives an empty array.
    """
    norm = normalized(text)
    parts = [ngrams_of_normalized(norm, n) for n in orders]
    arr = parts[0] if len(parts) == 1 else F.concat(*parts)
    return F.coalesce(arr, F.array().cast("array<string>"))


def ngram_starts(text: Column, longest: int) -> Column:
    """Array with the n-gram that starts at each token: ``longest`` tokens, fewer at the text's end.

    NULL text gives NULL.
    """
    run = r"[^ ]+" + r"(?: [^ ]+" * (longest - 1) + r")?" * (longest - 1)
    return F.regexp_extract_all(normalized(text), F.lit(rf"(?<![^ ])(?=({run}))"), 1)


def order_of(ngram: Column) -> Column:
    """Number of tokens of an n-gram built by :func:`ngrams`."""
    return (F.length(ngram) - F.length(F.replace(ngram, F.lit(" "), F.lit(""))) + F.lit(1)).cast("int")


def context_words(context: Column) -> Column:
    """Words of a typed two-word context: trimmed of spaces and tabs, then
    split at runs of spaces or tabs.  Empty text gives one empty word."""
    stripped = F.regexp_replace(context, r"^[ \t]+|[ \t]+$", "")
    return F.split(stripped, r"[ \t]+")
