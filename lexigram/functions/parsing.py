"""Column expressions for corpus records of the form ``ngram TAB year TAB count``.

Fields beyond the third (page and volume counts) are ignored.  All rules are
plain Spark expressions so they run inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An integer field is an optional sign followed by ASCII digits and nothing
# else; ``\z`` (not ``$``) so that a trailing CR or LF never matches.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"

RECORD_SEPARATOR = "\n"
FIELD_SEPARATOR = "\t"
WORD_SEPARATOR = " "


def strict_integer(field: Column, type_name: str) -> Column:
    """``field`` as ``type_name`` if it is a sign and digits that fit, else NULL."""
    return F.when(field.rlike(INTEGER_PATTERN), field.try_cast(type_name))


def split_records(line: Column) -> Column:
    """The LF-separated records of one stored value, as an array of strings."""
    return F.split(line, RECORD_SEPARATOR)


def record_fields(record: Column) -> tuple[Column, Column, Column]:
    """(ngram, year text, count text) of a record; missing fields are NULL."""
    parts = F.split(record, FIELD_SEPARATOR)
    return F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)


def trimmed_ngram(ngram: Column) -> Column:
    """The n-gram with trailing spaces removed (tabs and CR are kept)."""
    return F.rtrim(ngram)


def ngram_words(ngram: Column) -> Column:
    """Words of an n-gram: split the trimmed text at every single space.

    Inner empty words stay (``"a  b"`` has three words).  An n-gram made only
    of spaces has no words; the empty n-gram is one empty word.
    """
    trimmed = trimmed_ngram(ngram)
    return F.when(
        (ngram != "") & (trimmed == ""), F.array().cast("array<string>")
    ).otherwise(F.split(trimmed, WORD_SEPARATOR))


def word_count(ngram: Column) -> Column:
    """Number of words of an n-gram, following :func:`ngram_words`."""
    return F.size(ngram_words(ngram))


def decade_of(year: Column) -> Column:
    """Year divided by 10, truncated toward zero: 1999 gives 199."""
    return (year / F.lit(10)).cast("int")
