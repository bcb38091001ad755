"""Spellings of one word: with or without marks, in one encoding or another."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def plain_form(word: str) -> str:
    """``word`` decomposed for compatibility, without marks and invisible characters, in lower case."""
    letters = unicodedata.normalize("NFKD", word)
    return "".join(c.lower() for c in letters if unicodedata.category(c) not in ("Mn", "Cf"))


def spelling_variants(decade_words: DataFrame, stage=lambda df: df) -> DataFrame:
    """How common each spelling of a word is among all its spellings, per decade.

    ``decade_words`` (decade, word, match_count) has one row per decade and word and is
    read twice.  Columns: decade, base_form, word, match_count, share.  Words that are
    spelt in one way only, or consist of marks alone, are left out.  ``stage`` may store
    the spellings, so that each distinct word is brought to its plain form once.
    """

    @F.pandas_udf("string")
    def base_form(words: pd.Series) -> pd.Series:
        return words.map(plain_form)

    forms = stage(decade_words.select("word").distinct().withColumn("base_form", base_form("word")).where("base_form != ''"))
    varied = forms.groupBy("base_form").agg(F.count(F.lit(1)).alias("spellings")).where("spellings > 1")
    spellings = forms.join(varied, "base_form").select("word", "base_form")
    everything = F.sum("match_count").over(Window.partitionBy("decade", "base_form"))
    return decade_words.join(spellings, "word").select(
        "decade", "base_form", "word", "match_count", (F.col("match_count") / everything).alias("share")
    )
