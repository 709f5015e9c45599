"""Tokenisers.  Four different rules, kept apart on purpose.

* ``space_split``: split on the single character U+0020 the way the JVM's
  ``String.split(" ")`` does.  Leading and inner empty tokens stay, trailing
  empty tokens go, an all-space value gives no token and the empty value gives
  one empty token.  Spark's ``split`` keeps trailing empties, so the value is
  right-trimmed of spaces first.
* ``letter_runs``: lower-case, then every maximal run of ASCII ``a``-``z``.
* ``unicode_words``: every maximal run of letters, marks and numbers of any
  script, lower-cased.
* ``clean_token``: strip leading and trailing code points <= U+0020, then
  delete every tab, space and ``.``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Code points U+0000 to U+0020, which the JVM's String.trim removes at both ends.
_CONTROL_EDGES = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def space_split(value: Column) -> Column:
    """Array of tokens of ``value`` split on single spaces (JVM rule)."""
    trimmed = F.rtrim(value)
    return F.when((value != F.lit("")) & (trimmed == F.lit("")), F.array().cast("array<string>")).otherwise(
        F.split(trimmed, " ", -1)
    )


def letter_runs(value: Column) -> Column:
    """Array of maximal ``[a-z]+`` runs of the lower-cased ``value``."""
    return F.regexp_extract_all(F.lower(value), F.lit("[a-z]+"), 0)


def unicode_words(value: Column) -> Column:
    """Array of maximal runs of Unicode letters, marks and numbers of ``value``, lower-cased."""
    return F.transform(F.regexp_extract_all(value, F.lit(r"[\p{L}\p{M}\p{N}]+"), 0), F.lower)


def clean_token(token: Column) -> Column:
    """Strip edge control characters and spaces, then delete tabs, spaces and dots."""
    return F.translate(F.regexp_replace(token, _CONTROL_EDGES, ""), "\t .", "")


def positioned_tokens(df: DataFrame, tokens: Column, keep: list[str], pos: str = "pos", token: str = "token") -> DataFrame:
    """One row per element of ``tokens`` with its 0-based position."""
    return df.select(*keep, F.posexplode(tokens).alias(pos, token))


def cleaned_tokens(df: DataFrame, value: str, keep: list[str], pos: str = "pos", token: str = "word") -> DataFrame:
    """Space-split ``value``, clean each token and drop ``''`` and a lone newline."""
    raw = positioned_tokens(df, space_split(F.col(value)), keep, pos, "__raw")
    out = raw.withColumn(token, clean_token(F.col("__raw"))).drop("__raw")
    return out.where(~F.col(token).isin("", "\n"))


def utf8_text(value: Column) -> Column:
    """Bytes as text, each malformed sequence replaced by U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))
