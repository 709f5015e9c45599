"""Jobs over lines of text: tokenising and counting."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.text import cleaned_tokens, letter_runs, positioned_tokens, space_split
from runnel.session import checkpoint_root, materialize, utc
from runnel.sources.tables import read_table


def split_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line split on single spaces into positioned tokens."""
    lines = read_table(spark, tables_dir, "text_lines")
    return positioned_tokens(lines, space_split(F.col("value")), ["line_id"])


def regex_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line lower-cased, then each run of ASCII letters as a positioned token."""
    lines = read_table(spark, tables_dir, "text_lines")
    return positioned_tokens(lines, letter_runs(F.col("value")), ["line_id"])


def clean_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Space-split tokens with edge control characters, tabs, spaces and dots removed."""
    lines = read_table(spark, tables_dir, "text_lines")
    return cleaned_tokens(lines, "value", ["line_id"], token="token")


def count_tokens(lines: DataFrame, value: str, count: str) -> DataFrame:
    """``word`` and ``count``: occurrences of each space-split token over all lines."""
    tokens = lines.select(F.explode(space_split(F.col(value))).alias("word"))
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias(count))


def batch_word_count(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Counts of space-split tokens over all text lines.

    Also written as ``(word,count)`` lines to ``folder``, which must be new; by
    default it is one under the checkpoint folder.
    """
    counts = materialize(count_tokens(read_table(spark, tables_dir, "text_lines"), "value", "count"))
    write_counts_text(counts, folder or f"{checkpoint_root(spark)}/word-counts-{uuid.uuid4().hex}")
    return counts


def documents_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of space-split tokens over all document texts."""
    utc(spark)
    docs = read_table(spark, tables_dir, "documents").where(F.col("text").isNotNull())
    return count_tokens(docs, "text", "num")


def write_counts_text(counts: DataFrame, path: str, word: str = "word", count: str = "count") -> None:
    """Write ``(word,count)`` lines to a new text folder; an existing path is an error."""
    line = F.format_string("(%s,%d)", F.col(word), F.col(count))
    counts.select(line.alias("value")).write.mode("errorifexists").text(path)


BATCH_WORD_COUNT_SQL = """
WITH lines AS (
  SELECT CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines
)
SELECT t AS word, count(*)::BIGINT AS count FROM (SELECT unnest(toks) AS t FROM lines) GROUP BY t
"""

DOCUMENTS_WORD_COUNT_SQL = """
WITH lines AS (
  SELECT CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []
              ELSE string_split(rtrim(text, ' '), ' ') END AS toks
  FROM documents WHERE text IS NOT NULL
)
SELECT t AS word, count(*)::BIGINT AS num FROM (SELECT unnest(toks) AS t FROM lines) GROUP BY t
"""

SPLIT_TOKENS_SQL = """
WITH lines AS (
  SELECT line_id, CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines
)
SELECT line_id, (i - 1)::INTEGER AS pos, toks[i] AS token
FROM lines, range(1, len(toks) + 1) r(i)
"""

REGEX_TOKENS_SQL = """
WITH lines AS (SELECT line_id, regexp_extract_all(lower(value), '[a-z]+') AS toks FROM text_lines)
SELECT line_id, (i - 1)::INTEGER AS pos, toks[i] AS token
FROM lines, range(1, len(toks) + 1) r(i)
"""

CLEAN_TOKENS_SQL = """
WITH lines AS (
  SELECT line_id, CASE WHEN value <> '' AND rtrim(value, ' ') = '' THEN []
              ELSE string_split(rtrim(value, ' '), ' ') END AS toks
  FROM text_lines
), toks AS (
  SELECT line_id, (i - 1)::INTEGER AS pos,
         translate(regexp_replace(toks[i], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), chr(9) || ' .', '') AS token
  FROM lines, range(1, len(toks) + 1) r(i)
)
SELECT line_id, pos, token FROM toks WHERE token NOT IN ('', chr(10))
"""
