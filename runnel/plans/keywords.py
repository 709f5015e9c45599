"""Keyword watch: messages matched against keywords that arrive over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.time import floor_time
from runnel.operators.cover import greedy_cover
from runnel.operators.lookups import active_rule_counts, keyword_matches, keyword_rules
from runnel.plans.topics import lines_messages
from runnel.session import utc
from runnel.sources.tables import read_table


def keyword_rule_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each distinct keyword with the time it first applies and its number of arrivals."""
    utc(spark)
    return keyword_rules(read_table(spark, tables_dir, "keyword_events"))


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_messages(spark, tables_dir).select("partition", "offset", "timestamp", F.col("text").alias("value"))


def keyword_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per (message, keyword known by the message time) the message contains."""
    rules = keyword_rule_table(spark, tables_dir)
    hits = keyword_matches(_messages(spark, tables_dir), "value", "timestamp", rules)
    return hits.select("partition", "offset", "timestamp", "keyword", "value")


def active_keyword_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every message, how many distinct keywords were known at its time."""
    rules = keyword_rule_table(spark, tables_dir)
    out = active_rule_counts(_messages(spark, tables_dir), "timestamp", rules)
    return out.select("partition", "offset", "timestamp", "active_rules")


def keyword_hits_per_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour and keyword, the number of distinct messages that matched."""
    hits = keyword_watch(spark, tables_dir)
    return hits.groupBy(floor_time(F.col("timestamp"), "1 hour").alias("hour"), "keyword").agg(
        F.count("*").alias("messages")  # a message and keyword meet in one row
    )


def watch_list_cover(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The watched keywords in the order of the messages that each one adds to the watch.

    A keyword without a position could go without losing a message.
    """
    hits = keyword_watch(spark, tables_dir).select("partition", "offset", "keyword")
    cover = greedy_cover(hits, ["partition", "offset"], "keyword")
    listed = keyword_rule_table(spark, tables_dir).select("keyword").join(cover, "keyword", "left")
    return listed.fillna(0, ["messages", "new_messages"]).select("keyword", "messages", "position", "new_messages")


_RULES = """
rules AS (
  SELECT keyword, min(ts) AS since FROM keyword_events
  WHERE keyword IS NOT NULL AND keyword <> '' GROUP BY keyword
), msgs AS (
  SELECT DISTINCT "partition", "offset", "timestamp", decode(value) AS value
  FROM message_log WHERE topic = 'lines' AND value IS NOT NULL
)"""

KEYWORD_RULE_TABLE_SQL = """
SELECT keyword, min(ts) AS since, count(DISTINCT rule_seq) AS arrivals
FROM keyword_events WHERE keyword IS NOT NULL AND keyword <> '' GROUP BY keyword
"""

KEYWORD_WATCH_SQL = f"""
WITH {_RULES}
SELECT "partition", "offset", "timestamp", keyword, value
FROM msgs JOIN rules ON rules.since <= msgs."timestamp" AND contains(msgs.value, rules.keyword)
"""

ACTIVE_KEYWORD_COUNT_SQL = f"""
WITH {_RULES}
SELECT "partition", "offset", "timestamp",
       (SELECT count(*) FROM rules WHERE rules.since <= msgs."timestamp") AS active_rules
FROM msgs
"""

KEYWORD_HITS_PER_HOUR_SQL = f"""
WITH {_RULES}
SELECT to_timestamp(floor(epoch_ms("timestamp") / 3600000) * 3600) AS hour, keyword,
       count(DISTINCT ("partition", "offset")) AS messages
FROM msgs JOIN rules ON rules.since <= msgs."timestamp" AND contains(msgs.value, rules.keyword)
GROUP BY ALL
"""
