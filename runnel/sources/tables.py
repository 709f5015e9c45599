"""Stored tables and their cleaned row forms.

Every job reads Parquet through ``read_table`` so that column pruning and
filter pushdown reach the scan.  Redelivered copies are equal rows, so they are
removed with ``distinct`` over the projected columns, which Spark runs as a
partial then final hash aggregate: the shuffle carries one row per key and
partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.text import utf8_text


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table, ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stream_path(tables_dir: str, name: str) -> str:
    """Where a stream reads a stored table, be it one file or a folder of part files.

    It is written as a pattern, because Spark takes a plain path to be a folder.
    """
    return f"{tables_dir.rstrip('/')}/{{{name}.parquet}}"


def distinct_emissions(word_events: DataFrame) -> DataFrame:
    """Word events with redelivered copies (same ``event_id``) kept once.

    Copies are equal in every column, so a ``distinct`` over the row is the
    same as keeping one row per ``event_id``, and runs as a hash aggregate.
    """
    return word_events.select("event_id", "ts", "word", "task_id").distinct()


def topic_messages(message_log: DataFrame, topic: str, keep_null: bool = False) -> DataFrame:
    """Messages of one topic, one per ``(partition, offset)``, value decoded as UTF-8.

    Columns: ``topic, partition, offset, timestamp, text`` (the decoded
    value).  Tombstones (null value) are dropped unless ``keep_null``.
    """
    rows = message_log.where(F.col("topic") == topic)
    if not keep_null:
        rows = rows.where(F.col("value").isNotNull())
    # Copies of a message are equal rows, so a distinct over the columns kept
    # removes them.  The raw key and value bytes are left out of the shuffle;
    # the decoded text is all the jobs read.
    rows = rows.select("topic", "partition", "offset", "timestamp", utf8_text(F.col("value")).alias("text"))
    return rows.distinct()
