"""Words of the lines topic counted per window as a stream, each window emitted once."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from runnel.functions.text import letter_runs, utf8_text
from runnel.functions.time import duration_micros, floor_time, micros
from runnel.operators.windows import window_counts
from runnel.plans.topics import STREAMING_SQL_WORD_COUNT_VIEW_SQL, stream_view
from runnel.session import checkpoint_root, utc
from runnel.sources.tables import stream_path
from runnel.streaming.arrivals import admit, message_stream, topic_stream
from runnel.streaming.versioned import read_all_versions, read_version, stored_versions, write_state, write_version

SIZE = "5 seconds"
DELAY = "1 hour"  # how long after its end a window waits for late messages before it is emitted
COUNTS_SCHEMA = StructType(
    [
        StructField("window_start", TimestampType(), True),
        StructField("window_end", TimestampType(), True),
        StructField("word", StringType(), True),
        StructField("count", LongType(), True),
    ]
)
OPEN_SCHEMA = StructType([*COUNTS_SCHEMA.fields, StructField("complete", BooleanType(), True)])
NEWEST_SCHEMA = StructType([StructField("newest", TimestampType(), True)])


def _emit(counts: DataFrame, complete: Column, batch_id: int, state_dir: str) -> None:
    """Write the complete windows as output and keep the others open.

    The counts are stored once, marked, and both are read from there.
    """
    marked = counts.withColumn("complete", F.coalesce(complete, F.lit(False)))
    stored = write_state(marked, f"{state_dir}/open", batch_id)
    write_version(stored.where("complete").drop("complete"), f"{state_dir}/emitted", batch_id)


def letter_run_counts(messages: DataFrame) -> DataFrame:
    """Lower-cased ASCII letter runs of ``text`` per word and five-second window."""
    tokens = messages.select("timestamp", F.explode(letter_runs(F.col("text"))).alias("word"))
    return window_counts(tokens, "timestamp", SIZE, ["word"])


def sql_counts(messages: DataFrame) -> DataFrame:
    """Cleaned tokens of ``text`` per word and minute, counted in SQL over the view ``word_count``."""
    stream_view(messages).createOrReplaceTempView("word_count")
    counts = messages.sparkSession.sql(STREAMING_SQL_WORD_COUNT_VIEW_SQL)
    end = F.timestamp_micros(micros(F.col("window_start")) + duration_micros("1 minute"))
    return counts.select("window_start", end.alias("window_end"), "word", F.col("num").alias("count"))


def count_batch(
    batch: DataFrame, batch_id: int, state_dir: str, count: Callable[[DataFrame], DataFrame], delay: str = DELAY
) -> None:
    """Add one batch of the topic to the open windows, and emit those that ended ``delay`` before the newest message.

    A message of a window that was emitted before still counts: what such
    messages add is held until ``flush_window_counts``.
    """
    spark = batch.sparkSession
    fresh = admit(batch, batch_id, state_dir)
    progress = read_version(spark, f"{state_dir}/newest", NEWEST_SCHEMA, before=batch_id)
    before = progress.first()["newest"] if progress is not None else None
    newest = fresh.select(F.greatest(F.max("timestamp"), F.lit(before).cast("timestamp")).alias("newest"))
    newest = write_state(newest, f"{state_dir}/newest", batch_id).first()["newest"]

    counts = count(fresh.where(F.col("value").isNotNull()).withColumn("text", utf8_text(F.col("value"))))
    held = read_version(spark, f"{state_dir}/open", OPEN_SCHEMA, before=batch_id)
    if held is not None:
        counts = _added_up(counts.unionByName(held.where("not complete").drop("complete")))
    edge = lambda time: F.timestamp_micros(micros(F.lit(time).cast("timestamp")) - duration_micros(delay))
    was_emitted = F.coalesce(F.col("window_end") <= edge(before), F.lit(False))
    _emit(counts, (F.col("window_end") <= edge(newest)) & ~was_emitted, batch_id, state_dir)


def _added_up(counts: DataFrame) -> DataFrame:
    """One row per window and word."""
    return counts.groupBy("window_start", "window_end", "word").agg(F.sum("count").alias("count"))


def start_window_counts(
    messages: DataFrame,
    state_dir: str,
    checkpoint: str,
    delay: str = DELAY,
    count: Callable[[DataFrame], DataFrame] = letter_run_counts,
) -> StreamingQuery:
    """Count what has landed in ``messages`` (a message-log stream) and stop; a later start goes on from there."""
    lines = topic_stream(messages, "lines")
    writer = lines.writeStream.foreachBatch(lambda b, i: count_batch(b, i, state_dir, count, delay))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def flush_window_counts(spark: SparkSession, state_dir: str) -> None:
    """Emit what is still held, as at the end of the input: the open windows, and what came late for emitted ones."""
    done = stored_versions(spark, f"{state_dir}/open")
    if done:
        held = read_version(spark, f"{state_dir}/open", OPEN_SCHEMA).where("not complete").drop("complete")
        _emit(held, F.lit(True), done[-1] + 1, state_dir)


def read_window_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every window emitted so far, with what came late for it before the last flush."""
    out = read_all_versions(spark, f"{state_dir}/emitted", COUNTS_SCHEMA)
    return _added_up(out) if out is not None else spark.createDataFrame([], COUNTS_SCHEMA)


def _count_stored(spark: SparkSession, tables_dir: str, count: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Every window of the whole stored topic; state goes to a new folder under the session's checkpoint folder."""
    utc(spark)
    run = f"{checkpoint_root(spark)}/window-counts-{uuid.uuid4().hex}"
    messages = message_stream(spark, stream_path(tables_dir, "message_log"))
    start_window_counts(messages, f"{run}/state", f"{run}/checkpoint", count=count).awaitTermination()
    flush_window_counts(spark, f"{run}/state")
    return read_window_counts(spark, f"{run}/state")


def windowed_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased ASCII letter runs per word and five-second window, over the whole stored topic."""
    return _count_stored(spark, tables_dir, letter_run_counts)


def streaming_sql_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tokens per word and minute, counted in SQL; every row is final, so all are additions."""
    counts = _count_stored(spark, tables_dir, sql_counts)
    return counts.select("window_start", "word", F.col("count").alias("num"), F.lit(True).alias("is_add"))


def distinct_counts_in_order(counts: DataFrame, outer: str = SIZE) -> DataFrame:
    """Each word's distinct window counts within windows of ``outer``, highest first.

    ``outer`` is a multiple of the counts' own window length.  An outer window
    holds at most one count for each of those, so its ranking is small.
    """
    start = floor_time(F.col("window_start"), outer)
    held = counts.select(start.alias("window_start"), "word", "count").distinct()
    gathered = held.groupBy("window_start", "word").agg(F.sort_array(F.collect_list("count"), asc=False).alias("counts"))
    ranked = gathered.select("window_start", "word", F.posexplode("counts").alias("place", "count"))
    end = F.timestamp_micros(micros(F.col("window_start")) + duration_micros(outer))
    return ranked.select("window_start", end.alias("window_end"), "word", "count", (F.col("place") + 1).alias("position"))


def keyed_window_sort(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each word's distinct counts per five-second window, in order; see ``distinct_counts_in_order``."""
    return distinct_counts_in_order(windowed_word_count(spark, tables_dir))
