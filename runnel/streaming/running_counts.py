"""Running word totals as streams: of the lines topic, with a message for every new total, and of the word emissions."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from runnel.functions.text import utf8_text
from runnel.functions.time import floor_time
from runnel.operators.ordered import rank_in_order
from runnel.plans.settings import latest_setting_text
from runnel.plans.topics import WORD_ORDER, count_messages, space_words
from runnel.plans.words import ORDER, PANE
from runnel.session import checkpoint_root, utc
from runnel.sources.tables import read_table, stream_path
from runnel.streaming.arrivals import admit, message_stream, topic_stream
from runnel.streaming.totals import word_event_stream
from runnel.streaming.versioned import add_unseen, read_all_versions, read_version, write_state, write_version

TOTALS_SCHEMA = StructType([StructField("word", StringType(), True), StructField("total", LongType(), True)])
OUTPUT_SCHEMA = StructType(
    [
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("pos", IntegerType(), True),
        StructField("word", StringType(), True),
        StructField("n", LongType(), True),
        StructField("message", StringType(), True),
    ]
)

EMISSION_SCHEMA = StructType(
    [
        StructField("event_id", LongType(), True),
        StructField("ts", TimestampType(), True),
        StructField("word", StringType(), True),
        StructField("window_start", TimestampType(), True),
        StructField("n", LongType(), True),
    ]
)


def go_on(ranked: DataFrame, finish: Callable[[DataFrame], DataFrame], batch_id: int, state_dir: str) -> None:
    """Write the batch's words with ``n`` counted on from each word's total before the batch.

    ``finish`` puts the counted words into their output form, which keeps
    ``word`` and ``n``.  A batch that is tried again writes the same rows over
    its own, so no total is skipped or repeated.
    """
    spark = ranked.sparkSession
    before = read_version(spark, f"{state_dir}/totals", TOTALS_SCHEMA, before=batch_id)
    if before is None:
        before = spark.createDataFrame([], TOTALS_SCHEMA)
    counted = ranked.join(before, "word", "left").withColumn("n", F.col("n") + F.coalesce("total", F.lit(0)))
    written = write_version(finish(counted), f"{state_dir}/output", batch_id)
    totals = before.union(written.select("word", "n")).groupBy("word").agg(F.max("total").alias("total"))
    write_state(totals, f"{state_dir}/totals", batch_id)


def count_batch(batch: DataFrame, batch_id: int, state_dir: str, conf: str) -> None:
    """Write a message for every new total of a word in the batch.

    Copies of a message count once.  A late message counts on from the totals
    at its arrival.
    """
    fresh = admit(batch, batch_id, state_dir).where(F.col("value").isNotNull())
    words = write_state(space_words(fresh.withColumn("text", utf8_text(F.col("value")))), f"{state_dir}/words", batch_id)
    ranked = rank_in_order(words, ["word"], WORD_ORDER, "timestamp", out="n")
    go_on(ranked, lambda counted: count_messages(counted, conf), batch_id, state_dir)


def start_running_counts(messages: DataFrame, state_dir: str, checkpoint: str, conf: str) -> StreamingQuery:
    """Count what has landed in ``messages`` (a message-log stream) and stop; a later start goes on from there."""
    writer = topic_stream(messages, "lines").writeStream.foreachBatch(lambda b, i: count_batch(b, i, state_dir, conf))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_running_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every message written so far."""
    out = read_all_versions(spark, f"{state_dir}/output", OUTPUT_SCHEMA)
    return out if out is not None else spark.createDataFrame([], OUTPUT_SCHEMA)


def topic_running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every new running total of a space-split word, as ``word --> n == conf``, over the whole stored topic.

    Output, state and checkpoint go to a new folder under the session's
    checkpoint folder.
    """
    utc(spark)
    run = f"{checkpoint_root(spark)}/running-counts-{uuid.uuid4().hex}"
    conf = latest_setting_text(read_table(spark, tables_dir, "settings_history"), "conf").first()["value"]
    messages = message_stream(spark, stream_path(tables_dir, "message_log"))
    start_running_counts(messages, f"{run}/state", f"{run}/checkpoint", conf).awaitTermination()
    return read_running_counts(spark, f"{run}/state")


def count_emissions(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Number the batch's emissions of each word, going on from earlier batches; copies count once, however late."""
    words = batch.where(F.col("word").isNotNull()).select("event_id", "ts", "word")
    fresh = add_unseen(words, batch_id, f"{state_dir}/emissions", ["event_id"], "event_id")
    ranked = rank_in_order(fresh, ["word"], ORDER, "ts", out="n")
    ranked = ranked.withColumn("window_start", floor_time(F.col("ts"), PANE))
    go_on(ranked, lambda counted: counted.select(*EMISSION_SCHEMA.fieldNames()), batch_id, state_dir)


def start_emission_counts(events: DataFrame, state_dir: str, checkpoint: str) -> StreamingQuery:
    """Number what has landed in ``events`` (a word-emission stream) and stop; a later start goes on from there."""
    writer = events.writeStream.foreachBatch(lambda b, i: count_emissions(b, i, state_dir))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_emission_counts(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every numbered emission so far."""
    out = read_all_versions(spark, f"{state_dir}/output", EMISSION_SCHEMA)
    return out if out is not None else spark.createDataFrame([], EMISSION_SCHEMA)


def lifetime_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every stored emission, how many times its word has been seen so far (never reset)."""
    utc(spark)
    run = f"{checkpoint_root(spark)}/emission-counts-{uuid.uuid4().hex}"
    events = word_event_stream(spark, stream_path(tables_dir, "word_events"))
    start_emission_counts(events, f"{run}/state", f"{run}/checkpoint").awaitTermination()
    return read_emission_counts(spark, f"{run}/state")
