"""Word counts per five-minute window as a stream that reports before a window is complete.

Emissions are taken in the order of their ``event_id``.  A word's window fires
at every tenth row, and once more when the watermark, ``DELAY`` behind the
greatest time so far, passes its end.  Rows that come after that are set aside
as late.  The count of each open window and the greatest time are kept after
every batch, so cutting the input into other batches changes nothing.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType, TimestampType

from runnel.functions.time import duration_micros, floor_time, micros
from runnel.operators.firing import early_firings
from runnel.operators.ordered import running_max_before
from runnel.session import checkpoint_root, utc
from runnel.sources.tables import stream_path
from runnel.streaming.totals import word_event_stream
from runnel.streaming.versioned import (
    add_unseen,
    read_all_versions,
    read_version,
    stored_versions,
    write_state,
    write_version,
)

SIZE = "5 minutes"
DELAY = "3.5 seconds"
EVERY = 10

FIRING_SCHEMA = StructType(
    [
        StructField("word", StringType(), True),
        StructField("window_start", TimestampType(), True),
        StructField("window_end", TimestampType(), True),
        StructField("total", LongType(), True),
        StructField("is_final", BooleanType(), True),
    ]
)
OPEN_SCHEMA = StructType(FIRING_SCHEMA.fields[:4])
LATE_SCHEMA = StructType(
    [
        StructField("event_id", LongType(), True),
        StructField("ts", TimestampType(), True),
        StructField("word", StringType(), True),
    ]
)
NEWEST_SCHEMA = StructType([StructField("newest", TimestampType(), True)])
WINDOW = ["word", "window_start", "window_end"]


def _closed(newest: Column) -> Column:
    """Whether the watermark has passed the end of a window when ``newest`` is the greatest time so far."""
    return F.coalesce(micros(F.col("window_end")) <= micros(newest) - duration_micros(DELAY), F.lit(False))


def fire_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Count one batch of emissions into the open windows and write what fires."""
    spark = batch.sparkSession
    words = batch.where(F.col("word").isNotNull()).select("event_id", "ts", "word")
    fresh = add_unseen(words, batch_id, f"{state_dir}/emissions", ["event_id"], "event_id")
    progress = read_version(spark, f"{state_dir}/newest", NEWEST_SCHEMA, before=batch_id)
    before = F.lit(progress.first()["newest"] if progress is not None else None).cast("timestamp")

    start = floor_time(F.col("ts"), SIZE)
    timed = running_max_before(fresh, "event_id", "ts", "newest").withColumn("window_start", start)
    timed = timed.withColumn("window_end", F.timestamp_micros(micros(start) + duration_micros(SIZE)))
    timed = timed.withColumn("is_late", _closed(F.greatest("newest", before)))
    timed = write_state(timed, f"{state_dir}/timed", batch_id)
    write_version(timed.where("is_late").select(*LATE_SCHEMA.fieldNames()), f"{state_dir}/late", batch_id)
    newest = timed.select(F.greatest(F.max("ts"), before).alias("newest"))
    newest = write_state(newest, f"{state_dir}/newest", batch_id).first()["newest"]

    now = timed.where("not is_late").groupBy(*WINDOW).agg(F.count("*").alias("rows"))
    panes = now.withColumn("fired", F.lit(0).cast("bigint"))
    held = read_version(spark, f"{state_dir}/open", OPEN_SCHEMA, before=batch_id)
    if held is not None:
        panes = panes.unionByName(held.select(*WINDOW, F.col("total").alias("rows"), F.col("total").alias("fired")))
        panes = panes.groupBy(*WINDOW).agg(F.sum("rows").alias("rows"), F.sum("fired").alias("fired"))
    panes = write_state(panes, f"{state_dir}/panes", batch_id)
    closed = _closed(F.lit(newest).cast("timestamp"))
    firings = early_firings(panes, ["word"], EVERY).where(F.when(F.col("is_final"), closed).otherwise(F.col("total") > F.col("fired")))
    write_version(firings.select(*FIRING_SCHEMA.fieldNames()), f"{state_dir}/firings", batch_id)
    write_state(panes.where(~closed).select(*WINDOW, F.col("rows").alias("total")), f"{state_dir}/open", batch_id)


def start_early_firing(events: DataFrame, state_dir: str, checkpoint: str) -> StreamingQuery:
    """Count what has landed in ``events`` (a word-emission stream) and stop; a later start goes on from there."""
    writer = events.writeStream.foreachBatch(lambda b, i: fire_batch(b, i, state_dir))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def flush_early_firing(spark: SparkSession, state_dir: str) -> None:
    """Fire the windows still open, as at the end of the input.

    Emissions that come after all reopen them: the next batch writes its own firings in place of these.
    """
    done = stored_versions(spark, f"{state_dir}/open")
    if done:
        held = read_version(spark, f"{state_dir}/open", OPEN_SCHEMA)
        write_version(held.withColumn("is_final", F.lit(True)), f"{state_dir}/firings", done[-1] + 1)


def read_firings(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every firing so far."""
    out = read_all_versions(spark, f"{state_dir}/firings", FIRING_SCHEMA)
    return out if out is not None else spark.createDataFrame([], FIRING_SCHEMA)


def read_late_emissions(spark: SparkSession, state_dir: str) -> DataFrame:
    """Emissions that came after their window had closed."""
    out = read_all_versions(spark, f"{state_dir}/late", LATE_SCHEMA)
    return out if out is not None else spark.createDataFrame([], LATE_SCHEMA)


def early_firing_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every firing over the whole stored word stream; state goes to a new folder under the checkpoint folder."""
    utc(spark)
    run = f"{checkpoint_root(spark)}/early-firing-{uuid.uuid4().hex}"
    events = word_event_stream(spark, stream_path(tables_dir, "word_events"))
    start_early_firing(events, f"{run}/state", f"{run}/checkpoint").awaitTermination()
    flush_early_firing(spark, f"{run}/state")
    return read_firings(spark, f"{run}/state")
