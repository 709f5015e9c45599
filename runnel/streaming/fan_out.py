"""The word stream sent to two labelled outputs from one read."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from runnel.plans.words import fan_out
from runnel.session import checkpoint_root, utc
from runnel.sources.tables import stream_path
from runnel.streaming.totals import word_event_stream
from runnel.streaming.versioned import add_unseen, read_branches, write_branches

BRANCH_SCHEMA = StructType(
    [
        StructField("branch", StringType(), True),
        StructField("event_id", LongType(), True),
        StructField("ts", TimestampType(), True),
        StructField("word", StringType(), True),
        StructField("weight", IntegerType(), True),
    ]
)


def fan_out_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Write the batch's new emissions to both branches; copies of an emission count once, however late."""
    fresh = add_unseen(batch.select("event_id", "ts", "word"), batch_id, f"{state_dir}/emissions", ["event_id"], "event_id")
    write_branches(fan_out(fresh), f"{state_dir}/branches", "branch", batch_id)


def start_fan_out(events: DataFrame, state_dir: str, checkpoint: str) -> StreamingQuery:
    """Send on what has landed in ``events`` (a word-emission stream) and stop; a later start goes on from there."""
    writer = events.writeStream.foreachBatch(lambda b, i: fan_out_batch(b, i, state_dir))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_branch(spark: SparkSession, state_dir: str, branch: str | None = None) -> DataFrame:
    """What went to one branch so far, or to both."""
    return read_branches(spark, f"{state_dir}/branches", BRANCH_SCHEMA, "branch", branch)


def weighted_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both branches of the whole stored word stream, written to a new folder under the checkpoint folder."""
    utc(spark)
    run = f"{checkpoint_root(spark)}/fan-out-{uuid.uuid4().hex}"
    start_fan_out(word_event_stream(spark, stream_path(tables_dir, "word_events")), f"{run}/state", f"{run}/checkpoint").awaitTermination()
    return read_branch(spark, f"{run}/state")
