"""Distinct users since midnight, reported as the day goes on."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DateType, LongType, StringType, StructField, StructType, TimestampType

from runnel.functions.time import duration_micros, floor_time, micros
from runnel.operators.users import daily_users_by_step
from runnel.session import checkpoint_root, utc
from runnel.sources.tables import stream_path
from runnel.streaming.login_warnings import login_stream
from runnel.streaming.versioned import read_all_versions, read_version, stored_versions, write_state, write_version

DELAY = "1 minute"  # how long a step waits for late events before it is reported
FIRST_SCHEMA = StructType([StructField("user_id", StringType(), True), StructField("ts", TimestampType(), True)])
NEWEST_SCHEMA = StructType([StructField("newest", TimestampType(), True)])
STEP_SCHEMA = StructType(
    [StructField("day", DateType(), True), StructField("step_end", TimestampType(), True), StructField("users", LongType(), True)]
)


def _edge(newest: datetime | None) -> Column:
    """Steps up to here are reported when ``newest`` is the greatest time so far."""
    return F.timestamp_micros(micros(F.lit(newest).cast("timestamp")) - duration_micros(DELAY))


def _newest(spark: SparkSession, state_dir: str, before: int | None = None) -> datetime | None:
    stored = read_version(spark, f"{state_dir}/newest", NEWEST_SCHEMA, before=before)
    return stored.first()["newest"] if stored is not None else None


def report_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Take in a batch of events and report the steps whose time has passed since the last one.

    Kept are each user's first event of the days not yet reported to their end.
    A late event counts from the next reported step of its day on; one
    for a day that is over changes nothing.
    """
    spark = batch.sparkSession
    before = _newest(spark, state_dir, batch_id)
    rows = batch.select("user_id", "ts")
    newest = rows.select(F.greatest(F.max("ts"), F.lit(before).cast("timestamp")).alias("newest"))
    newest = write_state(newest, f"{state_dir}/newest", batch_id).first()["newest"]

    held = read_version(spark, f"{state_dir}/firsts", FIRST_SCHEMA, before=batch_id)
    if held is not None:
        rows = rows.unionByName(held).where(F.col("ts") >= floor_time(_edge(before), "1 day"))
    firsts = rows.groupBy("user_id", floor_time(F.col("ts"), "1 day").alias("day")).agg(F.min("ts").alias("ts"))
    firsts = write_state(firsts.select("user_id", "ts"), f"{state_dir}/firsts", batch_id)
    _report(firsts, before, F.col("step_end") <= _edge(newest), batch_id, state_dir)


def _report(firsts: DataFrame, before: datetime | None, now: Column, batch_id: int, state_dir: str) -> None:
    since = firsts.sparkSession.range(1).select(_edge(before)).first()[0]
    steps = daily_users_by_step(firsts, "user_id", "ts", since=since)
    new = F.lit(True) if before is None else F.col("step_end") > _edge(before)
    write_version(steps.where(new & now), f"{state_dir}/steps", batch_id)


def flush_daily_users(spark: SparkSession, state_dir: str) -> None:
    """Report the last day's steps up to midnight, as at the end of the input."""
    done = stored_versions(spark, f"{state_dir}/firsts")
    if done:
        firsts = read_version(spark, f"{state_dir}/firsts", FIRST_SCHEMA)
        _report(firsts, _newest(spark, state_dir), F.lit(True), done[-1] + 1, state_dir)


def start_daily_users(events: DataFrame, state_dir: str, checkpoint: str) -> StreamingQuery:
    """Take in what has landed in ``events`` (a login-event stream) and stop; a later start goes on from there."""
    writer = events.writeStream.foreachBatch(lambda b, i: report_batch(b, i, state_dir))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_steps(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every step reported so far."""
    out = read_all_versions(spark, f"{state_dir}/steps", STEP_SCHEMA)
    return out if out is not None else spark.createDataFrame([], STEP_SCHEMA)


def cumulative_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 5 minutes of the stored login events, the distinct users since midnight UTC."""
    utc(spark)
    run = f"{checkpoint_root(spark)}/daily-users-{uuid.uuid4().hex}"
    start_daily_users(login_stream(spark, stream_path(tables_dir, "login_events")), f"{run}/state", f"{run}/checkpoint").awaitTermination()
    flush_daily_users(spark, f"{run}/state")
    return read_steps(spark, f"{run}/state")
