"""Failed-login warnings computed continuously from a stream of login attempts.

The batch job (``runnel.plans.logins``) pairs every attempt with the previous
attempt of the same user.  Here attempts land as Parquet files and are paired
as they arrive, with the same result, using tables versioned per micro-batch
(``runnel.streaming.versioned``):

* ``pending``: attempts newer than the watermark, the greatest time seen
  minus ``delay``.  They wait, because an earlier attempt of the same user may
  still arrive.
* ``last``: each user's latest attempt already paired, the left side of the
  user's next pair.
* ``progress``: the greatest time seen.
* ``warnings`` and ``late``: one version per batch, read together.  An attempt
  that arrives after a later attempt of its user was paired cannot be placed
  in order any more; it is kept in ``late`` rather than paired wrongly.

Each batch pairs the ready attempts with ``adjacent_pairs`` over the union of
``last`` and those attempts, so the work is a keyed, bucketed window over the
batch and one row per user, never a scan of the history.  Redelivered copies
(same ``event_id``) are removed by ``dropDuplicates`` in the stream's state
store.  A replayed batch reads the same prior versions and rewrites its own,
so a lost executor or a restart does not change the result.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from runnel.functions.time import duration_micros, micros
from runnel.operators.patterns import adjacent_pairs
from runnel.session import checkpoint_root, utc
from runnel.sources.tables import stream_path
from runnel.streaming.versioned import read_all_versions, read_version, stored_versions, write_state, write_version

LOGIN_SCHEMA = StructType(
    [
        StructField("event_id", LongType(), False),
        StructField("ts", TimestampType(), False),
        StructField("user_id", StringType(), False),
        StructField("ip", StringType(), True),
        StructField("event_type", StringType(), True),
    ]
)

WARNING_SCHEMA = StructType(
    [
        StructField("event_id", LongType(), True),
        StructField("prev_event_id", LongType(), True),
        StructField("ts", TimestampType(), True),
        StructField("user_id", StringType(), True),
        StructField("ip", StringType(), True),
        StructField("event_type", StringType(), True),
    ]
)

PROGRESS_SCHEMA = StructType([StructField("max_ts", TimestampType(), True)])

FIELDS = [f.name for f in LOGIN_SCHEMA.fields]
ORDER = ["ts", "event_id"]

#: How long an attempt waits for earlier attempts of its user to arrive.
DEFAULT_DELAY = "1 hour"


def login_stream(
    spark: SparkSession, source: str, files: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Login attempts landing as Parquet files (names matching ``files``) in ``source``.

    ``files_per_batch`` bounds how many new files one micro-batch takes.
    """
    reader = spark.readStream.schema(LOGIN_SCHEMA).option("pathGlobFilter", files)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def _tables(state_dir: str) -> dict[str, str]:
    return {name: f"{state_dir}/{name}" for name in ("pending", "last", "progress", "warnings", "late")}


def _empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema)


def pair_batch(
    spark: SparkSession,
    batch: DataFrame | None,
    batch_id: int,
    state_dir: str,
    delay: str | None,
    within: str = "1 second",
) -> None:
    """Pair the attempts that are ready after this batch and store the new state.

    ``delay`` None releases every pending attempt (the end of the input).
    """
    t = _tables(state_dir)
    pending = read_version(spark, t["pending"], LOGIN_SCHEMA, before=batch_id)
    pool = batch.select(*FIELDS) if batch is not None else _empty(spark, LOGIN_SCHEMA)
    if pending is not None:
        pool = pool.unionByName(pending)
    last = read_version(spark, t["last"], LOGIN_SCHEMA, before=batch_id)
    progress = read_version(spark, t["progress"], PROGRESS_SCHEMA, before=batch_id)

    seen = pool.agg(F.max("ts").alias("max_ts"))
    if progress is not None:
        seen = seen.unionByName(progress).agg(F.max("max_ts").alias("max_ts"))
    max_ts = seen.first()["max_ts"]

    # An attempt ordered before its user's last paired attempt is late.
    if last is not None:
        edge = last.select("user_id", F.struct(*[F.col(c).alias(c) for c in ORDER]).alias("__edge"))
        pool = pool.join(edge, "user_id", "left")
        is_late = F.coalesce(F.struct(*[F.col(c).alias(c) for c in ORDER]) <= F.col("__edge"), F.lit(False))
        pool = pool.withColumn("__late", is_late).drop("__edge")
    else:
        pool = pool.withColumn("__late", F.lit(False))
    pool = pool.persist()
    late = pool.where("__late").select(*FIELDS)
    on_time = pool.where(~F.col("__late")).drop("__late")

    if delay is None or max_ts is None:
        ready, waiting = on_time, _empty(spark, LOGIN_SCHEMA)
    else:
        watermark = F.timestamp_micros(micros(F.lit(max_ts)) - F.lit(duration_micros(delay)))
        ready = on_time.where(F.col("ts") <= watermark)
        waiting = on_time.where(F.col("ts") > watermark)

    tagged = ready.withColumn("__new", F.lit(True))
    if last is not None:
        tagged = tagged.unionByName(last.withColumn("__new", F.lit(False)))
    pairs = adjacent_pairs(tagged, ["user_id"], ORDER, "ts", F.col("event_type") == "fail", within, ["event_id"])
    warnings = pairs.where("__new").select(
        "event_id", F.col("prev.event_id").alias("prev_event_id"), "ts", "user_id", "ip", "event_type"
    )
    order_key = F.struct(*[F.col(c) for c in ORDER])
    new_last = tagged.groupBy("user_id").agg(F.max_by(F.struct(*FIELDS), order_key).alias("__row")).select("__row.*")

    write_version(warnings, t["warnings"], batch_id)
    write_version(late, t["late"], batch_id)
    write_state(waiting, t["pending"], batch_id)
    write_state(new_last.select(*FIELDS), t["last"], batch_id)
    write_state(spark.createDataFrame([(max_ts,)], PROGRESS_SCHEMA), t["progress"], batch_id)
    pool.unpersist()


def start_login_warnings(
    attempts: DataFrame, state_dir: str, checkpoint: str, delay: str = DEFAULT_DELAY, available_now: bool = True
) -> StreamingQuery:
    """Start pairing ``attempts`` (a login stream) into the tables under ``state_dir``."""
    distinct = attempts.dropDuplicates(["event_id"])
    writer = distinct.writeStream.foreachBatch(
        lambda b, i: pair_batch(b.sparkSession, b, i, state_dir, delay)
    ).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def flush_login_warnings(spark: SparkSession, state_dir: str) -> None:
    """Pair every attempt still pending, as at the end of the input."""
    done = stored_versions(spark, _tables(state_dir)["progress"])
    pair_batch(spark, None, (done[-1] + 1) if done else 0, state_dir, None)


def read_warnings(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every warning emitted so far."""
    out = read_all_versions(spark, _tables(state_dir)["warnings"], WARNING_SCHEMA)
    return out if out is not None else _empty(spark, WARNING_SCHEMA)


def read_late(spark: SparkSession, state_dir: str) -> DataFrame:
    """Attempts that arrived after a later attempt of their user was paired."""
    out = read_all_versions(spark, _tables(state_dir)["late"], LOGIN_SCHEMA)
    return out if out is not None else _empty(spark, LOGIN_SCHEMA)


def streamed_failed_login_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-user failed-login warnings over the login table read as a stream, then flushed.

    The stream state and checkpoint go to a new folder under the session's
    checkpoint folder.
    """
    utc(spark)
    run = f"{checkpoint_root(spark)}/login-warnings-{uuid.uuid4().hex}"
    query = start_login_warnings(login_stream(spark, stream_path(tables_dir, "login_events")), f"{run}/state", f"{run}/checkpoint")
    query.awaitTermination()
    flush_login_warnings(spark, f"{run}/state")
    return read_warnings(spark, f"{run}/state")
