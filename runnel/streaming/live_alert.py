"""The threshold alert as a running stream.

* The message log is read as a stream of Parquet files, and each message is
  taken once, however late it comes (``arrivals``).
* In ``foreachBatch`` the settings store is read again, and each row gets the
  ``threshold`` version current when it is processed: an operator who changes
  the threshold changes what happens to every row from then on.  ``at`` names
  another time to look it up for, such as the row's own.  Messages that do
  not parse go to a quarantine table.
* A row's position ``n`` in its word's 5-minute window counts the rows
  processed before it: the stored per-window counts of earlier batches plus
  its rank in this batch in ``(ts, partition, offset)`` order.
* The index of held rows, seeded from the stored held documents, is kept as a
  table of JSON documents.  The batch's alerts release the index rows and the
  batch's earlier held rows of their word.  Released, alert and passed rows go
  to a folder each, and the rows still held form the next index version.

Counts, index and outputs are versioned by batch id (``versioned``), and the
stream's checkpoint records which batches are done, so a stopped or failed
job resumes without losing or re-emitting a held row.  All state is tables
and a word's rows are split by time, so no word is gathered into one task.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from runnel.functions.records import held_document, parse_stamped
from runnel.functions.text import utf8_text
from runnel.functions.time import floor_time
from runnel.operators import alerts
from runnel.operators.ordered import rank_in_order
from runnel.plans.alerting import ORDER, WINDOW, hourly_routes, prior_held_documents
from runnel.plans.settings import with_setting
from runnel.session import checkpoint_root, utc
from runnel.sources.tables import read_table, stream_path
from runnel.streaming.arrivals import admit, message_stream, topic_stream
from runnel.streaming.versioned import read_all_versions, read_branches, read_version, write_branches, write_state, write_version

INDEX_SCHEMA = StructType(
    [
        StructField("source_id", StringType(), True),
        StructField("word", StringType(), True),
        StructField("ts", TimestampType(), True),
        StructField("source", StringType(), True),
    ]
)

COUNTS_SCHEMA = StructType(
    [
        StructField("word", StringType(), True),
        StructField("window_start", TimestampType(), True),
        StructField("n", LongType(), True),
    ]
)

EMITTED_SCHEMA = StructType(
    [
        StructField("source_id", StringType(), True),
        StructField("word", StringType(), True),
        StructField("ts", TimestampType(), True),
        StructField("threshold_at", TimestampType(), True),
        StructField("threshold", IntegerType(), True),
        StructField("n", LongType(), True),
        StructField("flag", IntegerType(), True),
        StructField("route", StringType(), True),
        StructField("release_ts", TimestampType(), True),
    ]
)

QUARANTINE_SCHEMA = StructType(
    [
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("raw", StringType(), True),
        StructField("batch_id", LongType(), True),
    ]
)

def _paths(state_dir: str) -> dict[str, str]:
    return {name: f"{state_dir}/{name}" for name in ("emitted", "index", "counts", "quarantine")}


def _starting_index(spark: SparkSession, held_path: str | None) -> DataFrame:
    """Held rows before the first batch: the valid stored documents, or none."""
    if held_path is None:
        return spark.createDataFrame([], INDEX_SCHEMA)
    return prior_held_documents(spark.read.parquet(held_path))[0]


def alert_batch(
    batch: DataFrame,
    batch_id: int,
    state_dir: str,
    settings_path: str,
    held_path: str | None = None,
    default: int | None = None,
    at: Column | None = None,
) -> None:
    """Run the alert over one micro-batch of distinct stamped messages.

    ``batch`` has ``partition, offset, timestamp, value``.  ``at`` is the time whose
    threshold applies to a row, by default the clock.  Reads the newest
    counts and index older than ``batch_id`` and writes this batch's versions
    of every table under ``state_dir``.
    """
    spark = batch.sparkSession
    paths = _paths(state_dir)
    raw = utf8_text(F.col("value"))
    whole = F.coalesce(F.is_valid_utf8(F.col("value").cast("string")), F.lit(False))
    parsed = batch.select(
        "partition",
        "offset",
        "timestamp",
        raw.alias("raw"),
        parse_stamped(raw).alias("p"),
        whole.alias("whole"),
    )
    parsed = parsed.withColumn("is_valid", F.col("p.is_valid") & F.col("whole")).select("partition", "offset", "timestamp", "raw", "p.word", "p.ts", "is_valid")
    parsed = parsed.persist()
    try:
        bad = parsed.where(~F.col("is_valid")).select(
            "partition", "offset", "timestamp", "raw", F.lit(batch_id).cast("bigint").alias("batch_id")
        )
        write_version(bad, paths["quarantine"], batch_id)

        rows = parsed.where("is_valid").select(
            F.concat_ws("-", F.col("partition").cast("string"), F.col("offset").cast("string")).alias("source_id"),
            "partition",
            "offset",
            "word",
            "ts",
            (F.current_timestamp() if at is None else at).alias("threshold_at"),
            floor_time(F.col("ts"), WINDOW).alias("window_start"),
        )
        # The store is read afresh for every batch, so a version written while
        # the job runs applies to every row processed after it.
        settings = spark.read.parquet(settings_path)
        rows = with_setting(rows, settings, "threshold", "threshold_at", "threshold", default=default)

        counts = read_version(spark, paths["counts"], COUNTS_SCHEMA, before=batch_id)
        ranked = rank_in_order(rows, ["word", "window_start"], ORDER, "ts", out="k")
        if counts is not None:
            ranked = ranked.join(counts.withColumnRenamed("n", "before"), ["word", "window_start"], "left")
        else:
            ranked = ranked.withColumn("before", F.lit(None).cast("bigint"))
        counted = ranked.withColumn("n", (F.coalesce(F.col("before"), F.lit(0)) + F.col("k")).cast("bigint"))
        flagged = counted.withColumn("flag", alerts.compare_to_threshold(F.col("n"), F.col("threshold")))

        index = read_version(spark, paths["index"], INDEX_SCHEMA, before=batch_id)
        if index is None:
            index = _starting_index(spark, held_path)
        plan = alerts.release_plan(flagged, ["word"], ORDER, "ts", "source_id", prior=index.select("source_id", "word", "ts")).persist()
        try:
            out = alerts.emitted(plan).select(*[F.col(f.name).cast(f.dataType) for f in EMITTED_SCHEMA.fields])
            write_branches(out, paths["emitted"], "route", batch_id)
            document = held_document(F.col("word"), F.col("ts"), F.lit(0))
            write_state(alerts.still_held(plan).select("source_id", "word", "ts", document.alias("source")), paths["index"], batch_id)
        finally:
            plan.unpersist()

        batch_counts = counted.groupBy("word", "window_start").agg(F.max("n").alias("n"))
        if counts is not None:
            merged = counts.join(batch_counts.withColumnRenamed("n", "now"), ["word", "window_start"], "full")
            batch_counts = merged.select("word", "window_start", F.coalesce(F.col("now"), F.col("n")).alias("n"))
        write_state(batch_counts, paths["counts"], batch_id)
    finally:
        parsed.unpersist()


def start_live_alert(
    messages: DataFrame,
    settings_path: str,
    state_dir: str,
    checkpoint: str,
    held_path: str | None = None,
    default: int | None = None,
    available_now: bool = True,
    at: Column | None = None,
) -> StreamingQuery:
    """Start the alert over ``messages`` (a message-log stream).

    ``settings_path`` is the settings store, read every batch; ``held_path``
    the stored held documents that seed the index on the first batch.  With
    ``available_now`` the query processes what has landed and stops.
    """
    arrivals = topic_stream(messages, "stamped")

    def run(batch: DataFrame, batch_id: int) -> None:
        alert_batch(admit(batch, batch_id, state_dir), batch_id, state_dir, settings_path, held_path, default, at)

    writer = arrivals.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_emitted(spark: SparkSession, state_dir: str, route: str | None = None) -> DataFrame:
    """Every row the alert has emitted so far, or those of one route, which has its own folder."""
    return read_branches(spark, _paths(state_dir)["emitted"], EMITTED_SCHEMA, "route", route)


def read_index(spark: SparkSession, state_dir: str) -> DataFrame:
    """The document index of rows still held after the newest batch."""
    out = read_version(spark, _paths(state_dir)["index"], INDEX_SCHEMA)
    return out if out is not None else spark.createDataFrame([], INDEX_SCHEMA)


def read_quarantine(spark: SparkSession, state_dir: str) -> DataFrame:
    """Stamped messages that did not parse, with the batch that read them."""
    out = read_all_versions(spark, _paths(state_dir)["quarantine"], QUARANTINE_SCHEMA)
    return out if out is not None else spark.createDataFrame([], QUARANTINE_SCHEMA)


def _run_stored(spark: SparkSession, tables_dir: str, at: Column | None = None) -> str:
    """Run the alert over the whole stored message log and return the new folder that holds its state and outputs."""
    utc(spark)
    base = tables_dir.rstrip("/")
    run = f"{checkpoint_root(spark)}/live-alert-{uuid.uuid4().hex}"
    start_live_alert(
        message_stream(spark, stream_path(tables_dir, "message_log")),
        settings_path=f"{base}/settings_history.parquet",
        state_dir=f"{run}/state",
        checkpoint=f"{run}/checkpoint",
        held_path=f"{base}/held_documents.parquet",
        at=at,
    ).awaitTermination()
    return f"{run}/state"


def live_threshold_alert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert's output over the stored log, under the threshold that is current now."""
    return read_emitted(spark, _run_stored(spark, tables_dir))


def threshold_alert_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alert's output over the stored log, each row under the threshold of its own time."""
    emitted = read_emitted(spark, _run_stored(spark, tables_dir, F.col("ts")))
    return emitted.select("source_id", "word", "ts", "flag", "route", "release_ts")


def held_index_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index after that run; stored documents that do not parse stay in it as they were."""
    index = read_index(spark, _run_stored(spark, tables_dir, F.col("ts"))).select("source_id", "word", "ts")
    return index.unionByName(prior_held_documents(read_table(spark, tables_dir, "held_documents"))[1])


def route_counts_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows of each route's folder per hour: of release, or of the row when passed."""
    return hourly_routes(read_emitted(spark, _run_stored(spark, tables_dir, F.col("ts"))))
