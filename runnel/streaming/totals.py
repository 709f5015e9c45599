"""Word totals kept in a stored table and merged from a stream, batch by batch.

The stream reads word emissions from a folder of Parquet files as they land.
Redelivered copies share an ``event_id``; the ids already counted are kept in a
table beside the totals, so a copy is counted once even when it lands in a
later run.  The read progress lives in the query's checkpoint, so a stopped
query resumes where it left off.

Each micro-batch is merged into the stored table in ``foreachBatch``: the
batch is counted per word (a partial/final hash aggregate), full-outer joined
with the newest stored version, and written as a new version named after the
batch id.  A batch that is replayed after a failure reads the same prior
version and rewrites the same version, so the merge is idempotent.  The table
holds one row per distinct word, so every version stays the size of the
vocabulary, not of the stream.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from runnel.session import checkpoint_root, utc
from runnel.sources.tables import stream_path
from runnel.streaming.versioned import add_unseen, read_version, write_state

WORD_EVENTS_SCHEMA = StructType(
    [
        StructField("event_id", LongType(), False),
        StructField("ts", TimestampType(), False),
        StructField("word", StringType(), True),
        StructField("task_id", IntegerType(), False),
    ]
)

TOTALS_SCHEMA = StructType(
    [
        StructField("word", StringType(), True),
        StructField("total", LongType(), True),
        StructField("last_ts", TimestampType(), True),
    ]
)


def word_event_stream(spark: SparkSession, source: str, files: str = "*.parquet") -> DataFrame:
    """Word emissions landing as Parquet files (names matching ``files``) in ``source``.

    ``source`` is a folder, or a glob such as ``landing/*`` when each delivery
    is a folder of part files.
    """
    return spark.readStream.schema(WORD_EVENTS_SCHEMA).option("pathGlobFilter", files).parquet(source)


def read_word_totals(spark: SparkSession, table_dir: str, before: int | None = None) -> DataFrame | None:
    """The newest stored version of the totals (older than batch ``before``), or None.

    Only the chosen version's files are read: the version is found from the
    folder listing, so the cost stays the size of the vocabulary however many
    batches have been merged.
    """
    return read_version(spark, table_dir, TOTALS_SCHEMA, before)


def merge_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Merge one batch of distinct emissions into the stored totals."""
    spark = batch.sparkSession
    counts = batch.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.max("ts").alias("batch_ts"))
    prior = read_word_totals(spark, table_dir, before=batch_id)
    if prior is None:
        merged = counts.select("word", F.col("n").alias("total"), F.col("batch_ts").alias("last_ts"))
    else:
        merged = prior.join(counts, "word", "full").select(
            "word",
            (F.coalesce(F.col("total"), F.lit(0)) + F.coalesce(F.col("n"), F.lit(0))).alias("total"),
            F.greatest(F.col("last_ts"), F.col("batch_ts")).alias("last_ts"),
        )
    write_state(merged, table_dir, batch_id)


def start_word_totals(
    events: DataFrame, table_dir: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the merge of ``events`` (a word-emission stream) into ``table_dir``.

    With ``available_now`` the query processes what has landed and stops;
    otherwise it keeps running on the default trigger.
    """
    words = events.where(F.col("word").isNotNull()).select("event_id", "ts", "word")

    def run(batch: DataFrame, batch_id: int) -> None:
        merge_batch(add_unseen(batch, batch_id, f"{table_dir}-counted", ["event_id"], "event_id"), batch_id, table_dir)

    writer = words.writeStream.foreachBatch(run).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def word_totals_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the whole word stream of ``tables_dir`` into a fresh totals table and return it.

    The table and the stream checkpoint are made in a new folder under the
    session's checkpoint folder.
    """
    utc(spark)
    run = f"{checkpoint_root(spark)}/word-totals-{uuid.uuid4().hex}"
    query = start_word_totals(word_event_stream(spark, stream_path(tables_dir, "word_events")), f"{run}/table", f"{run}/checkpoint")
    query.awaitTermination()
    return read_word_totals(spark, f"{run}/table")
