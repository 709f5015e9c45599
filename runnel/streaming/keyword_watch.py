"""Messages of the lines topic matched, as they arrive, against keywords that are added while the job runs."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from runnel.functions.text import utf8_text
from runnel.operators.lookups import keyword_matches, keyword_rules
from runnel.session import checkpoint_root, utc
from runnel.sources.tables import stream_path
from runnel.streaming.arrivals import admit, message_stream, topic_stream
from runnel.streaming.versioned import read_all_versions, write_state, write_version

HIT_SCHEMA = StructType(
    [
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("keyword", StringType(), True),
        StructField("value", StringType(), True),
    ]
)


def watch_batch(batch: DataFrame, batch_id: int, state_dir: str, keywords_path: str) -> None:
    """Write a row for each message of the batch and keyword in it that had arrived by the message's time.

    The keyword table is read again for every batch, so a keyword that lands
    while the job runs applies from the next batch on.
    """
    fresh = admit(batch, batch_id, state_dir).where(F.col("value").isNotNull())
    rules = write_state(keyword_rules(batch.sparkSession.read.parquet(keywords_path)), f"{state_dir}/rules", batch_id)
    hits = keyword_matches(fresh.withColumn("value", utf8_text(F.col("value"))), "value", "timestamp", rules)
    # A message is repeated for each of its keywords, which zstd stores in a few bytes.
    write_version(hits.select(*HIT_SCHEMA.fieldNames()), f"{state_dir}/hits", batch_id, compression="zstd")


def start_keyword_watch(messages: DataFrame, keywords_path: str, state_dir: str, checkpoint: str) -> StreamingQuery:
    """Match what has landed in ``messages`` (a message-log stream) and stop; a later start goes on from there."""
    lines = topic_stream(messages, "lines")
    writer = lines.writeStream.foreachBatch(lambda b, i: watch_batch(b, i, state_dir, keywords_path))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_hits(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every match so far."""
    out = read_all_versions(spark, f"{state_dir}/hits", HIT_SCHEMA)
    return out if out is not None else spark.createDataFrame([], HIT_SCHEMA)


def keyword_watch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The matches of the whole stored topic; state goes to a new folder under the session's checkpoint folder."""
    utc(spark)
    run = f"{checkpoint_root(spark)}/keyword-watch-{uuid.uuid4().hex}"
    messages = message_stream(spark, stream_path(tables_dir, "message_log"))
    keywords = f"{tables_dir.rstrip('/')}/keyword_events.parquet"
    start_keyword_watch(messages, keywords, f"{run}/state", f"{run}/checkpoint").awaitTermination()
    return read_hits(spark, f"{run}/state")
