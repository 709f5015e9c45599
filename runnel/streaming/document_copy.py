"""Every message of a log copied once into a table of documents, as a stream that resumes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType, TimestampType

from runnel.plans.topics import message_documents
from runnel.session import checkpoint_root, utc
from runnel.sources.tables import stream_path
from runnel.streaming.arrivals import message_stream
from runnel.streaming.versioned import add_unseen, read_all_versions

DOCUMENT_SCHEMA = StructType(
    [
        StructField("doc_id", StringType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("key", StringType(), True),
        StructField("value", StringType(), True),
        StructField("timestamp", TimestampType(), True),
    ]
)


def copy_batch(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Add the batch's messages to the documents; those already stored, or tried before, add nothing."""
    add_unseen(message_documents(batch), batch_id, table_dir, ["topic", "partition", "offset"], "offset")


def start_document_copy(messages: DataFrame, table_dir: str, checkpoint: str) -> StreamingQuery:
    """Copy what has landed in ``messages`` (a message-log stream) and stop; a later start goes on from there."""
    writer = messages.writeStream.foreachBatch(lambda b, i: copy_batch(b, i, table_dir))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_documents(spark: SparkSession, table_dir: str) -> DataFrame:
    """Every document stored so far."""
    out = read_all_versions(spark, table_dir, DOCUMENT_SCHEMA)
    return out if out is not None else spark.createDataFrame([], DOCUMENT_SCHEMA)


def topic_to_document_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole stored message log as documents, in a new table under the session's checkpoint folder."""
    utc(spark)
    run = f"{checkpoint_root(spark)}/document-copy-{uuid.uuid4().hex}"
    messages = message_stream(spark, stream_path(tables_dir, "message_log"))
    start_document_copy(messages, f"{run}/documents", f"{run}/checkpoint").awaitTermination()
    return read_documents(spark, f"{run}/documents")
