"""The message log as a stream, and its messages admitted once each, however late they come."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StringType, StructField, StructType, TimestampType

from runnel.streaming.versioned import add_unseen

MESSAGE_LOG_SCHEMA = StructType(
    [
        StructField("key", BinaryType(), True),
        StructField("value", BinaryType(), True),
        StructField("topic", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("offset", LongType(), True),
        StructField("timestamp", TimestampType(), True),
        StructField("timestampType", IntegerType(), True),
    ]
)

FIELDS = ["partition", "offset", "timestamp", "value"]


def message_stream(spark: SparkSession, source: str, files: str = "*.parquet") -> DataFrame:
    """Message-log rows from the Parquet files of ``source``: a file, a folder of part files, or a landing folder."""
    return spark.readStream.schema(MESSAGE_LOG_SCHEMA).option("pathGlobFilter", files).parquet(source)


def topic_stream(messages: DataFrame, topic: str) -> DataFrame:
    """The messages of one topic, copies included."""
    return messages.where(F.col("topic") == topic).select(*FIELDS)


def admit(batch: DataFrame, batch_id: int, state_dir: str) -> DataFrame:
    """The batch's messages that no batch has had yet, one for each partition and offset.

    They are stored under ``state_dir``, and that table tells copies from new
    messages, so none is left out for coming late.
    """
    return add_unseen(batch.select(*FIELDS), batch_id, f"{state_dir}/messages", ["partition", "offset"], "offset")
