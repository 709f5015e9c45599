"""A word index of the lines topic, kept as a stream, and the search for words and phrases in it."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from runnel.functions.text import unicode_words, utf8_text
from runnel.session import checkpoint_root, utc
from runnel.sources.tables import stream_path
from runnel.streaming.arrivals import admit, message_stream, topic_stream
from runnel.streaming.versioned import read_all_versions, write_version

#: Offsets that one stored row covers, so that a frequent word's row stays small.
SPAN = 100_000

POSTING = StructType([StructField("offset", LongType(), True), StructField("positions", ArrayType(IntegerType()), True)])
INDEX_SCHEMA = StructType(
    [
        StructField("word", StringType(), True),
        StructField("partition", IntegerType(), True),
        StructField("span", LongType(), True),
        StructField("postings", ArrayType(POSTING), True),
    ]
)


def postings(messages: DataFrame) -> DataFrame:
    """The index rows of ``messages`` (``partition, offset, text``): a word's places in up to ``SPAN`` offsets."""
    words = messages.select("partition", "offset", F.posexplode(unicode_words(F.col("text"))).alias("at", "word"))
    places = words.groupBy("word", "partition", "offset").agg(F.array_sort(F.collect_list("at")).alias("positions"))
    span = F.floor(F.col("offset") / SPAN).alias("span")
    entries = F.array_sort(F.collect_list(F.struct("offset", "positions")))
    return places.groupBy("word", "partition", span).agg(entries.alias("postings"))


def index_batch(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    """Add the batch's new messages to the index; copies of messages add nothing, however late.

    Rows lie sorted by word, so that a search skips the files and row groups of
    other words.
    """
    fresh = admit(batch, batch_id, state_dir).where(F.col("value").isNotNull())
    rows = postings(fresh.withColumn("text", utf8_text(F.col("value"))))
    in_order = rows.repartitionByRange("word", "partition", "span").sortWithinPartitions("word", "partition", "span")
    write_version(in_order.select(*INDEX_SCHEMA.fieldNames()), f"{state_dir}/index", batch_id)


def start_word_index(messages: DataFrame, state_dir: str, checkpoint: str) -> StreamingQuery:
    """Index what has landed in ``messages`` (a message-log stream) and stop; a later start goes on from there."""
    writer = topic_stream(messages, "lines").writeStream.foreachBatch(lambda b, i: index_batch(b, i, state_dir))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def read_index(spark: SparkSession, state_dir: str) -> DataFrame:
    """The stored index rows; a word has one for each span of offsets and batch."""
    out = read_all_versions(spark, f"{state_dir}/index", INDEX_SCHEMA)
    return out if out is not None else spark.createDataFrame([], INDEX_SCHEMA)


def find_phrase(index: DataFrame, phrase: Sequence[str]) -> DataFrame:
    """``partition, offset, position`` wherever the words of ``phrase`` (lower-case) stand next to each other.

    Only the rows of these words are read.  ``position`` is the place of the
    first word; a phrase without words is found nowhere.
    """
    terms = F.array(*(F.struct(F.lit(word).alias("word"), F.lit(i).alias("nth")) for i, word in enumerate(phrase)))
    if not phrase:
        return index.where(F.lit(False)).selectExpr("partition", "span AS offset", "0 AS position")
    rows = index.where(F.col("word").isin(*phrase)).select("word", "partition", F.explode("postings").alias("entry"))
    places = rows.select("word", "partition", "entry.offset", F.explode("entry.positions").alias("at"))
    nth = F.explode(F.filter(terms, lambda term: term["word"] == F.col("word")))
    starts = places.select("partition", "offset", "at", nth.alias("term"))
    starts = starts.select("partition", "offset", (F.col("at") - F.col("term.nth")).alias("position"))
    whole = starts.groupBy("partition", "offset", "position").agg(F.count(F.lit(1)).alias("met"))
    return whole.where(F.col("met") == len(phrase)).drop("met")


def whole_postings(index: DataFrame) -> DataFrame:
    """One row for each word and partition, with all its ``postings`` by offset."""
    merged = index.groupBy("word", "partition").agg(F.array_sort(F.flatten(F.collect_list("postings"))).alias("postings"))
    occurrences = F.aggregate("postings", F.lit(0).cast("bigint"), lambda n, entry: n + F.size(entry["positions"]))
    messages = F.size("postings").cast("bigint")
    return merged.select("word", "partition", messages.alias("messages"), occurrences.alias("occurrences"), "postings")


def message_word_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The index of the whole stored topic; its table goes to a new folder under the session's checkpoint folder."""
    utc(spark)
    run = f"{checkpoint_root(spark)}/word-index-{uuid.uuid4().hex}"
    messages = message_stream(spark, stream_path(tables_dir, "message_log"))
    start_word_index(messages, f"{run}/state", f"{run}/checkpoint").awaitTermination()
    return whole_postings(read_index(spark, f"{run}/state"))


MESSAGE_WORD_INDEX_SQL = """
WITH lines AS (
  SELECT DISTINCT "partition", "offset", decode(value) AS text FROM message_log WHERE topic = 'lines' AND value IS NOT NULL
), listed AS (SELECT "partition", "offset", regexp_extract_all(lower(text), '[\\p{L}\\p{M}\\p{N}]+') AS words FROM lines
), placed AS (
  SELECT "partition", "offset", words[i] AS word, (i - 1)::INTEGER AS pos FROM listed, range(1, len(words) + 1) r(i)
), entries AS (
  SELECT word, "partition", "offset", list(pos ORDER BY pos) AS positions FROM placed GROUP BY ALL
)
SELECT word, "partition", count(*) AS messages, sum(len(positions))::BIGINT AS occurrences,
       list({'offset': "offset", 'positions': positions} ORDER BY "offset") AS postings
FROM entries GROUP BY word, "partition"
"""
