"""Word counts per window in SQL over a stream with a watermark.

Spark keeps the open windows and the ids that tell copies apart in its state
store, and drops both as the watermark passes them, so state does not grow with
the stream.  Each window is written once, when it is complete.  Rows later than
``DELAY`` are dropped, and ``dropped_rows`` tells how many.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from runnel.session import checkpoint_root, utc
from runnel.sources.tables import stream_path
from runnel.streaming.totals import WORD_EVENTS_SCHEMA, word_event_stream
from runnel.streaming.window_counts import COUNTS_SCHEMA

DELAY = "1 day"
END = datetime(9999, 1, 1, tzinfo=timezone.utc)  # the time of the row that ends a stream

WINDOW_COUNTS_VIEW_SQL = """
SELECT window.start AS window_start, window.end AS window_end, word, count(*) AS count
FROM word_stream
GROUP BY window(rowtime, '5 seconds'), word
"""


def word_view(events: DataFrame, delay: str = DELAY) -> DataFrame:
    """``word`` and its event time ``rowtime``, each emission once, as the view ``word_stream``."""
    timed = events.withWatermark("ts", delay).dropDuplicatesWithinWatermark(["event_id"])
    # The condition on time keeps the row that ends the stream out of the view but not from the watermark.
    words = timed.where(F.col("word").isNotNull() & (F.col("ts") < F.lit(END))).select("word", F.col("ts").alias("rowtime"))
    words.createOrReplaceTempView("word_stream")
    return words


def start_counts(source: str, out_dir: str, checkpoint: str, spark: SparkSession, delay: str = DELAY) -> StreamingQuery:
    """Count the word emissions that have landed in ``source`` and stop; a later start goes on from there.

    Complete windows are appended to ``out_dir``.
    """
    ending = f"{checkpoint}-ending"
    spark.createDataFrame([], WORD_EVENTS_SCHEMA).write.mode("ignore").parquet(ending)
    word_view(word_event_stream(spark, source).unionByName(word_event_stream(spark, ending)), delay)
    writer = spark.sql(WINDOW_COUNTS_VIEW_SQL).writeStream.outputMode("append").format("parquet")
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start(out_dir)


def end_stream(checkpoint: str, spark: SparkSession) -> None:
    """Let the next start take the stream as complete: it writes all windows, and rows after that are too late."""
    spark.createDataFrame([(-1, END, "", 0)], WORD_EVENTS_SCHEMA).write.mode("append").parquet(f"{checkpoint}-ending")


def dropped_rows(query: StreamingQuery) -> int:
    """Rows that one run dropped because they came after the watermark."""
    return sum(operator.numRowsDroppedByWatermark for batch in query.recentProgress for operator in batch.stateOperators)


def read_counts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every window written so far."""
    return spark.read.schema(COUNTS_SCHEMA).parquet(out_dir)


def tumbling_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emissions per word and five-second window over the whole stored stream, read at once so that no row is late."""
    utc(spark)
    run = f"{checkpoint_root(spark)}/event-time-{uuid.uuid4().hex}"
    end_stream(f"{run}/checkpoint", spark)
    start_counts(stream_path(tables_dir, "word_events"), f"{run}/counts", f"{run}/checkpoint", spark).awaitTermination()
    return read_counts(spark, f"{run}/counts")
