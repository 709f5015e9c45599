"""Running totals over a stream that stops and goes on."""

from datetime import datetime, timedelta

from runnel.plans import topics
from runnel.streaming import running_counts
from runnel.streaming.arrivals import MESSAGE_LOG_SCHEMA, message_stream


def test_totals_go_on_after_a_stop(spark, tmp_path):
    start = datetime(2024, 5, 1)

    def land(rows):
        log = [(None, text, topic, 0, offset, start + timedelta(seconds=offset), 0) for offset, text, topic in rows]
        spark.createDataFrame(log, MESSAGE_LOG_SCHEMA).write.mode("append").parquet(f"{tmp_path}/log")
        messages = message_stream(spark, f"{tmp_path}/log")
        running_counts.start_running_counts(messages, f"{tmp_path}/state", f"{tmp_path}/checkpoint", "c").awaitTermination()

    land([(0, b"a b a", "lines"), (1, None, "lines"), (2, b"a", "other")])
    land([(0, b"a b a", "lines"), (3, b"b a", "lines"), (4, b"new", "lines")])  # the first is a copy
    land([])
    rows = running_counts.read_running_counts(spark, f"{tmp_path}/state").collect()
    assert sorted((r.offset, r.pos, r.message) for r in rows) == [
        (0, 0, "a --> 1 == c"), (0, 1, "b --> 1 == c"), (0, 2, "a --> 2 == c"),
        (3, 0, "b --> 2 == c"), (3, 1, "a --> 3 == c"), (4, 0, "new --> 1 == c"),
    ]


def test_stream_writes_what_the_stored_topic_counts(spark, sf001):
    streamed = running_counts.topic_running_word_count(spark, sf001)
    stored = topics.topic_running_word_count(spark, sf001)
    assert streamed.count() > 0 and streamed.exceptAll(stored).isEmpty() and stored.exceptAll(streamed).isEmpty()
