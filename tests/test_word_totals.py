"""The streamed word totals against a brute-force count, across runs that resume."""

import os
import tempfile

from pyspark.sql import functions as F

from runnel.sources.tables import read_table
from runnel.streaming.totals import read_word_totals, start_word_totals, word_event_stream, word_totals_upsert
from tests.oracle import spark_rows


def brute_force_totals(word_events):
    """Distinct emissions per word and its greatest time, straight from the table."""
    once = word_events.where(F.col("word").isNotNull()).dropDuplicates(["event_id"])
    return once.groupBy("word").agg(F.count(F.lit(1)).alias("total"), F.max("ts").alias("last_ts"))


def test_single_run_matches_brute_force(spark, data_root):
    for scale in ("sf0.01", "odd"):
        tables = f"{data_root}/{scale}"
        got = word_totals_upsert(spark, tables)
        want = brute_force_totals(read_table(spark, tables, "word_events"))
        assert got.columns == ["word", "total", "last_ts"]
        assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_resumed_runs_count_each_emission_once(spark, data_root):
    events = read_table(spark, f"{data_root}/odd", "word_events")
    run = tempfile.mkdtemp(prefix="word-totals-test-")
    inbox, table, checkpoint = (os.path.join(run, d) for d in ("inbox", "table", "checkpoint"))
    # The first run sees the earlier half by time; the second run sees the rest
    # plus a redelivery of every row of the first half, which must not count again.
    cut = events.agg(F.percentile_approx("ts", 0.5)).first()[0]
    first = events.where(F.col("ts") <= F.lit(cut))
    second = events.where(F.col("ts") > F.lit(cut)).unionByName(first)
    first.write.parquet(os.path.join(inbox, "word_events_1.parquet"))
    start_word_totals(word_event_stream(spark, f"{inbox}/*", "*.parquet"), table, checkpoint).awaitTermination()
    after_first = spark_rows(read_word_totals(spark, table))
    assert after_first == spark_rows(brute_force_totals(first).select("word", "total", "last_ts"))

    second.write.parquet(os.path.join(inbox, "word_events_2.parquet"))
    start_word_totals(word_event_stream(spark, f"{inbox}/*", "*.parquet"), table, checkpoint).awaitTermination()
    want = brute_force_totals(events).select("word", "total", "last_ts")
    assert spark_rows(read_word_totals(spark, table)) == spark_rows(want)

    # A third run with nothing new leaves the table as it is.
    start_word_totals(word_event_stream(spark, f"{inbox}/*", "*.parquet"), table, checkpoint).awaitTermination()
    assert spark_rows(read_word_totals(spark, table)) == spark_rows(want)
