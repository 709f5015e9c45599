"""Inputs at the edges: size switches, large panes, single-row frames, line ends, broken bytes, folders, late messages.

All rows and messages are made up for the tests.
"""

from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F
from runnel.operators import firing, lookups, windows
from runnel.session import clear_materialized, materialize
from runnel.sources.tables import topic_messages
from runnel.streaming import arrivals, totals, window_counts

T0 = datetime(2025, 3, 3, 10, 0, tzinfo=timezone.utc)


def at(seconds):
    return T0 + timedelta(seconds=seconds)


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_keywords_match_alike_above_and_below_the_limit(spark):
    texts = spark.createDataFrame([(1, "banana", at(5)), (2, "an", at(0)), (3, "", at(9)), (4, None, at(9))], "id int, text string, ts timestamp")
    rules = spark.createDataFrame([("an", at(0)), ("nana", at(3)), ("b", at(7)), ("bananas", at(0))], "keyword string, since timestamp")
    few = lookups.keyword_matches(texts, "text", "ts", rules).select("id", "keyword")
    many = lookups.keyword_matches(texts, "text", "ts", rules, limit=0).select("id", "keyword")
    assert rows_of(few) == rows_of(many) == [(1, "an"), (1, "nana"), (2, "an")]


def test_versions_are_looked_up_alike_above_and_below_the_limit(spark):
    """Also with versions of later days than all rows, before all rows, at a row's own time, and a row without a time."""
    times = [at(i * 40_000) for i in range(-1, 9)] + [at(90_000), None]
    rows = spark.createDataFrame(list(enumerate(times, -1)), "id int, ts timestamp")
    starts = [("a", at(0)), ("b", at(90_000)), ("c", at(250_000)), ("d", at(9_000_000)), ("e", at(9_500_000))]
    history = spark.createDataFrame(starts, "value string, valid_from timestamp")
    steps = lookups.versions(history.withColumn("name", F.lit("x")))
    few, many = (lookups.asof_lookup(rows, steps, "ts", "value", "now", start_out="since", limit=n) for n in (9, 0))
    assert rows_of(few) == rows_of(many)
    found = {r.id: r.now for r in many.collect()}
    assert found[-1] is None and found[3] == found[9] == "b" and found[10] is None


def test_active_rules_are_counted_alike_above_and_below_the_limit(spark):
    rows = spark.createDataFrame([(i, at(i * 10)) for i in range(-1, 6)], "id int, ts timestamp")
    rules = spark.createDataFrame([(at(s),) for s in (0, 0, 15, 20, 900_000)], "since timestamp")
    few, many = (lookups.active_rule_counts(rows, "ts", rules, limit=n).select("id", "active_rules") for n in (9, 0))
    assert rows_of(few) == rows_of(many) == [(-1, 0), (0, 2), (1, 2), (2, 4), (3, 4), (4, 4), (5, 4)]


def test_firings_of_small_and_very_large_panes(spark):
    panes = spark.createDataFrame([("a", at(0), 25), ("b", at(0), 300_000)], "word string, window_start timestamp, rows bigint")
    fired = firing.early_firings(panes, ["word"], recount=True)
    assert sorted(r.total for r in fired.where("word = 'a'").collect()) == [10, 30, 55]
    large = fired.where("word = 'b'").agg(F.count("*"), F.countDistinct("rows_seen"), F.max("total")).first()
    assert tuple(large) == (30_001, 30_000, 10 * 30_000 * 30_001 // 2 + 300_000)


def test_trailing_frames_of_one_and_three_rows(spark):
    rows = spark.createDataFrame([("k", i, at(i * 50_000), i + 1) for i in range(4)], "k string, id int, ts timestamp, v int")
    for n, sums in ((1, [1, 2, 3, 4]), (3, [1, 3, 6, 9])):
        out = windows.trailing_rows(rows, ["k"], ["ts", "id"], "ts", "v", n)
        assert [r.total for r in out.orderBy("id").collect()] == sums


def log(spark, rows):
    full = [(None, value, "lines", 0, offset, ts, 0) for offset, value, ts in rows]
    return spark.createDataFrame(full, arrivals.MESSAGE_LOG_SCHEMA)


def test_malformed_bytes_do_not_stop_a_job(spark):
    messages = topic_messages(log(spark, [(1, b"ok", at(0)), (2, b"a\xffb", at(1))]), "lines")
    assert {r.offset: r.text for r in messages.collect()} == {1: "ok", 2: "a�b"}


def test_windows_are_emitted_once_across_runs_and_late_messages_count(spark, tmp_path):
    inbox, state, checkpoint = (str(tmp_path / name) for name in ("log.parquet", "state", "checkpoint"))

    def counts():
        return {(r.window_start.timestamp() - T0.timestamp(), r.word): r["count"] for r in window_counts.read_window_counts(spark, state).collect()}

    def land(rows):
        log(spark, rows).write.mode("append").parquet(inbox)
        window_counts.start_window_counts(arrivals.message_stream(spark, inbox), state, checkpoint).awaitTermination()
        return counts()

    assert land([(1, b"Ab ab b2b", at(1)), (1, b"Ab ab b2b", at(1)), (2, b"ab", at(7000))]) == {(0, "ab"): 2, (0, "b"): 2}
    # A copy, a message three hours late, one for an emitted window and one that is on time.
    late = [(2, b"ab", at(7000)), (3, b"ab", at(7000 - 3 * 3600)), (5, b"ab", at(2)), (4, b"ab", at(7001))]
    assert land(late) == {(0, "ab"): 2, (0, "b"): 2}
    assert land([(6, b"zz", at(20_000)), (5, b"ab", at(2))]) == {(0, "ab"): 2, (0, "b"): 2, (7000, "ab"): 2}
    window_counts.flush_window_counts(spark, state)
    assert counts() == {(0, "ab"): 3, (0, "b"): 2, (7000, "ab"): 2, (7000 - 3 * 3600, "ab"): 1, (20_000, "zz"): 1}


def test_distinct_counts_are_ordered_within_outer_windows(spark):
    counts = log(spark, [(i, b"w", at(t)) for i, t in enumerate((1, 6, 11, 12))]).select("timestamp", F.lit("w").alias("word"))
    counts = windows.window_counts(counts, "timestamp", "5 seconds", ["word"])
    ordered = window_counts.distinct_counts_in_order(counts, "1 minute").orderBy("position")
    assert [(r["count"], r.position) for r in ordered.collect()] == [(2, 1), (1, 2)]


def test_a_stream_reads_a_table_stored_as_a_folder(spark, tmp_path):
    events = spark.createDataFrame([(1, at(0), "a", 0), (2, at(1), "a", 0)], totals.WORD_EVENTS_SCHEMA)
    events.repartition(2).write.parquet(str(tmp_path / "word_events.parquet"))
    assert [r.total for r in totals.word_totals_upsert(spark, str(tmp_path)).collect()] == [2]


def test_materialized_rows_are_deleted_when_cleared(spark):
    import os

    path = materialize(spark.range(3)).inputFiles()[0].removeprefix("file://")
    assert os.path.exists(path)
    clear_materialized(spark)
    assert not os.path.exists(path)
