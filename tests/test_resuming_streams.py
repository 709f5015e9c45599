"""Streams that stop and go on: each input counts once, in whatever batches it comes.

All rows here are made up for the tests.
"""

import random
from datetime import datetime, timedelta

import pytest

from runnel.plans import keywords, logins, topics, words
from runnel.streaming import daily_users, document_copy, early_firing, event_time, fan_out, keyword_watch
from runnel.streaming import running_counts, window_counts, word_source
from runnel.streaming.login_warnings import LOGIN_SCHEMA, login_stream
from runnel.streaming.arrivals import MESSAGE_LOG_SCHEMA, message_stream
from runnel.streaming.totals import WORD_EVENTS_SCHEMA, word_event_stream
from runnel.streaming.versioned import stored_versions

START = datetime(2024, 5, 1)


def firings_of(rows):
    """Firings and late ids of ``(event_id, ts, word)``, one row after the other."""
    counts, fired, late, newest, seen = {}, [], [], None, set()
    for event_id, ts, word in sorted(rows, key=lambda r: r[0]):
        if word is None or event_id in seen:
            continue
        seen.add(event_id)
        start = ts - timedelta(minutes=ts.minute % 5, seconds=ts.second, microseconds=ts.microsecond)
        if newest and start + timedelta(minutes=5) <= newest - timedelta(seconds=3.5):
            late.append(event_id)
        else:
            counts[word, start] = counts.get((word, start), 0) + 1
            if counts[word, start] % 10 == 0:
                fired.append((word, start, counts[word, start], False))
        newest = max(newest or ts, ts)
    return sorted(fired + [(*pane, n, True) for pane, n in counts.items()]), sorted(late)


@pytest.mark.parametrize("cuts", [[400], [90, 91, 250, 400]])
def test_early_firings_do_not_depend_on_the_batches(spark, tmp_path, cuts):
    chance = random.Random(5)
    rows = []
    for i in range(400):
        ts = START + timedelta(seconds=3 * i - (400 if chance.random() < 0.1 else 0))
        rows.append((i, ts, chance.choice(["a", "a", "a", "b", "", None]), 0))
    first = 0
    for cut in cuts:
        batch = rows[first:cut] + rows[max(first - 5, 0) : first + 5]  # some come twice
        spark.createDataFrame(batch, WORD_EVENTS_SCHEMA).write.mode("append").parquet(f"{tmp_path}/in")
        events = word_event_stream(spark, f"{tmp_path}/in")
        early_firing.start_early_firing(events, f"{tmp_path}/state", f"{tmp_path}/checkpoint").awaitTermination()
        first = cut
    early_firing.flush_early_firing(spark, f"{tmp_path}/state")
    fired, late = firings_of([r[:3] for r in rows])
    got = early_firing.read_firings(spark, f"{tmp_path}/state").collect()
    assert sorted((r.word, r.window_start, r.total, r.is_final) for r in got) == fired
    assert sorted(r.event_id for r in early_firing.read_late_emissions(spark, f"{tmp_path}/state").collect()) == late
    assert late and len(stored_versions(spark, f"{tmp_path}/state/open")) <= 2


def test_emission_counts_go_on_and_count_late_copies_once(spark, tmp_path):
    def land(*rows):
        events = [(i, START + timedelta(seconds=s), word, 0) for i, s, word in rows]
        spark.createDataFrame(events, WORD_EVENTS_SCHEMA).write.mode("append").parquet(f"{tmp_path}/in")
        stream = word_event_stream(spark, f"{tmp_path}/in")
        running_counts.start_emission_counts(stream, f"{tmp_path}/state", f"{tmp_path}/checkpoint").awaitTermination()

    land((1, 0, "a"), (2, 5, "b"), (3, 9, "a"), (3, 9, "a"))
    land((1, 0, "a"), (4, 90000, "a"), (5, 2, None))
    land((2, 5, "b"), (6, 1, "b"))
    rows = running_counts.read_emission_counts(spark, f"{tmp_path}/state").collect()
    assert sorted((r.event_id, r.n) for r in rows) == [(1, 1), (2, 1), (3, 2), (4, 3), (6, 2)]


def _land_messages(spark, folder, rows):
    log = [(None, text, topic, 0, offset, START + timedelta(seconds=offset), 0) for offset, text, topic in rows]
    spark.createDataFrame(log, MESSAGE_LOG_SCHEMA).write.mode("append").parquet(folder)
    return message_stream(spark, folder)


def test_keywords_added_between_batches_apply(spark, tmp_path):
    def run(messages, *known):
        added = [(i, START + timedelta(seconds=s), word) for i, (s, word) in enumerate(known)]
        rules = spark.createDataFrame(added, "rule_seq long, ts timestamp, keyword string")
        rules.write.mode("append").parquet(f"{tmp_path}/keywords")
        log = _land_messages(spark, f"{tmp_path}/log", messages)
        args = (log, f"{tmp_path}/keywords", f"{tmp_path}/state", f"{tmp_path}/checkpoint")
        keyword_watch.start_keyword_watch(*args).awaitTermination()

    run([(1, b"red blue", "lines"), (2, None, "lines"), (3, b"red", "other")], (0, "red"), (0, ""))
    run([(1, b"red blue", "lines"), (10, b"red blue", "lines"), (4, b"blue", "lines")], (5, "blue"))
    hits = keyword_watch.read_hits(spark, f"{tmp_path}/state").collect()
    assert sorted((r.offset, r.keyword) for r in hits) == [(1, "red"), (10, "blue"), (10, "red")]


def test_a_message_with_many_keywords_is_stored_in_little_more_than_its_own_size(spark, tmp_path):
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz"
    texts = ["".join(rng.choices(letters, k=2000)) + letters for _ in range(3000)]
    rules = [(i, START, letter) for i, letter in enumerate(letters)]
    spark.createDataFrame(rules, "rule_seq long, ts timestamp, keyword string").write.parquet(f"{tmp_path}/keywords")
    log = _land_messages(spark, f"{tmp_path}/log", [(i, text.encode(), "lines") for i, text in enumerate(texts)])
    keyword_watch.start_keyword_watch(log, f"{tmp_path}/keywords", f"{tmp_path}/state", f"{tmp_path}/checkpoint").awaitTermination()
    assert keyword_watch.read_hits(spark, f"{tmp_path}/state").count() == 78_000
    stored = sum(file.stat().st_size for file in (tmp_path / "state" / "hits").rglob("*.parquet"))
    assert stored < 1.5 * sum(map(len, texts))


def test_late_messages_are_matched_and_counted(spark, tmp_path):
    """Of two runs, the second brings messages from hours before the first."""
    log = f"{tmp_path}/log"
    spark.createDataFrame([(1, START, "red")], "rule_seq long, ts timestamp, keyword string").write.parquet(f"{tmp_path}/keywords")
    for rows in ([(50_000, b"red", "lines")], [(7, b"red red", "lines"), (50_000, b"red", "lines")]):
        stream = _land_messages(spark, log, rows)
        args = (stream, f"{tmp_path}/keywords", f"{tmp_path}/watch", f"{tmp_path}/watch-checkpoint")
        keyword_watch.start_keyword_watch(*args).awaitTermination()
        running_counts.start_running_counts(stream, f"{tmp_path}/state", f"{tmp_path}/checkpoint", "x").awaitTermination()
    assert sorted(r.offset for r in keyword_watch.read_hits(spark, f"{tmp_path}/watch").collect()) == [7, 50_000]
    totals = running_counts.read_running_counts(spark, f"{tmp_path}/state").collect()
    assert sorted((r.n, r.offset) for r in totals) == [(1, 50_000), (2, 7), (3, 7)]


def test_replayed_messages_add_no_document(spark, tmp_path):
    for rows in ([(1, b"x", "a"), (2, None, "a")], [(2, None, "a"), (1, b"y", "b"), (3, b"z", "a")], [(1, b"x", "a")]):
        log = _land_messages(spark, f"{tmp_path}/log", rows)
        document_copy.start_document_copy(log, f"{tmp_path}/documents", f"{tmp_path}/checkpoint").awaitTermination()
    batch = spark.read.parquet(f"{tmp_path}/log")
    document_copy.copy_batch(batch, 2, f"{tmp_path}/documents")  # the last batch is tried again
    found = document_copy.read_documents(spark, f"{tmp_path}/documents").collect()
    assert sorted((r.doc_id, r.value or "") for r in found) == [("a-0-1", "x"), ("a-0-2", ""), ("a-0-3", "z"), ("b-0-1", "y")]


def _land_words(spark, folder, rows):
    events = [(i, START + timedelta(seconds=s), word, 0) for i, s, word in rows]
    spark.createDataFrame(events, WORD_EVENTS_SCHEMA).write.mode("append").parquet(folder)


def test_windows_are_written_once_and_late_rows_reported(spark, tmp_path):
    source, out, checkpoint = f"{tmp_path}/in", f"{tmp_path}/out", f"{tmp_path}/checkpoint"

    def run():
        query = event_time.start_counts(source, out, checkpoint, spark, delay="1 minute")
        query.awaitTermination()
        counts = event_time.read_counts(spark, out).collect()
        return sorted(((r.window_start - START).seconds, r.word, r["count"]) for r in counts), event_time.dropped_rows(query)

    _land_words(spark, source, [(1, 1, "a"), (1, 1, "a"), (2, 4, "a"), (3, 70, "b"), (4, 71, None)])
    assert run() == ([(0, "a", 2)], 0)
    _land_words(spark, source, [(3, 70, "b"), (5, 72, "b"), (6, 3, "a"), (7, 200, "c")])  # a copy, and a row for a written window
    assert run() == ([(0, "a", 2), (70, "b", 2)], 1)
    event_time.end_stream(checkpoint, spark)
    assert run() == ([(0, "a", 2), (70, "b", 2), (200, "c", 1)], 0)


def test_a_replayed_batch_leaves_each_branch_as_it_was(spark, tmp_path):
    for rows in ([(1, 0, "a"), (2, 1, None)], [(2, 1, None), (3, 2, "")]):
        _land_words(spark, f"{tmp_path}/in", rows)
        stream = word_event_stream(spark, f"{tmp_path}/in")
        fan_out.start_fan_out(stream, f"{tmp_path}/state", f"{tmp_path}/checkpoint").awaitTermination()
    fan_out.fan_out_batch(spark.read.parquet(f"{tmp_path}/in"), 1, f"{tmp_path}/state")
    for branch, weight in (("map1", 1), ("map2", 2)):
        found = fan_out.read_branch(spark, f"{tmp_path}/state", branch).collect()
        assert sorted((r.event_id, r.word, r.weight) for r in found) == [(1, "a", weight), (2, None, weight), (3, "", weight)]


def test_each_step_of_a_day_is_reported_when_its_time_has_passed(spark, tmp_path):
    def land(*events):
        rows = [(i, START + timedelta(minutes=m), user, "10.0.0.1", "fail") for i, (m, user) in enumerate(events)]
        spark.createDataFrame(rows, LOGIN_SCHEMA).write.mode("append").parquet(f"{tmp_path}/in")
        stream = login_stream(spark, f"{tmp_path}/in")
        daily_users.start_daily_users(stream, f"{tmp_path}/state", f"{tmp_path}/checkpoint").awaitTermination()
        return steps()

    def steps():
        found = daily_users.read_steps(spark, f"{tmp_path}/state").orderBy("step_end").collect()
        return [(int((r.step_end - START).total_seconds()) // 60, r.users) for r in found]

    assert land((1, "a"), (7, "b"), (12, "a")) == [(5, 1), (10, 2)]
    assert land((3, "c"), (16.5, "b")) == [(5, 1), (10, 2), (15, 3)]  # c comes late
    assert land((3 * 1440 + 11, "a"))[3:5] == [(20, 3), (25, 3)]  # two days without events follow
    daily_users.flush_daily_users(spark, f"{tmp_path}/state")
    found = steps()
    assert [m for m, _ in found] == list(range(5, 4 * 1440 + 1, 5))
    assert {users for m, users in found if 1440 < m <= 3 * 1440 + 10} == {0} and found[-1][1] == 1


def test_the_endless_stream_goes_on_with_the_same_words(spark, tmp_path, sf001):
    vocabulary = words.clean_vocabulary(words.emissions(spark, sf001))
    start = words.emissions(spark, sf001, with_null=True).agg({"ts": "min"}).first()[0]
    for _ in range(2):
        stream = word_source.endless_words(vocabulary, 42, start, rows_per_batch=50).writeStream.format("parquet")
        stream = stream.option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True)
        stream.start(f"{tmp_path}/out").awaitTermination()
    got = spark.read.parquet(f"{tmp_path}/out")
    assert got.count() == 100 and got.exceptAll(words.word_stream_generate(spark, sf001, n=100)).isEmpty()


@pytest.mark.parametrize(
    "streamed, stored",
    [
        (event_time.tumbling_word_counts, words.tumbling_word_counts),
        (fan_out.weighted_fan_out, words.weighted_fan_out),
        (daily_users.cumulative_daily_users, logins.cumulative_daily_users),
        (running_counts.lifetime_running_count, words.lifetime_running_count),
        (keyword_watch.keyword_watch, keywords.keyword_watch),
        (document_copy.topic_to_document_copy, topics.topic_to_document_copy),
        (window_counts.streaming_sql_word_count, topics.streaming_sql_word_count),
    ],
)
def test_streams_give_what_the_stored_tables_do(spark, sf001, streamed, stored):
    got, want = streamed(spark, sf001), stored(spark, sf001)
    assert got.columns == want.columns and got.count() > 0
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()
