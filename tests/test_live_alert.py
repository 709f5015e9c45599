"""The running threshold alert against a row-by-row simulation, across runs that resume.

The messages, settings and held documents below are made up for the test.
"""

import json
import os
import tempfile
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from runnel.streaming.arrivals import MESSAGE_LOG_SCHEMA, message_stream
from runnel.streaming.live_alert import (
    read_emitted,
    read_index,
    read_quarantine,
    start_live_alert,
)

UTC = timezone.utc
T0 = datetime(2025, 3, 3, 10, 0, tzinfo=UTC)


def ms(t):
    return int(t.timestamp() * 1000)


def msg(partition, offset, text, arrival):
    value = None if text is None else text.encode()
    return (None, value, "stamped", partition, offset, arrival, 0)


def simulate(batches, versions_per_batch, prior):
    """Process the messages one by one, as the alert is defined, and return (emitted, held)."""
    counts, held, emitted, seen = {}, {}, [], set()
    for word, source_id, ts in prior:
        held.setdefault(word, []).append((source_id, ts))
    for rows, versions in zip(batches, versions_per_batch):
        parsed = []
        for _, value, _, partition, offset, arrival, _ in rows:
            if (partition, offset) in seen:
                continue
            seen.add((partition, offset))
            text = value.decode() if value is not None else None
            parts = text.split("#&#") if text is not None else []
            if len(parts) != 2 or not parts[0] or not parts[1].isdigit():
                continue
            ts = datetime.fromtimestamp(int(parts[1]) / 1000, UTC)
            parsed.append((ts, partition, offset, parts[0], arrival))
        for ts, partition, offset, word, arrival in sorted(parsed):
            current = max((v for v in versions if v[2] <= arrival), key=lambda v: v[2])
            threshold = int(current[1].strip())
            window = int(ts.timestamp()) // 300
            counts[(word, window)] = n = counts.get((word, window), 0) + 1
            flag = 0 if n < threshold else 1 if n == threshold else 2
            source_id = f"{partition}-{offset}"
            if flag == 0:
                held.setdefault(word, []).append((source_id, ts))
            elif flag == 1:
                for held_id, held_ts in held.pop(word, []):
                    emitted.append((held_id, word, held_ts, 0, "released", ts))
                emitted.append((source_id, word, ts, 1, "alert", ts))
            else:
                emitted.append((source_id, word, ts, 2, "passed", None))
    still = sorted((i, w, t) for w, rows in held.items() for i, t in rows)
    return sorted(emitted), still


def rows_of(df, cols):
    out = []
    for r in df.select(*cols).collect():
        out.append(tuple(v.replace(tzinfo=UTC) if isinstance(v, datetime) else v for v in r))
    return sorted(out)


def test_a_changed_threshold_applies_to_a_backlog(spark):
    """Messages from before the change are processed after it."""
    run = tempfile.mkdtemp(prefix="live-alert-test-")
    versions = [("threshold", "9", T0 - timedelta(days=1)), ("threshold", "1", T0 + timedelta(hours=1))]
    spark.createDataFrame(versions, "name string, value string, valid_from timestamp").write.parquet(f"{run}/store")
    spark.createDataFrame([msg(0, 1, f"a#&#{ms(T0)}", T0)], MESSAGE_LOG_SCHEMA).write.parquet(f"{run}/inbox")
    start_live_alert(message_stream(spark, f"{run}/inbox"), f"{run}/store", f"{run}/state", f"{run}/checkpoint").awaitTermination()
    assert [(r.threshold, r.route) for r in read_emitted(spark, f"{run}/state").collect()] == [(1, "alert")]


def test_live_alert_applies_the_current_threshold_and_resumes(spark):
    run = tempfile.mkdtemp(prefix="live-alert-test-")
    inbox, store, state, checkpoint = (os.path.join(run, d) for d in ("inbox", "store", "state", "checkpoint"))
    held_path = os.path.join(run, "held_documents.parquet")

    w = T0  # start of a 5-minute window
    first = [
        msg(0, 1, f"a#&#{ms(w + timedelta(seconds=10))}", T0 + timedelta(minutes=1)),
        msg(0, 2, f"b#&#{ms(w + timedelta(seconds=20))}", T0 + timedelta(minutes=1)),
        msg(0, 3, f"b#&#{ms(w + timedelta(seconds=30))}", T0 + timedelta(minutes=2)),
        msg(0, 3, f"b#&#{ms(w + timedelta(seconds=30))}", T0 + timedelta(minutes=2)),  # redelivered copy
        msg(1, 1, f"b#&#{ms(w + timedelta(seconds=40))}", T0 + timedelta(minutes=2)),
        msg(1, 2, "no separator here", T0 + timedelta(minutes=3)),
        msg(1, 3, None, T0 + timedelta(minutes=3)),
        msg(1, 4, f"d#&#{ms(w - timedelta(days=1))}", T0 + timedelta(minutes=3)),
    ]
    second = [
        msg(0, 3, f"b#&#{ms(w + timedelta(seconds=30))}", T0 + timedelta(minutes=2)),  # copy of an earlier one
        msg(0, 4, f"a#&#{ms(w + timedelta(seconds=50))}", T0 + timedelta(minutes=20)),
        msg(0, 5, f"a#&#{ms(w + timedelta(seconds=55))}", T0 + timedelta(minutes=21)),
        msg(1, 5, f"c#&#{ms(w + timedelta(minutes=7))}", T0 + timedelta(minutes=21)),
        msg(1, 6, f"d#&#{ms(w - timedelta(days=1) + timedelta(seconds=1))}", T0 + timedelta(minutes=22)),
    ]
    v1 = [("threshold", "2", T0 - timedelta(days=1))]
    # Written while the job runs: applies to rows processed from minute 10 on;
    # the later version is not current yet for any row here.
    v2 = [("threshold", " 3 ", T0 + timedelta(minutes=10)), ("threshold", "9", T0 + timedelta(days=30))]
    prior_doc = json.dumps({"word": "a", "time": str(ms(w - timedelta(hours=1))), "flag": 0})
    spark.createDataFrame([("doc-1", prior_doc)], "doc_id string, source string").write.parquet(held_path)

    def land(rows, name):
        spark.createDataFrame(rows, MESSAGE_LOG_SCHEMA).write.parquet(os.path.join(inbox, name))

    def store_versions(rows, name):
        spark.createDataFrame(rows, "name string, value string, valid_from timestamp").write.parquet(
            os.path.join(store, name)
        )

    def run_once():
        start_live_alert(
            message_stream(spark, f"{inbox}/*", "*.parquet"), f"{store}/*", state, checkpoint, held_path=held_path, at=F.col("timestamp")
        ).awaitTermination()

    cols = ["source_id", "word", "ts", "flag", "route", "release_ts"]
    prior = [("a", "doc-1", w - timedelta(hours=1))]

    land(first, "m1.parquet")
    store_versions(v1, "s1.parquet")
    run_once()
    want, held = simulate([first], [v1], prior)
    assert rows_of(read_emitted(spark, state), cols) == want
    assert rows_of(read_index(spark, state), ["source_id", "word", "ts"]) == held
    assert [r["offset"] for r in read_quarantine(spark, state).orderBy("offset").collect()] == [2, 3]

    store_versions(v2, "s2.parquet")
    land(second, "m2.parquet")
    run_once()
    want, held = simulate([first, second], [v1, v1 + v2], prior)
    got = read_emitted(spark, state)
    assert rows_of(got, cols) == want
    assert rows_of(read_index(spark, state), ["source_id", "word", "ts"]) == held
    # The second batch counted on from the first: a's rows are 2nd and 3rd of their window.
    assert rows_of(got.where(F.col("route") == "alert"), ["source_id", "n", "threshold"]) == [
        ("0-3", 2, 2),
        ("0-5", 3, 3),
    ]

    # Each route has its own folder, and held rows are stored as documents.
    routes = {route: read_emitted(spark, state, route) for route in ("released", "alert", "passed")}
    assert {route: rows_of(rows, cols) for route, rows in routes.items()} == {r: [w for w in want if w[4] == r] for r in routes}
    assert {json.loads(r.source)["word"] for r in read_index(spark, state).collect()} == {word for _, word, _ in held}

    # A run with nothing new emits nothing more.
    run_once()
    assert rows_of(read_emitted(spark, state), cols) == want
