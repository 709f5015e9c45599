"""Hold and release in keyed state, over several runs with rows out of order.

All rows are made up for the tests.
"""

import json
from datetime import datetime, timedelta, timezone

from pyspark.sql import functions as F

from runnel.streaming.keyed_alert import FLAGGED, KEYS, read_released, start_keyed_alert

T0 = datetime(2025, 3, 3, tzinfo=timezone.utc)


def row(number, minute, flag, word="a"):
    return f"r{number}", word, T0 + timedelta(minutes=minute), 0, number, flag


def run(spark, folder, rows, **options):
    """Land ``rows``, run the stream and return what has left so far."""
    spark.createDataFrame(rows, FLAGGED).coalesce(1).write.mode("append").parquet(f"{folder}/in")
    stream = spark.readStream.schema(FLAGGED).parquet(f"{folder}/in")
    start_keyed_alert(stream, f"{folder}/out", f"{folder}/checkpoint", **options).awaitTermination()
    left = read_released(spark, f"{folder}/out").withColumn("minute", (F.unix_seconds("release_ts") - int(T0.timestamp())) / 60)
    return {r.source_id: (r.route, r.minute) for r in left.collect()}


def test_rows_are_released_by_the_next_alert_in_time(spark, tmp_path):
    before = ("old", "a", T0 + timedelta(minutes=3), None, None, 0)  # held before the stream began
    first = run(spark, tmp_path, [row(1, 2, 1), row(2, 4, 0), before, row(3, 1, 0), row(4, 5, 2), row(5, 5, 0, "b")], delay="10 minutes")
    assert first == {"r1": ("alert", 2), "r4": ("passed", None)}
    # Row 7 comes late but before the watermark; the last row moves the watermark past both alerts.
    second = run(spark, tmp_path, [row(6, 8, 1), row(7, 1, 0), row(8, 9, 0), row(9, 60, 2, "c")], delay="10 minutes")
    released = {"old": ("released", 2), "r3": ("released", 2), "r7": ("released", 2), "r2": ("released", 8), "r6": ("alert", 8)}
    assert second == first | released | {"r9": ("passed", None)}


def test_state_stays_level_when_rows_expire(spark, tmp_path):
    for hour in range(0, 24, 4):
        rows = [row(hour * 100 + i, hour * 60 + i, 0) for i in range(40)]
        spark.createDataFrame(rows, FLAGGED).coalesce(1).write.mode("append").parquet(f"{tmp_path}/in")
    stream = spark.readStream.schema(FLAGGED).option("maxFilesPerTrigger", 1).parquet(f"{tmp_path}/in")
    query = start_keyed_alert(stream, f"{tmp_path}/out", f"{tmp_path}/checkpoint", delay="1 minute", keep=timedelta(hours=2))
    query.awaitTermination()
    out = read_released(spark, f"{tmp_path}/out").collect()
    assert len(out) == 200 and {r.route for r in out} == {"expired"}
    sizes = [batch.stateOperators[0].numRowsTotal for batch in query.recentProgress]
    assert len(sizes) >= 6 and max(sizes[3:]) <= max(sizes[:3])


def test_timers_do_not_grow_with_words_and_alerts(spark, tmp_path):
    rows = [row(f"{w}-{i}", 2 * i + flag, flag, f"w{w}") for w in range(200) for i in range(10) for flag in (0, 1)]
    rows = [(f"{r[0]}-{r[5]}", *r[1:4], number, r[5]) for number, r in enumerate(rows)]
    spark.createDataFrame([*rows, ("end", "z", T0 + timedelta(days=9), 0, len(rows), 2)], FLAGGED).write.parquet(f"{tmp_path}/in")
    query = start_keyed_alert(spark.readStream.schema(FLAGGED).parquet(f"{tmp_path}/in"), f"{tmp_path}/out", f"{tmp_path}/checkpoint")
    query.awaitTermination()
    out = read_released(spark, f"{tmp_path}/out").where("word != 'z'").collect()
    assert len(out) == 4000 and all(r.release_ts - r.ts == timedelta(minutes=1 - r.flag) for r in out)
    timers = [json.loads(batch.json)["stateOperators"][0]["customMetrics"]["numRegisteredTimers"] for batch in query.recentProgress]
    assert 0 < sum(timers) <= KEYS
