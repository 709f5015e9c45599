"""The streamed failed-login warnings against the batch warnings, across several micro-batches."""

import os
import tempfile

from pyspark.sql import functions as F

from runnel.plans import logins
from runnel.sources.tables import read_table
from runnel.streaming.login_warnings import (
    flush_login_warnings,
    login_stream,
    read_late,
    read_warnings,
    start_login_warnings,
    streamed_failed_login_warnings,
)
from tests.oracle import spark_rows


def test_whole_table_as_one_stream_matches_batch(spark, data_root):
    for scale in ("sf0.01", "odd"):
        tables = f"{data_root}/{scale}"
        got = streamed_failed_login_warnings(spark, tables)
        want = logins.keyed_failed_login_warnings(spark, tables)
        assert got.columns == want.columns
        assert spark_rows(got) == spark_rows(want)


def test_batches_in_time_order_with_copies_and_a_late_attempt(spark, data_root):
    tables = f"{data_root}/odd"
    events = read_table(spark, tables, "login_events")
    run = tempfile.mkdtemp(prefix="login-warnings-test-")
    inbox = os.path.join(run, "inbox")
    lo, hi = events.agg(F.percentile_approx("ts", [0.33, 0.66])).first()[0]
    first = events.where(F.col("ts") <= F.lit(lo))
    second = events.where((F.col("ts") > F.lit(lo)) & (F.col("ts") <= F.lit(hi)))
    # The third delivery repeats the first one: its copies must not pair again.
    third = events.where(F.col("ts") > F.lit(hi)).unionByName(first)
    # A made-up failed attempt a day before everything else, delivered last:
    # its user has already been paired past it, so it is set aside as late.
    user = events.where(F.col("ts") <= F.lit(lo)).select("user_id").first()[0]
    t0 = events.agg(F.min("ts")).first()[0]
    late = spark.createDataFrame(
        [(10**15, t0, user, "203.0.113.9", "fail")], "event_id long, ts timestamp, user_id string, ip string, event_type string"
    ).withColumn("ts", F.col("ts") - F.expr("interval 1 day"))
    for i, part in enumerate([first, second, third, late], start=1):
        part.write.parquet(os.path.join(inbox, f"login_events_{i}.parquet"))

    stream = login_stream(spark, f"{inbox}/*", "*.parquet", files_per_batch=1)
    state = os.path.join(run, "state")
    start_login_warnings(stream, state, os.path.join(run, "checkpoint")).awaitTermination()
    flush_login_warnings(spark, state)

    want = logins.keyed_failed_login_warnings(spark, tables)
    assert spark_rows(read_warnings(spark, state)) == spark_rows(want)
    assert [r["event_id"] for r in read_late(spark, state).collect()] == [10**15]
