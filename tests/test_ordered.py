"""The bucketed ordered operators against brute-force pandas answers on small built rows."""

import datetime as dt

import pandas as pd
import pytest
from pyspark.sql import functions as F

from runnel.operators.ordered import fill_from_marker, large_keys, numbered, previous_row, rank_in_order
from runnel.operators.windows import trailing_rows
from runnel.plans import words


@pytest.fixture(scope="module")
def rows(spark):
    """One hot key spread over many one-second buckets, a cold key, ties on time, and sparse markers."""
    base = dt.datetime(2024, 1, 1)
    data = []
    i = 0
    for k in range(400):
        # Key "hot": several rows per second over 40 seconds, with repeated times.
        data.append(("hot", base + dt.timedelta(milliseconds=100 * (k // 2)), i, i if k % 37 == 0 else None))
        i += 1
    for k in range(5):
        data.append(("cold", base + dt.timedelta(seconds=3 * k), i, None if k != 2 else i))
        i += 1
    return spark.createDataFrame(data, "key string, ts timestamp, seq long, marker long")


def expected(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values(["key", "ts", "seq"]).copy()
    g = pdf.groupby("key", sort=False)
    pdf["n"] = g.cumcount() + 1
    pdf["prev_marker"] = g["marker"].ffill()
    pdf["next_marker"] = g["marker"].bfill()
    pdf["prev_seq"] = g["seq"].shift(1)
    return pdf


def by_seq(df, col):
    return {r["seq"]: r[col] for r in df.select("seq", col).collect()}


def test_rank_counts_rows_in_order_across_buckets(spark, rows):
    want = expected(rows.toPandas())
    got = by_seq(rank_in_order(rows, ["key"], ["ts", "seq"], "ts", out="n"), "n")
    assert got == dict(zip(want["seq"], want["n"]))


def test_range_rank_shares_a_value_among_tied_times(spark, rows):
    pdf = rows.toPandas()
    want = {}
    for _, r in pdf.iterrows():
        same = pdf[(pdf["key"] == r["key"]) & (pdf["ts"] <= r["ts"])]
        want[r["seq"]] = len(same)
    got = by_seq(rank_in_order(rows, ["key"], ["ts", "seq"], "ts", out="n", ties="range"), "n")
    assert got == want


@pytest.mark.parametrize("direction,column", [("previous", "prev_marker"), ("next", "next_marker")])
def test_fill_carries_the_nearest_marker_across_buckets(spark, rows, direction, column):
    want = expected(rows.toPandas())
    filled = fill_from_marker(rows, ["key"], ["ts", "seq"], "ts", F.col("marker"), "m", direction)
    got = by_seq(filled, "m")
    assert got == {s: (None if pd.isna(v) else int(v)) for s, v in zip(want["seq"], want[column])}


def test_previous_row_is_the_row_just_before(spark, rows):
    want = expected(rows.toPandas())
    got = by_seq(previous_row(rows, ["key"], ["ts", "seq"], "ts", ["seq"], out="p").select("seq", F.col("p.seq").alias("p")), "p")
    assert got == {s: (None if pd.isna(v) else int(v)) for s, v in zip(want["seq"], want["prev_seq"])}


def test_rows_are_numbered_without_gaps_over_a_hot_value(spark):
    rows = [(7 if i % 3 else i, i) for i in range(900)]
    got = numbered(spark.createDataFrame(rows, "a int, b int").repartition(5), ["a", "b"]).collect()
    assert [(r.a, r.b) for r in sorted(got, key=lambda r: r.place)] == sorted(rows)
    assert sorted(r.place for r in got) == list(range(900))
    assert numbered(spark.createDataFrame([], "a int"), ["a"]).collect() == []


def test_values_are_carried_over_many_days_without_a_key(spark):
    """Gaps of days between rows, so that the carry crosses stretches of buckets in both directions."""
    start = dt.datetime(2024, 1, 1)
    data = [(start + dt.timedelta(hours=31 * (i // 2)), i, i if i % 9 == 4 else None) for i in range(60)]
    rows = spark.createDataFrame(data, "ts timestamp, seq long, marker long")
    last = fill_from_marker(rows, [], ["ts", "seq"], "ts", F.col("marker"), "last")
    ranked = rank_in_order(rows, [], ["ts", "seq"], "ts").select("seq", "n")
    both = fill_from_marker(last, [], ["ts", "seq"], "ts", F.col("marker"), "following", "next").join(ranked, "seq")
    marks = [i for i in range(60) if i % 9 == 4]
    for r in both.collect():
        assert r.n == r.seq + 1
        assert r["last"] == max((m for m in marks if m <= r.seq), default=None)
        assert r.following == min((m for m in marks if m >= r.seq), default=None)


@pytest.fixture(scope="module")
def word_events(spark, tmp_path_factory):
    """A folder with made-up emissions: 2,000 words with three rows each, seconds apart, and a copy of each first row."""
    folder = str(tmp_path_factory.mktemp("tables"))
    at = F.timestamp_seconds(F.lit(1_700_000_000) + 5 * F.floor(F.col("id") / 2000))
    word = F.concat(F.lit("w"), F.col("id") % 2000)
    rows = spark.range(6000).select(F.col("id").alias("event_id"), at.alias("ts"), word.alias("word"), (F.col("id") % 7).cast("int").alias("task_id"))
    rows.union(rows.where("event_id < 2000")).write.parquet(f"{folder}/word_events.parquet")
    return folder


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_keys_with_many_rows_are_found(spark, rows):
    large = rows.where(large_keys(rows, ["key"])).groupBy("key").count().collect()
    assert [tuple(r) for r in large] == [("hot", 400)]
    assert rows.limit(0).where(large_keys(rows.limit(0), ["key"])).isEmpty()


@pytest.mark.parametrize("only_large", [False, True])
def test_trailing_rows_of_large_small_and_null_keys(spark, rows, only_large):
    nulls = rows.where("key = 'cold'").select(F.lit(None).cast("string").alias("key"), "ts", F.col("seq") + 1000, "marker")
    out = trailing_rows(rows.union(nulls), ["key"], ["ts", "seq"], "ts", "seq", 3, only_large=only_large).collect()
    hot, cold = list(range(400)), list(range(400, 405))
    want = {x: (len(last), sum(last)) for part in (hot, cold) for i, x in enumerate(part) for last in [part[max(0, i - 2) : i + 1]]}
    want |= {x + 1000: (1, x + 1000) for x in cold}  # without a key each second stands by itself
    assert {r.seq: (r.kept, r.total) for r in out} == want


@pytest.mark.parametrize("ties", ["rows", "range"])
def test_ranks_are_the_same_if_only_large_keys_are_split(spark, rows, ties):
    nulls = rows.where("key = 'cold'").withColumn("key", F.lit(None).cast("string"))
    every, large = (
        rank_in_order(rows.union(nulls), ["key"], ["ts", "seq"], "ts", ties=ties, only_large=only).select("seq", "n").collect()
        for only in (False, True)
    )
    assert sorted(every) == sorted(large) and len(large) == 405  # rows without a key get no rank
    timeless = rows.withColumn("ts", F.lit(None).cast("timestamp"))
    with pytest.raises(Exception, match="null time in column ts"):
        rank_in_order(timeless, ["key"], ["seq"], "ts", only_large=True).collect()


def test_small_panes_are_counted_without_a_join(spark, word_events):
    out = words.accumulating_pane_sums(spark, word_events)
    assert "Join" not in plan_of(out)
    assert {r.event_id: r.pane_count for r in out.collect()} == {i: 1 + i // 2000 for i in range(6000)}


def test_small_panes_are_summed_without_a_join(spark, word_events):
    out = words.last_n_pane_sums(spark, word_events)
    assert "Join" not in plan_of(out)
    want = {i: (1 + i // 2000, sum(j % 7 for j in range(i, -1, -2000))) for i in range(6000)}
    assert {r.event_id: (r.kept, r.task_sum) for r in out.collect()} == want
