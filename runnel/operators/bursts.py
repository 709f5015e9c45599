"""Spans in which a key comes far more often than usual."""

from __future__ import annotations

from collections.abc import Iterable
from math import log

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runnel.functions.time import duration_micros, floor_time, micros
from runnel.session import materialize

#: In a burst a key comes this many times as often, measured by its odds.
LIFT = 10


def heaviest_runs(windows: Iterable[tuple[int, float, float]], price: float) -> list[tuple[int, int, float]]:
    """The disjoint runs of windows with the greatest total weight, as first and last place and weight.

    ``windows`` gives, in order, each window's place, its gain and the (negative)
    gain of the windows since the one before.  A run weighs its gains less
    ``price``.  Of equal choices the one with the fewest windows is taken.
    """
    # A choice is its weight, minus its number of windows, and its runs as a linked list.
    done = (0.0, 0, None)
    current = None
    previous = 0
    for place, gain, gap in windows:
        fresh = (done[0] - price + gain, done[1] - 1, (done[2], place, place, gain - price))
        if current:
            earlier, first, _, weight = current[2]
            longer = (earlier, first, place, weight + gap + gain)
            current = max((current[0] + gap + gain, current[1] - (place - previous), longer), fresh, key=lambda c: c[:2])
        else:
            current = fresh
        done = max(done, current, key=lambda c: c[:2])
        previous = place
    runs, link = [], done[2]
    while link:
        link, *run = link
        runs.append(tuple(run))
    return runs[::-1]


def _bursts_of(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values("place", ignore_index=True)
    gap = -rows.cost * (rows.before - (rows.before + rows.total).shift(fill_value=0))
    runs = heaviest_runs(zip(rows.place, rows.gain, gap), rows.price[0])
    found = []
    for first, last, weight in runs:
        inside = rows[rows.place.between(first, last)]
        start, end = inside.iloc[0], inside.iloc[-1]
        usual = start.share * (end.before + end.total - start.before)
        found.append((start.word, start.start_ts, end.end_ts, inside.hits.sum(), usual, weight))
    return pd.DataFrame(found, columns=["word", "start_ts", "end_ts", "rows", "expected", "weight"])


def bursts(rows: DataFrame, word: str, ts: str, size: str) -> DataFrame:
    """``word, start_ts, end_ts, rows, expected, weight`` of each burst of a word.

    Windows of ``size`` that hold no row at all do not exist here.  A word with
    the share p of all rows gains c * ln(10) - N * ln(1 + 9p) in a window where
    it has c of N rows; a run of windows weighs the sum of its gains less the
    logarithm of the number of windows.  A word's bursts are the disjoint runs
    with the greatest total weight.

    The rows are only counted per word and window.  What follows works on these
    counts: one task has at most one of them for each window of the time span.
    Words whose gains can't pay for a single run are dropped before that.
    """
    counts = rows.groupBy(F.col(word).alias("word"), floor_time(F.col(ts), size).alias("start_ts"))
    counts = materialize(counts.agg(F.count(F.lit(1)).alias("hits")))
    in_time = Window.partitionBy(F.lit(0)).orderBy("start_ts")  # one row per window of time
    windows = counts.groupBy("start_ts").agg(F.sum("hits").alias("total"))
    windows = windows.select(
        "start_ts", "total", F.row_number().over(in_time).alias("place"),
        (F.sum("total").over(in_time) - F.col("total")).alias("before"),
    )
    every, span = windows.agg(F.sum("total"), F.count(F.lit(1))).first()
    price = log(span) if span else 0.0
    shares = counts.groupBy("word").agg((F.sum("hits") / F.lit(every)).alias("share"))
    shares = shares.withColumn("cost", F.log(1 + (LIFT - 1) * F.col("share")))
    gains = counts.join(windows, "start_ts").join(shares, "word")
    gains = gains.withColumn("gain", F.col("hits") * F.log(F.lit(float(LIFT))) - F.col("total") * F.col("cost"))
    gains = gains.withColumn("end_ts", F.timestamp_micros(micros(F.col("start_ts")) + duration_micros(size)))
    # As many tasks as the setting says: these are few bytes, but each word takes a call of Python.
    gains = gains.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "word")
    most = F.sum(F.greatest("gain", F.lit(0.0))).over(Window.partitionBy("word"))
    hopeful = gains.withColumn("most", most).where(F.col("most") > price).drop("most").withColumn("price", F.lit(price))
    kind = "word string, start_ts timestamp, end_ts timestamp, rows bigint, expected double, weight double"
    return hopeful.groupBy("word").applyInPandas(_bursts_of, kind)
