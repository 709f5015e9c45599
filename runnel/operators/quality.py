"""Delivery quality of a stream: redelivered copies, gaps and lateness."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.functions.time import duration_micros, micros
from runnel.operators.ordered import running_max_before


def copies_per_key(rows: DataFrame, key: str, keep: Sequence[str]) -> DataFrame:
    """One row per ``key``: ``keep`` from any copy (copies are equal) and ``copies``."""
    return rows.groupBy(key).agg(
        *[F.any_value(c).alias(c) for c in keep],
        F.count(F.lit(1)).alias("copies"),
    )


def redelivery_report(messages: DataFrame) -> DataFrame:
    """Per (topic, partition): deliveries, distinct offsets, repeats, range, gaps, tombstones."""
    rep = messages.groupBy("topic", "partition").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.countDistinct("offset").alias("messages"),
        F.min("offset").alias("min_offset"),
        F.max("offset").alias("max_offset"),
        F.countDistinct(F.when(F.col("value").isNull(), F.col("offset"))).alias("tombstones"),
    )
    return rep.select(
        "topic",
        "partition",
        "deliveries",
        "messages",
        (F.col("deliveries") - F.col("messages")).alias("repeats"),
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing"),
        "tombstones",
    )


def arrival_lag(rows: DataFrame, arrival: str, ts: str, out: str = "lag_us") -> DataFrame:
    """Add ``out``: how far (microseconds) ``ts`` is behind the greatest earlier ``ts``.

    Earlier means a smaller ``arrival`` number.  Zero when not behind or first.
    Also adds ``max_before`` (that greatest earlier time).
    """
    d = running_max_before(rows, arrival, ts, "max_before")
    lag = micros(F.col("max_before")) - micros(F.col(ts))
    return d.withColumn(out, F.greatest(F.coalesce(lag, F.lit(0)), F.lit(0)))


def watermark_drops(rows: DataFrame, arrival: str, ts: str, size: str, delay: str) -> DataFrame:
    """Add ``dropped``: whether a row's window had closed when it arrived.

    The watermark before a row is the greatest earlier ``ts`` minus
    ``delay``; a row whose epoch-aligned window of ``size`` ends at or before
    it is dropped, as a windowed streaming aggregate would drop it.
    """
    d = running_max_before(rows, arrival, ts, "max_before")
    width = duration_micros(size)
    window_end = (F.floor(micros(F.col(ts)) / width) + 1) * width
    watermark = micros(F.col("max_before")) - F.lit(duration_micros(delay))
    return d.withColumn("dropped", F.coalesce(window_end <= watermark, F.lit(False))).drop("max_before")
