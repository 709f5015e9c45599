"""Approximate summaries per group, all mergeable aggregates.

* distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``),
  whose registers merge across tasks, so the shuffle carries one sketch per
  group and task;
* per-group quantiles use ``percentile_approx`` (a mergeable quantile
  summary) over pre-aggregated counts;
* heavy hitters are found from exact grouped counts, which Spark
  pre-aggregates before the shuffle; the result is exact, which the error
  bound allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def approx_distinct(rows: DataFrame, group: Sequence[Column], value: str, out: str, rsd: float) -> DataFrame:
    """``out``: estimated distinct ``value`` per group, as a double."""
    return rows.groupBy(*group).agg(F.approx_count_distinct(value, rsd).cast("double").alias(out))


def heavy_hitters(rows: DataFrame, group: str, item: str, share: float) -> DataFrame:
    """Items holding at least ``share`` of their group's rows.

    Columns: ``group``, ``item``, ``est_count`` (double) and ``group_total``.
    """
    counts = rows.groupBy(group, item).agg(F.count(F.lit(1)).alias("__c"))
    # Totals come from the grouped counts, so the shuffle of the counts is
    # reused and the rows are not read a second time.
    totals = counts.groupBy(group).agg(F.sum("__c").alias("group_total"))
    joined = counts.join(totals, group)
    heavy = joined.where(F.col("__c") >= F.lit(share) * F.col("group_total"))
    return heavy.select(group, item, F.col("__c").cast("double").alias("est_count"), "group_total")


def count_quantiles(
    counts: DataFrame, group: str, value: str, qs: Sequence[float], accuracy: int = 10_000
) -> DataFrame:
    """Approximate quantiles of ``value`` per group: one row per (group, q).

    Columns: ``group``, ``q``, ``value`` (a member of the group's values) and
    ``n`` (exact number of values).  Rank error is at most ``1 / accuracy``.
    """
    agg = counts.groupBy(group).agg(
        F.percentile_approx(value, list(qs), accuracy).alias("__qv"),
        F.count(F.lit(1)).alias("n"),
    )
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    return agg.select(
        group, F.explode(F.arrays_zip(qarr.alias("q"), F.col("__qv").alias("value"))).alias("__z"), "n"
    ).select(group, F.col("__z.q").alias("q"), F.col("__z.value").alias("value"), "n")
