"""Early-firing window counts.

A pane is the rows of one key in one tumbling window.  The trigger fires at
every ``every``-th row of the pane and once more when the window closes.
Which rows fire depends only on the pane's size, so firings come from one
grouped count per pane; no row-level ordering or per-key state is needed.

* ``early_firings``: the true totals, ``every``, ``2 * every``, ... and the
  final size.
* ``recount=True``: each firing adds the pane's rows seen so far to a running
  total, the way a trigger that fires without purging behaves when the window
  function re-reads the whole pane: 25 rows give 10, 30 and a final 55.
* ``carry_across_windows=True`` keeps that running total across a key's
  windows instead of restarting it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


#: Firings of one pane that are made together.
FIRINGS = 10_000


def _quotient(value: Column, divisor: int) -> Column:
    """64-bit integer division, without passing through a double."""
    return F.call_function("div", value.cast("bigint"), F.lit(divisor).cast("bigint"))


def pane_sizes(rows: DataFrame, ts: str, size: str, keys: Sequence[str]) -> DataFrame:
    """``window_start``, ``window_end``, ``keys`` and ``rows`` for every pane."""
    win = F.window(F.col(ts), size)
    out = rows.groupBy(win.alias("__w"), *keys).agg(F.count(F.lit(1)).alias("rows"))
    return out.select(F.col("__w.start").alias("window_start"), F.col("__w.end").alias("window_end"), *keys, "rows")


def early_firings(
    panes: DataFrame,
    keys: Sequence[str],
    every: int = 10,
    recount: bool = False,
    carry_across_windows: bool = False,
) -> DataFrame:
    """One row per firing: ``rows_seen``, ``total`` and ``is_final``.

    ``panes`` has ``keys``, ``window_start`` and ``rows``.
    """
    s = F.col("rows")
    k = _quotient(s, every)
    # Sum of every * j for j = 1..k: what the early firings of a pane re-add.
    early_sum = every * _quotient(k * (k + 1), 2)
    pane_total = (early_sum + s) if recount else s
    base = panes.withColumn("__k", k).withColumn("__pane_total", pane_total.cast("bigint"))
    if carry_across_windows:
        w = Window.partitionBy(*keys).orderBy("window_start").rowsBetween(Window.unboundedPreceding, -1)
        base = base.withColumn("__offset", F.coalesce(F.sum("__pane_total").over(w), F.lit(0)))
    else:
        base = base.withColumn("__offset", F.lit(0).cast("bigint"))
    # Firings are made in blocks, so a large pane's row does not hold them all at once.
    blocks = F.sequence(F.lit(0).cast("bigint"), _quotient(F.col("__k") - 1, FIRINGS))
    early = base.where(F.col("__k") >= 1).select("*", F.explode(blocks).alias("__block"))
    first = F.col("__block") * FIRINGS + 1
    early = early.select("*", F.explode(F.sequence(first, F.least(first + FIRINGS - 1, "__k"))).alias("__j")).drop("__block")
    j = F.col("__j")
    early_total = every * _quotient(j * (j + 1), 2) if recount else every * j
    early = early.select(
        "*",
        (F.lit(every) * j).cast("bigint").alias("rows_seen"),
        (F.col("__offset") + early_total).cast("bigint").alias("total"),
        F.lit(False).alias("is_final"),
    ).drop("__j")
    final = base.select(
        "*",
        s.cast("bigint").alias("rows_seen"),
        (F.col("__offset") + F.col("__pane_total")).cast("bigint").alias("total"),
        F.lit(True).alias("is_final"),
    )
    return early.unionByName(final).drop("__k", "__pane_total", "__offset")
