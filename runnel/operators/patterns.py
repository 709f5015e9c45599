"""Adjacent matching events within a time limit: as pairs, or as runs of any length.

Rows are paired with the previous row of their key (or of the whole stream
when ``keys`` is empty) in ``order``; the pair matches when both satisfy the
predicate and the second comes strictly less than ``within`` after the first.
Adjacency is decided before filtering, so any row in between breaks a pair,
and matches overlap: k adjacent quick matches give k - 1 pairs.  The
previous row comes from ``previous_row``, which splits each key (and the
unkeyed stream) by time bucket, so neither a hot user nor the global order
runs in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from runnel.functions.time import duration_micros, micros
from runnel.operators.ordered import DEFAULT_BUCKET, fill_from_marker, previous_row
from runnel.session import materialize


def adjacent_pairs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    ts: str,
    is_match: Column,
    within: str,
    carry: Sequence[str],
    bucket: str = DEFAULT_BUCKET,
) -> DataFrame:
    """The second row of every matching adjacent pair, with ``prev`` (struct of ``carry``)."""
    d = rows.withColumn("__hit", F.coalesce(is_match, F.lit(False)))
    d = previous_row(d, keys, order, ts, [*carry, ts, "__hit"], out="prev", bucket=bucket)
    gap = micros(F.col(ts)) - micros(F.col("prev")[ts])
    matched = d.where(
        F.col("__hit") & F.col("prev")["__hit"] & (gap < F.lit(duration_micros(within)))
    )
    return matched.drop("__hit")


def matching_runs(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    ts: str,
    is_match: Column,
    within: str,
    bucket: str = DEFAULT_BUCKET,
) -> DataFrame:
    """The rows of every run of adjacent matches, each less than ``within`` after the one before.

    Adds ``first`` (struct of ``order``), which names the row's run among its
    key's, and ``in_run``.  The row that ends a run just as quickly without
    matching comes along with ``in_run`` false.  Runs may be of one row and may
    be longer than a ``bucket``: each row is carried its run's first one.
    """
    d = rows.withColumn("in_run", F.coalesce(is_match, F.lit(False)))
    d = previous_row(d, keys, order, ts, [ts, "in_run"], out="__prev", bucket=bucket)
    gap = micros(F.col(ts)) - micros(F.col("__prev")[ts])
    follows = F.coalesce(F.col("__prev.in_run") & (gap < duration_micros(within)), F.lit(False))
    d = materialize(d.withColumn("__follows", follows).drop("__prev"))
    opens = F.when(F.col("in_run") & ~F.col("__follows"), F.struct(*order))
    found = fill_from_marker(d, keys, order, ts, opens, "first", bucket=bucket)
    return found.where(F.col("in_run") | F.col("__follows")).drop("__follows")
