"""Tumbling-window counts, rankings inside windows and trailing frames."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runnel.functions.time import bucket_index, floor_time
from runnel.operators.ordered import DEFAULT_BUCKET, incomplete, large_keys

_B = "__bucket"


def window_counts(
    rows: DataFrame,
    ts: str,
    size: str,
    keys: Sequence[str],
    count: str = "count",
    weight: Column | None = None,
    with_end: bool = True,
) -> DataFrame:
    """Rows (or summed ``weight``) per epoch-aligned tumbling window and key.

    Grouping is a partial then final hash aggregate, so a hot key costs one
    row per task before the shuffle.
    """
    win = F.window(F.col(ts), size)
    agg = F.count(F.lit(1)) if weight is None else F.sum(weight)
    out = rows.groupBy(win.alias("__w"), *keys).agg(agg.cast("bigint").alias(count))
    cols = [F.col("__w.start").alias("window_start")]
    if with_end:
        cols.append(F.col("__w.end").alias("window_end"))
    return out.select(*cols, *keys, count)


def rank_within(
    counts: DataFrame,
    partition: Sequence[str],
    count: str,
    tiebreak: Sequence[str],
    out: str = "position",
    top: int | None = None,
) -> DataFrame:
    """Number rows 1, 2, ... inside ``partition`` by ``count`` descending, then ``tiebreak``.

    Applied to an already aggregated table (one row per window and word), so
    each partition is as large as the number of distinct words in a window.
    With ``top`` only the first ``top`` positions are kept.
    """
    w = Window.partitionBy(*partition).orderBy(F.col(count).desc(), *[F.col(c).asc() for c in tiebreak])
    ranked = counts.withColumn(out, F.row_number().over(w).cast("int"))
    return ranked.where(F.col(out) <= top) if top else ranked


def trailing_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    ts: str,
    value: str,
    n: int,
    kept: str = "kept",
    total: str = "total",
    bucket: str = DEFAULT_BUCKET,
    only_large: bool = False,
) -> DataFrame:
    """For each row, the count and sum of ``value`` over the key's last ``n`` rows up to it.

    Rows are split by ``(key, time bucket)``; inside a bucket an ordinary
    ROWS frame gives the answer for every row from the ``n``-th on.  The first
    rows of a bucket also need the last ``n - 1`` rows before the bucket,
    which come from the tails of the previous ``n - 1`` non-empty buckets.
    One ordered pass computes both the frame and the tails, so rows tied on
    every order column can never be counted in two different orders.

    With ``only_large`` only keys that are large for one task are split, which
    spares the others the tails; ``rows`` are then read once more to count them.
    """
    keys = list(keys)
    v = F.coalesce(F.col(value), F.lit(0))
    large = large_keys(rows, keys) if only_large else F.lit(True)
    d = rows.withColumn(_B, F.when(large | incomplete(keys), bucket_index(F.col(ts), bucket)).otherwise(0))
    part = Window.partitionBy(*keys, _B)
    ordered = part.orderBy(*[F.col(c).asc_nulls_last() for c in order])
    frame = ordered.rowsBetween(-(n - 1), 0)
    d = (
        d.withColumn("__lp", F.row_number().over(ordered))
        .withColumn("__lsum", F.sum(v).over(frame))
        .withColumn("__lcnt", F.count(F.lit(1)).over(frame))
        .withColumn("__size", F.count(F.lit(1)).over(part))
    )
    tail_rows = d.where(large & (F.col("__lp") > F.col("__size") - F.lit(n - 1)))
    tails = tail_rows.groupBy(*keys, _B).agg(
        F.transform(F.array_sort(F.collect_list(F.struct("__lp", v.alias("v")))), lambda e: e["v"]).alias("__tail")
    )
    before = (Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))).orderBy(_B)
    gathered = F.flatten(F.collect_list("__tail").over(before.rowsBetween(-(n - 1), -1)))
    carry = tails.select(*keys, _B, gathered.alias("__carry"))
    # A frame of one row needs no rows from before the bucket, so there are no tails.
    joined = d.join(carry, [*keys, _B], "left").withColumn("__carry", F.coalesce("__carry", F.array()))
    need = F.lit(n) - F.col("__lcnt")
    have = F.size("__carry")
    part_of_carry = F.slice(F.col("__carry"), F.greatest(have - need + 1, F.lit(1)), F.least(need, have))
    added = F.aggregate(part_of_carry, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    out = joined.withColumn(kept, (F.col("__lcnt") + F.size(part_of_carry)).cast("int"))
    out = out.withColumn(total, (F.col("__lsum") + added).cast("bigint"))
    return out.drop(_B, "__lp", "__lsum", "__lcnt", "__size", "__carry")


def window_of(ts: str, size: str, ntz: bool = False) -> Column:
    """Start of the epoch-aligned window of ``size`` holding ``ts``."""
    return floor_time(F.col(ts), size, ntz=ntz)
