"""Order-dependent per-key computations that stay parallel on hot keys.

A window over ``partitionBy(key)`` sends all rows of a key to one task, so a
key holding a third of the input would run on one core.  The functions here
split each key's rows by a time bucket that respects the order (rows of a
later bucket always come later), work inside every ``(key, bucket)`` with an
ordinary window, and carry what earlier buckets contribute through a small
per-bucket table:

* ``rank_in_order``: position of each row among its key's rows.
* ``running_totals``: the sum of a value over the key's rows up to each row.
* ``fill_from_marker``: the nearest non-null value at or before (or after)
  each row, the as-of "last marker" of the key.
* ``previous_row``: the key's previous row, as a struct.
* ``numbered``: gapless numbers over a whole table in a sort order.

The per-bucket table has one row per non-empty ``(key, bucket)``, built by a
grouped aggregate that Spark combines inside each task before its shuffle;
its window over the key is the only serial part, and it holds one row per
bucket, not per event.  Without a key even that is split: what comes before a
bucket is added up within its stretch of ``STRETCH`` buckets and then over
the earlier stretches.  The window over ``(key, bucket)`` and the join back
use the same hash partitioning, so the event rows are shuffled once.  The
input is read twice (once for the rows, once for the per-bucket table), so a
caller whose input is expensive to compute materialises it first
(``runnel.session.materialize``).

Where most keys have few rows, the per-bucket table is nearly as long as the
input.  With ``only_large`` a function first finds the keys that are large for
one task (``large_keys``); all others keep their rows in one bucket and need
nothing from the table.

Order columns must give a total order inside a key for exact positions; a time
column that is null would not fall in any bucket and raises an error.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runnel.functions.time import bucket_index
from runnel.session import materialize

#: Default bucket width.  Small enough that a hot key's rows in one bucket fit
#: one task at very large scale; the per-bucket table stays far smaller than
#: the events.
DEFAULT_BUCKET = "1 second"

#: Buckets of the whole table that one task carries over; about a day of the default ones.
STRETCH = 86_400

_B = "__bucket"


def large_keys(df: DataFrame, keys: Sequence[str]) -> Column:
    """Whether a row's key may hold more than a quarter of the rows that each task gets on average.

    Keys are counted by a remainder of their hash, so that the shuffle stays
    short however many keys there are.  No large key is missed; a small one that
    shares its remainder with many rows is taken for large.
    """
    parts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    slot = F.pmod(F.xxhash64(*keys), F.lit(4 * parts))
    counts = df.groupBy(slot.alias("slot")).agg(F.count(F.lit(1)).alias("rows"))
    full = counts.where(F.col("rows") > df.count() / parts).collect()  # fewer than ``parts``
    return slot.isin([r["slot"] for r in full])


def incomplete(keys: Sequence[str]) -> Column:
    """Whether any of ``keys`` is null; such rows match no other bucket of their key."""
    return reduce(or_, (F.col(k).isNull() for k in keys), F.lit(False))


def _with_bucket(df: DataFrame, ts: str, bucket: str) -> DataFrame:
    t = F.col(ts)
    checked = F.when(t.isNull(), F.raise_error(F.lit(f"null time in column {ts}"))).otherwise(bucket_index(t, bucket))
    return df.withColumn(_B, checked)


def _by_key(keys: Sequence[str]):
    return Window.partitionBy(*keys) if keys else Window.partitionBy(F.lit(0))


def _order(cols: Sequence[str | Column], descending: bool) -> list[Column]:
    out = []
    for c in cols:
        col = F.col(c) if isinstance(c, str) else c
        out.append(col.desc_nulls_first() if descending else col.asc_nulls_last())
    return out


def _sort_key(cols: Sequence[str | Column]) -> Column:
    """A struct that compares like ascending ``cols`` with nulls last."""
    fields = []
    for i, c in enumerate(cols):
        col = F.col(c) if isinstance(c, str) else c
        fields += [col.isNull().alias(f"n{i}"), col.alias(f"v{i}")]
    return F.struct(*fields)


def _before_bucket(
    buckets: DataFrame, keys: Sequence[str], value: str, out: str, kind: str, descending: bool = False
) -> DataFrame:
    """Per bucket, ``out``: the ``sum``, ``max`` or ``last`` non-null ``value`` of the key's earlier buckets."""
    order = (lambda c: F.col(c).desc()) if descending else F.col
    combine = {"sum": F.sum, "max": F.max, "last": lambda c: F.last(c, ignorenulls=True)}[kind]

    def earlier(column: str, partition: Sequence[str], by: str) -> Column:
        w = (Window.partitionBy(*partition) if partition else _by_key([])).orderBy(order(by))
        return combine(column).over(w.rowsBetween(Window.unboundedPreceding, -1))

    if keys:
        return buckets.select(*keys, _B, earlier(value, keys, _B).alias(out))
    split = buckets.withColumn("__stretch", F.floor(F.col(_B) / STRETCH))
    near = split.select(_B, "__stretch", earlier(value, ["__stretch"], _B).alias("__near"))
    marked = F.when(F.col(value).isNotNull(), F.col(_B))
    edge = (F.min_by if descending else F.max_by)(value, marked) if kind == "last" else combine(value)
    stretches = split.groupBy("__stretch").agg(edge.alias("__edge"))
    far = stretches.select("__stretch", earlier("__edge", [], "__stretch").alias("__far"))
    both = {"sum": lambda a, b: F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)), "max": F.greatest, "last": F.coalesce}[kind]
    return near.join(far, "__stretch").select(_B, both(F.col("__near"), F.col("__far")).alias(out))


def rank_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    ts: str,
    out: str = "n",
    ties: str = "rows",
    bucket: str = DEFAULT_BUCKET,
    only_large: bool = False,
) -> DataFrame:
    """Add ``out``: the 1-based position of each row among the rows of its key.

    ``ties="rows"`` numbers rows one by one in ``order``.  ``ties="range"``
    gives every row the number of key rows whose ``ts`` is at or before its
    own, so rows tied on ``ts`` share a value (a RANGE frame).

    Rows with a null key are left out.  With ``only_large`` only keys that are
    large for one task are split; ``df`` is then read once more to count them.
    """
    keys = list(keys)
    d, counted = _with_bucket(df, ts, bucket), df
    if only_large:
        large = large_keys(df, keys)
        d = d.where(~incomplete(keys)).withColumn(_B, F.when(large | F.col(ts).isNull(), F.col(_B)).otherwise(0))
        counted = df.where(large)
    local_window = Window.partitionBy(*keys, _B)
    if ties == "rows":
        local = F.row_number().over(local_window.orderBy(*_order(order, False)))
    elif ties == "range":
        local = F.count(F.lit(1)).over(
            local_window.orderBy(F.col(ts)).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        )
    else:
        raise ValueError("ties must be 'rows' or 'range'")
    d = d.withColumn("__local", local)
    per_bucket = _with_bucket(counted.select(*keys, ts), ts, bucket).groupBy(*keys, _B).agg(F.count(F.lit(1)).alias("__rows"))
    before = _before_bucket(per_bucket, keys, "__rows", "__before", "sum")
    joined = d.join(before, [*keys, _B], "left" if only_large else "inner")
    rank = F.coalesce(F.col("__before"), F.lit(0)) + F.col("__local")
    return joined.withColumn(out, rank.cast("bigint")).drop(_B, "__local", "__before")


def running_totals(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], ts: str, value: Column, out: str, bucket: str = DEFAULT_BUCKET
) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to and including each row."""
    keys = list(keys)
    d = _with_bucket(df, ts, bucket).withColumn("__v", value)
    upto = Window.partitionBy(*keys, _B).orderBy(*_order(order, False)).rowsBetween(Window.unboundedPreceding, 0)
    per_bucket = d.groupBy(*keys, _B).agg(F.sum("__v").alias("__sum"))
    joined = d.withColumn("__local", F.sum("__v").over(upto)).join(_before_bucket(per_bucket, keys, "__sum", "__before", "sum"), [*keys, _B])
    return joined.withColumn(out, F.coalesce(F.col("__before"), F.lit(0)) + F.col("__local")).drop(_B, "__v", "__local", "__before")


def fill_from_marker(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    ts: str,
    value: Column,
    out: str,
    direction: str = "previous",
    include_current: bool = True,
    bucket: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``out``: the nearest non-null ``value`` of the key before or after each row.

    ``direction="previous"`` looks back in ``order`` (a forward fill);
    ``"next"`` looks ahead.  With ``include_current`` the row's own value
    counts.  ``value`` may be a struct to carry several fields at once.
    """
    keys = list(keys)
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    descending = direction == "next"
    d = _with_bucket(df, ts, bucket).withColumn("__v", value)
    ordering = _order(order, descending)
    upto = 0 if include_current else -1
    local_window = Window.partitionBy(*keys, _B).orderBy(*ordering).rowsBetween(Window.unboundedPreceding, upto)
    d = d.withColumn("__local", F.last("__v", ignorenulls=True).over(local_window))
    # The bucket's last marker in the direction of travel: the marker with the
    # greatest (looking back) or least (looking ahead) position in ``order``.
    # Every bucket keeps a row, with a null edge when it has no marker.
    position = F.when(F.col("__v").isNotNull(), _sort_key(order))
    edge = F.min_by("__v", position) if descending else F.max_by("__v", position)
    marked = _with_bucket(df, ts, bucket).withColumn("__v", value)
    per_bucket = marked.groupBy(*keys, _B).agg(edge.alias("__edge"))
    joined = d.join(_before_bucket(per_bucket, keys, "__edge", "__carry", "last", descending), [*keys, _B])
    return joined.withColumn(out, F.coalesce(F.col("__local"), F.col("__carry"))).drop(_B, "__v", "__local", "__carry")


def previous_row(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    ts: str,
    fields: Sequence[str],
    out: str = "prev",
    bucket: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``out``: a struct of ``fields`` from the key's previous row, null for the first."""
    return fill_from_marker(
        df, keys, order, ts, F.struct(*[F.col(c) for c in fields]), out, "previous", include_current=False, bucket=bucket
    )


def running_max_before(
    df: DataFrame, order: str, value: str, out: str, bucket_width: int = 1_000_000
) -> DataFrame:
    """Add ``out``: the greatest ``value`` over rows strictly earlier in ``order``.

    ``order`` is an integer column (such as an arrival number); it is cut into
    ranges of ``bucket_width`` so no single task sees the whole input.
    """
    bucketed = df.withColumn(_B, F.floor(F.col(order) / F.lit(bucket_width)))
    local_window = Window.partitionBy(_B).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    d = bucketed.withColumn("__local", F.max(value).over(local_window))
    per_bucket = bucketed.groupBy(_B).agg(F.max(value).alias("__bmax"))
    earlier = _by_key([]).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    per_bucket = per_bucket.select(_B, F.max("__bmax").over(earlier).alias("__carry"))
    joined = d.join(per_bucket, [_B])
    return joined.withColumn(out, F.greatest(F.col("__local"), F.col("__carry"))).drop(_B, "__local", "__carry")


def numbered(df: DataFrame, order: Sequence[str | Column], out: str = "place") -> DataFrame:
    """``df`` with ``out``: each row's place, from 0 and without gaps, in ``order``.

    Rows are range-partitioned and numbered where they lie; only the row counts
    of the partitions, one row each, are added up in order and sent to every
    task.  The sorted rows are written once, so a lost executor cannot number
    them differently.  Rows equal in ``order`` follow each other in any order.
    """
    rows = df.repartitionByRange(*order).sortWithinPartitions(*order)
    rows = materialize(rows.withColumn("__id", F.monotonically_increasing_id()))
    part = F.shiftright("__id", 33)  # the partition's number; the other bits count its rows
    counts = rows.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__rows"))
    earlier = _by_key([]).orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.select("__part", F.coalesce(F.sum("__rows").over(earlier), F.lit(0)).alias("__start"))
    placed = rows.join(F.broadcast(starts), part == F.col("__part"))
    place = F.col("__start") + F.col("__id").bitwiseAND(F.lit((1 << 33) - 1))
    return placed.withColumn(out, place.cast("bigint")).drop("__id", "__part", "__start")
