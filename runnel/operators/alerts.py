"""Threshold alerts that hold a key's rows back and release them together.

Each row gets ``n``, its position among its key's rows (optionally per
tumbling window), and a flag against the threshold it carries: 0 below, 1 at,
2 above.  Flag 0 rows are held; a flag 1 row (an alert) releases every
earlier held row of its key and is then emitted; flag 2 rows pass straight
through.  Rows held before the run (``prior``) are released by the key's
first alert.  A threshold that changes between rows can skip an alert (the
backlog stays held) or alert twice; both are kept.

The release of a held row is its key's next alert in order, found with the
bucketed ``fill_from_marker``, so no key is ever gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runnel.operators.ordered import DEFAULT_BUCKET, fill_from_marker, rank_in_order, running_totals
from runnel.operators.lookups import small_side
from runnel.session import materialize

ROUTES = ("released", "alert", "passed")


def compare_to_threshold(n: Column, threshold: Column) -> Column:
    """0 when ``n`` is below ``threshold``, 1 when equal, 2 when above (null if either is null)."""
    return F.when(n < threshold, 0).when(n == threshold, 1).when(n > threshold, 2).cast("int")


def flag_rows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    ts: str,
    threshold: str,
    n: str = "n",
    bucket: str = DEFAULT_BUCKET,
) -> DataFrame:
    """Add ``n`` (position within ``keys`` in ``order``) and ``flag``."""
    ranked = rank_in_order(rows, keys, order, ts, out=n, bucket=bucket)
    return ranked.withColumn("flag", compare_to_threshold(F.col(n), F.col(threshold)))


def release_plan(
    flagged: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    ts: str,
    row_id: str,
    prior: DataFrame | None = None,
    bucket: str = DEFAULT_BUCKET,
    n: str = "n",
) -> DataFrame:
    """Every row with its fate: ``route`` and the releasing alert.

    ``flagged`` needs ``keys``, ``order``, ``ts``, ``row_id`` and ``flag``.
    ``prior`` (optional) holds rows already held before the run, with
    ``keys``, ``ts`` and ``row_id``.  Adds ``route`` (``released``,
    ``alert``, ``passed`` or null for rows still held), ``alert_id`` and
    ``release_ts`` (the alert's id and time; for an alert its own), and
    ``origin`` (``stream`` or ``prior``).
    """
    keys = list(keys)
    # Rows tied on every order column are told apart by their position ``n``,
    # so the release order agrees with the order the flags were counted in.
    order = [*order, n] if n in flagged.columns else list(order)
    alert = F.struct(F.col(row_id).alias("alert_id"), F.col(ts).alias("alert_ts"))
    filled = fill_from_marker(
        flagged, keys, order, ts, F.when(F.col("flag") == 1, alert), "__release", "next", True, bucket
    )
    out = filled.withColumn("__release", F.when(F.col("flag") != 2, F.col("__release")))
    out = out.withColumn("origin", F.lit("stream"))
    if prior is not None:
        # A key's first alert releases what was held before the run; it comes
        # from the flags alone, so the fill above is not computed twice.
        order_key = F.struct(*[F.col(c) for c in order])
        firsts = flagged.where(F.col("flag") == 1).groupBy(*keys).agg(F.min_by(alert, order_key).alias("__release"))
        held_before = prior.join(firsts, keys, "left").withColumn("flag", F.lit(0)).withColumn("origin", F.lit("prior"))
        out = out.unionByName(held_before, allowMissingColumns=True)
    rel = F.col("__release")
    route = (
        F.when(F.col("flag") == 1, "alert")
        .when(F.col("flag") == 2, "passed")
        .when(rel.isNotNull(), "released")
    )
    return (
        out.withColumn("route", route)
        .withColumn("alert_id", rel["alert_id"])
        .withColumn("release_ts", rel["alert_ts"])
        .drop("__release")
    )


def emitted(plan: DataFrame) -> DataFrame:
    """Rows that leave the job: released, alerts and passed."""
    return plan.where(F.col("route").isNotNull())


def still_held(plan: DataFrame) -> DataFrame:
    """Rows no alert released by the end of the input."""
    return plan.where(F.col("route").isNull())


def backlog_bundles(plan: DataFrame, row_id: str, ts: str, keep: Sequence[str]) -> DataFrame:
    """One row per alert: the array of rows it releases, sorted by time then id.

    Columns: ``keep`` of the alert, ``held`` (array of ``struct<row_id, ts>``)
    and ``held_count``.  An alert with no backlog gets an empty array.
    """
    released = plan.where(F.col("route") == "released")
    bundles = released.groupBy(F.col("alert_id")).agg(
        F.array_sort(F.collect_list(F.struct(F.col(ts).alias("t"), F.col(row_id).alias("i")))).alias("__sorted")
    )
    alerts = plan.where(F.col("route") == "alert").select(*keep, F.col(row_id).alias("__aid"))
    joined = alerts.join(bundles, F.col("__aid") == F.col("alert_id"), "left")
    def item(e: Column) -> Column:
        return F.struct(e["i"].alias(row_id), e["t"].alias(ts))

    held = F.transform(F.coalesce(F.col("__sorted"), F.array()), item)
    return joined.select(*keep, held.alias("held")).withColumn("held_count", F.size("held").cast("int"))


def sweep_thresholds(
    rows: DataFrame, thresholds: DataFrame, key: str, pane: str, order: Sequence[str], ts: str, prior: DataFrame
) -> DataFrame:
    """One row for each of ``thresholds``: what it would cause if it held at every time.

    Returns ``threshold``, ``alerts``, ``released``, ``passed``, ``held`` and ``avg_wait_s``, the mean
    seconds that released ``rows`` waited.  ``prior`` rows are held from the start.

    Rows are ranked once, by their place in the pane and among all rows of their
    key.  A threshold's alerts are the rows at that place of a pane.  As the
    rest of such a pane passes, an alert releases what lies between the end of
    the pane with the alert before it and itself, which two ranks and two
    running totals tell.
    """
    ranked = materialize(rank_in_order(materialize(rows.select(key, pane, *order)), [key, pane], order, ts, out="n"))
    placed = materialize(rank_in_order(ranked, [key], order, ts, out="at"))
    millis = F.unix_millis(F.col(ts)).cast("decimal(20,0)")
    placed = materialize(running_totals(placed, [key], order, ts, millis, "total"))
    ends = placed.groupBy(key, pane).agg(F.max("at").alias("end"), F.max_by("total", "at").alias("end_total"))

    raised = placed.join(small_side(thresholds), F.col("n") == F.col("threshold")).join(ends, [key, pane])
    # A key has one alert in a pane at most.
    last = lambda column: F.coalesce(F.lag(column).over(Window.partitionBy("threshold", key).orderBy("at")), F.lit(0))
    waited = F.col("at") - 1 - last("end")
    wait = waited * millis - (F.col("total") - millis - last("end_total"))
    raised = raised.select("threshold", key, (F.col("end") - F.col("at")).alias("passed"), waited.alias("waited"), wait.alias("wait"))
    by_key = raised.groupBy("threshold", key).agg(F.count("*").alias("alerts"), *(F.sum(c).alias(c) for c in ("passed", "waited", "wait")))
    before = prior.groupBy(key).agg(F.count("*").alias("before"))
    sums = by_key.join(before, key, "left").groupBy("threshold").agg(*(F.sum(c).alias(c) for c in ("alerts", "passed", "waited", "wait", "before")))

    count = rows.agg(F.count("*").alias("rows")).join(prior.agg(F.count("*").alias("prior")))  # one row each
    known = thresholds.join(sums, "threshold", "left").join(count)
    number = lambda name: F.coalesce(F.col(name), F.lit(0)).cast("long")
    released = number("waited") + number("before")
    passed = F.when(F.col("threshold") < 1, F.col("rows")).otherwise(number("passed"))
    return known.select(
        "threshold",
        number("alerts").alias("alerts"),
        released.alias("released"),
        passed.alias("passed"),
        (F.col("rows") + F.col("prior") - number("alerts") - released - passed).alias("held"),
        F.when(F.col("waited") > 0, F.col("wait").cast("double") / F.col("waited") / 1000).alias("avg_wait_s"),
    )
