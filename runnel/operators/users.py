"""Distinct users since midnight, reported at fixed steps."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from runnel.functions.time import duration_micros, micros


def daily_users_by_step(
    rows: DataFrame, user: str, ts: str, step: str = "5 minutes", ntz: bool = False, since: datetime | None = None
) -> DataFrame:
    """For every day from the first to the last with rows, one row per step end.

    ``users`` = distinct ``user`` with a row at or after the day's midnight
    and strictly before ``step_end``.  Each user's first time per day is a
    grouped minimum (pre-aggregated before the shuffle); new users are then
    counted per step and summed along the day's steps.  Columns: ``day``
    (date), ``step_end`` and ``users``.  With ``since``, the days start with that time's at the latest.
    """
    day_us = 86_400_000_000
    step_us = duration_micros(step)
    steps = day_us // step_us
    t = micros(F.col(ts))
    firsts = rows.where(F.col(user).isNotNull() & F.col(ts).isNotNull()).groupBy(
        F.floor(t / day_us).alias("__day"), F.col(user)
    ).agg(F.min(t).alias("__first"))
    # A user first seen in step i (0-based) counts from step end i + 1 on.
    step_of = (F.floor((F.col("__first") - F.col("__day") * day_us) / step_us) + 1).cast("int")
    new = firsts.groupBy("__day", step_of.alias("__step")).agg(F.count(F.lit(1)).alias("__new"))
    earliest = F.floor(micros(F.lit(since).cast("timestamp")) / day_us)
    bounds = firsts.agg(F.least(F.min("__day"), earliest).alias("lo"), F.max("__day").alias("hi"))
    days = bounds.select(F.explode(F.sequence(F.col("lo"), F.col("hi"))).alias("__day"))
    grid = days.select("__day", F.explode(F.sequence(F.lit(1), F.lit(int(steps)))).alias("__step"))
    filled = grid.join(new, ["__day", "__step"], "left")
    w = Window.partitionBy("__day").orderBy("__step").rowsBetween(Window.unboundedPreceding, 0)
    out = filled.withColumn("users", F.coalesce(F.sum("__new").over(w), F.lit(0)).cast("bigint"))
    step_end = F.timestamp_micros(F.col("__day") * F.lit(day_us) + F.col("__step").cast("bigint") * F.lit(step_us))
    if ntz:
        step_end = step_end.cast("timestamp_ntz")
    return out.select(
        F.date_from_unix_date(F.col("__day").cast("int")).alias("day"), step_end.alias("step_end"), "users"
    )
