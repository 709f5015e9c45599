"""The operators applied to the shared ``events`` table.

``events.ts`` is a ``timestamp_ntz`` read as UTC wall-clock time.  Order is
``ts``, then ``event_id``, then the remaining columns; fully identical rows are
interchangeable.  Amounts are ``value`` in integer cents, rounded half away
from zero.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType, TimestampNTZType

from runnel.operators import alerts, firing, windows
from runnel.operators.lookups import asof_lookup, keyword_matches, keyword_rules, require
from runnel.operators.patterns import adjacent_pairs
from runnel.operators.users import daily_users_by_step
from runnel.session import materialize, utc
from runnel.sources.tables import read_table

ORDER = ["ts", "event_id", "user_id", "event_type", "value", "props"]
DAY = "1 day"

#: Thresholds of the versioned alert: (from, value), wall-clock UTC.
THRESHOLD_STEPS = [
    (dt.datetime(2024, 1, 1), 15),
    (dt.datetime(2024, 1, 11), 45),
    (dt.datetime(2024, 1, 21), 30),
]


def events(spark: SparkSession, tables_dir: str, *required: str) -> DataFrame:
    """Shared events with non-null ``ts`` and every column in ``required``."""
    utc(spark)
    rows = read_table(spark, tables_dir, "events").where(F.col("ts").isNotNull())
    for c in required:
        rows = rows.where(F.col(c).isNotNull())
    return rows


def cents(value: str = "value") -> F.Column:
    """``value`` x 100 rounded half away from zero, null as 0."""
    return F.coalesce(F.round(F.col(value) * 100, 0), F.lit(0)).cast("bigint")


def _alert(rows: DataFrame) -> DataFrame:
    # The flags feed the fill and the first alerts; they are ranked once.
    flagged = materialize(alerts.flag_rows(rows, ["user_id"], ORDER, "ts", "threshold"))
    plan = alerts.release_plan(flagged, ["user_id"], ORDER, "ts", "event_id")
    return alerts.emitted(plan).select("event_id", "user_id", "ts", "flag", "route", "release_ts")


def events_threshold_alert(spark: SparkSession, tables_dir: str, threshold: int = 65) -> DataFrame:
    """Hold-and-release alert per user with a fixed threshold over each user's lifetime."""
    rows = events(spark, tables_dir, "user_id").withColumn("threshold", F.lit(threshold))
    return _alert(rows)


def events_threshold_alert_versioned(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-user lifetime alert with the threshold changing over time."""
    rows = events(spark, tables_dir, "user_id")
    schema = StructType([StructField("valid_from", TimestampNTZType()), StructField("threshold", IntegerType())])
    steps = spark.createDataFrame(THRESHOLD_STEPS, schema)
    steps = steps.withColumn("valid_to", F.lead("valid_from").over(Window.orderBy("valid_from")))
    rows = asof_lookup(rows, steps, "ts", "threshold", "threshold")
    rows = rows.withColumn("threshold", require(F.col("threshold"), "row before the first threshold"))
    return _alert(rows)


def _error_pairs(rows: DataFrame, keys: list[str], within: str) -> DataFrame:
    pairs = adjacent_pairs(rows, keys, ORDER, "ts", F.col("event_type") == "error", within, ["event_id"])
    return pairs.select(
        "event_id", F.col("prev.event_id").alias("prev_event_id"), "user_id", "ts", "event_type"
    )


def events_error_pairs_keyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per user, adjacent events that are both errors less than six hours apart."""
    return _error_pairs(events(spark, tables_dir, "user_id"), ["user_id"], "6 hours")


def events_error_pairs_unkeyed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent events across all users that are both errors less than ten minutes apart."""
    return _error_pairs(events(spark, tables_dir), [], "10 minutes")


def events_early_firing_recount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Early firings per event type and day, re-adding the pane, with lifetime totals."""
    panes = firing.pane_sizes(events(spark, tables_dir, "event_type"), "ts", DAY, ["event_type"])
    fired = firing.early_firings(panes, ["event_type"], every=10, recount=True, carry_across_windows=True)
    return fired.select("event_type", "window_start", "rows_seen", "total", "is_final")


def events_keyword_match(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events matched against keyword rules drawn from the events themselves."""
    rows = events(spark, tables_dir, "event_type")
    seeds = rows.where(F.col("event_id") % 97 == 96).select(
        F.substring(F.col("event_type"), 1, 2).alias("keyword"), "ts"
    )
    rules = keyword_rules(seeds, seq=None)
    hits = keyword_matches(rows.select("event_id", "ts", "event_type"), "event_type", "ts", rules)
    return hits.select("event_id", "ts", "event_type", "keyword")


def events_hourly_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events per type per hour, as SQL over a view of the events."""
    events(spark, tables_dir).createOrReplaceTempView("shared_events")
    return spark.sql(EVENTS_HOURLY_COUNTS_VIEW_SQL)


EVENTS_HOURLY_COUNTS_VIEW_SQL = """
SELECT window.start AS window_start, event_type, count(*) AS num, true AS is_add
FROM shared_events
GROUP BY window(ts, '1 hour'), event_type
"""


def events_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 5 minutes, the distinct users seen since midnight."""
    rows = events(spark, tables_dir, "user_id")
    return daily_users_by_step(rows, "user_id", "ts", ntz=True).select("step_end", "users")


def events_range_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count and cents per user over days; a user's rows on one day share a value.

    Totals are grouped per (user, day) first, summed along each user's days,
    and joined back, so no task holds more than one user's day list.
    """
    rows = events(spark, tables_dir, "user_id").withColumn("day", F.date_trunc("day", F.col("ts")).cast("timestamp_ntz"))
    rows = rows.withColumn("__cents", cents())
    daily = rows.groupBy("user_id", "day").agg(F.count(F.lit(1)).alias("__n"), F.sum("__cents").alias("__c"))
    upto = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    daily = daily.select(
        "user_id", "day", F.sum("__n").over(upto).alias("total"), F.sum("__c").over(upto).cast("bigint").alias("cents")
    )
    return rows.join(daily, ["user_id", "day"]).select("event_id", "user_id", "day", "total", "cents")


def events_last3_pane(spark: SparkSession, tables_dir: str) -> DataFrame:
    """At each event, count and cents of the last 3 rows of its type's pane that day."""
    rows = events(spark, tables_dir, "event_type").withColumn("__cents", cents())
    rows = rows.withColumn("__day", windows.window_of("ts", DAY, ntz=True))
    out = windows.trailing_rows(rows, ["event_type", "__day"], ORDER, "ts", "__cents", 3, "kept", "cents")
    return out.select("event_id", "event_type", "ts", "kept", "cents")


_ORDER_SQL = "ts, event_id, user_id, event_type, value, props"

EVENTS_ERROR_PAIRS_KEYED_SQL = f"""
WITH e AS (SELECT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL), p AS (
  SELECT *, lag(event_id) OVER w AS prev_event_id, lag(ts) OVER w AS prev_ts, lag(event_type) OVER w AS prev_type
  FROM e WINDOW w AS (PARTITION BY user_id ORDER BY {_ORDER_SQL})
)
SELECT event_id, prev_event_id, user_id, ts, event_type FROM p
WHERE event_type = 'error' AND prev_type = 'error' AND ts - prev_ts < INTERVAL 6 HOUR
"""

EVENTS_ERROR_PAIRS_UNKEYED_SQL = f"""
WITH e AS (SELECT * FROM events WHERE ts IS NOT NULL), p AS (
  SELECT *, lag(event_id) OVER w AS prev_event_id, lag(ts) OVER w AS prev_ts, lag(event_type) OVER w AS prev_type
  FROM e WINDOW w AS (ORDER BY {_ORDER_SQL})
)
SELECT event_id, prev_event_id, user_id, ts, event_type FROM p
WHERE event_type = 'error' AND prev_type = 'error' AND ts - prev_ts < INTERVAL 10 MINUTE
"""

EVENTS_HOURLY_COUNTS_SQL = """
SELECT date_trunc('hour', ts) AS window_start, event_type, count(*) AS num, true AS is_add
FROM events WHERE ts IS NOT NULL GROUP BY ALL
"""

EVENTS_RANGE_TOTAL_SQL = """
WITH e AS (
  SELECT event_id, user_id, date_trunc('day', ts) AS day, coalesce(round(value * 100), 0)::BIGINT AS c
  FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL
)
SELECT event_id, user_id, day,
       count(*) OVER w AS total, (sum(c) OVER w)::BIGINT AS cents
FROM e WINDOW w AS (PARTITION BY user_id ORDER BY day RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""

EVENTS_LAST3_PANE_SQL = f"""
WITH e AS (
  SELECT *, coalesce(round(value * 100), 0)::BIGINT AS c FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL
)
SELECT event_id, event_type, ts, (count(*) OVER w)::INTEGER AS kept, (sum(c) OVER w)::BIGINT AS cents
FROM e WINDOW w AS (PARTITION BY event_type, date_trunc('day', ts) ORDER BY {_ORDER_SQL}
                    ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

EVENTS_KEYWORD_MATCH_SQL = """
WITH e AS (SELECT * FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL), rules AS (
  SELECT substr(event_type, 1, 2) AS keyword, min(ts) AS since FROM e
  WHERE event_id % 97 = 96 AND substr(event_type, 1, 2) <> '' GROUP BY 1
)
SELECT event_id, ts, event_type, keyword FROM e JOIN rules ON rules.since <= e.ts AND contains(e.event_type, rules.keyword)
"""

EVENTS_DAILY_USERS_SQL = """
WITH e AS (SELECT * FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL), firsts AS (
  SELECT date_trunc('day', ts) AS d, user_id, min(ts) AS f FROM e GROUP BY ALL
), days AS (
  SELECT unnest(range(min(d), max(d) + INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d FROM firsts
), grid AS (SELECT d, unnest(range(1, 289)) AS s FROM days)
SELECT d + s * INTERVAL 5 MINUTE AS step_end,
       (SELECT count(*) FROM firsts WHERE firsts.d = grid.d AND firsts.f < grid.d + grid.s * INTERVAL 5 MINUTE) AS users
FROM grid
"""


_EVENT_ALERT = f"""
n AS (
  SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY {_ORDER_SQL}) AS n FROM t
),
f AS (SELECT *, (CASE WHEN n < threshold THEN 0 WHEN n = threshold THEN 1 ELSE 2 END)::INTEGER AS flag FROM n),
nx AS (
  SELECT *, min(CASE WHEN flag = 1 THEN n END) OVER (
    PARTITION BY user_id ORDER BY n ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING) AS alert_n
  FROM f
),
a AS (SELECT user_id, n, ts AS alert_ts FROM f WHERE flag = 1)
SELECT nx.event_id, nx.user_id, nx.ts, nx.flag,
       CASE WHEN flag = 1 THEN 'alert' WHEN flag = 2 THEN 'passed' ELSE 'released' END AS route,
       CASE WHEN flag <> 2 THEN a.alert_ts END AS release_ts
FROM nx LEFT JOIN a ON a.user_id = nx.user_id AND a.n = nx.alert_n
WHERE flag <> 0 OR a.alert_ts IS NOT NULL
"""

EVENTS_THRESHOLD_ALERT_SQL = f"""
WITH t AS (SELECT *, 65 AS threshold FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL),
{_EVENT_ALERT}"""

EVENTS_THRESHOLD_ALERT_VERSIONED_SQL = f"""
WITH t AS (
  SELECT *, CASE WHEN ts >= TIMESTAMP '2024-01-21' THEN 30 WHEN ts >= TIMESTAMP '2024-01-11' THEN 45
                 WHEN ts >= TIMESTAMP '2024-01-01' THEN 15 END AS threshold
  FROM events WHERE ts IS NOT NULL AND user_id IS NOT NULL
),
{_EVENT_ALERT}"""

EVENTS_EARLY_FIRING_RECOUNT_SQL = """
WITH panes AS (
  SELECT event_type, date_trunc('day', ts) AS window_start, count(*) AS s
  FROM events WHERE ts IS NOT NULL AND event_type IS NOT NULL GROUP BY ALL
), p AS (
  SELECT *, 5 * (s // 10) * (s // 10 + 1) + s AS pane_total,
         coalesce(sum(5 * (s // 10) * (s // 10 + 1) + s) OVER (
           PARTITION BY event_type ORDER BY window_start ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS off
  FROM panes
), fire AS (SELECT *, unnest(range(1, s // 10 + 1)) AS j FROM p)
SELECT event_type, window_start, (10 * j)::BIGINT AS rows_seen, (off + 5 * j * (j + 1))::BIGINT AS total, false AS is_final
FROM fire
UNION ALL
SELECT event_type, window_start, s::BIGINT, (off + pane_total)::BIGINT, true FROM p
"""
