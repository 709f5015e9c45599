"""Jobs over login attempts: failed-login warnings and daily summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.time import utc_day
from runnel.operators.ordered import fill_from_marker, rank_in_order
from runnel.operators.patterns import adjacent_pairs, matching_runs
from runnel.operators.sketches import approx_distinct
from runnel.operators.users import daily_users_by_step
from runnel.session import materialize, utc
from runnel.sources.tables import read_table

ORDER = ["ts", "event_id"]
FIELDS = ["event_id", "ts", "user_id", "ip", "event_type"]


def logins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct login attempts (redelivered copies once)."""
    utc(spark)
    # Redelivered copies are equal rows.
    return read_table(spark, tables_dir, "login_events").select("event_id", "ts", "user_id", "ip", "event_type").distinct()


def _warnings(rows: DataFrame, keys: list[str], within: str = "1 second") -> DataFrame:
    # ``rows`` is read twice (rows and per-bucket edges); callers pass it written once.
    pairs = adjacent_pairs(rows, keys, ORDER, "ts", F.col("event_type") == "fail", within, ["event_id"])
    return pairs.select(
        "event_id", F.col("prev.event_id").alias("prev_event_id"), "ts", "user_id", "ip", "event_type"
    )


def failed_login_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent login events, across all users, that are both failures less than 1 s apart."""
    return _warnings(materialize(logins(spark, tables_dir).select(*FIELDS)), [])


def keyed_failed_login_warnings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Adjacent login events of one user that are both failures less than 1 s apart."""
    return _warnings(materialize(logins(spark, tables_dir).select(*FIELDS)), ["user_id"])


def failed_login_incidents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each user's runs of two or more failures less than 1 s apart, and whether a success followed as quickly."""
    rows = materialize(logins(spark, tables_dir).select(*FIELDS))
    runs = matching_runs(rows, ["user_id"], ORDER, "ts", F.col("event_type") == "fail", "1 second")
    failed = lambda value: F.when(F.col("in_run"), value)
    incidents = runs.groupBy("user_id", "first").agg(
        F.max(failed(F.struct(*ORDER))).alias("last"),
        F.count_if("in_run").alias("failures"),
        F.array_sort(F.collect_set(failed(F.when(F.col("ip") != "", F.col("ip"))))).alias("ips"),
        F.coalesce(F.max(~F.col("in_run") & (F.col("event_type") == "success")), F.lit(False)).alias("succeeded"),
    )
    return incidents.where("failures > 1").select(
        "user_id",
        F.col("first.event_id").alias("first_event_id"),
        F.col("last.event_id").alias("last_event_id"),
        F.col("first.ts").alias("start_ts"),
        F.col("last.ts").alias("end_ts"),
        "failures",
        "ips",
        "succeeded",
    )


def warned_users_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and user: warnings, the addresses involved, first and last warning time."""
    w = keyed_failed_login_warnings(spark, tables_dir)
    ip = F.when(F.col("ip").isNotNull() & (F.col("ip") != ""), F.col("ip"))
    return w.groupBy(utc_day(F.col("ts")).alias("day"), "user_id").agg(
        F.count(F.lit(1)).alias("warnings"),
        F.array_sort(F.collect_set(ip)).alias("ips"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
    )


def login_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day and user: attempts by normalised outcome and the longest run of failures."""
    rows = logins(spark, tables_dir).select("event_id", "ts", "user_id", "event_type")
    rows = rows.withColumn("outcome", F.lower(F.trim(F.col("event_type")))).withColumn("day", utc_day(F.col("ts")))
    keys = ["day", "user_id"]
    # The rank and the fill each read their input twice; both inputs are
    # written once so the dedupe and the rank run once.
    ranked = materialize(rank_in_order(materialize(rows), keys, ORDER, "ts", out="n"))
    is_fail = F.coalesce(F.col("outcome") == "fail", F.lit(False))
    # Position of the latest non-failure at or before each row; a failure's
    # run length is its distance from it.
    marked = fill_from_marker(ranked, keys, ORDER, "ts", F.when(~is_fail, F.col("n")), "__last_other")
    run = F.when(is_fail, F.col("n") - F.coalesce(F.col("__last_other"), F.lit(0)))
    return marked.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count(F.when(F.col("outcome") == "fail", 1)).alias("fails"),
        F.count(F.when(F.col("outcome") == "success", 1)).alias("successes"),
        F.count(F.when(~F.coalesce(F.col("outcome").isin("fail", "success"), F.lit(False)), 1)).alias("others"),
        F.coalesce(F.max(run), F.lit(0)).cast("bigint").alias("longest_fail_run"),
    )


def cumulative_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 5 minutes, the distinct users seen since midnight UTC."""
    utc(spark)
    rows = read_table(spark, tables_dir, "login_events")
    return daily_users_by_step(rows, "user_id", "ts")


def approx_daily_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct users per UTC day (HyperLogLog++)."""
    utc(spark)
    rows = read_table(spark, tables_dir, "login_events")
    return approx_distinct(rows, [utc_day(F.col("ts")).alias("day")], "user_id", "users", 0.005)


_DISTINCT = "logins AS (SELECT DISTINCT event_id, ts, user_id, ip, event_type FROM login_events)"

FAILED_LOGIN_WARNINGS_SQL = f"""
WITH {_DISTINCT}, paired AS (
  SELECT *, lag(event_id) OVER w AS prev_event_id, lag(ts) OVER w AS prev_ts,
         lag(event_type) OVER w AS prev_type
  FROM logins WINDOW w AS (ORDER BY ts, event_id)
)
SELECT event_id, prev_event_id, ts, user_id, ip, event_type FROM paired
WHERE event_type = 'fail' AND prev_type = 'fail' AND epoch_us(ts) - epoch_us(prev_ts) < 1000000
"""

KEYED_FAILED_LOGIN_WARNINGS_SQL = f"""
WITH {_DISTINCT}, paired AS (
  SELECT *, lag(event_id) OVER w AS prev_event_id, lag(ts) OVER w AS prev_ts,
         lag(event_type) OVER w AS prev_type
  FROM logins WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
)
SELECT event_id, prev_event_id, ts, user_id, ip, event_type FROM paired
WHERE event_type = 'fail' AND prev_type = 'fail' AND epoch_us(ts) - epoch_us(prev_ts) < 1000000
"""

FAILED_LOGIN_INCIDENTS_SQL = f"""
WITH {_DISTINCT}, linked AS (
  SELECT *, event_type IS NOT DISTINCT FROM 'fail' AS failed,
         coalesce(lag(event_type) OVER w = 'fail' AND epoch_us(ts) - epoch_us(lag(ts) OVER w) < 1000000, false) AS follows
  FROM logins WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
), runs AS (
  SELECT *, count(*) FILTER (WHERE failed AND NOT follows) OVER (PARTITION BY user_id ORDER BY ts, event_id) AS run
  FROM linked
)
SELECT user_id, arg_min(event_id, (ts, event_id)) FILTER (WHERE failed) AS first_event_id,
       arg_max(event_id, (ts, event_id)) FILTER (WHERE failed) AS last_event_id,
       min(ts) FILTER (WHERE failed) AS start_ts, max(ts) FILTER (WHERE failed) AS end_ts,
       count(*) FILTER (WHERE failed) AS failures,
       coalesce(list_sort(list_distinct(list(ip) FILTER (WHERE failed AND ip <> ''))), []) AS ips,
       coalesce(bool_or(NOT failed AND event_type = 'success'), false) AS succeeded
FROM runs WHERE failed OR follows GROUP BY user_id, run HAVING count(*) FILTER (WHERE failed) > 1
"""

WARNED_USERS_DAILY_SQL = f"""
WITH {_DISTINCT}, paired AS (
  SELECT *, lag(ts) OVER w AS prev_ts, lag(event_type) OVER w AS prev_type
  FROM logins WINDOW w AS (PARTITION BY user_id ORDER BY ts, event_id)
), warn AS (
  SELECT * FROM paired
  WHERE event_type = 'fail' AND prev_type = 'fail' AND epoch_us(ts) - epoch_us(prev_ts) < 1000000
)
SELECT CAST(to_timestamp(floor(epoch_ms(ts) / 86400000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day, user_id,
       count(*) AS warnings,
       coalesce(list_sort(list_distinct(list(ip) FILTER (WHERE ip IS NOT NULL AND ip <> ''))), []) AS ips,
       min(ts) AS first_ts, max(ts) AS last_ts
FROM warn GROUP BY ALL
"""

LOGIN_FAILURE_SUMMARY_SQL = f"""
WITH {_DISTINCT}, o AS (
  SELECT *, lower(trim(event_type)) AS outcome,
         CAST(to_timestamp(floor(epoch_ms(ts) / 86400000) * 86400) AT TIME ZONE 'UTC' AS DATE) AS day
  FROM logins
), g AS (
  SELECT *, sum(CASE WHEN outcome = 'fail' THEN 0 ELSE 1 END)
              OVER (PARTITION BY day, user_id ORDER BY ts, event_id) AS grp
  FROM o
), runs AS (
  SELECT day, user_id, grp, count(*) FILTER (WHERE outcome = 'fail') AS run FROM g GROUP BY ALL
), tot AS (
  SELECT day, user_id, count(*) AS attempts, count(*) FILTER (WHERE outcome = 'fail') AS fails,
         count(*) FILTER (WHERE outcome = 'success') AS successes,
         count(*) FILTER (WHERE outcome IS NULL OR outcome NOT IN ('fail', 'success')) AS others
  FROM o GROUP BY ALL
)
SELECT t.day, t.user_id, attempts, fails, successes, others,
       (SELECT max(run) FROM runs r WHERE r.day = t.day AND r.user_id = t.user_id) AS longest_fail_run
FROM tot t
"""

CUMULATIVE_DAILY_USERS_SQL = """
WITH firsts AS (
  SELECT floor(epoch_us(ts) / 86400000000)::BIGINT AS d, user_id, min(epoch_us(ts)) AS f
  FROM login_events GROUP BY ALL
), days AS (
  SELECT unnest(range(min(d), max(d) + 1)) AS d FROM firsts
), grid AS (
  SELECT d, unnest(range(1, 289)) AS s FROM days
)
SELECT CAST(to_timestamp(d * 86400) AT TIME ZONE 'UTC' AS DATE) AS day,
       to_timestamp(d * 86400 + s * 300) AS step_end,
       (SELECT count(*) FROM firsts WHERE firsts.d = grid.d AND firsts.f < grid.d * 86400000000 + grid.s * 300000000) AS users
FROM grid
"""
