"""Jobs over the word stream (``word_events``).

Rows repeating an ``event_id`` are redelivered copies and count once; words
are exact text (case, spaces and the empty word kept).  Order inside a word is
``(ts, event_id)``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.time import floor_time, utc_day, utc_text
from runnel.operators import firing, sketches, windows
from runnel.operators.lookups import small_side
from runnel.operators.ordered import numbered, rank_in_order
from runnel.operators.quality import arrival_lag, copies_per_key, watermark_drops
from runnel.session import materialize, utc
from runnel.sources.set_aside import store_apart
from runnel.sources.tables import distinct_emissions, read_table

ORDER = ["ts", "event_id"]
PANE = "5 minutes"


def emissions(spark: SparkSession, tables_dir: str, with_null: bool = False) -> DataFrame:
    """Distinct word emissions; null words dropped unless ``with_null``."""
    utc(spark)
    rows = distinct_emissions(read_table(spark, tables_dir, "word_events"))
    return rows if with_null else rows.where(F.col("word").isNotNull())


def lifetime_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every emission, how many times its word has been seen so far (never reset)."""
    # Deduplicated once: the rank reads its input for the rows and again for
    # the per-bucket counts.
    rows = materialize(emissions(spark, tables_dir).select("event_id", "ts", "word"))
    ranked = rank_in_order(rows, ["word"], ORDER, "ts", out="n")
    return ranked.select("event_id", "ts", "word", floor_time(F.col("ts"), PANE).alias("window_start"), "n")


def accumulating_pane_sums(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every emission, the rows of its word's 5-minute pane up to and including it."""
    rows = materialize(
        emissions(spark, tables_dir).select("event_id", "ts", "word", floor_time(F.col("ts"), PANE).alias("window_start"))
    )
    ranked = rank_in_order(rows, ["word", "window_start"], ORDER, "ts", out="pane_count", only_large=True)
    return ranked.select("event_id", "word", "window_start", "pane_count")


def last_n_pane_sums(spark: SparkSession, tables_dir: str, n: int = 3) -> DataFrame:
    """At each emission, the count and task_id sum of the pane's last ``n`` rows up to it."""
    rows = emissions(spark, tables_dir).select(
        "event_id", "ts", "word", "task_id", floor_time(F.col("ts"), PANE).alias("window_start")
    )
    panes = ["word", "window_start"]
    out = windows.trailing_rows(materialize(rows), panes, ORDER, "ts", "task_id", n, "kept", "task_sum", only_large=True)
    return out.select("event_id", "word", "window_start", "kept", "task_sum")


def range_running_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running count per word where rows tied on ``ts`` share one value."""
    rows = materialize(emissions(spark, tables_dir).select("event_id", "ts", "word"))
    out = rank_in_order(rows, ["word"], ORDER, "ts", out="total", ties="range")
    return out.select("event_id", "ts", "word", "total")


def _early(spark: SparkSession, tables_dir: str, recount: bool) -> DataFrame:
    panes = firing.pane_sizes(emissions(spark, tables_dir), "ts", PANE, ["word"])
    return firing.early_firings(panes, ["word"], every=10, recount=recount)


def early_firing_window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per word and 5-minute window: a firing at every 10th row and a final one at close."""
    fired = _early(spark, tables_dir, recount=False)
    return fired.select(
        "word",
        "window_start",
        "window_end",
        utc_text(F.col("window_start")).alias("start_text"),
        utc_text(F.col("window_end")).alias("end_text"),
        "total",
        "is_final",
    )


def early_firing_recount(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The early-firing count where each firing re-adds the pane so far to a running total."""
    return _early(spark, tables_dir, recount=True).select(
        "word", "window_start", "window_end", "rows_seen", "total", "is_final"
    )


def tumbling_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emissions per word per 5-second tumbling window."""
    return windows.window_counts(emissions(spark, tables_dir), "ts", "5 seconds", ["word"])


def hourly_word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Emissions per word per hour, as SQL over a view of the stream."""
    emissions(spark, tables_dir).select("word", F.col("ts").alias("rowtime")).createOrReplaceTempView("word_stream")
    return spark.sql(HOURLY_WORD_COUNTS_VIEW_SQL)


HOURLY_WORD_COUNTS_VIEW_SQL = """
SELECT window.start AS window_start, word, count(*) AS num, true AS is_add
FROM word_stream
GROUP BY window(rowtime, '1 hour'), word
"""


def window_leaderboard(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All words of each one-minute window ranked by count, ties by word."""
    counts = windows.window_counts(emissions(spark, tables_dir), "ts", "1 minute", ["word"], with_end=False)
    return windows.rank_within(counts, ["window_start"], "count", ["word"]).select(
        "window_start", "word", "count", "position"
    )


def top_words_per_hour(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The ``k`` most emitted words of every hour, in rank order."""
    counts = windows.window_counts(emissions(spark, tables_dir), "ts", "1 hour", ["word"], with_end=False)
    return windows.rank_within(counts, ["window_start"], "count", ["word"], top=k).select(
        "window_start", "position", "word", "count"
    )


def clean_word_events(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """One row per emission with its number of delivered copies and whether its word is usable.

    Stored in ``folder``, with null and empty words set aside; see ``store_apart``.
    """
    utc(spark)
    rows = read_table(spark, tables_dir, "word_events")
    out = copies_per_key(rows, "event_id", ["ts", "word", "task_id"])
    usable = F.coalesce(F.col("word") != "", F.lit(False))
    return store_apart(out.select("event_id", "ts", "word", "task_id", "copies", usable.alias("usable")), F.col("usable"), folder)


def late_row_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour: rows, rows behind the running maximum time, and how far behind."""
    rows = emissions(spark, tables_dir, with_null=True).select("event_id", "ts")
    lagged = arrival_lag(rows, "event_id", "ts")
    lag_ms = F.floor(F.col("lag_us") / 1000)
    return lagged.groupBy(floor_time(F.col("ts"), "1 hour").alias("hour")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col("lag_us") > 0, 1)).alias("late_rows"),
        F.count(F.when(F.col("lag_us") > 3_500_000, 1)).alias("late_over_3500ms"),
        F.max(lag_ms).cast("bigint").alias("max_lag_ms"),
    )


def late_tolerant_window_counts(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """5-second window counts with a 3.5 s watermark: rows of closed windows are dropped.

    The rows are stored in ``folder`` with the dropped ones set aside, where
    they can be counted; see ``store_apart``.
    """
    rows = emissions(spark, tables_dir).select("event_id", "ts", "word")
    marked = watermark_drops(rows, "event_id", "ts", "5 seconds", "3500 milliseconds")
    stored = store_apart(marked, ~F.col("dropped"), folder)
    return windows.window_counts(stored.where(~F.col("dropped")), "ts", "5 seconds", ["word"], with_end=False)


def fan_out(rows: DataFrame) -> DataFrame:
    """Every row twice: in ``branch`` map1 with ``weight`` 1, and in map2 with weight 2."""
    branches = F.array(
        F.struct(F.lit("map1").alias("branch"), F.lit(1).alias("weight")),
        F.struct(F.lit("map2").alias("branch"), F.lit(2).alias("weight")),
    )
    return rows.select("*", F.inline(branches)).select("branch", "event_id", "ts", "word", "weight")


def weighted_fan_out(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every emission sent down two labelled branches, weights 1 and 2, from one scan."""
    return fan_out(emissions(spark, tables_dir, with_null=True).select("event_id", "ts", "word"))


def clean_vocabulary(words: DataFrame) -> DataFrame:
    """``number`` (from 0, by code point) and ``word`` of the distinct words equal to their own lower-cased, trimmed form."""
    w = F.col("word")
    return materialize(numbered(words.where((w != "") & (w == F.lower(F.trim(w)))).select("word").distinct(), ["word"], "number"))


def draw_words(ids: DataFrame, vocabulary: DataFrame, seed: int, start: datetime, step_seconds: float) -> DataFrame:
    """A word and a time for each ``id``, which depend on nothing else than the arguments.

    Row ``id`` takes the word at ``h mod size``, where ``h`` is the first 8 hex
    digits of MD5 of ``"<seed>:<id>"``; its time is ``start`` plus ``id`` steps.
    """
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string"))), 1, 8), 16, 10).cast("bigint")
    drawn = ids.withColumn("number", h % max(vocabulary.count(), 1)).join(small_side(vocabulary), "number")
    ts = F.timestamp_micros(F.unix_micros(F.lit(start).cast("timestamp")) + F.col("id") * int(step_seconds * 1_000_000))
    return drawn.select("id", ts.alias("ts"), "word")


def word_stream_generate(
    spark: SparkSession, tables_dir: str, seed: int = 42, n: int | None = None, step_seconds: float = 1.0
) -> DataFrame:
    """A seeded, reproducible word stream drawn from the clean vocabulary of the word events; see ``draw_words``."""
    rows = emissions(spark, tables_dir, with_null=True)
    stats = rows.agg(F.countDistinct("event_id").alias("n"), F.min("ts").alias("start")).first()
    ids = spark.range(stats["n"] if n is None else n)
    return draw_words(ids, clean_vocabulary(rows), seed, stats["start"], step_seconds)


def approx_distinct_words_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct words per hour (HyperLogLog++).

    Redelivered copies carry the same word, so they cannot change a distinct
    count; the rows go into the sketch without the dedupe shuffle.
    """
    utc(spark)
    rows = read_table(spark, tables_dir, "word_events").select("ts", "word").where(F.col("word").isNotNull())
    return sketches.approx_distinct(rows, [floor_time(F.col("ts"), "1 hour").alias("hour")], "word", "distinct_words", 0.01)


def approx_heavy_words_daily(spark: SparkSession, tables_dir: str, share: float = 0.01) -> DataFrame:
    """Each day's words holding at least ``share`` of the day's emissions."""
    rows = emissions(spark, tables_dir).withColumn("day", utc_day(F.col("ts")))
    out = sketches.heavy_hitters(rows, "day", "word", share)
    return out.withColumnRenamed("group_total", "day_total")


def approx_word_count_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, approximate median, 90th and 99th percentile of per-word counts."""
    rows = emissions(spark, tables_dir).withColumn("day", utc_day(F.col("ts")))
    counts = rows.groupBy("day", "word").agg(F.count(F.lit(1)).alias("c"))
    out = sketches.count_quantiles(counts, "day", "c", [0.5, 0.9, 0.99])
    return out.select("day", "q", F.col("value").cast("bigint").alias("value"), F.col("n").alias("words"))


_E = "e AS (SELECT DISTINCT event_id, ts, word, task_id FROM word_events WHERE word IS NOT NULL)"


def _bucket_sql(col: str, seconds: int) -> str:
    return f"to_timestamp(floor(epoch_ms({col}) / {seconds * 1000}) * {seconds})"


LIFETIME_RUNNING_COUNT_SQL = f"""WITH {_E}
SELECT event_id, ts, word, {_bucket_sql('ts', 300)} AS window_start,
       row_number() OVER (PARTITION BY word ORDER BY ts, event_id) AS n
FROM e
"""

ACCUMULATING_PANE_SUMS_SQL = f"""WITH {_E}, w AS (SELECT *, {_bucket_sql('ts', 300)} AS window_start FROM e)
SELECT event_id, word, window_start,
       row_number() OVER (PARTITION BY word, window_start ORDER BY ts, event_id) AS pane_count
FROM w
"""

LAST_N_PANE_SUMS_SQL = f"""WITH {_E}, w AS (SELECT *, {_bucket_sql('ts', 300)} AS window_start FROM e)
SELECT event_id, word, window_start, (count(*) OVER f)::INTEGER AS kept, (sum(task_id) OVER f)::BIGINT AS task_sum
FROM w WINDOW f AS (PARTITION BY word, window_start ORDER BY ts, event_id ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""

RANGE_RUNNING_TOTAL_SQL = f"""WITH {_E}
SELECT event_id, ts, word,
       count(*) OVER (PARTITION BY word ORDER BY ts RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS total
FROM e
"""

_PANES = f"""{_E}, panes AS (
  SELECT word, {_bucket_sql('ts', 300)} AS window_start, {_bucket_sql('ts', 300)} + INTERVAL 5 MINUTE AS window_end,
         count(*) AS s
  FROM e GROUP BY ALL
), fire AS (
  SELECT word, window_start, window_end, s, unnest(range(1, s // 10 + 1)) AS j FROM panes
)"""

EARLY_FIRING_WINDOW_COUNT_SQL = f"""WITH {_PANES}, rows AS (
  SELECT word, window_start, window_end, 10 * j AS total, false AS is_final FROM fire
  UNION ALL SELECT word, window_start, window_end, s, true FROM panes
)
SELECT word, window_start, window_end, strftime(window_start, '%Y-%m-%d %H:%M:%S') AS start_text,
       strftime(window_end, '%Y-%m-%d %H:%M:%S') AS end_text, total::BIGINT AS total, is_final
FROM rows
"""

EARLY_FIRING_RECOUNT_SQL = f"""WITH {_PANES}
SELECT word, window_start, window_end, (10 * j)::BIGINT AS rows_seen, (5 * j * (j + 1))::BIGINT AS total, false AS is_final
FROM fire
UNION ALL
SELECT word, window_start, window_end, s::BIGINT, (5 * (s // 10) * (s // 10 + 1) + s)::BIGINT, true FROM panes
"""

TUMBLING_WORD_COUNTS_SQL = f"""WITH {_E}
SELECT {_bucket_sql('ts', 5)} AS window_start, {_bucket_sql('ts', 5)} + INTERVAL 5 SECOND AS window_end,
       word, count(*) AS count
FROM e GROUP BY ALL
"""

HOURLY_WORD_COUNTS_SQL = f"""WITH {_E}
SELECT {_bucket_sql('ts', 3600)} AS window_start, word, count(*) AS num, true AS is_add FROM e GROUP BY ALL
"""

WINDOW_LEADERBOARD_SQL = f"""WITH {_E}, c AS (
  SELECT {_bucket_sql('ts', 60)} AS window_start, word, count(*) AS count FROM e GROUP BY ALL
)
SELECT window_start, word, count,
       (row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word COLLATE "binary"))::INTEGER AS position
FROM c
"""

TOP_WORDS_PER_HOUR_SQL = f"""WITH {_E}, c AS (
  SELECT {_bucket_sql('ts', 3600)} AS window_start, word, count(*) AS count FROM e GROUP BY ALL
), r AS (
  SELECT *, (row_number() OVER (PARTITION BY window_start ORDER BY count DESC, word COLLATE "binary"))::INTEGER AS position
  FROM c
)
SELECT window_start, position, word, count FROM r WHERE position <= 10
"""

CLEAN_WORD_EVENTS_SQL = """
SELECT event_id, any_value(ts) AS ts, any_value(word) AS word, any_value(task_id) AS task_id, count(*) AS copies,
       coalesce(any_value(word) <> '', false) AS usable
FROM word_events GROUP BY event_id
"""

_LAG = """d AS (SELECT DISTINCT event_id, ts, word FROM word_events),
l AS (
  SELECT *, max(ts) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM d
)"""

LATE_ROW_REPORT_SQL = f"""WITH {_LAG}, g AS (
  SELECT *, greatest(coalesce(epoch_us(before) - epoch_us(ts), 0), 0) AS lag_us FROM l
)
SELECT to_timestamp(floor(epoch_ms(ts) / 3600000) * 3600) AS hour, count(*) AS rows,
       count(*) FILTER (WHERE lag_us > 0) AS late_rows, count(*) FILTER (WHERE lag_us > 3500000) AS late_over_3500ms,
       max(lag_us // 1000)::BIGINT AS max_lag_ms
FROM g GROUP BY ALL
"""

LATE_TOLERANT_WINDOW_COUNTS_SQL = """WITH d AS (SELECT DISTINCT event_id, ts, word FROM word_events WHERE word IS NOT NULL),
l AS (
  SELECT *, max(ts) OVER (ORDER BY event_id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before FROM d
), k AS (
  SELECT * FROM l
  WHERE NOT coalesce((floor(epoch_us(ts) / 5000000) + 1) * 5000000 <= epoch_us(before) - 3500000, false)
)
SELECT to_timestamp(floor(epoch_ms(ts) / 5000) * 5) AS window_start, word, count(*) AS count FROM k GROUP BY ALL
"""

WEIGHTED_FAN_OUT_SQL = """
WITH d AS (SELECT DISTINCT event_id, ts, word FROM word_events)
SELECT 'map1' AS branch, event_id, ts, word, 1 AS weight FROM d
UNION ALL SELECT 'map2', event_id, ts, word, 2 FROM d
"""

WORD_STREAM_GENERATE_SQL = """
WITH d AS (SELECT DISTINCT event_id, ts, word FROM word_events),
v AS (
  SELECT word, (row_number() OVER (ORDER BY word COLLATE "binary")) - 1 AS i
  FROM (SELECT DISTINCT word FROM d WHERE word IS NOT NULL AND word <> '' AND word = lower(trim(word)))
), ids AS (SELECT unnest(range(0, (SELECT count(DISTINCT event_id) FROM d))) AS id),
h AS (SELECT id, ('0x' || substr(md5('42:' || id), 1, 8))::UBIGINT AS h FROM ids)
SELECT h.id, (SELECT min(ts) FROM d) + h.id * INTERVAL 1 SECOND AS ts, v.word
FROM h JOIN v ON v.i = h.h % (SELECT count(*) FROM v)
"""
