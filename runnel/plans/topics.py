"""Jobs over the message log in the row form of a log broker.

Messages are identified by ``(topic, partition, offset)``; redelivered copies
count once.  The ``lines`` topic carries sentences; its time is the broker
``timestamp``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.text import cleaned_tokens, letter_runs, space_split, unicode_words, utf8_text
from runnel.operators import windows
from runnel.operators.associations import related_items
from runnel.operators.ordered import rank_in_order
from runnel.operators.quality import redelivery_report as delivery_summary
from runnel.plans.settings import latest_setting_text
from runnel.session import materialize, utc
from runnel.sources.tables import read_table, topic_messages


def lines_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct non-null ``lines`` messages with ``text`` decoded."""
    utc(spark)
    return topic_messages(read_table(spark, tables_dir, "message_log"), "lines")


def windowed_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased ASCII letter runs counted per word per 5-second window."""
    msgs = lines_messages(spark, tables_dir)
    tokens = msgs.select("timestamp", F.explode(letter_runs(F.col("text"))).alias("word"))
    return windows.window_counts(tokens, "timestamp", "5 seconds", ["word"])


def related_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten words most strongly tied to each word by shared messages: candidates for a watch list."""
    words = F.array_distinct(unicode_words(F.col("text")))
    return related_items(lines_messages(spark, tables_dir).select(words.alias("words")), "words", top=10)


def stream_view(msgs: DataFrame) -> DataFrame:
    """Cleaned tokens with ``num`` = 1 and the message time as ``rowtime``."""
    toks = cleaned_tokens(msgs, "text", ["partition", "offset", "timestamp"], pos="pos", token="word")
    return toks.select(
        "partition", "offset", F.col("pos").cast("int").alias("pos"), "word",
        F.lit(1).cast("bigint").alias("num"), F.col("timestamp").alias("rowtime"),
    )


def stream_view_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cleaned token stream registered as view ``word_count`` and selected unchanged."""
    stream_view(lines_messages(spark, tables_dir)).createOrReplaceTempView("word_count")
    return spark.sql("SELECT partition, offset, pos, word, num, rowtime FROM word_count")


STREAMING_SQL_WORD_COUNT_VIEW_SQL = """
SELECT window.start AS window_start, word, sum(num) AS num, true AS is_add
FROM word_count
GROUP BY window(rowtime, '1 minute'), word
"""


def streaming_sql_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned tokens counted per word per minute by a SQL query over the token view."""
    stream_view(lines_messages(spark, tables_dir)).createOrReplaceTempView("word_count")
    return spark.sql(STREAMING_SQL_WORD_COUNT_VIEW_SQL)


WORD_ORDER = ["timestamp", "partition", "offset", "pos"]


def space_words(msgs: DataFrame) -> DataFrame:
    """Each space-split word of ``msgs`` with its place."""
    toks = msgs.select("partition", "offset", "timestamp", F.posexplode(space_split(F.col("text"))).alias("pos", "word"))
    return toks.withColumn("pos", F.col("pos").cast("int"))


def count_messages(ranked: DataFrame, conf: str) -> DataFrame:
    """Counted words with the output message of each; ``conf`` is fixed for the run, as read when the job starts."""
    message = F.format_string("%s --> %d == %s", F.col("word"), F.col("n"), F.lit(conf))
    return ranked.select("partition", "offset", "pos", "word", "n", message.alias("message"))


def topic_running_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every new running total of a space-split word, as ``word --> n == conf``."""
    msgs = lines_messages(spark, tables_dir)
    conf = latest_setting_text(read_table(spark, tables_dir, "settings_history"), "conf").first()["value"]
    # Written once: the rank reads the words twice, and they come from a dedupe.
    words = materialize(space_words(msgs))
    return count_messages(rank_in_order(words, ["word"], WORD_ORDER, "timestamp", out="n"), conf)


def message_documents(message_log: DataFrame) -> DataFrame:
    """Each row of the log as a document with id ``topic-partition-offset``; copies and tombstones kept."""
    doc_id = F.concat_ws("-", F.col("topic"), F.col("partition").cast("string"), F.col("offset").cast("string"))
    return message_log.select(
        doc_id.alias("doc_id"), "topic", "partition", "offset",
        utf8_text(F.col("key")).alias("key"), utf8_text(F.col("value")).alias("value"),
        "timestamp",
    )


def topic_to_document_copy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message as a document with id ``topic-partition-offset``."""
    utc(spark)
    # Redelivered copies are equal rows.
    return message_documents(read_table(spark, tables_dir, "message_log")).distinct()


def redelivery_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per topic partition: repeated deliveries, missing offsets and tombstones."""
    utc(spark)
    return delivery_summary(read_table(spark, tables_dir, "message_log"))


def processing_time_word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words counted per 5-second window of the time each message is read.

    Rows are stamped with ``current_timestamp()``, which is fixed for one
    query run (one micro-batch), as a processing-time job sees it.
    """
    msgs = lines_messages(spark, tables_dir).withColumn("read_at", F.current_timestamp())
    tokens = msgs.select("read_at", F.explode(letter_runs(F.col("text"))).alias("word"))
    return windows.window_counts(tokens, "read_at", "5 seconds", ["word"])


_LINES = """
lines AS (
  SELECT DISTINCT "partition", "offset", "timestamp", decode(value) AS text
  FROM message_log WHERE topic = 'lines' AND value IS NOT NULL
)"""

WINDOWED_WORD_COUNT_SQL = f"""
WITH {_LINES}, toks AS (
  SELECT "timestamp", unnest(regexp_extract_all(lower(text), '[a-z]+')) AS word FROM lines
)
SELECT to_timestamp(floor(epoch_ms("timestamp") / 5000) * 5) AS window_start,
       to_timestamp(floor(epoch_ms("timestamp") / 5000) * 5 + 5) AS window_end,
       word, count(*)::BIGINT AS count
FROM toks GROUP BY ALL
"""

_CLEANED = f"""
WITH {_LINES}, split AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []
              ELSE string_split(rtrim(text, ' '), ' ') END AS toks
  FROM lines
), cleaned AS (
  SELECT "partition", "offset", "timestamp", (i - 1)::INTEGER AS pos,
         translate(regexp_replace(toks[i], '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g'), chr(9) || ' .', '') AS word
  FROM split, range(1, len(toks) + 1) r(i)
), view AS (SELECT * FROM cleaned WHERE word NOT IN ('', chr(10)))"""

STREAM_VIEW_PROJECTION_SQL = _CLEANED + """
SELECT "partition", "offset", pos, word, 1::BIGINT AS num, "timestamp" AS rowtime FROM view
"""

STREAMING_SQL_WORD_COUNT_SQL = _CLEANED + """
SELECT to_timestamp(floor(epoch_ms("timestamp") / 60000) * 60) AS window_start, word,
       count(*)::BIGINT AS num, true AS is_add
FROM view GROUP BY ALL
"""

TOPIC_RUNNING_WORD_COUNT_SQL = f"""
WITH {_LINES}, split AS (
  SELECT "partition", "offset", "timestamp",
         CASE WHEN text <> '' AND rtrim(text, ' ') = '' THEN []
              ELSE string_split(rtrim(text, ' '), ' ') END AS toks
  FROM lines
), toks AS (
  SELECT "partition", "offset", "timestamp", (i - 1)::INTEGER AS pos, toks[i] AS word
  FROM split, range(1, len(toks) + 1) r(i)
), conf AS (
  SELECT coalesce((SELECT value FROM settings_history WHERE name = 'conf' ORDER BY valid_from DESC LIMIT 1), 'null') AS c
), ranked AS (
  SELECT "partition", "offset", pos, word,
         row_number() OVER (PARTITION BY word ORDER BY "timestamp", "partition", "offset", pos) AS n
  FROM toks
)
SELECT "partition", "offset", pos, word, n, word || ' --> ' || n || ' == ' || (SELECT c FROM conf) AS message
FROM ranked
"""

TOPIC_TO_DOCUMENT_COPY_SQL = """
SELECT DISTINCT topic || '-' || "partition" || '-' || "offset" AS doc_id, topic, "partition", "offset",
       decode(key) AS key, decode(value) AS value, "timestamp"
FROM message_log
"""

REDELIVERY_REPORT_SQL = """
SELECT topic, "partition", count(*) AS deliveries, count(DISTINCT "offset") AS messages,
       count(*) - count(DISTINCT "offset") AS repeats, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(DISTINCT CASE WHEN value IS NULL THEN "offset" END) AS tombstones
FROM message_log GROUP BY topic, "partition"
"""

RELATED_WORDS_SQL = f"""
WITH {_LINES}, held AS (
  SELECT "partition", "offset", list_distinct(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{M}}\\p{{N}}]+')) AS words FROM lines
), rows AS (SELECT "partition", "offset", unnest(words) AS word FROM held
), n AS (SELECT count(*)::DOUBLE AS n FROM held WHERE len(words) > 0
), single AS (SELECT word, count(*) AS c FROM rows GROUP BY word
), pairs AS (
  SELECT a.word, b.word AS other, count(*) AS "both"
  FROM rows a JOIN rows b ON a."partition" = b."partition" AND a."offset" = b."offset" AND a.word <> b.word GROUP BY ALL
), cells AS (
  SELECT p.word, other, "both", n, unnest([
    {{'o': "both", 'e': a.c * b.c / n}}, {{'o': a.c - "both", 'e': a.c * (n - b.c) / n}},
    {{'o': b.c - "both", 'e': (n - a.c) * b.c / n}}, {{'o': n - a.c - b.c + "both", 'e': (n - a.c) * (n - b.c) / n}}]) AS cell
  FROM pairs p JOIN single a ON a.word = p.word JOIN single b ON b.word = other, n WHERE "both" * n > a.c * b.c
), scored AS (
  SELECT word, other, "both", round(2 * sum(CASE WHEN cell.o > 0 THEN cell.o * ln(cell.o / cell.e) ELSE 0 END), 3) AS score
  FROM cells GROUP BY ALL
)
SELECT word, (row_number() OVER (PARTITION BY word ORDER BY score DESC, other))::INTEGER AS position, other, "both", score
FROM scored QUALIFY position <= 10
"""
