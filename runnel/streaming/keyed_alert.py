"""Hold and release in Spark's keyed state, in the order of event time.

Rows below the threshold wait in list state.  When the watermark passes an
alert, no earlier row can come any more, and the alert releases the rows that
waited for it, in whatever order they arrived.

Many words share a key, because each key costs calls to the state store, however
few rows it has.  A key has one timer, for whatever it has to do next.  A word's
rows are spread over ``SLOTS`` keys, and each of its alerts goes to all of them,
so a frequent word is not held in one task.  With ``keep``, a row that no alert
released in that time leaves as ``expired``, and state does not grow with the
stream.  Spark drops rows that come after the watermark.
"""

from __future__ import annotations

import uuid
from bisect import bisect
from collections import defaultdict
from collections.abc import Iterator
from datetime import timedelta
from operator import itemgetter

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.streaming.stateful_processor import ListState

from runnel.plans.alerting import flagged_stamps, prior_held_documents
from runnel.session import checkpoint_root, utc
from runnel.sources.tables import read_table
from runnel.streaming.event_time import END

KEYS = 1024  # keys that all words are dealt to; what a checkpoint holds stays valid only for the same number
SLOTS = 16  # keys that share a word's rows
CHUNK = 10_000  # rows that are sent to the state or the result at once
DELAY = "1 day"
FLAGGED = "source_id string, word string, ts timestamp, partition int, offset long, flag int"
EMITTED = "source_id string, word string, ts timestamp, flag int, route string, release_ts timestamp"

_ROW = "word string, prior boolean, at long, partition int, offset long, source_id string"
_OUT = "source_id string, word string, at long, flag int, route string, release_at long"
_PROVIDER = "spark.sql.streaming.stateStore.providerClass"
_ROCKS = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
_HOUR = 3_600_000


class HoldAndRelease(StatefulProcessor):
    """The rows and alerts of one key; times are microseconds, and ``keep`` is the longest wait."""

    def __init__(self, keep: int | None) -> None:
        self.keep = keep

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.held = handle.getListState("held", _ROW)
        self.alerts = handle.getListState("alerts", _ROW)

    def handleInputRows(self, key: tuple, rows: Iterator[pd.DataFrame], timerValues: object) -> Iterator[pd.DataFrame]:
        first = {}  # the time of the earliest alert (1) and held row (0)
        for batch in rows:
            for flag, state in ((0, self.held), (1, self.alerts)):
                chosen = batch[batch.flag == flag]
                if len(chosen):
                    columns = (chosen[c] for c in ("at", "partition", "offset", "source_id"))
                    _append(state, list(zip(chosen.word, ~(chosen.partition >= 0), *columns)))
                    first[flag] = min(first.get(flag, float("inf")), int(chosen["at"].min()))
            # An alert is in every slot, and leaves from the first one.
            leaving = batch[(batch.flag == 2) | ((batch.flag == 1) & (batch.slot == 0))]
            yield _emitted([(r.source_id, r.word, r.at, r.flag, "alert" if r.flag == 1 else "passed", r.at if r.flag == 1 else None) for r in leaving.itertuples()])
        self._wake(first.get(1), first.get(0))

    def handleExpiredTimer(self, key: tuple, timerValues: object, expiredTimerInfo: object) -> Iterator[pd.DataFrame]:
        """Serve everything due at the watermark."""
        mark = timerValues.getCurrentWatermarkInMs() * 1000
        due, later = defaultdict(list), []
        for row in self.alerts.get():
            if row[2] <= mark:
                due[row[0]].append((_place(row), row[2]))
            else:
                later.append(tuple(row))
        if not due and self.keep is None:
            return
        for alerts in due.values():
            alerts.sort()
        waiting, leaving = [], []
        for row in self.held.get():
            word, at, alerts = row[0], row[2], due.get(row[0], [])
            i = bisect(alerts, _place(row), key=itemgetter(0))
            release = alerts[i][1] if i < len(alerts) else None
            expired = self.keep is not None and (mark if release is None else release - 1) >= at + self.keep
            if release is None and not expired:
                waiting.append(tuple(row))
                continue
            leaving.append((row[5], word, at, 0, "expired" if expired else "released", None if expired else release))
            if len(leaving) == CHUNK:
                yield _emitted(leaving)
                leaving = []
        for state, left in ((self.held, waiting), (self.alerts, later)):
            state.clear()
            _append(state, left)
        self._wake(*(min((row[2] for row in left), default=None) for left in (later, waiting)))
        yield _emitted(leaving)

    def _wake(self, alert: int | None, held: int | None) -> None:
        """Set the timer for the next alert, or for the hour in which the longest wait ends."""
        times = [] if alert is None else [-(-alert // 1000)]
        if self.keep is not None and held is not None:
            times.append(-(-(held + self.keep) // 1000 // _HOUR) * _HOUR)
        if times:
            self.handle.registerTimer(min(times))

    def close(self) -> None:
        pass


def _append(state: ListState, rows: list[tuple]) -> None:
    for start in range(0, len(rows), CHUNK):
        state.appendList(rows[start : start + CHUNK])


def _place(row: tuple) -> tuple:
    """What orders a word's rows: those held before the stream began come first."""
    _, prior, at, partition, offset, _ = row
    return not prior, at, partition, offset


def _emitted(rows: list[tuple]) -> pd.DataFrame:
    out = pd.DataFrame(rows, columns=["source_id", "word", "at", "flag", "route", "release_at"])
    return out.astype({"at": "int64", "flag": "int32", "release_at": "Int64"})


def start_keyed_alert(
    flagged: DataFrame, out_dir: str, checkpoint: str, delay: str = DELAY, keep: timedelta | None = None
) -> StreamingQuery:
    """Hold and release what has landed in ``flagged``, a stream of ``FLAGGED`` rows, and stop; a later start goes on from there.

    ``flag`` is 0 below the threshold, 1 at it and 2 above.  Rows held before
    the stream began have no ``partition``.  Rows without a word or a flag are
    left out.  What leaves is appended to ``out_dir``.
    """
    spark = flagged.sparkSession
    # The condition on time keeps the row that ends the stream out of the state but not from the watermark.
    rows = flagged.withWatermark("ts", delay).where((F.col("ts") < F.lit(END)) & F.col("word").isNotNull() & F.col("flag").isNotNull())
    own = F.array(F.pmod(F.xxhash64("source_id"), F.lit(SLOTS)).cast("int"))
    every = F.sequence(F.lit(0), F.lit(SLOTS - 1))
    number = lambda name: F.coalesce(F.col(name), F.lit(-1)).alias(name)
    rows = rows.select(
        "source_id", "word", "ts", F.unix_micros("ts").alias("at"), number("partition"), number("offset"), "flag",
        F.explode(F.when(F.col("flag") == 1, every).otherwise(own)).alias("slot"),
    )
    rows = rows.withColumn("key", F.pmod(F.xxhash64("word") % KEYS + F.col("slot"), F.lit(KEYS)))
    longest = None if keep is None else keep // timedelta(microseconds=1)
    out = rows.groupBy("key").transformWithStateInPandas(HoldAndRelease(longest), _OUT, "Append", "EventTime")
    time = lambda name: F.timestamp_micros(name)
    out = out.select("source_id", "word", time("at").alias("ts"), "flag", "route", time("release_at").alias("release_ts"))
    writer = out.writeStream.outputMode("append").format("parquet").option("checkpointLocation", checkpoint)
    before = spark.conf.get(_PROVIDER)
    spark.conf.set(_PROVIDER, _ROCKS)  # the only store with list state; the stream keeps the setting it started with
    try:
        return writer.trigger(availableNow=True).start(out_dir)
    finally:
        spark.conf.set(_PROVIDER, before)


def read_released(spark: SparkSession, out_dir: str) -> DataFrame:
    """Everything that has left so far."""
    return spark.read.schema(EMITTED).parquet(out_dir)


def keyed_alert_release(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The threshold alert over the stored messages and held documents, with held rows in keyed state."""
    utc(spark)
    run = f"{checkpoint_root(spark)}/keyed-alert-{uuid.uuid4().hex}"
    prior, _ = prior_held_documents(read_table(spark, tables_dir, "held_documents"))
    columns = ["source_id", "word", "ts", "partition", "offset", "flag"]
    rows = flagged_stamps(spark, tables_dir).select(columns).unionByName(prior.withColumn("flag", F.lit(0)), allowMissingColumns=True)
    ending = spark.createDataFrame([("", "", END, None, None, None)], FLAGGED)
    rows.unionByName(ending).write.parquet(f"{run}/flagged")
    start_keyed_alert(spark.readStream.schema(FLAGGED).parquet(f"{run}/flagged"), f"{run}/emitted", f"{run}/checkpoint").awaitTermination()
    return read_released(spark, f"{run}/emitted")
