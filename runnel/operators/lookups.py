"""Lookups against small or slowly changing tables.

* ``versions``/``asof_lookup``: a setting's validity intervals and the version
  in force at each row's time (a left range join).
* ``mark_membership``: label rows by whether a key is in a small set.
* ``keyword_rules``/``keyword_matches``/``active_rule_counts``: rules that
  arrive over time and apply from their first arrival on.

Every broadcast here is preceded by a row count of the small side; above a
limit the join falls back to a partitioned plan with the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runnel.operators.ordered import fill_from_marker, rank_in_order
from runnel.session import materialize

#: Largest small side, in rows, that is sent to every task.
BROADCAST_LIMIT = 100_000

#: Most keywords that are compared with every text one by one.
RULE_LIMIT = 1_000


def versions(history: DataFrame, name_col: str = "name", start_col: str = "valid_from") -> DataFrame:
    """Validity intervals ``[valid_from, valid_to)`` of each name's versions.

    Identical repeated rows count once; ``valid_to`` is the next greater start
    of the same name, null for the latest version.
    """
    distinct = history.dropDuplicates([name_col, start_col])
    nxt = Window.partitionBy(name_col).orderBy(start_col)
    return distinct.withColumn("valid_to", F.lead(start_col).over(nxt))


def _merged(rows: DataFrame, intervals: DataFrame, ts: str) -> DataFrame:
    """``rows`` with the fields of the last interval that starts at or before ``ts``, if it has not ended.

    Intervals and rows are put into one time order, in which each interval is
    carried forward, so neither side is sent whole to any task.
    """
    first = F.lit("0001-01-01").cast("timestamp")  # a row without a time comes before all intervals
    starts = intervals.select(F.col("__from").alias("__t"), F.struct(*intervals.columns).alias("__version"))
    both = rows.withColumn("__t", F.coalesce(F.col(ts), first)).withColumn("__row", F.lit(True))
    both = materialize(both.unionByName(starts, allowMissingColumns=True))
    found = fill_from_marker(both, [], ["__t", F.col("__row").isNotNull()], "__t", F.col("__version"), "__held").where("__row")
    holds = F.col("__held.__to").isNull() | (F.col(ts) < F.col("__held.__to"))
    fields = [F.when(holds, F.col(f"__held.{name}")).alias(name) for name in intervals.columns]
    return found.select(*rows.columns, *fields)


def asof_lookup(
    rows: DataFrame,
    intervals: DataFrame,
    ts: str,
    value_col: str,
    out: str,
    start_col: str = "valid_from",
    end_col: str = "valid_to",
    start_out: str | None = None,
    limit: int = BROADCAST_LIMIT,
) -> DataFrame:
    """Attach the ``value_col`` of the interval holding each row's ``ts``.

    ``intervals`` do not overlap and carry ``start_col``/``end_col`` (``end`` null =
    open).  A row before every interval gets null.  ``start_out`` also keeps the
    start.  Up to ``limit`` intervals are broadcast; more are merged with the
    rows in time order.
    """
    steps = intervals.select(
        F.col(value_col).alias(out),
        F.col(start_col).alias("__from"),
        F.col(end_col).alias("__to"),
    )
    if steps.count() <= limit:
        t = F.col(ts)
        holds = (F.col("__from") <= t) & (F.col("__to").isNull() | (t < F.col("__to")))
        joined = rows.join(F.broadcast(steps), holds, "left")
    else:
        joined = _merged(rows, steps, ts)
    if start_out:
        joined = joined.withColumnRenamed("__from", start_out)
    else:
        joined = joined.drop("__from")
    return joined.drop("__to")


def require(col: Column, message: str) -> Column:
    """``col``, or a task failure with ``message`` where it is null."""
    return F.when(col.isNull(), F.raise_error(F.lit(message))).otherwise(col)


def small_side(df: DataFrame, limit: int = BROADCAST_LIMIT) -> DataFrame:
    """``df`` marked for broadcast when its row count is within ``limit``."""
    return F.broadcast(df) if df.count() <= limit else df


def mark_membership(rows: DataFrame, key: Column, members: DataFrame, member_col: str, out: str = "is_member") -> DataFrame:
    """Add boolean ``out``: whether ``key`` is among ``members[member_col]``.

    Every input row comes out once; a null key is not a member, and repeated
    members add nothing.
    """
    keys = members.select(F.col(member_col).alias("__member")).where(F.col("__member").isNotNull()).distinct()
    keys = small_side(keys).withColumn("__hit", F.lit(True))
    joined = rows.join(keys, key == F.col("__member"), "left")
    return joined.withColumn(out, F.coalesce(F.col("__hit"), F.lit(False))).drop("__member", "__hit")


def keyword_rules(events: DataFrame, keyword: str = "keyword", ts: str = "ts", seq: str | None = "rule_seq") -> DataFrame:
    """One row per distinct non-empty keyword: ``since`` = its first arrival time.

    ``arrivals`` counts distinct ``seq`` values carrying it when ``seq`` is given.
    Keywords are exact text; they only accumulate.
    """
    valid = events.where(F.col(keyword).isNotNull() & (F.col(keyword) != ""))
    aggs = [F.min(ts).alias("since")]
    if seq:
        aggs.append(F.countDistinct(seq).alias("arrivals"))
    return valid.groupBy(F.col(keyword).alias("keyword")).agg(*aggs)


def _substrings(text: Column, length: int) -> Column:
    """Every run of ``length`` characters of ``text``."""
    starts = F.sequence(F.lit(1), F.greatest(F.length(text) - length + 1, F.lit(1)))
    return F.transform(starts, lambda start: F.substring(text, start, F.lit(length)))


def keyword_matches(rows: DataFrame, text: str, ts: str, rules: DataFrame, limit: int = RULE_LIMIT) -> DataFrame:
    """One row per (row, rule) where the rule's keyword occurs in ``text`` by ``ts``.

    Matching is a literal, case-sensitive substring test, and a rule applies
    from its ``since`` on (a tie applies).  Up to ``limit`` rules are broadcast to
    every task; more are matched by an equi-join on the substrings of
    each text whose lengths occur among the keywords.
    """
    rules = rules.select("keyword", "since")
    n = rules.count()
    if n <= limit:
        cond = F.col(text).contains(F.col("keyword")) & (F.col("since") <= F.col(ts))
        return rows.join(F.broadcast(rules), cond, "inner")
    lengths = [r[0] for r in rules.select(F.length("keyword")).distinct().collect()]
    pieces = F.flatten(F.array(*(_substrings(F.col(text), length) for length in lengths)))
    exploded = rows.withColumn("__piece", F.explode(F.array_distinct(pieces)))
    hit = exploded.join(rules, (F.col("__piece") == F.col("keyword")) & (F.col("since") <= F.col(ts)))
    return hit.drop("__piece")


def active_rule_counts(rows: DataFrame, ts: str, rules: DataFrame, out: str = "active_rules", limit: int = BROADCAST_LIMIT) -> DataFrame:
    """Add ``out``: how many rules have ``since`` at or before each row's ``ts``.

    The rules' arrival times become a step function (count from each distinct
    ``since`` to the next), looked up as of each row; zero before the first.
    Up to ``limit`` rules are added up in one task.
    """
    if rules.count() <= limit:
        w = Window.orderBy("since")
        steps = rules.groupBy("since").agg(F.count(F.lit(1)).alias("__new")).select(
            F.col("since").alias("valid_from"),
            F.lead("since").over(w).alias("valid_to"),
            F.sum("__new").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("__active"),
        )
    else:
        ranked = rank_in_order(materialize(rules.select("since")), [], ["since"], "since", out="__active", ties="range")
        steps = ranked.select(F.col("since").alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"), "__active").distinct()
    joined = asof_lookup(rows, materialize(steps), ts, "__active", out, limit=limit)
    return joined.withColumn(out, F.coalesce(F.col(out), F.lit(0)).cast("bigint"))
