"""Words that share messages more often than chance would have it."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from runnel.operators.ordered import numbered
from runnel.session import materialize


def log_likelihood(both: Column, a: Column, b: Column, n: Column) -> Column:
    """The G-test of a two-by-two table: ``both`` of ``n`` sets hold two words that ``a`` and ``b`` sets hold."""

    def cell(observed: Column, row: Column, column: Column) -> Column:
        found = observed.cast("double")
        return F.when(observed > 0, found * F.log(found * n / (row.cast("double") * column))).otherwise(0.0)

    return 2 * (
        cell(both, a, b) + cell(a - both, a, n - b) + cell(b - both, n - a, b) + cell(n - a - b + both, n - a, n - b)
    )


def related_items(sets: DataFrame, items: str, top: int) -> DataFrame:
    """For each item, the ``top`` others most strongly tied to it by shared sets.

    ``items`` is an array column without repeats; empty and null arrays are left
    out.  Items are related if they meet in more sets than chance would give.
    Returns ``word, position, other, both, score``; ties in ``score`` (three
    decimals) go to the first ``other`` by code point.

    Items are numbered in their order first, and pairs are counted and ranked by
    number, so that what is shuffled most is short.  Each pair is counted once,
    in order, and the counts are combined inside every task, so the shuffle
    carries one row per pair of items and task, not one per set.  A set of d
    items takes d * d / 2 steps in its own task.
    """
    tasks = int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions"))  # few bytes can make many pairs
    set_id = F.monotonically_increasing_id().alias("__set")
    filled = materialize(sets.where(F.size(items) > 0).select(set_id, F.col(items).alias("__items")))
    members = filled.select("__set", F.explode("__items").alias("word")).where(F.col("word").isNotNull())
    held = materialize(numbered(members.groupBy("word").agg(F.count(F.lit(1)).alias("held")), ["word"], "number"))
    members = members.join(held, "word").select("__set", "number").repartition(tasks, "__set")
    numbers = materialize(members.groupBy("__set").agg(F.sort_array(F.collect_list("number")).alias("__items")).drop("__set"))
    first = numbers.select("__items", F.posexplode("__items").alias("__at", "a"))
    rest = F.slice("__items", F.col("__at") + 2, F.size("__items"))
    pairs = first.select("a", F.explode(rest).alias("b")).groupBy("a", "b").agg(F.count(F.lit(1)).alias("both"))
    pairs = pairs.join(held.select(F.col("number").alias("a"), F.col("held").alias("in_a")), "a")
    pairs = pairs.join(held.select(F.col("number").alias("b"), F.col("held").alias("in_b")), "b")
    pairs = pairs.withColumn("n", F.lit(filled.count()))
    # Decimals, because the products of two counts can pass 64 bits.
    wide = [F.col(c).cast("decimal(19,0)") for c in ("both", "n", "in_a", "in_b")]
    tied = pairs.where(wide[0] * wide[1] > wide[2] * wide[3])
    score = F.round(log_likelihood(F.col("both"), F.col("in_a"), F.col("in_b"), F.col("n")), 3)
    sides = F.array(*(F.struct(F.col(x).alias("item"), F.col(y).alias("mate")) for x, y in ("ab", "ba")))
    links = tied.select("both", score.alias("score"), F.explode(sides).alias("side")).select("side.*", "both", "score")
    best = Window.partitionBy("item").orderBy(F.desc("score"), "mate")
    ranked = links.withColumn("position", F.row_number().over(best)).where(F.col("position") <= top)
    named = ranked.join(held.select(F.col("number").alias("item"), "word"), "item")
    named = named.join(held.select(F.col("number").alias("mate"), F.col("word").alias("other")), "mate")
    return named.select("word", "position", "other", "both", "score")
