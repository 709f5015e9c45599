"""The greedy cover: labels in the order of what each adds to those before it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from runnel.session import materialize

#: Labels whose overlaps are counted in one pass; the driver gets at most 2 ** LOOKAHEAD counts.
LOOKAHEAD = 14


def _choose(leaders: list[str], overlaps: dict[int, int], next_best: tuple[int, str] | None) -> list[tuple[str, int]]:
    """Labels that surely come next, with what each adds.

    ``overlaps`` counts the open sets by which ``leaders`` they hold, one bit
    each.  No label outside can add more than ``next_best``, so the choice
    stops where a leader no longer comes before that.
    """
    chosen = []
    while True:
        gains = [(-sum(n for held, n in overlaps.items() if held >> i & 1), name, i) for i, name in enumerate(leaders)]
        gain, name, bit = min(gains)
        if not gain or (next_best and (gain, name) > (-next_best[0], next_best[1])):
            return chosen
        chosen.append((name, -gain))
        overlaps = {held: n for held, n in overlaps.items() if not held >> bit & 1}


def greedy_cover(hits: DataFrame, keys: list[str], label: str, lookahead: int = LOOKAHEAD) -> DataFrame:
    """Each ``label`` of ``hits`` with its number of ``messages``, its ``position`` in the cover and ``new_messages``.

    ``hits`` has one row for each message (``keys``) and label that it matches.
    The next label is always the one that matches the most messages not yet
    covered; ties go to the first by code point.  Labels that add nothing have
    no position.

    Messages are first counted by the whole set of labels they match, so the
    passes read one row per different set.  A pass counts how the leading labels
    overlap among the open sets and settles every choice that no other label
    can change: usually several.  The number of labels, not of messages, bounds
    the passes and what the driver holds.
    """
    spark = hits.sparkSession
    per_message = hits.groupBy(*keys).agg(F.array_sort(F.collect_set(label)).alias("labels"))
    sets = materialize(per_message.groupBy("labels").agg(F.count(F.lit(1)).alias("n")))
    chosen: list[tuple[str, int]] = []
    while True:
        taken = F.array(*(F.lit(name) for name, _ in chosen)).cast("array<string>")
        left = sets.where(~F.arrays_overlap("labels", taken))
        counts = left.select(F.explode("labels").alias("label"), "n").groupBy("label").agg(F.sum("n").alias("n"))
        leading = counts.orderBy(F.desc("n"), "label").limit(lookahead + 1).collect()
        if not leading:
            break
        leaders = [row.label for row in leading[:lookahead]]
        bits = (F.when(F.array_contains("labels", name), 1 << i).otherwise(0) for i, name in enumerate(leaders))
        held = left.groupBy(sum(bits, F.lit(0)).alias("held")).agg(F.sum("n").alias("n"))
        beyond = (leading[-1].n, leading[-1].label) if len(leading) > lookahead else None
        chosen += _choose(leaders, {row.held: row.n for row in held.collect()}, beyond)
    places = [(name, place, added) for place, (name, added) in enumerate(chosen, 1)]
    order = spark.createDataFrame(places, f"`{label}` string, position int, new_messages bigint")
    totals = sets.select(F.explode("labels").alias(label), "n").groupBy(label).agg(F.sum("n").alias("messages"))
    return totals.join(order, label, "left").select(
        label, "messages", "position", F.coalesce("new_messages", F.lit(0)).alias("new_messages")
    )
