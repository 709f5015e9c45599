"""Interleaves sources to target weights: each block has a release time and a deadline, and the earliest deadline goes first."""

from __future__ import annotations

from collections import defaultdict
from heapq import heappop, heappush

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.operators.lookups import small_side
from runnel.session import materialize
from runnel.sources.tables import read_table

BLOCK = 1 << 20  # bytes of a block, about, in a mixture of up to PLACES blocks
PLACES = 1 << 19  # longest schedule; blocks of larger mixtures are larger
EXPONENT = 0.7  # a source's target weight is its share of all bytes to this power


def schedule(weights: list[float], places: int) -> list[list[int]]:
    """For each source, the places of its blocks among the first ``places`` of the mixture.

    A source with the share w of all weights may run its block k from the place
    k / w on, and has to by (k + 1) / w.  Among the blocks that may run, the one with
    the earliest deadline does.  As the shares add up to 1, none is late, so
    every source is always less than one block ahead of or behind its share.
    """
    ratios = [float(w).as_integer_ratio() for w in weights]
    unit = max((below for _, below in ratios), default=1)
    parts = [above * unit // below for above, below in ratios]  # the weights as whole numbers, exactly
    whole = sum(parts)
    taken: list[list[int]] = [[] for _ in weights]
    released = defaultdict(list, {0: list(range(len(weights)))})
    waiting: list[tuple[int, int]] = []
    for place in range(places if weights else 0):
        for i in released.pop(place, ()):
            heappush(waiting, (-(-(len(taken[i]) + 1) * whole // parts[i]), i))
        _, i = heappop(waiting)
        taken[i].append(place)
        released[max(place + 1, len(taken[i]) * whole // parts[i])].append(i)
    return taken


def _plan(sizes: list[int], block: int, exponent: float) -> tuple[list[int], list[float], int]:
    """Each source's blocks, its weight in blocks, and the places until every block has run once."""
    while True:
        blocks = [max(1, round(size / block)) for size in sizes]
        # Blocks differ in bytes, so a source's share of the places is its weight over the size of its blocks.
        weights = [size**exponent * n / size for size, n in zip(sizes, blocks)]
        # The last block's deadline.
        places = max((int(n * sum(weights) / w) + 1 for w, n in zip(weights, blocks)), default=0)
        if places <= PLACES or max(blocks) == 1:
            return blocks, weights, places
        block *= 2


def interleave(docs: DataFrame, block: int = BLOCK, exponent: float = EXPONENT) -> DataFrame:
    """``docs`` with ``epoch`` and ``position``: the place of the row's block in the mixture.

    Sorted by ``position``, any first part of the result holds every ``source`` at
    its target weight, to within one block; see ``schedule``.  A source's rows are
    dealt to blocks of about ``block`` bytes by a hash; a source smaller than that
    is one block, which comes more often instead.  No row is left out: the
    mixture ends when every block has run once, and by then the blocks of
    sources with a weight above their size have run again, in a later ``epoch``.

    Every source has its own weight, also the smallest.  Null counts as a
    source, null and empty texts as one byte.  Rows that repeat a ``doc_id``
    share a block.  Columns of ``docs`` named ``epoch`` or ``position`` are
    replaced.  The driver holds a row for each source and each place.
    """
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    sizes = docs.groupBy("source").agg(F.sum(size).alias("bytes")).orderBy("source").collect()
    blocks, weights, places = _plan([row.bytes for row in sizes], block, exponent)
    taken = schedule(weights, places)
    plan = docs.sparkSession.createDataFrame(
        [(i, row.source, n, at) for i, (row, n, at) in enumerate(zip(sizes, blocks, taken))],
        "_number long, _source string, _blocks long, _places array<long>",
    )
    sources = plan.select("_number", "_source", "_blocks", F.size("_places").cast("long").alias("_runs"))
    runs = plan.select("_number", F.posexplode("_places").alias("_at", "position"))
    run_key = lambda run: F.shiftleft("_number", 32) + run
    runs = materialize(runs.select(run_key(F.col("_at")).alias("_run"), "position"))

    known = docs.drop("epoch", "position").join(small_side(materialize(sources)), F.col("source").eqNullSafe(F.col("_source")))
    first = F.pmod(F.xxhash64("doc_id"), F.col("_blocks"))
    known = known.withColumn("_at", F.explode(F.sequence(first, F.col("_runs") - 1, F.col("_blocks"))))
    known = known.withColumn("epoch", F.floor(F.col("_at") / F.col("_blocks")).cast("int")).withColumn("_run", run_key(F.col("_at")))
    placed = known.join(small_side(runs, PLACES), "_run")
    return placed.drop("_source", "_number", "_blocks", "_runs", "_at", "_run")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id``, ``source``, ``bytes``, ``epoch`` and ``position`` of every document in the mixture; see ``interleave``."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    size = (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")
    return interleave(docs).select("doc_id", "source", size.alias("bytes"), "epoch", "position")
