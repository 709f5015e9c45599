"""Exact nearest vectors by inner product, with one KD-tree per shard.

Shards are regions of space, so their bounding boxes are tight.  A query first
searches the shard that it lies in.  Its k-th score there, held against the
boxes of all shards, tells which others can still hold a better vector: only
these are sent to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.session import materialize
from runnel.sources.tables import read_table

SHARD = 8192  # vectors under one tree, about
BLOCK = 1024  # queries searched together, about
LEAF = 256  # most vectors of a leaf
BOXES = 4096  # shards whose boxes are compared together, about
PER_REGION = 64  # vectors of the sample that the regions are cut by, for each region; all vectors are indexed
REGIONS = 1024  # most regions; beyond these, shards are cut by hash
NONE = np.iinfo(np.int64).min


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id``, ``size`` and ``vector``: every component x as floor(256 * x).

    Null and empty vectors, and those with a null or non-finite component, are
    left out.
    """
    x = F.transform("embedding", lambda v: v.cast("double"))
    finite = F.forall(x, lambda v: F.coalesce(F.abs(v) < float("inf"), F.lit(False)))
    rows = vectors.where(F.col("embedding").isNotNull() & (F.size("embedding") > 0) & finite)
    return rows.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        F.size("embedding").alias("size"),
        F.transform(x, lambda v: F.floor(256 * v)).alias("vector"),
    )


def tree_leaves(vectors: np.ndarray) -> list[np.ndarray]:
    """Row numbers of each leaf: the widest dimension is split at its median until a leaf is small enough."""
    todo, leaves = [np.arange(len(vectors))], []
    while todo:
        rows = todo.pop()
        spread = np.ptp(vectors[rows], axis=0)
        if len(rows) <= LEAF or not spread.any():
            leaves += np.array_split(rows, ceil(len(rows) / LEAF))
            continue
        middle = len(rows) // 2
        order = np.argpartition(vectors[rows, spread.argmax()], middle)
        todo += [rows[order[:middle]], rows[order[middle:]]]
    return leaves


class Regions:
    """A KD-tree over a sample: the region with the most vectors is split at its median until there are ``wanted``."""

    def __init__(self, sample: np.ndarray, wanted: int) -> None:
        self.splits: list[tuple[int, int, float, int]] = []  # region, dimension, cut, and the region above the cut
        members = [np.arange(len(sample))]
        open_ones = {0}
        while open_ones and len(members) < wanted:
            region = max(open_ones, key=lambda r: len(members[r]))
            rows = sample[members[region]]
            widest = int(np.ptp(rows, axis=0).argmax()) if rows.size else 0
            cut = float(np.median(rows[:, widest])) if rows.size else 0.0
            above = rows[:, widest] > cut if rows.size else np.zeros(0, bool)
            if not above.any():
                open_ones.remove(region)
                continue
            self.splits.append((region, widest, cut, len(members)))
            open_ones.add(len(members))
            members.append(members[region][above])
            members[region] = members[region][~above]

    def of(self, vectors: np.ndarray) -> np.ndarray:
        """The region that each vector lies in."""
        place = np.zeros(len(vectors), np.int64)
        for region, dimension, cut, above in self.splits:
            if dimension < vectors.shape[1]:
                rows = np.flatnonzero(place == region)
                place[rows[vectors[rows, dimension] > cut]] = above
        return place


def _padded(vectors: pd.Series) -> np.ndarray:
    """The vectors as rows, shorter ones filled up with zeros."""
    table = np.zeros((len(vectors), max(map(len, vectors), default=0)), np.int64)
    for row, vector in zip(table, vectors):
        row[: len(vector)] = vector
    return table


def in_shards(points: DataFrame) -> DataFrame:
    """``points`` with their ``shard``: a region, cut by hash where it holds too many (as equal vectors can)."""
    total = points.count()
    wanted = min(ceil(total / SHARD), REGIONS)
    # Each task sends its share of the sample only, and as Arrow, so the driver never holds more than the sample.
    some = points.select("vector").sample(min(PER_REGION * wanted / max(total, 1), 1.0), seed=0).toArrow()
    regions = Regions(_padded(some["vector"].to_pandas()), wanted)

    @F.pandas_udf("long")
    def region_of(vectors: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in vectors:
            yield pd.Series(regions.of(_padded(batch)))

    placed = materialize(points.withColumn("region", region_of("vector")))
    parts = placed.groupBy("size", "region").agg(F.ceil(F.count(F.lit(1)) / (2 * SHARD)).alias("parts"))
    part = F.pmod(F.xxhash64("vec_id", "vector"), F.col("parts"))
    shard = F.shiftleft("region", 32) + part
    return placed.join(parts, ["size", "region"]).select("vec_id", "size", "vector", shard.alias("shard"))


def best_of(found: pd.DataFrame, k: int) -> pd.DataFrame:
    """The ``k`` best rows of each query: highest score, then smallest id."""
    found = found.sort_values(["query", "score", "id"], ascending=[True, False, True])
    return found[found.groupby("query").cumcount() < k]


def exact_kind(a: np.ndarray, b: np.ndarray) -> type:
    """The type for products of whole vectors: doubles are fast, and exact while sums stay under 2**53."""
    largest = np.abs(a).max(initial=0).astype(float) * np.abs(b).max(initial=0) * a.shape[1]
    return np.float64 if largest < 2.0**53 else np.int64


def box_reach(queries: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """The highest product that each query could have with a vector of each box."""
    return np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T


def search_tree(ids, vectors, query_ids, queries, floors, k: int) -> pd.DataFrame:
    """The ``k`` best vectors for each query, as ``query`` (its number), ``id`` and ``score``.

    A query visits the leaves best first, by the highest product that a
    leaf's bounding box allows, and stops at the first that can't reach its
    k-th score so far.  That score starts at ``floors``.
    """
    kind = exact_kind(vectors, queries)
    vectors, queries, kth = vectors.astype(kind), queries.astype(kind), floors.astype(kind)
    leaves = tree_leaves(vectors)
    low, high = (np.stack([f(vectors[leaf], axis=0) for leaf in leaves]) for f in (np.min, np.max))
    reach = box_reach(queries, low, high)
    turns = np.argsort(-reach, axis=1, kind="stable")
    best = pd.DataFrame({"query": np.zeros(0, int), "id": np.zeros(0, np.int64), "score": np.zeros(0, np.int64)})
    for turn in turns.T:
        active = np.flatnonzero(reach[np.arange(len(queries)), turn] >= kth)
        if not len(active):
            break
        found = [best]
        for leaf in np.unique(turn[active]):
            asking, rows = active[turn[active] == leaf], leaves[leaf]
            score = queries[asking] @ vectors[rows].T
            own = query_ids[asking][:, None] == ids[rows]
            score[own] = NONE
            least = kth[asking]
            if len(rows) > k:
                least = np.maximum(least, np.partition(score, len(rows) - k, axis=1)[:, len(rows) - k])
            q, r = np.nonzero((score >= least[:, None]) & ~own)
            found.append(pd.DataFrame({"query": asking[q], "id": ids[rows[r]], "score": score[q, r].astype(np.int64)}))
        best = best_of(pd.concat(found), k)
        last = best[best.groupby("query").cumcount() == k - 1]
        kth[last["query"]] = np.maximum(kth[last["query"]], last.score.astype(kind))
    return best


def _bytes(column: pd.Series) -> bytes:
    return np.stack(column).astype(np.int64).tobytes()


def _numbers(packed: bytes, rows: int | None = None) -> np.ndarray:
    numbers = np.frombuffer(packed, np.int64)
    return numbers if rows is None else numbers.reshape(rows, -1)


def _pack_shard(rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(rows.vector).astype(np.int64)
    box = np.stack([vectors.min(axis=0), vectors.max(axis=0)])
    packed = rows[["size", "shard"]].iloc[:1]
    return packed.assign(ids=[_bytes(rows.vec_id)], vectors=[vectors.tobytes()], box=[box.tobytes()])


def _pack_boxes(rows: pd.DataFrame) -> pd.DataFrame:
    return rows[["size", "chunk"]].iloc[:1].assign(shards=[_bytes(rows.shard)], boxes=[b"".join(rows.box)])


def _pack_queries(rows: pd.DataFrame) -> pd.DataFrame:
    packed = rows[["size", "shard", "block"]].iloc[:1]
    names = {"query_ids": "vec_id", "queries": "vector", "floors": "floor", "homes": "shard"}
    return packed.assign(**{name: [_bytes(rows[column])] for name, column in names.items()})


def _reachable(pair: pd.DataFrame) -> pd.DataFrame:
    """For each shard of a chunk, the queries of a block whose k-th score its box can reach, their own shard aside."""
    row = pair.iloc[0]
    shards, ids, floors, homes = (_numbers(row[name]) for name in ("shards", "query_ids", "floors", "homes"))
    queries, boxes = _numbers(row.queries, len(ids)), _numbers(row.boxes, len(shards) * 2)
    kind = exact_kind(boxes, queries)
    reach = box_reach(queries.astype(kind), boxes[::2].astype(kind), boxes[1::2].astype(kind))
    open_ones = (reach >= floors.astype(kind)[:, None]) & (homes[:, None] != shards)
    found = []
    for shard, asking in zip(shards, open_ones.T):
        if asking.any():
            found.append((row["size"], shard, row.block, *(x[asking].tobytes() for x in (ids, queries, floors))))
    return pd.DataFrame(found, columns=["size", "shard", "block", "query_ids", "queries", "floors"])


def _search(k: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def search(pair: pd.DataFrame) -> pd.DataFrame:
        row = pair.iloc[0]
        ids, query_ids, floors = (_numbers(row[name]) for name in ("ids", "query_ids", "floors"))
        vectors, queries = _numbers(row.vectors, len(ids)), _numbers(row.queries, len(query_ids))
        best = search_tree(ids, vectors, query_ids, queries, floors, k)
        return pd.DataFrame({"query_id": query_ids[best["query"]], "vec_id": best.id, "score": best.score})

    return search


def top_k(vectors: DataFrame, is_query: Column, k: int = 5) -> DataFrame:
    """For each query the ``k`` other vectors with the highest integer inner product.

    ``vectors`` holds ``vec_id`` and ``embedding``; ``is_query`` marks the
    queries by ``vec_id``.  Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; ties go to the smaller ``vec_id``, and a query with fewer
    candidates gets them all.  Only vectors of one length are compared.
    Scores must fit in 64 bits.

    Shards and blocks of queries are packed as one row each, so a search of one
    shard for one block is a bounded task.  Which of these searches are needed is
    decided on the shards' boxes alone, before any shard is sent to a block.
    Packed rows are far larger than Spark expects, so their joins are merges:
    a broadcast would bring them all to the driver.
    """
    spark = vectors.sparkSession
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))  # searches are few rows but much work
    points = in_shards(whole_vectors(vectors))
    trees = points.groupBy("size", "shard").applyInPandas(
        _pack_shard, "size int, shard long, ids binary, vectors binary, box binary"
    )
    trees = materialize(trees)
    queries = points.where(is_query)
    asked = "size int, shard long, block long, query_ids binary, queries binary, floors binary"
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def search(asking: DataFrame) -> DataFrame:
        pairs = trees.drop("box").join(asking.hint("merge"), ["size", "shard"]).repartition(tasks, "size", "shard", "block")
        return pairs.groupBy("size", "shard", "block").applyInPandas(_search(k), "query_id long, vec_id long, score long")

    def ranked(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)

    block = F.pmod(F.xxhash64("vec_id"), F.lit(ceil(queries.count() / BLOCK) or 1))
    at_home = queries.withColumn("floor", F.lit(NONE)).withColumn("block", F.lit(0))  # a shard's own are few
    at_home = at_home.groupBy("size", "shard", "block").applyInPandas(_pack_queries, f"{asked}, homes binary")
    first = materialize(search(at_home.drop("homes")))

    floors = ranked(first).where(F.col("rank") == k).select(F.col("query_id").alias("vec_id"), F.col("score").alias("floor"))
    blocks = queries.join(floors, "vec_id", "left").fillna(NONE, "floor").withColumn("block", block)
    blocks = blocks.groupBy("size", "block").applyInPandas(_pack_queries, f"{asked}, homes binary").drop("shard")
    chunks = ceil(trees.count() / BOXES) or 1
    boxes = trees.select("size", "shard", "box", F.pmod(F.xxhash64("shard"), F.lit(chunks)).alias("chunk"))
    boxes = boxes.groupBy("size", "chunk").applyInPandas(_pack_boxes, "size int, chunk long, shards binary, boxes binary")
    # Every block meets every chunk of boxes; the salt spreads the blocks over the tasks.
    boxes = boxes.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(tasks - 1))))
    meeting = blocks.withColumn("salt", F.pmod("block", F.lit(tasks))).join(boxes.hint("merge"), ["size", "salt"])
    others = meeting.groupBy("size", "salt", "chunk", "block").applyInPandas(_reachable, asked)
    return ranked(first.union(search(others))).select("query_id", "rank", "vec_id", "score")


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest others of every vector whose id is divisible by 50; see ``top_k``."""
    return top_k(read_table(spark, tables_dir, "embeddings"), F.col("vec_id") % 50 == 0)
