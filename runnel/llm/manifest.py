"""A Merkle manifest of a corpus: one digest for the whole, and a short proof for every document.

Each group of documents is a binary tree over its leaves in order.  Builders
take aligned runs of ``2 ** HEIGHT`` leaves and append nodes to a log as soon
as they are complete: both children first, then their parent.  A node's
place in that log follows from the sizes of the subtrees before it, so a proof
addresses its siblings without an index.  The builders' last nodes are the
leaves of the next round, until each group, and then the whole, has one root.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from runnel.operators.lookups import small_side
from runnel.operators.ordered import numbered
from runnel.session import materialize
from runnel.sources.tables import read_table

HEIGHT = 12  # a builder's log holds 8,191 nodes at most
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")

_NODES = "tree long, place long, total long, digest string, log array<string>"
_WAYS = "tree long, place long, way array<string>"


def digest(*parts: str) -> str:
    """Lowercase hex SHA-256 of the parts written one after the other."""
    return sha256("".join(parts).encode()).hexdigest()


def log_place(index: int, level: int, leaves: int) -> int:
    """Where the log holds node ``index`` of ``level`` (leaves: 0) in a tree of ``leaves`` leaves.

    A node follows its last leaf and the nodes below it that this leaf completes.
    Before leaf ``i`` come ``i`` leaves and ``i // 2 + i // 4 + ...`` full subtrees.
    """
    last = min((index + 1) << level, leaves) - 1
    return 2 * last - last.bit_count() + level


def levels_above(leaves: int, height: int = HEIGHT) -> int:
    """Levels above the leaves until one node remains, or until a builder of ``height`` levels is done."""
    return min((leaves - 1).bit_length(), height)


def append_nodes(leaves: Sequence[str], height: int) -> list[str]:
    """The log of a run: every node up to ``height`` in the order of completion; a node without a neighbour is hashed alone."""
    log: list[str] = []
    for i, leaf in enumerate(leaves):
        log.append(leaf)
        complete = height if i == len(leaves) - 1 else (~i & (i + 1)).bit_length() - 1
        for level in range(complete):
            index = i >> level
            left = [log[log_place(index - 1, level, len(leaves))]] if index % 2 else []
            log.append(digest(*left, log[-1]))
    return log


def siblings(log: Sequence[str], index: int, leaves: int, height: int) -> list[str]:
    """A leaf's way up: each level's other node, marked ``<`` left or ``>`` right of the way, or ``''`` for none."""
    way = []
    for level in range(height):
        other = (index >> level) ^ 1
        side = "<" if other % 2 == 0 else ">"
        way.append(side + log[log_place(other, level, leaves)] if other << level < leaves else "")
    return way


def fold(leaf: str, way: Sequence[str]) -> str:
    """The root that ``leaf`` and its siblings lead to."""
    for other in way:
        leaf = digest(other[1:], leaf) if other.startswith("<") else digest(leaf, other[1:])
    return leaf


def _build(key: tuple, run: pd.DataFrame, height: int) -> pd.DataFrame:
    leaves = run.sort_values("place").digest.tolist()
    total = int(run.total.iloc[0])
    log = append_nodes(leaves, levels_above(total, height))
    return pd.DataFrame([(*key, -(-total >> height), log[-1], log)], columns=["tree", "place", "total", "digest", "log"])


def _ways(run: pd.DataFrame, segment: pd.DataFrame, height: int) -> tuple[pd.DataFrame, list[list[str]]]:
    """The run's rows in order and each one's siblings up to the root."""
    run, log, above = run.sort_values("place"), segment.log.iloc[0].tolist(), segment.way.iloc[0].tolist()
    levels = levels_above(int(run.total.iloc[0]), height)
    return run, [siblings(log, i, len(run), levels) + above for i in range(len(run))]


def _extend(run: pd.DataFrame, segment: pd.DataFrame, height: int) -> pd.DataFrame:
    run, ways = _ways(run, segment, height)
    return pd.DataFrame({"tree": run.tree, "place": run.place, "way": ways})


def _prove(run: pd.DataFrame, segment: pd.DataFrame, height: int) -> pd.DataFrame:
    run, ways = _ways(run, segment, height)
    proofs = [digest(*(other[1:] for other in way)) for way in ways]
    folded = [fold(leaf, way) for leaf, way in zip(run.claimed, ways)]
    return run[["tree", "doc_id", "leaf"]].assign(proof_sha256=proofs, folded_root=folded)


def _in_runs(nodes: DataFrame, height: int) -> GroupedData:
    return nodes.withColumn("run", F.shiftright("place", height)).groupBy("tree", "run")


def _with_logs(nodes: DataFrame, logs: DataFrame, step: Callable[..., pd.DataFrame], schema: str, height: int) -> DataFrame:
    """``step`` applied to each builder's run of ``nodes`` and its log."""
    both = _in_runs(nodes, height).cogroup(logs.groupBy("tree", "run"))
    return both.applyInPandas(lambda run, log: step(run, log, height), schema)


def grow(nodes: DataFrame, height: int = HEIGHT) -> list[DataFrame]:
    """The builders' logs, round after round, over ``tree``, ``place``, ``total`` and ``digest``.

    ``total`` counts the tree's leaves.  In the last round each tree is one
    row, whose ``digest`` is its root.
    """
    rounds = []
    left = nodes.agg(F.max("total")).first()[0] or 1
    while left > 1 or not rounds:
        runs = _in_runs(nodes.select("tree", "place", "total", "digest"), height)
        nodes = materialize(runs.applyInPandas(lambda key, run: _build(key, run, height), _NODES))
        rounds.append(nodes)
        left = -(-left >> height)
    return rounds


def _on_their_way(rounds: list[DataFrame], tops: DataFrame, height: int) -> DataFrame:
    """The first round's logs with the siblings above each, given the siblings above each tree (``tops``)."""
    last = rounds[-1].join(small_side(tops), "tree")
    for below in reversed(rounds[:-1]):
        logs = last.select("tree", F.col("place").alias("run"), "log", "way")
        ways = _with_logs(below.select("tree", "place", "total"), logs, _extend, _WAYS, height)
        last = below.join(materialize(ways), ["tree", "place"])
    return last.select("tree", F.col("place").alias("run"), "log", "way")


def leaf_digest(fields: Sequence[Column]) -> Column:
    """SHA-256 of the fields, each written as its UTF-8 length, ``:`` and value, or ``-`` for null."""
    texts = [field.cast("string") for field in fields]
    framed = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*framed), 256)


def prove_documents(leaves: DataFrame, height: int = HEIGHT) -> DataFrame:
    """Proofs for ``lang``, ``doc_id``, ``leaf`` and ``claimed``, the digest of the document as it is now.

    Returns ``doc_id``, ``leaf``, ``subroot`` (of the row's ``lang``), ``root``,
    ``proof_sha256`` (a digest of the siblings on the way up), ``folded_root`` (what
    ``claimed`` and those siblings lead to) and ``verified``, whether that is the root.

    Null counts as a language of its own, ordered first.  Repeated rows are
    leaves of their own; rows of one ``doc_id`` are ordered by their digest.
    Other columns are ignored, and an empty table has no root.
    """
    rows = leaves.select("lang", "doc_id", "leaf", "claimed")
    placed = numbered(rows, [F.col("lang").asc_nulls_first(), "doc_id", "leaf"], "at")
    langs = placed.groupBy("lang").agg(F.min("at").alias("first"), F.count("*").alias("total"))
    langs = materialize(numbered(langs, ["first"], "tree").withColumnRenamed("lang", "of"))
    in_lang = placed.join(small_side(langs), F.col("lang").eqNullSafe(F.col("of")))
    nodes = in_lang.select("tree", (F.col("at") - F.col("first")).alias("place"), "total", "doc_id", "leaf", "claimed")
    nodes = materialize(nodes.withColumn("digest", F.col("leaf")))

    rounds = grow(nodes, height)
    subroots = rounds[-1].select("tree", F.col("digest").alias("subroot"))
    tops = subroots.select(
        F.lit(0).cast("long").alias("tree"), F.col("tree").alias("place"), F.lit(langs.count()).cast("long").alias("total"),
        F.col("subroot").alias("digest"),
    )
    over = grow(tops, height)
    root = over[-1].first()
    start = over[-1].select("tree", F.array().cast("array<string>").alias("way"))
    ways = _with_logs(tops, _on_their_way(over, start, height), _extend, _WAYS, height)
    above = materialize(ways.select(F.col("place").alias("tree"), "way"))

    result = f"tree long, doc_id {dict(nodes.dtypes)['doc_id']}, leaf string, proof_sha256 string, folded_root string"
    proved = _with_logs(nodes, _on_their_way(rounds, above, height), _prove, result, height).join(small_side(subroots), "tree")
    proved = proved.withColumn("root", F.lit(root.digest if root else None).cast("string"))
    return proved.select(
        "doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", (F.col("folded_root") == F.col("root")).alias("verified")
    )


def tampered_documents(spark: SparkSession, tables_dir: str, height: int = HEIGHT) -> DataFrame:
    """Proofs of all documents, checked after the character count of about every seventh one was changed.

    A document is changed where 7 divides the CRC-32 of its id; a null count stays.
    """
    docs = read_table(spark, tables_dir, "documents")
    changed = F.crc32(F.col("doc_id").cast("string")) % 7 == 0
    now = [F.when(changed, F.col(c) + 1).otherwise(F.col(c)) if c == "n_chars" else F.col(c) for c in FIELDS]
    leaf = leaf_digest([F.col(c) for c in FIELDS])
    return prove_documents(docs.select("lang", "doc_id", leaf.alias("leaf"), leaf_digest(now).alias("claimed")), height)
