"""Near-duplicate documents: one-permutation MinHash, banded buckets and star-shaped candidates."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.llm.bitset import hashed_bits, held
from runnel.llm.components import smallest_reachable
from runnel.llm.shingles import scramble, shingle_set
from runnel.session import materialize
from runnel.sources.tables import read_table

WIDTH = 5  # words in a shingle
PERCENT = 75  # least similarity of two linked documents
BINS = 128  # of the one permutation; a power of two
ROWS = 4  # bins in a band: a pair at the least similarity misses all 32 bands 5 times in a million
STARS = 4  # centres in a bucket
SLOTS = 1 << 18  # counters that tell common runs from rare ones

# Each bin's own fixed order of all bins, itself first.
_ORDER = np.argsort(np.random.default_rng(7).random((BINS, BINS)), axis=1)
_ORDER[np.diag_indices(BINS)] = -1
_EDGES = np.arange(BINS, dtype=np.uint64) << np.uint64(64 - BINS.bit_length() + 1)


def signature(shingles: np.ndarray) -> np.ndarray:
    """The smallest hash in each bin of the hash range; sorted, non-empty input.

    An empty bin copies the first filled bin in its own fixed random order,
    so two sets agree in any bin with a probability equal to their similarity.
    """
    first = np.searchsorted(shingles, _EDGES)
    filled = np.flatnonzero(np.append(first[1:], len(shingles)) > first)
    return shingles[first[filled]][_ORDER[:, filled].argmin(axis=1)]


def band_keys(shingles: np.ndarray) -> np.ndarray:
    """One 64-bit bucket key per band of ``ROWS`` bins."""
    bands = signature(shingles).reshape(-1, ROWS)
    keys = np.arange(len(bands), dtype=np.uint64)
    for row in bands.T:
        keys = scramble(keys * np.uint64(3) + row)
    return keys.view(np.int64)


def _sketches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        sets = [shingle_set(text, WIDTH) for text in batch.text]
        yield pd.DataFrame(
            {
                "doc_id": batch.doc_id,
                "n_shingles": [len(s) for s in sets],
                "digest": [hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets],
                "bands": [band_keys(s) if len(s) else None for s in sets],
            }
        )


def _full_sets(wanted: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The shingle sets of the documents whose ids may be in the set ``wanted``."""

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            batch = batch[held(wanted, batch.doc_id.to_numpy(np.int64))]
            for i in range(0, len(batch), 200):  # sets are larger than their texts: few at a time
                some = batch[i : i + 200]
                hashes = [shingle_set(text, WIDTH).view(np.int64) for text in some.text]
                yield pd.DataFrame({"node": some.doc_id, "shingles": hashes})

    return sets


def crowded_buckets(members: DataFrame) -> DataFrame:
    """The bucket members ``(key, node, n_shingles)`` that are not alone, with the bucket's ``size``."""
    sizes = members.groupBy("key").agg(F.count("*").alias("size")).where("size > 1")
    return members.join(sizes, "key")


def star_candidates(crowded: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` to compare first: ``STARS`` members of each bucket with all its others.

    The pairs grow with the members and not with their square.  Members that
    share most bucket places with others are the centres: in a large group of
    edited copies that is the text closest to the original, to which nearly
    all are linked.
    """
    company = crowded.groupBy("node").agg(F.sum("size").alias("company"))
    ranked = crowded.select("key", "node", "n_shingles").join(company, "node")
    # Spark keeps the first rows of each bucket before the shuffle, so a hot bucket is not gathered.
    first = Window.partitionBy("key").orderBy(F.desc("company"), "node")
    centres = ranked.withColumn("rank", F.row_number().over(first)).where(F.col("rank") <= STARS)
    centres = centres.select("key", F.col("node").alias("a"), F.col("n_shingles").alias("a_shingles"))
    least, most = F.least("a_shingles", "n_shingles"), F.greatest("a_shingles", "n_shingles")
    pairs = crowded.join(centres, "key").where("a <> node").where(100 * least >= PERCENT * most)
    return pairs.select(F.least("a", "node").alias("a"), F.greatest("a", "node").alias("b")).distinct()


def _rarest_runs(counts: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """The runs of each set among which any similar enough set shares one, rare runs first by ``counts``.

    All but the rarest quarter of a set can be left out: a linked set shares
    three quarters of it, whatever fixed order the runs are taken in.  ``left``
    counts the set's runs from this one on.
    """

    def runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                rarest = np.lexsort((row.shingles, counts[row.shingles % len(counts)]))
                rarest = rarest[: len(rarest) + (-PERCENT * len(rarest)) // 100 + 1]
                left = len(row.shingles) - np.arange(len(rarest))
                yield pd.DataFrame(
                    {"run": row.shingles[rarest], "left": left, "size": len(row.shingles), "node": row.node, "component": row.component, "outside": row.outside}
                )

    return runs


def _run_counts(sets: DataFrame) -> np.ndarray:
    """How many of the ``sets`` hold the runs of each of ``SLOTS`` hash values."""
    slots = sets.select(F.explode("shingles").alias("run")).groupBy(F.pmod("run", F.lit(SLOTS)).cast("int").alias("slot"))
    counts = np.zeros(SLOTS, np.int64)
    for row in slots.count().toLocalIterator():  # at most SLOTS rows
        counts[row.slot] = row["count"]
    return counts


def remaining_candidates(crowded: DataFrame, components: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs ``(a, b)`` that the stars left out and that could still join two components.

    ``components`` holds ``(node, component)`` of the links found so far.  A
    bucket within one component needs nothing more, and one no larger than the
    stars has been compared in full.  In any other, a link between two
    components has a member outside the largest.  Such members are paired with
    those that share one of their rarest runs, which every link does, and not
    with the whole bucket: texts that only share a common passage stay apart.
    """
    placed = crowded.where(F.col("size") > STARS + 1).join(components, "node", "left")
    placed = placed.withColumn("component", F.coalesce("component", "node"))
    shares = placed.groupBy("key", "component").agg(F.count("*").alias("held"))
    largest = shares.groupBy("key").agg(
        F.max_by("component", F.struct("held", "component")).alias("largest"), F.count("*").alias("parts")
    )
    split = placed.join(largest.where("parts > 1"), "key")
    split = split.groupBy("node", "component").agg(F.max(F.col("component") != F.col("largest")).alias("outside"))
    split = materialize(split.join(sets, "node"))
    runs = materialize(
        split.mapInPandas(
            _rarest_runs(_run_counts(split)), "run long, left long, size long, node long, component long, outside boolean"
        )
    )
    a, b = runs.where("outside").alias("a"), runs.alias("b")
    # From the first run that two sets share on, each must have enough runs left for a link.
    enough = (100 + PERCENT) * F.least("a.left", "b.left") >= PERCENT * (F.col("a.size") + F.col("b.size"))
    pairs = a.join(b, (F.col("a.run") == F.col("b.run")) & (F.col("a.component") != F.col("b.component")) & enough)
    return pairs.select(F.least("a.node", "b.node").alias("a"), F.greatest("a.node", "b.node").alias("b")).distinct()


def confirmed_links(sets: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets ``(node, shingles)`` are similar enough."""
    for side in "ab":
        pairs = pairs.join(sets.select(F.col("node").alias(side), F.col("shingles").alias(f"{side}_set")), side)
    common = F.size(F.array_intersect("a_set", "b_set"))
    union = F.size("a_set") + F.size("b_set") - common
    return pairs.where(100 * common >= PERCENT * union).select("a", "b")


def linked_components(docs: DataFrame, members: DataFrame) -> DataFrame:
    """``(node, component)`` of every linked text, from the bucket members ``(key, node, n_shingles)``.

    Texts are not shuffled: the full sets are made where the texts are read,
    for the documents of a pair and few others.
    """
    crowded = materialize(crowded_buckets(members))
    pairs = materialize(star_candidates(crowded))
    wanted = hashed_bits(crowded, F.col("node"))
    sets = materialize(docs.mapInPandas(_full_sets(wanted), "node long, shingles array<long>"))
    components = smallest_reachable(materialize(confirmed_links(sets, pairs)))
    remaining = materialize(remaining_candidates(crowded, components, sets).join(pairs, ["a", "b"], "left_anti"))
    late = confirmed_links(sets, remaining)
    for side in "ab":
        names = components.select(F.col("node").alias(side), F.col("component").alias(f"{side}_component"))
        late = late.join(names, side, "left").withColumn(side, F.coalesce(f"{side}_component", side)).drop(f"{side}_component")
    merged = smallest_reachable(materialize(late))
    merged = merged.select(F.col("node").alias("component"), F.col("component").alias("final"))
    # A text whose first link is a late one is its own component until then.
    single = merged.select(F.col("component").alias("node"), "component").join(components, "node", "left_anti")
    both = components.unionByName(single).join(merged, "component", "left")
    return both.select("node", F.coalesce("final", "component").alias("component"))


def near_duplicate_groups(docs: DataFrame) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) grouped by near-equal text.

    A text's set holds its distinct runs of five words, A-Z lower-cased and
    split at ASCII white space; a shorter text is one run.  Documents are
    linked when 100 * shared >= 75 * all runs of the two.  Returns ``doc_id``,
    ``n_shingles``, ``component_id`` (the smallest id reachable over links) and
    ``kept`` (whether that is the row itself).

    Equal sets are one node, so copies cost one row each however many there
    are.  Null and wordless texts have no runs and are linked with nothing.
    Rows that repeat an id count as one document with the links of all.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    sketches = materialize(
        docs.mapInPandas(_sketches, "doc_id long, n_shingles long, digest binary, bands array<long>")
    )
    classes = materialize(
        sketches.where("digest is not null").groupBy("digest").agg(F.min("doc_id").alias("node"))
    )
    firsts = sketches.join(classes.select("digest", F.col("node").alias("doc_id")), ["digest", "doc_id"], "left_semi")
    members = firsts.select(F.explode("bands").alias("key"), F.col("doc_id").alias("node"), "n_shingles").distinct()
    components = linked_components(docs, members)
    linked = classes.join(components, "node", "left").select("digest", F.coalesce("component", "node").alias("component"))
    grouped = sketches.drop("bands").join(linked, "digest", "left")
    component = F.coalesce("component", "doc_id")
    return grouped.select(
        "doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept")
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of near-equal texts; see ``near_duplicate_groups``."""
    return near_duplicate_groups(read_table(spark, tables_dir, "documents"))
