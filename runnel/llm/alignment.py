"""Aligns the tokens of two tokenizers over a corpus: which ids of one stand for which of the other.

Both tokenizers split each whole text.  Where both end a token and the next
tokens of both start with a space, the text is cut into windows, mostly single
words.  A window's alignment depends on its ids alone, so it is worked out
once and looked up by its ids from then on.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from hashlib import sha256
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from runnel.session import materialize
from runnel.sources.tables import read_table

BYTE_LEVEL = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"

# How byte-level tokenizers split a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

MEMO = 50_000  # windows remembered by a task; common ones come early
BROADCAST = 1_000_000  # most id pairs, of 16 bytes each, sent to every task


class Vocabulary(NamedTuple):
    """A tokenizer: ``encode`` turns a text into ids of a text that starts with a space; ``tokens`` holds each id's bytes."""

    encode: Callable[[str], list[int]]
    tokens: list[bytes]
    sizes: np.ndarray
    spaced: np.ndarray


def _vocabulary(encode: Callable[[str], list[int]], tokens: list[bytes]) -> Vocabulary:
    sizes = np.array([len(t) for t in tokens], np.int64)
    return Vocabulary(encode, tokens, sizes, np.array([t.startswith(b" ") for t in tokens]))


@lru_cache
def byte_level(path: str) -> Vocabulary:
    """A byte-level BPE vocabulary file; strings of special tokens in a text are plain text."""
    import tiktoken

    # Printable bytes stand for themselves, the others for the characters from U+0100 on.
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    bytes_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        stored = json.load(file)
    special = {token["id"] for token in stored["added_tokens"]}
    ids = {bytes(bytes_of[c] for c in t): i for t, i in stored["model"]["vocab"].items() if i not in special}
    tokens = [b""] * (max(ids.values()) + 1)
    for token, i in ids.items():
        tokens[i] = token
    encoding = tiktoken.Encoding("byte_level", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})
    return _vocabulary(lambda text: encoding.encode_ordinary(" " + text), tokens)


@lru_cache
def pieces(path: str) -> Vocabulary:
    """A SentencePiece model with byte fallback, which puts a space before each text by itself."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    tokens = [bytes([int(n[3:5], 16)]) if model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)]
    return _vocabulary(lambda text: model.encode(text, num_threads=1), tokens)


class Aligner:
    """Aligns texts one after the other and remembers the groups of each window it has met."""

    def __init__(self, left: Vocabulary, right: Vocabulary) -> None:
        self.left, self.right = left, right
        self.known: dict[bytes, str] = {}
        self.signed = [f"{i}{sign}" for i in range(max(len(left.tokens), len(right.tokens))) for sign in ",|;"]

    def align(self, text: str | None) -> tuple[int, int, int, int, str, np.ndarray, np.ndarray]:
        """Token counts of both, groups, links, the digest of the groups, and each linked id pair with its number of links.

        A group is written ``a1,a2|b1``, and groups are joined by ``;``.
        """
        nothing = (0, 0, 0, 0, "", np.zeros(0, np.int64), np.zeros(0, np.int64))
        if not text:
            return nothing
        whole, a, b = b" " + text.encode(), self.left.encode(text), self.right.encode(text)
        # Byte-level tokens give back their text by their nature.
        if b"".join(map(self.right.tokens.__getitem__, b)) != whole:
            return nothing
        a, b = np.array(a, np.int64), np.array(b, np.int64)
        ends_a, ends_b = self.left.sizes[a].cumsum(), self.right.sizes[b].cumsum()
        # Each token's partner at its end: the other side's token that ends there or later.
        at_b, at_a = np.searchsorted(ends_b, ends_a), np.searchsorted(ends_a, ends_b)
        shared, alone = ends_b[at_b] == ends_a, ends_a[at_a] != ends_b
        pairs = np.concatenate([a << 32 | b[at_b], a[at_a[alone]] << 32 | b[alone]])
        after_a, after_b = np.flatnonzero(shared) + 1, at_b[shared] + 1
        groups = sha256("".join(self.windows(a, b, after_a, after_b))[:-1].encode()).hexdigest()
        return len(a), len(b), len(after_a), len(pairs), groups, *np.unique(pairs, return_counts=True)

    def windows(self, a: np.ndarray, b: np.ndarray, after_a: np.ndarray, after_b: np.ndarray) -> list[str]:
        """The groups of each window, each with a ``;`` behind it.

        ``after_a`` and ``after_b`` follow the tokens with which both sides end together.
        """
        anchored = self.left.spaced[a[after_a[:-1]]] & self.right.spaced[b[after_b[:-1]]]
        last = np.append(np.flatnonzero(anchored), len(after_a) - 1)  # each window's last group
        cuts = [0, *(4 * (after_a[last] + after_b[last])).tolist()]
        # Group by group, each id with the sign that follows it.  A window is known by these.
        signed_a, signed_b = 3 * a, 3 * b
        signed_a[after_a - 1] += 1
        signed_b[after_b - 1] += 2
        signed = np.insert(signed_a, np.repeat(after_a, np.diff(after_b, prepend=0)), signed_b)
        keys = signed.astype(np.int32).tobytes()
        keys = list(map(keys.__getitem__, map(slice, cuts, cuts[1:])))
        found = list(map(self.known.get, keys))
        new = [at for at, groups in enumerate(found) if groups is None]
        if new:
            signed, room = signed.tolist(), len(self.known) < MEMO
            for at in new:
                found[at] = "".join([self.signed[i] for i in signed[cuts[at] // 4 : cuts[at + 1] // 4]])
            if room:
                self.known.update((keys[at], found[at]) for at in new)
        return found


_COUNTS = ["n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
_ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs array<long>, times array<long>"


def aligned_texts(docs: DataFrame, folder: str) -> DataFrame:
    """Each document's alignment: its counts, a digest of its groups, and its linked id pairs with their numbers of links.

    ``folder`` holds the vocabulary files.  A pair is ``a << 32 | b``.
    """

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        aligner = Aligner(byte_level(os.path.join(folder, BYTE_LEVEL)), pieces(os.path.join(folder, PIECES)))
        for batch in batches:
            for start in range(0, len(batch), 500):
                part = batch[start : start + 500]
                rows = [(i, *aligner.align(text)) for i, text in zip(part.doc_id, part.text)]
                yield pd.DataFrame(rows, columns=["doc_id", *_COUNTS, "pairs", "times"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInPandas(align, _ALIGNED)


def pair_counts(aligned: DataFrame) -> DataFrame:
    """Each linked pair with ``docs``, the number of documents that hold it, and ``best``: whether no other pair of its first id has more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count("*").alias("docs"))
    # One id has at most as many partners as the other vocabulary has ids.
    same = Window.partitionBy(F.shiftright("pair", 32))
    return counts.withColumn("best", F.col("docs") == F.max("docs").over(same))


def align_tokenizers(docs: DataFrame, folder: str | None = None, broadcast: int = BROADCAST) -> DataFrame:
    """Each document's alignment between both tokenizers, weighed by how common its links are in the corpus.

    Returns ``doc_id``, ``n_a`` and ``n_b`` (tokens), ``n_groups`` (stretches between
    ends that both share), ``n_links`` (pairs of overlapping tokens), ``n_best``
    (links that are their first id's most common one), ``count_sum`` (documents
    holding each link's pair, added up) and ``groups_sha256``.

    ``folder`` holds the vocabulary files (default: ``TOKENIZER_DIR``).  Null and
    empty texts, and those that a tokenizer does not give back byte for byte,
    have no tokens: zeros and an empty digest.  Repeated rows are documents of
    their own.  Other columns are ignored.

    The ``broadcast`` most common pairs are sent to every task.  The others are
    joined by a shuffle, in which no pair can be hot.
    """
    aligned = aligned_texts(docs, folder or os.environ["TOKENIZER_DIR"])
    aligned = materialize(aligned.withColumn("row", F.monotonically_increasing_id()))
    counts = materialize(pair_counts(aligned))
    keys = ["row", "doc_id", *_COUNTS]
    links = aligned.select(*keys, F.explode_outer(F.arrays_zip("pairs", "times")).alias("link"))
    links = links.select(*keys, F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    if counts.count() <= broadcast:
        found = links.join(F.broadcast(counts), "pair", "left")
    else:
        common = F.broadcast(materialize(counts.orderBy(F.desc("docs"), "pair").limit(broadcast)))
        rare = links.join(common, "pair", "left_anti").join(counts, "pair", "left")
        found = links.join(common, "pair").unionByName(rare)
    total = lambda value: F.coalesce(F.sum(value), F.lit(0)).cast("long")
    sums = found.groupBy(*keys).agg(
        total(F.when(F.col("best"), F.col("times"))).alias("n_best"), total(F.col("times") * F.col("docs")).alias("count_sum")
    )
    return sums.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The alignment of every stored document; see ``align_tokenizers``."""
    return align_tokenizers(read_table(spark, tables_dir, "documents"))
