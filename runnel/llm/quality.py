"""Document quality from a linear-chain conditional random field over lines."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.labels import held_out, training_texts
from runnel.sources.tables import read_table

PER_CLASS = 2000  # most documents of each label to learn from
RUN = 64  # most lines of one document to learn from: one run, chosen by hash
THRESHOLD = 0.3  # least score of a document predicted good

_CLASSES = [b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b"!#$%&*|<>{}[]=~^_\\/@+", b".,;:?'\"()-", b" \t"]
_IN_CLASS = np.stack([np.isin(np.arange(256), list(c)) for c in _CLASSES]).astype(np.int64)
N_OWN = len(_CLASSES) + 6


class Chain(NamedTuple):
    """A fitted chain: the weight of each line feature for ``good``, and scores of label pairs (bad, good)."""

    weights: np.ndarray
    steps: np.ndarray


def line_features(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Features of every line of ``text``, with its neighbours', and the lines' lengths in bytes.

    Null and empty texts have one empty line.
    """
    data = (text or "").encode("utf-8", "replace")
    lines = data.split(b"\n")
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    ends = np.cumsum(sizes + 1)
    array = np.frombuffer(data + b"\n", np.uint8)
    own = np.zeros((len(lines), N_OWN))
    own[:, 0] = 1
    for i, table in enumerate(_IN_CLASS):
        own[:, 1 + i] = np.add.reduceat(table[array], ends - sizes - 1) / np.maximum(sizes, 1)
    words = [line.split() for line in lines]
    counts = np.fromiter(map(len, words), np.int64, len(lines))
    kinds = np.fromiter((len(set(w)) for w in words), np.int64, len(lines))
    seen: dict[bytes, int] = {}
    for line in lines:
        seen[line] = seen.get(line, 0) + 1
    k = 1 + len(_CLASSES)
    own[:, k] = np.log1p(sizes) / 8
    own[:, k + 1] = 1 - kinds / np.maximum(counts, 1)
    own[:, k + 2] = own[:, k + 1] * np.minimum(np.log1p(counts), 6) / 3
    own[:, k + 3] = [seen[line] > 1 and len(line) > 0 for line in lines]
    own[:, k + 4] = np.minimum(sizes / np.maximum(counts, 1), 30) / 30
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    return np.hstack([own, before, after]), sizes


def marginals(good: np.ndarray, lengths: np.ndarray, steps: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """P(good) for every line by forward-backward, and the expected counts of label pairs.

    ``good`` holds the lines' own scores for good (bad scores 0), text after
    text; ``lengths`` the number of lines of each text.  All texts advance one
    line at a time together.
    """
    order = np.argsort(-lengths, kind="stable")
    starts = (np.cumsum(lengths) - lengths)[order]
    alive = [int(np.searchsorted(-lengths[order], -t)) for t in range(int(lengths.max(initial=0)))]
    own = np.stack([np.zeros_like(good), good], axis=1)
    ahead, back = own.copy(), np.zeros_like(own)
    for t, n in enumerate(alive[1:], 1):
        here = starts[:n] + t
        ahead[here] += np.logaddexp.reduce(ahead[here - 1][:, :, None] + steps, axis=1)
    pairs = np.zeros((2, 2))
    for t, n in reversed(list(enumerate(alive[1:], 1))):
        here = starts[:n] + t
        onward = steps + (own[here] + back[here])[:, None, :]
        back[here - 1] = np.logaddexp.reduce(onward, axis=2)
        joint = ahead[here - 1][:, :, None] + onward
        pairs += np.exp(joint - np.logaddexp.reduce(joint, axis=(1, 2))[:, None, None]).sum(axis=0)
    odds = (ahead + back) @ np.array([-1.0, 1.0])
    return 1 / (1 + np.exp(-np.clip(odds, -500, 500))), pairs


def fit_chain(runs: list[tuple[np.ndarray, int]], rounds: int = 150, penalty: float = 1e-3) -> Chain:
    """Maximum-likelihood weights from runs of line features and their document's label.

    Every line takes its document's label.  Without examples all weights are 0, which scores every text 0.5.
    """
    n = 3 * N_OWN
    values = np.zeros(n + 4)
    if not runs:
        return Chain(values[:n], values[n:].reshape(2, 2))
    x = np.vstack([features for features, _ in runs])
    lengths = np.array([len(features) for features, _ in runs])
    y = np.repeat([float(label) for _, label in runs], lengths)
    seen = np.zeros((2, 2))
    for label in (0, 1):
        seen[label, label] = sum(len(f) - 1 for f, k in runs if k == label)
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for i in range(1, rounds + 1):  # Adam
        p, pairs = marginals(x @ values[:n], lengths, values[n:].reshape(2, 2))
        slope = np.append(x.T @ (y - p), seen - pairs) / len(y) - penalty * values
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        values += 0.2 * (mean / (1 - 0.9**i)) / (np.sqrt(square / (1 - 0.99**i)) + 1e-8)
    return Chain(values[:n], values[n:].reshape(2, 2))


def _training_runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            features, _ = line_features(row.text)
            first = RUN * (hash(int(row.doc_id)) % -(-len(features) // RUN))
            run = features[first : first + RUN].astype(np.float32)
            yield pd.DataFrame({"features": [run.tobytes()], "y": [row.y]})


def learn_quality(docs: DataFrame, labels: DataFrame) -> Chain:
    """A chain fitted on a bounded sample: ``PER_CLASS`` documents a label, ``RUN`` lines each."""
    sample = training_texts(docs, labels, "quality", PER_CLASS).mapInPandas(_training_runs, "features binary, y int")
    rows = sample.collect()  # at most 2 * PER_CLASS * RUN lines of features
    return fit_chain([(np.frombuffer(r.features, np.float32).reshape(-1, 3 * N_OWN).astype(float), r.y) for r in rows])


def _scorer(chain: Chain) -> Callable[[Iterator[pd.Series]], Iterator[pd.Series]]:
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            out = []
            for i in range(0, len(texts), 500):
                parts = [line_features(text) for text in texts[i : i + 500]]
                lengths = np.array([len(sizes) for _, sizes in parts])
                own = np.concatenate([features @ chain.weights for features, _ in parts])
                good, _ = marginals(own, lengths, chain.steps)
                weight = np.concatenate([sizes for _, sizes in parts]) + 1.0
                starts = np.cumsum(lengths) - lengths
                out.append(np.add.reduceat(good * weight, starts) / np.add.reduceat(weight, starts))
            yield pd.Series(np.clip(np.concatenate(out), 0, 1) if out else [], dtype=float)

    return scores


def score_quality(docs: DataFrame, chain: Chain) -> DataFrame:
    """``docs`` with ``quality_score``, 0 to 1: the share of its bytes that stand on good lines.

    A pass over the rows without a shuffle.  Null and empty texts are scored
    as one empty line.
    """
    return docs.withColumn("quality_score", F.pandas_udf(_scorer(chain), "double")("text"))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``score`` and ``predicted`` (1: good) for every document.

    Labels of held-out documents are never learnt from.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    chain = learn_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, chain).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        F.col("quality_score").alias("score"),
        (F.col("quality_score") >= THRESHOLD).cast("int").alias("predicted"),
    )
