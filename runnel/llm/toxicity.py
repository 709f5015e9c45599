"""Toxic sentences found from document labels alone: multiple-instance learning with noisy-or."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.labels import held_out, training_texts
from runnel.llm.shingles import range_hashes
from runnel.session import materialize
from runnel.sources.tables import read_table

PER_CLASS = 2000  # most documents of each label to learn from
SENTENCES = 100  # most sentences of one clean document to learn from: one run, chosen by its id
TOXIC_BYTES = 10_000_000  # toxic texts to learn from, about; they are read whole, and beyond this fewer of them
SUPPORT = 20  # fewest toxic examples that the score is calibrated on
SLOTS = 1 << 18  # hashed word features
THRESHOLD = 0.5  # least score of a document predicted toxic
BEGINNINGS = (4, 5, 6, 7, 8, 10, 12)  # bytes of a word's beginning that are features beside the whole word

_LETTER = np.zeros(256, bool)
_LETTER[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = True
_LETTER[128:] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_STOP = np.isin(np.arange(256), list(b".!?\n"))


class Detector(NamedTuple):
    """Word weights with the bias last, and the chance from which on a document is best taken for toxic."""

    weights: np.ndarray
    point: float

    def score(self, chances: np.ndarray) -> float:
        """Noisy-or of a document's sentences, moved so that ``point`` becomes 0.5."""
        chance = -np.expm1(np.log1p(-chances).sum())
        return chance * (1 - self.point) / (chance * (1 - self.point) + (1 - chance) * self.point)


def sentence_features(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Feature slots of every word, each word's sentence number, and the sentences' end bytes.

    A sentence ends at a full stop, exclamation mark, question mark or line
    break, or with the text.  A word is a run of letters; its features are the
    whole word and its beginnings, which catch inflected and compound forms.
    """
    data = _LOWER[np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)]
    stops = np.flatnonzero(_STOP[data])
    sentences = np.unique(np.append(stops + 1, len(data)))
    edges = np.diff(np.concatenate([[False], _LETTER[data], [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    cuts = np.concatenate([np.minimum(starts + n, ends) for n in BEGINNINGS] + [ends])
    slots = range_hashes(data, np.tile(starts, len(BEGINNINGS) + 1), cuts) % np.uint64(SLOTS)
    return slots.astype(np.int32).reshape(len(BEGINNINGS) + 1, len(starts)).T, np.searchsorted(stops, starts), sentences


def sentence_chances(weights: np.ndarray, slots: np.ndarray, sentence: np.ndarray, n: int) -> np.ndarray:
    """The chance that each of ``n`` sentences is toxic; the last weight is the bias."""
    score = np.bincount(sentence, sum(weights[column] for column in slots.T), minlength=n) + weights[-1]
    return 1 / (1 + np.exp(-np.clip(score, -30, 30)))


def fit_sentences(texts: list[tuple[np.ndarray, np.ndarray, int]], rounds: int = 60, penalty: float = 1e-4) -> np.ndarray:
    """Word weights under which noisy-or over the sentences best explains the documents' labels.

    ``texts`` holds the slots, sentence numbers and label of each document.  A
    document is toxic if any sentence is, so the slope of a toxic document falls
    mostly on the sentences already suspected.  A feature learns faster the more
    its document frequency differs between the labels, and rare features hardly
    at all, which keeps chance companions of toxic words out.  Without toxic
    examples only the low bias is left, which scores every text near 0.
    """
    weights = np.zeros(SLOTS + 1)
    weights[-1] = -5.0
    if not any(y for _, _, y in texts):
        return weights
    y = np.array([y for _, _, y in texts], float)
    counts = np.array([s.max(initial=0) + 1 for _, s, _ in texts])
    first = np.cumsum(counts) - counts
    slots = np.concatenate([f for f, _, _ in texts])
    sentence = np.concatenate([s + i for (_, s, _), i in zip(texts, first)])
    found = np.zeros((2, SLOTS + 1))
    for f, _, label in texts:
        found[int(label), np.unique(f)] += 1
    sizes = np.array([[len(y) - y.sum()], [y.sum()]])
    ratio = np.diff(np.log((found + 1) / (sizes + 1)), axis=0)[0]
    speed = 0.5 * np.minimum((ratio * np.minimum(found.sum(axis=0) / 20, 1)) ** 2, 25)
    speed[-1] = 0.5
    trend = np.zeros_like(weights)
    for _ in range(rounds):
        p = sentence_chances(weights, slots, sentence, counts.sum())
        clean = np.add.reduceat(np.log1p(-p), first)
        toxic = np.maximum(-np.expm1(clean), 1e-9)
        pull = np.repeat(np.where(y == 1, np.exp(clean) / toxic, -1.0), counts) * p
        slope = sum(np.bincount(column, pull[sentence], minlength=SLOTS + 1) for column in slots.T)
        slope = slope / len(y) - penalty * weights
        slope[-1] = pull.sum() / len(y)
        trend = 0.9 * trend + slope
        weights += speed * trend
    return weights


def fit_detector(texts: list[tuple[np.ndarray, np.ndarray, int]]) -> Detector:
    """Weights from all ``texts``, and the point that serves weights from four fifths of them best on the last fifth.

    Best is the highest F1.  With few toxic examples the point stays at 0.5.
    """
    texts = sorted(texts, key=lambda text: text[2])  # a fifth of each label
    weights, held = fit_sentences(texts), texts[::5]
    toxic = np.array([y for _, _, y in held], bool)
    if toxic.sum() < SUPPORT:
        return Detector(weights, 0.5)
    trial = Detector(fit_sentences([text for i, text in enumerate(texts) if i % 5]), 0.5)
    scores = np.array([trial.score(sentence_chances(trial.weights, f, s, s.max(initial=0) + 1)) for f, s, _ in held])
    points = np.arange(5, 51) / 100
    caught = scores >= points[:, None]
    f1 = 2 * (caught & toxic).sum(axis=1) / (caught.sum(axis=1) + toxic.sum())
    return Detector(weights, float(np.median(points[f1 == f1.max()])))


def _training_rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row in batch.itertuples():
            slots, sentence, ends = sentence_features(row.text)
            # A toxic text is kept whole: a run of it may hold no toxic sentence.
            first = SENTENCES * (int(row.doc_id) % -(-len(ends) // SENTENCES)) if row.y == 0 else 0
            near = (sentence >= first) & (sentence < first + (SENTENCES if row.y == 0 else len(ends) + 1))
            yield pd.DataFrame(
                {
                    "slots": [slots[near].tobytes()],
                    "sentence": [(sentence[near] - first).astype(np.int32).tobytes()],
                    "y": [row.y],
                }
            )


def learn_toxicity(docs: DataFrame, labels: DataFrame) -> Detector:
    """A detector fitted on a bounded sample of ``PER_CLASS`` documents a label.

    Of clean documents ``SENTENCES`` sentences are read.  Toxic ones are read
    whole; if they exceed ``TOXIC_BYTES`` together, some are left out by a hash.
    """
    sample = materialize(training_texts(docs, labels, "toxic", PER_CLASS))
    size = sample.where("y = 1").agg(F.sum(F.octet_length("text"))).first()[0] or 1
    chance = F.pmod(F.xxhash64(F.lit("toxic"), "doc_id"), F.lit(1_000_000)) / 1_000_000
    sample = sample.where((F.col("y") == 0) | (chance < TOXIC_BYTES / size))
    rows = sample.mapInPandas(_training_rows, "slots binary, sentence binary, y int").collect()
    width = len(BEGINNINGS) + 1
    return fit_detector(
        [(np.frombuffer(r.slots, np.int32).reshape(-1, width), np.frombuffer(r.sentence, np.int32), r.y) for r in rows]
    )


def _scorer(detector: Detector) -> Callable[[Iterator[pd.Series]], Iterator[pd.DataFrame]]:
    weights = detector.weights.astype(np.float32)

    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            score, begin, end = (np.zeros(len(texts), kind) for kind in (float, np.int64, np.int64))
            for i, text in enumerate(texts):
                slots, sentence, ends = sentence_features(text)
                p = sentence_chances(weights, slots, sentence, len(ends) + 1)[: len(ends)]
                worst = int(p.argmax())
                score[i] = detector.score(p)
                begin[i], end[i] = ends[worst - 1] if worst else 0, ends[worst]
            yield pd.DataFrame({"score": score, "worst_start": begin, "worst_end": end})

    return scores


def score_toxicity(docs: DataFrame, detector: Detector) -> DataFrame:
    """``docs`` with ``toxicity``: ``score`` 0 to 1, and the most suspect sentence's byte range in the UTF-8 text.

    A pass over the rows without a shuffle.  Null and empty texts are scored
    as one empty sentence, and rows that repeat a document each.
    """
    kind = "score double, worst_start long, worst_end long"
    return docs.withColumn("toxicity", F.pandas_udf(_scorer(detector), kind)("text"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``doc_id``, ``held_out``, ``score``, ``predicted`` (1: toxic) and the worst sentence of every document.

    Labels of held-out documents are never learnt from.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    detector = learn_toxicity(docs, read_table(spark, tables_dir, "labels"))
    score = F.col("toxicity.score")
    return score_toxicity(docs, detector).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        score.alias("score"),
        (score >= THRESHOLD).cast("int").alias("predicted"),
        "toxicity.worst_start",
        "toxicity.worst_end",
    )
