"""Bounded samples of labelled documents for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: Column) -> Column:
    """Whether a document is set aside for measuring: one in five, by the CRC-32 of its id's decimal text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0


def training_texts(docs: DataFrame, labels: DataFrame, label: str, per_class: int) -> DataFrame:
    """Texts and labels ``(text, y)`` to learn from, at most ``per_class`` of each label 0 and 1.

    Held-out documents and null labels take no part.  The sample is the same
    on every run: the labelled ids with the smallest hashes.
    """
    usable = labels.select("doc_id", F.col(label).alias("y")).where(~held_out(F.col("doc_id")))
    sample = [usable.where(F.col("y") == y).orderBy(F.xxhash64("doc_id"), "doc_id").limit(per_class) for y in (0, 1)]
    chosen = sample[0].union(sample[1])
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("doc_id", "text", "y")
