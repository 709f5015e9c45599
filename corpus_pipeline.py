"""Prepares a text corpus for training: drops poor, repeated and leaked documents, then mixes and shards the rest.

Each stage takes the documents that the stage before kept.  Results are written
as Parquet in between, so a lost executor repeats one stage's work at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.llm.contamination import contaminated
from runnel.llm.curve_shards import curve_shards
from runnel.llm.mixture import interleave
from runnel.llm.near_duplicates import near_duplicate_groups
from runnel.llm.quality import THRESHOLD, learn_quality, score_quality
from runnel.session import materialize
from runnel.sources.tables import read_table

POSITION = "mixture_position"


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier predicts good."""
    chain = learn_quality(docs, read_table(spark, tables_dir, "labels"))
    return score_quality(docs, chain).where(F.col("quality_score") >= THRESHOLD).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-equal texts: the one with the smallest id.

    Texts without words are equal to nothing and stay.
    """
    further = materialize(near_duplicate_groups(docs).where(~F.col("kept")).select("doc_id"))
    return docs.join(further, "doc_id", "left_anti").select(docs.columns)


def drop_leaked(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    leaked = materialize(contaminated(docs, read_table(spark, tables_dir, "benchmark")).select("doc_id").distinct())
    return docs.join(leaked, "doc_id", "left_anti").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents in the order of the mixture, so that files written from it hold the sources at their weights.

    Documents of sources that weigh more than their size come again in later
    blocks; none is left out.  ``POSITION`` is the place in the mixture.
    """
    whole = F.struct(*(c for c in docs.columns if c != POSITION)).alias("whole")
    mixed = interleave(docs.select("doc_id", "source", "text", whole))
    return mixed.select("whole.*", F.col("position").alias(POSITION)).orderBy(POSITION, "doc_id")


def shard(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The documents with their ``shard`` and ``slot``, near ones in language and length together.

    Each shard draws on all sources, and its slots keep the order of the mixture.
    """
    return curve_shards(docs, ("lang", "n_chars"), order=(POSITION,)).drop(POSITION)


STAGES = [
    ("quality classifier", keep_good),
    ("near-duplicates", keep_one_of_each),
    ("benchmark decontamination", drop_leaked),
    ("source mixture", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_table(spark, tables_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, tables_dir))
    return docs
