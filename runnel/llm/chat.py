"""Chat transcripts for training: the longest snapshot of each logged conversation, rendered as text."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.session import materialize
from runnel.sources.tables import read_table


def _turn(*more: Column) -> Column:
    """A turn for sorting: its number, then its content's digest, which also orders turns of one number."""
    return F.struct("turn", F.md5(F.to_json(F.struct("role", "text"))).alias("digest"), *more)


def snapshots(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns``, ``whole`` and ``earlier``: a rolling hash after the last turn and after each one before it.

    Two conversations with equal first turns have equal hashes there, so a
    snapshot's ``whole`` is among the ``earlier`` ones of every continuation.
    """
    turns = conversations.groupBy("conv_id").agg(F.array_sort(F.collect_set(_turn())).alias("turns"))
    start = F.array(F.lit(""))
    chain = lambda done, turn: F.concat(done, F.array(F.md5(F.concat(F.element_at(done, -1), turn["digest"]))))
    hashes = turns.select("conv_id", F.aggregate("turns", start, chain).alias("hashes"))
    n = F.size("hashes")
    return hashes.select(
        "conv_id",
        (n - 1).alias("n_turns"),
        F.element_at("hashes", -1).alias("whole"),
        F.slice("hashes", F.lit(2), n - 2).alias("earlier"),
    )


def maximal_conversations(conversations: DataFrame) -> DataFrame:
    """``conv_id`` and ``n_turns`` of the conversations that no other one continues; of equal ones the smallest id."""
    logged = materialize(snapshots(conversations.where(F.col("conv_id").isNotNull())))
    # Equal conversations become one row before they meet, however many there are.
    distinct = logged.groupBy("whole").agg(F.min("conv_id").alias("conv_id"), F.first("n_turns").alias("n_turns"))
    continued = logged.select(F.explode("earlier").alias("whole")).distinct()
    return distinct.join(continued, "whole", "left_anti").drop("whole")


def guarded(text: Column) -> Column:
    """``text`` in which no chat marker can begin: ``<|`` is written ``<\\|``, and ``<\\`` is written ``<\\\\``."""
    return F.replace(F.replace(text, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|"))


def unguarded(text: Column) -> Column:
    """The text that ``guarded`` was given."""
    return F.regexp_replace(text, r"<\\([|\\])", "<$1")


def render_chats(conversations: DataFrame) -> DataFrame:
    """One row ``conv_id``, ``n_turns``, ``chat`` for each conversation worth keeping.

    Logs hold a conversation again after every turn.  Snapshots that another
    conversation continues, and further copies of equal ones, are left out.
    Repeated rows count once; turns are put in order of their number.  A null
    role is written ``unknown``, and a null text as an empty one.  Turns without a
    ``conv_id`` belong to no conversation and are left out.  A conversation
    is one row of the result, so its turns are gathered together; before that,
    only digests are.
    """
    kept = materialize(maximal_conversations(conversations))
    turns = conversations.select("conv_id", "turn", "role", "text").join(kept, "conv_id", "left_semi")
    ordered = turns.groupBy("conv_id").agg(F.array_sort(F.collect_set(_turn(F.col("role"), F.col("text")))).alias("turns"))
    line = lambda turn: F.concat(
        F.lit("<|im_start|>"),
        guarded(F.coalesce(turn["role"], F.lit("unknown"))),
        F.lit("\n"),
        guarded(F.coalesce(turn["text"], F.lit(""))),
        F.lit("<|im_end|>\n"),
    )
    chats = ordered.select("conv_id", F.array_join(F.transform("turns", line), "").alias("chat"))
    return kept.join(chats, "conv_id").select("conv_id", "n_turns", "chat")


def rendered_conversations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every conversation that no other one continues, rendered; see ``render_chats``."""
    return render_chats(read_table(spark, tables_dir, "conversations"))
