"""Tables kept as one folder per micro-batch, so a replayed batch rewrites its own output.

A streaming job that keeps state outside Spark's state store writes the state
after batch ``N`` to ``<table>/version=N`` and reads the newest version older
than ``N`` when it starts the batch.  A batch that fails and is run again by
the stream reads the same prior version and overwrites the same folder, so the
result does not depend on how often a batch was tried.

State is stored with ``write_state``, which keeps the newest two versions.
``add_unseen`` keeps a table of rows that were each admitted once, and
``write_branches`` writes several outputs from one pass over the rows.
"""

from __future__ import annotations

import re

from collections import defaultdict
from collections.abc import Sequence

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructType

VERSION = "version"
OPEN_FILES = 16  # branches that a task writes side by side; with more, it sorts the rest

_WRITERS = "spark.sql.maxConcurrentOutputFileWriters"

_states: defaultdict[str, list[int]] = defaultdict(list)


def _folder(spark: SparkSession, path: str) -> tuple[JavaObject, JavaObject]:
    """A folder and the file system that holds it."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder, folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def stored_versions(spark: SparkSession, table_dir: str) -> list[int]:
    """Batch ids of the versions stored under ``table_dir``, from one listing of that folder."""
    folder, files = _folder(spark, table_dir)
    if not files.exists(folder):
        return []
    found = (re.fullmatch(rf"{VERSION}=(\d+)", f.getPath().getName()) for f in files.listStatus(folder))
    return sorted(int(m.group(1)) for m in found if m)


def read_version(
    spark: SparkSession, table_dir: str, schema: StructType, before: int | None = None
) -> DataFrame | None:
    """The newest version under ``table_dir`` older than batch ``before``, or None."""
    versions = [v for v in stored_versions(spark, table_dir) if before is None or v < before]
    if not versions:
        return None
    return spark.read.schema(schema).parquet(f"{table_dir}/{VERSION}={versions[-1]}")


def write_version(df: DataFrame, table_dir: str, batch_id: int, compression: str | None = None) -> DataFrame:
    """Store ``df`` as the version of batch ``batch_id``, replacing an earlier try, and return the stored rows."""
    path = f"{table_dir}/{VERSION}={batch_id}"
    df.write.mode("overwrite").parquet(path, compression=compression)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_state(df: DataFrame, table_dir: str, batch_id: int) -> DataFrame:
    """``write_version`` for a table of which only the newest version counts.

    A batch that is tried again reads the version before its own, so older
    ones are deleted.  Only versions written by this process are.
    """
    stored = write_version(df, table_dir, batch_id)
    written = _states[table_dir]
    for old in [v for v in written if v < batch_id - 1]:
        folder, files = _folder(df.sparkSession, f"{table_dir}/{VERSION}={old}")
        files.delete(folder, True)
        written.remove(old)
    if batch_id not in written:
        written.append(batch_id)
    return stored


def add_unseen(rows: DataFrame, batch_id: int, table_dir: str, keys: Sequence[str], number: str) -> DataFrame:
    """Add to the table those ``rows`` whose ``keys`` no earlier batch had, one of each, and return them.

    The table itself tells copies from new rows, however late they come.
    ``number``, one of the keys, rises with arrival.  Files hold ranges of it,
    so a batch reads back only the ranges that it touches.
    """
    spark = rows.sparkSession
    if any(v < batch_id for v in stored_versions(spark, table_dir)):
        low, high = rows.agg(F.min(number), F.max(number)).first()
        versioned = StructType(list(rows.schema.fields)).add(VERSION, LongType())
        stored = spark.read.schema(versioned).parquet(table_dir)
        stored = stored.where((F.col(VERSION) < batch_id) & F.col(number).between(low, high))
        rows = rows.join(stored.select(*keys), list(keys), "left_anti")
    # Ranges of one key keep equal keys together, so the rows are shuffled once.
    return write_version(rows.repartitionByRange(number).dropDuplicates(list(keys)), table_dir, batch_id)


def read_all_versions(spark: SparkSession, table_dir: str, schema: StructType) -> DataFrame | None:
    """Every version under ``table_dir`` together (for append-only outputs), or None."""
    if not stored_versions(spark, table_dir):
        return None
    return spark.read.schema(schema).parquet(table_dir).select(*schema.fieldNames())


def write_branches(df: DataFrame, table_dir: str, branch: str, batch_id: int) -> None:
    """Write the rows of each value of ``branch`` to a folder of its own, ``<branch>=<value>``, in one pass.

    A batch that is tried again replaces its own rows in each folder.  A task
    keeps a file open for each branch, up to ``OPEN_FILES``, so it need not hold
    and sort its rows by branch first.
    """
    spark = df.sparkSession
    writer = df.withColumn(VERSION, F.lit(batch_id)).write.partitionBy(branch, VERSION)
    before = spark.conf.get(_WRITERS)
    spark.conf.set(_WRITERS, OPEN_FILES)
    try:
        writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(table_dir)
    finally:
        spark.conf.set(_WRITERS, before)


def read_branches(spark: SparkSession, table_dir: str, schema: StructType, branch: str, value: str | None = None) -> DataFrame:
    """What ``write_branches`` has written so far: all branches, or the folder of one ``value``."""
    folder, files = _folder(spark, table_dir if value is None else f"{table_dir}/{branch}={value}")
    if not files.exists(folder):
        return spark.createDataFrame([], schema)
    rows = spark.read.option("basePath", table_dir).schema(schema).parquet(folder.toString())
    return rows.select(*schema.fieldNames())
