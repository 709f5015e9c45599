"""Session settings shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


_materialized: list[str] = []


def utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC.

    Window bounds, calendar days and formatted times in this library are
    defined in UTC, whatever zone the cluster runs in.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``.

    When the setting is absent in a local session (tests, examples), a fresh
    temporary folder is made and set as the context's checkpoint folder, so
    later calls agree.  On a cluster the setting is required: a folder local to the
    driver would not be seen by the executors or survive their loss.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not spark.sparkContext.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder shared by the cluster")
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="runnel-ckpt-"))
        path = spark.sparkContext.getCheckpointDir()
    return path


def materialize(df: DataFrame) -> DataFrame:
    """``df`` computed once, written as Parquet under the shared checkpoint folder, and read back.

    Used where an input that costs a shuffle to compute (a dedupe, a lookup
    join, a windowed rank) feeds several branches of one plan: the branches
    read the written rows instead of each computing them again, and the
    lineage is cut, so a lost executor recomputes from the written rows.
    The written rows stay under the checkpoint folder, because the returned
    DataFrame keeps reading them, until ``clear_materialized`` is called.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/materialized/{uuid.uuid4().hex}"
    # One job writes the rows; reading them back as Parquet keeps column
    # pruning and filter pushdown for every branch that uses them.
    _materialized.append(path)
    df.write.parquet(path)
    return spark.read.parquet(path)


def clear_materialized(spark: SparkSession) -> None:
    """Delete what ``materialize`` wrote in this process; call it once the results are stored or collected."""
    jvm, settings = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    while _materialized:
        folder = jvm.org.apache.hadoop.fs.Path(_materialized.pop())
        folder.getFileSystem(settings).delete(folder, True)


def local_session(app: str = "runnel", partitions: int = 8) -> SparkSession:
    """A local session for tests and examples: UTC, no UI, few shuffle partitions."""
    builder = (
        SparkSession.builder.master(os.environ.get("RUNNEL_MASTER", "local[8]"))
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.python.unix.domain.socket.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark
