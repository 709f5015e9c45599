"""What tasks hold in memory, shuffle and send to the driver, as Spark's event log tells it.

All rows are made up for the tests.
"""

import json
import os
import subprocess
import sys

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))

START = """
from pyspark.sql import SparkSession, functions as F
spark = SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false").config("spark.eventLog.enabled", "true")
spark = spark.config("spark.eventLog.dir", "file://{folder}/log").config("spark.eventLog.rolling.enabled", "false")
spark = spark.config("spark.eventLog.compress", "false").config("spark.checkpoint.dir", "{folder}/state").getOrCreate()
"""

BRANCHES = """
from runnel.plans.words import fan_out
from runnel.streaming.versioned import write_branches
rows = spark.range(1_000_000, numPartitions=2).select(F.col("id").alias("event_id"), F.current_timestamp().alias("ts"), F.lit("a").alias("word"))
write_branches(fan_out(rows), "{folder}/branches", "branch", 0)
assert spark.read.parquet("{folder}/branches").groupBy("branch").count().count() == 2
"""

SHARDS = """
from runnel.llm import top_k
top_k.SHARD = 1000
vector = F.transform(F.sequence(F.lit(1), F.lit(64)), lambda i: F.pmod(F.xxhash64("id", i), F.lit(512)))
spark.conf.set("spark.sql.shuffle.partitions", 4)
vectors = spark.range(20_000, numPartitions=20).select(F.col("id").alias("vec_id"), F.transform(vector, lambda x: x / 256).alias("embedding"))
assert top_k.top_k(vectors, F.col("vec_id") % 10 == 0).count() == 10_000
"""

PAIRS = """
from runnel.operators.associations import related_items
spark.conf.set("spark.sql.shuffle.partitions", 4)
item = lambda i: F.concat(F.lit("an-item-with-a-long-name-"), F.pmod(F.xxhash64("id", i), F.lit(500)))
sets = spark.range(2_000).select(F.array_distinct(F.transform(F.sequence(F.lit(1), F.lit(20)), item)).alias("items"))
assert related_items(sets, "items", top=1).count() == 500
"""


def tasks(folder, script):
    """The metrics of every task of ``script``, run in a session of its own."""
    os.makedirs(f"{folder}/log")
    code = (START + script).replace("{folder}", str(folder)) + "spark.stop()\n"
    subprocess.run([sys.executable, "-c", code], check=True, env=os.environ | {"PYTHONPATH": ROOT}, timeout=300)
    (log,) = os.listdir(f"{folder}/log")
    with open(f"{folder}/log/{log}") as lines:
        events = [json.loads(line) for line in lines]
    return [e["Task Metrics"] for e in events if e["Event"] == "SparkListenerTaskEnd"]


def test_branches_are_written_without_holding_their_rows(tmp_path):
    writers = [t for t in tasks(tmp_path, BRANCHES) if t["Output Metrics"]["Bytes Written"]]
    assert writers and max(t["Peak Execution Memory"] for t in writers) < 1e6


def test_the_driver_gets_one_sample_of_the_vectors(tmp_path):
    sample = 20 * 64 * 64 * 8  # regions, vectors for each, dimensions, bytes
    received = sum(t["Result Size"] for t in tasks(tmp_path, SHARDS))
    assert received < 3 * sample  # tasks also report their own metrics


def test_pairs_are_shuffled_without_the_names_of_their_items(tmp_path):
    written = sum(t["Shuffle Write Metrics"]["Shuffle Bytes Written"] for t in tasks(tmp_path, PAIRS))
    assert written < 12 * 500 * 499 / 2 * 2  # bytes for each pair in each of two tasks
