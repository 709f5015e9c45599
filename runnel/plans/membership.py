"""Membership of values in a small set held on every worker."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.numbers import strict_int
from runnel.operators.lookups import mark_membership
from runnel.session import utc
from runnel.sources.set_aside import store_apart
from runnel.sources.tables import read_table


def set_membership_labels(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Each probe's strict integer value and whether it is in the member set.

    Stored in ``folder``, with values that are not integers set aside; see ``store_apart``.
    """
    utc(spark)
    probes = read_table(spark, tables_dir, "probe_values").withColumn("k", strict_int(F.col("value")))
    members = read_table(spark, tables_dir, "member_keys")
    labels = mark_membership(probes, F.col("k"), members, "k").select("probe_id", "value", "k", "is_member")
    return store_apart(labels, F.col("k").isNotNull(), folder)


def customer_nation_membership(spark: SparkSession, tables_dir: str, region: int = 1) -> DataFrame:
    """Each customer marked by whether its nation belongs to ``region``."""
    utc(spark)
    customers = read_table(spark, tables_dir, "customer")
    nations = read_table(spark, tables_dir, "nation").where(F.col("n_regionkey") == region)
    out = mark_membership(customers, F.col("c_nationkey"), nations, "n_nationkey")
    return out.select("c_custkey", "c_nationkey", "is_member")


SET_MEMBERSHIP_LABELS_SQL = """
WITH p AS (
  SELECT probe_id, value, regexp_replace(regexp_replace(value, '^ +', ''), ' +$', '') AS t FROM probe_values
), k AS (
  SELECT probe_id, value,
         CASE WHEN regexp_full_match(t, '[+-]?[0-9]+')
              THEN TRY_CAST(CASE WHEN length(ltrim(ltrim(t, '+-'), '0')) > 12 THEN NULL ELSE t END AS INTEGER) END AS k
  FROM p
)
SELECT probe_id, value, k, coalesce(k IN (SELECT k FROM member_keys), false) AS is_member FROM k
"""

CUSTOMER_NATION_MEMBERSHIP_SQL = """
SELECT c_custkey, c_nationkey,
       coalesce(c_nationkey IN (SELECT n_nationkey FROM nation WHERE n_regionkey = 1), false) AS is_member
FROM customer
"""
