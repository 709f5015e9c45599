"""The versioned settings store: validity intervals and as-of lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from runnel.functions.numbers import trimmed_int
from runnel.operators.lookups import asof_lookup, require, versions
from runnel.session import utc
from runnel.sources.tables import read_table


def setting_intervals(settings: DataFrame) -> DataFrame:
    """``name, valid_from, valid_to, value``: one interval per distinct version."""
    return versions(settings).select("name", "valid_from", "valid_to", "value")


def with_setting(
    rows: DataFrame,
    settings: DataFrame,
    name: str,
    ts: str,
    out: str,
    default: int | None = None,
    start_out: str | None = None,
) -> DataFrame:
    """Attach the integer value of setting ``name`` in force at each row's ``ts``.

    The version with the greatest ``valid_from`` at or before ``ts`` applies
    (a tie applies).  A row before every version, or a version whose value is
    not an integer, fails the job unless ``default`` is given; then ``out`` is
    the default and ``start_out`` null.
    """
    intervals = setting_intervals(settings.where(F.col("name") == name))
    joined = asof_lookup(rows, intervals, ts, "value", "__raw", start_out=start_out or "__from")
    parsed = trimmed_int(F.col("__raw"))
    found = F.col(start_out or "__from").isNotNull()
    if default is None:
        value = F.when(~found, F.raise_error(F.lit(f"no '{name}' setting in force at some row")))
        value = value.otherwise(require(parsed, f"'{name}' setting is not an integer"))
    else:
        value = F.when(~found | parsed.isNull(), F.lit(default)).otherwise(parsed)
        if start_out:
            joined = joined.withColumn(start_out, F.when(parsed.isNotNull(), F.col(start_out)))
    out_df = joined.withColumn(out, value.cast("int")).drop("__raw")
    return out_df if start_out else out_df.drop("__from")


def latest_setting_text(settings: DataFrame, name: str) -> DataFrame:
    """One row, ``value``: the latest version's text, ``'null'`` when null or absent."""
    latest = settings.where(F.col("name") == name).agg(F.max_by("value", "valid_from").alias("value"))
    return latest.select(F.coalesce(F.col("value"), F.lit("null")).alias("value"))


def setting_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity intervals of every setting: one row per (name, valid_from)."""
    utc(spark)
    return setting_intervals(read_table(spark, tables_dir, "settings_history"))


SETTING_VERSIONS_SQL = """
SELECT name, valid_from,
       lead(valid_from) OVER (PARTITION BY name ORDER BY valid_from) AS valid_to,
       value
FROM (SELECT DISTINCT name, value, valid_from FROM settings_history)
"""
