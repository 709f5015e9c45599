"""Approximate summaries against exact brute-force answers, within their stated error."""

import pytest
from pyspark.sql import functions as F

from runnel.functions.time import utc_day
from runnel.plans import logins, words
from runnel.sources.tables import read_table

SCALES = ["sf0.01", "odd"]


def exact_day_word_counts(spark, tables):
    """Per UTC day and word, the number of distinct emissions, by pandas."""
    pdf = read_table(spark, tables, "word_events").select("event_id", "ts", "word").toPandas()
    pdf = pdf.drop_duplicates("event_id")
    pdf = pdf[pdf["word"].notna()]
    # The session runs in UTC, so the collected times are UTC wall-clock times.
    pdf["day"] = pdf["ts"].dt.date
    return pdf.groupby(["day", "word"]).size().rename("c").reset_index()


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_words_per_hour_within_five_percent(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    got = {r["hour"]: r["distinct_words"] for r in words.approx_distinct_words_hourly(spark, tables).collect()}
    rows = read_table(spark, tables, "word_events").where(F.col("word").isNotNull())
    exact = {
        r["hour"]: r["n"]
        for r in rows.groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(F.countDistinct("word").alias("n")).collect()
    }
    assert set(got) == set(exact) and exact
    for hour, n in exact.items():
        assert abs(got[hour] - n) <= 0.05 * n, (hour, got[hour], n)


@pytest.mark.parametrize("scale", SCALES)
def test_daily_users_within_two_percent(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    out = logins.approx_daily_users(spark, tables)
    assert out.columns == ["day", "users"]
    got = {r["day"]: r["users"] for r in out.collect()}
    pdf = read_table(spark, tables, "login_events").select("ts", "user_id").toPandas()
    pdf["day"] = pdf["ts"].dt.date
    exact = pdf.groupby("day")["user_id"].nunique().to_dict()
    assert set(got) == set(exact) and exact
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.02 * n, (day, got[day], n)


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_words_cover_every_one_percent_word(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    out = words.approx_heavy_words_daily(spark, tables)
    assert out.columns == ["day", "word", "est_count", "day_total"]
    exact = exact_day_word_counts(spark, tables)
    totals = exact.groupby("day")["c"].sum().to_dict()
    true_count = {(r.day, r.word): r.c for r in exact.itertuples()}
    got = {(r["day"], r["word"]): (r["est_count"], r["day_total"]) for r in out.collect()}
    for (day, word), c in true_count.items():
        if c >= 0.01 * totals[day]:
            assert (day, word) in got, (day, word, c)
    for (day, word), (est, total) in got.items():
        t = totals[day]
        assert total == t
        c = true_count[(day, word)]
        assert c >= 0.005 * t
        assert abs(est - c) <= 0.005 * t


@pytest.mark.parametrize("scale", SCALES)
def test_count_quantiles_within_one_percent_rank(spark, data_root, scale):
    tables = f"{data_root}/{scale}"
    out = words.approx_word_count_quantiles(spark, tables)
    assert out.columns == ["day", "q", "value", "words"]
    exact = exact_day_word_counts(spark, tables)
    per_day = {day: sorted(g["c"].tolist()) for day, g in exact.groupby("day")}
    got = out.collect()
    assert {(r["day"], r["q"]) for r in got} == {(d, q) for d in per_day for q in (0.5, 0.9, 0.99)}
    for r in got:
        counts = per_day[r["day"]]
        n = len(counts)
        assert r["words"] == n
        assert r["value"] in counts
        # Ranks (1-based) that hold this value; one of them must be near q * n.
        lo = counts.index(r["value"]) + 1
        hi = n - counts[::-1].index(r["value"])
        target = r["q"] * n
        assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1, (r, lo, hi, target)


def test_day_of_a_timestamp_is_its_utc_date(spark):
    df = spark.createDataFrame([("2024-03-01 23:59:59",), ("2024-03-02 00:00:00",)], ["t"])
    days = [r[0].isoformat() for r in df.select(utc_day(F.to_timestamp("t"))).collect()]
    assert days == ["2024-03-01", "2024-03-02"]
