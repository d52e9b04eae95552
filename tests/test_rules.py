"""Rule-level checks on small tables built in the test, with hand-worked expected values."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from prepframe.functions import dates, stats, text
from prepframe.functions.columns import clean_nan, missing, round_half_even
from prepframe.operators import encode, missing as gaps, profile
from prepframe.plans.passengers import age_band


def test_nan_and_null_are_both_missing(spark):
    df = spark.createDataFrame([(1.0,), (float("nan"),), (None,)], "v double")
    assert df.where(missing(df, "v")).count() == 2
    assert clean_nan(df).where("v is null").count() == 2


def test_one_hot_drop_first_and_dummy_na(spark):
    df = spark.createDataFrame([(1, "b"), (2, "a"), (3, None)], "id int, c string")
    enc = encode.fit_one_hot(df, ["c"], drop_first=True, dummy_na=True)
    out = enc.transform(df).orderBy("id").collect()
    assert [r["c_b"] for r in out] == [1, 0, 0]
    assert [r["c_nan"] for r in out] == [0, 0, 1]
    assert "c" not in enc.transform(df).columns


def test_one_level_column_with_drop_first_gives_nothing(spark):
    df = spark.createDataFrame([(1, "x"), (2, "x")], "id int, c string")
    assert encode.fit_one_hot(df, ["c"], drop_first=True).transform(df).columns == ["id"]


def test_binary_codes_put_missing_last(spark):
    df = spark.createDataFrame([(1, "N"), (2, "Y"), (3, None)], "id int, f string")
    enc = encode.fit_label_encoder(df, ["f"])
    assert [r["f"] for r in enc.transform(df).orderBy("id").collect()] == [0, 1, 2]
    back = enc.inverse_transform(enc.transform(df)).orderBy("id").collect()
    assert [r["f"] for r in back] == ["N", "Y", None]


def test_label_table_numbers_any_number_of_levels(spark):
    df = spark.range(60_000).select("id", F.when(F.col("id") < 50_000, F.format_string("v%05d", (F.col("id") * 7) % 50_000)).alias("f"))
    labels = encode.fit_label_table(df, "f")
    assert labels.n == 50_000
    coded = labels.transform(df).withColumnRenamed("f", "code")
    want = F.when(F.col("id") < 50_000, (F.col("id") * 7) % 50_000).otherwise(50_000)
    assert coded.where(F.col("code").eqNullSafe(want)).count() == 60_000
    assert labels.inverse_transform(coded, "code", "f").select("id", "f").exceptAll(df).count() == 0
    with pytest.raises(Exception, match="unseen level in f"):
        labels.transform(spark.createDataFrame([("z",)], "f string")).collect()


def test_label_table_without_levels(spark):
    df = spark.createDataFrame([(1, None)], "id int, f string")
    assert encode.fit_label_table(df, "f").transform(df).collect() == [(1, 0)]


def test_unseen_level_raises(spark):
    fit = spark.createDataFrame([("a",), ("b",)], "f string")
    enc = encode.fit_label_encoder(fit, ["f"])
    with pytest.raises(Exception):
        enc.transform(spark.createDataFrame([("z",)], "f string")).collect()


def test_rare_threshold_is_strict(spark):
    rows = [("common",)] * 99 + [("once",)]
    df = spark.createDataFrame(rows, "c string")
    enc = encode.fit_rare_encoder(df, ["c"], 0.01)
    assert sorted(enc.frequent["c"]) == ["common", "once"]


def test_rare_levels_from_recorded_counts(spark):
    counts = [158774, 71617, 55362, 21703, 22, 18, 10, 5]
    levels = spark.createDataFrame([(f"L{i}", n) for i, n in enumerate(counts)], "lv string, n int")
    df = levels.select("lv", F.explode(F.sequence(F.lit(1), F.col("n"))).alias("k")).select("lv")
    enc = encode.fit_rare_encoder(df, ["lv"], 0.01)
    out = enc.transform(df).where(F.col("lv") == "Rare").count()
    assert out == 55
    assert sorted(enc.frequent["lv"]) == ["L0", "L1", "L2", "L3"]


def test_distinct_counts_of_whole_numbers_fractions_and_text(spark):
    whole = [None, 0, 1, -1, 63, 64, -63, -64, -65, 2**53, 2**53 + 1, 2**63 - 1, -2**63, *range(-500, 500, 7), 64]
    real = [None, math.nan, 0.0, -0.0, 0.5, -0.5, 64.0, -64.0, 2.0**53, 2.0**53 + 2, 1e300, math.inf, -math.inf, 2.0**63, 3.0, 3.0]
    words = [None, "", "0", "a", "A", "a"]
    n = len(whole)
    rows = [(i, x, y, z) for i, x, y, z in zip(range(n), whole, real + [7.0] * n, words + ["b"] * n)]
    found = {r["column_name"]: (r["n_distinct"], r["has_null"])
             for r in profile.distinct_counts(spark.createDataFrame(rows, "i int, whole long, real double, word string")).collect()}
    assert found == {"i": (n, False), "whole": (len(set(whole)) - 1, True),
                     "real": (len({x for x in real + [7.0] if x is not None and not math.isnan(x)}), True), "word": (5, True)}


def test_a_batch_names_each_of_its_values_once():
    kinds, ids, parts = pa.array(["a", "b", None, "a"] * 2500), pa.array(range(-6400, 6400)), pa.array([0.5, 0.5, 2.0, None])
    rows = [profile._batch_entries(i, c).num_rows for i, c in enumerate((kinds, ids, parts))]
    assert rows == [3, 200, 3]


def test_value_counts_and_distinct_counts(spark):
    rows = [("S",)] * 644 + [("C",)] * 168 + [("Q",)] * 77 + [(None,)] * 2
    df = spark.createDataFrame(rows, "embarked string")
    vc = {r["embarked"]: r["count"] for r in profile.value_counts(df, "embarked").collect()}
    assert vc == {"S": 644, "C": 168, "Q": 77}
    d = profile.distinct_counts(df).first()
    assert d["n_distinct"] == 3 and d["has_null"]


def test_roles_thresholds_are_strict(spark):
    rows = [(i % 9, i % 10, f"s{i % 20}", f"t{i % 21}") for i in range(100)]
    df = spark.createDataFrame(rows, "a int, b int, s string, t string")
    roles = {r["column_name"]: r["role"] for r in profile.column_roles(df).collect()}
    assert roles == {"a": "categorical", "b": "numeric", "s": "categorical", "t": "high_cardinality"}


def test_age_bands(spark):
    df = spark.createDataFrame([(21.0,), (22.0,), (50.0,), (None,)], "age double")
    assert [r[0] for r in df.select(age_band(F.col("age"))).collect()] == ["young", "mature", "senior", None]


def test_two_splitters(spark):
    df = spark.createDataFrame([("a  b ",), ("",)], "s string")
    out = df.select(text.word_count(F.col("s")).alias("w"), F.size(text.tokens(F.col("s"))).alias("t")).collect()
    assert [(r["w"], r["t"]) for r in out] == [(4, 2), (1, 0)]


def test_prefix_count_matches_drew(spark):
    df = spark.createDataFrame([("Dr Drew and Dre",), ("doctor",)], "s string")
    assert [r[0] for r in df.select(text.prefix_token_count(F.col("s"), "Dr")).collect()] == [3, 0]


def test_title_pattern(spark):
    df = spark.createDataFrame([("Doe, Dr. Sam",), ("no title",)], "s string")
    assert [r[0] for r in df.select(text.title(F.col("s"))).collect()] == ["Dr", None]


def test_elapsed_calendar_units(spark):
    df = spark.createDataFrame([("2023-12-31 10:00:00",)], "t string")
    ts = dates.parse_timestamp(F.col("t"))
    r = df.select(dates.year_diff(ts, dt.date(2024, 1, 1)).alias("y"),
                  dates.month_diff(ts, dt.date(2024, 1, 1)).alias("m")).first()
    assert (r["y"], r["m"]) == (1, 1)


def test_timestamp_parsing_rejects_impossible_text(spark):
    texts = ["2024-02-29 23:59:59", "2024-03-01", "2023-02-29 10:00:00", "2024-13-01 00:00:00",
             "0000-00-00 00:00:00", "31-12-2023 10:00:00", "", "2024-01-01 24:00:00"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(dates.parse_timestamp(F.col("t"))).collect()]
    assert got[0] == dt.datetime(2024, 2, 29, 23, 59, 59)
    assert got[1] == dt.datetime(2024, 3, 1)
    assert got[2:] == [None] * 6


def test_date_parts(spark):
    df = spark.createDataFrame([("2024-02-10 07:08:09",)], "t string")
    feats = dates.date_features(dates.parse_timestamp(F.col("t")), dt.date(2025, 1, 1))
    r = df.select(*[e.alias(n) for n, e in feats.items()]).first()
    assert (r["day_name"], r["days_in_month"], r["day_of_year"], r["hour"], r["second"]) == ("Saturday", 29, 41, 7, 9)


@pytest.mark.parametrize("x1,n1,x2,n2,z,p", [(136, 204, 206, 687, 9.4597, 0.0), (5, 10, 337, 881, 0.7596, 0.4475)])
def test_proportions_ztest(spark, x1, n1, x2, n2, z, p):
    row = spark.range(1).select(*stats.ztest_columns(F.lit(x1), F.lit(n1), F.lit(x2), F.lit(n2))).first()
    assert round(row[0], 4) == z and round(row[1], 4) == p


def test_ztest_undefined_when_a_group_is_empty(spark):
    row = spark.range(1).select(*stats.ztest_columns(F.lit(0), F.lit(0), F.lit(3), F.lit(5))).first()
    assert row[0] is None and row[1] is None


def test_half_even_rounding(spark):
    df = spark.createDataFrame([(0.125,), (1.015,), (2.675,)], "v double")
    got = [r[0] for r in df.select(round_half_even(F.col("v"), 2)).collect()]
    assert got == [float(np.round(x, 2)) for x in (0.125, 1.015, 2.675)]


def test_missing_reports_and_patterns(spark):
    df = spark.createDataFrame([(1, None, "x"), (2, 2.0, None), (3, None, None)], "a int, b double, c string")
    mc = {r["column_name"]: (r["n_miss"], r["rank"]) for r in gaps.missing_counts(df).collect()}
    assert mc == {"b": (2, 1), "c": (2, 2), "a": (0, 3)}
    pats = {r["pattern"]: r["count"] for r in gaps.nullity_patterns(df).collect()}
    assert pats == {"010": 1, "001": 1, "011": 1}
    assert gaps.missing_overview(df).first()["n_missing_cells"] == 4
