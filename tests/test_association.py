"""Stored preparations, and the strength of features and gaps, on small rows with known results."""

from __future__ import annotations

import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from prepframe.operators import association, prepare, profile
from prepframe.plans import loans


def _iv(bins, target):
    ones, zeros = Counter(b for b, t in zip(bins, target) if t), Counter(b for b, t in zip(bins, target) if not t)
    k = len(set(bins))
    shares = [((ones[b] + 0.5) / (sum(ones.values()) + 0.5 * k), (zeros[b] + 0.5) / (sum(zeros.values()) + 0.5 * k)) for b in set(bins)]
    return k, sum((p - q) * math.log(p / q) for p, q in shares)


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(2)
    number = np.where(rng.random(400) < 0.2, np.nan, rng.integers(0, 60, 400) / 2.0)
    kind = np.where(np.isnan(number), "none", rng.choice(["a", "A", "b "], 400))
    return [(i, int(t), float(n), str(k) if k != "b " or i % 3 else None, 1)
            for i, (t, n, k) in enumerate(zip(rng.random(400) < 0.3, number, kind))]


def test_information_values_equal_plain_counting(spark, rows):
    df = spark.createDataFrame(rows, "id long, target int, number double, kind string, same int")
    got = {r["feature"]: r for r in association.information_values(df, "target", exclude=("id",)).collect()}
    target, number = [r[1] for r in rows], np.array([r[2] for r in rows])
    quartiles = np.quantile(number[~np.isnan(number)], [0.25, 0.5, 0.75])
    bins = {"number": [None if np.isnan(v) else int((quartiles < v).sum()) for v in number], "kind": [r[3] for r in rows], "same": [1] * 400}
    assert set(got) == set(bins)
    for name, b in bins.items():
        assert (got[name]["n_bins"], got[name]["iv"]) == pytest.approx(_iv(b, target))
    assert got["number"]["role"] == "numeric" and got["kind"]["role"] == "categorical" and got["same"]["iv"] == 0
    assert association.information_values(df.limit(0), "target").count() == 0


def test_bins_are_counted_without_a_row_for_each_cell(spark, rows, capsys):
    df = spark.createDataFrame(rows, "id long, target int, number double, kind string, same int")
    association.information_values(df, "target", exclude=("id",)).explain()
    assert "Generate" not in capsys.readouterr().out


def test_few_values_are_counted_exactly_up_to_the_limit(spark):
    values = [(i % 4, i % 5, (0.0, -0.0, math.nan, 1.5)[i % 4], None) for i in range(100)]
    df = spark.createDataFrame(values, "a int, b int, c double, d string").repartition(3)
    assert profile.small_distinct_counts(df, limit=5) == {"a": 4, "b": None, "c": 2, "d": 0}


def test_gap_causes_of_known_rows(spark, rows):
    df = spark.createDataFrame(rows, "id long, target int, number double, kind string, same int")
    got = {(r["gap_column"], r["other_column"]): r for r in association.gap_causes(df, exclude=("id",)).collect()}
    assert set(got) == {(g, o) for g in ("number", "kind") for o in ("target", "number", "kind", "same") if g != o}
    assert got["number", "kind"]["cramers_v"] == 1.0 and got["number", "same"]["cramers_v"] == 0.0
    gap = np.isnan([r[2] for r in rows])
    table = np.array([[np.sum(gap & (np.array([r[1] for r in rows]) == t)), np.sum(~gap & (np.array([r[1] for r in rows]) == t))] for t in (0, 1)])
    expected = np.outer(table.sum(axis=1), table.sum(axis=0)) / 400
    assert got["number", "target"]["cramers_v"] == pytest.approx(math.sqrt(((table - expected) ** 2 / expected).sum() / 400))


def test_preparation_learns_from_its_rows_only_and_can_be_stored(spark):
    train = spark.createDataFrame([(float(v), "a" if v % 3 else "b") for v in range(1, 11)] + [(1000.0, "rare"), (None, None), (math.nan, "a")], "v double, t string")
    fitted = prepare.fit_preparation(train, ["v"], ["t"], rare_perc=0.1)
    again = prepare.Preparation.from_json(fitted.to_json())
    q1, q3 = np.quantile([*range(1, 11), 1000], [0.25, 0.75])
    up = q3 + 1.5 * (q3 - q1)
    other = spark.createDataFrame([(1.0, "a"), (5000.0, "new"), (-9.0, None), (math.nan, "b")], "v double, t string")
    got = [tuple(r) for r in again.transform(other).collect()]
    low = max(q1 - 1.5 * (q3 - q1), -9.0)
    assert [g[1] for g in got] == ["a", "Rare", None, "b"]
    assert [g[0] for g in got] == [0.0, 1.0, pytest.approx((low - 1) / (up - 1)), None]


def test_test_rows_never_change_training_rows(spark, odd_dir, tmp_path):
    before = loans.train_test_tables(spark, odd_dir).where("part = 'train'")
    raw = spark.read.parquet(f"{odd_dir}/loan_applications.parquet")
    is_test = F.col("sk_id_curr") % 4 == 0
    raw.withColumn("amt_credit", F.when(is_test, 1e9).otherwise(F.col("amt_credit"))).withColumn(
        "code_gender", F.when(is_test, "new").otherwise(F.col("code_gender"))).write.parquet(f"{tmp_path}/loan_applications.parquet")
    after = loans.train_test_tables(spark, str(tmp_path))
    assert before.count() > 0 and before.exceptAll(after.where("part = 'train'")).count() == 0
    assert {r[0] for r in after.where("part = 'test'").select("code_gender").distinct().collect()} == {"Rare"}
