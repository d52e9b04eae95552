"""Exact quantiles of columns and of groups against NumPy's linear interpolation."""

from __future__ import annotations

import numpy as np
import pandas as pd
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from prepframe.operators.quantiles import exact_quantiles, quantiles_by_group

PROBS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]


def test_columns_with_heavy_duplicates(spark):
    rng = np.random.default_rng(1)
    vals = np.concatenate([rng.normal(size=20000), np.full(8000, 3.0), rng.integers(0, 50, 12000).astype(float)])
    pdf = pd.DataFrame({"a": vals, "b": np.where(rng.random(len(vals)) < 0.3, np.nan, vals * 2)})
    df = spark.createDataFrame(pdf).repartition(6)
    qs, counts, _ = exact_quantiles(df, ["a", "b"], PROBS)
    for c in ("a", "b"):
        x = pdf[c].dropna().to_numpy()
        assert counts[c] == len(x)
        assert np.allclose(qs[c], np.quantile(x, PROBS), rtol=0, atol=1e-12)


def test_groups_of_very_different_size(spark):
    rng = np.random.default_rng(4)
    group = np.where(rng.random(9000) < 0.6, "large", rng.integers(0, 40, 9000).astype(str))
    pdf = pd.DataFrame({"g": group, "v": rng.integers(-30, 900, 9000) / 4.0, "w": np.where(group == "3", np.nan, rng.normal(size=9000))})
    df = spark.createDataFrame(pdf).withColumn("g", F.when(F.col("g") != "7", F.col("g"))).repartition(5)
    pdf["g"] = pdf["g"].where(pdf["g"] != "7", None)
    got = {(r["g"], r["name"]): (r["n"], r["quantiles"]) for r in quantiles_by_group(df, ["g"], {"v": F.col("v"), "w": F.col("w")}, PROBS).collect()}
    assert len(got) == 2 * 41 - 1  # group 3 has no value in w
    for (g, name), (n, values) in got.items():
        x = pdf.loc[pdf["g"].isna() if g is None else pdf["g"] == g, name].dropna()
        assert n == len(x) and np.allclose(values, np.quantile(x, PROBS), rtol=0, atol=1e-12)


def test_all_null_column(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    qs, counts, _ = exact_quantiles(df, ["v"], [0.5])
    assert qs["v"] == [None] and counts["v"] == 0


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.integers(min_value=-50, max_value=50), min_size=1, max_size=60))
def test_random_small_columns(spark, values):
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    qs, _, _ = exact_quantiles(df, ["v"], PROBS)
    assert np.allclose(qs["v"], np.quantile(np.array(values, float), PROBS))
