"""Target rates, sparse indicators and principal components against direct computation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from prepframe.operators import components, encode
from prepframe.plans import passengers


def test_target_rates_leave_out_the_own_fold(spark):
    rng = np.random.default_rng(3)
    rows = [(i, i % 5, int(rng.random() < 0.4), [None, "a", "A", "b"][rng.integers(4)] if i else "once", "x") for i in range(200)]
    df = spark.createDataFrame(rows, "id long, fold int, target int, kind string, same string")
    encoder = encode.fit_target_encoder(df, ["kind", "same"], "target", "fold")
    for r in encoder.transform(df, "fold").collect():
        others = [o for o in rows if o[1] != r["fold"]]
        alike = [o[2] for o in others if o[3] == rows[r["id"]][3]] or [o[2] for o in others]
        assert (r["kind"], r["same"]) == pytest.approx((np.mean(alike), np.mean([o[2] for o in others])))
    one_fold = df.where("fold = 0")
    assert {r["kind"] for r in encode.fit_target_encoder(one_fold, ["kind"], "target", "fold").transform(one_fold, "fold").collect()} == {None}


def test_fifty_thousand_levels_encode_and_decode(spark):
    df = spark.range(50_000).select("id", F.when(F.col("id") % 7 != 0, F.concat(F.lit("t"), "id")).alias("ticket"), F.lit("c").alias("cabin"))
    sources = [F.array("ticket"), F.array("cabin", "cabin")]
    table = encode.fit_indicators(df, sources)
    encoded = table.transform(df, "id", sources)
    assert encoded.count() == 50_000 and encoded.where(F.array_contains("indices", F.lit(table.levels.count() - 1))).count() == 50_000
    back = table.inverse_transform(encoded, "id").where("source = 0").select("id", F.col("level").alias("ticket"))
    assert back.exceptAll(df.where("ticket is not null").select("id", "ticket")).count() == 0 and back.count() == df.where("ticket is not null").count()


def test_cabins_and_tickets_are_numbered_in_order(spark, tmp_path):
    rows = [(1, "B 2", "C85  C9"), (2, "a", None), (3, None, None), (4, "B 2", " C9 B 2")]
    spark.createDataFrame(rows, "passenger_id long, ticket string, cabin string").write.parquet(f"{tmp_path}/passengers.parquet")
    got = {r["passenger_id"]: r["indices"] for r in passengers.cabin_ticket_vectors(spark, str(tmp_path)).collect()}
    assert got == {1: [0, 4, 5], 2: [1], 3: [], 4: [0, 2, 3, 5]}


def test_components_of_correlated_columns(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(300, 3)) @ np.array([[1, 2, 0], [0, 1, 0.2], [0, 0, 3]])
    df = spark.createDataFrame([(*map(float, r), 4.0) for r in x], "a double, b double, c double, same double")
    found = components.fit_components(df, ["a", "b", "c", "same"], 2)
    got = np.array(df.select(*found.scores()).collect())
    z = (x - x.mean(axis=0)) / x.std(axis=0)
    values = np.sort(np.linalg.eigvalsh(np.cov(z.T, bias=True)))[::-1]
    np.testing.assert_allclose(got.mean(axis=0), 0, atol=1e-9)
    np.testing.assert_allclose(np.cov(got.T, bias=True), np.diag(values[:2]), atol=1e-9)
    assert all(max(d, key=abs) > 0 for d in found.directions)
