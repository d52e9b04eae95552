"""Exact kNN join, LOF and kNN imputation against brute-force NumPy versions of the same formulas."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from prepframe.operators import lof


def brute_knn(x: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    acc = np.zeros((len(x), len(x)))
    for f in range(x.shape[1]):
        d = x[:, f][:, None] - x[:, f][None, :]
        acc += d * d
    dist = np.sqrt(acc)
    np.fill_diagonal(dist, np.inf)
    order = np.lexsort((np.broadcast_to(ids, dist.shape), dist), axis=-1)[:, :k]
    return order, np.take_along_axis(dist, order, 1)


def brute_lof(x: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    order, nd = brute_knn(x, ids, k)
    kd = nd[:, -1]
    reach = np.maximum(nd, kd[order])
    lrd = 1 / (reach.mean(1) + 1e-10)
    return -(lrd[order] / lrd[:, None]).mean(1)


def test_lof_on_four_points(spark):
    df = spark.createDataFrame([(i + 1, float(v)) for i, v in enumerate([0, 1, 2, 10])], "id long, x double")
    got = {r["id"]: (r["lof_score"], r["label"]) for r in lof.lof_scores(df, "id", ["x"], n_neighbors=2).collect()}
    assert [round(got[i][0], 4) for i in (1, 2, 3, 4)] == [-0.875, -1.3333, -0.875, -4.9583]
    assert [got[i][1] for i in (1, 2, 3, 4)] == [1, 1, 1, -1]


def test_lof_matches_brute_force(spark):
    rng = np.random.default_rng(5)
    pts = np.vstack([rng.normal(size=(400, 2)), rng.normal(loc=8, size=(5, 2)), np.zeros((30, 2))])
    ids = np.arange(1, len(pts) + 1)
    df = spark.createDataFrame(pd.DataFrame({"id": ids, "u": pts[:, 0], "v": pts[:, 1]}))
    got = lof.lof_scores(df, "id", ["u", "v"], n_neighbors=20).toPandas().set_index("id").sort_index()
    exp = brute_lof(pts, ids, 20)
    assert np.allclose(got["lof_score"].to_numpy(), exp, rtol=1e-9, atol=1e-9)
    assert (got["lof_score"] < 0).all()


def test_lof_over_many_cells_keeps_rows_and_not_pairs(spark, monkeypatch):
    rng = np.random.default_rng(8)
    x = np.vstack([np.round(rng.normal(size=(760, 2)), 2), rng.normal(loc=30, size=(40, 2))])
    ids = rng.permutation(800)
    df = spark.createDataFrame([(int(i), *map(float, r)) for i, r in zip(ids, x)], "id long, a double, b double")
    written, write = {}, lof.materialize

    def counted(table, label):
        out = write(table, label)
        written[label] = out.count()
        return out

    monkeypatch.setattr(lof, "materialize", counted)
    monkeypatch.setattr(lof, "CELL_ROWS", 128, raising=False)
    got = lof.lof_scores(df, "id", ["a", "b"], n_neighbors=20).toPandas().set_index("id").loc[ids]
    np.testing.assert_allclose(got["lof_score"].to_numpy(), brute_lof(x, ids, 20), rtol=1e-9)
    assert max(written.values()) < 3 * 800     # 20 neighbours each would be 16,000


def test_lof_when_a_third_of_the_rows_are_one_point(spark):
    rng = np.random.default_rng(6)
    x = np.round(rng.normal(size=(450, 2)), 1)
    x[rng.permutation(450)[:150]] = [0.3, -0.2]
    ids = rng.permutation(450)
    df = spark.createDataFrame([(int(i), *map(float, r)) for i, r in zip(ids, x)], "id long, a double, b double")
    got = lof.lof_scores(df, "id", ["a", "b"], n_neighbors=12).toPandas().set_index("id").loc[ids]
    want = brute_lof(x, ids, 12)
    np.testing.assert_allclose(got["lof_score"].to_numpy(), want, rtol=1e-9)
    edges = lof.knn_join(df.dropDuplicates(["a", "b"]), df, 12, ["a", "b"], "id")
    assert edges.groupBy("nid").count().agg(F.max("count")).first()[0] < 150


def test_lof_skips_incomplete_rows_and_tiny_tables(spark):
    df = spark.createDataFrame([(1, 1.0), (2, None), (3, 2.0), (4, 4.0)], "id long, x double")
    got = lof.lof_scores(df, "id", ["x"]).collect()
    assert sorted(r["id"] for r in got) == [1, 3, 4]
    one = spark.createDataFrame([(1, 1.0)], "id long, x double")
    assert lof.lof_scores(one, "id", ["x"]).first()["lof_score"] is None


def brute_nan_knn_fill(x: np.ndarray, target: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Mean target of the k nearest donors by nan-Euclidean distance; the donors' mean with no shared feature."""
    m = x.shape[1]
    rec, don = np.isnan(target), ~np.isnan(target)
    d, dids = x[don], ids[don]
    out = target.copy()
    fills = []
    for q in np.array_split(x[rec], max(1, rec.sum() // 500)):
        acc = np.zeros((len(q), len(d)))
        sh = np.zeros_like(acc)
        for f in range(m):
            diff = q[:, f][:, None] - d[:, f][None, :]
            ok = ~np.isnan(diff)
            acc += np.where(ok, diff * diff, 0)
            sh += ok
        with np.errstate(divide="ignore", invalid="ignore"):
            dist = np.sqrt(m / sh * acc)
        dist[sh == 0] = np.inf
        order = np.lexsort((np.broadcast_to(dids, dist.shape), dist), axis=-1)[:, :k]
        fill = target[don][order].mean(1)
        fill[~np.isfinite(np.take_along_axis(dist, order, 1)).any(1)] = target[don].mean()
        fills.append(fill)
    out[rec] = np.concatenate(fills) if fills else []
    return out


def test_loan_ext_source_imputation_matches_brute_force(spark, odd_dir):
    from prepframe.plans import loans
    from prepframe.sources.tables import loan_applications

    got = loans.ext_source_knn_imputation(spark, odd_dir).toPandas().set_index(loans.ID).sort_index()
    src = loan_applications(spark, odd_dir).toPandas().set_index(loans.ID).sort_index()
    assert got.index.equals(src.index)
    src["days_employed"] = src["days_employed"].where(src["days_employed"] != loans.DAYS_EMPLOYED_PLACEHOLDER)
    feats = loans.EXT_SOURCE_FEATURES + loans.EXT_SOURCES
    x = src[feats].astype("float64")
    lo, hi = x.min(), x.max()
    scaled = (x - lo) / (hi - lo)
    ids = src.index.to_numpy()
    for c in loans.EXT_SOURCES:
        others = loans.EXT_SOURCE_FEATURES + [s for s in loans.EXT_SOURCES if s != c]
        target = src[c].astype("float64").to_numpy()
        exp = brute_nan_knn_fill(scaled[others].to_numpy(), target, ids, 5)
        assert np.allclose(got[f"{c}_knn"].to_numpy(), exp), c
        assert np.array_equal(got[c].to_numpy(), target, equal_nan=True)
