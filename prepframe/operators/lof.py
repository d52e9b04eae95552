"""Local Outlier Factor (Breunig et al., SIGMOD 2000) on the lists of the exact kNN join.

With k = min(n_neighbors, n - 1) neighbours per row (itself excluded, distance
ties broken by the smaller id):

* kdist(o) is the distance from o to its k-th neighbour;
* reach(p, o) = max(d(p, o), kdist(o));
* lrd(p) = 1 / (mean reach(p, o) over p's neighbours + 1e-10);
* score(p) = -(mean of lrd(o) / lrd(p) over p's neighbours).

Scores are negative; a score below -1.5 is labelled -1 (outlier), else 1.

Equal rows have equal neighbours and scores, so each different point is searched and scored once.

Most neighbours of a point lie in its own cell of the search. The points of a cell are therefore scored together: one row
for each different row that they name brings its k-th distance, then its density, and NumPy looks them up. What is
shuffled grows with the rows and not with the k times as many pairs.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from prepframe.functions.columns import col
from prepframe.operators.neighbors import knn_join
from prepframe.session import materialize

LOF_EPSILON = 1e-10
OUTLIER_SCORE = -1.5
CELL_ROWS = 16384   # small cells: every point is searched for, and each task takes queries that lie near each other


def _named_rows(lists: pa.Table) -> pa.Table:
    """The different rows that the points of a cell name as neighbours, and the points themselves."""
    near = lists["near"].combine_chunks().flatten()
    ids = np.unique(np.concatenate([near.field("nid").to_numpy(), lists["qid"].to_numpy()]))
    return pa.table({"cell": pa.repeat(lists["cell"][0], len(ids)), "nid": ids})


def _over_neighbours(k: int, measure: Callable[[np.ndarray, np.ndarray, np.ndarray], np.ndarray],
                     finish: Callable[[np.ndarray], np.ndarray]) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """For the points of a cell, ``finish`` of the mean over their neighbours of ``measure``(distance, neighbour's value, own value)."""
    def score(lists: pa.Table, values: pa.Table) -> pa.Table:
        order = np.argsort(values["nid"].to_numpy())
        ids, value = values["nid"].to_numpy()[order], values["value"].to_numpy()[order]
        near = lists["near"].combine_chunks()
        qids, rows = lists["qid"].to_numpy(), near.flatten()
        owner = np.repeat(np.arange(len(qids)), near.value_lengths().to_numpy())
        of = lambda wanted: value[np.searchsorted(ids, wanted)]
        found = measure(rows.field("dist").to_numpy(), of(rows.field("nid").to_numpy()), of(qids)[owner])
        known = ~np.isnan(found)   # a row at an infinite distance from others has no value
        some = np.bincount(owner[known], minlength=len(qids)) > 0
        mean = np.bincount(owner[known], found[known], minlength=len(qids)) / k
        return pa.table({"point": qids[some], "value": finish(mean[some])})
    return score


def lof_scores(df: DataFrame, id_col: str, features: list[str], n_neighbors: int = 20) -> DataFrame:
    """(id, lof_score, label) for every row whose features are all present."""
    points = df.where(" and ".join(f"`{f}` is not null" for f in features)).select(col(id_col), *[col(f) for f in features])
    n = points.count()
    spark = df.sparkSession
    if n < 2:
        return points.select(col(id_col), F.lit(None).cast("double").alias("lof_score"),
                             F.lit(None).cast("int").alias("label"))
    k = min(n_neighbors, n - 1)
    # k + 1 rows of a point are enough: k neighbours for the one that is searched for
    copies = Window.partitionBy(*[col(f) for f in features]).orderBy(col(id_col))
    rows = materialize(points.select(col(id_col).cast("long").alias("id"), *[col(f) for f in features], F.row_number().over(copies).alias("copy"),
                                     F.min(col(id_col).cast("long")).over(copies).alias("point")).where(F.col("copy") <= k + 1), "lof_points")
    searched = rows.where("copy = 1")
    lists = materialize(knn_join(searched, rows, k, features, "id", metric="euclidean", exclude_self=True, block_size=CELL_ROWS, lists=True), "lof_neighbours")
    named = materialize(lists.groupBy("cell").applyInArrow(_named_rows, "cell string, nid long")
                        .join(rows.select(F.col("id").alias("nid"), "point"), "nid"), "lof_named")

    def over_neighbours(values: DataFrame, measure: Callable, finish: Callable) -> DataFrame:
        return (lists.groupBy("cell").cogroup(named.join(values, "point", "left").groupBy("cell"))
                .applyInArrow(_over_neighbours(k, measure, finish), "point long, value double"))

    kdist = lists.where(F.size("near") == k).select(F.col("qid").alias("point"), F.col("near")[k - 1]["dist"].alias("value"))
    density = materialize(over_neighbours(kdist, lambda dist, kdist, own: np.where(np.isnan(kdist), np.nan, np.maximum(dist, kdist)),
                                          lambda reach: 1.0 / (reach + LOF_EPSILON)), "lof_density")
    ratio = over_neighbours(density, lambda dist, density, own: density / own, np.negative)
    scored = searched.join(ratio, "point").select(*[col(f) for f in features], F.col("value").alias("lof_score"))
    return points.join(scored, features).select(col(id_col), "lof_score",
                                                F.when(F.col("lof_score") < OUTLIER_SCORE, F.lit(-1)).otherwise(F.lit(1)).alias("label"))


def lowest_scores(scores: DataFrame, id_col: str, n: int = 51) -> DataFrame:
    """The n lowest scores by rank from 0, ties by id (a top-k, then a window over n rows)."""
    top = scores.orderBy(F.col("lof_score").asc(), col(id_col).asc()).limit(n)
    w = Window.orderBy(F.col("lof_score").asc(), col(id_col).asc())
    return top.select((F.row_number().over(w) - 1).cast("int").alias("rank"), col(id_col), "lof_score")


def threshold_at_rank(scores: DataFrame, id_col: str, rank: int = 3) -> float | None:
    """The score at zero-based ``rank`` in ascending order, None when there are fewer rows."""
    rows = lowest_scores(scores, id_col, rank + 1).collect()
    return rows[rank]["lof_score"] if len(rows) > rank else None
