"""Near-duplicate vectors by cosine, compared tile by tile in the order of principal components.

Vectors are turned so that the directions in which they differ most come first. For two tiles of vectors the products of
the leading dimensions are summed first. What the other dimensions can still add is at most the product of the lengths of
the two remainders (their suffix norms); rows and columns where no pair can reach the threshold any more are dropped, and
the tile is left when none is.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, functions as F

from prepframe.llm.components import connected_components, smallest_in_class, tiled, unite
from prepframe.session import materialize

THRESHOLD = 0.93
TILE = 1024
SAMPLE = 5000
_STEPS = 4
_SLACK = 1e-9


def principal_directions(vectors: np.ndarray) -> np.ndarray:
    """Orthogonal directions of unit vectors, those with the largest spread first."""
    values, directions = np.linalg.eigh(vectors.T @ vectors)
    return directions[:, np.argsort(-values)]


def close_pairs(a: np.ndarray, b: np.ndarray, turned_a: np.ndarray, turned_b: np.ndarray, threshold: float) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all pairs of unit vectors from ``a`` and ``b`` with a product of at least ``threshold``."""
    rows, columns = np.arange(len(a)), np.arange(len(b))
    cuts = np.linspace(0, a.shape[1], _STEPS + 1).astype(int)
    total = np.zeros((len(a), len(b)))
    for begin, end in zip(cuts, cuts[1:]):
        total += turned_a[rows, begin:end] @ turned_b[columns, begin:end].T
        rest_a, rest_b = (np.sqrt((t[at, end:] ** 2).sum(axis=1)) for t, at in ((turned_a, rows), (turned_b, columns)))
        possible = total + rest_a[:, None] * rest_b >= threshold - _SLACK
        keep_rows, keep_columns = possible.any(axis=1), possible.any(axis=0)
        if not keep_rows.any():
            return rows[:0], columns[:0]
        if keep_rows.mean() < 0.8 or keep_columns.mean() < 0.8:
            total = total[np.ix_(keep_rows, keep_columns)]
            rows, columns = rows[keep_rows], columns[keep_columns]
    i, j = np.nonzero(total >= threshold - _SLACK)
    sure = total[i, j] >= threshold + _SLACK
    i, j = rows[i], columns[j]
    sure[~sure] = (a[i[~sure]] * b[j[~sure]]).sum(axis=1) >= threshold
    return i[sure], j[sure]


def similar_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label",
                    threshold: float = THRESHOLD) -> DataFrame:
    """Direct links and the component of each vector, among vectors of equal label with a cosine of at least ``threshold``.

    Returns ``id_col``, ``n_links`` (other vectors linked directly), ``component_id`` (the smallest id reachable over links,
    the own one included) and ``kept`` (whether that is the own id), one row per row of ``vectors``. Vectors without a label
    and vectors that are null, zero or hold a null or non-finite number are linked with nothing, and so are vectors of
    different lengths. Equal vectors are compared once. ``SAMPLE`` vectors at most give the order of dimensions.
    """
    spark = vectors.sparkSession
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector"), F.col(label_col).alias("label"))
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    usable = (F.col("label").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))
    classes = materialize(rows.filter(usable).groupBy("label", "vector").agg(F.min("id").alias("rep"), F.count("*").alias("copies"))
                          .filter("rep is not null").withColumn("width", F.size("vector")), "vectors")
    sample = classes.orderBy(F.xxhash64("rep")).limit(SAMPLE).select("vector").toPandas()["vector"]
    turns = {}
    for width in sample.map(len).unique():
        some = np.stack([v for v in sample if len(v) == width])
        some = some / np.abs(some).max(axis=1, keepdims=True)
        turns[width] = principal_directions(some / np.linalg.norm(some, axis=1, keepdims=True))

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        unit = np.stack(group["vector"]).astype(float)
        unit /= np.abs(unit).max(axis=1, keepdims=True)
        unit /= np.linalg.norm(unit, axis=1, keepdims=True)
        turn = turns.get(unit.shape[1])
        turned = unit if turn is None else unit @ turn
        rep, copies, own = (group[c].to_numpy() for c in ("rep", "copies", "own"))
        if group["low"].iloc[0] == group["high"].iloc[0]:
            i, j = close_pairs(unit, unit, turned, turned, threshold)
            i, j = i[i < j], j[i < j]
        else:
            a, b = (np.flatnonzero(own == group[side].iloc[0]) for side in ("low", "high"))
            i, j = close_pairs(unit[a], unit[b], turned[a], turned[b], threshold) if len(a) and len(b) else (a[:0], b[:0])
            i, j = a[i], b[j]
        links = np.bincount(i, copies[j], len(rep)) + np.bincount(j, copies[i], len(rep))
        least = smallest_in_class(unite(np.arange(len(rep)), i, j), rep)
        return pd.DataFrame({"rep": rep, "links": links.astype(np.int64), "least": least})[links > 0]

    found = materialize(tiled(classes, ["label", "width"], "rep", TILE).groupBy("label", "width", "low", "high")
                        .applyInPandas(compare, "rep long, links long, least long"), "vector_links")
    components = connected_components(found.select(F.col("rep").alias("a"), F.col("least").alias("b"))).withColumnRenamed("id", "rep")
    named = (classes.join(found.groupBy("rep").agg(F.sum("links").alias("links")), "rep", "left").join(components, "rep", "left")
             .select("label", "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"), F.coalesce("component", "rep").alias("component_id")))
    return (rows.join(named, ["label", "vector"], "left")
            .select(F.col("id").alias(id_col), F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"), F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col) == F.col("component_id")))
