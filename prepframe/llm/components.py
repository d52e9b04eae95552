"""Connected components of links between whole-number ids, inside a task and over the cluster."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, functions as F

from prepframe.llm.tables import write_for_now


def unite(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Merge the classes of the linked positions ``a`` and ``b``.

    ``labels`` holds the smallest position of each position's class and is returned in the same form.
    """
    while True:
        left, right = labels[a], labels[b]
        apart = left != right
        if not apart.any():
            return labels
        a, b, left, right = a[apart], b[apart], left[apart], right[apart]
        labels = labels.copy()
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(further := labels[labels], labels):
            labels = further


def smallest_in_class(labels: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """For each position the smallest id in its class."""
    least = np.full(len(ids), np.iinfo(np.int64).max)
    np.minimum.at(least, labels, ids)
    return least[labels]


def _with_least(links: DataFrame) -> DataFrame:
    """Each link (a, b) with the smallest id among a and all partners of a."""
    least = links.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return links.join(least, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """Components of links given as long columns ``a`` and ``b``: rows (id, component) for every id that
    is not the smallest of its component.

    Alternates two steps until nothing changes: larger partners of an id move to its smallest partner, then
    smaller ones do. Each round is a grouped minimum and a join, so an id with very many links is never
    gathered in one task, and is written to the shared folder. Links of an id to itself and nulls are ignored.
    """
    pair = lambda a, b: links.select(F.col(a).alias("a"), F.col(b).alias("b"))
    state, remove = write_for_now(pair("a", "b").filter("a > b").union(pair("b", "a").filter("a > b")).distinct(), "links")
    measure = lambda d: d.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
    before = measure(state)
    while before[0]:
        both = state.union(state.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _with_least(large)
        moved = (small.filter("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
                 .union(small.select("a", F.col("least").alias("b"))).distinct())
        state, remove_next = write_for_now(moved, "links")
        remove()
        remove = remove_next
        after = measure(state)
        if after == before:
            break
        before = after
    return state.select(F.col("a").alias("id"), F.col("b").alias("component"))


def tiled(rows: DataFrame, keys: list[str], id_col: str, tile: int) -> DataFrame:
    """Repeat rows so that all pairs within a group of equal ``keys`` meet, in groups of bounded size.

    A group of more than ``tile`` rows is dealt into tiles by a hash of ``id_col``, and each two tiles meet
    in one group named by ``low`` and ``high``. ``own`` is the row's tile. Groups of one row are left out.
    """
    counts = rows.groupBy(*keys).agg(F.count("*").alias("n")).filter("n > 1")
    tiles = F.ceil(F.col("n") / tile).cast("int")
    return (rows.join(counts, keys).withColumn("tiles", tiles)
            .withColumn("own", F.pmod(F.xxhash64(id_col), F.col("tiles")).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
            .withColumn("low", F.least("own", "other")).withColumn("high", F.greatest("own", "other"))
            .drop("n", "tiles", "other"))
