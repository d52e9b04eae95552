"""Exact quantiles by linear interpolation, for whole tables and per group, without gathering a column.

The quantile at probability p over n sorted non-null values v[0..n-1] sits at position (n - 1) p; with f = floor and
g = ceil of that position the result is v[f] + (v[g] - v[f]) (pos - f). Spark's ``percentile`` is exact but merges all
different values of a group in one task, which does not survive a large column with many values. Here no task sees more
than its share:

1. Equal values are counted, before and after one shuffle.
2. The counted values are range-partitioned in order, so that each range of a column (and group) lies in one partition.
3. Adding up the sizes of the ranges tells in which of them the wanted ranks fall; only these ranges are walked through.

Groups may have any size: one with most of the rows is spread over many ranges.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepframe.functions.columns import col
from prepframe.session import materialize


def _value(c: Column) -> Column:
    number = c.cast("double")
    return F.when(~F.isnan(number), number + F.lit(0.0))  # -0.0 and 0.0 are one value


def quantiles_by_group(df: DataFrame, by: list[str], values: dict[str, Column], probs: list[float]) -> DataFrame:
    """A row per group and name in ``values``: the columns ``by``, ``name``, ``n`` and ``quantiles``.

    ``n`` counts the non-null values, NaN being null; ``quantiles`` has one number per probability, in their order. Groups
    without any value have no row. Null is a group of its own.
    """
    for p in probs:
        if not 0.0 <= p <= 1.0:
            raise ValueError(f"probability {p} outside [0, 1]")
    keys = [f"key_{i}" for i in range(len(by))] + ["c"]
    cells = F.filter(F.array(*[F.struct(F.lit(i).alias("c"), _value(v).alias("v")) for i, v in enumerate(values.values())]), lambda e: e["v"].isNotNull())
    rows = df.select(*[col(b).alias(k) for b, k in zip(by, keys)], F.explode(cells).alias("e")).select(*keys[:-1], "e.c", "e.v")
    counted = rows.groupBy(*keys, "v").agg(F.count("*").alias("m")).repartitionByRange(*keys, "v")
    ranges = materialize(counted.withColumn("part", F.spark_partition_id()), "quantile_values")

    sizes = ranges.groupBy(*keys, "part").agg(F.sum("m").alias("size"))
    group = Window.partitionBy(*keys)
    places = [(F.col("n") - 1) * F.lit(float(p)) for p in probs]
    ranks = F.array_distinct(F.array(*[r for p in places for r in (F.floor(p), F.ceil(p))]))
    between = lambda low, high: lambda r: (r >= F.col(low)) & (r < F.col(high))
    wanted = (sizes.withColumn("high", F.sum("size").over(group.orderBy("part"))).withColumn("n", F.sum("size").over(group))
              .withColumn("low", F.col("high") - F.col("size"))
              .withColumn("ranks", F.filter(ranks, between("low", "high"))).where(F.size("ranks") > 0)
              .select(*[F.col(k).alias(f"w_{k}") for k in keys], F.col("part").alias("w_part"), "low", "n", "ranks"))
    same = reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"w_{k}")) for k in keys], F.col("part") == F.col("w_part"))
    upto = F.col("low") + F.sum("m").over(Window.partitionBy(*keys, "part").orderBy("v"))
    found = (ranges.join(wanted, same).withColumn("upto", upto).withColumn("from", F.col("upto") - F.col("m"))
             .select(*keys, "n", "v", F.explode(F.filter("ranks", between("from", "upto"))).alias("rank"))
             .groupBy(*keys, "n").agg(F.map_from_entries(F.collect_list(F.struct("rank", "v"))).alias("at")))

    def interpolated(p: Column) -> Column:
        low, high = F.col("at")[F.floor(p)], F.col("at")[F.ceil(p)]
        return F.when(F.floor(p) == F.ceil(p), low).otherwise(low + (high - low) * (p - F.floor(p)))

    names = F.array(*[F.lit(name) for name in values])
    return found.select(*[F.col(k).alias(b) for b, k in zip(by, keys)], F.get(names, F.col("c")).alias("name"), "n",
                        F.array(*[interpolated(p) for p in places]).alias("quantiles"))


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    extra_aggs: list[Column] | None = None) -> tuple[dict[str, list[float | None]], dict[str, int], dict | None]:
    """Exact interpolated quantiles of each column at each probability, for later steps to use.

    Returns ``(quantiles, counts, extras)``: quantiles maps a column to one value
    per probability (None when the column has no values), counts maps it to its
    non-null count, and extras maps the names of ``extra_aggs`` to their values.
    """
    found = {}
    if columns:
        found = {r["name"]: r for r in quantiles_by_group(df, [], {c: col(c) for c in columns}, probs).collect()}
    extras = df.agg(*extra_aggs).first().asDict() if extra_aggs else None
    quantiles = {c: list(found[c]["quantiles"]) if c in found else [None] * len(probs) for c in columns}
    return quantiles, {c: found[c]["n"] if c in found else 0 for c in columns}, extras
