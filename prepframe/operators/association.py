"""How strongly columns go together with a 0/1 outcome: a target, or the gaps of another column.

Every column is cut into bins: numbers with many values at their quartiles, all others by value, missing values in a bin of
their own. One aggregation counts the rows and outcomes of all bins of all columns; everything else is worked out from
these counts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepframe.functions.columns import clean_nan, col, field_type, is_float_type
from prepframe.operators.profile import NUMERIC, Roles, fit_roles
from prepframe.operators.quantiles import exact_quantiles


def _bin_counts(df: DataFrame, columns: list[str], roles: Roles, outcomes: list[Column]) -> DataFrame:
    """Per column (``c`` is its number) and bin: rows ``n`` and, per outcome, the rows where it is true (``hits``).

    Bins are text, null for missing values. Each batch of rows is counted by itself first, so only a few rows for each bin
    are grouped.
    """
    quartiles, _, _ = exact_quantiles(df, [c for c in columns if roles.info[c][2] == NUMERIC], [0.25, 0.5, 0.75])
    edges = [[q for q in quartiles[c] if q is not None] if c in quartiles else None for c in columns]
    flags = [f"o{i}" for i in range(len(outcomes))]

    def value(c: str) -> Column:
        if c in quartiles:
            return col(c).cast("double")
        return (col(c) + F.lit(0.0) if is_float_type(field_type(df, c)) else col(c)).cast("string")  # -0.0 and 0.0 are one value

    def coded(values: pa.Array, cuts: list[float] | None) -> tuple[np.ndarray, pa.Array]:
        """The number of each row's bin, and the bins."""
        if cuts is None:
            bins = values.dictionary_encode(null_encoding="encode")
            return bins.indices.to_numpy(), bins.dictionary.cast(pa.string())
        numbers = values.to_numpy(zero_copy_only=False).astype(float)
        return np.where(np.isnan(numbers), len(cuts) + 1, np.searchsorted(cuts, numbers)), pa.array([*map(str, range(len(cuts) + 1)), None], pa.string())

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            true = [np.flatnonzero(batch[o].fill_null(False).to_numpy(zero_copy_only=False)) for o in flags]
            for c, cuts in enumerate(edges):
                code, bins = coded(batch[f"v{c}"], cuts)
                count = lambda rows: pa.array(np.bincount(rows, minlength=len(bins)))
                yield pa.RecordBatch.from_arrays([pa.array(np.full(len(bins), c, dtype=np.int32)), bins, count(code), *[count(code[rows]) for rows in true]],
                                                 names=["c", "bin", "n", *flags])

    rows = df.select(*[value(c).alias(f"v{i}") for i, c in enumerate(columns)], *[o.alias(f) for o, f in zip(outcomes, flags)])
    return (rows.mapInArrow(counted, ", ".join(["c int, bin string, n long", *[f"{f} long" for f in flags]])).where("n > 0")
            .groupBy("c", "bin").agg(F.sum("n").alias("n"), F.array(*[F.sum(f) for f in flags]).alias("hits")))


def information_values(df: DataFrame, target: str, exclude: tuple[str, ...] = ()) -> DataFrame:
    """``feature``, ``role``, ``n_bins`` and ``iv``: how well each column separates rows with target 1 from those with 0.

    With a and b the rows of a bin with target 1 and 0, A and B their totals and k bins, p = (a + 0.5) / (A + 0.5 k),
    q = (b + 0.5) / (B + 0.5 k) and iv is the sum of (p - q) ln(p / q). Rows need a target of 0 or 1. A table without rows
    gives no features.
    """
    df = clean_nan(df)
    columns = [c for c in df.columns if c not in (target, *exclude)]
    roles = fit_roles(df.select(*[col(c) for c in columns]), cat_th=10, car_th=20)
    of_feature = Window.partitionBy("c")
    counts = (_bin_counts(df, columns, roles, [col(target) == 1]).withColumn("a", F.col("hits")[0]).withColumn("b", F.col("n") - F.col("a"))
              .withColumn("k", F.count("*").over(of_feature)))
    share = lambda x: (F.col(x) + 0.5) / (F.sum(x).over(of_feature) + 0.5 * F.col("k"))
    terms = counts.withColumn("p", share("a")).withColumn("q", share("b"))
    names, kinds = F.array(*[F.lit(c) for c in columns]), F.array(*[F.lit(roles.info[c][2]) for c in columns])
    iv = F.sum((F.col("p") - F.col("q")) * F.log(F.col("p") / F.col("q")))
    return (terms.groupBy("c", "k").agg(F.greatest(iv, F.lit(0.0)).alias("iv"))
            .select(F.get(names, "c").alias("feature"), F.get(kinds, "c").alias("role"), F.col("k").alias("n_bins"), "iv"))


def gap_causes(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """How the gaps of each partly missing column depend on every other column.

    Returns ``gap_column``, ``other_column``, ``n_bins``, the smallest and largest share of gaps in a bin and ``cramers_v``,
    which is 0 for no connection and 1 where the other column tells every gap. ``exclude`` names columns not to explain gaps by.
    """
    df = clean_nan(df)
    present = df.agg(F.count("*").alias("n"), *[F.count(col(c)).alias(f"p{i}") for i, c in enumerate(df.columns)]).first()
    gaps = [c for i, c in enumerate(df.columns) if 0 < present[f"p{i}"] < present["n"]]
    columns = [c for c in df.columns if c not in exclude]
    schema = "gap_column string, other_column string, n_bins long, min_gap_rate double, max_gap_rate double, cramers_v double"
    if not gaps:
        return df.sparkSession.createDataFrame([], schema)
    roles = fit_roles(df.select(*[col(c) for c in columns]), cat_th=10, car_th=20)
    counts = _bin_counts(df, columns, roles, [col(g).isNull() for g in gaps])
    total = F.create_map(*[x for i, g in enumerate(gaps) for x in (F.lit(i), F.lit(present["n"] - present[f"p{df.columns.index(g)}"]))])
    rows = counts.select("c", "n", F.posexplode("hits").alias("g", "gap")).withColumn("rate", F.col("gap") / F.col("n"))
    overall = total[F.col("g")] / F.lit(present["n"])
    spread = F.sum(F.col("n") * (F.col("rate") - overall) * (F.col("rate") - overall))
    found = rows.groupBy("c", "g").agg(F.count("*").alias("n_bins"), F.min("rate").alias("min_gap_rate"), F.max("rate").alias("max_gap_rate"),
                                       spread.alias("spread"), F.bool_and(F.col("rate").isin(0.0, 1.0)).alias("told"))
    v = F.when(F.col("n_bins") == 1, 0.0).when(F.col("told"), 1.0).otherwise(F.sqrt(F.col("spread") / (F.lit(present["n"]) * overall * (1 - overall))))
    name = lambda names, i: F.get(F.array(*[F.lit(c) for c in names]), i)
    return (found.select(name(gaps, "g").alias("gap_column"), name(columns, "c").alias("other_column"), "n_bins", "min_gap_rate", "max_gap_rate",
                         v.alias("cramers_v")).where("gap_column != other_column"))
