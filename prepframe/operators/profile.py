"""Profiling: shape, types, distinct counts, column roles, summaries and frequency tables.

All statistics for all columns are computed in one job per report. Per-column
reports are long tables with one row per column (or per column and level), so a
wide table becomes more rows, not more jobs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepframe.functions.columns import (as_level_text, col, is_string_type, missing,
                                         non_string_columns)
from prepframe.operators.quantiles import exact_quantiles

CATEGORICAL = "categorical"
NUMERIC = "numeric"
HIGH_CARDINALITY = "high_cardinality"


def _stack(rows: list[Column]) -> Column:
    return F.inline(F.array(*rows))


def table_info(df: DataFrame) -> DataFrame:
    """One row per column: position, Spark SQL type name, table rows and non-null count."""
    rows = [F.struct(F.lit(f.name).alias("column_name"),
                     F.lit(i + 1).alias("position"),
                     F.lit(f.dataType.simpleString()).alias("data_type"),
                     F.col("__rows").alias("n_rows"),
                     F.col(f"__nn{i}").alias("non_null"))
            for i, f in enumerate(df.schema.fields)]
    counts = [F.count(F.lit(1)).alias("__rows")]
    counts += [F.count_if(~missing(df, f.name)).alias(f"__nn{i}") for i, f in enumerate(df.schema.fields)]
    return df.agg(*counts).select(_stack(rows))


def distinct_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Distinct non-null values per column, and whether the column holds a missing value.

    Values are unpivoted to entries of their column and aggregated twice. Whole numbers
    are marks in a bit map: 64 neighbouring numbers share an entry, so ids and
    amounts cost a fraction of a row each. Other values are entries of their own.
    Partial aggregation merges entries before the shuffle, so a skewed value costs
    one row per partition.
    """
    columns = list(df.columns) if columns is None else list(columns)
    names = F.array(*[F.lit(c) for c in columns])
    counts = (_value_entries(df, columns).groupBy("pos")
              .agg(F.sum("n_values").alias("n_distinct"),
                   F.max(F.col("n_values") == 0).alias("has_null")))
    return (_per_column(df, columns, counts)
            .select(F.element_at(names, F.col("pos") + 1).alias("column_name"), "pos",
                    F.coalesce("n_distinct", F.lit(0)).alias("n_distinct"),
                    F.coalesce("has_null", F.lit(False)).alias("has_null")))


def _per_column(df: DataFrame, columns: list[str], counts: DataFrame) -> DataFrame:
    """A row for each column position, also where a table without rows gives no counts."""
    positions = df.sparkSession.range(len(columns)).select(F.col("id").cast("int").alias("pos"))
    return positions.join(counts, "pos", "left")


def _value_entries(df: DataFrame, columns: list[str]) -> DataFrame:
    """Entries (pos, text, number, block) with ``n_values``, the number of different values each stands for.

    A whole number n is bit n mod 64 of block n div 64; other numbers are kept as they are, all else as text. A missing
    value is an entry without any of them. Each batch of rows names its values once, so that columns of few values cost
    next to nothing.
    """
    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from pa.concat_tables([_batch_entries(i, c) for i, c in enumerate(batch.columns)]).combine_chunks().to_batches()

    return (df.select(*[_comparable(df, c).alias(f"c{i}") for i, c in enumerate(columns)])
            .mapInArrow(entries, "pos int, text string, number double, block long, bits long")
            .groupBy("pos", "text", "number", "block").agg(F.bit_or("bits").alias("bits"))
            .withColumn("n_values", F.coalesce(F.bit_count("bits"), (F.col("text").isNotNull() | F.col("number").isNotNull()).cast("int"))))


def _comparable(df: DataFrame, name: str) -> Column:
    """The value as a long, a double or text, null where it is missing."""
    kind, c = df.schema[name].dataType, col(name)
    if isinstance(kind, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return c.cast("long")
    if isinstance(kind, (T.FloatType, T.DoubleType)):
        return F.when(~missing(df, name), c.cast("double") + F.lit(0.0))  # -0.0 and 0.0 are one value
    return _distinct_key(df, name)


def _batch_entries(pos: int, column: pa.Array) -> pa.Table:
    """The different values of a batch's column as entries of ``_value_entries``."""
    found = column.unique()
    present = found.drop_null()
    text, number, whole = pa.array([], pa.string()), np.empty(0), np.empty(0, dtype=np.int64)
    if pa.types.is_int64(found.type):
        whole = present.to_numpy(zero_copy_only=False)
    elif pa.types.is_float64(found.type):
        values = present.to_numpy(zero_copy_only=False)
        exact = (np.abs(values) < 2.0 ** 53) & (values == np.floor(values))
        number, whole = values[~exact], values[exact].astype(np.int64)
    else:
        text = present.cast(pa.string())
    whole = np.sort(whole)
    blocks, starts = np.unique(whole >> 6, return_index=True)
    marks = np.left_shift(np.uint64(1), (whole & 63).astype(np.uint64)).view(np.int64)
    bits = np.bitwise_or.reduceat(marks, starts) if len(whole) else marks
    counts = [len(text), len(number), len(blocks), min(found.null_count, 1)]
    place = lambda at, values: pa.concat_arrays([pa.nulls(sum(counts[:at]), values.type), values, pa.nulls(sum(counts[at + 1:]), values.type)])
    return pa.table({"pos": pa.array(np.full(sum(counts), pos, dtype=np.int32)), "text": place(0, text), "number": place(1, pa.array(number)),
                     "block": place(2, pa.array(blocks)), "bits": place(2, pa.array(bits))})


def _distinct_key(df: DataFrame, name: str) -> Column:
    dt = df.schema[name].dataType
    c = col(name)
    if isinstance(dt, (T.FloatType, T.DoubleType)):
        c = c + F.lit(0.0)  # -0.0 and 0.0 are one value
    return c.cast("string")


def approx_distinct_counts(df: DataFrame, columns: list[str] | None = None,
                           rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ distinct counts of every column in one pass.

    Values are unpivoted to (column, value) and aggregated by column, so each
    task keeps one sketch per column and only those sketches are shuffled.
    """
    columns = list(df.columns) if columns is None else list(columns)
    pairs = [F.struct(F.lit(i).alias("pos"),
                      F.when(~missing(df, c), _distinct_key(df, c)).alias("value"))
             for i, c in enumerate(columns)]
    names = F.array(*[F.lit(c) for c in columns])
    counts = df.select(_stack(pairs)).groupBy("pos").agg(F.approx_count_distinct("value", rsd).alias("n_distinct_est"))
    return (_per_column(df, columns, counts)
            .select(F.element_at(names, F.col("pos") + 1).alias("column_name"), "pos",
                    F.coalesce("n_distinct_est", F.lit(0)).alias("n_distinct_est")))


def role_of(data_type: str | Column, n_distinct: Column, cat_th: int = 10, car_th: int = 20) -> Column:
    """Role rule: strings are high-cardinality above car_th values, else categorical;
    other types are categorical below cat_th values, else numeric."""
    is_str = data_type if isinstance(data_type, Column) else F.lit(data_type == "string")
    return (F.when(is_str & (n_distinct > car_th), F.lit(HIGH_CARDINALITY))
            .when(is_str, F.lit(CATEGORICAL))
            .when(n_distinct < cat_th, F.lit(CATEGORICAL))
            .otherwise(F.lit(NUMERIC)))


def column_roles(df: DataFrame, cat_th: int = 10, car_th: int = 20, exclude: tuple[str, ...] = ()) -> DataFrame:
    """One row per column, but for those to ``exclude``: column_name, data_type, n_distinct and role."""
    df = df.drop(*exclude)
    counts = distinct_counts(df)
    types = F.create_map(*[x for f in df.schema.fields
                           for x in (F.lit(f.name), F.lit(f.dataType.simpleString()))])
    strings = F.array(*[F.lit(f.name) for f in df.schema.fields if is_string_type(f.dataType)] or [F.lit(None).cast("string")])
    out = counts.select(
        "column_name", "pos",
        F.element_at(types, F.col("column_name")).alias("data_type"),
        "n_distinct",
        role_of(F.array_contains(strings, F.col("column_name")), F.col("n_distinct"), cat_th, car_th).alias("role"))
    return out.orderBy("pos").drop("pos")


def approx_column_roles(df: DataFrame, cat_th: int = 10, car_th: int = 20, rsd: float = 0.01) -> DataFrame:
    """Column roles from HyperLogLog++ estimates: one pass, for very wide or large tables."""
    est = approx_distinct_counts(df, rsd=rsd)
    strings = F.array(*[F.lit(f.name) for f in df.schema.fields if is_string_type(f.dataType)] or [F.lit(None).cast("string")])
    return est.select("column_name", "pos", "n_distinct_est",
                      role_of(F.array_contains(strings, F.col("column_name")), F.col("n_distinct_est"),
                              cat_th, car_th).alias("role")).orderBy("pos").drop("pos")


# Columns with fewer values than this get an exact count; far above any role threshold.
SMALL_DISTINCT_LIMIT = 200


def small_distinct_counts(df: DataFrame, columns: list[str] | None = None,
                          limit: int = SMALL_DISTINCT_LIMIT) -> dict[str, int | None]:
    """Exact distinct non-null counts for columns with fewer than ``limit`` values, None for the others.

    One pass: each task keeps the different values of a column until they reach ``limit``, which is all a role or
    encoding decision needs.
    """
    columns = list(df.columns) if columns is None else list(columns)
    if not columns:
        return {}

    def first_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: dict[int, pa.Array] = {}
        for batch in batches:
            for i, values in enumerate(batch.columns):
                if i not in seen or len(seen[i]) < limit:
                    found = values.unique().drop_null()
                    seen[i] = (pa.concat_arrays([seen[i], found]).unique() if i in seen else found)[:limit]
        for i, found in seen.items():
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(found), i, dtype=np.int32)), found.cast(pa.string())], names=["pos", "value"])

    counts = (df.select(*[_comparable(df, c).alias(f"c{i}") for i, c in enumerate(columns)])
              .mapInArrow(first_values, "pos int, value string").groupBy("pos").agg(F.count_distinct("value").alias("n")))
    found = {r["pos"]: r["n"] for r in counts.collect()}
    return {c: n if (n := found.get(i, 0)) < limit else None for i, c in enumerate(columns)}


def role_for(data_type: str, n_distinct: int | None, cat_th: int = 10, car_th: int = 20) -> str:
    """The role rule for one column; None means more values than any threshold."""
    big = n_distinct is None
    if data_type == "string":
        return HIGH_CARDINALITY if big or n_distinct > car_th else CATEGORICAL
    return NUMERIC if big or n_distinct >= cat_th else CATEGORICAL


class Roles:
    """Column names by role, fitted once from exact distinct counts."""

    def __init__(self, rows: list, df: DataFrame):
        order = {c: i for i, c in enumerate(df.columns)}
        self.info = {r["column_name"]: (r["data_type"], r["n_distinct"], r["role"]) for r in rows}
        by = lambda role: sorted([c for c, v in self.info.items() if v[2] == role], key=order.get)
        cats = by(CATEGORICAL)
        # strings first, then the numeric-typed categoricals, each in table order
        self.categorical = [c for c in cats if self.info[c][0] == "string"] + \
                           [c for c in cats if self.info[c][0] != "string"]
        self.numeric = by(NUMERIC)
        self.high_cardinality = by(HIGH_CARDINALITY)

    def n_distinct(self, c: str) -> int:
        return self.info[c][1]


def fit_roles(df: DataFrame, cat_th: int = 10, car_th: int = 20, exclude: tuple[str, ...] = ()) -> Roles:
    """Column roles for later steps, from exact counts where they decide the role; ids can be left out by ``exclude``."""
    df = df.drop(*exclude)
    limit = max(SMALL_DISTINCT_LIMIT, 4 * max(cat_th, car_th))
    counts = small_distinct_counts(df, limit=limit)
    rows = []
    for f in df.schema.fields:
        kind = "string" if is_string_type(f.dataType) else f.dataType.simpleString()
        n = counts[f.name]
        rows.append({"column_name": f.name, "data_type": kind, "n_distinct": n,
                     "role": role_for(kind, n, cat_th, car_th)})
    return Roles(rows, df)


def encoding_candidates(df: DataFrame) -> DataFrame:
    """Binary candidates (string, two values) and one-hot candidates (3 to 10 values)."""
    counts = distinct_counts(df)
    strings = F.array(*[F.lit(f.name) for f in df.schema.fields if is_string_type(f.dataType)] or [F.lit(None).cast("string")])
    cand = (F.when(F.array_contains(strings, F.col("column_name")) & (F.col("n_distinct") == 2), F.lit("binary"))
            .when((F.col("n_distinct") >= 3) & (F.col("n_distinct") <= 10), F.lit("one_hot")))
    return (counts.select("column_name", "pos", "n_distinct", cand.alias("candidate"))
            .where(F.col("candidate").isNotNull()).orderBy("pos").drop("pos"))


def describe(df: DataFrame, columns: list[str] | None = None,
             percentiles: tuple[float, ...] = (0.25, 0.5, 0.75)) -> DataFrame:
    """Count, mean, sample std, min, exact percentiles and max; one row per column."""
    columns = non_string_columns(df) if columns is None else list(columns)
    extra = []
    for i, c in enumerate(columns):
        v = col(c).cast("double")
        extra += [F.mean(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                  F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}")]
    qs, counts, ex = exact_quantiles(df, columns, list(percentiles), extra_aggs=extra)
    pnames = [f"p{round(p * 100):02d}" for p in percentiles]
    rows = [(c, counts[c], ex[f"m{i}"], ex[f"s{i}"], ex[f"lo{i}"], *qs[c], ex[f"hi{i}"])
            for i, c in enumerate(columns)]
    schema = ("column_name string, count bigint, mean double, std double, min double, "
              + ", ".join(f"{p} double" for p in pnames) + ", max double")
    return df.sparkSession.createDataFrame(rows, schema)


SUMMARY_PERCENTILES = (0.05, 0.10, 0.20, 0.30, 0.40, 0.50, 0.60, 0.70, 0.80, 0.90, 0.95, 0.99)


def numeric_summary(df: DataFrame, column: str,
                    percentiles: tuple[float, ...] = SUMMARY_PERCENTILES) -> DataFrame:
    """Long table (statistic, value): count, mean, std, min, max and the percentiles."""
    v = col(column).cast("double")
    extra = [F.mean(v).alias("mean"), F.stddev_samp(v).alias("std"),
             F.min(v).alias("min"), F.max(v).alias("max")]
    qs, counts, ex = exact_quantiles(df, [column], list(percentiles), extra_aggs=extra)
    rows = [("count", float(counts[column])), ("mean", ex["mean"]), ("std", ex["std"]),
            ("min", ex["min"]), ("max", ex["max"])]
    rows += [(f"p{round(p * 100):02d}", val) for p, val in zip(percentiles, qs[column])]
    return df.sparkSession.createDataFrame(rows, "statistic string, value double")


def histogram(df: DataFrame, column: str, bins: int = 20) -> DataFrame:
    """Counts in equal-width bins between min and max; left-closed, the last bin holds max.

    Empty bins appear with count 0. A constant column spans value - 0.5 to value + 0.5.
    """
    v = col(column).cast("double")
    stats = df.agg(F.min(v).alias("lo"), F.max(v).alias("hi")).first()
    spark = df.sparkSession
    if stats["lo"] is None:
        return spark.createDataFrame([], "bin int, lower double, upper double, count bigint")
    lo, hi = stats["lo"], stats["hi"]
    if lo == hi:
        lo, hi = lo - 0.5, hi + 0.5
    width = (hi - lo) / bins
    raw = F.floor((v - F.lit(lo)) / F.lit(width)).cast("int")
    # correct floating-point edge cases so lower <= v < upper holds exactly
    lower = F.lit(lo) + raw * F.lit(width)
    b = (F.when(v < lower, raw - 1)
         .when(v >= F.lit(lo) + (raw + 1) * F.lit(width), raw + 1)
         .otherwise(raw))
    b = F.least(F.greatest(b, F.lit(0)), F.lit(bins - 1))
    counts = df.where(v.isNotNull()).groupBy(b.alias("bin")).count()
    all_bins = spark.range(bins).select(F.col("id").cast("int").alias("bin"))
    return (all_bins.join(F.broadcast(counts), "bin", "left")
            .select("bin",
                    (F.lit(lo) + F.col("bin") * F.lit(width)).alias("lower"),
                    (F.lit(lo) + (F.col("bin") + 1) * F.lit(width)).alias("upper"),
                    F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")))


def value_counts(df: DataFrame, column: str) -> DataFrame:
    """Frequency of each non-missing value, ranked by count descending, ties by value."""
    c = col(column)
    counts = df.where(~missing(df, column)).groupBy(c.alias(column)).count()
    # the window runs over the aggregated levels, one row per distinct value
    w = Window.orderBy(F.col("count").desc(), F.col(column).asc())
    return counts.withColumn("rank", F.row_number().over(w))


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """The distinct values of a column, one null row when it has a gap."""
    return df.select(col(column).alias(column)).distinct()


def level_stats(df: DataFrame, columns: list[str], target: str | None = None) -> DataFrame:
    """Per (column, level): count, share of all rows and optional target mean.

    Rows are unpivoted to (column, level) and aggregated once; the null level is
    kept through the aggregate so the denominators include missing values, and
    is dropped afterwards.
    """
    if not columns:
        schema = "column_name string, n_levels bigint, level string, count bigint, ratio double"
        if target:
            schema += ", target_mean double"
        return df.sparkSession.createDataFrame([], schema)
    t = col(target).cast("double") if target else F.lit(None).cast("double")
    pairs = [F.struct(F.lit(c).alias("column_name"),
                      F.when(~missing(df, c), as_level_text(df, c)).alias("level"),
                      t.alias("t"))
             for c in columns]
    grouped = (df.select(_stack(pairs))
               .groupBy("column_name", "level")
               .agg(F.count(F.lit(1)).alias("count"), F.avg("t").alias("target_mean")))
    w = Window.partitionBy("column_name")
    out = (grouped
           .withColumn("rows", F.sum("count").over(w))
           .withColumn("n_levels", F.count("level").over(w))
           .where(F.col("level").isNotNull())
           .select("column_name", "n_levels", "level", "count",
                   (F.col("count") / F.col("rows")).alias("ratio"), "target_mean"))
    return out if target else out.drop("target_mean")


def category_summary(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count and percent of all rows for each non-null level of each column."""
    return (level_stats(df, columns)
            .select("column_name", "level", "count", (F.col("ratio") * 100).alias("percent")))


def rare_analysis(df: DataFrame, target: str, columns: list[str]) -> DataFrame:
    """Per column and level: number of levels, count, share of all rows and target mean."""
    return level_stats(df, columns, target)


def group_target_mean(df: DataFrame, key: str, target: str, drop_null_keys: bool = True) -> DataFrame:
    """Mean of a target and row count per group."""
    src = df.where(col(key).isNotNull()) if drop_null_keys else df
    return src.groupBy(col(key).alias(key)).agg(F.avg(col(target)).alias("target_mean"),
                                                F.count(F.lit(1)).alias("count"))
