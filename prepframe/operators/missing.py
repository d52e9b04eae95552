"""Missing-value reports, flags and the comparison of a target across gaps.

Counts for every column come from a single aggregate. Reports that depend on
which columns have gaps (flags, target comparison, nullity correlation) first
run that aggregate, then build their plan over the columns it found.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from prepframe.functions.columns import col, missing, round_half_even
from prepframe.operators.correlation import pairwise_correlation


def _stack(rows: list[Column]) -> Column:
    return F.inline(F.array(*rows))


def missing_counts(df: DataFrame) -> DataFrame:
    """Per column: n_miss, n_present and pct_miss, ranked by n_miss descending, ties by name."""
    fields = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(missing(df, c)).alias(f"__m{i}") for i, c in enumerate(fields)]
    rows = [F.struct(F.lit(c).alias("column_name"), F.lit(i).alias("pos"),
                     F.col(f"__m{i}").alias("n_miss"),
                     (F.col("__rows") - F.col(f"__m{i}")).alias("n_present"),
                     F.col("__rows").alias("n_rows"))
            for i, c in enumerate(fields)]
    stacked = df.agg(*aggs).select(_stack(rows))
    # ranked over one row per column
    w = Window.orderBy(F.col("n_miss").desc(), F.col("column_name").asc())
    return (stacked
            .withColumn("pct_miss", F.try_divide(F.col("n_miss") * 100.0, F.col("n_rows")))
            .withColumn("rank", F.row_number().over(w)))


def columns_with_gaps(df: DataFrame) -> list[str]:
    """Names of the columns holding at least one missing value, in table order."""
    rows = missing_counts(df).where(F.col("n_miss") > 0).select("column_name", "pos").collect()
    return [r["column_name"] for r in sorted(rows, key=lambda r: r["pos"])]


def missing_overview(df: DataFrame) -> DataFrame:
    """One row: whether any cell is missing, and how many are."""
    total = None
    for c in df.columns:
        e = F.count_if(missing(df, c))
        total = e if total is None else total + e
    total = total if total is not None else F.lit(0).cast("bigint")
    return df.agg(total.cast("bigint").alias("n_missing_cells")).select(
        (F.col("n_missing_cells") > 0).alias("any_missing"), "n_missing_cells")


def missing_table(df: DataFrame, decimals: int = 2) -> DataFrame:
    """Columns with gaps: n_miss and percent rounded half to even, largest first."""
    counts = missing_counts(df).where(F.col("n_miss") > 0)
    w = Window.orderBy(F.col("n_miss").desc(), F.col("column_name").asc())
    return counts.select(
        "column_name", "n_miss",
        round_half_even(F.col("n_miss") / F.col("n_rows") * 100, decimals).alias("ratio"),
        F.row_number().over(w).alias("rank"))


def missing_columns(df: DataFrame) -> DataFrame:
    """Every column with a flag telling whether it has a gap."""
    return missing_counts(df).orderBy("pos").select("column_name", (F.col("n_miss") > 0).alias("has_gaps"))


def completeness(df: DataFrame) -> DataFrame:
    """Present count and present fraction per column."""
    return missing_counts(df).orderBy("pos").select(
        "column_name", "n_present", F.try_divide(F.col("n_present"), F.col("n_rows")).alias("fraction"))


def any_missing(df: DataFrame, columns: list[str] | None = None) -> Column:
    cols = df.columns if columns is None else columns
    cond = F.lit(False)
    for c in cols:
        cond = cond | missing(df, c)
    return cond


def incomplete_rows(df: DataFrame) -> DataFrame:
    """Rows with at least one missing cell."""
    return df.where(any_missing(df))


def complete_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Rows with no missing cell (in ``columns`` when given)."""
    return df.where(~any_missing(df, columns))


def flag_name(column: str) -> str:
    return f"{column}_NA_FLAG"


def missing_flags(df: DataFrame, columns: list[str]) -> DataFrame:
    """Add ``<column>_NA_FLAG``: 1 where the column is missing, else 0."""
    return df.withColumns({flag_name(c): missing(df, c).cast("int") for c in columns})


def nullity_patterns(df: DataFrame) -> DataFrame:
    """Frequency of each pattern of missing columns (one 0/1 character per column)."""
    pattern = F.concat(*[missing(df, c).cast("int").cast("string") for c in df.columns])
    return (df.groupBy(pattern.alias("pattern")).count()
            .select("pattern", "count",
                    (F.length("pattern") - F.length(F.regexp_replace("pattern", "1", ""))).cast("int")
                    .alias("n_missing_cols")))


def nullity_correlation(df: DataFrame) -> DataFrame:
    """Correlation of the missing indicators of partly missing columns, each pair once."""
    counts = missing_counts(df).where((F.col("n_miss") > 0) & (F.col("n_present") > 0)) \
        .select("column_name", "pos").collect()
    cols = [r["column_name"] for r in sorted(counts, key=lambda r: r["pos"])]
    if len(cols) < 2:
        return df.sparkSession.createDataFrame([], "col_a string, col_b string, corr double")
    flags = df.select(*[missing(df, c).cast("double").alias(c) for c in cols])
    return pairwise_correlation(flags, cols, ordered=False, diagonal=False)


def missing_vs_target(df: DataFrame, target: str, columns: list[str]) -> DataFrame:
    """Per column and missing flag: mean of the target and row count."""
    if not columns:
        return df.sparkSession.createDataFrame(
            [], "column_name string, na_flag int, target_mean double, count bigint")
    pairs = [F.struct(F.lit(c).alias("column_name"), missing(df, c).cast("int").alias("na_flag"),
                      col(target).cast("double").alias("t"))
             for c in columns]
    return (df.select(_stack(pairs))
            .groupBy("column_name", "na_flag")
            .agg(F.avg("t").alias("target_mean"), F.count(F.lit(1)).alias("count")))
