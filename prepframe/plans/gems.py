"""Jobs over the gem measurements: numeric selection, IQR outliers, price histogram and LOF cleaning."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepframe.functions.columns import col, numeric_columns
from prepframe.operators import components, impute, lof, missing, outliers, profile, scale
from prepframe.plans.common import write_params, write_table
from prepframe.session import materialize
from prepframe.sources.tables import gems

ID = "gem_id"
# The seven measurements that LOF and the outlier counts use, in table order.
MEASUREMENTS = ["carat", "depth", "table_pct", "price", "x", "y", "z"]
MEASUREMENTS_WITH_GAPS = ["depth", "table_pct", "x", "y", "z"]
SCORE_CURVE_LENGTH = 51
CUT_RANK = 3


def numeric_table(spark: SparkSession, data_dir: str) -> DataFrame:
    df = gems(spark, data_dir)
    return df.select(*[col(c) for c in numeric_columns(df)])


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR outliers per measurement, over the rows where all seven are present."""
    df = missing.complete_rows(gems(spark, data_dir), MEASUREMENTS)
    return outliers.outlier_counts(df, outliers.fit_fences(df, MEASUREMENTS))


def price_histogram(spark: SparkSession, data_dir: str, bins: int = 20) -> DataFrame:
    return profile.histogram(gems(spark, data_dir), "price", bins)


def measurement_knn_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the gems with each missing measurement filled by the mean of the five nearest gems that have it.

    Distances are nan-Euclidean on all seven measurements, each scaled to [0, 1].
    """
    df = gems(spark, data_dir)
    scaler = scale.fit_minmax(df, MEASUREMENTS)
    filled = impute.knn_impute_all(df, ID, MEASUREMENTS_WITH_GAPS, {c: scaler.scale_column(c) for c in MEASUREMENTS}, k=5)
    return write_table(filled, "gems_completed")


def scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOF score and label of every complete gem, on the unscaled measurements."""
    return lof.lof_scores(gems(spark, data_dir), ID, MEASUREMENTS, n_neighbors=20)


def lof_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return scores(spark, data_dir)


def lof_scaled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """LOF score and label of every complete gem on min-max scaled measurements.

    On the raw measurements price (hundreds to thousands) outweighs carat and the
    sizes in millimetres, so the neighbours are mostly the gems of similar price.
    Scaling each measurement to [0, 1] over the complete rows gives every one the
    same weight in the distance.
    """
    complete = missing.complete_rows(gems(spark, data_dir), MEASUREMENTS)
    scaled = scale.fit_minmax(complete, MEASUREMENTS).transform(complete)
    return lof.lof_scores(scaled, ID, MEASUREMENTS, n_neighbors=20)


def lof_score_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return lof.lowest_scores(scores(spark, data_dir), ID, SCORE_CURVE_LENGTH)


def _scored_gems(spark: SparkSession, data_dir: str) -> tuple[DataFrame, float | None]:
    s = materialize(scores(spark, data_dir), "gem_lof_scores")
    th = lof.threshold_at_rank(s, ID, CUT_RANK)
    table = gems(spark, data_dir).join(s.select(ID, "lof_score"), ID)
    return table, th


def lof_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Complete gems scoring strictly below the score at zero-based rank 3 (at most 3 rows)."""
    table, th = _scored_gems(spark, data_dir)
    if th is None:
        return table.where(F.lit(False))
    return table.where(F.col("lof_score") < F.lit(th))


def lof_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop incomplete gems and those scoring below the rank-3 threshold; write the cleaned table."""
    table, th = _scored_gems(spark, data_dir)
    kept = table if th is None else table.where(F.col("lof_score") >= F.lit(th))
    return write_table(kept, "gems_lof_cleaned")


def principal_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place every complete gem on the two directions in which the standardised measurements vary most."""
    df = missing.complete_rows(gems(spark, data_dir), MEASUREMENTS)
    found = components.fit_components(df, MEASUREMENTS, 2)
    write_params(spark, "gem_components", found.to_dict())
    return df.select(ID, *[c.alias(f"pc{i + 1}") for i, c in enumerate(found.scores())])
