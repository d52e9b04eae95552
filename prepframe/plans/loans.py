"""Jobs over the loan-application extract.

Every job starts from ``deliver``: one row per application (re-delivered copies
dropped by ``sk_id_curr``) and NaN read as null. Statistics for all columns are
computed together; fitted values (fences, level lists, scaling ranges, code
dictionaries) stay small and are kept with the job's output where a later job
needs them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepframe.functions.columns import clean_nan, col, non_string_columns, string_columns
from prepframe.operators import association, correlation, encode, impute, missing, outliers, prepare, profile, scale
from prepframe.plans.common import write_params, write_table
from prepframe.session import materialize
from prepframe.sources.tables import (LOAN_APPLICATION_SCHEMA, check_schema, drop_copies,
                                      loan_applications, read_table)

ID = "sk_id_curr"
TARGET = "target"
INCOME = "amt_income_total"
MONEY_AMOUNTS = ["amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price"]
# Days-employed value written for every retired applicant: a placeholder, not a duration.
DAYS_EMPLOYED_PLACEHOLDER = 365243
# The three external credit scores, and the applicant measures the nearest neighbours are found on.
EXT_SOURCES = ["ext_source_1", "ext_source_2", "ext_source_3"]
EXT_SOURCE_FEATURES = MONEY_AMOUNTS + ["cnt_children", "days_birth", "days_employed"]


def numeric_role_columns(df: DataFrame) -> list[str]:
    """Columns of the numeric role (non-string, at least 10 distinct values), without the id."""
    roles = profile.fit_roles(df, cat_th=10, car_th=20)
    return [c for c in roles.numeric if c != ID]


def categorical_role_columns(df: DataFrame) -> list[str]:
    """Strings with at most 20 levels and other columns under 10 levels, without the id."""
    roles = profile.fit_roles(df, cat_th=10, car_th=20)
    return [c for c in df.columns if c in roles.categorical and c != ID]


def applications_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """The applications written without copies, for jobs that read them several times: copies are dropped in one shuffle."""
    return materialize(loan_applications(spark, data_dir), "loan_applications")


def application_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the schema, drop re-delivered copies, clean NaN and write one row per application."""
    raw = check_schema(read_table(spark, data_dir, "loan_applications"), LOAN_APPLICATION_SCHEMA)
    clean = clean_nan(drop_copies(raw, [ID]))
    return write_table(clean, "loan_applications_clean")


def table_info(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.table_info(loan_applications(spark, data_dir))


def column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.column_roles(applications_once(spark, data_dir), cat_th=10, car_th=20)


def approx_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.approx_column_roles(loan_applications(spark, data_dir), cat_th=10, car_th=20)


def encoding_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.encoding_candidates(applications_once(spark, data_dir))


def outlier_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """IQR fences, counts below and above, and whether any outlier exists, per numeric column."""
    df = applications_once(spark, data_dir)
    fences = outliers.fit_fences(df, numeric_role_columns(df))
    return outliers.outlier_report(df, fences)


def approx_outlier_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fences from approximate quartiles of every numeric column in one pass."""
    df = loan_applications(spark, data_dir)
    return outliers.approx_fences(df, non_string_columns(df, exclude=(ID,)), min_distinct=10)


def capped_income_by_organization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per organization type (null its own group): count, income outliers, capped mean income, target mean."""
    df = applications_once(spark, data_dir)
    fence = outliers.fit_fences(df, [INCOME])[INCOME]
    return (df.groupBy("organization_type")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(outliers.is_outlier(INCOME, fence)).alias("n_outliers"),
                 F.avg(outliers.cap_column(INCOME, fence)).alias("capped_mean"),
                 F.avg(col(TARGET).cast("double")).alias("target_mean")))


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    df = applications_once(spark, data_dir)
    return profile.describe(df, non_string_columns(df))


def income_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.numeric_summary(applications_once(spark, data_dir), INCOME)


def occupation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.value_counts(loan_applications(spark, data_dir), "occupation_type")


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    df = applications_once(spark, data_dir)
    return profile.category_summary(df, categorical_role_columns(df))


def rare_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    df = applications_once(spark, data_dir)
    return profile.rare_analysis(df, TARGET, categorical_role_columns(df))


def income_type_target(spark: SparkSession, data_dir: str) -> DataFrame:
    df = loan_applications(spark, data_dir)
    return profile.group_target_mean(df, "name_income_type", TARGET)


def amount_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """The id and every column whose name contains ``amt``, in table order."""
    df = loan_applications(spark, data_dir)
    return df.select(col(ID), *[col(c) for c in df.columns if "amt" in c and c != ID])


def top_incomes(spark: SparkSession, data_dir: str, n: int = 10) -> DataFrame:
    """The n highest incomes, ties by id; the sort is a top-k per partition, then a merge."""
    df = loan_applications(spark, data_dir)
    top = df.where(col(INCOME).isNotNull()).orderBy(col(INCOME).desc(), col(ID).asc()).limit(n)
    w = Window.orderBy(col(INCOME).desc(), col(ID).asc())
    return top.select(F.row_number().over(w).alias("rank"), ID, INCOME)


def missing_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.missing_overview(loan_applications(spark, data_dir))


def missing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.missing_counts(loan_applications(spark, data_dir)).select(
        "column_name", "n_miss", "n_present", "pct_miss", "rank")


def missing_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.missing_columns(loan_applications(spark, data_dir))


def completeness(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.completeness(loan_applications(spark, data_dir))


def nullity_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.nullity_patterns(loan_applications(spark, data_dir))


def nullity_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.nullity_correlation(loan_applications(spark, data_dir))


def missing_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    df = applications_once(spark, data_dir)
    return missing.missing_vs_target(df, TARGET, missing.columns_with_gaps(df))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    df = loan_applications(spark, data_dir)
    return correlation.pairwise_correlation(df, non_string_columns(df))


def correlation_screen(spark: SparkSession, data_dir: str, threshold: float = 0.90) -> DataFrame:
    """Columns to drop for high correlation with an earlier column; writes the reduced table."""
    df = applications_once(spark, data_dir)
    pairs = correlation.high_correlation(df, non_string_columns(df), threshold)
    drop = sorted({r["drop_col"] for r in pairs.collect()})
    write_table(df.drop(*drop), "loan_applications_decorrelated")
    return pairs


def amount_minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scale the four money amounts to [0, 1]; the fitted ranges are stored with the output."""
    df = applications_once(spark, data_dir)
    scaler = scale.fit_minmax(df, MONEY_AMOUNTS)
    write_params(spark, "loan_amount_minmax_params", {"ranges": scaler.ranges})
    return scaler.transform(df.select(ID, *MONEY_AMOUNTS))


def binary_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode every two-valued string column; missing takes the next code."""
    df = applications_once(spark, data_dir)
    cols = encode.binary_columns(df)
    enc = encode.fit_label_encoder(df, cols)
    write_params(spark, "loan_binary_codes", {"levels": enc.levels})
    return enc.transform(df.select(ID, *cols))


def rare_encoding(spark: SparkSession, data_dir: str, rare_perc: float = 0.01) -> DataFrame:
    """Replace string levels under ``rare_perc`` of all rows by Rare; store levels, write the table."""
    df = applications_once(spark, data_dir)
    cols = string_columns(df)
    enc = encode.fit_rare_encoder(df, cols, rare_perc)
    write_params(spark, "loan_rare_levels", {"rare_perc": rare_perc, "frequent": enc.frequent})
    return write_table(enc.transform(df.select(ID, *cols)), "loan_applications_rare_encoded")


def ext_source_knn_imputation(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Fill each missing external score with the mean score of the k nearest applications.

    Distances are nan-Euclidean over the min-max scaled amounts, children count,
    age and employment length (placeholder days read as missing) and the other
    two external scores, so a score is filled from applicants alike in all of
    them; donors are the applications that have the score.
    One row per application: the scores as given and the filled ``*_knn`` scores.
    """
    df = loan_applications(spark, data_dir)
    measured = materialize(df.select(ID, *EXT_SOURCES, *[col(c) for c in EXT_SOURCE_FEATURES]).withColumn(
        "days_employed", F.when(col("days_employed") != DAYS_EMPLOYED_PLACEHOLDER, col("days_employed"))), "loans_measured")
    features = EXT_SOURCE_FEATURES + EXT_SOURCES
    scaler = scale.fit_minmax(measured, features)
    given = measured.select(ID, *[col(c).alias(f"{c}_given") for c in EXT_SOURCES], *[col(c) for c in features])
    filled = impute.knn_impute_all(given, ID, EXT_SOURCES, {f: scaler.scale_column(f) for f in features}, k=k)
    return write_table(filled.select(ID, *[x for c in EXT_SOURCES for x in (F.col(f"{c}_given").alias(c), F.col(c).alias(f"{c}_knn"))]),
                       "loan_ext_sources_imputed")


EXTERNAL_SCORES = ["ext_source_1", "ext_source_2", "ext_source_3"]


def derived_features() -> list[Column]:
    """Credit burden, employment relative to age, and the external scores together."""
    ratio = lambda a, b: F.when(col(b) != 0, col(a) / col(b))
    known = F.array_compact(F.array(*[col(c) for c in EXTERNAL_SCORES]))
    return [
        ratio("amt_credit", "amt_income_total").alias("credit_income_ratio"),
        ratio("amt_annuity", "amt_income_total").alias("annuity_income_ratio"),
        ratio("amt_credit", "amt_annuity").alias("credit_annuity_ratio"),
        ratio("amt_credit", "amt_goods_price").alias("credit_goods_ratio"),
        F.when(col("days_employed") != DAYS_EMPLOYED_PLACEHOLDER, ratio("days_employed", "days_birth")).alias("employed_age_ratio"),
        F.size(known).alias("ext_source_count"),
        F.when(F.size(known) > 0, F.aggregate(known, F.lit(0.0), lambda a, b: a + b) / F.size(known)).alias("ext_source_mean")]


def feature_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the derived features of every application."""
    df = loan_applications(spark, data_dir)
    return write_table(df.select(ID, *derived_features()), "loan_features")


# Numbers that are capped and scaled when applications are prepared for a model.
PREPARED_NUMBERS = MONEY_AMOUNTS + ["own_car_age"]


def train_test_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write prepared training and test tables; every fourth id is for the test, and only the others teach the preparation."""
    df = applications_once(spark, data_dir)
    is_test = F.pmod(col(ID), F.lit(4)) == 0
    train = df.where(~is_test)
    fitted = prepare.fit_preparation(train, PREPARED_NUMBERS, string_columns(df), rare_perc=0.01)
    write_params(spark, "loan_preparation", fitted.to_dict())
    parts = [write_table(fitted.transform(rows).select(F.lit(part).alias("part"), *[col(c) for c in df.columns]), f"loan_{part}")
             for part, rows in (("train", train), ("test", df.where(is_test)))]
    return parts[0].unionByName(parts[1])


def _all_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The applications with their derived features."""
    df = loan_applications(spark, data_dir)
    return materialize(df.select("*", *derived_features()), "loan_all_features")


def feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly each given or derived feature separates the target."""
    return association.information_values(_all_features(spark, data_dir), TARGET, exclude=(ID,))


def missingness_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """How strongly the gaps of each column depend on every other column."""
    return association.gap_causes(applications_once(spark, data_dir), exclude=(ID,))


def target_encoding(spark: SparkSession, data_dir: str, folds: int = 5) -> DataFrame:
    """Write the applications with each text category replaced by its target rate among applications of other folds.

    The rates over all applications are stored too, to encode later ones.
    """
    df = applications_once(spark, data_dir)
    texts = string_columns(df)
    rows = df.select(ID, F.pmod(col(ID), F.lit(folds)).cast("int").alias("fold"), TARGET, *texts)
    encoder = encode.fit_target_encoder(rows, texts, TARGET, "fold")
    names = F.array(*[F.lit(c) for c in texts])
    write_table(encoder.means.select(F.get(names, "c").alias("column_name"), "level", "mean"), "loan_target_rates")
    return write_table(encoder.transform(rows, "fold"), "loan_applications_target_encoded")
