"""Jobs over the passenger list: profiling, outliers, gaps, encodings, derived features and tests.

The passenger table has one row per ``passenger_id``. ``survived`` is the 0/1
target that the group reports and z-tests compare.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepframe.functions import stats, text
from prepframe.functions.columns import col, missing as is_missing
from prepframe.operators import encode, impute, missing, outliers, profile, scale
from prepframe.plans.common import write_params, write_table
from prepframe.sources.tables import passengers

ID = "passenger_id"
TARGET = "survived"
# Passenger columns that may be delivered with gaps; each gets a missing flag.
GAP_COLUMNS = ["age", "sibsp", "parch", "ticket", "fare", "cabin", "embarked"]
# Labels of the age-times-class quartiles, lowest first.
AGE_PCLASS_LABELS = ["D", "C", "B", "A"]


def numeric_role_columns(df: DataFrame) -> list[str]:
    return profile.fit_roles(df, cat_th=10, car_th=20, exclude=(ID,)).numeric


# -- outliers ---------------------------------------------------------------

def outlier_capping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit fences for the numeric-role columns in one pass, cap, write, then recheck the written table."""
    df = passengers(spark, data_dir)
    fences = outliers.fit_fences(df, numeric_role_columns(df))
    write_params(spark, "passenger_fences", {c: vars(f) for c, f in fences.items()})
    capped = write_table(outliers.cap(df, fences).select(*df.columns), "passengers_capped")
    left = outliers.count_outside(capped, fences)
    if left:
        raise AssertionError(f"{left} rows remain outside the fitted fences after capping")
    return capped


def _age_fence(df: DataFrame) -> outliers.Fence:
    return outliers.fit_fences(df, ["age"])["age"]


def age_outlier_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers(spark, data_dir)
    return outliers.outlier_rows(df, "age", _age_fence(df)).select(ID, "age")


def age_outlier_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers(spark, data_dir)
    return outliers.outlier_preview(df, "age", _age_fence(df), ID)


def fare_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    return outliers.boxplot_stats(passengers(spark, data_dir), "fare")


# -- profiling and selection --------------------------------------------------

def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = profile.distinct_counts(passengers(spark, data_dir))
    return counts.orderBy("pos").select(
        "column_name", "n_distinct",
        (F.col("n_distinct") + F.col("has_null").cast("bigint")).alias("n_distinct_with_null"))


def embarked_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return profile.distinct_values(passengers(spark, data_dir), "embarked")


def cabin_count_by_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers(spark, data_dir)
    return df.groupBy(TARGET).agg(F.count("cabin").alias("cabin_count"), F.count(F.lit(1)).alias("n"))


def first_class_without_cabin(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers(spark, data_dir)
    return df.where((F.col("pclass") == 1) & F.col("cabin").isNull()).select(ID, "name", "fare")


def head(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    return passengers(spark, data_dir).orderBy(ID).limit(n)


# -- gaps ---------------------------------------------------------------------

def incomplete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.incomplete_rows(passengers(spark, data_dir))


def complete_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.complete_rows(passengers(spark, data_dir))


def missing_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return missing.missing_table(passengers(spark, data_dir))


def missing_vs_target(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers(spark, data_dir)
    return missing.missing_vs_target(df, TARGET, missing.columns_with_gaps(df))


def missing_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers(spark, data_dir)
    return missing.missing_flags(df, GAP_COLUMNS).select(ID, *[missing.flag_name(c) for c in GAP_COLUMNS])


# -- encodings and scaling ----------------------------------------------------

def binary_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers(spark, data_dir)
    cols = encode.binary_columns(df)
    return encode.fit_label_encoder(df, cols).transform(df.select(ID, *cols))


def sex_label_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers(spark, data_dir)
    labels = encode.fit_label_table(df, "sex")
    coded = labels.transform(df.select(ID, "sex")).withColumnRenamed("sex", "sex_code")
    return labels.inverse_transform(coded, "sex_code", "sex_decoded").select(ID, "sex_code", "sex_decoded")


def feature_columns(df: DataFrame) -> tuple[list[str], list[str]]:
    """(passthrough, one-hot) columns of the modelling feature set: high-cardinality strings are left out."""
    roles = profile.fit_roles(df, cat_th=10, car_th=20)
    strings = [f.name for f in df.schema.fields if f.dataType.simpleString() == "string"]
    one_hot = [c for c in strings if c in roles.categorical]
    keep = [c for c in df.columns if c not in strings]
    return keep, one_hot


def one_hot_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric columns unchanged, categorical strings as 0/1 indicators without their first level."""
    df = passengers(spark, data_dir)
    keep, one_hot = feature_columns(df)
    enc = encode.fit_one_hot(df, one_hot, drop_first=True)
    return enc.transform(df.select(*keep, *one_hot))


def one_hot_by_level_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot every column with 3 to 10 distinct values (first level dropped); others pass unchanged."""
    df = passengers(spark, data_dir)
    cols = encode.one_hot_columns(df, 3, 10)
    return encode.fit_one_hot(df, cols, drop_first=True).transform(df)


def fare_minmax_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers(spark, data_dir)
    scaler = scale.fit_minmax(df, ["fare"])
    write_params(spark, "passenger_fare_minmax", {"ranges": scaler.ranges})
    scaled = df.select(ID, "fare", scaler.scale_column("fare").alias("fare_scaled"))
    return scaled.withColumn("fare_restored", scaler.inverse_column("fare", "fare_scaled"))


def age_scaling_binning(spark: SparkSession, data_dir: str, bins: int = 5) -> DataFrame:
    """Min-max scaled age and its equal-frequency bin with the bin's edges."""
    df = passengers(spark, data_dir)
    scaler = scale.fit_minmax(df, ["age"])
    binner = scale.fit_quantile_bins(df, "age", bins)
    write_params(spark, "passenger_age_scaling", {"ranges": scaler.ranges, "edges": binner.edges})
    b = binner.bin_column("age")
    return df.select(ID, "age", scaler.scale_column("age").alias("age_scaled"), b.alias("age_bin"),
                     binner.lower_column(b).alias("bin_lower"), binner.upper_column(b).alias("bin_upper"))


# -- k-nearest-neighbour imputation -------------------------------------------

# Numeric passenger columns used as distance features, before the indicators.
KNN_NUMERIC = ["survived", "pclass", "sibsp", "parch", "age", "fare"]
# String columns turned into indicators (first level dropped) for the distance.
KNN_ENCODED = ["sex", "embarked"]


def knn_features(df: DataFrame) -> tuple[DataFrame, list[str]]:
    """Indicator-encode sex and embarked, then min-max scale every feature over all passengers."""
    enc = encode.fit_one_hot(df, KNN_ENCODED, drop_first=True)
    encoded = enc.transform(df.select(ID, *KNN_NUMERIC, *KNN_ENCODED))
    features = KNN_NUMERIC + [name for c in KNN_ENCODED for name, _ in enc.output_columns(c)]
    scaler = scale.fit_minmax(encoded, features)
    scaled = encoded.select(ID, col("age").alias("age_observed"),
                            *[scaler.scale_column(f).alias(f) for f in features])
    return scaled, features


def knn_age_imputation(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """Fill missing ages with the mean age of the k nearest passengers; write it beside the age."""
    df = passengers(spark, data_dir)
    scaled, features = knn_features(df)
    filled = impute.knn_impute(scaled, ID, "age", features, k=k,
                               value_col="age_observed", output_col="age_knn")
    out = filled.select(ID, F.col("age_observed").alias("age"), "age_knn")
    return write_table(out, "passengers_age_imputed")


# -- derived features ---------------------------------------------------------

def age_band(age: Column) -> Column:
    """young up to 21, mature between, senior from 50; null age gives null."""
    return (F.when(age <= 21, F.lit("young"))
            .when(age >= 50, F.lit("senior"))
            .when(age.isNotNull(), F.lit("mature")))


def sex_age_band(age: Column, sex: Column) -> Column:
    return F.concat(age_band(age), sex)


def age_pclass(df: DataFrame) -> Column:
    return col("age") * col("pclass")


def feature_list(df: DataFrame) -> list[Column]:
    """The derived passenger features as columns of ``df``."""
    ap = age_pclass(df)
    binner = scale.fit_quantile_bins(df, ap, 4, AGE_PCLASS_LABELS)
    name = col("name")
    return [
        (~is_missing(df, "cabin")).cast("int").alias("cabin_bool"),
        F.when(col("sibsp") + col("parch") == 0, F.lit("YES")).otherwise(F.lit("NO")).alias("is_alone"),
        text.char_count(name).cast("int").alias("name_count"),
        text.word_count(name).cast("int").alias("name_word_count"),
        text.prefix_token_count(name, "Dr").cast("int").alias("name_dr"),
        text.title(name).alias("title"),
        ap.cast("double").alias("age_pclass"),
        (col("sibsp") + col("parch") + 1).cast("int").alias("family_size"),
        sex_age_band(col("age"), col("sex")).alias("sex_cat"),
        binner.label_column(ap).alias("age_pclass_cut")]


def feature_frame(df: DataFrame) -> DataFrame:
    """The derived passenger features, keyed by passenger_id."""
    return df.select(ID, *feature_list(df))


def feature_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    return write_table(feature_frame(passengers(spark, data_dir)), "passenger_features")


def feature_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pooled two-proportion z-tests of survival for cabin present, travelling alone and a Dr token."""
    df = passengers(spark, data_dir)
    family = col("sibsp") + col("parch")
    dr = text.prefix_token_count(col("name"), "Dr")
    groups = {
        "cabin": (col("cabin").isNotNull(), col("cabin").isNull()),
        "alone": (family == 0, family > 0),
        "dr": (dr == 1, dr == 0),
    }
    y = col(TARGET)
    aggs = []
    for t, (g1, g2) in groups.items():
        aggs += [F.sum(F.when(g1, y)).alias(f"{t}_x1"), F.count_if(g1).alias(f"{t}_n1"),
                 F.sum(F.when(g2, y)).alias(f"{t}_x2"), F.count_if(g2).alias(f"{t}_n2")]
    rows = []
    for t in groups:
        x1, n1 = F.coalesce(F.col(f"{t}_x1"), F.lit(0)).cast("bigint"), F.col(f"{t}_n1").cast("bigint")
        x2, n2 = F.coalesce(F.col(f"{t}_x2"), F.lit(0)).cast("bigint"), F.col(f"{t}_n2").cast("bigint")
        z, p = stats.ztest_columns(x1, n1, x2, n2)
        rows.append(F.struct(F.lit(t).alias("test"), x1.alias("x1"), n1.alias("n1"), x2.alias("x2"),
                             n2.alias("n2"), z.alias("z"), p.alias("p_value")))
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


def title_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers(spark, data_dir)
    t = text.title(col("name"))
    return (df.select(t.alias("title"), TARGET, "age").where(F.col("title").isNotNull())
            .groupBy("title")
            .agg(F.avg(col(TARGET).cast("double")).alias("survived_mean"),
                 F.count("age").alias("age_count"), F.avg("age").alias("age_mean")))


def age_pclass_quartile_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers(spark, data_dir)
    ap = age_pclass(df)
    binner = scale.fit_quantile_bins(df, ap, 4, AGE_PCLASS_LABELS)
    return (df.where(ap.isNotNull())
            .groupBy(binner.label_column(ap).alias("age_pclass_cut"))
            .agg(F.avg(col(TARGET).cast("double")).alias("survived_mean"), F.count(F.lit(1)).alias("count")))


def sex_age_band_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    df = passengers(spark, data_dir)
    band = sex_age_band(col("age"), col("sex"))
    return (df.where(band.isNotNull()).groupBy(band.alias("sex_cat"))
            .agg(F.avg(col(TARGET).cast("double")).alias("survived_mean"), F.count(F.lit(1)).alias("count")))


EMBARKED_LEVELS = ["C", "Q", "S"]


def one_hot_with_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """The port of embarkation as one indicator per level and one for missing; all other columns stay."""
    df = passengers(spark, data_dir)
    port = col("embarked")
    flags = [F.coalesce(port == level, F.lit(False)).cast("int").alias(f"embarked_{level}") for level in EMBARKED_LEVELS]
    return df.select(*[col(c) for c in df.columns if c != "embarked"], *flags, port.isNull().cast("int").alias("embarked_nan"))


def title_age_imputation(spark: SparkSession, data_dir: str, rare_perc: float = 0.01) -> DataFrame:
    """Fill missing ages with the mean age of the passenger's title group, or of all passengers where that is unknown."""
    df = passengers(spark, data_dir).select(ID, text.title(col("name")).alias("title"), "age")
    levels = df.groupBy("title").agg(F.count("*").alias("n"), F.sum("age").alias("age_sum"), F.count("age").alias("ages"))
    share = F.col("n") / F.sum("n").over(Window.partitionBy())  # one row per title
    group = F.when(F.col("title").isNotNull(), F.when(share < rare_perc, F.lit(encode.RARE)).otherwise(F.col("title")))
    in_group, everyone = Window.partitionBy("title_group"), Window.partitionBy()
    mean = lambda w: F.try_divide(F.sum("age_sum").over(w), F.sum("ages").over(w))
    fills = (levels.withColumn("title_group", group)
             .select(F.col("title").alias("known_title"), "title_group",
                     F.coalesce(F.when(F.col("title_group").isNotNull(), mean(in_group)), mean(everyone)).alias("fill")))
    return (df.join(fills, F.col("title").eqNullSafe(F.col("known_title")))
            .select(ID, "title_group", "age", F.coalesce("age", "fill").alias("age_filled")))


def cabin_ticket_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tickets and cabins of each passenger as positions of the 1s in one indicator vector; the numbered levels are stored."""
    df = passengers(spark, data_dir)
    sources = [F.array(col("ticket")), F.filter(F.split(col("cabin"), " "), lambda c: c != "")]
    table = encode.fit_indicators(df, sources)
    write_table(table.levels, "passenger_indicator_levels")
    return table.transform(df, ID, sources)
