"""Jobs over course-review events: timestamp parsing and date features, quantiles, capped counts per course."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from prepframe.functions import dates
from prepframe.functions.columns import col
from prepframe.operators import outliers
from prepframe.operators.quantiles import exact_quantiles, quantiles_by_group
from prepframe.plans.common import write_table
from prepframe.session import materialize
from prepframe.sources.tables import course_reviews

ID = "review_id"
FEATURE_COLUMNS = ["review_id", "ts", "year", "month", "day", "day_name", "hour", "minute", "second",
                   "day_of_year", "days_in_month", "year_diff", "month_diff"]
PROGRESS_PROBS = [0.01, 0.25, 0.5, 0.75, 0.99]


def parse_reviews(df: DataFrame) -> DataFrame:
    """Add the parsed wall-clock time ``ts`` (null when the text does not parse)."""
    return df.withColumn("ts", dates.parse_timestamp(col("timestamp")))


def date_features(df: DataFrame, as_of: dt.date) -> DataFrame:
    """Calendar parts and elapsed years and months for rows with a parsed ``ts``."""
    feats = dates.date_features(F.col("ts"), as_of)
    return df.where(F.col("ts").isNotNull()).select(ID, "ts", *[e.alias(n) for n, e in feats.items()])


def quarantine(df: DataFrame) -> DataFrame:
    """Events whose timestamp text does not parse, kept with their raw text."""
    return df.where(F.col("ts").isNull()).select(ID, "course_id", "timestamp", "ingested_at")


# Elapsed years and months count up to this day unless a job is given another one, so that reruns agree.
AS_OF = dt.date(2025, 1, 1)


def review_date_features(spark: SparkSession, data_dir: str, as_of: dt.date = AS_OF) -> DataFrame:
    """Parse timestamps, quarantine the unparseable events and write the review feature table."""
    parsed = parse_reviews(course_reviews(spark, data_dir))
    write_table(quarantine(parsed), "course_reviews_quarantine")
    return write_table(date_features(parsed, as_of), "course_review_features")


def progress_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    df = course_reviews(spark, data_dir)
    qs, _, _ = exact_quantiles(df, ["progress"], PROGRESS_PROBS)
    return spark.createDataFrame(list(zip(PROGRESS_PROBS, qs["progress"])), "p double, value double")


def questions_capped_by_course(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per course: reviews, reviews with an outlying question count, mean count after capping to global fences."""
    df = course_reviews(spark, data_dir)
    fence = outliers.fit_fences(df, ["questions_asked"])["questions_asked"]
    return (df.groupBy("course_id")
            .agg(F.count(F.lit(1)).alias("n"),
                 F.count_if(outliers.is_outlier("questions_asked", fence)).alias("n_outliers"),
                 F.avg(outliers.cap_column("questions_asked", fence)).alias("capped_mean")))


def _days(start: Column, end: Column) -> Column:
    """Days between two wall-clock times, fractions included."""
    in_day = lambda t: F.hour(t) * 3600 + F.minute(t) * 60 + F.second(t)
    return F.datediff(end, start) + (in_day(end) - in_day(start)) / 86400


def monthly_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews, mean rating, rating to date and median days since enrolment of each course and month with reviews."""
    df = parse_reviews(course_reviews(spark, data_dir)).where(F.col("ts").isNotNull())
    df = df.select("course_id", F.year("ts").alias("year"), F.month("ts").alias("month"), "rating",
                   _days(dates.parse_timestamp(col("enrolled")), F.col("ts")).alias("days"))
    df, month = materialize(df, "review_months"), ["course_id", "year", "month"]
    months = df.groupBy(month).agg(F.count("*").alias("n_reviews"), F.sum("rating").alias("total"), F.count("rating").alias("rated"))
    medians = quantiles_by_group(df, month, {"days": F.col("days")}, [0.5]).select(*month, F.col("quantiles")[0].alias("median_days_enrolled"))
    to_date = Window.partitionBy("course_id").orderBy("year", "month")
    return months.join(medians, month, "left").select(
        *month, "n_reviews", (F.col("total") / F.col("rated")).alias("rating_mean"),
        (F.sum("total").over(to_date) / F.sum("rated").over(to_date)).alias("rating_to_date"), "median_days_enrolled")
