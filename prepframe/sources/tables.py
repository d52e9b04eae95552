"""Reading the delivered tables: schema checks, removal of re-delivered copies, NaN cleanup.

Each project table is one Parquet dataset named after the table inside a data
folder. Deliveries repeat some rows as exact copies; the key that identifies a
copy is part of each table's description below, and ``deliver`` keeps one row
per key. Copies are identical, so which one survives does not matter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from prepframe.functions.columns import clean_nan

# Expected columns and Spark types of the loan-application extract, in delivery order.
LOAN_APPLICATION_SCHEMA = T.StructType([
    T.StructField("sk_id_curr", T.LongType()),
    T.StructField("target", T.IntegerType()),
    T.StructField("name_contract_type", T.StringType()),
    T.StructField("code_gender", T.StringType()),
    T.StructField("flag_own_car", T.StringType()),
    T.StructField("flag_own_realty", T.StringType()),
    T.StructField("cnt_children", T.IntegerType()),
    T.StructField("amt_income_total", T.DoubleType()),
    T.StructField("amt_credit", T.DoubleType()),
    T.StructField("amt_annuity", T.DoubleType()),
    T.StructField("amt_goods_price", T.DoubleType()),
    T.StructField("name_type_suite", T.StringType()),
    T.StructField("name_income_type", T.StringType()),
    T.StructField("name_education_type", T.StringType()),
    T.StructField("name_family_status", T.StringType()),
    T.StructField("occupation_type", T.StringType()),
    T.StructField("organization_type", T.StringType()),
    T.StructField("days_birth", T.IntegerType()),
    T.StructField("days_employed", T.IntegerType()),
    T.StructField("own_car_age", T.DoubleType()),
    T.StructField("region_rating_client", T.IntegerType()),
    T.StructField("weekday_appr_process_start", T.StringType()),
    T.StructField("hour_appr_process_start", T.IntegerType()),
    T.StructField("ext_source_1", T.DoubleType()),
    T.StructField("ext_source_2", T.DoubleType()),
    T.StructField("ext_source_3", T.DoubleType()),
    T.StructField("obs_30_cnt_social_circle", T.DoubleType()),
    T.StructField("def_30_cnt_social_circle", T.DoubleType()),
    T.StructField("obs_60_cnt_social_circle", T.DoubleType()),
    T.StructField("emergency_state_mode", T.StringType()),
    T.StructField("amt_req_credit_bureau_year", T.DoubleType()),
])

# Expected columns and Spark types of the passenger list.
PASSENGER_SCHEMA = T.StructType([
    T.StructField("passenger_id", T.LongType()),
    T.StructField("survived", T.IntegerType()),
    T.StructField("pclass", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("sex", T.StringType()),
    T.StructField("age", T.DoubleType()),
    T.StructField("sibsp", T.IntegerType()),
    T.StructField("parch", T.IntegerType()),
    T.StructField("ticket", T.StringType()),
    T.StructField("fare", T.DoubleType()),
    T.StructField("cabin", T.StringType()),
    T.StructField("embarked", T.StringType()),
])

# Key columns whose equal values mark re-delivered copies of one row.
COPY_KEYS = {
    "loan_applications": ["sk_id_curr"],
    "manifest_lines": ["file_name", "line_no"],
    "course_reviews": ["review_id"],
}

# Row identity of each table, used for ordering and joins.
ID_COLUMNS = {
    "loan_applications": "sk_id_curr",
    "passengers": "passenger_id",
    "course_reviews": "review_id",
    "gems": "gem_id",
}


class SchemaMismatch(ValueError):
    """Raised when a delivered table does not have the expected columns and types."""


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def table_stream_path(spark: SparkSession, data_dir: str, name: str) -> str:
    """A path the file stream source accepts for a table.

    A table stored as a folder of files is streamed from the folder. A table
    stored as one file is streamed through a glob that matches that file alone
    (its first letter as a one-character class), since the source lists folders.
    """
    path = table_path(data_dir, name)
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory():
        return path
    return f"{data_dir.rstrip('/')}/[{name[0]}]{name[1:]}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The raw table as delivered."""
    return spark.read.parquet(table_path(data_dir, name))


def check_schema(df: DataFrame, expected: T.StructType) -> DataFrame:
    """Fail unless ``df`` has exactly the expected column names, order and types."""
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    want = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if got != want:
        missing = [w for w in want if w not in got]
        extra = [g for g in got if g not in want]
        raise SchemaMismatch(
            f"schema mismatch: missing or retyped {missing}, unexpected {extra}")
    return df


def drop_copies(df: DataFrame, keys: list[str]) -> DataFrame:
    """One row per key. Copies are exact, so any survivor is the same row."""
    return df.dropDuplicates(keys)


def deliver(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The table as the analyses see it: copies dropped and NaN read as null."""
    df = read_table(spark, data_dir, name)
    keys = COPY_KEYS.get(name)
    if keys:
        df = drop_copies(df, keys)
    return clean_nan(df)


def loan_applications(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliver(spark, data_dir, "loan_applications")


def passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliver(spark, data_dir, "passengers")


def course_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliver(spark, data_dir, "course_reviews")


def gems(spark: SparkSession, data_dir: str) -> DataFrame:
    return deliver(spark, data_dir, "gems")


def manifest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "manifest_lines").dropDuplicates(COPY_KEYS["manifest_lines"])
