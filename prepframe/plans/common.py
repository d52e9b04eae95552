"""Writing job outputs and fitted parameters under the session's shared output folder."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession

from prepframe.session import new_run_dir


def write_table(df: DataFrame, name: str, path: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder (or ``path``) and return the written table.

    Reading the table back cuts the lineage, so later steps start from the files.
    """
    spark = df.sparkSession
    target = path or new_run_dir(spark, name)
    df.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)


def write_params(spark: SparkSession, name: str, params: dict, path: str | None = None) -> str:
    """Store fitted parameters as one JSON document, so a later job can reuse them.

    ``path`` may hold what a stopped write left behind; Spark never reads that.
    """
    target = path or new_run_dir(spark, name)
    spark.createDataFrame([(json.dumps(params, default=float),)], "params string") \
        .coalesce(1).write.mode("append").text(target)
    return target


def read_params(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()[0])


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on whatever file system the path names."""
    fs, hpath = _hadoop_path(spark, path)
    return fs.exists(hpath)


def rename_path(spark: SparkSession, old: str, new: str) -> None:
    """Give a folder its final name in one step; ``new`` must not exist yet."""
    fs, source = _hadoop_path(spark, old)
    if not fs.rename(source, _hadoop_path(spark, new)[1]):
        raise OSError(f"cannot rename {old} to {new}")


def _hadoop_path(spark: SparkSession, path: str) -> tuple:
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath
