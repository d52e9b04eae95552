"""Intermediate tables that a later step of the same job makes superfluous."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from prepframe.session import new_run_dir


def write_for_now(df: DataFrame, label: str) -> tuple[DataFrame, Callable[[], None]]:
    """Write ``df`` to a new folder under the shared output folder; return it reread, and a way to remove that folder.

    Call the second only when all that reads the table has been written itself.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, f"_stages/{label}")
    df.write.option("compression", "zstd").parquet(path)

    def remove() -> None:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)

    return spark.read.parquet(path), remove
