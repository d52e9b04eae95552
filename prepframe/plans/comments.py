"""Loading free-text comments that are delivered as CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepframe.sources.csv import read_csv


def load(spark: SparkSession, path: str, time_format: str = "dd/MM/yyyy HH:mm") -> DataFrame:
    """``comment_id``, ``written`` and ``comment`` of every record; comments keep their line breaks, quotes and spaces."""
    return read_csv(spark, path, texts=("comment",), times={"written": time_format})
