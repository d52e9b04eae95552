"""Ingest of raw passenger-manifest CSV lines into a typed passenger table with a quarantine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from prepframe.plans.common import write_table
from prepframe.session import materialize
from prepframe.sources import manifest
from prepframe.sources.csv import read_csv
from prepframe.sources.tables import manifest_lines


def parsed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data lines of every file, re-delivered lines counted once, parsed and flagged."""
    return manifest.parse_lines(manifest.data_lines(manifest_lines(spark, data_dir)))


def csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write malformed lines to the quarantine and good lines to the typed passenger table."""
    parsed = materialize(parsed_lines(spark, data_dir), "manifest_parsed")
    write_table(manifest.quarantined(parsed), "manifest_quarantine")
    return write_table(manifest.good_rows(parsed), "manifest_passengers")


def csv_files_scan(spark: SparkSession, path: str) -> DataFrame:
    """Read manifest CSV files under ``path`` into typed columns named by their header line.

    Each file starts with its header; missing-value tokens read as null, and a
    column is bigint or double when every present cell parses as one. Lines are
    not checked against the passenger schema here (``csv_ingest`` does that), so
    a malformed line keeps its cells as the CSV parser splits them. Files kept in
    ``file_name=...`` folders give each row the name of its file.
    """
    return read_csv(spark, path, header=True)
