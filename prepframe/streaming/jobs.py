"""Structured Streaming versions of the manifest ingest, review features and fitted loan transforms.

Each job reads a table as a stream of files, drops re-delivered rows with a
stateful ``dropDuplicates`` on the table's copy key, applies the same
expressions as the batch job and appends to Parquet tables. Progress and
deduplication state live in the checkpoint folder, so a stopped job resumes
where it left off: each micro-batch is added once, and rows seen before the stop
are not emitted again. Jobs with two outputs read their input and keep their
state once; each batch then goes to both tables.

Copies can arrive at any later time, so the deduplication state keeps every key
seen; it is held in the RocksDB state store, which spills to disk and keeps
executor memory flat as the key set grows.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from prepframe.functions.columns import clean_nan
from prepframe.operators import encode, outliers
from prepframe.plans import reviews as review_jobs
from prepframe.plans.common import path_exists, read_params, rename_path, write_params
from prepframe.session import new_run_dir
from prepframe.sources import manifest
from prepframe.sources.tables import COPY_KEYS, loan_applications, table_stream_path

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _use_rocksdb(spark: SparkSession) -> None:
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def read_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A Parquet folder (or file pattern) as a stream, with the schema taken from its current files."""
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def _sink(df: DataFrame, path: str, checkpoint: str, available_now: bool) -> StreamingQuery:
    return _start(df.writeStream.format("parquet").option("path", path), checkpoint, available_now)


def _start(writer: DataStreamWriter, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.outputMode("append").option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def _tables_sink(df: DataFrame, tables: dict[str, Callable[[DataFrame], DataFrame]], output_dir: str,
                 checkpoint: str, available_now: bool) -> StreamingQuery:
    """Derive several tables from one stream and add each batch to each of them once.

    A batch has a folder of its own in every table, which gets its name when it is whole. When a stopped
    batch is repeated, folders already there stay and only missing ones are written.
    """
    def write(batch: DataFrame, number: int) -> None:
        spark = batch.sparkSession
        batch.persist()
        try:
            batch.count()  # also stores the stream's state, which a repeated batch needs even with nothing left to write
            for name, derive in tables.items():
                target = f"{output_dir}/{name}/batch-{number:09d}"
                if not path_exists(spark, target):
                    attempt = f"{output_dir}/{name}/_attempts/{uuid.uuid4().hex}"
                    derive(batch).write.parquet(attempt)
                    rename_path(spark, attempt, target)
        finally:
            batch.unpersist()

    return _start(df.writeStream.foreachBatch(write), checkpoint, available_now)


def read_batches(spark: SparkSession, path: str) -> DataFrame:
    """A table that a stream with several outputs has written so far; unfinished attempts are passed over."""
    return spark.read.option("recursiveFileLookup", "true").parquet(path)


def start_manifest_ingest(spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str,
                          available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Typed passenger rows to ``output_dir/passengers`` and bad lines to ``output_dir/quarantine``."""
    _use_rocksdb(spark)
    lines = read_stream(spark, source, max_files_per_trigger).dropDuplicates(COPY_KEYS["manifest_lines"])
    parsed = manifest.parse_lines(manifest.data_lines(lines))
    return _tables_sink(parsed, {"passengers": manifest.good_rows, "quarantine": manifest.quarantined},
                        output_dir, checkpoint_dir, available_now)


def start_review_features(spark: SparkSession, source: str, output_dir: str, checkpoint_dir: str,
                          as_of: dt.date, available_now: bool = True,
                          max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Review date features to ``output_dir/features``, unparseable events to ``output_dir/quarantine``."""
    _use_rocksdb(spark)
    events = clean_nan(read_stream(spark, source, max_files_per_trigger)
                       .dropDuplicates(COPY_KEYS["course_reviews"]))
    parsed = review_jobs.parse_reviews(events)
    return _tables_sink(parsed, {"features": lambda batch: review_jobs.date_features(batch, as_of),
                                 "quarantine": review_jobs.quarantine},
                        output_dir, checkpoint_dir, available_now)


# Columns whose infrequent levels the loan stream replaces by Rare.
LOAN_RARE_COLUMNS = ["name_income_type", "occupation_type", "organization_type"]
LOAN_INCOME = "amt_income_total"


def fit_loan_transform(batch: DataFrame, rare_perc: float = 0.01) -> dict:
    """Income fences and frequent levels fitted on the batch table (copies already dropped)."""
    fence = outliers.fit_fences(batch, [LOAN_INCOME])[LOAN_INCOME]
    rare = encode.fit_rare_encoder(batch, LOAN_RARE_COLUMNS, rare_perc)
    return {"income_fence": {"low": fence.low, "up": fence.up, "q1": fence.q1, "q3": fence.q3},
            "rare_perc": rare_perc, "frequent": rare.frequent}


def fitted_loan_params(spark: SparkSession, batch: DataFrame, path: str, rare_perc: float = 0.01) -> dict:
    """Fit and store the parameters at ``path`` once; a restart reads the stored values back."""
    if path_exists(spark, f"{path}/_SUCCESS"):  # a stop during the first write leaves a folder without it
        return read_params(spark, path)
    params = fit_loan_transform(batch, rare_perc)
    write_params(spark, "loan_stream_params", params, path=path)
    return params


def apply_loan_transform(df: DataFrame, params: dict) -> DataFrame:
    f = params["income_fence"]
    fence = outliers.Fence(f["q1"], f["q3"], f["low"], f["up"])
    rare = encode.RareEncoder(params["frequent"], params["rare_perc"])
    out = df.select("sk_id_curr", outliers.cap_column(LOAN_INCOME, fence).alias(LOAN_INCOME),
                    *LOAN_RARE_COLUMNS)
    return rare.transform(out)


def start_loan_transform(spark: SparkSession, source: str, params: dict, output_dir: str,
                         checkpoint_dir: str, available_now: bool = True,
                         max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Cap income and rare-encode arriving applications with parameters fitted beforehand."""
    _use_rocksdb(spark)
    apps = clean_nan(read_stream(spark, source, max_files_per_trigger)
                     .dropDuplicates(COPY_KEYS["loan_applications"]))
    return _sink(apply_loan_transform(apps, params), f"{output_dir}/applications",
                 f"{checkpoint_dir}/applications", available_now)


def await_all(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception():
            raise q.exception()


# -- whole-table runs: stream every file present, then return the sink as a table --
# Given the ``run_dir`` of an earlier run, a job goes on where that run stopped; without one it starts a new run.

def manifest_ingest_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Stream the manifest lines through the ingest and return the appended passenger rows."""
    run = run_dir or new_run_dir(spark, "manifest_stream")
    await_all([start_manifest_ingest(spark, table_stream_path(spark, data_dir, "manifest_lines"), f"{run}/out", f"{run}/checkpoint")])
    return read_batches(spark, f"{run}/out/passengers")


def review_date_features_stream(spark: SparkSession, data_dir: str, as_of: dt.date = review_jobs.AS_OF,
                                run_dir: str | None = None) -> DataFrame:
    """Stream the review events through the date-feature job and return the feature rows."""
    run = run_dir or new_run_dir(spark, "review_stream")
    await_all([start_review_features(spark, table_stream_path(spark, data_dir, "course_reviews"), f"{run}/out",
                                     f"{run}/checkpoint", as_of)])
    return read_batches(spark, f"{run}/out/features")


def loan_fitted_transform_stream(spark: SparkSession, data_dir: str, run_dir: str | None = None) -> DataFrame:
    """Fit on the batch table, then stream the applications through the fitted transform."""
    run = run_dir or new_run_dir(spark, "loan_stream")
    params = fitted_loan_params(spark, loan_applications(spark, data_dir), f"{run}/params")
    await_all([start_loan_transform(spark, table_stream_path(spark, data_dir, "loan_applications"), params,
                                    f"{run}/out", f"{run}/checkpoint")])
    return spark.read.parquet(f"{run}/out/applications")
