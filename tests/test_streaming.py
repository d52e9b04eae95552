"""Streaming jobs: files arriving in several batches, a stop and restart, and re-delivered files."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import Window
from pyspark.sql import functions as F

from prepframe.plans import manifests, reviews
from prepframe.sources import manifest
from prepframe.sources.tables import read_table
from prepframe.streaming import jobs


def _split(df, folder, parts, key):
    """Write ``df`` as ``parts`` files under ``folder`` (one folder per arrival), ordered by ``key``."""
    ranked = df.withColumn("__part", F.ntile(parts).over(Window.orderBy(*key)))
    paths = []
    for i in range(1, parts + 1):
        path = f"{folder}/batch={i:03d}"
        ranked.where(F.col("__part") == i).drop("__part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def test_manifest_stream_survives_restart_and_redelivery(spark, sf0001, scratch_dir):
    lines = read_table(spark, sf0001, "manifest_lines")
    staged = f"{scratch_dir}/staged"
    _split(lines, staged, 4, ["file_name", "line_no"])
    source = f"{scratch_dir}/source"
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    # first run sees half of the files, then stops
    for i in (1, 2):
        spark.read.parquet(f"{staged}/batch={i:03d}").write.parquet(f"{source}/part={i:03d}")
    jobs.await_all([jobs.start_manifest_ingest(spark, source, out, ckpt, max_files_per_trigger=1)])
    # after the restart the rest arrives, plus one folder delivered a second time
    for i in (3, 4):
        spark.read.parquet(f"{staged}/batch={i:03d}").write.parquet(f"{source}/part={i:03d}")
    spark.read.parquet(f"{staged}/batch=001").write.parquet(f"{source}/part=005")
    jobs.await_all([jobs.start_manifest_ingest(spark, source, out, ckpt, max_files_per_trigger=1)])
    got = jobs.read_batches(spark, f"{out}/passengers")
    want = manifests.csv_ingest(spark, sf0001)
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0
    assert got.groupBy("file_name", "line_no").count().where("count > 1").count() == 0
    quarantined = jobs.read_batches(spark, f"{out}/quarantine")
    assert quarantined.groupBy("file_name", "line_no").count().where("count > 1").count() == 0


def test_stop_between_two_tables_loses_and_repeats_nothing(spark, sf0001, scratch_dir, monkeypatch):
    source, out, ckpt = (f"{scratch_dir}/{name}" for name in ("source", "out", "ckpt"))
    lines = read_table(spark, sf0001, "manifest_lines")
    lines.write.parquet(f"{source}/part=1")

    def stop(parsed):
        raise RuntimeError("stopped before the second table")

    with monkeypatch.context() as patch:
        patch.setattr(jobs.manifest, "quarantined", stop)
        with pytest.raises(StreamingQueryException):
            jobs.await_all([jobs.start_manifest_ingest(spark, source, out, ckpt)])
    written = set(jobs.read_batches(spark, f"{out}/passengers").inputFiles())
    jobs.await_all([jobs.start_manifest_ingest(spark, source, out, ckpt)])
    assert written and written == set(jobs.read_batches(spark, f"{out}/passengers").inputFiles())
    lines.write.parquet(f"{source}/part=2")  # all lines come again, and are known from before the stop
    jobs.await_all([jobs.start_manifest_ingest(spark, source, out, ckpt)])
    parsed = manifests.parsed_lines(spark, sf0001)
    for name, part in (("passengers", manifest.good_rows), ("quarantine", manifest.quarantined)):
        got, want = jobs.read_batches(spark, f"{out}/{name}"), part(parsed)
        assert got.count() == want.count() > 0
        assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_review_stream_matches_batch_after_restart(spark, sf0001, scratch_dir):
    events = read_table(spark, sf0001, "course_reviews")
    source = f"{scratch_dir}/source"
    _split(events, source + "_all", 3, ["ingested_at", "review_id"])
    as_of = dt.date(2025, 1, 1)
    out, ckpt = f"{scratch_dir}/out", f"{scratch_dir}/ckpt"
    spark.read.parquet(f"{source}_all/batch=001").write.parquet(f"{source}/part=1")
    jobs.await_all([jobs.start_review_features(spark, source, out, ckpt, as_of)])
    # the second batch is sent twice
    for i, part in enumerate(("batch=002", "batch=003", "batch=002"), start=2):
        spark.read.parquet(f"{source}_all/{part}").write.parquet(f"{source}/part={i}")
    jobs.await_all([jobs.start_review_features(spark, source, out, ckpt, as_of)])
    got = jobs.read_batches(spark, f"{out}/features")
    want = reviews.review_date_features(spark, sf0001, as_of=as_of)
    assert got.count() == want.count() == got.select("review_id").distinct().count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_loan_stream_uses_stored_parameters(spark, sf0001, scratch_dir):
    from prepframe.sources.tables import loan_applications
    params_path = f"{scratch_dir}/params"
    first = jobs.fitted_loan_params(spark, loan_applications(spark, sf0001), params_path)
    again = jobs.fitted_loan_params(spark, loan_applications(spark, sf0001).limit(10), params_path)
    assert first == again
    fence = first["income_fence"]
    out = jobs.loan_fitted_transform_stream(spark, sf0001)
    assert out.count() == loan_applications(spark, sf0001).count()
    assert out.where((F.col("amt_income_total") < fence["low"]) | (F.col("amt_income_total") > fence["up"])).count() == 0


def test_loan_stream_goes_on_in_the_folder_of_a_stopped_run(spark, sf0001, scratch_dir):
    apps = read_table(spark, sf0001, "loan_applications")
    data, run = f"{scratch_dir}/data", f"{scratch_dir}/run"
    low, high = (apps.where(F.col("sk_id_curr") % 2 == i) for i in (0, 1))
    low.write.parquet(f"{data}/loan_applications.parquet")
    first = jobs.loan_fitted_transform_stream(spark, data, run_dir=run).count()
    high.write.mode("append").parquet(f"{data}/loan_applications.parquet")
    both = jobs.loan_fitted_transform_stream(spark, data, run_dir=run)
    assert first == low.select("sk_id_curr").distinct().count()
    assert both.count() == both.select("sk_id_curr").distinct().count() == apps.select("sk_id_curr").distinct().count()
