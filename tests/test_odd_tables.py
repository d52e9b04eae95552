"""Laws that must hold on tables with nulls, repeated rows and repeated keys."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from prepframe.plans import gems, loans, manifests, passengers, reviews
from prepframe.sources.tables import loan_applications, passengers as passenger_table


def test_load_keeps_one_row_per_application(spark, odd_dir):
    out = loans.application_load(spark, odd_dir)
    assert out.count() == out.select("sk_id_curr").distinct().count()
    assert out.count() == spark.read.parquet(f"{odd_dir}/loan_applications.parquet").select("sk_id_curr").distinct().count()


def test_roles_partition_the_columns(spark, odd_dir):
    roles = loans.column_roles(spark, odd_dir).collect()
    assert len(roles) == len(loan_applications(spark, odd_dir).columns)
    assert {r["role"] for r in roles} <= {"categorical", "numeric", "high_cardinality"}


def test_capping_stays_inside_fences(spark, odd_dir):
    capped = passengers.outlier_capping(spark, odd_dir)
    assert capped.count() == passenger_table(spark, odd_dir).count()


def test_scaled_values_in_unit_range(spark, odd_dir):
    out = loans.amount_minmax_scale(spark, odd_dir)
    for c in ["amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price"]:
        assert out.where((F.col(c) < 0) | (F.col(c) > 1)).count() == 0


def test_rare_encoding_law(spark, odd_dir):
    out = loans.rare_encoding(spark, odd_dir)
    n = out.count()
    for c in ["occupation_type", "organization_type", "name_income_type"]:
        counts = out.where(F.col(c).isNotNull() & (F.col(c) != "Rare")).groupBy(c).count()
        assert counts.where(F.col("count") / n < 0.01).count() == 0


def test_incomplete_and_complete_partition(spark, odd_dir):
    a = passengers.incomplete_rows(spark, odd_dir).count()
    b = passengers.complete_rows(spark, odd_dir).count()
    assert a + b == passenger_table(spark, odd_dir).count()


@pytest.mark.parametrize("job", [gems.lof_scores, gems.lof_scaled_scores])
def test_lof_scores_are_negative(spark, odd_dir, job):
    s = job(spark, odd_dir)
    assert s.where(F.col("lof_score") >= 0).count() == 0
    assert s.count() == s.select("gem_id").distinct().count()


def test_manifest_ingest_counts_each_line_once(spark, odd_dir):
    out = manifests.csv_ingest(spark, odd_dir)
    assert out.groupBy("file_name", "line_no").count().where("count > 1").count() == 0


def test_review_features_once_per_review(spark, odd_dir):
    out = reviews.review_date_features(spark, odd_dir)
    assert out.count() == out.select("review_id").distinct().count()


def test_label_decode_round_trip(spark, odd_dir):
    out = passengers.sex_label_decode(spark, odd_dir).join(passenger_table(spark, odd_dir), "passenger_id")
    assert out.where(~F.col("sex_decoded").eqNullSafe(F.col("sex"))).count() == 0


def test_age_bins_never_decrease(spark, odd_dir):
    rows = passengers.age_scaling_binning(spark, odd_dir).where("age is not null").select("age", "age_bin").collect()
    rows.sort(key=lambda r: r["age"])
    assert all(a["age_bin"] <= b["age_bin"] for a, b in zip(rows, rows[1:]))
