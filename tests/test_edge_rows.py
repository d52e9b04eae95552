"""Rows that are rare in deliveries: empty tables, missing counts, stray line ends, very long cells."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from prepframe.functions import dates
from prepframe.operators import profile
from prepframe.plans import common, passengers
from prepframe.sources import manifest
from prepframe.streaming import jobs


def test_profiles_of_an_empty_table_have_a_row_per_column(spark):
    empty = spark.createDataFrame([], "id long, name string")
    assert [tuple(r) for r in profile.distinct_counts(empty).orderBy("pos").collect()] == [("id", 0, 0, False), ("name", 1, 0, False)]
    assert [r["column_name"] for r in profile.column_roles(empty).collect()] == ["id", "name"]
    assert [r["column_name"] for r in profile.approx_column_roles(empty).collect()] == ["id", "name"]
    assert [r["column_name"] for r in profile.column_roles(empty, exclude=("id",)).collect()] == ["name"]


def test_nobody_is_alone_with_an_unknown_count(spark, odd_dir):
    people = spark.read.parquet(f"{odd_dir}/passengers.parquet")
    found = people.join(passengers.feature_frame(people), "passenger_id").select("sibsp", "parch", "is_alone").collect()
    assert any(r["sibsp"] is None or r["parch"] is None for r in found)
    assert all(r["is_alone"] == ("YES" if r["sibsp"] == 0 and r["parch"] == 0 else "NO") for r in found)


@pytest.mark.parametrize("text, year", [("2024-01-01", 2024), ("2024-01-01 10:00:00", 2024), ("2024-01-01\n", None), ("2024-01-01 10:00:00\n", None)])
def test_a_time_ends_where_the_text_ends(spark, text, year):
    parsed = spark.createDataFrame([(text,)], "t string").select(dates.parse_timestamp(F.col("t"))).first()[0]
    assert (parsed and parsed.year) == year


def test_a_very_long_quoted_name_keeps_its_commas(spark):
    name = 'Long, ""Name"" ' * 8000
    lines = spark.createDataFrame([(f'1,0,3,"{name}",male,22,1,0,A,7.25,,S',), ('a,"b,c",d',)], "line string")
    assert [r[0] for r in lines.select(manifest.field_count(lines["line"])).collect()] == [12, 3]


def test_parameters_of_a_stopped_write_are_fitted_again(spark, scratch_dir, monkeypatch):
    path = f"{scratch_dir}/params"
    os.makedirs(f"{path}/_temporary")
    monkeypatch.setattr(jobs, "fit_loan_transform", lambda batch, perc: {"rare_perc": perc})
    assert jobs.fitted_loan_params(spark, None, path) == {"rare_perc": 0.01}
    assert common.read_params(spark, path) == {"rare_perc": 0.01}
