"""Training on large tables."""

from __future__ import annotations

from prepframe.plans import passengers


def test_derived_features_are_added_without_a_join(spark, capsys):
    # passengers made up for the test
    rows = [(i, f"Doe, Mr. N{i}", "male", 3, float(20 + i), 0, i % 2, None) for i in range(8)]
    people = spark.createDataFrame(rows, "passenger_id long, name string, sex string, pclass int, age double, sibsp int, parch int, cabin string")
    derived = people.select("*", *passengers.feature_list(people))
    derived.explain()
    assert "Join" not in capsys.readouterr().out
    assert {(r["passenger_id"], r["title"], r["family_size"]) for r in derived.collect()} == {(i, "Mr", 1 + i % 2) for i in range(8)}
