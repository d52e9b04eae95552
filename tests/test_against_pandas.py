"""Jobs whose results SQL cannot state, compared with pandas over the same rows."""

from __future__ import annotations

import math

import pytest

from prepframe.plans import loans, passengers
from prepframe.sources import tables


def test_nullity_correlation_of_loans(spark, sf0001):
    gaps = tables.loan_applications(spark, sf0001).toPandas().isna().astype(float)
    gaps = gaps.loc[:, gaps.nunique() == 2]
    want = gaps.corr()
    got = loans.nullity_correlation(spark, sf0001).collect()
    assert {frozenset((r["col_a"], r["col_b"])) for r in got} == {frozenset((a, b)) for a in want for b in want if a < b}
    assert len(got) == len(want) * (len(want) - 1) // 2
    for r in got:
        assert r["corr"] == pytest.approx(want.loc[r["col_a"], r["col_b"]], abs=1e-9)


def test_groups_of_the_passenger_feature_tests(spark, sf0001):
    people = tables.passengers(spark, sf0001).toPandas()
    family = people["sibsp"] + people["parch"]
    doctors = people["name"].map(lambda name: sum(token.startswith("Dr") for token in name.split()), na_action="ignore")
    groups = {"cabin": (people["cabin"].notna(), people["cabin"].isna()),
              "alone": (family == 0, family > 0),
              "dr": (doctors == 1, doctors == 0)}
    got = {r["test"]: r for r in passengers.feature_tests(spark, sf0001).collect()}
    assert got.keys() == groups.keys()
    for name, (first, second) in groups.items():
        x1, n1, x2, n2 = people["survived"][first].sum(), first.sum(), people["survived"][second].sum(), second.sum()
        r = got[name]
        assert (r["x1"], r["n1"], r["x2"], r["n2"]) == (x1, n1, x2, n2)
        p = (x1 + x2) / (n1 + n2)
        z = (x1 / n1 - x2 / n2) / math.sqrt(p * (1 - p) * (1 / n1 + 1 / n2))
        assert r["z"] == pytest.approx(z)
        assert r["p_value"] == pytest.approx(math.erfc(abs(z) / math.sqrt(2)))
