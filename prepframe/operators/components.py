"""Principal components of numeric columns, from one aggregation of standardised products."""

from __future__ import annotations

from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prepframe.functions.columns import col


def _standardised(name: str, mean: float | None, deviation: float | None) -> Column:
    return (col(name).cast("double") - F.lit(mean)) / F.lit(deviation) if deviation else F.lit(0.0)


@dataclass
class Components:
    """Means, population deviations and unit directions, enough to project further rows."""

    columns: list[str]
    means: list[float | None]
    deviations: list[float | None]
    directions: list[list[float]]

    def scores(self) -> list[Column]:
        """The place of a row along each direction; null if it lacks a column that varies."""
        values = [_standardised(*c) for c in zip(self.columns, self.means, self.deviations)]
        return [sum((v * F.lit(w) for v, w in zip(values[1:], d[1:])), values[0] * F.lit(d[0])) for d in self.directions]

    def to_dict(self) -> dict:
        return asdict(self)


def fit_components(df: DataFrame, columns: list[str], n: int) -> Components:
    """The ``n`` directions of largest variance of the standardised columns, over rows without gaps in them.

    A constant column counts as 0. The entry of largest absolute value of a direction is positive.
    """
    moments = df.agg(*[f(col(c).cast("double")) for c in columns for f in (F.avg, F.stddev_pop)]).first()
    means, deviations = list(moments[::2]), list(moments[1::2])
    values = [_standardised(*c) for c in zip(columns, means, deviations)]
    pairs = [(i, j) for i in range(len(columns)) for j in range(i + 1)]
    products = df.agg(*[F.avg(values[i] * values[j]).alias(f"p{i}_{j}") for i, j in pairs]).first()
    covariance = np.zeros((len(columns), len(columns)))
    for (i, j), value in zip(pairs, products):
        covariance[i, j] = covariance[j, i] = value or 0.0
    directions = np.linalg.eigh(covariance)[1][:, ::-1][:, :n].T
    largest = np.take_along_axis(directions, np.abs(directions).argmax(axis=1)[:, None], axis=1)
    return Components(columns, means, deviations, (directions * np.sign(largest)).tolist())
