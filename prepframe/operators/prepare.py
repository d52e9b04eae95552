"""Preparation learned from some rows and applied to others: caps, scaling and rare levels as one stored chain.

Fences, ranges and level lists come from the rows given to :func:`fit_preparation` alone, so rows prepared later, such as a
test table or a stream, never change what training rows become. The chain is small and travels as JSON.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from prepframe.functions.columns import clean_nan
from prepframe.operators.encode import RareEncoder, fit_rare_encoder
from prepframe.operators.outliers import Fence, Fences, cap, cap_column, fit_fences
from prepframe.operators.scale import MinMaxScaler, fit_minmax


@dataclass
class Preparation:
    """Fitted steps in the order they apply: cap numbers, scale them, replace rare levels."""

    fences: Fences
    scaler: MinMaxScaler
    levels: RareEncoder

    def transform(self, df: DataFrame) -> DataFrame:
        """Prepare a table or stream with the fitted columns; all other columns pass unchanged, and missing stays missing.

        Numbers beyond those seen at fit time, but within the fences, are scaled to less than 0 or more than 1.
        """
        df = clean_nan(df)
        return self.levels.transform(self.scaler.transform(cap(df, self.fences)))

    def to_dict(self) -> dict:
        return {"fences": {c: asdict(f) for c, f in self.fences.items()}, "scaler": asdict(self.scaler), "levels": asdict(self.levels)}

    def to_json(self) -> str:
        return json.dumps(self.to_dict())

    @classmethod
    def from_dict(cls, stored: dict) -> "Preparation":
        return cls(Fences({c: Fence(**f) for c, f in stored["fences"].items()}), MinMaxScaler(**stored["scaler"]), RareEncoder(**stored["levels"]))

    @classmethod
    def from_json(cls, text: str) -> "Preparation":
        return cls.from_dict(json.loads(text))


def fit_preparation(df: DataFrame, numbers: list[str], texts: list[str], rare_perc: float = 0.01) -> Preparation:
    """Learn IQR fences and the ranges of the capped values for ``numbers``, and the frequent levels of ``texts``."""
    df = clean_nan(df)
    fences = fit_fences(df, numbers)
    capped = df.select(*[cap_column(c, fences[c]).alias(c) for c in numbers])
    return Preparation(fences, fit_minmax(capped, numbers), fit_rare_encoder(df, texts, rare_perc))
