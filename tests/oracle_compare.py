"""Comparison of a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math

import duckdb
import pandas as pd

TABLES = ["loan_applications", "passengers", "manifest_lines", "course_reviews", "gems"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if hasattr(v, "item"):
        v = v.item()
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, float)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _key(row):
    return tuple((0, "") if v is None else (1, round(v, 6) if isinstance(v, float) else v) for v in row)


def mismatches(spark_df, expected: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> list[str]:
    """Differences between a Spark DataFrame and an expected pandas frame, ignoring row order."""
    cols = list(spark_df.columns)
    if sorted(cols) != sorted(expected.columns):
        return [f"columns differ: {cols} vs {list(expected.columns)}"]
    got = [tuple(_norm(r[c]) for c in cols) for r in spark_df.collect()]
    exp = [tuple(_norm(v) for v in row) for row in expected[cols].itertuples(index=False, name=None)]
    if len(got) != len(exp):
        return [f"row count {len(got)} vs {len(exp)}"]
    got.sort(key=_key)
    exp.sort(key=_key)
    out = []
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            if a is None or b is None:
                if a is not b:
                    out.append(f"{c}: {a!r} vs {b!r} in {g}")
            elif isinstance(a, float) and isinstance(b, float):
                if not math.isclose(a, b, rel_tol=rel, abs_tol=abs_tol):
                    out.append(f"{c}: {a!r} vs {b!r} in {g}")
            elif a != b:
                out.append(f"{c}: {a!r} vs {b!r} in {g}")
        if len(out) > 5:
            break
    return out
