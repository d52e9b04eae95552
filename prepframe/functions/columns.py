"""Column helpers shared by every operator: quoting, type tests and the missing rule.

Spark has two notions of a gap in a float column, ``NULL`` and ``NaN``, and
``NaN`` is counted by ``count`` and sorts above every number. The library uses
one notion: a value is missing when it is null, or NaN in a float column.
``clean_nan`` turns NaN into null once, so that every later statistic and
comparison sees plain nulls.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def q(name: str) -> str:
    """Quote a column name so dots, spaces and backticks are taken literally."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(q(name))


def is_float_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.FloatType, T.DoubleType))


def is_numeric_type(dt: T.DataType) -> bool:
    return isinstance(dt, T.NumericType)


def is_string_type(dt: T.DataType) -> bool:
    return isinstance(dt, (T.StringType, T.VarcharType, T.CharType))


def field_type(df: DataFrame, name: str) -> T.DataType:
    return df.schema[name].dataType


def missing(df: DataFrame, name: str) -> Column:
    """True when the cell is null, or NaN in a float column."""
    c = col(name)
    if is_float_type(field_type(df, name)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def clean_nan(df: DataFrame) -> DataFrame:
    """Replace NaN by null in every float column; other columns pass unchanged."""
    exprs = []
    for f in df.schema.fields:
        c = col(f.name)
        if is_float_type(f.dataType):
            exprs.append(F.when(~F.isnan(c), c).alias(f.name))
        else:
            exprs.append(c)
    return df.select(*exprs)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    """Columns of numeric type in table order, except those named in ``exclude``."""
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if is_numeric_type(f.dataType) and f.name not in skip]


def non_string_columns(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if not is_string_type(f.dataType) and f.name not in skip]


def string_columns(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    skip = set(exclude)
    return [f.name for f in df.schema.fields
            if is_string_type(f.dataType) and f.name not in skip]


def as_level_text(df: DataFrame, name: str) -> Column:
    """A value as text for level tables: text unchanged, whole numbers in plain digits, others as Spark prints them."""
    c = col(name)
    if is_string_type(field_type(df, name)):
        return c
    if is_float_type(field_type(df, name)):
        whole = c.cast("decimal(38,0)")
        return F.when(whole.cast("double") == c, whole.cast("string")).otherwise(c.cast("string"))
    return c.cast("string")


def round_half_even(c: Column, decimals: int = 2) -> Column:
    """Round like NumPy: scale, round half to even, unscale."""
    scale = float(10 ** decimals)
    return F.rint(c * F.lit(scale)) / F.lit(scale)
