"""Reading delimited text files with a header, missing-value tokens and type inference.

Spark's CSV reader takes a single ``nullValue``, and one ``NA`` cell makes its
schema inference read a numeric column as text. So every cell is read as text
first, the usual missing-value tokens become null, and one aggregate decides per
column whether all present cells are integers (bigint), numbers (double) or
neither (string); the columns are then cast. Doubled quotes inside a quoted
field stand for one quote, and line breaks inside quotes belong to the cell.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from prepframe.functions.columns import col, q
from prepframe.functions.dates import parse_timestamp
from prepframe.sources.manifest import DECIMAL_PATTERN, INTEGER_PATTERN, MISSING_TOKENS


def read_csv(spark: SparkSession, path: str, header: bool = True, sep: str = ",", texts: tuple[str, ...] = (),
             times: dict[str, str] | None = None) -> DataFrame:
    """Read CSV files under ``path`` into typed columns, missing tokens as null.

    Columns named in ``texts`` stay text whatever they hold; ``times`` gives the format of columns with times, where other
    text becomes null. A file is read by one task, since only its beginning tells which quotes open a cell; deliver large
    tables as many files.
    """
    raw = (spark.read.option("header", str(header).lower()).option("sep", sep)
           .option("quote", '"').option("escape", '"').option("inferSchema", "false")
           .option("nullValue", "").option("mode", "PERMISSIVE").option("multiLine", "true")
           .option("maxCharsPerColumn", "-1").csv(path))
    cleaned = raw.select(*[F.when(~col(c).isin(*MISSING_TOKENS), col(c)).alias(c) for c in raw.columns])
    times = times or {}
    typed = infer_types(cleaned, skip=(*texts, *times))
    return typed.withColumns({c: parse_timestamp(col(c), pattern) for c, pattern in times.items()}) if times else typed


def infer_types(df: DataFrame, skip: tuple[str, ...] = ()) -> DataFrame:
    """Cast text columns, but for those to ``skip``, to bigint or double when every present cell parses as one."""
    inferred = [c for c in df.columns if c not in skip]
    if not inferred:
        return df
    checks = []
    for i, c in enumerate(inferred):
        v = col(c)
        checks.append(F.bool_and(v.isNull() | (v.rlike(INTEGER_PATTERN) & v.try_cast("bigint").isNotNull()))
                      .alias(f"i{i}"))
        checks.append(F.bool_and(v.isNull() | v.rlike(DECIMAL_PATTERN)).alias(f"d{i}"))
        checks.append(F.count(v).alias(f"n{i}"))
    row = df.agg(*checks).first()
    out = {}
    for i, c in enumerate(inferred):
        present = row[f"n{i}"] > 0
        if present and row[f"i{i}"]:
            out[c] = col(c).try_cast("bigint").alias(c)
        elif present and row[f"d{i}"]:
            out[c] = col(c).try_cast("double").alias(c)
    return df.select(*[out.get(c, F.col(q(c))) for c in df.columns])
