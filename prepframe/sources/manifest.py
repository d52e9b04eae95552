"""Parsing raw passenger-manifest CSV lines into a typed passenger table.

Each row of the input is one physical line of a CSV file (file name, 1-based
line number, text). Line 1 of a file is its header. A data line is split with
Spark's CSV parser (``from_csv``): fields are separated by commas, a field in
double quotes may hold commas, and two double quotes inside it stand for one.
The parser pads short lines with nulls, so the number of fields is counted
separately: the commas left once quoted fields are removed, plus one.

A cell is missing when it is empty or one of the usual missing-value tokens. A
line is good when it has exactly 12 fields, its integer columns hold integers
and its decimal columns decimals (or are missing). Good lines become typed rows;
the rest are quarantined with their raw text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Header of every manifest file, in field order.
HEADER = ["PassengerId", "Survived", "Pclass", "Name", "Sex", "Age", "SibSp", "Parch",
          "Ticket", "Fare", "Cabin", "Embarked"]
# Output column names and types, in the same order.
OUTPUT = [("passenger_id", "bigint"), ("survived", "int"), ("pclass", "int"), ("name", "string"),
          ("sex", "string"), ("age", "double"), ("sibsp", "int"), ("parch", "int"),
          ("ticket", "string"), ("fare", "double"), ("cabin", "string"), ("embarked", "string")]
# Cell texts read as missing (besides the empty cell), as pandas' CSV reader treats them.
MISSING_TOKENS = ["NA", "N/A", "n/a", "nan", "NaN", "-nan", "-NaN", "NULL", "null", "None",
                  "#N/A", "#N/A N/A", "#NA", "<NA>", "1.#IND", "1.#QNAN", "-1.#IND", "-1.#QNAN"]

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# A quoted stretch; a doubled quote ends one and begins the next, so no comma inside a field is counted.
QUOTED_FIELD = r'"[^"]*"'
_SCHEMA = ", ".join(f"f{i} string" for i in range(len(HEADER)))
_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE",
            "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def field_count(line: Column) -> Column:
    """Number of fields: commas outside quoted fields, plus one."""
    bare = F.regexp_replace(line, QUOTED_FIELD, "")
    return F.length(bare) - F.length(F.regexp_replace(bare, ",", "")) + 1


def _cell(field: Column) -> Column:
    """The cell text, or null when the cell counts as missing."""
    return F.when(~((field == "") | field.isin(*MISSING_TOKENS)), field)


def parse_lines(lines: DataFrame) -> DataFrame:
    """Add the 12 typed columns and a ``good`` flag to (file_name, line_no, line) rows of data lines."""
    # inline() splits each line once; as a plain column it would be split again for every use of a cell
    parsed = lines.select("*", F.inline(F.array(F.from_csv(F.col("line"), _SCHEMA, _OPTIONS))))
    cells = [_cell(F.col(f"f{i}")) for i in range(len(HEADER))]
    count_ok = field_count(F.col("line")) == len(HEADER)
    typed = []
    checks = F.lit(True)
    for cell, (name, kind) in zip(cells, OUTPUT):
        if kind in ("bigint", "int"):
            value = F.when(cell.rlike(INTEGER_PATTERN), cell.try_cast(kind))
            checks = checks & (cell.isNull() | value.isNotNull())
        elif kind == "double":
            value = F.when(cell.rlike(DECIMAL_PATTERN), cell.try_cast("double"))
            checks = checks & (cell.isNull() | value.isNotNull())
        else:
            value = cell
        typed.append(value.alias(name))
    good = F.coalesce(count_ok & checks, F.lit(False))
    return parsed.select("file_name", "line_no", "line", *typed, good.alias("good"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header of each file."""
    return lines.where(F.col("line_no") > 1)


def good_rows(parsed: DataFrame) -> DataFrame:
    return parsed.where("good").select("file_name", "line_no", *[n for n, _ in OUTPUT])


def quarantined(parsed: DataFrame) -> DataFrame:
    return parsed.where(~F.col("good")).select("file_name", "line_no", "line")
