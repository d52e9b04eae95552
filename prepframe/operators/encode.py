"""Encoders fitted on a DataFrame and applied as plain projections.

Most ``fit_*`` run one aggregate and keep a small dictionary on the driver
(level lists are bounded by ``max_levels``); ``transform`` adds literal
expressions, so a fitted encoder also applies to a streaming DataFrame and
never needs a join. ``fit_label_table`` keeps its levels in a table instead and
joins them, for columns with any number of levels.
"""

from __future__ import annotations

import json
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from prepframe.functions.columns import col, is_string_type, missing, q
from prepframe.operators.profile import small_distinct_counts
from prepframe.session import materialize

MAX_LEVELS = 10_000
RARE = "Rare"


class TooManyLevels(ValueError):
    """Raised when a column has more levels than an encoder keeps."""


def _levels(df: DataFrame, columns: list[str], max_levels: int) -> dict[str, list]:
    """Sorted distinct non-null values per column, in one job."""
    if not columns:
        return {}
    pairs = [F.struct(F.lit(i).alias("pos"), col(c).cast("string").alias("v"),
                      F.when(~missing(df, c), F.lit(True)).alias("ok"))
             for i, c in enumerate(columns)]
    typed = {i: df.schema[c].dataType for i, c in enumerate(columns)}
    rows = (df.select(F.inline(F.array(*pairs))).where("ok").select("pos", "v")
            .distinct()
            .limit(max_levels * len(columns) + 1).collect())
    out: dict[str, list] = {c: [] for c in columns}
    for r in rows:
        out[columns[r["pos"]]].append(r["v"])
    for i, c in enumerate(columns):
        if len(out[c]) > max_levels:
            raise TooManyLevels(f"{c} has more than {max_levels} levels")
        out[c] = sorted(_typed(v, typed[i]) for v in out[c])
    return out


def _typed(text: str, dt) -> object:
    """A level read back as text, in its column's Python type so it sorts by value."""
    if isinstance(dt, T.BooleanType):
        return text == "true"
    if isinstance(dt, (T.ByteType, T.ShortType, T.IntegerType, T.LongType)):
        return int(text)
    if isinstance(dt, (T.FloatType, T.DoubleType, T.DecimalType)):
        return float(text)
    return text


@dataclass
class LabelEncoder:
    """Codes 0..n-1 in ascending code-point order; missing takes code n."""
    levels: dict[str, list] = field(default_factory=dict)

    def codes(self, column: str) -> dict:
        return {v: i for i, v in enumerate(self.levels[column])}

    def transform(self, df: DataFrame, strict: bool = True) -> DataFrame:
        exprs = {}
        for c, lv in self.levels.items():
            mapping = F.create_map(*[x for i, v in enumerate(lv) for x in (F.lit(v), F.lit(i))]) \
                if lv else F.create_map().cast("map<string,int>")
            code = F.element_at(mapping, col(c)) if lv else F.lit(None).cast("int")
            e = F.when(missing(df, c), F.lit(len(lv)))
            if strict:
                e = e.when(code.isNull(), F.raise_error(F.concat(F.lit(f"unseen level in {c}: "),
                                                                 col(c).cast("string"))))
            exprs[c] = e.otherwise(code).cast("int")
        return df.withColumns(exprs)

    def inverse_transform(self, df: DataFrame, columns: dict[str, str] | None = None) -> DataFrame:
        """Map codes back to values; ``columns`` maps a code column to the output name."""
        columns = columns or {c: c for c in self.levels}
        exprs = {}
        for code_col, src in ((k, v) for k, v in columns.items()):
            lv = self.levels[src] if src in self.levels else self.levels[code_col]
            arr = F.array(*[F.lit(v) for v in lv]) if lv else F.array().cast("array<string>")
            c = col(code_col)
            exprs[src if src != code_col else code_col] = F.when(
                (c >= 0) & (c < F.lit(len(lv))), F.element_at(arr, c + 1))
        return df.withColumns(exprs)

    def to_json(self) -> str:
        return json.dumps(self.levels)


def fit_label_encoder(df: DataFrame, columns: list[str], max_levels: int = MAX_LEVELS) -> LabelEncoder:
    return LabelEncoder(_levels(df, columns, max_levels))


@dataclass
class LabelTable:
    """Label codes of one column as a table (level, code), so it may have any number of levels.

    Codes run from 0 to n-1 in ascending order of the levels; missing takes code n.
    """
    column: str
    codes: DataFrame
    n: int

    def transform(self, df: DataFrame) -> DataFrame:
        """Replace the column's values by their codes; a value that was not there at fit time is an error."""
        known = self.codes.select(F.col("level").alias("__level"), F.col("code").alias("__code"))
        unseen = F.raise_error(F.concat(F.lit(f"unseen level in {self.column}: "), col(self.column).cast("string")))
        code = (F.when(missing(df, self.column), F.lit(self.n)).when(F.col("__code").isNull(), unseen)
                .otherwise(F.col("__code")).cast("int"))
        return df.join(known, col(self.column) == F.col("__level"), "left").withColumn(self.column, code).drop("__level", "__code")

    def inverse_transform(self, df: DataFrame, code_column: str, output: str) -> DataFrame:
        """Add the value of each code as ``output``; the code of missing gives null."""
        known = self.codes.select(F.col("level").alias(output), F.col("code").alias("__code"))
        return df.join(known, col(code_column) == F.col("__code"), "left").drop("__code")


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Different rows with their ``number`` in the given order, from 0.

    Ranges of rows are numbered side by side, then shifted by the sizes of those before them.
    """
    ranges = materialize(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()), "levels")
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # over one row per range
    shifts = ranges.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift"))
    place = F.row_number().over(Window.partitionBy("part").orderBy(*order)) - 1
    numbered = ranges.withColumn("place", place).join(F.broadcast(shifts), "part")
    return numbered.select(*rows.columns, (F.col("place") + F.col("shift")).alias("number"))


def fit_label_table(df: DataFrame, column: str) -> LabelTable:
    """Number the levels of a column."""
    codes = _numbered(df.where(~missing(df, column)).select(col(column).alias("level")).distinct(), ["level"])
    return LabelTable(column, codes.select("level", F.col("number").cast("int").alias("code")), codes.count())


def binary_columns(df: DataFrame, columns: list[str] | None = None) -> list[str]:
    """String columns with exactly two distinct non-null values, in table order."""
    cands = [f.name for f in df.schema.fields if is_string_type(f.dataType)
             and (columns is None or f.name in columns)]
    if not cands:
        return []
    counts = small_distinct_counts(df, cands)
    return [c for c in cands if counts[c] == 2]


@dataclass
class OneHotEncoder:
    """One 0/1 column per sorted level, named ``<col>_<level>``; missing gives all zeros."""
    levels: dict[str, list] = field(default_factory=dict)
    drop_first: bool = True
    dummy_na: bool = False

    def output_columns(self, column: str) -> list[tuple[str, object]]:
        lv = self.levels[column]
        kept = lv[1:] if self.drop_first else lv
        out = [(f"{column}_{v}", v) for v in kept]
        if self.dummy_na:
            out.append((f"{column}_nan", None))
        return out

    def transform(self, df: DataFrame) -> DataFrame:
        keep = [q(c) for c in df.columns if c not in self.levels]
        new = []
        seen = set(df.columns) - set(self.levels)
        for c in self.levels:
            for name, v in self.output_columns(c):
                if name in seen:
                    raise ValueError(f"one-hot column {name} collides with an existing column")
                seen.add(name)
                if v is None:
                    e = missing(df, c).cast("int")
                else:
                    e = F.coalesce((col(c) == F.lit(v)).cast("int"), F.lit(0))
                new.append(e.alias(name))
        return df.select(*keep, *new)


def fit_one_hot(df: DataFrame, columns: list[str], drop_first: bool = True, dummy_na: bool = False,
                max_levels: int = MAX_LEVELS) -> OneHotEncoder:
    return OneHotEncoder(_levels(df, columns, max_levels), drop_first, dummy_na)


def one_hot_columns(df: DataFrame, low: int = 3, high: int = 10) -> list[str]:
    """Columns of any type with ``low`` to ``high`` distinct non-null values, in table order."""
    counts = small_distinct_counts(df, limit=max(200, 4 * high))
    return [c for c in df.columns if counts[c] is not None and low <= counts[c] <= high]


@dataclass
class RareEncoder:
    """Replaces string levels holding under ``rare_perc`` of all rows by ``Rare``.

    Only the frequent levels are stored (at most 1 / rare_perc per column), so a
    value never seen at fit time also becomes ``Rare``. Missing stays missing.
    """
    frequent: dict[str, list[str]] = field(default_factory=dict)
    rare_perc: float = 0.01
    label: str = RARE

    def encode_column(self, df: DataFrame, c: str) -> Column:
        lv = self.frequent[c]
        keep = col(c).isin(*lv) if lv else F.lit(False)
        return F.when(missing(df, c), F.lit(None).cast("string")).when(keep, col(c)).otherwise(F.lit(self.label))

    def transform(self, df: DataFrame) -> DataFrame:
        return df.withColumns({c: self.encode_column(df, c) for c in self.frequent})

    def to_json(self) -> str:
        return json.dumps({"rare_perc": self.rare_perc, "label": self.label, "frequent": self.frequent})

    @classmethod
    def from_json(cls, text: str) -> "RareEncoder":
        d = json.loads(text)
        return cls(d["frequent"], d["rare_perc"], d["label"])


def fit_rare_encoder(df: DataFrame, columns: list[str], rare_perc: float = 0.01) -> RareEncoder:
    """Keep, per column, the levels whose share of all rows (nulls included) is at least rare_perc."""
    if not columns:
        return RareEncoder({}, rare_perc)
    pairs = [F.struct(F.lit(i).alias("pos"), F.when(~missing(df, c), col(c)).alias("v")) for i, c in enumerate(columns)]
    grouped = df.select(F.inline(F.array(*pairs))).groupBy("pos", "v").count()
    rows_total = df.count()
    threshold = rare_perc * rows_total
    frequent = {c: [] for c in columns}
    # every frequent level holds at least rare_perc of the rows, so few rows come back
    for r in grouped.where(F.col("v").isNotNull() & (F.col("count") >= F.lit(threshold))).collect():
        if r["count"] / rows_total >= rare_perc:
            frequent[columns[r["pos"]]].append(r["v"])
    for c in frequent:
        frequent[c].sort()
    return RareEncoder(frequent, rare_perc)


@dataclass
class IndicatorTable:
    """Numbered levels of several sources as a table (source, level, number), for 0/1 indicators with any number of levels.

    Levels are numbered from 0 through all sources, in the order of the sources and then of the levels.
    """
    levels: DataFrame

    def transform(self, df: DataFrame, id_col: str, sources: list[Column]) -> DataFrame:
        """``id_col`` and ``indices``, the sorted numbers of all levels a row has; levels not seen at fit time add none."""
        rows = _source_levels(df, sources, col(id_col).alias(id_col))
        found = rows.join(self.levels, ["source", "level"]).groupBy(id_col).agg(F.array_sort(F.collect_set("number")).alias("indices"))
        return (df.select(col(id_col)).join(found, id_col, "left")
                .select(id_col, F.coalesce("indices", F.array().cast("array<long>")).alias("indices")))

    def inverse_transform(self, encoded: DataFrame, id_col: str) -> DataFrame:
        """A row (``id_col``, ``source``, ``level``) for every index."""
        return (encoded.select(col(id_col), F.explode("indices").alias("number")).join(self.levels, "number").select(id_col, "source", "level"))


def _source_levels(df: DataFrame, sources: list[Column], *keep: Column) -> DataFrame:
    """A row for each level in the arrays ``sources``, whose place names the source; null levels are left out."""
    def named(i: int) -> Column:
        return F.transform(F.coalesce(sources[i], F.array().cast("array<string>")), lambda v: F.struct(F.lit(i).alias("source"), v.alias("level")))

    each = [named(i) for i in range(len(sources))]
    return df.select(*keep, F.explode(F.concat(*each)).alias("e")).select("*", "e.*").drop("e").where(F.col("level").isNotNull())


def fit_indicators(df: DataFrame, sources: list[Column]) -> IndicatorTable:
    """Number all levels found in the arrays of text ``sources``."""
    levels = _source_levels(df, sources).distinct()
    return IndicatorTable(_numbered(levels, ["source", "level"]).withColumn("number", F.col("number").cast("long")))


@dataclass
class TargetEncoder:
    """Mean target of each level, overall (``means``) and among the rows outside each fold (``outside``).

    Both are tables with the column's number ``c`` and ``level``; null is a level.
    """
    columns: list[str]
    means: DataFrame
    outside: DataFrame

    def transform(self, df: DataFrame, fold: str) -> DataFrame:
        """Replace each value by its level's mean target outside the row's fold. Only for the rows given at fit time."""
        for i, c in enumerate(self.columns):
            known = self.outside.where(F.col("c") == i).select(F.col("fold").alias("__fold"), F.col("level").alias("__level"), F.col("mean").alias("__mean"))
            df = (df.join(known, (col(fold) == F.col("__fold")) & col(c).eqNullSafe(F.col("__level")), "left")
                  .withColumn(c, F.col("__mean")).drop("__fold", "__level", "__mean"))
        return df


def fit_target_encoder(df: DataFrame, columns: list[str], target: str, fold: str) -> TargetEncoder:
    """Learn mean targets per level. A level found in one fold only takes the mean of all rows outside it, null if none are left."""
    cells = F.array(*[F.struct(F.lit(i).alias("c"), col(c).cast("string").alias("level")) for i, c in enumerate(columns)])
    counts = materialize(df.select(col(fold).alias("fold"), col(target).cast("double").alias("t"), F.explode(cells).alias("e"))
                         .groupBy("e.c", "e.level", "fold").agg(F.sum("t").alias("t"), F.count("t").alias("n")), "target_counts")
    folds = counts.where("c = 0").groupBy("fold").agg(F.sum("t").alias("fold_t"), F.sum("n").alias("fold_n"))
    every = folds.agg(F.sum("fold_t").alias("all_t"), F.sum("fold_n").alias("all_n"))
    levels = counts.groupBy("c", "level").agg(F.sum("t").alias("level_t"), F.sum("n").alias("level_n"))
    ratio = lambda t, n: F.when(n > 0, t / n)
    level = levels.withColumnsRenamed({"c": "lc", "level": "ll"})
    joined = (counts.join(level, (F.col("c") == F.col("lc")) & F.col("level").eqNullSafe(F.col("ll")))
              .join(folds, "fold").join(F.broadcast(every)))  # one row
    mean = F.coalesce(ratio(F.col("level_t") - F.col("t"), F.col("level_n") - F.col("n")), ratio(F.col("all_t") - F.col("fold_t"), F.col("all_n") - F.col("fold_n")))
    outside = materialize(joined.select("c", "level", "fold", mean.alias("mean")), "target_means")
    return TargetEncoder(columns, levels.select("c", "level", ratio(F.col("level_t"), F.col("level_n")).alias("mean")), outside)
