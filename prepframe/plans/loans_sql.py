"""DuckDB SQL stating what the loan-application jobs return, over the raw ``loan_applications`` view.

Every statement starts from ``apps``: distinct rows (copies are exact) with NaN
read as null. Column lists come from the delivered schema.
"""

from __future__ import annotations

from prepframe.sources.tables import LOAN_APPLICATION_SCHEMA

_FIELDS = [(f.name, f.dataType.simpleString()) for f in LOAN_APPLICATION_SCHEMA.fields]
_NAMES = [n for n, _ in _FIELDS]
_NON_STRING = [n for n, t in _FIELDS if t != "string"]
_STRINGS = [n for n, t in _FIELDS if t == "string"]


def _clean(name: str, kind: str) -> str:
    return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}" if kind == "double" else name


APPS_CTE = ("WITH la AS (SELECT DISTINCT * FROM loan_applications), apps AS (SELECT "
            + ", ".join(_clean(n, t) for n, t in _FIELDS) + " FROM la)")

_NUMERIC_LONG = ("num_long AS (UNPIVOT (SELECT " + ", ".join(f"CAST({n} AS DOUBLE) AS {n}" for n in _NON_STRING)
                 + " FROM apps) ON COLUMNS(*) INTO NAME column_name VALUE v)")

# every column as text, for distinct counts and level tables
_AS_TEXT = {n: f"CASE WHEN {n} = trunc({n}) THEN CAST(CAST({n} AS HUGEINT) AS VARCHAR) ELSE CAST({n} AS VARCHAR) END" if t == "double"
            else f"CAST({n} AS VARCHAR)" for n, t in _FIELDS}
_TEXT_LONG = ("txt_long AS (UNPIVOT (SELECT target AS __t, " + ", ".join(f"{_AS_TEXT[n]} AS {n}" for n in _NAMES)
              + " FROM apps) ON COLUMNS(* EXCLUDE (__t)) INTO NAME column_name VALUE level)")

_POSITIONS = "pos(column_name, position, data_type) AS (VALUES " + ", ".join(
    f"('{n}', {i + 1}, '{t}')" for i, (n, t) in enumerate(_FIELDS)) + ")"

_ROLES = ("roles AS (SELECT p.column_name, p.position, p.data_type, coalesce(d.n, 0) AS n_distinct, "
          "CASE WHEN p.data_type = 'string' AND coalesce(d.n, 0) > 20 THEN 'high_cardinality' "
          "WHEN p.data_type = 'string' THEN 'categorical' WHEN coalesce(d.n, 0) < 10 THEN 'categorical' "
          "ELSE 'numeric' END AS role FROM pos p LEFT JOIN "
          "(SELECT column_name, count(DISTINCT level) AS n FROM txt_long GROUP BY column_name) d USING (column_name))")

OUTLIER_REPORT_SQL = f"""{APPS_CTE}, {_NUMERIC_LONG}, {_TEXT_LONG}, {_POSITIONS}, {_ROLES},
q AS (SELECT column_name, quantile_cont(v, 0.25) AS q1, quantile_cont(v, 0.75) AS q3 FROM num_long
      WHERE column_name IN (SELECT column_name FROM roles WHERE role = 'numeric' AND column_name <> 'sk_id_curr')
      GROUP BY column_name),
f AS (SELECT column_name, q1, q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS up FROM q)
SELECT f.column_name, f.q1, f.q3, f.low, f.up,
       count(*) FILTER (WHERE v < low) AS n_low, count(*) FILTER (WHERE v > up) AS n_up,
       count(*) FILTER (WHERE v < low OR v > up) > 0 AS has_outlier
FROM f JOIN num_long USING (column_name) GROUP BY ALL"""

TABLE_INFO_SQL = f"{APPS_CTE} " + " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, {i + 1} AS position, '{t}' AS data_type, count(*) AS n_rows, "
    f"count({n}) AS non_null FROM apps" for i, (n, t) in enumerate(_FIELDS))

COLUMN_ROLES_SQL = f"""{APPS_CTE}, {_TEXT_LONG}, {_POSITIONS}, {_ROLES}
SELECT column_name, data_type, n_distinct, role FROM roles"""

ENCODING_CANDIDATES_SQL = f"""{APPS_CTE}, {_TEXT_LONG}, {_POSITIONS}, {_ROLES}
SELECT column_name, n_distinct,
       CASE WHEN data_type = 'string' AND n_distinct = 2 THEN 'binary' ELSE 'one_hot' END AS candidate
FROM roles WHERE (data_type = 'string' AND n_distinct = 2) OR n_distinct BETWEEN 3 AND 10"""

CAPPED_INCOME_BY_ORGANIZATION_SQL = f"""{APPS_CTE},
q AS (SELECT quantile_cont(amt_income_total, 0.25) AS q1, quantile_cont(amt_income_total, 0.75) AS q3 FROM apps),
b AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS up FROM q)
SELECT organization_type, count(*) AS n,
       count(*) FILTER (WHERE amt_income_total < lo OR amt_income_total > up) AS n_outliers,
       avg(CASE WHEN amt_income_total < lo THEN lo WHEN amt_income_total > up THEN up
                ELSE amt_income_total END) AS capped_mean,
       avg(CAST(target AS DOUBLE)) AS target_mean
FROM apps, b GROUP BY organization_type"""

DESCRIBE_SQL = f"""{APPS_CTE}, {_NUMERIC_LONG}
SELECT column_name, count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
       quantile_cont(v, 0.25) AS p25, quantile_cont(v, 0.5) AS p50, quantile_cont(v, 0.75) AS p75,
       max(v) AS max
FROM num_long GROUP BY column_name"""

_SUMMARY_PS = [0.05, 0.10, 0.20, 0.30, 0.40, 0.50, 0.60, 0.70, 0.80, 0.90, 0.95, 0.99]
INCOME_SUMMARY_SQL = f"{APPS_CTE}, s AS (SELECT count(amt_income_total) AS count, avg(amt_income_total) AS mean, " \
    "stddev_samp(amt_income_total) AS std, min(amt_income_total) AS min, max(amt_income_total) AS max, " \
    + ", ".join(f"quantile_cont(amt_income_total, {p}) AS p{round(p * 100):02d}" for p in _SUMMARY_PS) \
    + " FROM apps) " + " UNION ALL ".join(
        f"SELECT '{s}' AS statistic, CAST({s} AS DOUBLE) AS value FROM s"
        for s in ["count", "mean", "std", "min", "max"] + [f"p{round(p * 100):02d}" for p in _SUMMARY_PS])

OCCUPATION_COUNTS_SQL = f"""{APPS_CTE}
SELECT occupation_type, count(*) AS count,
       CAST(row_number() OVER (ORDER BY count(*) DESC, occupation_type) AS INTEGER) AS rank
FROM apps WHERE occupation_type IS NOT NULL GROUP BY occupation_type"""

_LEVELS = f"""{APPS_CTE}, {_TEXT_LONG}, {_POSITIONS}, {_ROLES},
total AS (SELECT count(*) AS n FROM apps),
cats AS (SELECT column_name FROM roles WHERE role = 'categorical' AND column_name <> 'sk_id_curr'),
lv AS (SELECT column_name, level, count(*) AS count, avg(CAST(__t AS DOUBLE)) AS target_mean
       FROM txt_long WHERE column_name IN (SELECT column_name FROM cats) GROUP BY column_name, level),
nl AS (SELECT column_name, count(*) AS n_levels FROM lv GROUP BY column_name)"""

CATEGORY_SUMMARY_SQL = f"""{_LEVELS}
SELECT column_name, level, count, 100.0 * count / total.n AS percent FROM lv, total"""

RARE_ANALYSIS_SQL = f"""{_LEVELS}
SELECT lv.column_name, nl.n_levels, lv.level, lv.count, CAST(lv.count AS DOUBLE) / total.n AS ratio, lv.target_mean
FROM lv JOIN nl USING (column_name), total"""

INCOME_TYPE_TARGET_SQL = f"""{APPS_CTE}
SELECT name_income_type, avg(CAST(target AS DOUBLE)) AS target_mean, count(*) AS count
FROM apps WHERE name_income_type IS NOT NULL GROUP BY name_income_type"""

AMOUNT_COLUMNS_SQL = f"{APPS_CTE} SELECT sk_id_curr, " + ", ".join(
    n for n in _NAMES if "amt" in n) + " FROM apps"

TOP_INCOMES_SQL = f"""{APPS_CTE}
SELECT CAST(row_number() OVER (ORDER BY amt_income_total DESC, sk_id_curr) AS INTEGER) AS rank,
       sk_id_curr, amt_income_total
FROM apps WHERE amt_income_total IS NOT NULL ORDER BY amt_income_total DESC, sk_id_curr LIMIT 10"""

_MISS = f"{APPS_CTE}, m AS (" + " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, {i} AS pos, count(*) - count({n}) AS n_miss, count({n}) AS n_present, "
    f"count(*) AS n_rows FROM apps" for i, n in enumerate(_NAMES)) + ")"

MISSING_OVERVIEW_SQL = f"{_MISS} SELECT sum(n_miss) > 0 AS any_missing, CAST(sum(n_miss) AS BIGINT) AS n_missing_cells FROM m"

MISSING_COUNTS_SQL = f"""{_MISS}
SELECT column_name, n_miss, n_present, 100.0 * n_miss / n_rows AS pct_miss,
       CAST(row_number() OVER (ORDER BY n_miss DESC, column_name) AS INTEGER) AS rank FROM m"""

MISSING_COLUMNS_SQL = f"{_MISS} SELECT column_name, n_miss > 0 AS has_gaps FROM m"

COMPLETENESS_SQL = f"{_MISS} SELECT column_name, n_present, CAST(n_present AS DOUBLE) / n_rows AS fraction FROM m"

NULLITY_PATTERNS_SQL = f"""{APPS_CTE},
p AS (SELECT concat({", ".join(f"CASE WHEN {n} IS NULL THEN '1' ELSE '0' END" for n in _NAMES)}) AS pattern FROM apps)
SELECT pattern, count(*) AS count,
       CAST(length(pattern) - length(replace(pattern, '1', '')) AS INTEGER) AS n_missing_cols
FROM p GROUP BY pattern"""

MISSING_VS_TARGET_SQL = f"{APPS_CTE}, gaps AS (SELECT * FROM ({' UNION ALL '.join(f'''SELECT '{n}' AS column_name, count(*) - count({n}) AS n_miss FROM apps''' for n in _NAMES)}) WHERE n_miss > 0) " + " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, CAST({n} IS NULL AS INTEGER) AS na_flag, avg(CAST(target AS DOUBLE)) AS target_mean, "
    f"count(*) AS count FROM apps WHERE '{n}' IN (SELECT column_name FROM gaps) GROUP BY 2"
    for n in _NAMES)


def _pair(a: str, b: str) -> str:
    return (f"SELECT '{a}' AS col_a, '{b}' AS col_b, CASE WHEN count(*) >= 2 AND var_samp({a}) > 0 AND "
            f"var_samp({b}) > 0 THEN corr({b}, {a}) END AS corr FROM apps "
            f"WHERE {a} IS NOT NULL AND {b} IS NOT NULL")


CORRELATION_MATRIX_SQL = f"{APPS_CTE} " + " UNION ALL ".join(
    _pair(a, b) for a in _NON_STRING for b in _NON_STRING)

CORRELATION_SCREEN_SQL = f"{APPS_CTE}, c AS (" + " UNION ALL ".join(
    _pair(a, b) for i, a in enumerate(_NON_STRING) for b in _NON_STRING[i + 1:]) + """)
SELECT col_b AS drop_col, col_a AS other_col, abs(corr) AS abs_corr FROM c WHERE abs(corr) > 0.90"""

_AMOUNTS = ["amt_income_total", "amt_credit", "amt_annuity", "amt_goods_price"]
AMOUNT_MINMAX_SCALE_SQL = f"{APPS_CTE}, r AS (SELECT " + ", ".join(
    f"min({c}) AS lo_{c}, max({c}) AS hi_{c}" for c in _AMOUNTS) + " FROM apps) SELECT sk_id_curr, " + ", ".join(
    f"CASE WHEN hi_{c} = lo_{c} THEN CASE WHEN {c} IS NOT NULL THEN 0.0 END "
    f"ELSE ({c} - lo_{c}) / (hi_{c} - lo_{c}) END AS {c}" for c in _AMOUNTS) + " FROM apps, r"

_BINARY = ["name_contract_type", "flag_own_car", "flag_own_realty", "emergency_state_mode"]
BINARY_ENCODING_SQL = f"{APPS_CTE} SELECT sk_id_curr, " + ", ".join(
    f"CAST(CASE WHEN {c} IS NULL THEN (SELECT count(DISTINCT {c}) FROM apps) "
    f"ELSE (SELECT count(DISTINCT x.{c}) FROM apps x WHERE x.{c} < apps.{c}) END AS INTEGER) AS {c}"
    for c in _BINARY) + " FROM apps"

RARE_ENCODING_SQL = f"{APPS_CTE}, total AS (SELECT count(*) AS n FROM apps), " + ", ".join(
    f"f_{c} AS (SELECT {c} AS v FROM apps, total WHERE {c} IS NOT NULL GROUP BY {c}, total.n "
    f"HAVING CAST(count(*) AS DOUBLE) / total.n >= 0.01)" for c in _STRINGS) + " SELECT sk_id_curr, " + ", ".join(
    f"CASE WHEN {c} IS NULL THEN NULL WHEN {c} IN (SELECT v FROM f_{c}) THEN {c} ELSE 'Rare' END AS {c}"
    for c in _STRINGS) + " FROM apps"

APPLICATION_LOAD_SQL = f"{APPS_CTE} SELECT * FROM apps"


FEATURE_EXTRACTION_SQL = """
WITH loans AS (
  SELECT DISTINCT sk_id_curr, amt_credit, amt_income_total, amt_annuity, nullif(amt_goods_price, 'nan'::DOUBLE) AS amt_goods_price,
         nullif(days_employed, 365243) AS days_employed, days_birth, [ext_source_1, ext_source_2, ext_source_3] AS scores
  FROM loan_applications)
SELECT sk_id_curr, amt_credit / nullif(amt_income_total, 0) AS credit_income_ratio, amt_annuity / nullif(amt_income_total, 0) AS annuity_income_ratio,
       amt_credit / nullif(amt_annuity, 0) AS credit_annuity_ratio, amt_credit / nullif(amt_goods_price, 0) AS credit_goods_ratio,
       days_employed / nullif(days_birth, 0) AS employed_age_ratio, CAST(list_count(scores) AS INTEGER) AS ext_source_count, list_avg(scores) AS ext_source_mean
FROM loans
"""
