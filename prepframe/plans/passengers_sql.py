"""DuckDB SQL stating what the passenger jobs return, over the raw ``passengers`` view."""

from __future__ import annotations

from prepframe.sources.tables import PASSENGER_SCHEMA

_FIELDS = [(f.name, f.dataType.simpleString()) for f in PASSENGER_SCHEMA.fields]
_NAMES = [n for n, _ in _FIELDS]


def _clean(name: str, kind: str) -> str:
    return f"CASE WHEN isnan({name}) THEN NULL ELSE {name} END AS {name}" if kind == "double" else name


P_CTE = "WITH p AS (SELECT " + ", ".join(_clean(n, t) for n, t in _FIELDS) + " FROM passengers)"

_AGE_FENCE = ("af AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS up FROM "
              "(SELECT quantile_cont(age, 0.25) AS q1, quantile_cont(age, 0.75) AS q3 FROM p))")

AGE_OUTLIER_IDS_SQL = f"{P_CTE}, {_AGE_FENCE} SELECT passenger_id, age FROM p, af WHERE age < lo OR age > up"

AGE_OUTLIER_PREVIEW_SQL = f"""{P_CTE}, {_AGE_FENCE},
o AS (SELECT p.* FROM p, af WHERE age < lo OR age > up),
m AS (SELECT count(*) AS n FROM o)
SELECT o.* FROM o, m WHERE m.n <= 10 OR passenger_id IN (SELECT passenger_id FROM o ORDER BY passenger_id LIMIT 5)"""

FARE_BOXPLOT_SQL = f"""{P_CTE},
q AS (SELECT quantile_cont(fare, 0.25) AS q1, quantile_cont(fare, 0.5) AS median, quantile_cont(fare, 0.75) AS q3 FROM p),
f AS (SELECT q1, median, q3, q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS up FROM q)
SELECT q1, median, q3, low, up, min(fare) FILTER (WHERE fare >= low AND fare <= up) AS whisker_low,
       max(fare) FILTER (WHERE fare >= low AND fare <= up) AS whisker_high,
       count(*) FILTER (WHERE fare < low OR fare > up) AS n_fliers, count(fare) AS n
FROM p, f GROUP BY ALL"""

DISTINCT_COUNTS_SQL = f"{P_CTE} " + " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, count(DISTINCT {n}) AS n_distinct, "
    f"count(DISTINCT {n}) + CAST(count(*) > count({n}) AS BIGINT) AS n_distinct_with_null FROM p" for n in _NAMES)

EMBARKED_VALUES_SQL = f"{P_CTE} SELECT DISTINCT embarked FROM p"

CABIN_COUNT_BY_SURVIVAL_SQL = f"{P_CTE} SELECT survived, count(cabin) AS cabin_count, count(*) AS n FROM p GROUP BY survived"

FIRST_CLASS_WITHOUT_CABIN_SQL = f"{P_CTE} SELECT passenger_id, name, fare FROM p WHERE pclass = 1 AND cabin IS NULL"

HEAD_SQL = f"{P_CTE} SELECT * FROM p ORDER BY passenger_id LIMIT 5"

_ANY_NULL = " OR ".join(f"{n} IS NULL" for n in _NAMES)
INCOMPLETE_ROWS_SQL = f"{P_CTE} SELECT * FROM p WHERE {_ANY_NULL}"
COMPLETE_ROWS_SQL = f"{P_CTE} SELECT * FROM p WHERE NOT ({_ANY_NULL})"

_MISS = f"{P_CTE}, m AS (" + " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, count(*) - count({n}) AS n_miss, count(*) AS n_rows FROM p" for n in _NAMES) + ")"

MISSING_TABLE_SQL = f"""{_MISS}
SELECT column_name, n_miss, round_even(100.0 * n_miss / n_rows, 2) AS ratio,
       CAST(row_number() OVER (ORDER BY n_miss DESC, column_name) AS INTEGER) AS rank
FROM m WHERE n_miss > 0"""

MISSING_VS_TARGET_SQL = f"{_MISS} " + " UNION ALL ".join(
    f"SELECT '{n}' AS column_name, CAST({n} IS NULL AS INTEGER) AS na_flag, avg(CAST(survived AS DOUBLE)) AS target_mean, "
    f"count(*) AS count FROM p WHERE (SELECT n_miss FROM m WHERE column_name = '{n}') > 0 GROUP BY 2" for n in _NAMES)

_GAPS = ["age", "sibsp", "parch", "ticket", "fare", "cabin", "embarked"]
MISSING_FLAGS_SQL = f"{P_CTE} SELECT passenger_id, " + ", ".join(
    f"CAST({c} IS NULL AS INTEGER) AS {c}_NA_FLAG" for c in _GAPS) + " FROM p"

BINARY_ENCODING_SQL = f"""{P_CTE}
SELECT passenger_id, CAST(CASE WHEN sex IS NULL THEN (SELECT count(DISTINCT sex) FROM p)
       ELSE (SELECT count(DISTINCT x.sex) FROM p x WHERE x.sex < p.sex) END AS INTEGER) AS sex FROM p"""

SEX_LABEL_DECODE_SQL = f"""{P_CTE}
SELECT passenger_id, CAST(CASE WHEN sex IS NULL THEN (SELECT count(DISTINCT sex) FROM p)
       ELSE (SELECT count(DISTINCT x.sex) FROM p x WHERE x.sex < p.sex) END AS INTEGER) AS sex_code,
       sex AS sex_decoded FROM p"""

ONE_HOT_ENCODING_SQL = f"""{P_CTE}
SELECT passenger_id, survived, pclass, age, sibsp, parch, fare,
       CAST(coalesce(sex = 'male', false) AS INTEGER) AS sex_male,
       CAST(coalesce(embarked = 'Q', false) AS INTEGER) AS embarked_Q,
       CAST(coalesce(embarked = 'S', false) AS INTEGER) AS embarked_S FROM p"""

FARE_MINMAX_ROUNDTRIP_SQL = f"""{P_CTE}, r AS (SELECT min(fare) AS lo, max(fare) AS hi FROM p),
s AS (SELECT passenger_id, fare, CASE WHEN hi = lo THEN CASE WHEN fare IS NOT NULL THEN 0.0 END
      ELSE (fare - lo) / (hi - lo) END AS fare_scaled, lo, hi FROM p, r)
SELECT passenger_id, fare, fare_scaled, fare_scaled * (hi - lo) + lo AS fare_restored FROM s"""

AGE_SCALING_BINNING_SQL = f"""{P_CTE},
r AS (SELECT min(age) AS lo, max(age) AS hi, quantile_cont(age, [0.0, 0.2, 0.4, 0.6, 0.8, 1.0]) AS e FROM p),
b AS (SELECT passenger_id, age, CASE WHEN hi = lo THEN CASE WHEN age IS NOT NULL THEN 0.0 END
             ELSE (age - lo) / (hi - lo) END AS age_scaled,
             CASE WHEN age IS NOT NULL THEN CAST((age > e[2]) AS INTEGER) + CAST((age > e[3]) AS INTEGER)
                  + CAST((age > e[4]) AS INTEGER) + CAST((age > e[5]) AS INTEGER) END AS age_bin, e FROM p, r)
SELECT passenger_id, age, age_scaled, age_bin, e[age_bin + 1] AS bin_lower, e[age_bin + 2] AS bin_upper FROM b"""

_TITLE = r"nullif(regexp_extract(name, ' ([A-Za-z]+)\.', 1), '')"
_BAND = ("CASE WHEN age IS NULL THEN NULL WHEN age <= 21 THEN 'young' WHEN age >= 50 THEN 'senior' "
         "ELSE 'mature' END")
_DR = r"len(list_filter(regexp_extract_all(name, '[^\s\x1c-\x1f]+'), lambda t: starts_with(t, 'Dr')))"
_QUARTILE = ("qe AS (SELECT quantile_cont(age * pclass, [0.0, 0.25, 0.5, 0.75, 1.0]) AS e FROM p)")
_CUT = ("CASE WHEN age * pclass IS NULL THEN NULL WHEN age * pclass <= e[2] THEN 'D' "
        "WHEN age * pclass <= e[3] THEN 'C' WHEN age * pclass <= e[4] THEN 'B' ELSE 'A' END")

TITLE_SUMMARY_SQL = f"""{P_CTE}
SELECT {_TITLE} AS title, avg(CAST(survived AS DOUBLE)) AS survived_mean, count(age) AS age_count, avg(age) AS age_mean
FROM p WHERE {_TITLE} IS NOT NULL GROUP BY 1"""

SEX_AGE_BAND_RATES_SQL = f"""{P_CTE}
SELECT {_BAND} || sex AS sex_cat, avg(CAST(survived AS DOUBLE)) AS survived_mean, count(*) AS count
FROM p WHERE age IS NOT NULL GROUP BY 1"""

AGE_PCLASS_QUARTILE_RATES_SQL = f"""{P_CTE}, {_QUARTILE}
SELECT {_CUT} AS age_pclass_cut, avg(CAST(survived AS DOUBLE)) AS survived_mean, count(*) AS count
FROM p, qe WHERE age IS NOT NULL GROUP BY 1"""

FEATURE_EXTRACTION_SQL = f"""{P_CTE}, {_QUARTILE}
SELECT passenger_id, CAST(cabin IS NOT NULL AS INTEGER) AS cabin_bool,
       CASE WHEN sibsp + parch = 0 THEN 'YES' ELSE 'NO' END AS is_alone,
       CAST(length(name) AS INTEGER) AS name_count,
       CAST(len(string_split(name, ' ')) AS INTEGER) AS name_word_count,
       CAST({_DR} AS INTEGER) AS name_dr, {_TITLE} AS title,
       age * pclass AS age_pclass, CAST(sibsp + parch + 1 AS INTEGER) AS family_size,
       {_BAND} || sex AS sex_cat, {_CUT} AS age_pclass_cut
FROM p, qe"""

OUTLIER_CAPPING_SQL = f"""{P_CTE},
f AS (SELECT quantile_cont(age, 0.25) AS a1, quantile_cont(age, 0.75) AS a3,
             quantile_cont(fare, 0.25) AS f1, quantile_cont(fare, 0.75) AS f3 FROM p),
b AS (SELECT a1 - 1.5 * (a3 - a1) AS alo, a3 + 1.5 * (a3 - a1) AS aup,
             f1 - 1.5 * (f3 - f1) AS flo, f3 + 1.5 * (f3 - f1) AS fup FROM f)
SELECT passenger_id, survived, pclass, name, sex,
       CASE WHEN age < alo THEN alo WHEN age > aup THEN aup ELSE age END AS age, sibsp, parch, ticket,
       CASE WHEN fare < flo THEN flo WHEN fare > fup THEN fup ELSE fare END AS fare, cabin, embarked
FROM p, b"""

ONE_HOT_WITH_MISSING_SQL = """
SELECT * EXCLUDE (embarked), CAST(embarked IS NOT DISTINCT FROM 'C' AS INTEGER) AS embarked_C,
       CAST(embarked IS NOT DISTINCT FROM 'Q' AS INTEGER) AS embarked_Q, CAST(embarked IS NOT DISTINCT FROM 'S' AS INTEGER) AS embarked_S,
       CAST(embarked IS NULL AS INTEGER) AS embarked_nan
FROM passengers
"""

TITLE_AGE_IMPUTATION_SQL = """
WITH titled AS (
  SELECT passenger_id, CASE WHEN isnan(age) THEN NULL ELSE age END AS age,
         nullif(regexp_extract(name, ' ([A-Za-z]+)\\.', 1), '') AS title FROM passengers),
grouped AS (
  SELECT *, CASE WHEN title IS NULL THEN NULL
                 WHEN count(*) OVER (PARTITION BY title) < 0.01 * count(*) OVER () THEN 'Rare' ELSE title END AS title_group FROM titled)
SELECT passenger_id, title_group, age,
       coalesce(age, CASE WHEN title_group IS NOT NULL THEN avg(age) OVER (PARTITION BY title_group) END, avg(age) OVER ()) AS age_filled
FROM grouped
"""
