"""DuckDB SQL stating what the gem jobs return, over the raw ``gems`` view.

The LOF statements search neighbours by brute force (every pair of complete
rows), so they are meant for small test tables.
"""

from __future__ import annotations

_M = ["carat", "depth", "table_pct", "price", "x", "y", "z"]

G_CTE = ("WITH g AS (SELECT gem_id, carat, cut, color, clarity, "
         + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in ["depth", "table_pct"])
         + ", price, " + ", ".join(f"CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}" for c in ["x", "y", "z"])
         + " FROM gems), c AS (SELECT * FROM g WHERE " + " AND ".join(f"{m} IS NOT NULL" for m in _M) + ")")

NUMERIC_TABLE_SQL = f"{G_CTE} SELECT gem_id, carat, depth, table_pct, price, x, y, z FROM g"

OUTLIER_COUNTS_SQL = f"{G_CTE} " + " UNION ALL ".join(
    f"SELECT '{m}' AS column_name, lo AS low, up, count(*) FILTER (WHERE {m} < lo OR {m} > up) AS n_outliers "
    f"FROM c, (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS up FROM "
    f"(SELECT quantile_cont({m}, 0.25) AS q1, quantile_cont({m}, 0.75) AS q3 FROM c)) GROUP BY lo, up" for m in _M)

PRICE_HISTOGRAM_SQL = f"""{G_CTE},
r AS (SELECT CASE WHEN max(price) = min(price) THEN min(price) - 0.5 ELSE CAST(min(price) AS DOUBLE) END AS lo,
             CASE WHEN max(price) = min(price) THEN max(price) + 0.5 ELSE CAST(max(price) AS DOUBLE) END AS hi FROM g),
w AS (SELECT lo, (hi - lo) / 20 AS w FROM r),
b AS (SELECT least(CAST(floor((price - lo) / w) AS INTEGER), 19) AS bin FROM g, w)
SELECT CAST(s.bin AS INTEGER) AS bin, lo + s.bin * w AS lower, lo + (s.bin + 1) * w AS upper,
       (SELECT count(*) FROM b WHERE b.bin = s.bin) AS count
FROM range(20) s(bin), w"""

_DIST = "sqrt(" + " + ".join(f"(a.{m} - b.{m}) * (a.{m} - b.{m})" for m in _M) + ")"

LOF_SCORES_SQL = f"""{G_CTE},
n AS (SELECT least(20, count(*) - 1) AS k FROM c),
d AS (SELECT a.gem_id AS p, b.gem_id AS o, {_DIST} AS dist FROM c a JOIN c b ON a.gem_id <> b.gem_id),
r AS (SELECT p, o, dist, row_number() OVER (PARTITION BY p ORDER BY dist, o) AS rk FROM d),
nb AS (SELECT r.* FROM r, n WHERE rk <= k),
kd AS (SELECT p, dist AS kdist FROM r, n WHERE rk = k),
lrd AS (SELECT nb.p, 1 / (avg(greatest(nb.dist, kd.kdist)) + 1e-10) AS lrd FROM nb JOIN kd ON nb.o = kd.p GROUP BY nb.p),
s AS (SELECT nb.p AS gem_id, -avg(lo.lrd / lp.lrd) AS lof_score
      FROM nb JOIN lrd lo ON nb.o = lo.p JOIN lrd lp ON nb.p = lp.p GROUP BY nb.p)
SELECT gem_id, lof_score, CASE WHEN lof_score < -1.5 THEN -1 ELSE 1 END AS label FROM s"""

_SCORED = LOF_SCORES_SQL.replace("SELECT gem_id, lof_score, CASE WHEN lof_score < -1.5 THEN -1 ELSE 1 END AS label FROM s",
                                 "SELECT * FROM s")

LOF_SCORE_CURVE_SQL = f"""WITH scored AS ({_SCORED})
SELECT CAST(row_number() OVER (ORDER BY lof_score, gem_id) - 1 AS INTEGER) AS rank, gem_id, lof_score
FROM scored ORDER BY lof_score, gem_id LIMIT 51"""

_TH = "(SELECT lof_score FROM scored ORDER BY lof_score, gem_id LIMIT 1 OFFSET 3)"

LOF_OUTLIERS_SQL = f"""WITH scored AS ({_SCORED})
SELECT g.*, scored.lof_score FROM gems g JOIN scored USING (gem_id) WHERE scored.lof_score < {_TH}"""

LOF_CLEANING_SQL = f"""WITH scored AS ({_SCORED})
SELECT g.*, scored.lof_score FROM gems g JOIN scored USING (gem_id) WHERE scored.lof_score >= {_TH}"""

# Measurements scaled to [0, 1] over the complete rows; a constant measurement scales to 0.
_SCALED = ("s0 AS (SELECT " + ", ".join(f"min({m}) AS lo_{m}, max({m}) AS hi_{m}" for m in _M) + " FROM c), "
           "sc AS (SELECT gem_id, " + ", ".join(
               f"CASE WHEN hi_{m} = lo_{m} THEN 0.0 "
               f"ELSE (CAST({m} AS DOUBLE) - lo_{m}) / (hi_{m} - lo_{m}) END AS {m}" for m in _M)
           + " FROM c, s0)")

LOF_SCALED_SCORES_SQL = (LOF_SCORES_SQL.replace("FROM c)", "FROM sc)").replace("FROM c a JOIN c b", "FROM sc a JOIN sc b")
                         .replace(f"{G_CTE},", f"{G_CTE}, {_SCALED},", 1))
