"""DuckDB SQL stating what the course-review jobs return, over the raw ``course_reviews`` view.

The date statements take the reference date 2025-01-01.
"""

from __future__ import annotations

R_CTE = ("WITH r AS (SELECT DISTINCT * FROM course_reviews), "
         "rv AS (SELECT review_id, course_id, rating, timestamp, enrolled, "
         "CASE WHEN isnan(progress) THEN NULL ELSE progress END AS progress, "
         "CASE WHEN isnan(questions_asked) THEN NULL ELSE questions_asked END AS questions_asked, "
         "questions_answered, ingested_at FROM r)")

_TS = (r"CASE WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}') "
       r"THEN try_strptime(timestamp, '%Y-%m-%d %H:%M:%S') "
       r"WHEN regexp_full_match(timestamp, '\d{4}-\d{2}-\d{2}') THEN try_strptime(timestamp, '%Y-%m-%d') END")

DATE_FEATURES_SQL = f"""{R_CTE}, t AS (SELECT review_id, {_TS} AS ts FROM rv)
SELECT review_id, ts, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month,
       CAST(day(ts) AS INTEGER) AS day, dayname(ts) AS day_name, CAST(hour(ts) AS INTEGER) AS hour,
       CAST(minute(ts) AS INTEGER) AS minute, CAST(second(ts) AS INTEGER) AS second,
       CAST(dayofyear(ts) AS INTEGER) AS day_of_year, CAST(day(last_day(ts)) AS INTEGER) AS days_in_month,
       CAST(2025 - year(ts) AS INTEGER) AS year_diff,
       CAST(12 * (2025 - year(ts)) + 1 - month(ts) AS INTEGER) AS month_diff
FROM t WHERE ts IS NOT NULL"""

PROGRESS_QUANTILES_SQL = f"{R_CTE} " + " UNION ALL ".join(
    f"SELECT {p} AS p, quantile_cont(progress, {p}) AS value FROM rv" for p in [0.01, 0.25, 0.5, 0.75, 0.99])

QUESTIONS_CAPPED_BY_COURSE_SQL = f"""{R_CTE},
q AS (SELECT quantile_cont(questions_asked, 0.25) AS q1, quantile_cont(questions_asked, 0.75) AS q3 FROM rv),
b AS (SELECT q1 - 1.5 * (q3 - q1) AS lo, q3 + 1.5 * (q3 - q1) AS up FROM q)
SELECT course_id, count(*) AS n, count(*) FILTER (WHERE questions_asked < lo OR questions_asked > up) AS n_outliers,
       avg(CASE WHEN questions_asked < lo THEN lo WHEN questions_asked > up THEN up ELSE questions_asked END) AS capped_mean
FROM rv, b GROUP BY course_id"""

MONTHLY_RATINGS_SQL = """
WITH reviews AS (
  SELECT DISTINCT review_id, course_id, rating,
         coalesce(try_strptime(timestamp, '%Y-%m-%d %H:%M:%S'), try_strptime(timestamp, '%Y-%m-%d')) AS ts,
         coalesce(try_strptime(enrolled, '%Y-%m-%d %H:%M:%S'), try_strptime(enrolled, '%Y-%m-%d')) AS enrolled
  FROM course_reviews),
months AS (
  SELECT course_id, CAST(year(ts) AS INTEGER) AS year, CAST(month(ts) AS INTEGER) AS month, count(*) AS n_reviews, sum(rating) AS total,
         median(epoch(ts - enrolled) / 86400) AS median_days_enrolled
  FROM reviews WHERE ts IS NOT NULL GROUP BY ALL)
SELECT course_id, year, month, n_reviews, total / n_reviews AS rating_mean,
       sum(total) OVER w / sum(n_reviews) OVER w AS rating_to_date, median_days_enrolled
FROM months WINDOW w AS (PARTITION BY course_id ORDER BY year, month)
"""
