"""DuckDB SQL reference queries for the feature jobs."""

from panelcast.queries.shared_sql import (
    BATCH_CTE,
    CALENDAR_PARTS,
    COVARIATE_MEANS_CTE,
    TRAINING_AND_SCORING_CTE,
    VALID_SALES_CTE,
    codes,
    days_to_holiday,
    features,
)
from panelcast.schemas import FEATURES

_MERGED_COLUMNS = """
    temperature, fuel_price, cpi, unemployment, store_type, store_size,
    (dense_rank() OVER (ORDER BY store_type NULLS LAST) - 1)::INT AS type_code,
    store_size / nullif(max(store_size) OVER (), 0) AS size_normalized, d.code AS dept_code"""

_MERGED_JOINS = f"""
JOIN {codes("dept_id", "sales_history")} d ON d.dept_id IS NOT DISTINCT FROM r.dept_id
LEFT JOIN store_covariates c
    ON c.store_id IS NOT DISTINCT FROM r.store_id
   AND c.week_date IS NOT DISTINCT FROM r.week_date
   AND c.is_holiday IS NOT DISTINCT FROM r.is_holiday
LEFT JOIN stores s ON s.store_id = r.store_id"""

MERGE_TRAINING_SOURCES_SQL = f"""
SELECT r.store_id, r.dept_id, r.week_date, r.is_holiday, r.weekly_sales, {_MERGED_COLUMNS}
FROM sales_history r {_MERGED_JOINS}
"""

MERGE_SCORING_SOURCES_SQL = f"""
SELECT r.*, {_MERGED_COLUMNS} FROM forecast_requests r {_MERGED_JOINS}
"""

TRAINING_FEATURES_SQL = f"WITH {TRAINING_AND_SCORING_CTE} SELECT * FROM training"

SCORING_FEATURES_SQL = f"WITH {TRAINING_AND_SCORING_CTE} SELECT * FROM scoring"

SCORING_FEATURES_FROZEN_SQL = f"""
WITH {VALID_SALES_CTE}, {BATCH_CTE}, {COVARIATE_MEANS_CTE}
{features("batch", "usable", "usable", "store_covariates")}
"""

STORE_LEVEL_FEATURES_SQL = f"""
WITH {VALID_SALES_CTE}, {COVARIATE_MEANS_CTE}, totals AS (
    SELECT store_id, 0 AS dept_id, week_date, sum(weekly_sales) AS weekly_sales,
           bool_or(is_holiday) AS is_holiday
    FROM usable GROUP BY store_id, week_date
)
SELECT * EXCLUDE (dept_id, dept_code) FROM ({features("totals", "totals", "totals", "totals")})
"""

_FEATURE_VALUES = ", ".join(f"{name}::DOUBLE" for name in FEATURES)
_FEATURE_MEANS = ", ".join(f"coalesce(avg({name}), 0)" for name in FEATURES)
_FEATURE_NULL_FLAGS = ", ".join(f"count({name}) < count(*)" for name in FEATURES)

FEATURE_MATRIX_SQL = f"""
WITH {TRAINING_AND_SCORING_CTE}, fitted AS (
    SELECT [{_FEATURE_MEANS}] AS means, [{_FEATURE_NULL_FLAGS}] AS gaps FROM training
), raw AS (
    SELECT *, [{_FEATURE_VALUES}] AS cells, (SELECT means FROM fitted) AS means,
           (SELECT gaps FROM fitted) AS gaps
    FROM (SELECT 'train' AS row_role, * FROM training
          UNION ALL BY NAME SELECT 'score' AS row_role, * FROM scoring)
)
SELECT row_role, store_id, dept_id, week_date, weekly_sales AS label,
       list_transform(cells, lambda cell, i: coalesce(cell, means[i]))
       || list_where(list_transform(cells, lambda cell: (cell IS NULL)::DOUBLE), gaps) AS features
FROM raw
"""

LABEL_DICTIONARIES_SQL = f"WITH {VALID_SALES_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{label}' AS label_column, {label}::VARCHAR AS label_value,
           (row_number() OVER (ORDER BY {label} NULLS LAST) - 1)::INT AS label_code,
           count(*) AS n_rows
    FROM usable LEFT JOIN stores USING (store_id) GROUP BY {label}"""
    for label in ("store_id", "dept_id", "store_type")
)

ENCODE_APPLY_SQL = f"""
WITH {VALID_SALES_CTE}
SELECT DISTINCT report_id, store_id, dept_id, s.code AS store_code, d.code AS dept_code,
       CASE WHEN store_id IS NULL OR dept_id IS NULL THEN 'missing_id'
            WHEN s.code IS NULL THEN 'unseen_store'
            WHEN d.code IS NULL THEN 'unseen_dept'
            ELSE 'encoded' END AS outcome
FROM sales_reports
LEFT JOIN {codes("store_id", "usable")} s USING (store_id)
LEFT JOIN {codes("dept_id", "usable")} d USING (dept_id)
"""

HOLIDAY_CALENDAR_SQL = """
SELECT week_date, count(*) FILTER (is_holiday) AS n_flagged_rows,
       count(*) FILTER (is_holiday IS NOT TRUE) AS n_other_rows,
       count(DISTINCT store_id) FILTER (is_holiday) AS n_flagging_stores,
       count(DISTINCT store_id) AS n_stores
FROM sales_history WHERE week_date IS NOT NULL
GROUP BY week_date HAVING bool_or(is_holiday)
"""

CALENDAR_FEATURES_SQL = """
WITH all_flags AS (
    SELECT week_date, is_holiday FROM sales_history
    UNION SELECT week_date, is_holiday FROM forecast_requests
    UNION SELECT week_date, is_holiday FROM store_covariates
)""" + " UNION ALL ".join(
    f"""
    SELECT '{table}' AS source_table, week_date, n_rows, {CALENDAR_PARTS},
           {days_to_holiday("d.week_date", table)} AS days_to_holiday,
           {days_to_holiday("d.week_date", "all_flags")} AS days_to_known_holiday
    FROM (SELECT week_date, count(*) AS n_rows FROM {table} GROUP BY ALL) d
    WHERE week_date IS NOT NULL""" for table in ("sales_history", "forecast_requests")
)

HORIZON_REQUESTS_SQL = f"""
WITH {VALID_SALES_CTE}, active AS (
    SELECT DISTINCT store_id, dept_id, max(week_date) OVER () AS last_date FROM usable
    QUALIFY week_date > last_date - 56
), days AS (
    SELECT store_id, dept_id, last_date + unnest(range(1, 26 * 7 + 1))::INT AS week_date FROM active
)
SELECT *, week_date IN (
           SELECT week_date FROM store_covariates WHERE is_holiday AND week_date IS NOT NULL
       ) AS is_holiday,
       row_number() OVER (PARTITION BY store_id, dept_id ORDER BY week_date)::INT AS weeks_ahead
FROM days WHERE isodow(week_date) = 5
"""

SALES_LAG_FEATURES_SQL = f"""
WITH {VALID_SALES_CTE}, asking AS (
    SELECT 'train' AS row_role, store_id, dept_id, week_date, is_holiday, weekly_sales FROM usable
    UNION ALL
    SELECT 'score', store_id, dept_id, week_date, is_holiday, NULL FROM forecast_requests
    WHERE COLUMNS(*) IS NOT NULL
), known AS (
    SELECT a.*, u.week_date AS sold_on, u.weekly_sales AS amount, a.week_date - sold_on AS age,
           sold_on = max(sold_on) OVER (PARTITION BY a.store_id, a.dept_id, a.week_date) AS is_last
    FROM (SELECT DISTINCT store_id, dept_id, week_date FROM asking) a
    JOIN usable u USING (store_id, dept_id) WHERE a.week_date - u.week_date >= 182
), lags AS (
    SELECT store_id, dept_id, week_date, count(*) AS n_known, avg(amount) AS known_mean,
           max(sold_on) AS last_known_date, avg(amount) FILTER (is_last) AS last_known_sales,
           avg(amount) FILTER (age <= 272) AS recent_mean,
           avg(amount) FILTER (age = 364) AS last_year_sales
    FROM known GROUP BY ALL
)
SELECT * REPLACE (coalesce(n_known, 0) AS n_known)
FROM asking LEFT JOIN lags USING (store_id, dept_id, week_date)
"""
