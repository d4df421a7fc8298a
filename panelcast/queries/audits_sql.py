"""DuckDB SQL reference queries for the input audit jobs."""

from panelcast.queries.shared_sql import TRAINING_AND_SCORING_CTE, VALID_SALES_CTE

# Table name -> (key columns, predicate that holds when no required non-key value is missing).
_TABLE_CHECKS = {
    "sales_history": (
        "store_id, dept_id, week_date",
        "isfinite(weekly_sales) AND is_holiday IS NOT NULL",
    ),
    "forecast_requests": ("store_id, dept_id, week_date", "is_holiday IS NOT NULL"),
    "store_covariates": (
        "store_id, week_date, is_holiday",
        "isfinite(temperature) AND isfinite(fuel_price) AND isfinite(cpi) "
        "AND isfinite(unemployment)",
    ),
    "stores": ("store_id", "store_type IS NOT NULL AND store_size IS NOT NULL"),
}


def _violation_counts_sql(table: str, key: str, completeness_check: str) -> str:
    keyed_rows = f"(SELECT * FROM {table} WHERE {key.replace(',', ' IS NOT NULL AND')} IS NOT NULL)"
    return f"""
    SELECT '{table}' AS table_name, count(*) AS n_rows,
           count(*) - (SELECT count(*) FROM {keyed_rows}) AS n_null_key,
           (SELECT count(*) - count(DISTINCT ({key})) FROM {keyed_rows}) AS n_repeated_key,
           (SELECT count(*) FROM (
               SELECT 1 FROM (SELECT DISTINCT * FROM {keyed_rows}) GROUP BY {key} HAVING count(*) > 1
           )) AS n_conflicting_keys,
           count(*) FILTER (({completeness_check}) IS NOT TRUE) AS n_missing_value,
           count(store_id) FILTER (
               store_id NOT IN (SELECT store_id FROM stores)) AS n_unlisted_store
    FROM {table}"""


VALIDATE_INPUTS_SQL = f"""
SELECT *, n_null_key + n_repeated_key + n_conflicting_keys + n_missing_value
          + n_unlisted_store = 0 AS passed
FROM ({" UNION ALL ".join(_violation_counts_sql(table, *rules) for table, rules in _TABLE_CHECKS.items())})
"""

COVARIATE_JOIN_AUDIT_SQL = """
WITH batch_rows AS (
    SELECT 'sales_history' AS source_table, store_id, week_date, is_holiday FROM sales_history
    UNION ALL SELECT 'forecast_requests', store_id, week_date, is_holiday FROM forecast_requests
), classified AS (
    SELECT *,
           (SELECT count(*) FROM store_covariates c
            WHERE c.store_id IS NOT DISTINCT FROM r.store_id
              AND c.week_date IS NOT DISTINCT FROM r.week_date) AS any_flag,
           (SELECT count(*) FROM store_covariates c
            WHERE c.store_id IS NOT DISTINCT FROM r.store_id
              AND c.week_date IS NOT DISTINCT FROM r.week_date
              AND c.is_holiday IS NOT DISTINCT FROM r.is_holiday) AS m
    FROM batch_rows r
)
SELECT source_table, week_date,
       CASE WHEN m = 1 THEN 'matched' WHEN m > 1 THEN 'multiplied'
            WHEN any_flag > 0 THEN 'flag_mismatch' ELSE 'missing' END AS outcome,
       count(*) AS n_rows, count(DISTINCT store_id) AS n_stores,
       sum(greatest(m, 1))::BIGINT AS n_joined_rows
FROM classified GROUP BY ALL
"""

UNSEEN_LABELS_SQL = f"WITH {VALID_SALES_CTE}" + " UNION ALL ".join(
    f"""
    SELECT '{label}' AS label_column, {label} AS label_value, count(*) AS n_requests,
           min(week_date) AS first_week, max(week_date) AS last_week
    FROM forecast_requests
    WHERE {label} IS NOT NULL AND {label} NOT IN (SELECT {label} FROM usable) GROUP BY {label}"""
    for label in ("store_id", "dept_id")
)

SERIES_COVERAGE_SQL = f"""
WITH {VALID_SALES_CTE}, steps AS (
    SELECT *, (monday - lag(monday) OVER (PARTITION BY store_id, dept_id ORDER BY monday)) // 7 - 1
              AS gap
    FROM (SELECT store_id, dept_id, date_trunc('week', week_date)::DATE AS monday,
                 min(week_date) AS first_date, max(week_date) AS last_date
          FROM usable GROUP BY ALL)
), sold AS (
    SELECT store_id, dept_id, min(first_date) AS first_date, max(last_date) AS last_date,
           count(*) AS n_sold, sum(gap) AS n_missing, max(gap) AS longest
    FROM steps GROUP BY ALL
), asked AS (
    SELECT store_id, dept_id, count(DISTINCT date_trunc('week', week_date)) AS n_asked
    FROM forecast_requests WHERE COLUMNS(*) IS NOT NULL GROUP BY ALL
)
SELECT store_id, dept_id, first_date, last_date, coalesce(n_sold, 0)::INT AS n_weeks,
       coalesce(n_missing, 0)::INT AS n_missing_weeks, coalesce(longest, 0)::INT AS longest_gap,
       coalesce(n_asked, 0)::INT AS n_requested_weeks,
       CASE WHEN n_asked IS NULL THEN 'history_only'
            WHEN n_sold IS NULL THEN 'requests_only' ELSE 'both' END AS coverage
FROM sold FULL JOIN asked USING (store_id, dept_id)
"""

BATCH_STATISTIC_SKEW_SQL = f"""
WITH {TRAINING_AND_SCORING_CTE}
SELECT store_id, count(*) AS n_requests, t.type_code AS train_type_code,
       s.type_code AS batch_type_code, t.size_normalized AS train_size,
       s.size_normalized AS batch_size,
       t.type_code <> s.type_code OR t.size_normalized IS DISTINCT FROM s.size_normalized AS differs
FROM scoring s
JOIN (SELECT DISTINCT store_id, type_code, size_normalized FROM training) t USING (store_id)
GROUP BY ALL
"""

SALES_OUTLIERS_SQL = f"""
WITH {VALID_SALES_CTE}, memberships AS (
    SELECT *, ['series_and_holiday', 'series', 'dept', 'chain'][width] AS basis,
           [dept_id, store_id, is_holiday::BIGINT][:4 - width] AS peers
    FROM (SELECT *, unnest([1, 2, 3, 4]) AS width FROM (SELECT DISTINCT * FROM usable))
), centred AS (
    SELECT *, weekly_sales - middle AS excess
    FROM memberships JOIN (
        SELECT peers, count(*) AS n_peers, quantile_disc(weekly_sales, 0.5) AS middle
        FROM memberships GROUP BY peers) USING (peers)
), scattered AS (
    SELECT * FROM centred JOIN (
        SELECT peers, 1.4826 * coalesce(
            nullif(quantile_disc(abs(excess), 0.5), 0),
            CASE WHEN count(*) FILTER (excess <> 0) >= 9
                 THEN quantile_disc(abs(excess), 0.5) FILTER (excess <> 0) END) AS scatter
        FROM centred GROUP BY peers) USING (peers)
    WHERE n_peers >= 9 OR basis = 'chain'
), judged AS (
    SELECT *, coalesce(arg_min(scatter, width) OVER own, 0) AS deviation FROM scattered
    WINDOW own AS (PARTITION BY store_id, dept_id, week_date, weekly_sales, is_holiday)
    QUALIFY width = min(width) OVER own
)
SELECT usable.*, basis, n_peers, excess
FROM usable JOIN judged USING (store_id, dept_id, week_date, weekly_sales, is_holiday)
WHERE abs(excess) > 6 * greatest(deviation, 0.01 * abs(middle))
"""
