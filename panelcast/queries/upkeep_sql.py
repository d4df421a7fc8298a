"""DuckDB reference queries that fully recompute the output of the table maintenance jobs."""

from panelcast.queries.shared_sql import (
    COVARIATE_MEANS_CTE,
    CURRENT_REPORTS_CTE,
    VALID_FORECASTS_CTE,
    features,
)

_MERGED_HISTORY_CTE = f"""{CURRENT_REPORTS_CTE}, merged AS (
    SELECT store_id, dept_id, week_date, weekly_sales, is_holiday, report_id,
           CASE WHEN EXISTS (
               SELECT 1 FROM sales_history h WHERE h.store_id = r.store_id
                  AND h.dept_id = r.dept_id AND h.week_date = r.week_date
           ) THEN 'updated' ELSE 'inserted' END AS row_state
    FROM current_reports r
    UNION ALL
    SELECT *, NULL, 'kept'
    FROM sales_history ANTI JOIN current_reports USING (store_id, dept_id, week_date)
)"""

UPSERT_SALES_REPORTS_SQL = f"WITH {_MERGED_HISTORY_CTE} SELECT * FROM merged"

UPSERT_LATEST_FORECASTS_SQL = f"""
WITH {VALID_FORECASTS_CTE}, runs AS (
    SELECT store_id, dept_id, week_date, issued_on, max(prediction) AS prediction
    FROM usable_forecasts GROUP BY ALL
)
SELECT *, lead(issued_on) OVER newest_first AS previous_issued_on,
       lead(prediction) OVER newest_first AS previous_prediction,
       prediction - lead(prediction) OVER newest_first AS revision
FROM runs
WINDOW newest_first AS (PARTITION BY store_id, dept_id, week_date ORDER BY issued_on DESC)
QUALIFY row_number() OVER newest_first = 1
"""

REFRESH_TRAINING_FEATURES_SQL = f"""
WITH {_MERGED_HISTORY_CTE}, {COVARIATE_MEANS_CTE}, usable AS (
    SELECT * FROM (SELECT * EXCLUDE (report_id, row_state) FROM merged)
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(weekly_sales)
)
{features("usable", "usable", "usable", "usable")}
"""
