"""DuckDB SQL reference queries for the forecasting jobs that do not require a trained model."""

from panelcast.queries.shared_sql import VALID_SALES_CTE

COLD_START_FORECASTS_SQL = f"""
WITH {VALID_SALES_CTE}, typed AS (
    SELECT * FROM usable LEFT JOIN stores USING (store_id)
), peers AS (
    SELECT r.*,
           (SELECT avg(weekly_sales) FROM typed t WHERE t.dept_id = r.dept_id
               AND t.store_type IS NOT DISTINCT FROM s.store_type) AS dept_in_type,
           (SELECT avg(weekly_sales) FROM typed t WHERE t.dept_id = r.dept_id) AS dept,
           (SELECT avg(weekly_sales) FROM typed t WHERE t.store_id = r.store_id) AS store
    FROM (SELECT * FROM forecast_requests WHERE COLUMNS(*) IS NOT NULL) r
    LEFT JOIN stores s USING (store_id)
)
SELECT store_id, dept_id, week_date, is_holiday,
       CASE WHEN store IS NULL THEN 'unseen_store' ELSE 'unseen_dept' END AS reason,
       CASE WHEN dept_in_type IS NOT NULL THEN 'dept_in_type' WHEN dept IS NOT NULL THEN 'dept'
            WHEN store IS NOT NULL THEN 'store' WHEN EXISTS (FROM usable) THEN 'chain' END AS basis,
       coalesce(dept_in_type, dept, store, (SELECT avg(weekly_sales) FROM usable)) AS prediction
FROM peers WHERE store IS NULL OR dept IS NULL
"""
