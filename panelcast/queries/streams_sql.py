"""DuckDB reference queries for the streaming jobs, computed in batch over the full input."""

from panelcast.queries.deliveries_sql import PARSED_LINES_CTE
from panelcast.queries.shared_sql import (
    COVARIATE_MEANS_CTE,
    CURRENT_REPORTS_CTE,
    VALID_FORECASTS_CTE,
)

STREAM_CSV_INGEST_SQL = f"""
WITH {PARSED_LINES_CTE}, lines AS (
    SELECT store_id, dept_id, week_date, weekly_sales, is_holiday, file_id
    FROM parsed WHERE accepted AND file_kind = 'train'
)
SELECT * FROM lines WHERE COLUMNS(*) IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY store_id, dept_id, week_date
    ORDER BY file_id DESC, weekly_sales DESC, is_holiday DESC) = 1
"""

STREAM_WEEKLY_TOTALS_SQL = f"""
WITH {CURRENT_REPORTS_CTE}
SELECT store_id, week_date, count(*) AS n_depts, sum(weekly_sales) AS total_sales,
       n_reports - count(*) AS n_superseded, max(reported_at) AS last_reported_at
FROM current_reports
JOIN (SELECT store_id, week_date, count(*) AS n_reports FROM usable_reports GROUP BY ALL)
    USING (store_id, week_date)
GROUP BY store_id, week_date, n_reports
"""

STREAM_ENRICH_REPORTS_SQL = f"""
WITH {COVARIATE_MEANS_CTE}
SELECT r.*, temperature, fuel_price, cpi, unemployment, c.found IS NOT NULL AS has_covariates,
       store_type, store_size
FROM (SELECT DISTINCT * FROM sales_reports) r
LEFT JOIN (SELECT *, true AS found FROM covariate_means) c
    ON c.store_id IS NOT DISTINCT FROM r.store_id
   AND c.week_date IS NOT DISTINCT FROM r.week_date
   AND c.is_holiday IS NOT DISTINCT FROM r.is_holiday
LEFT JOIN stores s ON s.store_id = r.store_id
"""

STREAM_FORECAST_ACCURACY_SQL = f"""
WITH {CURRENT_REPORTS_CTE}, {VALID_FORECASTS_CTE}
SELECT store_id, count(*) AS n_pairs, sqrt(avg(pow(prediction - weekly_sales, 2))) AS rmse,
       avg(abs(prediction - weekly_sales)) AS mae, avg(prediction - weekly_sales) AS bias,
       max(week_date) AS last_week
FROM current_reports JOIN usable_forecasts USING (store_id, dept_id, week_date)
GROUP BY store_id
"""

STREAM_REPORT_DELAYS_SQL = f"""
WITH {CURRENT_REPORTS_CTE}, delays AS (
    SELECT DISTINCT report_id, make_timestamp(epoch_us(reported_at))::DATE AS report_day,
           report_day - week_date AS delay
    FROM sales_reports
)
SELECT report_day, count(*) AS n_reports,
       count(*) FILTER (report_id NOT IN (SELECT report_id FROM usable_reports)) AS n_unusable,
       count(*) FILTER (delay > 7) AS n_late, avg(delay) AS mean_delay,
       max(delay)::INT AS max_delay
FROM delays GROUP BY report_day
"""
