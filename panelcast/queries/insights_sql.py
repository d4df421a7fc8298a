"""DuckDB SQL reference queries for the descriptive analytics jobs."""

from panelcast.queries.shared_sql import (
    COVARIATE_MEANS_CTE,
    TRAINING_AND_SCORING_CTE,
    VALID_SALES_CTE,
    VALID_FORECASTS_CTE,
)
from panelcast.schemas import FEATURES

FORECAST_ROLLUP_SQL = f"""
WITH {VALID_FORECASTS_CTE}, kept AS (
    SELECT * FROM usable_forecasts LEFT JOIN stores USING (store_id)
    QUALIFY row_number() OVER (
        PARTITION BY store_id, dept_id, week_date ORDER BY issued_on DESC, prediction DESC) = 1
)
SELECT CASE grouping(store_type, store_id) WHEN 0 THEN 'store' WHEN 1 THEN 'type' ELSE 'chain' END
           AS rollup_level,
       week_date, store_type, store_id, count(*) AS n_series, sum(prediction) AS total_forecast
FROM kept GROUP BY week_date, ROLLUP (store_type, store_id)
"""

HOLIDAY_LIFT_SQL = f"""
WITH {VALID_SALES_CTE}, series AS (
    SELECT store_id, dept_id, avg(weekly_sales) FILTER (is_holiday) AS holiday,
           avg(weekly_sales) FILTER (NOT is_holiday) AS ordinary
    FROM usable GROUP BY ALL HAVING count(DISTINCT is_holiday) = 2
)
SELECT dept_id, count(*) AS n_stores, avg(holiday) AS holiday_mean, avg(ordinary) AS ordinary_mean,
       avg(holiday) / nullif(avg(ordinary), 0) AS lift
FROM series GROUP BY dept_id
"""

COVARIATE_CORRELATION_SQL = f"""
WITH {VALID_SALES_CTE}, {COVARIATE_MEANS_CTE}, cells AS (
    UNPIVOT (SELECT * FROM usable JOIN covariate_means USING (store_id, week_date, is_holiday))
    ON temperature, fuel_price, cpi, unemployment INTO NAME covariate VALUE reading
), centred AS (
    SELECT dept_id, covariate, reading - avg(reading) OVER series AS x,
           weekly_sales - avg(weekly_sales) OVER series AS y
    FROM cells WINDOW series AS (PARTITION BY store_id, dept_id, covariate)
), sums AS (
    SELECT dept_id, covariate, count(*) AS n_rows, sum(x * x) AS xx, sum(y * y) AS yy,
           CASE WHEN least(avg(x * x), avg(y * y)) >= 1e-9 THEN sum(x * y) END AS xy
    FROM centred GROUP BY dept_id, covariate
)
SELECT dept_id, covariate, n_rows, xy / xx AS slope, xy / sqrt(xx * yy) AS correlation FROM sums
"""

_UNPIVOTED_FEATURES = f"""
    unnest({list(FEATURES)}) AS feature_name, unnest([{", ".join(FEATURES)}]::DOUBLE[]) AS cell"""

FEATURE_DRIFT_SQL = f"""
WITH {TRAINING_AND_SCORING_CTE}, trained AS (
    SELECT feature_name, avg((cell IS NULL)::INT) AS train_null_share, avg(cell) AS train_mean,
           min(cell) AS train_min, max(cell) AS train_max, stddev_pop(cell) AS train_std
    FROM (SELECT {_UNPIVOTED_FEATURES} FROM training) GROUP BY ALL
), scored AS (
    SELECT feature_name, avg((cell IS NULL)::INT) AS score_null_share, avg(cell) AS score_mean,
           count(*) FILTER (cell < train_min OR cell > train_max) AS outside
    FROM (SELECT {_UNPIVOTED_FEATURES} FROM scoring) LEFT JOIN trained USING (feature_name) GROUP BY ALL
)
SELECT feature_name, train_null_share, score_null_share, train_mean, score_mean, train_min,
       train_max, train_std, coalesce(outside, 0) AS n_outside
FROM (SELECT unnest({list(FEATURES)}) AS feature_name)
LEFT JOIN trained USING (feature_name) LEFT JOIN scored USING (feature_name)
"""
