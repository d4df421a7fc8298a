"""DuckDB SQL reference queries for the accuracy jobs."""

from panelcast.queries.shared_sql import VALID_FORECASTS_CTE

PAIRS_CTE = f"""{VALID_FORECASTS_CTE}, pairs AS (
    SELECT f.*, s.weekly_sales AS y, prediction - s.weekly_sales AS error,
           ceil((week_date - issued_on) / 7)::INT AS weeks_ahead
    FROM usable_forecasts f JOIN sales_history s USING (store_id, dept_id, week_date)
    WHERE isfinite(s.weekly_sales)
)"""

_MODELS = {
    "depthwise": "pred_depthwise",
    "leaf_budget": "pred_leaf_budget",
    "ensemble": "prediction",
}

EVALUATE_FORECASTS_SQL = f"WITH {PAIRS_CTE}" + " UNION ALL ".join(f"""
    SELECT '{name}' AS model_name, count(*) AS n_pairs, sqrt(avg(pow(y - p, 2))) AS rmse,
           avg(abs(y - p)) AS mae,
           CASE WHEN count(*) = 1 THEN 'NaN'::DOUBLE
                WHEN min(y) = max(y) THEN bool_and(y = p)::DOUBLE
                ELSE 1 - avg(pow(y - p, 2)) / var_pop(y) END AS r2,
           CASE WHEN bool_or(y = 0 AND p = 0) THEN 'NaN'::DOUBLE
                WHEN bool_or(y = 0) THEN 'Infinity'::DOUBLE
                ELSE 100 * avg(abs((y - p) / nullif(y, 0))) END AS mape,
           100 * avg(abs((y - p) / nullif(y, 0))) AS mape_nonzero
    FROM (SELECT y, {column} AS p FROM pairs)""" for name, column in _MODELS.items())

CV_MEAN_SCORE_SQL = f"WITH {PAIRS_CTE}" + " UNION ALL ".join(f"""
    SELECT '{name}' AS model_name, count(*)::INT AS n_folds, avg(rmse) AS cv_score,
           min(rmse) AS best_rmse, max(rmse) AS worst_rmse,
           (SELECT sqrt(avg(pow(y - {column}, 2))) FROM pairs) AS pooled_rmse
    FROM (SELECT sqrt(avg(pow(y - {column}, 2))) AS rmse FROM pairs GROUP BY issued_on)
    HAVING count(*) > 0""" for name, column in _MODELS.items())

ACCURACY_BY_SEGMENT_SQL = f"""
WITH {PAIRS_CTE}
SELECT ['type_holiday', 'type', 'holiday', 'total'][grouping(store_type, is_holiday) + 1]
           AS segment_level,
       store_type, is_holiday, count(*) AS n_pairs, sqrt(avg(error * error)) AS rmse,
       avg(abs(error)) AS mae, avg(error) AS bias,
       100 * avg(abs(error / nullif(y, 0))) AS mape_nonzero
FROM pairs LEFT JOIN stores USING (store_id)
GROUP BY CUBE (store_type, is_holiday) HAVING count(*) > 0
"""

ACCURACY_BY_HORIZON_SQL = f"""
WITH {PAIRS_CTE}
SELECT weeks_ahead, count(*) AS n_pairs, sqrt(avg(pow(pred_depthwise - y, 2))) AS rmse_depthwise,
       sqrt(avg(pow(pred_leaf_budget - y, 2))) AS rmse_leaf_budget,
       sqrt(avg(error * error)) AS rmse_ensemble,
       avg(abs(pred_depthwise - pred_leaf_budget)) AS mean_disagreement
FROM pairs GROUP BY weeks_ahead
"""

WORST_SERIES_PER_STORE_SQL = f"""
WITH {PAIRS_CTE}
SELECT store_id,
       row_number() OVER (PARTITION BY store_id ORDER BY sum(error * error) DESC, dept_id)::INT
           AS error_rank,
       dept_id, count(*) AS n_pairs, sqrt(avg(error * error)) AS rmse, avg(error) AS bias,
       sum(error * error) / nullif(sum(sum(error * error)) OVER (PARTITION BY store_id), 0)
           AS error_share
FROM pairs GROUP BY store_id, dept_id QUALIFY error_rank <= 3
"""

SEASONAL_NAIVE_SKILL_SQL = f"""
WITH {PAIRS_CTE}, last_year AS (
    SELECT store_id, dept_id, week_date + 364 AS week_date, avg(weekly_sales) AS naive
    FROM sales_history WHERE isfinite(weekly_sales) GROUP BY ALL
)
SELECT dept_id, count(*) AS n_pairs, count(naive) AS n_compared,
       avg(abs(error)) FILTER (naive IS NOT NULL) AS mae_forecast,
       avg(abs(naive - y)) AS mae_naive, 1 - mae_forecast / nullif(mae_naive, 0) AS skill
FROM pairs LEFT JOIN last_year USING (store_id, dept_id, week_date) GROUP BY dept_id
"""

BLEND_WEIGHT_SQL = f"""
WITH {PAIRS_CTE}, weights AS (
    SELECT dept_id, least(1, greatest(0, coalesce(
               sum((y - pred_leaf_budget) * (pred_depthwise - pred_leaf_budget))
               / nullif(sum(pow(pred_depthwise - pred_leaf_budget, 2)), 0), 0.5))) AS w
    FROM pairs GROUP BY dept_id
)
SELECT dept_id, count(*) AS n_pairs, w AS best_weight,
       sqrt(avg(pow(w * pred_depthwise + (1 - w) * pred_leaf_budget - y, 2))) AS rmse_best,
       sqrt(avg(error * error)) AS rmse_equal
FROM pairs JOIN weights USING (dept_id) GROUP BY dept_id, w
"""

APPROX_ERROR_QUANTILES_SQL = f"""
WITH {PAIRS_CTE}, sorted AS (
    SELECT dept_id, weeks_ahead, count(*) AS n_pairs, list_sort(list(y - prediction)) AS residuals
    FROM pairs GROUP BY ALL
)
SELECT dept_id, weeks_ahead, percent_point, n_pairs,
       residuals[(percent_point * n_pairs + 99) // 100] AS residual_quantile
FROM (SELECT *, unnest([5, 50, 95]) AS percent_point FROM sorted)
"""

INTERVAL_COVERAGE_SQL = f"""
WITH {VALID_FORECASTS_CTE}, pairs AS (
    SELECT issued_on, dept_id, week_date, ceil((week_date - issued_on) / 7)::INT AS weeks_ahead,
           weekly_sales - forecast AS residual
    FROM (SELECT issued_on, store_id, dept_id, week_date, max(prediction) AS forecast
          FROM usable_forecasts GROUP BY ALL)
    JOIN sales_history USING (store_id, dept_id, week_date)
    WHERE isfinite(weekly_sales)
), pools AS (
    SELECT c.issued_on, c.dept_id, c.weeks_ahead,
           list(e.residual) FILTER (e.dept_id = c.dept_id) AS own,
           list(e.residual) FILTER (e.residual IS NOT NULL) AS everyone
    FROM (SELECT DISTINCT issued_on, dept_id, weeks_ahead FROM pairs) c
    LEFT JOIN pairs e
        ON e.weeks_ahead = c.weeks_ahead AND greatest(e.issued_on, e.week_date) < c.issued_on
    GROUP BY ALL
), offsets AS (
    SELECT issued_on, dept_id, weeks_ahead, if(len(own) >= 20, 'dept', 'all') AS basis,
           list_sort(if(basis = 'dept', own, everyone)) AS earlier,
           coalesce(len(earlier), 0) AS n_earlier,
           earlier[(5 * n_earlier + 99) // 100] AS lower_offset,
           earlier[(95 * n_earlier + 99) // 100] AS upper_offset
    FROM pools
)
SELECT *, 1 - (n_below + n_above) / n_pairs AS coverage FROM (
    SELECT issued_on, dept_id, weeks_ahead, count(*) AS n_pairs, basis, n_earlier, lower_offset,
           upper_offset, sum((residual < lower_offset)::INT)::BIGINT AS n_below,
           sum((residual > upper_offset)::INT)::BIGINT AS n_above
    FROM pairs JOIN offsets USING (issued_on, dept_id, weeks_ahead) GROUP BY ALL)
"""
