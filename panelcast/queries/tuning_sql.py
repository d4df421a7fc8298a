"""DuckDB reference queries for the cross-validation and tuning trial jobs."""

from panelcast.queries.shared_sql import VALID_SALES_CTE

_FOLD_SLICES_CTE = f"""{VALID_SALES_CTE}, placed AS (
    SELECT row_number() OVER (
               ORDER BY week_date, store_id, dept_id, weekly_sales, is_holiday) - 1 AS row_pos,
           *, count(*) OVER () AS n, count(*) OVER () // 4 AS t
    FROM usable
), slices AS (
    SELECT *, CASE WHEN row_pos < n - (3 - fold) * t THEN 'train' ELSE 'valid' END AS slice_role
    FROM (SELECT *, unnest([0, 1, 2]) AS fold FROM placed)
    WHERE row_pos < n - (2 - fold) * t
)"""

EXPANDING_FOLDS_SQL = f"""
WITH {_FOLD_SLICES_CTE}
SELECT * EXCLUDE (n, t),
       CASE WHEN row_pos >= n - 3 * t THEN ((row_pos - (n - 3 * t)) // t)::INT END AS valid_fold
FROM placed
"""

FOLD_SLICES_SQL = f"""
WITH {_FOLD_SLICES_CTE}
SELECT fold, slice_role, count(*) AS n_rows, min(week_date) AS first_week,
       max(week_date) AS last_week, count(DISTINCT (store_id, dept_id)) AS n_series,
       sum(weekly_sales) AS total_sales
FROM slices GROUP BY ALL
"""

CV_SERIES_MEAN_BASELINE_SQL = f"""
WITH {_FOLD_SLICES_CTE}, predicted AS (
    SELECT *,
           avg(weekly_sales) FILTER (slice_role = 'train')
               OVER (PARTITION BY fold, store_id, dept_id) AS series_mean,
           avg(weekly_sales) FILTER (slice_role = 'train') OVER (PARTITION BY fold) AS overall,
           count(*) FILTER (slice_role = 'train') OVER (PARTITION BY fold) AS n_train
    FROM slices
), scores AS (
    SELECT fold, n_train, count(*) AS n_valid, count(*) - count(series_mean) AS n_fallback,
           sqrt(avg(pow(coalesce(series_mean, overall) - weekly_sales, 2))) AS rmse,
           avg(abs(coalesce(series_mean, overall) - weekly_sales)) AS mae
    FROM predicted WHERE slice_role = 'valid' GROUP BY fold, n_train
)
SELECT *, avg(rmse) OVER () AS cv_score FROM scores
"""


def _uniform_draw_sql(parameter: str) -> str:
    digest = f"md5(concat_ws(':', 42, run_id, model_family, trial_no, '{parameter}'))"
    return f"(('0x' || {digest}[:8])::BIGINT / 4294967296)"


TRIAL_CANDIDATES_SQL = f"""
WITH owed AS (
    SELECT run_id, model_family, unnest(range(50))::INT AS trial_no
    FROM (SELECT DISTINCT run_id, model_family FROM tuning_trials)
    WHERE model_family IN ('depthwise', 'leaf_budget')
    EXCEPT SELECT run_id, model_family, trial_no FROM tuning_trials WHERE isfinite(score)
)
SELECT *, (4 + floor(9 * {_uniform_draw_sql("max_depth")}))::INT AS max_depth,
       0.001 * pow(100, {_uniform_draw_sql("learning_rate")}) AS learning_rate,
       (100 + floor(901 * {_uniform_draw_sql("n_estimators")}))::INT AS n_estimators,
       CASE WHEN model_family = 'leaf_budget'
            THEN (10 + floor(91 * {_uniform_draw_sql("num_leaves")}))::INT END AS num_leaves,
       0.6 + 0.4 * {_uniform_draw_sql("subsample")} AS subsample,
       0.6 + 0.4 * {_uniform_draw_sql("colsample_bytree")} AS colsample_bytree
FROM owed
"""

BEST_TRIAL_SQL = """
SELECT run_id, model_family, trial_no, max_depth, learning_rate, n_estimators, num_leaves,
       subsample, colsample_bytree, score,
       (count(*) FILTER (finished) OVER one_search)::INT AS n_finished,
       (count(*) FILTER (NOT finished) OVER one_search)::INT AS n_failed
FROM (SELECT DISTINCT *, isfinite(score) IS TRUE AS finished FROM tuning_trials)
WINDOW one_search AS (PARTITION BY run_id, model_family)
QUALIFY finished AND row_number() OVER (one_search ORDER BY finished DESC, score, trial_no) = 1
"""

SEARCH_PROGRESS_SQL = """
WITH running AS (
    SELECT run_id, model_family, trial_no,
           min(score) FILTER (isfinite(score))
               OVER (PARTITION BY run_id, model_family ORDER BY trial_no) AS best_so_far
    FROM (SELECT DISTINCT * FROM tuning_trials)
), reached AS (
    SELECT *, min(trial_no) FILTER (best_so_far IS NOT NULL)
                  OVER (PARTITION BY run_id, model_family, best_so_far) AS best_trial_no
    FROM running
)
SELECT *, best_trial_no IS NOT DISTINCT FROM trial_no AS improved,
       best_so_far - min(best_so_far) OVER (PARTITION BY run_id, model_family) AS remaining_gain
FROM reached
"""

PARAMETER_SENSITIVITY_SQL = """
WITH finished AS (
    SELECT DISTINCT * REPLACE (ln(nullif(greatest(learning_rate, 0), 0)) AS learning_rate)
    FROM tuning_trials WHERE isfinite(score) AND score > 0
), cells AS (
    UNPIVOT finished
    ON max_depth, learning_rate, n_estimators, num_leaves, subsample, colsample_bytree
    INTO NAME parameter_name VALUE setting
), centred AS (
    SELECT model_family, parameter_name, setting - avg(setting) OVER one_search AS x,
           ln(score) - avg(ln(score)) OVER one_search AS y
    FROM cells WINDOW one_search AS (PARTITION BY run_id, model_family, parameter_name)
), sums AS (
    SELECT model_family, parameter_name, count(*) AS n_trials, sum(x * x) AS xx, sum(y * y) AS yy,
           CASE WHEN least(avg(x * x), avg(y * y)) >= 1e-9 THEN sum(x * y) END AS xy
    FROM centred GROUP BY model_family, parameter_name
)
SELECT model_family, parameter_name, n_trials, xy / xx AS slope, xy / sqrt(xx * yy) AS correlation
FROM sums
"""
