"""Common table expressions (CTEs) shared by the SQL queries of several modules."""

VALID_SALES_CTE = """
usable AS (
    SELECT * FROM sales_history
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(weekly_sales)
)"""

BATCH_CTE = """
batch AS (
    SELECT * FROM forecast_requests
    WHERE week_date IS NOT NULL AND is_holiday IS NOT NULL
      AND store_id IN (SELECT store_id FROM usable)
      AND dept_id IN (SELECT dept_id FROM usable)
)"""

COVARIATE_MEANS_CTE = """
covariate_means AS (
    SELECT store_id, week_date, is_holiday,
           avg(temperature) FILTER (isfinite(temperature)) AS temperature,
           avg(fuel_price) FILTER (isfinite(fuel_price)) AS fuel_price,
           avg(cpi) FILTER (isfinite(cpi)) AS cpi,
           avg(unemployment) FILTER (isfinite(unemployment)) AS unemployment
    FROM store_covariates GROUP BY ALL
)"""

VALID_FORECASTS_CTE = """
usable_forecasts AS (
    SELECT *, (pred_depthwise + pred_leaf_budget) / 2 AS prediction
    FROM issued_forecasts WHERE isfinite(pred_depthwise) AND isfinite(pred_leaf_budget)
)"""

CURRENT_REPORTS_CTE = """
usable_reports AS (
    SELECT DISTINCT * FROM sales_reports
    WHERE COLUMNS(*) IS NOT NULL AND isfinite(weekly_sales)
), current_reports AS (
    SELECT * FROM usable_reports
    QUALIFY row_number() OVER (
        PARTITION BY store_id, dept_id, week_date ORDER BY reported_at DESC, report_id DESC) = 1
)"""

CALENDAR_PARTS = """
    year(week_date)::INT AS cal_year, month(week_date)::INT AS cal_month,
    weekofyear(week_date)::INT AS iso_week, dayofyear(week_date)::INT AS day_of_year"""


def codes(column: str, table: str) -> str:
    """Build a subquery that label-encodes the distinct values of ``column`` as ``code``."""
    return f"""(
        SELECT {column}, (row_number() OVER (ORDER BY {column} NULLS LAST) - 1)::INT AS code
        FROM (SELECT DISTINCT {column} FROM {table} LEFT JOIN stores USING (store_id)))"""


def days_to_holiday(date_column: str, calendar_table: str) -> str:
    """Build an expression for days from ``date_column`` to the next holiday in the calendar."""
    return f"""coalesce((
        SELECT min(h.week_date) FROM (SELECT DISTINCT week_date FROM {calendar_table} WHERE is_holiday) h
        WHERE h.week_date >= {date_column}) - {date_column}, 365)::INT"""


def features(
    input_table: str, training_table: str, stats_table: str, calendar_table: str
) -> str:
    """Build the feature query for ``input_table``.

    Store and department encodings are fitted on ``training_table``, and store type encoding and
    size normalization on ``stats_table``. Holiday dates come from ``calendar_table``.
    """
    return f"""
    SELECT r.* EXCLUDE (is_holiday), sc.code AS store_code, dc.code AS dept_code,
           tc.code AS type_code,
           s.store_size / (
               SELECT nullif(max(store_size), 0) FROM {stats_table} JOIN stores USING (store_id)
           ) AS size_normalized,
           is_holiday::INT AS holiday_flag, {CALENDAR_PARTS},
           {days_to_holiday("r.week_date", calendar_table)} AS days_to_holiday,
           temperature, fuel_price, cpi, unemployment
    FROM {input_table} r
    LEFT JOIN stores s USING (store_id)
    LEFT JOIN covariate_means USING (store_id, week_date, is_holiday)
    LEFT JOIN {codes("store_id", training_table)} sc USING (store_id)
    LEFT JOIN {codes("dept_id", training_table)} dc USING (dept_id)
    LEFT JOIN {codes("store_type", stats_table)} tc
        ON tc.store_type IS NOT DISTINCT FROM s.store_type"""


TRAINING_AND_SCORING_CTE = f"""{VALID_SALES_CTE}, {BATCH_CTE}, {COVARIATE_MEANS_CTE},
training AS ({features("usable", "usable", "usable", "usable")}),
scoring AS ({features("batch", "usable", "batch", "batch")})"""
