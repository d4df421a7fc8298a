"""Input table schemas, and the keys and column groups shared across jobs."""

TABLE_SCHEMAS = {
    "stores": "store_id BIGINT, store_type STRING, store_size INT",
    "sales_history": (
        "store_id BIGINT, dept_id BIGINT, week_date DATE, weekly_sales DOUBLE, is_holiday BOOLEAN"
    ),
    "forecast_requests": "store_id BIGINT, dept_id BIGINT, week_date DATE, is_holiday BOOLEAN",
    "store_covariates": (
        "store_id BIGINT, week_date DATE, temperature DOUBLE, fuel_price DOUBLE, cpi DOUBLE, "
        "unemployment DOUBLE, is_holiday BOOLEAN"
    ),
    "sales_reports": (
        "report_id BIGINT, store_id BIGINT, dept_id BIGINT, week_date DATE, weekly_sales DOUBLE, "
        "is_holiday BOOLEAN, reported_at TIMESTAMP"
    ),
    "issued_forecasts": (
        "store_id BIGINT, dept_id BIGINT, week_date DATE, is_holiday BOOLEAN, issued_on DATE, "
        "pred_depthwise DOUBLE, pred_leaf_budget DOUBLE"
    ),
    "tuning_trials": (
        "run_id BIGINT, model_family STRING, trial_no INT, max_depth INT, learning_rate DOUBLE, "
        "n_estimators INT, num_leaves INT, subsample DOUBLE, colsample_bytree DOUBLE, score DOUBLE"
    ),
    "csv_files": "file_id BIGINT, file_kind STRING, csv_text STRING",
}

SERIES_KEY = ("store_id", "dept_id")
SALES_KEY = (*SERIES_KEY, "week_date")
COVARIATE_KEY = ("store_id", "week_date", "is_holiday")
SEARCH_KEY = ("run_id", "model_family")

SALES_COLUMNS = (*SALES_KEY, "weekly_sales", "is_holiday")
REQUEST_COLUMNS = (*SALES_KEY, "is_holiday")

IDENTITY_FEATURES = ("store_code", "dept_code", "type_code", "size_normalized")
CALENDAR_FEATURES = (
    "holiday_flag",
    "cal_year",
    "cal_month",
    "iso_week",
    "day_of_year",
    "days_to_holiday",
)
COVARIATES = ("temperature", "fuel_price", "cpi", "unemployment")
FEATURES = (*IDENTITY_FEATURES, *CALENDAR_FEATURES, *COVARIATES)

DEPTHWISE = "depthwise"
LEAF_BUDGET = "leaf_budget"
MODEL_FAMILIES = (DEPTHWISE, LEAF_BUDGET)
HYPERPARAMETERS = (
    "max_depth",
    "learning_rate",
    "n_estimators",
    "num_leaves",
    "subsample",
    "colsample_bytree",
)
