"""Jobs that join the inputs and prepare features."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.concurrency import run_concurrently
from panelcast.operators import features, holidays, planning
from panelcast.operators.encoding import Encoding, encode_reports
from panelcast.operators.joins import prune_covariates_by_date
from panelcast.operators.lags import LagConfig, build_lag_features
from panelcast.operators.matrix import MatrixLayout
from panelcast.operators.screening import filter_invalid_sales, filter_valid_sales
from panelcast.plans import scoring
from panelcast.queries.presets import TRAINING_TABLES
from panelcast.schemas import REQUEST_COLUMNS, SALES_KEY
from panelcast.sources.outputs import quarantine, replacing
from panelcast.sources.tables import read_table, read_tables
from panelcast.sources.workspace import resolve_job_folder


def merge_training_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the raw history to covariates and stores, adding store type and department codes."""
    sales, covariates, stores = read_tables(spark, data_dir, *TRAINING_TABLES)
    history = sales.select(*REQUEST_COLUMNS, "weekly_sales")
    return features.merge_sources(history, covariates, stores)


def merge_scoring_sources(
    spark: SparkSession,
    data_dir: str,
    job_folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Join the raw requests to covariates and stores, using the raw history's department codes."""
    sales, covariates, stores = read_tables(spark, data_dir, *TRAINING_TABLES)
    requests = read_table(spark, data_dir, "forecast_requests")
    folder = resolve_job_folder(spark, "merge", job_folder)
    return scoring.merge_requests(
        requests, covariates, stores, Encoding.fit(sales), folder, strict
    )


def training_features(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Build the training table, quarantine invalid sales and save the encoding for scoring."""
    sales, covariates, stores = read_tables(spark, data_dir, *TRAINING_TABLES)
    folder = resolve_job_folder(spark, "features", job_folder)
    (training, encoding), _ = run_concurrently(
        spark,
        lambda: features.build_training_table(sales, covariates, stores),
        lambda: quarantine(filter_invalid_sales(sales), folder, "sales"),
    )
    encoding.save(folder)
    return training.drop("is_holiday")


def scoring_features(
    spark: SparkSession,
    data_dir: str,
    job_folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build scoring features, deriving type codes, size scaling and holidays from the batch."""
    sales, covariates, stores = read_tables(spark, data_dir, *TRAINING_TABLES)
    requests = read_table(spark, data_dir, "forecast_requests")
    folder = resolve_job_folder(spark, "features", job_folder)
    encoding, pruned_covariates = run_concurrently(
        spark,
        lambda: Encoding.fit(filter_valid_sales(sales)),
        lambda: prune_covariates_by_date(requests, covariates),
    )
    validated = features.validate_requests(requests, encoding, strict)
    features_df, _ = run_concurrently(
        spark,
        lambda: features.with_batch_features(
            validated.accepted, pruned_covariates, stores
        ),
        lambda: quarantine(validated.refused, folder, "requests"),
    )
    return features_df.drop("is_holiday")


def scoring_features_frozen(
    spark: SparkSession,
    data_dir: str,
    job_folder: str | None = None,
    strict: bool = False,
) -> DataFrame:
    """Build scoring features from saved training state, so they do not depend on batching."""
    sales, covariates, stores = read_tables(spark, data_dir, *TRAINING_TABLES)
    requests = read_table(spark, data_dir, "forecast_requests")
    folder = resolve_job_folder(spark, "features", job_folder)
    _, encoding = features.fit_encodings(filter_valid_sales(sales), covariates, stores)
    features_df = scoring.prepare_requests(
        encoding.save(folder), requests, covariates, folder, strict
    )
    return features_df.drop("is_holiday")


def store_level_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate weekly sales per store and add the 13 department-independent features."""
    sales, covariates, stores = read_tables(spark, data_dir, *TRAINING_TABLES)
    encoding = Encoding.fit(filter_valid_sales(sales).drop("dept_id"), stores)
    store_totals = features.aggregate_store_sales(sales)
    return features.build_features(store_totals, covariates, encoding).drop(
        "is_holiday"
    )


def feature_matrix(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Assemble training and scoring rows into dense feature arrays.

    Missing values are imputed with training means. Features with nulls in training also get a
    missing-value indicator.
    """
    tables = read_tables(spark, data_dir, "forecast_requests", *TRAINING_TABLES)
    training, batch = features.build_training_and_batch_features(*tables)
    layout = MatrixLayout.fit(training)
    with replacing(
        spark, resolve_job_folder(spark, "matrix", job_folder), "matrix"
    ) as staging_dir:
        layout.save(spark, staging_dir)
    combined_df = training.withColumn("row_role", F.lit("train")).unionByName(
        batch.withColumn("row_role", F.lit("score")), allowMissingColumns=True
    )
    label = F.col("weekly_sales").alias("label")
    return combined_df.select(
        "row_role", *SALES_KEY, label, layout.array().alias("features")
    )


def label_dictionaries(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Fit, save and list the label encodings for stores, departments and store types."""
    sales, stores = read_tables(spark, data_dir, "sales_history", "stores")
    folder = resolve_job_folder(spark, "encoding", job_folder)
    return Encoding.load(
        spark, Encoding.fit(filter_valid_sales(sales), stores).save(folder)
    ).entries()


def encode_apply(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Apply the training encoding to new sales reports, flagging unseen or missing IDs."""
    sales, reports = read_tables(spark, data_dir, "sales_history", "sales_reports")
    return encode_reports(reports, Encoding.fit(filter_valid_sales(sales)), strict)


def holiday_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the holiday dates in the history, with the number of rows and stores flagging each."""
    return holidays.holiday_support(read_table(spark, data_dir, "sales_history"))


def calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a date dimension for history and requests, with date parts and holiday distances."""
    table_names = ("sales_history", "forecast_requests")
    batches = dict(zip(table_names, read_tables(spark, data_dir, *table_names)))
    return holidays.build_date_dimension(
        batches, read_table(spark, data_dir, "store_covariates")
    )


def horizon_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate requests for the next 26 Fridays for each series active in the last eight weeks."""
    tables = read_tables(spark, data_dir, "sales_history", "store_covariates")
    return planning.horizon_requests(*tables)


def sales_lag_features(
    spark: SparkSession, data_dir: str, lags: LagConfig = LagConfig()
) -> DataFrame:
    """Add point-in-time lag features to valid sales and requests (26-week lag by default)."""
    return build_lag_features(
        *read_tables(spark, data_dir, "sales_history", "forecast_requests"), lags
    )
