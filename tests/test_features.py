"""Known-answer tests for joins, label encoding, calendar features and the design matrix."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from panelcast.errors import UnseenLabelError
from panelcast.functions.dates import calendar_parts
from panelcast.operators import features, joins
from panelcast.operators.encoding import Encoding, encode_reports
from panelcast.operators.holidays import HolidayCalendar
from panelcast.operators.matrix import MatrixLayout
from panelcast.operators.outliers import sales_outliers
from panelcast.operators.screening import filter_invalid_sales, filter_valid_sales
from panelcast.plans import scoring
from panelcast.schemas import FEATURES
from panelcast.sources.tables import read_tables
from tests.comparing import assert_same_rows
from tests.samples import INF, NAN, friday, timestamp_at, table

DAY = friday(0)


@pytest.fixture(scope="module")
def stores(spark):
    return table(
        spark, "stores", [(1, "A", 200), (2, "B", 100), (10, "C", 50), (99, "0", 900)]
    )


@pytest.fixture(scope="module")
def sales(spark):
    return table(spark, "sales_history", [(n, n, DAY, 1.0, False) for n in (2, 10, 1)])


@pytest.fixture(scope="module")
def encoding(sales, stores):
    return Encoding.fit(sales, stores)


@pytest.fixture(scope="module")
def no_covariates(spark):
    return table(spark, "store_covariates")


def test_ids_are_encoded_in_numeric_order(sales, encoding):
    encoded = encoding.encode(sales).select("store_id", "store_code", "dept_code")
    assert_same_rows(encoded, [(1, 0, 0), (2, 1, 1), (10, 2, 2)])


def test_store_types_are_encoded_in_code_point_order_with_nulls_last(spark):
    types = ["", "A", "A ", "a", "Ａ", "😀", None]
    stores = table(
        spark, "stores", [(-code, name, 1) for code, name in enumerate(types)]
    )
    sales = table(
        spark, "sales_history", [(-code, 1, DAY, 1.0, False) for code in range(7)]
    )
    encoded = Encoding.fit(sales, stores).encode(sales).select("store_id", "type_code")
    assert_same_rows(encoded, [(-code, code) for code in range(7)])


def test_normalized_size_is_null_when_divisor_is_zero(spark, sales):
    encoded = Encoding.fit(
        sales, table(spark, "stores", [(1, "A", 0), (2, "A", -4)])
    ).encode(sales)
    assert_same_rows(encoded.select("size_normalized").distinct(), [(None,)])


def test_batch_statistics_are_refit_but_frozen_ones_are_not(
    spark, stores, encoding, no_covariates
):
    requests = table(
        spark, "forecast_requests", [(2, 1, DAY, False), (10, 1, DAY, False)]
    )
    accepted = features.validate_requests(requests, encoding).accepted
    columns = ["store_code", "type_code", "size_normalized"]
    frozen_df = features.with_features(accepted, no_covariates, encoding)
    batch_df = features.with_batch_features(accepted, no_covariates, stores)
    assert_same_rows(frozen_df.select(columns), [(1, 1, 0.5), (2, 2, 0.25)])
    assert_same_rows(batch_df.select(columns), [(1, 0, 1.0), (2, 1, 0.5)])


def test_rejected_requests_are_quarantined_with_reason(
    spark, encoding, no_covariates, tmp_path
):
    rows = [
        (1, 2, DAY, False),
        (3, 3, DAY, False),
        (1, 3, DAY, False),
        (3, 1, None, False),
    ]
    encoding.save(str(tmp_path))
    requests = table(spark, "forecast_requests", rows)
    prepared = scoring.prepare_requests(
        f"{tmp_path}/encoding", requests, no_covariates, tmp_path
    )
    assert_same_rows(prepared.select("store_id", "dept_id"), [(1, 2)])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/quarantine/requests"),
        [
            (*rows[1], "unseen_store"),
            (*rows[2], "unseen_dept"),
            (*rows[3], "missing_value"),
        ],
    )


def test_strict_mode_error_reports_unseen_label(
    spark, stores, encoding, no_covariates, tmp_path
):
    new_store = table(spark, "forecast_requests", [(99, 1, DAY, False)])
    new_dept = table(spark, "forecast_requests", [(1, 3, DAY, False)])
    report = table(
        spark, "sales_reports", [(1, 1, 4, DAY, 1.0, False, timestamp_at(0))]
    )
    with pytest.raises(UnseenLabelError, match="store_id 99"):
        features.validate_requests(new_store, encoding, strict=True)
    with pytest.raises(UnseenLabelError, match="dept_id 3"):
        scoring.merge_requests(
            new_dept, no_covariates, stores, encoding, tmp_path, strict=True
        )
    with pytest.raises(UnseenLabelError, match="dept_id 4"):
        encode_reports(report, encoding, strict=True)


def test_null_id_is_not_treated_as_unseen_label(spark, encoding):
    requests = table(spark, "forecast_requests", [(None, 1, DAY, False)])
    assert (
        features.validate_requests(requests, encoding, strict=True).refused.count() == 1
    )


def test_every_sale_is_valid_or_has_rejection_reason(spark):
    amounts = [1.0, 0.0, -1.0, None, NAN, -INF]
    sales = table(
        spark, "sales_history", [(1, 1, DAY, amount, False) for amount in amounts]
    )
    assert filter_valid_sales(sales).count() == 3
    reason_counts = filter_invalid_sales(sales).groupBy("reason").count()
    assert_same_rows(reason_counts, [("missing_value", 1), ("non_finite_amount", 2)])


def test_outlier_is_not_masked_by_inflating_group_variance(spark):
    amounts = {1: [*[10.0, 12.0] * 4, 1e9], 2: [0.1] * 9, 3: [1.0, 1e9]}
    rows = [
        (1, dept, friday(n), x, False)
        for dept in amounts
        for n, x in enumerate(amounts[dept])
    ]
    assert_same_rows(
        sales_outliers(table(spark, "sales_history", rows)),
        [
            (1, 1, friday(8), 1e9, False, "series_and_holiday", 9, 1e9 - 12),
            (1, 3, friday(1), 1e9, False, "chain", 20, 1e9 - 1),
        ],
    )


def test_covariate_join_handles_holiday_flags_null_keys_and_duplicates(spark):
    requests = table(
        spark, "forecast_requests", [(s, 1, DAY, False) for s in (1, 2, None)]
    )
    covariates = table(
        spark,
        "store_covariates",
        [
            (store_id, DAY, temperature, None, None, None, is_holiday)
            for store_id, temperature, is_holiday in (
                (1, 5.0, True),
                (2, 10.0, False),
                (2, 20.0, False),
                (2, NAN, False),
                (None, 7.0, False),
            )
        ],
    )
    columns = ["store_id", "temperature"]
    assert_same_rows(
        joins.join_covariates(requests, covariates).select(columns),
        [(1, None), (2, 10.0), (2, 20.0), (2, NAN), (None, 7.0)],
    )
    assert_same_rows(
        joins.join_covariate_means(requests, covariates).select(columns),
        [(1, None), (2, 15.0), (None, 7.0)],
    )


def test_merges_sources_without_dept_id_column(sales, stores, no_covariates):
    merged = features.merge_sources(sales.drop("dept_id"), no_covariates, stores)
    assert "dept_code" not in merged.columns
    assert_same_rows(merged.select("store_id", "type_code"), [(1, 0), (2, 1), (10, 2)])


def test_calendar_year_and_iso_week_at_year_boundaries(spark):
    dates_df = spark.createDataFrame(
        [(date(2010, 1, 1),), (date(2012, 12, 31),)], "day DATE"
    )
    parts_df = dates_df.select(*calendar_parts("day").values())
    assert_same_rows(parts_df, [(2010, 1, 53, 1), (2012, 12, 1, 366)])


def test_days_to_holiday_is_shared_across_stores_uncapped_and_has_default(spark):
    expected = {
        date(2010, 2, 5): 7,
        date(2010, 2, 12): 0,
        date(2010, 2, 19): 567,
        date(2011, 9, 9): 0,
        date(2011, 9, 16): 365,
    }
    rows = [
        (s, 1, day, s == 1 and gap == 0)
        for day, gap in expected.items()
        for s in (1, 2)
    ]
    requests = table(spark, "forecast_requests", rows)
    result_df = HolidayCalendar.flagged_in(requests).with_distance(requests)
    assert_same_rows(
        result_df.select("week_date", "days_to_holiday"), 2 * [*expected.items()]
    )


def test_frozen_features_do_not_depend_on_batching(spark, awkward_dir, tmp_path):
    table_names = ("sales_history", "store_covariates", "stores", "forecast_requests")
    sales, covariates, stores, requests = read_tables(spark, awkward_dir, *table_names)
    _, encoding = features.fit_encodings(filter_valid_sales(sales), covariates, stores)
    encoding.save(str(tmp_path))

    def prepare(batch_df):
        return scoring.prepare_requests(
            f"{tmp_path}/encoding", batch_df, covariates, tmp_path
        )

    in_first_batch = F.col("store_id").eqNullSafe(10)
    batched_df = prepare(requests.filter(in_first_batch)).union(
        prepare(requests.filter(~in_first_batch))
    )
    assert_same_rows(batched_df, prepare(requests))


def test_missing_values_are_imputed_from_training_data_and_flagged(
    spark, sales, stores
):
    rows = [
        (1, DAY, 10.0, 3.0, None, 5.0, False),
        (2, DAY, 20.0, 3.0, None, 5.0, False),
    ]
    covariates = table(
        spark, "store_covariates", [*rows, (10, DAY, NAN, 3.0, None, 5.0, False)]
    )
    training_df, _ = features.build_training_table(sales, covariates, stores)
    layout = MatrixLayout.fit(training_df)
    assert layout.names == [*FEATURES, "temperature_missing", "cpi_missing"]
    feature_vector = (
        training_df.filter("store_id = 10").select(layout.array()).first()[0]
    )
    assert feature_vector == [
        2,
        2,
        2,
        0.25,
        0,
        2020,
        12,
        49,
        339,
        365,
        15,
        3,
        0,
        5,
        1,
        1,
    ]
