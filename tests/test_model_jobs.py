"""Tests for the output rows and holdout accuracy of built-in jobs that train models."""

import numpy as np
import pandas as pd
import pytest

from panelcast.queries import streams
from panelcast.queries.features_sql import HORIZON_REQUESTS_SQL
from panelcast.queries.shared_sql import BATCH_CTE, VALID_SALES_CTE
from panelcast.queries.tuning_sql import EXPANDING_FOLDS_SQL
from panelcast.queries.upkeep_sql import REFRESH_TRAINING_FEATURES_SQL
from panelcast.schemas import FEATURES, REQUEST_COLUMNS, SALES_KEY
from tests.comparing import assert_same_rows, run_sql

SERIES_COLUMNS = ["store_id", "dept_id"]
SALES_VALUE_COLUMNS = [*SALES_KEY, "weekly_sales"]


@pytest.fixture(scope="module")
def history(chain_dir) -> pd.DataFrame:
    """Return valid sales with their validation fold; training-only rows get fold -1."""
    return (
        run_sql(EXPANDING_FOLDS_SQL, chain_dir).to_pandas().fillna({"valid_fold": -1})
    )


def rmse(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def mean_baseline(history: pd.DataFrame, fold: int) -> tuple[int, int, float]:
    y_train = history.weekly_sales[history.valid_fold < fold]
    y_valid = history.weekly_sales[history.valid_fold == fold]
    return len(y_train), len(y_valid), rmse(y_valid - y_train.mean())


def filter_known_ids(pdf: pd.DataFrame, known_pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf[
        pdf.store_id.isin(known_pdf.store_id) & pdf.dept_id.isin(known_pdf.dept_id)
    ]


@pytest.mark.parametrize(
    ("job", "least_correlation"),
    [
        (streams.stream_score_requests, 0.5),
    ],
)
def test_forecasts_every_valid_request(
    spark, chain_dir, history, job, least_correlation
):
    result_df = job(spark, chain_dir)
    valid_requests = run_sql(
        f"WITH {VALID_SALES_CTE}, {BATCH_CTE} SELECT * FROM batch", chain_dir
    )
    assert_same_rows(result_df.select(*REQUEST_COLUMNS), valid_requests)

    pdf = result_df.toPandas()
    assert np.isfinite(pdf.prediction).all()
    assert pdf.groupby(list(REQUEST_COLUMNS)).prediction.nunique().max() == 1
    joined_pdf = pdf.merge(
        history.groupby(SERIES_COLUMNS, as_index=False).weekly_sales.mean()
    )
    assert joined_pdf.prediction.corr(joined_pdf.weekly_sales) > least_correlation
    if "pred_depthwise" in pdf:
        assert (pdf.prediction == (pdf.pred_depthwise + pdf.pred_leaf_budget) / 2).all()
    if "prediction_before_save" in pdf:
        assert (pdf.prediction == pdf.prediction_before_save).all()
    if "contributions" in pdf:
        contributions = pd.DataFrame(list(pdf.contributions), columns=FEATURES)
        assert np.allclose(pdf.base_value + contributions.sum(axis=1), pdf.prediction)
        assert np.allclose(pdf.base_value, history.weekly_sales.mean())
        dept_means = pdf.dept_id.map(history.groupby("dept_id").weekly_sales.mean())
        assert contributions.dept_code.corr(dept_means) > 0.5
