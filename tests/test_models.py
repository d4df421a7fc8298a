"""Tests for boosted trees, decision stumps and per-store regressions."""

import json
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

from panelcast import TreeParameters
from panelcast.errors import InvalidSettingError
from panelcast.queries.features_sql import TRAINING_FEATURES_SQL
from panelcast.schemas import DEPTHWISE, FEATURES, LEAF_BUDGET
from panelcast.sources.tables import read_table
from tests.comparing import run_sql
from tests.samples import NAN, friday, table


@pytest.mark.parametrize(
    ("max_depth", "num_leaves", "depth"),
    [(12, 10, 3), (12, 100, 6), (4, 100, 4), (9, None, 4)],
)
def test_num_leaves_limits_depth_for_leaf_budget_family(max_depth, num_leaves, depth):
    assert (
        TreeParameters(LEAF_BUDGET, max_depth, num_leaves=num_leaves).depth_limit
        == depth
    )
    assert (
        TreeParameters(DEPTHWISE, max_depth, num_leaves=num_leaves).depth_limit
        == max_depth
    )


@pytest.mark.parametrize(
    ("name", "value"),
    [
        ("model_family", "linear"),
        ("max_depth", 0),
        ("max_depth", 31),
        ("learning_rate", NAN),
        ("n_estimators", 0),
        ("num_leaves", 1),
        ("subsample", 1.5),
        ("colsample_bytree", 0.0),
    ],
)
def test_invalid_parameter_is_named_in_error(name, value):
    with pytest.raises(InvalidSettingError, match=name):
        TreeParameters(**{"model_family": LEAF_BUDGET, name: value})


SCORE_WITH_N_CORES_SCRIPT = """
import sys
from panelcast import TreeParameters
from panelcast.models import training_data
from panelcast.queries.tuning import cv_depthwise
from panelcast.session import build_session

cores, data_dir, shared = sys.argv[1:]
training_data.FEWEST_ROWS_PER_PARTITION = 200
settings = {"spark.sql.shuffle.partitions": cores, "spark.checkpoint.dir": shared}
sampling = TreeParameters("depthwise", 3, n_estimators=2, subsample=0.6, colsample_bytree=0.6)
scores = cv_depthwise(build_session(f"local[{cores}]", settings), data_dir, sampling)
print([row.rmse for row in scores.collect()])
"""


def test_cv_scores_do_not_depend_on_core_count(planted_dir, tmp_path):
    def run_cv(n_cores: int) -> list[float]:
        command = [
            sys.executable,
            "-c",
            SCORE_WITH_N_CORES_SCRIPT,
            str(n_cores),
            planted_dir,
            str(tmp_path),
        ]
        output = subprocess.check_output(
            command, cwd=Path(__file__).parents[1], timeout=600
        )
        return json.loads(output.splitlines()[-1])

    assert run_cv(2) == pytest.approx(run_cv(4), rel=1e-9)


def brute_force_stumps(data_dir: str) -> list[tuple]:
    """Fit ten boosted stumps by evaluating every candidate split on all rows."""
    pdf = run_sql(TRAINING_FEATURES_SQL, data_dir).to_pandas()
    residuals = (pdf.weekly_sales - pdf.weekly_sales.mean()).to_numpy()
    splits = [
        (feature, float(threshold), left_mask)
        for feature in FEATURES
        for threshold in np.unique(pdf[feature].dropna())
        if not (left_mask := (pdf[feature] <= threshold).to_numpy()).all()
    ]
    stumps = []
    while splits and len(stumps) < 10:
        gains = [
            sum(
                residuals[mask].sum() ** 2 / mask.sum()
                for mask in (left_mask, ~left_mask)
            )
            for _, _, left_mask in splits
        ]
        feature, threshold, left_mask = splits[
            np.argmax(np.array(gains) >= max(gains) * (1 - 1e-9))
        ]
        leaf_values = [
            0.1 * float(residuals[mask].mean()) for mask in (left_mask, ~left_mask)
        ]
        residuals = residuals - np.where(left_mask, *leaf_values)
        rmse = float(np.sqrt(np.mean(residuals**2)))
        stumps.append(
            (
                len(stumps) + 1,
                feature,
                threshold,
                int(left_mask.sum()),
                *leaf_values,
                rmse,
            )
        )
    return stumps
