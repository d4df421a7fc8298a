"""End-to-end tests for the CLI, persisted outputs and the state left by an aborted run."""

import json
from dataclasses import replace
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import functions as F

from panelcast import TreeParameters, cli
from panelcast.models.boosting import BoostedTrees
from panelcast.operators.trials import best_trials
from panelcast.plans.backtest import run_backtest
from panelcast.queries.deliveries_sql import CSV_LOAD_INPUTS_SQL
from panelcast.queries.presets import TRAINING_TABLES
from panelcast.schemas import DEPTHWISE, MODEL_FAMILIES
from panelcast.sources.csv_inputs import EXPECTED_HEADERS
from panelcast.sources.tables import read_tables
from tests import samples
from tests.comparing import assert_same_rows, sorted_rows
from tests.samples import friday, timestamp_at, table

SHORT_SEARCH_ARGS = ["--trials", "1", "--trees", "1", "2", "--max-depth", "3", "3"]
TWO_TREE_PARAMS = TreeParameters(DEPTHWISE, max_depth=3, n_estimators=2)
TABLE_BY_FILE_KIND = {
    "train": "sales_history",
    "test": "forecast_requests",
    "features": "store_covariates",
    "stores": "stores",
}


def write_delivery(delivery_dir: Path, tables: dict) -> str:
    delivery_dir.mkdir(exist_ok=True)
    for kind, table_name in TABLE_BY_FILE_KIND.items():
        pdf = pd.DataFrame(tables[table_name], columns=EXPECTED_HEADERS[kind])
        pdf.to_csv(delivery_dir / f"{kind}.csv", index=False, lineterminator="\r")
    return str(delivery_dir)


def test_cli_forecasts_from_csv_and_rerun_overwrites_predictions(
    spark, tmp_path, capsys
):
    tables = samples.synthetic_tables()
    out_dir = tmp_path / "output"
    n_requests = len(tables["forecast_requests"])
    tables["forecast_requests"].append((99, 1, friday(104), False))
    tables["sales_history"].append((1, 1, friday(0), None, False))
    tables["store_covariates"] += tables["store_covariates"][-1:]
    tables["stores"].append((1, "Z", 5))
    command = [
        "forecast",
        write_delivery(tmp_path / "in", tables),
        str(out_dir),
        *SHORT_SEARCH_ARGS,
    ]

    def read_predictions() -> pd.DataFrame:
        return pd.concat(map(pd.read_csv, out_dir.glob("predictions/*.csv")))

    assert cli.main(command) == 0
    reported_trials = [
        json.loads(line) for line in capsys.readouterr().out.splitlines()
    ]
    assert [trial["model_family"] for trial in reported_trials] == list(MODEL_FAMILIES)
    assert list(read_predictions()) == [
        "Store",
        "Dept",
        "Date",
        "IsHoliday",
        "Prediction",
    ]
    assert read_predictions().Prediction.count() == n_requests
    for subdir in (
        "quarantine/sales",
        "quarantine/requests",
        "repeated_covariate_keys",
    ):
        assert spark.read.parquet(f"{out_dir}/{subdir}").count() == 1

    assert cli.main([*command, "--strict"]) == 1
    assert "store_id 99" in capsys.readouterr().err
    assert len(read_predictions()) == n_requests

    del tables["forecast_requests"][5:]
    write_delivery(tmp_path / "in", tables)
    assert cli.main([*command, "--batch-statistics"]) == 0
    assert len(read_predictions()) == 5
    assert len(list(out_dir.glob("trials/*/*.json"))) == 2


def test_scoring_from_saved_models_does_not_require_history(
    spark, planted_dir, tmp_path
):
    assert (
        cli.main(
            ["forecast-tables", planted_dir, f"{tmp_path}/run", *SHORT_SEARCH_ARGS]
        )
        == 0
    )
    tables = {**samples.synthetic_tables(), "sales_history": [], "stores": []}
    scoring_dir = samples.write_tables(tmp_path / "later", **tables)
    model_dir = f"{tmp_path}/run/forecaster"
    assert (
        cli.main(
            ["score", scoring_dir, f"{tmp_path}/scored", "--forecaster", model_dir]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/scored/predictions"),
        spark.read.parquet(f"{tmp_path}/run/predictions"),
    )


def test_cli_runs_builtin_job(spark, planted_dir, tmp_path):
    assert cli.main(["run", planted_dir, str(tmp_path), "--job", "holiday_lift"]) == 0
    assert spark.read.parquet(f"{tmp_path}/result").where("lift > 1").count() == 4


def test_future_sales_do_not_leak_into_backtest_predictions(
    spark, planted_dir, tmp_path
):
    sales, covariates, stores = read_tables(spark, planted_dir, *TRAINING_TABLES)
    masked_sales = F.when(F.col("week_date") > friday(90), 0.0).otherwise(
        F.col("weekly_sales")
    )
    original, masked = (
        run_backtest(
            df,
            covariates,
            stores,
            [TWO_TREE_PARAMS],
            f"{tmp_path}/{n}",
            days_back=(91, 9999),
        )
        for n, df in enumerate([sales, sales.withColumn("weekly_sales", masked_sales)])
    )
    assert sorted_rows(original.predictions.drop("weekly_sales")) == sorted_rows(
        masked.predictions.drop("weekly_sales")
    )
    assert_same_rows(
        original.accuracy.where("r2 > 0.5").select(
            "origin_date", "model_name", "n_pairs"
        ),
        [(friday(90), name, 13 * 24) for name in ("depthwise", "ensemble")],
    )


@pytest.fixture(scope="module")
def boom(spark):
    """Return 20 more weeks of reports with sales far above historical levels in every series."""
    keys = [
        (s, d, friday(w))
        for s in range(1, 7)
        for d in range(1, 5)
        for w in range(104, 124)
    ]
    rows = [(n, *key, 50_000.0, False, timestamp_at(0)) for n, key in enumerate(keys)]
    return table(spark, "sales_reports", rows)
