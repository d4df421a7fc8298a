"""Command line: ``python -m panelcast <command>``, or ``spark-submit panelcast/__main__.py``."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from panelcast.errors import InvalidSettingError, PanelcastError
from panelcast.models.parameters import Range
from panelcast.models.search import SearchSettings
from panelcast.plans.delivery import load_and_merge
from panelcast.plans.forecast import ForecastSettings, forecast, forecast_files
from panelcast.plans.scoring import score_requests
from panelcast.queries.catalog import discover_jobs
from panelcast.session import build_session
from panelcast.sources.outputs import write_table
from panelcast.sources.tables import read_tables


def _build_settings(options: argparse.Namespace) -> ForecastSettings:
    defaults = SearchSettings()
    search_space = replace(
        defaults.space,
        max_depth=Range(*options.max_depth),
        n_estimators=Range(*options.trees),
    )
    search_settings = replace(
        defaults,
        n_trials=options.trials,
        space=search_space,
        n_folds=options.folds,
        seed=options.seed,
        trials_at_once=options.trials_at_once,
        fold_order=tuple(options.fold_order),
        rows_per_partition=options.rows_per_partition,
    )
    return ForecastSettings(search_settings, options.strict, options.batch_statistics)


def _print_best_trials(best_trials_df: DataFrame) -> None:
    for row in best_trials_df.collect():
        print(json.dumps(row.asDict()))


def _run_forecast_files(spark: SparkSession, options: argparse.Namespace) -> None:
    settings = _build_settings(options)
    result = forecast_files(
        spark, options.input, options.output, settings, options.date_format
    )
    _print_best_trials(result.best_trials)


def _run_forecast_tables(spark: SparkSession, options: argparse.Namespace) -> None:
    table_names = ("sales_history", "forecast_requests", "store_covariates", "stores")
    tables = read_tables(spark, options.input, *table_names)
    result = forecast(*tables, _build_settings(options), options.output)
    write_table(result.predictions, options.output, "predictions")
    _print_best_trials(result.best_trials)


def _run_score(spark: SparkSession, options: argparse.Namespace) -> None:
    tables = read_tables(spark, options.input, "forecast_requests", "store_covariates")
    score_requests(options.forecaster, *tables, options.output, options.strict)


def _run_load(spark: SparkSession, options: argparse.Namespace) -> None:
    inputs = load_and_merge(spark, options.input, options.output, options.date_format)
    for kind in inputs.kinds():
        print(json.dumps({"kind": kind, "columns": dict(inputs.table(kind).dtypes)}))


def _run_query(spark: SparkSession, options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    params = inspect.signature(job).parameters
    if options.strict and "strict" not in params:
        raise InvalidSettingError(f"{options.job} has no strict setting")
    kwargs = {"job_folder": options.output, "strict": options.strict}
    result = job(
        spark,
        options.input,
        **{name: kwargs[name] for name in kwargs if name in params},
    )
    write_table(result, options.output, "result").show(truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    io_args = argparse.ArgumentParser(add_help=False)
    io_args.add_argument("input", help="folder with the input files or tables")
    io_args.add_argument("output", help="folder for the results; a rerun replaces them")
    io_args.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )

    strict_args = argparse.ArgumentParser(add_help=False)
    strict_args.add_argument(
        "--strict", action="store_true", help="fail on an unseen id"
    )

    date_args = argparse.ArgumentParser(add_help=False)
    date_args.add_argument(
        "--date-format", help="Spark pattern of the dates, such as dd/MM/yyyy (ISO)"
    )

    defaults = SearchSettings()
    search_args = argparse.ArgumentParser(
        add_help=False, parents=[io_args, strict_args]
    )
    for flag, default, help_text in (
        ("--trials", defaults.n_trials, "trials per model family"),
        ("--folds", defaults.n_folds, "expanding-window folds"),
        ("--seed", defaults.seed, "seed of the search and the models"),
        (
            "--trials-at-once",
            defaults.trials_at_once,
            "most trials to run side by side",
        ),
    ):
        search_args.add_argument(
            flag, type=int, default=default, help=f"{help_text} ({default})"
        )
    for flag, default_range, help_text in (
        ("--max-depth", defaults.space.max_depth, "tree depths to search"),
        ("--trees", defaults.space.n_estimators, "tree counts to search"),
    ):
        search_args.add_argument(
            flag,
            type=int,
            nargs=2,
            metavar=("LOW", "HIGH"),
            default=(default_range.low, default_range.high),
            help=f"{help_text} ({default_range.low} {default_range.high})",
        )
    search_args.add_argument(
        "--fold-order",
        nargs="+",
        metavar="COLUMN",
        default=defaults.fold_order,
        help="columns that order the rows before they are cut into folds (by time)",
    )
    search_args.add_argument(
        "--rows-per-partition",
        type=int,
        metavar="ROWS",
        help="training rows per task; lower it to use more cores (grows with the history)",
    )
    search_args.add_argument(
        "--batch-statistics",
        action="store_true",
        help="take type codes, size divisor and holidays from the requests themselves",
    )

    parser = argparse.ArgumentParser(
        prog="panelcast", description="Weekly sales forecasts."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(name, handler, parents, help_text) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, parents=parents, help=help_text, description=help_text
        )
        subparser.set_defaults(action=handler)
        return subparser

    add_command(
        "load",
        _run_load,
        [io_args, date_args],
        "type and join CSV files with any columns",
    )
    add_command(
        "forecast",
        _run_forecast_files,
        [search_args, date_args],
        "tune, refit and forecast from CSV files",
    )
    add_command(
        "forecast-tables",
        _run_forecast_tables,
        [search_args],
        "the same from Parquet tables",
    )
    score_parser = add_command(
        "score", _run_score, [io_args, strict_args], "score requests with saved models"
    )
    score_parser.add_argument(
        "--forecaster", required=True, help="folder of the saved forecaster"
    )
    run_parser = add_command(
        "run",
        _run_query,
        [io_args, strict_args],
        "run a ready-made job on Parquet tables",
    )
    jobs = sorted(discover_jobs())
    run_parser.add_argument(
        "--job", required=True, choices=jobs, metavar="JOB", help=", ".join(jobs)
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the exit status."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("panelcast").setLevel(logging.INFO)
    try:
        options.action(build_session(options.master), options)
    except PanelcastError as error:
        print(f"panelcast: {error}", file=sys.stderr)
        return 1
    return 0
