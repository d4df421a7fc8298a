"""Tests for table maintenance: out-of-order updates, idempotency, recovery and partial rewrites."""

from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from panelcast.errors import PanelcastError
from panelcast.plans.feature_store import FeatureStore
from panelcast.plans.publishing import publish_runs, get_published_table
from panelcast.queries import upkeep_sql
from panelcast.queries.presets import TRAINING_TABLES
from panelcast.sources import stored_table
from panelcast.sources.outputs import write_table
from panelcast.sources.tables import read_table, read_tables
from tests.comparing import assert_matches_sql, assert_same_rows, sorted_rows
from tests.samples import NAN, friday, timestamp_at, table


@contextmanager
def stopped_before_publishing(monkeypatch):
    def raise_interrupted(*_, **__):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(stored_table, "publish_record", raise_interrupted)
        yield


def split_overlapping_batches(reports):
    """Split reports into two overlapping batches, with the later reports first."""
    return [reports.filter("report_id >= 70"), reports.filter("report_id < 80")]


def test_corrected_run_replaces_previous_version_or_is_rejected(spark, tmp_path):
    def publish(*forecasts):
        rows = [
            (1, 1, friday(week), False, friday(run), x, x) for run, week, x in forecasts
        ]
        published = publish_runs(table(spark, "issued_forecasts", rows), str(tmp_path))
        return published.select("week_date", "prediction", "previous_prediction")

    older_run = (0, 5, 70.0)
    publish(older_run, (1, 5, 100.0), (1, 9, 1.0))
    with pytest.raises(PanelcastError, match=str(friday(0))):
        publish((1, 5, 50.0))
    assert_same_rows(publish(older_run, (1, 5, 50.0)), [(friday(5), 50.0, 70.0)])
    assert_same_rows(publish(older_run, (1, 5, NAN)), [(friday(5), 70.0, None)])


def test_publish_handles_out_of_order_runs_and_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    forecasts = read_table(spark, awkward_dir, "issued_forecasts")
    table_dir = str(tmp_path)
    recent_subset = forecasts.filter(F.col("issued_on") > friday(0)).filter(
        "store_id = 10"
    )
    rows_before_failure = sorted_rows(publish_runs(recent_subset, table_dir))
    with stopped_before_publishing(monkeypatch):
        publish_runs(forecasts, table_dir)
    assert_same_rows(get_published_table(spark, table_dir).read(), rows_before_failure)

    published = publish_runs(forecasts, table_dir)
    assert_matches_sql(published, upkeep_sql.UPSERT_LATEST_FORECASTS_SQL, awkward_dir)
    assert set(publish_runs(forecasts, table_dir).inputFiles()) == set(
        published.inputFiles()
    )


def test_refresh_handles_overlapping_batches_and_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    sales, covariates, stores = read_tables(spark, awkward_dir, *TRAINING_TABLES)
    reports = read_table(spark, awkward_dir, "sales_reports")
    store = FeatureStore.at(spark, str(tmp_path))
    store.build(sales, covariates, stores)
    with stopped_before_publishing(monkeypatch):
        store.refresh(reports, covariates, stores)
    assert store.encoding().size_divisor == 900

    for batch_df in split_overlapping_batches(reports):
        store.refresh(batch_df, covariates, stores)
    assert_matches_sql(
        store.features(), upkeep_sql.REFRESH_TRAINING_FEATURES_SQL, awkward_dir
    )
    assert store.encoding().size_divisor == 999

    files_before = set(store.features().inputFiles())
    store.refresh(reports, covariates, stores)
    assert set(store.features().inputFiles()) == files_before


def test_new_holiday_rewrites_only_affected_partitions(spark, tmp_path):
    sales = table(
        spark, "sales_history", [(1, 1, friday(w), 1.0, w == 10) for w in (0, 10, 20)]
    )
    covariates = table(spark, "store_covariates")
    stores = table(spark, "stores")
    store = FeatureStore.at(spark, str(tmp_path))
    store.build(sales, covariates, stores)
    files_before = set(store.features().inputFiles())
    report = table(
        spark, "sales_reports", [(1, 1, 1, friday(30), 2.0, True, timestamp_at(0))]
    )
    store.refresh(report, covariates, stores)

    assert_same_rows(
        store.features().select("week_date", "days_to_holiday"),
        [(friday(0), 70), (friday(10), 0), (friday(20), 70), (friday(30), 0)],
    )
    assert len(files_before & set(store.features().inputFiles())) == 2


def test_second_commit_from_same_base_version_is_rejected(spark, tmp_path):
    stored_table.publish_record(spark, str(tmp_path), {"by": "first"}, follows={})
    with pytest.raises(FileExistsError):
        stored_table.publish_record(spark, str(tmp_path), {"by": "second"}, follows={})
    assert (
        stored_table.read_latest_version_record(spark, str(tmp_path))["by"] == "first"
    )


def test_reads_latest_of_many_version_records(spark, tmp_path):
    for expected_version in range(20):
        latest_record = stored_table.read_latest_version_record(spark, str(tmp_path))
        assert latest_record.get("version", 0) == expected_version
        stored_table.publish_record(spark, str(tmp_path), {}, follows=latest_record)


def test_appends_are_compacted_once_without_losing_rows(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(stored_table, "MOST_PARTS_PER_PERIOD", 4)
    target = stored_table.VersionedTable(
        spark, str(tmp_path), "id BIGINT", date_column=None
    )
    for batch_id in (0, *range(21)):
        target.append_batch(
            spark.range(batch_id, batch_id + 1, numPartitions=1), batch_id
        )
    assert_same_rows(target.read(), [(n,) for n in range(21)])
    assert len(target.read().inputFiles()) == 5 + 1
    all_written_df = spark.read.parquet(f"{tmp_path}/data", recursiveFileLookup=True)
    assert all_written_df.count() == 21 + 20


def test_failed_write_preserves_previous_output_and_sibling_files(spark, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    write_table(spark.range(3), str(tmp_path), "result")
    with pytest.raises(Exception, match="stopped"):
        failing_df = spark.range(3).select(F.raise_error("stopped").cast("int"))
        write_table(failing_df, str(tmp_path), "result")
    assert spark.read.parquet(f"{tmp_path}/result").count() == 3
    assert (tmp_path / "notes.txt").read_text() == "kept"
