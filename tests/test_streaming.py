"""Streaming jobs match batch results regardless of arrival order, batch size or restarts."""

import random
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from panelcast.queries import streams_sql
from panelcast.queries.deliveries_sql import PARSED_LINES_CTE
from panelcast.sources.landing import write_landing_files
from panelcast.sources.stored_table import VersionedTable
from panelcast.sources.tables import read_table, read_tables, stream_table
from panelcast.streaming import reports
from panelcast.streaming.runner import StreamJob
from panelcast.streaming.sales_files import ingest_sales_files, quarantined_lines
from tests import samples
from tests.comparing import assert_matches_sql, assert_same_rows, run_sql

# Maps each job factory to its static input tables and the SQL for its expected result.
REPORT_JOBS = {
    reports.weekly_totals: ((), streams_sql.STREAM_WEEKLY_TOTALS_SQL),
    reports.report_delays: ((), streams_sql.STREAM_REPORT_DELAYS_SQL),
    reports.enrich_reports: (
        ("store_covariates", "stores"),
        streams_sql.STREAM_ENRICH_REPORTS_SQL,
    ),
    reports.forecast_accuracy: (
        ("issued_forecasts",),
        streams_sql.STREAM_FORECAST_ACCURACY_SQL,
    ),
}


def write_feed_files(base_dir: Path, name: str, *chunk_ids: int) -> None:
    """Split a shuffled edge-case table into three chunks and write one file per requested chunk."""
    rows = samples.edge_case_tables()[name]
    random.Random(3).shuffle(rows)
    feed_dir = base_dir / f"{name}.parquet"
    feed_dir.mkdir(exist_ok=True)
    for chunk in chunk_ids:
        pq.write_table(
            samples.arrow_table(name, rows[chunk::3]), feed_dir / f"{chunk}.parquet"
        )


def stop_after_second_batch(job: StreamJob) -> None:
    """Fail the job after its second micro-batch is written but before Spark commits it."""

    def apply_then_fail(batch_df, batch_id):
        job.apply_batch(batch_df, batch_id)
        if batch_id == 1:
            raise InterruptedError("stopped")

    with pytest.raises(StreamingQueryException, match="stopped"):
        replace(job, apply_batch=apply_then_fail).catch_up()


@pytest.mark.parametrize("make_job", REPORT_JOBS)
def test_report_jobs_resume_after_failure(spark, awkward_dir, tmp_path, make_job):
    static_tables, expected_sql = REPORT_JOBS[make_job]
    write_feed_files(tmp_path, "sales_reports", 0, 1)
    stream_df = stream_table(spark, str(tmp_path), "sales_reports", batch_bytes=1)
    job = make_job(
        stream_df, *read_tables(spark, awkward_dir, *static_tables), f"{tmp_path}/job"
    )
    stop_after_second_batch(job)
    write_feed_files(tmp_path, "sales_reports", 2)
    assert_matches_sql(job.catch_up(), expected_sql, awkward_dir)


def test_recovers_from_failure_between_table_writes(
    spark, awkward_dir, tmp_path, monkeypatch
):
    job = reports.weekly_totals(
        stream_table(spark, awkward_dir, "sales_reports"), str(tmp_path)
    )
    original_replace = VersionedTable.replace

    def fail_on_result_write(table, *args, **kwargs):
        if table is job.result:
            raise InterruptedError("stopped")
        original_replace(table, *args, **kwargs)

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(VersionedTable, "replace", fail_on_result_write)
        job.catch_up()
    assert_matches_sql(
        job.catch_up(), streams_sql.STREAM_WEEKLY_TOTALS_SQL, awkward_dir
    )


def test_single_report_reads_only_its_error_sums_partition(
    spark, tmp_path, monkeypatch
):
    keys = [
        (store, 1, samples.friday(13 * quarter))
        for store in (1, 2)
        for quarter in range(4)
    ]
    forecasts = [(*key, False, samples.friday(-1), 10.0, 10.0) for key in keys]
    report_rows = [
        (n, *key, 9.0, False, samples.timestamp_at(0)) for n, key in enumerate(keys)
    ]
    batch_df = samples.table(spark, "sales_reports", report_rows)
    job = reports.forecast_accuracy(
        batch_df, samples.table(spark, "issued_forecasts", forecasts), str(tmp_path)
    )
    job.apply_batch(batch_df, 0)
    paths, original_read = set(), VersionedTable.read

    def read_and_track_files(*args):
        df = original_read(*args)
        paths.update(df.inputFiles())
        return df

    monkeypatch.setattr(VersionedTable, "read", read_and_track_files)
    correction = (99, *keys[0], 5.0, False, samples.timestamp_at(1))
    job.apply_batch(samples.table(spark, "sales_reports", [correction]), 1)
    assert (
        len({Path(path).parent.name for path in paths if "/error_sums/" in path}) == 1
    )
    assert_same_rows(
        job.result.read().select("store_id", "n_pairs", "mae"),
        [(1, 4, 2.0), (2, 4, 1.0)],
    )


def test_running_job_picks_up_new_files(spark, awkward_dir, tmp_path):
    write_feed_files(tmp_path, "sales_reports", 0)
    stream_df = stream_table(spark, str(tmp_path), "sales_reports")
    job = reports.report_delays(stream_df, f"{tmp_path}/job")
    query = job.start(interval="1 second")
    try:
        query.processAllAvailable()
        write_feed_files(tmp_path, "sales_reports", 1, 2)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_matches_sql(
        job.result.read(), streams_sql.STREAM_REPORT_DELAYS_SQL, awkward_dir
    )


def test_sales_files_are_ingested_exactly_once_in_any_order(
    spark, awkward_dir, tmp_path
):
    csv_files = read_table(spark, awkward_dir, "csv_files")
    landing_dir = f"{tmp_path}/landing"
    write_landing_files(csv_files.filter("file_id > 2"), landing_dir)
    job = ingest_sales_files(spark, landing_dir, str(tmp_path), batch_bytes=1)
    stop_after_second_batch(job)
    write_landing_files(csv_files.filter("file_id <= 2"), landing_dir)
    assert_matches_sql(job.catch_up(), streams_sql.STREAM_CSV_INGEST_SQL, awkward_dir)

    invalid_lines_sql = f"""
        WITH {PARSED_LINES_CTE} SELECT file_id FROM parsed WHERE file_kind = 'train' AND (
            NOT accepted OR store_id IS NULL OR dept_id IS NULL OR week_date IS NULL
            OR weekly_sales IS NULL OR is_holiday IS NULL)"""
    quarantined_df = quarantined_lines(spark, str(tmp_path)).read().dropna()
    assert_same_rows(
        quarantined_df.select("file_id"), run_sql(invalid_lines_sql, awkward_dir)
    )
