"""Publishing of the latest forecast per store, department and week."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.errors import PanelcastError
from panelcast.operators.pairing import usable_forecasts
from panelcast.operators.revisions import apply_run
from panelcast.sources.stored_table import VersionedTable

PUBLISHED_SCHEMA = (
    "store_id BIGINT, dept_id BIGINT, week_date DATE, issued_on DATE, prediction DOUBLE, "
    "previous_issued_on DATE, previous_prediction DOUBLE, revision DOUBLE"
)


def get_published_table(spark: SparkSession, job_folder: str) -> VersionedTable:
    """Return the published forecast table under ``job_folder``."""
    return VersionedTable(spark, f"{job_folder}/latest_forecasts", PUBLISHED_SCHEMA)


def _filter_run(valid_df: DataFrame, issued_on: str) -> DataFrame:
    return valid_df.filter(F.col("issued_on") == F.lit(issued_on).cast("date"))


def _rebuild_periods(
    table: VersionedTable, valid_df: DataFrame, digests: dict, run_log: dict
) -> None:
    """Atomically rebuild the partitions affected by corrected runs from all runs merged into them."""
    periods = set()
    for issued_on, entry in run_log.items():
        if entry["digest"] != digests.get(issued_on, entry["digest"]):
            new_periods = table.periods_of(_filter_run(valid_df, issued_on))
            periods.update(entry["periods"], new_periods)
            entry.update(digest=digests[issued_on], periods=sorted(new_periods))
    required = [
        issued_on
        for issued_on, entry in run_log.items()
        if periods & set(entry["periods"])
    ]
    if missing := sorted(set(required) - set(digests)):
        raise PanelcastError(
            f"correcting a run needs the runs it overlaps: {', '.join(missing)}"
        )
    if periods:
        run_dfs = (_filter_run(valid_df, issued_on) for issued_on in required)
        table.replace(reduce(apply_run, run_dfs, table.read(())), periods, runs=run_log)


def publish_runs(forecasts: DataFrame, job_folder: str) -> DataFrame:
    """Upsert forecast runs one at a time and return the published table.

    Each run is committed together with its content hash, so reruns are idempotent and skip runs
    that are already merged and unchanged. A run whose rows have changed replaces its previous
    version. All runs that overlap it must then be provided too, or the correction is rejected.
    """
    table = get_published_table(forecasts.sparkSession, job_folder)
    valid_df = usable_forecasts(forecasts)
    checksum = F.sum(F.xxhash64(*forecasts.columns).cast("decimal(38, 0)")).cast(
        "string"
    )
    digests = dict(
        forecasts.groupBy(F.col("issued_on").cast("string")).agg(checksum).collect()
    )
    run_log = table.notes().get("runs", {})
    _rebuild_periods(table, valid_df, digests, run_log)
    for issued_on in sorted(digests.keys() - run_log.keys()):
        run_df = _filter_run(valid_df, issued_on)
        periods = table.periods_of(run_df)
        run_log[issued_on] = {"digest": digests[issued_on], "periods": sorted(periods)}
        table.replace(apply_run(table.read(periods), run_df), periods, runs=run_log)
    return table.read()
