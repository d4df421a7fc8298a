"""Versioned, date-partitioned Parquet tables with atomic updates.

An update writes the affected partitions (periods) to a new folder and then commits a small version
record whose manifest lists the folders of every partition. Readers use the latest record, so they
never see a partial update, and the cost of an update does not depend on unaffected partitions. Each
table supports one writer at a time. Superseded folders are retained for in-flight readers.
"""

from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.functions.dates import period_number, period_start
from panelcast.sources import files
from panelcast.sources.tables import create_small_table

UNDATED = "undated"
# Compact a partition's small parts into one once appends have accumulated this many.
MOST_PARTS_PER_PERIOD = 64
GATHERED = "data/gathered-"


def _version_record_path(folder: str, version: int) -> str:
    return f"{folder}/versions/{version:010d}.json"


def read_latest_version_record(spark: SparkSession, folder: str) -> dict:
    """Return the latest version record in ``folder``, or an empty dict if there is none.

    Versions are consecutive from 1, so an exponential search finds it in O(log n) existence checks.
    """

    def is_unpublished(version: int) -> bool:
        return not files.exists(spark, _version_record_path(folder, version))

    upper_bound = 1
    while not is_unpublished(upper_bound):
        upper_bound *= 2
    latest_version = (
        bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_unpublished)
        - 1
    )
    return (
        files.read_json_record(spark, _version_record_path(folder, latest_version))
        if latest_version
        else {}
    )


def publish_record(
    spark: SparkSession, folder: str, record: Mapping, follows: Mapping
) -> None:
    """Commit ``record`` as the version after ``follows``. Fails if that version already exists."""
    version = follows.get("version", 0) + 1
    files.write_json_record(
        spark, _version_record_path(folder, version), {**record, "version": version}
    )


@dataclass(frozen=True)
class VersionedTable:
    """A table in ``folder``, partitioned by ``date_column`` into periods of ``period_days`` days.

    Without a date column the table has a single partition. *Notes* are small metadata values, such
    as the runs merged so far, that are committed atomically with the rows they describe.
    """

    spark: SparkSession
    folder: str
    schema: str
    date_column: str | None = "week_date"
    period_days: int = 7

    def exists(self) -> bool:
        """Return whether any version, even an empty one, has been committed."""
        return bool(read_latest_version_record(self.spark, self.folder))

    def notes(self) -> dict:
        """Return the metadata committed so far."""
        return read_latest_version_record(self.spark, self.folder).get("notes", {})

    def periods(self) -> set[str]:
        """Return the periods that contain rows."""
        return set(self._parts())

    def periods_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct periods in ``df``. The date range bounds the size of the result."""
        return {period for (period,) in df.select(self._period()).distinct().collect()}

    def falls_in(self, periods: Collection[str]) -> Column:
        """Build a predicate that filters a table with the same date column to these periods."""
        date = F.col(self.date_column)
        period_numbers = [int(period) for period in periods if period != UNDATED]
        start = period_start(min(period_numbers, default=0), self.period_days)
        end = period_start(max(period_numbers, default=0) + 1, self.period_days)
        pushdown_filter = date.isNull() | ((date >= start) & (date < end))
        return pushdown_filter & self._period().isin(*periods)

    def read(self, periods: Collection[str] | None = None) -> DataFrame:
        """Read the latest version, optionally limited to the given periods."""
        manifest = self._parts()
        return self._read(
            manifest if periods is None else {p: manifest.get(p, []) for p in periods}
        )

    def absent(
        self, df: DataFrame, id_column: str, periods: Collection[str]
    ) -> DataFrame:
        """Return the distinct rows of ``df`` whose ID is not yet stored in the given periods.

        A semi join filters the stored IDs first, which avoids shuffling them when ``df`` is small.
        """
        distinct_df = df.distinct()
        existing_df = self.read(periods).join(distinct_df, id_column, "semi")
        return distinct_df.join(existing_df, id_column, "anti")

    def replace(
        self,
        df: DataFrame,
        periods: Collection[str] | None = None,
        updated_df: DataFrame | None = None,
        **notes,
    ) -> None:
        """Overwrite the given periods, or the whole table, with ``df``.

        ``updated_df`` holds additional rows that were read from this table and transformed row by
        row. They are still clustered by period, so they are written without a shuffle.
        """
        current_record = read_latest_version_record(self.spark, self.folder)
        manifest = {
            period: parts
            for period, parts in current_record.get("periods", {}).items()
            if periods is not None and period not in periods
        }
        if updated_df is not None:
            manifest = self._with_part(manifest, updated_df, rebalance=False)
        self._publish(self._with_part(manifest, df), notes, current_record)

    def append(self, df: DataFrame, **notes) -> None:
        """Append rows, periodically compacting small parts. Each row is compacted at most once."""
        current_record = read_latest_version_record(self.spark, self.folder)
        manifest = dict(current_record.get("periods", {}))
        parts_to_compact = {}
        for period, parts in manifest.items():
            small_parts = [part for part in parts if not part.startswith(GATHERED)]
            if len(small_parts) >= MOST_PARTS_PER_PERIOD:
                parts_to_compact[period] = small_parts
                manifest[period] = [part for part in parts if part.startswith(GATHERED)]
        if parts_to_compact:
            manifest = self._with_part(manifest, self._read(parts_to_compact), GATHERED)
        self._publish(self._with_part(manifest, df), notes, current_record)

    def append_batch(self, df: DataFrame, batch_id: int) -> None:
        """Append a micro-batch idempotently, skipping replays of an already committed batch."""
        if batch_id > self.notes().get("batch_id", -1):
            self.append(df, batch_id=batch_id)

    def merge(
        self,
        changes_df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        **notes,
    ) -> None:
        """Overwrite the periods in ``changes_df`` with ``merge_fn(existing rows, changes_df)``."""
        periods = self.periods_of(changes_df)
        self.replace(merge_fn(self.read(periods), changes_df), periods, **notes)

    def superseded_folders(self) -> list[str]:
        """List folders the latest version does not reference. Safe to delete while no job runs."""
        manifest = self._parts()
        return [
            f"{self.folder}/data/{part}/{name}"
            for part in files.list_names(self.spark, f"{self.folder}/data")
            for name in files.list_names(self.spark, f"{self.folder}/data/{part}")
            if f"data/{part}" not in manifest.get(name.removeprefix("period="), [])
        ]

    def _parts(self) -> dict[str, list[str]]:
        return read_latest_version_record(self.spark, self.folder).get("periods", {})

    def _period(self) -> Column:
        if self.date_column is None:
            return F.lit(UNDATED)
        period_index = period_number(self.date_column, self.period_days)
        return F.coalesce(period_index.cast("string"), F.lit(UNDATED))

    def _read(self, manifest: Mapping[str, list[str]]) -> DataFrame:
        paths = [
            f"{self.folder}/{part}/period={period}"
            for period, parts in manifest.items()
            for part in parts
        ]
        if not paths:
            return create_small_table(self.spark, [], self.schema)
        return self.spark.read.schema(self.schema).parquet(*paths)

    def _with_part(
        self,
        manifest: dict,
        df: DataFrame,
        prefix: str = "data/",
        rebalance: bool = True,
    ) -> dict:
        """Write ``df`` as a new part and return the updated manifest.

        Rebalancing splits a large partition across tasks.
        """
        part = f"{prefix}{uuid4().hex}"
        columns = StructType.fromDDL(self.schema).names
        output_df = df.select(*columns, self._period().alias("period"))
        if rebalance:
            output_df = output_df.hint("rebalance", "period")
        output_df.write.partitionBy("period").parquet(f"{self.folder}/{part}")
        partition_names = files.list_names(self.spark, f"{self.folder}/{part}")
        periods = (name.removeprefix("period=") for name in partition_names)
        return manifest | {
            period: [*manifest.get(period, []), part] for period in periods
        }

    def _publish(self, manifest: dict, notes: dict, current_record: dict) -> None:
        record = {
            "periods": manifest,
            "notes": {**current_record.get("notes", {}), **notes},
        }
        publish_record(self.spark, self.folder, record, follows=current_record)
