"""Load arbitrary CSV files using schema inference.

Files of the same kind are merged into one table with the union of their columns, each using the
narrowest type that fits all its values. Lines are split once and materialized; types are then
inferred from the full data before any table is written.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple, Self
from urllib.parse import quote, unquote

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.concurrency import run_concurrently
from panelcast.errors import PanelcastError
from panelcast.functions.csv_fields import typed_value
from panelcast.functions.names import make_unique_names
from panelcast.operators.joins import SizedLookup
from panelcast.operators.type_inference import describe_columns, find_type_mismatches
from panelcast.sources import csv_inputs, files
from panelcast.sources.csv_inputs import CSV_COLUMNS, CsvFilesWithHeaders
from panelcast.sources.outputs import resolve_output_folder, replacing
from panelcast.sources.tables import create_small_table
from panelcast.sources.workspace import new_scratch_folder

# Headerless files would grow the schema without bound, so fail above this total column count.
MOST_COLUMNS = 10_000
TABLES_AT_ONCE = 8

_TABLE_PREFIX = "table="


class _ColumnSpec(NamedTuple):
    """An output column, read from the ``nth`` (zero-based) occurrence of ``header`` in a file."""

    first_no: int
    header: str
    nth: int
    sql_type: str


@dataclass(frozen=True)
class InferredInputs:
    """Access to the tables written by :func:`load_inferred`."""

    spark: SparkSession
    folder: str

    @classmethod
    def at(cls, spark: SparkSession, job_folder: str) -> Self:
        """Open the most recently completed load in ``job_folder``."""
        return cls(spark, resolve_output_folder(spark, job_folder, "inferred"))

    def kinds(self) -> list[str]:
        """List the file kinds that have at least one file with a header."""
        table_folders = (
            x for x in files.list_names(self.spark, self.folder) if _TABLE_PREFIX in x
        )
        return [unquote(name.removeprefix(_TABLE_PREFIX)) for name in table_folders]

    def table(self, kind: str) -> DataFrame:
        """Return the accepted rows of ``kind`` with their ``file_id``.

        The result is empty if no file of this kind has a header. Columns are named after their
        headers. An empty name becomes ``unnamed``, and duplicate names (compared
        case-insensitively) get a numeric suffix, as in ``Note_2``.
        """
        if not files.exists(self.spark, path := _table_path(self.folder, kind)):
            return create_small_table(self.spark, [], "file_id BIGINT")
        return self.spark.read.parquet(path)

    def columns(self) -> DataFrame:
        """Return the per-file column metadata produced by :func:`describe_columns`."""
        return self.spark.read.parquet(f"{self.folder}/columns")

    def rejected(self) -> DataFrame:
        """Return the quarantined lines with their source file, raw text and rejection reason."""
        return self.spark.read.parquet(f"{self.folder}/quarantine")


def _table_path(folder: str, kind: str) -> str:
    return f"{folder}/{_TABLE_PREFIX}{quote(kind, safe='')}"


def _split_accepted_rejected(
    csv_files: CsvFilesWithHeaders,
) -> tuple[DataFrame, DataFrame]:
    """Materialize and return accepted and rejected lines, partitioned for pruning by file kind."""
    lines = csv_files.data_lines(file_no=F.col("file_no"), width=F.size("header"))
    parsed_df = csv_inputs.with_fields(lines)
    parsed_df = parsed_df.withColumn(
        "reason", csv_inputs.malformed_reason(F.col("width"))
    ).drop("width")
    is_accepted = F.isnull("reason")
    keyed_df = parsed_df.withColumns(
        {
            "line": F.when(~is_accepted, F.col("line")),
            "shelf": F.when(is_accepted, F.xxhash64("file_kind")),
        }
    )
    folder = new_scratch_folder(lines.sparkSession, "lines")
    keyed_df.write.partitionBy("shelf").parquet(folder)
    staged_df = lines.sparkSession.read.schema(keyed_df.schema).parquet(folder)
    rejected_df = staged_df.filter("shelf IS NULL").drop("file_no", "fields", "shelf")
    return staged_df.filter("shelf IS NOT NULL"), rejected_df


def _infer_table_layouts(columns: DataFrame) -> dict[str, list[_ColumnSpec]]:
    """Return the column specs for each file kind, ordered by earliest position in any file."""
    column_key = ("file_kind", "column_name")
    nth = (
        F.row_number().over(
            Window.partitionBy("file_no", *column_key).orderBy("column_no")
        )
        - 1
    )
    grouped = columns.withColumn("nth", nth).groupBy(*column_key, "nth", "table_type")
    column_rows = grouped.agg(F.min("column_no")).limit(MOST_COLUMNS + 1).collect()
    if len(column_rows) > MOST_COLUMNS:
        raise PanelcastError(
            f"the files have over {MOST_COLUMNS} columns; do some lack a header?"
        )
    layouts = defaultdict(list)
    for kind, header, nth, sql_type, min_position in column_rows:
        layouts[kind].append(_ColumnSpec(min_position, header, nth, sql_type))
    return {kind: sorted(layout) for kind, layout in layouts.items()}


def _names(layout: list[_ColumnSpec]) -> dict[_ColumnSpec, str]:
    """Assign unique column names, handling ``CSV_COLUMNS`` headers first and duplicates last."""
    by_priority = sorted(
        layout, key=lambda x: (x.nth, x.header not in CSV_COLUMNS, x.header)
    )
    return dict(
        zip(
            by_priority,
            make_unique_names(
                (x.header or "unnamed" for x in by_priority), ["file_id"]
            ),
        )
    )


def _header_index(name: Column, nth: Column) -> Column:
    positions = F.transform(
        "header", lambda header, index: F.when(header == name, index)
    )
    return F.get(F.array_compact(positions), nth)


def _build_typed_table(
    csv_files: CsvFilesWithHeaders,
    accepted_df: DataFrame,
    kind: str,
    layout: list[_ColumnSpec],
) -> DataFrame:
    matches_kind = F.col("file_kind") == kind
    names = _names(layout)
    positions = F.zip_with(
        F.lit([x.header for x in layout]), F.lit([x.nth for x in layout]), _header_index
    )
    positions_df = csv_files.headers.filter(matches_kind).select(
        "file_no", positions.alias("places")
    )
    lines = accepted_df.filter(
        matches_kind & (F.col("shelf") == F.xxhash64(F.lit(kind)))
    )
    typed_columns = (
        typed_value(F.get("fields", F.col("places")[index]), spec.sql_type).alias(
            names[spec]
        )
        for index, spec in enumerate(layout)
    )
    joined_df = SizedLookup(
        positions_df, "file_no", csv_files.n_files * len(layout)
    ).attach(lines, "places")
    return joined_df.select("file_id", *typed_columns)


def load_inferred(
    spark: SparkSession, input_folder: str, job_folder: str
) -> InferredInputs:
    """Load an input folder into ``inferred``: ``table=<kind>``, ``columns`` and ``quarantine``.

    Only lines with broken quoting or more fields than their header are rejected; a repeated header
    row is treated as data. The load is idempotent: a rerun reads the whole folder and replaces all
    tables atomically, widening column types if newer files require it.
    """
    csv_files = CsvFilesWithHeaders.of(csv_inputs.read_raw_lines(spark, input_folder))
    accepted_df, rejected_df = _split_accepted_rejected(csv_files)
    columns = describe_columns(csv_files.headers, accepted_df)
    with replacing(spark, job_folder, "inferred") as staging_path:
        tables = {
            f"{staging_path}/columns": columns.drop("file_no"),
            f"{staging_path}/quarantine": rejected_df,
        }
        for kind, layout in _infer_table_layouts(columns).items():
            tables[_table_path(staging_path, kind)] = _build_typed_table(
                csv_files, accepted_df, kind, layout
            )
        writers = (partial(df.write.parquet, path) for path, df in tables.items())
        run_concurrently(spark, *writers, at_once=TABLES_AT_ONCE)
    return InferredInputs.at(spark, job_folder)


def find_type_outliers(
    spark: SparkSession, input_folder: str, usual_percent: int = 90
) -> DataFrame:
    """Run :func:`find_type_mismatches` on the lines that :func:`load_inferred` would accept."""
    csv_files = CsvFilesWithHeaders.of(csv_inputs.read_raw_lines(spark, input_folder))
    accepted_df, _ = _split_accepted_rejected(csv_files)
    return find_type_mismatches(csv_files.headers, accepted_df, usual_percent)
