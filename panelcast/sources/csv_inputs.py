"""Parse input CSV files, each with its own header, into typed rows.

An input folder contains files named ``<kind>.csv`` or ``<file id>-<kind>.csv``, where the kind is
``train``, ``test``, ``features`` or ``stores``. Small files are read whole; large files are read as
text and split across tasks. *Data lines* are rows with the raw ``line`` and their file's header
``layout``.
"""

from codecs import BOM_UTF8
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions import csv_fields
from panelcast.operators.joins import join_lookup
from panelcast.sources.outputs import replacing
from panelcast.sources.tables import DEFAULT_BATCH_BYTES, file_stream_reader
from panelcast.sources.workspace import checkpoint

# Maps each CSV header name to its target column and SQL type.
CSV_COLUMNS = {
    "Store": ("store_id", "bigint"),
    "Dept": ("dept_id", "bigint"),
    "Date": ("week_date", "date"),
    "IsHoliday": ("is_holiday", "boolean"),
    "Weekly_Sales": ("weekly_sales", "double"),
    "Temperature": ("temperature", "double"),
    "Fuel_Price": ("fuel_price", "double"),
    "CPI": ("cpi", "double"),
    "Unemployment": ("unemployment", "double"),
    "Type": ("store_type", "string"),
    "Size": ("store_size", "int"),
}

# Expected header names for each file kind.
EXPECTED_HEADERS = {
    "train": ("Store", "Dept", "Date", "Weekly_Sales", "IsHoliday"),
    "test": ("Store", "Dept", "Date", "IsHoliday"),
    "features": (
        "Store",
        "Date",
        "Temperature",
        "Fuel_Price",
        "CPI",
        "Unemployment",
        "IsHoliday",
    ),
    "stores": ("Store", "Type", "Size"),
}

TYPED_COLUMNS = tuple(column for column, _ in CSV_COLUMNS.values())
REJECT_SCHEMA = (
    "file_id BIGINT, file_kind STRING, file_path STRING, line STRING, reason STRING"
)

# Each file's path and layout take a few hundred bytes, so this many files fit in a broadcast.
BROADCAST_FILE_LIMIT = 200_000
# Target partition size when coalescing small files, provided every core still gets a task.
TEXT_BYTES_PER_TASK = 32 * 1024**2
# Files up to this size are read whole, which has far less per-file overhead than a line reader.
WHOLE_FILE_BYTES = 1024**2

_FILE_NAME = r"\A(?:(-?[0-9]+)-)?(.*)\.csv\z"
_QUARANTINE = "quarantine"
# Flag column for raw lines that are known to follow their file's header.
_IS_LATER = "is_later"


def _with_file_metadata(text: DataFrame) -> DataFrame:
    return text.select(
        F.col("_metadata.file_path").alias("file_path"),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.col("value").alias("line"),
    )


def _split_binary_files(files_df: DataFrame) -> DataFrame:
    """Split binary files into lines like the text reader, preserving invalid UTF-8 via Latin-1."""

    def split_lines(text: Column) -> Column:
        return F.array_remove(
            F.split(F.replace(text, F.lit("\r"), F.lit("\n")), "\n"), ""
        )

    raw_bytes = F.col("content")
    bom_length = len(BOM_UTF8)
    has_bom = F.substring(raw_bytes, 1, bom_length) == F.lit(BOM_UTF8)
    content = F.when(has_bom, F.substr(raw_bytes, F.lit(bom_length + 1))).otherwise(
        raw_bytes
    )
    text = content.cast("string")
    latin1 = "ISO-8859-1"
    byte_lines = F.transform(
        split_lines(F.decode(content, latin1)), lambda line: F.encode(line, latin1)
    )
    lines = F.when(F.is_valid_utf8(text), split_lines(text)).otherwise(
        byte_lines.cast("array<string>")
    )
    return files_df.select("file_path", F.posexplode(lines).alias("no", "line")).select(
        "file_path",
        F.lit(0).cast("bigint").alias("block_start"),
        "line",
        (F.col("no") > 0).alias(_IS_LATER),
    )


def _rebalance_small_files(files_df: DataFrame) -> DataFrame:
    """Read small files once, repartition them evenly and checkpoint the result.

    Spark sorts files by size, which would skew the data toward the first partitions. Headers and
    data also need separate passes, and without the checkpoint each would plan and open every file.
    """
    n_partitions = _estimate_partition_count(files_df)
    coalesced_df = files_df.select("_metadata.file_path", "content").coalesce(
        n_partitions
    )
    # Without a projection between them, Spark would collapse the coalesce into the repartition.
    hashed_df = coalesced_df.withColumn("lot", F.xxhash64("file_path"))
    return checkpoint(hashed_df.repartition(n_partitions, "lot").drop("lot"))


def read_raw_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read all non-empty CSV lines in a folder. Lines end at CR, LF or CRLF; a BOM is stripped."""
    read_options = {"pathGlobFilter": "*.csv", "recursiveFileLookup": True}
    files_df = spark.read.load(folder, "binaryFile", **read_options)
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    is_large = F.col("_metadata.file_size") > min(WHOLE_FILE_BYTES, max_partition_bytes)
    small_file_lines = _split_binary_files(
        _rebalance_small_files(files_df.filter(~is_large))
    )
    if files_df.filter(is_large).isEmpty():
        return small_file_lines
    large_file_lines = _with_file_metadata(
        spark.read.text(folder, **read_options).filter(is_large)
    )
    return small_file_lines.union(
        large_file_lines.filter(F.col("line") != "").withColumn(_IS_LATER, F.lit(False))
    )


def stream_raw_lines(
    spark: SparkSession, folder: str, kind: str, batch_bytes: int = DEFAULT_BATCH_BYTES
) -> DataFrame:
    """Stream the lines of one file kind from a folder. Each micro-batch contains whole files."""
    reader = file_stream_reader(spark, batch_bytes)
    return _with_file_metadata(
        reader.text(folder, pathGlobFilter=f"{{{kind},*[0-9]-{kind}}}.csv")
    )


def _extract_file_name_part(path: Column, group: int) -> Column:
    name = F.url_decode(
        F.replace(F.substring_index(path, "/", -1), F.lit("+"), F.lit("%2B"))
    )
    return F.regexp_extract(name, _FILE_NAME, group)


def _header_layout(header: Column) -> Column:
    """Return the header's column count and the first index of each known name (-1 if absent)."""
    known_names = F.lit(list(CSV_COLUMNS))
    positions = F.transform(
        known_names, lambda name: F.array_position(header, name).cast("int") - 1
    )
    return F.struct(F.size(header).alias("width"), positions.alias("places"))


def _estimate_partition_count(df: DataFrame) -> int:
    """Estimate the number of partitions from the input size in bytes.

    Spark packs at most 32 files into a task, however small they are. Each of those tasks would
    write its own small files, adding overhead to every downstream step.
    """
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return min(max(2 * n_cores, size_bytes // TEXT_BYTES_PER_TASK), 2**31 - 1)


@dataclass(frozen=True)
class CsvFilesWithHeaders:
    """The non-empty lines of a set of CSV files, and each file's ``header`` from its first line."""

    lines: DataFrame
    headers: DataFrame
    n_files: int

    @classmethod
    def of(cls, raw_lines: DataFrame) -> Self:
        """Extract each file's header, assign a ``file_no`` and parse its id and kind from its name.

        With partial aggregation, each task buffers and shuffles only its earliest line per file.
        """
        position = F.struct(
            "block_start", F.monotonically_increasing_id().alias("serial")
        )
        lines = raw_lines.filter(F.col("line") != "").withColumn("place", position)
        lines = lines.coalesce(_estimate_partition_count(raw_lines))
        file_id, kind = (
            _extract_file_name_part(F.col("file_path"), group) for group in (1, 2)
        )
        # collect_set makes Spark use hash aggregation; a string min alone would sort every line.
        n_splits = F.size(F.collect_set("block_start")).alias("n_splits")
        candidates_df = (
            lines.filter(~F.col(_IS_LATER)) if _IS_LATER in lines.columns else lines
        )
        headers_df = checkpoint(
            candidates_df.groupBy("file_path")
            .agg(F.min(F.struct("place", "line")).alias("first"), n_splits)
            .select(
                "file_path",
                "n_splits",
                F.monotonically_increasing_id().alias("file_no"),
                file_id.try_cast("bigint").alias("file_id"),
                F.coalesce(F.try_url_decode(kind), kind).alias("file_kind"),
                F.col("first.place").alias("header_place"),
                csv_fields.header_names(F.col("first.line")).alias("header"),
            )
        )
        return cls(lines, headers_df, headers_df.count())

    def data_lines(self, **header_columns: Column) -> DataFrame:
        """Return the non-header lines with their file metadata and ``header_columns``.

        ``header_columns`` are computed from each file's row in ``headers`` and should be small.
        """
        headers_df = self.headers.withColumns(header_columns).drop("header")
        if self.n_files <= BROADCAST_FILE_LIMIT:
            headers_df = F.broadcast(headers_df)
        # A null-safe filter keeps this a left join, so only the headers side can be broadcast.
        return (
            join_lookup(self.lines, headers_df, ["file_path"])
            .filter(~F.col("place").eqNullSafe(F.col("header_place")))
            .select("file_id", "file_kind", "file_path", *header_columns, "line")
        )


def extract_data_lines_from_files(raw_lines: DataFrame) -> DataFrame:
    """Use each file's first non-empty line as its header and add its layout to the other lines."""
    return CsvFilesWithHeaders.of(raw_lines).data_lines(
        layout=_header_layout(F.col("header"))
    )


def split_csv_texts(files_df: DataFrame) -> DataFrame:
    """Split each file's ``csv_text`` into ``header`` names and an array of data ``lines``."""
    text = F.regexp_replace(F.coalesce("csv_text", F.lit("")), "\\A\ufeff", "")
    lines = F.col("lines")
    return files_df.withColumn(
        "lines", F.array_remove(F.split(text, "[\r\n]+"), "")
    ).withColumns(
        {
            "header": csv_fields.header_names(F.get(lines, 0)),
            "lines": F.slice(lines, 2, F.size(lines)),
        }
    )


def extract_data_lines_from_texts(files_df: DataFrame) -> DataFrame:
    """Explode files stored in a table into data lines, rebalanced to avoid large-file skew."""
    return (
        split_csv_texts(files_df)
        .withColumn("layout", _header_layout(F.col("header")))
        .select(
            "file_id", "file_kind", "layout", F.explode_outer("lines").alias("line")
        )
        .filter(F.col("line").isNotNull())
        .hint("rebalance")
    )


def with_fields(lines: DataFrame) -> DataFrame:
    """Split each data line into a ``fields`` array, which is null if the quoting is malformed."""
    return lines.withColumn("fields", csv_fields.split_line(F.col("line")))


def malformed_reason(width: Column) -> Column:
    """Return why a line's ``fields`` are invalid for a header of ``width`` columns, or null."""
    quoting_reason = F.when(F.isnull("fields"), "broken_quoting")
    return quoting_reason.when(F.size("fields") > width, "too_many_fields")


def get_field_by_header(name: str) -> Column:
    """Return the raw value of the first column with header ``name``, or null if it is absent."""
    return F.get("fields", F.col("layout.places")[list(CSV_COLUMNS).index(name)])


def parse_lines(lines: DataFrame, date_format: str | None = None) -> DataFrame:
    """Parse data lines into typed columns, setting a rejection ``reason`` on invalid lines."""
    raw_columns = {}
    typed_columns = {}
    reason = malformed_reason(F.col("layout.width"))
    for name, (column, sql_type) in CSV_COLUMNS.items():
        raw_columns[f"{column}_text"] = get_field_by_header(name)
        text = F.col(f"{column}_text")
        typed_columns[column] = csv_fields.typed_value(text, sql_type, date_format)
        is_invalid = ~csv_fields.is_readable(
            F.col(column), sql_type
        ) & ~csv_fields.is_missing(text)
        reason = reason.when(is_invalid, f"unreadable_{column}")
    parsed_df = (
        with_fields(lines)
        .withColumns(raw_columns)
        .withColumns(typed_columns)
        .withColumn("reason", reason)
    )
    return parsed_df.drop("layout", "fields", *raw_columns)


@dataclass(frozen=True)
class LoadedInputs:
    """Access to the typed tables and quarantined lines written by :func:`load_inputs`."""

    stored: DataFrame

    def accepted(self) -> DataFrame:
        """Return the accepted rows of all file kinds with their source file id and kind."""
        accepted_df = self.stored.filter(F.col("table") != _QUARANTINE)
        return accepted_df.select("file_id", "file_kind", *TYPED_COLUMNS)

    def rejected(self) -> DataFrame:
        """Return the quarantined lines with their source file, raw text and rejection reason."""
        rejected_df = self.stored.filter(F.col("table") == _QUARANTINE)
        return rejected_df.select("file_id", "file_kind", "file_path", "line", "reason")

    def table(self, kind: str) -> DataFrame:
        """Return the accepted rows of ``kind``, projected to its expected columns."""
        columns = [CSV_COLUMNS[name][0] for name in EXPECTED_HEADERS[kind]]
        return self.stored.filter(F.col("table") == kind).select(*columns)


def load_inputs(
    spark: SparkSession,
    input_folder: str,
    job_folder: str,
    date_format: str | None = None,
) -> LoadedInputs:
    """Load an input folder into ``inputs/table=<kind>`` and ``inputs/table=quarantine``.

    A single partitioned write produces all tables, so lines are parsed once and a rerun replaces
    the tables atomically.
    """
    kind = F.col("file_kind")
    is_rejected = F.col("reason").isNotNull()
    target_table = F.when(is_rejected, _QUARANTINE).when(
        kind.isin(*EXPECTED_HEADERS), kind
    )
    lines = extract_data_lines_from_files(read_raw_lines(spark, input_folder))
    routed_df = parse_lines(lines, date_format).withColumns(
        {
            "line": F.when(is_rejected, F.col("line")),
            "table": target_table.otherwise("other"),
        }
    )
    with replacing(spark, job_folder, "inputs") as staging_path:
        routed_df.write.partitionBy("table").parquet(staging_path)
    return LoadedInputs(
        spark.read.schema(routed_df.schema).parquet(f"{job_folder}/inputs")
    )
