"""Data quality audits for delivered CSV files, stored in a table with one file per row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.errors import InvalidDateError
from panelcast.functions.csv_fields import is_missing
from panelcast.functions.dates import parse_date
from panelcast.operators.joins import join_lookup
from panelcast.sources import csv_inputs


def _find_duplicate_files(deliveries: DataFrame) -> DataFrame:
    """Map each non-empty duplicate file to the lowest ``file_id`` with the same kind and content."""
    content_key = ["file_kind", "digest"]
    digests_df = deliveries.filter(F.col("csv_text") != "").select(
        "file_id", "file_kind", F.sha2("csv_text", 256).alias("digest")
    )
    originals_df = digests_df.groupBy(*content_key).agg(
        F.min("file_id").alias("copy_of")
    )
    duplicates_df = join_lookup(digests_df, originals_df, content_key).filter(
        F.col("copy_of") < F.col("file_id")
    )
    return duplicates_df.select("file_id", "copy_of")


def audit_files(deliveries: DataFrame) -> DataFrame:
    """Report each file's accepted and rejected line counts, missing columns and duplicate status."""
    line_counts_df = (
        csv_inputs.parse_lines(csv_inputs.extract_data_lines_from_texts(deliveries))
        .groupBy("file_id")
        .agg(F.count("*").alias("n_lines"), F.count("reason").alias("n_rejected"))
    )
    expected_headers = F.coalesce(
        *(
            F.when(F.col("file_kind") == kind, F.lit(list(headers)))
            for kind, headers in csv_inputs.EXPECTED_HEADERS.items()
        )
    )
    missing_columns = F.concat_ws(
        ",", F.array_except(expected_headers, "header")
    ).alias("missing_columns")
    return (
        csv_inputs.split_csv_texts(deliveries)
        .select("file_id", "file_kind", missing_columns)
        .join(line_counts_df, "file_id", "left")
        .fillna(0, ["n_lines", "n_rejected"])
        .join(_find_duplicate_files(deliveries), "file_id", "left")
        .select(
            "file_id",
            "file_kind",
            "n_lines",
            (F.col("n_lines") - F.col("n_rejected")).alias("n_accepted"),
            "n_rejected",
            "missing_columns",
            "copy_of",
        )
    )


def audit_date_strings(deliveries: DataFrame, strict: bool = False) -> DataFrame:
    """Report how each distinct ``Date`` string parses. If ``strict``, raise on an invalid date."""
    date_text = F.col("date_text")
    parsed_date = parse_date(F.col("date_text"))
    outcome = F.when(is_missing(date_text), "missing").when(
        parsed_date.isNull(), "invalid"
    )
    date_strings_df = (
        csv_inputs.with_fields(csv_inputs.extract_data_lines_from_texts(deliveries))
        .groupBy(csv_inputs.get_field_by_header("Date").alias("date_text"))
        .agg(
            F.count("*").alias("n_lines"), F.count_distinct("file_id").alias("n_files")
        )
        .filter(date_text.isNotNull())
        .select(
            date_text,
            outcome.otherwise("parsed").alias("outcome"),
            parsed_date.alias("parsed_date"),
            "n_lines",
            "n_files",
        )
    )
    if strict:
        first_invalid = (
            date_strings_df.filter(F.col("outcome") == "invalid")
            .orderBy(date_text)
            .first()
        )
        if first_invalid is not None:
            raise InvalidDateError(
                f"{first_invalid.date_text!r} is not a day written as yyyy-MM-dd"
            )
    return date_strings_df
