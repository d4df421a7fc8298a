"""Type inference for CSV columns, based on a full scan of their values.

Each value sets the bit of the narrowest type that can represent it. A column's bits are combined
with a bitwise OR, so the inferred type is independent of row order and partitioning.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.errors import InvalidSettingError
from panelcast.functions.csv_fields import is_missing, is_readable, typed_value
from panelcast.functions.numeric import exact_sum
from panelcast.operators.joins import join_lookup
from panelcast.sources.workspace import stage

# Type assigned to a column with no values. It is stored as an all-null string column.
EMPTY_TYPE = "empty"

_TYPE_BITS = {"bigint": 1, "double": 2, "boolean": 4, "string": 8}


def _narrowest_type(bitmask: Column) -> Column:
    """Return the narrowest type that can represent every type in the bitmask."""
    return (
        F.when(bitmask.isNull(), EMPTY_TYPE)
        .when(bitmask == _TYPE_BITS["bigint"], "bigint")
        .when(bitmask <= _TYPE_BITS["bigint"] + _TYPE_BITS["double"], "double")
        .when(bitmask == _TYPE_BITS["boolean"], "boolean")
        .otherwise("string")
    )


def _values(lines: DataFrame) -> DataFrame:
    """Explode lines into one (file_no, place, text) row per non-missing field."""
    fields = lines.select("file_no", F.posexplode("fields").alias("place", "text"))
    return fields.filter(~is_missing(F.col("text")))


def _explode_headers(headers: DataFrame) -> DataFrame:
    return headers.select(
        "*", F.posexplode("header").alias("place", "column_name")
    ).drop("header")


def _value_statistics(lines: DataFrame) -> DataFrame:
    """Compute the type bitmask, value count and per-type totals of each file's non-empty columns."""
    text = F.col("text")
    # Try the next type only if the value fails to parse as the previous one.
    number = F.coalesce(F.col("bigint").cast("double"), typed_value(text, "double"))
    typed_df = (
        _values(lines)
        .withColumns({"string": text, "bigint": typed_value(text, "bigint")})
        .withColumn("double", number)
        .withColumn("boolean", F.when(F.isnull("double"), typed_value(text, "boolean")))
    )
    type_bit = F.coalesce(
        *(F.when(is_readable(F.col(x), x), bit) for x, bit in _TYPE_BITS.items())
    )
    totals = {
        "bigint": exact_sum("bigint"),
        "double": F.sum("double"),
        "boolean": F.count_if("boolean"),
        "string": F.sum(F.length(text)),
    }
    return typed_df.groupBy("file_no", "place").agg(
        F.bit_or(type_bit).alias("bits"),
        F.count("*").alias("n_values"),
        *(
            total.cast("double").alias(f"{name}_total")
            for name, total in totals.items()
        ),
    )


def describe_columns(headers: DataFrame, lines: DataFrame) -> DataFrame:
    """Return inferred types, counts and a control total for load validation, per file and column.

    ``headers`` has each file's ``file_no``, ``file_id``, ``file_kind`` and ``header``, and
    ``lines`` has ``file_no`` and ``fields``. ``file_type`` is inferred from the column's values in
    this file, and ``table_type`` from all columns with exactly this name in files of the same kind.
    Depending on ``file_type``, ``control_total`` is the numeric sum, the count of true values or
    the total string length.
    """
    stats_df = join_lookup(
        _explode_headers(headers), _value_statistics(lines), ["file_no", "place"]
    )
    line_counts = lines.groupBy("file_no").agg(F.count("*").alias("n_lines"))
    columns_df = stage(
        join_lookup(stats_df, line_counts, ["file_no"]).fillna(
            0, ["n_values", "n_lines"]
        )
    )

    column_key = ["file_kind", "column_name"]
    table_bits_df = columns_df.groupBy(*column_key).agg(
        F.bit_or("bits").alias("table_bits")
    )
    file_type = _narrowest_type(F.col("bits"))
    total = F.coalesce(
        *(F.when(file_type == name, F.col(f"{name}_total")) for name in _TYPE_BITS)
    )
    return join_lookup(columns_df, table_bits_df, column_key).select(
        *("file_no", "file_id", "file_kind"),
        (F.col("place") + 1).alias("column_no"),
        "column_name",
        file_type.alias("file_type"),
        _narrowest_type(F.col("table_bits")).alias("table_type"),
        "n_values",
        (F.col("n_lines") - F.col("n_values")).alias("n_nulls"),
        total.alias("control_total"),
    )


def _classify_value(text: Column) -> Column:
    """Classify a value as "number", "flag" or "word". Mixing categories forces a string column."""
    is_number, is_boolean = (
        is_readable(typed_value(text, x), x) for x in ("double", "boolean")
    )
    return F.when(is_number, "number").when(is_boolean, "flag").otherwise("word")


def find_type_mismatches(
    headers: DataFrame, lines: DataFrame, min_percent: int = 90
) -> DataFrame:
    """Find the values that cause a numeric or boolean column to be inferred as a string.

    A column's ``expected`` category is "number" or "flag" if at least ``min_percent`` of its
    values, across all files of the same kind, are in that category. Each mismatched ``value`` is
    listed once per file and column, with its ``n_lines``. The inputs are the same as for
    :func:`describe_columns`.

    The first pass only counts values. The second fetches raw values from columns with a mismatch.
    """
    if not 50 < min_percent <= 100:
        raise InvalidSettingError(
            f"usual_percent must be from 51 to 100, not {min_percent}"
        )
    column_key = ["file_kind", "column_name"]
    category = F.col("nature")
    count = F.col("count")
    by_category = _values(lines).groupBy(
        "file_no", "place", _classify_value(F.col("text")).alias("nature")
    )
    counts = stage(
        join_lookup(
            by_category.count(), _explode_headers(headers), ["file_no", "place"]
        )
    )

    def label_if_dominant(name: str) -> Column:
        scaled_count = 100 * F.sum(F.when(category == name, count))
        return F.when(scaled_count >= min_percent * F.sum(count), name)

    expected = F.coalesce(label_if_dominant("number"), label_if_dominant("flag")).alias(
        "expected"
    )
    labeled_df = join_lookup(
        counts, counts.groupBy(*column_key).agg(expected), column_key
    )
    mismatched_df = stage(labeled_df.filter(category != F.col("expected")))

    value = F.get("fields", F.col("place"))
    id_cols = (
        "file_id",
        "file_kind",
        (F.col("place") + 1).alias("column_no"),
        "column_name",
    )
    return (
        join_lookup(
            lines.select("file_no", "fields"), mismatched_df, ["file_no"], "inner"
        )
        .filter(~is_missing(value) & (_classify_value(value) == category))
        .groupBy("file_no", *id_cols, "expected", value.alias("value"))
        .agg(F.count("*").alias("n_lines"))
        .drop("file_no")
    )
