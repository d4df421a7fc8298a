"""Join tables with inferred schemas, preserving all columns.

A single malformed record can cause a join key to be inferred as a string in one table and as a
number in another. Keys are therefore normalized before they are compared.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.csv_fields import typed_value
from panelcast.functions.names import make_unique_names
from panelcast.operators.joins import left_join_skewed
from panelcast.sources.workspace import checkpoint

# The headers that make up the covariate join key, mapped to their expected types.
KEY_TYPES = {"Store": "bigint", "Date": "date", "IsHoliday": "boolean"}


def _normalize_join_key(df: DataFrame, header: str, date_format: str | None) -> Column:
    """Return a key as a string: canonical if parseable, otherwise unchanged. Null if missing."""
    inferred_type = dict(df.dtypes).get(header)
    value = F.col(header) if inferred_type else F.lit(None)
    text = value.cast("string")
    if inferred_type == KEY_TYPES[header] != "date":
        return text
    if inferred_type == "double":
        text = F.coalesce(
            F.when(value % 1 == 0, value.try_cast("bigint")).cast("string"), text
        )
    return F.coalesce(
        typed_value(text, KEY_TYPES[header], date_format).cast("string"), text
    )


def make_inferred_merger(
    columns: Sequence[str],
    covariates: DataFrame,
    stores: DataFrame,
    date_format: str | None = None,
) -> Callable[[DataFrame], DataFrame]:
    """Return a reusable :func:`merge_inferred` for tables whose columns are all in ``columns``.

    Covariates and stores are keyed and deduplicated once, then reused across calls.
    """
    reserved_names = [*columns, *covariates.columns, *stores.columns]
    key_cols = dict(
        zip(
            KEY_TYPES,
            make_unique_names(
                (f"{header}_key" for header in KEY_TYPES), reserved_names
            ),
        )
    )

    def with_join_keys(df: DataFrame, headers: list[str]) -> DataFrame:
        return df.withColumns(
            {key_cols[x]: _normalize_join_key(df, x, date_format) for x in headers}
        )

    def prepare_lookup(
        df: DataFrame, headers: list[str]
    ) -> tuple[DataFrame, list[str]]:
        deduplicated_df = (
            with_join_keys(df, headers)
            .drop("file_id", *{*headers} & {*df.columns})
            .distinct()
        )
        return checkpoint(deduplicated_df), [key_cols[header] for header in headers]

    lookups = {
        "_covariates": prepare_lookup(covariates, list(key_cols)),
        "_stores": prepare_lookup(stores, ["Store"]),
    }

    def merge(df: DataFrame) -> DataFrame:
        merged_df = with_join_keys(df, list(key_cols))
        for suffix, (lookup_df, join_keys) in lookups.items():
            merged_df = left_join_skewed(merged_df, lookup_df, join_keys, suffix)
        return merged_df.drop(*key_cols.values())

    return merge


def merge_inferred(
    df: DataFrame,
    covariates: DataFrame,
    stores: DataFrame,
    date_format: str | None = None,
) -> DataFrame:
    """Left-join ``df`` to covariates on store, date and holiday flag, and then to stores.

    All columns are kept, and conflicting names get the suffix ``_covariates`` or ``_stores``. Joins
    are null-safe. Duplicate covariate and store records count once, while distinct records that
    share a key each produce an output row.
    """
    return make_inferred_merger(df.columns, covariates, stores, date_format)(df)
