"""Preprocessing state fitted on the training data: label codes, size divisor and holiday calendar.

A code is the zero-based rank of a label among the distinct labels. IDs sort numerically and store
types by code point, with nulls last. Models treat codes as numeric features.
"""

from dataclasses import dataclass, replace
from functools import partial, reduce
from itertools import chain

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.concurrency import map_concurrently, run_concurrently
from panelcast.errors import UnseenLabelError
from panelcast.functions.numeric import all_not_null
from panelcast.operators.holidays import HolidayCalendar
from panelcast.operators.joins import SizedLookup, join_stores, join_lookup
from panelcast.operators.ordering import with_row_index
from panelcast.schemas import SERIES_KEY, TABLE_SCHEMAS
from panelcast.sources import files
from panelcast.sources.outputs import replacing
from panelcast.sources.tables import create_small_table
from panelcast.sources.workspace import checkpoint

CODE_COLUMNS = {
    "store_id": "store_code",
    "dept_id": "dept_code",
    "store_type": "type_code",
}
UNSEEN_REASONS = {"store_id": "unseen_store", "dept_id": "unseen_dept"}
STORE_STATISTICS = ("type_code", "size_normalized")


def _with_codes(labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    code_col = CODE_COLUMNS[label_col]
    ranked_df = with_row_index(
        labels, [F.col(label_col).asc_nulls_last()], code_col, max_rows
    )
    return ranked_df.withColumn(code_col, F.col(code_col).cast("int"))


def _count_labels(df: DataFrame, id_cols: list[str]) -> DataFrame:
    """Count rows per store, department and holiday in one scan; ``level`` names the grouping set."""
    grouping_cols = [*id_cols, "holiday"]
    level = F.coalesce(*(F.when(F.grouping(name) == 0, name) for name in grouping_cols))
    return (
        df.withColumn("holiday", F.when(F.col("is_holiday"), F.unix_date("week_date")))
        .groupingSets([[name] for name in grouping_cols], *grouping_cols)
        .agg(level.alias("level"), F.count("*").alias("n_rows"))
    )


def _build_store_dictionaries(
    labels: DataFrame, n_stores: int, divisor: int | None
) -> list[SizedLookup]:
    """Build the ``store_id`` and ``store_type`` dictionaries."""
    stores_df = labels.filter(F.col("level") == "store_id")
    type_counts_df = stores_df.groupBy("store_type").agg(
        F.sum("n_rows").alias("n_rows")
    )
    types_df = _with_codes(type_counts_df, "store_type", n_stores)
    encoded_df = join_lookup(
        _with_codes(stores_df, "store_id", n_stores),
        types_df.drop("n_rows"),
        ["store_type"],
    )
    size_normalized = F.try_divide("store_size", F.lit(divisor).cast("double")).alias(
        "size_normalized"
    )
    lookup_df = checkpoint(
        encoded_df.select(
            "store_id", "store_code", "n_rows", "type_code", size_normalized
        )
    )
    return [
        SizedLookup(lookup_df, "store_id", n_stores),
        SizedLookup(types_df, "store_type", n_stores),
    ]


def _build_dept_dictionaries(labels: DataFrame, n_depts: int) -> list[SizedLookup]:
    depts_df = labels.filter(F.col("level") == "dept_id").select("dept_id", "n_rows")
    return [
        SizedLookup(
            checkpoint(_with_codes(depts_df, "dept_id", n_depts)), "dept_id", n_depts
        )
    ]


@dataclass(frozen=True)
class Encoding:
    """Label dictionaries, maximum store size and holiday calendar fitted on ``n_rows`` rows.

    The ``store_id`` dictionary also holds each store's ``type_code`` and ``size_normalized``, so
    one join adds all three store features and scoring does not need the stores table.
    """

    dictionaries: dict[str, SizedLookup]
    size_divisor: int | None
    calendar: HolidayCalendar
    n_rows: int

    @classmethod
    def fit(cls, df: DataFrame, stores: DataFrame | None = None) -> "Encoding":
        """Fit the encoding on ``df``. The ``dept_id`` column is optional.

        Stores with no rows in ``df`` are ignored. If ``stores`` is omitted, an empty table is used.
        """
        if stores is None:
            stores = create_small_table(df.sparkSession, [], TABLE_SCHEMAS["stores"])
        id_cols = [name for name in SERIES_KEY if name in df.columns]
        labels = checkpoint(join_stores(_count_labels(df, id_cols), stores))
        summary = labels.agg(
            *(F.count_if(F.col("level") == name).alias(name) for name in id_cols),
            F.sum(F.when(F.col("level") == "store_id", F.col("n_rows"))).alias(
                "n_rows"
            ),
            F.max("store_size").alias("largest_size"),
            F.collect_set("holiday").alias("holidays"),
        ).first()

        divisor = summary["largest_size"]
        builders = [
            partial(_build_store_dictionaries, labels, summary["store_id"], divisor)
        ]
        if "dept_id" in id_cols:
            builders.append(
                partial(_build_dept_dictionaries, labels, summary["dept_id"])
            )
        lookups = chain.from_iterable(run_concurrently(df.sparkSession, *builders))
        dictionaries = {dictionary.key: dictionary for dictionary in lookups}
        calendar = HolidayCalendar.of(summary["holidays"])
        return cls(dictionaries, divisor, calendar, summary["n_rows"] or 0)

    def with_calendar(self, calendar: HolidayCalendar) -> "Encoding":
        """Return a copy with a different holiday calendar, such as one covering future weeks."""
        return replace(self, calendar=calendar)

    def with_store_statistics(self, df: DataFrame) -> DataFrame:
        """Add or replace ``type_code`` and ``size_normalized``."""
        return self.dictionaries["store_id"].attach(df, *STORE_STATISTICS)

    def with_dept_codes(self, df: DataFrame) -> DataFrame:
        """Add or replace ``dept_code``, if departments were fitted."""
        dept_lookup = self.dictionaries.get("dept_id")
        return dept_lookup.attach(df, "dept_code") if dept_lookup else df

    def encode(self, df: DataFrame) -> DataFrame:
        """Add or replace all code columns and ``size_normalized``. Unseen labels get nulls."""
        store_lookup = self.dictionaries["store_id"]
        return self.with_dept_codes(
            store_lookup.attach(df, "store_code", *STORE_STATISTICS)
        )

    def entries(self) -> DataFrame:
        """Union all dictionaries into one table of label, code and training row count."""
        tables = (
            dictionary.table.select(
                F.lit(label_col).alias("label_column"),
                F.col(label_col).cast("string").alias("label_value"),
                F.col(CODE_COLUMNS[label_col]).alias("label_code"),
                "n_rows",
            )
            for label_col, dictionary in self.dictionaries.items()
        )
        return reduce(DataFrame.union, tables)

    def save(self, parent_dir: str, name: str = "encoding") -> str:
        """Atomically write the encoding to the directory ``parent_dir/name`` and return its path."""
        spark = self.dictionaries["store_id"].table.sparkSession
        metadata = {
            "dictionaries": {
                label_col: {
                    "schema": dictionary.table.schema.toDDL(),
                    "max_rows": dictionary.max_rows,
                }
                for label_col, dictionary in self.dictionaries.items()
            },
            "size_divisor": self.size_divisor,
            "holiday_day_numbers": self.calendar.days,
            "n_rows": self.n_rows,
        }
        with replacing(spark, parent_dir, name) as staging_dir:
            map_concurrently(
                spark,
                lambda dictionary: dictionary.table.write.parquet(
                    f"{staging_dir}/{dictionary.key}"
                ),
                self.dictionaries.values(),
            )
            files.write_json_record(spark, f"{staging_dir}/encoding.json", metadata)
        return f"{parent_dir}/{name}"

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "Encoding":
        """Load an encoding written by :meth:`save`."""
        metadata = files.read_json_record(spark, f"{folder}/encoding.json")
        dictionaries = {
            label_col: SizedLookup(
                spark.read.schema(table_metadata["schema"]).parquet(
                    f"{folder}/{label_col}"
                ),
                label_col,
                table_metadata["max_rows"],
            )
            for label_col, table_metadata in metadata["dictionaries"].items()
        }
        calendar = HolidayCalendar.of(metadata["holiday_day_numbers"])
        return cls(dictionaries, metadata["size_divisor"], calendar, metadata["n_rows"])


def is_unseen(label_col: str) -> Column:
    """Return a condition that is true for encoded rows with a null code for ``label_col``."""
    return F.col(CODE_COLUMNS[label_col]).isNull()


def require_seen(encoded_df: DataFrame, label_col: str) -> None:
    """Raise ``UnseenLabelError`` for the first value of ``label_col`` that has no code, if any."""
    unseen_df = encoded_df.filter(is_unseen(label_col)).select(label_col)
    first_unseen = unseen_df.orderBy(F.col(label_col).asc_nulls_last()).first()
    if first_unseen is not None:
        value = "null" if first_unseen[label_col] is None else first_unseen[label_col]
        raise UnseenLabelError(
            f"{label_col} {value} does not occur in the training rows"
        )


def require_seen_ids(encoded_df: DataFrame) -> None:
    """Run :func:`require_seen` on store and department IDs. Nulls count as missing, not unseen."""
    for label_col in UNSEEN_REASONS:
        if label_col in encoded_df.columns:
            require_seen(encoded_df.filter(F.col(label_col).isNotNull()), label_col)


def unseen_reason(encoded_df: DataFrame) -> Column:
    """Return the rejection reason for each row's first ID without a code, or null if all have one."""
    label_cols = [name for name in UNSEEN_REASONS if name in encoded_df.columns]
    return F.coalesce(
        *(F.when(is_unseen(name), UNSEEN_REASONS[name]) for name in label_cols)
    )


def encode_reports(
    reports: DataFrame, encoding: Encoding, strict: bool = False
) -> DataFrame:
    """Deduplicate and encode reports, adding ``outcome``. If ``strict``, raise on an unseen ID."""
    encoded_df = encoding.encode(reports.select("report_id", *SERIES_KEY).distinct())
    if strict:
        require_seen_ids(encoded_df)
    missing_reason = F.when(~all_not_null(*SERIES_KEY), "missing_id")
    outcome = F.coalesce(missing_reason, unseen_reason(encoded_df), F.lit("encoded"))
    return encoded_df.drop(*STORE_STATISTICS).withColumn("outcome", outcome)
