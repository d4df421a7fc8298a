"""The dense design matrix. MLlib trees do not accept nulls, so nulls are imputed and flagged."""

from dataclasses import asdict, dataclass

import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from panelcast.schemas import COVARIATES, FEATURES
from panelcast.sources import files

# Features that come from left joins. All other features are non-null in every valid row.
NULLABLE_FEATURES = ("size_normalized", *COVARIATES)


def unpivot_features(df: DataFrame, *columns: Column | str) -> DataFrame:
    """Unpivot the features to long format, with a ``feature`` index and a ``value`` per row."""
    values = F.array(*FEATURES).cast("array<double>")
    return df.select(*columns, F.posexplode(values).alias("feature", "value"))


@dataclass(frozen=True)
class MatrixLayout:
    """The features in matrix order, their fill values, and those with a missing-value indicator."""

    features: list[str]
    fill_values: dict[str, float]
    with_gaps: list[str]

    @staticmethod
    def statistics(row_filter: Column) -> Column:
        """Return the aggregate for :meth:`of`, so callers can compute it in an existing pass."""

        def feature_stats(name: str) -> Column:
            mean = F.avg(F.when(row_filter, F.col(name)))
            has_nulls = F.bool_or(row_filter & F.isnull(name))
            return F.struct(mean, has_nulls).alias(name)

        return F.struct(*map(feature_stats, NULLABLE_FEATURES))

    @classmethod
    def of(cls, training_df: DataFrame, statistics: Row) -> "MatrixLayout":
        """Create a layout from the precomputed :meth:`statistics` of the training data."""
        stats_by_feature = statistics.asDict()
        return cls(
            [name for name in FEATURES if name in training_df.columns],
            {name: mean or 0.0 for name, (mean, _) in stats_by_feature.items()},
            [name for name, (_, has_nulls) in stats_by_feature.items() if has_nulls],
        )

    @classmethod
    def fit(cls, training_df: DataFrame) -> "MatrixLayout":
        """Fit a layout that imputes the training mean, or 0 for an all-null feature."""
        return cls.of(
            training_df, training_df.agg(cls.statistics(F.lit(True))).first()[0]
        )

    @property
    def sources(self) -> list[str]:
        """The source feature of each matrix column."""
        return [*self.features, *self.with_gaps]

    @property
    def names(self) -> list[str]:
        """The name of each matrix column."""
        return [*self.features, *(f"{name}_missing" for name in self.with_gaps)]

    def columns(self) -> list[Column]:
        """Return the matrix columns: imputed features, then 0/1 missing-value indicators."""
        fill_values = self.fill_values
        imputed = (
            F.coalesce(name, F.lit(fill_values.get(name, 0.0)))
            for name in self.features
        )
        indicators = (F.isnull(name).cast("double") for name in self.with_gaps)
        return [
            column.alias(name)
            for column, name in zip((*imputed, *indicators), self.names)
        ]

    def arrays(self, batch: pa.RecordBatch) -> list[pa.Array]:
        """Compute the equivalent of :meth:`columns` for an Arrow batch within a task."""
        values = {
            name: batch[name].cast(pa.float64(), safe=False) for name in self.features
        }
        imputed = (
            values[name].fill_null(self.fill_values.get(name, 0.0)) for name in values
        )
        return [
            *imputed,
            *(batch[name].is_null().cast(pa.float64()) for name in self.with_gaps),
        ]

    def array(self) -> Column:
        """Return the matrix row as an array column."""
        return F.array(*self.columns())

    def with_vector(self, df: DataFrame) -> DataFrame:
        """Add the matrix row as the MLlib vector column ``features``."""
        return df.withColumn("features", array_to_vector(self.array()))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write ``layout.json`` to ``folder``."""
        files.write_json_record(
            spark, f"{folder}/layout.json", {**asdict(self), "names": self.names}
        )

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> "MatrixLayout":
        """Load a layout written by :meth:`save`."""
        record = files.read_json_record(spark, f"{folder}/layout.json")
        return cls(record["features"], record["fill_values"], record["with_gaps"])
