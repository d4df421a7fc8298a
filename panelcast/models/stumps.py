"""Boosted decision stumps with an exact split search, without binning or sampling.

The search uses a histogram with one row per feature and value, which holds the row count and the
residual sum. A stump shifts all residuals on one side by the same amount, so updating the
histogram takes only one count of the smaller side for each distinct split.
"""

from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import INFINITY
from panelcast.operators.matrix import unpivot_features
from panelcast.operators.ordering import running_totals_over_ranges, with_range_number
from panelcast.schemas import FEATURES
from panelcast.sources.tables import create_small_table
from panelcast.sources.workspace import checkpoint, stage

# Relative tolerance for ties with the best gain. Ties are broken by lowest feature, then value.
TIE_TOLERANCE = 1e-9

_HISTOGRAM_KEY = ["feature", "value"]

STUMP_SCHEMA = (
    "round_no INT, feature_name STRING, threshold DOUBLE, n_left BIGINT, left_value DOUBLE, "
    "right_value DOUBLE, train_rmse DOUBLE"
)


@dataclass(frozen=True)
class Stump:
    """Adds ``left_value`` where the feature is at most ``threshold``, else ``right_value``."""

    feature_name: str
    threshold: float
    n_left: int
    left_value: float
    right_value: float

    @property
    def count_column(self) -> str:
        """Name of the histogram's left-count column, shared by all stumps with this split."""
        return f"left_{self.n_left}_by_{self.feature_name}"


def _unpivot_features(df: DataFrame, *columns: Column) -> DataFrame:
    """Unpivot to one row per input row and feature. Nulls become infinity, so they go right."""
    return unpivot_features(df, *columns).fillna(INFINITY, "value")


def _find_best_split(histogram: DataFrame) -> Row | None:
    """Return the split that most reduces squared error, collecting only top candidates per range."""
    left_sum = F.col("residual_so_far")
    n_left = F.col("n_so_far")
    right_sum = F.col("residual_total") - left_sum
    n_right = F.col("n_total") - n_left
    range_window = Window.partitionBy("feature", "range_no").orderBy("value")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    gain = F.col("gain")
    is_candidate = (gain >= F.max(gain).over(full_window) * (1 - TIE_TOLERANCE)) & (
        gain > F.coalesce(F.max(gain).over(preceding_window), F.lit(-1.0))
    )
    candidates = (
        running_totals_over_ranges(histogram, ["feature"], "value", ["n", "residual"])
        .withColumns(
            {
                "left_mean": left_sum / n_left,
                "right_mean": F.try_divide(right_sum, n_right),
            }
        )
        .withColumn(
            "gain", left_sum * F.col("left_mean") + right_sum * F.col("right_mean")
        )
        .withColumn("contends", is_candidate)
        .filter("contends")
        .collect()
    )
    best_gain = max((row.gain for row in candidates), default=0.0)
    tied = (row for row in candidates if row.gain >= best_gain * (1 - TIE_TOLERANCE))
    return min(tied, key=lambda row: (row.feature, row.value), default=None)


def _count_left(
    histogram: DataFrame, df: DataFrame, n_rows: int, stump: Stump
) -> DataFrame:
    """Add the number of rows that go left per histogram entry, aggregating only the smaller side."""
    feature = F.col(stump.feature_name)
    count_col = stump.count_column
    if 2 * stump.n_left <= n_rows:
        in_smaller_side = feature <= stump.threshold
        n_left = F.col(count_col)
    else:
        in_smaller_side = feature.isNull() | (feature > stump.threshold)
        n_left = F.col("n") - F.col(count_col)
    counts_df = (
        _unpivot_features(df.filter(in_smaller_side))
        .groupBy(*_HISTOGRAM_KEY)
        .agg(F.count("*").alias(count_col))
    )
    return checkpoint(
        histogram.join(counts_df, _HISTOGRAM_KEY, "left")
        .fillna(0, count_col)
        .withColumn(count_col, n_left)
    )


def _update_residuals(
    histogram: DataFrame, df: DataFrame, n_rows: int, stump: Stump
) -> DataFrame:
    """Subtract the stump's predictions from the residuals. A repeated split needs no new scan."""
    if stump.count_column not in histogram.columns:
        histogram = _count_left(histogram, df, n_rows, stump)
    n_left = F.col(stump.count_column)
    predicted = stump.left_value * n_left + stump.right_value * (F.col("n") - n_left)
    return histogram.withColumn("residual", F.col("residual") - predicted)


def fit_stumps(
    features_df: DataFrame, n_stumps: int = 10, learning_rate: float = 0.1
) -> DataFrame:
    """Fit boosted stumps, starting from the mean of ``weekly_sales``; return one row per stump."""
    train_df = stage(features_df.select("weekly_sales", *FEATURES))
    target = F.col("weekly_sales")
    n_rows, mean, variance = train_df.agg(
        F.count("*"), F.avg(target), F.var_pop(target)
    ).first()
    histogram = with_range_number(
        _unpivot_features(train_df, target)
        .groupBy(*_HISTOGRAM_KEY)
        .agg(F.count("*").alias("n"), F.sum(target - F.lit(mean)).alias("residual")),
        _HISTOGRAM_KEY,
    )

    records = []
    while len(records) < n_stumps and (split := _find_best_split(histogram)):
        stump = Stump(
            FEATURES[split.feature],
            split.value,
            split.n_so_far,
            learning_rate * split.left_mean,
            learning_rate * split.right_mean,
        )
        variance = max(
            variance - learning_rate * (2 - learning_rate) * split.gain / n_rows, 0.0
        )
        records.append(
            {"round_no": len(records) + 1, **asdict(stump), "train_rmse": variance**0.5}
        )
        if len(records) < n_stumps:
            histogram = _update_residuals(histogram, train_df, n_rows, stump)
    return create_small_table(features_df.sparkSession, records, STUMP_SCHEMA)
