"""Per-store ridge regression, fitted from aggregates so that no task holds a large store's rows.

Within a store, the store code, type and size are constant and the department code determines the
level: the series' mean sales. The other ten features scale that level::

    prediction = level * (1 + sum(slope * (feature - the series' mean of the feature)))

The slopes are shared by the store's departments and minimise squared error with a ridge penalty.
"""

from functools import reduce
from itertools import combinations_with_replacement
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.numeric import clamp
from panelcast.operators.crowding import dispatch_by_group_size
from panelcast.operators.joins import join_lookup
from panelcast.schemas import CALENDAR_FEATURES, COVARIATES, FEATURES
from panelcast.sources.workspace import stage

VARYING_FEATURES = (*CALENDAR_FEATURES, *COVARIATES)
_SERIES = ("store_code", "dept_code")
# Added to every feature's variance, so that a constant feature gets a zero slope.
_VARIANCE_FLOOR = 1e-6


def _demeaned_features() -> list[Column]:
    """Return each varying feature minus its series mean, or 0 where either is null."""
    return [
        F.coalesce(F.col(name) - F.col(f"mean_{name}"), F.lit(0.0))
        for name in VARYING_FEATURES
    ]


def _solve_ridge(xtx: Column, xty: Column, penalty: float) -> Column:
    """Solve each store's normal equations in batches; ``xtx`` holds only the upper triangle."""
    n_features = len(VARYING_FEATURES)
    variance_floor = _VARIANCE_FLOOR

    @F.pandas_udf("array<double>")
    def solve(upper_triangles: pd.Series, rhs: pd.Series) -> pd.Series:
        row_idx, col_idx = np.triu_indices(n_features)
        lhs = np.empty((len(upper_triangles), n_features, n_features))
        lhs[:, row_idx, col_idx] = lhs[:, col_idx, row_idx] = np.stack(upper_triangles)
        lhs += np.eye(n_features) * (penalty * lhs + variance_floor)
        return pd.Series(list(np.linalg.solve(lhs, np.stack(rhs)[..., None])[..., 0]))

    return solve(xtx, xty)


def _fit_stores(df: DataFrame, penalty: float) -> DataFrame:
    level = F.col("level")
    target = F.col("weekly_sales")
    deviations = _demeaned_features()
    inputs = {f"input_{i}": level * deviation for i, deviation in enumerate(deviations)}
    scale = F.sum(level * level)

    def scaled_sum(value: Column) -> Column:
        return F.coalesce(F.try_divide(F.sum(value), scale), F.lit(0.0))

    input_pairs = combinations_with_replacement(map(F.col, inputs), 2)
    stats_df = (
        df.withColumns(inputs)
        .groupBy("store_code")
        .agg(
            F.count("*").alias("n_train"),
            F.avg(target).alias("store_level"),
            F.array(*(F.max(F.abs(deviation)) for deviation in deviations)).alias(
                "reach"
            ),
            F.array(*(scaled_sum(a * b) for a, b in input_pairs)).alias("products"),
            F.array(*(scaled_sum(F.col(a) * (target - level)) for a in inputs)).alias(
                "targets"
            ),
        )
    )
    slopes = _solve_ridge(F.col("products"), F.col("targets"), penalty)
    return stats_df.withColumn("slopes", slopes).drop("products", "targets")


def predict_per_store(
    train_df: DataFrame, scoring_df: DataFrame, penalty: float = 0.2
) -> DataFrame:
    """Fit one model per store and return the scoring rows with ``n_train`` and ``prediction``.

    Feature columns are dropped from the result. A null feature has no effect, and each feature's
    deviation from its mean is clipped to the largest seen in the store's training rows. A
    department that is new to a store falls back to the store's mean sales.
    """
    examples_df = stage(train_df.select(*_SERIES, "weekly_sales", *VARYING_FEATURES))
    means = {
        "level": F.avg("weekly_sales"),
        **{f"mean_{x}": F.avg(x) for x in VARYING_FEATURES},
    }
    means_df = stage(
        examples_df.groupBy(*_SERIES).agg(*(x.alias(name) for name, x in means.items()))
    )

    def fit_small_stores(df: DataFrame) -> DataFrame:
        # Partition by store: its departments share feature values, so the shuffle compresses well.
        window_means = {
            name: x.over(Window.partitionBy(*_SERIES)) for name, x in means.items()
        }
        return _fit_stores(
            df.repartition("store_code").withColumns(window_means), penalty
        )

    def fit_large_stores(df: DataFrame) -> DataFrame:
        return _fit_stores(join_lookup(df, means_df, _SERIES), penalty)

    models_df = dispatch_by_group_size(
        examples_df, ["store_code"], fit_small_stores, fit_large_stores
    )

    max_deviations = F.col("reach")
    slopes = F.col("slopes")
    effects = (
        slopes[i] * clamp(deviation, -max_deviations[i], max_deviations[i])
        for i, deviation in enumerate(_demeaned_features())
    )
    prediction = F.coalesce("level", "store_level") * (1 + reduce(add, effects))
    passthrough_cols = [name for name in scoring_df.columns if name not in FEATURES]
    return join_lookup(
        join_lookup(scoring_df, means_df, _SERIES), models_df, ["store_code"]
    ).select(*passthrough_cols, "n_train", prediction.alias("prediction"))
