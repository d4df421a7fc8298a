"""Exact residual quantiles over all forecast-actual pairs, without a full join on skewed keys.

With its forecasts and actuals both sorted, a key's residuals form a matrix that is monotonic along
rows and columns. Pairs are processed as *blocks* of that matrix, whose corners give the block's
minimum and maximum residual; a materialized pair is a 1x1 block. The quantiles of the block minima
and maxima are lower and upper bounds on the true quantile. Only blocks that overlap such an
interval are split further, until the bounds converge. These blocks lie along one monotonic path
through each key's matrix, so their number scales with the key's row count, not its pair count.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.operators.joins import join_lookup
from panelcast.operators.ordering import running_totals, with_row_index
from panelcast.operators.pairing import Pairs
from panelcast.schemas import SALES_KEY
from panelcast.sources.workspace import checkpoint, stage

GROUP = ("dept_id", "weeks_ahead")
# Number of sub-ranges a block is split into along each side.
SPLITS_PER_SIDE = 6


def _stage_sorted_side(
    df: DataFrame, key_cols: Sequence[str], value_col: str
) -> DataFrame:
    df = stage(df.select(*key_cols, value_col))
    return stage(with_row_index(df, [*key_cols, value_col], "position", df.count()))


def _parts(side: str) -> Column:
    """Explode a side's position range into one row per sub-range."""
    first = F.col(f"{side}.first")
    last = F.col(f"{side}.last")
    step = F.ceil((last - first + 1) / SPLITS_PER_SIDE)

    def make_range(start: Column) -> Column:
        return F.struct(
            start.alias("first"), F.least(start + step - 1, last).alias("last")
        )

    return F.explode(F.transform(F.sequence(first, last, step), make_range))


@dataclass(frozen=True)
class _Matrices:
    """Forecasts and actuals for the skewed keys, indexed in ascending order."""

    forecasts: DataFrame
    actuals: DataFrame

    @classmethod
    def of(cls, pairs: Pairs) -> "_Matrices":
        return cls(
            _stage_sorted_side(
                pairs.crowded(pairs.forecasts),
                [*SALES_KEY, "weeks_ahead"],
                "prediction",
            ),
            _stage_sorted_side(pairs.crowded(pairs.actuals), SALES_KEY, "weekly_sales"),
        )

    def whole(self) -> DataFrame:
        """Return the initial blocks, one per key and horizon."""
        span = F.struct(
            F.min("position").alias("first"), F.max("position").alias("last")
        )
        forecasts = self.forecasts.groupBy(*SALES_KEY, "weeks_ahead").agg(
            span.alias("forecasts")
        )
        actuals = self.actuals.groupBy(*SALES_KEY).agg(span.alias("actuals"))
        return self._measured(join_lookup(forecasts, actuals, SALES_KEY, "inner"))

    def divided(self, blocks: DataFrame) -> DataFrame:
        """Split each block into sub-blocks along both sides."""
        split_df = blocks.withColumn("forecasts", _parts("forecasts"))
        return self._measured(split_df.withColumn("actuals", _parts("actuals")))

    def _measured(self, blocks: DataFrame) -> DataFrame:
        sides = {
            "forecasts": (self.forecasts, "prediction"),
            "actuals": (self.actuals, "weekly_sales"),
        }
        n_pairs = F.lit(1)
        for side, (indexed_df, value_col) in sides.items():
            n_pairs *= F.col(f"{side}.last") - F.col(f"{side}.first") + 1
            for end in ("first", "last"):
                values = indexed_df.select(
                    "position", F.col(value_col).alias(f"{end}_of_{side}")
                )
                corners = blocks.withColumn("position", F.col(side)[end])
                blocks = join_lookup(corners, values, ["position"])
        return blocks.select(
            *GROUP,
            (F.col("first_of_actuals") - F.col("last_of_forecasts")).alias("low"),
            (F.col("last_of_actuals") - F.col("first_of_forecasts")).alias("high"),
            n_pairs.alias("n_pairs"),
            *sides,
        )


def _compute_quantile_bounds(
    blocks: DataFrame, percentiles: Sequence[int]
) -> DataFrame:
    """Return ``n_pairs`` and the lower (``lows``) and upper (``highs``) quantile bounds per group."""
    residual = F.col("residual")
    weights = (
        F.when(residual == F.col(bound), F.col("n_pairs")).otherwise(0).alias(bound)
        for bound in ("low", "high")
    )
    endpoints = blocks.withColumn(
        "residual", F.explode(F.array_distinct(F.array("low", "high")))
    )
    endpoints = endpoints.select(*GROUP, residual, *weights)

    def quantiles(bound: str) -> Column:
        cumsum, total = (
            F.col(f"{bound}_{x}").cast("decimal(30, 0)") for x in ("so_far", "total")
        )
        values = (
            F.min(F.when(100 * cumsum >= pct * total, residual)) for pct in percentiles
        )
        return F.array(*values).alias(f"{bound}s")

    totals = running_totals(endpoints, GROUP, "residual", ["low", "high"]).groupBy(
        *GROUP
    )
    return totals.agg(
        F.sum("low").alias("n_pairs"), quantiles("low"), quantiles("high")
    )


def _refine_blocks(blocks: DataFrame, matrices: _Matrices) -> DataFrame:
    """Split blocks that overlap a quantile interval, and merge those in each gap between intervals."""
    low, high = F.col("low"), F.col("high")
    gap = F.size(F.filter("highs", lambda upper: upper < low))
    overlaps = gap < F.size(F.filter("lows", lambda lower: lower <= high))
    aggs = (
        F.min(low).alias("low"),
        F.max(high).alias("high"),
        F.sum("n_pairs").alias("n_pairs"),
    )
    merged = (
        blocks.filter(~overlaps)
        .groupBy(*GROUP, gap.alias("gap"))
        .agg(*aggs)
        .drop("gap")
    )
    final_blocks = merged.union(
        blocks.filter(overlaps & (low == high)).select(*merged.columns)
    )
    sub_blocks = matrices.divided(blocks.filter(overlaps & (low < high)))
    return sub_blocks.unionByName(final_blocks, allowMissingColumns=True)


def residual_quantiles(
    forecasts: DataFrame, sales: DataFrame, percentiles: Sequence[int] = (5, 50, 95)
) -> DataFrame:
    """Compute quantiles of actual minus forecast per department and horizon.

    ``percentiles`` must be greater than 0. Groups without a skewed key converge after the first
    sort and are excluded from later iterations.
    """
    pairs = Pairs.of(forecasts, sales)
    residual = F.col("weekly_sales") - F.col("prediction")
    blocks = pairs.listed().select(
        *GROUP, residual.alias("low"), residual.alias("high"), F.lit(1).alias("n_pairs")
    )
    matrices = None if pairs.crowded_keys is None else _Matrices.of(pairs)
    if matrices:
        blocks = blocks.unionByName(matrices.whole(), allowMissingColumns=True)

    lows = F.col("lows")
    highs = F.col("highs")
    converged = []
    while True:
        bounds = checkpoint(_compute_quantile_bounds(blocks, percentiles))
        converged.append(bounds.filter(lows == highs))
        if bounds.filter(lows != highs).isEmpty():
            break
        pending = stage(
            join_lookup(
                blocks, bounds.filter(lows != highs).drop("n_pairs"), GROUP, "inner"
            )
        )
        blocks = stage(_refine_blocks(pending, matrices))
    return (
        reduce(DataFrame.union, converged)
        .select(
            *GROUP, "n_pairs", F.posexplode(lows).alias("index", "residual_quantile")
        )
        .withColumn("percent_point", F.get(F.lit(list(percentiles)), "index"))
        .select(*GROUP, "percent_point", "n_pairs", "residual_quantile")
    )
