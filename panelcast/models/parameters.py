"""Hyperparameters and search spaces for the two tree model families."""

from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.errors import InvalidSettingError
from panelcast.functions.numeric import deterministic_uniform
from panelcast.schemas import MODEL_FAMILIES, LEAF_BUDGET, HYPERPARAMETERS

DEFAULT_LEAVES = 31
# The maximum tree depth that MLlib supports.
MAX_SUPPORTED_DEPTH = 30

PARAMETER_SCHEMA = (
    "max_depth INT, learning_rate DOUBLE, n_estimators INT, num_leaves INT, subsample DOUBLE, "
    "colsample_bytree DOUBLE"
)


@dataclass(frozen=True)
class TreeParameters:
    """Boosted-tree hyperparameters. ``num_leaves`` applies to the ``leaf_budget`` family only."""

    model_family: str
    max_depth: int = 6
    learning_rate: float = 0.1
    n_estimators: int = 100
    num_leaves: int | None = None
    subsample: float = 1.0
    colsample_bytree: float = 1.0

    def __post_init__(self) -> None:
        checks = {
            "model_family": (
                self.model_family in MODEL_FAMILIES,
                f"one of {', '.join(MODEL_FAMILIES)}",
            ),
            "max_depth": (
                1 <= self.max_depth <= MAX_SUPPORTED_DEPTH,
                f"from 1 to {MAX_SUPPORTED_DEPTH}",
            ),
            "learning_rate": (0 < self.learning_rate <= 1, "above 0 and at most 1"),
            "n_estimators": (self.n_estimators >= 1, "at least 1"),
            "num_leaves": (
                self.leaf_limit is None or self.leaf_limit >= 2,
                "at least 2",
            ),
            "subsample": (0 < self.subsample <= 1, "above 0 and at most 1"),
            "colsample_bytree": (
                0 < self.colsample_bytree <= 1,
                "above 0 and at most 1",
            ),
        }
        for name, (is_valid, expected) in checks.items():
            if not is_valid:
                raise InvalidSettingError(
                    f"{name} must be {expected}, not {getattr(self, name)!r}"
                )

    @classmethod
    def of(cls, record: Mapping) -> "TreeParameters":
        """Create the parameters from a trial record or row."""
        return cls(
            **{name: record[name] for name in ("model_family", *HYPERPARAMETERS)}
        )

    @property
    def leaf_limit(self) -> int | None:
        """The maximum number of leaves per tree, or None if the model family has no limit."""
        if self.model_family != LEAF_BUDGET:
            return None
        return DEFAULT_LEAVES if self.num_leaves is None else self.num_leaves

    @property
    def depth_limit(self) -> int:
        """The maximum depth at which a full tree satisfies both the depth and leaf limits."""
        if self.leaf_limit is None:
            return self.max_depth
        return min(self.max_depth, self.leaf_limit.bit_length() - 1)

    def record(self) -> dict:
        """Return the configured parameters as a dict, plus the ``effective_depth`` used to train."""
        return {**asdict(self), "effective_depth": self.depth_limit}


@dataclass(frozen=True)
class Range:
    """An inclusive range: integer-valued if both bounds are ints, else log-uniform if ``log``."""

    low: float
    high: float
    log: bool = False

    def __post_init__(self) -> None:
        if not 0 < self.low <= self.high:
            raise InvalidSettingError(
                f"{self.low} to {self.high} is not a range above 0"
            )

    @property
    def _whole(self) -> bool:
        return isinstance(self.low, int) and isinstance(self.high, int)

    def at(self, quantile: Column) -> Column:
        """Map a ``quantile`` in [0, 1) to the corresponding value in the range."""
        if self._whole:
            return (self.low + F.floor(quantile * (self.high - self.low + 1))).cast(
                "int"
            )
        if self.log:
            return self.low * F.pow(F.lit(self.high / self.low), quantile)
        return self.low + quantile * (self.high - self.low)

    def around(self, values: Sequence[float], margin: float) -> "Range":
        """Narrow the range to ``values``, padded on each side by a ``margin`` fraction of its width."""
        if self.log:
            factor = (self.high / self.low) ** margin
            low = min(values) / factor
            high = max(values) * factor
        else:
            padding = margin * (self.high - self.low)
            padding = max(round(padding), 1) if self._whole else padding
            low = min(values) - padding
            high = max(values) + padding
        return replace(self, low=max(low, self.low), high=min(high, self.high))


@dataclass(frozen=True)
class SearchSpace:
    """The search range for each hyperparameter."""

    max_depth: Range = Range(4, 12)
    learning_rate: Range = Range(0.001, 0.1, log=True)
    n_estimators: Range = Range(100, 1000)
    num_leaves: Range = Range(10, 100)
    subsample: Range = Range(0.6, 1.0)
    colsample_bytree: Range = Range(0.6, 1.0)

    def draw(self, trials_df: DataFrame, seed: int) -> DataFrame:
        """Add independently sampled hyperparameters to trial keys, which include ``model_family``.

        Each sample depends only on the seed and the row's values, so it is reproducible.
        """
        key_cols = [F.lit(seed), *map(F.col, trials_df.columns)]
        param_cols = {
            name: getattr(self, name).at(deterministic_uniform(*key_cols, F.lit(name)))
            for name in HYPERPARAMETERS
        }
        param_cols["num_leaves"] = F.when(
            F.col("model_family") == LEAF_BUDGET, param_cols["num_leaves"]
        )
        return trials_df.withColumns(param_cols)

    def around(
        self, candidates: Sequence[TreeParameters], margin: float
    ) -> "SearchSpace":
        """Narrow each range around candidates from one model family, using :meth:`Range.around`."""
        narrowed = {
            name: getattr(self, name).around(
                [getattr(c, name) for c in candidates], margin
            )
            for name in HYPERPARAMETERS
            if getattr(candidates[0], name) is not None
        }
        return replace(self, **narrowed)
