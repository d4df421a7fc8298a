"""Feature bundling: dictionary-encode adjacent binned columns with few distinct combinations.

Examples are a date's month, week and day of year, or the missing-value indicators. Rows are
aggregated once per code, and only those few aggregates are added to each column's histogram.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import numpy as np

# Somewhat above the per-column bin limit, so a column using all its bins can still be bundled
# with one derived from it.
MAX_BIN_COMBINATIONS = 320


class FeatureBundle(NamedTuple):
    """One code per row and a code-to-bin lookup ``table``, which is None for a single column."""

    columns: range
    codes: np.ndarray
    table: np.ndarray | None = None

    def decode(self, column: int, codes: np.ndarray) -> np.ndarray:
        """Map the codes to bin indices for the given column."""
        return (
            codes
            if self.table is None
            else self.table[self.columns.index(column)].take(codes)
        )


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest dtype that holds them."""
    return values.astype(np.min_scalar_type(values.max()))


def _try_extend_bundle(bundle: FeatureBundle, bins: np.ndarray) -> FeatureBundle | None:
    """Return the bundle extended by the next column, or None if it has too many combinations."""
    width = int(bins.max()) + 1
    pair_codes = bundle.codes.astype(np.intp) * width + bins
    is_present = np.bincount(pair_codes) > 0
    if np.count_nonzero(is_present) > MAX_BIN_COMBINATIONS:
        return None
    old_codes, new_bins = np.divmod(np.flatnonzero(is_present), width)
    table = np.array(
        [*(bundle.decode(column, old_codes) for column in bundle.columns), new_bins]
    )
    columns = range(bundle.columns.start, bundle.columns.stop + 1)
    return FeatureBundle(
        columns,
        downcast_unsigned(is_present.cumsum() - is_present).take(pair_codes),
        downcast_unsigned(table),
    )


class BundledBins(Sequence):
    """A sequence of binned columns, losslessly bundled wherever the data allows."""

    def __init__(self, columns: Iterable[np.ndarray]) -> None:
        self.bundles: list[FeatureBundle] = []
        for singleton in get_bundles(columns):
            if self.bundles and (
                extended := _try_extend_bundle(self.bundles[-1], singleton.codes)
            ):
                self.bundles[-1] = extended
            else:
                self.bundles.append(singleton)

    def __len__(self) -> int:
        return sum(len(bundle.columns) for bundle in self.bundles)

    def __getitem__(self, column: int) -> np.ndarray:
        for bundle in self.bundles:
            if column in bundle.columns:
                return bundle.decode(column, bundle.codes)
        raise IndexError(column)


def get_bundles(columns: Iterable[np.ndarray]) -> list[FeatureBundle]:
    """Return the columns' existing bundles, or one bundle per column if they are not bundled."""
    if isinstance(columns, BundledBins):
        return columns.bundles
    return [FeatureBundle(range(i, i + 1), bins) for i, bins in enumerate(columns)]
