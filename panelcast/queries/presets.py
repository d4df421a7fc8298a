"""Model presets for the built-in jobs, sized to finish in seconds on a single machine."""

from dataclasses import replace

from panelcast.models.parameters import Range, SearchSpace, TreeParameters
from panelcast.models.search import SearchSettings
from panelcast.schemas import DEPTHWISE, LEAF_BUDGET, SALES_COLUMNS

SMALL_DEPTHWISE = TreeParameters(DEPTHWISE, max_depth=5, n_estimators=10)
SMALL_LEAF_BUDGET = TreeParameters(
    LEAF_BUDGET, max_depth=8, n_estimators=10, num_leaves=20
)
SMALL_ENSEMBLE = (SMALL_DEPTHWISE, SMALL_LEAF_BUDGET)
SAMPLING_DEPTHWISE = replace(SMALL_DEPTHWISE, subsample=0.8, colsample_bytree=0.8)
SAMPLING_LEAF_BUDGET = replace(SMALL_LEAF_BUDGET, subsample=0.8, colsample_bytree=0.8)

QUICK_SPACE = SearchSpace(max_depth=Range(4, 6), n_estimators=Range(3, 5))
QUICK_SEARCH = SearchSettings(n_trials=2, space=QUICK_SPACE)
QUICK_SEARCH_BY_SERIES = replace(QUICK_SEARCH, fold_order=SALES_COLUMNS)
QUICK_ADAPTIVE_SEARCH = SearchSettings(
    n_trials=4, space=QUICK_SPACE, opening_trials=2, trials_per_wave=1
)

TRAINING_TABLES = ("sales_history", "store_covariates", "stores")
