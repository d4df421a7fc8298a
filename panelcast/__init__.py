"""Weekly sales forecasts per store and department, on Spark."""

from panelcast.models.parameters import Range, SearchSpace, TreeParameters
from panelcast.plans.scoring import score_requests

__all__ = [
    "Range",
    "SearchSpace",
    "TreeParameters",
    "score_requests",
]
