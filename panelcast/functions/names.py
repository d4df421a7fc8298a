"""Helpers for quoting and deduplicating column names that come from input data."""

from collections.abc import Iterable
from itertools import chain, count

from pyspark.sql import Column
from pyspark.sql import functions as F


def named(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def make_unique_names(
    names: Iterable[str], reserved: Iterable[str], suffix: str = ""
) -> list[str]:
    """Resolve case-insensitive name collisions by appending ``suffix``, then a number if needed."""
    used = {name.lower() for name in reserved}
    unique_names = []
    for name in names:
        numbered = (f"{name}{suffix}_{number}" for number in count(2))
        candidates = chain((name, name + suffix), numbered)
        unique_names.append(
            next(candidate for candidate in candidates if candidate.lower() not in used)
        )
        used.add(unique_names[-1].lower())
    return unique_names
