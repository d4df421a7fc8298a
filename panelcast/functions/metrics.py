"""Forecast accuracy metrics, computed as aggregates over *error terms*.

Error terms are a struct of partial sums comparing one prediction with one or more actual values.
Because they are additive, a forecast that matches many actuals still needs only one row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from panelcast.functions.numeric import INFINITY, as_column

NAN = float("nan")


def summed_error_terms(
    predicted: Column,
    *,
    n: Column,
    mean: Column,
    spread: Column,
    n_zero: Column,
    absolute: Column,
    relative: Column,
) -> Column:
    """Build error terms for one prediction against ``n`` actuals; a null prediction nulls the sums.

    ``mean``, ``spread`` and ``n_zero`` are the mean, sum of squared deviations and zero count of
    the actuals. ``absolute`` is the sum of absolute errors, and ``relative`` is the sum of absolute
    relative errors over the non-zero actuals.
    """
    mean_error = predicted - mean
    return F.struct(
        F.when(predicted.isNotNull(), n.cast("bigint")).alias("n"),
        mean.alias("mean"),
        spread.alias("spread"),
        F.when(predicted.isNotNull(), n_zero.cast("bigint")).alias("n_zero"),
        ((predicted == 0) & (n_zero > 0)).alias("zero_on_zero"),
        (n * mean_error).alias("error"),
        (n * mean_error * mean_error + spread).alias("squared"),
        absolute.alias("absolute"),
        relative.alias("relative"),
    )


def error_terms(
    actual: Column | str, predicted: Column | str, count: Column | int = 1
) -> Column:
    """Build error terms for one prediction against an actual value that occurs ``count`` times."""
    actual = as_column(actual)
    predicted = as_column(predicted)
    count = F.lit(count)
    absolute_error = count * F.abs(predicted - actual)
    return summed_error_terms(
        predicted,
        n=count,
        mean=actual,
        spread=F.lit(0.0),
        n_zero=F.when(actual == 0, count).otherwise(0),
        absolute=absolute_error,
        relative=F.try_divide(absolute_error, F.abs(actual)),
    )


def _mean_error_term(terms: Column | str, field: str) -> Column:
    terms = as_column(terms)
    return F.try_divide(F.sum(terms[field]), F.sum(terms["n"]))


def pair_count(terms: Column | str) -> Column:
    """Number of (prediction, actual) pairs that the error terms represent."""
    return F.coalesce(F.sum(as_column(terms)["n"]), F.lit(0))


def sum_squared_error(terms: Column | str) -> Column:
    """Sum of squared errors."""
    return F.sum(as_column(terms)["squared"])


def rmse(terms: Column | str) -> Column:
    """Root mean squared error."""
    return F.sqrt(_mean_error_term(terms, "squared"))


def mae(terms: Column | str) -> Column:
    """Mean absolute error."""
    return _mean_error_term(terms, "absolute")


def bias(terms: Column | str) -> Column:
    """Mean signed error (prediction minus actual)."""
    return _mean_error_term(terms, "error")


def mape_nonzero(terms: Column | str) -> Column:
    """Mean absolute percentage error over the non-zero actuals; null if there are none."""
    terms = as_column(terms)
    return 100 * F.try_divide(
        F.sum(terms["relative"]), F.sum(terms["n"] - terms["n_zero"])
    )


def mape(terms: Column | str) -> Column:
    """Mean absolute percentage error: infinite if an actual is 0, NaN if its prediction is too."""
    terms = as_column(terms)
    return (
        F.when(F.bool_or(terms["zero_on_zero"]), NAN)
        .when(F.sum(terms["n_zero"]) > 0, INFINITY)
        .otherwise(mape_nonzero(terms))
    )


def weighted_mean(value: Column, weight: Column) -> Column:
    """Weighted mean of the non-null values."""
    return F.try_divide(F.sum(weight * value), F.sum(F.when(value.isNotNull(), weight)))


def weighted_sum_squared_deviations(value: Column, weight: Column) -> Column:
    """Weighted sum of squared deviations from :func:`weighted_mean`, computed in one pass.

    Uses covariances, which Spark computes in a numerically stable way. Raw sums of squares would
    suffer catastrophic cancellation for large values with low variance.
    """
    mean = weighted_mean(value, weight)
    mean_sq_deviation = F.covar_pop(weight * value, value) - mean * F.covar_pop(
        weight, value
    )
    return F.count(value) * F.greatest(mean_sq_deviation, F.lit(0.0))


def r2(terms: Column | str) -> Column:
    """Coefficient of determination: NaN for one pair; 1 or 0 if the actuals are constant."""
    terms = as_column(terms)
    ss_residual = sum_squared_error(terms)
    ss_total = F.sum(terms["spread"]) + weighted_sum_squared_deviations(
        terms["mean"], terms["n"]
    )
    is_constant = (F.min(terms["mean"]) == F.max(terms["mean"])) & (
        F.sum(terms["spread"]) == 0
    )
    return (
        F.when(pair_count(terms) == 1, NAN)
        .when(is_constant, (ss_residual == 0).cast("double"))
        .otherwise(1 - F.try_divide(ss_residual, ss_total))
    )
