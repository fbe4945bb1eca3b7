"""Numeric expressions that handle null and invalid values consistently with ANSI mode on or off."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    floor,
    get,
    isnan,
    lit,
    nanvl,
    size,
    sort_array,
    when,
)


def _to_column(value: Column | str) -> Column:
    return col(value) if isinstance(value, str) else value


def is_present(value: Column | str) -> Column:
    """Return true if the value is neither null nor NaN."""
    return _to_column(value).isNotNull() & ~isnan(value)


def is_finite(value: Column | str) -> Column:
    """Return false for NaN and infinite values. Relies on Spark ordering NaN above infinity."""
    return F.abs(value) < float("inf")


def is_positive(value: Column | str) -> Column:
    """Return true for finite values greater than zero."""
    return (_to_column(value) > 0) & (_to_column(value) < float("inf"))


def to_number(value: Column | str) -> Column:
    """Cast to double, returning null for NaN and non-numeric values."""
    return nanvl(_to_column(value).try_cast("double"), lit(None))


def null_to_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def sum_amounts(amount: Column | str) -> Column:
    """Sum amounts in their input type (exact for decimals) and cast to double, returning 0 if there are none."""
    return null_to_zero(F.sum(amount).cast("double"))


def clip(value: Column | str, limit: float) -> Column:
    """Clamp the value to ``[-limit, limit]``, preserving nulls."""
    value = _to_column(value)
    return when(value > limit, limit).when(value < -limit, -limit).otherwise(value)


def has_multiple_values(value: Column | str) -> Column:
    """Return an aggregate that is true if a group's values differ, avoiding the rounding error of a variance."""
    return F.min(value) < F.max(value)


def array_median(values: Column) -> Column:
    """Return the exact median of a small array with no nulls, or null if it is empty."""
    sorted_values = sort_array(values)
    last_index = size(values) - 1
    return (
        get(sorted_values, floor(last_index / 2).cast("int"))
        + get(sorted_values, ceil(last_index / 2).cast("int"))
    ) / 2
