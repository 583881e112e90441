"""Aggregate functions not built into Spark. All support map-side partial aggregation."""

from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    bit_count,
    bit_or,
    call_function,
    col,
    greatest,
    least,
    lit,
    struct,
    when,
)


class PeakAggregates(NamedTuple):
    """Aggregate expressions for a group's maximum (``value``) and its argmax (``at``)."""

    value: Column
    at: Column


def peak(value_col: str, at_col: str) -> PeakAggregates:
    """Return the maximum and argmax. Unlike ``max_by``, ties resolve to the lowest ``at_col``."""
    peak_row = F.min(
        struct((-col(value_col)).alias("negated"), col(at_col).alias("at"))
    )
    return PeakAggregates(F.max(value_col), peak_row["at"])


def bitmask_agg(column: Column) -> Column:
    """Aggregate integers from 0 to 62, such as hours or days, into a bitmask."""
    return bit_or(call_function("shiftleft", lit(1).cast("long"), column))


def count_distinct_small(column: Column) -> Column:
    """Count distinct integers from 0 to 62 without the second shuffle of ``count_distinct``."""
    return bit_count(bitmask_agg(column)).cast("long")


def stable_mean(column: str) -> Column:
    """Compute the mean, avoiding rounding error when all values in the group are equal."""
    return when(has_multiple_values(column), avg(column)).otherwise(F.min(column))


def has_multiple_values(column: str) -> Column:
    """Check whether a group has at least two distinct values."""
    return F.min(column) != F.max(column)


def weighted_mean(value_col: str, weight_col: str) -> Column:
    """Compute the weighted mean for positive weights, clamping rounding error to [min, max]."""
    mean = F.sum(col(value_col) * col(weight_col)) / F.sum(weight_col)
    return least(greatest(mean, F.min(value_col)), F.max(value_col))
