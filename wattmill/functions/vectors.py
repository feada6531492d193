"""Helpers for arrays of doubles, typically with one element per half-hour slot. Nulls represent missing values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_repeat,
    coalesce,
    expr,
    get,
    lit,
    nvl,
    sequence,
    shiftright,
    sqrt,
    zip_with,
)

from wattmill.functions.columns import ColumnOrName, as_column
from wattmill.functions.times import SLOTS_PER_DAY


def all_slots() -> Column:
    """Return an array of the slot indices 0 to 47."""
    return sequence(lit(0), lit(SLOTS_PER_DAY - 1))


def per_slot_array(template: str) -> Column:
    """Build an array by expanding a SQL expression template for each `{slot}` from 0 to 47.

    An array of aggregates has a fixed-width aggregation buffer, so unlike `collect_list` it uses Spark's
    fast hash aggregation and needs constant memory per group, regardless of the row count.
    """
    return expr(
        f"array({', '.join(template.format(slot=slot) for slot in range(SLOTS_PER_DAY))})"
    )


def mean_vector(column_name: str) -> Column:
    """Aggregate a vector column into its element-wise mean."""
    return per_slot_array(f"avg(`{column_name}`[{{slot}}])")


def null_vector(length: int) -> Column:
    return array_repeat(lit(None).cast("double"), length)


def coalesce_vectors(vectors: Column) -> Column:
    """Return the first non-null value at each position across an array of vectors, or null if the array is empty."""
    remaining = F.slice(vectors, 2, F.size(vectors))
    return aggregate(
        remaining, get(vectors, 0), lambda acc, vector: zip_with(acc, vector, nvl)
    )


def count_non_null(vector: ColumnOrName) -> Column:
    return F.size(array_compact(vector)).cast("long")


def vector_sum(vector: ColumnOrName) -> Column:
    """Return the sum of the non-null elements, or 0 if there are none."""
    return aggregate(vector, lit(0.0), lambda acc, x: acc + coalesce(x, lit(0.0)))


def sorted_array_median(sorted_values: ColumnOrName) -> Column:
    """Return the median of a sorted array that contains no nulls."""
    size = F.size(sorted_values)
    low, high = (
        get(as_column(sorted_values), shiftright(n, 1)) for n in (size - 1, size)
    )
    return low / 2 + high / 2


def distance(left: ColumnOrName, right: ColumnOrName) -> Column:
    """Return the Euclidean distance between two vectors."""
    return sqrt(vector_sum(zip_with(left, right, lambda a, b: (a - b) * (a - b))))
