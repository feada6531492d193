"""Small helpers for writing column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import array, coalesce, col, explode, when

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def prevent_filter_pushdown(expr: Column) -> Column:
    """Prevent downstream filters from recomputing an expensive expression.

    Catalyst pushes a filter below a projection by inlining the projected expression,
    which would parse every string twice. It does not push through a generator. Use the result
    as a top-level column of `select` or `withColumn`.
    """
    return explode(array(expr))


def first_matching_reason(checks: dict[str, Column]) -> Column:
    """Return the name of the first check whose condition is true, or null if none is."""
    return coalesce(*[when(condition, reason) for reason, condition in checks.items()])
