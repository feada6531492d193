"""Range validation and reproducible aggregates for consumption values."""

from __future__ import annotations

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, rint, try_divide, when

from wattmill.functions.columns import ColumnOrName, as_column

MAX_PLAUSIBLE_KWH = 50.0

_WH_PER_KWH = 1000.0
_MAX_EXACT_KWH = 1e12


def is_plausible(kwh: ColumnOrName) -> Column:
    """Return whether `kwh` is in the plausible range for a half-hourly reading, or null for null input."""
    return as_column(kwh).between(0.0, MAX_PLAUSIBLE_KWH)


def kwh_to_kw(kwh: Column) -> Column:
    """Convert half-hourly consumption in kWh to mean power in kW."""
    return kwh * 2


def sum_kwh(
    kwh: ColumnOrName,
    weight: ColumnOrName | None = None,
    over: WindowSpec | None = None,
) -> Column:
    """Sum `kwh`, multiplied by `weight` if given. Nulls are ignored; all-null input returns null.

    Floating-point sums vary in their last digits with row order, so a rerun would publish
    different figures. Meters report whole watt-hours, which add exactly, so these are summed
    separately from each value's remainder. Nothing is lost to rounding: fractional watt-hours and
    extremely large values go into the remainder sum.
    """
    kwh = as_column(kwh)
    watt_hours = when(F.abs(kwh) < _MAX_EXACT_KWH, rint(kwh * _WH_PER_KWH)).otherwise(
        0.0
    )

    def weighted_sum(component: Column) -> Column:
        total = F.sum(component if weight is None else component * as_column(weight))
        return total if over is None else total.over(over)

    return weighted_sum(watt_hours) / _WH_PER_KWH + weighted_sum(
        kwh - watt_hours / _WH_PER_KWH
    )


def sum_kwh_or_zero(kwh: ColumnOrName, weight: ColumnOrName | None = None) -> Column:
    """Return `sum_kwh` with null coalesced to 0, so that totals can be added together."""
    return coalesce(sum_kwh(kwh, weight), lit(0.0))


def mean_kwh(kwh: ColumnOrName, weight: ColumnOrName | None = None) -> Column:
    """Return the optionally weighted mean of the non-null values, or null if there are none."""
    if weight is None:
        count = F.count(kwh)
    else:
        count = F.sum(when(as_column(kwh).isNotNull(), as_column(weight)))
    return try_divide(sum_kwh(kwh, weight), count)
