"""64-bit bitmasks representing sets of small integers, such as the half-hour slots of a day."""

from __future__ import annotations

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    getbit,
    length,
    lit,
    sequence,
)

from wattmill.functions.columns import ColumnOrName, as_column


def single_bit(position: ColumnOrName) -> Column:
    """Return a mask with only the bit at `position` (0 to 63) set."""
    return call_function(
        "shiftleft", lit(1).cast("long"), as_column(position).cast("int")
    )


def bitmask_agg(position: ColumnOrName) -> Column:
    """Aggregate the positions in a group into a bitmask."""
    return bit_or(single_bit(position))


def holds(mask: ColumnOrName, position: ColumnOrName) -> Column:
    return getbit(mask, position) == 1


def mask_position_range(mask: ColumnOrName) -> Column:
    """Return an array of all positions from the lowest to the highest set bit. `mask` must be non-zero."""
    mask = as_column(mask)
    return sequence(bit_count(clear_bits(mask - 1, mask)), length(F.bin(mask)) - 1)


def clear_bits(mask: ColumnOrName, bits_to_clear: ColumnOrName) -> Column:
    return as_column(mask).bitwiseAND(bitwise_not(bits_to_clear))


def first_seen_bits(mask: ColumnOrName, window: WindowSpec) -> Column:
    """Return the bits of a row's mask that are not set in any preceding row of the window."""
    seen_bits = bit_or(mask).over(window.rowsBetween(Window.unboundedPreceding, -1))
    return clear_bits(mask, coalesce(seen_bits, lit(0)))
