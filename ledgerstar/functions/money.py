"""Exact arithmetic on monetary amounts."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    floor,
    lit,
    try_divide,
    when,
)

from ledgerstar.functions.conversions import AMOUNT_TYPE

TOTAL_TYPE = "decimal(30,6)"

_AMOUNT_QUANTUM = Decimal("0.000001")


def double_to_amount(column: str) -> Column:
    """Cast a double column to ``AMOUNT_TYPE``; null on overflow."""
    return col(column).try_cast(AMOUNT_TYPE)


def zero_if_null(amount: Column | str) -> Column:
    return coalesce(amount, lit(0))


def total(amounts: Column | str) -> Column:
    """Sum amounts exactly, ignoring nulls; 0 if there are no non-null values."""
    return zero_if_null(F.sum(amounts)).cast(TOTAL_TYPE)


def safe_divide(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles to avoid the precision loss of decimal division; null if ``denominator`` is 0."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def percent(count: Column, total_count: Column) -> Column:
    """Return ``100 * count / total_count`` rounded half up to two decimals; 0 if ``total_count`` is 0."""
    basis_points = call_function("div", count * 20000 + total_count, total_count * 2)
    return when(total_count > 0, basis_points / 100).otherwise(0.0)


def multiply_add(quantity: Column, price: Column, addend: Column | int = 0) -> Column:
    """Compute ``quantity * price + addend`` as decimal(38,6), rounding half away from zero.

    The full product of two amounts needs 40 digits, so Spark would first round it to nine decimals,
    and double rounding can change the last digit. Splitting the quantity into its integer and
    fractional parts keeps every term exact.
    """
    integer_part = floor(quantity)
    fractional_product = (quantity - integer_part).cast("decimal(6,6)") * price
    floored = integer_part * price + addend + floor(fractional_product, 6)
    remainder = fractional_product - floor(fractional_product, 6)
    half_quantum = lit(_AMOUNT_QUANTUM / 2)
    should_round_up = (remainder > half_quantum) | (
        (remainder == half_quantum) & (floored >= 0)
    )
    return (floored + when(should_round_up, _AMOUNT_QUANTUM).otherwise(0)).cast(
        "decimal(38,6)"
    )
