"""Exact monetary arithmetic. Amounts stay decimal, so sums do not depend on row order."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Prices, payments and refunds have a scale of 2; applying a two-decimal discount increases it to 4.
MONEY_TYPE = "decimal(38,2)"
NET_AMOUNT_TYPE = "decimal(38,4)"


def coalesce_zero(value: Column | str, data_type: str = "bigint") -> Column:
    """Replace nulls in ``value`` with 0 and cast to ``data_type``."""
    return F.coalesce(value, F.lit(0)).cast(data_type)


def total(value: Column | str, data_type: str = "bigint") -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return coalesce_zero(F.sum(value), data_type)


def null_safe_add(left: Column, right: Column) -> Column:
    """Add two partial sums with SQL ``sum`` semantics: the result is null only if both are null."""
    return F.coalesce(left + right, left, right)


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null when the denominator is 0."""
    operands = (
        F.col(operand) if isinstance(operand, str) else operand
        for operand in (numerator, denominator)
    )
    return F.try_divide(*(operand.cast("double") for operand in operands))
