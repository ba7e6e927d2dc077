"""Exact aggregates and money formatting. All rounding is half away from zero (HALF_UP)."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import call_function, col, format_number, when

WIDE_MONEY_TYPE = "decimal(38,2)"


def rounded_quotient(total: Column, count: Column) -> Column:
    """Divide an integer ``total`` by ``count``, rounding once to the nearest integer. Return null if count is 0."""
    magnitude = call_function(
        "div", F.abs(total.cast("decimal(38,0)")) * 2 + count, count * 2
    )
    return when(count > 0, when(total < 0, -magnitude).otherwise(magnitude))


def average_int(column: str) -> Column:
    """Aggregate an integer column to its average, rounded to the nearest integer."""
    return rounded_quotient(F.sum(column), F.count(column)).cast("int")


def sum_money(column: str) -> Column:
    """Aggregate a money column to its sum, using a wide decimal type to avoid overflow."""
    return F.sum(col(column).cast(WIDE_MONEY_TYPE))


def strict_sum_money(column: str) -> Column:
    """Aggregate a money column to its sum, or to null if any amount is null."""
    return when(F.count(column) == F.count("*"), sum_money(column))


def average_money(column: str) -> Column:
    """Aggregate a money column to its average in whole cents. Rounding ``avg`` rounds twice and can be a cent off."""
    cents = rounded_quotient(sum_money(column) * 100, F.count(column))
    return (cents.cast("decimal(20,0)") / 100).cast("decimal(18,2)")


def format_money(amount: Column | str, decimals: int = 2) -> Column:
    """Format an amount with thousands separators. Round first, because ``format_number`` rounds half to even."""
    return format_number(F.round(amount, decimals), decimals)
