"""Number formatting for reports."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_even(value: Column, decimals: int) -> Column:
    """Round half to even, removing floating-point noise first so that ties are detected correctly."""
    return F.bround(F.bround(value, 12), decimals)


def format_one_decimal(value: Column, unit: str) -> Column:
    """Format a number with exactly one decimal place and no thousands separators, followed by ``unit``."""
    return F.concat(
        round_half_even(value, 1).cast("decimal(38, 1)").cast("string"), F.lit(unit)
    )
