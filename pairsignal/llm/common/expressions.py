"""Column expression helpers for working with arrays within a row."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Inside a lambda, Spark would re-evaluate it per element."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def named_struct(**fields: Column) -> Column:
    """Build a struct from the given fields, preserving their order."""
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the running sums or maxima of an array of non-negative integers.

    Doubling the stride on each pass takes O(n log n) steps, whereas appending one element at a time takes O(n^2).
    """

    def scan_step(acc: Column, step: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            acc, lambda x, i: combine(x, F.nvl(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(array) + 1).cast("int")),
            array,
            scan_step,
        )

    return bind(values, scan)
