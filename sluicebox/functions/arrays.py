"""Array expressions that run in near-linear time on arrays of any length."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    call_function,
    get,
    greatest,
    length,
    lit,
    reverse,
    sequence,
    size,
    transform,
    when,
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise re-evaluate it on every lambda call."""
    return transform(array(value), lambda bound: body(bound))[0]


def count_below(sorted_array: Column, value: Column) -> Column:
    """Count the elements less than ``value`` using binary search. Both arguments must be cheap to re-evaluate."""

    def search_step(count: Column, step: Column) -> Column:
        return when(
            get(sorted_array, count + step - 1) < value, count + step
        ).otherwise(count)

    return aggregate(reverse(_powers_of_two(size(sorted_array))), lit(0), search_step)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum. The stride doubles on each pass."""

    def scan_step(acc: Column, stride: Column) -> Column:
        return transform(
            acc,
            lambda value, index: when(
                index >= stride, combine(acc[index - stride], value)
            ).otherwise(value),
        )

    return let(
        values,
        lambda initial: aggregate(_powers_of_two(size(initial)), initial, scan_step),
    )


def _powers_of_two(limit: Column) -> Column:
    exponents = sequence(lit(0), length(F.bin(greatest(limit, lit(1)))) - 1)
    return transform(
        exponents, lambda exponent: call_function("shiftleft", lit(1), exponent)
    )
