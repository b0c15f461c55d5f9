"""Array expressions that run in linear or near-linear time in the array length."""

from __future__ import annotations

import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    get,
    lit,
    log2,
    sequence,
    size,
    transform,
)


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once. Inside a lambda, Spark would evaluate it per element."""
    return transform(array(value), lambda bound: func(bound))[0]


def total(values: Column, data_type: str = "bigint") -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return aggregate(values, lit(0).cast(data_type), lambda acc, x: acc + x)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute running sums, or running maxima of non-negative numbers. Each pass doubles the lookback offset."""

    def scan_step(acc: Column, offset: Column) -> Column:
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - offset), lit(0)))
        )

    def scan(numbers: Column) -> Column:
        passes = sequence(lit(0), log2(size(numbers) + 1).cast("int"))
        return aggregate(
            transform(passes, lambda n: F.pow(2, n).cast("int")), numbers, scan_step
        )

    return bind_once(values, scan)
