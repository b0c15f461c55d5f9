"""Exact arithmetic on prices."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, try_divide

from farelake.schemas import PRICE


def mean_price(total: Column, count: Column) -> Column:
    """Return ``total / count`` rounded once to cents, half away from zero, or null if there are no prices.

    ``avg`` on decimals keeps only six decimal places, so double rounding can round up a mean just below half a cent.
    This division keeps sixteen, enough for any group of fewer than 10^14 prices.
    """
    return try_divide(total.cast("decimal(24,2)"), count).cast(PRICE)


def price_ratio(price: Column, base: Column) -> Column:
    """Return ``price / base``, or null if ``base`` is zero. Dividing whole cents makes equal ratios compare equal."""
    return try_divide((price * 100).cast("double"), (base * 100).cast("double"))


def format_money(currency: Column, amount: Column) -> Column:
    """Format an amount with its currency, e.g. ``GBP 1234.50``. Returns null if the amount is null."""
    return concat(currency, lit(" "), amount.cast(PRICE).cast("string"))
