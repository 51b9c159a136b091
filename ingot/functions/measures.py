"""Measure repairs for sales lines.

Both repairs read the source values, never each other's result, so they must be evaluated in
the same projection.  SQL three-valued logic is kept on purpose: a NULL comparison falls
through to the ``otherwise`` branch, so a positive amount survives a NULL quantity or price.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ingot.functions.text import col


def expected_amount(qty: str | Column, price: str | Column) -> Column:
    """Quantity times the absolute unit price."""
    return col(qty) * F.abs(col(price))


def repaired_amount(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Amount replaced by quantity x |price| when it is NULL, at most 0 or disagrees with them."""
    a = col(amount)
    expected = expected_amount(qty, price)
    broken = a.isNull() | (a <= 0) | (a != expected)
    return F.when(broken, expected).otherwise(a)


def int_divide(a: str | Column, b: str | Column) -> Column:
    """Integer division truncating toward zero (7/2 = 3, -7/2 = -3); NULL when b is NULL or 0.

    For 32-bit operands the double quotient is exact enough that truncation never crosses an
    integer boundary.
    """
    return (col(a) / F.nullif(col(b), F.lit(0))).cast("int")


def repaired_unit_price(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Price replaced by source amount div quantity when it is NULL or at most 0."""
    p = col(price)
    return F.when(p.isNull() | (p <= 0), int_divide(amount, qty)).otherwise(p)


def breaks_measure_rule(amount: str | Column, qty: str | Column, price: str | Column) -> Column:
    """Any of the three NULL or at most 0, or amount != quantity x price (signed price)."""
    a, q, p = col(amount), col(qty), col(price)
    bad = (a <= 0) | (q <= 0) | (p <= 0) | (a != q * p)
    return a.isNull() | q.isNull() | p.isNull() | F.coalesce(bad, F.lit(False))
