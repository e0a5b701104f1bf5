"""Line values of sales, computed in exact decimal arithmetic.

Money is never a double: the product is exact and each row is rounded half
up to cents before any sum, so totals do not depend on summation order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

HIGH_VALUE_THRESHOLD = "1000.00"  # a sale strictly above this is "high value"


def raw_value(quantity: Column, price: Column, discount: Column, discount_unit: str = "fraction") -> Column:
    """quantity x price x (1 - discount), exact and unrounded.

    ``discount_unit="fraction"`` reads 0.15 as 15 %; ``"percent"`` reads it as
    0.15 %, as the shipped warehouse script does.
    """
    if discount_unit == "fraction":
        off = discount
    elif discount_unit == "percent":
        off = discount * F.lit(0.01).cast("decimal(3,2)")
    else:
        raise ValueError(f"discount_unit must be 'fraction' or 'percent', not {discount_unit!r}")
    return quantity.cast("decimal(10,0)") * price * (F.lit(1).cast("decimal(1,0)") - off)


def line_value(quantity: Column, price: Column, discount: Column, discount_unit: str = "fraction") -> Column:
    """Line value rounded half up to cents, as decimal(14,2)."""
    return raw_value(quantity, price, discount, discount_unit).cast("decimal(14,2)")


def is_high_value(value: Column) -> Column:
    return value > F.lit(HIGH_VALUE_THRESHOLD).cast("decimal(14,2)")


def fact_line_value(discount_unit: str = "fraction") -> Column:
    """Line value of a gold fact row (quantity, price, discount columns)."""
    return line_value(F.col("quantity"), F.col("price"), F.col("discount"), discount_unit)


def fact_raw_value() -> Column:
    return raw_value(F.col("quantity"), F.col("price"), F.col("discount"))
