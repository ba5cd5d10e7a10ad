"""Price calculations using exact decimal arithmetic."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def net_price(price: Column, discount_percentage: Column, tax_rate: Column) -> Column:
    """Return the price after discount and tax, rounded once to cents (half away from zero)."""
    unrounded = (
        price
        * (100 - discount_percentage)
        * (100 + tax_rate)
        * F.lit(Decimal("0.0001"))
    )
    return unrounded.cast("decimal(14,2)")
