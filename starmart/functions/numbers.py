"""Numeric expressions shared by the fact tables and forecasts."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_total(unit_price: Column, quantity: Column, discount: Column) -> Column:
    """Return the unrounded order line total after discount, or null if any input is null."""
    return unit_price * quantity * (1 - discount)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide two columns as doubles, returning null if the denominator is zero."""
    return F.try_divide(numerator.cast("double"), denominator.cast("double"))


def clamp_non_negative(value: Column) -> Column:
    return F.greatest(value, F.lit(0.0))


def finite_or_zero(value: Column) -> Column:
    """Replace null, NaN and infinite values with 0. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < math.inf, value).otherwise(0.0)
