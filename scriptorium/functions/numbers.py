"""Exact rounding of ratios to fixed-point decimals.

Casting a decimal quotient rounds once at Spark's intermediate scale and again
at the target scale, which can move a value such as 12.3499999996 to 12.4.
These helpers round a ratio of integers half away from zero in one step with
exact decimal integer arithmetic, then scale the result into a decimal.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F


def rounded_ratio(num: Column, den: Column, scale: int, precision: int) -> Column:
    """``num / den`` for integer columns, rounded half away from zero to
    ``scale`` places as ``decimal(precision, scale)``; NULL when ``den`` is
    NULL or 0."""
    a = F.abs(num).cast("decimal(38,0)")
    d = den.cast("decimal(38,0)")
    x = a * F.lit(2 * 10 ** scale).cast("decimal(38,0)") + d
    y = d * F.lit(2).cast("decimal(38,0)")
    units = ((x - F.pmod(x, y)) / y).cast(f"decimal({precision},0)")
    signed = F.when(num < 0, -units).otherwise(units)
    if scale:
        signed = signed * F.lit(Decimal(1).scaleb(-scale))
    return F.when(den.isNull() | (den == 0), F.lit(None)) \
        .otherwise(signed.cast(f"decimal({precision},{scale})"))
