"""Rates rounded half-up with integer arithmetic.

``round(r / n, 3)`` on doubles can land on the wrong side of a tie when the
quotient is not exact in binary. Working in whole numbers keeps the result
exact: floor((2000 r + n) / (2 n)) / 1000 is r / n rounded half-up to three
places for r >= 0 and n > 0.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_rate(numerator: str | Column, denominator: str | Column, places: int = 3) -> Column:
    """numerator / denominator rounded half-up to ``places`` decimals, as a double.

    NULL when the denominator is zero or NULL.
    """
    num = F.col(numerator) if isinstance(numerator, str) else numerator
    den = F.col(denominator) if isinstance(denominator, str) else denominator
    scale = 10**places
    a = num.cast("long") * F.lit(2 * scale) + den.cast("long")
    b = den.cast("long") * F.lit(2)
    # (a - a mod b) is an exact multiple of b, so the quotient is a whole number.
    whole = (a - F.pmod(a, b)) / b
    return F.when(den > 0, whole / F.lit(float(scale)))
