"""Exact decimal arithmetic for money, ratios and percentages.

Money is stored as ``decimal(18,2)``; sums widen to ``decimal(28,2)``.  Every
ratio is an exact decimal division (never floating point), and every label
rule compares against its threshold by cross-multiplication, so a growth of
0.0999999999 can never pass a 0.10 threshold however large the amounts get.
Rounding is half away from zero, which is what Spark's ``round`` does on
decimals.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
TOTAL = "decimal(38,2)"
# Operands are narrowed to this type before dividing so that the quotient
# keeps 14 decimal places (Spark's precision rules for decimal division).
RATIO_OPERAND = "decimal(24,2)"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def total(c) -> Column:
    """Exact sum, nulls skipped, as ``decimal(38,2)``."""
    return F.sum(col_(c)).cast(TOTAL)


def ratio(num, den, num_type: str = RATIO_OPERAND, den_type: str = RATIO_OPERAND) -> Column:
    """Exact ``num / den`` with at least 12 decimal places; null for a zero or null divisor.

    Operands default to two decimal places; pass a wider type for operands
    with more (a discounted quantity has four).
    """
    n = col_(num).cast(num_type)
    d = col_(den).cast(den_type)
    return F.when(d != 0, n / d)


def round2(c, places: int = 2) -> Column:
    """Round half away from zero and widen to ``decimal(38, places)``."""
    return F.round(col_(c), places).cast(f"decimal(38,{places})")


def percent(num, den, places: int = 2) -> Column:
    """``num / den * 100`` rounded half away from zero; null for a zero divisor."""
    return round2(ratio(num, den) * F.lit(Decimal(100)), places)


def growth(current, prior) -> Column:
    """Relative change ``(current - prior) / prior``; null if either is null or prior is 0."""
    return ratio(col_(current) - col_(prior), prior)


def growth_percent(current, prior, places: int = 2) -> Column:
    return percent(col_(current) - col_(prior), prior, places)


def ratio_at_least(num, den, threshold: str) -> Column:
    """Exact test ``num / den >= threshold``; null when the ratio is null.

    The inequality is cross-multiplied, flipping for a negative divisor, so no
    rounding of the quotient can move a value across the threshold.
    """
    n = col_(num)
    d = col_(den)
    t = F.lit(Decimal(threshold))
    return F.when(d > 0, n >= d * t).when(d < 0, n <= d * t)


def rounded_quotient(num, den) -> Column:
    """``num / den`` rounded half away from zero, for whole decimals of up to 37 digits and a positive divisor.

    Decimal division keeps only so many places; here the remainder decides, so the result is exact.
    """
    n, d = col_(num).cast("decimal(38,0)"), col_(den).cast("decimal(38,0)")
    size = F.abs(n)
    rest = size % d
    whole = ((size - rest) / d).cast("decimal(38,0)")
    up = F.when(rest >= d - rest, 1).otherwise(0)
    return (F.signum(n.cast("double")).cast("decimal(1,0)") * (whole + up)).cast("decimal(38,0)")
