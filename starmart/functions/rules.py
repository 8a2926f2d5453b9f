"""Label rules of the dashboard reports; the first matching rule wins.

Each rule works on the unrounded ratio, expressed as a numerator and a
divisor, and uses exact comparisons.  Thresholds are parameters with the
report's defaults.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.money import col_, ratio_at_least

# Month-over-month growth tiers, highest first.
GROWTH_TIERS = (
    "Tier 1: High Growth",
    "Tier 2: Stable Growth",
    "Tier 3: Mild Decline",
    "Tier 4: At Risk",
    "Tier 5: Baseline (No Prior Data)",
)
# Month-over-month direction flags.
TREND_FIRST, TREND_GROWTH, TREND_DECLINE, TREND_FLAT = (
    "First Month On Record",
    "Growth",
    "Decline",
    "Flat",
)
# Gross-margin health flags, best first.
MARGIN_FLAGS = ("Healthy Margin", "Watch List", "Thin Margin", "Loss-Making")
# Year-over-year trend flags.
YOY_FLAGS = ("No Prior Year Data", "Accelerating", "Steady", "Declining")
# Customer value tiers by revenue quartile 1..4.
VALUE_TIERS = (
    "VIP / Champion",
    "Loyal Customer",
    "Developing Customer",
    "At-Risk / Low Engagement",
)


def growth_tier(num, den, high="0.10", low="-0.10") -> Column:
    """Tier of growth ``num / den``: >= high, >= 0, >= low, < low, else no data."""
    return (
        F.when(ratio_at_least(num, den, high), GROWTH_TIERS[0])
        .when(ratio_at_least(num, den, "0"), GROWTH_TIERS[1])
        .when(ratio_at_least(num, den, low), GROWTH_TIERS[2])
        .when(ratio_at_least(num, den, low) == F.lit(False), GROWTH_TIERS[3])
        .otherwise(GROWTH_TIERS[4])
    )


def trend_flag(current, previous) -> Column:
    cur, prev = col_(current), col_(previous)
    return (
        F.when(prev.isNull(), TREND_FIRST)
        .when(cur > prev, TREND_GROWTH)
        .when(cur < prev, TREND_DECLINE)
        .otherwise(TREND_FLAT)
    )


def margin_flag(profit, revenue, healthy="0.25", watch="0.10") -> Column:
    """Margin health of ``profit / revenue``; a null margin is 'Loss-Making'."""
    return (
        F.when(ratio_at_least(profit, revenue, healthy), MARGIN_FLAGS[0])
        .when(ratio_at_least(profit, revenue, watch), MARGIN_FLAGS[1])
        .when(ratio_at_least(profit, revenue, "0"), MARGIN_FLAGS[2])
        .otherwise(MARGIN_FLAGS[3])
    )


def yoy_flag(num, den, accelerating="0.15") -> Column:
    """Trend of year-over-year growth ``num / den``; a null growth has no prior year."""
    at_least_zero = ratio_at_least(num, den, "0")
    return (
        F.when(at_least_zero.isNull(), YOY_FLAGS[0])
        .when(ratio_at_least(num, den, accelerating), YOY_FLAGS[1])
        .when(at_least_zero, YOY_FLAGS[2])
        .otherwise(YOY_FLAGS[3])
    )


def value_tier(quartile) -> Column:
    q = col_(quartile)
    return (
        F.when(q == 1, VALUE_TIERS[0])
        .when(q == 2, VALUE_TIERS[1])
        .when(q == 3, VALUE_TIERS[2])
        .otherwise(VALUE_TIERS[3])
    )
