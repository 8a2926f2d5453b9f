"""Revenue, orders and customers for every combination of report filters.

Revenue can be added up from finer figures, distinct orders and customers can't: an order with products of two
categories counts in both, but once in their total.  So each order (and each customer) is reduced to the few
distinct filter combinations it occurs in, and these are counted for all subsets of filters where they lie.
"""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import TOTAL
from starmart.functions.text import utrim
from starmart.operators.skew import join_uneven
from starmart.session import staged
from starmart.sources.tables import Star

#: Each filter column, and the flag that says whether a row is split by it.
FILTERS = {"sales_month": "by_month", "category": "by_category", "segment": "by_segment", "market": "by_market"}
_KEY = [*FILTERS.values(), *FILTERS]


def _one_value(dimension: DataFrame, key: str, column: str) -> DataFrame:
    """``column`` trimmed and in lower case, the smallest value for each key."""
    return dimension.groupBy(key).agg(F.min(F.lower(utrim(column))).alias(column))


def filtered_lines(star: Star) -> DataFrame:
    """Every fact row with its four filter values; a key without a dimension row has null."""
    lines = star.fact.select("order_id", "customer_key", "product_key", "location_key", "sales_amount", "profit_amount",
                             F.trunc("order_date", "month").alias("sales_month"))
    lines = join_uneven(lines, _one_value(star.products, "product_key", "category"), "product_key")
    lines = join_uneven(lines, _one_value(star.customers, "customer_key", "segment"), "customer_key")
    lines = join_uneven(lines, _one_value(star.locations, "location_key", "market"), "location_key")
    return lines.drop("product_key", "location_key")


def _for_all_subsets(rows: DataFrame) -> DataFrame:
    """Each row once for every subset of the filters, with null for the filters outside it."""
    subsets = [F.struct(*[F.lit(v).alias(flag) for v, flag in zip(chosen, FILTERS.values())])
               for chosen in product((False, True), repeat=len(FILTERS))]
    others = [c for c in rows.columns if c not in FILTERS]
    return rows.select("*", F.inline(F.array(*subsets))).select(
        *others, *FILTERS.values(), *[F.when(F.col(flag), F.col(c)).alias(c) for c, flag in FILTERS.items()])


def _distinct_counts(lines: DataFrame, entity: str, name: str) -> DataFrame:
    """Distinct values of ``entity`` for each combination.

    The collected sets never hold more than the combinations that exist, however many lines an entity has.  Repeats
    are dropped within each set, so the many rows of all subsets are counted as they arise and never stored.
    """
    places = lines.where(F.col(entity).isNotNull()).groupBy(entity).agg(F.collect_set(F.struct(*FILTERS)).alias("_places"))

    def without(chosen: tuple[bool, ...]) -> Column:
        flags = [F.lit(v).alias(flag) for v, flag in zip(chosen, FILTERS.values())]
        return F.array_distinct(F.transform("_places", lambda p: F.struct(
            *flags, *[F.when(F.lit(v), p[c]).alias(c) for v, c in zip(chosen, FILTERS)])))

    subsets = F.array(*[without(chosen) for chosen in product((False, True), repeat=len(FILTERS))])
    once = places.select(F.explode(subsets).alias("_rows")).select(F.inline("_rows"))
    return once.groupBy(*_KEY).agg(F.count("*").alias(name))


def report_cube(star: Star) -> DataFrame:
    """One row per subset of the filters and combination of their values; every fact row counts once in each subset."""
    lines = staged(filtered_lines(star), "cube_lines")
    finest = lines.groupBy(*FILTERS).agg(F.sum("sales_amount").alias("revenue"), F.sum("profit_amount").alias("profit"))
    parts = _for_all_subsets(finest).unionByName(_distinct_counts(lines, "order_id", "orders"), allowMissingColumns=True)
    parts = parts.unionByName(_distinct_counts(lines, "customer_key", "customers"), allowMissingColumns=True)
    count = lambda c: F.coalesce(F.sum(c), F.lit(0)).cast("long").alias(c)
    return parts.groupBy(*_KEY).agg(F.sum("revenue").cast(TOTAL).alias("revenue"), F.sum("profit").cast(TOTAL).alias("profit"),
                                    count("orders"), count("customers"))


def write_report_cube(spark: SparkSession, star: Star, target: str) -> DataFrame:
    """Write the cube as a new table under ``target`` for BI tools, and return it as stored."""
    report_cube(star).write.parquet(target)
    return spark.read.parquet(target)
