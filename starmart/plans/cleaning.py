"""Setting aside fact rows that cannot be trusted, so that a star passes all of its checks.

Every fact row gets one outcome: ``kept``, ``copy`` (an exact repeat of a kept row), or the first reason that
rules it out: ``missing`` values, a ``negative`` amount, an ``orphan`` key, or a ``conflict`` between rows that share a key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.skew import heavy_keys, join_uneven
from starmart.plans.quality import require_passed, validate
from starmart.schema import FACT_SALES, PRIMARY_KEYS, RELATIONSHIPS
from starmart.session import staged
from starmart.sources.tables import Star
from starmart.sources.warehouse import read_fact, write_table

REQUIRED = ("order_date", "customer_key", "product_key", "location_key", "sales_amount", "profit_amount")
_KEY = PRIMARY_KEYS["fact_sales"]


def _any(conditions: list[Column]) -> Column:
    return reduce(lambda a, b: a | b, conditions)


def _without_parents(rows: DataFrame, star: Star) -> DataFrame:
    """``rows`` with ``orphan``: whether any of its keys is missing from its dimension."""
    dims = star.tables()
    for column, (dim, key) in RELATIONSHIPS.items():
        parents = dims[dim].select(F.col(key).alias(column))
        lost = rows.select(column).distinct().join(parents, column, "left_anti").withColumn(f"_no_{column}", F.lit(True))
        rows = join_uneven(rows, staged(lost, f"lost_{column}"), column)
    flags = [f"_no_{column}" for column in RELATIONSHIPS]
    return rows.withColumn("orphan", F.coalesce(*flags, F.lit(False))).drop(*flags)


def classified(star: Star) -> DataFrame:
    """Every fact row, unchanged, with its ``outcome``.

    Only rows that share a key are written down on the way; the others are read from the star again where they are needed.
    """
    columns = FACT_SALES.fieldNames()
    reason = F.when(_any([F.col(c).isNull() for c in REQUIRED]), "missing").when(F.col("sales_amount") < 0, "negative")
    first = star.fact.select(*columns, reason.alias("outcome"))
    rest = _without_parents(first.where("outcome IS NULL").drop("outcome"), star)

    trusted = rest.where("NOT orphan").drop("orphan")
    counts = staged(trusted.where(F.col(_KEY).isNotNull()).groupBy(_KEY).agg(F.count("*").alias("_n")).where("_n > 1"), "repeated_fact_keys")
    heavy = heavy_keys(trusted, _KEY, counts)
    counted = join_uneven(trusted, counts, _KEY, heavy=heavy)
    # a row's number tells copies apart; it is written down, so that it never changes
    repeated = staged(counted.where("_n IS NOT NULL").select(*columns, F.monotonically_increasing_id().alias("_row")), "repeated_fact_rows")
    whole = F.struct(*[c for c in columns if c != _KEY])
    versions = repeated.groupBy(_KEY).agg(F.min("_row").alias("_first"), (~F.min(whole).eqNullSafe(F.max(whole))).alias("_differ"))
    outcome = F.when(F.col("_differ"), "conflict").when(F.col("_row") != F.col("_first"), "copy").otherwise("kept")
    judged = join_uneven(repeated, staged(versions, "repeated_fact_versions"), _KEY, heavy=heavy)
    return (first.where("outcome IS NOT NULL")
            .unionByName(rest.where("orphan").select(*columns, F.lit("orphan").alias("outcome")))
            .unionByName(counted.where("_n IS NULL").select(*columns, F.lit("kept").alias("outcome")))
            .unionByName(judged.select(*columns, outcome.alias("outcome"))))


def one_per_key(dimension: DataFrame, key: str) -> DataFrame:
    """One row for each non-null key: of several, the one with the greatest values, its last columns first.

    Products keep their highest standard price that way, which is their latest.
    """
    others = [c for c in dimension.columns if c != key]
    latest = F.max(F.struct(*reversed(others))).alias("_r")
    return dimension.where(F.col(key).isNotNull()).groupBy(key).agg(latest).select(
        *[F.col(c) if c == key else F.col(f"_r.{c}").alias(c) for c in dimension.columns])


def written_star(spark: SparkSession, target: str) -> Star:
    """The star that ``clean_star`` wrote under ``target``."""
    read = lambda name: spark.read.parquet(f"{target}/{name}")
    return Star(read_fact(spark, f"{target}/fact_sales"), *map(read, ("dim_customers", "dim_products", "dim_locations", "dim_date")))


def clean_star(spark: SparkSession, star: Star, target: str) -> DataFrame:
    """Write a star without faults under ``target``, and return every fact row with its outcome.

    Kept rows become ``target/fact_sales``, dimensions get one row per key, and all other rows lie with their
    outcome in ``target/quarantine``.  The data checks then run on what was written; if any finds
    something, ``DataQualityError`` is raised.
    """
    outcomes = classified(star)
    for name, table in star.tables().items():
        if name != "fact_sales":
            write_table(one_per_key(table, PRIMARY_KEYS[name]), f"{target}/{name}", name)
    write_table(outcomes.where("outcome = 'kept'").drop("outcome"), f"{target}/fact_sales", "fact_sales")
    outcomes.where("outcome != 'kept'").write.mode("overwrite").parquet(f"{target}/quarantine")
    clean = written_star(spark, target)
    require_passed(validate(clean))
    quarantine = spark.read.schema(outcomes.schema).parquet(f"{target}/quarantine")
    return clean.fact.withColumn("outcome", F.lit("kept")).unionByName(quarantine)
