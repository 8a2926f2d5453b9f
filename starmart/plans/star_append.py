"""Appending a flat export to a star that is loaded already.

The star's own tables are only read.  What a load adds lies under a target folder, one sub-folder for each table, and
belongs to the star from then on: ``extended_star`` reads both together.  Dimension rows are written before
the lines that need them, so a load that stops half-way leaves no line without its parents, and the next one finishes the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.text import clean
from starmart.operators.skew import heavy_keys, join_uneven
from starmart.plans.star_build import (
    GEOGRAPHY, build_dim_customers, build_dim_products, calendar_days, conform, customer_key, first_fault, location_key, product_key,
)
from starmart.schema import DIM_CUSTOMERS, DIM_DATE, DIM_LOCATIONS, DIM_PRODUCTS, FACT_SALES
from starmart.session import matching_paths, run_folder, staged
from starmart.sources.export import current_versions, typed_export, with_trimmed
from starmart.sources.tables import Star
from starmart.sources.warehouse import read_fact, write_fact

REQUIRED = ("order_id", "customer_id", "product_id", "order_date", "sales", "profit")
_PLACE = "_place"


def _place() -> Column:
    """One text for a place: its six attributes, trimmed, without the leading zeros that postal codes lose on the way."""
    values = [F.regexp_replace(clean(c), "^0+", "") if c == "postal_code" else clean(c) for c in GEOGRAPHY]
    return F.to_json(F.struct(*[v.alias(c) for v, c in zip(values, GEOGRAPHY)]))


def extended_star(spark: SparkSession, star: Star, target: str) -> Star:
    """``star`` together with all that was appended under ``target``."""
    tables = star.tables()
    for name, table in tables.items():
        if matching_paths(spark, f"{target}/{name}/_SUCCESS"):
            folder = f"{target}/{name}"
            added = read_fact(spark, folder) if name == "fact_sales" else spark.read.schema(table.schema).parquet(folder)
            tables[name] = table.unionByName(added)
    return Star(tables["fact_sales"], tables["dim_customers"], tables["dim_products"], tables["dim_locations"], tables["dim_date"])


def _with_key(lines: DataFrame, dimension: DataFrame, key: str, natural: Column, column: str, heavy: list) -> DataFrame:
    """``lines`` with, for ``column``, the smallest ``key`` of the dimension rows whose natural key equals it, else null."""
    known = dimension.groupBy(natural.alias(column)).agg(F.min(key).alias(key)).where(F.col(column).isNotNull())
    return join_uneven(lines, known, column, heavy=heavy).drop(column)


def _missing_places(lines: DataFrame) -> DataFrame:
    """One row for each new place, with the longest form of its postal code."""
    fullest = F.max(F.struct(F.length("postal_code"), "postal_code")).alias("_p")
    others = [c for c in GEOGRAPHY if c != "postal_code"]
    return lines.groupBy(_PLACE, *others).agg(fullest).select(
        location_key(_PLACE).alias("location_key"), *others, F.col("_p.postal_code").alias("postal_code"))


def append_export(spark: SparkSession, export: DataFrame, star: Star, target: str) -> DataFrame:
    """Append the export's new order lines, and the dimension rows that they lack, under ``target``.

    A row is accepted if it names its order, customer and product and its order date, sales and profit parse; per row
    id the latest accepted export holds.  Rejected rows go with their first fault to a new folder under ``target/quarantine``.
    Lines that the star has already are left out, so a second run appends nothing.

    Returns the appended lines.  A key is null there if its dimension had no such row before; the stored line has the new row's key.
    """
    star = extended_star(spark, star, target)
    judged = with_trimmed(export).select(*export.columns, first_fault(*REQUIRED).alias("reason"))
    run_name = run_folder(spark, "rejected").rpartition("/")[2]
    judged.where("reason IS NOT NULL").write.parquet(f"{target}/quarantine/{run_name}")

    # typed values take less room than their text when the versions of a row are brought together
    typed = typed_export(judged.where("reason IS NULL")).drop("source_file", "bad_fields")
    rows = current_versions(typed).drop("exported_at")
    rows = rows.withColumn("_line", F.concat("order_id", F.lit("-"), F.col("row_id").cast("string"))).withColumn(_PLACE, _place())
    rows = staged(rows.withColumn("_row", F.monotonically_increasing_id()), "accepted_lines")
    # the load is mostly far smaller than the fact; looked up this way round, the fact stays where it is
    loaded = star.fact.select(clean("order_line_key").alias("_line")).join(rows.select("_line"), "_line", "left_semi").distinct()
    # only what is looked up moves from dimension to dimension; the lines' other columns join it once
    keys = rows.select("_row", "_line", "customer_id", "product_id", _PLACE).join(loaded, "_line", "left_anti").drop("_line")
    for dimension, key, natural, column in (
        (star.locations, "location_key", _place(), _PLACE),
        (star.customers, "customer_key", clean("customer_id"), "customer_id"),
        (star.products, "product_key", clean("product_id"), "product_id"),
    ):
        keys = _with_key(keys, dimension, key, natural, column, heavy_keys(rows, column))
    lines = staged(rows.join(keys, "_row").drop("_row"), "matched_lines")

    days = lines.select(F.col("order_date").alias("date_key")).distinct().join(star.dates, "date_key", "left_anti")
    additions = {
        "dim_date": (calendar_days(days), DIM_DATE),
        "dim_locations": (_missing_places(lines.where("location_key IS NULL")), DIM_LOCATIONS),
        "dim_products": (build_dim_products(lines.where("product_key IS NULL")), DIM_PRODUCTS),
        "dim_customers": (build_dim_customers(lines.where("customer_key IS NULL")), DIM_CUSTOMERS),
    }
    for name, (added, schema) in additions.items():
        conform(added, schema).write.mode("append").parquet(f"{target}/{name}")

    appended = lines.withColumnsRenamed({"_line": "order_line_key", "sales": "sales_amount", "profit": "profit_amount", "discount": "discount_pct"})
    stored = appended.withColumns({
        "customer_key": F.coalesce("customer_key", customer_key("customer_id")),
        "product_key": F.coalesce("product_key", product_key("product_id")),
        "location_key": F.coalesce("location_key", location_key(_PLACE)),
        "order_timestamp": F.lit(None),
    })
    write_fact(conform(stored, FACT_SALES), f"{target}/fact_sales", "append")
    return appended.select("order_line_key", "order_id", "order_date", "customer_key", "product_key", "location_key",
                           "sales_amount", "profit_amount")
