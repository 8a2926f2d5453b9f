"""Scanning warehouse tables.

Tables are Parquet folders or files named after the table under one root.
Reads are lazy, so Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Scan one warehouse table stored as Parquet under ``root``."""
    return spark.read.parquet(table_path(root, name))


@dataclass(frozen=True)
class Star:
    """The fact and its four conformed dimensions."""

    fact: DataFrame
    customers: DataFrame
    products: DataFrame
    locations: DataFrame
    dates: DataFrame

    def tables(self) -> dict[str, DataFrame]:
        return {
            "dim_date": self.dates,
            "dim_locations": self.locations,
            "dim_products": self.products,
            "dim_customers": self.customers,
            "fact_sales": self.fact,
        }


def read_star(spark: SparkSession, root: str) -> Star:
    return Star(
        fact=read_table(spark, root, "fact_sales"),
        customers=read_table(spark, root, "dim_customers"),
        products=read_table(spark, root, "dim_products"),
        locations=read_table(spark, root, "dim_locations"),
        dates=read_table(spark, root, "dim_date"),
    )
