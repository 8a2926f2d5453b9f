"""Warehouse writes: typed tables, the partitioned fact, loads and BI extracts.

The fact is written partitioned by ``order_date`` and clustered by customer
and product inside each partition, so a date filter prunes whole folders and
Parquet min/max statistics skip row groups for customer or product filters.
Rows are range-partitioned on (date, customer, product) before writing, so a
date that holds a large share of the rows is still written by many tasks.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.combine import one_row
from starmart.operators.skew import heavy_keys, join_uneven
from starmart.schema import FACT_SALES, STAR_TABLES, required_columns
from starmart.sources.csv_load import CSV_OPTIONS

FACT_PARTITION = "order_date"
FACT_CLUSTER = ("customer_key", "product_key")


class LoadError(RuntimeError):
    """A dimension failed to load; the fact was left unloaded."""


def clustered(df: DataFrame, partition: str, cluster: tuple[str, ...]) -> DataFrame:
    """Range-partition and sort rows for a partitioned, clustered write."""
    keys = [partition, *cluster]
    return df.repartitionByRange(*keys).sortWithinPartitions(*keys)


def write_fact(df: DataFrame, path: str, mode: str = "overwrite") -> None:
    """Write the fact as Parquet partitioned by order date, clustered by customer and product."""
    clustered(df, FACT_PARTITION, FACT_CLUSTER).write.mode(mode).partitionBy(FACT_PARTITION).parquet(path)


def read_fact(spark: SparkSession, path: str) -> DataFrame:
    """Read a partitioned fact back with the warehouse column order and types."""
    return spark.read.schema(_nullable(FACT_SALES)).parquet(path).select(*FACT_SALES.fieldNames())


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def write_table(df: DataFrame, path: str, name: str) -> None:
    if name == "fact_sales":
        write_fact(df, path)
    else:
        df.write.mode("overwrite").parquet(path)


def create_warehouse(spark: SparkSession, database: str, location: str) -> None:
    """Create the namespace and the five empty typed tables, replacing existing ones."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{location}'")
    for name, schema in STAR_TABLES.items():
        empty = spark.createDataFrame([], _nullable(schema))
        writer = empty.write.mode("overwrite")
        if name == "fact_sales":
            writer = writer.partitionBy(FACT_PARTITION)
        writer.saveAsTable(f"{database}.{name}")


def load_star(spark: SparkSession, tables: Mapping[str, DataFrame], database: str, location: str) -> DataFrame:
    """Load the star into the typed warehouse, dimensions first and the fact last.

    A row missing any required column is written, with its table name, to the
    ``load_rejects`` quarantine table; every other row loads unchanged.  If a
    dimension fails to load, the fact is not loaded and ``LoadError`` is raised.
    Returns rows read, loaded and rejected per table.
    """
    create_warehouse(spark, database, location)
    rejects = []
    counts = []
    for name, schema in STAR_TABLES.items():
        src = tables[name].select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])
        bad = None
        for c in required_columns(schema):
            bad = F.col(c).isNull() if bad is None else bad | F.col(c).isNull()
        good = src.where(~bad)
        try:
            writer = (clustered(good, FACT_PARTITION, FACT_CLUSTER) if name == "fact_sales" else good).write.mode("overwrite")
            if name == "fact_sales":
                writer = writer.partitionBy(FACT_PARTITION)
            writer.saveAsTable(f"{database}.{name}")
        except Exception as err:
            if name != "fact_sales":
                raise LoadError(f"dimension {name} failed to load; fact_sales was not loaded") from err
            raise
        rejects.append(src.where(bad).select(F.lit(name).alias("table_name"), F.to_json(F.struct(*schema.fieldNames())).alias("row")))
        read = src.agg(F.count(F.lit(1)).alias("rows_read"))
        loaded = spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("rows_loaded"))
        counts.append(one_row(read, loaded).select(F.lit(name).alias("table_name"), "rows_read", "rows_loaded"))
    quarantine = rejects[0]
    for r in rejects[1:]:
        quarantine = quarantine.unionByName(r)
    quarantine.write.mode("overwrite").saveAsTable(f"{database}.load_rejects")
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("table_name", "rows_read", "rows_loaded", (F.col("rows_read") - F.col("rows_loaded")).alias("rows_rejected"))


def star_join(fact: DataFrame, customers: DataFrame, products: DataFrame, locations: DataFrame,
              dates: DataFrame) -> DataFrame:
    """Every fact line with its customer, product, location and calendar attributes.

    Left joins keep every fact row (orphans get null attributes); a repeated
    dimension key repeats the line, as a join does.  The calendar is
    broadcast (one row per day).  Customers and products that hold a large share of
    the lines are joined apart from the others, so that no task gets all of their lines.
    """
    c = customers.select("customer_key", "customer_name", "segment")
    p = products.select("product_key", "product_name", "category", "sub_category")
    loc = locations.select("location_key", "country", "region", "state", "city", "postal_code", "market")
    d = dates.select(F.col("date_key").alias("order_date"), "year_number", "month_number", "fiscal_year", "is_weekend")
    large_customers, large_products = heavy_keys(fact, "customer_key"), heavy_keys(fact, "product_key")
    lines = join_uneven(fact, c, "customer_key", heavy=large_customers)
    return (
        join_uneven(lines, p, "product_key", heavy=large_products)
        .join(loc, "location_key", "left")
        .join(F.broadcast(d), "order_date", "left")
        .select(*FACT_SALES.fieldNames(), "customer_name", "segment", "product_name", "category", "sub_category",
                "country", "region", "state", "city", "postal_code", "market",
                "year_number", "month_number", "fiscal_year", "is_weekend")
    )


def export_extract(df: DataFrame, path: str, fmt: str = "parquet") -> None:
    """Write a snapshot for BI tools as Parquet or as CSV with a header, replacing the previous one."""
    writer = df.write.mode("overwrite")
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.options(**CSV_OPTIONS).csv(path)
    else:
        raise ValueError(f"unsupported extract format: {fmt}")
