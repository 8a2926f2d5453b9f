"""Keeping a star current while export files arrive, in any order and over any number of runs.

Each run reads only the files that no earlier run has read.  A batch of files adds a folder to every table: the
newest version of each customer, product, place and order line that the batch has, and the days it names.  A row of a
table is the newest of its versions over all batches.  As the newest of several newest is the newest of all,
neither the order of the files nor their division into batches changes a table, no batch rewrites what
another wrote, and a batch that is repeated after a failure replaces its own folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators.skew import join_uneven
from starmart.plans.star_build import GEOGRAPHY, customer_key, location_key, product_key
from starmart.session import staged
from starmart.sources.export import PARSERS, _bad, _trimmed, _typed_columns, with_trimmed
from starmart.streaming.export_stream import _read_batches, _write_batch, read_export_stream, run_to_end

#: Fields that must hold a proper value, in the order in which reasons name them.
REQUIRED = ("row_id", "order_date", "sales", "profit", "order_id", "customer_id", "product_id", "exported_at")

#: Columns of ``order_lines``.
ORDER_LINES = ("row_id long, order_id string, order_date date, customer_id string, segment string, product_id string, "
               "product_name string, category string, sales decimal(18,2), profit decimal(18,2), exported_at timestamp")

#: Tables in the order in which a batch updates them: key, and what its newest version says.
TABLES = {
    "dim_customers": ("customer_id", ("customer_key", "customer_name", "segment")),
    "dim_products": ("product_id", ("product_key", "product_name", "category", "sub_category")),
    "dim_locations": ("location_key", GEOGRAPHY),
    "dim_date": ("order_date", ()),
    "fact_sales": ("row_id", ("order_id", "order_date", "ship_date", "ship_mode", "customer_id", "product_id", "location_key",
                              "quantity", "sales", "discount", "profit")),
}


def rejection() -> Column:
    """Why a row can't be loaded: 'bad:<field>' or 'missing:<field>' for the first required field at fault, else null."""
    def fault(c: str) -> Column:
        missing = F.when((F.col(_trimmed(c)) if c not in ("row_id", "exported_at") else F.col(c)).isNull(), f"missing:{c}")
        return F.coalesce(missing, F.when(_bad(c), f"bad:{c}")) if c in PARSERS else missing
    return F.coalesce(*[fault(c) for c in REQUIRED])


def newest(rows: DataFrame, key: str, values: tuple[str, ...]) -> DataFrame:
    """Per key the values of its newest row: latest export, then largest row id; with both, so that tables can be merged."""
    version = ("exported_at", "row_id") if key != "row_id" else ("exported_at",)
    latest = F.max_by(F.struct(*version, *values), F.struct(*version)).alias("_r")
    return rows.groupBy(key).agg(latest).select(key, "_r.*")


def current(spark: SparkSession, target: str, name: str) -> DataFrame:
    """The present rows of one table of the star under ``target``."""
    key, values = TABLES[name]
    rows = _read_batches(spark, f"{target}/{name}")
    if rows is None:
        raise FileNotFoundError(f"no export files have been loaded into {target}")
    return newest(rows, key, values)


def order_lines(spark: SparkSession, target: str) -> DataFrame:
    """Every order line in its latest version, with its customer's segment and its product's name and category."""
    lines = staged(current(spark, target, "fact_sales"), "current_lines")
    customers = current(spark, target, "dim_customers").select("customer_id", "segment")
    products = current(spark, target, "dim_products").select("product_id", "product_name", "category")
    with_segment = join_uneven(lines, customers, "customer_id")
    named = join_uneven(with_segment, products, "product_id")
    return named.select(*spark.createDataFrame([], ORDER_LINES).columns)


def refresh_star(spark: SparkSession, source: str, target: str, *, pattern: str = "*.csv", fmt: str = "csv",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Load the export files under ``source`` that are new into the star under ``target``; return ``order_lines``.

    Within a batch, dimensions are updated before the fact, so that no line is ever without its customer,
    product, place and day.  Rows that can't be loaded lie in ``target/quarantine`` with their file and the reason, and never
    replace a good version.  Text is trimmed, and otherwise kept as it is.  Before the first file, the result is empty.
    """
    rows = read_export_stream(spark, source, pattern, max_files_per_trigger, fmt)

    def load(batch: DataFrame, batch_id: int) -> None:
        judged = with_trimmed(batch).withColumn("reason", rejection()).persist()
        _write_batch(judged.where("reason IS NOT NULL").select(*batch.columns, "reason"), f"{target}/quarantine", batch_id)
        good = judged.where("reason IS NULL").select(*_typed_columns(), "exported_at").select(
            "*", customer_key(F.col("customer_id")).alias("customer_key"), product_key(F.col("product_id")).alias("product_key"),
            location_key(*GEOGRAPHY).alias("location_key"))
        for name, (key, values) in TABLES.items():
            _write_batch(newest(good, key, values), f"{target}/{name}", batch_id)
        judged.unpersist()

    run_to_end(rows, f"{target}/_checkpoint", load)
    if _read_batches(spark, f"{target}/fact_sales") is None:
        return spark.createDataFrame([], ORDER_LINES)
    return order_lines(spark, target)

