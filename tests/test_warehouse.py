"""Partitioned fact writes, the typed warehouse load and the BI extract."""

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from starmart import jobs
from starmart.sources import warehouse
from starmart.sources.tables import read_star


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def star(spark, data_dir):
    return read_star(spark, f"{data_dir}/odd")


def test_partitioned_fact_round_trip_and_pruning(spark, star, tmp_path):
    target = str(tmp_path / "fact")
    warehouse.write_fact(star.fact, target)
    back = warehouse.read_fact(spark, target)
    assert back.schema.simpleString() == star.fact.schema.simpleString()
    assert multiset(back) == multiset(star.fact)
    folders = [d for d in os.listdir(target) if d.startswith("order_date=")]
    assert len(folders) == star.fact.select("order_date").distinct().count()
    assert "order_date=__HIVE_DEFAULT_PARTITION__" in folders
    day = star.fact.where("order_date IS NOT NULL").select("order_date").first()[0]
    filtered = back.where(F.col("order_date") == F.lit(day))
    plan = filtered._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(order_date" in plan
    assert multiset(filtered) == multiset(star.fact.where(F.col("order_date") == F.lit(day)))


def test_rows_are_clustered_within_each_partition(spark, star, tmp_path):
    target = str(tmp_path / "fact")
    warehouse.write_fact(star.fact, target)
    part = sorted(d for d in os.listdir(target) if d.startswith("order_date=2024"))[0]
    for f in os.listdir(os.path.join(target, part)):
        if f.endswith(".parquet"):
            rows = spark.read.parquet(os.path.join(target, part, f)).select("customer_key", "product_key").collect()
            keys = [(r.customer_key or "", r.product_key or "") for r in rows]
            assert keys == sorted(keys)


def test_load_star_counts_and_quarantine(spark, data_dir, tmp_path):
    out = {r.table_name: r for r in jobs.load_star(spark, f"{data_dir}/odd", "test_dw", str(tmp_path / "dw")).collect()}
    assert set(out) == {"dim_date", "dim_locations", "dim_products", "dim_customers", "fact_sales"}
    fact = spark.read.parquet(f"{data_dir}/odd/fact_sales.parquet")
    required = ["order_line_key", "order_date", "customer_key", "product_key", "location_key"]
    bad = fact.where(" OR ".join(f"{c} IS NULL" for c in required)).count()
    assert (out["fact_sales"].rows_read, out["fact_sales"].rows_rejected) == (fact.count(), bad)
    assert spark.table("test_dw.fact_sales").count() == fact.count() - bad
    assert spark.table("test_dw.load_rejects").where("table_name = 'fact_sales'").count() == bad


def test_load_star_leaves_fact_unloaded_when_a_dimension_fails(spark, star, tmp_path):
    tables = star.tables()
    # A dimension whose values cannot be stored as the declared type fails under ANSI casts.
    tables["dim_date"] = tables["dim_date"].withColumn("day_of_month", F.lit("not a number"))
    with pytest.raises(Exception):
        warehouse.load_star(spark, tables, "broken_dw", str(tmp_path / "broken"))
    assert spark.table("broken_dw.fact_sales").count() == 0


def test_bi_extract_keeps_every_fact_row(spark, data_dir, star, tmp_path):
    parquet = jobs.bi_extract(spark, f"{data_dir}/odd", str(tmp_path / "bi"))
    joined = star.fact.join(star.customers.select("customer_key"), "customer_key", "left") \
        .join(star.products.select("product_key"), "product_key", "left")
    assert parquet.count() == joined.count()
    assert len(parquet.columns) == 28
    csv = jobs.bi_extract(spark, f"{data_dir}/odd", str(tmp_path / "bi_csv"), fmt="csv")
    assert csv.count() == parquet.count()
    as_text = [F.col(c).cast("string") for c in parquet.columns]
    assert csv.select(as_text).exceptAll(parquet.select(as_text)).isEmpty()
    assert open([os.path.join(tmp_path / "bi_csv", f) for f in os.listdir(tmp_path / "bi_csv")
                 if f.endswith(".csv")][0]).readline().startswith("order_line_key,")


def test_export_to_star_counts(spark, data_dir, tmp_path):
    counts = {r.table_name: r.row_count for r in jobs.export_to_star(spark, f"{data_dir}/odd", str(tmp_path / "s")).collect()}
    assert set(counts) == {"fact_sales", "dim_customers", "dim_products", "dim_locations", "dim_date"}
    assert os.path.isdir(tmp_path / "s" / "quarantine")
    assert counts["fact_sales"] == spark.read.parquet(str(tmp_path / "s" / "fact_sales")).count()


def test_validate_star_gate_stops_on_failures(spark, data_dir, tmp_path):
    from starmart.plans.quality import DataQualityError

    with pytest.raises(DataQualityError):
        jobs.validate_star(spark, f"{data_dir}/odd", str(tmp_path / "checks"), gate=True)
    assert spark.read.parquet(str(tmp_path / "checks")).count() == 14


def test_quarantine_job_passes_accepted_rows_on(spark, data_dir, tmp_path):
    rejected = jobs.quarantine_export_rows(spark, f"{data_dir}/odd", str(tmp_path / "q"))
    accepted = spark.read.parquet(str(tmp_path / "q" / "accepted"))
    total = spark.read.parquet(f"{data_dir}/odd/order_export.parquet").count()
    assert rejected.count() + accepted.count() == total
