"""Invariants that must hold on any data: totals agree across reports."""

import pytest
from pyspark.sql import functions as F

from starmart import jobs


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(data_dir, request):
    return f"{data_dir}/{request.param}"


def test_monthly_totals_equal_the_fact_total(spark, root):
    fact = spark.read.parquet(f"{root}/fact_sales.parquet")
    monthly = jobs.monthly_revenue(spark, root)
    assert monthly.agg(F.sum("total_revenue")).first()[0] == fact.agg(F.sum("sales_amount")).first()[0]
    assert monthly.agg(F.sum("total_profit")).first()[0] == fact.agg(F.sum("profit_amount")).first()[0]


def test_last_cumulative_value_is_the_category_total(spark, root):
    perf = jobs.category_performance(spark, root)
    yearly = jobs.category_yearly(spark, root).groupBy("category").agg(F.sum("category_revenue").alias("t"))
    last = perf.groupBy("category").agg(F.max_by("cumulative_revenue_to_date", F.coalesce("sales_year", F.lit(-1))).alias("c"))
    # a null category is a category of its own
    assert {r.category: r.c for r in last.collect()} == {r.category: r.t for r in yearly.collect()}


def test_quartile_sizes_differ_by_at_most_one(spark, root):
    sizes = [r["count"] for r in jobs.customer_segments(spark, root).groupBy("revenue_quartile").count().collect()]
    assert max(sizes) - min(sizes) <= 1 and len(sizes) == 4


def test_quartile_shares_sum_to_about_one_hundred(spark, root):
    shares = jobs.quartile_contribution(spark, root).agg(F.sum("revenue_share_pct")).first()[0]
    assert abs(float(shares) - 100) <= 0.02


def test_new_and_returning_revenue_add_up_to_the_month(spark, root):
    split = jobs.new_vs_returning_revenue(spark, root)
    monthly = jobs.monthly_revenue(spark, root).where("sales_month IS NOT NULL")
    j = split.join(monthly, "sales_month")
    parts = F.col("new_revenue") + F.col("returning_revenue") + F.col("unknown_revenue")
    assert j.where(parts != F.coalesce(F.col("total_revenue"), F.lit(0))).count() == 0


def test_geography_levels_each_sum_to_the_total(spark, root):
    geo = jobs.geography_drilldown(spark, root)
    total = geo.where("geo_level = 'total'").first().revenue
    for level in ("market", "country", "region", "state", "city"):
        assert geo.where(F.col("geo_level") == level).agg(F.sum("revenue")).first()[0] == total
