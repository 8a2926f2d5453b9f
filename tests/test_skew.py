"""Reports stay exact when one customer and one product hold a third of all lines.

The skewed tables are built by the test from the sf0.01 tables: every third
line is reassigned to one made-up customer and one made-up product key.
"""

import pytest
from pyspark.sql import functions as F

from oracle import assert_same
from starmart import jobs
from starmart.plans import customers_sql, kpis_sql, products_sql, reports_sql


@pytest.fixture(scope="module")
def skewed_root(spark, data_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("skewed")
    src = f"{data_dir}/sf0.01"
    fact = spark.read.parquet(f"{src}/fact_sales.parquet")
    hot = F.abs(F.hash("order_line_key")) % 3 == 0
    fact = fact.withColumn("customer_key", F.when(hot, F.lit("CK_HOT")).otherwise(F.col("customer_key"))) \
        .withColumn("product_key", F.when(hot, F.lit("PRD_HOT")).otherwise(F.col("product_key")))
    fact.write.parquet(str(root / "fact_sales.parquet"))
    customers = spark.read.parquet(f"{src}/dim_customers.parquet")
    hot_customer = customers.limit(1).withColumn("customer_key", F.lit("CK_HOT"))
    customers.unionByName(hot_customer).write.parquet(str(root / "dim_customers.parquet"))
    products = spark.read.parquet(f"{src}/dim_products.parquet")
    hot_product = products.limit(1).withColumn("product_key", F.lit("PRD_HOT"))
    products.unionByName(hot_product).write.parquet(str(root / "dim_products.parquet"))
    for name in ("dim_locations", "dim_date"):
        spark.read.parquet(f"{src}/{name}.parquet").write.parquet(str(root / f"{name}.parquet"))
    return str(root)


@pytest.mark.parametrize("query,sql", [
    ("customer_summary", reports_sql.CUSTOMER_SUMMARY_SQL),
    ("customer_segments", reports_sql.CUSTOMER_SEGMENTS_SQL),
    ("category_performance", reports_sql.CATEGORY_PERFORMANCE_SQL),
    ("rfm_scores", customers_sql.RFM_SCORES_SQL),
    ("repeat_purchase_gaps", customers_sql.REPEAT_PURCHASE_GAPS_SQL),
    ("customer_cohort_retention", customers_sql.CUSTOMER_COHORT_RETENTION_SQL),
    ("top_products_per_category", products_sql.TOP_PRODUCTS_PER_CATEGORY_SQL),
    ("product_pair_affinity", products_sql.PRODUCT_PAIR_AFFINITY_SQL),
    ("quartile_contribution", kpis_sql.QUARTILE_CONTRIBUTION_SQL),
])
def test_exact_under_a_hot_key(spark, skewed_root, query, sql):
    assert_same(getattr(jobs, query)(spark, skewed_root), skewed_root, sql)
