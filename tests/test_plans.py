"""Physical plans: pruned scans, pushed filters, no Python in the reports, no single-task ranking."""

import re

import pytest

from starmart import jobs


def plan(df) -> str:
    """The formatted physical plan, as ``explain("formatted")`` prints it."""
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


@pytest.fixture(scope="module")
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_monthly_growth_reads_only_two_columns(spark, root):
    p = plan(jobs.monthly_growth(spark, root))
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", p)
    assert schemas == ["order_date:date,sales_amount:decimal(18,2)"]


def test_sliced_growth_pushes_the_date_range_into_the_scan(spark, root):
    p = plan(jobs.sliced_monthly_growth(spark, root))
    pushed = re.findall(r"PushedFilters: \[([^\]]*)\]", p)
    assert any("GreaterThanOrEqual(order_date,2025-01-01)" in f and "LessThanOrEqual(order_date,2025-06-30)" in f
               for f in pushed)


@pytest.mark.parametrize("query", [
    "monthly_growth", "customer_segments", "category_performance", "validate_star", "rfm_scores",
    "order_value_percentiles", "typed_export", "build_fact_from_export", "geography_drilldown",
])
def test_no_python_in_the_plan(spark, root, query):
    p = plan(getattr(jobs, query)(spark, root))
    assert "BatchEvalPython" not in p and "ArrowEvalPython" not in p and "PythonUDF" not in p


@pytest.mark.parametrize("query", ["customer_segments", "rfm_scores", "top_products_per_category", "executive_kpis"])
def test_customer_and_product_ranking_is_not_a_window(spark, root, query):
    p = plan(getattr(jobs, query)(spark, root))
    assert not re.search(r"Window \[[^\]]*\b(rank|ntile|row_number)\(", p)


def test_fact_is_aggregated_before_joining_customers(spark, root):
    p = plan(jobs.customer_summary(spark, root))
    # the join's fact side is the per-customer aggregate, never raw fact lines
    join_at = p.find("Join")
    assert join_at >= 0 and "HashAggregate" in p[join_at:]


@pytest.mark.parametrize("query", [
    "rfm_scores", "product_abc_classes", "executive_kpis", "build_dim_customers", "product_pair_affinity",
    "approx_top_products", "revenue_reconciliation", "quartile_contribution", "customer_segments",
    "acquisition_cost_by_market", "frequent_product_sets",
])
def test_no_cross_join(spark, root, query):
    p = plan(getattr(jobs, query)(spark, root))
    assert "BroadcastNestedLoopJoin" not in p and "CartesianProduct" not in p
