"""The three dashboard reports and their building blocks.

* Monthly growth: revenue per month, previous month, three-row rolling
  average, trend flag and growth tier.
* Customer segments: lifetime value per customer with a rank inside the
  segment, a global revenue quartile and a value tier.
* Category performance: category revenue per calendar year with margin,
  year-over-year growth, running revenue and two flags.

Every report aggregates before it windows.  Windows without a partition run
over the aggregated months or years only (at most a few hundred rows);
per-customer ranking uses the distributed operators in
``starmart.operators.ordering``.  Facts are aggregated per join key before
they meet a dimension, so a customer or product holding a large share of
the lines is combined map-side and never skews a join.
"""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import money as M
from starmart.functions import rules as R
from starmart.functions.text import utrim
from starmart.operators.ordering import ntile, rank


def sales_month():
    """First day of the order date's month."""
    return F.trunc("order_date", "month")


# --------------------------------------------------------------------------- monthly


def monthly_revenue(fact: DataFrame) -> DataFrame:
    """Revenue, profit and distinct orders per calendar month of order date.

    Rows with a null order date form one month whose ``sales_month`` is null.
    """
    return (
        fact.groupBy(sales_month().alias("sales_month"))
        .agg(
            M.total("sales_amount").alias("total_revenue"),
            M.total("profit_amount").alias("total_profit"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )


def _month_order() -> Window:
    return Window.orderBy(F.col("sales_month").asc_nulls_first())


def monthly_growth_frame(monthly: DataFrame) -> DataFrame:
    """Add previous revenue, rolling sums and growth columns to a monthly rollup."""
    w = _month_order()
    last3 = w.rowsBetween(-2, 0)
    return monthly.select(
        "*",
        F.lag("total_revenue").over(w).alias("prev_month_revenue"),
        F.sum("total_revenue").over(last3).alias("_roll_sum"),
        F.count("total_revenue").over(last3).alias("_roll_n"),
    )


def monthly_growth(fact: DataFrame) -> DataFrame:
    """Month-over-month growth report, one row per month present."""
    g = monthly_growth_frame(
        fact.groupBy(sales_month().alias("sales_month")).agg(M.total("sales_amount").alias("total_revenue"))
    )
    rev, prev = F.col("total_revenue"), F.col("prev_month_revenue")
    return g.select(
        "sales_month",
        M.round2(rev).alias("total_revenue"),
        M.round2(M.ratio("_roll_sum", "_roll_n")).alias("rolling_3mo_avg_revenue"),
        M.growth_percent(rev, prev).alias("mom_growth_pct"),
        R.trend_flag(rev, prev).alias("mom_trend_flag"),
        R.growth_tier(rev - prev, prev).alias("growth_performance_tier"),
    ).orderBy(F.col("sales_month").asc_nulls_first())


def monthly_revenue_neighbors(fact: DataFrame) -> DataFrame:
    """Each month beside the previous and next month present (null dates excluded)."""
    w = _month_order()
    return (
        monthly_revenue(fact.where(F.col("order_date").isNotNull()))
        .select(
            "*",
            F.lag("total_revenue").over(w).alias("prev_month_revenue"),
            F.lead("total_revenue").over(w).alias("next_month_revenue"),
        )
        .orderBy("sales_month")
    )


def monthly_overview(fact: DataFrame) -> DataFrame:
    """Monthly dashboard row: revenue, growth tier, profit, orders, margin and health."""
    m = monthly_revenue(fact)
    w = _month_order()
    m = m.withColumn("_prev", F.lag("total_revenue").over(w))
    rev, prev, profit = F.col("total_revenue"), F.col("_prev"), F.col("total_profit")
    return m.select(
        "sales_month",
        rev.alias("revenue"),
        profit.alias("profit"),
        F.col("order_count").alias("orders"),
        M.growth_percent(rev, prev).alias("mom_growth_pct"),
        R.growth_tier(rev - prev, prev).alias("growth_performance_tier"),
        M.percent(profit, rev).alias("gross_margin_pct"),
        R.margin_flag(profit, rev).alias("margin_health_flag"),
    ).orderBy(F.col("sales_month").asc_nulls_first())


def slice_sales(
    fact: DataFrame,
    products: DataFrame,
    categories: Iterable[str] = ("Technology",),
    start: date | str = "2025-01-01",
    end: date | str = "2025-06-30",
) -> DataFrame:
    """Fact rows in an order-date range whose product is in chosen categories.

    Categories compare trimmed and ignoring case.  A semi join keeps each fact
    row once even when its product key repeats in the dimension.  The date
    filter is pushed into the Parquet scan.
    """
    wanted = [c.strip().lower() for c in categories]
    chosen = products.where(F.lower(utrim("category")).isin(wanted)).select("product_key")
    return fact.where(
        (F.col("order_date") >= F.lit(start).cast("date")) & (F.col("order_date") <= F.lit(end).cast("date"))
    ).join(chosen, "product_key", "left_semi")


def sliced_monthly_growth(fact: DataFrame, products: DataFrame, **slice_args) -> DataFrame:
    """Monthly growth restricted to a category set and date range, before any window."""
    g = monthly_growth(slice_sales(fact, products, **slice_args))
    return g.select(
        "sales_month", "total_revenue", "mom_growth_pct", "mom_trend_flag", "growth_performance_tier"
    )


# --------------------------------------------------------------------------- customers


def _customer_facts(fact: DataFrame) -> DataFrame:
    """Per customer key: sums, distinct orders and purchase dates (map-side combined)."""
    return (
        fact.where(F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.sum("sales_amount").alias("_rev"),
            F.sum("profit_amount").alias("_profit"),
            F.count_distinct("order_id").alias("total_orders"),
            F.min("order_date").alias("first_purchase_date"),
            F.max("order_date").alias("last_purchase_date"),
        )
    )


def customer_summary(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Lifetime orders, revenue, profit, first and last purchase and tenure per customer.

    Equivalent to joining every fact row to every dimension row with the same
    key and grouping by (key, name, segment): a dimension row repeated m times
    multiplies the sums by m but not the distinct order count.
    """
    dims = customers.groupBy("customer_key", "customer_name", "segment").agg(F.count(F.lit(1)).alias("_copies"))
    joined = _customer_facts(fact).join(dims, "customer_key")
    copies = F.col("_copies").cast("decimal(20,0)")
    return joined.select(
        "customer_key",
        "customer_name",
        "segment",
        "total_orders",
        (F.col("_rev") * copies).cast(M.TOTAL).alias("lifetime_revenue"),
        (F.col("_profit") * copies).cast(M.TOTAL).alias("lifetime_profit"),
        "first_purchase_date",
        "last_purchase_date",
        F.datediff("last_purchase_date", "first_purchase_date").cast("long").alias("customer_tenure_days"),
    )


def customer_segments(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Customer value report: segment rank, global quartile and value tier.

    The quartile is NTILE(4) over all customers by revenue (ties split by
    customer key), the rank is RANK() within the segment; both run as
    distributed sorts rather than single-task windows.
    """
    summary = customer_summary(fact, customers)
    ident = ["customer_key", "customer_name", "segment"]
    quartiled = ntile(summary, 4, "lifetime_revenue", tie_breaker=ident, name="revenue_quartile")
    ranked = rank(
        quartiled,
        "lifetime_revenue",
        group=["segment"],
        tie_breaker=["customer_key", "customer_name"],
        name="revenue_rank_in_segment",
    )
    rev = F.col("lifetime_revenue")
    return ranked.select(
        *ident,
        "total_orders",
        M.round2(rev).alias("lifetime_revenue"),
        M.round2(M.ratio(rev, F.col("total_orders"))).alias("avg_order_value"),
        "customer_tenure_days",
        F.col("revenue_rank_in_segment").cast("long"),
        F.col("revenue_quartile").cast("long"),
        R.value_tier("revenue_quartile").alias("customer_value_tier"),
    )


# --------------------------------------------------------------------------- categories


def _product_year_facts(fact: DataFrame) -> DataFrame:
    return (
        fact.where(F.col("product_key").isNotNull())
        .groupBy("product_key", F.year("order_date").cast("long").alias("sales_year"))
        .agg(F.sum("sales_amount").alias("_rev"), F.sum("profit_amount").alias("_profit"))
    )


def category_yearly(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and profit per category as stored and calendar year of order date."""
    dims = products.groupBy("product_key", "category").agg(F.count(F.lit(1)).alias("_copies"))
    copies = F.col("_copies").cast("decimal(20,0)")
    joined = _product_year_facts(fact).join(dims, "product_key")
    return joined.groupBy("category", "sales_year").agg(
        F.sum(F.col("_rev") * copies).cast(M.TOTAL).alias("category_revenue"),
        F.sum(F.col("_profit") * copies).cast(M.TOTAL).alias("category_profit"),
    )


def category_performance(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Category-by-year report with margin, YoY growth, cumulative revenue and flags."""
    yearly = category_yearly(fact, products)
    w = Window.partitionBy("category").orderBy(F.col("sales_year").asc_nulls_first())
    y = yearly.select(
        "*",
        F.lag("category_revenue").over(w).alias("_prior"),
        F.sum("category_revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
    )
    rev, profit, prior = F.col("category_revenue"), F.col("category_profit"), F.col("_prior")
    return y.select(
        "category",
        "sales_year",
        M.round2(rev).alias("category_revenue"),
        M.percent(profit, rev).alias("gross_margin_pct"),
        M.growth_percent(rev, prior).alias("yoy_growth_pct"),
        M.round2("_cum").alias("cumulative_revenue_to_date"),
        R.margin_flag(profit, rev).alias("margin_health_flag"),
        R.yoy_flag(rev - prior, prior).alias("yoy_trend_flag"),
    ).orderBy(F.col("category").asc_nulls_first(), F.col("sales_year").asc_nulls_first())

