"""Customer and order behaviour: cohorts, RFM, purchase gaps, lapses, baskets.

The fact is first reduced to one row per customer (and month, or date, or
order) with map-side combining, so the wholesale customer holding a large
share of lines costs no more than any other key.  Scores that compare every
customer with every other (RFM) use the distributed counting operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import money as M
from starmart.functions.text import SEGMENTS, canonical
from starmart.operators.ordering import count_strictly_before, nearest_rank_percentiles, ntile
from starmart.session import cut_lineage


def _dated_customer_lines(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Share of each first-order-month cohort active in each later month."""
    active = (
        _dated_customer_lines(fact)
        .select("customer_key", F.trunc("order_date", "month").alias("m"))
        .distinct()
    )
    # One row per customer and active month: at most one per calendar month, so
    # the per-customer window is bounded whatever a customer's share of lines.
    first = F.min("m").over(Window.partitionBy("customer_key"))
    j = active.select(
        first.alias("cohort_month"),
        F.months_between("m", first).cast("long").alias("months_since"),
    )
    g = j.groupBy("cohort_month", "months_since").agg(F.count(F.lit(1)).alias("active_customers"))
    # every cohort member is active in the cohort month itself
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    out = g.withColumn("cohort_size", size)
    return out.select(
        "cohort_month", "months_since", "cohort_size", "active_customers",
        M.percent(F.col("active_customers"), F.col("cohort_size")).alias("retention_pct"),
    )


def new_vs_returning_revenue(fact: DataFrame) -> DataFrame:
    """Each month's revenue split between first-month, returning and unknown customers."""
    per = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy("customer_key", F.trunc("order_date", "month").alias("sales_month"))
        .agg(F.sum("sales_amount").alias("_rev"))
    )
    # per customer at most one row per month, so this window is bounded
    j = per.withColumn(
        "_first", F.when(F.col("customer_key").isNotNull(), F.min("sales_month").over(Window.partitionBy("customer_key")))
    )
    is_new = F.col("customer_key").isNotNull() & (F.col("_first") == F.col("sales_month"))
    is_ret = F.col("customer_key").isNotNull() & (F.col("_first") < F.col("sales_month"))
    zero = F.lit(0).cast(M.TOTAL)
    g = j.groupBy("sales_month").agg(
        F.coalesce(M.total(F.when(is_new, F.col("_rev"))), zero).alias("new_revenue"),
        F.coalesce(M.total(F.when(is_ret, F.col("_rev"))), zero).alias("returning_revenue"),
        F.coalesce(M.total(F.when(F.col("customer_key").isNull(), F.col("_rev"))), zero).alias("unknown_revenue"),
        F.count_distinct(F.when(is_new, F.col("customer_key"))).alias("new_customers"),
        F.count_distinct(F.when(is_ret, F.col("customer_key"))).alias("returning_customers"),
    )
    return g.orderBy("sales_month")


def rfm_scores(fact: DataFrame, as_of) -> DataFrame:
    """Recency, frequency and monetary scores 1-5 for every customer as of a date.

    A score is 1 + floor(5 * k / n), where k counts customers that are strictly
    worse; ties share a score.  Each k comes from a running count over the
    distinct values, not from a single-task window over all customers.
    """
    as_of = F.lit(as_of).cast("date")
    per = cut_lineage(
        _dated_customer_lines(fact)
        .where(F.col("order_date") <= as_of)
        .groupBy("customer_key")
        .agg(
            F.datediff(as_of, F.max("order_date")).cast("long").alias("recency_days"),
            F.count_distinct("order_id").cast("long").alias("frequency"),
            F.coalesce(F.sum("sales_amount"), F.lit(0)).cast(M.TOTAL).alias("monetary"),
        )
    )
    scored = count_strictly_before(per, "frequency", name="_kf")
    scored = count_strictly_before(scored, "monetary", name="_km")
    scored = count_strictly_before(scored, "recency_days", descending=True, name="_kr")
    # ``per`` is checkpointed, so counting it reads the stored customers once
    scored = scored.withColumn("_n", F.lit(per.count()))

    def score(k: str):
        return (F.floor(F.col(k) * 5 / F.col("_n")) + 1).cast("long")

    return scored.select(
        "customer_key", "recency_days", "frequency", "monetary",
        score("_kr").alias("r_score"), score("_kf").alias("f_score"), score("_km").alias("m_score"),
    ).withColumn("rfm_cell", F.concat_ws("", "r_score", "f_score", "m_score"))


def repeat_purchase_gaps(fact: DataFrame) -> DataFrame:
    """Distinct purchase days per customer, with average and longest gap between them.

    The average gap is (last - first) / (days - 1) exactly; only the longest
    gap needs consecutive dates, over at most one row per calendar day.
    """
    days = _dated_customer_lines(fact).select("customer_key", "order_date").distinct()
    w = Window.partitionBy("customer_key").orderBy("order_date")
    gaps = days.withColumn("_gap", F.datediff("order_date", F.lag("order_date").over(w)))
    g = gaps.groupBy("customer_key").agg(
        F.count(F.lit(1)).alias("purchase_days"),
        F.min("order_date").alias("first_purchase"),
        F.max("order_date").alias("last_purchase"),
        F.max("_gap").cast("long").alias("max_gap_days"),
    )
    span = F.datediff("last_purchase", "first_purchase")
    return g.select(
        "customer_key", "purchase_days", "first_purchase", "last_purchase",
        F.when(F.col("purchase_days") > 1, M.round2(M.ratio(span, F.col("purchase_days") - 1))).alias("avg_gap_days"),
        "max_gap_days",
    )


def lapsed_customers(fact: DataFrame, as_of, window_days: int = 180) -> DataFrame:
    """Customers with no order in the last ``window_days`` before ``as_of``."""
    as_of = F.lit(as_of).cast("date")
    g = (
        _dated_customer_lines(fact)
        .where(F.col("order_date") <= as_of)
        .groupBy("customer_key")
        .agg(F.max("order_date").alias("last_order_date"), M.total("sales_amount").alias("lifetime_revenue"))
    )
    days = F.datediff(as_of, "last_order_date").cast("long")
    return g.select(
        "customer_key", "last_order_date", days.alias("days_since_last"), "lifetime_revenue",
        (days > window_days).alias("lapsed"),
    )


def segment_monthly_mix(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Each segment's monthly revenue, customers and share of the month's revenue."""
    per = (
        fact.where(F.col("order_date").isNotNull() & F.col("customer_key").isNotNull())
        .groupBy("customer_key", F.trunc("order_date", "month").alias("sales_month"))
        .agg(F.sum("sales_amount").alias("_rev"))
    )
    dims = customers.groupBy("customer_key", canonical("segment", SEGMENTS).alias("segment")).agg(
        F.count(F.lit(1)).cast("decimal(20,0)").alias("_copies")
    )
    j = per.join(dims, "customer_key")
    g = j.groupBy("sales_month", "segment").agg(
        F.sum(F.col("_rev") * F.col("_copies")).cast(M.TOTAL).alias("revenue"),
        F.count_distinct("customer_key").alias("customers"),
    )
    month_total = F.sum("revenue").over(Window.partitionBy("sales_month"))
    return g.select(
        "sales_month", "segment", "revenue", "customers",
        M.percent(F.col("revenue"), month_total).alias("revenue_share_pct"),
    )


def orders(fact: DataFrame) -> DataFrame:
    """One row per order id: lines, value (0 if no amounts) and earliest order date."""
    return (
        fact.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.coalesce(F.sum("sales_amount"), F.lit(0)).cast(M.TOTAL).alias("value"),
            F.min("order_date").alias("order_date"),
        )
        .where(F.col("order_date").isNotNull())
        .withColumn("order_month", F.trunc("order_date", "month"))
    )


def basket_statistics(fact: DataFrame) -> DataFrame:
    """Orders, lines per order and average order value per month, multi-line orders once."""
    g = orders(fact).groupBy("order_month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").cast("long").alias("lines"),
        F.sum("value").alias("_value"),
        F.max("lines").cast("long").alias("max_lines"),
    )
    return g.select(
        "order_month", "orders", "lines",
        M.round2(M.ratio("lines", "orders")).alias("avg_lines_per_order"),
        M.round2(M.ratio("_value", "orders")).alias("avg_order_value"),
        "max_lines",
    ).orderBy("order_month")


def order_value_percentiles(fact: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of order value per month."""
    p = nearest_rank_percentiles(
        orders(fact), "value", ["order_month"], [50, 90, 99], ["p50_order_value", "p90_order_value", "p99_order_value"]
    )
    return p.select(
        "order_month", F.col("count").cast("long").alias("orders"),
        "p50_order_value", "p90_order_value", "p99_order_value",
    ).orderBy("order_month")


def customer_value_migration(fact: DataFrame, year_a: int = 2024, year_b: int = 2025) -> DataFrame:
    """How customers move between revenue quartiles from one calendar year to the next.

    Within each year, customers with lines that year are cut into revenue
    quartiles (NTILE(4) by revenue descending, nulls last, ties by customer
    key; 1 is the top quarter); a customer with no line in a year has
    quartile 0.  One row per (from_quartile, to_quartile) with customers and
    their revenue in each year.
    """
    def quartiles(year: int, q: str, rev: str) -> DataFrame:
        per = (
            fact.where(F.col("customer_key").isNotNull() & (F.year("order_date") == year))
            .groupBy("customer_key")
            .agg(M.total("sales_amount").alias(rev))
        )
        return ntile(per, 4, rev, tie_breaker=["customer_key"], name=q)

    a = quartiles(year_a, "_qa", "_ra")
    b = quartiles(year_b, "_qb", "_rb")
    j = a.join(b, "customer_key", "full")
    return j.groupBy(
        F.coalesce(F.col("_qa"), F.lit(0)).cast("long").alias("from_quartile"),
        F.coalesce(F.col("_qb"), F.lit(0)).cast("long").alias("to_quartile"),
    ).agg(
        F.count(F.lit(1)).alias("customers"),
        M.total("_ra").alias("revenue_from_year"),
        M.total("_rb").alias("revenue_to_year"),
    ).orderBy("from_quartile", "to_quartile")


def cohort_revenue_retention(fact: DataFrame) -> DataFrame:
    """Revenue each first-order-month cohort brings in later months, against its first month.

    Lines with a customer and an order date; a customer's cohort is the month
    of their earliest order.  One row per (cohort_month, months_since) with
    lines from the cohort: revenue, active customers, and revenue as a
    percentage of the cohort's first-month revenue (null when that is 0 or
    null).
    """
    per = (
        _dated_customer_lines(fact)
        .groupBy("customer_key", F.trunc("order_date", "month").alias("m"))
        .agg(F.sum("sales_amount").alias("_rev"))
    )
    # at most one row per customer and month, so the window is bounded
    first = F.min("m").over(Window.partitionBy("customer_key"))
    j = per.select(first.alias("cohort_month"), F.months_between("m", first).cast("long").alias("months_since"), "_rev")
    g = j.groupBy("cohort_month", "months_since").agg(
        M.total("_rev").alias("revenue"), F.count(F.lit(1)).alias("active_customers")
    )
    base = F.max(F.when(F.col("months_since") == 0, F.col("revenue"))).over(Window.partitionBy("cohort_month"))
    return g.select(
        "cohort_month", "months_since", "revenue", "active_customers",
        M.percent(F.col("revenue"), base).alias("revenue_retention_pct"),
    )
