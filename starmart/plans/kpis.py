"""Headline KPIs and period comparisons.

Company-wide margin and growth, customer-quartile contribution, category
margin ranking, regional revenue, acquisition cost, lifetime value and the
executive summary row, plus quarter, year-to-date and market-by-year
comparisons.  Aggregations run before windows; windows without a partition
only ever see aggregated periods or categories.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import money as M
from starmart.functions import rules as R
from starmart.functions.text import utrim
from starmart.operators.combine import one_row
from starmart.operators.ordering import ntile, with_positions, POS
from starmart.session import scalar


def _with_copies(dim: DataFrame, key: str, *attrs: str) -> DataFrame:
    """Distinct (key, attrs) rows of a dimension with how often each occurs.

    Joining pre-aggregated facts to this and multiplying sums by ``_copies``
    equals joining every fact row to every matching dimension row.
    """
    return dim.groupBy(key, *attrs).agg(F.count(F.lit(1)).cast("decimal(20,0)").alias("_copies"))


def blended_margin(fact: DataFrame) -> DataFrame:
    """Total profit over total revenue: a ratio of sums, not a mean of line margins."""
    t = fact.agg(M.total("sales_amount").alias("total_revenue"), M.total("profit_amount").alias("total_profit"))
    return t.select("total_revenue", "total_profit",
                    M.percent("total_profit", "total_revenue").alias("blended_margin_pct"))


def _prior_growth(df: DataFrame, order_cols: list[str], partition: list[str] | None = None) -> DataFrame:
    w = Window.orderBy(*[F.col(c).asc_nulls_first() for c in order_cols])
    if partition:
        w = w.partitionBy(*partition)
    return df.withColumn("prior_revenue", F.lag("revenue").over(w))


def yearly_growth(fact: DataFrame) -> DataFrame:
    """Revenue per calendar year with growth over the previous year present."""
    y = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(F.year("order_date").cast("long").alias("sales_year"))
        .agg(M.total("sales_amount").alias("revenue"))
    )
    y = _prior_growth(y, ["sales_year"])
    return y.select(
        "sales_year", "revenue", "prior_revenue",
        M.growth_percent("revenue", "prior_revenue").alias("yoy_growth_pct"),
    ).orderBy("sales_year")


def quarter_over_quarter_growth(fact: DataFrame) -> DataFrame:
    q = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(
            F.year("order_date").cast("long").alias("sales_year"),
            F.quarter("order_date").cast("long").alias("sales_quarter"),
        )
        .agg(M.total("sales_amount").alias("revenue"), M.total("profit_amount").alias("profit"))
    )
    q = _prior_growth(q, ["sales_year", "sales_quarter"])
    return q.select(
        "sales_year", "sales_quarter", "revenue", "profit", "prior_revenue",
        M.growth_percent("revenue", "prior_revenue").alias("qoq_growth_pct"),
    ).orderBy("sales_year", "sales_quarter")


def ytd_running_revenue(fact: DataFrame) -> DataFrame:
    """Year-to-date revenue by month against the same month one year earlier."""
    m = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy(F.trunc("order_date", "month").alias("sales_month"))
        .agg(M.total("sales_amount").alias("revenue"))
    )
    w = Window.partitionBy(F.year("sales_month")).orderBy("sales_month").rowsBetween(Window.unboundedPreceding, 0)
    ytd = m.withColumn("ytd_revenue", F.sum("revenue").over(w).cast(M.TOTAL))
    # the same calendar month's previous row, kept only if it is exactly one year earlier
    same_month = Window.partitionBy(F.month("sales_month")).orderBy("sales_month")
    prev_month = F.lag("sales_month").over(same_month)
    out = ytd.withColumn(
        "prior_ytd_revenue",
        F.when(prev_month == F.add_months("sales_month", -12), F.lag("ytd_revenue").over(same_month)),
    )
    return out.select(
        "sales_month", "revenue", "ytd_revenue", "prior_ytd_revenue",
        M.growth_percent("ytd_revenue", "prior_ytd_revenue").alias("ytd_growth_pct"),
    ).orderBy("sales_month")


def market_year_growth(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Revenue per market and year, growth over the market's previous year and running total."""
    per_loc = (
        fact.where(F.col("order_date").isNotNull())
        .groupBy("location_key", F.year("order_date").cast("long").alias("sales_year"))
        .agg(F.sum("sales_amount").alias("_rev"))
    )
    dims = _with_copies(locations, "location_key", "market")
    y = (
        per_loc.join(dims, "location_key")
        .groupBy("market", "sales_year")
        .agg(F.sum(F.col("_rev") * F.col("_copies")).cast(M.TOTAL).alias("revenue"))
    )
    w = Window.partitionBy("market").orderBy("sales_year")
    y = y.select(
        "*",
        F.lag("revenue").over(w).alias("prior_revenue"),
        F.sum("revenue").over(w.rowsBetween(Window.unboundedPreceding, 0)).cast(M.TOTAL).alias("cumulative_revenue"),
    )
    return y.select(
        "market", "sales_year", "revenue", "prior_revenue",
        M.growth_percent("revenue", "prior_revenue").alias("yoy_growth_pct"),
        "cumulative_revenue",
    )


def customer_entries(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """One entry per distinct (customer_key, customer_name, segment) with its joined revenue."""
    per_key = fact.where(F.col("customer_key").isNotNull()).groupBy("customer_key").agg(
        F.sum("sales_amount").alias("_rev")
    )
    dims = _with_copies(customers, "customer_key", "customer_name", "segment")
    return per_key.join(dims, "customer_key").select(
        "customer_key", "customer_name", "segment",
        (F.col("_rev") * F.col("_copies")).cast(M.TOTAL).alias("revenue"),
    )


def quartile_contribution(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Revenue share and average revenue of each customer revenue quartile."""
    entries = ntile(
        customer_entries(fact, customers), 4, "revenue",
        tie_breaker=["customer_key", "customer_name", "segment"], name="revenue_quartile",
    )
    q = entries.groupBy("revenue_quartile").agg(
        F.count(F.lit(1)).alias("customers"), M.total("revenue").alias("revenue")
    )
    everything = F.sum("revenue").over(Window.partitionBy())
    return q.select(
        "revenue_quartile", "customers", "revenue",
        M.percent(F.col("revenue"), everything).alias("revenue_share_pct"),
        M.round2(M.ratio("revenue", "customers")).alias("avg_customer_revenue"),
    ).orderBy("revenue_quartile")


def _category_totals(fact: DataFrame, products: DataFrame, category=None) -> DataFrame:
    per_product = fact.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.sum("sales_amount").alias("_rev"), F.sum("profit_amount").alias("_profit")
    )
    dims = _with_copies(products, "product_key", "category")
    j = per_product.join(dims, "product_key")
    cat = F.col("category") if category is None else category
    return j.groupBy(cat.alias("category")).agg(
        F.sum(F.col("_rev") * F.col("_copies")).cast(M.TOTAL).alias("revenue"),
        F.sum(F.col("_profit") * F.col("_copies")).cast(M.TOTAL).alias("profit"),
    )


def category_margin_rank(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Categories ranked by overall gross margin, 1 the weakest, with the health flag."""
    c = _category_totals(fact, products).withColumn("_m", M.ratio("profit", "revenue"))
    w = Window.orderBy(F.col("_m").asc_nulls_last())
    return c.select(
        "category", "revenue", "profit",
        M.percent("profit", "revenue").alias("gross_margin_pct"),
        F.rank().over(w).cast("long").alias("margin_rank"),
        R.margin_flag("profit", "revenue").alias("margin_health_flag"),
    ).orderBy("margin_rank")


def regional_revenue(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Revenue, profit, orders and revenue share per (market, region) of the ship-to place."""
    lines = fact.where(F.col("location_key").isNotNull()).groupBy("location_key", "order_id").agg(
        F.sum("sales_amount").alias("_rev"), F.sum("profit_amount").alias("_profit")
    )
    j = lines.join(locations.select("location_key", "market", "region"), "location_key")
    g = j.groupBy("market", "region").agg(
        M.total("_rev").alias("revenue"), M.total("_profit").alias("profit"),
        F.count_distinct("order_id").alias("orders"),
    )
    return g.select(
        "market", "region", "revenue", "profit", "orders",
        M.percent(F.col("revenue"), F.sum("revenue").over(Window.partitionBy())).alias("revenue_share_pct"),
    )


def current_spend(spend: DataFrame) -> DataFrame:
    """The current row per (spend_month, market, channel): latest report, then largest id.

    Markets compare trimmed and ignoring case and come out in upper case.
    """
    cell = [F.col("spend_month"), F.upper(utrim("market")).alias("market"), F.col("channel")]
    latest = F.struct("reported_at", "spend_id")
    return spend.groupBy(*cell).agg(
        F.max_by(F.struct("amount", "reported_at"), latest).alias("_cur"),
        (F.count(F.lit(1)) - 1).alias("restatements"),
    ).select("spend_month", "market", "channel", "_cur.amount", "_cur.reported_at", "restatements")


def customer_acquisition_cost(spend: DataFrame, customers: DataFrame) -> DataFrame:
    """Monthly spend over the customers whose first order fell in that month."""
    monthly = current_spend(spend).groupBy("spend_month").agg(M.total("amount").alias("spend"))
    new = (
        customers.where(F.col("first_order_date").isNotNull())
        .groupBy(F.trunc("first_order_date", "month").alias("spend_month"))
        .agg(F.count_distinct("customer_key").alias("new_customers"))
    )
    j = monthly.join(new, "spend_month", "left").fillna(0, ["new_customers"])
    return j.select(
        "spend_month", "spend", F.col("new_customers").cast("long"),
        M.round2(M.ratio("spend", "new_customers")).alias("cac"),
    ).orderBy("spend_month")


def first_lines(fact: DataFrame) -> DataFrame:
    """Each customer's first line: earliest order date, then smallest line key."""
    return (
        fact.where(F.col("customer_key").isNotNull() & F.col("order_date").isNotNull())
        .groupBy("customer_key")
        .agg(F.min_by(F.struct("order_date", "location_key"), F.struct("order_date", "order_line_key")).alias("_f"))
        .select("customer_key", "_f.order_date", "_f.location_key")
    )


def acquisition_cost_by_market(spend: DataFrame, fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Monthly acquisition cost per market from current spend and first-order markets."""
    cells = current_spend(spend).groupBy("spend_month", "market").agg(M.total("amount").alias("spend"))
    markets = locations.groupBy("location_key").agg(F.min("market").alias("market"))
    firsts = first_lines(fact).join(markets, "location_key")
    new = firsts.groupBy(
        F.trunc("order_date", "month").alias("spend_month"), F.upper(utrim("market")).alias("market")
    ).agg(F.count(F.lit(1)).alias("new_customers"))
    j = cells.join(new, ["spend_month", "market"], "left").fillna(0, ["new_customers"])
    return j.select(
        "spend_month", "market", "spend", F.col("new_customers").cast("long"),
        M.round2(M.ratio("spend", "new_customers")).alias("cac"),
    )


def customer_lifetime_value(fact: DataFrame, customers: DataFrame, as_of) -> DataFrame:
    """Lifetime value per segment: average order value x purchase frequency x lifespan.

    ``as_of`` is the measurement date (the calendar's last day).  The three
    factors are exact decimal ratios; the value is their exact product.
    """
    as_of = F.lit(as_of).cast("date")
    per_key = (
        fact.where(F.col("order_date").isNotNull() & (F.col("order_date") <= as_of) & F.col("customer_key").isNotNull())
        .groupBy("customer_key")
        .agg(
            F.sum("sales_amount").alias("_rev"),
            F.count_distinct("order_id").alias("_orders"),
            F.min("order_date").alias("_first"),
            F.max("order_date").alias("_last"),
        )
    )
    dims = _with_copies(customers, "customer_key", "segment")
    j = per_key.join(dims, "customer_key").select(
        "segment", "customer_key",
        (F.col("_rev") * F.col("_copies")).alias("_rev"),
        "_orders",
        (F.datediff(as_of, "_first") + 1).alias("_exposure"),
        (F.datediff("_last", "_first") + 1).alias("_span"),
    )
    g = j.groupBy("segment").agg(
        F.count(F.lit(1)).alias("customers"),
        F.sum("_rev").alias("_rev"),
        F.sum("_orders").alias("_orders"),
        F.sum("_exposure").alias("_exposure"),
        F.sum("_span").alias("_span"),
    )
    aov = M.ratio("_rev", "_orders")
    freq = M.ratio("_orders", "_exposure")
    life = M.ratio("_span", "customers")
    # aov * freq * life == revenue * span / (exposure * customers) when there are orders; in cents, and divided only once
    cents = (F.col("_rev") * 100).cast("decimal(23,0)") * F.col("_span").cast("decimal(15,0)")
    shares = F.col("_exposure").cast("decimal(19,0)") * F.col("customers").cast("decimal(19,0)")
    ltv = F.when(F.col("_orders") != 0, M.rounded_quotient(cents, shares)) * F.lit(Decimal("0.01"))
    return g.select(
        "segment", "customers",
        M.round2(aov).alias("avg_order_value"),
        F.round(freq, 6).cast("decimal(38,6)").alias("purchase_frequency"),
        M.round2(life).alias("lifespan_days"),
        ltv.cast("decimal(38,2)").alias("ltv"),
    )


def executive_kpis(fact: DataFrame, customers: DataFrame, products: DataFrame,
                   year_a: int = 2024, year_b: int = 2025) -> DataFrame:
    """One row of headline figures: growth between two years, blended margin,
    top-quartile customer share and the weakest-margin category."""
    totals = fact.agg(
        M.total(F.when(F.year("order_date") == year_a, F.col("sales_amount"))).alias("revenue_a"),
        M.total(F.when(F.year("order_date") == year_b, F.col("sales_amount"))).alias("revenue_b"),
        F.sum("sales_amount").alias("_rev"),
        F.sum("profit_amount").alias("_profit"),
    )

    entries = customer_entries(fact, customers)
    positioned = with_positions(
        entries,
        [F.col("revenue").desc_nulls_last(), F.col("customer_key").asc_nulls_first(),
         F.col("customer_name").asc_nulls_first(), F.col("segment").asc_nulls_first()],
        with_group_size=True,
    )
    top = positioned.agg(
        F.max("_n").alias("customers_ranked"),
        F.sum(F.when(F.col(POS) <= F.ceil(F.col("_n") / 4), F.col("revenue"))).alias("_top_rev"),
        F.count_if(F.col(POS) <= F.ceil(F.col("_n") / 4)).alias("top_quartile_customers"),
        F.sum("revenue").alias("_all_rev"),
    )

    cats = _category_totals(fact, products).where(F.col("revenue") != 0)
    weakest = cats.agg(
        F.min_by(F.struct("category", "profit", "revenue"),
                 F.struct(M.ratio("profit", "revenue").alias("m"), F.col("category"))).alias("_w")
    )

    row = one_row(totals, top, weakest)
    return row.select(
        "revenue_a", "revenue_b",
        M.growth_percent("revenue_b", "revenue_a").alias("yoy_growth_pct"),
        M.percent("_profit", "_rev").alias("blended_margin_pct"),
        F.coalesce(F.col("customers_ranked"), F.lit(0)).cast("long").alias("customers_ranked"),
        F.coalesce(F.col("top_quartile_customers"), F.lit(0)).cast("long").alias("top_quartile_customers"),
        M.percent("_top_rev", "_all_rev").alias("top_quartile_revenue_share_pct"),
        F.col("_w.category").alias("weakest_category"),
        M.percent("_w.profit", "_w.revenue").alias("weakest_category_margin_pct"),
    )


def calendar_end(dates: DataFrame):
    """The calendar's last day, used as the as-of date of customer measures."""
    return scalar(dates.agg(F.max("date_key")))
