"""Product, calendar, shipping and geography analyses.

Facts are aggregated per product, date or location before meeting a
dimension.  The calendar dimension is broadcast explicitly: it holds one row
per day, so its size is bounded by the calendar's span, not by the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import money as M
from starmart.functions import rules as R
from starmart.functions.text import CATEGORIES, SHIP_MODES, canonical, utrim
from starmart.operators.ordering import rank, running_total
from starmart.session import scalar

GEO_LEVELS = ("market", "country", "region", "state", "city")


def _per_product(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        F.sum("sales_amount").alias("_rev"), F.sum("profit_amount").alias("_profit")
    )


def subcategory_margin(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Gross margin and health per canonical category and trimmed sub-category."""
    dims = products.groupBy(
        "product_key",
        canonical("category", CATEGORIES).alias("category"),
        utrim("sub_category").alias("sub_category"),
    ).agg(F.count(F.lit(1)).cast("decimal(20,0)").alias("_copies"))
    j = _per_product(fact).join(dims, "product_key")
    g = j.groupBy("category", "sub_category").agg(
        F.sum(F.col("_rev") * F.col("_copies")).cast(M.TOTAL).alias("revenue"),
        F.sum(F.col("_profit") * F.col("_copies")).cast(M.TOTAL).alias("profit"),
    )
    return g.select(
        "category", "sub_category", "revenue", "profit",
        M.percent("profit", "revenue").alias("gross_margin_pct"),
        R.margin_flag("profit", "revenue").alias("margin_health_flag"),
    )


def product_attributes(products: DataFrame) -> DataFrame:
    """One row per product key; a repeated key keeps its highest-priced row."""
    return products.groupBy("product_key").agg(
        F.max_by(F.struct("category", "product_name"), F.struct("standard_price", "product_name")).alias("_a")
    ).select("product_key", "_a.category", "_a.product_name")


def top_products_per_category(fact: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """The k highest-revenue products of each category, ties kept (RANK <= k).

    Ranking is the distributed RANK operator, so a category holding most of
    the products is still spread over many tasks.
    """
    revenue = fact.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        M.total("sales_amount").alias("revenue")
    ).where(F.col("revenue").isNotNull())
    attrs = product_attributes(products).withColumn("category", canonical("category", CATEGORIES))
    j = revenue.join(attrs, "product_key")
    ranked = rank(j, "revenue", group=["category"], tie_breaker=["product_key"], name="revenue_rank")
    return ranked.where(F.col("revenue_rank") <= k).select(
        "category", F.col("revenue_rank").cast("long"), "product_key", "product_name", "revenue"
    )


def product_abc_classes(fact: DataFrame, a_share: str = "0.80", b_share: str = "0.95") -> DataFrame:
    """Pareto classes by cumulative share of total positive revenue.

    A product is 'A' if it starts inside the first 80% of revenue, 'B' if it
    starts below 95%, else 'C'; products without positive revenue are 'C'
    and sort after all others.  One distributed running total over all
    products (non-positive ones add nothing) gives both each product's
    cumulative revenue and, on the last row, the total.
    """
    from decimal import Decimal

    revenue = fact.where(F.col("product_key").isNotNull()).groupBy("product_key").agg(
        M.total("sales_amount").alias("revenue")
    )
    positive = F.coalesce(F.col("revenue") > 0, F.lit(False))
    ranked = running_total(
        revenue.withColumn("_pos", positive).withColumn("_v", F.when(positive, F.col("revenue")).otherwise(F.lit(0))),
        "_v",
        [F.col("_pos").desc(), F.col("revenue").desc(), F.col("product_key").asc()],
        name="_cum",
    )
    # the last running value is the total; ``ranked`` is checkpointed, so this reads it once more
    j = ranked.withColumn("_total", F.lit(scalar(ranked.agg(F.max("_cum")))).cast(M.TOTAL))
    start = F.col("_cum") - F.col("_v")
    cls = (
        F.when(~F.col("_pos"), "C")
        .when(start < F.col("_total") * F.lit(Decimal(a_share)), "A")
        .when(start < F.col("_total") * F.lit(Decimal(b_share)), "B")
        .otherwise("C")
    )
    return j.select(
        "product_key", "revenue",
        F.when(F.col("_pos"), M.percent("_cum", "_total")).alias("cumulative_share_pct"),
        cls.alias("abc_class"),
    )


def price_realization(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Realized unit price per product and list price, and its share of the list price."""
    per = (
        fact.where((F.col("quantity") > 0) & F.col("sales_amount").isNotNull())
        .groupBy("product_key")
        .agg(F.sum("quantity").alias("_units"), F.sum("sales_amount").alias("_rev"))
    )
    dims = products.groupBy("product_key", "standard_price").agg(
        F.count(F.lit(1)).cast("decimal(20,0)").alias("_copies")
    )
    j = per.join(dims, "product_key").select(
        "product_key", "standard_price",
        (F.col("_units") * F.col("_copies")).cast("long").alias("units"),
        (F.col("_rev") * F.col("_copies")).cast(M.TOTAL).alias("revenue"),
    )
    units_at_list = F.col("units").cast("decimal(20,0)") * F.col("standard_price")
    return j.select(
        "product_key", "standard_price", "units", "revenue",
        M.round2(M.ratio("revenue", "units")).alias("realized_unit_price"),
        M.percent(F.col("revenue"), units_at_list).alias("realization_pct"),
    )


def discount_band_margin(fact: DataFrame) -> DataFrame:
    g = fact.groupBy("discount_pct").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        M.total("sales_amount").alias("revenue"),
        M.total("profit_amount").alias("profit"),
        F.count_if(F.col("profit_amount") < 0).alias("loss_lines"),
    )
    return g.select(
        "discount_pct", "lines", "units", "revenue", "profit",
        M.percent("profit", "revenue").alias("gross_margin_pct"), "loss_lines",
    ).orderBy(F.col("discount_pct").asc_nulls_first())


def ship_lead_time(fact: DataFrame) -> DataFrame:
    """Order-to-ship days per canonical ship mode."""
    mode = canonical("ship_mode", SHIP_MODES, fallback_lower=True)
    lead = F.datediff("ship_date", "order_date")
    g = fact.where(F.col("order_date").isNotNull()).groupBy(mode.alias("ship_mode")).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count("ship_date").alias("shipped_lines"),
        F.sum(lead).alias("_lead"),
        F.min(lead).cast("long").alias("min_lead_days"),
        F.max(lead).cast("long").alias("max_lead_days"),
        F.count_if(F.col("ship_date") < F.col("order_date")).alias("early_lines"),
        F.count_if(F.col("ship_date").isNull()).alias("unshipped_lines"),
    )
    return g.select(
        "ship_mode", "lines", "shipped_lines",
        M.round2(M.ratio("_lead", "shipped_lines")).alias("avg_lead_days"),
        "min_lead_days", "max_lead_days", "early_lines", "unshipped_lines",
    )


def shipping_promise_breaches(fact: DataFrame, ship_modes: DataFrame) -> DataFrame:
    """Per ship mode and order month, the lines shipped later than the mode promises, and by how many days on average.

    Modes compare trimmed and ignoring case; a mode listed twice has its smaller promise.  Lines are counted by lead
    time before they meet the promises, so only a few rows are shuffled.
    """
    mode = F.lower(utrim("ship_mode")).alias("ship_mode")
    promises = ship_modes.groupBy(mode).agg(F.min("promised_days").alias("promised_days")).where("promised_days IS NOT NULL")
    leads = fact.where("order_date IS NOT NULL AND ship_date IS NOT NULL").groupBy(
        mode, F.trunc("order_date", "month").alias("order_month"), F.datediff("ship_date", "order_date").alias("_lead")
    ).agg(F.count("*").alias("_lines"))
    over = F.col("_lead") - F.col("promised_days")
    g = leads.join(promises, "ship_mode").groupBy("ship_mode", "order_month", "promised_days").agg(
        F.sum("_lines").alias("shipped_lines"),
        F.sum(F.when(over > 0, F.col("_lines")).otherwise(0)).alias("late_lines"),
        F.sum(F.when(over > 0, over * F.col("_lines"))).alias("_days_late"),
    )
    return g.select("ship_mode", "order_month", "promised_days", "shipped_lines", "late_lines",
                    M.percent("late_lines", "shipped_lines").alias("late_pct"),
                    M.round2(M.ratio("_days_late", "late_lines")).alias("avg_days_late"))


def _daily(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("order_date").isNotNull()).groupBy("order_date").agg(
        F.sum("sales_amount").alias("_rev"), F.sum("profit_amount").alias("_profit"), F.count(F.lit(1)).alias("_lines")
    )


def fiscal_quarter_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue, profit and orders per fiscal year and quarter through the calendar.

    Lines are first summed per day and order, so the distinct counts never see raw lines.
    """
    cal = F.broadcast(dates.select(F.col("date_key").alias("order_date"), "fiscal_year", "quarter_number"))
    per = fact.where(F.col("order_date").isNotNull()).groupBy("order_date", "order_id").agg(
        F.sum("sales_amount").alias("_rev"), F.sum("profit_amount").alias("_profit")
    )
    g = per.join(cal, "order_date").groupBy("fiscal_year", "quarter_number").agg(
        M.total("_rev").alias("revenue"),
        M.total("_profit").alias("profit"),
        F.count_distinct("order_id").alias("orders"),
        F.count_distinct("order_date").alias("days_with_sales"),
    )
    starts = dates.groupBy("fiscal_year", "quarter_number").agg(F.min("date_key").alias("_start"))
    g = g.join(starts, ["fiscal_year", "quarter_number"])
    w = Window.partitionBy("fiscal_year").orderBy("_start").rowsBetween(Window.unboundedPreceding, 0)
    return g.select(
        "fiscal_year", "quarter_number", "revenue", "profit", "orders", "days_with_sales",
        F.sum("revenue").over(w).cast(M.TOTAL).alias("running_fiscal_revenue"),
    ).orderBy("fiscal_year", "_start")


def weekday_revenue(fact: DataFrame, dates: DataFrame) -> DataFrame:
    """Revenue and average daily revenue per day of the week."""
    cal = dates.select(F.col("date_key").alias("order_date"), "day_name", "is_weekend")
    j = _daily(fact).join(F.broadcast(cal), "order_date")
    g = j.groupBy("day_name").agg(
        F.max("is_weekend").alias("is_weekend"), M.total("_rev").alias("revenue"), F.sum("_lines").alias("lines")
    )
    days = dates.groupBy("day_name").agg(F.count(F.lit(1)).alias("calendar_days"))
    g = g.join(days, "day_name")
    return g.select(
        "day_name", "is_weekend", "revenue", "calendar_days",
        M.round2(M.ratio("revenue", "calendar_days")).alias("avg_daily_revenue"),
        F.col("lines").cast("long"),
    )


def daily_revenue_anomalies(fact: DataFrame, dates: DataFrame, days: int = 28, z: float = 3.0) -> DataFrame:
    """Days whose revenue departs more than ``z`` deviations from the trailing ``days`` days.

    The window runs over the calendar (one row per day), ordered by day number
    with a range frame, so a gap in the calendar never stretches the frame.
    """
    daily = dates.select("date_key").join(
        _daily(fact).select(F.col("order_date").alias("date_key"), "_rev"), "date_key", "left"
    ).select("date_key", F.coalesce(F.col("_rev"), F.lit(0)).cast(M.TOTAL).alias("revenue"))
    w = Window.orderBy(F.datediff("date_key", F.lit("1970-01-01").cast("date"))).rangeBetween(-days, -1)
    rev = F.col("revenue").cast("double")
    t = daily.select(
        "date_key", "revenue",
        F.count(F.lit(1)).over(w).alias("_n"),
        F.avg(rev).over(w).alias("_mean"),
        F.stddev_pop(rev).over(w).alias("_std"),
    )
    full = F.col("_n") == days
    mean = F.when(full, F.col("_mean"))
    std = F.when(full, F.col("_std"))
    zs = F.when(std.isNotNull() & (std != 0), (rev - mean) / std)
    return t.select(
        "date_key", "revenue", mean.alias("trailing_mean"), std.alias("trailing_std"), zs.alias("z_score"),
        F.coalesce(F.abs(zs) > z, F.lit(False)).alias("anomaly"),
    ).orderBy("date_key")


def geography_drilldown(fact: DataFrame, locations: DataFrame) -> DataFrame:
    """Revenue and orders at every prefix of market > country > region > state > city.

    Revenue rolls up from one total per location.  Each order brings the places that it was
    shipped to, and counts once at each prefix of these, so no order is shuffled more than
    once.  ``_gid`` tells a subtotal's null from a stored null.
    """
    places = locations.select("location_key", *GEO_LEVELS)
    lines = fact.where(F.col("location_key").isNotNull())
    totals = lines.groupBy("location_key").agg(F.sum("sales_amount").alias("_rev")).join(places, "location_key")
    revenue = totals.rollup(*GEO_LEVELS).agg(F.grouping_id().cast("long").alias("_gid"), M.total("_rev").alias("revenue"))

    def prefixes(place) -> F.Column:
        n = len(GEO_LEVELS)
        return F.array(*[
            F.struct(F.lit(2 ** (n - k) - 1).cast("long").alias("_gid"),
                     *[(place[c] if i < k else F.lit(None).cast("string")).alias(c) for i, c in enumerate(GEO_LEVELS)])
            for k in range(n + 1)])

    shipped = lines.where(F.col("order_id").isNotNull()).select("location_key", "order_id").distinct().join(places, "location_key")
    per_order = shipped.groupBy("order_id").agg(F.collect_set(F.struct(*GEO_LEVELS)).alias("_places"))
    reached = per_order.select(F.explode(F.array_distinct(F.flatten(F.transform("_places", prefixes)))).alias("_p")).select("_p.*")
    orders = reached.groupBy("_gid", *GEO_LEVELS).agg(F.count(F.lit(1)).alias("orders"))
    g = revenue.unionByName(orders, allowMissingColumns=True).groupBy("_gid", *GEO_LEVELS).agg(
        F.max("revenue").alias("revenue"), F.coalesce(F.max("orders"), F.lit(0)).cast("long").alias("orders"))
    level = F.col("_gid")
    name = F.when(level == 0, "city").when(level == 1, "state").when(level == 3, "region") \
        .when(level == 7, "country").when(level == 15, "market").otherwise("total")
    return g.select(name.alias("geo_level"), *GEO_LEVELS, "revenue", "orders")


def discount_elasticity(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Least-squares fit of units sold against discount per trimmed sub-category.

    Each product contributes additive sufficient statistics (count, sums of
    x, y, xy, x^2, y^2 and the ranges of x and y), combined map-side and
    scaled by how often the product key occurs in the dimension, so the fit
    never needs the raw lines in one place.  A constant x (or y) is detected
    exactly from its range, not from a floating-point variance.
    """
    x = F.col("discount_pct").cast("double")
    y = F.col("quantity").cast("double")
    per = (
        fact.where(F.col("quantity").isNotNull() & F.col("discount_pct").isNotNull())
        .groupBy("product_key")
        .agg(
            F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(y).alias("sy"), F.sum(x * y).alias("sxy"),
            F.sum(x * x).alias("sxx"), F.sum(y * y).alias("syy"),
            F.min("discount_pct").alias("x_lo"), F.max("discount_pct").alias("x_hi"),
            F.min("quantity").alias("y_lo"), F.max("quantity").alias("y_hi"),
        )
    )
    dims = products.groupBy("product_key", utrim("sub_category").alias("sub_category")).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    j = per.join(dims, "product_key")
    m = F.col("_copies")
    g = j.groupBy("sub_category").agg(
        F.sum(F.col("n") * m).alias("n"), F.sum(F.col("sx") * m).alias("sx"), F.sum(F.col("sy") * m).alias("sy"),
        F.sum(F.col("sxy") * m).alias("sxy"), F.sum(F.col("sxx") * m).alias("sxx"), F.sum(F.col("syy") * m).alias("syy"),
        F.min("x_lo").alias("x_lo"), F.max("x_hi").alias("x_hi"), F.min("y_lo").alias("y_lo"), F.max("y_hi").alias("y_hi"),
    )
    n = F.col("n").cast("double")
    cxy = n * F.col("sxy") - F.col("sx") * F.col("sy")
    cxx = n * F.col("sxx") - F.col("sx") * F.col("sx")
    cyy = n * F.col("syy") - F.col("sy") * F.col("sy")
    fit = (F.col("n") >= 2) & (F.col("x_lo") != F.col("x_hi"))
    slope = F.when(fit, cxy / cxx)
    return g.select(
        "sub_category", F.col("n").cast("long").alias("n"),
        slope.alias("slope"),
        F.when(fit, (F.col("sy") - slope * F.col("sx")) / n).alias("intercept"),
        F.when(fit & (F.col("y_lo") != F.col("y_hi")), cxy * cxy / (cxx * cyy)).alias("r_squared"),
    )


def return_rates(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Returns per month and category: lines and revenue with negative sales against all sales.

    Facts with an order date join every product row with the same key
    (inner); categories are canonical.  ``returned_amount`` is the absolute
    value of negative sales and ``gross_sales`` the sum of positive sales.
    """
    sales = F.col("sales_amount")
    per = (
        fact.where(F.col("order_date").isNotNull() & F.col("product_key").isNotNull())
        .groupBy("product_key", F.trunc("order_date", "month").alias("sales_month"))
        .agg(
            F.count(F.lit(1)).alias("_lines"),
            F.count_if(sales < 0).alias("_returns"),
            F.sum(F.when(sales > 0, sales)).alias("_gross"),
            F.sum(F.when(sales < 0, -sales)).alias("_returned"),
        )
    )
    dims = products.groupBy("product_key", canonical("category", CATEGORIES).alias("category")).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    m = F.col("_copies")
    g = per.join(dims, "product_key").groupBy("sales_month", "category").agg(
        F.sum(F.col("_lines") * m).cast("long").alias("lines"),
        F.sum(F.col("_returns") * m).cast("long").alias("return_lines"),
        F.coalesce(F.sum(F.col("_gross") * m), F.lit(0)).cast(M.TOTAL).alias("gross_sales"),
        F.coalesce(F.sum(F.col("_returned") * m), F.lit(0)).cast(M.TOTAL).alias("returned_amount"),
    )
    return g.select(
        "sales_month", "category", "lines", "return_lines",
        M.percent(F.col("return_lines"), F.col("lines")).alias("return_line_pct"),
        "gross_sales", "returned_amount",
        M.percent("returned_amount", "gross_sales").alias("returned_amount_pct"),
    )
