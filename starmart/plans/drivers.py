"""What lies behind the headline figures: when acquisition spend is earned back, and what moves the company's margin."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import money as M
from starmart.functions.text import utrim
from starmart.plans.kpis import _with_copies, current_spend


def _nothing() -> Column:
    return F.lit(0).cast(M.TOTAL)


def _won_customers(lines: DataFrame, locations: DataFrame) -> DataFrame:
    """Each customer's first month and the market of its first line: earliest date, smallest line key, known market first."""
    first = lines.groupBy("customer_key", "location_key").agg(F.min(F.struct("order_date", "order_line_key")).alias("line"))
    markets = locations.groupBy("location_key").agg(F.min(F.upper(utrim("market"))).alias("market"))
    return (first.join(markets, "location_key", "left").groupBy("customer_key")
            .agg(F.min(F.struct("line.order_date", "line.order_line_key", F.col("market").isNull().alias("unknown"), "market")).alias("x"))
            .select("customer_key", F.trunc("x.order_date", "month").alias("spend_month"), "x.market"))


def acquisition_payback(spend: DataFrame, fact: DataFrame, locations: DataFrame, dates: DataFrame) -> DataFrame:
    """Per month and market of current spend: the customers won there, their profit to date, and the months until it covers the spend.

    A customer belongs to the market that its very first line was shipped to, and all its later profit counts for that market and month.
    Month 0 is the month of the spend itself.  The months are null while the spend isn't covered,
    and where there is no spend figure or nobody was won.  Lines outside the calendar don't count.
    """
    lines = fact.where(F.col("customer_key").isNotNull()).join(dates.select(F.col("date_key").alias("order_date")).distinct(), "order_date", "left_semi")
    monthly = lines.groupBy("customer_key", F.trunc("order_date", "month").alias("month")).agg(F.sum("profit_amount").alias("profit"))
    cohorts = monthly.join(_won_customers(lines, locations), "customer_key").groupBy("spend_month", "market", "month").agg(
        F.coalesce(M.total("profit"), _nothing()).alias("profit"),
        F.count_if(F.col("month") == F.col("spend_month")).alias("new"))  # everyone has a line in the first month
    cells = current_spend(spend).groupBy("spend_month", "market").agg(M.total("amount").alias("spend"))
    so_far = Window.partitionBy("spend_month", "market").orderBy("month")
    months = F.months_between("month", "spend_month").cast("long")
    return (
        cells.join(cohorts, ["spend_month", "market"], "left").withColumn("earned", F.sum("profit").over(so_far))
        .groupBy("spend_month", "market", "spend").agg(
            F.coalesce(F.sum("new"), F.lit(0)).cast("long").alias("new_customers"),
            F.coalesce(M.total("profit"), _nothing()).alias("profit_to_date"),
            F.min(F.when(F.col("earned") >= F.col("spend"), months)).alias("payback_months"))
    )


def _share(part: Column, whole: Column) -> Column:
    return F.when(whole != 0, part / whole)


def margin_change_drivers(fact: DataFrame, products: DataFrame, dates: DataFrame) -> DataFrame:
    """The yearly change in company margin, in percentage points, by sub-category: its own margin's change and its change in weight.

    ``rate_effect`` is what the sub-category's own margin did at its present share of revenue, and ``mix_effect`` what its
    change of share did, measured against last year's company margin.  The ``total_effect`` of all sub-categories
    add up to the company's change.  One that has sales in only one of the two years counts with zeros in the
    other.  Years without a year before have no rows; a year without revenue in total has nulls.
    """
    per_day = fact.groupBy("product_key", "order_date").agg(F.sum("sales_amount").alias("r"), F.sum("profit_amount").alias("p"))
    days = dates.select(F.col("date_key").alias("order_date"), "year_number")
    per_year = per_day.join(days, "order_date").groupBy("product_key", "year_number").agg(F.sum("r").alias("r"), F.sum("p").alias("p"))
    kinds = products.select("product_key", *[F.lower(utrim(c)).alias(c) for c in ("category", "sub_category")])
    sums = per_year.join(_with_copies(kinds, "product_key", "category", "sub_category"), "product_key")
    groups = ["category", "sub_category"]
    amount = lambda c: F.coalesce(M.total(F.col(c) * F.col("_copies")), _nothing())
    yearly = sums.groupBy("year_number", *groups).agg(amount("r").alias("r"), amount("p").alias("p"))

    def with_year_before(rows: DataFrame, keys: list[str]) -> DataFrame:
        """r and p of each year beside r0 and p0 of the year before; ``years`` says which of the two have rows."""
        now = rows.select("year_number", *keys, "r", "p", _nothing().alias("r0"), _nothing().alias("p0"), F.lit(1).alias("years"))
        before = rows.select((F.col("year_number") + 1).alias("year_number"), *keys, _nothing().alias("r"), _nothing().alias("p"),
                             F.col("r").alias("r0"), F.col("p").alias("p0"), F.lit(2).alias("years"))
        return now.unionByName(before).groupBy("year_number", *keys).agg(
            *[F.sum(c).cast("double").alias(c) for c in ("r", "p", "r0", "p0")], F.sum("years").alias("years"))

    totals = with_year_before(yearly.groupBy("year_number").agg(M.total("r").alias("r"), M.total("p").alias("p")), [])
    totals = totals.where("years = 3").select("year_number", *[F.col(c).alias(f"{c}_all") for c in ("r", "p", "r0", "p0")])
    r, p, r0, p0, r_all, r0_all = (F.col(c) for c in ("r", "p", "r0", "p0", "r_all", "r0_all"))
    margin = _share(F.col("p0_all"), r0_all)
    total = _share(p - margin * r, r_all) - _share(p0 - margin * r0, r0_all)
    rate = F.when((r == 0) | (r0 == 0), F.lit(0.0)).otherwise(_share(r, r_all) * (_share(p, r) - _share(p0, r0)))
    rate = F.when(total.isNotNull(), rate)
    return with_year_before(yearly, groups).join(totals, "year_number").select(
        "year_number", *groups, (100 * rate).alias("rate_effect"), (100 * (total - rate)).alias("mix_effect"), (100 * total).alias("total_effect"))
