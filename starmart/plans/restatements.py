"""How each month's revenue changed as late and corrected exports came in."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.functions import money as M
from starmart.functions.text import parse_date, parse_money


def utc_month(timestamp: str) -> Column:
    """The first day of a timestamp's month in UTC, whatever the session's time zone."""
    return F.trunc(F.to_utc_timestamp(F.col(timestamp), F.current_timezone()), "month")


def monthly_revenue_restatements(export: DataFrame) -> DataFrame:
    """Revenue and lines of each order month as known at the end of every calendar month, and the change since the month before.

    A line's version stands from the end of the month that exported it to the end of the month
    that exported a later one; both borders count as one change of its order month.  The changes
    are added up per pair of months first, so the running totals handle months only, not lines.
    Rows without a real order date or a proper amount don't count.
    """
    order_date, sales = parse_date("order_date"), parse_money("sales")
    rows = export.where(order_date.isNotNull() & sales.isNotNull()).select(
        "row_id", "exported_at", utc_month("exported_at").alias("known_month"),
        F.trunc(order_date, "month").alias("sales_month"), sales.alias("sales"))
    # of several versions in one month, only the last is seen at its end
    versions = (rows.groupBy("row_id", "known_month").agg(F.max_by(F.struct("sales_month", "sales"), "exported_at").alias("v"))
                .withColumn("until", F.lead("known_month").over(Window.partitionBy("row_id").orderBy("known_month"))))
    change = lambda month, sign: F.struct(F.col(month).alias("known_month"), (F.col("v.sales") * sign).alias("sales"), F.lit(sign).alias("lines"))
    changes = (versions.select("v.sales_month", F.explode(F.array(change("known_month", 1), change("until", -1))).alias("c"))
               .where("c.known_month IS NOT NULL").groupBy("sales_month", "c.known_month")
               .agg(F.sum("c.sales").alias("sales"), F.sum("c.lines").alias("lines")))

    # every later month up to the last export shows each order month, also without a change
    last = F.max("known_month").over(Window.partitionBy())
    months = (changes.groupBy("sales_month", "known_month").count().select("sales_month", "known_month", last.alias("last"))
              .groupBy("sales_month", "last").agg(F.min("known_month").alias("first"))
              .select("sales_month", F.explode(F.expr("sequence(first, last, interval 1 month)")).alias("known_month")))
    so_far = Window.partitionBy("sales_month").orderBy("known_month")
    known = months.join(changes, ["sales_month", "known_month"], "left").select(
        "known_month", "sales_month",
        F.sum(F.coalesce("sales", F.lit(0))).over(so_far).cast(M.TOTAL).alias("revenue"),
        F.sum(F.coalesce("lines", F.lit(0))).over(so_far).cast("long").alias("lines"))
    before = F.when(F.lag("lines").over(so_far) > 0, F.lag("revenue").over(so_far))
    return (known.withColumn("revenue_change", (F.col("revenue") - before).cast(M.TOTAL)).where("lines > 0"))
