"""Data-quality checks over the star and the gate that runs them.

Each check returns a small DataFrame.  Checks that relate the fact to a
dimension first count fact rows per key (combined map-side, so a hot key
costs nothing extra) and only then meet the dimension's distinct keys, so
the shuffle carries one row per key rather than one per fact line.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.functions import money as M
from starmart.functions.text import is_blank, is_padded
from starmart.operators.combine import union_all
from starmart.schema import RELATIONSHIPS
from starmart.sources.tables import Star

ORPHAN_CHECKS = {
    "customer_key": "orphan_customer_key",
    "product_key": "orphan_product_key",
    "location_key": "orphan_location_key",
    "order_date": "order_date_outside_dim_date",
}
DUPLICATE_KEYS = (
    ("fact_sales", "order_line_key"),
    ("dim_customers", "customer_key"),
    ("dim_products", "product_key"),
)
NULL_AUDIT_COLUMNS = ("order_date", "sales_amount", "profit_amount", "customer_key", "product_key")


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Rows per table, repeated rows counted each time."""
    return union_all(
        [df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("table_name"), "row_count")
         for name, df in tables.items()]
    )


def orphan_count(fact: DataFrame, fact_col: str, dim: DataFrame, dim_col: str) -> DataFrame:
    """Fact rows whose key is null or matches no dimension key, as one row."""
    per_key = fact.groupBy(F.col(fact_col).alias("_k")).agg(F.count(F.lit(1)).alias("_n"))
    parents = dim.select(F.col(dim_col).alias("_k")).where(F.col("_k").isNotNull()).distinct()
    orphans = per_key.join(parents, "_k", "left_anti")
    return orphans.agg(F.coalesce(F.sum("_n"), F.lit(0)).cast("long").alias("violation_count"))


def orphan_keys(star: Star) -> DataFrame:
    """Always four rows: orphan customer, product and location keys, and dates outside the calendar."""
    dims = star.tables()
    frames = []
    for fact_col, check in ORPHAN_CHECKS.items():
        dim_name, dim_col = RELATIONSHIPS[fact_col]
        frames.append(
            orphan_count(star.fact, fact_col, dims[dim_name], dim_col).select(
                F.lit(check).alias("check_name"), "violation_count"
            )
        )
    return union_all(frames)


def duplicate_keys(tables: Mapping[str, DataFrame], keys: Sequence[tuple[str, str]] = DUPLICATE_KEYS) -> DataFrame:
    """One row per key value found in more than one row of its table."""
    frames = []
    for table, key in keys:
        frames.append(
            tables[table]
            .groupBy(F.col(key).alias("order_line_key"))
            .agg(F.count(F.lit(1)).alias("occurrences"))
            .where(F.col("occurrences") > 1)
            .select(F.lit(f"{table}.{key}").alias("key_checked"), "order_line_key", "occurrences")
        )
    return union_all(frames)


def null_audit(fact: DataFrame) -> DataFrame:
    """Nulls in the columns the reports rely on, and negative sales amounts, in one pass."""
    return fact.agg(
        *[F.count_if(F.col(c).isNull()).alias(f"null_{c}" if c != "order_date" else "null_order_dates")
          for c in NULL_AUDIT_COLUMNS],
        F.count_if(F.col("sales_amount") < 0).alias("negative_sales_amount"),
    )


def revenue_reconciliation(fact: DataFrame, monthly: DataFrame | None = None) -> DataFrame:
    """Total fact revenue against the sum of the monthly rollup, both rounded to cents.

    The rollup is the monthly report's own output, so rows the rollup loses
    would show up as a difference.  The two totals meet through a keyed
    pivot of two one-row aggregates rather than a cross join.
    """
    from starmart.plans.reports import monthly_revenue

    monthly = monthly if monthly is not None else monthly_revenue(fact)
    fact_total = fact.agg(F.sum("sales_amount").alias("v")).select(F.lit("fact").alias("k"), "v")
    rollup_total = monthly.agg(F.sum("total_revenue").alias("v")).select(F.lit("rollup").alias("k"), "v")
    both = fact_total.unionByName(rollup_total).groupBy().agg(
        F.max(F.when(F.col("k") == "fact", F.col("v"))).alias("a"),
        F.max(F.when(F.col("k") == "rollup", F.col("v"))).alias("b"),
    )
    a, b = M.round2("a"), M.round2("b")
    return both.select(
        a.alias("total_from_fact"),
        b.alias("total_from_monthly_rollup"),
        (a - b).cast(M.TOTAL).alias("difference"),
    )


def date_coverage(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.min("order_date").alias("earliest_order"),
        F.max("order_date").alias("latest_order"),
        F.count_distinct(F.trunc("order_date", "month")).cast("long").alias("distinct_months_covered"),
    )


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def blank_text_audit(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Null, blank and padded counts for every text column; one scan per table."""
    frames = []
    for table, df in tables.items():
        cols = _string_columns(df)
        if not cols:
            continue
        wide = df.agg(
            *[F.count_if(F.col(c).isNull()).alias(f"{i}_n") for i, c in enumerate(cols)],
            *[F.count_if(is_blank(c)).alias(f"{i}_b") for i, c in enumerate(cols)],
            *[F.count_if(is_padded(c)).alias(f"{i}_p") for i, c in enumerate(cols)],
        )
        rows = F.explode(
            F.array(
                *[F.struct(F.lit(c).alias("column_name"), F.col(f"{i}_n").alias("null_count"),
                           F.col(f"{i}_b").alias("blank_count"), F.col(f"{i}_p").alias("padded_count"))
                  for i, c in enumerate(cols)]
            )
        )
        frames.append(wide.select(F.lit(table).alias("table_name"), rows.alias("r")).select("table_name", "r.*"))
    return union_all(frames)


def conflicting_duplicates(tables: Mapping[str, DataFrame], keys: Sequence[tuple[str, str]] = DUPLICATE_KEYS) -> DataFrame:
    """Repeated keys split into harmless exact copies and conflicting versions.

    Repeated keys are found from the key column alone; only the rows of
    those keys (a semi join, broadcast by adaptive execution when the set is
    small) are compared as whole rows, with nulls equal to nulls.
    """
    frames = []
    for table, key in keys:
        df = tables[table]
        repeated = df.groupBy(key).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
        rows = df.join(repeated.select(key), key, "left_semi")
        versions = rows.groupBy(key).agg(F.count_distinct(F.struct(*df.columns)).alias("versions"))
        frames.append(
            repeated.join(versions, key)
            .select(F.lit(table).alias("table_name"), F.col(key).alias("key_value"),
                    F.col("occurrences").cast("long"), F.col("versions").cast("long"),
                    (F.col("versions") > 1).alias("conflicting"))
        )
    return union_all(frames)


def _as_text(c: str, dtype: T.DataType) -> F.Column:
    col = F.col(c)
    if isinstance(dtype, T.DateType):
        return F.date_format(col, "yyyy-MM-dd")
    if isinstance(dtype, T.TimestampType):
        return F.date_format(F.to_utc_timestamp(col, F.current_timezone()), "yyyy-MM-dd HH:mm:ss.SSSSSS")
    return col.cast("string")


def column_profile(df: DataFrame) -> DataFrame:
    """Rows, nulls, exact distinct values and least and greatest value of every column.

    Each column is profiled by its own narrow aggregation (one column read,
    partial aggregation before the shuffle); the branches run as one job.
    """
    frames = []
    for f in df.schema.fields:
        c = F.col(f.name)
        agg = df.agg(
            F.count(F.lit(1)).alias("total_rows"),
            F.count_if(c.isNull()).alias("nulls"),
            F.count_distinct(c).alias("distinct_values"),
            F.min(c).alias("_min"),
            F.max(c).alias("_max"),
        )
        frames.append(
            agg.select(
                F.lit(f.name).alias("column_name"),
                "total_rows",
                "nulls",
                F.col("distinct_values").cast("long").alias("distinct_values"),
                _as_text("_min", f.dataType).alias("min_value"),
                _as_text("_max", f.dataType).alias("max_value"),
            )
        )
    return union_all(frames)


def ship_before_order(fact: DataFrame) -> DataFrame:
    return fact.where(F.col("ship_date") < F.col("order_date")).select(
        "order_line_key", "order_date", "ship_date",
        F.datediff("order_date", "ship_date").cast("long").alias("days_early"),
    )


def product_cost_drift(fact: DataFrame, products: DataFrame) -> DataFrame:
    """Cost implied by line profit against the product's recorded unit cost."""
    used = fact.where(
        F.col("quantity").isNotNull() & F.col("sales_amount").isNotNull() & F.col("profit_amount").isNotNull()
    )
    per_product = used.groupBy("product_key").agg(
        F.sum(F.col("sales_amount") - F.col("profit_amount")).alias("_cost"),
        F.sum("quantity").alias("_units"),
        F.count(F.lit(1)).alias("lines"),
    )
    implied = F.when(F.col("_units") > 0, M.ratio("_cost", "_units"))
    joined = per_product.join(products.select("product_key", "unit_cost"), "product_key")
    return joined.select(
        "product_key",
        "unit_cost",
        M.round2(implied).alias("implied_unit_cost"),
        M.round2(implied - F.col("unit_cost")).alias("drift"),
        "lines",
    )


# --------------------------------------------------------------------------- the gate

VALIDATION_CHECKS = (
    "orphan_customer_key", "orphan_product_key", "orphan_location_key", "order_date_outside_dim_date",
    "duplicate_order_line_key", "duplicate_customer_key", "duplicate_product_key",
    "null_order_dates", "null_sales_amount", "null_profit_amount", "null_customer_key", "null_product_key",
    "negative_sales_amount", "revenue_reconciliation",
)


class DataQualityError(RuntimeError):
    """Raised by the gate when any check has violations."""


def validate(star: Star) -> DataFrame:
    """Fourteen pass/fail rows, one per check; ``passed`` is true iff the count is 0."""
    tables = star.tables()
    orphans = orphan_keys(star)
    dups = union_all(
        [
            tables[t].groupBy(k).count().where(F.col("count") > 1)
            .agg(F.count(F.lit(1)).alias("violation_count"))
            .select(F.lit(f"duplicate_{k}").alias("check_name"), "violation_count")
            for t, k in DUPLICATE_KEYS
        ]
    )
    audit = null_audit(star.fact)
    audit_rows = audit.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("check_name"), F.col(c).alias("violation_count"))
                            for c in audit.columns])).alias("r")
    ).select("r.*")
    rec = revenue_reconciliation(star.fact).select(
        F.lit("revenue_reconciliation").alias("check_name"),
        F.when(F.coalesce(F.col("difference"), F.lit(0)) != 0, 1).otherwise(0).cast("long").alias("violation_count"),
    )
    checks = union_all([orphans, dups, audit_rows, rec])
    return checks.select("check_name", F.col("violation_count").cast("long"), (F.col("violation_count") == 0).alias("passed"))


def require_passed(results: DataFrame) -> None:
    """Stop the pipeline when any check failed, so reports are not published."""
    failed = [r["check_name"] for r in results.where(~F.col("passed")).select("check_name").collect()]
    if failed:
        raise DataQualityError("data-quality checks failed: " + ", ".join(sorted(failed)))


JOIN_CHECKS = (
    ("dim_customers", "customer_key", "customer_key"),
    ("dim_products", "product_key", "product_key"),
    ("dim_locations", "location_key", "location_key"),
    ("dim_date", "order_date", "date_key"),
)


def report_join_losses(star: Star) -> DataFrame:
    """What an inner join to each dimension does to the fact's rows and revenue.

    ``dropped_*``: fact rows (and their sales) whose key is null or has no
    dimension row, which every inner-join report silently leaves out.
    ``duplicated_*``: extra rows (and sales) created because a key repeats in
    the dimension, which inflate the same reports.  Facts are counted per key
    first, so only one row per key meets the dimension.
    """
    tables = star.tables()
    frames = []
    for dim_name, fact_col, dim_col in JOIN_CHECKS:
        per_key = star.fact.groupBy(F.col(fact_col).alias("_k")).agg(
            F.count(F.lit(1)).alias("_n"), F.sum("sales_amount").alias("_s")
        )
        copies = tables[dim_name].groupBy(F.col(dim_col).alias("_k")).agg(F.count(F.lit(1)).alias("_c")) \
            .where(F.col("_k").isNotNull())
        j = per_key.join(copies, "_k", "left")
        missing = F.col("_c").isNull()
        extra = F.col("_c") - 1
        frames.append(j.agg(
            F.coalesce(F.sum(F.when(missing, F.col("_n"))), F.lit(0)).cast("long").alias("dropped_rows"),
            F.coalesce(M.total(F.when(missing, F.col("_s"))), F.lit(0).cast(M.TOTAL)).alias("dropped_revenue"),
            F.coalesce(F.sum(F.when(~missing, F.col("_n") * extra)), F.lit(0)).cast("long").alias("duplicated_rows"),
            F.coalesce(M.total(F.when(~missing, F.col("_s") * extra)), F.lit(0).cast(M.TOTAL)).alias("inflated_revenue"),
        ).select(F.lit(dim_name).alias("dimension"), "*"))
    return union_all(frames)
