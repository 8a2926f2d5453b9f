"""Runnable jobs: each takes a session and the folder holding the tables.

Every job reads its input tables from ``root`` (Parquet, one per table name)
and returns a lazy DataFrame.  Jobs that write take an optional target folder;
without one they write to a fresh folder under the cluster's shared root
(``spark.checkpoint.dir``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.operators import itemsets
from starmart.plans import (
    approx, cleaning, cube, customers, drivers, kpis, models, products, publishing, quality, recommendations, reports, restatements,
    star_append, star_build,
)
from starmart.session import run_folder
from starmart.sources import export, merge, warehouse
from starmart.sources.csv_load import CSV_OPTIONS
from starmart.streaming import export_stream
from starmart.sources.tables import read_star, read_table


def _fact(spark, root):
    return read_table(spark, root, "fact_sales")


# ---------------------------------------------------------------- reports


def monthly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_revenue(_fact(spark, root))


def monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_growth(_fact(spark, root))


def monthly_revenue_neighbors(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_revenue_neighbors(_fact(spark, root))


def monthly_overview(spark: SparkSession, root: str) -> DataFrame:
    return reports.monthly_overview(_fact(spark, root))


def sliced_monthly_growth(spark: SparkSession, root: str) -> DataFrame:
    return reports.sliced_monthly_growth(_fact(spark, root), read_table(spark, root, "dim_products"))


def customer_summary(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return reports.customer_summary(star.fact, star.customers)


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return reports.customer_segments(star.fact, star.customers)


def category_yearly(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return reports.category_yearly(star.fact, star.products)


def category_performance(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return reports.category_performance(star.fact, star.products)


# ---------------------------------------------------------------- data quality


def row_counts(spark: SparkSession, root: str) -> DataFrame:
    return quality.row_counts(read_star(spark, root).tables())


def orphan_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.orphan_keys(read_star(spark, root))


def duplicate_keys(spark: SparkSession, root: str) -> DataFrame:
    return quality.duplicate_keys(read_star(spark, root).tables())


def null_audit(spark: SparkSession, root: str) -> DataFrame:
    return quality.null_audit(_fact(spark, root))


def revenue_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return quality.revenue_reconciliation(_fact(spark, root))


def date_coverage(spark: SparkSession, root: str) -> DataFrame:
    return quality.date_coverage(_fact(spark, root))


def blank_text_audit(spark: SparkSession, root: str) -> DataFrame:
    t = read_star(spark, root).tables()
    return quality.blank_text_audit({k: t[k] for k in ("fact_sales", "dim_customers", "dim_products", "dim_locations")})


def conflicting_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.conflicting_duplicates(read_star(spark, root).tables())


def column_profile(spark: SparkSession, root: str) -> DataFrame:
    return quality.column_profile(_fact(spark, root))


def ship_before_order(spark: SparkSession, root: str) -> DataFrame:
    return quality.ship_before_order(_fact(spark, root))


def product_cost_drift(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return quality.product_cost_drift(star.fact, star.products)


def validate_star(spark: SparkSession, root: str, target: str | None = None, gate: bool = False) -> DataFrame:
    """Run the fourteen checks, write them as a table and return the stored results.

    With ``gate`` the job raises ``DataQualityError`` after writing when any
    check failed, so a pipeline stops before publishing reports.
    """
    results = quality.validate(read_star(spark, root))
    target = target or run_folder(spark, "validate_star")
    results.coalesce(1).write.mode("overwrite").parquet(target)
    stored = spark.read.parquet(target)
    if gate:
        quality.require_passed(stored)
    return stored


# ---------------------------------------------------------------- KPIs and analyses


def _as_of(spark, root):
    return kpis.calendar_end(read_table(spark, root, "dim_date"))


def blended_margin(spark: SparkSession, root: str) -> DataFrame:
    return kpis.blended_margin(_fact(spark, root))


def yearly_growth(spark: SparkSession, root: str) -> DataFrame:
    return kpis.yearly_growth(_fact(spark, root))


def quarter_over_quarter_growth(spark: SparkSession, root: str) -> DataFrame:
    return kpis.quarter_over_quarter_growth(_fact(spark, root))


def ytd_running_revenue(spark: SparkSession, root: str) -> DataFrame:
    return kpis.ytd_running_revenue(_fact(spark, root))


def market_year_growth(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return kpis.market_year_growth(star.fact, star.locations)


def quartile_contribution(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return kpis.quartile_contribution(star.fact, star.customers)


def category_margin_rank(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return kpis.category_margin_rank(star.fact, star.products)


def regional_revenue(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return kpis.regional_revenue(star.fact, star.locations)


def current_marketing_spend(spark: SparkSession, root: str) -> DataFrame:
    return kpis.current_spend(read_table(spark, root, "marketing_spend"))


def customer_acquisition_cost(spark: SparkSession, root: str) -> DataFrame:
    return kpis.customer_acquisition_cost(
        read_table(spark, root, "marketing_spend"), read_table(spark, root, "dim_customers")
    )


def acquisition_cost_by_market(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return kpis.acquisition_cost_by_market(read_table(spark, root, "marketing_spend"), star.fact, star.locations)


def customer_lifetime_value(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return kpis.customer_lifetime_value(star.fact, star.customers, _as_of(spark, root))


def executive_kpis(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return kpis.executive_kpis(star.fact, star.customers, star.products)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_cohort_retention(_fact(spark, root))


def new_vs_returning_revenue(spark: SparkSession, root: str) -> DataFrame:
    return customers.new_vs_returning_revenue(_fact(spark, root))


def rfm_scores(spark: SparkSession, root: str) -> DataFrame:
    return customers.rfm_scores(_fact(spark, root), _as_of(spark, root))


def repeat_purchase_gaps(spark: SparkSession, root: str) -> DataFrame:
    return customers.repeat_purchase_gaps(_fact(spark, root))


def lapsed_customers(spark: SparkSession, root: str) -> DataFrame:
    return customers.lapsed_customers(_fact(spark, root), _as_of(spark, root))


def segment_monthly_mix(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return customers.segment_monthly_mix(star.fact, star.customers)


def basket_statistics(spark: SparkSession, root: str) -> DataFrame:
    return customers.basket_statistics(_fact(spark, root))


def order_value_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return customers.order_value_percentiles(_fact(spark, root))


def subcategory_margin(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return products.subcategory_margin(star.fact, star.products)


def top_products_per_category(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return products.top_products_per_category(star.fact, star.products)


def product_abc_classes(spark: SparkSession, root: str) -> DataFrame:
    return products.product_abc_classes(_fact(spark, root))


def price_realization(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return products.price_realization(star.fact, star.products)


def discount_band_margin(spark: SparkSession, root: str) -> DataFrame:
    return products.discount_band_margin(_fact(spark, root))


def ship_lead_time(spark: SparkSession, root: str) -> DataFrame:
    return products.ship_lead_time(_fact(spark, root))


def fiscal_quarter_revenue(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return products.fiscal_quarter_revenue(star.fact, star.dates)


def weekday_revenue(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return products.weekday_revenue(star.fact, star.dates)


def daily_revenue_anomalies(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return products.daily_revenue_anomalies(star.fact, star.dates)


def geography_drilldown(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return products.geography_drilldown(star.fact, star.locations)


# ---------------------------------------------------------------- export, star build and warehouse


def _export(spark, root):
    return read_table(spark, root, "order_export")


def typed_export(spark: SparkSession, root: str) -> DataFrame:
    return export.typed_export(_export(spark, root))


def quarantine_export_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Split the export for loading: rejected rows, with all raw fields and the reason, go to
    ``target/quarantine``; accepted rows, typed, go to ``target/accepted`` for the load.

    Returns (row_id, source_file, exported_at, reason) of the quarantined rows.
    """
    target = target or run_folder(spark, "quarantine")
    raw = _export(spark, root)
    export.quarantined(raw).write.mode("overwrite").parquet(f"{target}/quarantine")
    export.accepted(raw).write.mode("overwrite").parquet(f"{target}/accepted")
    return spark.read.parquet(f"{target}/quarantine").select("row_id", "source_file", "exported_at", "reason")


def build_dim_customers(spark: SparkSession, root: str) -> DataFrame:
    return star_build.build_dim_customers(star_build.usable_rows(_export(spark, root)))


def build_dim_products(spark: SparkSession, root: str) -> DataFrame:
    return star_build.build_dim_products(star_build.usable_rows(_export(spark, root)))


def build_dim_locations(spark: SparkSession, root: str) -> DataFrame:
    return star_build.build_dim_locations(star_build.usable_rows(_export(spark, root)))


def build_fact_from_export(spark: SparkSession, root: str) -> DataFrame:
    return star_build.build_fact_from_export(star_build.usable_rows(_export(spark, root)))


def export_to_star(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Split the export into the five star tables under ``target`` and count their rows.

    Unusable current rows are quarantined with their reason beside the tables.
    """
    target = target or run_folder(spark, "export_to_star")
    # The latest version per row_id is computed once and staged beside the tables.
    star_build.current_with_reason(_export(spark, root)).write.mode("overwrite").parquet(f"{target}/current_rows")
    current = spark.read.parquet(f"{target}/current_rows")
    current.where(F.col("reason").isNotNull()).write.mode("overwrite").parquet(f"{target}/quarantine")
    # the usable rows are parsed once and shared by all five tables
    star_build.usable_from_current(current).write.mode("overwrite").parquet(f"{target}/usable_rows")
    tables = star_build.split_usable(spark.read.parquet(f"{target}/usable_rows"))
    frames = []
    for name, df in tables.items():
        path = f"{target}/{name}"
        warehouse.write_table(df, path, name)
        frames.append(spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("table_name"), "row_count"))
    return quality.union_all(frames)


def partitioned_fact_write(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write the fact partitioned by order date and clustered by customer and product; read it back."""
    target = target or run_folder(spark, "fact_sales")
    warehouse.write_fact(_fact(spark, root), target)
    return warehouse.read_fact(spark, target)


def load_star(spark: SparkSession, root: str, database: str = "sales_dw", location: str | None = None) -> DataFrame:
    location = location or run_folder(spark, database)
    return warehouse.load_star(spark, read_star(spark, root).tables(), database, location)


def bi_extract(spark: SparkSession, root: str, target: str | None = None, fmt: str = "parquet") -> DataFrame:
    """Write the denormalized star snapshot for BI tools and return it as stored."""
    star = read_star(spark, root)
    target = target or run_folder(spark, "bi_extract")
    snapshot = warehouse.star_join(star.fact, star.customers, star.products, star.locations, star.dates)
    warehouse.export_extract(snapshot, target, fmt)
    if fmt == "parquet":
        return spark.read.parquet(target)
    return spark.read.schema(snapshot.schema).options(**CSV_OPTIONS).csv(target)


def late_export_rows(spark: SparkSession, root: str) -> DataFrame:
    return export.late_rows_per_file(_export(spark, root))


def upsert_export_rows(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Merge the export into a current-state table keyed by row_id and return the table."""
    target = target or run_folder(spark, "order_lines")
    return merge.upsert(spark, _export(spark, root), target)


# ---------------------------------------------------------------- baskets and estimates


def product_pair_affinity(spark: SparkSession, root: str) -> DataFrame:
    return itemsets.pair_affinity(_fact(spark, root))


def frequent_product_sets(spark: SparkSession, root: str) -> DataFrame:
    return itemsets.frequent_itemsets(_fact(spark, root))


def approx_distinct_customers_monthly(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_distinct_customers_monthly(_fact(spark, root))


def approx_line_value_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_line_value_quantiles(_fact(spark, root))


def approx_revenue_quartile_cutoffs(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_revenue_quartile_cutoffs(_fact(spark, root))


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_top_products(_fact(spark, root))


def approx_column_profile(spark: SparkSession, root: str) -> DataFrame:
    return approx.approx_column_profile(_fact(spark, root))


# ---------------------------------------------------------------- streaming over export files

EXPORT_FILES = "order_export*.parquet"


def incremental_export_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "incremental_export_load")
    return export_stream.incremental_export_load(spark, root, out, pattern=EXPORT_FILES)


def stream_dedup_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "stream_dedup_export")
    return export_stream.dedup_export(spark, root, out, pattern=EXPORT_FILES)


def stream_late_rows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "stream_late_rows")
    return export_stream.route_late_rows(spark, root, out, pattern=EXPORT_FILES)


def stream_file_quality(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "stream_file_quality")
    return export_stream.stream_file_quality(spark, root, out, pattern=EXPORT_FILES)


def stream_monthly_revenue(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    out = out or run_folder(spark, "stream_monthly_revenue")
    return export_stream.stream_monthly_revenue(spark, root, out, pattern=EXPORT_FILES)


# ---------------------------------------------------------------- models


def kmeans_customer_segments(spark: SparkSession, root: str) -> DataFrame:
    return models.kmeans_customer_segments(_fact(spark, root), _as_of(spark, root))


def revenue_forecast(spark: SparkSession, root: str) -> DataFrame:
    calendar = read_table(spark, root, "dim_date").agg(F.min("date_key"), F.max("date_key")).first()
    return models.revenue_forecast(_fact(spark, root), span=None if calendar[0] is None else tuple(calendar))


def churn_propensity(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return models.churn_propensity(star.fact, star.customers, _as_of(spark, root))


def ltv_prediction(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return models.ltv_prediction(star.fact, star.customers, _as_of(spark, root))


def discount_elasticity(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return products.discount_elasticity(star.fact, star.products)


def report_join_losses(spark: SparkSession, root: str) -> DataFrame:
    return quality.report_join_losses(read_star(spark, root))


def customer_value_migration(spark: SparkSession, root: str) -> DataFrame:
    return customers.customer_value_migration(_fact(spark, root))


def return_rates(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return products.return_rates(star.fact, star.products)


def cohort_revenue_retention(spark: SparkSession, root: str) -> DataFrame:
    return customers.cohort_revenue_retention(_fact(spark, root))


# ---------------------------------------------------------------- publishing


PUBLISHED_REPORTS = ("monthly_growth", "customer_segments", "category_performance")


def publish_reports(spark: SparkSession, root: str, target: str) -> DataFrame:
    """Validate the star, then write the three dashboard reports under ``target``.

    The check results are written to ``target/checks`` first; if any check
    failed, ``DataQualityError`` is raised and no report is written, so a BI
    tool never reads reports built on a star that failed validation.
    Returns the check results.
    """
    checks = validate_star(spark, root, f"{target}/checks", gate=True)
    builders = {"monthly_growth": monthly_growth, "customer_segments": customer_segments,
                "category_performance": category_performance}
    for name in PUBLISHED_REPORTS:
        builders[name](spark, root).write.mode("overwrite").parquet(f"{target}/{name}")
    return checks


def export_lag_by_day(spark: SparkSession, root: str) -> DataFrame:
    return export.export_lag_by_day(_export(spark, root))


def monthly_revenue_restatements(spark: SparkSession, root: str) -> DataFrame:
    return restatements.monthly_revenue_restatements(_export(spark, root))


def acquisition_payback(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return drivers.acquisition_payback(read_table(spark, root, "marketing_spend"), star.fact, star.locations, star.dates)


def margin_change_drivers(spark: SparkSession, root: str) -> DataFrame:
    star = read_star(spark, root)
    return drivers.margin_change_drivers(star.fact, star.products, star.dates)


def clean_star(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write a star that passes every check under ``target``; return each fact row with what became of it."""
    return cleaning.clean_star(spark, read_star(spark, root), target or run_folder(spark, "clean_star"))


def publish_trusted_reports(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Clean the star, check it, and publish the three dashboard reports under ``target``, all or none."""
    return publishing.publish_trusted_reports(spark, read_star(spark, root), target or run_folder(spark, "trusted_reports"))


def append_export_to_star(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Append the export's new lines, and the dimension rows that they lack, to the star; the additions lie under ``target``."""
    return star_append.append_export(spark, _export(spark, root), read_star(spark, root), target or run_folder(spark, "star_additions"))


def report_cube(spark: SparkSession, root: str, target: str | None = None) -> DataFrame:
    """Write revenue, profit, orders and customers for every combination of report filters, as a table for BI tools."""
    return cube.write_report_cube(spark, read_star(spark, root), target or run_folder(spark, "report_cube"))


def product_recommendations(spark: SparkSession, root: str) -> DataFrame:
    return recommendations.product_recommendations(_fact(spark, root))


def shipping_promise_breaches(spark: SparkSession, root: str) -> DataFrame:
    return products.shipping_promise_breaches(_fact(spark, root), read_table(spark, root, "ship_modes"))
