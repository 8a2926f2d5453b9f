"""From a loaded star to trusted reports in one run."""

from __future__ import annotations

import uuid
from dataclasses import replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.functions.money import TOTAL
from starmart.operators.combine import union_all
from starmart.plans import reports
from starmart.plans.cleaning import clean_star, written_star
from starmart.plans.quality import DataQualityError
from starmart.session import mark_done, matching_paths, staged
from starmart.sources.tables import Star

_PUBLISHED = "_PUBLISHED"


def _one_category(products: DataFrame) -> DataFrame:
    """``products`` with the smallest category of its key in every row, so that copies of a key agree."""
    smallest = products.groupBy("product_key").agg(F.min("category").alias("category"))
    return products.drop("category").join(smallest, "product_key").select(*products.columns)


def publish_trusted_reports(spark: SparkSession, star: Star, target: str) -> DataFrame:
    """Clean the star, check it, and publish the growth, customer and category reports together.

    Each run writes a folder of its own under ``target``: the clean star with its quarantine in ``star``, and the
    three reports beside it.  The run counts as published once its marker file exists, which is written last; until
    then ``published_reports`` goes on naming the run before.  ``DataQualityError`` is raised, and nothing published, if a
    check fails or the reports disagree on total revenue.

    Returns each report's rows and revenue.
    """
    folder = f"{target}/run={datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
    clean_star(spark, replace(star, products=_one_category(star.products)), f"{folder}/star")
    clean = written_star(spark, f"{folder}/star")
    built = {
        "monthly_growth": (reports.monthly_growth(clean.fact), "total_revenue"),
        "customer_segments": (reports.customer_segments(clean.fact, clean.customers), "lifetime_revenue"),
        "category_performance": (reports.category_performance(clean.fact, clean.products), "category_revenue"),
    }
    summaries = []
    for name, (report, revenue) in built.items():
        report.write.parquet(f"{folder}/{name}")
        summaries.append(spark.read.parquet(f"{folder}/{name}").agg(
            F.lit(name).alias("report_name"), F.count("*").alias("row_count"),
            F.coalesce(F.sum(revenue), F.lit(0)).cast(TOTAL).alias("total_revenue")))
    summary = staged(union_all(summaries), "published_reports")
    if summary.select("total_revenue").distinct().count() > 1:
        raise DataQualityError("the reports disagree on total revenue; nothing was published")
    mark_done(spark, f"{folder}/{_PUBLISHED}")
    return summary


def published_reports(spark: SparkSession, target: str) -> str | None:
    """The folder of the latest published run, or None before the first."""
    done = matching_paths(spark, f"{target}/run=*/{_PUBLISHED}")
    return done[-1].rpartition("/")[0] if done else None
