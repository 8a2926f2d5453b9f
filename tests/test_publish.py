"""Reports are published only from a star that passes every check."""

import os
from datetime import date
from decimal import Decimal

import pytest

from starmart import jobs
from starmart.plans.quality import DataQualityError
from starmart.schema import DIM_CUSTOMERS, DIM_DATE, DIM_LOCATIONS, DIM_PRODUCTS, FACT_SALES


def test_dirty_star_is_not_published(spark, data_dir, tmp_path):
    with pytest.raises(DataQualityError):
        jobs.publish_reports(spark, f"{data_dir}/odd", str(tmp_path / "out"))
    assert os.path.isdir(tmp_path / "out" / "checks")
    assert not os.path.exists(tmp_path / "out" / "monthly_growth")


def test_clean_star_is_published(spark, tmp_path):
    # A tiny made-up star that satisfies every check.
    root = tmp_path / "clean"

    def write(name, schema, rows):
        spark.createDataFrame(rows, schema).write.parquet(str(root / f"{name}.parquet"))

    write("dim_customers", DIM_CUSTOMERS, [("C1", "ID1", "Ann", "Consumer", date(2024, 1, 1), 10)])
    write("dim_products", DIM_PRODUCTS, [("P1", "PID1", "Desk", "Furniture", "Tables", Decimal("5.00"), Decimal("9.00"))])
    write("dim_locations", DIM_LOCATIONS, [("L1", "France", "Central", "Ile", "Paris", "75001", "EU")])
    write("dim_date", DIM_DATE, [(date(2024, 1, 1), "Mon", "Monday", 1, 1, "January", 1, 2024, False, 2024),
                                 (date(2024, 2, 1), "Thu", "Thursday", 1, 2, "February", 1, 2024, False, 2024)])
    write("fact_sales", FACT_SALES, [
        ("O1-1", "O1", date(2024, 1, 1), date(2024, 1, 3), None, "C1", "P1", "L1", "Standard Class", 1,
         Decimal("9.00"), Decimal("0.0000"), Decimal("4.00")),
        ("O2-1", "O2", date(2024, 2, 1), date(2024, 2, 2), None, "C1", "P1", "L1", "Same Day", 2,
         Decimal("18.00"), Decimal("0.0000"), Decimal("8.00")),
    ])
    checks = jobs.publish_reports(spark, str(root), str(tmp_path / "out"))
    assert checks.where("NOT passed").count() == 0
    growth = spark.read.parquet(str(tmp_path / "out" / "monthly_growth")).orderBy("sales_month").collect()
    assert [r.mom_growth_pct for r in growth] == [None, Decimal("100.00")]
    for name in jobs.PUBLISHED_REPORTS:
        assert os.path.isdir(tmp_path / "out" / name)
