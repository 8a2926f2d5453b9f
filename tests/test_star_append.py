"""Appending an export to a loaded star, and publishing from one; all rows are made up for the test."""

from dataclasses import replace
from datetime import date, datetime
from decimal import Decimal as D

import pytest

from starmart.plans import publishing, star_append
from starmart.plans.quality import DataQualityError, orphan_keys
from starmart.plans.star_append import append_export, extended_star
from starmart.schema import DIM_CUSTOMERS, DIM_DATE, DIM_LOCATIONS, DIM_PRODUCTS, EXPORT_TEXT_COLUMNS, FACT_SALES, ORDER_EXPORT
from starmart.sources.tables import Star


@pytest.fixture
def star(spark):
    day = (date(2024, 1, 1), "Mon", "Monday", 1, 1, "January", 1, 2024, False, 2024)
    line = ("O1-1", "O1", date(2024, 1, 1), None, None, "C1", "P1", "L1", "Same Day", 1, D(9), D(0), D(4))
    return Star(
        spark.createDataFrame([line], FACT_SALES),
        spark.createDataFrame([("C1", " ann-1 ", "Ann", "Consumer", date(2024, 1, 1), 10), ("C0", "bob-1", "Bob", None, None, None)], DIM_CUSTOMERS),
        spark.createDataFrame([("P1", "desk-1", "Desk", "Furniture", "Tables", D(5), D(9))], DIM_PRODUCTS),
        spark.createDataFrame([("L1", "US", None, "MA", "Boston", "02108", "US")], DIM_LOCATIONS),
        spark.createDataFrame([day], DIM_DATE))


def _export(spark, *rows):
    usual = dict.fromkeys(EXPORT_TEXT_COLUMNS) | {"country": "US", "state": "MA", "city": "Boston", "market": "US", "order_date": "2024-01-01",
                                                  "sales": "10.5", "profit": "-1", "customer_id": "ann-1", "product_id": "desk-1", "order_id": "O1"}
    full = [usual | {"source_file": "f", "exported_at": datetime(2024, 3, 1)} | r for r in rows]
    return spark.createDataFrame([tuple(r[c] for c in ORDER_EXPORT.fieldNames()) for r in full], ORDER_EXPORT)


def test_only_new_lines_are_appended_and_all_have_parents(spark, star, tmp_path):
    export = _export(
        spark, {"row_id": 1}, {"row_id": 2, "postal_code": "2108"}, {"row_id": 3, "customer_id": "eve-1", "product_id": "lamp-1", "order_date": "2024-02-05"},
        {"row_id": 3, "sales": "N/A", "exported_at": datetime(2024, 4, 1)}, {"row_id": 4, "order_id": " "},
        {"row_id": 5, "city": "Salem", "postal_code": "01970"}, {"row_id": 6, "city": "Salem", "postal_code": "1970", "customer_id": "eve-1"})
    target = str(tmp_path / "added")
    got = {r.order_line_key: (r.customer_key, r.product_key, r.location_key) for r in append_export(spark, export, star, target).collect()}
    assert got == {"O1-2": ("C1", "P1", "L1"), "O1-3": (None, None, None), "O1-5": ("C1", "P1", None), "O1-6": (None, "P1", None)}
    whole = extended_star(spark, star, target)
    assert [t.count() for t in whole.tables().values()] == [2, 3, 2, 3, 5]
    assert {r.postal_code for r in whole.locations.where("city = 'Salem'").collect()} == {"01970"}
    assert all(r.violation_count == 0 for r in orphan_keys(whole).collect())
    assert sorted(r.reason for r in spark.read.parquet(f"{target}/quarantine/*").collect()) == ["bad:sales", "missing:order_id"]
    assert append_export(spark, export, star, target).count() == 0
    assert extended_star(spark, star, target).fact.count() == 5


def test_only_keys_move_from_dimension_to_dimension(spark, star, tmp_path, monkeypatch):
    looked_up, with_key = [], star_append._with_key
    monkeypatch.setattr(star_append, "_with_key", lambda lines, *rest: looked_up.append(set(lines.columns)) or with_key(lines, *rest))
    assert append_export(spark, _export(spark, {"row_id": 7}), star, str(tmp_path / "added")).count() == 1
    assert len(looked_up) == 3
    assert not set.union(*looked_up) & {"customer_name", "product_name", "sales", "profit", "city", "ship_mode"}


def test_reports_are_published_together_or_not_at_all(spark, star, tmp_path, monkeypatch):
    target = str(tmp_path / "reports")
    bad = spark.createDataFrame([("X", "O2", date(2024, 1, 1), None, None, "gone", "P1", "L1", None, 1, D(5), D(0), D(1))], FACT_SALES)
    star = replace(star, fact=star.fact.unionByName(bad))
    assert publishing.published_reports(spark, target) is None
    found = publishing.publish_trusted_reports(spark, star, target)
    assert {tuple(r) for r in found.collect()} == {(n, 1, D(9)) for n in ("monthly_growth", "customer_segments", "category_performance")}
    folder = publishing.published_reports(spark, target)
    assert spark.read.parquet(f"{folder}/star/quarantine").first().outcome == "orphan"
    monkeypatch.setattr(publishing.reports, "category_performance", lambda fact, products: spark.sql("SELECT 1.00BD AS category_revenue"))
    with pytest.raises(DataQualityError):
        publishing.publish_trusted_reports(spark, star, target)
    assert publishing.published_reports(spark, target) == folder
