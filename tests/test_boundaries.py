"""Boundary cases of the three reports and the quality checks on tiny hand-built stars.

Every label, exact thresholds, gaps, ties, zero and null revenue, duplicate
and orphan keys appear at least once.  All customers, products and lines
here are made up for the tests.
"""

from datetime import date
from decimal import Decimal as D

import pytest
from pyspark.sql import types as T

from starmart.plans import quality, reports
from starmart.schema import DIM_CUSTOMERS, DIM_DATE, DIM_LOCATIONS, DIM_PRODUCTS, FACT_SALES
from starmart.sources.tables import Star


def nullable(schema):
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def fact_rows(spark, rows):
    """rows: dicts with any subset of fact columns; the rest are null."""
    names = FACT_SALES.fieldNames()
    data = [tuple(r.get(n) for n in names) for r in rows]
    return spark.createDataFrame(data, nullable(FACT_SALES))


def dim(spark, schema, rows):
    names = schema.fieldNames()
    return spark.createDataFrame([tuple(r.get(n) for n in names) for r in rows], nullable(schema))


def test_monthly_growth_boundaries(spark):
    months = [
        (date(2024, 1, 1), D("1000.00")), (date(2024, 2, 1), D("1100.00")), (date(2024, 3, 1), D("1100.00")),
        (date(2024, 5, 1), D("990.00")), (date(2024, 6, 1), D("0.00")), (date(2024, 7, 1), D("1000000.00")),
        (date(2024, 8, 1), D("1099999.99")), (date(2024, 9, 1), None), (date(2024, 10, 1), D("500.00")),
    ]
    rows = [{"order_line_key": f"L{i}", "order_date": d, "sales_amount": v} for i, (d, v) in enumerate(months)]
    out = reports.monthly_growth(fact_rows(spark, rows)).collect()
    got = [(r.sales_month, r.total_revenue, r.rolling_3mo_avg_revenue, r.mom_growth_pct, r.mom_trend_flag,
            r.growth_performance_tier[:6]) for r in out]
    assert got == [
        (date(2024, 1, 1), D("1000.00"), D("1000.00"), None, "First Month On Record", "Tier 5"),
        (date(2024, 2, 1), D("1100.00"), D("1050.00"), D("10.00"), "Growth", "Tier 1"),
        (date(2024, 3, 1), D("1100.00"), D("1066.67"), D("0.00"), "Flat", "Tier 2"),
        (date(2024, 5, 1), D("990.00"), D("1063.33"), D("-10.00"), "Decline", "Tier 3"),
        (date(2024, 6, 1), D("0.00"), D("696.67"), D("-100.00"), "Decline", "Tier 4"),
        (date(2024, 7, 1), D("1000000.00"), D("333663.33"), None, "Growth", "Tier 5"),
        # 1,099,999.99 shows as 10.00% but is below the 10% threshold.
        (date(2024, 8, 1), D("1099999.99"), D("700000.00"), D("10.00"), "Growth", "Tier 2"),
        (date(2024, 9, 1), None, D("1050000.00"), None, "Flat", "Tier 5"),
        (date(2024, 10, 1), D("500.00"), D("550250.00"), None, "First Month On Record", "Tier 5"),
    ]


def test_monthly_growth_null_month_sorts_first(spark):
    rows = [
        {"order_line_key": "a", "order_date": None, "sales_amount": D("5.00")},
        {"order_line_key": "b", "order_date": date(2024, 1, 3), "sales_amount": D("10.00")},
    ]
    out = reports.monthly_growth(fact_rows(spark, rows)).collect()
    assert [r.sales_month for r in out] == [None, date(2024, 1, 1)]
    assert out[1].mom_growth_pct == D("100.00")


def segment_star(spark):
    customers = dim(spark, DIM_CUSTOMERS, [
        {"customer_key": "C1", "customer_name": "Ann", "segment": "Consumer"},
        {"customer_key": "C2", "customer_name": "Bob", "segment": "Consumer"},
        {"customer_key": "C3", "customer_name": "Cy", "segment": "Consumer"},
        {"customer_key": "C4", "customer_name": "Di", "segment": "Consumer"},
        {"customer_key": "C5", "customer_name": "Ed", "segment": "Corporate"},
        {"customer_key": "C6", "customer_name": "Flo", "segment": "Corporate"},
    ])
    lines = [
        ("C1", "O1", date(2024, 1, 1), "300.00"), ("C1", "O1", date(2024, 1, 1), "200.00"),
        ("C1", "O2", date(2024, 3, 1), "100.01"), ("C2", "O3", date(2024, 1, 5), "400.00"),
        ("C3", "O4", date(2024, 1, 6), "400.00"), ("C4", "O5", date(2024, 1, 7), "100.00"),
        ("C5", None, date(2024, 1, 8), "250.00"), ("C9", "O6", date(2024, 1, 9), "999.00"),
    ]
    fact = fact_rows(spark, [
        {"order_line_key": f"L{i}", "customer_key": c, "order_id": o, "order_date": d, "sales_amount": D(v)}
        for i, (c, o, d, v) in enumerate(lines)
    ])
    return fact, customers


def test_customer_segments_boundaries(spark):
    fact, customers = segment_star(spark)
    out = {r.customer_key: r for r in reports.customer_segments(fact, customers).collect()}
    assert set(out) == {"C1", "C2", "C3", "C4", "C5"}
    c1 = out["C1"]
    assert (c1.total_orders, c1.lifetime_revenue, c1.avg_order_value, c1.customer_tenure_days) == (2, D("600.01"), D("300.01"), 60)
    assert (c1.revenue_rank_in_segment, c1.revenue_quartile, c1.customer_value_tier) == (1, 1, "VIP / Champion")
    assert out["C2"].revenue_rank_in_segment == out["C3"].revenue_rank_in_segment == 2
    assert sorted([out["C2"].revenue_quartile, out["C3"].revenue_quartile]) == [1, 2]
    assert (out["C5"].total_orders, out["C5"].avg_order_value, out["C5"].revenue_rank_in_segment,
            out["C5"].revenue_quartile) == (0, None, 1, 3)
    assert (out["C4"].revenue_rank_in_segment, out["C4"].revenue_quartile,
            out["C4"].customer_value_tier) == (4, 4, "At-Risk / Low Engagement")


def test_customer_summary_duplicate_dimension_row_multiplies_sums(spark):
    fact, customers = segment_star(spark)
    doubled = customers.unionByName(customers.where("customer_key = 'C2'"))
    out = {r.customer_key: r for r in reports.customer_summary(fact, doubled).collect()}
    assert out["C2"].lifetime_revenue == D("800.00") and out["C2"].total_orders == 1


def test_category_performance_boundaries(spark):
    products = dim(spark, DIM_PRODUCTS, [{"product_key": "PA", "category": "A"}, {"product_key": "PB", "category": "B"}])
    data = [("PA", 2022, "1000.00", "250.00"), ("PA", 2023, "1150.00", "115.00"), ("PA", 2025, "1150.00", "0.00"),
            ("PB", 2023, "0.00", "0.00"), ("PB", 2024, "200.00", "-10.00"), ("PB", 2025, "100.00", "5.00")]
    fact = fact_rows(spark, [
        {"order_line_key": f"L{i}", "product_key": p, "order_date": date(y, 6, 1), "sales_amount": D(s),
         "profit_amount": D(pr)} for i, (p, y, s, pr) in enumerate(data)
    ])
    got = [(r.category, r.sales_year, r.category_revenue, r.gross_margin_pct, r.yoy_growth_pct,
            r.cumulative_revenue_to_date, r.margin_health_flag, r.yoy_trend_flag)
           for r in reports.category_performance(fact, products).collect()]
    assert got == [
        ("A", 2022, D("1000.00"), D("25.00"), None, D("1000.00"), "Healthy Margin", "No Prior Year Data"),
        ("A", 2023, D("1150.00"), D("10.00"), D("15.00"), D("2150.00"), "Watch List", "Accelerating"),
        ("A", 2025, D("1150.00"), D("0.00"), D("0.00"), D("3300.00"), "Thin Margin", "Steady"),
        ("B", 2023, D("0.00"), None, None, D("0.00"), "Loss-Making", "No Prior Year Data"),
        ("B", 2024, D("200.00"), D("-5.00"), None, D("200.00"), "Loss-Making", "No Prior Year Data"),
        ("B", 2025, D("100.00"), D("5.00"), D("-50.00"), D("300.00"), "Thin Margin", "Declining"),
    ]


@pytest.fixture(scope="module")
def dirty_star(spark):
    fact = fact_rows(spark, [
        {"order_line_key": "X1", "order_date": date(2024, 1, 1), "customer_key": "C1", "product_key": "P1",
         "location_key": "L1", "sales_amount": D("10.00"), "profit_amount": D("1.00")},
        {"order_line_key": "X1", "order_date": date(2024, 1, 1), "customer_key": "C2", "product_key": "P1",
         "location_key": "L1", "sales_amount": D("20.00"), "profit_amount": D("2.00")},
        {"order_line_key": "X2", "order_date": date(2024, 2, 1), "customer_key": "C9", "product_key": "P9",
         "location_key": "L9", "sales_amount": D("-5.00"), "profit_amount": None},
        {"order_line_key": "X3", "order_date": None, "customer_key": None, "product_key": None,
         "location_key": "L1", "sales_amount": None, "profit_amount": D("0.00")},
        {"order_line_key": "X4", "order_date": date(2030, 1, 1), "customer_key": "C1", "product_key": "P1",
         "location_key": "L1", "sales_amount": D("1.00"), "profit_amount": D("0.00")},
    ])
    return Star(
        fact=fact,
        customers=dim(spark, DIM_CUSTOMERS, [{"customer_key": "C1"}, {"customer_key": "C2"}, {"customer_key": "C2"}]),
        products=dim(spark, DIM_PRODUCTS, [{"product_key": "P1"}]),
        locations=dim(spark, DIM_LOCATIONS, [{"location_key": "L1"}]),
        dates=dim(spark, DIM_DATE, [{"date_key": date(2024, 1, 1)}, {"date_key": date(2024, 2, 1)}]),
    )


def test_dirty_star_checks(dirty_star):
    counts = {r.table_name: r.row_count for r in quality.row_counts(dirty_star.tables()).collect()}
    assert counts == {"dim_date": 2, "dim_locations": 1, "dim_products": 1, "dim_customers": 3, "fact_sales": 5}
    orphans = {r.check_name: r.violation_count for r in quality.orphan_keys(dirty_star).collect()}
    assert orphans == {"orphan_customer_key": 2, "orphan_product_key": 2, "orphan_location_key": 1,
                       "order_date_outside_dim_date": 2}
    dups = {(r.key_checked, r.order_line_key): r.occurrences for r in quality.duplicate_keys(dirty_star.tables()).collect()}
    assert dups == {("fact_sales.order_line_key", "X1"): 2, ("dim_customers.customer_key", "C2"): 2}
    audit = quality.null_audit(dirty_star.fact).first().asDict()
    assert set(audit.values()) == {1}
    rec = quality.revenue_reconciliation(dirty_star.fact).first()
    assert (rec.total_from_fact, rec.total_from_monthly_rollup, rec.difference) == (D("26.00"), D("26.00"), D("0.00"))
    cov = quality.date_coverage(dirty_star.fact).first()
    assert (cov.earliest_order, cov.latest_order, cov.distinct_months_covered) == (date(2024, 1, 1), date(2030, 1, 1), 3)


def test_reconciliation_catches_a_dropped_month(dirty_star):
    monthly = reports.monthly_revenue(dirty_star.fact).where("sales_month IS NULL OR sales_month <> DATE'2024-02-01'")
    rec = quality.revenue_reconciliation(dirty_star.fact, monthly).first()
    assert (rec.total_from_fact, rec.total_from_monthly_rollup, rec.difference) == (D("26.00"), D("31.00"), D("-5.00"))


def test_checks_on_an_empty_fact(spark, dirty_star):
    empty = Star(fact_rows(spark, []), dirty_star.customers, dirty_star.products, dirty_star.locations, dirty_star.dates)
    assert {r.violation_count for r in quality.orphan_keys(empty).collect()} == {0}
    assert set(quality.null_audit(empty.fact).first().asDict().values()) == {0}
    assert tuple(quality.revenue_reconciliation(empty.fact).first()) == (None, None, None)
    assert tuple(quality.date_coverage(empty.fact).first()) == (None, None, 0)


def test_validate_gate(dirty_star):
    results = quality.validate(dirty_star)
    rows = {r.check_name: (r.violation_count, r.passed) for r in results.collect()}
    assert len(rows) == 14
    assert rows["duplicate_order_line_key"] == (1, False)
    assert rows["revenue_reconciliation"] == (0, True)
    with pytest.raises(quality.DataQualityError):
        quality.require_passed(results)
