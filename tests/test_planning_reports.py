"""Promises, filter combinations and recommendations worked out by hand; all rows are made up for the test."""

from datetime import date
from decimal import Decimal as D
from starmart.plans import cube, products
from starmart.sources.tables import Star


def test_a_promise_is_broken_by_the_days_beyond_it(spark):
    lines = [(" first class", date(2024, 1, 1), date(2024, 1, 3)), ("First Class", date(2024, 1, 9), date(2024, 1, 14)),
             ("FIRST CLASS", date(2024, 1, 9), date(2024, 1, 15)), ("First Class", date(2024, 1, 9), None), ("Same Day", date(2024, 1, 9), date(2024, 1, 9)),
             (None, date(2024, 1, 9), date(2024, 2, 9)), ("Freight", date(2024, 1, 9), date(2024, 2, 9))]
    fact = spark.createDataFrame(lines, "ship_mode string, order_date date, ship_date date")
    modes = spark.createDataFrame([("First Class", 4), ("first class ", 2), ("Same Day", 0), ("Freight", None)], "ship_mode string, promised_days long")
    got = {r.ship_mode: tuple(r)[2:] for r in products.shipping_promise_breaches(fact, modes).collect()}
    assert got == {"first class": (2, 3, 2, D("66.67"), D("3.50")), "same day": (0, 1, 0, D("0.00"), None)}


def test_an_order_of_two_categories_counts_once_in_the_total(spark):
    lines = [("o1", "c1", "p1", "l1", date(2024, 1, 5), D(10), D(1)), ("o1", "c1", "p2", "l1", date(2024, 1, 5), D(5), None),
             ("o2", "c1", "p1", "l1", date(2024, 2, 5), D(7), D(2)), (None, None, "gone", None, None, None, None)]
    star = Star(
        spark.createDataFrame(lines, "order_id string, customer_key string, product_key string, location_key string, order_date date, "
                                     "sales_amount decimal(18,2), profit_amount decimal(18,2)"),
        spark.createDataFrame([("c1", "Home Office"), ("c1", " consumer")], "customer_key string, segment string"),
        spark.createDataFrame([("p1", "Desks "), ("p2", "lamps")], "product_key string, category string"),
        spark.createDataFrame([("l1", "EU")], "location_key string, market string"), None)
    rows = cube.report_cube(star).collect()
    by = lambda *flags: {tuple(r[c] for c, f in cube.FILTERS.items() if f in flags): tuple(r)[8:] for r in rows
                         if all(r[f] == (f in flags) for f in cube.FILTERS.values())}
    assert by() == {(): (22, 3, 2, 1)}
    assert by("by_category") == {("desks",): (17, 3, 2, 1), ("lamps",): (5, None, 1, 1), (None,): (None, None, 0, 0)}
    assert by("by_month", "by_segment")[date(2024, 1, 1), "consumer"] == (15, 1, 1, 1)
    assert len(by(*cube.FILTERS.values())) == 4


def test_cube_counts_orders_without_storing_all_subsets(spark):
    """The rows of all subsets are counted as they arise: one aggregation collects each order's, and one counts them."""
    lines = spark.createDataFrame([], "order_id string, sales_month date, category string, segment string, market string")
    plan = cube._distinct_counts(lines, "order_id", "orders")._jdf.queryExecution().analyzed().toString()
    assert plan.count("Aggregate [") == 2 and "Distinct" not in plan and "Deduplicate" not in plan
