"""Restatements, payback, margin drivers and lifetime value worked out by hand; all rows are made up for the test."""

from datetime import date, datetime
from decimal import Decimal as D

from pyspark.sql import functions as F

from starmart import session
from starmart.functions import money
from starmart.plans import cleaning, drivers, kpis, quality, restatements
from starmart.schema import DIM_CUSTOMERS, DIM_DATE, DIM_LOCATIONS, DIM_PRODUCTS, FACT_SALES
from starmart.sources.tables import Star


def test_row_counts_count_repeated_rows(spark):
    counts = quality.row_counts({"a": spark.createDataFrame([(1,), (1,), (None,)], "x int"), "b": spark.createDataFrame([], "x int")})
    assert {r.table_name: r.row_count for r in counts.collect()} == {"a": 3, "b": 0}


def test_a_correction_restates_both_months(spark):
    rows = [(1, "2024-01-10", "10.00", datetime(2024, 1, 31, 23)), (1, "2024-02-01", "12.00", datetime(2024, 4, 1)),
            (2, "2024-01-11", "5.00", datetime(2024, 2, 1)), (2, "2024-01-11", "6.00", datetime(2024, 2, 5)), (3, "2024-02-30", "9", datetime(2023, 1, 1))]
    found = restatements.monthly_revenue_restatements(
        spark.createDataFrame(rows, "row_id long, order_date string, sales string, exported_at timestamp"))
    got = sorted((r.known_month.month, r.sales_month.month, r.revenue, r.lines, r.revenue_change) for r in found.collect())
    assert got == [(1, 1, 10, 1, None), (2, 1, 16, 2, 6), (3, 1, 16, 2, 0), (4, 1, 6, 1, -10), (4, 2, 12, 1, None)]


def test_payback_waits_for_the_running_total(spark):
    spend = spark.createDataFrame(
        [(1, date(2024, 1, 1), "eu ", "Email", D(90), datetime(2024, 2, 1)), (2, date(2024, 1, 1), "EU", "Email", D(30), datetime(2024, 3, 1)),
         (3, date(2024, 1, 1), "US", "Email", D(5), datetime(2024, 2, 1)), (4, date(2024, 2, 1), "EU", "Email", None, datetime(2024, 3, 1))],
        "spend_id long, spend_month date, market string, channel string, amount decimal(18,2), reported_at timestamp")
    lines = [("1", "c1", "paris", date(2024, 1, 5), D(20)), ("2", "c1", "rome", date(2024, 2, 5), D(-5)), ("3", "c1", "paris", date(2024, 4, 5), D(16)),
             ("0", "c2", "rome", date(2024, 2, 5), D(3)), ("9", "c1", "paris", date(2030, 1, 1), D(999))]
    fact = spark.createDataFrame(lines, "order_line_key string, customer_key string, location_key string, order_date date, profit_amount decimal(18,2)")
    places = spark.createDataFrame([("paris", "EU"), ("rome", "EU")], "location_key string, market string")
    days = spark.sql("SELECT explode(sequence(DATE'2024-01-01', DATE'2024-12-31')) AS date_key")
    got = {(r.spend_month.month, r.market): tuple(r)[2:] for r in drivers.acquisition_payback(spend, fact, places, days).collect()}
    assert got == {(1, "EU"): (30, 1, 31, 3), (1, "US"): (5, 0, 0, None), (2, "EU"): (None, 1, 3, None)}


def test_margin_effects_add_up_to_the_change_in_company_margin(spark):
    lines = [("p1", date(2023, 5, 1), D(100), D(10)), ("p2", date(2023, 5, 1), D(100), D(30)), ("p1", date(2024, 5, 1), D(300), D(60)),
             ("p3", date(2024, 5, 1), D(100), D(0))]
    fact = spark.createDataFrame(lines, "product_key string, order_date date, sales_amount decimal(18,2), profit_amount decimal(18,2)")
    products = spark.createDataFrame([("p1", " Desks", "A"), ("p2", "desks", None), ("p3", "lamps", "b")], "product_key string, category string, sub_category string")
    days = spark.createDataFrame([(date(2023, 5, 1), 2023), (date(2024, 5, 1), 2024)], "date_key date, year_number long")
    got = {(r.category, r.sub_category): r for r in drivers.margin_change_drivers(fact, products, days).collect()}
    assert set(got) == {("desks", "a"), ("desks", None), ("lamps", "b")} and {r.year_number for r in got.values()} == {2024}
    assert abs(sum(r.total_effect for r in got.values()) - 100 * (60 / 400 - 40 / 200)) < 1e-9
    assert abs(got["desks", "a"].rate_effect - 100 * 300 / 400 * (60 / 300 - 10 / 100)) < 1e-9
    assert got["lamps", "b"].rate_effect == 0


def test_lifetime_value_over_34_years(spark):
    lines = [("c1", "o1", date(1990, 1, 1), D("100.00")), ("c1", "o2", date(2024, 1, 1), D("0.05"))]
    fact = spark.createDataFrame(lines, "customer_key string, order_id string, order_date date, sales_amount decimal(18,2)")
    customers = spark.createDataFrame([("c1", "Consumer")], "customer_key string, segment string")
    row = kpis.customer_lifetime_value(fact, customers, F.lit(date(2024, 1, 1))).first()
    assert (row.lifespan_days, row.ltv) == (12419, D("100.05"))


def test_quotients_round_half_away_from_zero(spark):
    cases = [(5, 10, 1), (-5, 10, -1), (4, 10, 0), (49999999999999999999999999999999999, 10**35, 0), (5 * 10**34, 10**35, 1), (0, 3, 0)]
    rows = spark.createDataFrame([(D(a), D(b)) for a, b, _ in cases], "a decimal(38,0), b decimal(38,0)")
    assert [r[0] for r in rows.select(money.rounded_quotient("a", "b")).collect()] == [x for *_, x in cases]


def test_a_cleaned_star_passes_its_checks(spark, data_dir, tmp_path):
    tables = [spark.read.parquet(f"{data_dir}/odd/{t}.parquet") for t in ("fact_sales", "dim_customers", "dim_products", "dim_locations", "dim_date")]
    assert quality.validate(Star(*tables)).where("NOT passed").count() > 0
    outcomes = cleaning.clean_star(spark, Star(*tables), str(tmp_path))  # raises an error if any check finds something
    assert outcomes.count() == tables[0].count()
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == outcomes.where("outcome != 'kept'").count() > 0


def test_cleaning_stores_no_second_copy_of_trusted_rows(spark, tmp_path, monkeypatch):
    day = date(2024, 1, 1)
    line = lambda key, customer="C1", sales=9: (key, "O1", day, day, None, customer, "P1", "L1", "Same Day", 1, D(sales), D(0), D(4))
    fact = [line(f"k{i}") for i in range(20)] + [line("k1"), line("k2", sales=8), line("x", "lost"), line("y", sales=-1)]
    star = Star(*(spark.createDataFrame(rows, schema) for rows, schema in (
        (fact, FACT_SALES), ([("C1", "ID1", "Ann", "Consumer", day, 10)], DIM_CUSTOMERS),
        ([("P1", "PID1", "Desk", "Furniture", "Tables", D(5), D(9))], DIM_PRODUCTS),
        ([("L1", "France", "Central", "Ile", "Paris", "75001", "EU")], DIM_LOCATIONS),
        ([(day, "Mon", "Monday", 1, 1, "January", 1, 2024, False, 2024)], DIM_DATE))))
    stored = []
    monkeypatch.setattr(cleaning, "staged", lambda df, job: stored.append(session.staged(df, job)) or stored[-1])
    outcomes = cleaning.clean_star(spark, star, str(tmp_path)).groupBy("outcome").count().collect()
    assert dict(map(tuple, outcomes)) == {"kept": 19, "copy": 1, "conflict": 2, "orphan": 1, "negative": 1}
    assert sum(x.count() for x in stored if "sales_amount" in x.columns) == 4  # the lines that share a key
