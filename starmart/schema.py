"""Warehouse schema: the five star tables, their keys and relationships."""

from __future__ import annotations

from pyspark.sql import types as T

S, D, TS, L, B = T.StringType(), T.DateType(), T.TimestampType(), T.LongType(), T.BooleanType()
MONEY = T.DecimalType(18, 2)
FRACTION = T.DecimalType(9, 4)


def _fields(*spec):
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in spec])


FACT_SALES = _fields(
    ("order_line_key", S, False),
    ("order_id", S, True),
    ("order_date", D, False),
    ("ship_date", D, True),
    ("order_timestamp", TS, True),
    ("customer_key", S, False),
    ("product_key", S, False),
    ("location_key", S, False),
    ("ship_mode", S, True),
    ("quantity", L, True),
    ("sales_amount", MONEY, True),
    ("discount_pct", FRACTION, True),
    ("profit_amount", MONEY, True),
)

DIM_CUSTOMERS = _fields(
    ("customer_key", S, False),
    ("customer_id", S, True),
    ("customer_name", S, True),
    ("segment", S, True),
    ("first_order_date", D, True),
    ("customer_since_days", L, True),
)

DIM_PRODUCTS = _fields(
    ("product_key", S, False),
    ("product_id", S, True),
    ("product_name", S, True),
    ("category", S, True),
    ("sub_category", S, True),
    ("unit_cost", MONEY, True),
    ("standard_price", MONEY, True),
)

DIM_LOCATIONS = _fields(
    ("location_key", S, False),
    ("country", S, True),
    ("region", S, True),
    ("state", S, True),
    ("city", S, True),
    ("postal_code", S, True),
    ("market", S, True),
)

DIM_DATE = _fields(
    ("date_key", D, False),
    ("day_of_week", S, True),
    ("day_name", S, True),
    ("day_of_month", L, True),
    ("month_number", L, True),
    ("month_name", S, True),
    ("quarter_number", L, True),
    ("year_number", L, True),
    ("is_weekend", B, True),
    ("fiscal_year", L, True),
)

# The raw flat order export: every business field is text as exported.
EXPORT_TEXT_COLUMNS = (
    "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name",
    "segment", "country", "city", "state", "postal_code", "region", "market",
    "product_id", "category", "sub_category", "product_name", "sales", "quantity",
    "discount", "profit",
)
ORDER_EXPORT = T.StructType(
    [T.StructField("row_id", L, False)]
    + [T.StructField(c, S, True) for c in EXPORT_TEXT_COLUMNS]
    + [T.StructField("source_file", S, False), T.StructField("exported_at", TS, False)]
)

MARKETING_SPEND = _fields(
    ("spend_id", L, False),
    ("spend_month", D, False),
    ("market", S, False),
    ("channel", S, False),
    ("amount", MONEY, True),
    ("reported_at", TS, False),
)

# Load order: dimensions first, the fact last.
STAR_TABLES = {
    "dim_date": DIM_DATE,
    "dim_locations": DIM_LOCATIONS,
    "dim_products": DIM_PRODUCTS,
    "dim_customers": DIM_CUSTOMERS,
    "fact_sales": FACT_SALES,
}

PRIMARY_KEYS = {
    "fact_sales": "order_line_key",
    "dim_customers": "customer_key",
    "dim_products": "product_key",
    "dim_locations": "location_key",
    "dim_date": "date_key",
}

# Fact column -> (dimension, dimension key).  The relationships are not
# declared in the warehouse DDL; they drive joins and orphan checks.
RELATIONSHIPS = {
    "customer_key": ("dim_customers", "customer_key"),
    "product_key": ("dim_products", "product_key"),
    "location_key": ("dim_locations", "location_key"),
    "order_date": ("dim_date", "date_key"),
}


def required_columns(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields if not f.nullable]
