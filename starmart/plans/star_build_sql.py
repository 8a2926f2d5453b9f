"""Independent DuckDB statements of deriving the star from the flat export."""

from starmart.plans.sqlbits import export_trimmed, surrogate, typed_field

_TYPED = ", ".join(
    f"{typed_field(c)} AS {c}" for c in (
        "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment", "country",
        "city", "state", "postal_code", "region", "market", "product_id", "category", "sub_category",
        "product_name", "sales", "quantity", "discount", "profit",
    )
)

# Usable current rows: latest export per row_id, with a real order date,
# parseable sales and profit, and a customer and a product.
USABLE_ROWS = f"""
SELECT * FROM (
  SELECT row_id, {_TYPED}, exported_at
  FROM {export_trimmed('(SELECT * FROM order_export QUALIFY ROW_NUMBER() OVER (PARTITION BY row_id ORDER BY exported_at DESC) = 1)')}
) WHERE order_date IS NOT NULL AND sales IS NOT NULL AND profit IS NOT NULL
    AND customer_id IS NOT NULL AND product_id IS NOT NULL
"""

BUILD_DIM_CUSTOMERS_SQL = f"""
WITH u AS ({USABLE_ROWS}), last AS (SELECT max(order_date) AS d FROM u)
SELECT {surrogate('CUS_', 'customer_id')} AS customer_key, customer_id,
       arg_max({{'n': customer_name}}, (order_date, row_id)).n AS customer_name,
       arg_max({{'s': segment}}, (order_date, row_id)).s AS segment,
       min(order_date) AS first_order_date,
       CAST(datediff('day', min(order_date), (SELECT d FROM last)) AS BIGINT) AS customer_since_days
FROM u GROUP BY customer_id
"""

BUILD_DIM_PRODUCTS_SQL = f"""
WITH u AS ({USABLE_ROWS}),
g AS (
  SELECT product_id,
         arg_max({{'n': product_name, 'c': category, 's': sub_category}}, (order_date, row_id)) AS a,
         SUM(CASE WHEN quantity IS NOT NULL THEN sales - profit END) AS cost,
         SUM(quantity) AS units,
         SUM(CASE WHEN quantity IS NOT NULL AND discount IS NOT NULL THEN sales END) AS list_sales,
         SUM(quantity * (1 - discount)) AS list_units
  FROM u GROUP BY product_id
)
SELECT {surrogate('PRD_', 'product_id')} AS product_key, product_id, a.n AS product_name, a.c AS category,
       a.s AS sub_category,
       CASE WHEN units > 0 THEN CAST(sign(cost) * ((2 * abs(CAST(cost * 100 AS HUGEINT)) + units) // (2 * units)) AS DECIMAL(18,0)) * 0.01 END::DECIMAL(18,2) AS unit_cost,
       CASE WHEN list_units > 0 THEN CAST(sign(list_sales) * ((2 * abs(CAST(list_sales * 1000000 AS HUGEINT)) + CAST(list_units * 10000 AS HUGEINT))
            // (2 * CAST(list_units * 10000 AS HUGEINT))) AS DECIMAL(18,0)) * 0.01 END::DECIMAL(18,2) AS standard_price
FROM g
"""

BUILD_DIM_LOCATIONS_SQL = f"""
WITH u AS ({USABLE_ROWS}),
p AS (SELECT DISTINCT country, region, state, city, postal_code, market FROM u)
SELECT {surrogate('LOC_', 'country', 'region', 'state', 'city', 'postal_code', 'market')} AS location_key,
       country, region, state, city, postal_code, market
FROM p
"""

BUILD_FACT_FROM_EXPORT_SQL = f"""
WITH u AS ({USABLE_ROWS})
SELECT coalesce(order_id, '') || '-' || CAST(row_id AS VARCHAR) AS order_line_key, order_id, order_date, ship_date,
       CAST(NULL AS TIMESTAMP) AS order_timestamp,
       {surrogate('CUS_', 'customer_id')} AS customer_key, {surrogate('PRD_', 'product_id')} AS product_key,
       {surrogate('LOC_', 'country', 'region', 'state', 'city', 'postal_code', 'market')} AS location_key,
       ship_mode, quantity, sales AS sales_amount, discount AS discount_pct, profit AS profit_amount
FROM u
"""

EXPORT_TO_STAR_SQL = f"""
WITH u AS ({USABLE_ROWS})
SELECT 'dim_date' AS table_name, CAST(datediff('day', min(order_date), max(order_date)) + 1 AS BIGINT) AS row_count FROM u
UNION ALL SELECT 'dim_locations', COUNT(*) FROM (SELECT DISTINCT country, region, state, city, postal_code, market FROM u)
UNION ALL SELECT 'dim_products', COUNT(DISTINCT product_id) FROM u
UNION ALL SELECT 'dim_customers', COUNT(DISTINCT customer_id) FROM u
UNION ALL SELECT 'fact_sales', COUNT(*) FROM u
"""
