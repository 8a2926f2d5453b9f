"""An independent DuckDB statement of the lines that a first load appends."""

APPEND_EXPORT_TO_STAR_SQL = """
WITH accepted AS (
    SELECT DISTINCT ON (row_id) row_id, trim(order_id) AS order_id, CAST(try_strptime(trim(order_date), '%Y-%m-%d') AS DATE) AS order_date,
           trim(customer_id) AS customer_id, trim(product_id) AS product_id, CAST(trim(sales) AS DECIMAL(18, 2)) AS sales_amount,
           CAST(trim(profit) AS DECIMAL(18, 2)) AS profit_amount,
           [nullif(trim(country), ''), nullif(trim(region), ''), nullif(trim(state), ''), nullif(trim(city), ''),
            ltrim(nullif(trim(postal_code), ''), '0'), nullif(trim(market), '')] AS place
    FROM order_export
    WHERE trim(order_id) <> '' AND trim(customer_id) <> '' AND trim(product_id) <> ''
      AND regexp_full_match(trim(order_date), '\\d{4}-\\d\\d-\\d\\d') AND try_strptime(trim(order_date), '%Y-%m-%d') IS NOT NULL
      AND regexp_full_match(trim(sales), '-?\\d+(\\.\\d{1,2})?') AND regexp_full_match(trim(profit), '-?\\d+(\\.\\d{1,2})?')
    ORDER BY row_id, exported_at DESC
), c AS (SELECT trim(customer_id) AS customer_id, min(customer_key) AS customer_key FROM dim_customers GROUP BY 1),
p AS (SELECT trim(product_id) AS product_id, min(product_key) AS product_key FROM dim_products GROUP BY 1),
l AS (
    SELECT [nullif(trim(country), ''), nullif(trim(region), ''), nullif(trim(state), ''), nullif(trim(city), ''),
            ltrim(nullif(trim(postal_code), ''), '0'), nullif(trim(market), '')] AS place, min(location_key) AS location_key
    FROM dim_locations GROUP BY 1
)
SELECT order_id || '-' || row_id AS order_line_key, order_id, order_date, customer_key, product_key, location_key, sales_amount, profit_amount
FROM accepted LEFT JOIN c USING (customer_id) LEFT JOIN p USING (product_id) LEFT JOIN l ON l.place IS NOT DISTINCT FROM accepted.place
WHERE order_id || '-' || row_id NOT IN (SELECT trim(order_line_key) FROM fact_sales)
"""
