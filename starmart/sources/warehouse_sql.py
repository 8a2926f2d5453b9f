"""Independent DuckDB statements of the warehouse writes: what the written tables must hold."""

PARTITIONED_FACT_WRITE_SQL = "SELECT * FROM fact_sales"

BI_EXTRACT_SQL = """
SELECT f.*, c.customer_name, c.segment, p.product_name, p.category, p.sub_category,
       l.country, l.region, l.state, l.city, l.postal_code, l.market,
       d.year_number, d.month_number, d.fiscal_year, d.is_weekend
FROM fact_sales f
LEFT JOIN dim_customers c ON f.customer_key = c.customer_key
LEFT JOIN dim_products p ON f.product_key = p.product_key
LEFT JOIN dim_locations l ON f.location_key = l.location_key
LEFT JOIN dim_date d ON f.order_date = d.date_key
"""

LOAD_STAR_SQL = """
SELECT 'dim_date' AS table_name, CAST(COUNT(*) AS BIGINT) AS rows_read,
       CAST(COUNT(*) FILTER (WHERE date_key IS NOT NULL) AS BIGINT) AS rows_loaded,
       CAST(COUNT(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS rows_rejected FROM dim_date
UNION ALL SELECT 'dim_locations', COUNT(*), COUNT(*) FILTER (WHERE location_key IS NOT NULL),
       COUNT(*) FILTER (WHERE location_key IS NULL) FROM dim_locations
UNION ALL SELECT 'dim_products', COUNT(*), COUNT(*) FILTER (WHERE product_key IS NOT NULL),
       COUNT(*) FILTER (WHERE product_key IS NULL) FROM dim_products
UNION ALL SELECT 'dim_customers', COUNT(*), COUNT(*) FILTER (WHERE customer_key IS NOT NULL),
       COUNT(*) FILTER (WHERE customer_key IS NULL) FROM dim_customers
UNION ALL SELECT 'fact_sales', COUNT(*),
       COUNT(*) FILTER (WHERE order_line_key IS NOT NULL AND order_date IS NOT NULL AND customer_key IS NOT NULL
                         AND product_key IS NOT NULL AND location_key IS NOT NULL),
       COUNT(*) FILTER (WHERE order_line_key IS NULL OR order_date IS NULL OR customer_key IS NULL
                         OR product_key IS NULL OR location_key IS NULL) FROM fact_sales
"""
