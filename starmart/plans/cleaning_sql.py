"""An independent DuckDB statement of the outcome of each fact row."""

CLEAN_STAR_SQL = """
WITH judged AS (
    SELECT f.*, CASE
        WHEN order_date IS NULL OR customer_key IS NULL OR product_key IS NULL OR location_key IS NULL
             OR sales_amount IS NULL OR profit_amount IS NULL THEN 'missing'
        WHEN sales_amount < 0 THEN 'negative'
        WHEN customer_key NOT IN (SELECT customer_key FROM dim_customers) OR product_key NOT IN (SELECT product_key FROM dim_products)
             OR location_key NOT IN (SELECT location_key FROM dim_locations) OR order_date NOT IN (SELECT date_key FROM dim_date)
             THEN 'orphan' END AS fault
    FROM fact_sales AS f
), numbered AS (
    SELECT *, row_number() OVER (PARTITION BY order_line_key, fault) AS n,
           min(hash(judged)) OVER (PARTITION BY order_line_key, fault) <> max(hash(judged)) OVER (PARTITION BY order_line_key, fault) AS differ
    FROM judged
)
SELECT * EXCLUDE (fault, n, differ),
       CASE WHEN fault IS NOT NULL THEN fault WHEN differ THEN 'conflict' WHEN n > 1 THEN 'copy' ELSE 'kept' END AS outcome
FROM numbered
"""
