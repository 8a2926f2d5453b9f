"""An independent DuckDB statement of the report cube: distinct values are counted anew in each grouping set."""

REPORT_CUBE_SQL = """
WITH p AS (SELECT product_key, min(lower(trim(category))) AS category FROM dim_products GROUP BY 1),
c AS (SELECT customer_key, min(lower(trim(segment))) AS segment FROM dim_customers GROUP BY 1),
l AS (SELECT location_key, min(lower(trim(market))) AS market FROM dim_locations GROUP BY 1),
lines AS (
    SELECT CAST(date_trunc('month', order_date) AS DATE) AS sales_month, category, segment, market,
           sales_amount, profit_amount, order_id, customer_key
    FROM fact_sales LEFT JOIN p USING (product_key) LEFT JOIN c USING (customer_key) LEFT JOIN l USING (location_key)
)
SELECT grouping(sales_month) = 0 AS by_month, grouping(category) = 0 AS by_category, grouping(segment) = 0 AS by_segment,
       grouping(market) = 0 AS by_market, sales_month, category, segment, market,
       CAST(sum(sales_amount) AS DECIMAL(38, 2)) AS revenue, CAST(sum(profit_amount) AS DECIMAL(38, 2)) AS profit,
       count(DISTINCT order_id) AS orders, count(DISTINCT customer_key) AS customers
FROM lines GROUP BY CUBE (sales_month, category, segment, market)
"""
