"""An independent DuckDB statement of what the published reports cover."""

PUBLISH_TRUSTED_REPORTS_SQL = """
WITH trusted AS (
    SELECT DISTINCT * FROM fact_sales
    WHERE sales_amount >= 0 AND profit_amount IS NOT NULL AND order_date IN (SELECT date_key FROM dim_date)
      AND customer_key IN (SELECT customer_key FROM dim_customers) AND product_key IN (SELECT product_key FROM dim_products)
      AND location_key IN (SELECT location_key FROM dim_locations)
), lines AS (
    SELECT * FROM trusted LEFT JOIN (SELECT product_key, min(category) AS category FROM dim_products GROUP BY 1) USING (product_key)
    QUALIFY count(*) OVER (PARTITION BY order_line_key) = 1
), total AS (SELECT CAST(coalesce(sum(sales_amount), 0) AS DECIMAL(38, 2)) AS total_revenue FROM lines)
SELECT 'monthly_growth' AS report_name, (SELECT count(DISTINCT date_trunc('month', order_date)) FROM lines) AS row_count, total_revenue FROM total
UNION ALL SELECT 'customer_segments', (SELECT count(DISTINCT customer_key) FROM lines), total_revenue FROM total
UNION ALL SELECT 'category_performance', (SELECT count(*) FROM (SELECT DISTINCT category, year(order_date) FROM lines)), total_revenue FROM total
"""
