"""Independent DuckDB statements of the dashboard reports in ``reports.py``."""

from starmart.plans.sqlbits import div2, growth_tier, margin_flag, month, pct, tot, trend_flag, yoy_flag

MONTHLY_REVENUE_SQL = f"""
SELECT {month('order_date')} AS sales_month,
       {tot('sales_amount')} AS total_revenue,
       {tot('profit_amount')} AS total_profit,
       CAST(COUNT(DISTINCT order_id) AS BIGINT) AS order_count
FROM fact_sales GROUP BY 1
"""

MONTHLY_GROWTH_SQL = f"""
WITH m AS (
  SELECT {month('order_date')} AS sales_month, {tot('sales_amount')} AS rev
  FROM fact_sales GROUP BY 1
), w AS (
  SELECT sales_month, rev,
         LAG(rev) OVER (ORDER BY sales_month NULLS FIRST) AS prev,
         SUM(rev) OVER (ORDER BY sales_month NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS s3,
         COUNT(rev) OVER (ORDER BY sales_month NULLS FIRST ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS n3
  FROM m
)
SELECT sales_month,
       rev AS total_revenue,
       {div2('s3', 'n3')} AS rolling_3mo_avg_revenue,
       {pct('rev - prev', 'prev')} AS mom_growth_pct,
       {trend_flag('rev', 'prev')} AS mom_trend_flag,
       {growth_tier('rev - prev', 'prev')} AS growth_performance_tier
FROM w ORDER BY sales_month NULLS FIRST
"""

MONTHLY_REVENUE_NEIGHBORS_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL.replace('FROM fact_sales', 'FROM fact_sales WHERE order_date IS NOT NULL')})
SELECT *, LAG(total_revenue) OVER (ORDER BY sales_month) AS prev_month_revenue,
          LEAD(total_revenue) OVER (ORDER BY sales_month) AS next_month_revenue
FROM m ORDER BY sales_month
"""

MONTHLY_OVERVIEW_SQL = f"""
WITH m AS ({MONTHLY_REVENUE_SQL}),
w AS (SELECT *, LAG(total_revenue) OVER (ORDER BY sales_month NULLS FIRST) AS prev FROM m)
SELECT sales_month, total_revenue AS revenue, total_profit AS profit, order_count AS orders,
       {pct('total_revenue - prev', 'prev')} AS mom_growth_pct,
       {growth_tier('total_revenue - prev', 'prev')} AS growth_performance_tier,
       {pct('total_profit', 'total_revenue')} AS gross_margin_pct,
       {margin_flag('total_profit', 'total_revenue')} AS margin_health_flag
FROM w ORDER BY sales_month NULLS FIRST
"""

SLICED_MONTHLY_GROWTH_SQL = f"""
WITH kept AS (
  SELECT f.* FROM fact_sales f
  WHERE f.order_date BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'
    AND f.product_key IN (SELECT product_key FROM dim_products
                          WHERE lower(trim(category)) IN ('technology'))
), m AS (SELECT {month('order_date')} AS sales_month, {tot('sales_amount')} AS rev FROM kept GROUP BY 1),
w AS (SELECT *, LAG(rev) OVER (ORDER BY sales_month) AS prev FROM m)
SELECT sales_month, rev AS total_revenue, {pct('rev - prev', 'prev')} AS mom_growth_pct,
       {trend_flag('rev', 'prev')} AS mom_trend_flag,
       {growth_tier('rev - prev', 'prev')} AS growth_performance_tier
FROM w ORDER BY sales_month
"""

CUSTOMER_SUMMARY_SQL = f"""
SELECT c.customer_key, c.customer_name, c.segment,
       CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS total_orders,
       {tot('f.sales_amount')} AS lifetime_revenue,
       {tot('f.profit_amount')} AS lifetime_profit,
       MIN(f.order_date) AS first_purchase_date,
       MAX(f.order_date) AS last_purchase_date,
       CAST(datediff('day', MIN(f.order_date), MAX(f.order_date)) AS BIGINT) AS customer_tenure_days
FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
GROUP BY c.customer_key, c.customer_name, c.segment
"""

CUSTOMER_SEGMENTS_SQL = f"""
WITH s AS ({CUSTOMER_SUMMARY_SQL}),
r AS (
  SELECT *,
    RANK() OVER (PARTITION BY segment ORDER BY lifetime_revenue DESC NULLS LAST) AS rk,
    NTILE(4) OVER (ORDER BY lifetime_revenue DESC NULLS LAST, customer_key NULLS FIRST,
                   customer_name NULLS FIRST, segment NULLS FIRST) AS q
  FROM s
)
SELECT customer_key, customer_name, segment, total_orders, lifetime_revenue,
       {div2('lifetime_revenue', 'total_orders')} AS avg_order_value,
       customer_tenure_days,
       CAST(rk AS BIGINT) AS revenue_rank_in_segment,
       CAST(q AS BIGINT) AS revenue_quartile,
       CASE q WHEN 1 THEN 'VIP / Champion' WHEN 2 THEN 'Loyal Customer'
              WHEN 3 THEN 'Developing Customer' ELSE 'At-Risk / Low Engagement' END AS customer_value_tier
FROM r
"""

CATEGORY_YEARLY_SQL = f"""
SELECT p.category, CAST(year(f.order_date) AS BIGINT) AS sales_year,
       {tot('f.sales_amount')} AS category_revenue,
       {tot('f.profit_amount')} AS category_profit
FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
GROUP BY 1, 2
"""

CATEGORY_PERFORMANCE_SQL = f"""
WITH y AS ({CATEGORY_YEARLY_SQL}),
w AS (
  SELECT *, LAG(category_revenue) OVER (PARTITION BY category ORDER BY sales_year NULLS FIRST) AS prior,
         SUM(category_revenue) OVER (PARTITION BY category ORDER BY sales_year NULLS FIRST
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum
  FROM y
)
SELECT category, sales_year, category_revenue,
       {pct('category_profit', 'category_revenue')} AS gross_margin_pct,
       {pct('category_revenue - prior', 'prior')} AS yoy_growth_pct,
       CAST(cum AS DECIMAL(38,2)) AS cumulative_revenue_to_date,
       {margin_flag('category_profit', 'category_revenue')} AS margin_health_flag,
       {yoy_flag('category_revenue - prior', 'prior')} AS yoy_trend_flag
FROM w ORDER BY category NULLS FIRST, sales_year NULLS FIRST
"""
