"""Independent DuckDB statements of the KPIs in ``kpis.py``."""

from starmart.plans.sqlbits import div2, div_scaled, margin_flag, month, pct, tot

BLENDED_MARGIN_SQL = f"""
SELECT {tot('sales_amount')} AS total_revenue, {tot('profit_amount')} AS total_profit,
       {pct('SUM(profit_amount)', 'SUM(sales_amount)')} AS blended_margin_pct
FROM fact_sales
"""

YEARLY_GROWTH_SQL = f"""
WITH y AS (SELECT CAST(year(order_date) AS BIGINT) AS sales_year, {tot('sales_amount')} AS revenue
           FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1),
w AS (SELECT *, LAG(revenue) OVER (ORDER BY sales_year) AS prior_revenue FROM y)
SELECT sales_year, revenue, prior_revenue, {pct('revenue - prior_revenue', 'prior_revenue')} AS yoy_growth_pct
FROM w ORDER BY sales_year
"""

QUARTER_OVER_QUARTER_GROWTH_SQL = f"""
WITH q AS (SELECT CAST(year(order_date) AS BIGINT) AS sales_year, CAST(quarter(order_date) AS BIGINT) AS sales_quarter,
                  {tot('sales_amount')} AS revenue, {tot('profit_amount')} AS profit
           FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1, 2),
w AS (SELECT *, LAG(revenue) OVER (ORDER BY sales_year, sales_quarter) AS prior_revenue FROM q)
SELECT sales_year, sales_quarter, revenue, profit, prior_revenue,
       {pct('revenue - prior_revenue', 'prior_revenue')} AS qoq_growth_pct
FROM w ORDER BY 1, 2
"""

YTD_RUNNING_REVENUE_SQL = f"""
WITH m AS (SELECT {month('order_date')} AS sales_month, {tot('sales_amount')} AS revenue
           FROM fact_sales WHERE order_date IS NOT NULL GROUP BY 1),
y AS (SELECT *, CAST(SUM(revenue) OVER (PARTITION BY year(sales_month) ORDER BY sales_month
                                        ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS ytd_revenue
      FROM m)
SELECT a.sales_month, a.revenue, a.ytd_revenue, b.ytd_revenue AS prior_ytd_revenue,
       {pct('a.ytd_revenue - b.ytd_revenue', 'b.ytd_revenue')} AS ytd_growth_pct
FROM y a LEFT JOIN y b ON b.sales_month = CAST(a.sales_month - INTERVAL 1 YEAR AS DATE)
ORDER BY 1
"""

MARKET_YEAR_GROWTH_SQL = f"""
WITH y AS (
  SELECT l.market, CAST(year(f.order_date) AS BIGINT) AS sales_year, {tot('f.sales_amount')} AS revenue
  FROM fact_sales f JOIN dim_locations l ON f.location_key = l.location_key
  WHERE f.order_date IS NOT NULL GROUP BY 1, 2
), w AS (
  SELECT *, LAG(revenue) OVER (PARTITION BY market ORDER BY sales_year) AS prior_revenue,
         CAST(SUM(revenue) OVER (PARTITION BY market ORDER BY sales_year
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS cumulative_revenue
  FROM y
)
SELECT market, sales_year, revenue, prior_revenue, {pct('revenue - prior_revenue', 'prior_revenue')} AS yoy_growth_pct,
       cumulative_revenue
FROM w
"""

QUARTILE_CONTRIBUTION_SQL = f"""
WITH e AS (
  SELECT c.customer_key, c.customer_name, c.segment, SUM(f.sales_amount) AS revenue
  FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
  GROUP BY 1, 2, 3
), q AS (
  SELECT *, NTILE(4) OVER (ORDER BY revenue DESC NULLS LAST, customer_key NULLS FIRST,
                           customer_name NULLS FIRST, segment NULLS FIRST) AS revenue_quartile FROM e
), g AS (
  SELECT CAST(revenue_quartile AS BIGINT) AS revenue_quartile, CAST(COUNT(*) AS BIGINT) AS customers,
         {tot('revenue')} AS revenue
  FROM q GROUP BY 1
)
SELECT revenue_quartile, customers, revenue,
       {pct('revenue', 'SUM(revenue) OVER ()')} AS revenue_share_pct,
       {div2('revenue', 'customers')} AS avg_customer_revenue
FROM g ORDER BY 1
"""

CATEGORY_MARGIN_RANK_SQL = f"""
WITH c AS (
  SELECT p.category, {tot('f.sales_amount')} AS revenue, {tot('f.profit_amount')} AS profit
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1
)
SELECT category, revenue, profit, {pct('profit', 'revenue')} AS gross_margin_pct,
       CAST(RANK() OVER (ORDER BY CASE WHEN revenue <> 0 THEN CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE) END ASC NULLS LAST) AS BIGINT) AS margin_rank,
       {margin_flag('profit', 'revenue')} AS margin_health_flag
FROM c ORDER BY margin_rank
"""

REGIONAL_REVENUE_SQL = f"""
WITH g AS (
  SELECT l.market, l.region, {tot('f.sales_amount')} AS revenue, {tot('f.profit_amount')} AS profit,
         CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS orders
  FROM fact_sales f JOIN dim_locations l ON f.location_key = l.location_key GROUP BY 1, 2
)
SELECT market, region, revenue, profit, orders, {pct('revenue', 'SUM(revenue) OVER ()')} AS revenue_share_pct
FROM g
"""

_CURRENT_SPEND = """
SELECT spend_month, upper(trim(market)) AS market, channel,
       arg_max({'a': amount}, (reported_at, spend_id)).a AS amount,
       arg_max({'r': reported_at}, (reported_at, spend_id)).r AS reported_at,
       CAST(COUNT(*) - 1 AS BIGINT) AS restatements
FROM marketing_spend GROUP BY 1, 2, 3
"""

CURRENT_MARKETING_SPEND_SQL = _CURRENT_SPEND

CUSTOMER_ACQUISITION_COST_SQL = f"""
WITH s AS (SELECT spend_month, {tot('amount')} AS spend FROM ({_CURRENT_SPEND}) GROUP BY 1),
n AS (SELECT {month('first_order_date')} AS m, COUNT(DISTINCT customer_key) AS k
      FROM dim_customers WHERE first_order_date IS NOT NULL GROUP BY 1)
SELECT s.spend_month, s.spend, CAST(coalesce(n.k, 0) AS BIGINT) AS new_customers,
       {pct('s.spend', 'coalesce(n.k, 0)', 1)} AS cac
FROM s LEFT JOIN n ON n.m = s.spend_month ORDER BY 1
"""

ACQUISITION_COST_BY_MARKET_SQL = f"""
WITH s AS (SELECT spend_month, market, {tot('amount')} AS spend FROM ({_CURRENT_SPEND}) GROUP BY 1, 2),
firsts AS (
  SELECT customer_key, min(order_date) AS d,
         arg_min({{'l': location_key}}, (order_date, order_line_key)).l AS loc
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1
), lm AS (SELECT location_key, min(market) AS market FROM dim_locations GROUP BY 1),
n AS (SELECT {month('d')} AS m, upper(trim(lm.market)) AS market, COUNT(*) AS k
      FROM firsts JOIN lm ON lm.location_key = firsts.loc GROUP BY 1, 2)
SELECT s.spend_month, s.market, s.spend, CAST(coalesce(n.k, 0) AS BIGINT) AS new_customers,
       {pct('s.spend', 'coalesce(n.k, 0)', 1)} AS cac
FROM s LEFT JOIN n ON n.m = s.spend_month AND n.market = s.market
"""

CUSTOMER_LIFETIME_VALUE_SQL = f"""
WITH a AS (SELECT max(date_key) AS as_of FROM dim_date),
j AS (
  SELECT c.segment, c.customer_key, SUM(f.sales_amount) AS rev, COUNT(DISTINCT f.order_id) AS orders,
         MIN(f.order_date) AS first_d, MAX(f.order_date) AS last_d
  FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key, a
  WHERE f.order_date IS NOT NULL AND f.order_date <= a.as_of
  GROUP BY 1, 2
), g AS (
  SELECT segment, CAST(COUNT(*) AS BIGINT) AS customers, SUM(rev) AS rev, SUM(orders) AS orders,
         SUM(datediff('day', first_d, (SELECT as_of FROM a)) + 1) AS exposure,
         SUM(datediff('day', first_d, last_d) + 1) AS span
  FROM j GROUP BY 1
)
SELECT segment, customers,
       {div2('rev', 'orders')} AS avg_order_value,
       {div_scaled('orders', 'exposure', 6)} AS purchase_frequency,
       {div_scaled('span', 'customers', 2)} AS lifespan_days,
       CASE WHEN orders <> 0 THEN {div2('rev * span', 'exposure * customers')} END AS ltv
FROM g
"""

EXECUTIVE_KPIS_SQL = f"""
WITH t AS (
  SELECT SUM(CASE WHEN year(order_date) = 2024 THEN sales_amount END) AS ra,
         SUM(CASE WHEN year(order_date) = 2025 THEN sales_amount END) AS rb,
         SUM(sales_amount) AS rev, SUM(profit_amount) AS profit
  FROM fact_sales
), e AS (
  SELECT c.customer_key, c.customer_name, c.segment, SUM(f.sales_amount) AS revenue
  FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key GROUP BY 1, 2, 3
), r AS (
  SELECT *, ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, customer_key NULLS FIRST,
                               customer_name NULLS FIRST, segment NULLS FIRST) AS pos,
         COUNT(*) OVER () AS n
  FROM e
), q AS (
  SELECT CAST(COUNT(*) AS BIGINT) AS customers_ranked,
         CAST(COUNT(*) FILTER (WHERE pos <= (n + 3) // 4) AS BIGINT) AS top_n,
         SUM(revenue) FILTER (WHERE pos <= (n + 3) // 4) AS top_rev, SUM(revenue) AS all_rev
  FROM r
), c AS (
  SELECT p.category, SUM(f.sales_amount) AS revenue, SUM(f.profit_amount) AS profit
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1
), w AS (
  SELECT category, revenue, profit FROM c WHERE revenue <> 0
  ORDER BY CAST(profit AS DOUBLE) / CAST(revenue AS DOUBLE), category LIMIT 1
)
SELECT CAST(t.ra AS DECIMAL(38,2)) AS revenue_a, CAST(t.rb AS DECIMAL(38,2)) AS revenue_b,
       {pct('t.rb - t.ra', 't.ra')} AS yoy_growth_pct,
       {pct('t.profit', 't.rev')} AS blended_margin_pct,
       q.customers_ranked, q.top_n AS top_quartile_customers,
       {pct('q.top_rev', 'q.all_rev')} AS top_quartile_revenue_share_pct,
       w.category AS weakest_category, {pct('w.profit', 'w.revenue')} AS weakest_category_margin_pct
FROM t, q LEFT JOIN w ON true
"""
