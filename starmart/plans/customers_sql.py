"""Independent DuckDB statements of the customer and order analyses in ``customers.py``."""

from starmart.plans.sqlbits import div2, month, pct, tot

CUSTOMER_COHORT_RETENTION_SQL = f"""
WITH a AS (SELECT DISTINCT customer_key, {month('order_date')} AS m FROM fact_sales
           WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
c AS (SELECT customer_key, min(m) AS cohort_month FROM a GROUP BY 1),
s AS (SELECT cohort_month, COUNT(*) AS cohort_size FROM c GROUP BY 1),
g AS (SELECT c.cohort_month, CAST(datediff('month', c.cohort_month, a.m) AS BIGINT) AS months_since,
             COUNT(*) AS active_customers
      FROM a JOIN c USING (customer_key) GROUP BY 1, 2)
SELECT g.cohort_month, g.months_since, CAST(s.cohort_size AS BIGINT) AS cohort_size,
       CAST(g.active_customers AS BIGINT) AS active_customers,
       {pct('g.active_customers', 's.cohort_size')} AS retention_pct
FROM g JOIN s USING (cohort_month)
"""

NEW_VS_RETURNING_REVENUE_SQL = f"""
WITH f AS (SELECT *, {month('order_date')} AS sales_month FROM fact_sales WHERE order_date IS NOT NULL),
firsts AS (SELECT customer_key, min(sales_month) AS fm FROM f WHERE customer_key IS NOT NULL GROUP BY 1)
SELECT f.sales_month,
       coalesce({tot('CASE WHEN f.customer_key IS NOT NULL AND firsts.fm = f.sales_month THEN f.sales_amount END')}, 0) AS new_revenue,
       coalesce({tot('CASE WHEN f.customer_key IS NOT NULL AND firsts.fm < f.sales_month THEN f.sales_amount END')}, 0) AS returning_revenue,
       coalesce({tot('CASE WHEN f.customer_key IS NULL THEN f.sales_amount END')}, 0) AS unknown_revenue,
       CAST(COUNT(DISTINCT CASE WHEN firsts.fm = f.sales_month THEN f.customer_key END) AS BIGINT) AS new_customers,
       CAST(COUNT(DISTINCT CASE WHEN firsts.fm < f.sales_month THEN f.customer_key END) AS BIGINT) AS returning_customers
FROM f LEFT JOIN firsts USING (customer_key)
GROUP BY 1 ORDER BY 1
"""

RFM_SCORES_SQL = """
WITH a AS (SELECT max(date_key) AS as_of FROM dim_date),
p AS (
  SELECT customer_key, CAST(datediff('day', max(order_date), (SELECT as_of FROM a)) AS BIGINT) AS recency_days,
         CAST(COUNT(DISTINCT order_id) AS BIGINT) AS frequency,
         CAST(coalesce(SUM(sales_amount), 0) AS DECIMAL(38,2)) AS monetary
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL
    AND order_date <= (SELECT as_of FROM a)
  GROUP BY 1
), k AS (
  SELECT *, RANK() OVER (ORDER BY recency_days DESC) - 1 AS kr,
         RANK() OVER (ORDER BY frequency) - 1 AS kf,
         RANK() OVER (ORDER BY monetary) - 1 AS km,
         COUNT(*) OVER () AS n
  FROM p
)
SELECT customer_key, recency_days, frequency, monetary,
       CAST(1 + (5 * kr) // n AS BIGINT) AS r_score, CAST(1 + (5 * kf) // n AS BIGINT) AS f_score,
       CAST(1 + (5 * km) // n AS BIGINT) AS m_score,
       CAST(1 + (5 * kr) // n AS VARCHAR) || CAST(1 + (5 * kf) // n AS VARCHAR) || CAST(1 + (5 * km) // n AS VARCHAR) AS rfm_cell
FROM k
"""

REPEAT_PURCHASE_GAPS_SQL = f"""
WITH d AS (SELECT DISTINCT customer_key, order_date FROM fact_sales
           WHERE customer_key IS NOT NULL AND order_date IS NOT NULL),
g AS (SELECT *, datediff('day', LAG(order_date) OVER (PARTITION BY customer_key ORDER BY order_date), order_date) AS gap FROM d)
SELECT customer_key, CAST(COUNT(*) AS BIGINT) AS purchase_days, min(order_date) AS first_purchase,
       max(order_date) AS last_purchase,
       CASE WHEN COUNT(*) > 1 THEN {div2('datediff(' + "'day'" + ', min(order_date), max(order_date))', 'COUNT(*) - 1')} END AS avg_gap_days,
       CAST(max(gap) AS BIGINT) AS max_gap_days
FROM g GROUP BY 1
"""

LAPSED_CUSTOMERS_SQL = f"""
WITH a AS (SELECT max(date_key) AS as_of FROM dim_date)
SELECT customer_key, max(order_date) AS last_order_date,
       CAST(datediff('day', max(order_date), (SELECT as_of FROM a)) AS BIGINT) AS days_since_last,
       {tot('sales_amount')} AS lifetime_revenue,
       datediff('day', max(order_date), (SELECT as_of FROM a)) > 180 AS lapsed
FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL AND order_date <= (SELECT as_of FROM a)
GROUP BY 1
"""

SEGMENT_MONTHLY_MIX_SQL = f"""
WITH j AS (
  SELECT {month('f.order_date')} AS sales_month,
         CASE lower(trim(c.segment)) WHEN 'consumer' THEN 'Consumer' WHEN 'corporate' THEN 'Corporate'
              WHEN 'home office' THEN 'Home Office' ELSE trim(c.segment) END AS segment,
         f.customer_key, f.sales_amount
  FROM fact_sales f JOIN dim_customers c ON f.customer_key = c.customer_key
  WHERE f.order_date IS NOT NULL
), g AS (SELECT sales_month, segment, {tot('sales_amount')} AS revenue,
                CAST(COUNT(DISTINCT customer_key) AS BIGINT) AS customers FROM j GROUP BY 1, 2)
SELECT sales_month, segment, revenue, customers,
       {pct('revenue', 'SUM(revenue) OVER (PARTITION BY sales_month)')} AS revenue_share_pct
FROM g
"""

_ORDERS = """
SELECT order_id, COUNT(*) AS lines, coalesce(SUM(sales_amount), 0) AS value, min(order_date) AS order_date
FROM fact_sales WHERE order_id IS NOT NULL GROUP BY 1 HAVING min(order_date) IS NOT NULL
"""

BASKET_STATISTICS_SQL = f"""
WITH o AS ({_ORDERS})
SELECT {month('order_date')} AS order_month, CAST(COUNT(*) AS BIGINT) AS orders, CAST(SUM(lines) AS BIGINT) AS lines,
       {div2('SUM(lines)', 'COUNT(*)')} AS avg_lines_per_order,
       {div2('SUM(value)', 'COUNT(*)')} AS avg_order_value,
       CAST(max(lines) AS BIGINT) AS max_lines
FROM o GROUP BY 1 ORDER BY 1
"""

ORDER_VALUE_PERCENTILES_SQL = f"""
WITH o AS (SELECT {month('order_date')} AS order_month, CAST(value AS DECIMAL(38,2)) AS value FROM ({_ORDERS})),
r AS (SELECT *, ROW_NUMBER() OVER (PARTITION BY order_month ORDER BY value) AS rn,
             COUNT(*) OVER (PARTITION BY order_month) AS n FROM o)
SELECT order_month, CAST(max(n) AS BIGINT) AS orders,
       max(CASE WHEN rn = (50 * n + 99) // 100 THEN value END) AS p50_order_value,
       max(CASE WHEN rn = (90 * n + 99) // 100 THEN value END) AS p90_order_value,
       max(CASE WHEN rn = (99 * n + 99) // 100 THEN value END) AS p99_order_value
FROM r GROUP BY 1 ORDER BY 1
"""

CUSTOMER_VALUE_MIGRATION_SQL = """
WITH y AS (
  SELECT year(order_date) AS yr, customer_key, CAST(SUM(sales_amount) AS DECIMAL(38,2)) AS rev
  FROM fact_sales WHERE customer_key IS NOT NULL AND year(order_date) IN (2024, 2025) GROUP BY 1, 2
), q AS (
  SELECT *, NTILE(4) OVER (PARTITION BY yr ORDER BY rev DESC NULLS LAST, customer_key) AS qt FROM y
), a AS (SELECT * FROM q WHERE yr = 2024), b AS (SELECT * FROM q WHERE yr = 2025)
SELECT CAST(coalesce(a.qt, 0) AS BIGINT) AS from_quartile, CAST(coalesce(b.qt, 0) AS BIGINT) AS to_quartile,
       CAST(COUNT(*) AS BIGINT) AS customers,
       CAST(SUM(a.rev) AS DECIMAL(38,2)) AS revenue_from_year, CAST(SUM(b.rev) AS DECIMAL(38,2)) AS revenue_to_year
FROM a FULL OUTER JOIN b ON a.customer_key = b.customer_key
GROUP BY 1, 2 ORDER BY 1, 2
"""

COHORT_REVENUE_RETENTION_SQL = f"""
WITH p AS (
  SELECT customer_key, {month('order_date')} AS m, SUM(sales_amount) AS rev
  FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IS NOT NULL GROUP BY 1, 2
), c AS (SELECT *, min(m) OVER (PARTITION BY customer_key) AS cohort_month FROM p),
g AS (
  SELECT cohort_month, CAST(datediff('month', cohort_month, m) AS BIGINT) AS months_since,
         {tot('rev')} AS revenue, CAST(COUNT(*) AS BIGINT) AS active_customers
  FROM c GROUP BY 1, 2
)
SELECT cohort_month, months_since, revenue, active_customers,
       {pct('revenue', 'max(CASE WHEN months_since = 0 THEN revenue END) OVER (PARTITION BY cohort_month)')} AS revenue_retention_pct
FROM g
"""
