"""Independent DuckDB statements of the product, calendar and geography analyses in ``products.py``."""

from starmart.plans.sqlbits import div2, margin_flag, pct, tot

_CATEGORY = ("CASE lower(trim(p.category)) WHEN 'furniture' THEN 'Furniture' WHEN 'office supplies' "
             "THEN 'Office Supplies' WHEN 'technology' THEN 'Technology' ELSE trim(p.category) END")

SUBCATEGORY_MARGIN_SQL = f"""
WITH g AS (
  SELECT {_CATEGORY} AS category, trim(p.sub_category) AS sub_category,
         {tot('f.sales_amount')} AS revenue, {tot('f.profit_amount')} AS profit
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key GROUP BY 1, 2
)
SELECT category, sub_category, revenue, profit, {pct('profit', 'revenue')} AS gross_margin_pct,
       {margin_flag('profit', 'revenue')} AS margin_health_flag
FROM g
"""

TOP_PRODUCTS_PER_CATEGORY_SQL = f"""
WITH r AS (SELECT product_key, {tot('sales_amount')} AS revenue FROM fact_sales
           WHERE product_key IS NOT NULL GROUP BY 1),
a AS (SELECT product_key, arg_max(category, (standard_price, product_name)) AS category,
             arg_max(product_name, (standard_price, product_name)) AS product_name
      FROM dim_products GROUP BY 1),
j AS (SELECT CASE lower(trim(a.category)) WHEN 'furniture' THEN 'Furniture' WHEN 'office supplies'
             THEN 'Office Supplies' WHEN 'technology' THEN 'Technology' ELSE trim(a.category) END AS category,
             r.product_key, a.product_name, r.revenue
      FROM r JOIN a USING (product_key) WHERE r.revenue IS NOT NULL),
k AS (SELECT *, RANK() OVER (PARTITION BY category ORDER BY revenue DESC) AS revenue_rank FROM j)
SELECT category, CAST(revenue_rank AS BIGINT) AS revenue_rank, product_key, product_name, revenue
FROM k WHERE revenue_rank <= 10
"""

PRODUCT_ABC_CLASSES_SQL = f"""
WITH r AS (SELECT product_key, {tot('sales_amount')} AS revenue FROM fact_sales
           WHERE product_key IS NOT NULL GROUP BY 1),
p AS (SELECT *, SUM(revenue) OVER (ORDER BY revenue DESC, product_key
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum,
             SUM(revenue) OVER () AS total
      FROM r WHERE revenue > 0)
SELECT product_key, revenue, {pct('cum', 'total')} AS cumulative_share_pct,
       CASE WHEN cum - revenue < 0.80 * total THEN 'A' WHEN cum - revenue < 0.95 * total THEN 'B' ELSE 'C' END AS abc_class
FROM p
UNION ALL
SELECT product_key, revenue, CAST(NULL AS DECIMAL(38,2)), 'C' FROM r WHERE revenue IS NULL OR revenue <= 0
"""

PRICE_REALIZATION_SQL = f"""
WITH g AS (
  SELECT f.product_key, p.standard_price, CAST(SUM(f.quantity) AS BIGINT) AS units, {tot('f.sales_amount')} AS revenue
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.quantity > 0 AND f.sales_amount IS NOT NULL GROUP BY 1, 2
)
SELECT product_key, standard_price, units, revenue, {div2('revenue', 'units')} AS realized_unit_price,
       {pct('revenue', 'units * standard_price')} AS realization_pct
FROM g
"""

DISCOUNT_BAND_MARGIN_SQL = f"""
SELECT discount_pct, CAST(COUNT(*) AS BIGINT) AS lines, CAST(SUM(quantity) AS BIGINT) AS units,
       {tot('sales_amount')} AS revenue, {tot('profit_amount')} AS profit,
       {pct('SUM(profit_amount)', 'SUM(sales_amount)')} AS gross_margin_pct,
       CAST(COUNT(*) FILTER (WHERE profit_amount < 0) AS BIGINT) AS loss_lines
FROM fact_sales GROUP BY 1 ORDER BY 1 NULLS FIRST
"""

SHIP_LEAD_TIME_SQL = f"""
WITH f AS (
  SELECT CASE lower(trim(ship_mode)) WHEN 'standard class' THEN 'Standard Class' WHEN 'second class' THEN 'Second Class'
              WHEN 'first class' THEN 'First Class' WHEN 'same day' THEN 'Same Day' ELSE lower(trim(ship_mode)) END AS ship_mode,
         order_date, ship_date, datediff('day', order_date, ship_date) AS lead
  FROM fact_sales WHERE order_date IS NOT NULL
)
SELECT ship_mode, CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(ship_date) AS BIGINT) AS shipped_lines,
       {div2('SUM(lead)', 'COUNT(ship_date)')} AS avg_lead_days,
       CAST(min(lead) AS BIGINT) AS min_lead_days, CAST(max(lead) AS BIGINT) AS max_lead_days,
       CAST(COUNT(*) FILTER (WHERE ship_date < order_date) AS BIGINT) AS early_lines,
       CAST(COUNT(*) FILTER (WHERE ship_date IS NULL) AS BIGINT) AS unshipped_lines
FROM f GROUP BY 1
"""

FISCAL_QUARTER_REVENUE_SQL = f"""
WITH g AS (
  SELECT d.fiscal_year, d.quarter_number, {tot('f.sales_amount')} AS revenue, {tot('f.profit_amount')} AS profit,
         CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS orders, CAST(COUNT(DISTINCT f.order_date) AS BIGINT) AS days_with_sales
  FROM fact_sales f JOIN dim_date d ON f.order_date = d.date_key GROUP BY 1, 2
), s AS (SELECT fiscal_year, quarter_number, min(date_key) AS start FROM dim_date GROUP BY 1, 2)
SELECT g.fiscal_year, g.quarter_number, revenue, profit, orders, days_with_sales,
       CAST(SUM(revenue) OVER (PARTITION BY g.fiscal_year ORDER BY s.start
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(38,2)) AS running_fiscal_revenue
FROM g JOIN s USING (fiscal_year, quarter_number)
"""

WEEKDAY_REVENUE_SQL = f"""
WITH g AS (
  SELECT d.day_name, bool_or(d.is_weekend) AS is_weekend, {tot('f.sales_amount')} AS revenue,
         CAST(COUNT(*) AS BIGINT) AS lines
  FROM fact_sales f JOIN dim_date d ON f.order_date = d.date_key GROUP BY 1
), c AS (SELECT day_name, CAST(COUNT(*) AS BIGINT) AS calendar_days FROM dim_date GROUP BY 1)
SELECT g.day_name, g.is_weekend, g.revenue, c.calendar_days, {div2('g.revenue', 'c.calendar_days')} AS avg_daily_revenue,
       g.lines
FROM g JOIN c USING (day_name)
"""

DAILY_REVENUE_ANOMALIES_SQL = """
WITH r AS (
  SELECT d.date_key, CAST(coalesce(SUM(f.sales_amount), 0) AS DECIMAL(38,2)) AS revenue
  FROM dim_date d LEFT JOIN fact_sales f ON f.order_date = d.date_key GROUP BY 1
), w AS (
  SELECT *, COUNT(*) OVER t AS n, avg(CAST(revenue AS DOUBLE)) OVER t AS m, stddev_pop(CAST(revenue AS DOUBLE)) OVER t AS s
  FROM r WINDOW t AS (ORDER BY date_key RANGE BETWEEN INTERVAL 28 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)
), z AS (
  SELECT date_key, revenue, CASE WHEN n = 28 THEN m END AS trailing_mean, CASE WHEN n = 28 THEN s END AS trailing_std
  FROM w
)
SELECT *, CASE WHEN trailing_std IS NOT NULL AND trailing_std <> 0
               THEN (CAST(revenue AS DOUBLE) - trailing_mean) / trailing_std END AS z_score,
       coalesce(abs(CASE WHEN trailing_std IS NOT NULL AND trailing_std <> 0
               THEN (CAST(revenue AS DOUBLE) - trailing_mean) / trailing_std END) > 3, false) AS anomaly
FROM z ORDER BY date_key
"""

GEOGRAPHY_DRILLDOWN_SQL = f"""
WITH g AS (
  SELECT GROUPING(l.market, l.country, l.region, l.state, l.city) AS gid,
         l.market, l.country, l.region, l.state, l.city,
         {tot('f.sales_amount')} AS revenue, CAST(COUNT(DISTINCT f.order_id) AS BIGINT) AS orders
  FROM fact_sales f JOIN dim_locations l ON f.location_key = l.location_key
  GROUP BY ROLLUP (l.market, l.country, l.region, l.state, l.city)
)
SELECT CASE gid WHEN 0 THEN 'city' WHEN 1 THEN 'state' WHEN 3 THEN 'region' WHEN 7 THEN 'country'
                WHEN 15 THEN 'market' ELSE 'total' END AS geo_level,
       market, country, region, state, city, revenue, orders
FROM g
"""

PRODUCT_PAIR_AFFINITY_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_key FROM fact_sales WHERE order_id IS NOT NULL AND product_key IS NOT NULL),
s AS (SELECT product_key, COUNT(*) AS n FROM b GROUP BY 1),
t AS (SELECT COUNT(DISTINCT order_id) AS total FROM b),
p AS (SELECT x.product_key AS product_a, y.product_key AS product_b, COUNT(*) AS together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_key < y.product_key GROUP BY 1, 2 HAVING COUNT(*) >= 5)
SELECT product_a, product_b, CAST(together AS BIGINT) AS orders_together, CAST(sa.n AS BIGINT) AS orders_a,
       CAST(sb.n AS BIGINT) AS orders_b, CAST(together AS DOUBLE) * t.total / (CAST(sa.n AS DOUBLE) * sb.n) AS lift
FROM p JOIN s sa ON sa.product_key = p.product_a JOIN s sb ON sb.product_key = p.product_b, t
"""

FREQUENT_PRODUCT_SETS_SQL = """
WITH b AS (SELECT DISTINCT order_id, product_key AS item FROM fact_sales WHERE order_id IS NOT NULL AND product_key IS NOT NULL),
one AS (SELECT [item] AS itemset, 1 AS size, COUNT(*) AS orders FROM b GROUP BY item HAVING COUNT(*) >= 20),
two AS (SELECT [x.item, y.item] AS itemset, 2 AS size, COUNT(*) AS orders FROM b x JOIN b y
        ON x.order_id = y.order_id AND x.item < y.item GROUP BY x.item, y.item HAVING COUNT(*) >= 20),
three AS (SELECT [x.item, y.item, z.item] AS itemset, 3 AS size, COUNT(*) AS orders FROM b x
          JOIN b y ON x.order_id = y.order_id AND x.item < y.item
          JOIN b z ON x.order_id = z.order_id AND y.item < z.item
          GROUP BY x.item, y.item, z.item HAVING COUNT(*) >= 20)
SELECT itemset, CAST(size AS BIGINT) AS size, CAST(orders AS BIGINT) AS orders FROM one
UNION ALL SELECT itemset, CAST(size AS BIGINT), CAST(orders AS BIGINT) FROM two
UNION ALL SELECT itemset, CAST(size AS BIGINT), CAST(orders AS BIGINT) FROM three
"""

DISCOUNT_ELASTICITY_SQL = """
SELECT trim(p.sub_category) AS sub_category, CAST(COUNT(*) AS BIGINT) AS n,
       CASE WHEN COUNT(*) >= 2 AND min(f.discount_pct) <> max(f.discount_pct)
            THEN regr_slope(CAST(f.quantity AS DOUBLE), CAST(f.discount_pct AS DOUBLE)) END AS slope,
       CASE WHEN COUNT(*) >= 2 AND min(f.discount_pct) <> max(f.discount_pct)
            THEN regr_intercept(CAST(f.quantity AS DOUBLE), CAST(f.discount_pct AS DOUBLE)) END AS intercept,
       CASE WHEN COUNT(*) >= 2 AND min(f.discount_pct) <> max(f.discount_pct) AND min(f.quantity) <> max(f.quantity)
            THEN regr_r2(CAST(f.quantity AS DOUBLE), CAST(f.discount_pct AS DOUBLE)) END AS r_squared
FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
WHERE f.quantity IS NOT NULL AND f.discount_pct IS NOT NULL
GROUP BY 1
"""

RETURN_RATES_SQL = f"""
WITH j AS (
  SELECT CAST(date_trunc('month', f.order_date) AS DATE) AS sales_month, {_CATEGORY} AS category, f.sales_amount AS s
  FROM fact_sales f JOIN dim_products p ON f.product_key = p.product_key
  WHERE f.order_date IS NOT NULL
), g AS (
  SELECT sales_month, category, CAST(COUNT(*) AS BIGINT) AS lines,
         CAST(COUNT(*) FILTER (WHERE s < 0) AS BIGINT) AS return_lines,
         CAST(coalesce(SUM(s) FILTER (WHERE s > 0), 0) AS DECIMAL(38,2)) AS gross_sales,
         CAST(coalesce(-SUM(s) FILTER (WHERE s < 0), 0) AS DECIMAL(38,2)) AS returned_amount
  FROM j GROUP BY 1, 2
)
SELECT sales_month, category, lines, return_lines, {pct('return_lines', 'lines')} AS return_line_pct,
       gross_sales, returned_amount, {pct('returned_amount', 'gross_sales')} AS returned_amount_pct
FROM g
"""

SHIPPING_PROMISE_BREACHES_SQL = """
WITH promise AS (
    SELECT lower(trim(ship_mode)) AS ship_mode, min(promised_days) AS promised_days FROM ship_modes GROUP BY 1
), lines AS (
    SELECT ship_mode, CAST(date_trunc('month', order_date) AS DATE) AS order_month, promised_days,
           (ship_date - order_date) - promised_days AS over
    FROM (SELECT lower(trim(ship_mode)) AS ship_mode, order_date, ship_date FROM fact_sales) JOIN promise USING (ship_mode)
    WHERE order_date IS NOT NULL AND ship_date IS NOT NULL AND promised_days IS NOT NULL
)
SELECT ship_mode, order_month, promised_days, count(*) AS shipped_lines, count(*) FILTER (WHERE over > 0) AS late_lines,
       round(CAST(100 * count(*) FILTER (WHERE over > 0) AS DOUBLE) / count(*), 2) AS late_pct,
       round(CAST(sum(over) FILTER (WHERE over > 0) AS DOUBLE) / nullif(count(*) FILTER (WHERE over > 0), 0), 2) AS avg_days_late
FROM lines GROUP BY ship_mode, order_month, promised_days
"""
