"""Independent DuckDB statements of the payback and margin-driver reports."""

ACQUISITION_PAYBACK_SQL = """
WITH latest AS (
    SELECT spend_month, upper(trim(market)) AS market, channel, arg_max(struct_pack(a := amount), (reported_at, spend_id)).a AS amount
    FROM marketing_spend GROUP BY ALL
), cells AS (
    SELECT spend_month, market, CAST(sum(amount) AS DECIMAL(38, 2)) AS spend FROM latest GROUP BY ALL
), lines AS (
    SELECT * FROM fact_sales WHERE customer_key IS NOT NULL AND order_date IN (SELECT date_key FROM dim_date)
), firsts AS (
    SELECT customer_key, order_date, market FROM (
        SELECT l.customer_key, l.order_date, upper(trim(m.market)) AS market,
               row_number() OVER (PARTITION BY l.customer_key ORDER BY l.order_date, l.order_line_key, upper(trim(m.market)) NULLS LAST) AS n
        FROM lines AS l LEFT JOIN dim_locations AS m USING (location_key)) WHERE n = 1
), won AS (
    SELECT customer_key, market, CAST(date_trunc('month', order_date) AS DATE) AS spend_month FROM firsts
), counts AS (SELECT spend_month, market, count(*) AS n FROM won GROUP BY ALL),
earned AS (
    SELECT c.spend_month, c.market, n.i, sum(l.profit_amount) FILTER (WHERE l.order_date < c.spend_month + to_months(CAST(n.i AS INTEGER) + 1)) AS profit
    FROM cells AS c JOIN won USING (spend_month, market) JOIN lines AS l USING (customer_key), range(0, 24) AS n(i) GROUP BY ALL
), crossed AS (
    SELECT e.spend_month, e.market, min(i) AS payback_months FROM earned AS e JOIN cells USING (spend_month, market)
    WHERE coalesce(profit, 0) >= spend GROUP BY ALL
), profits AS (
    SELECT spend_month, market, sum(profit_amount) AS profit FROM won JOIN lines USING (customer_key) GROUP BY ALL
)
SELECT spend_month, market, spend, coalesce(counts.n, 0) AS new_customers,
       CAST(coalesce(profit, 0) AS DECIMAL(38, 2)) AS profit_to_date, payback_months
FROM cells LEFT JOIN counts USING (spend_month, market) LEFT JOIN profits USING (spend_month, market) LEFT JOIN crossed USING (spend_month, market)
"""

MARGIN_CHANGE_DRIVERS_SQL = """
WITH joined AS (
    SELECT d.year_number AS y, lower(trim(p.category)) AS c, lower(trim(p.sub_category)) AS s, f.sales_amount, f.profit_amount
    FROM fact_sales AS f JOIN dim_date AS d ON f.order_date = d.date_key JOIN dim_products AS p USING (product_key)
), g AS (
    SELECT y, c, s, coalesce(sum(sales_amount), 0)::DOUBLE AS r, coalesce(sum(profit_amount), 0)::DOUBLE AS p FROM joined GROUP BY ALL
), t AS (SELECT y, sum(r) AS rt, sum(p) AS pt FROM g GROUP BY ALL),
pairs AS (
    SELECT coalesce(a.y, b.y + 1) AS y, coalesce(a.c, b.c) AS c, coalesce(a.s, b.s) AS s,
           coalesce(a.r, 0) AS r, coalesce(a.p, 0) AS p, coalesce(b.r, 0) AS r0, coalesce(b.p, 0) AS p0
    FROM g AS a FULL JOIN g AS b ON a.y = b.y + 1 AND a.c IS NOT DISTINCT FROM b.c AND a.s IS NOT DISTINCT FROM b.s
), effects AS (
    SELECT pairs.*, CASE WHEN r = 0 OR r0 = 0 THEN 0 ELSE r / t.rt * (p / r - p0 / r0) END AS rate,
           (p - t0.pt / t0.rt * r) / t.rt - (p0 - t0.pt / t0.rt * r0) / t0.rt AS total
    FROM pairs JOIN t ON t.y = pairs.y JOIN t AS t0 ON t0.y = pairs.y - 1
)
SELECT y AS year_number, c AS category, s AS sub_category, 100 * rate AS rate_effect, 100 * (total - rate) AS mix_effect, 100 * total AS total_effect
FROM effects
"""
