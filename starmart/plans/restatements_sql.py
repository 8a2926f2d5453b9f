"""An independent DuckDB statement of the restatement report: every line is looked up anew at each month-end."""

MONTHLY_REVENUE_RESTATEMENTS_SQL = """
WITH counting AS (
    SELECT DISTINCT row_id, date_trunc('month', exported_at AT TIME ZONE 'UTC')::DATE AS known, exported_at,
           try_strptime(trim(order_date), '%Y-%m-%d')::DATE AS order_date, CAST(trim(sales) AS DECIMAL(38, 2)) AS sales
    FROM order_export
    WHERE regexp_full_match(trim(order_date), '\\d{4}-\\d\\d-\\d\\d') AND try_strptime(trim(order_date), '%Y-%m-%d') IS NOT NULL
      AND regexp_full_match(trim(sales), '-?\\d+(\\.\\d{1,2})?')
), month_ends AS (
    SELECT unnest(generate_series(min(known), max(known), INTERVAL 1 MONTH))::DATE AS known_month FROM counting
), standing AS (
    SELECT known_month, row_id, arg_max(order_date, exported_at) AS order_date, arg_max(sales, exported_at) AS sales
    FROM month_ends JOIN counting ON known <= known_month GROUP BY ALL
), monthly AS (
    SELECT known_month, date_trunc('month', order_date)::DATE AS sales_month, sum(sales) AS revenue, count(*) AS lines
    FROM standing GROUP BY ALL
)
SELECT now.known_month, now.sales_month, CAST(now.revenue AS DECIMAL(38, 2)) AS revenue, now.lines,
       CAST(now.revenue - earlier.revenue AS DECIMAL(38, 2)) AS revenue_change
FROM monthly AS now LEFT JOIN monthly AS earlier
  ON earlier.sales_month = now.sales_month AND earlier.known_month = now.known_month - INTERVAL 1 MONTH
"""
