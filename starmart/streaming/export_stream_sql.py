"""Independent DuckDB statements of the final results of the export stream jobs."""

from starmart.plans.sqlbits import export_reason, export_trimmed, sql_date, sql_money, trimmed, typed_field

_LOADED = ("order_id", "order_date", "ship_date", "ship_mode", "customer_id", "product_id", "quantity", "sales",
           "discount", "profit")

INCREMENTAL_EXPORT_LOAD_SQL = f"""
SELECT row_id, {", ".join(f"{typed_field(c)} AS {c}" for c in _LOADED)}, source_file, exported_at
FROM {export_trimmed()} WHERE {export_reason()} IS NULL
"""

STREAM_DEDUP_EXPORT_SQL = "SELECT DISTINCT * FROM order_export"

STREAM_LATE_ROWS_SQL = f"""
SELECT row_id, source_file, {sql_date(trimmed('order_date'))} AS order_date, exported_at,
       CAST(datediff('day', {sql_date(trimmed('order_date'))}, CAST(exported_at AS DATE)) AS BIGINT) AS lag
FROM order_export
WHERE datediff('day', {sql_date(trimmed('order_date'))}, CAST(exported_at AS DATE)) > 7
"""

_STREAM_REASON = export_reason(fields=("order_date", "ship_date", "sales", "profit", "quantity"))

STREAM_FILE_QUALITY_SQL = f"""
WITH t AS (SELECT * FROM {export_trimmed()}),
first_seen AS (SELECT row_id, min(exported_at) AS first_at FROM order_export GROUP BY 1),
f AS (
  SELECT source_file, CAST(COUNT(*) AS BIGINT) AS total_rows,
         CAST(COUNT(*) FILTER (WHERE {_STREAM_REASON} IS NOT NULL) AS BIGINT) AS rejected_rows,
         CAST(COUNT(*) - COUNT(DISTINCT (row_id, exported_at)) AS BIGINT) AS repeated_rows
  FROM t GROUP BY 1
),
c AS (
  SELECT o.source_file, COUNT(DISTINCT o.row_id) AS corrections
  FROM order_export o JOIN first_seen s USING (row_id) WHERE o.exported_at > s.first_at GROUP BY 1
)
SELECT f.source_file, total_rows, rejected_rows, repeated_rows, CAST(coalesce(c.corrections, 0) AS BIGINT) AS corrections
FROM f LEFT JOIN c USING (source_file)
"""

STREAM_MONTHLY_REVENUE_SQL = f"""
WITH a AS (
  SELECT row_id, exported_at, {sql_date(trimmed('order_date'))} AS d, {sql_money(trimmed('sales'))} AS s,
         {trimmed('order_id')} AS o
  FROM order_export
  WHERE {sql_date(trimmed('order_date'))} IS NOT NULL AND {sql_money(trimmed('sales'))} IS NOT NULL
), cur AS (SELECT * FROM a QUALIFY ROW_NUMBER() OVER (PARTITION BY row_id ORDER BY exported_at DESC) = 1)
SELECT CAST(date_trunc('month', d) AS DATE) AS sales_month, CAST(SUM(s) AS DECIMAL(38,2)) AS revenue,
       CAST(COUNT(*) AS BIGINT) AS lines, CAST(COUNT(DISTINCT o) AS BIGINT) AS orders
FROM cur GROUP BY 1
"""
