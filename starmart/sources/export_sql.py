"""Independent DuckDB statements of the export typing, quarantine, lateness and merge jobs."""

from starmart.plans.sqlbits import (
    EXPORT_PARSERS, EXPORT_TEXT, bad_field, export_reason, export_trimmed, sql_date, trimmed, typed_field,
)

_TYPED = ", ".join(f"{typed_field(c)} AS {c}" for c in EXPORT_TEXT)
_BAD = ", ".join(f"CASE WHEN {bad_field(c)} THEN '{c}' END" for c in EXPORT_TEXT if c in EXPORT_PARSERS)

TYPED_EXPORT_SQL = f"""
SELECT row_id, {_TYPED}, source_file, exported_at,
       list_filter([{_BAD}], lambda x: x IS NOT NULL) AS bad_fields
FROM {export_trimmed()}
"""

QUARANTINE_EXPORT_ROWS_SQL = f"""
SELECT row_id, source_file, exported_at, {export_reason()} AS reason
FROM {export_trimmed()} WHERE {export_reason()} IS NOT NULL
"""

LATE_EXPORT_ROWS_SQL = f"""
WITH d AS (
  SELECT source_file, datediff('day', {sql_date(trimmed('order_date'))}, CAST(exported_at AS DATE)) AS lag
  FROM order_export WHERE {sql_date(trimmed('order_date'))} IS NOT NULL
)
SELECT source_file, CAST(COUNT(*) AS BIGINT) AS rows_dated, CAST(COUNT(*) FILTER (WHERE lag > 7) AS BIGINT) AS late_rows,
       CAST(max(lag) AS BIGINT) AS max_lag_days
FROM d GROUP BY 1
"""

_UPSERT_REASON = export_reason(fields=("order_date", "ship_date", "sales", "profit", "quantity"))

UPSERT_EXPORT_ROWS_SQL = f"""
WITH t AS (SELECT * FROM {export_trimmed()}),
ok AS (
  SELECT row_id, {typed_field('order_id')} AS order_id, {typed_field('order_date')} AS order_date,
         {typed_field('ship_date')} AS ship_date, {typed_field('customer_id')} AS customer_id,
         {typed_field('product_id')} AS product_id, {typed_field('quantity')} AS quantity,
         {typed_field('sales')} AS sales, {typed_field('profit')} AS profit, exported_at
  FROM t WHERE {_UPSERT_REASON} IS NULL
),
cur AS (SELECT * FROM ok QUALIFY ROW_NUMBER() OVER (PARTITION BY row_id ORDER BY exported_at DESC) = 1),
v AS (SELECT row_id, COUNT(DISTINCT exported_at) AS n FROM order_export GROUP BY 1)
SELECT cur.*, CAST(v.n AS BIGINT) AS version_count FROM cur JOIN v USING (row_id)
"""

EXPORT_LAG_BY_DAY_SQL = f"""
WITH d AS (
  SELECT CAST(exported_at AS DATE) AS export_day, source_file,
         datediff('day', {sql_date(trimmed('order_date'))}, CAST(exported_at AS DATE)) AS lag
  FROM order_export
), f AS (SELECT export_day, CAST(COUNT(DISTINCT source_file) AS BIGINT) AS files, CAST(COUNT(*) AS BIGINT) AS rows
         FROM d GROUP BY 1),
l AS (SELECT export_day, COUNT(*) AS rows_dated, SUM(lag) AS s, max(lag) AS max_lag_days,
             COUNT(*) FILTER (WHERE lag > 7) AS late_rows
      FROM d WHERE lag IS NOT NULL GROUP BY 1)
SELECT f.export_day, f.files, f.rows, CAST(coalesce(l.rows_dated, 0) AS BIGINT) AS rows_dated,
       CASE WHEN l.rows_dated > 0 THEN CAST(CAST(sign(l.s) * ((2 * abs(CAST(l.s AS HUGEINT)) * 100 + l.rows_dated)
            // (2 * l.rows_dated)) AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END AS avg_lag_days,
       CAST(l.max_lag_days AS BIGINT) AS max_lag_days, CAST(coalesce(l.late_rows, 0) AS BIGINT) AS late_rows
FROM f LEFT JOIN l USING (export_day)
"""
