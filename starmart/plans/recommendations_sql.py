"""An independent DuckDB statement of the recommendations: it scores all companions of every product bought."""

PRODUCT_RECOMMENDATIONS_SQL = """
WITH basket AS (SELECT DISTINCT order_id, product_key FROM fact_sales WHERE order_id IS NOT NULL AND product_key IS NOT NULL),
support AS (SELECT product_key, count(*) AS n FROM basket GROUP BY 1),
together AS (
    SELECT a.product_key AS a, p.product_key AS p, count(*) AS n
    FROM basket AS a JOIN basket AS p ON a.order_id = p.order_id AND a.product_key <> p.product_key GROUP BY 1, 2 HAVING count(*) >= 5
), bought AS (SELECT DISTINCT customer_key, product_key FROM fact_sales WHERE customer_key IS NOT NULL AND product_key IS NOT NULL),
scored AS (
    SELECT b.customer_key, t.p AS product_key, t.n::DOUBLE / s.n AS score, t.a AS because_of
    FROM bought AS b JOIN together AS t ON t.a = b.product_key JOIN support AS s ON s.product_key = t.a
    WHERE NOT EXISTS (SELECT 1 FROM bought AS o WHERE o.customer_key = b.customer_key AND o.product_key = t.p)
), best AS (
    SELECT * FROM scored QUALIFY row_number() OVER (PARTITION BY customer_key, product_key ORDER BY score DESC, because_of) = 1
)
SELECT customer_key, row_number() OVER (PARTITION BY customer_key ORDER BY score DESC, product_key) AS product_rank,
       product_key, score, because_of
FROM best QUALIFY product_rank <= 10
"""
