"""SQL fragments for the DuckDB statements beside each query module.

The statements are written for DuckDB over the same Parquet tables
(registered as views under their table names) and serve as independent
checks of the DataFrame plans.  DuckDB divides decimals in floating point, so
these fragments round ratios exactly in 128-bit integers instead: for a
percentage ``100 * n / d`` with n and d in cents, the value rounded half away
from zero to 2 places is ``sign(n*d) * floor((2*10000*|n| + |d|) / (2*|d|)) / 100``.
"""

from __future__ import annotations


def cents(x: str) -> str:
    return f"CAST(({x}) * 100 AS HUGEINT)"


def pct(n: str, d: str, scale: int = 100) -> str:
    """``n / d * scale`` rounded half away from zero to 2 places, exactly; null if d is 0."""
    N, D = cents(n), cents(d)
    k = scale * 100
    q = f"((2 * {k} * abs({N}) + abs({D})) // (2 * abs({D})))"
    return (
        f"(CASE WHEN ({d}) <> 0 THEN CAST(CAST(sign({N}) * sign({D}) * {q} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END)"
    )


def div2(n: str, d: str) -> str:
    """``n / d`` rounded half away from zero to 2 places (n in cents, d an integer count)."""
    N = cents(n)
    D = f"CAST(({d}) AS HUGEINT)"
    q = f"((2 * abs({N}) + abs({D})) // (2 * abs({D})))"
    return f"(CASE WHEN ({d}) <> 0 THEN CAST(CAST(sign({N}) * sign({D}) * {q} AS DECIMAL(38,0)) * 0.01 AS DECIMAL(38,2)) END)"


def ge(n: str, d: str, t: str) -> str:
    """Exact test ``n / d >= t``; null when d is 0 or null."""
    return f"(CASE WHEN ({d}) > 0 THEN ({n}) >= ({d}) * {t} WHEN ({d}) < 0 THEN ({n}) <= ({d}) * {t} END)"


def growth_tier(n: str, d: str) -> str:
    return (
        f"CASE WHEN {ge(n, d, '0.10')} THEN 'Tier 1: High Growth' "
        f"WHEN {ge(n, d, '0')} THEN 'Tier 2: Stable Growth' "
        f"WHEN {ge(n, d, '-0.10')} THEN 'Tier 3: Mild Decline' "
        f"WHEN NOT {ge(n, d, '-0.10')} THEN 'Tier 4: At Risk' "
        f"ELSE 'Tier 5: Baseline (No Prior Data)' END"
    )


def margin_flag(p: str, r: str) -> str:
    return (
        f"CASE WHEN {ge(p, r, '0.25')} THEN 'Healthy Margin' "
        f"WHEN {ge(p, r, '0.10')} THEN 'Watch List' "
        f"WHEN {ge(p, r, '0')} THEN 'Thin Margin' ELSE 'Loss-Making' END"
    )


def yoy_flag(n: str, d: str) -> str:
    return (
        f"CASE WHEN {ge(n, d, '0')} IS NULL THEN 'No Prior Year Data' "
        f"WHEN {ge(n, d, '0.15')} THEN 'Accelerating' "
        f"WHEN {ge(n, d, '0')} THEN 'Steady' ELSE 'Declining' END"
    )


def trend_flag(cur: str, prev: str) -> str:
    return (
        f"CASE WHEN {prev} IS NULL THEN 'First Month On Record' WHEN {cur} > {prev} THEN 'Growth' "
        f"WHEN {cur} < {prev} THEN 'Decline' ELSE 'Flat' END"
    )


def month(c: str) -> str:
    return f"CAST(date_trunc('month', {c}) AS DATE)"


def tot(x: str) -> str:
    return f"CAST(SUM({x}) AS DECIMAL(38,2))"


def div_scaled(n: str, d: str, places: int) -> str:
    """``n / d`` for integer n and d, rounded half away from zero to ``places`` decimals."""
    k = 10 ** places
    N = f"CAST(({n}) AS HUGEINT)"
    D = f"CAST(({d}) AS HUGEINT)"
    q = f"((2 * {k} * abs({N}) + abs({D})) // (2 * abs({D})))"
    return (
        f"(CASE WHEN ({d}) <> 0 THEN CAST(CAST(sign({N}) * sign({D}) * {q} AS DECIMAL(38,0)) "
        f"* CAST(1 AS DECIMAL(38,{places})) / {k} AS DECIMAL(38,{places})) END)"
    )


# --------------------------------------------------------------------------- export text rules

def _ws_literal() -> str:
    from starmart.functions.text import WHITESPACE

    return "'" + WHITESPACE.replace("'", "''") + "'"


def trimmed(c: str) -> str:
    """The field trimmed of Unicode white space, empty text as null."""
    return f"nullif(trim({c}, {_ws_literal()}), '')"


def sql_date(t: str) -> str:
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)"


def sql_money(t: str) -> str:
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+([.][0-9]{{1,2}})?') THEN TRY_CAST({t} AS DECIMAL(18,2)) END)"


def sql_integer(t: str) -> str:
    return f"(CASE WHEN regexp_full_match({t}, '-?[0-9]+') THEN TRY_CAST({t} AS BIGINT) END)"


def sql_fraction(t: str) -> str:
    return f"(CASE WHEN regexp_full_match({t}, '[0-9]+([.][0-9]+)?') THEN TRY_CAST({t} AS DECIMAL(9,4)) END)"


EXPORT_TEXT = (
    "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment", "country",
    "city", "state", "postal_code", "region", "market", "product_id", "category", "sub_category",
    "product_name", "sales", "quantity", "discount", "profit",
)
EXPORT_PARSERS = {"order_date": sql_date, "ship_date": sql_date, "sales": sql_money, "profit": sql_money,
                  "quantity": sql_integer, "discount": sql_fraction}
EXPORT_REQUIRED = ("row_id", "order_id", "order_date", "customer_id", "product_id")


def export_trimmed(source: str = "order_export") -> str:
    """A subquery: the raw export with each text field trimmed as ``t_<field>``."""
    cols = ", ".join(f"{trimmed(c)} AS t_{c}" for c in EXPORT_TEXT)
    return f"(SELECT *, {cols} FROM {source})"


def typed_field(c: str) -> str:
    return EXPORT_PARSERS[c](f"t_{c}") if c in EXPORT_PARSERS else f"t_{c}"


def bad_field(c: str) -> str:
    return f"(t_{c} IS NOT NULL AND {EXPORT_PARSERS[c](f't_{c}')} IS NULL)"


def export_reason(fields=None) -> str:
    """First malformed field in export order, else first missing required field (over trimmed columns)."""
    fields = [c for c in EXPORT_TEXT if c in EXPORT_PARSERS and (fields is None or c in fields)]
    parts = [f"WHEN {bad_field(c)} THEN 'bad:{c}'" for c in fields]
    parts += [f"WHEN {'row_id' if c == 'row_id' else 't_' + c} IS NULL THEN 'missing:{c}'" for c in EXPORT_REQUIRED]
    return "(CASE " + " ".join(parts) + " END)"


def surrogate(prefix: str, *cols: str) -> str:
    parts = ", ".join(f"CASE WHEN {c} IS NULL THEN '∅' ELSE CAST(length({c}) AS VARCHAR) || ':' || {c} END" for c in cols)
    return f"('{prefix}' || sha256(concat_ws('|', {parts})))"
