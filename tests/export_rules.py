"""Plain-Python statement of the export rules, used as a brute-force check."""

from __future__ import annotations

import datetime as dt
import re
from decimal import ROUND_HALF_UP, Decimal

TEXT = ("order_id", "order_date", "ship_date", "ship_mode", "customer_id", "customer_name", "segment", "country",
        "city", "state", "postal_code", "region", "market", "product_id", "category", "sub_category",
        "product_name", "sales", "quantity", "discount", "profit")
REQUIRED = ("row_id", "order_id", "order_date", "customer_id", "product_id")

DATE = re.compile(r"[0-9]{4}-[0-9]{2}-[0-9]{2}")
MONEY = re.compile(r"-?[0-9]+(\.[0-9]{1,2})?")
INTEGER = re.compile(r"-?[0-9]+")
FRACTION = re.compile(r"[0-9]+(\.[0-9]+)?")


def clean(v):
    if v is None:
        return None
    t = v.strip()
    return t or None


def p_date(v):
    t = clean(v)
    if t is None or not DATE.fullmatch(t):
        return None
    try:
        return dt.date.fromisoformat(t)
    except ValueError:
        return None


def p_money(v):
    t = clean(v)
    return Decimal(t) if t is not None and MONEY.fullmatch(t) else None


def p_int(v):
    t = clean(v)
    return int(t) if t is not None and INTEGER.fullmatch(t) else None


def p_fraction(v):
    t = clean(v)
    return Decimal(t).quantize(Decimal("0.0001"), ROUND_HALF_UP) if t is not None and FRACTION.fullmatch(t) else None


PARSERS = {"order_date": p_date, "ship_date": p_date, "sales": p_money, "profit": p_money,
           "quantity": p_int, "discount": p_fraction}


def typed(row: dict) -> dict:
    out = {"row_id": row["row_id"]}
    bad = []
    for c in TEXT:
        if c in PARSERS:
            out[c] = PARSERS[c](row[c])
            if clean(row[c]) is not None and out[c] is None:
                bad.append(c)
        else:
            out[c] = clean(row[c])
    out["source_file"], out["exported_at"], out["bad_fields"] = row["source_file"], row["exported_at"], bad
    return out


def reason(row: dict):
    t = typed(row)
    if t["bad_fields"]:
        return "bad:" + t["bad_fields"][0]
    for c in REQUIRED:
        if t[c] is None:
            return "missing:" + c
    return None


def current(rows: list[dict]) -> list[dict]:
    best = {}
    for r in rows:
        k = r["row_id"]
        if k not in best or r["exported_at"] > best[k]["exported_at"]:
            best[k] = r
    return list(best.values())


def usable(rows: list[dict]) -> list[dict]:
    out = []
    for r in current(rows):
        t = typed(r)
        if t["order_date"] and t["sales"] is not None and t["profit"] is not None and t["customer_id"] and t["product_id"]:
            out.append(t)
    return out


def round2(x: Decimal) -> Decimal:
    return x.quantize(Decimal("0.01"), ROUND_HALF_UP)


def dim_customers(rows: list[dict]) -> dict:
    u = usable(rows)
    last = max(r["order_date"] for r in u)
    out = {}
    for cid in {r["customer_id"] for r in u}:
        mine = [r for r in u if r["customer_id"] == cid]
        latest = max(mine, key=lambda r: (r["order_date"], r["row_id"]))
        first = min(r["order_date"] for r in mine)
        out[cid] = (latest["customer_name"], latest["segment"], first, (last - first).days)
    return out


def dim_products(rows: list[dict]) -> dict:
    u = usable(rows)
    out = {}
    for pid in {r["product_id"] for r in u}:
        mine = [r for r in u if r["product_id"] == pid]
        latest = max(mine, key=lambda r: (r["order_date"], r["row_id"]))
        with_q = [r for r in mine if r["quantity"] is not None]
        units = sum(r["quantity"] for r in with_q)
        cost = round2(sum(r["sales"] - r["profit"] for r in with_q) / units) if with_q and units > 0 else None
        with_qd = [r for r in with_q if r["discount"] is not None]
        den = sum(r["quantity"] * (1 - r["discount"]) for r in with_qd)
        price = round2(sum(r["sales"] for r in with_qd) / den) if with_qd and den > 0 else None
        out[pid] = (latest["product_name"], latest["category"], latest["sub_category"], cost, price)
    return out
