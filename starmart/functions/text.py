"""Text cleaning and strict parsing of exported text fields.

All parsing is JVM-side (regular expressions plus ``try_`` casts), so it stays
inside whole-stage code generation.  A field parses only if it matches its
format exactly; anything else (thousands separators, percent signs, brackets,
'N/A', three decimals, other date layouts, impossible dates) gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starmart.functions.money import col_

# Unicode white space: the characters Python's str.isspace accepts.
WHITESPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)

DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
MONEY_RE = r"^-?[0-9]+(\.[0-9]{1,2})?$"
INTEGER_RE = r"^-?[0-9]+$"
FRACTION_RE = r"^[0-9]+(\.[0-9]+)?$"

# Canonical spellings of the warehouse's category-like values.
CATEGORIES = ("Furniture", "Office Supplies", "Technology")
SEGMENTS = ("Consumer", "Corporate", "Home Office")
SHIP_MODES = ("Standard Class", "Second Class", "First Class", "Same Day")


def utrim(c) -> Column:
    """Trim surrounding white space, Unicode white space included (a character scan, no regex)."""
    return F.btrim(col_(c), F.lit(WHITESPACE))


def clean(c) -> Column:
    """Trimmed text, with empty text as null."""
    t = utrim(c)
    return F.when(t != "", t)


def is_blank(c) -> Column:
    """Non-null text that is empty or only white space."""
    return col_(c).isNotNull() & (utrim(c) == "")


def is_padded(c) -> Column:
    """Non-blank text with leading or trailing white space."""
    t = utrim(c)
    return col_(c).isNotNull() & (t != "") & (t != col_(c))


def date_text(t: Column) -> Column:
    """Parse already-trimmed text as a real calendar date written yyyy-MM-dd, else null."""
    return F.when(t.rlike(DATE_RE), F.try_to_date(t, "yyyy-MM-dd"))


def money_text(t: Column, type_: str = "decimal(18,2)") -> Column:
    """Parse already-trimmed text: an optional minus, digits and at most two decimals."""
    return F.when(t.rlike(MONEY_RE), t.try_cast(type_))


def integer_text(t: Column) -> Column:
    return F.when(t.rlike(INTEGER_RE), t.try_cast("bigint"))


def fraction_text(t: Column, type_: str = "decimal(9,4)") -> Column:
    """Parse already-trimmed text: digits with an optional dot and decimals (no sign, no percent)."""
    return F.when(t.rlike(FRACTION_RE), t.try_cast(type_))


def parse_date(c) -> Column:
    """A real calendar date written yyyy-MM-dd (after trimming), else null."""
    return date_text(clean(c))


def parse_money(c, type_: str = "decimal(18,2)") -> Column:
    return money_text(clean(c), type_)


def parse_integer(c) -> Column:
    return integer_text(clean(c))


def parse_fraction(c, type_: str = "decimal(9,4)") -> Column:
    return fraction_text(clean(c), type_)


def canonical(c, forms: tuple[str, ...], fallback_lower: bool = False) -> Column:
    """Map text that matches one of ``forms`` (trimmed, case ignored) to that form.

    Other values stay trimmed (or trimmed and lower-cased); null stays null.
    """
    t = utrim(c)
    key = F.lower(t)
    expr = None
    for form in forms:
        cond = key == form.lower()
        expr = F.when(cond, F.lit(form)) if expr is None else expr.when(cond, F.lit(form))
    return expr.otherwise(F.lower(t) if fallback_lower else t)


def surrogate_key(prefix: str, *cols) -> Column:
    """Deterministic key from natural-key columns.

    Nulls are replaced by a marker before hashing (``concat_ws`` would skip
    them), and each value is length-prefixed so that distinct tuples can never
    concatenate to the same text.
    """
    parts = []
    for c in cols:
        v = col_(c)
        parts.append(
            F.when(v.isNull(), F.lit("∅")).otherwise(
                F.concat(F.length(v).cast("string"), F.lit(":"), v)
            )
        )
    return F.concat(F.lit(prefix), F.sha2(F.concat_ws("|", *parts), 256))
