"""Joining a large table whose keys may be very uneven."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is heavy if it holds over so many rows, and over one row in ``HEAVY_SHARE``; so there are few of them at any size.
HEAVY_ROWS, HEAVY_SHARE = 1_000_000, 1000


def heavy_keys(rows: DataFrame, key: str, counts: DataFrame | None = None) -> list:
    """The values of ``key`` that hold very many of ``rows``; fewer than ``HEAVY_SHARE``.

    ``counts`` may give the number of rows of each key, as ``_n``, where it is known; keys with one row can be left out.
    """
    if counts is None:
        counts = rows.groupBy(key).agg(F.count("*").alias("_n"))
    counts = counts.where(F.col(key).isNotNull() & (F.col("_n") > HEAVY_ROWS))
    if counts.isEmpty():
        return []
    least = max(HEAVY_ROWS, rows.count() // HEAVY_SHARE)
    return [r[0] for r in counts.where(F.col("_n") > least).collect()]


def join_uneven(rows: DataFrame, lookup: DataFrame, key: str, how: str = "left", heavy: list | None = None) -> DataFrame:
    """``rows`` joined to ``lookup`` on the column ``key`` of both, without gathering a heavy key's rows in one task.

    ``how`` is "left" or "inner".  Rows of heavy keys stay where they are, and the few rows of ``lookup`` for these keys go to
    them; all others are joined as usual.  ``lookup`` should have few rows for each key.  ``heavy`` are the
    heavy keys, if they are known; otherwise ``rows`` are counted by key first.
    """
    heavy = heavy_keys(rows, key) if heavy is None else heavy
    if not heavy:
        return rows.join(lookup, key, how)
    is_heavy = F.coalesce(F.col(key).isin(heavy), F.lit(False))
    return (rows.where(is_heavy).join(F.broadcast(lookup.where(is_heavy)), key, how)
            .unionByName(rows.where(~is_heavy).join(lookup.where(~is_heavy), key, how)))
