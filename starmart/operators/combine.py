"""Combining small results without joins."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    """Stack frames with the same columns, matched by name, keeping duplicates."""
    return reduce(lambda a, b: a.unionByName(b), frames)


def one_row(*frames: DataFrame) -> DataFrame:
    """Combine one-row aggregates with different columns into one row.

    Each frame is widened with nulls for the other frames' columns, the
    frames are stacked, and one global aggregation keeps each column's
    single non-null value: a keyed pivot, not a cross join.
    """
    types = {}
    for f in frames:
        for field in f.schema.fields:
            types[field.name] = field.dataType
    cols = list(types)
    widened = [
        f.select(*[F.col(c) if c in f.columns else F.lit(None).cast(types[c]).alias(c) for c in cols]) for f in frames
    ]
    return union_all(widened).agg(*[F.max(c).alias(c) for c in cols])
