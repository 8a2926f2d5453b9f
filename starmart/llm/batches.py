"""Taking a task's rows in small parts."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame

#: What a task works out for a text can take many times the text's room, so only so many texts are handled at once.
TEXTS = 500


def small(batches: Iterator[pd.DataFrame], rows: int = TEXTS) -> Iterator[pd.DataFrame]:
    """The rows of ``batches``, at most ``rows`` at a time."""
    for batch in batches:
        for i in range(0, len(batch), rows):
            yield batch.iloc[i: i + rows].reset_index(drop=True)


def slices(batches: Iterator[pa.RecordBatch], rows: int = TEXTS) -> Iterator[pa.RecordBatch]:
    """``small`` for Arrow batches, which are cut without a copy."""
    for batch in batches:
        for i in range(0, batch.num_rows, rows):
            yield batch.slice(i, rows)


def spread(rows: DataFrame, tasks: int) -> DataFrame:
    """``rows`` in at most ``tasks`` partitions; if there were more, each gets about as many rows as the others.

    Parts of a file can be without rows, and lie side by side: joining neighbours would give some tasks nothing to do.
    """
    return rows.repartition(tasks) if rows.rdd.getNumPartitions() > tasks else rows
