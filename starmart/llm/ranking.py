"""The first rows of each group, when a group may be spread over very many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Groups are ranked in so many slices first; only the slices' first rows meet.
SLICES = 64


def first_rows(rows: DataFrame, group: Sequence[str], order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The ``k`` first rows of each group, with their ``rank`` from 1; fewer if the group has fewer.

    ``order`` should leave no ties, or which of the tied rows stay is left open.
    """
    sliced = rows.withColumn("_slice", F.spark_partition_id() % SLICES)
    for keys in ([*group, "_slice"], list(group)):
        sliced = sliced.withColumn(rank, F.row_number().over(Window.partitionBy(*keys).orderBy(*order))).where(F.col(rank) <= k)
    return sliced.drop("_slice")
