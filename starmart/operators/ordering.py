"""Distributed positional operators: row position, RANK, NTILE and exact percentiles.

A window without ``partitionBy`` (or partitioned by a handful of segments)
runs in a single task, which does not scale to billions of customers.  These
operators compute the same results from one global sort:

1. ``orderBy`` range-partitions and sorts the rows across the cluster.
2. Each row records its partition and ``monotonically_increasing_id``, whose
   lower 33 bits are the row's index inside its partition.  The tagged rows
   are checkpointed so that every later read sees the same positions.
3. Per-partition row counts (one row per partition) give prefix offsets,
   joined back by broadcast: that table's size is bounded by the partition
   count, not by the data.
4. Group and tie starts come from one row per group or value and partition and are
   joined back on both, so one that holds most rows stays spread over its partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.operators.skew import HEAVY_ROWS, HEAVY_SHARE, join_uneven
from starmart.session import cut_lineage

POS = "_pos"


def join_null_safe(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``cols`` where null matches null, keeping one copy of each key."""
    if not cols:
        raise ValueError("join_null_safe needs at least one column")
    r = right.select(*[F.col(c).alias(f"__r_{c}") for c in cols], *[c for c in right.columns if c not in cols])
    cond = None
    for c in cols:
        e = left[c].eqNullSafe(r[f"__r_{c}"])
        cond = e if cond is None else cond & e
    return left.join(r, cond, how).drop(*[f"__r_{c}" for c in cols])


def with_positions(
    df: DataFrame,
    order: Sequence[Column],
    group: Sequence[str] = (),
    *,
    with_group_size: bool = False,
    with_part: bool = False,
) -> DataFrame:
    """Add ``_pos``: the 1-based position of each row in ``order`` within its ``group``.

    ``order`` must end with a tie-breaker that makes it total if positions are
    to be reproducible.  With ``with_group_size`` the column ``_n`` holds the
    number of rows in the row's group.  With ``with_part`` the column ``_part`` holds the
    partition of the sorted rows.
    """
    sort_cols = [F.col(g).asc_nulls_first() for g in group] + list(order)
    tagged = df.orderBy(*sort_cols).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    tagged = cut_lineage(tagged)
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_cnt").over(before), F.lit(0)).alias("_off"),
        F.sum("_cnt").over(Window.partitionBy()).alias("_all"),
    )
    local = F.col("_mid") - F.shiftleft(F.col("_part").cast("long"), 33)
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(POS, F.col("_off") + local + 1)
    if group:
        here, everywhere = [*group, "_part"], Window.partitionBy(*group)
        runs = out.groupBy(*here).agg(F.min(POS).alias("_first"), F.count(F.lit(1)).alias("_rows"))
        starts = runs.select(
            *here, F.min("_first").over(everywhere).alias("_start"), F.sum("_rows").over(everywhere).alias("_n")
        )
        out = join_null_safe(out, starts, here).withColumn(POS, F.col(POS) - F.col("_start") + 1)
        out = out.drop("_start")
    else:
        out = out.withColumn("_n", F.col("_all"))
    out = out.drop("_mid", "_off", "_all")
    return out.drop(*([] if with_group_size else ["_n"]), *([] if with_part else ["_part"]))


def rank(
    df: DataFrame,
    value: str,
    *,
    group: Sequence[str] = (),
    descending: bool = True,
    tie_breaker: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """SQL ``RANK()`` of ``value`` within ``group``: ties share a rank, gaps follow.

    Null values rank last.  ``tie_breaker`` columns make the underlying sort
    total; they do not change the ranks.
    """
    v = F.col(value)
    key = v.desc_nulls_last() if descending else v.asc_nulls_last()
    positioned = with_positions(df, [key] + [F.col(t).asc_nulls_first() for t in tie_breaker], group, with_part=True)
    here = [*group, value, "_part"]
    runs = positioned.groupBy(*here).agg(F.min(POS).alias("_first"))
    ties = runs.select(*here, F.min("_first").over(Window.partitionBy(*group, value)).alias(name))
    return join_null_safe(positioned, ties, here).drop(POS, "_part")


def ntile(
    df: DataFrame,
    n: int,
    value: str,
    *,
    descending: bool = True,
    tie_breaker: Sequence[str] = (),
    name: str = "ntile",
) -> DataFrame:
    """SQL ``NTILE(n)`` over all rows ordered by ``value`` (nulls last).

    Runs of sizes differing by at most one, larger runs first.  Rows tied on
    ``value`` are split by ``tie_breaker``.
    """
    v = F.col(value)
    key = v.desc_nulls_last() if descending else v.asc_nulls_last()
    positioned = with_positions(df, [key] + [F.col(t).asc_nulls_first() for t in tie_breaker], with_group_size=True)
    p, total = F.col(POS), F.col("_n")
    q = F.floor(total / n)
    r = total - q * n
    big = r * (q + 1)
    tile = F.when(p <= big, F.floor((p - 1) / (q + 1)) + 1).otherwise(
        r + F.floor((p - big - 1) / q) + 1
    )
    return positioned.withColumn(name, tile.cast("long")).drop(POS, "_n")


def nearest_rank_percentiles(
    df: DataFrame,
    value: str,
    group: Sequence[str],
    percents: Sequence[int],
    names: Sequence[str],
) -> DataFrame:
    """Exact nearest-rank percentiles of ``value`` per ``group``.

    For each p, the smallest value v such that at least p% of the group's
    values are <= v: the value at 1-based position ceil(p * n / 100).  One
    output row per group with ``count`` and the requested percentiles.
    """
    positioned = with_positions(df, [F.col(value).asc()], group, with_group_size=True)
    aggs = [F.max("_n").alias("count")]
    for p, nm in zip(percents, names):
        target = F.greatest(F.lit(1), F.ceil(F.col("_n") * p / F.lit(100)))
        aggs.append(F.max(F.when(F.col(POS) == target, F.col(value))).alias(nm))
    return positioned.groupBy(*group).agg(*aggs)


def running_total(df: DataFrame, value: str, order: Sequence[Column], name: str = "running_total") -> DataFrame:
    """Running sum of ``value`` over all rows in ``order`` (this row included).

    The rows are range-sorted once; per-partition totals (one row per
    partition) give each partition's starting offset, and the running sum
    inside a partition is a window partitioned by the partition id, so no
    single task ever sees more than one range partition.
    """
    tagged = df.orderBy(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mid"),
    )
    tagged = cut_lineage(tagged)
    sums = tagged.groupBy("_part").agg(F.sum(value).alias("_psum"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sums.select("_part", F.sum("_psum").over(before).alias("_off"))
    inside = Window.partitionBy("_part").orderBy("_mid").rowsBetween(Window.unboundedPreceding, 0)
    local = F.sum(value).over(inside)
    return (
        tagged.join(F.broadcast(offsets), "_part")
        .withColumn(name, F.coalesce(F.col("_off"), F.lit(0)) + F.coalesce(local, F.lit(0)))
        .drop("_part", "_mid", "_off")
    )


def count_strictly_before(df: DataFrame, value: str, *, descending: bool = False, name: str = "before") -> DataFrame:
    """Add the number of rows whose ``value`` sorts strictly before this row's.

    Rows are first counted per distinct value (combined map-side), the
    running count runs over the distinct values only, and the result is
    joined back on the value.  Rows that share a very common value, or have none, stay
    where they are.  Null values sort last.
    """
    hist = df.groupBy(value).agg(F.count(F.lit(1)).alias("_cnt"))
    v = F.col(value)
    key = v.desc_nulls_last() if descending else v.asc_nulls_last()
    cum = running_total(hist, "_cnt", [key], name="_cum").select(value, (F.col("_cum") - F.col("_cnt")).alias(name), "_cnt")
    most, rows, known = cum.agg(F.max("_cnt"), F.sum("_cnt"), F.sum(F.when(v.isNotNull(), F.col("_cnt")))).first()
    least = max(HEAVY_ROWS, (rows or 0) // HEAVY_SHARE)
    heavy = [] if (most or 0) <= least else [r[0] for r in cum.where(v.isNotNull() & (F.col("_cnt") > least)).select(value).collect()]
    found = join_uneven(df.where(v.isNotNull()), cum.drop("_cnt").where(v.isNotNull()), value, "inner", heavy)
    if (known or 0) == (rows or 0):
        return found.select(*df.columns, name)
    return found.select(*df.columns, name).unionByName(df.where(v.isNull()).withColumn(name, F.lit(known or 0).cast("long")))
