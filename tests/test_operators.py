"""The distributed positional operators agree with Spark's single-task windows."""

import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart.operators import ordering
from starmart.operators.ordering import (
    count_strictly_before, nearest_rank_percentiles, ntile, rank, running_total, with_positions,
)


@pytest.fixture(scope="module")
def values(spark):
    rng = random.Random(7)
    rows = []
    for i in range(3000):
        group = rng.choice(["a", "b", "c", None])
        # Heavy ties, a hot value and nulls, spread over many partitions.
        v = None if i % 97 == 0 else (Decimal("0.00") if i % 3 == 0 else Decimal(rng.randint(0, 400)) / 4)
        rows.append((f"k{i:05d}", group, v))
    return spark.createDataFrame(rows, "key string, grp string, v decimal(18,2)").repartition(13)


def test_positions_are_a_permutation(values):
    pos = with_positions(values, [F.col("v").desc_nulls_last(), F.col("key")])
    got = [r._pos for r in pos.select("_pos").collect()]
    assert sorted(got) == list(range(1, values.count() + 1))
    w = Window.orderBy(F.col("v").desc_nulls_last(), F.col("key"))
    want = values.select("key", F.row_number().over(w).alias("rn"))
    assert pos.join(want, "key").where("_pos <> rn").count() == 0


def test_rank_matches_window_rank(values):
    ours = rank(values, "v", group=["grp"], tie_breaker=["key"], name="r")
    w = Window.partitionBy("grp").orderBy(F.col("v").desc_nulls_last())
    want = values.select("key", F.rank().over(w).alias("want"))
    assert ours.join(want, "key").where("r <> want").count() == 0
    assert ours.count() == values.count()


@pytest.mark.parametrize("n", [1, 3, 4, 7])
def test_ntile_matches_window_ntile(values, n):
    ours = ntile(values, n, "v", tie_breaker=["key"], name="t")
    w = Window.orderBy(F.col("v").desc_nulls_last(), F.col("key"))
    want = values.select("key", F.ntile(n).over(w).alias("want"))
    assert ours.join(want, "key").where("t <> want").count() == 0


def test_ntile_on_fewer_rows_than_tiles(spark):
    df = spark.createDataFrame([("x", Decimal(1)), ("y", Decimal(2))], "key string, v decimal(18,2)")
    assert sorted(r.t for r in ntile(df, 4, "v", tie_breaker=["key"], name="t").collect()) == [1, 2]


def test_running_total_matches_window_sum(values):
    clean = values.where("v IS NOT NULL")
    ours = running_total(clean, "v", [F.col("v").desc(), F.col("key")], name="cum")
    w = Window.orderBy(F.col("v").desc(), F.col("key")).rowsBetween(Window.unboundedPreceding, 0)
    want = clean.select("key", F.sum("v").over(w).alias("want"))
    assert ours.join(want, "key").where("cum <> want").count() == 0


def test_count_strictly_before(values):
    ours = count_strictly_before(values, "v", name="k")
    w = Window.orderBy(F.col("v").asc_nulls_last())
    want = values.select("key", (F.rank().over(w) - 1).alias("want"))
    assert ours.join(want, "key").where("k <> want").count() == 0


def test_nearest_rank_percentiles_brute_force(values):
    got = {r.grp: r for r in nearest_rank_percentiles(
        values.where("v IS NOT NULL"), "v", ["grp"], [50, 90, 99], ["p50", "p90", "p99"]).collect()}
    by_group = {}
    for r in values.where("v IS NOT NULL").collect():
        by_group.setdefault(r.grp, []).append(r.v)
    for g, vs in by_group.items():
        vs.sort()
        for p, name in ((50, "p50"), (90, "p90"), (99, "p99")):
            # smallest v with at least p% of values <= v
            want = next(v for v in vs if sum(1 for x in vs if x <= v) * 100 >= p * len(vs))
            assert getattr(got[g], name) == want
        assert got[g]["count"] == len(vs)


def test_common_values_are_joined_apart(spark, monkeypatch):
    # two thirds of the rows share one value, some have none
    monkeypatch.setattr(ordering, "HEAVY_ROWS", 50)
    monkeypatch.setattr(ordering, "HEAVY_SHARE", 4)
    df = spark.range(300).select(F.col("id").alias("key"), F.when(F.col("id") % 3 > 0, 7).when(F.col("id") % 30 > 0, F.col("id")).alias("v"))
    w = Window.orderBy(F.col("v").asc_nulls_last())
    want = {(r["key"], r["n"]) for r in df.select("key", (F.rank().over(w) - 1).alias("n")).collect()}
    counted = count_strictly_before(df, "v", name="n")
    assert {(r["key"], r["n"]) for r in counted.collect()} == want and counted.columns == ["key", "v", "n"]
    ranked = rank(df, "v", descending=False, tie_breaker=["key"], name="n")
    assert {(r["key"], r["n"] - 1) for r in ranked.collect()} == want
