"""Small-result helpers: null-safe joins and one-row combination."""

from pyspark.sql import functions as F

from starmart.operators.combine import one_row, union_all
from starmart.operators.ordering import join_null_safe


def test_join_null_safe_matches_nulls(spark):
    left = spark.createDataFrame([("a", 1), (None, 2)], "k string, v int")
    right = spark.createDataFrame([("a", 10), (None, 20)], "k string, w int")
    got = {(r.k, r.v, r.w) for r in join_null_safe(left, right, ["k"]).collect()}
    assert got == {("a", 1, 10), (None, 2, 20)}


def test_one_row_combines_without_a_join(spark):
    a = spark.range(5).agg(F.count(F.lit(1)).alias("n"))
    b = spark.range(5).agg(F.sum("id").alias("s"), F.lit("x").alias("label"))
    row = one_row(a, b)
    assert tuple(row.first()) == (5, 10, "x")
    plan = row._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan


def test_union_all_keeps_duplicates(spark):
    df = spark.createDataFrame([(1,)], "x int")
    assert union_all([df, df, df]).count() == 3
