"""Joins on uneven keys: heavy keys are split off and nothing changes in the result."""

import pytest
from pyspark.sql import functions as F

from starmart.operators import skew


@pytest.mark.parametrize("how", ["left", "inner"])
def test_heavy_keys_give_the_rows_of_a_plain_join(spark, monkeypatch, how):
    monkeypatch.setattr(skew, "HEAVY_ROWS", 50)
    monkeypatch.setattr(skew, "HEAVY_SHARE", 10)
    key = F.when(F.col("id") % 2 == 0, "hot").when(F.col("id") % 7 == 0, None).otherwise((F.col("id") % 60).cast("string"))
    rows = spark.range(1000).select(key.alias("k"), "id")
    lookup = spark.createDataFrame([("hot", 1), ("hot", 2), ("3", 3), ("5", 5), (None, 9)], "k string, v int")
    assert skew.heavy_keys(rows, "k") == ["hot"]
    joined = skew.join_uneven(rows, lookup, "k", how)
    expected = rows.join(lookup, "k", how)
    assert joined.columns == expected.columns
    assert sorted(map(str, joined.collect())) == sorted(map(str, expected.collect()))
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    assert "strategy=broadcast" in plan  # the hot key's rows aren't shuffled
