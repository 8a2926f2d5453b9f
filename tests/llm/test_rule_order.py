"""The order of quality rules follows what they really cost; the texts are made up for the test."""

from pyspark.sql import functions as F

from starmart.llm.quality import Rule, ordered_rules


def test_of_equal_rejections_the_cheaper_rule_runs_first(spark, tmp_path):
    texts = spark.range(400).select(F.concat(F.col("id").cast("string"), F.repeat(F.lit(" Some words"), 2000)).alias("text"), "id")
    texts.write.parquet(str(tmp_path / "texts"))
    sample = spark.read.parquet(str(tmp_path / "texts"))
    half = F.col("id") % 2 == 0
    letters = [F.char_length(F.regexp_replace("text", rf"[^\p{{L}}{digit}]+", "")) for digit in range(8)]  # eight passes over each text
    dear = Rule("dear", (sum(letters) > 0) & half)
    rare = Rule("rare", F.col("id") == 0)
    for _ in range(3):
        assert [r.name for r in ordered_rules(sample, [rare, dear, Rule("cheap", half)])] == ["cheap", "dear", "rare"]
