"""Strict typing of delimited text under an explicit schema."""

from decimal import Decimal

from pyspark.sql import types as T

from starmart.sources.csv_load import enforce_schema, load_csv_star, read_csv_text

SCHEMA = T.StructType([
    T.StructField("key", T.StringType(), False),
    T.StructField("amount", T.DecimalType(18, 2), True),
    T.StructField("day", T.DateType(), True),
    T.StructField("n", T.LongType(), True),
    T.StructField("flag", T.BooleanType(), True),
    T.StructField("code", T.StringType(), True),
])


def test_enforce_schema_rejects_rather_than_rounds(spark, tmp_path):
    # Made-up rows for the test, including malformed values.
    text = (
        "key,amount,day,n,flag,code\n"
        "a,1.5,2024-01-02,3,true,00123\n"
        "b,1.005,2024-01-02,3,true,x\n"
        "c,1.00,2024-02-31,3,false,x\n"
        "d,2,2024-01-02,3.0,false,x\n"
        ",2,2024-01-02,3,false,x\n"
        "f,,,,,\n"
        "g,-7.25,2024-01-02,-1,FALSE,\" padded \"\n"
    )
    path = tmp_path / "t.csv"
    path.write_text(text)
    good, rejected = enforce_schema(read_csv_text(spark, str(path), SCHEMA), SCHEMA)
    rows = {r.key: r for r in good.collect()}
    assert set(rows) == {"a", "f", "g"}
    assert rows["a"].amount == Decimal("1.50") and rows["a"].code == "00123" and rows["a"].flag is True
    assert rows["g"].code == " padded " and rows["g"].flag is False and rows["g"].n == -1
    assert rows["f"].amount is None
    reasons = sorted(((r.key or ""), r.reason) for r in rejected.collect())
    assert reasons == [("", "missing:key"), ("b", "bad:amount"), ("c", "bad:day"), ("d", "bad:n")]
    assert good.schema == T.StructType([T.StructField(f.name, f.dataType, True) for f in SCHEMA.fields])


def test_csv_star_round_trip_keeps_every_row(spark, data_dir, tmp_path):
    from starmart.schema import STAR_TABLES
    from starmart.sources.csv_load import CSV_OPTIONS

    src = f"{data_dir}/sf0.001"
    for name in STAR_TABLES:
        spark.read.parquet(f"{src}/{name}.parquet").write.options(**CSV_OPTIONS).csv(str(tmp_path / "csv" / name))
    counts = {r.table_name: r for r in load_csv_star(spark, str(tmp_path / "csv"), str(tmp_path / "wh")).collect()}
    for name in STAR_TABLES:
        original = spark.read.parquet(f"{src}/{name}.parquet")
        loaded = spark.read.parquet(str(tmp_path / "wh" / name)).select(*original.columns)
        assert counts[name].rows_read == original.count()
        assert loaded.exceptAll(original).count() == 0
        assert counts[name].rows_loaded + counts[name].rows_rejected == counts[name].rows_read


def test_line_breaks_inside_fields_are_read_on_request(spark, tmp_path):
    path = tmp_path / "t.csv"
    path.write_text('key,amount,day,n,flag,code\na,1,,,,"two\nlines"\n')
    assert [r.code for r in read_csv_text(spark, str(path), SCHEMA, line_breaks=True).collect()] == ["two\nlines"]
    assert read_csv_text(spark, str(path), SCHEMA).count() == 2
