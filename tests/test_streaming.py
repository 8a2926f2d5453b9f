"""Streaming jobs over export files arriving in several drops, with stops and restarts.

The landing folder is built by the test from the export table: its rows are
grouped by export file and written as a sequence of drops in export-time order.
"""

import datetime as dt
import glob
import os
import shutil
from collections import Counter

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starmart import jobs
from starmart.functions.text import clean, parse_date, parse_money
from starmart.streaming import export_stream as S

DROPS = 5


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/odd/order_export.parquet")


def land(raw, folder, drops):
    """Write the export as ``DROPS`` files in export-time order; land only the given drop numbers."""
    files = raw.select("source_file", "exported_at").groupBy("source_file").agg(F.min("exported_at").alias("t"))
    ranked = files.withColumn("drop", F.ntile(DROPS).over(Window.orderBy("t", "source_file")))
    tagged = raw.join(ranked.select("source_file", "drop"), "source_file")
    for d in drops:
        tagged.where(F.col("drop") == d).drop("drop").coalesce(1).write.mode("overwrite").parquet(f"{folder}/drop_{d}")
        # the stream reads files directly under the landing folder
        for f in glob.glob(f"{folder}/drop_{d}/*.parquet"):
            shutil.copy(f, os.path.join(folder, f"export_{d:02d}.parquet"))


def multiset(df):
    return Counter(tuple(r) for r in df.collect())


def test_incremental_load_reads_hand_written_csv(spark, tmp_path):
    """An invented export line with a doubled quote, a comma inside a field and a timestamp without a fraction."""
    (tmp_path / "landing").mkdir()
    (tmp_path / "landing" / "a.csv").write_text(
        "row_id,order_id,order_date,ship_date,ship_mode,customer_id,customer_name,segment,country,city,state,postal_code,"
        "region,market,product_id,category,sub_category,product_name,sales,quantity,discount,profit,source_file,exported_at\n"
        '7,O-1,2024-02-29,2024-03-02,Same Day,C-1,Ann,Consumer,France,Paris,Paris,,West,EU,P-1,Furniture,Chairs,'
        '"Chair, 18"" wide",1234.50,2,0.2,-3.10,a.csv,2024-03-03 04:05:06\n')
    row = S.incremental_export_load(spark, str(tmp_path / "landing"), str(tmp_path / "out"), pattern="*.csv", fmt="csv").first()
    assert (row.row_id, row.product_id, str(row.sales), str(row.profit)) == (7, "P-1", "1234.50", "-3.10")
    assert row.order_date == dt.date(2024, 2, 29)


def batch_monthly(raw):
    order_date, sales = parse_date("order_date"), parse_money("sales")
    ok = raw.where(order_date.isNotNull() & sales.isNotNull()).select(
        "row_id", "exported_at", order_date.alias("d"), sales.alias("s"), clean("order_id").alias("o"))
    cur = ok.groupBy("row_id").agg(F.max_by(F.struct("d", "s", "o"), "exported_at").alias("v")).select("row_id", "v.*")
    return cur.groupBy(F.trunc("d", "month").alias("sales_month")).agg(
        F.sum("s").cast("decimal(38,2)").alias("revenue"), F.count(F.lit(1)).alias("lines"),
        F.count_distinct("o").alias("orders"))


@pytest.mark.parametrize("ids", [S.IDS_PER_STATE, 7])
def test_monthly_revenue_stream_equals_batch(spark, raw, tmp_path, monkeypatch, ids):
    monkeypatch.setattr(S, "IDS_PER_STATE", ids)
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(raw, landing, [1, 2, 3])
    S.stream_monthly_revenue(spark, landing, out, pattern="export_*.parquet", max_files_per_trigger=1)
    land(raw, landing, [4, 5])
    got = S.stream_monthly_revenue(spark, landing, out, pattern="export_*.parquet", max_files_per_trigger=1)
    assert multiset(got) == multiset(batch_monthly(raw))


def test_monthly_revenue_of_no_files_is_empty(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    got = S.stream_monthly_revenue(spark, str(tmp_path / "landing"), str(tmp_path / "out"), pattern="export_*.parquet")
    assert got.count() == 0


def test_monthly_revenue_moves_a_correction_to_its_new_month(spark, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    schema = "row_id long, order_id string, order_date string, sales string, exported_at timestamp"
    cols = [c for c in S._nullable(S.ORDER_EXPORT).fieldNames()]

    def drop(name, rows):
        df = spark.createDataFrame(rows, schema)
        df = df.select(*[F.col(c) if c in df.columns else F.lit(None).cast("string").alias(c) for c in cols if c != "source_file"],
                       F.lit(name).alias("source_file"))
        df.select(*cols).coalesce(1).write.mode("overwrite").parquet(f"{landing}/{name}")
        shutil.copy(glob.glob(f"{landing}/{name}/*.parquet")[0], f"{landing}/export_{name}.parquet")

    # Made-up rows: one line, then a correction moving it from January to February.
    drop("a", [(1, "O1", "2024-01-10", "10.00", dt.datetime(2024, 1, 11))])
    first = S.stream_monthly_revenue(spark, landing, out, pattern="export_*.parquet").collect()
    assert [(r.sales_month.month, r.revenue, r.lines) for r in first] == [(1, 10, 1)]
    drop("b", [(1, "O1", "2024-02-03", "12.50", dt.datetime(2024, 2, 4))])
    second = S.stream_monthly_revenue(spark, landing, out, pattern="export_*.parquet").collect()
    assert [(r.sales_month.month, float(r.revenue), r.lines, r.orders) for r in second] == [(2, 12.5, 1, 1)]


def test_dedup_stream_passes_each_row_once(spark, raw, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(raw, landing, [1, 2, 3, 4, 5])
    got = S.dedup_export(spark, landing, out, pattern="export_*.parquet", max_files_per_trigger=2)
    assert multiset(got) == multiset(raw.distinct())


def test_dedup_stream_keeps_old_rows_that_arrive_last(spark, raw, tmp_path):
    """The newest file lands first, then one older file at a time, each after a restart."""
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    for drop in (5, 4, 3, 2, 1):
        land(raw, landing, [drop])
        got = S.dedup_export(spark, landing, out, pattern="export_*.parquet", max_files_per_trigger=1)
    assert multiset(got) == multiset(raw.distinct())


def test_file_quality_stream_equals_batch(spark, raw, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(raw, landing, [1, 2, 3, 4, 5])
    got = S.stream_file_quality(spark, landing, out, pattern="export_*.parquet", max_files_per_trigger=1)
    want = S.file_quality(raw, raw.select("row_id", "exported_at"))
    assert multiset(got) == multiset(want.select(*got.columns))


def test_streams_read_an_export_stored_as_a_folder(spark, raw, tmp_path):
    root = str(tmp_path / "tables")
    raw.repartition(3).write.parquet(f"{root}/order_export.parquet")
    got = jobs.stream_file_quality(spark, root, str(tmp_path / "quality"))
    want = S.file_quality(raw, raw.select("row_id", "exported_at"))
    assert multiset(got) == multiset(want.select(*got.columns))
    assert multiset(jobs.stream_dedup_export(spark, root, str(tmp_path / "dedup"))) == multiset(raw.distinct())


def test_file_quality_of_no_files_is_empty(spark, tmp_path):
    (tmp_path / "landing").mkdir()
    got = S.stream_file_quality(spark, str(tmp_path / "landing"), str(tmp_path / "out"), pattern="export_*.parquet")
    assert got.count() == 0


def test_late_rows_routed_to_side_output(spark, raw, tmp_path):
    landing, out = str(tmp_path / "landing"), str(tmp_path / "out")
    land(raw, landing, [1, 2, 3, 4, 5])
    late = S.route_late_rows(spark, landing, out, pattern="export_*.parquet", max_files_per_trigger=2)
    lag = F.datediff(F.to_date("exported_at"), parse_date("order_date"))
    want = raw.where(lag > 7)
    assert late.count() == want.count()
    assert spark.read.parquet(f"{out}/main").count() + late.count() == raw.count()
