"""Typed parsing, quarantine, the star build and the upsert merge of the flat export."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

import export_rules as ref
from starmart.schema import ORDER_EXPORT
from starmart.sources import merge


@pytest.fixture(scope="module")
def raw(spark, data_dir):
    return spark.read.parquet(f"{data_dir}/odd/order_export.parquet")


@pytest.fixture(scope="module")
def raw_rows(raw):
    return [r.asDict() for r in raw.collect()]


def made_up(spark, rows):
    """Export rows made up for the test: dicts with any subset of the text columns."""
    base = {c: None for c in ORDER_EXPORT.fieldNames()}
    data = []
    for i, r in enumerate(rows):
        row = dict(base, row_id=i + 1, source_file="f.csv", exported_at=dt.datetime(2024, 1, 2, 3))
        row.update(r)
        data.append(tuple(row[c] for c in ORDER_EXPORT.fieldNames()))
    return spark.createDataFrame(data, ORDER_EXPORT)


GOOD = {"order_id": "O1", "order_date": "2024-01-05", "customer_id": "C1", "product_id": "P1",
        "sales": "12.50", "profit": "1.25", "quantity": "2", "discount": "0.2"}


def test_upsert_is_idempotent_and_split_invariant(spark, raw, tmp_path):
    one = merge.upsert(spark, raw, str(tmp_path / "one"))
    snapshot = sorted(tuple(r) for r in one.collect())
    again = sorted(tuple(r) for r in merge.upsert(spark, raw, str(tmp_path / "one")).collect())
    assert again == snapshot
    files = sorted(r.source_file for r in raw.select("source_file").distinct().collect())
    half = set(files[len(files) // 2:])
    late_first = raw.where(F.col("source_file").isin(list(half)))
    merge.upsert(spark, late_first, str(tmp_path / "two"))
    two = merge.upsert(spark, raw.where(~F.col("source_file").isin(list(half))), str(tmp_path / "two"))
    assert sorted(tuple(r) for r in two.collect()) == snapshot


def test_interrupted_upsert_leaves_the_old_table(spark, raw, tmp_path, monkeypatch):
    target = str(tmp_path / "t")
    old = merge.upsert(spark, raw.where("row_id % 2 = 0"), target).count()

    def stopped(*_):
        raise OSError("stopped before the merge was finished")

    with monkeypatch.context() as broken:
        broken.setattr(merge, "mark_done", stopped)
        with pytest.raises(OSError):
            merge.upsert(spark, raw.where("row_id % 2 = 1"), target)
    assert merge.upsert(spark, raw.where("row_id % 2 = 0"), target).count() == old
    both = merge.upsert(spark, raw, target)
    whole = merge.upsert(spark, raw, str(tmp_path / "whole"))
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, whole.collect()))


def test_upsert_keeps_accepted_version_over_later_rejected(spark, tmp_path):
    df = made_up(spark, [dict(GOOD, sales="10.00"), dict(GOOD, sales="bad")])
    df = df.withColumn("row_id", F.lit(1).cast("long")).withColumn(
        "exported_at", F.when(F.col("sales") == "bad", F.lit(dt.datetime(2024, 2, 1))).otherwise(F.col("exported_at"))
    )
    row = merge.upsert(spark, df, str(tmp_path / "t")).first()
    assert (row.sales, row.version_count) == (Decimal("10.00"), 2)
