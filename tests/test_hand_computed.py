"""Checks, ratios and folders on rows whose results are worked out by hand; all rows are made up for the test."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from starmart import session
from starmart.plans import kpis
from starmart.sources.csv_load import typed_value


def test_timestamps_load_with_and_without_fraction_and_zone(spark):
    texts = ["2024-01-05 10:00:00", "2024-01-05T10:00:00Z", "2024-01-05 10:00:00 UTC", "2024-01-05 10:00:00.000000", "2024-01-05", "10:00"]
    kind = spark.range(1).select(F.current_timestamp()).schema[0].dataType
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(typed_value(F.col("t"), kind)).collect()
    assert [r[0] for r in rows] == [datetime(2024, 1, 5, 10)] * 4 + [None] * 2


def test_lifetime_value_of_very_large_sales(spark):
    lines = [("c1", f"o{i}", date(2024, 1, 1 + 9 * i), D("4000000000000000.00")) for i in range(2)] * 500
    fact = spark.createDataFrame(lines, "customer_key string, order_id string, order_date date, sales_amount decimal(18,2)")
    customers = spark.createDataFrame([("c1", "Consumer")], "customer_key string, segment string")
    row = kpis.customer_lifetime_value(fact, customers, F.lit(date(2024, 1, 10))).first()
    assert row.ltv == D("4000000000000000000.00")  # 10 of 10 days active: all revenue


def test_a_cluster_without_a_shared_folder_is_an_error(monkeypatch):
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = {"spark.sql.warehouse.dir": "/local"}

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_root(Session())
