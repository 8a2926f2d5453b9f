"""Current-state order-line table maintained by merging export batches.

Each batch's accepted rows compete with the stored version per ``row_id``;
the latest ``exported_at`` wins and a rejected row never replaces an accepted
one.  The set of (row_id, exported_at) pairs seen so far, accepted or not, is
kept beside the table so that ``version_count`` is the same however the input
is split into batches, and re-applying a batch changes nothing.

Without a transactional table format every merge writes the table to a new
version folder and marks it finished at the end.  Readers and the next merge take
the last finished version, so a merge that stops half-way changes nothing.  Older
versions stay until their owner removes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.session import mark_done, matching_paths
from starmart.sources.export import _bad, _trimmed, _typed_columns, with_trimmed

# Fields whose format an upsert checks, and fields it requires.
CHECKED = ("order_date", "ship_date", "sales", "profit", "quantity")
REQUIRED = ("row_id", "order_id", "order_date", "customer_id", "product_id")
STATE_COLUMNS = ("row_id", "order_id", "order_date", "ship_date", "customer_id", "product_id",
                 "quantity", "sales", "profit", "exported_at")


def upsert_accepted(export: DataFrame) -> DataFrame:
    """Typed rows that pass the upsert's acceptance rules."""
    ok = None
    for c in CHECKED:
        cond = ~_bad(c)
        ok = cond if ok is None else ok & cond
    for c in REQUIRED:
        present = F.col(c).isNotNull() if c == "row_id" else F.col(_trimmed(c)).isNotNull()
        ok = ok & present
    typed = with_trimmed(export).where(ok).select(*_typed_columns(), "source_file", "exported_at")
    return typed.select(*STATE_COLUMNS)


def latest_per_row(rows: DataFrame) -> DataFrame:
    cols = [c for c in rows.columns if c != "row_id"]
    return rows.groupBy("row_id").agg(F.max_by(F.struct(*cols), F.col("exported_at")).alias("_r")).select("row_id", "_r.*")


def upsert(spark: SparkSession, batch: DataFrame, target: str) -> DataFrame:
    """Merge one export batch into the current-state table at ``target``; return the table."""
    finished = matching_paths(spark, f"{target}/version=*/_FINISHED")
    last = finished[-1].rpartition("/")[0] if finished else None
    incoming = latest_per_row(upsert_accepted(batch))
    seen = batch.select("row_id", "exported_at").distinct()
    if last is not None:
        incoming = latest_per_row(spark.read.parquet(f"{last}/current").select(*STATE_COLUMNS).unionByName(incoming))
        seen = spark.read.parquet(f"{last}/seen").unionByName(seen).distinct()
    number = 1 + (int(last.rpartition("version=")[2].partition("-")[0]) if last else 0)
    folder = f"{target}/version={number:09d}-{uuid.uuid4().hex[:12]}"
    seen.write.parquet(f"{folder}/seen")
    counts = spark.read.parquet(f"{folder}/seen").groupBy("row_id").agg(F.count(F.lit(1)).alias("version_count"))
    incoming.join(counts, "row_id").select(*STATE_COLUMNS, "version_count").write.parquet(f"{folder}/current")
    mark_done(spark, f"{folder}/_FINISHED")
    return spark.read.parquet(f"{folder}/current")
