"""Structured Streaming over arriving export files.

Export files land in a folder; each job reads them as a file stream, keeps a
checkpoint so that a restart resumes exactly where it stopped, and writes
with exactly-once semantics:

* sinks written by ``foreachBatch`` put each micro-batch in its own
  ``batch_id=N`` folder and overwrite it, so a batch replayed after a failure
  replaces its own output instead of adding to it;
* the built-in file sink is exactly-once on its own (its commit log).

Rerunning a job over unchanged input finds no new files and adds nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starmart.functions.text import clean, parse_date, parse_money
from starmart.schema import ORDER_EXPORT
from starmart.session import matching_paths
from starmart.sources.export import _bad, _trimmed, accepted, quarantined, with_trimmed

BATCH = "batch_id"
# Columns of the typed order-line folder the incremental load appends to.
LOADED_COLUMNS = ("row_id", "order_id", "order_date", "ship_date", "ship_mode", "customer_id", "product_id",
                  "quantity", "sales", "discount", "profit", "source_file", "exported_at")
# Consecutive row ids that share one entry of the live monthly revenue stream's state.
IDS_PER_STATE = 500
# Delimited exports: quotes inside a field are doubled, and white space and line breaks belong to the field.
CSV_OPTIONS = {"header": "true", "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _nullable(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, f.dataType, True) for f in schema.fields])


def read_export_stream(spark: SparkSession, source: str, pattern: str = "*.parquet",
                       max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Export files under ``source`` whose names match ``pattern``, as a stream.

    A folder whose name matches stands for the files in it, as tables are stored either way.
    ``fmt`` is "parquet" or "csv"; CSV files have one header row and the export's columns in order.
    A CSV file is read by one task, as only a full read tells line breaks inside fields from the ends of rows.
    """
    reader = spark.readStream.schema(_nullable(ORDER_EXPORT))
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if fmt == "csv":
        reader = reader.options(**CSV_OPTIONS)
    return reader.format(fmt).load(f"{source.rstrip('/')}/{pattern}")


def _write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Idempotent write of one micro-batch's rows."""
    df.write.mode("overwrite").parquet(f"{path}/{BATCH}={batch_id}")


def _read_batches(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame | None:
    """All finished batches under ``path``, or None before the first; unreadable files are an error."""
    if not matching_paths(spark, f"{path}/{BATCH}=*/_SUCCESS"):
        return None
    reader = spark.read
    if schema is not None:
        reader = reader.schema(T.StructType(list(schema.fields) + [T.StructField(BATCH, T.LongType())]))
    return reader.parquet(path)


def run_to_end(stream: DataFrame, checkpoint: str, handler: Callable[[DataFrame, int], None] | None = None,
               sink: str | None = None, output_mode: str = "append") -> None:
    """Process everything available now, then stop (resumable through ``checkpoint``)."""
    writer = stream.writeStream.option("checkpointLocation", checkpoint).outputMode(output_mode)
    writer = writer.trigger(availableNow=True)
    if handler is not None:
        query = writer.foreachBatch(handler).start()
    else:
        query = writer.format("parquet").start(sink)
    query.awaitTermination()


# --------------------------------------------------------------------------- incremental load


def incremental_export_load(spark: SparkSession, source: str, out: str, *, pattern: str = "*.parquet",
                            max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Append accepted export rows, typed, to ``out/lines``; quarantine the rest.

    The files are Parquet or, with ``fmt="csv"``, CSV.
    Rejected rows keep their raw fields and reason under ``out/quarantine``.
    Returns the typed order lines loaded so far.
    """
    stream = read_export_stream(spark, source, pattern, max_files_per_trigger, fmt)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        _write_batch(accepted(batch).select(*LOADED_COLUMNS), f"{out}/lines", batch_id)
        _write_batch(quarantined(batch), f"{out}/quarantine", batch_id)
        batch.unpersist()

    run_to_end(stream, f"{out}/_checkpoint", handle)
    empty = accepted(spark.createDataFrame([], _nullable(ORDER_EXPORT)))
    lines = _read_batches(spark, f"{out}/lines", empty.select(*LOADED_COLUMNS).schema)
    return (empty if lines is None else lines).select(*LOADED_COLUMNS)


# --------------------------------------------------------------------------- deduplication


def dedup_export(spark: SparkSession, source: str, out: str, *, pattern: str = "*.parquet",
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Pass each distinct (row_id, exported_at) row on once, in whatever order the files arrive.

    The rows passed on so far are the state: they lie in files by export day, and a
    batch is compared only with the days it contains.  Nothing is held in memory
    between batches, and a row is never too late.
    """
    day, key = "export_day", ("row_id", "exported_at")
    schema = T.StructType([*_nullable(ORDER_EXPORT).fields, T.StructField(day, T.DateType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(list(key)).withColumn(day, F.to_date("exported_at")).persist()
        passed = _read_batches(batch.sparkSession, f"{out}/rows", schema)
        new = batch
        if passed is not None:
            days = [r[0] for r in batch.select(day).distinct().collect()]
            passed = passed.where((F.col(BATCH) != batch_id) & (F.col(day).isin(days) | F.col(day).isNull()))
            passed = passed.select(*[F.col(c).alias(f"_{c}") for c in key])
            new = batch.join(passed, [batch[c].eqNullSafe(passed[f"_{c}"]) for c in key], "left_anti")
        new.write.mode("overwrite").partitionBy(day).parquet(f"{out}/rows/{BATCH}={batch_id}")
        batch.unpersist()

    run_to_end(read_export_stream(spark, source, pattern, max_files_per_trigger), f"{out}/_checkpoint", handle)
    rows = _read_batches(spark, f"{out}/rows", schema)
    rows = spark.createDataFrame([], schema) if rows is None else rows
    return rows.select(*ORDER_EXPORT.fieldNames())


# --------------------------------------------------------------------------- late rows


def route_late_rows(spark: SparkSession, source: str, out: str, *, lag_days: int = 7, pattern: str = "*.parquet",
                    max_files_per_trigger: int | None = None) -> DataFrame:
    """Send rows exported more than ``lag_days`` after their order date to ``out/late``.

    Other rows (on time, or without a readable order date) go to ``out/main``.
    Returns the late rows.
    """
    stream = read_export_stream(spark, source, pattern, max_files_per_trigger)

    def handle(batch: DataFrame, batch_id: int) -> None:
        order_date = parse_date("order_date")
        export_day = F.to_date(F.to_utc_timestamp(F.col("exported_at"), F.current_timezone()))
        lag = F.datediff(export_day, order_date)
        tagged = batch.withColumn("_late", F.coalesce(lag > lag_days, F.lit(False))).persist()
        late = tagged.where("_late").select(
            "row_id", "source_file", order_date.alias("order_date"), "exported_at", lag.cast("long").alias("lag")
        )
        _write_batch(late, f"{out}/late", batch_id)
        _write_batch(tagged.where(~F.col("_late")).drop("_late"), f"{out}/main", batch_id)
        tagged.unpersist()

    run_to_end(stream, f"{out}/_checkpoint", handle)
    late_schema = T.StructType([
        T.StructField("row_id", T.LongType()), T.StructField("source_file", T.StringType()),
        T.StructField("order_date", T.DateType()), T.StructField("exported_at", T.TimestampType()),
        T.StructField("lag", T.LongType()),
    ])
    late = _read_batches(spark, f"{out}/late", late_schema)
    return spark.createDataFrame([], late_schema) if late is None else late.drop(BATCH)


# --------------------------------------------------------------------------- per-file quality


def _stream_rejected() -> F.Column:
    """Rejection rule of the per-file report, over ``with_trimmed`` columns."""
    bad = None
    for c in ("order_date", "ship_date", "sales", "profit", "quantity"):
        bad = _bad(c) if bad is None else bad | _bad(c)
    for c in ("order_id", "order_date", "customer_id", "product_id"):
        bad = bad | F.col(_trimmed(c)).isNull()
    return bad | F.col("row_id").isNull()


def file_quality(rows: DataFrame, history: DataFrame) -> DataFrame:
    """Per source file: rows, rejected rows, repeated rows and corrections.

    ``rows`` are the rows of the files to report on; ``history`` is every
    (row_id, exported_at) pair seen, used to find corrections (row ids that
    also occur with an earlier export time).
    """
    per_file = with_trimmed(rows).groupBy("source_file").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(_stream_rejected()).alias("rejected_rows"),
        F.count_distinct("row_id", "exported_at").alias("_distinct"),
    )
    earliest = history.groupBy("row_id").agg(F.min("exported_at").alias("_first"))
    ids = rows.select("source_file", "row_id", "exported_at").distinct()
    corrected = (
        ids.join(earliest, "row_id").where(F.col("exported_at") > F.col("_first"))
        .groupBy("source_file").agg(F.count_distinct("row_id").alias("corrections"))
    )
    return per_file.join(corrected, "source_file", "left").select(
        "source_file", "total_rows", "rejected_rows",
        (F.col("total_rows") - F.col("_distinct")).alias("repeated_rows"),
        F.coalesce(F.col("corrections"), F.lit(0)).cast("long").alias("corrections"),
    )


def stream_file_quality(spark: SparkSession, source: str, out: str, *, pattern: str = "*.parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Keep per-file quality counts up to date as export files arrive.

    Each micro-batch is appended to a history of raw rows (by batch).  Counts
    are then recomputed only for the files the batch touches: its own files
    and earlier files sharing one of its row ids (their corrections may
    change).  Each batch writes the fresh counts of its touched files to its
    own folder; a file's current counts are those of the latest batch that
    touched it.
    """
    stream = read_export_stream(spark, source, pattern, max_files_per_trigger)
    history_schema = T.StructType(list(_nullable(ORDER_EXPORT).fields) + [T.StructField(BATCH, T.LongType())])

    def handle(batch: DataFrame, batch_id: int) -> None:
        _write_batch(batch, f"{out}/history", batch_id)
        history = spark.read.schema(history_schema).parquet(f"{out}/history").where(F.col(BATCH) <= batch_id)
        batch_files = batch.select("source_file").distinct()
        sharing = history.join(batch.select("row_id").distinct(), "row_id", "left_semi").select("source_file")
        touched = batch_files.unionByName(sharing).distinct()
        rows = history.join(touched, "source_file", "left_semi")
        # first-seen times are needed only for the row ids of the touched files
        seen = history.select("row_id", "exported_at").join(rows.select("row_id").distinct(), "row_id", "left_semi")
        _write_batch(file_quality(rows, seen), f"{out}/quality", batch_id)

    run_to_end(stream, f"{out}/_checkpoint", handle)
    cols = ["total_rows", "rejected_rows", "repeated_rows", "corrections"]
    schema = T.StructType([T.StructField("source_file", T.StringType()), *[T.StructField(c, T.LongType()) for c in cols]])
    stats = _read_batches(spark, f"{out}/quality", schema)
    if stats is None:
        return spark.createDataFrame([], schema)
    latest = stats.groupBy("source_file").agg(F.max_by(F.struct(*cols), F.col(BATCH)).alias("_s"))
    return latest.select("source_file", *[F.col(f"_s.{c}").alias(c) for c in cols])


# --------------------------------------------------------------------------- live monthly revenue

_VERSION = ("row_id", "exported", "month", "order_key", "cents")
_STATE = "row_id array<long>, exported array<long>, month array<int>, order_key array<string>, cents array<long>"
_DELTAS = f"order_key string, lines long, revenue decimal(38,2), {BATCH} long, sales_month date"
_CHANGE = "month int, order_key string, lines long, cents long"


def _replace_versions(key: tuple, parts: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep the latest version of each row id in ``state``; yield +1 line for each that is new and -1 for each that goes."""
    before = {row_id: version for row_id, *version in zip(*state.get)} if state.exists else {}
    now = dict(before)
    for part in parts:
        for row_id, *version in part[list(_VERSION)].itertuples(index=False, name=None):
            if row_id not in now or version[0] > now[row_id][0]:
                now[row_id] = version
    changed = [row_id for row_id in now if now[row_id] is not before.get(row_id)]
    if changed:
        state.update(tuple(map(list, zip(*[(row_id, *version) for row_id, version in now.items()]))))
        rows = [(month, order, 1, cents) for _, month, order, cents in (now[x] for x in changed)]
        rows += [(month, order, -1, -cents) for _, month, order, cents in (before[x] for x in changed if x in before)]
        yield pd.DataFrame(rows, columns=["month", "order_key", "lines", "cents"])


def monthly_from_deltas(deltas: DataFrame) -> DataFrame:
    """Monthly revenue, lines and orders from accumulated (month, order) deltas."""
    per_order = deltas.groupBy("sales_month", "order_key").agg(
        F.sum("lines").alias("lines"), F.sum("revenue").alias("revenue")
    )
    return per_order.groupBy("sales_month").agg(
        F.sum("revenue").cast("decimal(38,2)").alias("revenue"),
        F.sum("lines").cast("long").alias("lines"),
        F.count_if((F.col("lines") > 0) & F.col("order_key").isNotNull()).alias("orders"),
    )


def stream_monthly_revenue(spark: SparkSession, source: str, out: str, *, pattern: str = "*.parquet",
                           max_files_per_trigger: int | None = None, fmt: str = "parquet") -> DataFrame:
    """Monthly revenue of the current version of every export line, updated per micro-batch.

    The current versions are the query's keyed state, which Spark keeps with the checkpoint.  A new version gives changes
    per month and order: +1 line and its amount, and -1 line and the amount of the version it replaces.  Each
    batch's changes lie in a folder of their own, by month, and the monthly table is rebuilt for the
    months that a batch touches.  A batch that is replayed after a failure finds the state
    it found before, and writes the same files again.
    """
    order_date, sales = parse_date("order_date"), parse_money("sales")
    rows = read_export_stream(spark, source, pattern, max_files_per_trigger, fmt)
    versions = rows.where(order_date.isNotNull() & sales.isNotNull() & F.col("row_id").isNotNull()).select(
        F.floor(F.col("row_id") / IDS_PER_STATE).alias("ids"), "row_id", F.coalesce(F.unix_micros("exported_at"), F.lit(0)).alias("exported"),
        F.unix_date(F.trunc(order_date, "month")).alias("month"), clean("order_id").alias("order_key"), (sales * 100).cast("long").alias("cents"))
    changes = versions.groupBy("ids").applyInPandasWithState(
        _replace_versions, _CHANGE, _STATE, "append", GroupStateTimeout.NoTimeout)

    def handle(batch: DataFrame, batch_id: int) -> None:
        new = batch.groupBy("month", "order_key").agg(F.sum("lines").alias("lines"), F.sum("cents").alias("cents"))
        new.select(F.date_from_unix_date("month").alias("sales_month"), "order_key", "lines",
                   (F.col("cents").cast("decimal(20,0)") / 100).cast("decimal(38,2)").alias("revenue")) \
            .write.mode("overwrite").partitionBy("sales_month").parquet(f"{out}/deltas/{BATCH}={batch_id}")
        deltas = spark.read.schema(_DELTAS).parquet(f"{out}/deltas")
        months = [r["sales_month"] for r in deltas.where(F.col(BATCH) == batch_id).select("sales_month").distinct().collect()]
        if months:  # month is a partition column of the deltas, so only the touched months are read
            touched = monthly_from_deltas(deltas.where(F.col("sales_month").isin(months)))
            touched.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("sales_month").parquet(f"{out}/monthly")

    run_to_end(changes, f"{out}/_checkpoint", handle)
    monthly = "sales_month date, revenue decimal(38,2), lines bigint, orders bigint"
    if not matching_paths(spark, f"{out}/monthly"):
        return spark.createDataFrame([], monthly)
    return spark.read.schema(monthly).parquet(f"{out}/monthly").where("lines > 0").select("sales_month", "revenue", "lines", "orders")
