"""Loading delimited text files into the typed warehouse under an explicit schema.

Spark's CSV reader is more lenient than a load should be: it ignores
``nullable=False``, and casting text to a two-place decimal silently rounds
1.005 to 1.01.  Files are therefore read with every column as text, and each
column is checked against its declared type here: a value that does not fit
its type exactly, or a missing required value, rejects the row with a reason.
Schema inference is never used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.operators.combine import one_row
from starmart.schema import STAR_TABLES, required_columns

TIMESTAMP_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"
CSV_OPTIONS = {
    "header": "true",
    "multiLine": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": TIMESTAMP_FORMAT,
}


def text_schema(schema: T.StructType) -> T.StructType:
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def read_csv_text(spark: SparkSession, path: str, schema: T.StructType, line_breaks: bool = False) -> DataFrame:
    """Read delimited files with one header row, every declared column as text.

    With ``line_breaks``, quoted fields may contain line breaks; each file is then read by a single task.
    Otherwise every line is a row, and large files are split over many tasks.
    """
    options = CSV_OPTIONS | {"multiLine": str(line_breaks).lower()}
    return spark.read.options(**options).schema(text_schema(schema)).csv(path)


def typed_value(text: Column, dtype: T.DataType) -> Column:
    """The exact typed value of ``text``, or null when the text does not fit ``dtype``."""
    if isinstance(dtype, T.StringType):
        return text
    if isinstance(dtype, T.DecimalType):
        digits = dtype.precision - dtype.scale
        pattern = rf"^-?[0-9]{{1,{digits}}}(\.[0-9]{{0,{dtype.scale}}})?$" if dtype.scale else rf"^-?[0-9]{{1,{digits}}}$"
        return F.when(text.rlike(pattern), text.try_cast(dtype))
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast(dtype))
    if isinstance(dtype, T.DateType):
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
    if isinstance(dtype, T.TimestampType):
        # with or without a fraction and a zone
        return F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}"), text.try_cast(dtype))
    if isinstance(dtype, T.BooleanType):
        low = F.lower(text)
        return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))
    return text.try_cast(dtype)


def enforce_schema(raw: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """Split text rows into typed rows that fit ``schema`` and rejected rows with a reason.

    The reason is 'bad:<column>' for the first value (in schema order) that
    does not fit its type, else 'missing:<column>' for the first required
    column without a value.
    """
    typed = {f.name: typed_value(F.col(f.name), f.dataType) for f in schema.fields}
    reason = None
    for f in schema.fields:
        cond = F.col(f.name).isNotNull() & typed[f.name].isNull()
        label = F.lit(f"bad:{f.name}")
        reason = F.when(cond, label) if reason is None else reason.when(cond, label)
    for name in required_columns(schema):
        reason = reason.when(F.col(name).isNull(), F.lit(f"missing:{name}"))
    classified = raw.withColumn("_reason", reason)
    good = classified.where(F.col("_reason").isNull()).select(
        *[typed[f.name].cast(f.dataType).alias(f.name) for f in schema.fields]
    )
    rejected = classified.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason")
    return good, rejected


def load_csv_star(spark: SparkSession, csv_root: str, target: str, line_breaks: bool = False) -> DataFrame:
    """Load ``<csv_root>/<table>`` for the five star tables, dimensions first and the fact last.

    Typed rows are written as Parquet under ``target`` (the fact partitioned
    by order date and clustered by customer and product); rejected rows,
    with their text and reason, go to ``target/rejects/<table>``.  ``line_breaks``
    says whether fields may contain them.  Returns rows read, loaded and rejected per table.
    """
    from starmart.sources.warehouse import LoadError, write_table

    counts = []
    for name, schema in STAR_TABLES.items():
        raw = read_csv_text(spark, f"{csv_root}/{name}", schema, line_breaks)
        good, rejected = enforce_schema(raw, schema)
        try:
            write_table(good, f"{target}/{name}", name)
        except Exception as err:
            if name != "fact_sales":
                raise LoadError(f"dimension {name} failed to load; fact_sales was not loaded") from err
            raise
        rejected.write.mode("overwrite").parquet(f"{target}/rejects/{name}")
        read = raw.agg(F.count(F.lit(1)).alias("rows_read"))
        loaded = spark.read.parquet(f"{target}/{name}").agg(F.count(F.lit(1)).alias("rows_loaded"))
        counts.append(one_row(read, loaded).select(F.lit(name).alias("table_name"), "rows_read", "rows_loaded"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out.select("table_name", "rows_read", "rows_loaded", (F.col("rows_read") - F.col("rows_loaded")).alias("rows_rejected"))
