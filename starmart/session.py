"""Session helpers: shared work folders, lineage cuts and scalar results.

Jobs that write (extracts, warehouse loads, streaming sinks) need a folder
that every executor can reach: the one named by ``spark.checkpoint.dir``.  A
local session runs in one process, so there the SQL warehouse folder serves
when the setting is missing; on a cluster a missing setting is an error.  Each
run takes a fresh sub-folder so that concurrent or repeated runs never collide.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """The cluster-shared folder for intermediate and output data."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    if not re.fullmatch(r"local(\[[^\]]*\])?", sc.master):
        raise RuntimeError(
            "No shared work folder: set spark.checkpoint.dir to a folder that the driver and every executor can reach."
        )
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/_starmart"


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """Make ``DataFrame.checkpoint`` usable, honouring the session's setting."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_root(spark) + "/checkpoints")
    return sc.getCheckpointDir()


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, unique folder for one run of ``job`` under the shared root."""
    return f"{shared_root(spark)}/runs/{job}-{uuid.uuid4().hex[:12]}"


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder.

    Used where a result must be identical on every later read (for example
    row positions taken from a global sort), and to keep long plans short.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once as Parquet under the shared root and read back.

    Later reads take only the columns they need, survive lost executors and
    never repeat the work behind ``df``.
    """
    folder = run_folder(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _file_system(spark: SparkSession, path: str):
    where = spark._jvm.org.apache.hadoop.fs.Path(path)
    return where.getFileSystem(spark._jsc.hadoopConfiguration()), where


def matching_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Existing paths that match a glob pattern, in order. Trouble in reading a folder is raised, not taken for absence."""
    system, where = _file_system(spark, pattern)
    return sorted(x.getPath().toString() for x in (system.globStatus(where) or []))


def mark_done(spark: SparkSession, path: str) -> None:
    """Create an empty marker file; an existing one is an error."""
    system, where = _file_system(spark, path)
    system.create(where, False).close()


def scalar(df: DataFrame):
    """The single value of a one-row, one-column aggregate."""
    row = df.first()
    return None if row is None else row[0]
