"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, docs, sf_dir) and returns what it keeps; the
result is written as Parquet and read again as the next stage's documents.  All but the
last return the columns they were given, whatever else their names are used for inside.

Rows without a text fail the quality rules.  Rows with a null id are documents of their own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import minhash, passages, quality, queries
from starmart.session import staged
from starmart.sources.tables import read_table


def _rows(docs: DataFrame) -> DataFrame:
    """Whole rows as ``row`` beside the columns that stages work with, so that no other column can clash with theirs."""
    return docs.select(F.struct("*").alias("row"), "doc_id", "text")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep; null and empty texts go, repeated rows stay or go together."""
    return quality.judge(_rows(docs)).where("kept").select("row.*")


def one_of_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, by shingles of five words; of repeated rows with an id, one stays."""
    groups = staged(minhash.near_duplicates(docs).where("kept").groupBy(F.col("doc_id").alias("_kept")).agg(F.count("*").alias("_rows")),
                    "kept_documents")
    kept = _rows(docs).join(groups, F.col("doc_id").eqNullSafe(F.col("_kept")), "left_semi")
    if groups.where("_kept IS NOT NULL AND _rows > 1").isEmpty():
        return kept.select("row.*")  # the usual case needs no shuffle of all texts
    once = kept.where("doc_id IS NOT NULL").dropDuplicates(["doc_id", "text"])
    return once.unionByName(kept.where("doc_id IS NULL")).select("row.*")


def no_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the passages that an earlier one has (by id); those with nothing left go."""
    cleaned = passages.drop_repeats(docs).where(F.length(F.btrim("text")) > 0)
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.char_length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned


def target_mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in the proportions of the training mix; a document of a second epoch stands there twice.

    A null source or language is a group of its own.
    """
    return queries.mix_by_domain(docs).select(*docs.columns)


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of documents with their places in training sequences."""
    return queries.pack_documents(docs)


STAGES = [
    ("quality rules", good_quality),
    ("near-duplicate removal", one_of_near_copies),
    ("repeated passages", no_repeated_passages),
    ("target mix", target_mix),
    ("best-fit packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents under ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "_"))
    return docs
