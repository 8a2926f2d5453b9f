"""The corpus queries: each applies one operation to a whole table under ``root``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm import (
    hard_negatives, id_files, language_model, lexical, minhash, mixing, packing, page_text, passages, quality, secrets, tokens,
    vectors, warc,
)
from starmart.sources.tables import read_table

#: Tokens in a training sequence, and the id that ends each document.
SEQUENCE_TOKENS, END_ID = 1024, 2


def pack_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as pieces of training sequences: where each piece begins in its document and in its sequence."""
    ids = docs.select("doc_id", tokens.token_ids(F.col("text"), tokens.tokenizer_file("byte_bpe_50k.json"), END_ID).alias("ids"))
    pieces = tokens.cut_pieces(ids, "doc_id", "ids", SEQUENCE_TOKENS)
    return packing.pack_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"), SEQUENCE_TOKENS)


def packed_documents(spark: SparkSession, root: str) -> DataFrame:
    """All documents, packed into as few training sequences as possible."""
    return pack_documents(read_table(spark, root, "documents"))


def token_id_archive(spark: SparkSession, root: str) -> DataFrame:
    """All documents' token ids, written to compact files and read back: their place, number and checksum."""
    docs = read_table(spark, root, "documents")
    return id_files.write_and_read(docs, tokens.tokenizer_file("word_bpe_49k.json"), END_ID).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's measures and whether the quality rules keep it."""
    return quality.judge(read_table(spark, root, "documents")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")


def near_duplicate_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's group of near copies, by shingles of two words."""
    return minhash.near_duplicates(read_table(spark, root, "documents"), n_words=2)


def documents_without_repeats(spark: SparkSession, root: str) -> DataFrame:
    """All documents, with passages that an earlier document has taken out of their text."""
    return passages.drop_repeats(read_table(spark, root, "documents"))


#: Sources by domain; any other source is in the domain "other".
DOMAINS = {
    "web": ["src0", "src1", "src2", "src3", "src4", "src5", "src6"],
    "news": ["src7", "src8", "src9", "src10", "src11"],
    "books": ["src12", "src13", "src14", "src15"],
    "forums": ["src16", "src17", "src18", "src19"],
}
#: Target weights by path: domain, then language. Nodes without one weigh 1 among their siblings.
WEIGHTS = {("web",): 3.0, ("news",): 2.5, ("books",): 2.5, ("forums",): 1.5, ("other",): 0.5,
           **{(domain, "en"): 3.0 for domain in [*DOMAINS, "other"]}}


def domain_of(source: Column) -> Column:
    named = F.lit(None).cast("string")
    for domain, sources in DOMAINS.items():
        named = F.when(source.isin(sources), F.lit(domain)).otherwise(named)
    return F.coalesce(named, F.lit("other"))


def mix_by_domain(docs: DataFrame) -> DataFrame:
    """As many tokens as ``docs`` has, to the target weights of domain, language and source, over up to two epochs.

    Tokens are those that ``pack_documents`` packs, with the one that ends each document.
    """
    ids = tokens.token_ids(F.col("text"), tokens.tokenizer_file("byte_bpe_50k.json"), END_ID)
    return mixing.mix(docs, [domain_of(F.col("source")), F.col("lang"), F.col("source")], WEIGHTS, max_epochs=2, seed=11,
                      tokens=(F.octet_length(ids) / 4).cast("long"))


def mixed_documents(spark: SparkSession, root: str) -> DataFrame:
    """The documents of a training mix, once for each epoch that has them."""
    return mix_by_domain(read_table(spark, root, "documents"))


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every page's archive record, written to WARC files and read back."""
    return warc.write_and_read(read_table(spark, root, "pages")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """Every page's main text and its length."""
    pages = read_table(spark, root, "pages").select("page_id", "url", page_text.extracted(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.char_length("text").cast("long"))


def near_duplicate_vectors(spark: SparkSession, root: str) -> DataFrame:
    """Every embedding's links to near copies, and their groups."""
    return vectors.near_vectors(read_table(spark, root, "embeddings"))


def scored_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document's likelihood under a model trained on all of them."""
    return language_model.score_by_own_model(read_table(spark, root, "documents"))


def hard_negative_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every fiftieth embedding; every seventh has the next of the ten labels, as noise to train against."""
    vec_id, label = F.col("vec_id"), F.col("label")
    rows = read_table(spark, root, "embeddings").withColumn("label", F.when(vec_id % 7 == 0, (label + 1) % 10).otherwise(label))
    return hard_negatives.hard_negatives(rows, vec_id % 50 == 0)


def benchmark_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The documents that match each benchmark item best, to look for leaked test material."""
    return lexical.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Every document's secrets: how many of the three common kinds, a digest of their places, and the places of all kinds."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = secrets.scan(docs, secrets.new_ledger(spark))
    common = ["assign", "access", "hex"]
    of_kind = lambda *kinds: F.filter("spans", lambda x: x["kind"].isin(*kinds))
    text = lambda spans: F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")
    return found.select(
        "doc_id", *[F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in common],
        F.sha2(text(of_kind(*common)), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))
