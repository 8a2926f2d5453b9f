"""Removing passages that repeat, within a document or across documents.

Texts are cut where a rolling hash of the last 16 bytes is small, moved on to the
next white space or, in scripts that don't part words, the next character.  Cuts depend
on nearby text alone, so a passage gets the same chunks wherever it stands and whatever
was inserted before it.  Chunks with equal digests are repeats.  The first document
with a chunk keeps it; elsewhere it goes if it belongs to a run of repeats of at least
``MIN_WORDS`` words, which common phrases don't reach.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import small
from starmart.llm.shingles import mix
from starmart.operators.skew import HEAVY_ROWS, HEAVY_SHARE, join_uneven
from starmart.session import staged

#: A cut follows one in so many bytes, unless another lies within the ``APART`` before it; chunks have 25 bytes on average.
ONE_IN, APART = 12, 8
#: The shortest run of repeated chunks that is removed; lines that many texts share by chance stay below it. A shared passage
#: is some words longer than its run, as its first and last chunks also hold what stands around it.
MIN_WORDS = 15
#: Characters that count as a word where words aren't parted.
UNSPACED = 2
_GEAR = (mix(np.arange(1, 257, dtype=np.uint64)) & np.uint64(0xFFFF)).astype(np.uint16)


def unspaced(text: np.ndarray) -> np.ndarray:
    """Where the bytes of a UTF-8 text begin a character of a script without spaces: Thai, Lao, Burmese, Khmer, kana or Han."""
    if not len(text) or text.max() < 0xE0:
        return np.zeros(0, np.int64)
    at = np.flatnonzero(text[:-1] >= 0xE0)
    lead, second = text[at], text[at + 1]
    return at[((lead >= 0xE3) & (lead <= 0xE9)) | ((lead == 0xE0) & (second >= 0xB8)) | ((lead == 0xF0) & (second >= 0xA0))
              | ((lead == 0xE1) & np.isin(second, (0x80, 0x81, 0x9E, 0x9F)))]


def n_words(data: bytes) -> int:
    """Words between white space; in scripts without spaces, ``UNSPACED`` characters count as one."""
    characters = len(unspaced(np.frombuffer(data, np.uint8)))
    return len(data.split()) + characters // UNSPACED


def cuts(data: bytes) -> np.ndarray:
    """Where the chunks of a text begin and end: 0, then ascending places, then its length."""
    text = np.frombuffer(data, np.uint8)
    rolling = _GEAR[text]
    for step in (1, 2, 4, 8):  # each doubles the bytes that the hash covers, up to 16
        rolling = rolling.copy() if len(rolling) <= step else np.concatenate(
            [rolling[:step], rolling[step:] + (rolling[:-step] << np.uint16(step))])
    hits = np.flatnonzero(rolling < 65536 // ONE_IN)
    hits = hits[np.diff(hits, prepend=-APART - 1) > APART]
    borders = np.flatnonzero((text == 32) | ((text >= 9) & (text <= 13)))
    if len(characters := unspaced(text)):
        borders = np.union1d(borders, characters)
    after = np.searchsorted(borders, hits)
    inner = np.unique(borders[after[after < len(borders)]])
    return np.concatenate([[0], inner[inner > 0], [len(text)]]).astype(np.int64)


def without_runs(text: str, repeated: np.ndarray, min_words: int = MIN_WORDS) -> str:
    """``text`` without its long enough runs of chunks, given the repeated chunks' numbers."""
    data = text.encode("utf-8", "surrogatepass")
    at = cuts(data)
    marked = np.zeros(len(at) + 1, np.int8)
    marked[repeated + 1] = 1
    edges = np.flatnonzero(np.diff(marked))
    kept, done = [], 0
    for a, b in zip(at[edges[::2]].tolist(), at[edges[1::2]].tolist()):
        if n_words(data[a:b]) >= min_words:
            kept.append(data[done:a])
            done = b
    return b"".join([*kept, data[done:]]).decode("utf-8", "surrogatepass") if done else text


def drop_repeats(docs: DataFrame, min_words: int = MIN_WORDS, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with repeated passages taken out of ``text_col``; every row stays, a full copy with an empty text.

    The smallest id keeps a passage, and within a document its first occurrence.
    Null texts stay null.  Rows equal in id and text count as one document.  Other columns
    stay as they are, whatever their names.
    """

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small(batches):
            digests, counts = [], []
            for text in batch["text"]:
                data = text.encode("utf-8", "surrogatepass")
                at = cuts(data).tolist()
                digests += [xxhash.xxh3_64_intdigest(data[a:b]) for a, b in zip(at, at[1:])]
                counts.append(len(at) - 1)
            rows = np.repeat(np.arange(len(batch)), counts)
            yield pd.DataFrame({
                "digest": np.array(digests, np.uint64).view(np.int64),
                "id": batch["id"].astype("Int64").iloc[rows].array, "_text": batch["_text"].to_numpy()[rows],
                "chunk": np.arange(len(rows)) - np.repeat(np.cumsum(counts) - counts, counts),
            })

    id_, of_text = F.col(id_col).cast("long"), F.xxhash64(text_col)
    # tells rows with the same id apart; half the hash is enough for these and takes less room, but not for all rows without an id
    of_text = F.when(id_.isNull(), of_text).otherwise(F.shiftrightunsigned(of_text, 32))
    named = docs.select(F.struct("*").alias("row"), id_.alias("id"), of_text.alias("_text"))
    chunk = docs.where(F.length(text_col) > 0).select(id_.alias("id"), F.col(text_col).alias("text"), of_text.alias("_text"))
    chunk = chunk.mapInPandas(chunks, "digest long, id long, _text long, chunk int")
    place = F.struct("id", "_text", "chunk")
    first = staged(chunk.groupBy("digest").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1"), "repeated_digests")
    least = max(HEAVY_ROWS, (first.agg(F.sum("n")).first()[0] or 0) // HEAVY_SHARE)
    heavy = [r["digest"] for r in first.where(F.col("n") > least).select("digest").collect()]  # fewer than HEAVY_SHARE
    repeated = staged(
        join_uneven(chunk, first.drop("n"), "digest", "inner", heavy).where(place != F.col("first"))
        .groupBy("id", "_text").agg(F.collect_set("chunk").alias("_repeated")), "repeated_chunks")

    @F.pandas_udf("string")
    def cleaned(texts: pd.Series, numbers: pd.Series) -> pd.Series:
        return pd.Series([t if n is None or t is None else without_runs(t, np.asarray(n, np.int64), min_words)
                          for t, n in zip(texts, numbers)], dtype=object)

    marks = repeated.withColumnsRenamed({"id": "_id", "_text": "_of"})
    joined = named.join(marks, F.col("id").eqNullSafe(F.col("_id")) & (F.col("_text") == F.col("_of")), "left")
    return joined.withColumn("text", cleaned(F.col(f"row.`{text_col}`"), F.col("_repeated"))).select(
        *[F.col("text" if c == text_col else f"row.`{c}`").alias(c) for c in docs.columns])
