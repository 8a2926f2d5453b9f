"""Near-duplicate documents by MinHash with tensored bands.

Locality-sensitive tables need many keys per document.  Instead of new hashes
for each table, two collections of ``BANDS`` short bands are computed once, and
every pair of a band from the first and a band from the second forms a table
key: ``BANDS ** 2`` tables from ``2 * BANDS`` bands.

Rows are then sorted by table key and, within a key, by a sketch of the document,
so that the most similar documents of a crowded key stand next to each other.
Each is compared with the ``NEIGHBOURS`` before it, which covers all pairs of any
smaller key.  In a crowded key this only gives each document its closest neighbour.

All documents of crowded keys are then compared with each other, however many share a shingle.
If two sets overlap by 80 %, then the rarest fifth of the one and the rarest fifth of the other meet in some
shingle, so only these are joined.  Documents that are known to be connected need no further
pairs, which leaves little of a large group of copies.  Candidates are confirmed on their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import small
from starmart.llm.graph import components
from starmart.llm.shingles import mix, shingle_set
from starmart.session import staged

#: Bands in each collection, and hashes in each band.  A pair with similarity 0.8 misses all tables once in 2,000.
BANDS, BAND_HASHES = 8, 2
NEIGHBOURS = 16
#: Documents that share a shingle are compared in blocks of about so many, each by a task of its own.
BLOCK = 1000
_HASHES = 2 * BANDS * BAND_HASHES
_FACTORS = mix(np.arange(1, _HASHES + 1, dtype=np.uint64)) | np.uint64(1)
#: Of the 32 sketch digits, so many must agree in a candidate pair; at similarity 0.8 fewer agree once in 10,000.
_AGREE = 18
_LOW_BITS = np.uint64(0x1111111111111111)


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value that each hash function gives on a set."""
    low = np.full(_HASHES, np.iinfo(np.uint64).max, np.uint64)
    for i in range(0, len(shingles), 4096):
        low = np.minimum(low, (shingles[None, i: i + 4096] * _FACTORS[:, None]).min(axis=1))
    return low


def _signatures(docs: DataFrame, n_words: int) -> DataFrame:
    """id, n_shingles, digest of the set, bands (both collections), and a sketch in two numbers."""

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        places = np.arange(0, 64, 4, dtype=np.uint64)
        for batch in small(batches):
            sets = [shingle_set(t, n_words) for t in batch["text"]]
            low = np.array([min_hashes(s) for s in sets], np.uint64).reshape(-1, _HASHES)
            bands = mix(low[:, ::2] * _FACTORS[0] + mix(low[:, 1::2])).view(np.int64)
            digits = mix(low) >> np.uint64(60)
            sketch = [(digits[:, i::2] << places).sum(axis=1, dtype=np.uint64).view(np.int64) for i in (0, 1)]
            yield pd.DataFrame({
                "id": batch["id"], "n_shingles": [len(s) for s in sets],
                "digest": [xxhash.xxh3_128_digest(s.tobytes()) for s in sets],
                "bands": list(bands), "sketch_1": sketch[0], "sketch_2": sketch[1],
            })

    return docs.mapInPandas(
        sign, "id long, n_shingles long, digest binary, bands array<long>, sketch_1 long, sketch_2 long")


def _candidates(signed: DataFrame, percent: int) -> DataFrame:
    """Pairs a < b that share a table key, stand close together in it and have similar sketches; agree: how similar.

    A document that stands too far from others of a key to be compared with them has a row with a = b; all of these
    have to be compared with each other, so their pairs here are only a first choice.
    """
    t = F.col("table")
    rows = (
        signed.select("*", F.explode(F.sequence(F.lit(0), F.lit(BANDS * BANDS - 1))).alias("table"))
        .select(
            "id", F.col("n_shingles").cast("int").alias("n"),
            F.xxhash64(F.get("bands", (t / BANDS).cast("int")), F.get("bands", t % BANDS + BANDS), t).alias("key"),
            F.when(t % 2 == 0, F.col("sketch_1")).otherwise(F.col("sketch_2")).alias("s"),
            F.when(t % 2 == 0, F.col("sketch_2")).otherwise(F.col("sketch_1")).alias("t"))
        .repartitionByRange("key", "s").sortWithinPartitions("key", "s", "t", "id")
    )

    def pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last = None
        for batch in batches:
            batch = batch if last is None else pd.concat([last, batch], ignore_index=True)
            key, ids, n = (batch[c].to_numpy() for c in ("key", "id", "n"))
            s, t = (batch[c].to_numpy().view(np.uint64) for c in ("s", "t"))
            far = np.flatnonzero(key[NEIGHBOURS + 1:] == key[: -NEIGHBOURS - 1])
            apart = np.zeros(len(key), bool)
            apart[far] = apart[far + NEIGHBOURS + 1] = True
            found = []
            for lag in range(1, min(NEIGHBOURS, len(key) - 1) + 1):
                at = np.flatnonzero(key[lag:] == key[:-lag])
                if not len(at):
                    break
                differ = 0
                for x in (s, t):
                    x = x[at] ^ x[at + lag]
                    x |= x >> np.uint64(2)
                    differ = differ + np.bitwise_count((x | (x >> np.uint64(1))) & _LOW_BITS)
                a, b = n[at].astype(np.int64), n[at + lag].astype(np.int64)
                good = (32 - differ >= _AGREE) & (100 * np.minimum(a, b) >= percent * np.maximum(a, b))
                found.append(np.stack([at[good], at[good] + lag, 32 - differ[good]]))
            if found:
                a, b, agree = np.concatenate(found, axis=1).astype(np.int64)
                # all pairs of two documents that stand apart are compared later; here the closest one does for each
                order = np.lexsort((-agree, b))
                a, b, agree = a[order], b[order], agree[order]
                use = ~(apart[a] & apart[b]) | np.append(True, b[1:] != b[:-1])[: len(b)]
                a, b, agree = ids[a[use]], ids[b[use]], agree[use]
                new = pd.DataFrame({"a": np.minimum(a, b), "b": np.maximum(a, b), "agree": agree})
                yield new[a != b].drop_duplicates()
            if len(far):
                crowded = np.unique(ids[apart])
                yield pd.DataFrame({"a": crowded, "b": crowded, "agree": 0})
            last = batch.iloc[-NEIGHBOURS - 1:]

    return rows.mapInPandas(pairs, "a long, b long, agree long").distinct()


def _between_parts(crowded: DataFrame, n_words: int, percent: int) -> DataFrame:
    """All pairs a < b of different parts that share one of the rarest shingles of each and have similar sketches.

    ``crowded`` has id, text, part, n_shingles, sketch_1 and sketch_2; documents of one part are known to be connected.
    """

    def shingles(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in small(batches):
            sets = [shingle_set(t, n_words).view(np.int64) for t in batch["text"]]
            rows = np.repeat(np.arange(len(batch)), [len(s) for s in sets])
            yield pd.DataFrame({"shingle": np.concatenate(sets), "id": batch["id"].to_numpy()[rows], "part": batch["part"].to_numpy()[rows]})

    rows = staged(crowded.select("id", "text", "part").mapInPandas(shingles, "shingle long, id long, part long"), "crowded_shingles")
    # what documents of different parts have in common lies among the shingles that occur in several parts
    common = (rows.groupBy("shingle").agg(F.count("*").alias("n"), F.min("part").alias("low"), F.max("part").alias("high"))
              .where("low != high").select("shingle", "n"))
    least = F.ceil(F.col("n_shingles") * percent / 100)  # so many of a set's shingles must be in its partner
    keys = (rows.join(common, "shingle").groupBy("id", "part").agg(F.sort_array(F.collect_list(F.struct("n", "shingle"))).alias("own"))
            .join(crowded.select("id", "n_shingles", "sketch_1", "sketch_2"), "id").where(F.size("own") >= least)
            .select("id", "part", "n_shingles", "sketch_1", "sketch_2", F.size("own").alias("common"),
                    F.posexplode(F.slice("own", F.lit(1), (F.size("own") - least + 1).cast("int"))["shingle"]).alias("place", "shingle"))
            .withColumn("left", F.col("common") - F.col("place")).drop("common", "place"))
    keys = staged(keys, "rarest_shingles")

    # per shingle, the largest part is only compared with the others, never with itself
    holders = (keys.groupBy("shingle", "part").agg(F.count("*").alias("n")).groupBy("shingle")
               .agg(F.max(F.struct("n", "part"))["part"].alias("largest"), F.ceil(F.sum("n") / BLOCK).cast("int").alias("blocks"), F.count("*").alias("parts"))
               .where("parts > 1").drop("parts"))
    keys = keys.join(holders, "shingle")
    a, b = (keys.select("shingle", "blocks", "largest", *[F.col(c).alias(f"{c}_{x}") for c in ("id", "part", "n_shingles", "left", "sketch_1", "sketch_2")]) for x in "ab")
    a = a.where("part_a != largest").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).drop("blocks", "largest")
    b = b.withColumn("block", F.pmod(F.xxhash64("id_b"), "blocks").cast("int")).drop("blocks")
    once = (F.col("part_b") == F.col("largest")) | (F.col("id_a") < F.col("id_b"))

    def differ(sketch: str) -> Column:
        x = F.col(f"{sketch}_a").bitwiseXOR(F.col(f"{sketch}_b"))
        x = x.bitwiseOR(F.shiftright(x, 2))
        return F.bit_count(x.bitwiseOR(F.shiftright(x, 1)).bitwiseAND(F.lit(int(_LOW_BITS))))

    # from the first shingle that two sets share, in order of rarity, each must have enough left for the whole overlap
    alike = (differ("sketch_1") + differ("sketch_2") <= 32 - _AGREE) & (
        (100 + percent) * F.least("left_a", "left_b") >= percent * (F.col("n_shingles_a") + F.col("n_shingles_b")))
    return (a.join(b, ["shingle", "block"]).where((F.col("part_a") != F.col("part_b")) & once & alike)
            .select(F.least("id_a", "id_b").alias("a"), F.greatest("id_a", "id_b").alias("b")).distinct())


def _similar(a: Column, b: Column, n_words: int, percent: int) -> Column:
    """Whether the shingle sets of two texts have an intersection of at least ``percent`` of their union."""

    @F.pandas_udf("boolean")
    def check(left: pd.Series, right: pd.Series) -> pd.Series:
        out, shingles = [], lru_cache(64)(lambda text: shingle_set(text, n_words))  # a text's pairs follow each other
        for x, y in zip(left, right):
            x, y = shingles(x), shingles(y)
            both = np.concatenate([x, y])
            both.sort()
            common = int((both[1:] == both[:-1]).sum())
            out.append(100 * common >= percent * (len(both) - common))
        return pd.Series(out, dtype=bool)

    return check(a, b)


def near_duplicates(docs: DataFrame, n_words: int = 5, percent: int = 80,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id_col, n_shingles, component_id, kept.

    Documents are linked if their sets of ``n_words``-word shingles overlap by
    ``percent`` of their union.  ``component_id`` is the smallest id reachable by
    links, ``kept`` is true for that document.  Texts that are null or have no word
    are linked with nothing.  Rows that share an id count as one document and get
    equal results; rows with a null id stay apart: no component, kept.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    signed = staged(_signatures(texts, n_words), "minhash")
    known = signed.where("id IS NOT NULL AND n_shingles > 0")
    # equal sets are one node of the graph, however many documents have them
    first = staged(known.groupBy("digest").agg(F.min(F.struct("id", "n_shingles", "bands", "sketch_1", "sketch_2")).alias("x"))
                   .select("digest", "x.*"), "minhash_sets")
    met = staged(_candidates(first, percent), "minhash_pairs")
    pairs, crowded = met.where("a != b"), met.where("a = b").select(F.col("a").alias("id"))
    needed = met.select(F.explode(F.array("a", "b")).alias("id")).distinct()

    # texts travel to their partners, as they take less room than their shingles; ids and texts both grow with
    # the corpus, so neither is broadcast
    partners = staged(texts.join(needed.hint("merge"), "id", "left_semi"), "minhash_texts")

    def confirmed(some: DataFrame) -> DataFrame:
        left, right = (partners.select(F.col("id").alias(x), F.col("text").alias(f"text_{x}")).hint("merge") for x in "ab")
        return (some.join(left, "a").join(right, "b")
                .where(_similar(F.col("text_a"), F.col("text_b"), n_words, percent)).select("a", "b"))

    # the most similar earlier partner of each document joins most of a group; only pairs across what remains follow
    closest = pairs.groupBy("b").agg(F.max(F.struct("agree", "a")).alias("x")).select(F.col("x.a").alias("a"), "b")
    links = staged(confirmed(closest), "minhash_links")
    part = components(links)
    a, b = (part.select(F.col("node").alias(x), F.col("component").alias(f"part_{x}")) for x in "ab")
    across = (pairs.join(a, "a", "left").join(b, "b", "left")
              .where(F.coalesce("part_a", "a") != F.coalesce("part_b", "b")).select("a", "b")
              .join(closest, ["a", "b"], "left_anti"))
    links = links.unionByName(staged(confirmed(staged(across.distinct(), "minhash_across")), "minhash_links"))
    own = components(links).select(F.col("node").alias("id"), "component")
    far = (partners.join(crowded.hint("merge"), "id").join(first.drop("digest", "bands").hint("merge"), "id").join(own, "id", "left")
           .withColumn("part", F.coalesce("component", "id")))
    rest = staged(_between_parts(far, n_words, percent), "minhash_rest")
    # rows that share an id but not a set are one document
    same_id = known.join(first.select("digest", F.col("id").alias("a")), "digest").select("a", F.col("id").alias("b"))
    label = components(links.unionByName(confirmed(rest)).unionByName(same_id))
    return (
        signed.join(label.withColumnRenamed("node", "id"), "id", "left")
        .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )
