"""Ranked lexical search for a set of items over all documents, turned round.

A search engine indexes the documents and sends queries through the index.  Here the
items are few and the documents many, so the items' terms are indexed instead: the index
is small enough for every task, and each document's term counts stream through it once.
A task keeps the best documents met so far for every item, and the tasks' lists are
merged in the end.  No document is shuffled.

An index holds ``INDEX_TERMS`` terms of items at most; more items take several indexes, and
the documents pass through each.

Scores follow BM25 in whole numbers, so that they are the same on every machine.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.ranking import first_rows
from starmart.session import staged

#: Most terms of all items together in one index: about 100 bytes each in every task.
INDEX_TERMS = 500_000
#: Scores that a task holds at once, one for each document and item.
SCORES = 2_000_000

# ASCII letters in lower case and digits stay, other ASCII characters part terms; bytes from 128 on belong to letters.
_FOLDED = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order: runs of ASCII letters and digits and of all other characters beyond ASCII."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_FOLDED).split()


@dataclass
class Index:
    """Terms of some items, and for each term the items that have it and how often (``first`` cuts both by term)."""

    items: list = field(default_factory=list)
    number: dict[bytes, int] = field(default_factory=dict)
    first: np.ndarray | None = None
    item: np.ndarray | None = None
    times: np.ndarray | None = None


def indexes(items: Iterator[tuple[object, str | None]]) -> Iterator[Index]:
    """``items`` (id, text) in indexes of bounded size; an item that is larger alone has one of its own."""

    def closed(index: Index, found: list[np.ndarray]) -> Index:
        term, item, times = np.concatenate(found, axis=1) if found else np.zeros((3, 0), np.int64)
        order = np.argsort(term, kind="stable")
        index.first = np.concatenate([[0], np.cumsum(np.bincount(term, minlength=len(index.number)))])
        index.item, index.times = item[order], times[order]
        return index

    index, found, size = Index(), [], 0
    for id_, text in items:
        own, times = np.unique(np.array(terms(text), object), return_counts=True)
        if size and size + len(own) > INDEX_TERMS:
            yield closed(index, found)
            index, found, size = Index(), [], 0
        numbers = [index.number.setdefault(t, len(index.number)) for t in own]
        found.append(np.array([numbers, [len(index.items)] * len(own), times], np.int64))
        index.items.append(id_)
        size += len(own)
    if index.items:
        yield closed(index, found)


def _counted(docs: DataFrame, number: dict[bytes, int]) -> DataFrame:
    """Per document its length and its counts of indexed terms; and one row per task with sums over its documents.

    In that row, ``id`` is the number of documents with a term, ``n`` their length, and ``times`` counts documents.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        having, some, length = np.zeros(len(number), np.int64), 0, 0
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.iloc[i: i + 500]
                n, own, times = [], [], []
                for text in part["text"]:
                    words = terms(text)
                    found, t = np.unique(np.array([x for w in words if (x := number.get(w)) is not None], np.int32), return_counts=True)
                    having[found] += 1
                    n.append(len(words))
                    own.append(found)
                    times.append(t)
                some, length = some + sum(x > 0 for x in n), length + sum(n)
                yield pd.DataFrame({"sums": False, "id": part["id"].astype("Int64"), "n": n, "terms": own, "times": times})
        at = np.flatnonzero(having)
        yield pd.DataFrame({"sums": [True], "id": [some], "n": [length], "terms": [at], "times": [having[at]]})

    return docs.mapInPandas(count, "sums boolean, id long, n long, terms array<int>, times array<long>")


class Best:
    """For each of some items its ``k`` best documents: highest score first, then smallest id."""

    def __init__(self, n_items: int, k: int) -> None:
        self.k, self.least = k, np.ones(n_items, np.int64)
        self.item = self.score = self.doc = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each item."""
        row, item = np.nonzero(scores >= self.least)
        if not len(row):
            return
        item, score, doc = (np.concatenate(x) for x in ((self.item, item), (self.score, scores[row, item]), (self.doc, docs[row])))
        order = np.lexsort((doc, -score, item))
        item, score, doc = item[order], score[order], doc[order]
        begin = np.searchsorted(item, item)
        place = np.arange(len(item)) - begin
        full = place == self.k - 1
        self.least[item[full]] = score[full]
        keep = place < self.k
        self.item, self.score, self.doc = item[keep], score[keep], doc[keep]


def _searched(counted: DataFrame, index: Index, k: int) -> DataFrame:
    """item (its number in the index), doc and score of each item's best documents in each task."""
    sums = counted.where("sums")
    n_docs, length = sums.agg(F.coalesce(F.sum("id"), F.lit(0)), F.coalesce(F.sum("n"), F.lit(0))).first()
    having = (sums.select(F.explode(F.arrays_zip("terms", "times")).alias("x")).groupBy("x.terms")
              .agg(F.sum("x.times").alias("n")).toPandas())  # one row for each term of the index at most
    df = np.zeros(len(index.number), np.int64)
    df[having["terms"]] = having["n"]
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * x + 1))) for x in df.tolist()], np.int64)
    first, item, value = index.first, index.item, index.times * np.repeat(weight, np.diff(index.first))
    n_items = len(index.items)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = Best(n_items, k)
        for batch in batches:
            batch = batch[batch["id"].notna()]
            step = max(1, SCORES // n_items)
            for i in range(0, len(batch), step):
                part = batch.iloc[i: i + step]
                n = part["n"].to_numpy(np.int64)
                scores = np.zeros(len(part) * n_items, np.int64)
                row = np.repeat(np.arange(len(part)), part["terms"].map(len))
                term, tf = (np.concatenate([*part[c], np.zeros(0, np.int64)]).astype(np.int64) for c in ("terms", "times"))
                m = 75 + 25 * n * n_docs // max(length, 1)
                share = 1_000_000_000 * tf // (1000 * tf + 12 * m[row])
                size = first[term + 1] - first[term]
                ends = np.cumsum(size)
                cuts = np.searchsorted(ends, np.arange(0, ends[-1] if len(ends) else 0, SCORES), side="right")
                for a, b in zip(cuts, [*cuts[1:], len(term)]):  # a common term leads to many items, so some terms at a time
                    s = size[a:b]
                    at = np.arange(s.sum()) + np.repeat(first[term[a:b]] - np.cumsum(s) + s, s)
                    np.add.at(scores, np.repeat(row[a:b] * n_items, s) + item[at], np.repeat(share[a:b], s) * value[at])
                best.add(scores.reshape(len(part), n_items), part["id"].to_numpy(np.int64))
        yield pd.DataFrame({"item": best.item, "doc": best.doc, "score": best.score})

    return counted.where("NOT sums").select("id", "n", "terms", "times").mapInPandas(search, "item long, doc long, score long")


def search(docs: DataFrame, items: DataFrame, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
           item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each item: item_col, rank (from 1), id_col, score; fewer if fewer score above 0.

    Equal scores rank by ascending id.  Texts that are null or have no term match nothing, and
    items without a match have no row.  Rows that repeat an item's id and text are one item; repeated
    documents each have a place.  Documents with a null id count in the statistics but aren't
    returned.  Ids are whole numbers.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    wanted = items.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).distinct()
    empty = spark.createDataFrame([], f"{item_col} long, rank int, {id_col} long, score long")
    parts = [empty]
    for index in indexes((r["item"], r["text"]) for r in wanted.toLocalIterator()):
        counted = staged(_counted(texts, index.number), "term_counts")
        best = staged(first_rows(_searched(counted, index, k), ["item"], [F.col("score").desc(), F.col("doc")], k), "best_documents")
        names = spark.createDataFrame(list(enumerate(index.items)), "item long, name long")
        parts.append(best.join(names, "item").select(F.col("name").alias(item_col), "rank", F.col("doc").alias(id_col), "score"))
    return reduce(DataFrame.unionByName, parts)
