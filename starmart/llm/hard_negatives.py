"""Hard negatives for contrastive training, mined by exact integer inner products.

For each anchor, the most similar rows of its own label are its positives.  A hard
negative is a row of another label that is similar too, but clearly less so than the
positive: its score lies in a window below the positive's.

Anchors and candidates meet in tiles.  A tile's scores are one product of two integer
matrices, computed by Strassen's recursion, which takes seven half-size products in
place of eight; sums of 64-bit integers are exact, so nothing is lost by its additions.
Each tile gives the first few rows for each anchor or window, and these short lists are
merged: within a task, then over all tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.ranking import first_rows
from starmart.session import staged

#: Anchors and candidates that meet in one task, and the sides of a tile.
ANCHORS, CANDIDATES, TILE = 4096, 8192, 1024
#: Products with a side of at most this length aren't split further.
SMALLEST = 16
_NONE = np.iinfo(np.int64).min + 1


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The matrix product of two int64 matrices, by Strassen's recursion; odd sides are padded with a zero."""
    (m, k), n = a.shape, b.shape[1]
    if min(m, k, n) <= SMALLEST:
        return a @ b
    if m % 2 or k % 2 or n % 2:
        return product(np.pad(a, ((0, m % 2), (0, k % 2))), np.pad(b, ((0, k % 2), (0, n % 2))))[:m, :n]
    m, k, n = m // 2, k // 2, n // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    p1 = product(a11 + a22, b11 + b22)
    p2 = product(a21 + a22, b11)
    p3 = product(a11, b12 - b22)
    p4 = product(a22, b21 - b11)
    p5 = product(a11 + a12, b22)
    out = np.empty((2 * m, 2 * n), np.int64)
    out[:m, :n] = p1 + p4 - p5 + product(a12 - a22, b21 + b22)
    out[:m, n:] = p3 + p5
    out[m:, :n] = p2 + p4
    out[m:, n:] = p1 - p2 + p3 + product(a21 - a11, b11 + b12)
    return out


class Best:
    """For each of ``n`` lists the ``k`` best rows met so far: highest score first, then smallest id."""

    def __init__(self, n: int, k: int) -> None:
        self.score, self.id = np.full((n, k), _NONE), np.zeros((n, k), np.int64)

    def add(self, at: np.ndarray, scores: np.ndarray, allowed: np.ndarray, ids: np.ndarray) -> None:
        """Merge ``scores`` (a row for each list ``at``, a column for each of ascending ``ids``) where ``allowed``."""
        k = self.score.shape[1]
        # most tiles hold nothing better than what most lists have
        some = np.flatnonzero((allowed & (scores >= self.score[at, -1:])).any(axis=1))
        at, rest, rows = at[some], np.where(allowed[some], scores[some], _NONE), np.arange(len(some))
        found = [(self.score[at], self.id[at])]
        for _ in range(min(k, rest.shape[1])):
            pick = rest.argmax(axis=1)  # the first of equals, which has the smallest id
            found.append((rest[rows, pick][:, None], ids[pick][:, None]))
            rest[rows, pick] = _NONE
        score, id_ = (np.concatenate(x, axis=1) for x in zip(*found))
        order = np.lexsort((id_, -score), axis=1)[:, :k]
        self.score[at], self.id[at] = np.take_along_axis(score, order, axis=1), np.take_along_axis(id_, order, axis=1)

    def rows(self, ids: np.ndarray) -> pd.DataFrame:
        """One row for each that a list holds: the list's ``anchor`` (from ``ids``), found, score."""
        at, place = np.nonzero(self.score > _NONE)
        return pd.DataFrame({"anchor": ids[at], "found": self.id[at, place], "score": self.score[at, place]})


def _matrix(vectors: pd.Series, size: int) -> np.ndarray:
    out = np.zeros((len(vectors), size), np.int64)
    for i, x in enumerate(vectors):
        out[i, : len(x)] = x
    return out


def _tiles(there: pd.DataFrame, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """ids (ascending), labels and transposed vectors of some candidates at a time."""
    there = there.sort_values("id")
    for i in range(0, len(there), TILE):
        part = there.iloc[i: i + TILE]
        yield part["id"].to_numpy(), part["label"].to_numpy(), _matrix(part["vector"], size).T


def _met(asking: DataFrame, there: DataFrame, meet, kind: str, anchors: int, candidates: int) -> DataFrame:
    """``meet(anchors, candidates)`` for each block of anchors with each block of candidates."""
    blocks, groups = max(1, -(-candidates // CANDIDATES)), max(1, -(-anchors // ANCHORS))
    every = lambda n: F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))
    row = F.monotonically_increasing_id()  # deals the rows of a written table evenly, whatever their keys
    asking = asking.withColumn("group", row % groups).withColumn("block", every(blocks))
    there = there.withColumn("block", row % blocks).withColumn("group", every(groups))
    return asking.groupBy("group", "block").cogroup(there.groupBy("group", "block")).applyInPandas(meet, kind)


def hard_negatives(rows: DataFrame, anchors: Column, positives: int = 5, negatives: int = 3,
                   window: tuple[int, int] = (50, 95), scale: int = 256,
                   id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``anchors`` says which rows are anchors.  Vector components x count as floor(scale * x), and
    a row's score is its inner product with the anchor, as a 64-bit integer.  Each anchor has as positives
    the first ``positives`` other rows of its label, and for each of these the first ``negatives`` rows of
    other labels whose score is from ``window[0]`` to ``window[1]`` per cent of the positive's; fewer if
    there are fewer.  Higher scores come first, then smaller ids.

    Rows with a null id, label or vector, or with a null or non-finite component, take no part.  Of rows that
    share an anchor's id, one is the anchor and none its positive or negative; other repeated rows each count.
    Shorter vectors compare as if they ended in zeros.  Labels are whole numbers.
    """
    vector = F.col(vector_col).cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    used = staged(
        rows.where(F.col(id_col).isNotNull() & F.col(label_col).isNotNull() & F.coalesce(fine, F.lit(False)))
        .select(F.col(id_col).cast("long").alias("id"), F.col(label_col).cast("long").alias("label"),
                F.transform(vector, lambda x: F.floor(x * scale).cast("long")).alias("vector"), F.coalesce(anchors, F.lit(False)).alias("_anchor")),
        "hard_negative_rows")
    there = used.select("id", "label", "vector")
    asking = staged(used.where("_anchor").groupBy("id").agg(F.min(F.struct("label", "vector")).alias("x")).select("id", "x.*"), "anchors")
    n_anchors, (n, size) = asking.count(), used.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first()
    low, high = window

    def find_positives(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        ids, labels, vectors = own["id"].to_numpy(), own["label"].to_numpy(), _matrix(own["vector"], size)
        best = Best(len(own), positives)
        for found, label, columns in _tiles(others, size):
            for x in np.intersect1d(labels, label):
                at, same = np.flatnonzero(labels == x), np.flatnonzero(label == x)
                best.add(at, product(vectors[at], columns[:, same]), ids[at, None] != found[same], found[same])
        return best.rows(ids)

    def find_negatives(own: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
        ids, labels, vectors = own["id"].to_numpy(), own["label"].to_numpy(), _matrix(own["vector"], size)
        least = np.full((len(own), positives), _NONE)
        for i, x in enumerate(own["scores"]):
            least[i, : len(x)] = x
        best = [Best(len(own), negatives) for _ in range(positives)]
        for found, label, columns in _tiles(others, size):
            for i in range(0, len(own), TILE):
                at = np.arange(i, min(i + TILE, len(own)))
                score = product(vectors[at], columns)
                other, hundred = (labels[at, None] != label) & (ids[at, None] != found), 100 * score
                for j in range(positives):
                    positive = least[at, j, None]
                    fits = other & (positive > _NONE) & (hundred >= low * positive) & (hundred <= high * positive)
                    best[j].add(at, score, fits, found)
        return pd.concat([b.rows(ids).assign(place=j) for j, b in enumerate(best)])

    order = [F.col("score").desc(), F.col("found")]
    near = _met(asking, there, find_positives, "anchor long, found long, score long", n_anchors, n)
    near = staged(first_rows(near, ["anchor"], order, positives, "place").withColumn("place", F.col("place") - 1), "positives")
    lists = near.groupBy("anchor").agg(F.transform(F.sort_array(F.collect_list(F.struct("place", "score"))), lambda x: x["score"]).alias("scores"))
    with_lists = staged(asking.join(lists, F.col("id") == F.col("anchor")).drop("anchor"), "anchors_with_positives")
    far = _met(with_lists, there, find_negatives, "anchor long, found long, score long, place int", n_anchors, n)
    far = first_rows(far, ["anchor", "place"], order, negatives)
    named = near.select("anchor", "place", F.col("found").alias("positive_id"), F.col("score").alias("positive_score"))
    return far.join(named, ["anchor", "place"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("found").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
