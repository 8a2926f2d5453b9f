"""Scoring documents by masked pseudo-likelihood.

Texts are read as the ids of a byte-level tokenizer, whose vocabulary covers every
possible text: frequent words have an id of their own, rare and unseen ones are
spelled with several.  A small network predicts each id from the two before and the
two after it.  The sum of the log-probabilities of all ids, each given its
surroundings, says how much a document reads like the corpus.

Ids are the leaves of a Huffman tree over their counts in the whole corpus, and the
network predicts the turn at each node on the way to a leaf.  The probabilities of all
ids sum to one, and an id costs as many steps as it has bits, not one for each id of
the vocabulary.

Training takes every id of every document and is data-parallel: in each round every
task trains on its own documents from the same start, and the parameters are averaged
by the number of ids.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starmart.llm.batches import slices, spread
from starmart.llm.tokens import tokenizer_file, word_ids
from starmart.session import staged

#: Size of the hidden layer, and how often an id counts that the corpus doesn't have.
HIDDEN, UNSEEN = 24, 0.01
_AROUND = (-2, -1, 1, 2)
#: Ids in a step of training, and ids scored at once.
_STEP, _AT_ONCE = 2048, 8192
#: The nodes nearest the root are on most ways, so for these all ids are computed together.
_BUSY = 64
#: Rows of a key are added layer by layer, until only so many keys have rows left.
_FEW = 16


@dataclass
class Tree:
    """The way to each leaf: steps ``first[leaf]`` to ``first[leaf + 1]`` of ``node`` and ``turn`` (1 or -1).

    Nodes are numbered by how often they are passed, from the root, which is 0.
    """

    first: np.ndarray
    node: np.ndarray
    turn: np.ndarray

    def steps(self, leaves: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For all steps to some leaves: the leaf's place in ``leaves``, node, turn."""
        sizes = self.first[leaves + 1] - self.first[leaves]
        begin = np.cumsum(sizes) - sizes
        row = np.repeat(np.arange(len(leaves)), sizes)
        at = np.arange(len(row)) + (self.first[leaves] - begin)[row]
        return row, self.node[at], self.turn[at]


def huffman(counts: np.ndarray) -> tuple[Tree, np.ndarray]:
    """The tree of at least two leaves with positive counts, and for each node the log-odds of turn 1."""
    n = len(counts)
    parent, turn, odds = np.zeros(2 * n - 1, np.int64), np.full(2 * n - 1, -1, np.float32), np.zeros(n - 1, np.float32)
    heap = [(float(c), i) for i, c in enumerate(counts)]
    heapq.heapify(heap)
    for node in range(n, 2 * n - 1):
        (a, i), (b, j) = heapq.heappop(heap), heapq.heappop(heap)
        parent[[i, j]], turn[j], odds[2 * n - 2 - node] = node, 1, np.log(b / a)
        heapq.heappush(heap, (a + b, node))
    leaf, at, ways = np.arange(n), np.arange(n), []
    while len(leaf):  # all leaves climb together
        ways.append((leaf, 2 * n - 2 - parent[at], turn[at]))
        below = parent[at] < 2 * n - 2
        leaf, at = leaf[below], parent[at][below]
    leaf, node, turns = (np.concatenate(x) for x in zip(*ways))
    order = np.argsort(leaf, kind="stable")
    first = np.concatenate([[0], np.cumsum(np.bincount(leaf, minlength=n))])
    return Tree(first, node[order].astype(np.int32), turns[order].astype(np.int8)), odds


def _runs(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For runs of these sizes, one after the other: each item's run, and its place in the run."""
    run = np.repeat(np.arange(len(sizes)), sizes)
    return run, np.arange(len(run)) - (np.cumsum(sizes) - sizes).take(run)


def _layers(sizes: np.ndarray) -> np.ndarray:
    """How many of these sizes are over 0, over 1 and so on."""
    return len(sizes) - np.cumsum(np.bincount(sizes))[:-1]


def _fold(rows: np.ndarray, layers: np.ndarray) -> np.ndarray:
    """The sum of layers of rows that lie one after the other, none larger than the one before."""
    end = np.cumsum(layers).tolist()
    total = rows[:end[0]]
    for a, b in zip(end, end[1:]):
        total[:b - a] += rows[a:b]
    return total


def _add_up(rows: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys and the sum of the rows of each.

    The second rows of all keys are added to the first ones at once, then the third ones and so on: most keys have few
    rows, for which a sum of their own is slow.
    """
    order = np.argsort(key)
    key = key.take(order)
    border = np.flatnonzero(key[1:] != key[:-1]) + 1
    begin, sizes = np.append(0, border), np.diff(border, prepend=0, append=len(key))
    largest = np.argsort(-sizes)
    begin, sizes = begin.take(largest), sizes.take(largest)
    layers = _layers(sizes)
    layers = layers[:max(1, np.count_nonzero(layers > _FEW))]
    layer, place = _runs(layers)
    total = _fold(rows.take(order.take(begin.take(place) + layer), axis=0), layers)
    left = sizes[sizes > len(layers)] - len(layers)
    if len(left):
        run, place = _runs(left)
        others = rows.take(order.take(begin.take(run) + len(layers) + place), axis=0)
        total[:len(left)] += np.add.reduceat(others, np.cumsum(left) - left, axis=0)
    return key.take(begin), total


@dataclass
class Model:
    tokenizer: str
    tree: Tree
    inside: np.ndarray  # (4 * (ids + 1), hidden): what an id adds from each place; the last of each place is outside the text
    outside: np.ndarray  # (nodes, hidden + 1): the last column is the bias

    @property
    def n_ids(self) -> int:
        return len(self.tree.first) - 1

    def _hidden(self, around: np.ndarray) -> np.ndarray:
        """The hidden layer for the four surrounding ids, with a constant for the bias."""
        rows = around + np.arange(4) * (self.n_ids + 1)
        hidden = np.tanh(sum(self.inside.take(rows[:, i], axis=0) for i in range(4)))
        return np.concatenate([hidden, np.ones((len(hidden), 1), np.float32)], axis=1)

    def scores(self, hidden: np.ndarray, row: np.ndarray, node: np.ndarray) -> np.ndarray:
        """The log-odds of turn 1 at each step."""
        busy, rare = np.flatnonzero(node < _BUSY), np.flatnonzero(node >= _BUSY)
        out = np.empty(len(row), hidden.dtype)
        at_busy = hidden @ self.outside[:_BUSY].T
        out[busy] = at_busy.ravel().take(row[busy] * at_busy.shape[1] + node[busy])
        out[rare] = np.einsum("ij,ij->i", hidden.take(row[rare], axis=0), self.outside.take(node[rare], axis=0))
        return out

    def log_p(self, around: np.ndarray, ids: np.ndarray) -> np.ndarray:
        """The log-probability of each id, given the four around it."""
        row, node, turn = self.tree.steps(ids)
        against = -turn * self.scores(self._hidden(around), row, node)
        return -np.bincount(row, np.maximum(against, 0) + np.log1p(np.exp(-np.abs(against))), len(ids))


class Learner:
    """Gradient descent whose steps shrink, for each row of the parameters, with what it has learnt (Adagrad)."""

    def __init__(self, start: Model, rate: float) -> None:
        self.rate, self.n_ids = rate, start.n_ids
        # what an id adds from all four places lies together, as texts are read as lines of ids
        self.inside = start.inside.reshape(4, -1, HIDDEN).transpose(1, 0, 2).copy()
        self.outside = start.outside[:, None].copy()
        self.learnt_inside, self.learnt_outside = (np.full(x.shape[:2], 1e-2, np.float32) for x in (self.inside, self.outside))
        # for each leaf the turns at all busy nodes, 0 off its way, and the steps at the others; being outside a text has neither
        tree = start.tree
        leaf, busy = np.repeat(np.arange(self.n_ids), np.diff(tree.first)), tree.node < _BUSY
        self.busy = np.zeros((self.n_ids + 1, min(_BUSY, len(self.outside))), np.int8)
        self.busy[leaf[busy], tree.node[busy]] = tree.turn[busy]
        self.n_rare = np.bincount(leaf[~busy], minlength=self.n_ids + 1)
        self.rare = Tree(np.cumsum(self.n_rare) - self.n_rare, tree.node[~busy], tree.turn[~busy])

    def learnt(self) -> tuple[np.ndarray, np.ndarray]:
        """``inside`` and ``outside`` as a model has them."""
        return self.inside.transpose(1, 0, 2).reshape(-1, HIDDEN), self.outside[:, 0]

    def _descend(self, table: np.ndarray, learnt: np.ndarray, rows: np.ndarray, total: np.ndarray) -> None:
        total = total.reshape(-1, *table.shape[1:])
        now = learnt.take(rows, axis=0) + np.einsum("ijk,ijk->ij", total, total) / total.shape[2]
        learnt[rows] = now
        total *= (-self.rate / np.sqrt(now))[:, :, None]
        total += table.take(rows, axis=0)
        table[rows] = total

    def _learn_rare(self, hidden: np.ndarray, ids: np.ndarray, back: np.ndarray) -> None:
        """Learns the steps at nodes that aren't busy, and adds to ``back`` what they ask of the hidden layer."""
        sizes = self.n_rare.take(ids)
        longest = np.argsort(-sizes)
        layers = _layers(sizes)
        if not len(layers):
            return
        layer, place = _runs(layers)  # the first steps of all ids, then the second ones and so on
        row = longest.take(place)
        at = self.rare.first.take(ids.take(row)) + layer
        node, turn = self.rare.node.take(at), self.rare.turn.take(at)
        above, weights = hidden.take(row, axis=0), self.outside[:, 0].take(node, axis=0)
        wrong = (-turn / (1 + np.exp(np.minimum(turn * np.einsum("ij,ij->i", above, weights), 80))))[:, None]
        weights *= wrong
        above *= wrong
        back[longest[:layers[0]]] += _fold(weights, layers)
        self._descend(self.outside, self.learnt_outside, *_add_up(above, node))

    def learn(self, line: np.ndarray) -> None:
        """Learns to predict all ids of a line but the two at each end, which only surround others."""
        ids = line[2:-2]
        n = len(ids)
        near = self.inside.take(line, axis=0)
        hidden = np.zeros((n, HIDDEN + 1), np.float32)
        hidden[:, -1] = 1
        inner = hidden[:, :-1]
        for i, to in enumerate(_AROUND):
            inner += near[2 + to: 2 + to + n, i]
        np.tanh(inner, out=inner)
        busy, weights = self.busy.take(ids, axis=0).astype(np.float32), self.outside[:_BUSY, 0]
        wrong = hidden @ weights.T
        wrong *= busy
        np.exp(np.minimum(wrong, 80, out=wrong), out=wrong)
        np.divide(busy, np.subtract(-1, wrong, out=wrong), out=wrong)
        back, busy_total = wrong @ weights, wrong.T @ hidden
        self._learn_rare(hidden, ids, back)
        self._descend(self.outside, self.learnt_outside, np.arange(len(busy_total)), busy_total)
        back = back[:, :-1] * (1 - inner ** 2)
        total = np.zeros_like(near)
        for i, to in enumerate(_AROUND):
            total[2 + to: 2 + to + n, i] = back
        self._descend(self.inside, self.learnt_inside, *_add_up(total.reshape(len(line), -1), line))


def _line(texts: list[np.ndarray], outside: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of some texts in one line, with gaps so that texts don't see each other, and where the ids are."""
    gap = np.full(2, outside)
    line = np.concatenate([gap, *(x for e in texts for x in (e, gap))])
    return line, np.flatnonzero(line != outside)


def _ids(cells: pa.BinaryArray) -> list[np.ndarray]:
    return [np.frombuffer(cell, "<u4").astype(np.int64) for cell in cells.to_pylist()]


def encoded(docs: DataFrame, id_col: str, text_col: str, tokenizer: str) -> DataFrame:
    """id, n_words and ids of each text, written once for all that reads them."""
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))

    def encode_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer)
        for part in slices(batches):
            texts = part.column("text").to_pylist()
            n_words = [len(t.encode("utf-8", "surrogatepass").split()) for t in texts]  # at ASCII white space
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), pa.array(n_words, pa.int64()), pa.array(map(words.encode, texts), pa.binary())], ["id", "n_words", "ids"])

    schema = T.StructType([rows.schema["id"]]).add("n_words", "long").add("ids", "binary")
    return staged(rows.mapInArrow(encode_part, schema), "model_ids")


def fit(texts: DataFrame, tokenizer: str, rounds: int = 1, rate: float = 0.1) -> Model:
    """A model of texts given by their ``ids``."""
    size = word_ids(tokenizer).tokenizer.get_vocab_size()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n = np.zeros(size, np.int64)
        for part in slices(batches):
            n += np.bincount(np.frombuffer(b"".join(part.column("ids").to_pylist()), "<u4"), minlength=size)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(n)), pa.array(n[n > 0])], ["token", "n"])

    ids = texts.select("ids")
    found = ids.mapInArrow(count, "token long, n long").groupBy("token").agg(F.sum("n").alias("n")).toPandas()
    counts = np.full(size, UNSEEN)
    counts[found["token"].to_numpy(np.int64)] = found["n"]
    tree, odds = huffman(counts)
    inside = np.random.default_rng(1).normal(0, 0.1, (4 * (size + 1), HIDDEN)).astype(np.float32)
    # predicts by frequency alone, until it is trained
    model = Model(tokenizer, tree, inside, np.concatenate([np.zeros((size - 1, HIDDEN), np.float32), odds[:, None]], axis=1))
    shapes = model.inside.shape, model.outside.shape

    for _ in range(rounds):
        start = model

        def train_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            own, seen = Learner(start, rate), 0
            for part in slices(batches, 256):
                line, at = _line(_ids(part.column("ids")), start.n_ids)
                for j in range(0, len(at), _STEP):
                    step = at[j: j + _STEP]
                    own.learn(line[step[0] - 2: step[-1] + 3])
                seen += len(at)
            if seen:
                learnt = [pa.array([x.astype("<f4").tobytes()]) for x in own.learnt()]
                yield pa.RecordBatch.from_arrays([pa.array([float(seen)]), *learnt], ["n", "inside", "outside"])

        def average(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            n, sums = 0.0, [0.0, 0.0]
            for batch in batches:
                for row in batch.itertuples():
                    n += row.n
                    sums = [s + row.n * np.frombuffer(x, "<f4").astype(np.float64) for s, x in zip(sums, (row.inside, row.outside))]
            if n:
                yield pd.DataFrame({"n": [n], "inside": [(sums[0] / n).astype("<f4").tobytes()], "outside": [(sums[1] / n).astype("<f4").tobytes()]})

        kind = "n double, inside binary, outside binary"
        # so that neither a task nor the driver gets the parts of all tasks
        tasks = ids.sparkSession.sparkContext.defaultParallelism  # a part is large, so one for each core, not for each partition
        groups = max(1, int(tasks ** 0.5))
        few = spread(ids, tasks).mapInArrow(train_part, kind).repartition(groups).mapInPandas(average, kind).toPandas()
        for mean in average(iter([few])):
            model = Model(tokenizer, tree, *(np.frombuffer(mean[c][0], "<f4").reshape(s).copy()
                                             for c, s in zip(("inside", "outside"), shapes)))
    return model


def judge(texts: DataFrame, model: Model) -> DataFrame:
    """id, n_words, log_likelihood and mean_log_likelihood of texts given by id, n_words and ``ids``."""

    def score_part(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, 256):
            own = _ids(part.column("ids"))
            line, at = _line(own, model.n_ids)
            log_p = np.empty(len(at))
            for i in range(0, len(at), _AT_ONCE):
                some = at[i: i + _AT_ONCE]
                log_p[i: i + _AT_ONCE] = model.log_p(np.stack([line[some + to] for to in _AROUND], axis=1), line[some])
            total = np.bincount(np.repeat(np.arange(len(own)), [len(x) for x in own]), log_p, len(own))
            n_words = part.column("n_words")
            yield pa.RecordBatch.from_arrays(
                [part.column("id"), n_words, pa.array(np.where(n_words.to_numpy() > 0, total, 0.0))], ["id", "n_words", "log_likelihood"])

    schema = T.StructType([texts.schema["id"]]).add("n_words", "long").add("log_likelihood", "double")
    return (texts.mapInArrow(score_part, schema)
            .withColumn("mean_log_likelihood", F.when(F.col("n_words") > 0, F.col("log_likelihood") / F.col("n_words"))))


def train(docs: DataFrame, text_col: str = "text", rounds: int = 1, rate: float = 0.1, tokenizer: str | None = None) -> Model:
    """A model of the texts of ``docs``; ``tokenizer`` is a tokenizers JSON file, by default the word tokenizer."""
    tokenizer = tokenizer or tokenizer_file("word_bpe_49k.json")
    return fit(encoded(docs.select(F.lit(0).alias("id"), text_col), "id", text_col, tokenizer), tokenizer, rounds, rate)


def score(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs``: id_col, n_words, log_likelihood (the sum over the whole text) and mean_log_likelihood (per word).

    A text that is null or has no word scores 0, and its mean is null.
    """
    return judge(encoded(docs, id_col, text_col, model.tokenizer), model).withColumnRenamed("id", id_col)


def score_by_own_model(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``score`` under a model trained on ``docs`` itself; texts are encoded once for both."""
    tokenizer = tokenizer_file("word_bpe_49k.json")
    texts = encoded(docs, id_col, text_col, tokenizer)
    return judge(texts, fit(texts, tokenizer)).withColumnRenamed("id", id_col)
