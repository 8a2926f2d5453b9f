"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.session import staged

#: Edges that one task reduces at a time; its memory holds two numbers for each of their nodes.
EDGES = 200_000


def forest(pairs: Iterator[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Edges (root, node) that connect what ``pairs`` connect: one per node, to the smallest node it reaches."""
    above: dict[int, int] = {}

    def top(x: int) -> int:
        root = x
        while (up := above.setdefault(root, root)) != root:
            root = up
        while above[x] != root:
            above[x], x = root, above[x]
        return root

    for a, b in pairs:
        a, b = top(a), top(b)
        if a != b:
            above[max(a, b)] = min(a, b)
    nodes = [x for x in above if top(x) != x]
    return np.array([above[x] for x in nodes], np.int64), np.array(nodes, np.int64)


def _reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    roots, nodes = forest(pair for x in batches for pair in zip(x["a"].tolist(), x["b"].tolist()))
    yield pd.DataFrame({"a": roots, "b": nodes})


def components(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) for every node of ``edges`` (columns a, b; long).

    Each round deals the edges out, ``EDGES`` to a task, and every task reduces its share to
    a forest.  If one task has all edges, that is the answer.  Otherwise each node merges
    into the neighbour (or itself) that comes first in an order drawn anew each round, which
    leaves a fixed fraction of the nodes at most, on average, even of a long chain.  No node's
    neighbours are ever gathered in one place.  An edge from a node to itself counts for nothing.
    """
    edges = staged(edges.select("a", "b").where("a != b"), "graph_edges")
    labels = None

    def followed(step: DataFrame) -> DataFrame:
        """``labels`` after the nodes of ``step`` have merged into their ``root``."""
        if labels is None:
            return step.select("node", F.col("root").alias("component"))
        step = step.select(F.col("node").alias("component"), "root")
        return labels.join(step, "component", "left").select("node", F.coalesce("root", "component").alias("component"))

    for order in itertools.count():
        tasks = max(1, -(-edges.count() // EDGES))
        edges = staged(edges.repartition(tasks).mapInPandas(_reduce, "a long, b long"), "graph_forests")
        if tasks == 1:
            break
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        first = F.min(F.struct(F.xxhash64("b", F.lit(order)).alias("place"), F.col("b").alias("node")))
        own = F.struct(F.xxhash64("a", F.lit(order)).alias("place"), F.col("a").alias("node"))
        merged = staged(both.groupBy("a").agg(first.alias("first"))
                        .select(F.col("a").alias("node"), F.least("first", own)["node"].alias("root")), "graph_merges")
        labels = followed(merged)
        a, b = (merged.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in "ab")
        edges = staged(edges.join(a, "a").join(b, "b").where("root_a != root_b")
                       .select(F.col("root_a").alias("a"), F.col("root_b").alias("b")), "graph_edges")
    roots = edges.select("a").distinct().select(F.col("a").alias("node"), F.col("a").alias("root"))
    last = edges.select(F.col("b").alias("node"), F.col("a").alias("root")).unionByName(roots)
    if labels is None:
        return last.select("node", F.col("root").alias("component"))
    labels = staged(followed(last), "graph_labels")
    low = labels.groupBy("component").agg(F.min("node").alias("low"))
    return labels.join(low, "component").select("node", F.col("low").alias("component"))
