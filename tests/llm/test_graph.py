"""Connected components against a search in plain Python."""

import random

import pytest

from starmart.llm import graph


def reachable(edges):
    near = {}
    for a, b in edges:
        near.setdefault(a, []).append(b)
        near.setdefault(b, []).append(a)
    found = {}
    for start in sorted(near):
        waiting = [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting += near[node]
    return found


@pytest.mark.parametrize("edges_per_task", [graph.EDGES, 250])
def test_components_of_chains_stars_and_random_edges(spark, monkeypatch, edges_per_task):
    monkeypatch.setattr(graph, "EDGES", edges_per_task)
    rng = random.Random(4)
    chain = [(i + 1, i) for i in range(100, 500)]
    star = [(2000 + i, 1500) for i in range(300)]
    some = [(rng.randrange(5000, 5400), rng.randrange(5000, 5400)) for _ in range(180)]
    edges = [e for e in chain + star + some if e[0] != e[1]]
    found = graph.components(spark.createDataFrame([*edges, edges[0], (1, 1)], "a long, b long"))
    assert {r.node: r.component for r in found.collect()} == reachable(edges)


def test_no_edges_give_no_components(spark):
    assert graph.components(spark.createDataFrame([(7, 7)], "a long, b long")).count() == 0
