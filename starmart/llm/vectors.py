"""Near-duplicate embeddings by a pruned neighbour graph.

Vectors are dealt to overlapping shards around cluster centres.  Each shard links its
members to near and to random ones, and prunes links that another makes superfluous;
a vector's links from all its shards are then united in one flat graph.  Every vector
searches its home shard: greedily from the shard's medoids and its own place, then on
through all neighbours within the range until no new one turns up.  Cosines are taken
in double precision.  A sample of searches is compared with brute force; while too much
is missed, the work is repeated with more overlap.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.graph import components, forest
from starmart.session import staged

#: Vectors on which cluster centres are fitted and searches audited, and distinct vectors per shard at best.
SAMPLE, AUDITED, SHARD = 20_000, 400, 1000
#: Rows of a shard that one task takes; larger shards are searched block by block.
BLOCK = 8192
LINKS, NEAR, FAR = 24, 40, 16
STEPS, MEDOIDS = 12, 16


def _unit(rows: pd.Series, size: int) -> np.ndarray:
    """Vectors scaled to length 1, in double precision; shorter ones end in zeros."""
    out = np.zeros((len(rows), size))
    for i, x in enumerate(rows):
        out[i, : len(x)] = x
    out /= np.abs(out).max(axis=1, keepdims=True, initial=1e-300)  # lest squares overflow or vanish
    return out / np.linalg.norm(out, axis=1, keepdims=True)


def _centres(sample: np.ndarray, k: int, rounds: int = 8) -> np.ndarray:
    centres = sample[np.random.default_rng(5).choice(len(sample), k, replace=False)]
    for _ in range(rounds):
        home = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, home, sample)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.maximum(length, 1e-300), centres)
    return centres


def pruned_links(units: np.ndarray) -> np.ndarray:
    """For each vector the rows of at most ``LINKS`` others, near ones first; -1 fills up.

    Going through candidates by distance, one is taken unless a taken one is clearly nearer to it than the vector is.
    """
    n = len(units)
    if n < 2:
        return np.full((n, 1), -1)
    rng, out = np.random.default_rng(3), []
    for i in range(0, n, 512):
        own = np.arange(i, min(i + 512, n))
        cosine = units[own] @ units.T
        cosine[np.arange(len(own)), own] = -3
        near = np.argpartition(-cosine, min(NEAR, n - 1) - 1, axis=1)[:, :NEAR]
        some = np.concatenate([near, rng.integers(0, n, (len(own), FAR))], axis=1)
        distance = np.sqrt(np.maximum(2 - 2 * np.take_along_axis(cosine, some, axis=1), 0))
        distance[some == own[:, None]] = np.inf
        others, rows = units[some], np.arange(len(own))
        links = np.full((len(own), LINKS), -1)
        for step in range(LINKS):
            pick = distance.argmin(axis=1)
            open_ = np.isfinite(distance[rows, pick])
            if not open_.any():
                break
            links[open_, step] = some[rows, pick][open_]
            between = np.sqrt(np.maximum(2 - 2 * np.einsum("nkd,nd->nk", others, others[rows, pick]), 0))
            distance[1.2 * between <= distance] = np.inf
            distance[rows, pick] = np.inf
        out.append(links)
    return np.concatenate(out)


def range_search(queries: np.ndarray, own: np.ndarray, units: np.ndarray, links: np.ndarray, least: float) -> np.ndarray:
    """Which of ``units`` each query finds with a cosine of at least ``least``.

    ``own`` is the query's row in ``units`` or -1; ``links`` are rows, -1 for none.
    """
    n, rows = len(units), np.arange(len(queries))
    seen = np.full((len(queries), n + 1), -2.0)  # -2: not met yet; the last column stands for no link
    seen[:, n] = -1.5
    done = np.zeros(seen.shape, bool)
    done[:, n] = True

    def meet(query: np.ndarray, row: np.ndarray) -> None:
        new = seen[query, row] == -2
        query, row = query[new], row[new]
        for i in range(0, len(query), 100_000):
            q, r = query[i: i + 100_000], row[i: i + 100_000]
            seen[q, r] = np.einsum("nd,nd->n", queries[q], units[r])

    medoids = np.unique([int((units[i::MEDOIDS] @ units[i::MEDOIDS].sum(axis=0)).argmax()) * MEDOIDS + i
                         for i in range(min(MEDOIDS, n))])
    meet(np.repeat(rows, len(medoids)), np.tile(medoids, len(rows)))
    meet(rows, own)
    for _ in range(STEPS):
        best = np.where(done, -3, seen).argmax(axis=1)
        done[rows, best] = True
        meet(np.repeat(rows, links.shape[1]), links[best].ravel())
    while len((open_ := np.argwhere((seen >= least) & ~done))):
        for i in range(0, len(open_), 50_000):
            query, row = open_[i: i + 50_000].T
            done[query, row] = True
            meet(np.repeat(query, links.shape[1]), links[row].ravel())
    return seen[:, :n] >= least


def _found(nodes: DataFrame, size: int, total: int, least: float, overlap: int) -> DataFrame:
    """Rows (a, b, null) that connect linked nodes, and rows (node, null, links) with each node's number of links."""
    share = min(1.0, SAMPLE / max(total, 1))
    sample = _unit(nodes.select("vector").sample(share, seed=9).limit(2 * SAMPLE).toPandas()["vector"], size)
    centres = _centres(sample, max(1, min(len(sample) // 20, -(-total // SHARD)))) if len(sample) else np.eye(1, size)
    overlap = min(overlap, len(centres))

    @F.pandas_udf("array<int>")
    def shards(vector: pd.Series) -> pd.Series:
        near = np.argsort(-(_unit(vector, size) @ centres.T), axis=1, kind="stable")[:, :overlap]
        return pd.Series(list(near.astype(np.int32)))

    dealt = staged(nodes.withColumn("shards", shards("vector")), "vector_shards")
    members = dealt.select("node", "vector", "copies", F.explode("shards").alias("shard"))
    sizes = dict(members.groupBy("shard").count().collect())  # one row for each centre
    blocks = F.element_at(F.create_map(*[F.lit(int(x)) for k in range(len(centres)) for x in (k, -(-sizes.get(k, 1) // BLOCK))]), F.col("shard"))
    block = F.pmod(F.xxhash64("node"), blocks).cast("int")

    def link(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        node = group["node"].to_numpy()
        links = pruned_links(_unit(group["vector"], size))
        return pd.DataFrame({"node": node, "near": [node[x[x >= 0]] for x in links]})

    graph = (members.withColumn("block", block).groupBy("shard", "block").applyInPandas(link, "node long, near array<long>")
             .groupBy("node").agg(F.array_distinct(F.flatten(F.collect_list("near"))).alias("near")))

    def search(key: tuple, asking: pd.DataFrame, group: pd.DataFrame) -> pd.DataFrame:
        if not len(asking) or not len(group):
            return pd.DataFrame({"a": [], "b": [], "links": []}).astype("Int64")
        group = group.sort_values("node")
        node, copies, units = group["node"].to_numpy(), group["copies"].to_numpy(), _unit(group["vector"], size)

        def row_of(ids: np.ndarray) -> np.ndarray:
            at = np.minimum(np.searchsorted(node, ids), len(node) - 1)
            return np.where(node[at] == ids, at, -1)

        links = np.full((len(node), max(map(len, group["near"])) or 1), -1)
        for i, near in enumerate(group["near"]):
            links[i, : len(near)] = row_of(near)
        ids, wanted, roots, nodes_, counts = asking["asking_node"].to_numpy(), _unit(asking["asking_vector"], size), [], [], []
        for i in range(0, len(ids), 256):
            own = row_of(ids[i: i + 256])
            hit = range_search(wanted[i: i + 256], own, units, links, least)
            hit[np.flatnonzero(own >= 0), own[own >= 0]] = False
            counts.append(hit @ copies)
            q, r = np.nonzero(hit)
            a, b = forest(zip(ids[i + q].tolist(), node[r].tolist()))
            roots.append(a)
            nodes_.append(b)
        a, b = np.concatenate(roots), np.concatenate(nodes_)
        none = pd.array([None] * len(ids), "Int64")
        return pd.DataFrame({
            "a": np.concatenate([a, ids]), "b": pd.array([*b, *none], "Int64"),
            "links": pd.array([None] * len(a) + np.concatenate(counts).tolist(), "Int64")})

    # a crowded shard's searches are cut into blocks too, and each block of searches meets each block of members
    every = F.explode(F.sequence(F.lit(0), blocks.cast("int") - 1))
    there = members.join(graph, "node").withColumn("block", block).withColumn("part", every)
    asking = (dealt.select("node", "vector", F.col("shards")[0].alias("shard")).withColumn("part", block).withColumn("block", every)
              .select(*[F.col(c).alias(f"asking_{c}") for c in ("node", "vector", "shard", "block", "part")]))
    return staged(asking.groupBy("asking_shard", "asking_block", "asking_part").cogroup(there.groupBy("shard", "block", "part")).applyInPandas(search, "a long, b long, links long"), "vector_links")


def _recall(nodes: DataFrame, found: DataFrame, size: int, total: int, least: float) -> float:
    """The share of the links of a sample of nodes that ``found`` has, against brute force over all nodes."""
    asked = nodes.sample(min(1.0, AUDITED / max(total, 1)), seed=21).limit(2 * AUDITED).toPandas()
    if not len(asked):
        return 1.0
    units = _unit(asked["vector"], size)

    def count(batches):
        for batch in batches:
            hits = (_unit(batch["vector"], size) @ units.T >= least) * batch["copies"].to_numpy()[:, None]
            yield pd.DataFrame({"n": [int(hits.sum())]})

    true = nodes.mapInPandas(count, "n long").agg(F.sum("n")).first()[0] - int(asked["copies"].sum())
    got = found.where(F.col("links").isNotNull() & F.col("a").isin(asked["node"].tolist())).agg(F.sum("links")).first()[0]
    return (got or 0) / true if true else 1.0


def near_vectors(vectors: DataFrame, least: float = 0.9, least_recall: float = 0.98,
                 id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """Per row of ``vectors``: id_col, n_links, component_id, kept.

    ``n_links`` counts the other rows found with a cosine of at least ``least``,
    ``component_id`` is the smallest id reachable by such links, and ``kept`` is true
    for that row.  Vectors that are null, empty or zero, or hold null or non-finite numbers, are
    linked with nothing; so are rows with a null id, which have no component and are
    kept.  Vectors of different lengths compare as if the shorter ended in zeros.
    """
    vector = F.col(vector_col).cast("array<double>")
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), vector.alias("vector"),
                          F.coalesce(fine & F.col(id_col).isNotNull(), F.lit(False)).alias("fine"))
    nodes = staged(rows.where("fine").groupBy("vector").agg(F.min("id").alias("node"), F.count("*").alias("copies")), "vectors")
    total, size = nodes.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    overlap = 4
    while True:
        found = _found(nodes, size, total, least, overlap)
        if overlap * SHARD >= total or _recall(nodes, found, size, total, least) >= least_recall:
            break
        overlap *= 2
    part = components(found.where("b IS NOT NULL"))
    counts = found.where("links IS NOT NULL").groupBy(F.col("a").alias("node")).agg(F.sum("links").alias("links"))
    named = (nodes.join(counts, "node").join(part, "node", "left")
             .select("vector", F.lit(True).alias("fine"), (F.col("links") + F.col("copies") - 1).alias("links"), F.coalesce("component", "node").alias("component")))
    return (
        rows.join(named, ["vector", "fine"], "left")
        .select(F.col("id").alias(id_col), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
                F.coalesce("component", "id").alias("component_id"))
        .withColumn("kept", F.coalesce(F.col(id_col) == F.col("component_id"), F.lit(True)))
    )
