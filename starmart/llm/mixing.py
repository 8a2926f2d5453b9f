"""Mixing a corpus to target weights over a tree of groups.

Documents belong to a leaf of a tree, such as domain, language and source, and
each node has a weight among its siblings.  The token budget goes down the tree in
proportion to the weights.  A node can't take more than its documents hold over
the allowed epochs; what it can't take goes to its siblings, and only what all of
them together can't take goes back up to the parent's siblings.

A leaf with a budget of 2.3 epochs gives every document twice and, of a third
epoch, the documents that come first in a random order fixed by the seed.  That
order is a hash of the document, so whether a document is taken is decided by
comparing its hash with one number per leaf.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import staged

#: Most leaves that a tree may have: the plan, one short row per leaf, is sent to every executor.
MOST_LEAVES = 100_000

Path = tuple[str | None, ...]


def share_out(budget: float, children: Mapping[str | None, tuple[float, float]]) -> dict[str | None, float]:
    """``budget`` over children (weight, most it can take), by weight; what one can't take goes to the others."""
    given, open_ = dict.fromkeys(children, 0.0), {k for k, (weight, _) in children.items() if weight > 0}
    while open_:
        unit = budget / sum(children[k][0] for k in open_)
        full = {k for k in open_ if children[k][1] <= unit * children[k][0]}
        for k in full or open_:
            given[k] = children[k][1] if full else unit * children[k][0]
            budget -= given[k]
        open_ = open_ - full if full else set()
    return given


def leaf_budgets(available: Mapping[Path, int], weights: Mapping[Path, float], budget: float, max_epochs: int) -> dict[Path, float]:
    """Tokens for each leaf. ``weights`` holds nodes by their path from the root; a node it doesn't name weighs 1."""

    def down(node: Path, tokens: float, leaves: list[Path]) -> dict[Path, float]:
        if leaves == [node]:
            return {node: tokens}
        below: dict[str | None, list[Path]] = {}
        for leaf in leaves:
            below.setdefault(leaf[len(node)], []).append(leaf)
        room = {k: (weights.get((*node, k), 1.0), float(max_epochs * sum(available[x] for x in v))) for k, v in below.items()}
        given = share_out(tokens, room)
        return {leaf: n for k, v in below.items() for leaf, n in down((*node, k), given[k], v).items()}

    return down((), budget, list(available)) if available else {}


def estimated_tokens(text: Column) -> Column:
    """About one token for four bytes of text."""
    return F.ceil(F.octet_length(F.coalesce(text, F.lit(""))) / 4).cast("long")


def mix(docs: DataFrame, levels: Sequence[Column], weights: Mapping[Path, float], budget: int | None = None,
        max_epochs: int = 2, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
        tokens: Column | None = None) -> DataFrame:
    """The documents of a mix, with their ``epoch`` (from 0); a document stands there once for each epoch that has it.

    ``levels`` name the tree's levels from the top; null is a group of its own.
    ``budget`` is in tokens, by default as many as ``docs`` has.  A leaf never
    exceeds its budget, and falls short of it by less than one document.  Documents
    without tokens go with their place in the order.  Repeated rows are taken or left
    together.  An input column named ``epoch`` is replaced, others stay as they are.
    """
    spark = docs.sparkSession
    tokens = estimated_tokens(F.col(text_col)) if tokens is None else tokens
    names = [f"_level_{i}" for i in range(len(levels))]
    leaf = F.xxhash64(*[F.coalesce(x.cast("string"), F.lit("\0")) for x in levels], *[x.isNull() for x in levels])
    order = lambda epoch: F.xxhash64(F.col(id_col), F.col("_text"), F.lit(seed), epoch)
    rows = staged(
        docs.select(*[x.cast("string").alias(n) for x, n in zip(levels, names)], leaf.alias("_leaf"),
                    F.col(id_col), F.xxhash64(text_col).alias("_text"), tokens.alias("_tokens")), "mixing")
    totals = rows.groupBy("_leaf", *names).agg(F.sum("_tokens").alias("n")).limit(MOST_LEAVES + 1).collect()
    if len(totals) > MOST_LEAVES:
        raise ValueError(f"the tree has over {MOST_LEAVES} leaves; use coarser levels")
    available = {tuple(r[n] for n in names): r.n for r in totals}
    wanted = leaf_budgets(available, weights, float(sum(available.values()) if budget is None else budget), max_epochs)
    plan = []
    for r in totals:
        path = tuple(r[n] for n in names)
        whole = min(max_epochs, int(wanted[path] // r.n)) if r.n else 1
        plan.append((r["_leaf"], whole, int(wanted[path] - whole * r.n)))
    leaves = F.broadcast(spark.createDataFrame(plan, "_leaf long, _whole int, _rest long").coalesce(1))

    # the last document of the partial epoch: first the slice of the order that holds it, then its place in that slice
    ordered = rows.join(leaves, "_leaf").where("_rest > 0").select(
        "_leaf", "_rest", "_tokens", order(F.col("_whole")).alias("_at"))
    ordered = ordered.withColumn("_slice", F.shiftright("_at", 52))
    before = Window.partitionBy("_leaf").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = (ordered.groupBy("_leaf", "_slice").agg(F.sum("_tokens").alias("n"), F.first("_rest").alias("_rest"))
              .withColumn("_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
              .where("_before <= _rest AND _before + n > _rest").select("_leaf", "_slice", "_before"))
    within = Window.partitionBy("_leaf").orderBy("_at").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    first_out = (ordered.join(F.broadcast(slices), ["_leaf", "_slice"])  # at most one slice for each leaf
                 .withColumn("_sum", F.col("_before") + F.sum("_tokens").over(within))
                 .where("_sum > _rest").groupBy("_leaf").agg(F.min("_at").alias("_end")))
    ends = {r["_leaf"]: r["_end"] for r in first_out.collect()}
    final = [(key, whole, ends.get(key), rest > 0 and key not in ends) for key, whole, rest in plan]
    chosen = F.broadcast(spark.createDataFrame(final, "_leaf long, _whole int, _end long, _all boolean").coalesce(1))
    extra = (F.col("_all") | F.coalesce(order(F.col("_whole")) < F.col("_end"), F.lit(False))).cast("int")
    return (
        docs.select(F.struct("*").alias("_row"), F.col(id_col), leaf.alias("_leaf"), F.xxhash64(text_col).alias("_text"))
        .join(chosen, "_leaf").withColumn("_copies", F.col("_whole") + extra).where("_copies > 0")
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.col("_copies") - 1)))
        .select(*[F.col(f"_row.`{c}`").alias(c) for c in docs.columns if c != "epoch"], "epoch")
    )
