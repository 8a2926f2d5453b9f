"""Columns of the input come through unchanged, whatever the operations call their own; and near copies within a template."""

import random

from pyspark.sql import functions as F

from starmart.llm import minhash, mixing, passages

OWN = ["_id", "_of", "_text", "_end", "_leaf", "_kept", "_rows", "_repeated", "row", "id", "kept", "n_words", "epoch_", "copies"]


def with_clashes(spark, texts):
    rows = [(i, t, *[f"{name} {i}" for name in OWN]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, " + ", ".join(f"{c} string" for c in OWN))


def unchanged(before, after):
    return {tuple(r) for r in after.select("doc_id", *OWN).collect()} == {tuple(r) for r in before.select("doc_id", *OWN).collect()}


def test_repeated_passages_keep_other_columns(spark):
    passage = " ".join(f"word{i}" for i in range(80))
    docs = with_clashes(spark, [passage, f"before {passage} after", None, ""])
    cleaned = passages.drop_repeats(docs)
    assert cleaned.columns == docs.columns and unchanged(docs, cleaned)
    text = {r.doc_id: r.text for r in cleaned.collect()}
    assert text[0] == passage and text[2] is None and len(text[1]) < len(passage) / 2


def test_a_mix_keeps_other_columns(spark):
    docs = with_clashes(spark, ["some text of a few words"] * 9)
    mixed = mixing.mix(docs, [F.lit("all")], {}, max_epochs=1)
    assert mixed.columns == [*docs.columns, "epoch"] and unchanged(docs, mixed)


def test_no_pair_is_lost_among_documents_of_one_template(spark):
    rng = random.Random(5)
    words = lambda n: [f"w{rng.randrange(10**9)}" for _ in range(n)]
    template, texts = words(168), []
    for _ in range(500):  # two share half of what they fill in, which makes them 0.85 alike; others are 0.72 alike
        first = words(33)
        texts += [template + first, template + first[:17] + words(16)]
    order = list(range(1000))
    rng.shuffle(order)
    docs = spark.createDataFrame([(order[i], " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in minhash.near_duplicates(docs, n_words=2).collect()}
    assert found == {order[i]: min(order[i], order[i ^ 1]) for i in range(1000)}
