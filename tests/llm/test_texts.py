"""Document operations against brute force, on small made-up texts with odd rows among them."""

import os
import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from starmart.llm import batches, id_files, language_model, minhash, mixing, packing, passages, quality, queries, tokens

COLUMNS = "doc_id long, text string, lang string, source string, key string, id long"


def prose(n, seed):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(("th", "er", "on", "an", "re", "ti", "es", "ou")) for _ in range(rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    base, shared = prose(300, 1), prose(70, 2)
    texts = [
        base, base, base + " end", "  " + base.upper().lower(), None, "", " \n\t", "one", "ONE", "two words", "two words",
        prose(200, 3) + " " + shared + "\n" + prose(100, 4), prose(150, 5) + "\n" + shared + " " + prose(50, 6),
        "same line here\n" * 40, prose(60, 7).replace(" ", "## "), prose(12_000, 8), "it's <|endoftext|> 12  a b İ",
    ]
    rows = [(i, t, "en", "a" if i % 3 else None, "clash", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, (None, base, None, None, None, None)], COLUMNS)


def test_ids_equal_those_of_the_tokenizer(spark, docs):
    for name in ("byte_bpe_50k.json", "word_bpe_49k.json"):
        path = os.path.join(os.environ["TOKENIZER_DIR"], name)
        whole = Tokenizer.from_file(path)
        for row in docs.select("text", tokens.token_ids(F.col("text"), path, 2).alias("ids")).collect():
            assert np.frombuffer(row.ids, "<u4").tolist() == [*whole.encode(row.text or "", add_special_tokens=False).ids, 2]


def test_a_known_word_is_not_merged_again_with_other_marks_or_case(monkeypatch):
    words = tokens.WordIds(tokens.tokenizer_file("word_bpe_49k.json"))
    words.encode("harvester harvester")
    monkeypatch.setattr(words, "_merged", lambda part: pytest.fail(f"{part} was merged again"))
    text = "Harvester, HARVESTER; harvester?! Harvester."
    expected = words.tokenizer.encode(text, add_special_tokens=False).ids
    assert np.frombuffer(words.encode(text), "<u4").tolist() == expected


def test_capital_letters_do_not_spell_a_special_token():
    words = tokens.WordIds(tokens.tokenizer_file("word_bpe_49k.json"))
    text = "Stop <|ENDOFTEXT|> here"
    assert np.frombuffer(words.encode(text), "<u4").tolist() == words.tokenizer.encode(text, add_special_tokens=False).ids


def test_id_files_give_back_every_document_in_order(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    want = sorted(((r.doc_id is not None, r.doc_id or 0), r.ids) for r in
                  docs.select("doc_id", tokens.token_ids(F.col("text"), path, 2).alias("ids")).collect())
    got = sorted(id_files.write_and_read(docs, path).collect(), key=lambda r: r.start)
    assert [((r.doc_id is not None, r.doc_id or 0), r.ids) for r in got] == want
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert id_files.write_and_read(docs.limit(0), path).count() == 0


def test_id_file_reads_any_span(tmp_path):
    from pyarrow import fs
    ids = np.random.default_rng(1).integers(0, 50_000, 70_001).astype("<u4")
    ids[::97] = 2**32 - 1
    local = fs.LocalFileSystem()
    with local.open_output_stream(str(tmp_path / "x")) as out:
        writer = id_files.IdFileWriter(out)
        writer.add(5, ids)
        writer.close()
    with local.open_input_file(str(tmp_path / "x")) as opened:
        file = id_files.IdFile(opened)
        for a, b in ((0, 70_001), (127, 129), (69_999, 70_001), (300, 300), (128, 256)):
            assert (file.read(a, b) == ids[a:b]).all()


@pytest.mark.parametrize("lengths", [{}, {1: 5}, {64: 3}, {40: 10, 24: 10}, {33: 7, 31: 2, 5: 90, 64: 1}, {x: 70 - x for x in range(1, 65)}])
def test_packing_plan_is_gapless_and_tight(lengths):
    plan = packing.plan_packing(lengths, 64)
    first, sequence, offset = plan.arrays()
    filled, number = {}, 0
    for length in sorted(lengths, reverse=True):
        for _ in range(lengths[length]):
            at = np.searchsorted(first, number, side="right") - 1
            filled.setdefault(int(sequence[at] + number - first[at]), []).append((int(offset[at]), length))
            number += 1
    for pieces in filled.values():
        ends = np.cumsum([0, *(n for _, n in sorted(pieces))])
        assert [o for o, _ in sorted(pieces)] == ends[:-1].tolist() and ends[-1] <= 64
    assert len(filled) <= 1.05 * sum(k * v for k, v in lengths.items()) / 64 + 2


def test_quality_measures_and_verdicts(spark, docs):
    for r in quality.judge(docs).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {i + j for i in range(len(words) - 2) if windows[tuple(words[i: i + 3])] > 1 for j in range(3)}
        lines = [x for x in text.split("\n") if x.strip(" \t\n\x0b\f\r")]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
        assert (r.n_dup_lines, r.n_symbols) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words))
        assert r.kept == (not r.base_failed and "##" not in text)
    assert quality.judge(docs.limit(0)).count() == 0


def test_vowel_signs_count_as_letters(spark):
    words = "हिन्दी किताबें विद्यार्थी सुन्दर नदियों पुस्तकों मित्रों स्थिति दुनिया मिट्टी चिड़ियों कहानियाँ बिल्ली सूर्योदय दीवारें भूमिका पृथ्वी संस्कृति".split()
    text = " ".join(random.Random(1).choices(words, k=80))  # made up for the test: Hindi words in random order
    assert quality.judge(spark.createDataFrame([(1, text)], "doc_id long, text string")).first().kept


def test_near_copies_equal_brute_force(spark, docs):
    def shingles(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        return set(zip(words, words[1:])) or set(words)

    sets = {r.doc_id: shingles(r.text) for r in docs.where("doc_id IS NOT NULL").collect()}
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = minhash.near_duplicates(docs, n_words=2).collect()
    assert len(got) == docs.count()
    for r in got:
        assert (r.component_id, r.kept) == ((group[r.doc_id], r.doc_id == group[r.doc_id]) if r.doc_id is not None else (None, True))
    assert minhash.near_duplicates(docs.limit(0)).count() == 0


def test_near_copies_are_found_among_many_documents_of_one_template(spark, monkeypatch):
    """Made-up texts: pairs of near copies share only words that over 64 others have, too, and rarely stand side by side."""
    monkeypatch.setattr(minhash, "NEIGHBOURS", 1)
    template = [f"t{i}" for i in range(25)]
    texts = [template + [f"{part}x{i}" for part in both for i in range(10)] + [f"own{k}y{n}y{i}" for i in range(5)]
             for n, both in enumerate(combinations(range(40), 2)) for k in (0, 1)]
    docs = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.component_id for r in minhash.near_duplicates(docs, n_words=1).collect()}
    assert found == {i: i - i % 2 for i in range(len(texts))}


def test_a_large_group_of_near_copies_needs_few_pairs(spark):
    """Made-up texts that differ in two words: their pairs grow with the number of documents, not with its square."""
    words = " ".join(f"t{i}" for i in range(60))
    docs = spark.createDataFrame([(i, f"{words} a{i} b{i}") for i in range(400)], "id long, text string")
    assert minhash._candidates(minhash._signatures(docs, 1), 80).count() <= 400 * minhash.NEIGHBOURS
    groups = minhash.near_duplicates(docs, n_words=1, id_col="id")
    assert {r.component_id for r in groups.collect()} == {0}


def test_repeated_rows_stay_once(spark):
    rows = [(1, prose(80, 1)), (1, prose(80, 1)), (2, prose(80, 2)), (None, prose(80, 3)), (None, prose(80, 3))]
    got = corpus_pipeline.one_of_near_copies(spark, spark.createDataFrame(rows, "doc_id long, text string"), "")
    assert sorted(str(r.doc_id) for r in got.collect()) == ["1", "2", "None", "None"]


def test_shared_passage_stays_once(spark, docs):
    before = {r.doc_id: r.text for r in docs.collect()}
    got = passages.drop_repeats(docs)
    assert got.columns == docs.columns
    after = {r.doc_id: r.text for r in got.where("doc_id IS NOT NULL").collect()}
    shared = prose(70, 2)
    assert after[11] == before[11] and shared not in after[12]
    assert len(before[12]) - len(after[12]) > len(shared) / 2 and prose(150, 5)[:600] in after[12]
    assert after[4] is None and all(after[i] == before[i] for i in (5, 6, 7, 8, 9, 10, 15, 16))
    assert passages.drop_repeats(docs.limit(0)).count() == 0


def longest_repeats(docs, n):
    """All places of each document that lie in n words which also stand in an earlier document: compares every window."""
    seen, found = set(), {}
    for i, words in docs:
        windows = [tuple(words[j: j + n]) for j in range(len(words) - n + 1)]
        found[i] = {j + k for j, x in enumerate(windows) if x in seen for k in range(n)}
        seen |= set(windows)
    return found


def test_repeated_passages_against_all_windows(spark):
    # 100 passages of 30 words stand in two documents each, at other places; 100 lines of 8 words do too
    rows = []
    for i in range(100):
        passage, line = prose(30, 1000 + i), prose(8, 2000 + i)
        rows += [(2 * i, f"{prose(40, 3000 + i)} {passage} {prose(25 + i, 4000 + i)} {line} {prose(20, 5000 + i)}"),
                 (2 * i + 1, f"{prose(50 + i, 6000 + i)} {line} {prose(35, 7000 + i)} {passage} {prose(30, 8000 + i)}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    after = {r.doc_id: r.text for r in passages.drop_repeats(docs).collect()}
    expected = longest_repeats([(i, t.split()) for i, t in rows], 30)
    cut = 0
    for i, text in rows:
        lost = len(text.split()) - len(after[i].split())
        assert lost <= len(expected[i])  # nothing but repeats goes
        cut += lost >= passages.MIN_WORDS - 1
    assert sum(len(x) >= 30 for x in expected.values()) == 100  # a word beside a passage may repeat too
    assert cut >= 93


def test_repeated_passages_without_spaces(spark):
    rng = random.Random(5)
    han, thai = (lambda n: "".join(chr(rng.randint(0x4E00, 0x9FA5)) for _ in range(n))), (lambda n: "".join(chr(rng.randint(0xE01, 0xE2E)) for _ in range(n)))
    whole, shared, own = han(3000), thai(120), [thai(200) for _ in range(4)]
    texts = [whole, whole, own[0] + shared + own[1], own[2] + shared + own[3], han(20), "caf\u00e9 \u2014 don\u2019t"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    after = [r.text for r in passages.drop_repeats(docs).orderBy("doc_id").collect()]
    assert after[0] == whole and after[1] == "" and after[2] == texts[2] and after[4:] == texts[4:]
    assert 60 <= len(texts[3]) - len(after[3]) <= 120 and after[3].startswith(own[2]) and after[3].endswith(own[3])


def test_shortage_goes_to_siblings_first():
    available = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    got = mixing.leaf_budgets(available, {("a",): 1.0, ("b",): 1.0}, 400, 1)
    assert got == {("a", "x"): 10, ("a", "y"): 190, ("b", "z"): 200}
    got = mixing.leaf_budgets({("a", "x"): 10, ("a", "y"): 20, ("b", "z"): 1000}, {}, 400, 1)
    assert got == {("a", "x"): 10, ("a", "y"): 20, ("b", "z"): 370}


def test_mix_meets_its_budgets(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.concat(F.lit("word "), F.col("id").cast("string")).alias("text"),
                                    F.when(F.col("id") % 3 > 0, F.lit("big")).alias("source"), F.lit(9).alias("epoch"))
    got = mixing.mix(docs, [F.col("source")], {("big",): 1.0, (None,): 1.0}, max_epochs=2, tokens=F.lit(10).cast("long"))
    counts = {r["source"]: r["count"] for r in got.groupBy("source").count().collect()}
    assert counts == {"big": 1500, None: 1500} and got.columns == ["doc_id", "text", "source", "epoch"]
    assert got.groupBy("doc_id", "epoch").count().where("count > 1").isEmpty()
    assert mixing.mix(docs.limit(0), [F.col("source")], {}).count() == 0


def test_mix_counts_the_tokens_that_are_packed(spark):
    # equal bytes, but invented words take more tokens than common ones
    common, rare = "the people of the house " * 5, "the people of a xqzv jwq " * 5
    rows = [(i, (common, rare)[i % 2][:110] + f" {i:04}", "en", ("src0", "src1")[i % 2]) for i in range(2000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    ids = tokens.token_ids(F.col("text"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), 2)
    got = queries.mix_by_domain(docs).select("source", (F.octet_length(ids) / 4).alias("n")).groupBy("source").agg(F.sum("n").alias("n"))
    n = {r.source: r.n for r in got.collect()}
    assert abs(n["src0"] / n["src1"] - 1) < 0.01


def test_model_predicts_held_out_text_better_than_frequencies(spark):
    pairs = [("a", "b"), ("c", "d"), ("e", "f"), ("g", "h")]
    rng = random.Random(3)
    texts = [(i, " ".join(w for _ in range(200) for w in rng.choice(pairs))) for i in range(400)]
    docs = spark.createDataFrame([*texts, (400, None), (401, "")], "doc_id long, text string")
    seen, held_out = docs.where("doc_id % 5 > 0"), docs.where("doc_id % 5 = 0")
    mean = lambda rounds: language_model.score(held_out, language_model.train(seen, rounds=rounds)).agg(F.avg("mean_log_likelihood")).first()[0]
    assert mean(2) > mean(0) + 0.2
    odd = {r.doc_id: r for r in language_model.score(docs, language_model.train(docs.limit(0))).where("doc_id >= 400").collect()}
    assert all(odd[i].n_words == 0 and odd[i].log_likelihood == 0 and odd[i].mean_log_likelihood is None for i in (400, 401))


def test_made_up_words_score_below_prose(spark):
    rng = random.Random(5)
    words = ["".join(rng.choice(("th", "er", "on", "an", "re")) for _ in range(4)) for _ in range(600)]
    texts = [" ".join(rng.choices(words, k=200)) for _ in range(300)]
    # invented for the test: words that no text has
    unseen = " ".join("".join(rng.choice("qxzjkvw") for _ in range(8)) for _ in range(200))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    odd = spark.createDataFrame([(-1, unseen)], docs.schema)
    got = {r.doc_id: r.mean_log_likelihood for r in language_model.score(docs.unionByName(odd), language_model.train(docs)).collect()}
    assert got.pop(-1) < min(got.values()) - 5


def test_all_ids_share_a_probability_of_one():
    counts = np.array([50, 1, 7, 0.01, 7, 300])
    tree, odds = language_model.huffman(counts)
    rng, n = np.random.default_rng(1), len(counts)
    outside = np.concatenate([np.zeros((n - 1, language_model.HIDDEN)), odds[:, None]], axis=1)
    model = language_model.Model("", tree, rng.normal(size=(4 * (n + 1), language_model.HIDDEN)), outside)
    around = np.tile([0, 3, n, 5], (n, 1))
    assert np.allclose(np.exp(model.log_p(around, np.arange(n))), counts / counts.sum())
    model.outside = rng.normal(size=outside.shape)
    assert np.isclose(np.exp(model.log_p(around, np.arange(n))).sum(), 1)


def test_a_step_of_training_equals_one_id_after_the_other():
    rng, n, rate = np.random.default_rng(2), 300, 0.1
    counts = 1000 / np.arange(1, n + 1)
    tree, odds = language_model.huffman(counts)
    shape = language_model.HIDDEN
    inside = rng.normal(0, 0.3, (4 * (n + 1), shape)).astype(np.float32)
    outside = np.concatenate([rng.normal(0, 0.3, (n - 1, shape)), odds[:, None]], axis=1).astype(np.float32)
    texts = [rng.choice(n, size, p=counts / counts.sum()) for size in (700, 1, 300)]
    learner = language_model.Learner(language_model.Model("", tree, inside, outside), rate)
    learner.learn(np.concatenate([[n, n], *(x for text in texts for x in (text, [n, n]))]))

    asked_inside, asked_outside = np.zeros(inside.shape), np.zeros(outside.shape)
    for text in texts:
        padded = [n, n, *text, n, n]
        for i, leaf in enumerate(text):
            rows = [place * (n + 1) + padded[i + at] for place, at in enumerate((0, 1, 3, 4))]
            hidden = np.append(np.tanh(inside[rows].astype(float).sum(axis=0)), 1)
            back = np.zeros(shape + 1)
            for step in range(tree.first[leaf], tree.first[leaf + 1]):
                node, turn = tree.node[step], float(tree.turn[step])
                wrong = -turn / (1 + np.exp(turn * (hidden @ outside[node])))
                asked_outside[node] += wrong * hidden
                back += wrong * outside[node]
            for row in rows:
                asked_inside[row] += back[:-1] * (1 - hidden[:-1] ** 2)
    for got, start, asked in zip(learner.learnt(), (inside, outside), (asked_inside, asked_outside)):
        assert np.allclose(got, start - rate * asked / np.sqrt(0.01 + (asked ** 2).mean(axis=1, keepdims=True)), atol=1e-5)


def test_training_reaches_every_word(spark):
    # one word in eight is always the same, so that a model which sees only those never learns the pairs between them
    rng = random.Random(6)
    texts = [(i, " ".join(" ".join(["z", *rng.choice((("a", "b"), ("c", "d"))), "y", "y", "y", "y", "y"]) for _ in range(64))) for i in range(300)]
    docs = spark.createDataFrame(texts, "doc_id long, text string")
    mean = lambda rounds: language_model.score(docs, language_model.train(docs, rounds=rounds)).agg(F.avg("mean_log_likelihood")).first()[0]
    assert mean(1) > -0.4 > mean(0)


def test_batches_are_cut_without_a_copy():
    batch = pa.RecordBatch.from_pydict({"text": ["a", None, "c", "d", "e"]})
    parts = list(batches.slices(iter([batch]), 2))
    assert [x for part in parts for x in part.column("text").to_pylist()] == ["a", None, "c", "d", "e"]
    assert {part.column("text").buffers()[2].address for part in parts} == {batch.column("text").buffers()[2].address}


def test_rows_are_spread_over_all_tasks(spark):
    rows = spark.range(0, 1600, 1, 16).where("id < 400")  # only the first four of 16 partitions have rows
    sizes = batches.spread(rows, 4).groupBy(F.spark_partition_id()).count().collect()
    assert len(sizes) == 4 and all(80 <= r["count"] <= 120 for r in sizes)
    assert batches.spread(rows, 16).rdd.getNumPartitions() == 16


def test_crc_of_pieces_covers_each_document(spark, docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    ids = docs.where("doc_id IS NOT NULL").select("doc_id", tokens.token_ids(F.col("text"), path, 2).alias("ids"))
    whole = {r.doc_id: r.ids for r in ids.collect()}
    pieces = packing.pack_pieces(tokens.cut_pieces(ids, "doc_id", "ids", 1024).withColumn("crc", F.crc32("ids")), 1024).collect()
    assert sum(r.length for r in pieces) == sum(map(len, whole.values())) // 4
    assert all(r.crc == zlib.crc32(whole[r.doc_id][4 * r.start: 4 * (r.start + r.length)]) for r in pieces)
    assert all(r.length == 1024 for r in pieces if r.piece)
