"""Quality rules for documents, as a cascade that stops at the first rejection.

Rules differ in what they cost and in how much they reject.  Both are measured
on a sample, and the rules then run in descending order of rejections per cost:
most bad documents meet a cheap rule first and never reach the dear ones.  The
order changes the speed, never the verdict.  Everything runs as built-in Spark
functions inside the JVM.
"""

from __future__ import annotations

import time
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.session import staged

_SPACE = " \t\n\x0b\f\r"
_SPACES = r"[\x20\x09-\x0D]+"

#: Documents in the sample on which rules are timed and counted, on average.
SAMPLE_ROWS = 2000

#: How often a timed job applies a rule to each document of the sample, so that the rule outweighs the job's start.
TIMED_RUNS = 8


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` over a value that is computed once, however often the body names it."""
    return F.transform(F.array(value), body)[0]


def words(text: Column) -> Column:
    """The words of a text, separated by ASCII white space."""
    trimmed = F.btrim(text, F.lit(_SPACE))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, _SPACES))


def repeated_words(word: Column) -> Column:
    """How many of an array's words lie in a window of three that occurs more than once in it.

    A first pass sorts plain numbers, 40 bits of each window's hash before its place,
    and leaves the few windows that may be repeated.  A second compares those in full.
    """
    n, bits = F.size(word), 24
    place = F.lit((1 << bits) - 1)

    def neighbours(window: Column, key: Callable[[Column], Column]) -> Column:  # equal keys stand together in a sorted array
        same = lambda x, k: F.coalesce(key(F.get(window, k)) == key(x), F.lit(False))
        return F.filter(window, lambda x, k: same(x, k + 1) | same(x, k - 1))

    def starts(hashed: Column) -> Column:  # of repeated windows
        full = lambda i: F.struct(
            F.xxhash64(F.get(hashed, i), F.get(hashed, i + 1), F.get(hashed, i + 2)).alias("h"), i.alias("i"))
        numbers = F.transform(F.slice(hashed, 1, n - 2), lambda x, i: F.shiftleft(
            F.xxhash64(x, F.get(hashed, i + 1), F.get(hashed, i + 2)), bits).bitwiseOR(i.cast("long")))
        likely = F.transform(_let(F.sort_array(numbers), lambda w: neighbours(w, lambda x: F.shiftright(x, bits))),
                             lambda x: x.bitwiseAND(place).cast("int"))
        some = F.when(n <= 1 << bits, likely).otherwise(F.sequence(F.lit(0), n - 3))
        sure = _let(F.sort_array(F.transform(some, full)), lambda w: neighbours(w, lambda x: x["h"]))
        return F.sort_array(F.transform(sure, lambda x: x["i"]))

    def covered(start: Column) -> Column:
        new = F.transform(start, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(start, k + 1), p + 3) - p))
        return F.aggregate(new, F.lit(0), lambda total, x: total + x)

    hashes = F.transform(word, lambda x: F.xxhash64(x))
    return F.when(n < 4, F.lit(0)).otherwise(_let(hashes, lambda h: _let(starts(h), covered)))


def measured(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_lines, n_dup_lines and n_repeat_words of whole texts.

    A null text counts as empty: all are 0.  Input columns of these names are replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(_SPACE)) != "")
    return docs.withColumns({
        "_words": _let(words(text), lambda w: F.struct(
            F.size(w).alias("n"), F.char_length(F.array_join(w, "")).alias("chars"), repeated_words(w).alias("repeated"))),
        "_lines": _let(lines, lambda x: F.struct(F.size(x).alias("n"), F.size(F.array_distinct(x)).alias("distinct"))),
    }).withColumns({
        "n_words": F.col("_words.n").cast("long"),
        "word_chars": F.col("_words.chars").cast("long"),
        "n_symbols": F.char_length(F.regexp_replace(text, r"[^#*$%&|<>]+", "")).cast("long"),
        "n_lines": F.col("_lines.n").cast("long"),
        "n_dup_lines": (F.col("_lines.n") - F.col("_lines.distinct")).cast("long"),
        "n_repeat_words": F.col("_words.repeated").cast("long"),
    }).drop("_words", "_lines")


def base_failed() -> Column:
    """Too short to judge, or mostly repetition: under 50 words, or over half of them in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


@dataclass(frozen=True)
class Rule:
    """``rejects`` is true for a bad document; it may use the text and the measured columns."""

    name: str
    rejects: Column


def default_rules(text_col: str = "text") -> list[Rule]:
    """Rules for web prose in any language with letters."""
    text, n = F.col(text_col), F.col("n_words")
    share = lambda pattern: F.char_length(F.regexp_replace(text, pattern, "")) / F.greatest(F.col("word_chars"), F.lit(1))
    ended = F.concat(text, F.lit("\n"))
    cut_off = (F.octet_length(ended) - F.octet_length(F.replace(ended, F.lit("...\n"), F.lit("")))) / 4
    return [
        Rule("symbols", F.col("n_symbols") > 0.1 * n),
        Rule("word_length", ~(F.col("word_chars") / F.greatest(n, F.lit(1))).between(3, 12)),
        Rule("repeated_lines", F.col("n_dup_lines") > 0.3 * F.col("n_lines")),
        Rule("capitals", share(r"\P{Lu}+") > 0.3),
        Rule("few_letters", share(r"[^\p{L}\p{M}]+") < 0.7),
        Rule("cut_off_lines", cut_off > 0.3 * F.col("n_lines")),
    ]


def ordered_rules(sample: DataFrame, rules: list[Rule], text_col: str = "text") -> list[Rule]:
    """``rules`` by rejections per cost on ``sample``, the best first.

    Every rule runs over the sample many times in one job.  What a job takes that only looks at the texts is no cost
    of the rule, so it is taken off.  Rules that hardly take longer than that cost the same: then rejections decide, and equals
    keep their order.
    """
    repeated = sample.withColumn("_again", F.explode(F.sequence(F.lit(1), F.lit(TIMED_RUNS))))

    def run(rejects: Column) -> tuple[float, int]:
        times = []
        for _ in range(2):  # the first run also compiles the rule
            query = repeated.agg(F.count_if(rejects))  # a new query each time: one that has run keeps its result
            began = time.perf_counter()
            found = query.collect()[0][0]
            times.append(time.perf_counter() - began)
        return min(times), found

    idle, _ = run(F.octet_length(text_col) < 0)
    gain = {}
    for rule in rules:
        seconds, rejected = run(rule.rejects)
        gain[rule.name] = rejected / max(seconds - idle, idle)
    return sorted(rules, key=lambda rule: -gain[rule.name])


def judge(docs: DataFrame, text_col: str = "text", rules: list[Rule] | None = None,
          sample_rows: int = SAMPLE_ROWS) -> DataFrame:
    """``docs`` with the measured columns, ``base_failed`` and ``kept``.

    A document is kept if it passes the base rule and no rule of the cascade rejects
    it.  Null and empty texts fail the base rule.  Repeated rows get equal verdicts.
    """
    rules = default_rules(text_col) if rules is None else rules
    total = docs.count()
    sample = docs.select(text_col).sample(min(1.0, sample_rows / max(total, 1)), seed=7).repartition(4)
    ordered = ordered_rules(staged(measured(sample, text_col), "quality_sample"), rules, text_col)
    kept = F.when(F.col("base_failed"), F.lit(False))
    for rule in ordered:
        kept = kept.when(rule.rejects, F.lit(False))
    return measured(docs, text_col).withColumn("base_failed", base_failed()).withColumn("kept", kept.otherwise(F.lit(True)))
