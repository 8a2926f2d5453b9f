"""Finding secrets in texts that keep changing, with a ledger of what has been scanned.

A text is known by its content address, the SHA-256 of its bytes.  However many paths and
historical versions hold a text, each rule scans it once.  The ledger is a folder of Parquet files with
a row for each scan of a text: which versions of which rules it went through, and the spans that they
found.  A later run scans only new texts, and old texts only for new rules or rule versions;
findings are then joined back to every path that holds the text.

Everything runs as built-in Spark functions inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmart.session import matching_paths, run_folder

#: A text that very many paths hold has its findings joined to them in so many places.
SPREAD = 16


@dataclass(frozen=True)
class Rule:
    """A regular expression for one kind of secret; raise ``version`` with every change, so that old texts are scanned again.

    Matches whose group ``value`` has under ``least`` characters are dropped.
    """

    kind: str
    pattern: str
    version: int = 1
    value: int = 0
    least: int = 0

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", value=2, least=8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

_LEDGER = "blob string, rules array<string>, found array<struct<start:long,end:long,rule:string>>"


def _matches(text: Column, rule: Rule) -> Column:
    """A text's matches in order: characters before each since the last one, its length and that of its value."""
    pattern = F.lit(rule.pattern)
    lengths = lambda x: F.transform(x, lambda part: F.char_length(part).cast("long"))
    parts = F.arrays_zip(
        lengths(F.split(text, pattern, -1)).alias("before"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(0))).alias("size"),
        lengths(F.regexp_extract_all(text, pattern, F.lit(rule.value))).alias("value"))
    return F.when(text.rlike(rule.pattern), parts)


def _scanned(blobs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Ledger rows for ``blobs`` (blob, text, todo: the rules to apply), which are partitioned by blob."""
    per_rule = F.array(*[
        F.struct(F.lit(r.name).alias("rule"), F.lit(r.least).alias("least"),
                 F.when(F.array_contains("todo", r.name), _matches(F.col("text"), r)).alias("parts")) for r in rules])
    rows = (blobs.select("blob", "todo", F.filter(per_rule, lambda x: x["parts"].isNotNull()).alias("hits"))
            .select("blob", "todo", F.explode_outer("hits").alias("hit"))
            .select("blob", "todo", "hit.rule", "hit.least", F.posexplode_outer("hit.parts").alias("at", "part")))
    so_far = Window.partitionBy("blob", "rule").orderBy("at")
    end = F.sum(F.col("part.before") + F.coalesce("part.size", F.lit(0))).over(so_far)  # what follows the last match has no size
    span = F.struct((F.col("end") - F.col("part.size")).alias("start"), "end", "rule")
    good = F.col("part.size").isNotNull() & (F.col("part.value") >= F.col("least"))
    return rows.withColumn("end", end).groupBy("blob").agg(
        F.first("todo").alias("rules"), F.collect_list(F.when(good, span)).alias("found"))


def scan(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES, text_col: str = "text") -> DataFrame:
    """``versions`` with ``spans``: what the rules find in each row's text, as an array of (start, end, kind).

    Spans are ordered by start, then by rule as listed; they count characters from 0, and the end is exclusive.  Matches
    of one rule don't overlap, those of different rules may.  Texts that aren't in the ledger yet are scanned and
    added to it.  Null and empty texts hold nothing.  Rows that repeat, whatever their ids, share one scan.  An input column
    named ``spans`` is replaced, other columns stay as they are.
    """
    spark, names = versions.sparkSession, [r.name for r in rules]
    schema = spark.createDataFrame([], _LEDGER).schema
    known = lambda: spark.read.schema(schema).parquet(ledger) if matching_paths(spark, f"{ledger}/*.parquet") else None
    address = F.sha2(F.coalesce(F.col(text_col), F.lit("")), 256)
    texts = versions.where(F.length(text_col) > 0).select(address.alias("blob"), F.col(text_col).alias("text"))
    current = F.array(*[F.lit(x) for x in names])
    before = known()
    if before is None:
        todo = texts.withColumn("todo", current)
    else:
        done = before.groupBy("blob").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("done"))
        addresses = texts.select("blob").distinct().join(done, "blob", "left")
        left = F.array_except(current, F.coalesce("done", F.array().cast("array<string>")))
        todo = texts.join(addresses.select("blob", left.alias("todo")).where(F.size("todo") > 0), "blob")
    blobs = todo.groupBy("blob").agg(F.first("text").alias("text"), F.first("todo").alias("todo"))
    _scanned(blobs, rules).write.mode("append").parquet(ledger)

    found = known()
    if found is None:
        found = spark.createDataFrame([], schema)
    order = lambda x: F.array_position(current, x["rule"])
    ordered = F.transform(F.array_sort(F.collect_set(F.struct("x.start", order(F.col("x")).alias("place"), "x.end"))),
                          lambda x: F.struct(x["start"].alias("start"), x["end"].alias("end"),
                                             F.element_at(F.array(*[F.lit(r.kind) for r in rules]), x["place"].cast("int")).alias("kind")))
    found = (found.where(F.size("found") > 0).select("blob", F.explode("found").alias("x")).where(F.col("x.rule").isin(names))
             .groupBy("blob").agg(ordered.alias("_spans")))
    found = found.select(F.col("blob").alias("_blob"), "_spans", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("_part"))
    paths = versions.drop("spans").withColumns({"_address": address, "_at": F.pmod(F.monotonically_increasing_id(), F.lit(SPREAD)).cast("int")})
    joined = paths.join(found, (F.col("_address") == F.col("_blob")) & (F.col("_at") == F.col("_part")), "left")
    none = F.array().cast("array<struct<start:long,end:long,kind:string>>")
    return joined.select(*[paths[c] for c in versions.columns if c != "spans"], F.coalesce("_spans", none).alias("spans"))


def new_ledger(spark) -> str:
    """A folder for a ledger that starts empty."""
    return run_folder(spark, "secrets_ledger")
