"""Quality rules kept as a ledger of failure bits.

Every rule is evaluated once per document.  The ledger row keeps the
measurements and one bigint whose bit ``k`` says that rule ``k`` failed.
Policies are versioned sets of rules; applying one is a bitwise AND on the
ledger, and comparing policies or leaving a rule out needs no second look at
the texts.

Everything is built from DataFrame functions on one row at a time, so a
ledger costs one scan and no shuffle, whatever a source or a group of copies
weighs.  Within a text, repeated three-word windows are found by sorting the
windows' 64-bit hashes with their positions: n log n for n words.

A missing or empty text has no words; it fails ``too_short`` only.  Repeated
rows give repeated ledger rows, an empty table an empty ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[#*$%&|<>]+"
CAPITALS = r"\p{Lu}+"


@dataclass(frozen=True)
class Rule:
    """One test of a document; ``fails`` is a condition over the measurements."""

    name: str
    fails: str


# The order fixes the bits: add new rules at the end, never reorder.
RULES = (
    Rule("too_short", "n_words < 50"),
    Rule("repeated_windows", "100 * n_repeat_words > 50 * n_words"),
    Rule("word_length", "n_words > 0 and (word_chars < 2 * n_words or word_chars > 12 * n_words)"),
    Rule("symbols", "10 * n_symbols > n_words"),
    Rule("duplicate_lines", "2 * n_dup_lines > n_lines"),
    Rule("capitals", "10 * n_capitals > 3 * word_chars"),
    Rule("exclamations", "10 * n_exclamations > n_words"),
)

BASE = ("too_short", "repeated_windows")

# Each version names the rules that reject a document.
POLICIES = {
    "base": BASE,
    "v1": (*BASE, "word_length", "symbols", "duplicate_lines"),
    "v2": (*BASE, "word_length", "symbols", "duplicate_lines", "capitals", "exclamations"),
}
CURRENT = "v2"

MEASUREMENTS = (
    "n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "n_capitals", "n_exclamations",
)


def mask(rules) -> int:
    """The bits of the named rules."""
    bits = {r.name: 1 << k for k, r in enumerate(RULES)}
    return sum(bits[name] for name in set(rules))


def _count(text: Column, pattern: str) -> Column:
    return (F.length(text) - F.length(F.regexp_replace(text, pattern, ""))).cast("long")


def measure(rows: DataFrame) -> DataFrame:
    """Add the measurements to rows of (``row``, ``text``); ``text`` is dropped."""
    text, words, n = F.col("text"), F.col("words"), F.size("words")
    rows = rows.select("row", F.coalesce(text, F.lit("")).alias("text")).select(
        "row",
        F.array_remove(F.split(text, SPACES), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.length(F.regexp_replace(text, SPACES, "")).cast("long").alias("word_chars"),
        _count(text, SYMBOLS).alias("n_symbols"),
        _count(text, CAPITALS).alias("n_capitals"),
        _count(text, "!+").alias("n_exclamations"),
    )
    kept = ["row", "word_chars", "n_symbols", "n_capitals", "n_exclamations"]
    # Each step reads the arrays of the one before it more than once, so it is
    # a projection of its own: inside one expression they would be rebuilt.
    pairs = F.zip_with(words, F.slice(words, 2, n), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    windows = F.zip_with(pairs, F.slice(words, 3, n), lambda p, c: F.xxhash64(p["a"], p["b"], c))
    rows = rows.select(
        *kept,
        n.cast("long").alias("n_words"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.sort_array(
            F.transform(
                F.slice(windows, 1, F.greatest(n - 2, F.lit(0))),
                lambda h, i: F.struct(h.alias("h"), i.alias("i")),
            )
        ).alias("placed"),
    )
    kept += ["n_words", "n_lines", "n_dup_lines"]
    placed = F.col("placed")
    twins = F.zip_with(
        placed, F.slice(placed, 2, F.size(placed)), lambda x, y: F.when(x["h"] == y["h"], F.array(x["i"], y["i"]))
    )
    rows = rows.select(
        *kept,
        F.sort_array(F.array_distinct(F.flatten(F.filter(twins, lambda t: t.isNotNull())))).alias("starts"),
    )
    # A repeated window covers three words, less those the next one covers too.
    starts = F.col("starts")
    covered = F.zip_with(
        starts, F.slice(starts, 2, F.size(starts)), lambda i, j: F.least(F.lit(3), F.coalesce(j - i, F.lit(3)))
    )
    return rows.select(*kept, F.aggregate(covered, F.lit(0), lambda total, k: total + k).cast("long").alias("n_repeat_words"))


def _judged(docs: DataFrame, text: str, columns) -> DataFrame:
    rows = measure(docs.select(F.struct(*columns).alias("row"), F.col(text).alias("text")))
    bits = [F.when(F.expr(r.fails), F.lit(1 << k)).otherwise(0).cast("long") for k, r in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return rows.withColumn("failed_bits", failed)


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its key, every measurement and ``failed_bits``."""
    return _judged(docs, text, [key]).select(f"row.{key}", *MEASUREMENTS, "failed_bits")


def passes(version: str = CURRENT) -> Column:
    """Condition over a ledger: no rule of the policy failed."""
    return F.col("failed_bits").bitwiseAND(F.lit(mask(POLICIES[version])).cast("long")) == 0


def filter_documents(docs: DataFrame, version: str = CURRENT, text: str = "text") -> DataFrame:
    """The documents that pass a policy, with their own columns unchanged."""
    # A filter moves below the columns it reads and would copy each array expression many times
    # over; it can't move below a row number.
    judged = _judged(docs, text, docs.columns).withColumn("place", F.monotonically_increasing_id())
    return judged.where(passes(version) & (F.col("place") >= 0)).select("row.*")


def ablations(entries: DataFrame, version: str = CURRENT) -> DataFrame:
    """What each rule of a policy adds: a row per rule with

    ``n_failed`` (documents failing it), ``n_only`` (rejected by no other rule
    of the policy, so kept if it were left out) and ``n_rejected`` (by the whole
    policy).  The ledger is first counted by failure pattern.
    """
    policy = mask(POLICIES[version])
    patterns = entries.groupBy(F.col("failed_bits").bitwiseAND(F.lit(policy).cast("long")).alias("bits")).count()
    rules = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(mask([r])).cast("long").alias("bit")) for r in POLICIES[version]])
    bits, bit, n = F.col("bits"), F.col("r.bit"), F.col("count")
    return (
        patterns.select("bits", "count", F.explode(rules).alias("r"))
        .groupBy(F.col("r.rule").alias("rule"))
        .agg(
            F.sum(F.when(bits.bitwiseAND(bit) != 0, n).otherwise(0)).alias("n_failed"),
            F.sum(F.when(bits == bit, n).otherwise(0)).alias("n_only"),
            F.sum(F.when(bits != 0, n).otherwise(0)).alias("n_rejected"),
        )
    )


def document_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document: its measurements, the base rules and the current policy."""
    entries = ledger(spark.read.parquet(f"{folder}/documents.parquet"))
    base_failed = F.col("failed_bits").bitwiseAND(F.lit(mask(BASE)).cast("long")) != 0
    return entries.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed.alias("base_failed"), (~base_failed & passes()).alias("kept"), "failed_bits",
    )
