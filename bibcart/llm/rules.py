"""Quality rules as a bitmask ledger, in DataFrame expressions only.

Every rule is evaluated once per document. The ledger keeps the measurements and one failure bit for
each rule. Policies are versioned masks over these bits, so a new policy or an ablation reads the
ledger and never the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"
WINDOW = 8

#: Failure conditions by bit; the first two are the base rules.
RULES = {
    "few_words": "n_words < 20",
    "repeated_words": "100 * n_repeat_words > 30 * n_words",
    "repeated_lines": "10 * n_dup_lines > 3 * n_lines",
    "many_symbols": "10 * n_symbols > 3 * n_words",
    "short_words": "word_chars < 2 * n_words",
    "long_words": "word_chars > 25 * n_words",
}
#: Columns that a ledger adds.
MEASURED = {"n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words", "failed"}
#: Rules that reject a document, by policy version.
POLICIES = {"base": ["few_words", "repeated_words"], "v1": list(RULES)}


def _bound(value: Column, use) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often lambdas in ``use`` refer to it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(words: Column) -> Column:
    """Words inside windows of 8 words that occur at least twice in the text.

    Windows are compared by hash. Only a text with a repeated window sorts them to find the
    repeated ones' positions; overlapping windows count each word once.
    """
    def positions(ordered: Column) -> Column:
        return F.sort_array(F.transform(F.filter(ordered, lambda x, k: (F.get(ordered, k - 1)["hash"] == x["hash"]) | (F.get(ordered, k + 1)["hash"] == x["hash"])), lambda x: x["at"]))

    def covered(hashes: Column) -> Column:
        ordered = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
        known = F.coalesce(_bound(ordered, lambda s: F.when(F.size(s) > 1, positions(s))), F.array().cast("array<int>"))
        total = F.aggregate(known, F.struct(F.lit(-WINDOW).alias("last"), F.lit(0).alias("words")),
                            lambda acc, at: F.struct(at.alias("last"), (acc["words"] + F.least(F.lit(WINDOW), at - acc["last"])).alias("words")))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(total["words"])

    windows = _bound(F.transform(words, lambda w: F.xxhash64(w)),
                     lambda h: F.transform(F.sequence(F.lit(1), F.size(h) - WINDOW + 1), lambda i: F.xxhash64(F.slice(h, i, WINDOW))))
    return F.when(F.size(words) > WINDOW, _bound(windows, covered)).otherwise(0).cast("long")


def quality_ledger(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Measurements and the failure mask ``failed`` (bit k for the k-th rule) of every text; null has no words.

    A column of ``keep`` that is named like a measurement or the mask gives way to it.
    """
    keep = [c for c in keep if c.lower() not in MEASURED]
    # The texts are read under a name of their own, as ``keep`` may hold them too.
    body = F.btrim("_text", F.lit(BLANKS))
    lines = F.filter(F.split("_text", "\n"), lambda x: F.btrim(x, F.lit(BLANKS)) != "")
    rows = docs.select(*keep, F.coalesce("text", F.lit("")).alias("_text"))
    measured = rows.select(
        *keep, F.when(body == "", F.array().cast("array<string>")).otherwise(F.split(body, r"[\x20\x09-\x0D]+")).alias("_words"),
        lines.alias("_lines"), F.regexp_count("_text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"))
    measured = measured.select(
        *keep, F.size("_words").cast("long").alias("n_words"), F.length(F.array_join("_words", "")).cast("long").alias("word_chars"),
        "n_symbols", F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _repeated_words(F.col("_words")).alias("n_repeat_words"))
    failed = sum((F.when(F.expr(rule), 1 << bit).otherwise(0) for bit, rule in enumerate(RULES.values())), F.lit(0))
    return measured.withColumn("failed", failed.cast("long"))


def policy_mask(policy: str) -> int:
    return sum(1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy])


def apply_policy(ledger: DataFrame, policy: str, verdict: str = "kept") -> DataFrame:
    """Add whether a document passes all rules of the policy."""
    return ledger.withColumn(verdict, F.col("failed").bitwiseAND(policy_mask(policy)) == 0)


def ablations(ledger: DataFrame, policy: str) -> DataFrame:
    """For each rule of a policy, the documents that fail it and those that only this rule rejects."""
    mask, bits = policy_mask(policy), {rule: 1 << bit for bit, rule in enumerate(RULES) if rule in POLICIES[policy]}
    rejected = F.col("failed").bitwiseAND(mask)
    sums = ledger.agg(*(F.struct(F.lit(rule).alias("rule"), F.count_if(rejected.bitwiseAND(bit) != 0).alias("n_failed"),
                                 F.count_if(rejected == bit).alias("n_only")).alias(rule) for rule, bit in bits.items()))
    return sums.select(F.explode(F.array(*bits)).alias("r")).select("r.*")
