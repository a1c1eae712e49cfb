"""Jobs over purchase histories stored as text lines (``trade_text_lines``).

Files are ``<folder>/<kind>_<level>.txt``: customer baskets and sequences
(whole history, training part, held-out part) and one-transaction-per-line
item lists, at product, category and brand level. A customer is (folder,
line number); paired files are matched with equi-joins on that key.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bibcart.operators import mining, prediction
from bibcart.operators.closed_sets import closed_itemsets
from bibcart.session import checkpoint_dir, work_path
from bibcart.sources import text_lines as tl
from bibcart.sources.sinks import write_hit_rate_csv, write_mean_rate, write_new_parquet, write_text_lines
from bibcart.sources.tables import read_trade_text_lines

LEVELS = ("product", "category", "brand")
SINGLE_ITEM_COUNTS = (2, 4, 8, 16, 32, 64)
SINGLE_ITEM_RULE_CONFIDENCE = 0.2
SINGLE_ITEM_RULE_LEVELS = ("category", "product")
# Supports matching minimum counts 2 to 12 over 486 customers.
CUSTOMER_SUPPORTS = (0.004, 0.008, 0.012, 0.016, 0.020, 0.025)
HIT_RATE_SUPPORT = 0.008
HIT_RATE_CONFIDENCE = 0.1
REPORT_SUPPORT = 0.02
KEYS = ["folder", "customer"]


def parse_basket_lines(spark: SparkSession, root: str) -> DataFrame:
    return tl.parse_basket_lines(read_trade_text_lines(spark, root))


def parse_sequence_lines(spark: SparkSession, root: str) -> DataFrame:
    return tl.parse_sequence_lines(read_trade_text_lines(spark, root))


def pair_train_test_lines(spark: SparkSession, root: str) -> DataFrame:
    return tl.pair_train_test(read_trade_text_lines(spark, root))


def _baskets(lines: DataFrame, kind: str, level: str) -> DataFrame:
    rows = tl.lines_of(lines, kind, level)
    return rows.select("folder", F.col("line_no").alias("customer"), tl.basket_items("line", "kind").alias("items"))


def _sequences(lines: DataFrame, kind: str, level: str) -> DataFrame:
    rows = tl.lines_of(lines, kind, level)
    return rows.select("folder", F.col("line_no").alias("customer"), tl.sequence_baskets("line").alias("sequence"))


def single_item_support_sweep(spark: SparkSession, root: str, counts=SINGLE_ITEM_COUNTS,
                              rules_path: str | None = None) -> DataFrame:
    """Frequent itemsets of one-transaction-per-line files, per level, at several minimum counts.

    Each level is mined once at the lowest count. For category and product
    the rules with one consequent at confidence >= 0.2 are written as Parquet
    (per level and count) to ``rules_path``.
    """
    checkpoint_dir(spark)
    lines = read_trade_text_lines(spark, root)
    out, rules_out = [], []
    for level in LEVELS:
        baskets = _baskets(lines, "single_items", level).select("items").checkpoint()
        n = baskets.count()
        mined = mining.frequent_itemsets(baskets, min(counts), n_rows=n).checkpoint()
        out.append(mining.count_sweep(mined, counts).select(F.lit(level).alias("level"), "min_count", "items", "freq"))
        if level in SINGLE_ITEM_RULE_LEVELS:
            rules = mining.association_rules(mined, SINGLE_ITEM_RULE_CONFIDENCE, n)
            rules_out.append(mining.count_sweep(rules, counts).select(
                F.lit(level).alias("level"), "min_count", "antecedent", "consequent", "confidence"))
    result = out[0].unionByName(out[1]).unionByName(out[2])
    if rules_out:
        write_new_parquet(rules_out[0].unionByName(rules_out[1]), rules_path or work_path(spark, "single-item-rules"))
    return result


def single_item_sequence_sweep(spark: SparkSession, root: str, counts=SINGLE_ITEM_COUNTS) -> DataFrame:
    """Sequential patterns of one-transaction-per-line files (each line a one-basket sequence)."""
    checkpoint_dir(spark)
    lines = read_trade_text_lines(spark, root)
    out = []
    for level in LEVELS:
        seqs = (_baskets(lines, "single_items", level)
                .select(F.when(F.size("items") > 0, F.array("items")).otherwise(F.array().cast("array<array<string>>"))
                        .alias("sequence")).checkpoint())
        n = seqs.count()
        mined = mining.sequential_patterns(seqs, min(counts), 10, n_rows=n)
        out.append(mining.count_sweep(mined, counts).select(F.lit(level).alias("level"), "min_count", "sequence",
                                                            "freq"))
    return out[0].unionByName(out[1]).unionByName(out[2])


def _support_sweep_itemsets(lines: DataFrame, level: str, supports, least: int = 1) -> DataFrame:
    baskets = _baskets(lines, "baskets", level).select("items").checkpoint()
    return mining.itemset_sweep(baskets, supports, least=least).select(F.lit(level).alias("level"), "min_support", "items", "freq")


def shared_basket_support_sweep(spark: SparkSession, root: str, supports=CUSTOMER_SUPPORTS, levels=LEVELS) -> DataFrame:
    """Itemsets that at least two customers share, at six minimum supports for each item level."""
    checkpoint_dir(spark)
    lines = read_trade_text_lines(spark, root)
    parts = [_support_sweep_itemsets(lines, level, supports, least=2) for level in levels]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def customer_basket_support_sweep(spark: SparkSession, root: str, supports=CUSTOMER_SUPPORTS, levels=LEVELS) -> DataFrame:
    """All frequent itemsets of customers' baskets at six minimum supports for each item level, stated by the closed ones.

    Each level is searched once, at its lowest count; blank lines count as baskets.
    """
    lines = read_trade_text_lines(spark, root)
    parts = []
    for level in levels:
        baskets = _baskets(lines, "baskets", level)
        n = baskets.count()
        counts = {float(s): mining.min_count_for(s, n) for s in supports}
        met = F.filter(F.array(*[F.struct(F.lit(s).alias("s"), F.lit(c).alias("c")) for s, c in counts.items()]), lambda t: F.col("freq") >= t["c"])
        parts.append(closed_itemsets(baskets, min(counts.values())).select(F.explode(met).alias("t"), "items", "freq")
                     .select(F.lit(level).alias("level"), F.col("t.s").alias("min_support"), "items", "freq"))
    return reduce(DataFrame.unionByName, parts)


def _sequence_sweep(lines: DataFrame, level: str, supports, max_length: int = 10, least: int = 1) -> DataFrame:
    seqs = _sequences(lines, "sequences", level).select("sequence").checkpoint()
    n = seqs.count()
    counts = {float(s): max(least, mining.min_count_for(s, n)) for s in supports}
    mined = mining.sequential_patterns(seqs, min(counts.values()), max_length, n_rows=n)
    table = F.array(*[F.struct(F.lit(s).alias("s"), F.lit(c).alias("c")) for s, c in counts.items()])
    return mined.select(F.explode(F.filter(table, lambda t: F.col("freq") >= t["c"])).alias("t"), "sequence", "freq") \
        .select(F.lit(level).alias("level"), F.col("t.s").alias("min_support"), "sequence", "freq")


def shared_sequence_support_sweep(spark: SparkSession, root: str, supports=CUSTOMER_SUPPORTS, levels=LEVELS) -> DataFrame:
    """Sequential patterns that at least two customers share, at six minimum supports for each item level."""
    checkpoint_dir(spark)
    lines = read_trade_text_lines(spark, root)
    parts = [_sequence_sweep(lines, level, supports, least=2) for level in levels]
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


# ------------------------------------------------------------ hit rates

def _tests(lines: DataFrame, kind: str, level: str, sequences: bool) -> DataFrame:
    """One row per test line: all its items (repeats and code 0 kept) and their number."""
    rows = tl.lines_of(lines, kind, level)
    items = F.flatten(tl.sequence_baskets("line")) if sequences else tl.comma_items("line")
    return rows.select("folder", F.col("line_no").alias("customer"), items.alias("test_items")).withColumn(
        "n", F.size("test_items"))


def _train(lines: DataFrame, kind: str, level: str, sequences: bool) -> DataFrame:
    rows = tl.lines_of(lines, kind, level)
    items = F.flatten(tl.sequence_baskets("line")) if sequences else tl.comma_items("line")
    return rows.select("folder", F.col("line_no").alias("customer"), F.explode(F.array_distinct(items)).alias("item"))


def rule_hit_rates(spark: SparkSession, root: str, level: str, csv_path: str | None = None,
                   min_support: float = HIT_RATE_SUPPORT, min_confidence: float = HIT_RATE_CONFIDENCE) -> DataFrame:
    """Hit rates of rule-based predictions at one item level (rules mined on the level's baskets file)."""
    checkpoint_dir(spark)
    lines = read_trade_text_lines(spark, root)
    baskets = _baskets(lines, "baskets", level).select("items").checkpoint()
    n = baskets.count()
    least = mining.min_count_for(min_support, n)
    pairs = mining.rule_item_pairs(baskets, least, min_confidence)
    cands = prediction.candidates(_train(lines, "baskets_train", level, False), KEYS, pairs)
    return _score(spark, lines, cands, mining.popular_items(mining.item_counts(baskets, least)), level, "baskets_test", False, csv_path)


def sequence_hit_rates(spark: SparkSession, root: str, level: str, csv_path: str | None = None,
                       min_support: float = HIT_RATE_SUPPORT) -> DataFrame:
    """Hit rates of sequence-based predictions at one level.

    Candidates come from patterns of two or more items; every pair inside a
    frequent pattern is itself a frequent two-item pattern, so mining patterns
    of at most two items yields exactly the same candidates and popular list.
    """
    checkpoint_dir(spark)
    lines = read_trade_text_lines(spark, root)
    seqs = _sequences(lines, "sequences", level).select("sequence").checkpoint()
    n = seqs.count()
    patterns = mining.sequential_patterns(seqs, mining.min_count_for(min_support, n), 2, n_rows=n).checkpoint()
    pairs = prediction.pattern_item_pairs(
        patterns.select(F.flatten("sequence").alias("items")).where(F.size("items") >= 2))
    cands = prediction.candidates(_train(lines, "sequences_train", level, True), KEYS, pairs)
    return _score(spark, lines, cands, mining.popular_items(patterns), level, "sequences_test", True, csv_path)


def _score(spark, lines, cands, popular, level, test_kind, sequences, csv_path) -> DataFrame:
    tests = _tests(lines, test_kind, level, sequences)
    preds = prediction.backfill_popular(cands, tests.select(*KEYS, "n"), KEYS, popular)
    rates = prediction.hit_rates(preds, tests, KEYS)
    path = work_path(spark, f"hit-rates-{level}")
    write_new_parquet(rates, path)
    saved = spark.read.parquet(path)
    csv_path = csv_path or work_path(spark, f"hit-rates-{level}-csv")
    write_hit_rate_csv(prediction.rate_report_rows(saved, KEYS, tl.LEVEL_CODES[level]), csv_path)
    write_mean_rate(prediction.mean_rate(saved), f"{csv_path}-mean")
    return saved.select("folder", "customer", "n_hits", "n_test", "rate")


def rule_hit_rates_product(spark: SparkSession, root: str) -> DataFrame:
    return rule_hit_rates(spark, root, "product")


def rule_hit_rates_category(spark: SparkSession, root: str) -> DataFrame:
    return rule_hit_rates(spark, root, "category")


def rule_hit_rates_brand(spark: SparkSession, root: str) -> DataFrame:
    return rule_hit_rates(spark, root, "brand")


def sequence_hit_rates_product(spark: SparkSession, root: str) -> DataFrame:
    return sequence_hit_rates(spark, root, "product")


def sequence_hit_rates_category(spark: SparkSession, root: str) -> DataFrame:
    return sequence_hit_rates(spark, root, "category")


def sequence_hit_rates_brand(spark: SparkSession, root: str) -> DataFrame:
    return sequence_hit_rates(spark, root, "brand")


def mean_hit_rates_report(spark: SparkSession, root: str) -> DataFrame:
    """Mean rate per (method, level) over the six hit-rate jobs."""
    parts = []
    for method, job in (("rules", rule_hit_rates), ("sequences", sequence_hit_rates)):
        for level in LEVELS:
            parts.append(prediction.mean_rate(job(spark, root, level))
                         .select(F.lit(method).alias("method"), F.lit(level).alias("level"), "n_customers",
                                 "mean_rate"))
    result = parts[0]
    for p in parts[1:]:
        result = result.unionByName(p)
    return result


def pattern_report_lines(spark: SparkSession, root: str, output: str | None = None,
                         min_support: float = REPORT_SUPPORT) -> DataFrame:
    """Brand itemsets and sequential patterns rendered as report lines; one text folder per kind."""
    checkpoint_dir(spark)
    lines = read_trade_text_lines(spark, root)
    itemsets = _support_sweep_itemsets(lines, "brand", (min_support,))
    seqs = _sequence_sweep(lines, "brand", (min_support,))
    item_lines = itemsets.select(F.lit("itemset").alias("kind"), F.concat(
        F.lit("["), F.array_join(F.array_sort("items"), ","), F.lit("], "), F.col("freq").cast("string")).alias("line"))
    seq_lines = seqs.select(F.lit("sequence").alias("kind"), F.concat(
        F.lit("["), F.array_join(F.transform("sequence", lambda b: F.concat(
            F.lit("["), F.array_join(F.array_sort(b), ", "), F.lit("]"))), ", "),
        F.lit("], "), F.col("freq").cast("string")).alias("line"))
    report = item_lines.unionByName(seq_lines)
    base = output or work_path(spark, "pattern-report")
    staged = base + "/_rows"
    write_new_parquet(report, staged)
    saved = spark.read.parquet(staged)
    for kind in ("itemset", "sequence"):
        write_text_lines(saved.where(F.col("kind") == kind).select("line"), f"{base}/{kind}")
    return saved
