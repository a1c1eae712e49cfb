"""Frequent itemsets, association rules and sequential patterns with ``pyspark.ml.fpm``.

Thresholds are minimum counts. A fractional support ``s`` over ``N`` rows
means "in at least s x N rows", so the count is ceil(s x N) computed in exact
decimal arithmetic. Spark's miners take a fraction and round ``fraction * N``
up themselves, so they are given ``(count - 0.5) / N``, which rounds up to
exactly ``count`` whatever the floating-point error.
"""

from __future__ import annotations

import math
from functools import reduce
from decimal import Decimal

from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibcart.session import stored


def min_count_for(support: float, n_rows: int) -> int:
    """ceil(support x n_rows) without binary floating-point error (at least 1)."""
    return max(1, math.ceil(Decimal(str(support)) * n_rows))


def _fraction_for(min_count: int, n_rows: int) -> float:
    return (min_count - 0.5) / n_rows


def _partitions(df: DataFrame) -> int:
    return max(df.sparkSession.sparkContext.defaultParallelism, df.rdd.getNumPartitions())


def frequent_itemsets(baskets: DataFrame, min_count: int, items_col: str = "items",
                      n_rows: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Every itemset in at least ``min_count`` baskets: ``items`` (sorted), ``freq``.

    FP-growth (Han, Pei and Yin 2000) in its parallel form (PFP, Li et al.
    2008): items are grouped into ``num_partitions`` shards, each shard grows
    its own conditional trees. Empty baskets count in N; item lists must be
    distinct per basket. Returns no rows when ``min_count`` exceeds N.
    """
    data = baskets.select(F.array_distinct(F.col(items_col)).alias("items")).where(F.col("items").isNotNull())
    n = n_rows if n_rows is not None else data.count()
    if n == 0 or min_count > n:
        return data.sparkSession.createDataFrame([], "items array<string>, freq bigint")
    model = FPGrowth(itemsCol="items", minSupport=_fraction_for(min_count, n), minConfidence=1.0,
                     numPartitions=num_partitions or _partitions(data)).fit(data)
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").cast("bigint"))


def association_rules(itemsets: DataFrame, min_confidence: float, n_rows: int) -> DataFrame:
    """Rules X => y with one consequent from a complete frequent-itemset table.

    For each itemset of two or more items and each of its items y, the
    antecedent is the itemset without y; its frequency comes from an equi-join
    on the sorted item list. ``confidence >= min_confidence`` is an inclusive
    double comparison. Columns: antecedent, consequent, confidence, support, freq (of the whole itemset).
    """
    big = itemsets.where(F.size("items") >= 2).select("items", F.col("freq").alias("freq_all"))
    split = big.select("freq_all", F.explode("items").alias("consequent"), "items").select(
        F.array_sort(F.array_remove("items", F.col("consequent"))).alias("antecedent"), "consequent", "freq_all")
    ante = itemsets.select(F.col("items").alias("antecedent"), F.col("freq").alias("freq_ante"))
    rules = split.join(ante, "antecedent").select(
        "antecedent", "consequent",
        (F.col("freq_all") / F.col("freq_ante")).alias("confidence"),
        (F.col("freq_all") / F.lit(float(n_rows))).alias("support"), F.col("freq_all").alias("freq"))
    return rules.where(F.col("confidence") >= F.lit(float(min_confidence)))


def item_counts(baskets: DataFrame, min_count: int) -> DataFrame:
    """Single items in at least ``min_count`` baskets, in the form of itemsets: items, freq."""
    return (baskets.select(F.explode(F.array_distinct("items")).alias("item")).groupBy("item")
            .agg(F.count(F.lit(1)).alias("freq")).where(F.col("freq") >= min_count)
            .select(F.array("item").alias("items"), "freq"))


def _set_counts(sets: DataFrame, held: DataFrame) -> DataFrame:
    """Count the baskets that hold each set (``items``), starting from those with its rarest item."""
    wanted = sets.select("items", F.explode("items").alias("item")).join(held.select("item", "freq").distinct(), "item")
    rarest = wanted.groupBy("items").agg(F.min(F.struct("freq", "item")).alias("r")).select("items", F.col("r.item").alias("item"))
    found = rarest.join(held.select("basket", "item"), "item").select("basket", "items", F.explode("items").alias("item"))
    return (found.join(held.select("basket", "item"), ["basket", "item"]).groupBy("items", "basket").agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") == F.size("items")).groupBy("items").agg(F.count(F.lit(1)).alias("freq")))


def rule_item_pairs(baskets: DataFrame, min_count: int, min_confidence: float) -> DataFrame:
    """Ordered pairs (trigger, item) of different items that occur together in some association rule.

    A frequent set carries a rule if its count reaches ``min_confidence`` times the smallest count among
    its subsets with one item less. The pairs are found level by level without listing every
    frequent itemset: only sets that carry no rule are extended by one more item. The count of such a
    set is below ``min_confidence`` times its subsets' counts, so it falls at every level and the
    search soon ends, also where all subsets of long baskets are frequent.
    """
    rows = stored(baskets.select(F.monotonically_increasing_id().alias("basket"), F.array_distinct("items").alias("items")), "baskets")
    single = item_counts(rows, min_count).select(F.col("items")[0].alias("item"), "freq")
    held = stored(rows.select("basket", F.explode("items").alias("item")).join(single, "item"), "basket-items")
    other = held.select("basket", F.col("item").alias("more"), F.col("freq").alias("freq_more"))
    pairs = (held.join(other, "basket").where(F.col("item") < F.col("more")).groupBy("item", "more")
             .agg(F.count(F.lit(1)).alias("n"), F.min(F.least("freq", "freq_more")).alias("least")).where(F.col("n") >= min_count))
    level = stored(pairs.select(F.array("item", "more").alias("items"), (F.col("n") >= F.lit(float(min_confidence)) * F.col("least")).alias("rule")), "level")
    carrying = [level.where("rule").select("items")]
    while not (unsettled := level.where("not rule").select("items")).isEmpty():
        inside = (unsettled.select("items", F.explode("items").alias("item"), F.size("items").alias("n")).join(held, "item")
                  .groupBy("items", "basket").agg(F.count(F.lit(1)).alias("found"), F.first("n").alias("n")).where("found = n"))
        larger = (inside.join(other, "basket").where(~F.array_contains("items", F.col("more")))
                  .select("basket", F.array_sort(F.array_append("items", F.col("more"))).alias("items")).distinct()
                  .groupBy("items").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_count))
        larger = stored(larger, "larger-sets")
        parts = larger.select(F.col("items").alias("whole"), "n", F.explode("items").alias("x")).select("whole", "n", F.array_remove("whole", F.col("x")).alias("items"))
        counts = _set_counts(parts.select("items").distinct(), held)
        level = stored(parts.join(counts, "items").groupBy("whole").agg(F.first("n").alias("n"), F.min("freq").alias("least"))
                       .select(F.col("whole").alias("items"), (F.col("n") >= F.lit(float(min_confidence)) * F.col("least")).alias("rule")), "level")
        carrying.append(level.where("rule").select("items"))
    sets = reduce(DataFrame.unionByName, carrying)
    return (sets.select("items", F.explode("items").alias("trigger")).select("trigger", F.explode("items").alias("item"))
            .where(F.col("trigger") != F.col("item")).distinct())


def itemset_sweep(baskets: DataFrame, supports, items_col: str = "items", least: int = 1) -> DataFrame:
    """Frequent itemsets at several supports from one mining run at the lowest.

    An itemset belongs to threshold ``s`` when ``freq >= ceil(s x N)``; each
    mined row is exploded to the thresholds it meets. ``least`` is the smallest count that
    is asked for at any support. Columns: min_support, items, freq.
    """
    n = baskets.count()
    counts = {float(s): max(least, min_count_for(s, n)) for s in supports}
    lowest = min(counts.values())
    mined = frequent_itemsets(baskets, lowest, items_col, n_rows=n)
    table = F.array(*[F.struct(F.lit(s).alias("s"), F.lit(c).alias("c")) for s, c in counts.items()])
    hits = F.filter(table, lambda t: F.col("freq") >= t["c"])
    return (mined.select(F.explode(hits).alias("t"), "items", "freq")
            .select(F.col("t.s").alias("min_support"), "items", "freq"))


def count_sweep(mined: DataFrame, counts) -> DataFrame:
    """Explode patterns mined at the lowest count to every ``min_count`` they meet."""
    table = F.array(*[F.lit(int(c)) for c in counts])
    return mined.select(F.explode(F.filter(table, lambda c: F.col("freq") >= c)).alias("min_count"), "*")


def sequential_patterns(sequences: DataFrame, min_count: int, max_length: int = 10,
                        sequence_col: str = "sequence", n_rows: int | None = None,
                        keep_repeats: bool = False) -> DataFrame:
    """Frequent sequential patterns (PrefixSpan, Pei et al. 2001) in at least ``min_count`` sequences.

    A pattern is a list of itemsets with at most ``max_length`` items in total;
    a sequence contains it when each itemset is a subset of a basket and those
    baskets come in strictly increasing order. Items repeated inside a basket
    are kept once unless ``keep_repeats``; empty sequences count in N but are
    not handed to the miner. Columns: sequence (itemsets sorted), freq.

    If no sequence has more than one basket, every pattern is a single itemset. These are grown as itemsets, since PrefixSpan
    would go through all baskets of a popular item, in one task, once for each item that stands beside it.
    """
    seq = F.col(sequence_col)
    if not keep_repeats:
        seq = F.transform(seq, lambda b: F.array_sort(F.array_distinct(b)))
    data = sequences.select(F.filter(seq, lambda b: F.size(b) > 0).alias("sequence"))
    n = n_rows if n_rows is not None else data.count()
    spark = data.sparkSession
    empty = spark.createDataFrame([], "sequence array<array<string>>, freq bigint")
    if n == 0 or min_count > n:
        return empty
    nonempty = data.where(F.size("sequence") > 0)
    n_nonempty, longest = nonempty.agg(F.count(F.lit(1)), F.max(F.size("sequence"))).first()
    if n_nonempty == 0 or min_count > n_nonempty:
        return empty
    if longest == 1 and not keep_repeats:
        itemsets = frequent_itemsets(nonempty.select(F.col("sequence")[0].alias("items")), min_count, n_rows=n_nonempty)
        return itemsets.where(F.size("items") <= max_length).select(F.array("items").alias("sequence"), "freq")
    patterns = PrefixSpan(minSupport=_fraction_for(min_count, n_nonempty), maxPatternLength=max_length,
                          sequenceCol="sequence").findFrequentSequentialPatterns(nonempty)
    return patterns.select(F.transform("sequence", lambda b: F.array_sort(b)).alias("sequence"),
                           F.col("freq").cast("bigint"))


def popular_items(patterns: DataFrame, k: int | None = None, single=None) -> DataFrame:
    """Frequent single items by freq descending then item: ``rank``, ``item``, ``freq``.

    ``patterns`` holds itemsets (``items``) or sequential patterns
    (``sequence``); only one-item patterns count. The list is at most
    (mean basket size / support) long, so ranking it with one window is cheap.
    """
    from pyspark.sql import Window
    if "items" in patterns.columns:
        singles = patterns.where(F.size("items") == 1).select(F.col("items")[0].alias("item"), "freq")
    else:
        singles = patterns.where((F.size("sequence") == 1) & (F.size(F.col("sequence")[0]) == 1)).select(
            F.col("sequence")[0][0].alias("item"), "freq")
    ranked = singles.withColumn("rank", F.row_number().over(Window.orderBy(F.desc("freq"), F.asc("item"))).cast("int"))
    if k is not None:
        ranked = ranked.where(F.col("rank") <= k)
    return ranked.select("rank", "item", "freq")
