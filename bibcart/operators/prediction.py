"""Purchase prediction from mined patterns, and its hit rate.

For a customer with training items T, held-out test list S (length n) and the
popularity ranking L of frequent single items:

* candidates C = { y : some pattern holds y and another item x != y with x in T }
* predictions  = C plus the first n entries of L
* hits         = distinct items of S that are predictions; rate = 100 x hits / n

Wrong predictions cost nothing, so the rate is a recall with the test size
known in advance, not a precision.

Customers are identified by any list of key columns (``customer_id``, or
``folder`` and ``customer`` for text histories).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibcart.operators.common import bounded_broadcast


def pattern_item_pairs(pattern_items: DataFrame) -> DataFrame:
    """Distinct ordered pairs (trigger x, item y), x != y, occurring together in a pattern.

    ``pattern_items`` has one ``items`` array per pattern (a rule's antecedent
    plus consequent, or a flattened sequential pattern). Mined patterns are
    short, so the pairs of one pattern are few; distinct pairs are bounded by
    the square of the frequent items.
    """
    items = pattern_items.select(F.array_distinct("items").alias("items")).where(F.size("items") >= 2).distinct()
    x = items.select("items", F.explode("items").alias("trigger"))
    return (x.select("trigger", F.explode(F.array_remove("items", F.col("trigger"))).alias("item"))
            .distinct())


def candidates(history: DataFrame, keys: list[str], pairs: DataFrame) -> DataFrame:
    """(keys, item) for every pair whose trigger is among the customer's training items.

    ``history`` has one row per (keys, training item). The pair table is
    checked for size and broadcast, so the (possibly huge) history is joined
    without a shuffle of its own.
    """
    hist = history.select(*keys, F.col("item").alias("trigger")).distinct()
    return hist.join(bounded_broadcast(pairs), "trigger").select(*keys, "item").distinct()


def backfill_popular(cands: DataFrame, budgets: DataFrame, keys: list[str], popular: DataFrame) -> DataFrame:
    """Predictions: candidates plus the first ``n`` popular items of each customer.

    ``budgets`` holds (keys, n). Each customer gets ranks 1..min(n, P) where P
    is the popular list's length, then an equi-join on rank to the (bounded,
    broadcast) list. Columns: keys, item, from_rules, popular_rank.
    """
    n_popular = popular.count()
    pop = bounded_broadcast(popular.select("rank", "item"))
    ranks = budgets.where(F.col("n") > 0).select(
        *keys, F.explode(F.sequence(F.lit(1), F.least(F.col("n"), F.lit(max(n_popular, 1))).cast("int")))
        .alias("rank"))
    backfill = ranks.join(pop, "rank").select(*keys, "item", F.col("rank").alias("popular_rank"))
    c = cands.select(*keys, "item", F.lit(True).alias("from_rules"))
    if n_popular == 0:
        backfill = backfill.limit(0)
    merged = c.join(backfill, [*keys, "item"], "full")
    return merged.select(*keys, "item", F.coalesce("from_rules", F.lit(False)).alias("from_rules"),
                         F.col("popular_rank").cast("int"))


def hit_rates(predictions: DataFrame, tests: DataFrame, keys: list[str]) -> DataFrame:
    """Per customer: distinct test items that were predicted, the test size and the rate.

    ``tests`` has one row per customer with ``test_items`` (repeats kept; may
    be empty). ``rate`` is null when the test list is empty.
    """
    test_items = tests.select(*keys, F.explode(F.array_distinct("test_items")).alias("item"))
    hits = (test_items.join(predictions.select(*keys, "item"), [*keys, "item"], "left_semi")
            .groupBy(*keys).agg(F.count(F.lit(1)).alias("n_hits")))
    base = tests.select(*keys, F.size("test_items").cast("bigint").alias("n_test"))
    return (base.join(hits, keys, "left")
            .select(*keys, F.coalesce("n_hits", F.lit(0)).cast("bigint").alias("n_hits"), "n_test",
                    F.when(F.col("n_test") > 0, F.lit(100.0) * F.coalesce("n_hits", F.lit(0)) / F.col("n_test"))
                    .alias("rate")))


def mean_rate(rates: DataFrame) -> DataFrame:
    """Customers with a rate and the unweighted mean of the unrounded rates."""
    return rates.agg(F.count("rate").alias("n_customers"), F.avg("rate").alias("mean_rate"))


def rate_report_rows(rates: DataFrame, keys: list[str], level_code: str) -> DataFrame:
    """Rows of the per-customer report: customer, level code, rate rounded half up to 2 decimals."""
    vip = keys[-1]
    return rates.where(F.col("rate").isNotNull()).select(
        F.col(vip).alias("vip"), F.lit(level_code).alias("type"),
        # decimal rounding is half up; a scale-2 decimal prints with two decimals
        F.round(F.col("rate").cast("decimal(20,10)"), 2).cast("decimal(12,2)").cast("string").alias("correct rate"))
