"""Recommendations from what is bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibcart.functions.text import strip_blanks
from bibcart.operators.common import top_k_per_group
from bibcart.operators.purchases import dedupe_lines
from bibcart.session import stored


def companion_products(bought: DataFrame, min_share: float = 0.001, min_confidence: float = 0.1) -> DataFrame:
    """Products that go together: because_of, product, score (the share of baskets with the first that also hold the second).

    ``bought`` has distinct rows ``basket_id, product``. A pair counts in at least ``min_share`` of all baskets, so both products
    are in as many. Only such products enter the baskets' lists; their number is at most the mean basket size over ``min_share``.
    """
    n = bought.select("basket_id").distinct().count()
    share, confidence = (F.lit(str(x)).cast("decimal(18,9)") for x in (min_share, min_confidence))
    enough = F.col("n") >= share * n
    frequent = stored(bought.groupBy("product").agg(F.count(F.lit(1)).alias("n")).where(enough), "frequent-products")
    lists = (bought.join(frequent.select("product"), "product").groupBy("basket_id").agg(F.array_sort(F.collect_list("product")).alias("products")))
    firsts = lists.select("products", F.posexplode("products").alias("i", "a"))
    pairs = (firsts.select("a", F.explode(F.slice("products", F.col("i") + 2, F.size("products"))).alias("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).where(enough))
    both = pairs.select(F.explode(F.array(F.struct(F.col("a").alias("because_of"), F.col("b").alias("product")),
                                          F.struct(F.col("b").alias("because_of"), F.col("a").alias("product")))).alias("x"), "n").select("x.*", "n")
    return (both.join(frequent.select(F.col("product").alias("because_of"), F.col("n").alias("n_first")), "because_of")
            .where(F.col("n") >= confidence * F.col("n_first"))
            .select("because_of", "product", (F.col("n") / F.col("n_first")).alias("score")))


def recommend_products(lines: DataFrame, companions: DataFrame, k: int = 10) -> DataFrame:
    """Up to ``k`` products for each customer that they never bought, by the strongest link to one they did.

    One row per recommendation, with the product it is because of (the smallest code of equals). A customer's products stay separate rows
    throughout, so a card that many people share is spread over all tasks.
    """
    owned = lines.where(F.col("customer_id").isNotNull()).select("customer_id", strip_blanks("product_code").alias("product")).distinct()
    best = (owned.withColumnRenamed("product", "because_of").join(companions, "because_of")
            .groupBy("customer_id", "product").agg(F.min(F.struct((-F.col("score")).alias("score"), F.col("because_of"))).alias("best"))
            .join(owned, ["customer_id", "product"], "left_anti")
            .select("customer_id", "product", (-F.col("best.score")).alias("score"), "best.because_of"))
    return top_k_per_group(best, ["customer_id"], k, [F.desc("score"), F.asc("product")]).select(
        "customer_id", "rank", "product", "score", "because_of")


def baskets_of(lines: DataFrame) -> DataFrame:
    """Distinct ``basket_id, product`` of purchase lines, each line id once."""
    return dedupe_lines(lines).select("basket_id", strip_blanks("product_code").alias("product")).distinct()
