"""Customer segments by how recently, how often and for how much customers buy."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibcart.operators.common import join_single_row
from bibcart.operators.purchases import dedupe_lines
from bibcart.session import stored

VALUES = ("recency_days", "n_baskets", "amount_total")


def buying_habits(lines: DataFrame) -> DataFrame:
    """Per customer: days from their last purchase to the last one of all, checkouts, and sum of amounts."""
    rows = dedupe_lines(lines.where("customer_id is not null").select("line_id", "customer_id", "basket_id", "sold_at", "amount"))
    habits = rows.groupBy("customer_id").agg(F.max(F.unix_micros("sold_at")).alias("last"), F.count_distinct("basket_id").alias("n_baskets"),
                                             F.coalesce(F.sum("amount"), F.lit(0.0)).cast("double").alias("amount_total"))
    habits = stored(habits, "buying-habits")
    return (join_single_row(habits, habits.agg(F.max("last").alias("end")))
            .select("customer_id", ((F.col("end") - F.col("last")) / 86_400_000_000).alias("recency_days"), "n_baskets", "amount_total"))


def segment_customers(habits: DataFrame, segments: int = 5, starts: int = 10) -> DataFrame:
    """Divide customers into ``segments`` groups of like habits, numbered from 1 by mean amount, highest first.

    Values are compared as logarithms on one scale. The division is the best of ``starts`` k-means runs. There
    are fewer segments only where fewer customers differ.
    """
    logs = habits.select("*", *[F.log1p(F.greatest(F.col(v).cast("double"), F.lit(0.0))).alias(f"log_{v}") for v in VALUES])
    scale = logs.agg(*[f(f"log_{v}").alias(f"{name}_{v}") for v in VALUES for name, f in (("mean", F.mean), ("spread", F.stddev_pop))])
    scaled = join_single_row(logs, scale).select(*habits.columns, *[
        F.when(F.col(f"spread_{v}") > 1e-12, (F.col(f"log_{v}") - F.col(f"mean_{v}")) / F.col(f"spread_{v}")).otherwise(0.0).alias(f"log_{v}") for v in VALUES])
    points = stored(scaled, "scaled-habits")
    if points.isEmpty():
        return habits.select("customer_id", F.lit(1).alias("segment"), *VALUES)
    vectors = VectorAssembler(inputCols=[f"log_{v}" for v in VALUES], outputCol="features").transform(points).cache()
    models = [KMeans(k=segments, seed=seed, maxIter=100, tol=1e-5, predictionCol="found").fit(vectors) for seed in range(starts)]
    grouped = stored(min(models, key=lambda model: model.summary.trainingCost).transform(vectors).drop("features"), "segments")
    vectors.unpersist()
    # At most `segments` rows come to the driver.
    means = grouped.groupBy("found").agg(F.mean("amount_total").alias("mean")).orderBy(F.desc("mean"), "found").collect()
    number = F.create_map(*[F.lit(x) for i, row in enumerate(means, 1) for x in (row["found"], i)])
    return grouped.select("customer_id", number[F.col("found")].alias("segment"), *VALUES)
