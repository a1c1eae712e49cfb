"""Loyalty-program jobs over the ``purchase_lines`` table.

Preparation (de-duplication, validation, loading), customer summaries,
checkout and customer baskets, purchase histories, brand pattern mining and
the holdout evaluation of rule- and sequence-based purchase prediction.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from bibcart.functions.text import strip_blanks
from bibcart.operators import forecast, mining, prediction, recommend, segments, taste
from bibcart.operators import purchases as pl
from bibcart.session import checkpoint_dir, stored, work_path
from bibcart.sources.sinks import write_hit_rate_csv, write_mean_rate, write_new_parquet
from bibcart.sources.tables import read_purchase_lines

PURCHASE_SCHEMA = T.StructType([
    T.StructField("line_id", T.LongType()), T.StructField("customer_id", T.LongType()),
    T.StructField("basket_id", T.LongType()), T.StructField("sold_at", T.TimestampType()),
    T.StructField("line_no", T.IntegerType()), T.StructField("product_code", T.StringType()),
    T.StructField("category_code", T.StringType()), T.StructField("brand_code", T.StringType()),
    T.StructField("qty", T.DoubleType()), T.StructField("amount", T.DoubleType()),
    T.StructField("recorded_at", T.TimestampType()),
])

# Mining settings of the checkout-basket (brand) jobs.
BASKET_SUPPORT = 0.004
RULE_CONFIDENCE = 0.2
POPULAR_K = 100
SWEEP_SUPPORTS = (0.004, 0.008, 0.016, 0.032)
# Settings of the holdout evaluation.
HOLDOUT_SUPPORT = 0.01
HOLDOUT_CONFIDENCE = 0.1
TRAIN_FRACTION = 0.6


def dedupe_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    return pl.dedupe_lines(read_purchase_lines(spark, root, pl.LINE_COLUMNS))


def purchase_line_quarantine(spark: SparkSession, root: str, quarantine_path: str | None = None,
                             clean_path: str | None = None) -> DataFrame:
    """Set aside unusable lines with the first failing check; write the rest, de-duplicated, to a clean table.

    The reasons are computed once and saved; both outputs are filters of the
    saved table. Returns (line_id, reason) of the quarantined lines.
    """
    checked = pl.quarantine_reason(pl.dedupe_lines(read_purchase_lines(spark, root, pl.LINE_COLUMNS)))
    staged = work_path(spark, "purchase-checks")
    write_new_parquet(checked, staged)
    saved = spark.read.parquet(staged)
    write_new_parquet(saved.where(F.col("reason").isNotNull()),
                      quarantine_path or work_path(spark, "purchase-quarantine"))
    write_new_parquet(saved.where(F.col("reason").isNull()).drop("reason"),
                      clean_path or work_path(spark, "purchase-clean"))
    return saved.where(F.col("reason").isNotNull()).select("line_id", "reason")


def validate_schema(df: DataFrame, expected: T.StructType = PURCHASE_SCHEMA) -> None:
    """Fail unless every expected column is present with its expected type."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = [f"{f.name}: expected {f.dataType.simpleString()}, got "
                f"{actual[f.name].simpleString() if f.name in actual else 'nothing'}"
                for f in expected.fields if actual.get(f.name) != f.dataType]
    if problems:
        raise ValueError("purchase lines do not match the table schema: " + "; ".join(problems))


def load_lines(spark: SparkSession, lines: DataFrame, target: str) -> None:
    """Merge a load of lines into the table at ``target``, partitioned by sale date.

    Lines whose line_id is already stored, or repeated inside the load, are
    dropped; only new lines are appended, each under its own sale date
    (late lines included). Loading the same rows again adds nothing.
    """
    validate_schema(lines)
    new = pl.with_sale_date(pl.dedupe_lines(lines.select(*[f.name for f in PURCHASE_SCHEMA.fields])))
    try:
        stored = spark.read.parquet(target).select("line_id")
        new = new.join(stored, "line_id", "left_anti")
    except Exception as err:  # the first load finds no table yet
        if "PATH_NOT_FOUND" not in str(err) and "does not exist" not in str(err):
            raise
    new.write.mode("append").partitionBy("sale_date").parquet(target)


def load_purchase_lines(spark: SparkSession, root: str, target: str | None = None, loads: int = 2) -> DataFrame:
    """Load the purchase lines into a sale-date-partitioned table, ``loads`` times over.

    Every load after the first is a rerun of the same input; the merge by
    line_id keeps the table unchanged. Returns the stored table.
    """
    target = target or work_path(spark, "purchase-table")
    for _ in range(loads):
        load_lines(spark, read_purchase_lines(spark, root), target)
    stored = spark.read.parquet(target)
    return stored.select(*[f.name for f in PURCHASE_SCHEMA.fields], "sale_date")


def customer_purchase_summary(spark: SparkSession, root: str) -> DataFrame:
    return pl.customer_purchase_summary(read_purchase_lines(spark, root))


def late_purchase_lines(spark: SparkSession, root: str) -> DataFrame:
    return pl.late_lines_by_date(read_purchase_lines(spark, root))


def customer_baskets(spark: SparkSession, root: str) -> DataFrame:
    return pl.customer_baskets(read_purchase_lines(spark, root))


def customer_sequences(spark: SparkSession, root: str) -> DataFrame:
    return pl.customer_sequences(read_purchase_lines(spark, root))


def order_baskets(spark: SparkSession, root: str) -> DataFrame:
    return pl.order_baskets(read_purchase_lines(spark, root, ["line_id", "basket_id", "brand_code"]))


def holdout_split(spark: SparkSession, root: str) -> DataFrame:
    cols = ["line_id", "customer_id", "basket_id", "sold_at", "line_no"]
    return pl.holdout_split(read_purchase_lines(spark, root, cols), TRAIN_FRACTION).select(
        "line_id", "customer_id", "position", "split")


# ------------------------------------------------------------ checkout-basket mining

def _brand_baskets(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    checkpoint_dir(spark)
    baskets = order_baskets(spark, root).select("items").checkpoint()
    return baskets, baskets.count()


def frequent_itemsets(spark: SparkSession, root: str, min_support: float = BASKET_SUPPORT) -> DataFrame:
    baskets, n = _brand_baskets(spark, root)
    return mining.frequent_itemsets(baskets, mining.min_count_for(min_support, n), n_rows=n)


def association_rules(spark: SparkSession, root: str, min_support: float = BASKET_SUPPORT,
                      min_confidence: float = RULE_CONFIDENCE) -> DataFrame:
    baskets, n = _brand_baskets(spark, root)
    itemsets = mining.frequent_itemsets(baskets, mining.min_count_for(min_support, n), n_rows=n).checkpoint()
    return mining.association_rules(itemsets, min_confidence, n)


def popular_items(spark: SparkSession, root: str, k: int = POPULAR_K) -> DataFrame:
    return mining.popular_items(frequent_itemsets(spark, root), k)


def itemset_support_sweep(spark: SparkSession, root: str, supports=SWEEP_SUPPORTS) -> DataFrame:
    baskets, _ = _brand_baskets(spark, root)
    return mining.itemset_sweep(baskets, supports)


def sequential_patterns(spark: SparkSession, root: str, min_support: float = HOLDOUT_SUPPORT,
                        max_length: int = 10) -> DataFrame:
    """Frequent patterns of customers' product histories (items once per basket)."""
    checkpoint_dir(spark)
    seqs = (pl.customer_sequences(read_purchase_lines(spark, root), levels=("product",), distinct_items=True)
            .select("sequence").checkpoint())
    n = seqs.count()
    return mining.sequential_patterns(seqs, mining.min_count_for(min_support, n), max_length, n_rows=n)


# ------------------------------------------------------------ holdout evaluation

class Holdout:
    """A customer-level 60/40 time split of product purchases, saved once.

    ``train`` holds one row per (customer, distinct training item);
    ``tests`` one row per customer with a test line: ``test_items`` (trimmed
    product codes, repeats kept) and ``n`` (its number of test lines).
    """

    def __init__(self, spark: SparkSession, root: str, train_fraction: float = TRAIN_FRACTION):
        checkpoint_dir(spark)
        cols = ["line_id", "customer_id", "basket_id", "sold_at", "line_no", "product_code"]
        split = pl.holdout_split(read_purchase_lines(spark, root, cols), train_fraction)
        self.lines = split.withColumn("item", strip_blanks("product_code")).checkpoint()
        self.customers = self.lines.select("customer_id").distinct()
        train = self.lines.where(F.col("split") == "train")
        self.train = train.select("customer_id", "item").distinct()
        baskets = train.groupBy("customer_id").agg(F.collect_set("item").alias("items"))
        # customers without training lines keep an empty basket and count in N
        self.baskets = (self.customers.join(baskets, "customer_id", "left")
                        .select("customer_id", F.coalesce("items", F.array().cast("array<string>")).alias("items")))
        test = self.lines.where(F.col("split") == "test")
        self.tests = test.groupBy("customer_id").agg(F.collect_list("item").alias("test_items"),
                                                     F.count(F.lit(1)).alias("n"))
        self.train_lines = train


def _rule_predictions(h: Holdout, min_support: float, min_confidence: float):
    baskets = h.baskets.select("items").checkpoint()
    n = baskets.count()
    least = mining.min_count_for(min_support, n)
    pairs = mining.rule_item_pairs(baskets, least, min_confidence)
    cands = prediction.candidates(h.train, ["customer_id"], pairs)
    return cands, mining.popular_items(mining.item_counts(baskets, least))


def rule_candidates(spark: SparkSession, root: str, min_support: float = HOLDOUT_SUPPORT,
                    min_confidence: float = HOLDOUT_CONFIDENCE) -> DataFrame:
    cands, _ = _rule_predictions(Holdout(spark, root), min_support, min_confidence)
    return cands


def backfill_popular(spark: SparkSession, root: str, min_support: float = HOLDOUT_SUPPORT,
                     min_confidence: float = HOLDOUT_CONFIDENCE) -> DataFrame:
    h = Holdout(spark, root)
    cands, popular = _rule_predictions(h, min_support, min_confidence)
    return prediction.backfill_popular(cands, h.tests.select("customer_id", "n"), ["customer_id"], popular)


def _sequence_predictions(h: Holdout, min_support: float):
    """Candidates and popular list from training histories.

    Candidates need only patterns of two items: every pair of items inside a
    frequent pattern also forms a frequent two-item pattern, so mining at
    length 2 gives exactly the candidates of longer patterns.
    """
    seqs = pl._basket_sequences(h.train_lines.select("customer_id", "basket_id", "sold_at", "line_no", "line_id",
                                                     "item"), ["customer_id"], distinct_items=True)
    seqs = h.customers.join(seqs, "customer_id", "left").select(
        F.coalesce("sequence", F.array().cast("array<array<string>>")).alias("sequence")).checkpoint()
    n = seqs.count()
    patterns = mining.sequential_patterns(seqs, mining.min_count_for(min_support, n), max_length=2,
                                          n_rows=n).checkpoint()
    multi = patterns.select(F.flatten("sequence").alias("items")).where(F.size("items") >= 2)
    pairs = prediction.pattern_item_pairs(multi)
    cands = prediction.candidates(h.train, ["customer_id"], pairs)
    return cands, mining.popular_items(patterns)


def sequence_candidates(spark: SparkSession, root: str, min_support: float = HOLDOUT_SUPPORT) -> DataFrame:
    cands, _ = _sequence_predictions(Holdout(spark, root), min_support)
    return cands


def _scored(spark: SparkSession, h: Holdout, cands, popular, level_code: str, csv_path: str | None) -> DataFrame:
    preds = prediction.backfill_popular(cands, h.tests.select("customer_id", "n"), ["customer_id"], popular)
    rates = prediction.hit_rates(preds, h.tests, ["customer_id"])
    path = work_path(spark, "hit-rates")
    write_new_parquet(rates, path)
    saved = spark.read.parquet(path)
    csv_path = csv_path or work_path(spark, "hit-rates-csv")
    write_hit_rate_csv(prediction.rate_report_rows(saved, ["customer_id"], level_code), csv_path)
    write_mean_rate(prediction.mean_rate(saved), f"{csv_path}-mean")
    return saved


def purchase_rule_hit_rates(spark: SparkSession, root: str, csv_path: str | None = None,
                            min_support: float = HOLDOUT_SUPPORT,
                            min_confidence: float = HOLDOUT_CONFIDENCE) -> DataFrame:
    """Per-customer hit rate of rule-based product predictions; also writes the CSV report and, beside it, the mean rate."""
    h = Holdout(spark, root)
    cands, popular = _rule_predictions(h, min_support, min_confidence)
    return _scored(spark, h, cands, popular, "plu", csv_path)


def purchase_sequence_hit_rates(spark: SparkSession, root: str, csv_path: str | None = None,
                                min_support: float = HOLDOUT_SUPPORT) -> DataFrame:
    """Per-customer hit rate of sequence-based product predictions; also writes the CSV report and, beside it, the mean rate."""
    h = Holdout(spark, root)
    cands, popular = _sequence_predictions(h, min_support)
    return _scored(spark, h, cands, popular, "plu", csv_path)


def mean_hit_rate(spark: SparkSession, root: str) -> DataFrame:
    rules = prediction.mean_rate(purchase_rule_hit_rates(spark, root)).withColumn("method", F.lit("rules"))
    seqs = prediction.mean_rate(purchase_sequence_hit_rates(spark, root)).withColumn("method", F.lit("sequences"))
    return rules.unionByName(seqs).select("method", "n_customers", "mean_rate")


def recommend_products(spark: SparkSession, root: str, companions_path: str | None = None) -> DataFrame:
    """Ten products for each loyalty customer that go with their own; the table of companion products is stored for other uses."""
    lines = read_purchase_lines(spark, root, ["line_id", "customer_id", "basket_id", "product_code"])
    companions_path = companions_path or work_path(spark, "companion-products")
    companions = recommend.companion_products(recommend.baskets_of(lines))
    write_new_parquet(companions, companions_path)
    return recommend.recommend_products(lines, spark.read.schema(companions.schema).parquet(companions_path))


def learned_purchase_hit_rates(spark: SparkSession, root: str, model_path: str | None = None, report_path: str | None = None,
                               train: bool = True) -> DataFrame:
    """Score a trained recommendation model on every customer's held-out purchases.

    The model is stored under ``model_path``; with ``train=False`` it is taken from there. ``report_path`` gets the mean rate beside that of
    a baseline, which predicts the most popular products for everybody.
    """
    model_path, report_path = model_path or work_path(spark, "taste-model"), report_path or work_path(spark, "learned-hit-rates")
    cols = ["line_id", "customer_id", "basket_id", "sold_at", "line_no", "product_code"]
    lines = stored(pl.holdout_split(read_purchase_lines(spark, root, cols)).select(
        "customer_id", "split", strip_blanks("product_code").alias("item")), "holdout")
    if train:
        taste.train_taste_model(lines.where(F.col("split") == "train"), model_path)
    tests = lines.where(F.col("split") == "test")
    sizes = tests.groupBy("customer_id").agg(F.count(F.lit(1)).alias("n"))
    bought = tests.select("customer_id", "item").distinct()
    predicted = stored(taste.predict_purchases(spark, model_path, sizes), "predicted")
    lists = predicted.join(bought.withColumn("hit", F.lit(1)), ["customer_id", "item"], "left").groupBy("customer_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "item"))), lambda x: x["item"]).alias("predicted"), F.count("hit").alias("n_hits"))
    popular = spark.read.parquet(f"{model_path}/products").select("item", "place")
    plain = (bought.join(popular, "item").join(sizes, "customer_id").where(F.col("place") <= F.col("n"))
             .groupBy("customer_id").agg(F.count(F.lit(1)).alias("n_plain")))
    rates = sizes.join(lists, "customer_id", "left").join(plain, "customer_id", "left").select(
        "customer_id", F.coalesce("predicted", F.array().cast("array<string>")).alias("predicted"),
        F.coalesce("n_hits", F.lit(0)).cast("bigint").alias("n_hits"), F.col("n").alias("n_test"),
        (100 * F.coalesce("n_hits", F.lit(0)) / F.col("n")).alias("rate"), (100 * F.coalesce("n_plain", F.lit(0)) / F.col("n")).alias("plain_rate"))
    write_new_parquet(rates, f"{report_path}/rates")
    saved = spark.read.schema(rates.schema).parquet(f"{report_path}/rates")
    write_new_parquet(saved.agg(F.avg("rate").alias("mean_rate"), F.avg("plain_rate").alias("baseline_mean_rate")), f"{report_path}/means")
    return saved.drop("plain_rate")


def customer_segments(spark: SparkSession, root: str) -> DataFrame:
    """Five segments of loyalty customers by how recently, how often and for how much they buy."""
    lines = read_purchase_lines(spark, root, ["line_id", "customer_id", "basket_id", "sold_at", "amount"])
    return segments.segment_customers(segments.buying_habits(lines))


def forecast_brand_sales(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Test the sales forecast on the last 28 days on record: brand_code, sale_date, actual, predicted.

    ``output`` gets two tables: ``next``, the forecast for the 28 days to come, and ``errors``, the sums of squared errors of the
    forecast and of a baseline, each brand's mean daily sales over the 28 days before.
    """
    output = output or work_path(spark, "brand-forecast")
    daily = stored(forecast.daily_brand_sales(read_purchase_lines(spark, root, ["line_id", "brand_code", "sold_at", "qty"])), "daily-sales")
    last_day = daily.agg(F.max("sale_date")).first()[0]
    if last_day is None:
        return daily.select("brand_code", "sale_date", F.col("qty").alias("actual"), F.col("qty").alias("predicted"))
    write_new_parquet(forecast.forecast_sales(daily, last_day).drop("baseline"), f"{output}/next")
    tested = forecast.forecast_sales(daily, last_day - dt.timedelta(forecast.PERIOD))
    tested = stored(tested.join(daily, ["brand_code", "sale_date"], "left").withColumn("actual", F.coalesce("qty", F.lit(0.0))), "tested-forecast")
    write_new_parquet(tested.agg(*[F.sum((F.col(name) - F.col("actual")) ** 2).alias(name) for name in ("predicted", "baseline")]), f"{output}/errors")
    return tested.select("brand_code", "sale_date", "actual", "predicted")
