"""A trained recommendation model: customers and products as vectors whose product rates how likely a purchase is."""

from __future__ import annotations

from pyspark.ml.recommendation import ALS, ALSModel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from bibcart.session import stored


def _numbered(values: DataFrame, name: str) -> DataFrame:
    """Add ``number``, an integer from 0 without large gaps, as the model takes no other ids."""
    rows = stored(values.withColumn("_place", F.monotonically_increasing_id()), name)
    part = F.shiftright("_place", 33)
    sizes = rows.groupBy(part.alias("_part")).agg((F.max("_place") - F.min("_place") + 1).alias("n"), F.min("_place").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)  # one row for each partition
    shifts = sizes.select("_part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("_first")).alias("_shift"))
    return (rows.withColumn("_part", part).join(shifts, "_part")
            .withColumn("number", (F.col("_place") + F.col("_shift")).cast("int")).drop("_part", "_place", "_shift"))


def train_taste_model(train: DataFrame, path: str, rank: int = 16, penalty: float = 0.1, weight: float = 1.0) -> None:
    """Learn from purchases ``customer_id, item`` (one row a line) and store the model under ``path``.

    Beside the vectors lie the numbers that stand for customers and products, and each product's place by number of customers.
    """
    bought = stored(train.groupBy("customer_id", "item").agg(F.count(F.lit(1)).alias("n")), "purchases")
    popular = bought.groupBy("item").agg(F.count(F.lit(1)).alias("n_customers"))
    ranked = popular.withColumn("place", F.row_number().over(Window.orderBy(F.desc("n_customers"), F.asc("item"))))  # one row for each product
    _numbered(ranked, "product-numbers").write.parquet(f"{path}/products")
    _numbered(bought.select("customer_id").distinct(), "customer-numbers").write.parquet(f"{path}/customers")
    spark = train.sparkSession
    products, customers = spark.read.parquet(f"{path}/products"), spark.read.parquet(f"{path}/customers")
    ratings = (bought.join(products.select("item", F.col("number").alias("product")), "item")
               .join(customers.withColumnRenamed("number", "customer"), "customer_id").select("customer", "product", F.log1p("n").cast("float").alias("rating")))
    ALS(userCol="customer", itemCol="product", ratingCol="rating", implicitPrefs=True, rank=rank, regParam=penalty, alpha=weight,
        maxIter=10, seed=1).fit(ratings).write().save(f"{path}/vectors")


def predict_purchases(spark: SparkSession, path: str, wanted: DataFrame) -> DataFrame:
    """The ``n`` likeliest products of each row ``customer_id, n``, from the model stored under ``path``: customer_id, rank, item.

    Customers are served in classes of similar ``n``, so a card that needs thousands of products doesn't lengthen everybody's list. Customers the
    model doesn't know get the most popular products.
    """
    model = ALSModel.load(f"{path}/vectors")
    products, customers = spark.read.parquet(f"{path}/products"), spark.read.parquet(f"{path}/customers")
    known = stored(wanted.join(customers.withColumnRenamed("number", "customer"), "customer_id")
                   .withColumn("size_class", F.ceil(F.log2("n")).cast("int")), "wanted")
    lists = [known.limit(0).select("customer_id", F.lit(0).alias("rank"), F.lit(0).alias("number"))]
    for (size_class,) in known.select("size_class").distinct().orderBy("size_class").collect():
        some = known.where(F.col("size_class") == size_class)
        found = model.recommendForUserSubset(some.select("customer"), 1 << size_class)
        lists.append(found.join(some, "customer").select("customer_id", "n", F.posexplode("recommendations").alias("place", "x"))
                     .where(F.col("place") < F.col("n")).select("customer_id", (F.col("place") + 1).alias("rank"), F.col("x.product").alias("number")))
    predicted = lists[0]
    for part in lists[1:]:
        predicted = predicted.unionByName(part)
    strangers = (wanted.join(customers, "customer_id", "left_anti").select("customer_id", F.explode(F.sequence(F.lit(1), F.col("n").cast("int"))).alias("rank"))
                 .join(products.select(F.col("place").alias("rank"), "item"), "rank"))
    return predicted.join(products.select("number", "item"), "number").select("customer_id", "rank", "item").unionByName(
        strangers.select("customer_id", "rank", "item"))
