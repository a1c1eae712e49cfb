"""Purchase-line preparation: de-duplication, validation, baskets, histories, holdout.

Item levels name a code column of ``purchase_lines``. Code ``0`` at brand level
means "no brand" and is dropped from mining inputs.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bibcart.functions.dates import utc_date
from bibcart.functions.text import strip_blanks

LEVEL_COLUMNS = {"product": "product_code", "category": "category_code", "brand": "brand_code"}
NO_ITEM_CODE = "0"
LINE_COLUMNS = ["line_id", "customer_id", "basket_id", "sold_at", "line_no", "product_code",
                "category_code", "brand_code", "qty", "amount", "recorded_at"]


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per ``line_id``; rows sharing a line id are identical copies.

    ``dropDuplicates`` on the key is a hash aggregate with map-side partial
    aggregation, so a heavily repeated key is collapsed before the shuffle.
    """
    return lines.dropDuplicates(["line_id"])


def item_expr(level: str):
    """The level's code trimmed, null when missing or ``0`` (no item)."""
    code = strip_blanks(LEVEL_COLUMNS[level])
    return F.when(code.isNotNull() & (code != "") & (code != NO_ITEM_CODE), code)


def with_sale_date(lines: DataFrame) -> DataFrame:
    return lines.withColumn("sale_date", utc_date("sold_at"))


QUARANTINE_CHECKS = (
    ("bad_product_code", lambda: ~F.coalesce(strip_blanks("product_code").rlike("^[0-9]{8}$"), F.lit(False))),
    ("missing_category", lambda: F.coalesce(strip_blanks("category_code"), F.lit("")) == ""),
    ("missing_brand", lambda: F.coalesce(strip_blanks("brand_code"), F.lit("")) == ""),
    ("missing_amount", lambda: F.col("amount").isNull()),
    ("zero_qty", lambda: F.col("qty") == 0),
)


def quarantine_reason(lines: DataFrame) -> DataFrame:
    """Each line with the first check it fails (``reason``), null when it passes."""
    reason = F.lit(None).cast("string")
    for name, check in reversed(QUARANTINE_CHECKS):
        reason = F.when(check(), F.lit(name)).otherwise(reason)
    return lines.withColumn("reason", reason)


def customer_purchase_summary(lines: DataFrame) -> DataFrame:
    rows = dedupe_lines(lines.where(F.col("customer_id").isNotNull()))
    return rows.groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_distinct("basket_id").alias("n_baskets"),
        F.count_distinct(strip_blanks("product_code")).alias("n_products"),
        F.min("sold_at").alias("first_sold"), F.max("sold_at").alias("last_sold"),
        F.sum("amount").alias("amount_total"))


def late_lines_by_date(lines: DataFrame, late_after_hours: float = 24.0) -> DataFrame:
    """Lines per sale date, those recorded over ``late_after_hours`` late, and the longest delay."""
    rows = dedupe_lines(lines.select("line_id", "sold_at", "recorded_at"))
    delay_h = (F.unix_micros("recorded_at") - F.unix_micros("sold_at")) / F.lit(3_600_000_000.0)
    return (rows.select(utc_date("sold_at").alias("sale_date"), delay_h.alias("delay"))
            .groupBy("sale_date").agg(F.count(F.lit(1)).alias("n_lines"),
                                      F.count(F.when(F.col("delay") > late_after_hours, 1)).alias("n_late"),
                                      F.max("delay").alias("max_delay_hours")))


def order_baskets(lines: DataFrame, level: str = "brand") -> DataFrame:
    """One basket per checkout: distinct items sorted by code point, and its line count."""
    rows = dedupe_lines(lines.select("line_id", "basket_id", LEVEL_COLUMNS[level]))
    return rows.groupBy("basket_id").agg(
        F.array_sort(F.collect_set(item_expr(level))).alias("items"), F.count(F.lit(1)).alias("n_lines"))


def customer_baskets(lines: DataFrame, levels=("product", "category", "brand")) -> DataFrame:
    """One basket per (level, customer): distinct items, sorted; may be empty.

    The three levels come out of one shuffle: lines are exploded into
    (level, item) pairs and grouped once by (level, customer).
    """
    rows = dedupe_lines(lines.where(F.col("customer_id").isNotNull())
                        .select("line_id", "customer_id", *[LEVEL_COLUMNS[lv] for lv in levels]))
    per_level = F.array(*[F.struct(F.lit(lv).alias("level"), item_expr(lv).alias("item")) for lv in levels])
    exploded = rows.select("customer_id", F.explode(per_level).alias("x"))
    return (exploded.groupBy(F.col("x.level").alias("level"), "customer_id")
            .agg(F.array_sort(F.collect_set("x.item")).alias("items")))


def _basket_sequences(rows: DataFrame, keys: list[str], distinct_items: bool) -> DataFrame:
    """Group (keys, basket_id, sold_at, line_no, line_id, item) rows into ordered baskets.

    Two aggregations: items into baskets (in line order), then baskets into the
    history (by earliest sale time, then basket id). A basket is bounded by a
    checkout; a history holds one entry per basket, not per line.
    """
    baskets = (rows.groupBy(*keys, "basket_id")
               .agg(F.min("sold_at").alias("first_sold"),
                    F.array_sort(F.collect_list(F.when(F.col("item").isNotNull(),
                                                       F.struct("line_no", "line_id", "item")))).alias("lines"))
               .select(*keys, "basket_id", "first_sold",
                       F.transform("lines", lambda s: s["item"]).alias("items")))
    if distinct_items:
        baskets = baskets.withColumn("items", F.array_sort(F.array_distinct("items")))
    return (baskets.groupBy(*keys)
            .agg(F.array_sort(F.collect_list(F.struct("first_sold", "basket_id", "items"))).alias("b"))
            .select(*keys, F.filter(F.transform("b", lambda s: s["items"]), lambda a: F.size(a) > 0)
                    .alias("sequence")))


def customer_sequences(lines: DataFrame, levels=("product", "category", "brand"),
                       distinct_items: bool = False) -> DataFrame:
    """Each customer's history per level: baskets by earliest sale time then basket id,
    items by (line_no, line_id), repeats kept unless ``distinct_items``; empty baskets dropped."""
    rows = dedupe_lines(lines.where(F.col("customer_id").isNotNull())
                        .select("line_id", "customer_id", "basket_id", "sold_at", "line_no",
                                *[LEVEL_COLUMNS[lv] for lv in levels]))
    per_level = F.array(*[F.struct(F.lit(lv).alias("level"), item_expr(lv).alias("item")) for lv in levels])
    exploded = rows.select("customer_id", "basket_id", "sold_at", "line_no", "line_id",
                           F.explode(per_level).alias("x")).select(
        F.col("x.level").alias("level"), "customer_id", "basket_id", "sold_at", "line_no", "line_id",
        F.col("x.item").alias("item"))
    return _basket_sequences(exploded, ["level", "customer_id"], distinct_items).select(
        "level", "customer_id", "sequence")


def line_positions(rows: DataFrame, key: str = "customer_id",
                   order=("sold_at", "basket_id", "line_no", "line_id")) -> DataFrame:
    """1-based position of each row within its ``key`` in ``order``, plus the key's row count ``n``.

    A key may hold a large share of all rows (a shared store card), so rows are
    never sorted per key in one task. They are numbered inside (key, hour of
    ``sold_at``) buckets, and each bucket's offset is a running sum over the
    small per-bucket count table. Since the hour follows ``sold_at``, the
    global order is the same.
    """
    bucketed = rows.withColumn("_bucket", F.date_trunc("hour", order[0]))
    counts = bucketed.groupBy(key, "_bucket").agg(F.count(F.lit(1)).alias("_c"))
    w_key = Window.partitionBy(key).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(key, "_bucket", F.coalesce(F.sum("_c").over(w_key), F.lit(0)).alias("_off"),
                            F.sum("_c").over(Window.partitionBy(key)).alias("n"))
    w_bucket = Window.partitionBy(key, "_bucket").orderBy(*order)
    numbered = bucketed.withColumn("_rn", F.row_number().over(w_bucket))
    return (numbered.join(offsets, [key, "_bucket"])
            .withColumn("position", (F.col("_off") + F.col("_rn")).cast("bigint"))
            .drop("_bucket", "_rn", "_off"))


def holdout_split(lines: DataFrame, train_fraction: float = 0.6) -> DataFrame:
    """Mark each customer's first ``floor(train_fraction * n)`` lines (time order) ``train``.

    Order: sold_at, basket_id, line_no, line_id; see ``line_positions`` for
    how a very large customer is numbered without a single-task sort.
    """
    rows = dedupe_lines(lines.where(F.col("customer_id").isNotNull()))
    positioned = line_positions(rows)
    frac = Fraction(train_fraction).limit_denominator(1_000_000)
    # floor(n * fraction) in integer arithmetic, free of floating-point rounding
    n_train = F.expr(f"(n * {frac.numerator}) div {frac.denominator}")
    return (positioned.withColumn("split", F.when(F.col("position") <= n_train, "train").otherwise("test"))
            .drop("n"))
