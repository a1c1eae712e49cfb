"""Closed itemsets: the largest set of items for every group of baskets that share one.

They state all frequent itemsets compactly: a set is frequent exactly when a closed one contains it, and its count is the
largest count of those. So they can be listed where long baskets make the frequent sets themselves too many.

Items are numbered from the rarest to the most common, and baskets are divided by their rarest items first. A part holds the
baskets with the items of its ``prefix``, cut to the items that are more common than those, so the part of a very common item
has few different rows. Large parts are divided again by one more item; each small one is searched inside a task. A part may
miss an item that all its baskets have, if that item is rarer than its prefix. The set with the item then comes from another
part, with the same baskets; a hash of the baskets brings both together, and the larger set is kept.

A basket belongs to a part for each of its items. Parts are dealt into groups, and a basket is sent once to each group, where
it is cut for all its parts there. So a basket of n items moves at most n numbers for each group, not n * n / 2 names.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce
from operator import and_, xor

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from bibcart.session import stored

#: List entries of a part that one task searches; larger parts are divided.
PART_ITEMS = 200_000
#: List entries of all parts of a group, which is one task's share, and the most groups there are.
GROUP_ITEMS = 250_000
PART_GROUPS = 256
#: Closed sets that a task hands over at once.
BATCH_SETS = 10_000

#: What is known of a group of baskets: their number, a 128-bit hash of which they are, and the bounds of their values.
MEASURES = {"freq": F.sum, "hash_a": F.bit_xor, "hash_b": F.bit_xor, "low": F.min, "high": F.max}
FOUND = pa.schema([("items", pa.list_(pa.int32())), *((name, pa.int64()) for name in MEASURES)])


def _measured() -> list:
    return [combine(name).alias(name) for name, combine in MEASURES.items()]


def _measures_of(rows: list[dict]) -> tuple:
    column = {name: [row[name] for row in rows] for name in MEASURES}
    lows, highs = ([x for x in column[name] if x is not None] for name in ("low", "high"))
    return sum(column["freq"]), reduce(xor, column["hash_a"]), reduce(xor, column["hash_b"]), min(lows, default=None), max(highs, default=None)


def closed_sets_of_part(prefix: list[int], rows: list[dict], least: int) -> Iterator[tuple]:
    """Closed sets of one part, each found once, by extending closed sets with later items only.

    An extension counts if the items that its baskets share hold no earlier item that the extended set lacks.
    """
    places: dict[int, int] = {}
    for row in rows:
        row["places"] = sorted(places.setdefault(item, len(places)) for item in row["rest"])
        row["mask"] = sum(1 << place for place in row["places"])
    items = list(places)
    waiting = [(rows, -1, reduce(and_, (row["mask"] for row in rows)))]
    while waiting:
        held, last, shared = waiting.pop()
        yield prefix + [items[i] for i in range(shared.bit_length()) if shared >> i & 1], *_measures_of(held)
        holding = defaultdict(list)
        for row in held:
            for place in row["places"]:
                if place > last and not shared >> place & 1:
                    holding[place].append(row)
        for place, some in holding.items():
            if sum(row["freq"] for row in some) >= least:
                common = reduce(and_, (row["mask"] for row in some))
                if not common & ~shared & ((1 << place) - 1):
                    waiting.append((some, place, common))


def _search(least: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = []
        for batch in batches:
            for part in range(batch.num_rows):
                for one in closed_sets_of_part(batch.column("prefix")[part].as_py(), batch.column("rows")[part].as_py(), least):
                    found.append(one)
                    if len(found) == BATCH_SETS:
                        yield pa.record_batch([*map(pa.array, zip(*found), FOUND.types)], schema=FOUND)
                        found = []
        if found:
            yield pa.record_batch([*map(pa.array, zip(*found), FOUND.types)], schema=FOUND)

    return search


def _numbered_items(held: DataFrame, least: int) -> DataFrame:
    """Items in at least ``least`` baskets, numbered from the rarest to the most common: item, number."""
    common = stored(held.groupBy("item").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least), "common-items")
    # The id of a row is its partition, shifted by 33 bits, and its place there.
    ordered = stored(common.orderBy("n", "item").select("item", F.monotonically_increasing_id().alias("id"))
                     .select("item", F.shiftright("id", 33).alias("partition"), F.expr("id & ((1L << 33) - 1)").alias("place")), "ordered-items")
    sizes = ordered.groupBy("partition").agg(F.count(F.lit(1)).alias("size"))
    starts = sizes.select("partition", (F.sum("size").over(Window.orderBy("partition")) - F.col("size")).alias("start"))
    return ordered.join(F.broadcast(starts), "partition").select("item", (F.col("start") + F.col("place")).cast("int").alias("number"))


def _cut(rows: DataFrame, *by: str) -> DataFrame:
    """Rows with ``place`` and ``item``, cut for the part of that item; equal ones are put together."""
    return (rows.select(*by, F.array_append("prefix", F.col("item")).alias("prefix"), F.expr("slice(rest, place + 2, size(rest))").alias("rest"), *MEASURES)
            .groupBy(*by, "prefix", "rest").agg(*_measured()))


def _small_parts(rows: DataFrame, divided: DataFrame, least: int) -> DataFrame:
    """The parts by one more item that are not ``divided``: prefix, rows."""
    entries = rows.agg(F.sum(F.size("rest") * (F.size("rest") + F.lit(1).cast("long")) / 2)).first()[0] or 0
    groups = min(PART_GROUPS, 1 + int(entries) // GROUP_ITEMS)

    def group_of(item: Column | str) -> Column:
        return F.pmod(F.xxhash64("prefix", item), F.lit(groups)).cast("int")

    sent = (rows.withColumn("groups", F.transform("rest", group_of)).select("*", F.explode(F.array_distinct("groups")).alias("group"))
            .select("group", "prefix", F.expr("slice(rest, array_position(groups, group), size(rest))").alias("rest"), *MEASURES)
            .repartition(groups, "group"))
    own = (sent.select("*", F.posexplode("rest").alias("place", "item")).where(group_of("item") == F.col("group"))
           .join(F.broadcast(divided), ["prefix", "item"], "left_anti"))
    return (_cut(own, "group").groupBy("group", "prefix").agg(F.collect_list(F.struct("rest", *MEASURES)).alias("rows"), F.sum("freq").alias("n"))
            .where(F.col("n") >= least).select("prefix", "rows"))


def closed_itemsets(baskets: DataFrame, least: int, value: str | None = None, part_items: int = PART_ITEMS) -> DataFrame:
    """Every non-empty closed itemset in at least ``least`` baskets: items (sorted), freq, low, high.

    ``baskets`` has ``items array<string>``; repeated items count once, null items and null or empty lists not at all. ``low``
    and ``high`` are the bounds of the integer column ``value`` over the set's baskets, null without values.
    """
    rows = stored(baskets.select(F.monotonically_increasing_id().alias("basket"), F.array_distinct(F.array_compact("items")).alias("items"),
                                 (F.col(value) if value else F.lit(None)).cast("long").alias("value")), "baskets")
    held = rows.select("basket", "value", F.explode("items").alias("item"))
    numbers = _numbered_items(held, least)
    lists = (held.join(numbers, "item").groupBy("basket").agg(F.array_sort(F.collect_list("number")).alias("rest"), F.first("value").alias("low"))
             .select(F.array().cast("array<int>").alias("prefix"), "rest", F.lit(1).cast("long").alias("freq"),
                     F.xxhash64("basket").alias("hash_a"), F.xxhash64("basket", F.lit("b")).alias("hash_b"), "low", F.col("low").alias("high")))
    found = []
    large = stored(lists.groupBy("prefix", "rest").agg(*_measured()), "basket-parts")
    while True:
        longer = large.select("*", F.posexplode("rest").alias("place", "item"))
        divided = stored(longer.groupBy("prefix", "item").agg(F.sum("freq").alias("n"), F.sum(F.size("rest") - F.col("place")).alias("entries"))
                         .where((F.col("n") >= least) & (F.col("entries") > part_items)).select("prefix", "item"), "large-parts")
        found.append(_small_parts(large, divided, least).mapInArrow(_search(least), "items array<int>, " + ", ".join(f"{name} long" for name in MEASURES)))
        if divided.isEmpty():
            break
        large = stored(_cut(longer.join(F.broadcast(divided), ["prefix", "item"])), "basket-parts")
        found.append(large.groupBy(F.col("prefix").alias("items")).agg(*_measured()))
    closed = (reduce(DataFrame.unionByName, found).groupBy("hash_a", "hash_b", "freq")
              .agg(F.max_by("items", F.size("items")).alias("items"), F.first("low").alias("low"), F.first("high").alias("high")))
    return (closed.select("hash_a", "hash_b", "freq", "low", "high", F.explode("items").alias("number")).join(numbers, "number")
            .groupBy("hash_a", "hash_b", "freq", "low", "high").agg(F.array_sort(F.collect_list("item")).alias("items"))
            .select("items", "freq", "low", "high"))
