"""Exact Jaccard join of documents on word shingles through a token-group matrix.

1. Documents with equal shingle sets form a class; only classes are compared.
2. *Prefix rows.* Shingles get one global order: rare ones first, by hash, then the common ones
   by frequency. Two sets with Jaccard similarity ``t`` must share a shingle among the first
   ``n - ceil(t * n) + 1`` of each, so only these are shuffled, and only shingles that two
   classes share are kept. Of the smaller set even the first ``n - ceil(2t / (1 + t) * n) + 1`` must
   have one; rows among these are marked early. Any order gives the same links; this one keeps the lists short.
3. *Groups.* In every list the members are compared with one hub, the set most of whose prefix is
   shared. Edited copies share less with each other than with their original, and it is the original that this
   picks. Linked classes form groups, so a family of thousands of copies costs one comparison a member.
4. *Matrix.* Each group stores the union of its members' shingles as a bitmap. A class that
   shares a prefix shingle with another group is a query to it. The bitmap bounds its overlap with
   every member, and only groups that can still qualify are opened and compared member by member, up to the
   first link. Each list's largest group comes first; what it takes in need not be compared again.
5. The links' connected components are the result.

No candidate is dropped: a pair is skipped only if a bound proves it dissimilar or both
sides are already connected.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibcart.llm.words import shingle_sets
from bibcart.operators.graph import component_roots
from bibcart.session import stored

#: Size of the table of common shingles that every task gets: 12 bytes each, whatever the input.
COMMON_SHINGLES = 500_000
#: Shingles a task holds before it counts or sends them, and prefix rows in one bucket.
HELD_SHINGLES, BUCKET_ROWS = 2_000_000, 600_000
#: Members of a group, and queries to it, that meet in one cell.
CELL_SETS = 1000


def _set_key(members: np.ndarray) -> int:
    """Signed 64-bit hash of a shingle set."""
    with np.errstate(over="ignore"):
        key = np.bitwise_xor.reduce(members * np.uint64(0xD6E8FEB86659FD93)) + members.sum(dtype=np.uint64)
    return int(key.astype(np.int64))


def _texts(batches: Iterator[pa.RecordBatch], column: str = "text") -> Iterator[tuple[pa.RecordBatch, list]]:
    for batch in batches:
        yield batch, batch.column(column).cast(pa.binary()).to_pylist()


def _profiles(width: int):
    """One row per document with its set's key and size, and rows of shingles that are
    common among the documents of this task."""

    def counted(pool: list) -> pa.RecordBatch:
        values, counts = np.unique(np.concatenate(pool or [np.empty(0, np.uint64)]), return_counts=True)
        often = counts >= 2
        n = int(often.sum())
        return pa.RecordBatch.from_arrays(
            [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()),
             pa.array(values[often].astype(np.int64)), pa.array(counts[often].astype(np.int64))],
            ["doc_id", "n_shingles", "set_key", "shingle", "seen"])

    def scan(batches):
        known, pool, held = set(), [], 0
        for batch, texts in _texts(batches):
            sizes, keys = np.zeros(len(texts), np.int64), []
            for i, members in enumerate(shingle_sets(texts, width)):
                sizes[i] = len(members)
                keys.append(_set_key(members) if len(members) else None)
                if len(members) and keys[-1] not in known:
                    known.add(keys[-1])
                    pool.append(members)
                    held += len(members)
                    if held > HELD_SHINGLES:
                        yield counted(pool)
                        known, pool, held = set(), [], 0
            none = pa.nulls(len(texts), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes), pa.array(keys, pa.int64()), none, none],
                                             ["doc_id", "n_shingles", "set_key", "shingle", "seen"])
        yield counted(pool)

    return scan


def _prefix_rows(width: int, percent: int, buckets: int, common):
    """The prefix shingles of every set, packed by bucket: shingle, set key, and set size with a minus sign if not early."""

    def packed(pool: dict) -> Iterator[pa.RecordBatch]:
        sizes = np.array([len(x) for x, _ in pool.values()])
        if not len(sizes):
            return
        found = np.concatenate([x for x, _ in pool.values()])
        keys = np.repeat(np.fromiter(pool, np.int64, len(pool)), sizes)
        n = np.fromiter((n for _, n in pool.values()), np.int32, len(pool))
        early = n - (2 * percent * n.astype(np.int64) + 99 + percent) // (100 + percent) + 1
        place = np.arange(len(found)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        members = np.where(place < np.repeat(early, sizes), np.repeat(n, sizes), -np.repeat(n, sizes)).astype(np.int32)
        bucket = (found % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        found, keys, members, bucket = found[order], keys[order], members[order], bucket[order]
        starts = np.flatnonzero(np.diff(bucket, prepend=-1))
        ends = np.append(starts[1:], len(bucket))
        yield pa.RecordBatch.from_arrays(
            [pa.array(bucket[starts]), *(pa.array([x[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
                                         for x in (found, keys, members))], ["bucket", "shingles", "keys", "sizes"])

    def scan(batches):
        values, ranks = common.value
        pool, held = {}, 0
        for _, texts in _texts(batches):
            for members in shingle_sets(texts, width):
                n = len(members)
                if not n or (key := _set_key(members)) in pool:
                    continue
                at = np.minimum(np.searchsorted(values, members), len(values) - 1)
                often = values[at] == members
                take = n - (percent * n + 99) // 100 + 1
                rare = members[~often][:take]
                if len(rare) < take:
                    frequent = members[often][np.argsort(ranks[at[often]], kind="stable")]
                    rare = np.concatenate((rare, frequent[:take - len(rare)]))
                pool[key] = rare, n
                held += take
                if held > HELD_SHINGLES:
                    yield from packed(pool)
                    pool, held = {}, 0
        yield from packed(pool)

    return scan


def _shared(table: pa.Table) -> pa.Table:
    """Of one bucket, the rows of shingles that two different sets have."""
    found, keys, sizes = (np.frombuffer(b"".join(table.column(name).to_pylist()), kind)
                          for name, kind in (("shingles", np.uint64), ("keys", np.int64), ("sizes", np.int32)))
    order = np.argsort(found)
    found = found[order]
    same = found[1:] == found[:-1]
    often = np.concatenate((same, [False])) | np.concatenate(([False], same))
    found, order = found[often], order[often]
    keys, sizes = keys[order], sizes[order]
    order = np.lexsort((keys, found))
    found, keys, sizes = found[order], keys[order], sizes[order]
    new = np.concatenate(([True], (found[1:] != found[:-1]) | (keys[1:] != keys[:-1])))[:len(found)]
    found, keys, sizes = found[new], keys[new], sizes[new]
    _, at, counts = np.unique(found, return_inverse=True, return_counts=True)
    kept = counts[at] > 1 if len(found) else np.zeros(0, bool)
    return pa.table({"bucket": pa.array(np.full(int(kept.sum()), table.column("bucket")[0].as_py(), np.int32)),
                     "shingle": pa.array(found[kept].astype(np.int64)), "set_key": pa.array(keys[kept]),
                     "n": pa.array(sizes[kept])})


def _runs(table: pa.Table) -> tuple[list[np.ndarray], np.ndarray]:
    """Columns set_key, n, early (and label) sorted by shingle, size and key, and the bounds of each shingle's run."""
    shingle, key, n = (table.column(c).to_numpy() for c in ("shingle", "set_key", "n"))
    order = np.lexsort((key, np.abs(n), shingle))
    bounds = np.append(np.flatnonzero(np.concatenate(([True], np.diff(shingle[order]) != 0)))[:len(order)], len(order))
    rest = [table.column(c).to_numpy()[order] for c in table.column_names if c not in ("bucket", "shingle", "set_key", "n")]
    return [key[order], np.abs(n[order]).astype(np.int64), n[order] > 0, *rest], bounds


def _hub_pairs(percent: int):
    """Pairs of each list's members with its hub."""

    def pairs(table: pa.Table) -> pa.Table:
        (keys, n, _), bounds = _runs(table)
        _, at, rows = np.unique(keys, return_inverse=True, return_counts=True)
        central = rows[at] / n
        lengths = np.diff(bounds)
        run = np.repeat(np.arange(len(lengths)), lengths)
        hub = np.repeat(np.lexsort((keys, -central, run))[bounds[:-1]], lengths)
        fits = (keys != keys[hub]) & (100 * np.minimum(n, n[hub]) >= percent * np.maximum(n, n[hub]))
        found = np.unique(np.stack((keys[fits], keys[hub][fits])), axis=1)
        return pa.table({"a": pa.array(found[0]), "b": pa.array(found[1])})

    return pairs


def _group_queries(percent: int, largest_only: bool):
    """Queries ``a`` (a set) to ``b`` (another group, or only the list's largest) that share a shingle and can agree in size."""

    def one_list(keys: np.ndarray, n: np.ndarray, early: np.ndarray, labels: np.ndarray) -> Iterator[np.ndarray]:
        """Rows are sorted by size. The most frequent group is queried as a whole, so a large family costs no pairs."""
        names, at, counts = np.unique(labels, return_inverse=True, return_counts=True)
        if len(names) < 2:
            return
        if counts.max() > 1:
            main = at == np.argmax(counts)
            others = np.flatnonzero(~main)
            size = n[others]
            smaller, larger = n[main & early], n[main]
            below = np.searchsorted(smaller, size, side="right") > np.searchsorted(smaller, -(-percent * size // 100))
            above = np.searchsorted(larger, 100 * size // percent, side="right") > np.searchsorted(larger, size)
            fits = below | (above & early[others])
            yield np.stack((keys[others][fits], np.full(int(fits.sum()), names[np.argmax(counts)])))
            keys, n, early, labels = keys[others], size, early[others], labels[others]
        if largest_only:
            return
        ends = np.searchsorted(n, 100 * n // percent, side="right")
        for i in np.flatnonzero(early):
            near = slice(i + 1, ends[i])
            other = labels[near]
            if len(other):
                ask = np.where(labels[i] > other, keys[i], keys[near])
                yield np.stack((ask, np.minimum(labels[i], other)))[:, labels[i] != other]

    def queries(table: pa.Table) -> pa.Table:
        columns, bounds = _runs(table)
        found, held = [np.empty((2, 0), np.int64)], 0
        for start, end in zip(bounds[:-1], bounds[1:]):
            for some in one_list(*(column[start:end] for column in columns)):
                found.append(some)
                held += some.shape[1]
                if held > 1_000_000:
                    found = [np.unique(np.concatenate(found, axis=1), axis=1)]
                    held = 0
        found = np.unique(np.concatenate(found, axis=1), axis=1)
        return pa.table({"a": pa.array(found[0]), "b": pa.array(found[1])})

    return queries


def _bitmap(members: np.ndarray) -> np.ndarray:
    """Two to four bits for each shingle of the set, at least 64."""
    bits = max(64, 1 << int(2 * len(members) - 1).bit_length())
    marks = np.zeros(bits, bool)
    marks[(members >> np.uint64(20)) & np.uint64(bits - 1)] = True
    return np.packbits(marks)


def _folded(bitmap: np.ndarray, size: int) -> np.ndarray:
    return np.bitwise_or.reduce(bitmap.reshape(-1, size), axis=0)


def _overlap_bound(n: int, own: bytes, union: bytes) -> int:
    """At most so many of the set's ``n`` shingles are in the union."""
    own, union = np.frombuffer(own, np.uint8), np.frombuffer(union, np.uint8)
    size = min(len(own), len(union))
    own, union = _folded(own, size), _folded(union, size)
    return n - int(np.bitwise_count(own & ~union).sum())


def _marked(width: int):
    """Add the bitmap to each set's text; a text that isn't the set's (a repeated id) goes."""

    def scan(batches):
        for batch, texts in _texts(batches):
            kept, marks = [], []
            for i, (members, key) in enumerate(zip(shingle_sets(texts, width), batch.column("set_key").to_pylist())):
                if len(members) and _set_key(members) == key:
                    kept.append(i)
                    marks.append(_bitmap(members).tobytes())
            yield pa.RecordBatch.from_arrays([*batch.take(pa.array(kept, pa.int64())).columns, pa.array(marks, pa.binary())],
                                             [*batch.schema.names, "bitmap"])

    return scan


def _unions(batches):
    """Union of the bitmaps of each group's sets of about one size."""
    unions: dict[tuple[int, int], np.ndarray] = {}
    for batch in batches:
        for label, bitmap in zip(batch.column("label").to_pylist(), batch.column("bitmap").to_pylist()):
            marks = np.frombuffer(bitmap, np.uint8)
            key = label, len(marks)
            unions[key] = unions[key] | marks if key in unions else marks
    yield pa.RecordBatch.from_arrays([pa.array([k for k, _ in unions], pa.int64()),
                                      pa.array([x.tobytes() for x in unions.values()], pa.binary())], ["label", "bitmap"])


def _can_qualify(percent: int):
    def scan(batches):
        for batch in batches:
            rows = zip(*(batch.column(c).to_pylist() for c in ("n", "own", "bitmap")))
            yield batch.filter(pa.array([100 * _overlap_bound(n, own, union) >= percent * n for n, own, union in rows], pa.bool_())).select(["a", "b"])

    return scan


def _links(width: int, percent: int):
    """Exact comparison; the sets seen last are remembered, since a hub comes many times in a row."""

    def scan(batches):
        recent = {}

        def members(key, text):
            if key not in recent:
                if len(recent) >= 64:
                    recent.pop(next(iter(recent)))
                recent[key], = shingle_sets([text], width)
            return recent[key]

        for batch in batches:
            linked = []
            for a, b, x, y in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "text_a", "text_b"))):
                x, y = members(a, x.encode()), members(b, y.encode())
                both = np.sort(np.concatenate((x, y)))
                shared = int((both[1:] == both[:-1]).sum())
                linked.append(100 * shared >= percent * (len(both) - shared))
            yield batch.filter(pa.array(linked, pa.bool_())).select(["a", "b"])

    return scan


def _opened(width: int, percent: int):
    """Compare queries with the members of their groups that the bitmaps do not exclude, likeliest first, up to the first link."""

    def compare(queries: pa.Table, members: pa.Table) -> pa.Table:
        groups, linked = {}, []
        rows = zip(*(members.column(c).to_pylist() for c in ("b", "part", "slice", "set_key", "n", "bitmap", "text")))
        for b, part, piece, *member in rows:
            groups.setdefault((b, part, piece), {}).setdefault(len(member[2]), []).append(member)
        sets: dict[int, np.ndarray] = {}

        def shingled(key: int, text: str) -> np.ndarray:
            if key not in sets:
                sets[key], = shingle_sets([text.encode()], width)
            return sets[key]

        ready = {}
        for b, part, piece, a, n, own, text in zip(*(queries.column(c).to_pylist() for c in ("b", "part", "slice", "a", "n", "own", "text"))):
            key = b, part, piece
            if key not in ready:
                ready = {key: [(size, np.stack([np.frombuffer(x[2], np.uint8) for x in found]), np.array([x[1] for x in found]), found) for size, found in groups.get(key, {}).items()]}
                sets.clear()
            own, likely = np.frombuffer(own, np.uint8), []
            for size, marks, sizes, found in ready[key]:
                least = min(size, len(own))
                folded = np.bitwise_or.reduce(marks.reshape(len(marks), -1, least), axis=1)
                bound = n - np.bitwise_count(_folded(own, least) & ~folded).sum(axis=1, dtype=np.int64)
                fits = (100 + percent) * np.minimum(bound, sizes) >= percent * (n + sizes)
                likely += [(-int(bound[i]), i, found[i]) for i in np.flatnonzero(fits)]
            for _, _, (other, _, _, other_text) in sorted(likely, key=lambda x: x[:2]):
                both = np.sort(np.concatenate((shingled(a, text), shingled(other, other_text))))
                shared = int((both[1:] == both[:-1]).sum())
                if 100 * shared >= percent * (len(both) - shared):
                    linked.append((a, other))
                    break
        return pa.table({"a": pa.array([a for a, _ in linked], pa.int64()), "b": pa.array([b for _, b in linked], pa.int64())})

    return compare


def _compared(opened: DataFrame, members: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """Links of queries ``a`` into groups ``b``. Large groups and groups with many queries are dealt over several cells."""
    grid = (members.groupBy("b").agg((1 + F.floor(F.count("*") / CELL_SETS)).alias("parts"))
            .join(opened.groupBy("b").agg((1 + F.floor(F.count("*") / CELL_SETS)).alias("slices")), "b"))
    cells = 1 + opened.count() // CELL_SETS
    cell = F.pmod(F.xxhash64("b", "part", "slice"), F.lit(cells)).alias("cell")
    asked = (opened.join(grid, "b").join(sets.select(F.col("set_key").alias("a"), "n", F.col("bitmap").alias("own"), "text"), "a")
             .withColumn("slice", F.pmod(F.xxhash64("a"), "slices")).withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
             .select(cell, "b", "part", "slice", "a", "n", "own", "text"))
    held = (members.join(grid, "b").join(sets, "set_key")
            .withColumn("part", F.pmod(F.xxhash64("set_key"), "parts")).withColumn("slice", F.explode(F.sequence(F.lit(0).cast("long"), F.col("slices") - 1)))
            .select(cell, "b", "part", "slice", "set_key", "n", "bitmap", "text"))
    return (asked.groupBy("cell").cogroup(held.groupBy("cell"))
            .applyInArrow(lambda x, y: _opened(width, percent)(x.sort_by([("b", "ascending"), ("part", "ascending"), ("slice", "ascending")]), y), "a long, b long"))


def _linked(pairs: DataFrame, sets: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` of set keys whose similarity reaches the threshold."""
    marks = sets.select("set_key", "n", "bitmap")
    near = (pairs.join(marks.select(F.col("set_key").alias("a"), "n", F.col("bitmap").alias("own")), "a")
            .join(marks.select(F.col("set_key").alias("b"), "bitmap"), "b")
            .select("a", "b", "n", "own", "bitmap").mapInArrow(_can_qualify(percent), "a long, b long"))
    texts = sets.select("set_key", "text")
    return (near.join(texts.select(F.col("set_key").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("set_key").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(_links(width, percent), "a long, b long"))


def similar_documents(docs: DataFrame, width: int = 5, percent: int = 75) -> DataFrame:
    """Groups of documents linked by ``100 * |intersection| >= percent * |union|`` of their shingle sets.

    Takes ``doc_id, text`` (more columns are ignored). Returns a row for each input row: doc_id,
    n_shingles, component_id (the smallest doc_id reachable by links). A text that is null or has no
    words has an empty set and is linked with nothing; a document without an id gets no component.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = stored(docs.mapInArrow(_profiles(width), "doc_id long, n_shingles long, set_key long, shingle long, seen long"),
                  "shingle-sets")
    profiles = rows.where(F.col("n_shingles").isNotNull())
    classes = (profiles.where(F.col("doc_id").isNotNull() & F.col("set_key").isNotNull())
               .groupBy("set_key").agg(F.min("doc_id").alias("doc_id"), F.max("n_shingles").cast("int").alias("n")))

    often = (rows.where(F.col("seen").isNotNull()).groupBy("shingle").agg(F.sum("seen").alias("seen"))
             .orderBy(F.desc("seen"), "shingle").limit(COMMON_SHINGLES).toArrow())
    values, seen = often.column("shingle").to_numpy().astype(np.uint64), often.column("seen").to_numpy()
    order = np.argsort(values)
    ranks = np.empty(len(values), np.int32)
    ranks[np.lexsort((values, seen))] = np.arange(len(values), dtype=np.int32)
    common = spark.sparkContext.broadcast((values[order], ranks[order]) if len(values) else (np.zeros(1, np.uint64), np.zeros(1, np.int32)))
    total = profiles.agg(F.sum("n_shingles")).first()[0] or 0
    buckets = 1 + total * (100 - percent) // 100 // BUCKET_ROWS

    shared = stored(docs.where(F.col("doc_id").isNotNull())
                    .mapInArrow(_prefix_rows(width, percent, buckets, common), "bucket int, shingles binary, keys binary, sizes binary")
                    .groupBy("bucket").applyInArrow(_shared, "bucket int, shingle long, set_key long, n int"), "shared-shingles")
    sets = stored(docs.join(classes.join(shared.select("set_key").distinct(), "set_key"), "doc_id")
                  .select("set_key", "n", "text").mapInArrow(_marked(width), "set_key long, n int, text string, bitmap binary"), "compared-sets")

    hubs = shared.groupBy("bucket").applyInArrow(_hub_pairs(percent), "a long, b long").distinct()
    links = stored(_linked(hubs, sets, width, percent), "links")
    for largest_only in (True, False):
        labels = stored(component_roots(links.toDF("u", "v")).select(F.col("vertex").alias("set_key"), F.col("root").alias("label")), "groups")

        def labelled(frame: DataFrame, labels: DataFrame = labels) -> DataFrame:
            return frame.join(labels, "set_key", "left").withColumn("label", F.coalesce("label", "set_key"))

        queries = (labelled(shared).select("bucket", "shingle", "set_key", "n", "label")
                   .groupBy("bucket").applyInArrow(_group_queries(percent, largest_only), "a long, b long").distinct())
        unions = (labelled(sets.select("set_key", "bitmap")).select("label", "bitmap")
                  .mapInArrow(_unions, "label long, bitmap binary").repartition("label")
                  .mapInArrow(_unions, "label long, bitmap binary"))
        opened = stored(queries.join(sets.select(F.col("set_key").alias("a"), "n", F.col("bitmap").alias("own")), "a")
                        .join(unions.withColumnRenamed("label", "b"), "b").select("a", "b", "n", "own", "bitmap")
                        .mapInArrow(_can_qualify(percent), "a long, b long").distinct(), "opened-groups")
        members = labelled(sets.select("set_key")).select(F.col("label").alias("b"), "set_key")
        links = links.union(stored(_compared(opened, members, sets, width, percent), "links"))

    roots = component_roots(links.toDF("u", "v")).select(F.col("vertex").alias("set_key"), "root")
    grouped = classes.join(roots, "set_key", "left").withColumn("root", F.coalesce("root", "set_key"))
    least = grouped.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    components = grouped.join(least, "root").select("set_key", "component_id")
    return (profiles.join(components, "set_key", "left")
            .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce("component_id", "doc_id")).alias("component_id")))
