"""Exact top-k inner-product search by the threshold algorithm over sorted per-dimension lists.

Vectors are dealt into shards. In each shard every dimension has a list of the vectors by value. A query
reads its dimensions' lists from the end that helps it, in parallel and ever deeper, and scores what it meets. It stops
when the best score that an unseen vector could have, the sum over the lists at the depth
reached, is below its k-th result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibcart.operators.common import top_k_per_group
from bibcart.session import stored

#: Vectors searched in one task, and queries that one task answers.
SHARD_VECTORS, BLOCK_QUERIES = 16384, 65536


def _matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Ids in ascending order and their vectors, shorter ones padded with zeros."""
    order = np.argsort(table["vec_id"].to_numpy())
    values = table["vector"].combine_chunks()
    sizes = np.diff(values.offsets.to_numpy())
    matrix = np.zeros((len(order), int(sizes.max(initial=0))), np.int64)
    matrix[np.arange(matrix.shape[1]) < sizes[:, None]] = values.flatten().to_numpy()
    return table["vec_id"].to_numpy()[order], matrix[order]


class SortedLists:
    """A shard's vectors (n, d) and each dimension's row numbers by value."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids = ids
        exact = float(np.abs(vectors).max(initial=0)) ** 2 * max(1, vectors.shape[1]) < 2 ** 52
        self.vectors = vectors.astype(np.float64) if exact else vectors  # whole numbers either way
        self.order = np.argsort(self.vectors, axis=0, kind="stable").astype(np.int32)

    def search(self, query: np.ndarray, k: int, own: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the k best rows but ``own``, ties to the smaller id."""
        n, query = len(self.ids), query.astype(self.vectors.dtype)
        used = np.flatnonzero(query)
        lists = np.where(query[used] > 0, self.order[::-1, used], self.order[:, used]) if len(used) else np.empty((n, 0), np.int32)
        unseen = self.ids != own
        ids, scores = np.empty(0, np.int64), np.empty(0, self.vectors.dtype)
        start, depth = 0, min(n, 64)
        while start < n:
            new = np.zeros(n, bool)
            new[lists[start:depth].ravel()] = True
            new = np.flatnonzero((new | (not len(used))) & unseen)
            unseen[new] = False
            ids, scores = np.concatenate((ids, self.ids[new])), np.concatenate((scores, self.vectors[new] @ query))
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            bound = (self.vectors[lists[depth - 1], used] * query[used]).sum()
            if len(ids) == k and bound < scores[-1]:
                break
            start, depth = depth, min(n, depth * 4)
        return ids, scores.astype(np.int64)


def _searched(k: int):
    def search(asked: pa.Table, shard: pa.Table) -> pa.Table:
        (query_ids, queries), (ids, vectors) = (_matrix(x) for x in (asked, shard))
        width = max(vectors.shape[1], queries.shape[1])
        vectors, queries = (np.pad(x, ((0, 0), (0, width - x.shape[1]))) for x in (vectors, queries))
        lists = SortedLists(ids, vectors)
        found = [lists.search(query, k, own) for query, own in zip(queries, query_ids)]
        none = [np.empty(0, np.int64)]
        return pa.table({"query_id": np.repeat(query_ids, [len(x) for x, _ in found]), "vec_id": np.concatenate([x for x, _ in found] or none),
                         "score": np.concatenate([s for _, s in found] or none)})

    return search


def nearest_vectors(vectors: DataFrame, queries: str, k: int = 5) -> DataFrame:
    """The ``k`` highest integer inner products of each query with all other vectors.

    Takes ``vec_id, embedding``; the SQL condition ``queries`` selects the queries. Components count as floor(256 * x). Vectors that
    are null, empty or hold null or non-finite components take no part; of rows that repeat an id, the
    smallest vector counts. Missing components of shorter vectors are 0. Returns query_id, rank, vec_id, score.
    """
    plain = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    whole = stored(vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
                   .select(F.col("vec_id").cast("long").alias("vec_id"), plain.alias("vector"))
                   .groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    asked = whole.where(queries)
    n_shards, n_blocks = 1 + whole.count() // SHARD_VECTORS, 1 + asked.count() // BLOCK_QUERIES
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    # grouped together rather than joined, as a join may gather the vectors in the driver to broadcast them
    asked, shards = (rows.select("vec_id", "vector", shard.alias("shard"), "block").repartition(n_shards * n_blocks, "shard", "block").groupBy("shard", "block")
                     for rows, shard in ((asked.withColumn("block", deal(n_blocks)), each(n_shards)), (whole.withColumn("block", each(n_blocks)), deal(n_shards))))
    found = asked.cogroup(shards).applyInArrow(_searched(k), "query_id long, vec_id long, score long")
    return top_k_per_group(found, ["query_id"], k, [F.desc("score"), "vec_id"]).select("query_id", "rank", "vec_id", "score")
