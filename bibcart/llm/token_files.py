"""Token counts of the documents in flat token files.

A token file is a bare sequence of fixed-width unsigned token ids; an end-of-document id follows every
document and there is no index. Files are read in blocks of equal size. Each block is searched for separators
in one vector operation, and documents that cross blocks are stitched by running sums
and maxima over the blocks' summaries.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_TOKENS = 4_000_000


def _block_scan(end_id: int, width: int):
    def scan(batches):
        for batch in batches:
            for path, block, first in zip(*(batch.column(c).to_pylist() for c in ("path", "block", "first"))):
                system, name = fs.FileSystem.from_uri(path)
                with system.open_input_file(name) as file:
                    tokens = np.frombuffer(file.read_at(BLOCK_TOKENS * width, first * width), f"<u{width}")
                at = np.flatnonzero(tokens == end_id)
                yield pa.RecordBatch.from_pylist([{
                    "path": path, "block": block, "ends": len(at), "first_end": first + int(at[0]) if len(at) else None,
                    "last_end": first + int(at[-1]) if len(at) else None, "after": first + len(tokens), "inner": (np.diff(at) - 1).tolist()}],
                    schema=pa.schema([("path", pa.string()), *((c, pa.int64()) for c in ("block", "ends", "first_end", "last_end", "after")), ("inner", pa.list_(pa.int64()))]))

    return scan


def count_document_tokens(spark: SparkSession, folder: str, end_id: int, width: int = 2) -> DataFrame:
    """One row per document: path, doc_no (from 0 within its file), n_tokens without the separator, ended.

    ``width`` is the number of bytes of a token. Tokens after a file's last separator are a document that
    has not ended. The folder must be one that all executors can read.
    """
    files = spark.read.format("binaryFile").load(folder).select("path", (F.col("length") / width).cast("long").alias("tokens")).where("tokens > 0")
    blocks = (files.withColumn("block", F.explode(F.sequence(F.lit(0), F.floor((F.col("tokens") - 1) / BLOCK_TOKENS))))
              .select("path", "block", (F.col("block") * BLOCK_TOKENS).alias("first")))
    found = blocks.repartition("path", "block").mapInArrow(
        _block_scan(end_id, width), "path string, block long, ends long, first_end long, last_end long, after long, inner array<long>")
    so_far = Window.partitionBy("path").orderBy("block")
    before = so_far.rowsBetween(Window.unboundedPreceding, -1)
    stitched = (found.withColumn("documents", F.coalesce(F.sum("ends").over(before), F.lit(0)))
                .withColumn("open_from", F.coalesce(F.max("last_end").over(before), F.lit(-1)) + 1)
                .withColumn("final", F.lead("block").over(so_far).isNull()))
    ended = (stitched.where("ends > 0")
             .select("path", "documents", F.posexplode(F.concat(F.array(F.col("first_end") - F.col("open_from")), "inner")).alias("k", "n_tokens"))
             .select("path", (F.col("documents") + F.col("k")).alias("doc_no"), "n_tokens", F.lit(True).alias("ended")))
    rest = F.col("after") - F.greatest(F.coalesce(F.col("last_end") + 1, F.lit(0)), "open_from")
    return ended.unionByName(stitched.where(F.col("final") & (rest > 0)).select(
        "path", (F.col("documents") + F.col("ends")).alias("doc_no"), rest.alias("n_tokens"), F.lit(False).alias("ended")))
