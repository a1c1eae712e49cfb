"""Alignment of two tokenizers' tokens over the same documents.

Each text is tokenised whole by both. As both sets of tokens spell the same bytes, the places where tokens of both end together are found
for many texts at once, from running sums of the tokens' sizes. How often two ids end together in all documents is
counted per block of documents first, so only each block's distinct pairs are shuffled.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bibcart.llm.bpe import byte_letters
from bibcart.llm.rank_queue import PATTERN
from bibcart.session import stored

#: Characters tokenised at a time, and characters whose links are numbered together.
PART_CHARACTERS, BLOCK_CHARACTERS = 1_000_000, 12_000_000
ADDED = {"n_a", "n_b", "groups", "block", "links", "pairs"}


class TokenizerPair:
    """Byte-level tokenizer A (a vocabulary file in JSON) and word-piece tokenizer B (a sentencepiece model)."""

    def __init__(self, path_a: str, path_b: str):
        import sentencepiece
        import tiktoken
        letters = {letter: byte for byte, letter in enumerate(byte_letters())}
        with open(path_a, encoding="utf-8") as file:
            content = json.load(file)
        special = {x["content"] for x in content["added_tokens"]}
        self.bytes_a = {i: bytes(map(letters.__getitem__, token)) for token, i in content["model"]["vocab"].items() if token not in special}
        self.a = tiktoken.Encoding("a", pat_str=PATTERN, mergeable_ranks={token: i for i, token in self.bytes_a.items()}, special_tokens={})
        self.b = sentencepiece.SentencePieceProcessor(model_file=path_b)
        pieces = [self.b.id_to_piece(i) for i in range(self.b.get_piece_size())]
        self.bytes_b = {i: bytes([int(piece[3:-1], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode()
                        for i, piece in enumerate(pieces)}
        self.size_a, self.size_b = self._sizes(self.bytes_a), self._sizes(self.bytes_b)
        #: Each id as text with what follows it: within its group, and at the end of its tokenizer's part.
        self.shown = [f"{i}{mark}" for size, marks in ((self.size_a, ",|"), (self.size_b, ",;")) for i in range(len(size)) for mark in marks]

    @staticmethod
    def _sizes(tokens: dict[int, bytes]) -> np.ndarray:
        size = np.zeros(max(tokens) + 1, np.int64)
        size[[*tokens]] = [*map(len, tokens.values())]
        return size

    def tokens(self, texts: list[str]) -> Iterator[tuple[list[int], list[int]]]:
        """Both tokenizers' ids of each text; none for a text that either of them changes."""
        for text, b in zip(texts, self.b.encode(texts, num_threads=1)):
            whole = f" {text}".encode()
            a = self.a.encode_ordinary(f" {text}") if text else []
            same = text and b"".join(map(self.bytes_a.__getitem__, a)) == whole == b"".join(map(self.bytes_b.__getitem__, b))
            yield (a, b) if same else ([], [])

    def aligned(self, texts: list[str]) -> Iterator[tuple[int, int, str, np.ndarray]]:
        """For each text the numbers of A's and B's tokens, its groups, and the pairs of ids that end together (A's in the upper half)."""
        tokens = [*self.tokens(texts)]
        n_a, n_b = (np.array([0, *map(len, side)]) for side in zip(*tokens))
        a, b = (np.fromiter(chain.from_iterable(side), np.int64) for side in zip(*tokens))
        end_a, end_b = np.cumsum(self.size_a[a]), np.cumsum(self.size_b[b])
        last_a, last_b = np.isin(end_a, end_b, assume_unique=True), np.isin(end_b, end_a, assume_unique=True)
        final_a, final_b = np.flatnonzero(last_a), np.flatnonzero(last_b)  # the last tokens of each group
        links = a[final_a] << 32 | b[final_b]
        codes = np.empty(len(a) + len(b), np.int64)  # places in ``shown``: each group's A ids, then its B ids
        codes[np.arange(len(a)) + np.concatenate(([0], final_b + 1))[np.cumsum(last_a) - last_a]] = 2 * a + last_a
        codes[np.arange(len(b)) + (final_a + 1)[np.cumsum(last_b) - last_b]] = 2 * (len(self.size_a) + b) + last_b
        tokens_to, groups_to = np.cumsum(n_a + n_b).tolist(), np.searchsorted(final_a, np.cumsum(n_a)).tolist()
        for i in range(len(texts)):
            groups = "".join(map(self.shown.__getitem__, codes[tokens_to[i]:tokens_to[i + 1]].tolist()))
            yield int(n_a[i + 1]), int(n_b[i + 1]), groups[:-1], links[groups_to[i]:groups_to[i + 1]]


@lru_cache(maxsize=1)
def tokenizer_pair(path_a: str, path_b: str) -> TokenizerPair:
    return TokenizerPair(path_a, path_b)


def _aligned(path_a: str, path_b: str, keep: int, block_characters: int):
    def scan(batches):
        pair = tokenizer_pair(path_a, path_b)
        partition, block, held, kept, rows = TaskContext.get().partitionId(), 0, 0, [], []

        def packed() -> pa.RecordBatch:
            """The block's documents; the first one carries the block's distinct pairs of linked ids."""
            n_a, n_b, groups, links = zip(*rows)
            distinct, numbers, uses = np.unique(np.concatenate(links), return_inverse=True, return_counts=True)
            parts = np.split(numbers.astype("<i4"), np.cumsum([len(x) for x in links])[:-1])
            pairs = pa.StructArray.from_arrays([pa.array(x) for x in (distinct >> 32, distinct & 0xFFFFFFFF, uses)], ["a", "b", "uses"])
            held_pairs = pa.concat_arrays([pa.ListArray.from_arrays(pa.array([0, len(pairs)], pa.int32()), pairs), pa.nulls(len(rows) - 1, pa.list_(pairs.type))])
            documents = pa.concat_batches(kept)
            return pa.RecordBatch.from_arrays(
                [*documents.columns[:keep], pa.array(n_a, pa.int64()), pa.array(n_b, pa.int64()), pa.array(groups, pa.string()),
                 pa.array([partition << 32 | block] * len(rows)), pa.array([x.tobytes() for x in parts], pa.binary()), held_pairs],
                [*documents.schema.names[:keep], "n_a", "n_b", "groups", "block", "links", "pairs"])

        for batch in batches:
            texts, start = batch.column(keep), 0
            while start < batch.num_rows:
                part, size = [], 0
                while start + len(part) < batch.num_rows and size < min(PART_CHARACTERS, block_characters):
                    part.append(texts[start + len(part)].as_py() or "")
                    size += len(part[-1])
                rows += pair.aligned(part)
                kept.append(batch.slice(start, len(part)).select(range(keep)) if keep else batch.slice(start, len(part)))
                start, held = start + len(part), held + size
                if held >= block_characters:
                    yield packed()
                    block, held, kept, rows = block + 1, 0, [], []
        if rows:
            yield packed()

    return scan


def align_documents(docs: DataFrame, keep: list[str], path_a: str | None = None, path_b: str | None = None) -> DataFrame:
    """The columns ``keep`` of every document with the alignment of its tokens.

    ``n_a`` and ``n_b`` are the numbers of tokens. ``groups`` holds the shortest runs of tokens that span the same bytes in both:
    ``a1,a2|b1;a3|b2`` with ids in order. ``block``, ``links`` and ``pairs`` are for :func:`count_links`. The paths are the vocabulary files, by
    default ``byte_bpe_50k.json`` and ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR; executors must be able to read them. A text counts with a
    blank before it, which B adds by itself. Null and empty texts have no tokens, nor have texts that a tokenizer does not
    give back byte for byte. Special tokens in a text are plain text. Repeated rows stay. One text is held whole in a task.
    ``keep`` may not name the new columns.
    """
    if ADDED & {name.lower() for name in keep}:
        raise ValueError(f"rename these columns before keeping them: {sorted(ADDED)}")
    folder = os.environ.get("TOKENIZER_DIR", "")
    path_a, path_b = path_a or os.path.join(folder, "byte_bpe_50k.json"), path_b or os.path.join(folder, "piece_bpe_32k.model")
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*keep).schema)
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(
        _aligned(path_a, path_b, len(keep), BLOCK_CHARACTERS),
        f"{fields}n_a long, n_b long, groups string, block long, links binary, pairs array<struct<a: long, b: long, uses: long>>")


def _looked_up(documents: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum each document's links over the counts of its block's pairs."""
    count, best = np.zeros(len(counts), np.int64), np.zeros(len(counts), bool)
    place = counts["number"].to_numpy()
    count[place], best[place] = counts["count"].to_numpy(), counts["best"].to_numpy()
    links = [np.frombuffer(x, "<i4") for x in documents["links"].to_pylist()]
    sums = {"n_links": [len(x) for x in links], "n_best": [int(best[x].sum()) for x in links], "count_sum": [int(count[x].sum()) for x in links]}
    documents = documents.drop_columns(["block", "links"])
    for name, values in sums.items():
        documents = documents.append_column(name, pa.array(values, pa.int64()))
    return documents


def count_links(aligned: DataFrame) -> DataFrame:
    """Replace the link columns of aligned documents by sums over how often their pairs of ids are linked in all documents.

    ``n_links`` counts the pairs of tokens that end at the same byte, ``n_best`` those whose A id is among the most frequent partners of
    their B id, and ``count_sum`` adds up the pairs' counts. Store ``aligned`` first, as it is read three times.
    """
    pairs = (aligned.where("pairs is not null").select("block", F.posexplode("pairs").alias("number", "pair"))
             .select("block", "number", "pair.*"))
    counts = (pairs.groupBy("a", "b").agg(F.sum("uses").alias("count"))
              .withColumn("best", F.col("count") == F.max("count").over(Window.partitionBy("b"))))
    counts = pairs.drop("uses").join(counts, ["a", "b"]).select(F.col("block").alias("in_block"), "number", "count", "best")
    documents = aligned.drop("pairs")
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in documents.drop("block", "links").schema)
    return documents.groupBy("block").cogroup(counts.groupBy("in_block")).applyInArrow(
        _looked_up, f"{fields}n_links long, n_best long, count_sum long")


def alignment_digests(docs: DataFrame, path_a: str | None = None, path_b: str | None = None) -> DataFrame:
    """Per document the sizes of its alignment, its link counts and a SHA-256 digest of its groups (empty without tokens)."""
    groups = F.col("groups")
    aligned = align_documents(docs, ["doc_id"], path_a, path_b).withColumns({
        "n_groups": F.when(groups == "", 0).otherwise(F.length(groups) - F.length(F.replace(groups, F.lit(";"))) + 1).cast("long"),
        "groups_sha256": F.when(groups == "", "").otherwise(F.sha2(groups.cast("binary"), 256))}).drop("groups")
    return count_links(stored(aligned, "aligned-documents")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
