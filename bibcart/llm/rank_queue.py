"""Byte-level byte-pair encoding and decoding of documents with a public table of merge ranks.

The bytes of many pre-tokens form linked lists. Each pair of neighbours whose bytes together are in the table waits
in the bucket of its merge rank. Three levels of 64-bit maps say which buckets hold anything, so the lowest rank
is found by three find-first-set steps, however long the pre-tokens are. The positions of a bucket are merged in one numpy step. A
merge changes the pairs beside it; their old entries stay in their buckets and are skipped when they come up.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bibcart.llm.bpe import SPACE, gathered

#: The split pattern of the vocabulary.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
#: Stretches that no match of the pattern leaves: a word with the blank before it, or white space.
CHUNK = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]")
#: Characters of text that are encoded together, and distinct stretches remembered for the next ones.
BLOCK_CHARACTERS, REMEMBERED = 12_000_000, 600_000


class RankQueue:
    """Lists of positions by merge rank (below 2^18), taken lowest rank first."""

    def __init__(self):
        self.buckets: dict[int, list[np.ndarray]] = {}
        self.maps = [0] * 4096, [0] * 64, [0]

    def push(self, rank: int, positions: np.ndarray) -> None:
        if rank in self.buckets:
            self.buckets[rank].append(positions)
            return
        self.buckets[rank] = [positions]
        for level in self.maps:
            level[rank >> 6] |= 1 << (rank & 63)
            rank >>= 6

    def pop(self) -> tuple[int, list[np.ndarray]]:
        rank = 0
        for level in reversed(self.maps):
            rank = rank << 6 | (level[rank] & -level[rank]).bit_length() - 1
        at = rank
        for level in self.maps:
            level[at >> 6] ^= 1 << (at & 63)
            if level[at >> 6]:
                break
            at >>= 6
        return rank, self.buckets.pop(rank)


class RankEncoder:
    """Encodes with the rank file at ``path``: a base64 token and its rank on each line."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        if max(ranks.values()) >= 1 << 18 or not all(bytes([b]) in ranks for b in range(256)):
            raise ValueError("ranks must cover all single bytes and stay below 2^18")
        self.tokens = {rank: token for token, rank in ranks.items()}
        self.single = np.array([ranks[bytes([b])] for b in range(256)])
        cuts = [(ranks[token[:k]] << 18 | ranks[token[k:]], rank) for token, rank in ranks.items()
                for k in range(1, len(token)) if token[:k] in ranks and token[k:] in ranks]
        self.pairs, self.made = np.array(sorted(cuts), np.int64).reshape(-1, 2).T.copy()
        self._ascii, self._any = regex.compile(PATTERN), None

    def split(self, chunk: str) -> list[str]:
        """The pattern's matches. Letters and digits beyond ASCII are those of the Unicode tables that the public encoders use."""
        if chunk.isascii():
            return self._ascii.findall(chunk)
        if self._any is None:
            from tokenizers import Regex, pre_tokenizers
            self._any = pre_tokenizers.Split(Regex(PATTERN), "isolated")
        return [part for part, _ in self._any.pre_tokenize_str(chunk)]

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all (non-empty) pre-tokens in one array, and the number of ids of each."""
        sizes = np.array([len(x) for x in words], np.int64)
        if not len(sizes):
            return np.empty(0, np.int64), sizes
        token = self.single[np.frombuffer(b"".join(words), np.uint8)]
        ends = np.cumsum(sizes)
        after = np.arange(1, len(token) + 1)
        before = after - 2
        after[ends - 1] = before[ends - sizes] = -1
        queue = RankQueue()

        def enter(first: np.ndarray, second: np.ndarray, above: int) -> None:
            keys = token[first] << 18 | token[second]
            at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            known = self.pairs[at] == keys
            ranks, first = self.made[at[known]], first[known]
            order = np.argsort(ranks, kind="stable")
            ranks, first = ranks[order], first[order]
            if len(ranks) and ranks[0] <= above:
                raise ValueError("not ranks of merges: a merge makes room for an earlier one")
            starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for rank, a, b in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
                queue.push(rank, first[a:b])

        first = np.flatnonzero(after >= 0)
        enter(first, first + 1, -1)
        while queue.buckets:
            rank, lists = queue.pop()
            at = lists[0] if len(lists) == 1 else np.sort(np.concatenate(lists))
            at = at[(token[at] >= 0) & (after[at] >= 0)]
            keys = token[at] << 18 | token[after[at]]
            found = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
            at = at[(self.pairs[found] == keys) & (self.made[found] == rank)]
            if len(at) > 1:
                chained = after[at[:-1]] == at[1:]
                if chained.any():  # of overlapping pairs, every second one from the left
                    number = np.arange(len(at))
                    begins = np.concatenate(([True], ~chained))
                    at = at[(number - np.maximum.accumulate(np.where(begins, number, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            beyond = after[gone]
            token[at] = rank
            token[gone] = -1
            after[at] = beyond
            inside = beyond >= 0
            before[beyond[inside]] = at[inside]
            prior = before[at]
            has = prior >= 0
            apart = inside & (token[beyond] != rank)  # else the next position enters the pair
            enter(np.concatenate((prior[has], at[apart])), np.concatenate((at[has], beyond[apart])), rank)
        kept = token >= 0
        return token[kept], np.add.reduceat(kept, ends - sizes, dtype=np.int64)

    def encode_chunks(self, chunks: list[str]) -> list[tuple[bytes, bytes]]:
        """For each stretch of text its ids as packed 32-bit integers, and the bytes that these decode to."""
        words: dict[str, int] = {}
        parts = [[words.setdefault(word, len(words)) for word in self.split(chunk)] for chunk in chunks]
        ids, sizes = self.encode_words([word.encode() for word in words])
        numbers = np.array([word for part in parts for word in part], np.int64)
        ids = gathered(ids, (np.cumsum(sizes) - sizes)[numbers], sizes[numbers])
        bounds = np.concatenate(([0], np.cumsum(sizes[numbers])))[np.cumsum([0, *map(len, parts)])].tolist()
        packed, tokens = ids.astype("<u4").tobytes(), [*map(self.tokens.__getitem__, ids.tolist())]
        return [(packed[4 * a:4 * b], b"".join(tokens[a:b])) for a, b in zip(bounds[:-1], bounds[1:])]


@lru_cache(maxsize=2)
def encoder(path: str) -> RankEncoder:
    return RankEncoder(path)


class _Numbers(dict):
    """Numbers stretches of text in the order in which they come."""

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        return number


def _encoded(path: str, keep: int):
    def scan(batches):
        known, packed, shown = _Numbers(), [], []
        for batch in batches:
            texts = batch.column(keep)
            start = 0
            while start < batch.num_rows:
                if len(known) > REMEMBERED:
                    known, packed, shown = _Numbers(), [], []
                rows, held = [], 0
                while start + len(rows) < batch.num_rows and held < BLOCK_CHARACTERS:
                    text = texts[start + len(rows)].as_py() or ""
                    held += len(text)
                    rows.append(np.fromiter(map(known.__getitem__, CHUNK.findall(text)), np.int32))
                new = encoder(path).encode_chunks([*islice(known, len(packed), None)])
                packed += [ids for ids, _ in new]
                shown += [data for _, data in new]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(start, len(rows)) for c in range(keep)),
                     *(pa.array([b"".join(map(part.__getitem__, row.tolist())) for row in rows], pa.binary()) for part in (packed, shown))],
                    [*batch.schema.names[:keep], "ids", "decoded"])
                start += len(rows)

    return scan


def encode_texts(docs: DataFrame, keep: list[str], path: str | None = None) -> DataFrame:
    """The columns ``keep`` of every document with its token ids and the bytes that these decode to.

    ``ids binary`` holds little-endian unsigned 32-bit integers, as flat token files do; ``decoded`` is binary. ``path`` is the
    rank file, by default ``byte_bpe_50k.tiktoken`` in the folder TOKENIZER_DIR; executors must be able to read it. Special
    tokens in a text are plain text. A null or empty text has no ids. Rows are treated one by one, so repeated ones stay. One text is held whole
    in a task. Other columns of ``docs`` play no part; ``keep`` may not name ``ids`` or ``decoded``.
    """
    if {"ids", "decoded"} & {name.lower() for name in keep}:
        raise ValueError("rename the columns ids and decoded before keeping them")
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in docs.select(*keep).schema)
    return docs.select(*keep, F.col("text").alias("_text")).mapInArrow(_encoded(path, len(keep)), f"{fields}ids binary, decoded binary")


def text_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its packed ids and of its decoded bytes."""
    return encode_texts(docs, ["doc_id"], path).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
