"""Byte-pair encoding and decoding of documents with a public word-end vocabulary.

The distinct words of many documents are merged together: an index maps every mergeable pair to all
its positions in those words. Active merge ranks are applied in ascending order, each to all
its positions in one numpy step, and only the pairs beside a merged position are entered anew. Each
merge makes a token of its own, so a new pair always has a later rank and
every word gets the merges it would get alone.
"""

from __future__ import annotations

import heapq
import json
import os
import re
from collections import defaultdict
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex
from tokenizers.normalizers import NFC, Lowercase, Sequence
from tokenizers.pre_tokenizers import Split

from bibcart.llm.columns import free_name

#: Unicode white space, which separates words and is dropped.
SPACE = r"\t-\r \x85\xa0  -     　"
CHUNK = re.compile(f"[^{SPACE}]+")
#: The vocabulary's split pattern; {L} and {N} stand for the ranges of letters and numbers.
WORD = "'s|'t|'re|'ve|'m|'ll|'d|[{L}]+|[{N}]|[^" + SPACE + "{L}{N}]+"
#: What the vocabulary does to characters beyond ASCII before it splits.
NORMAL_FORM = Sequence([NFC(), Lowercase()])
#: Characters of text that share one index, and distinct words remembered for the next ones.
BLOCK_CHARACTERS, REMEMBERED_WORDS = 12_000_000, 700_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte: itself if it prints, else one from U+0100 on."""
    shown = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in shown else next(spare)) for b in range(256)]


def _members(kind: str) -> str:
    """Ranges of the characters that the tokenizers library takes for letters (``L``) or numbers (``N``).

    Its Unicode tables are not Python's. Unicode has letters and numbers in its first four planes only.
    """
    known = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x40000)]))
    runs = Split(Regex(rf"\p{{{kind}}}+"), "removed", invert=True).pre_tokenize_str(known)
    points = np.array([ord(c) for run, _ in runs for c in run])
    first = np.flatnonzero(np.diff(points, prepend=-2) != 1)
    return "".join(f"{chr(a)}-{chr(b)}" for a, b in zip(points[first].tolist(), points[[*(first[1:] - 1), -1]].tolist()))


@lru_cache(maxsize=1)
def word_pattern() -> re.Pattern:
    return re.compile(WORD.replace("{L}", _members("L")).replace("{N}", _members("N")))


class PairIndexEncoder:
    """Encodes words, chunks between white space and whole texts with the vocabulary file at ``path``."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            content = json.load(file)
        model = content["model"]
        ids = dict(model["vocab"])
        self.special = {x["content"]: x["id"] for x in content["added_tokens"]}
        self.special_pattern = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None
        self.tokens = [""] * (1 + max([*ids.values(), *self.special.values()]))
        for token, i in [*ids.items(), *self.special.items()]:
            self.tokens[i] = token
        end = model["end_of_word_suffix"]
        letters = byte_letters()
        self.inner = np.array([ids[x] for x in letters], np.int64)
        self.final = np.array([ids[x + end] for x in letters], np.int64)
        pairs = [tuple(x) if isinstance(x, list) else tuple(x.split(" ")) for x in model["merges"]]
        self.left, self.right, self.made = (np.array([ids[x] for x in part], np.int64) for part in (
            [a for a, _ in pairs], [b for _, b in pairs], [a + b for a, b in pairs]))
        born = np.full(len(self.tokens), -1)
        born[self.made] = np.arange(len(pairs))
        if len(np.unique(self.made)) < len(pairs) or (np.maximum(born[self.left], born[self.right]) >= np.arange(len(pairs))).any():
            raise ValueError("every merge must make a new token from earlier ones")
        keys = self.left * len(self.tokens) + self.right
        self.order = np.argsort(keys)
        self.keys = keys[self.order]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Merge rank of each pair of tokens, -1 for none."""
        keys = left * len(self.tokens) + right
        at = np.minimum(np.searchsorted(self.keys, keys), len(self.keys) - 1)
        return np.where(self.keys[at] == keys, self.order[at], -1)

    def encode_words(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all (non-empty) words in one array, and the number of ids of each word."""
        sizes = np.array([len(x) for x in words], np.int64)
        if not len(sizes):
            return np.empty(0, np.int64), sizes
        letters = np.frombuffer(b"".join(words), np.uint8)
        ends = np.cumsum(sizes) - 1
        token = self.inner[letters]
        token[ends] = self.final[letters[ends]]
        after = np.arange(1, len(token) + 1)
        before = after - 2
        after[ends] = -1
        before[ends - sizes + 1] = -1

        places: defaultdict[int, list[np.ndarray]] = defaultdict(list)
        active: list[int] = []

        def enter(first: np.ndarray, second: np.ndarray) -> None:
            ranks = self._ranks(token[first], token[second])
            known = ranks >= 0
            ranks, first = ranks[known], first[known]
            order = np.argsort(ranks, kind="stable")
            ranks, first = ranks[order], first[order]
            starts = np.flatnonzero(np.diff(ranks, prepend=-1)).tolist()
            for rank, a, b in zip(ranks[starts].tolist(), starts, [*starts[1:], len(ranks)]):
                if rank not in places:
                    heapq.heappush(active, rank)
                places[rank].append(first[a:b])

        first = np.flatnonzero(after >= 0)
        enter(first, first + 1)
        while active:
            rank = heapq.heappop(active)
            lists = places.pop(rank)
            at = lists[0] if len(lists) == 1 else np.concatenate(lists)
            a, b = self.left[rank], self.right[rank]
            at = at[(token[at] == a) & (after[at] >= 0)]
            at = at[token[after[at]] == b]
            if a == b and len(at) > 1:  # of overlapping pairs, every second one from the left
                at = np.sort(at)
                number = np.arange(len(at))
                begins = np.concatenate(([True], after[at[:-1]] != at[1:]))
                at = at[(number - np.maximum.accumulate(np.where(begins, number, 0))) % 2 == 0]
            if not len(at):
                continue
            gone = after[at]
            beyond = after[gone]
            token[at] = self.made[rank]
            token[gone] = -1
            after[at] = beyond
            inside = beyond >= 0
            before[beyond[inside]] = at[inside]
            prior = before[at]
            has = prior >= 0
            apart = inside & (token[beyond] != self.made[rank])  # else the next position enters the pair
            enter(np.concatenate((prior[has], at[apart])), np.concatenate((at[has], beyond[apart])))
        kept = token >= 0
        return token[kept], np.add.reduceat(kept, ends - sizes + 1, dtype=np.int64)

    def encode_chunks(self, chunks: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The same for stretches without white space, which may hold several words or be a special token."""
        words: dict[str, int] = {}
        split = word_pattern().findall
        parts, counts = [], np.zeros(len(chunks), np.int64)
        for i, chunk in enumerate(chunks):
            if chunk in self.special:
                parts.append(-self.special[chunk] - 1)
                counts[i] = 1
                continue
            found = split(chunk.lower() if chunk.isascii() else NORMAL_FORM.normalize_str(chunk))
            parts += [words.setdefault(word, len(words)) for word in found]
            counts[i] = len(found)
        ids, sizes = self.encode_words([word.encode() for word in words])
        parts = np.array(parts, np.int64)
        special = parts < 0
        ids = np.concatenate((ids, -parts[special] - 1))
        starts = np.concatenate((np.cumsum(sizes) - sizes, len(ids) - special.sum() + np.arange(special.sum())))
        sizes = np.concatenate((sizes, np.ones(int(special.sum()), np.int64)))
        parts[special] = len(words) + np.arange(special.sum())
        return gathered(ids, starts[parts], sizes[parts]), _sums(sizes[parts], counts)

    def chunks(self, text: str) -> list[str]:
        """Special tokens and stretches without white space, in order."""
        if self.special_pattern and "<|" in text:
            return [x for part in self.special_pattern.split(text) for x in ([part] if part in self.special else CHUNK.findall(part))]
        return CHUNK.findall(text)

    def decode(self, ids: list[int]) -> str:
        """The tokens' texts joined by blanks, as this vocabulary (which names no decoder) is decoded."""
        return " ".join(map(self.tokens.__getitem__, ids))


def _sums(values: np.ndarray, counts: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(values)))
    ends = np.cumsum(counts)
    return total[ends] - total[ends - counts]


def gathered(values: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The slices ``values[start:start + size]`` one after the other."""
    total = np.cumsum(sizes)
    return values[np.repeat(starts - total + sizes, sizes) + np.arange(total[-1] if len(total) else 0)]


@lru_cache(maxsize=2)
def encoder(path: str) -> PairIndexEncoder:
    return PairIndexEncoder(path)


class _Chunks(dict):
    """Numbers chunks in the order in which they come."""

    def __missing__(self, chunk: str) -> int:
        self[chunk] = number = len(self)
        return number


def _encoded(path: str, keep: list[str]):
    def scan(batches):
        words = encoder(path)
        known = _Chunks()
        ids, starts, sizes, shown = np.empty(0, np.int32), np.empty(0, np.int64), np.empty(0, np.int64), []
        for batch in batches:
            texts = batch.column("text")
            start = 0
            while start < batch.num_rows:
                if len(known) > REMEMBERED_WORDS:
                    known, ids, starts, sizes, shown = _Chunks(), ids[:0], starts[:0], sizes[:0], []
                held, rows, end = 0, [], start
                while end < batch.num_rows and held < BLOCK_CHARACTERS:
                    text = texts[end].as_py() or ""
                    rows.append(np.fromiter(map(known.__getitem__, words.chunks(text)), np.int32))
                    held += len(text)
                    end += 1
                new = list(known)[len(shown):] if len(known) > len(shown) else []
                more, counts = words.encode_chunks(new)
                starts = np.concatenate((starts, len(ids) + np.cumsum(counts) - counts))
                ids, sizes = np.concatenate((ids, more.astype(np.int32))), np.concatenate((sizes, counts))
                bounds = np.concatenate(([0], np.cumsum(counts))).tolist()
                more = more.tolist()
                shown += [words.decode(more[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]
                for low in range(0, len(rows), 1000):
                    part = rows[low:low + 1000]
                    all_rows = np.concatenate(part)
                    ends = np.cumsum(_sums(sizes[all_rows], np.array([len(x) for x in part])))
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(c).slice(start + low, len(part)) for c in keep),
                         pa.ListArray.from_arrays(pa.array(np.concatenate(([0], ends)), pa.int32()), pa.array(gathered(ids, starts[all_rows], sizes[all_rows]))),
                         pa.array([" ".join(map(shown.__getitem__, x.tolist())) for x in part], pa.string())],
                        [*keep, free_name("ids", keep), free_name("decoded", keep)])
                start = end

    return scan


def encode_documents(docs: DataFrame, keep: list[str], path: str | None = None) -> DataFrame:
    """Add ``ids array<int>`` and their decoding ``decoded`` to the columns ``keep`` of every document.

    ``path`` is the vocabulary file, by default ``word_bpe_49k.json`` in the folder TOKENIZER_DIR; executors must be able to read
    it. A null or blank text has no ids and decodes to the empty string. If ``keep`` has a column ``ids`` or ``decoded``, the
    new one gets an underscore behind its name.
    """
    path = path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select(*keep, *([] if "text" in keep else ["text"])).mapInArrow(
        _encoded(path, keep), f"{fields}, {free_name('ids', keep)} array<int>, {free_name('decoded', keep)} string")


def encoding_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Per document the number of tokens and SHA-256 digests of its ids and of its decoded text."""
    return encode_documents(docs, ["doc_id"], path).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"))
