"""Language-model scores from a probabilistic suffix tree over words.

The tree's contexts are the last words before a token, up to ``DEPTH`` of them. A context's next-word distribution
is smoothed with that of its longest proper suffix, down to add-one word frequencies. A context stays in the tree if its
distribution diverges usefully from the suffix's: it must raise the likelihood of the training tokens after it, each
predicted without itself. A text is scored token by token with the longest context that stayed.

The tree grows with the corpus, so nobody gets all of it. Documents are dealt over blocks. Level by level, each block
asks for the sums over the corpus of its own distinct runs of words: first their counts, then the
gains of their contexts. Runs are summed in buckets by hash, one row for each block that has them, so a
frequent word or run costs no more than a rare one. Only contexts that occur twice are followed to the next level.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from bibcart.llm.words import MULTIPLIER, mixed
from bibcart.session import stored

DEPTH = 2
#: Share of the suffix's distribution in a smoothed one.
SUFFIX_SHARE = 0.5
#: Characters of text in one block.
BLOCK_CHARACTERS = 4_000_000
#: The end of a text, as a word that no text has, and its hash.
END, END_HASH = b"\n", np.uint64(0)

ASKED = "level int, bucket int, block int, runs binary, sums binary"
ANSWERED = "level int, bucket int, block int, sums binary, tokens long, kinds long"


class _Words(dict):
    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self)
        return number


class Block:
    """The tokens of a block's texts (words, then one end each) and what the corpus answered about them.

    Level ``k >= 0`` holds the counts of runs of k + 1 words, level ``-k`` the gains of contexts of k words (answered by their signs).
    """

    def __init__(self, texts: list[bytes | None], training: list[bool], answers: dict[int, np.ndarray], tokens: int, kinds: int):
        known, numbers, sizes = _Words({END: 0}), array("i"), []
        for text in texts:
            words = text.lower().split() if text else []
            numbers.extend(map(known.__getitem__, words))
            numbers.append(0)
            sizes.append(len(words) + 1)
        self.sizes = np.array(sizes, np.int64)
        self.starts = np.cumsum(self.sizes) - self.sizes
        hashes = np.fromiter(map(xxh3_64_intdigest, known), np.uint64, len(known)) | np.uint64(1)
        hashes[0] = END_HASH
        self.training = np.repeat(np.array(training, bool), self.sizes)
        self.asks: dict[int, tuple[np.ndarray, np.ndarray]] = {}
        del known
        self._walk(hashes, np.frombuffer(numbers, np.int32), answers, tokens, kinds)

    def _count(self, level: int, runs: np.ndarray, at: np.ndarray, training: np.ndarray) -> None:
        self.asks[level] = runs, np.bincount(at[training], minlength=len(runs)).astype(np.int64)

    def _walk(self, hashes: np.ndarray, numbers: np.ndarray, answers: dict[int, np.ndarray], tokens: int, kinds: int) -> None:
        """Go down the tree as far as the corpus has answered; ``asks`` gets the sums that are missing."""
        words = hashes[numbers]
        runs, at = np.unique(hashes, return_inverse=True)
        at = at.astype(np.int32)[numbers]
        if 0 in answers:
            self.seen = answers[0][at]
            seen = self.seen
            chance = (seen + 1) / (tokens + kinds + 1)
            self.base = np.log10(chance)
            self.logs, unseen_chance = self.base.copy(), chance.copy()
        else:
            self._count(0, runs, at, self.training)
        place = np.arange(len(words))  # tokens whose context of this length is followed
        of_runs, counts = at, answers.get(0)
        keys = words
        for length in range(1, DEPTH + 1):
            # A text's first token follows the end of another; longer contexts do not reach across it.
            before = np.full(len(words), -1, np.int32)
            before[place] = of_runs
            before = np.concatenate((before[-1:], before[:-1]))
            if length > 1:
                before[self.starts] = -1
            place = np.flatnonzero(before >= 0)
            context = before[place]
            if length > 1:
                often = counts[context] >= 2
                place, context = place[often], context[often]
            longer = np.zeros_like(words)
            longer[place] = mixed(keys[place - 1] * MULTIPLIER + words[place])
            contexts, (runs, of_runs) = runs, np.unique(longer[place], return_inverse=True)
            of_runs, keys, training = of_runs.astype(np.int32), longer, self.training[place]
            del before
            if length not in answers:
                self._count(length, runs, of_runs, training)
                return
            times, seen = counts[context], answers[length][of_runs]
            suffix, unseen_suffix = chance[place], unseen_chance[place]
            own = (1 - SUFFIX_SHARE) * seen / np.maximum(times, 1) + SUFFIX_SHARE * suffix
            # The same without the token itself, for tokens that were counted; only gains need it.
            unseen = own if -DEPTH in answers else np.where(training, (1 - SUFFIX_SHARE) * (seen - 1) / np.maximum(times - 1, 1) + SUFFIX_SHARE * unseen_suffix, own)
            often = counts >= 2
            if -length in answers:
                kept = np.zeros(len(contexts), bool)
                kept[often] = answers[-length] > 0
                stays = kept[context]
                self.logs[place[stays]] = np.log10(own[stays])
            else:
                gain = np.log(unseen[training] / unseen_suffix[training])
                self.asks[-length] = contexts[often], np.bincount(context[training], gain, len(contexts))[often].astype(np.float32)
            chance[place], unseen_chance[place] = own, unseen
            counts = answers[length]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)


def _packed(values: np.ndarray) -> bytes:
    """First bytes of all values, then their second bytes and so on: small numbers then compress to little."""
    return np.ascontiguousarray(values).view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def _unpacked(packed: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).reshape(-1)


def _kind(level: int) -> type:
    return np.int64 if level >= 0 else np.float32


def _answers(table: pa.Table | None) -> dict[int, np.ndarray]:
    """The sums of each level in the order of the block's sorted runs."""
    found: dict[int, list[np.ndarray]] = {}
    if table is not None:
        for level, sums in zip(*(table.sort_by("bucket").column(c).to_pylist() for c in ("level", "sums"))):
            found.setdefault(level, []).append(_unpacked(sums, _kind(level)))
    return {level: np.concatenate(sums) for level, sums in found.items()}


def _slices(block: int, asks: dict[int, tuple[np.ndarray, np.ndarray]], buckets: int) -> Iterator[tuple]:
    """Sorted runs, as differences, cut into buckets by their highest bits; a level without runs has one empty slice."""
    for level, (runs, sums) in asks.items():
        bucket = ((runs >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
        starts = np.flatnonzero(np.diff(bucket)) + 1
        for a, b in zip([0, *starts], [*starts, len(runs)]):
            yield level, int(bucket[a]) if b else 0, block, _packed(np.diff(runs[a:b], prepend=np.uint64(0))), _packed(sums[a:b])


def _summed(table: pa.Table) -> pa.Table:
    """Sums over the corpus for every run that a block asked for; the row without a block has the bucket's totals."""
    level, bucket = table.column("level")[0].as_py(), table.column("bucket")[0].as_py()
    runs = [np.cumsum(_unpacked(x, np.uint64), dtype=np.uint64) for x in table.column("runs").to_pylist()]
    sums = np.concatenate([_unpacked(x, _kind(level)) for x in table.column("sums").to_pylist()])
    _, at = np.unique(np.concatenate(runs), return_inverse=True)
    totals = np.bincount(at, sums).astype(_kind(level))
    if level < 0:
        totals = np.sign(totals)  # all that a block needs of a gain
    each = np.split(totals[at], np.cumsum([len(x) for x in runs])[:-1])
    n = len(runs)
    return pa.table({"level": pa.array([level] * (n + 1), pa.int32()), "bucket": pa.array([bucket] * (n + 1), pa.int32()),
                     "block": pa.array([*table.column("block").to_pylist(), None], pa.int32()),
                     "sums": pa.array([*map(_packed, each), None], pa.binary()),
                     "tokens": pa.array([None] * n + [int(totals.sum())], pa.int64()),
                     "kinds": pa.array([None] * n + [int((totals > 0).sum())], pa.int64())})


def score_documents(docs: DataFrame, training: str) -> DataFrame:
    """Score every document with a tree grown from the documents that the SQL condition ``training`` selects.

    Takes ``doc_id, text`` (null: empty). Returns doc_id, held_out, n_tokens (words and one end),
    n_known (tokens that occur in training), train_tokens, base_score (add-one word frequencies) and
    score (the suffix tree), both log10 probabilities of the whole text.
    """
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = 1 + size // BLOCK_CHARACTERS
    buckets = 1 + blocks // 3
    rows = (docs.select("doc_id", "text", F.coalesce(F.expr(training), F.lit(True)).alias("training"))
            .withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)).cast("int")).groupBy("block"))
    tokens = kinds = 0

    def read(table: pa.Table, answered: pa.Table | None) -> Block:
        return Block(table.column("text").cast(pa.binary()).to_pylist(), table.column("training").to_pylist(), _answers(answered), tokens, kinds)

    def ask(table: pa.Table, answered: pa.Table | None = None) -> pa.Table:
        found = list(_slices(table.column("block")[0].as_py(), read(table, answered).asks, buckets))
        kinds_of = (pa.int32(), pa.int32(), pa.int32(), pa.binary(), pa.binary())
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*found), kinds_of)], ["level", "bucket", "block", "runs", "sums"])

    def score(table: pa.Table, answered: pa.Table) -> pa.Table:
        block = read(table, answered)
        return pa.table({
            "doc_id": table.column("doc_id"), "held_out": pa.array([not x for x in table.column("training").to_pylist()]),
            "n_tokens": pa.array(block.sizes), "n_known": pa.array(block.per_text((block.seen > 0).astype(np.int64))),
            "train_tokens": pa.array(np.full(len(block.sizes), tokens)),
            "base_score": pa.array(block.per_text(block.base)), "score": pa.array(block.per_text(block.logs))})

    answers = None
    for _ in range(DEPTH + 1):
        asked = rows.applyInArrow(lambda table: ask(table), ASKED) if answers is None else rows.cogroup(answers.groupBy("block")).applyInArrow(ask, ASKED)
        found = stored(asked.groupBy("level", "bucket").applyInArrow(_summed, ANSWERED), "run-sums")
        if answers is None:
            tokens, kinds = (x or 0 for x in found.where("level = 0").agg(F.sum("tokens"), F.sum("kinds")).first())
        found = found.where("block is not null").select("level", "bucket", "block", "sums")
        answers = found if answers is None else answers.union(found)
    kind = docs.schema["doc_id"].dataType.simpleString()
    return rows.cogroup(answers.groupBy("block")).applyInArrow(
        score, f"doc_id {kind}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double")
