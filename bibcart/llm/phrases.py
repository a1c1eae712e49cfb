"""Collocations: phrases whose words meet more often than their parts' frequencies explain.

Phrases are counted by dynamic itemset counting. The texts lie in shards that are scanned in turn, over and over. A phrase
becomes active once both its subphrases (without its last word, without its first) have reached the least count in the scans so far, and
is then counted in every shard once, starting with the next. So one scan counts phrases of several lengths, and it ends when
every active phrase has completed its cycle.

Tasks learn which subphrases have reached the least count, and when, from a table of fixed size that is addressed by hashes. Chance hits in it only
make a phrase active that need not be; counts are always those of the phrases themselves.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from bibcart.llm.words import MULTIPLIER, mixed
from bibcart.operators.common import top_k_per_group
from bibcart.session import discard, stored, work_path

LONGEST, SHARDS = 5, 3
#: Cells of the table of frequent phrases (a byte each), and the mark of a cell that no phrase has taken.
CELLS, NEVER = 1 << 24, 255
#: Bytes of text whose words are numbered together, and rows of one batch of counts.
BLOCK_BYTES, BATCH_ROWS = 12_000_000, 200_000
#: A-Z in lower case, tabs as blanks, and the characters that end a piece as a byte that no text holds.
CLEANED = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\n\v\f\r", b"abcdefghijklmnopqrstuvwxyz \xff\xff\xff\xff\xff\xff\xff\xff\xff\xff")
BREAK = b"\xff"
#: Decimals of 38 digits, as the products may pass 64 bits.
SCORE = "(1000BD * cast(a as decimal(18,0)) * cast(n as decimal(18,0))) div (cast(l as decimal(18,0)) * cast(r as decimal(18,0)))"


class _Block:
    """Texts of one language as numbers of their distinct words; 0 ends a piece."""

    def __init__(self):
        self.numbers = {BREAK: 0}
        self.places: list[np.ndarray] = []
        self.bytes = 0

    def add(self, text: bytes) -> None:
        words = (text.translate(CLEANED) + BREAK).replace(BREAK, b" \xff ").split(b" ")
        numbers = self.numbers
        self.places.append(np.fromiter([numbers.setdefault(word, len(numbers)) for word in words if word], np.int32))
        self.bytes += len(text)


def _blocks(shards: int, size: int):
    def scan(batches):
        from pyspark import TaskContext
        turn = count(TaskContext.get().partitionId())
        blocks: dict[str, _Block] = {}

        def packed() -> pa.RecordBatch:
            langs, held = zip(*blocks.items())
            places = [np.concatenate(block.places) for block in held]
            return pa.RecordBatch.from_arrays(
                [pa.array([next(turn) % shards] * len(held), pa.int32()), pa.array(langs, pa.string()), pa.array([int((x > 0).sum()) for x in places], pa.int64()),
                 pa.array([[word.decode() for word in block.numbers if word != BREAK] for block in held], pa.list_(pa.string())),
                 pa.array([x.astype("<i4").tobytes() for x in places], pa.binary())], ["shard", "lang", "n_words", "words", "places"])

        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                blocks.setdefault(lang.as_py(), _Block()).add(text.as_buffer().to_pybytes())
                if sum(block.bytes for block in blocks.values()) > size:
                    yield packed()
                    blocks.clear()
        if blocks:
            yield packed()

    return scan


def _cells(hashes: np.ndarray, lang: str, length: int, cells: int) -> tuple[np.ndarray, np.ndarray]:
    """The two cells, of ``cells`` (a power of 2), of phrases that have these hashes."""
    seed = np.uint64(xxh3_64_intdigest(f"{length} {lang}"))
    hashes = mixed(hashes ^ seed)
    return (hashes & np.uint64(cells - 1)).astype(np.int64), (hashes >> np.uint64(32) & np.uint64(cells - 1)).astype(np.int64)


def _active_phrases(table, step: int, shards: int):
    """Count, block by block, the phrases that are active in this step and were not in the shard's last scan."""
    def scan(batches):
        reached = np.frombuffer(table.value, np.uint8)
        for batch in batches:
            for lang, words, places in zip(batch["lang"].to_pylist(), batch["words"], batch["places"].to_pylist()):
                words = pa.concat_arrays([pa.array([""]), words.values])
                hashes = np.array([xxh3_64_intdigest(x) for x in words.to_pylist()], np.uint64)
                number = np.frombuffer(places, "<i4").astype(np.int64)
                single = hashes[number]
                since = np.where(number > 0, 0, NEVER).astype(np.uint8)  # step in which the phrase at a place became active
                phrase = single
                for length in range(1, LONGEST + 1):
                    if length > 1:
                        first, second = _cells(phrase, lang, length - 1, len(reached))
                        done = np.maximum(since, np.maximum(reached[first], reached[second]))  # not before the phrase itself is counted
                        if (done == NEVER).all():
                            break
                        since = np.append(np.maximum(done[:-1], done[1:]), np.uint8(NEVER))
                        phrase = phrase * MULTIPLIER + np.append(single[length - 1:], np.zeros(length - 1, np.uint64))
                    at = np.flatnonzero((since <= step) & (since.astype(np.int64) > step - shards))
                    if not len(at):
                        continue
                    keys = number[at]
                    for k in range(1, length):
                        if k > 1:
                            keys = np.unique(keys, return_inverse=True)[1]
                        keys = keys << 32 | number[at + k]
                    _, one, uses = np.unique(keys, return_index=True, return_counts=True)
                    one = at[one]
                    for low in range(0, len(one), BATCH_ROWS):
                        some = one[low:low + BATCH_ROWS]
                        parts = [words.take(pa.array(number[some + k])) for k in range(length)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([lang] * len(some), pa.string()), pa.array(np.full(len(some), length, np.int32)),
                             pc.binary_join_element_wise(*parts, " ") if length > 1 else parts[0],
                             pa.array(uses[low:low + BATCH_ROWS], pa.int64()), pa.array(since[some].astype(np.int32))],
                            ["lang", "length", "phrase", "a", "since"])

    return scan


def _taken_cells(cells: int):
    """The cells of phrases, as bits of 64-bit words."""
    def scan(batches):
        for batch in batches:
            bits: dict[int, int] = {}
            for lang, length, phrase in zip(*(batch[c].to_pylist() for c in ("lang", "length", "phrase"))):
                value = 0
                for word in phrase.split(" "):
                    value = (value * int(MULTIPLIER) + xxh3_64_intdigest(word)) % (1 << 64)
                for (cell,) in _cells(np.array([value], np.uint64), lang, length, cells):
                    bits[int(cell) >> 6] = bits.get(int(cell) >> 6, 0) | 1 << (int(cell) & 63)
            yield pa.RecordBatch.from_arrays([pa.array([*bits], pa.int64()), pa.array(np.array([*bits.values()], np.uint64).view(np.int64))], ["word", "bits"])

    return scan


def count_phrases(docs: DataFrame, least: int, shards: int = SHARDS) -> tuple[DataFrame, DataFrame]:
    """Phrases of one to five words that occur at least ``least`` times in a language, and each language's number of words.

    The first table has ``lang``, ``length``, ``phrase`` (words joined by blanks) and ``a``, its occurrences; the second ``lang`` and ``n``.
    """
    if not 0 < shards <= NEVER // (LONGEST + 1):
        raise ValueError(f"shards must be from 1 to {NEVER // (LONGEST + 1)}")
    spark = docs.sparkSession
    path = work_path(spark, "phrase-shards")
    schema = "lang string, n_words long, words array<string>, places binary, shard int"
    (docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), F.coalesce("text", F.lit("")).alias("text"))
     .mapInArrow(_blocks(shards, BLOCK_BYTES), "shard int, lang string, n_words long, words array<string>, places binary")
     .write.partitionBy("shard").option("compression", "zstd").parquet(path))
    blocks = spark.read.schema(schema).parquet(path)

    reached = np.full(CELLS, NEVER, np.uint8)
    key = ["lang", "length", "phrase"]
    totals, step, latest = None, 0, 0
    while step < latest + shards:
        table = spark.sparkContext.broadcast(reached.tobytes())
        counted = (blocks.where(F.col("shard") == step % shards)
                   .mapInArrow(_active_phrases(table, step, shards), "lang string, length int, phrase string, a long, since int")
                   .withColumn("known", F.lit(False)))
        if totals is not None:
            counted = counted.unionByName(totals.withColumn("known", F.col("a") >= least))
        before = totals
        totals = stored(counted.groupBy(*key).agg(F.sum("a").alias("a"), F.min("since").alias("since"), F.max("known").alias("known"))
                        .where((F.col("a") >= least) | (F.col("since") + shards > step + 1)), "phrase-counts")
        taken = (totals.where((F.col("a") >= least) & ~F.col("known") & (F.col("length") < LONGEST)).select(*key)
                 .mapInArrow(_taken_cells(len(reached)), "word long, bits long").groupBy("word").agg(F.expr("bit_or(bits)").alias("bits")).toArrow())
        totals = totals.drop("known")
        table.destroy()
        if before is not None:
            discard(before)
        step += 1
        if _mark(reached, taken, step):
            latest = step
    return totals.where(F.col("a") >= least).drop("since"), blocks.groupBy("lang").agg(F.sum("n_words").alias("n"))


def _mark(reached: np.ndarray, taken: pa.Table, step: int) -> bool:
    """Enter the step in the free ones of the cells taken; tells whether there were any."""
    bits = np.unpackbits(taken["bits"].to_numpy().astype("<i8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    row, bit = np.nonzero(bits)
    cells = taken["word"].to_numpy()[row] * 64 + bit
    cells = cells[reached[cells] == NEVER]
    reached[cells] = step
    return len(cells) > 0


def find_collocations(docs: DataFrame, least: int = 100, best: int = 2000) -> DataFrame:
    """The ``best`` phrases of two to five words of each language by how far they exceed chance.

    Texts are split into pieces at ``. , ; : ! ?`` and line breaks, and these at blanks and tabs; A-Z count as lower case. A phrase that occurs
    ``a`` >= ``least`` times scores floor(1000 a n / (l r)) at its weakest cut into two parts that occur ``l`` and ``r`` times, where ``n`` is the number of
    words in the language; of equal cuts the first counts. Phrases that always occur inside one longer phrase are left out. Ranks go by
    score and ``a`` descending, then by phrase in byte order.

    A null language counts as ``und`` and a null text as empty; repeated rows count each time. Languages without
    frequent phrases have no rows, nor has an empty table. Other columns of ``docs`` play no part. One text is held whole in a task.
    """
    phrases, sizes = count_phrases(docs, least)
    words = F.split("phrase", " ")
    longer = phrases.where(F.col("length") > 2).select("lang", F.explode(F.array(
        F.array_join(F.slice(words, 1, F.col("length") - 1), " "), F.array_join(F.slice(words, 2, F.col("length") - 1), " "))).alias("phrase"), "a")
    longer = longer.groupBy("lang", "phrase").agg(F.max("a").alias("inside"))
    candidates = (phrases.where(F.col("length") > 1).join(longer, ["lang", "phrase"], "left")
                  .where(F.col("inside").isNull() | (F.col("inside") < F.col("a"))))
    cuts = candidates.select("lang", "phrase", "a", words.alias("words"), F.explode(F.sequence(F.lit(1), F.col("length") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", F.array_join(F.slice("words", F.lit(1), F.col("k")), " ").alias("left"),
        F.array_join(F.slice("words", F.col("k") + 1, F.size("words")), " ").alias("right"))
    for side, frequency in (("left", "l"), ("right", "r")):
        cuts = cuts.join(phrases.select("lang", F.col("phrase").alias(side), F.col("a").alias(frequency)), ["lang", side])
    scored = (cuts.join(sizes, "lang").withColumn("score", F.expr(SCORE))
              .groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
              .select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score"))
    return top_k_per_group(scored, ["lang"], best, [F.desc("score"), F.desc("a"), F.asc("phrase")]).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")
