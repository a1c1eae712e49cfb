"""Toxicity scores from a factorization machine over hashed terms.

A document's terms are its distinct words and their first letters, so inflected forms of an insult
share a term. The machine adds a weight for each term and the product of two terms' factor vectors for each
pair, so that it learns combinations (an insult next to the mention of a group) that additive weights miss.
It is trained with numpy on a bounded sample of labelled documents; every document is scored whole.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import or_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from bibcart.llm.columns import free_name
from bibcart.llm.training import fitted_in_task
from bibcart.session import stored

#: Labelled documents of either label in the training sample, and sample documents that a term must occur in.
SAMPLE_DOCUMENTS, LEAST_DOCUMENTS = 6000, 4
FACTORS = 4
#: Characters of a word's stems: short ones gather more forms, long ones fewer unrelated words.
STEMS = (4, 6)
#: Steps of each half of the training, over 200 documents each.
STEPS = 300
#: Standard deviations by which a pair of terms must exceed what the model explains; about one in 10^9 does so by chance.
LEAST_EXCESS = 6
#: Terms whose pairs with as many others are tested at once.
PAIRED_TERMS = 250
#: What each step takes off the size of every term's summed slope, so that terms that tell nothing stay at 0. It counts
#: times the variance of the label, as slopes do, so that rare toxic documents keep their terms.
SHRINK = 1.6


@dataclass
class FactorizationMachine:
    """Sorted term hashes with their weights (terms,) and factors (terms, FACTORS)."""

    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray
    bias: float


def _word_terms(word: bytes) -> set[int]:
    """Hashes of a word and of its first letters."""
    letters = word.decode(errors="replace")
    return {xxh3_64_intdigest(word), *(xxh3_64_intdigest(letters[:size].encode(), 1) for size in STEMS)}


def hashed_terms(text: bytes | None) -> np.ndarray:
    """Distinct hashes of a text's words and of their first letters."""
    words = set(text.lower().split()) if text else set()
    return np.array(sorted(set().union(*map(_word_terms, words))), np.uint64)


def _scores(weights, factors, bias, at, starts):
    """Raw scores of documents whose term rows ``at`` begin at ``starts``, and the sums of their factors."""
    owned = factors[at]
    sums = np.add.reduceat(owned, starts, axis=0)
    pairs = (sums * sums - np.add.reduceat(owned * owned, starts, axis=0)).sum(axis=1) / 2
    return bias + np.add.reduceat(weights[at], starts) + pairs, sums


def _unexplained_pairs(rows: list[np.ndarray], errors: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of terms whose documents are toxic more often than the model says, whatever either term tells alone.

    ``errors`` are label minus probability. An excess of z deviations needs z * z toxic documents, so rarer terms are left out at once.
    """
    toxic = np.zeros(n, np.int32)
    for row, error in zip(rows, errors):
        if error > 0:
            toxic[row[:-1]] += 1
    often = np.flatnonzero(toxic >= LEAST_EXCESS ** 2)
    at = np.full(n, -1)
    at[often] = np.arange(len(often))
    has = np.zeros((len(often), len(rows) // 8 + 1), np.uint8)  # a bit for each document
    for i, row in enumerate(rows):
        inner = at[row]
        has[inner[inner >= 0], i // 8] |= 128 >> i % 8
    errors, found = errors.astype(np.float32), []
    blocks = range(0, len(often), PAIRED_TERMS)
    for i in blocks:
        left = np.unpackbits(has[i:i + PAIRED_TERMS], axis=1, count=len(rows)).astype(np.float32)
        signed, squared = left * errors, left * errors ** 2
        for j in blocks[i // PAIRED_TERMS:]:
            right = np.unpackbits(has[j:j + PAIRED_TERMS], axis=1, count=len(rows)).astype(np.float32).T
            excess = signed @ right
            a, b = np.nonzero(excess > LEAST_EXCESS * np.sqrt(squared @ right) + 1e-3)
            found.append(np.stack([a + i, b + j])[:, a + i < b + j])
    pairs = np.concatenate([np.empty((2, 0), int), *found], axis=1)
    return often[pairs[0]], often[pairs[1]]


def _known_rows(terms: np.ndarray, document: np.ndarray) -> np.ndarray:
    """Places of a document's terms among the known ones, then the row that stands for no known term."""
    at = np.searchsorted(terms, document)
    found = at[terms[np.minimum(at, len(terms) - 1)] == document] if len(terms) else at[:0]
    return np.append(found, len(terms)).astype(np.int32)


def train(documents: list[np.ndarray], labels: np.ndarray, share: float, seed: int = 1) -> FactorizationMachine:
    """Fit to documents given as term hashes. ``share`` is the share of label 1 outside the sample."""
    terms, counts = np.unique(np.concatenate([*documents, np.empty(0, np.uint64)]), return_counts=True)
    terms = terms[counts >= LEAST_DOCUMENTS]
    return _fitted(terms, [_known_rows(terms, document) for document in documents], labels, share, seed)


def _fitted(terms: np.ndarray, rows: list[np.ndarray], labels: np.ndarray, share: float, seed: int = 1) -> FactorizationMachine:
    """Fit to documents given as rows of known terms.

    The first half of the steps finds the terms that tell something; only they get factors in the second half, so
    that thousands of ordinary words add no noise to long documents. Terms that tell something only as a pair have no
    weight by then: they are found among the errors that remain, and the second half is repeated with them.
    """
    rng = np.random.default_rng(seed)
    n = len(terms) + 1  # the last row stands for no known term and stays 0
    weights, factors = np.zeros(n), np.zeros((n, FACTORS))
    if not len(labels) or not 0 < labels.mean() < 1:
        return FactorizationMachine(terms, weights, factors, 6.0 if len(labels) and labels[0] else -6.0)
    sample, variance = labels.mean(), share * (1 - share)
    importance = np.where(labels == 1, share / sample, (1 - share) / (1 - sample))
    bias = np.log(share / (1 - share))

    def parts():
        """Documents of each step: their numbers, term rows, and where these begin."""
        step = 0
        while step < STEPS:
            for part in np.array_split(rng.permutation(len(rows)), max(1, len(rows) // 200)):
                step += 1
                sizes = np.array([len(rows[i]) for i in part])
                yield step, part, np.concatenate([rows[i] for i in part]), np.cumsum(sizes) - sizes, sizes

    def errors(part, at, starts):
        raw, sums = _scores(weights, factors, bias, at, starts)
        return (1 / (1 + np.exp(-np.clip(raw, -30, 30))) - labels[part]) * importance[part], sums

    def paired():
        """Terms of the pairs that the model does not explain yet."""
        error = np.empty(len(rows))
        for part in np.array_split(np.arange(len(rows)), len(rows) // 200 + 1):
            sizes = np.array([len(rows[i]) for i in part])
            error[part], _ = errors(part, np.concatenate([rows[i] for i in part]), np.cumsum(sizes) - sizes)
        chosen = np.zeros(n, bool)
        chosen[np.concatenate(_unexplained_pairs(rows, -error, n))] = True
        return chosen

    steps, total = np.full(n, 1e-2), np.zeros(n)
    for step, part, at, starts, sizes in parts():
        error, _ = errors(part, at, starts)
        bias -= 0.3 * error.mean() / variance
        slope = np.bincount(at, np.repeat(error, sizes), n)
        steps += slope * slope
        total += slope  # the sum of all slopes counts, so that the noise of single steps brings no term in
        weights = -np.sign(total) * np.maximum(np.abs(total) - step * SHRINK * variance, 0) * 0.3 / np.sqrt(steps)
        weights[-1] = 0

    useful = np.zeros(n, bool)
    for added in (lambda: weights != 0, paired):
        added = added() & ~useful
        if not added.any():
            continue
        useful |= added
        factors[added] = rng.standard_normal((int(added.sum()), FACTORS)) * 0.1
        steps, steps_f = np.ones(n), np.full((n, FACTORS), 1e-2)
        for _, part, at, starts, sizes in parts():
            error, sums = errors(part, at, starts)
            bias -= 0.3 * error.mean() / variance
            each = np.repeat(error, sizes)
            slope = np.bincount(at, each, n) * useful
            steps += slope * slope
            weights -= 0.3 / np.sqrt(steps) * slope
            inner = useful[at]
            mutual = (each[:, None] * (np.repeat(sums, sizes, axis=0) - factors[at]))[inner]
            slope = np.stack([np.bincount(at[inner], mutual[:, f], n) for f in range(FACTORS)], axis=1) + 0.01 * factors
            steps_f += slope * slope
            factors -= 0.03 / np.sqrt(steps_f) * slope
    return FactorizationMachine(terms, weights, factors, float(bias))


class _TermRows(dict):
    """The model rows of a word and its stems, remembered for up to ``keep`` words."""

    def __init__(self, machine: FactorizationMachine, keep: int = 600_000):
        super().__init__()
        useful = (machine.weights[:-1] != 0) | (machine.factors[:-1] != 0).any(axis=1)
        self.rows = dict(zip(machine.terms[useful].tolist(), np.flatnonzero(useful).tolist()))
        self.keep = keep

    def __missing__(self, word: bytes) -> tuple[int, ...]:
        found = tuple(self.rows[term] for term in _word_terms(word) if term in self.rows)
        if len(self) >= self.keep:
            self.clear()
        self[word] = found
        return found


def probabilities(machine: FactorizationMachine, texts: list[bytes | None], rows: _TermRows | None = None) -> np.ndarray:
    """Probability of label 1 for each text."""
    rows = _TermRows(machine) if rows is None else rows
    none = len(machine.weights) - 1
    found = [list({row for word in set((text or b"").lower().split()) for row in rows[word]}) + [none] for text in texts]
    if not found:
        return np.empty(0)
    sizes = np.array([len(x) for x in found])
    raw, _ = _scores(machine.weights, machine.factors, machine.bias, np.concatenate(found), np.cumsum(sizes) - sizes)
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def train_on_labels(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Train on ``doc_id, text`` joined with ``doc_id, toxic`` (0 or 1); the sample of each label follows a hash of the id.

    Sample texts count whole. Spark counts their terms; one task gets the terms that ``LEAST_DOCUMENTS`` of them share and, for each text,
    the places of its own among these, and trains. Without labels of both kinds every text gets the score of the only one, or of 0.
    """
    def terms(batches):
        for batch in batches:
            for toxic, text in zip(batch.column("toxic"), batch.column("text").cast(pa.binary())):
                found = hashed_terms(text.as_py()).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array([toxic.as_py()], pa.int32()), pa.ListArray.from_arrays([0, len(found)], pa.array(found))], ["toxic", "terms"])

    def rows(batches):
        for batch in batches:
            found = [_known_rows(shared.value, x.values.to_numpy().view(np.uint64)).tobytes() for x in batch.column("terms")]
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), batch.column("size"), batch.column("first"), pa.array(found, pa.binary())], ["toxic", "size", "first", "rows"])

    known = labels.where(F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    counts = {row["toxic"]: row["count"] for row in known.groupBy("toxic").count().collect()}
    share = counts.get(1, 0) / max(1, sum(counts.values()))
    # Few more documents than needed are ranked, so that a label's rows never meet in one task.
    order = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    likely = [(F.col("toxic") == label) & (order < 1_000_000 * (1.2 * SAMPLE_DOCUMENTS + 100) / n) for label, n in counts.items()]
    known = known.where(reduce(or_, likely, F.lit(False)))
    place = F.row_number().over(Window.partitionBy("toxic").orderBy(order, "doc_id"))
    picked = known.withColumn("place", place).where(F.col("place") <= SAMPLE_DOCUMENTS).select("doc_id", "toxic")
    sample = stored(docs.select("doc_id", "text").join(F.broadcast(picked), "doc_id").select("toxic", "text")
                    .mapInArrow(terms, "toxic int, terms array<long>"), "labelled-terms")
    known_terms = (sample.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
                   .where(F.col("n") >= LEAST_DOCUMENTS).select("term").toArrow())
    known_terms = np.sort(known_terms.column("term").to_numpy().view(np.uint64))
    shared = docs.sparkSession.sparkContext.broadcast(known_terms)
    found = (sample.select("toxic", F.size("terms").alias("size"), F.get("terms", F.lit(0)).alias("first"), "terms")
             .mapInArrow(rows, "toxic int, size int, first long, rows binary"))

    def fit(documents: list[dict]) -> FactorizationMachine:
        # The order of the documents must not depend on which task ends first.
        documents = sorted(documents, key=lambda row: (row["size"], (row["first"] or 0) % 2 ** 64, row["rows"], row["toxic"]))
        return _fitted(shared.value, [np.frombuffer(row["rows"], np.int32) for row in documents],
                       np.array([row["toxic"] for row in documents], np.int32), min(max(share, 1e-4), 1 - 1e-4))

    return fitted_in_task(found, fit)


def score_toxicity(docs: DataFrame, machine: FactorizationMachine, keep: list[str]) -> DataFrame:
    """Add ``score`` (probability that the text is toxic) to the columns ``keep``; a null text counts as empty.

    If ``keep`` has a column ``score``, the new one is called ``score_``.
    """
    score = free_name("score", keep)
    shared = docs.sparkSession.sparkContext.broadcast(machine)

    def scan(batches):
        rows = _TermRows(shared.value)
        for batch in batches:
            scores = probabilities(shared.value, batch.column("text").cast(pa.binary()).to_pylist(), rows)
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(scores, pa.float64())], [*keep, score])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    return docs.select(*keep, *([] if "text" in keep else ["text"])).mapInArrow(scan, f"{fields}, {score} double")
