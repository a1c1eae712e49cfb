"""Language identification by a bidirectional gated recurrent network over bytes.

The network reads a text in both directions and labels every byte with language
probabilities; a document's probability is the mean over its bytes. It is trained with
numpy by backpropagation through time on a bounded sample of labelled documents. Texts are cut into
segments of ``SEGMENT`` bytes that run side by side, so whole texts of any length are read.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from bibcart.llm.columns import free_name

SEGMENT = 64
HIDDEN = 8
#: Documents of each language in the training sample, and characters taken from each.
SAMPLE_DOCUMENTS, SAMPLE_CHARACTERS = 1000, 480
#: Segments that run side by side.
LANES = 2048


@dataclass
class Network:
    """Weights of both directions, features first: inputs (2, 3H, 256), states (2, 3H, H), output (C, 2H + 1)."""

    languages: list[str]
    inputs: np.ndarray
    states: np.ndarray
    output: np.ndarray

    def parameters(self) -> list[np.ndarray]:
        return [self.inputs, self.states, self.output]


def new_network(languages: list[str], hidden: int = HIDDEN, seed: int = 1) -> Network:
    rng = np.random.default_rng(seed)
    draw = lambda *shape: (rng.standard_normal(shape) * 0.3).astype(np.float32)
    return Network(languages, draw(2, 3 * hidden, 256), draw(2, 3 * hidden, hidden), draw(len(languages), 2 * hidden + 1))


def _squash(values: np.ndarray, scratch: np.ndarray) -> None:
    """x / (1 + |x|) in place: a sigmoid between -1 and 1 that costs a third of tanh."""
    np.abs(values, out=scratch)
    scratch += 1
    values /= scratch


def _slope(squashed: np.ndarray) -> np.ndarray:
    return np.square(1 - np.abs(squashed))


def _run(net: Network, segments: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States (2H, L, lanes) of both directions for byte segments (L, lanes).

    The update and reset gates are (1 + squashed) / 2, the candidate is squashed.
    """
    steps, lanes = segments.shape
    hidden = net.states.shape[2]
    out = np.empty((2 * hidden, steps, lanes), np.float32)
    for way in (0, 1):
        table, weights = net.inputs[way], net.states[way]
        state = np.zeros((hidden, lanes), np.float32)
        seen, past = np.empty((3 * hidden, lanes), np.float32), np.empty((3 * hidden, lanes), np.float32)
        scratch = np.empty((2 * hidden, lanes), np.float32)
        for t in range(steps) if way == 0 else range(steps - 1, -1, -1):
            np.take(table, segments[t], axis=1, out=seen, mode="clip")
            np.matmul(weights, state, out=past)
            gates = seen[:2 * hidden]
            gates += past[:2 * hidden]
            _squash(gates, scratch)
            gates *= 0.5
            gates += 0.5
            candidate = seen[2 * hidden:]
            inner = past[2 * hidden:]
            if trace is not None:
                trace.append((way, t, state, gates.copy(), inner.copy()))
            inner *= gates[hidden:]
            candidate += inner
            _squash(candidate, scratch[:hidden])
            if trace is not None:
                trace[-1] += (candidate.copy(),)
            candidate -= state
            candidate *= gates[:hidden]
            state = np.add(state, candidate, out=out[way * hidden:(way + 1) * hidden, t])
    return out


def position_probabilities(net: Network, segments: np.ndarray, states: np.ndarray | None = None) -> np.ndarray:
    """Language probabilities (C, L, lanes) of every byte."""
    states = _run(net, segments) if states is None else states
    flat = states.reshape(len(states), -1)
    scores = net.output[:, :-1] @ flat
    scores += net.output[:, -1:]
    np.exp(scores, out=scores)
    scores /= scores.sum(axis=0)
    return scores.reshape(len(scores), *segments.shape)


def _gradients(net: Network, segments: np.ndarray, labels: np.ndarray) -> tuple[float, list[np.ndarray]]:
    """Mean cross-entropy over all positions and its gradients, by backpropagation through time."""
    hidden, (steps, lanes) = net.states.shape[2], segments.shape
    trace: list = []
    states = _run(net, segments, trace)
    probabilities = position_probabilities(net, segments, states)
    loss = -float(np.log(probabilities[labels, :, np.arange(lanes)] + 1e-9).mean())
    error = probabilities
    error[labels, :, np.arange(lanes)] -= 1
    error = error.reshape(len(error), -1) / (steps * lanes)
    flat = states.reshape(2 * hidden, -1)
    output = np.concatenate((error @ flat.T, error.sum(axis=1, keepdims=True)), axis=1)
    into = (net.output[:, :-1].T @ error).reshape(2 * hidden, steps, lanes)
    inputs, weights = np.zeros_like(net.inputs), np.zeros_like(net.states)
    back = np.zeros((hidden, lanes), np.float32)
    seen_in, seen_past, last = np.empty((3 * hidden, lanes), np.float32), np.empty((3 * hidden, lanes), np.float32), 1
    one_hot = np.zeros((lanes, 256), np.float32)
    for way, t, state, gates, inner, candidate in reversed(trace):
        if way != last:
            back, last = np.zeros((hidden, lanes), np.float32), way
        back = back + into[way * hidden:(way + 1) * hidden, t]
        update, reset = gates[:hidden], gates[hidden:]
        at_candidate = back * update * _slope(candidate)
        seen_in[:hidden] = back * (candidate - state) * _slope(2 * update - 1) / 2
        seen_in[hidden:2 * hidden] = at_candidate * inner * _slope(2 * reset - 1) / 2
        seen_in[2 * hidden:] = at_candidate
        seen_past[:2 * hidden] = seen_in[:2 * hidden]
        seen_past[2 * hidden:] = at_candidate * reset
        one_hot[:] = 0
        one_hot[np.arange(lanes), segments[t]] = 1
        inputs[way] += seen_in @ one_hot
        weights[way] += seen_past @ state.T
        back = back * (1 - update) + net.states[way].T @ seen_past
    return loss, [inputs, weights, output.astype(np.float32)]


def train(texts: list[bytes], labels: list[str], rounds: int = 300, batch: int = 256, seed: int = 1) -> Network:
    """Fit the network to labelled texts with Adam steps over random segments, languages drawn evenly."""
    languages = sorted(set(labels))
    net = new_network(languages, seed=seed)
    rng = np.random.default_rng(seed)
    segments = [(np.frombuffer(text[i:i + SEGMENT].ljust(SEGMENT, b"\0"), np.uint8), languages.index(label))
                for text, label in zip(texts, labels) for i in range(0, len(text), SEGMENT)]
    if len(languages) < 2 or not segments:
        return net
    data, of = np.stack([x for x, _ in segments], axis=1), np.array([y for _, y in segments])
    members = [np.flatnonzero(of == k) for k in range(len(languages)) if (of == k).any()]
    means, squares = ([np.zeros_like(p) for p in net.parameters()] for _ in range(2))
    for k in range(1, rounds + 1):
        drawn = np.concatenate([rng.choice(m, batch // len(members) + 1) for m in members])
        _, gradients = _gradients(net, data[:, drawn], of[drawn])
        rate = 0.03 * (1 - k / (rounds + 1)) ** 0.5
        for p, g, m, s in zip(net.parameters(), gradients, means, squares):
            m += 0.1 * (g - m)
            s += 0.01 * (g * g - s)
            p -= rate * (m / (1 - 0.9 ** k)) / (np.sqrt(s / (1 - 0.99 ** k)) + 1e-8)
    return net


def document_probabilities(net: Network, texts: list[bytes]) -> np.ndarray:
    """Mean language probabilities (documents, C) over all bytes of each text; texts must not be empty."""
    sums = np.zeros((len(texts), len(net.languages)))
    sizes = np.array([len(x) for x in texts])
    counts = -(-sizes // SEGMENT)
    owner = np.repeat(np.arange(len(texts)), counts)
    padded = np.frombuffer(b"".join(x.ljust(int(c) * SEGMENT, b"\0") for x, c in zip(texts, counts)), np.uint8).reshape(-1, SEGMENT)
    for start in range(0, len(owner), LANES):
        segments = np.ascontiguousarray(padded[start:start + LANES].T)
        found = position_probabilities(net, segments)
        of = owner[start:start + LANES]
        ends = np.flatnonzero(np.diff(np.append(owner[start:start + LANES], -1)))
        for lane in ends:  # the last segment of a text may be padded
            over = int(counts[of[lane]] * SEGMENT - sizes[of[lane]])
            if over and (start + lane + 1 == len(owner) or owner[start + lane + 1] != of[lane]):
                found[:, SEGMENT - over:, lane] = 0
        lanes = found.sum(axis=1)
        begins = np.flatnonzero(np.diff(of, prepend=-1))
        sums[of[begins]] += np.add.reduceat(lanes, begins, axis=1).T
    return sums / sizes[:, None]


def _blocks(texts: list[bytes], size: int = 2_000_000):
    """Index ranges of consecutive texts of about ``size`` bytes."""
    start = held = 0
    for i, text in enumerate(texts):
        held += len(text)
        if held >= size:
            yield start, i + 1
            start, held = i + 1, 0
    if start < len(texts):
        yield start, len(texts)


def names_of(keep: list[str]) -> tuple[str, str]:
    """Names of the predicted language and its score beside the columns ``keep``."""
    return free_name("lang_pred", keep), free_name("score", keep)


def _predictions(network, keep: list[str]):
    def scan(batches):
        net = network.value
        for batch in batches:
            written = batch.column("text").to_pylist()
            at = [i for i, text in enumerate(written) if text and any(map(str.isalpha, text))]
            texts = [written[i].encode() for i in at]
            names, scores = ["und"] * len(written), np.zeros(len(written))
            for start, end in _blocks(texts):
                found = document_probabilities(net, texts[start:end])
                best = found.argmax(axis=1)
                scores[at[start:end]] = found.max(axis=1).clip(0, 1)
                for i, k in zip(at[start:end], best):
                    names[i] = net.languages[k]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in keep), pa.array(names), pa.array(scores)],
                                             [*keep, *names_of(keep)])

    return scan


def train_on_documents(docs: DataFrame) -> Network:
    """Train on ``text, lang`` of a bounded sample: the first different texts of each language by a hash."""
    labelled = docs.where(F.col("lang").isNotNull() & (F.length("text") > 0))
    start = F.pmod(F.xxhash64("text", F.lit(1)), F.greatest(F.length("text") - SAMPLE_CHARACTERS, F.lit(1))).cast("int") + 1
    labelled = labelled.select("lang", F.substring("text", start, F.lit(SAMPLE_CHARACTERS)).alias("piece"), F.xxhash64("text").alias("order"))
    # Copies count once. Only hashes are compared for that; the pieces of the chosen texts are fetched afterwards.
    place = F.row_number().over(Window.partitionBy("lang").orderBy("order"))
    chosen = labelled.select("lang", "order").distinct().withColumn("place", place).where(F.col("place") <= SAMPLE_DOCUMENTS)
    sample = (labelled.join(F.broadcast(chosen), ["lang", "order"]).groupBy("lang", "place").agg(F.min("piece").alias("piece"))
              .orderBy("lang", "place").select("lang", "piece").toArrow())
    return train([x.encode() for x in sample.column("piece").to_pylist()], sample.column("lang").to_pylist())


def identify_languages(docs: DataFrame, network: Network, keep: list[str]) -> DataFrame:
    """Add lang_pred and score (the mean probability of that language, 0 to 1) to the columns ``keep``.

    A text that is null or has no letter gets ``und`` and 0, as does every text if no language was learned.
    If ``keep`` has a column of one of these names, the new one gets an underscore behind its name.
    """
    lang_pred, score = names_of(keep)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema)
    rows = docs.select(*keep, *([] if "text" in keep else ["text"]))
    if not network.languages:
        return rows.select(*keep, F.lit("und").alias(lang_pred), F.lit(0.0).alias(score))
    return rows.mapInArrow(_predictions(docs.sparkSession.sparkContext.broadcast(network), keep), f"{fields}, {lang_pred} string, {score} double")
