"""A quality score for texts from a small convolutional network over their bytes.

A text is read in overlapping chunks of 16 bytes that start every 8. Learned filters
answer to each chunk; the strongest answer of each filter anywhere in the text is kept,
and these are combined into one probability. Each byte also tells whether it ends a run
of bytes that has stood shortly before, so that the filters can see repetition.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.labels import labelled_sample

#: Labelled texts that the network is trained on, at most.
TRAINING_TEXTS = 4_000
STEP = 8
CHUNK = 2 * STEP
FILTERS = 16
EPOCHS = 12
#: Bytes back within which a run of eight bytes counts as repeated.
REPEAT_WITHIN = 160
#: Bytes of text that are scored together. A longer text is scored in parts of this size.
BLOCK = 1 << 20


class Network(NamedTuple):
    #: Answer of each filter to each symbol at each place of a chunk.
    filters: np.ndarray
    bias: np.ndarray
    weights: np.ndarray
    offset: float


def symbols(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """All texts as symbols, each padded to whole steps and one more, and where they start."""
    sizes = np.array([max(1, -(-len(t) // STEP)) + 1 for t in texts], np.int64) * STEP
    starts = np.concatenate([[0], np.cumsum(sizes)])
    raw = np.frombuffer(b"".join(t.ljust(n, b"\0") for t, n in zip(texts, sizes.tolist())), np.uint8)
    found = raw.astype(np.int16)
    runs = np.lib.stride_tricks.sliding_window_view(raw, 8)
    runs = np.ascontiguousarray(runs).view(np.uint64).ravel()
    order = np.argsort(runs, kind="stable")
    same = runs[order[1:]] == runs[order[:-1]]
    here, before = order[1:][same], order[:-1][same]
    near = here - before <= REPEAT_WITHIN
    here, before = here[near], before[near]
    text = np.searchsorted(starts, here, "right")
    here = here[(text == np.searchsorted(starts, before, "right")) & (raw[here] != 0)] + 7
    found[here] += 256
    return found, starts[:-1]


def _answers(network: Network, found: np.ndarray) -> np.ndarray:
    """Every filter's answer to every chunk."""
    steps = found.reshape(-1, STEP)
    total = np.zeros((len(steps), FILTERS), np.float32)
    for place in range(CHUNK):
        part = steps[place // STEP :, place % STEP]
        total[: len(part)] += network.filters[place].take(part, 0)
    return total


def strongest(network: Network, texts: list[bytes]) -> np.ndarray:
    """For each text the strongest answer of each filter over all chunks."""
    best = np.full((len(texts), FILTERS), -np.inf, np.float32)
    owners, parts, size = [], [], 0
    for i, text in enumerate(texts):
        for at in range(0, max(1, len(text)), BLOCK):  # parts overlap, so no chunk is lost
            owners.append(i)
            parts.append(text[at : at + BLOCK + STEP])
            size += len(parts[-1])
            if size >= BLOCK:
                np.maximum.at(best, owners, _strongest(network, parts))
                owners, parts, size = [], [], 0
    if parts:
        np.maximum.at(best, owners, _strongest(network, parts))
    return best


def _strongest(network: Network, texts: list[bytes]) -> np.ndarray:
    found, starts = symbols(texts)
    total = _answers(network, found)
    total[np.append(starts[1:] // STEP, len(total)) - 1] = -np.inf  # only padding, and the next text
    return np.maximum.reduceat(total, starts // STEP)


def probability(network: Network, best: np.ndarray) -> np.ndarray:
    hidden = np.maximum(best + network.bias, 0)
    return 1 / (1 + np.exp(-(hidden @ network.weights + network.offset).astype(float).clip(-30, 30)))


def train(texts: list[bytes], labels: np.ndarray, epochs: int = EPOCHS, seed: int = 7) -> Network:
    """Fit the network by stochastic gradient descent with Adam. The result is repeatable."""
    rng = np.random.default_rng(seed)
    values = [
        rng.normal(0, 0.05, (CHUNK, 512, FILTERS)).astype(np.float32),
        np.full(FILTERS, 0.1, np.float32),
        np.where(np.arange(FILTERS) % 2, 0.3, -0.3).astype(np.float32),
        np.array([np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1))], np.float32),
    ]
    moments = [[np.zeros_like(v), np.zeros_like(v)] for v in values]
    coded = [symbols([t])[0] for t in texts]
    step = 0
    for epoch in range(epochs):
        order = rng.permutation(len(texts))
        for at in range(0, len(order), 32):
            batch = order[at : at + 32]
            found = np.concatenate([coded[i] for i in batch])
            starts = np.concatenate([[0], np.cumsum([len(coded[i]) for i in batch])]) // STEP
            network = Network(*values[:3], float(values[3][0]))
            total = _answers(network, found)
            total[starts[1:] - 1] = -np.inf
            chunks = np.array([total[a:b].argmax(0) + a for a, b in zip(starts, starts[1:])])
            best = np.take_along_axis(total, chunks, 0)
            error = (probability(network, best) - labels[batch]).astype(np.float32) / len(batch)
            hidden = np.maximum(best + network.bias, 0)
            back = error[:, None] * network.weights * (hidden > 0)
            slopes = [np.zeros_like(values[0]), back.sum(0), error @ hidden, error.sum(keepdims=True)]
            for place in range(CHUNK):
                np.add.at(slopes[0][place], (found[chunks * STEP + place], np.arange(FILTERS)), back)
            step += 1
            rate = 0.01 * (1 - epoch / epochs) * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
            for value, (mean, square), slope in zip(values, moments, slopes):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope * slope - square)
                value -= (rate * mean / (np.sqrt(square) + 1e-8)).astype(np.float32)
    return Network(*values[:3], float(values[3][0]))


def fit(docs: DataFrame, labels: DataFrame, label_col: str = "quality", limit: int = TRAINING_TEXTS) -> Network:
    """Train on at most ``limit`` whole texts that ``labels`` marks 0 or 1.

    Half of them are of either label if there are enough; the score is then corrected to
    the share that all labels have. Texts of over ``BLOCK`` characters aren't trained on;
    scoring has no such limit.
    """
    sample, total = labelled_sample(docs, labels, label_col, limit // 2)
    rows = sample.where(F.length("text") <= BLOCK).orderBy("label", F.xxhash64("text")).collect()
    known = np.array([r["label"] for r in rows], float)
    network = train([r["text"].encode() for r in rows], known)
    seen = [(known == k).sum() + 1 for k in (0, 1)]
    prior = np.log((total.get(1, 0) + 1) / (total.get(0, 0) + 1)) - np.log(seen[1] / seen[0])
    return network._replace(offset=network.offset + float(prior))


def quality_score(text: Column, network: Network) -> Column:
    """The probability that a text is of label 1. Null and empty texts get one as well."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        raw = [t.as_buffer().to_pybytes() if t.is_valid else b"" for t in texts]
        return pa.array(probability(network, strongest(network, raw)))

    return score(text)
