"""Quality scores from random-indexing word vectors and a small neural network.

Every word has a fixed random index vector. Adding up those of its neighbours over the whole corpus
gives a word's own vector, so words used alike get like vectors. A text is the mean of its words'
vectors, and a network of two layers, trained on labelled texts, turns it into a probability that is
calibrated by a temperature.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.llm.quality_rules import labelled_texts
from eventide.llm.scan import scan_texts, sum_tables
from eventide.llm.words import SPACES, byte_values, find_words, slices, text_buffers

BUCKETS = 1 << 14
SIZE = 32
ONES = 4  # entries of an index vector that are not 0

_LETTERS = [b for b in range(256) if b >= 128 or chr(b).isalnum()]
_WORDS = byte_values(bytes(b for b in range(256) if b not in _LETTERS), lower=False)
_SIGNS = byte_values(bytes(_LETTERS) + SPACES, lower=False)


def _index_vectors() -> tuple[np.ndarray, np.ndarray]:
    random = np.random.default_rng(11)
    places = random.permuted(np.tile(np.arange(SIZE), (BUCKETS, 1)), axis=1)[:, :ONES]
    return places, random.choice([-1.0, 1.0], (BUCKETS, ONES))


def word_buckets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The words and runs of signs of all texts in order, as bucket numbers, and the text of each."""
    offsets, data = text_buffers(texts)
    both = [find_words(offsets, data, values) for values in (_WORDS, _SIGNS)]
    order = np.argsort(np.concatenate([words.start for words in both]), kind="stable")
    bucket = np.concatenate([words.hash for words in both])[order] % np.uint64(BUCKETS)
    text = np.concatenate([np.repeat(np.arange(len(texts)), np.diff(words.first)) for words in both])[order]
    return bucket.astype(np.int64), text


def learn_word_vectors(docs: DataFrame, reach: int = 2) -> np.ndarray:
    """Vectors of all buckets from every text's neighbouring words, up to ``reach`` apart, at unit length."""

    def count(batches: Iterator[pa.RecordBatch]) -> dict[str, np.ndarray]:
        places, signs = _index_vectors()
        table = np.zeros(BUCKETS * SIZE)
        for batch in batches:
            for _, texts in slices(batch, batch.column("text")):
                bucket, text = word_buckets(texts)
                for apart in range(1, reach + 1):
                    near = text[apart:] == text[:-apart]
                    left, right = bucket[:-apart][near], bucket[apart:][near]
                    for word, other in ((left, right), (right, left)):
                        for one in range(ONES):
                            at = word * SIZE + places[other, one]
                            table += np.bincount(at, signs[other, one], BUCKETS * SIZE)
        return {"vectors": table}

    table = sum_tables(docs.select("text"), count).get("vectors", np.zeros(BUCKETS * SIZE)).reshape(BUCKETS, SIZE)
    return (table / np.maximum(np.linalg.norm(table, axis=1, keepdims=True), 1e-9)).astype(np.float32)


def pool(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """The mean word vector of each text; 0 for texts without words."""
    bucket, text = word_buckets(texts)
    counts = np.bincount(text, minlength=len(texts))
    total = np.zeros((len(texts), SIZE))
    filled = np.flatnonzero(counts)
    starts = (np.cumsum(counts) - counts)[filled]
    for column in range(SIZE if len(filled) else 0):
        total[filled, column] = np.add.reduceat(vectors[bucket, column], starts, dtype=np.float64)
    return total / np.maximum(counts, 1)[:, None]


@dataclass(frozen=True)
class Network:
    """Two layers over scaled inputs; ``temperature`` divides the output before it becomes a probability."""

    mean: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float

    def logits(self, rows: np.ndarray) -> np.ndarray:
        first, bias, second, shift = self.weights
        return np.tanh((rows - self.mean) / self.scale @ first + bias) @ second + shift

    def probability(self, rows: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.logits(rows) / self.temperature, -50, 50)))


def train_network(rows: np.ndarray, labels: np.ndarray, hidden: int = 16, rounds: int = 60, seed: int = 5) -> Network:
    """Fit by Adam on four fifths of the rows; the rest sets the temperature of the least log loss.

    Without rows of both labels the probability is the same for every text.
    """
    random = np.random.default_rng(seed)
    share = labels.mean() if len(labels) else 0.5
    weights = [random.normal(0, SIZE**-0.5, (SIZE, hidden)), np.zeros(hidden), np.zeros(hidden), np.zeros(1)]
    weights[3][0] = np.log((share + 0.01) / (1.01 - share))
    mean = rows.mean(axis=0) if len(rows) else np.zeros(SIZE)
    scale = rows.std(axis=0) + 1e-3 if len(rows) else np.ones(SIZE)
    if len(set(labels.tolist())) < 2 or len(rows) < 10:
        return Network(mean, scale, tuple(weights), 1.0)
    order = random.permutation(len(rows))
    held, used = order[: len(rows) // 5], order[len(rows) // 5 :]
    inputs = (rows - mean) / scale
    moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
    step = 0
    for _ in range(rounds):
        for batch in np.array_split(random.permutation(used), max(1, len(used) // 128)):
            step += 1
            inner = np.tanh(inputs[batch] @ weights[0] + weights[1])
            wrong = 1 / (1 + np.exp(-(inner @ weights[2] + weights[3]))) - labels[batch]
            back = wrong[:, None] * weights[2] * (1 - inner**2)
            slopes = [inputs[batch].T @ back, back.sum(axis=0), inner.T @ wrong, wrong.sum(keepdims=True)]
            for weight, slope, (first, second) in zip(weights, slopes, moments, strict=True):
                slope = slope / len(batch) + 1e-4 * weight
                first += 0.1 * (slope - first)
                second += 0.001 * (slope**2 - second)
                weight -= 0.005 * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.999**step)) + 1e-8)
    network = Network(mean, scale, tuple(weights), 1.0)
    logits, signs = network.logits(rows[held]), 2 * labels[held] - 1
    choices = np.geomspace(0.25, 8, 41)
    losses = [np.logaddexp(0, -signs * logits / t).mean() for t in choices]
    return Network(mean, scale, tuple(weights), float(choices[int(np.argmin(losses))]))


def train_classifier(docs: DataFrame, labels: DataFrame, most_labels: int = 20_000) -> tuple[np.ndarray, Network]:
    """Word vectors from all of ``docs`` and a network from about ``most_labels`` labelled ones at most.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1).
    """
    vectors = learn_word_vectors(docs)
    shared = docs.sparkSession.sparkContext.broadcast(vectors)
    chosen = labelled_texts(docs, labels, "quality", most_labels)
    pooled = scan_texts(chosen, "text", lambda: lambda t: {"vector": list(pool(t, shared.value))}, "vector array<double>")
    table = pooled.select("row.doc_id", "row.label", "found.vector").toPandas().sort_values("doc_id", kind="stable")
    rows = np.array(table["vector"].tolist(), np.float64).reshape(-1, SIZE)
    return vectors, train_network(rows, table["label"].to_numpy(np.float64))


def score_texts(docs: DataFrame, vectors: np.ndarray, network: Network, text: str = "text") -> DataFrame:
    """Return ``row`` (the input row) and ``found.score``, the probability (0 to 1) that the text is good.

    NULL and empty texts have the score of a text without words; repeated rows score alike.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vectors)

    def score(texts: pa.Array) -> dict[str, object]:
        return {"score": network.probability(pool(texts, shared.value))}

    return scan_texts(docs, text, lambda: score, "score double")


def is_held_out(key: str, folds: int = 5) -> Column:
    """Whether a row belongs to the fold kept for tests: the CRC-32 of its key as text leaves no remainder."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % folds == 0
