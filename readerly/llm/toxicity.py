"""Toxicity scores from bags of subwords.

Every word is the set of its character n-grams; each n-gram has an embedding, and
a document is the average of its distinct words' averages. A linear softmax reads that
average. Embeddings and softmax are trained together, so a misspelling never seen
before still shares most of its vector with the word it comes from.

For scoring, only the part of each embedding along the softmax direction counts,
so the trained model is one number per n-gram.
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from hashlib import sha256
from itertools import chain
from math import exp
from zlib import crc32

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from readerly.llm.texts import with_text_column

BUCKETS = 1 << 17
DIMENSIONS = 8
SAMPLE_PER_LABEL = 1000
MOST_KEPT_WORDS = 300_000
LONGEST_KEPT_WORD = 64
LEAST_DEVIATIONS = 5.0
# Short texts say little: as many neutral words are added to every average.
NEUTRAL_WORDS = 20
# A telling word is one of hundreds in its document; this brings its share near 1.
SCALE = 100.0


def subwords(word: str) -> list[int]:
    """Buckets of the word's 3- to 5-grams, with marks for its ends, and of the word itself."""
    marked = f"<{word}>"
    size = len(marked)
    if marked.isascii():
        data = marked.encode()
        grams = [data[i : i + n] for n in (3, 4, 5) for i in range(size - n + 1)]
        return [crc32(g) % BUCKETS for g in (*grams, data)]
    grams = [marked[i : i + n].encode("utf-8", "replace") for n in (3, 4, 5, size) for i in range(size - n + 1)]
    return [crc32(g) % BUCKETS for g in grams]


def distinct_words(text: str | None) -> set[str]:
    """Words in lower case, each once, so that a line repeated a hundred times counts like one."""
    return set((text or "").lower().split())


class _WordScores(dict):
    """Scores by word, computed once and kept for up to ``MOST_KEPT_WORDS`` words."""

    def __init__(self, weights: list[float]):
        super().__init__()
        self.weights = weights

    def __missing__(self, word: str) -> float:
        buckets = subwords(word)
        score = sum(map(self.weights.__getitem__, buckets)) / len(buckets)
        if len(word) <= LONGEST_KEPT_WORD:
            if len(self) >= MOST_KEPT_WORDS:
                self.clear()
            self[word] = score
        return score


@dataclass(frozen=True)
class ToxicityModel:
    weights: np.ndarray
    bias: float

    def scorer(self):
        """A function from a text to the probability of label 1."""
        scores, bias = _WordScores(self.weights.tolist()), self.bias

        def score(text: str | None) -> float:
            words = distinct_words(text)
            total = sum(map(scores.__getitem__, words)) / (len(words) + NEUTRAL_WORDS)
            return 1 / (1 + exp(-max(-500.0, min(500.0, total + bias))))

        return score


def _bag(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of the text's subwords and their shares in the average over its words."""
    buckets = [subwords(w) for w in distinct_words(text)]
    if not buckets:
        return np.zeros(0, np.int64), np.zeros(0)
    sizes = np.array([len(b) for b in buckets])
    each = np.repeat(1 / sizes / (len(buckets) + NEUTRAL_WORDS), sizes)
    shares = np.bincount(np.fromiter(chain.from_iterable(buckets), np.int64, len(each)), each, BUCKETS)
    found = shares.nonzero()[0]
    return found, shares[found]


def _telling(column: np.ndarray, row: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Buckets whose document frequency differs between the labels by more than chance would let it."""
    toxic = wanted.sum()
    clean = len(wanted) - toxic
    in_toxic = np.bincount(column, wanted[row], BUCKETS)
    in_clean = np.bincount(column, minlength=BUCKETS) - in_toxic
    overall = (in_toxic + in_clean) / len(wanted)
    error = np.sqrt(overall * (1 - overall) * (1 / toxic + 1 / clean)) + 1e-9
    return np.abs(in_toxic / toxic - in_clean / clean) / error >= LEAST_DEVIATIONS


def train(samples: Iterable[tuple[str | None, int]], rounds: int = 200, rate: float = 0.1, seed: int = 0) -> ToxicityModel:
    """Fit embeddings and softmax on labelled texts by Adam; both labels weigh the same.

    Most subwords say nothing about the label and would only be learnt by heart, so
    those that tell the labels apart no better than chance keep a zero embedding.
    Texts of the same subwords are no independent evidence and count once for each label.
    Without samples of both labels every text scores 0.
    """
    bags, labels, seen = [], [], set()
    for text, label in samples:
        bag = _bag(text)
        copy = sha256(bag[0].tobytes()).digest(), label
        if copy not in seen:
            seen.add(copy)
            bags.append(bag)
            labels.append(float(label))
    if len(set(labels)) < 2:
        return ToxicityModel(np.zeros(BUCKETS), -500.0)
    wanted = np.array(labels)
    row = np.repeat(np.arange(len(bags)), [len(b) for b, _ in bags])
    column, share = (np.concatenate(x) for x in zip(*bags))
    telling = _telling(column, row, wanted)
    row, column, share = (x[telling[column]] for x in (row, column, SCALE * share))
    kept = telling.nonzero()[0]
    column = np.searchsorted(kept, column)
    importance = np.where(wanted == 1, 0.5 / wanted.sum(), 0.5 / (len(wanted) - wanted.sum()))
    rng = np.random.default_rng(seed)
    # The softmax over two labels depends on the difference of their weight vectors only.
    values = [rng.normal(0, 0.1, (len(kept), DIMENSIONS)), rng.normal(0, 1, DIMENSIONS), np.zeros(1)]
    moments = [(np.zeros_like(v), np.zeros_like(v)) for v in values]
    for step in range(1, rounds + 1):
        embeddings, direction, bias = values
        logits = np.bincount(row, share * (embeddings @ direction)[column], len(wanted)) + bias
        errors = importance * (1 / (1 + np.exp(-np.clip(logits, -500, 500))) - wanted)
        by_bucket = np.bincount(column, share * errors[row], len(kept))
        gradients = [np.outer(by_bucket, direction), by_bucket @ embeddings, np.array([errors.sum()])]
        for value, gradient, (mean, square) in zip(values, gradients, moments):
            mean += 0.1 * (gradient - mean)
            square += 0.001 * (gradient**2 - square)
            value -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    weights = np.zeros(BUCKETS)
    weights[kept] = SCALE * (values[0] @ values[1])
    return ToxicityModel(weights, float(values[2][0]))


def labelled_texts(docs: DataFrame, labels: DataFrame, per_label: int = SAMPLE_PER_LABEL) -> DataFrame:
    """``(text, toxic)`` of up to ``per_label`` documents of each label, those with the smallest key hashes.

    Rows of ``labels`` without a key or a label are ignored.
    """
    chosen = None
    for label in (0, 1):
        some = labels.where(F.col("toxic") == label).select("doc_id", "toxic").distinct()
        some = some.orderBy(F.xxhash64("doc_id")).limit(per_label)
        chosen = some if chosen is None else chosen.unionByName(some)
    # Two rows of fixed width per sampled document: bounded by per_label.
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def with_toxicity(docs: DataFrame, labels: DataFrame, labelled: DataFrame | None = None, text: str = "text") -> DataFrame:
    """All columns of ``docs`` and ``toxicity``, from 0 to 1, higher where label 1 is likelier.

    The model learns from a bounded sample of ``labels`` (``doc_id``, ``toxic``) and
    the texts they belong to, looked up in ``labelled`` or else in ``docs``.
    """
    sample = labelled_texts(docs if labelled is None else labelled, labels)
    model = train((r.text, r.toxic) for r in sample.orderBy(F.xxhash64("text"), "text").toLocalIterator())
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return with_text_column(docs, "toxicity", "double", lambda: shared.value.scorer(), text)
