"""A text quality classifier on random-indexing word vectors.

Every word has a fixed sparse random vector. A word's context vector is its own random vector
plus those of its neighbours in the texts that the classifier is fitted on. Words that are rare
there share the vector of their shape: letter case and last character. A document is pooled into
the mean and spread of its word vectors and how alike neighbouring words are. A two-layer network
scores it, and a temperature fitted on rows kept aside turns the score into a probability.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from starforge.llm.words import read_documents
from starforge.sources.tables import table_path

MAX_FIT_ROWS = 4000  # labelled rows that the classifier is fitted on, with their whole texts
MAX_TERMS = 20_000
DIMENSIONS = 48
HIDDEN = 24
MAX_KNOWN = 500_000  # words that a Python worker remembers before it starts anew


def shape(word: str) -> str:
    """What a word looks like: its letter case and its last character, if that is no letter."""
    case = "A" if word.isupper() and len(word) > 1 else "Aa" if word[0].isupper() else "a"
    return f"{case} {'' if word[-1].isalpha() else word[-1]}"


class Terms(dict):
    """Numbers of frequent words; other words get the number of their shape, or 0."""

    def __init__(self, terms: dict[str, int]) -> None:
        super().__init__(terms)
        self.known = terms

    def __missing__(self, word: str) -> int:
        if len(self) > MAX_KNOWN:
            self.clear()
            self.update(self.known)
        return self.setdefault(word, self.known.get(shape(word), 0))

    def numbers(self, text: str | None) -> np.ndarray:
        words = (text or "").split()
        return np.fromiter(map(self.__getitem__, words), np.int32, len(words))


def random_vectors(n: int, seed: int = 7) -> np.ndarray:
    """Ternary vectors with few entries that are not zero."""
    return np.random.default_rng(seed).choice(np.array([-1, 0, 1], np.float32), (n, DIMENSIONS), p=[0.1, 0.8, 0.1])


def context_vectors(texts: Sequence[np.ndarray], n: int) -> np.ndarray:
    """Each term's random vector plus the mean of its neighbours', at unit length."""
    own = random_vectors(n)
    sums, counts = np.zeros((n, DIMENSIONS), np.float32), np.ones((n, 1), np.float32)
    for ids in texts:
        if len(ids) > 1:
            np.add.at(sums, ids[1:], own[ids[:-1]])
            np.add.at(sums, ids[:-1], own[ids[1:]])
            np.add.at(counts[:, 0], ids, 2)
    vectors = own + sums / counts
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-6)


def pool(ids: np.ndarray, vectors: np.ndarray) -> np.ndarray:
    """One vector for a document; all zero without words."""
    if not len(ids):
        return np.zeros(2 * DIMENSIONS + 2, np.float32)
    own = vectors[ids]
    alike = float((own[1:] * own[:-1]).sum(1).mean()) if len(ids) > 1 else 0.0
    return np.concatenate((own.mean(0), own.std(0), [alike, 1.0])).astype(np.float32)


@dataclass
class QualityModel:
    """Everything a score needs; its size is bounded by MAX_TERMS."""

    terms: dict[str, int]
    vectors: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def score(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_forward(pooled, self.layers)[1] / self.temperature, -30, 30)))


def _forward(x: np.ndarray, layers: tuple[np.ndarray, ...]) -> tuple[np.ndarray, np.ndarray]:
    mean, scale, w1, b1, w2, b2 = layers
    hidden = np.tanh((x - mean) / scale @ w1 + b1)
    return hidden, hidden @ w2 + b2


def train_network(x: np.ndarray, y: np.ndarray, steps: int = 1500, seed: int = 11) -> tuple[np.ndarray, ...]:
    """Two layers fitted to the labels by Adam on the logistic loss, with both labels of equal weight in the sum."""
    rng = np.random.default_rng(seed)
    layers = [x.mean(0), x.std(0) + 0.02, rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, HIDDEN ** -0.5, HIDDEN), np.zeros(1)]
    weight = np.where(y == 1, 0.5 / max(y.sum(), 1), 0.5 / max((1 - y).sum(), 1))
    first, second = ([np.zeros_like(w) for w in layers[2:]] for _ in range(2))
    scaled = (x - layers[0]) / layers[1]
    for step in range(1, steps + 1):
        hidden, logit = _forward(x, tuple(layers))
        error = (1 / (1 + np.exp(-np.clip(logit, -30, 30))) - y) * weight
        back = error[:, None] * layers[4] * (1 - hidden ** 2)
        slopes = [scaled.T @ back + 1e-4 * layers[2], back.sum(0), hidden.T @ error + 1e-4 * layers[4], error.sum(keepdims=True)]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope ** 2
            layers[i + 2] = layers[i + 2] - 0.01 * (first[i] / (1 - 0.9 ** step)) / (np.sqrt(second[i] / (1 - 0.999 ** step)) + 1e-8)
    return tuple(layers)


def fit_quality(texts: Sequence[str | None], labels: Sequence[int]) -> QualityModel:
    """Fit on labelled texts (1: good). Without both labels, every score is the share of good rows, or 0.5."""
    counts = Counter(w for t in texts for w in (t or "").split())
    shapes = Counter()
    for word, n in counts.items():
        shapes[shape(word)] += n
    names = [w for w, n in counts.most_common(MAX_TERMS) if n >= 20]
    terms = {t: i + 1 for i, t in enumerate(dict.fromkeys([s for s, n in shapes.most_common(1000) if n >= 20] + names))}
    numbered = [Terms(terms).numbers(t) for t in texts]
    vectors = context_vectors(numbered, len(terms) + 1)
    y = np.array(labels, float)
    x = np.stack([pool(n, vectors) for n in numbered]) if len(y) else np.zeros((0, 2 * DIMENSIONS + 2), np.float32)
    if len(set(labels)) < 2:
        share = float(y.mean()) if len(y) else 0.5
        logit = np.log((share + 1e-3) / (1 - share + 1e-3))
        blank = np.zeros(x.shape[1])
        return QualityModel(terms, vectors, (blank, blank + 1, np.zeros((len(blank), HIDDEN)), np.zeros(HIDDEN), np.zeros(HIDDEN), np.array([logit])), 1.0)
    aside = np.arange(len(y)) % 5 == 4
    layers = train_network(x[~aside], y[~aside])
    logit = _forward(x[aside], layers)[1]
    loss = lambda t: np.logaddexp(0, np.where(y[aside] == 1, -logit, logit) / t).mean()
    return QualityModel(terms, vectors, layers, min((0.5, 0.7, 1, 1.4, 2, 2.8, 4, 5.6, 8), key=loss) if aside.any() else 1.0)


def is_held_out(doc_id: Column) -> Column:
    """A fifth of all ids, whose labels are never learnt from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit_on_labels(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Fit on at most MAX_FIT_ROWS rows with a label that are not held out, always the same ones.

    Rows without a label of 0 or 1 are left out.
    """
    usable = labels.filter(F.col("quality").isin(0, 1) & ~is_held_out(F.col("doc_id"))).select("doc_id", F.col("quality").alias("label"))
    chosen = usable.orderBy(F.xxhash64("doc_id"), "label").limit(MAX_FIT_ROWS)  # few rows: ids and labels only
    rows = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").toPandas()
    rows = rows.sort_values(["doc_id", "label"])
    return fit_quality(rows["text"].tolist(), rows["label"].astype(int).tolist())


def quality_score(spark: SparkSession, model: QualityModel, text: Column) -> Column:
    """Probability that a text is good; null and empty texts get the same score."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fitted = shared.value
        terms = Terms(fitted.terms)
        for texts in batches:
            pooled = [pool(terms.numbers(t), fitted.vectors) for t in texts]
            yield pd.Series(fitted.score(np.stack(pooled)) if pooled else [], dtype=float)

    return score(text)


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents that score at least ``threshold``, with the columns of ``docs``."""
    model = fit_on_labels(docs, labels)
    return docs.filter(quality_score(docs.sparkSession, model, F.col("text")) >= threshold)


def document_quality(spark: SparkSession, folder: str, threshold: float = 0.3) -> DataFrame:
    """Quality score of every document, learnt from the ``labels`` table."""
    docs = read_documents(spark, folder)
    model = fit_on_labels(docs, spark.read.parquet(table_path(folder, "labels")))
    scored = docs.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), quality_score(spark, model, F.col("text")).alias("score"))
    return scored.withColumn("predicted", F.when(F.col("score") >= threshold, 1).otherwise(0))
