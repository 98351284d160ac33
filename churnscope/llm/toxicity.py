"""Toxicity of texts from averaged subword embeddings and a linear softmax.

A word's vector is the mean of its character n-grams' vectors, so a misspelt or inflected
word that training never saw still lies near its relatives.  Word vectors are averaged over
a short passage and go through a linear softmax; vectors and softmax are trained together.
A text is as toxic as its worst passage, so a long harmless text can't hide a short insult.

Labels belong to whole texts.  Training starts with every passage of a toxic text as a toxic
example, then goes on with the passage of each that the model itself finds worst.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from churnscope.llm.samples import labelled_sample
from churnscope.llm.storage import workers_ready
from churnscope.llm.subwords import ngrams, normalised

LEAST, MOST = 3, 6
BITS = 17
PASSAGE = 6


@dataclass(frozen=True)
class ToxicityModel:
    weight: np.ndarray  # each n-gram vector's part in the log-odds
    scale: float
    offset: float

    def worst(self, text: str | None) -> float:
        """Mean weight over the worst passage of the whole text."""
        data = normalised(text)
        total, count = np.zeros(len(data)), np.zeros(len(data))
        for hashed, good in ngrams(data, LEAST, MOST, BITS):
            total[: len(hashed)] += self.weight.take(hashed.astype(np.int64)) * good
            count[: len(hashed)] += good
        first = np.flatnonzero((data[:-1] == 32) & (data[1:] != 32))
        if not len(first):
            return 0.0
        word = np.add.reduceat(total, first) / np.maximum(np.add.reduceat(count, first), 1)
        size = min(PASSAGE, len(word))
        running = np.concatenate(([0.0], np.cumsum(word)))
        return float((running[size:] - running[:-size]).max() / size)

    def score(self, text: str | None) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.scale * self.worst(text) + self.offset, -30, 30))))


def _passages(text: str) -> list[np.ndarray]:
    """N-gram numbers of each run of ``PASSAGE`` words."""
    data = normalised(text)
    first = np.flatnonzero((data[:-1] == 32) & (data[1:] != 32))[::PASSAGE]
    if not len(first):
        return []
    ids, at = [], []
    for hashed, good in ngrams(data, LEAST, MOST, BITS):
        place = np.flatnonzero(good)
        ids.append(hashed[place].astype(np.int32))
        at.append(place)
    ids, at = np.concatenate(ids), np.concatenate(at)
    order = np.argsort(at, kind="stable")
    return [x for x in np.split(ids[order], np.searchsorted(at[order], first[1:])) if len(x)]


def train(texts: list[tuple[str, int]], dim: int = 8, epochs: int = 6, rate: float = 0.5, seed: int = 7) -> ToxicityModel:
    """Fit on (text, 0 or 1) pairs.

    A fifth of the texts is kept back to turn passage weights into probabilities.  Without
    examples of both labels every text gets the share of toxic ones.
    """
    rng = np.random.default_rng(seed)
    texts = [texts[i] for i in rng.permutation(len(texts))]
    share = (sum(y for _, y in texts) + 1) / (len(texts) + 2)
    if len({y for _, y in texts}) < 2:
        return ToxicityModel(np.zeros(1 << BITS, np.float32), 1.0, float(np.log(share / (1 - share))))
    held, used = texts[::5], texts
    if len(texts) >= 50:
        used = [x for i, x in enumerate(texts) if i % 5]
    bags, owner = [], []
    for i, (text, _) in enumerate(used):
        parts = _passages(text)
        bags += parts
        owner += [i] * len(parts)
    owner = np.array(owner)
    toxic = np.array([y for _, y in used])[owner].astype(bool)
    vectors = rng.normal(0, 0.1, (1 << BITS, dim)).astype(np.float32)
    softmax = rng.normal(0, 0.1, (dim, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    past = np.full(1 << BITS, 1e-6, np.float32)
    chosen = np.arange(len(bags))
    for epoch in range(epochs):
        if epoch:
            worth = vectors @ (softmax[:, 1] - softmax[:, 0])
            value = np.array([worth[b].mean() for b in bags])
            order = np.lexsort((-value, owner))
            top = order[np.concatenate(([True], owner[order][1:] != owner[order][:-1]))]
            chosen = np.concatenate((np.flatnonzero(~toxic), np.repeat(top[toxic[top]], 4)))
        chosen = rng.permutation(chosen)
        for start in range(0, len(chosen), 256):
            part = chosen[start : start + 256]
            size = np.array([len(bags[i]) for i in part])
            ids = np.concatenate([bags[i] for i in part])
            first = np.concatenate(([0], np.cumsum(size)[:-1]))
            mean = np.add.reduceat(vectors[ids], first, axis=0) / size[:, None]
            logits = mean @ softmax + bias
            odds = np.exp(logits - logits.max(1, keepdims=True))
            error = odds / odds.sum(1, keepdims=True)
            error[np.arange(len(part)), toxic[part].astype(int)] -= 1
            step = error @ softmax.T
            softmax -= rate * mean.T @ error / len(part)
            bias -= rate * error.mean(0)
            distinct, back = np.unique(ids, return_inverse=True)
            passage = np.repeat(np.arange(len(part)), size)
            change = np.stack([np.bincount(back, (step[:, k] / size)[passage]) for k in range(dim)], 1)
            past[distinct] += (change**2).mean(1)
            vectors[distinct] -= (0.3 * change / np.sqrt(past[distinct])[:, None]).astype(np.float32)
    weight = (vectors @ (softmax[:, 1] - softmax[:, 0])).astype(np.float32)
    raw = ToxicityModel(weight, 1.0, 0.0)
    x = np.array([raw.worst(t) for t, _ in held])
    y = np.array([v for _, v in held], float)
    return ToxicityModel(weight, *_calibrated(x, y))


def _calibrated(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Scale and offset of a logistic curve, lightly regularised; the scale is never negative."""
    spread = x.std() or 1.0
    z = np.stack(((x - x.mean()) / spread, np.ones(len(x))), 1)
    beta = np.array([1.0, 0.0])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(z @ beta, -30, 30)))
        pull = 0.05 * np.array([1.0, 0.0])
        slope = z.T @ (p - y) + pull * beta
        curve = (z * (p * (1 - p))[:, None]).T @ z + np.diag(pull + 1e-6)
        beta = beta - np.clip(np.linalg.solve(curve, slope), -2, 2)
    scale = max(beta[0], 1e-3) / spread
    return float(scale), float(beta[1] - scale * x.mean())


def fit_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 2000) -> ToxicityModel:
    """Learn ``labels.toxic`` from at most ``per_label`` documents of each value."""
    rows = labelled_sample(docs, labels.where("toxic in (0, 1)"), "toxic", per_label, 2).collect()
    return train([(r["text"], int(r["label"])) for r in sorted(rows, key=lambda r: r["text"])])


def score_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1) from the whole text, replacing a column of that name.

    Null, empty and wordless texts have a neutral passage weight of zero.
    """
    spark = workers_ready(docs.sparkSession)
    shared = spark.sparkContext.broadcast(model)
    docs = docs.drop("toxicity")
    at, names = docs.columns.index(text_col), [*docs.columns, "toxicity"]

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            score = pa.array([shared.value.score(x.as_py()) for x in batch.column(at)], pa.float64())
            yield pa.RecordBatch.from_arrays([*batch.columns, score], names)

    return docs.mapInArrow(each, StructType([*docs.schema, StructField("toxicity", DoubleType())]))
