"""Document quality from random-indexing word vectors and a small neural network.

Each word form (its first and last byte and length) has a fixed random index vector.
A word's vector is the sum of the index vectors of the words next to it, over every
document of the corpus; words are kept in hash buckets, so the table has a fixed
size.  A document is the mean of its words' vectors, their spread, and how much they
change from word to word.  A two-layer network tells labelled examples apart by that,
and a temperature fitted on examples it hasn't seen turns its output into
probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Words, chunks, split_words

BUCKETS, FORMS, SIZE = 8192, 1024, 24
HIDDEN, ROUNDS, STEP = 32, 400, 0.01
_INDEX = np.random.default_rng(7).choice([-1.0, 0.0, 1.0], (FORMS, SIZE), p=[0.15, 0.7, 0.15])


def _forms(words: Words) -> np.ndarray:
    first, last = (words.data[at].astype(np.int64) for at in (words.starts, words.ends - 1))
    return (first * 7919 + last * 104729 + np.minimum(words.ends - words.starts, 12) // 3 * 611953) % FORMS


def _buckets(words: Words) -> np.ndarray:
    return (words.hashes % np.uint64(BUCKETS)).astype(np.int64)


def _context_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((BUCKETS, SIZE))
    for batch in chunks(batches):
        words = split_words(batch.column("text"))
        bucket, form, text = _buckets(words), _forms(words), words.text_of_word()
        next_to = np.flatnonzero(text[1:] == text[:-1])
        pair = np.concatenate((bucket[next_to] * FORMS + form[next_to + 1], bucket[next_to + 1] * FORMS + form[next_to]))
        pair, times = np.unique(pair, return_counts=True)
        part = _INDEX[pair % FORMS] * times[:, None]
        at = np.flatnonzero(np.diff(pair // FORMS, prepend=-1))
        if len(at):
            total[pair[at] // FORMS] += np.add.reduceat(part, at)
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS, dtype=np.int32)), *(pa.array(total[:, i]) for i in range(SIZE))], ["bucket", *(f"v{i}" for i in range(SIZE))])


def word_vectors(corpus: DataFrame) -> np.ndarray:
    """Unit vectors of all word buckets, from every text of ``corpus``."""
    rows = corpus.select(F.col("text").cast("string")).mapInArrow(_context_rows, "bucket int, " + ", ".join(f"v{i} double" for i in range(SIZE)))
    found = rows.groupBy("bucket").agg(*(F.sum(f"v{i}").alias(f"v{i}") for i in range(SIZE))).toPandas().set_index("bucket")
    vectors = np.zeros((BUCKETS, SIZE), np.float32)
    vectors[found.index] = np.round(found.to_numpy(), 6)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-9)


def features(texts: pa.Array, vectors: np.ndarray) -> np.ndarray:
    """Mean, spread and mean change of the word vectors of each text, and its length."""
    words = split_words(texts)
    own = np.concatenate((vectors[_buckets(words)], _INDEX[_forms(words)].astype(np.float32)), axis=1)
    size = np.diff(words.first)
    at = np.flatnonzero(size)
    out = np.zeros((len(size), 3 * own.shape[1] + 1), np.float32)
    if len(at):
        change = np.abs(np.diff(own, axis=0, append=own[-1:]))
        change[words.first[at][1:] - 1] = 0  # not from one text to the next
        count = size[at, None]
        mean = np.add.reduceat(own, words.first[at]) / count
        spread = np.sqrt(np.maximum(np.add.reduceat(own * own, words.first[at]) / count - mean**2, 0))
        out[at] = np.concatenate((mean, spread, np.add.reduceat(change, words.first[at]) / count, np.log1p(count)), axis=1)
    return out


@dataclass
class QualityModel:
    vectors: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: list[np.ndarray]
    temperature: float = 1.0

    def output(self, x: np.ndarray) -> np.ndarray:
        w1, b1, w2, b2 = self.layers
        return (np.tanh((x - self.centre) / self.scale @ w1 + b1) @ w2 + b2)[:, 0]

    def probability(self, x: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.output(x) / self.temperature, -30, 30)))


def train(x: np.ndarray, y: np.ndarray, vectors: np.ndarray) -> QualityModel:
    """Fit the network by Adam on four fifths of the examples, and the temperature on the rest."""
    rng = np.random.default_rng(1)
    test = rng.permutation(len(x)) % 5 == 0 if len(x) >= 50 else np.zeros(len(x), bool)
    a, b = x[~test], y[~test]
    model = QualityModel(vectors, a.mean(0), a.std(0) + 1e-3, [rng.normal(0, 0.1, (x.shape[1], HIDDEN)), np.zeros(HIDDEN), rng.normal(0, 0.1, (HIDDEN, 1)), np.zeros(1)])
    a = (a - model.centre) / model.scale
    first, second = [np.zeros_like(w) for w in model.layers], [np.zeros_like(w) for w in model.layers]
    for t in range(1, ROUNDS + 1):
        w1, b1, w2, b2 = model.layers
        h = np.tanh(a @ w1 + b1)
        error = (1 / (1 + np.exp(-np.clip((h @ w2 + b2)[:, 0], -30, 30))) - b)[:, None] / len(a)
        back = error @ w2.T * (1 - h * h)
        for i, g in enumerate((a.T @ back + 1e-3 * w1, back.sum(0), h.T @ error + 1e-3 * w2, error.sum(0))):
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.999 * second[i] + 0.001 * g * g
            model.layers[i] = model.layers[i] - STEP * (first[i] / (1 - 0.9**t)) / (np.sqrt(second[i] / (1 - 0.999**t)) + 1e-8)
    if test.any():
        z, target = model.output(x[test]), y[test]
        grid = np.geomspace(0.3, 10, 60)
        loss = [np.mean(np.logaddexp(0, z / t) - target * z / t) for t in grid]
        model.temperature = float(grid[int(np.argmin(loss))])
    return model


def _feature_rows(vectors: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            x = features(batch.column("text"), vectors)
            lists = pa.FixedSizeListArray.from_arrays(pa.array(x.ravel()), x.shape[1]).cast(pa.list_(pa.float32()))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("label"), lists], ["doc_id", "label", "x"])

    return rows


def fit(labelled: DataFrame, corpus: DataFrame) -> QualityModel:
    """Fit on ``labelled`` (``doc_id``, ``text``, ``label`` 0 or 1), with word vectors from all of ``corpus`` (``text``).

    Every labelled row is used and its features reach the driver, so pass a bounded
    number, as ``samples.labelled_texts`` returns.
    """
    vectors = word_vectors(corpus)
    found = labelled.select("doc_id", "label", "text").mapInArrow(_feature_rows(vectors), "doc_id long, label int, x array<float>").toPandas().sort_values("doc_id", kind="stable")
    width = features(pa.array([""]), vectors).shape[1]
    x = np.stack(found["x"].tolist()) if len(found) else np.zeros((1, width))
    return train(x.astype(np.float64), found["label"].to_numpy(float) if len(found) else np.ones(1), vectors)


def _score_rows(model: QualityModel, names: list[str]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            score = model.probability(features(batch.column("text"), model.vectors).astype(np.float64))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(score)], [*names, "quality"])

    return rows


def score(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``quality``, the probability that a document is good.

    Null and empty texts are scored as a document without words.  A column of that
    name is replaced; all others stay.
    """
    docs = docs.drop("quality")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_score_rows(model, docs.columns), f"{schema}, quality double")
