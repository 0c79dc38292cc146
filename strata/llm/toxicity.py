"""Toxicity scores from the nearest labelled examples, with these examples as evidence.

Documents and examples are TF-IDF vectors over the terms that tell toxic examples
from clean ones.  For each document the examples with the largest cosine are found
exactly: a block-max inverted index bounds what each block of examples can reach, and
blocks are scored in falling order of that bound until none can change the result.
The neighbours' labels are weighted by closeness.  A logistic curve, fitted on the
examples' own leave-one-out votes, turns the vote into a probability; it also sees how
much of the text the telling terms make up, as one such word in a long text says little.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.graph import written
from strata.llm.words import chunks, hash_ranges, mix, signed, split_words

#: Terms that tell toxic examples from clean ones, at most.
MAX_TERMS = 20_000
#: How many times likelier a term must be in toxic examples than in clean ones.
MIN_LIFT = 4.0
#: How far a term's count in toxic examples must exceed chance, in standard deviations.
MIN_EXCESS = 4.0
#: A longer word's first bytes are terms too, so that inflected forms meet.
STEM_BYTES = (4, 7)
BLOCK = 64
NEIGHBOURS = 15


def term_counts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, term, count) of each text's distinct terms, ordered by row."""
    words = split_words(texts, lower=True, letters=True)
    rows, terms = words.text_of_word(), words.hashes
    lower = np.where((words.data >= 65) & (words.data <= 90), words.data + 32, words.data).astype(np.uint64)
    for size in STEM_BYTES:
        long = words.ends - words.starts > size
        rows = np.concatenate((rows, words.text_of_word()[long]))
        terms = np.concatenate((terms, mix(hash_ranges(lower, words.starts[long], words.starts[long] + size))))
    order = np.lexsort((terms, rows))
    rows, terms = rows[order], terms[order]
    first = np.flatnonzero(np.concatenate(([True], (rows[1:] != rows[:-1]) | (terms[1:] != terms[:-1])))) if len(rows) else np.zeros(0, np.int64)
    return rows[first], terms[first], np.diff(np.concatenate((first, [len(rows)])))


@dataclass
class Examples:
    """Example vectors by block, and for each term the largest weight that each block holds."""

    terms: np.ndarray  # sorted hashes of the vocabulary
    idf: np.ndarray
    ids: np.ndarray
    toxic: np.ndarray
    row_at: np.ndarray  # example i has entries row_at[i]:row_at[i + 1]
    columns: np.ndarray
    weights: np.ndarray
    top_at: np.ndarray  # term t has block maxima top_at[t]:top_at[t + 1]
    top_block: np.ndarray
    top_weight: np.ndarray

    @staticmethod
    def build(terms, idf, ids, toxic, rows, columns, weights) -> Examples:
        """``rows`` are positions in ``ids``, in order; ``weights`` are of unit length by row."""
        block = rows // BLOCK
        order = np.lexsort((block, columns))
        c, b, w = columns[order], block[order], weights[order]
        first = np.flatnonzero(np.concatenate(([True], (c[1:] != c[:-1]) | (b[1:] != b[:-1])))) if len(c) else np.zeros(0, np.int64)
        most = np.maximum.reduceat(w, first) if len(first) else w
        return Examples(terms, idf, ids, toxic, np.searchsorted(rows, np.arange(len(ids) + 1)), columns, weights,
                        np.searchsorted(c[first], np.arange(len(terms) + 1)), b[first], most)

    def vectors(self, rows: np.ndarray, terms: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Unit TF-IDF vectors over the vocabulary as (row, column, weight)."""
        at = np.minimum(np.searchsorted(self.terms, terms), max(0, len(self.terms) - 1))
        known = np.flatnonzero(self.terms[at] == terms) if len(self.terms) else np.zeros(0, np.int64)
        rows, at = rows[known], at[known]
        weight = (1 + np.log(counts[known])) * self.idf[at]
        length = np.sqrt(np.bincount(rows, weight**2)) if len(rows) else weight
        return rows, at, weight / length[rows]

    def nearest(self, columns: np.ndarray, weights: np.ndarray, k: int, without: int = -1) -> tuple[np.ndarray, np.ndarray]:
        """Positions and cosines of the ``k`` nearest examples that share a term, ties to the earlier one."""
        bound = np.zeros(len(self.ids) // BLOCK + 1)
        for c, w in zip(columns, weights):
            a, b = self.top_at[c], self.top_at[c + 1]
            bound[self.top_block[a:b]] += w * self.top_weight[a:b]
        order = np.argsort(-bound, kind="stable")
        order = order[bound[order] > 0]
        query = np.zeros(len(self.terms))
        query[columns] = weights
        best, score, at, step = np.zeros(0, np.int64), np.zeros(0), 0, 4
        while at < len(order) and (len(best) < k or bound[order[at]] >= score[-1] - 1e-9):
            rows = (order[at : at + step, None] * BLOCK + np.arange(BLOCK)).ravel()
            rows = rows[(rows < len(self.ids)) & (rows != without)]
            begin, size = self.row_at[rows], self.row_at[rows + 1] - self.row_at[rows]
            entry = np.repeat(begin - np.concatenate(([0], np.cumsum(size)[:-1])), size) + np.arange(size.sum())
            found = np.bincount(np.repeat(np.arange(len(rows)), size), query[self.columns[entry]] * self.weights[entry], len(rows))
            best, score = np.concatenate((best, rows[found > 0])), np.concatenate((score, found[found > 0]))
            top = np.lexsort((best, -score))[:k]
            best, score, at, step = best[top], score[top], at + step, step * 2
        return best, score

    def vote(self, near: np.ndarray, cosine: np.ndarray) -> tuple[float, float]:
        """Share of toxic neighbours weighted by closeness, and the closest toxic one's cosine."""
        weight = 1 / (1.05 - np.minimum(cosine, 1))
        toxic = self.toxic[near]
        return float((weight * toxic).sum() / (weight.sum() + 0.5)), float((cosine * toxic).max(initial=0))


def _density(rows: np.ndarray, counts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """How much of each text its telling terms make up, on a scale that tells small shares apart."""
    return np.log1p(1000 * np.bincount(rows, counts, len(sizes)) / np.maximum(sizes, 1))


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights of a logistic regression with a constant last, by Newton's method."""
    x = np.column_stack((x, np.ones(len(x))))
    w = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        w += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.05 * np.eye(len(w)), x.T @ (y - p) - 0.05 * w)
    return w


@dataclass
class ToxicityModel:
    examples: Examples
    curve: np.ndarray

    def probability(self, votes: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(np.column_stack((votes, np.ones(len(votes)))) @ self.curve, -30, 30)))

    def score(self, texts: pa.Array) -> tuple[np.ndarray, list[list[tuple[int, float, int]]]]:
        """Probability and evidence (example id, cosine, label) for each text."""
        rows, terms, counts = term_counts(texts)
        known = np.isin(terms, self.examples.terms)
        votes, evidence = np.zeros((len(texts), 3)), [[] for _ in range(len(texts))]
        votes[:, 2] = _density(rows[known], counts[known], np.bincount(rows, counts, len(texts)))
        rows, columns, weights = self.examples.vectors(rows[known], terms[known], counts[known])
        cut = np.searchsorted(rows, np.arange(len(texts) + 1))
        for i in np.unique(rows):
            near, cosine = self.examples.nearest(columns[cut[i] : cut[i + 1]], weights[cut[i] : cut[i + 1]], NEIGHBOURS)
            votes[i, :2] = self.examples.vote(near, cosine)
            evidence[i] = list(zip(self.examples.ids[near].tolist(), cosine.tolist(), self.examples.toxic[near].tolist()))
        return self.probability(votes), evidence


def _bag_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches):
        rows, terms, counts = term_counts(batch.column("text"))
        cut = pa.array(np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("label"), pa.array(np.bincount(rows, counts, len(batch))), pa.ListArray.from_arrays(cut, pa.array(signed(terms))), pa.ListArray.from_arrays(cut, pa.array(counts.astype(np.int32)))],
            ["doc_id", "label", "size", "terms", "counts"])


def _frequency_rows(vocabulary: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, docs = np.zeros(len(vocabulary), np.int64), 0
        for batch in chunks(batches):
            _, terms, _ = term_counts(batch.column("text"))
            at = np.minimum(np.searchsorted(vocabulary, terms), len(vocabulary) - 1)
            total += np.bincount(at[vocabulary[at] == terms], minlength=len(vocabulary))
            docs += len(batch)
        term = np.append(np.arange(len(vocabulary)), -1)  # -1 counts the documents
        yield pa.RecordBatch.from_arrays([pa.array(term.astype(np.int32)), pa.array(np.append(total, docs))], ["term", "docs"])

    return rows


def _telling_terms(bags: DataFrame, clean: int, toxic: int) -> np.ndarray:
    """Sorted hashes of the terms that are much likelier in toxic examples, counted in Spark."""
    counts = bags.select("label", F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("seen"), F.sum("label").alias("bad"))
    lift = (F.col("bad") + 0.1) / (toxic + 1) / ((F.col("seen") - F.col("bad") + 0.5) / (clean + 1))
    chance = F.col("seen") * (toxic / max(1, clean + toxic))
    telling = counts.where((F.col("bad") - chance >= MIN_EXCESS * F.sqrt(chance)) & (lift >= MIN_LIFT))
    found = telling.orderBy(lift.desc(), "term").limit(MAX_TERMS).select("term").toArrow()
    return np.sort(found["term"].to_numpy().view(np.uint64))


def _known_rows(vocabulary: np.ndarray):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            terms, counts = (batch.column(c) for c in ("terms", "counts"))
            size = terms.value_lengths().to_numpy(zero_copy_only=False)
            row, flat = np.repeat(np.arange(len(batch)), size), terms.flatten().to_numpy().view(np.uint64)
            known = np.flatnonzero(np.isin(flat, vocabulary))
            cut = pa.array(np.searchsorted(row[known], np.arange(len(batch) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("doc_id", "label", "size")), *(pa.ListArray.from_arrays(cut, c.flatten().take(pa.array(known))) for c in (terms, counts))],
                ["doc_id", "label", "size", "terms", "counts"])

    return rows


def fit(labelled: DataFrame, corpus: DataFrame) -> ToxicityModel:
    """Fit on ``labelled`` (``doc_id``, ``text``, ``label`` 0 or 1).

    Every labelled row becomes an example, so pass a bounded number, as
    ``samples.labelled_texts`` returns.  Only their telling terms reach the driver.
    Document frequencies are counted over all of ``corpus`` (``text``).
    """
    schema = "doc_id long, label int, size double, terms array<long>, counts array<int>"
    bags = written(labelled.select("doc_id", "label", "text").mapInArrow(_bag_rows, schema))
    labels = {r["label"]: r["count"] for r in bags.groupBy("label").count().collect()}
    vocabulary = _telling_terms(bags, labels.get(0, 0), labels.get(1, 0))
    found = bags.mapInArrow(_known_rows(vocabulary), schema).toArrow().combine_chunks()
    found = found.take(pa.array(np.argsort(found["doc_id"].to_numpy(), kind="stable")))
    ids, toxic = found["doc_id"].to_numpy(), found["label"].to_numpy().astype(np.int64)
    lists = found["terms"].combine_chunks()
    rows = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy(zero_copy_only=False)) if len(ids) else np.zeros(0, np.int64)
    terms, counts = lists.flatten().to_numpy().view(np.uint64), found["counts"].combine_chunks().flatten().to_numpy()

    idf = np.ones(len(vocabulary))
    if len(vocabulary):
        seen = dict(corpus.select(F.col("text").cast("string")).mapInArrow(_frequency_rows(vocabulary), "term int, docs long").groupBy("term").agg(F.sum("docs")).collect())
        idf = np.log((1 + seen.get(-1, 0)) / (1 + np.array([seen.get(i, 0) for i in range(len(vocabulary))]))) + 1
    empty = Examples.build(vocabulary, idf, ids, toxic, *(np.zeros(0, t) for t in (np.int64, np.int64, float)))
    examples = Examples.build(vocabulary, idf, ids, toxic, *empty.vectors(rows, terms, counts))
    votes = np.zeros((len(ids), 3))
    votes[:, 2] = _density(rows, counts, found["size"].to_numpy())
    for i in range(len(ids)):
        a, b = examples.row_at[i : i + 2]
        if b > a:
            votes[i, :2] = examples.vote(*examples.nearest(examples.columns[a:b], examples.weights[a:b], NEIGHBOURS, without=i))
    return ToxicityModel(examples, _logistic(votes, toxic))


def _score_rows(model: ToxicityModel, names: list[str]):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chunks(batches):
            score, evidence = model.score(batch.column("text"))
            near = pa.array([[{"doc_id": d, "cosine": c, "label": t} for d, c, t in e] for e in evidence],
                            pa.list_(pa.struct([("doc_id", pa.int64()), ("cosine", pa.float64()), ("label", pa.int32())])))
            yield pa.RecordBatch.from_arrays([*(batch.column(n) for n in names), pa.array(score), near], [*names, "toxicity", "evidence"])

    return rows


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``toxicity`` (0 to 1) and ``evidence``, the nearest examples with cosine and label.

    Null and empty texts, and texts without any telling term, get the probability
    of a document that is near no example.  The two names are taken over if
    ``docs`` has them already; all its other columns stay.
    """
    docs = docs.drop("toxicity", "evidence")
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(_score_rows(model, docs.columns), f"{schema}, toxicity double, evidence array<struct<doc_id:long,cosine:double,label:int>>")
