"""Document quality learned from preferences between documents.

A Bradley-Terry model gives every document a score such that the difference of
two scores is the log-odds that the first is the better one. The score is
linear in features of the text; its weights come from all pairs of a good and a bad
labelled document, by logistic loss on the difference of their features. A
quantile of the labelled documents' scores then divides good from bad.

The pairs are never listed. Documents of one kind whose scores lie close together
count as equally strong, so the loss of all pairs follows from sums over narrow
ranges of scores, which Spark's tasks add up anew for each step of the fit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fleetpulse.llm.storage import stored
from fleetpulse.llm.words import split_words, text_batches

#: Width of the ranges of scores; each takes its mean score, so that deviations within it cancel out.
RANGE = 1 / 16
#: Score of a document on the border between good and bad.
BORDER = 0.3

_MARKS = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
_KIND = np.zeros(256, np.intp)  # 0: lower case letters and control characters
_KIND[65:91], _KIND[48:58], _KIND[32], _KIND[10], _KIND[128:] = 1, 2, 3, 4, 5
_KIND[np.frombuffer(_MARKS, np.uint8)] = np.arange(6, 6 + len(_MARKS))
_KINDS = 6 + len(_MARKS)
FEATURES = _KINDS + 4


def features(texts: pa.Array) -> np.ndarray:
    """One row of features per text: character mix, word length, repetition and size."""
    words = split_words(texts)
    size = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64)
    n = len(size)
    kinds = np.bincount(np.repeat(np.arange(n) * _KINDS, size) + _KIND[words.data], minlength=n * _KINDS).reshape(n, _KINDS)
    counts, owner = words.counts, words.owner
    again = np.zeros(len(owner), bool)
    again[1:] = (words.hashes[1:] == words.hashes[:-1]) & (owner[1:] == owner[:-1])
    total = np.maximum(counts, 1)
    more = [np.bincount(owner, again, n) / total, np.bincount(owner, words.end - words.begin, n) / total / 10, np.log1p(counts) / 10, counts == 0]
    # a few odd characters say little about a very short text
    return np.column_stack([np.sqrt(kinds / (size + 100)[:, None]), *more])


@dataclass
class PreferenceModel:
    """Weights of the features, and the score that divides good from bad."""

    weights: np.ndarray
    border: float

    def score(self, x: np.ndarray) -> np.ndarray:
        """Between 0 and 1; ``BORDER`` on the border."""
        log_odds = x @ self.weights - self.border + np.log(BORDER / (1 - BORDER))
        return 1 / (1 + np.exp(-np.clip(log_odds, -500, 500)))


def _features_of(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.concatenate([np.zeros(0), *[np.asarray(c.flatten()) for c in pa.table(batch).column("x").chunks]]).reshape(-1, FEATURES)


def _summed(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct keys in order, and the sum of each one's rows."""
    order = np.argsort(keys, kind="stable")
    found, first = np.unique(keys[order], return_index=True)
    return found, np.add.reduceat(rows[order], first)


def _range_sums(labelled: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per kind and range of scores: its key (odd for good documents), and its documents, total score and total features."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sums = np.zeros(0, np.int64), np.zeros((0, FEATURES + 2))
        for batch in batches:
            if batch.num_rows:
                x = _features_of(batch)
                scores = x @ weights
                rows = np.column_stack([np.ones(len(x)), scores, x])
                keys, sums = _summed(np.append(keys, _keys(scores, batch.column("label"))), np.concatenate([sums, rows]))
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(list(sums), pa.list_(pa.float64()))], ["key", "sums"])

    found = labelled.mapInArrow(add_up, "key long, sums array<double>").toArrow()
    rows = np.array(found.column("sums").combine_chunks().flatten()).reshape(-1, FEATURES + 2)
    return _summed(found.column("key").to_numpy(), rows) if len(rows) else (np.zeros(0, np.int64), rows)


def _keys(scores: np.ndarray, labels: pa.Array) -> np.ndarray:
    return 2 * np.floor(scores / RANGE).astype(np.int64) + labels.to_numpy(zero_copy_only=False)


def _weighted_squares(labelled: DataFrame, weights: np.ndarray, keys: np.ndarray, influence: np.ndarray) -> np.ndarray:
    """Sum of all documents' outer products of features, each times the influence of its kind and range."""

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((FEATURES, FEATURES))
        for batch in batches:
            x = _features_of(batch)
            at = np.searchsorted(keys, _keys(x @ weights, batch.column("label")))
            total += (x * influence[np.minimum(at, len(keys) - 1)][:, None]).T @ x
        yield pa.RecordBatch.from_arrays([pa.array([total.ravel()], pa.list_(pa.float64()))], ["squares"])

    found = labelled.mapInArrow(add_up, "squares array<double>").toArrow().column("squares").combine_chunks()
    return np.array(found.flatten()).reshape(-1, FEATURES, FEATURES).sum(axis=0)


def _border(labelled: DataFrame, weights: np.ndarray, bad: int) -> float:
    """The score between the lowest ``bad`` documents and the others, to a thousandth where they lie closer."""

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array(_features_of(batch) @ weights)], ["score"])

    scores = labelled.mapInArrow(score, "score double").groupBy(F.floor(F.col("score") * 1000).alias("step"))
    steps = scores.agg(F.count(F.lit(1)).alias("n"), F.min("score").alias("low"), F.max("score").alias("high")).orderBy("step").toArrow()
    n, low, high = (steps.column(c).to_numpy() for c in ("n", "low", "high"))
    below = np.cumsum(n)
    at = int(np.searchsorted(below, bad))  # holds the highest of the lowest
    if below[at] == bad:
        return float(high[at] + low[at + 1]) / 2
    return float(high[at] - (high[at] - low[at]) * (below[at] - bad) / n[at])


def fit_preferences(labelled: DataFrame, penalty: float = 1e-3) -> PreferenceModel:
    """Fit the weights on all pairs of a good and a bad document.

    ``labelled`` holds ``label``, 1 for good and 0 for bad, and the features ``x``; it is
    read several times. The border is the quantile of all scores that matches the share of bad
    documents. Without documents of both kinds nothing can be preferred: every document then
    scores just above the border.
    """
    weights = np.zeros(FEATURES)
    for _ in range(30):  # Newton's method on a convex loss
        keys, sums = _range_sums(labelled, weights)
        good = keys % 2 == 1
        if good.all() or not good.any():
            return PreferenceModel(np.zeros(FEATURES), -1e-9)
        n, strength, x = sums[:, 0], sums[:, 1] / sums[:, 0], sums[:, 2:]
        pairs = n[good].sum() * n[~good].sum()
        p = 1 / (1 + np.exp(np.clip(strength[good][:, None] - strength[~good], -500, 500)))  # that the bad one is preferred
        slope = ((p @ n[~good]) @ x[good] - (n[good] @ p) @ x[~good]) / pairs - penalty * weights
        doubt, influence = p * (1 - p), np.zeros(len(keys))
        influence[good], influence[~good] = doubt @ n[~good], n[good] @ doubt
        both = x[good].T @ doubt @ x[~good]
        curve = (_weighted_squares(labelled, weights, keys, influence) - both - both.T) / pairs + penalty * np.eye(FEATURES)
        step = np.linalg.solve(curve, slope)
        weights = weights + step
        if np.abs(step).max() < 1e-4:
            break
    weights = np.round(weights, 9)  # so that the order in which tasks' sums arrive does not show
    return PreferenceModel(weights, round(_border(labelled, weights, int(n[~good].sum())), 9))


def learn_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> PreferenceModel:
    """Fit the model on the whole texts of all documents labelled 0 or 1.

    Null labels and labels of unknown documents are left out.
    """
    known = labels.where(F.col(id_col).isNotNull() & F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    schema = T.StructType([T.StructField("id", docs.schema[id_col].dataType), T.StructField("x", T.ArrayType(T.DoubleType()))])

    def describe(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = [features(t) for t in text_batches(batch.column("text"))]
            if x:
                values = np.concatenate(x)
                lists = pa.FixedSizeListArray.from_arrays(pa.array(values.ravel()), FEATURES).cast(pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column("id"), lists], schema.names)

    # described before the join, which then moves no texts
    described = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(describe, schema)
    return fit_preferences(stored(described.join(known, "id").select("label", "x"), "quality-features"))


def score_quality(docs: DataFrame, model: PreferenceModel, text_col: str = "text", score_col: str = "score") -> DataFrame:
    """Add the score of every whole text to ``docs``; a column of that name is replaced.

    A null text scores like an empty one. Rows and their other columns stay as they are.
    """
    rows = docs.drop(score_col)
    schema = T.StructType([*rows.schema.fields, T.StructField(score_col, T.DoubleType())])
    place = rows.columns.index(text_col)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [model.score(features(t)) for t in text_batches(batch.column(place))]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(np.concatenate(scores or [np.zeros(0)]))], schema.names)

    return rows.mapInArrow(score, schema)


def keep_good(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` on the good side of the border, by a model learned from ``labels``."""
    named = docs.withColumnsRenamed({"score": "_score"}) if "score" in docs.columns else docs
    scored = score_quality(named, learn_quality(docs, labels, id_col, text_col), text_col)
    return scored.where(F.col("score") >= BORDER).drop("score").toDF(*docs.columns)
