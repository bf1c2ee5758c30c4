"""Toxicity categories by a chain of linear classifiers.

Each category has a ridge-regularised logistic model over the presence of
marker words and the text statistics. Categories are predicted in a fixed
order, and each model also sees the log odds of the categories before it. In
training those come from models that did not see the document (out-of-fold
predictions), so that later models learn from errors as they will meet them.

The chain is fitted on a bounded sample of labelled documents and scores all.
Marker words are those whose document counts differ most between the labels.
Null texts count as empty; every row is scored. Rows with a null label are not
learned from, and a category of one class only keeps its share as score.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.statistics import NAMES, text_statistics
from stratum.llm.tables import run_folder, stored

# Labelled documents the chain is fitted on: those with the smallest id hashes.
SAMPLE_DOCUMENTS = 6000
MARKER_WORDS = 300  # for each category
FOLDS = 4
THRESHOLD = 0.35  # probability from which a category is predicted
RIDGE = 0.3
STEPS = 300

_WORD = re.compile(r"[^\W\d_]+")


def distinct_words(text: str | None) -> set[str]:
    return set(_WORD.findall((text or "").lower()))


class Logistic:
    """Logistic regression with a ridge penalty.

    Every step solves with an upper bound of the curvature, which needs one
    factorization and can't overshoot where classes are easy to separate.
    """

    def __init__(self, x: np.ndarray, y: np.ndarray, ridge: float = RIDGE):
        share = (y.sum() + 0.5) / (len(y) + 1)
        self.weights = np.append(np.zeros(x.shape[1]), np.log(share / (1 - share)))
        if 0 < y.sum() < len(y):
            x, penalty = np.c_[x, np.ones(len(x))], np.append(np.full(x.shape[1], ridge), 1e-6)
            solve = np.linalg.inv(x.T @ x / 4 + np.diag(penalty))
            for _ in range(STEPS):
                p = 1 / (1 + np.exp(-np.clip(x @ self.weights, -30, 30)))
                step = solve @ (x.T @ (p - y) + penalty * self.weights)
                self.weights = self.weights - step
                if np.abs(step).max() < 1e-4:
                    break

    def log_odds(self, x: np.ndarray) -> np.ndarray:
        return np.clip(x @ self.weights[:-1] + self.weights[-1], -30, 30)


def inputs(markers: dict[str, int], statistics: list[list[float]], words: list[set[str] | list[str]]) -> np.ndarray:
    """A row a document: its statistics, then a 1 for each marker word present."""
    x = np.zeros((len(words), len(NAMES) + len(markers)))
    for row, numbers, present in zip(x, statistics, words):
        row[:len(NAMES)] = numbers
        row[[len(NAMES) + markers[w] for w in present if w in markers]] = 1
    return x


class Chain:
    """Models of all categories, in order."""

    def __init__(self, markers: dict[str, int], x: np.ndarray, labels: np.ndarray):
        self.markers = markers
        dense = x[:, :len(NAMES)]
        self.mean, self.spread = (dense.mean(0), dense.std(0) + 1e-6) if len(x) else (np.zeros(len(NAMES)), 1.0)
        x, self.models = self._scaled(x), []
        folds = np.arange(len(x)) % FOLDS
        for y in labels.T:
            out = np.zeros(len(x))
            for k in range(FOLDS):
                out[folds == k] = Logistic(x[folds != k], y[folds != k]).log_odds(x[folds == k])
            self.models.append(Logistic(x, y))
            x = np.c_[x, out]

    def _scaled(self, x: np.ndarray) -> np.ndarray:
        return np.c_[(x[:, :len(NAMES)] - self.mean) / self.spread, x[:, len(NAMES):]]

    def probabilities(self, x: np.ndarray) -> list[np.ndarray]:
        x, found = self._scaled(x), []
        for model in self.models:
            odds = model.log_odds(x)
            found.append(1 / (1 + np.exp(-odds)))
            x = np.c_[x, odds]
        return found


def fit(docs: DataFrame, labels: DataFrame, categories: list[str]) -> Chain:
    """Fit on ``labels``: doc_id and one 0/1 column a category, in chain order."""
    sample = (labels.select("doc_id", *(F.col(c).cast("int") for c in categories)).dropna()
              .dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_DOCUMENTS))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column("text")]
            columns = [pa.array([text_statistics(t) for t in texts], pa.list_(pa.float64())),
                       pa.array([sorted(distinct_words(t)) for t in texts], pa.list_(pa.string()))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns, *(batch.column(c) for c in categories)],
                                             ["doc_id", "statistics", "words", *categories])

    described = stored(
        docs.select("doc_id", F.col("text").cast("string")).join(F.broadcast(sample), "doc_id").mapInArrow(
            describe, "doc_id long, statistics array<double>, words array<string>, "
            + ", ".join(f"{c} int" for c in categories)),
        run_folder(docs.sparkSession, "toxicity"), "sample")
    totals = described.agg(F.count("*").alias("n"), *(F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in categories)).first()
    counts = (described.select(F.explode("words").alias("word"), *categories).groupBy("word")
              .agg(F.count("*").alias("n"), *(F.sum(c).alias(c) for c in categories)).where("n > 2"))
    words: set[str] = set()
    for c in categories:
        share = totals[c] / max(totals["n"], 1)
        surprise = F.abs(F.col(c) - F.col("n") * share) / F.sqrt(F.col("n") * (share * (1 - share) + 1e-9))
        words |= {r.word for r in counts.orderBy(surprise.desc(), "word").limit(MARKER_WORDS).collect()}
    markers = {w: i for i, w in enumerate(sorted(words))}
    rows = described.select("doc_id", "statistics", F.array_intersect(
        "words", F.array(*map(F.lit, markers)) if markers else F.lit(None).cast("array<string>")).alias("words"),
        *categories).collect()
    rows.sort(key=lambda r: r.doc_id)
    x = inputs(markers, [r.statistics for r in rows], [r.words or [] for r in rows])
    return Chain(markers, x, np.array([[r[c] for c in categories] for r in rows], float).reshape(-1, len(categories)))


def score(docs: DataFrame, chain: Chain, categories: list[str]) -> DataFrame:
    """doc_id and the probability of every category for every document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.as_py() for t in batch.column("text")]
            found = []
            for at in range(0, len(texts), 1000):
                part = texts[at:at + 1000]
                found.append(chain.probabilities(inputs(
                    chain.markers, [text_statistics(t) for t in part], [distinct_words(t) for t in part])))
            columns = [pa.array(np.concatenate(c)) for c in zip(*found)] or [pa.array([], pa.float64())] * len(categories)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], ["doc_id", *categories])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(run, "doc_id long, " + ", ".join(f"{c} double" for c in categories)))
