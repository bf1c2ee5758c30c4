"""Text quality by a regularised quadratic discriminant.

Each class of labelled documents is a Gaussian over transformed statistics of
the text. Its covariance is shrunk towards its diagonal and kept as a Cholesky
factor. A score is the posterior probability of label 1: the difference of the
two log densities, from Mahalanobis distances, and the class shares. Sums and
products for the fit are aggregated in Spark over all labelled documents.

Null texts count as empty; every row gets a score. Null labels and ids that
match no document are passed over. If a class has no documents, all scores
equal the share of label 1, or one half without labels.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.statistics import NAMES, with_statistics
from stratum.llm.tables import row_key, run_folder, stored

SHRINKAGE = 0.1
THRESHOLD = 0.3


@dataclass
class Gaussian:
    """One class: log share, mean, inverse Cholesky factor and log determinant."""

    log_share: float
    mean: np.ndarray
    whiten: np.ndarray
    log_det: float

    @classmethod
    def of(cls, share: float, mean: np.ndarray, covariance: np.ndarray, shrinkage: float) -> "Gaussian":
        spread = np.diag(np.diag(covariance) + 1e-3)
        factor = np.linalg.cholesky((1 - shrinkage) * covariance + shrinkage * spread + 1e-3 * np.eye(len(mean)))
        return cls(float(np.log(share)), mean, np.linalg.inv(factor), 2 * float(np.log(np.diag(factor)).sum()))

    def log_density(self, x: np.ndarray) -> np.ndarray:
        distance = (((x - self.mean) @ self.whiten.T) ** 2).sum(axis=1)
        return self.log_share - 0.5 * (distance + self.log_det)


@dataclass
class Discriminant:
    """Both classes, or the share of label 1 where one of them is missing."""

    classes: tuple[Gaussian, Gaussian] | None
    share: float

    def score(self, x: np.ndarray) -> np.ndarray:
        if self.classes is None:
            return np.full(len(x), self.share)
        low, high = (c.log_density(x) for c in self.classes)
        return 1 / (1 + np.exp(np.clip(low - high, -500, 500)))


def fit(labelled: DataFrame, shrinkage: float = SHRINKAGE) -> Discriminant:
    """Fit on rows (x, label); only one row of sums a class reaches the driver."""
    size = len(NAMES)
    x = [F.col("x")[i] for i in range(size)]
    sums = [F.sum(v) for v in x] + [F.sum(x[i] * x[j]) for i in range(size) for j in range(i, size)]
    rows = {r[0]: r[1:] for r in labelled.where("label in (0, 1)").groupBy("label").agg(F.count("*"), *sums).collect()}
    total = sum(r[0] for r in rows.values())
    share = rows[1][0] / total if 1 in rows else 0.0 if total else 0.5
    if len(rows) < 2:
        return Discriminant(None, share)

    def gaussian(n: int, *values: float) -> Gaussian:
        mean, products = np.array(values[:size]) / n, np.zeros((size, size))
        products[np.triu_indices(size)] = np.array(values[size:]) / n
        products += np.triu(products, 1).T
        return Gaussian.of(n / total, mean, products - np.outer(mean, mean), shrinkage)

    return Discriminant((gaussian(*rows[0]), gaussian(*rows[1])), share)


def score(docs: DataFrame, labels: DataFrame, shrinkage: float = SHRINKAGE) -> DataFrame:
    """doc_id and score (0 to 1) of every document, learned from labels (doc_id, label)."""
    statistics = stored(with_statistics(docs), run_folder(docs.sparkSession, "quality"), "statistics")
    model = fit(statistics.join(labels.select("doc_id", "label"), "doc_id"), shrinkage)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = np.array(batch.column("x").to_pylist(), float).reshape(-1, len(NAMES))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(model.score(x))], ["doc_id", "score"])

    return statistics.mapInArrow(run, "doc_id long, score double")


def accepted(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """The documents with at least this score; rows that lack an id or share one are judged each by itself."""
    known = docs.select("doc_id", row_key().alias("key")).join(labels.select("doc_id", "label"), "doc_id")
    scored = score(docs.select(row_key().alias("doc_id"), "text"), known.select(F.col("key").alias("doc_id"), "label").distinct())
    rejected = scored.where(F.col("score") < threshold).select(F.col("doc_id").alias("__key")).distinct()
    return docs.withColumn("__key", row_key()).join(rejected, "__key", "left_anti").select(docs.columns)
