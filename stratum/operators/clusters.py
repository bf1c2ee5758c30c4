"""Groups of rows that lie close together, by k-means over the whole table."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

PASSES = 100
# Centres that moved less than this in a pass have settled.
SETTLED = 1e-3
STARTS = 3


def clusters(df: DataFrame, columns: Sequence[str], k: int, store: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Rows without null or NaN in ``columns``, with ``cluster`` from 1 to ``k`` and ``distance`` to its mean.

    The best of a few starts counts. ``store`` writes a table and returns its
    rows; every pass reads them, and only the centres reach the driver. A table
    with fewer than ``k`` different rows has fewer clusters.
    """
    rows = store(df.dropna(subset=list(columns)), "clustered_rows")
    if rows.isEmpty():
        return rows.withColumns({"cluster": F.lit(1), "distance": F.lit(0.0)})
    points = VectorAssembler(inputCols=list(columns), outputCol="point").transform(rows)
    fits = [KMeans(k=k, featuresCol="point", predictionCol="cluster", maxIter=PASSES, tol=SETTLED, seed=seed).fit(points)
            for seed in range(1, STARTS + 1)]
    best = min(fits, key=lambda fit: fit.summary.trainingCost)
    found = best.transform(points).drop("point").withColumn("cluster", F.col("cluster") + 1)
    centres = found.groupBy("cluster").agg(*(F.avg(c).alias(f"centre_{c}") for c in columns))
    squares = sum(((F.col(c) - F.col(f"centre_{c}")) ** 2 for c in columns), F.lit(0.0))
    # One row per cluster, at most k.
    return found.join(F.broadcast(centres), "cluster").select(*rows.columns, "cluster", F.sqrt(squares).alias("distance"))
