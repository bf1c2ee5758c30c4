"""Sorted reports, top-k rows and top-k groups.

``orderBy(...).limit(k)`` is planned as a take-ordered operator: every task
keeps only its own k best rows, so no full sort or single-task gather of the
input happens.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def top_rows(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """The k first rows by ``order`` (make the order total to fix ties)."""
    return df.orderBy(*order).limit(k)


def group_totals(df: DataFrame, key: str | Sequence[str], measures: Sequence[Column]) -> DataFrame:
    keys = [key] if isinstance(key, str) else list(key)
    return df.groupBy(*keys).agg(*measures)


def top_groups(df: DataFrame, key: str | Sequence[str], measures: Sequence[Column],
               order: Sequence[Column], k: int, having: Column | None = None) -> DataFrame:
    """Aggregate per key, keep groups passing ``having``, return the k first by ``order``."""
    grouped = group_totals(df, key, measures)
    if having is not None:
        grouped = grouped.where(having)
    return top_rows(grouped, order, k)


def above_mean(df: DataFrame, column: str) -> DataFrame:
    """Rows strictly above the mean of ``column`` (nulls ignored).

    The mean is a scalar subquery evaluated by Spark; nothing is collected.
    """
    mean = df.agg(F.avg(column)).scalar()
    return df.where(F.col(column) > mean)
