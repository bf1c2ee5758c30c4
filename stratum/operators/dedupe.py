"""Keep one row per key, chosen by an explicit total order.

The survivor is found with ``min(struct(order..., payload...))`` in a grouped
aggregate rather than ``row_number()`` over a window. The aggregate combines
rows inside each task before the shuffle, so a key held by a third of the
table costs one partial row per task instead of sending all its rows to one
task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                  descending: bool = False) -> DataFrame:
    """One row per distinct ``keys`` (null is one group): the smallest by ``order``.

    ``order`` should make rows of a key unique; where it does not, the
    remaining columns break the tie, so the choice is still deterministic.
    With ``descending`` the largest row by ``order`` survives.
    """
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    order_cols = [F.col(o) if isinstance(o, str) else o for o in order]
    ranked = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order_cols)],
                      *[F.col(c).alias(c) for c in payload])
    pick = F.max(ranked) if descending else F.min(ranked)
    best = df.groupBy(*keys).agg(pick.alias("__best"))
    return best.select(*keys, *[F.col("__best").getField(c).alias(c) for c in payload]).select(*df.columns)


def repeated_key_rows(df: DataFrame, key: str) -> DataFrame:
    """Rows whose non-null ``key`` occurs more than once, with ``copies`` per key.

    The repeated keys are found with a partially aggregated count (one small
    row per key and task before the shuffle); only the rows of those keys are
    kept for the next grouping. The key table is derived from the whole input,
    so it is joined without a hint and adaptive execution broadcasts it at
    runtime when it turns out small.
    """
    repeated = (df.where(F.col(key).isNotNull())
                  .groupBy(key).agg(F.count(F.lit(1)).alias("copies"))
                  .where(F.col("copies") > 1))
    return df.join(repeated, key, "inner")


def repeat_summary(df: DataFrame, key: str, payload: Sequence[str]) -> DataFrame:
    """Per repeated key: ``copies`` (rows) and ``distinct_rows`` (distinct ``payload``)."""
    rows = repeated_key_rows(df, key)
    distinct = rows.groupBy(key, "copies", *payload).agg(F.count(F.lit(1)).alias("__n"))
    return (distinct.groupBy(key, "copies")
                    .agg(F.count(F.lit(1)).alias("distinct_rows"))
                    .select(key, F.col("copies").cast("bigint").alias("copies"), "distinct_rows"))
