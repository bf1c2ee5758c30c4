"""Upserts and versioned tables over plain Parquet.

A versioned table is a base snapshot (version 0) plus a change feed whose rows
carry the full new state of a key and a ``version`` number. No deletes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class ConflictingChangesError(ValueError):
    """Raised when one key has two different source rows in one upsert."""


def conflicting_keys(source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys with more than one distinct source row."""
    return (source.distinct().groupBy(*keys)
                  .agg(F.count(F.lit(1)).alias("rows"))
                  .where(F.col("rows") > 1))


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str],
           source_only: Sequence[str] = (), target_only: Sequence[str] = ()) -> DataFrame:
    """Replace matched keys with the source row and insert new keys.

    Columns present on both sides take the source value for keys in the
    source. ``target_only`` columns keep the target value (null for inserted
    keys); ``source_only`` columns are null for untouched target rows. Exact
    repeats in the source count once; a key with two different source rows
    raises ``ConflictingChangesError`` before anything is written.
    Applying the same source twice gives the same table.
    """
    keys = list(keys)
    src = source.distinct()
    if not conflicting_keys(src, keys).limit(1).isEmpty():
        raise ConflictingChangesError(f"source repeats keys {keys} with different rows")
    shared = [c for c in target.columns if c in src.columns and c not in keys]
    t = target.alias("t")
    s = src.withColumn("__in_source", F.lit(True)).alias("s")
    joined = t.join(s, keys, "full_outer")
    in_source = F.col("s.__in_source").isNotNull()
    cols: list[Column] = [F.col(k) for k in keys]
    cols += [F.when(in_source, F.col(f"s.{c}")).otherwise(F.col(f"t.{c}")).alias(c) for c in shared]
    cols += [F.col(f"t.{c}").alias(c) for c in target_only]
    cols += [F.col(f"s.{c}").alias(c) for c in source_only]
    return joined.select(*cols)


def versioned_rows(base: DataFrame, changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Base rows as version 0 plus distinct change rows, on common ``columns``."""
    base_rows = base.select(*columns).withColumn("version", F.lit(0).cast("bigint"))
    change_rows = changes.select(*columns, F.col("version").cast("bigint")).distinct()
    return base_rows.unionByName(change_rows)


def as_of_version(rows: DataFrame, keys: Sequence[str], version: int) -> DataFrame:
    """State of each key at ``version``: its row of the highest version <= ``version``.

    The latest row is picked with ``max(struct(version, ...))`` in a grouped
    aggregate, so each task pre-reduces its rows before the shuffle.
    """
    keys = list(keys)
    payload = [c for c in rows.columns if c not in keys and c != "version"]
    latest = F.max(F.struct(F.col("version"), *[F.col(c) for c in payload])).alias("__latest")
    picked = (rows.where(F.col("version") <= F.lit(version))
                  .groupBy(*keys).agg(latest))
    return picked.select(*keys, *[F.col("__latest").getField(c).alias(c) for c in payload],
                         F.col("__latest").getField("version").alias("version"))


def version_history(rows: DataFrame, keys: Sequence[str], changed_at: str | None = None) -> DataFrame:
    """Per version: keys first seen there (inserted) and keys seen before (updated).

    A key's versions are few (one row per version after deduplication), so the
    window that finds its first version holds a bounded number of rows.
    """
    keys = list(keys)
    pairs = rows.select(*keys, "version").distinct()
    first = F.min("version").over(Window.partitionBy(*keys))
    flagged = pairs.withColumn("__first", first)
    counts = (flagged.groupBy("version")
                     .agg(F.count_if(F.col("version") == F.col("__first")).cast("bigint").alias("rows_inserted"),
                          F.count_if(F.col("version") > F.col("__first")).cast("bigint").alias("rows_updated")))
    if changed_at is None:
        return counts.orderBy("version")
    stamps = rows.groupBy("version").agg(F.max(changed_at).alias("last_change_at"))
    return counts.join(stamps, "version", "left").orderBy("version")
