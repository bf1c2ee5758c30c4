"""Keyed tables in parts, of which a merge rewrites only those it touches.

A row belongs to the part that the hash of its key names. The table's folder
holds the files of all parts and, as a small versioned table, the list of the
folders that are current. A merge writes the touched parts anew and then lists
them, so readers see either all of a merge or nothing of it, and a merge that
failed can be run again.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.session import new_run_id, path_join
from stratum.sources import sinks

PARTS = 32


def _part(keys: Sequence[str], parts: int) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(parts)).cast("int")


def _listed(spark: SparkSession, path: str) -> dict[int, str]:
    """Current folder of every part that has rows; one short row a part."""
    return {r["part"]: r["folder"] for r in sinks.current_version(spark, path_join(path, "parts")).collect()}


def _write(rows: DataFrame, path: str, keys: Sequence[str], parts: int, kept: dict[int, str]) -> None:
    spark, version = rows.sparkSession, path_join("data", f"v-{new_run_id()}")
    numbered = rows.withColumn("__part", _part(keys, parts))
    numbered.hint("rebalance", "__part").write.partitionBy("__part").parquet(path_join(path, version))
    written = [name for name in sinks.children(spark, path_join(path, version)) if name.startswith("__part=")]
    folders = kept | {int(name.split("=")[1]): path_join(version, name) for name in written}
    sinks.store_version(spark.createDataFrame(list(folders.items()), "part int, folder string").coalesce(1), path_join(path, "parts"))


def create(rows: DataFrame, path: str, keys: Sequence[str], parts: int = PARTS) -> None:
    """Store ``rows`` as a new keyed table. Later merges must name the same keys and number of parts."""
    _write(rows, path, keys, parts, {})


def exists(spark: SparkSession, path: str) -> bool:
    return sinks.table_exists(spark, path_join(path, "parts"))


def _read(like: DataFrame, path: str, folders: Sequence[str]) -> DataFrame:
    if not folders:
        return like.limit(0)
    return like.sparkSession.read.schema(like.schema).parquet(*(path_join(path, folder) for folder in folders))


def current(like: DataFrame, path: str) -> DataFrame:
    """All rows of the table, with the columns of ``like``."""
    return _read(like, path, list(_listed(like.sparkSession, path).values()))


def merge(changes: DataFrame, path: str, keys: Sequence[str], like: DataFrame,
          combine: Callable[[DataFrame, DataFrame], DataFrame], parts: int = PARTS) -> None:
    """Replace the rows of every part that has ``changes`` by ``combine(its rows, changes)``."""
    touched = {r[0] for r in changes.select(_part(keys, parts)).distinct().collect()}
    if touched:
        listed = _listed(changes.sparkSession, path)
        rows = _read(like, path, [folder for part, folder in listed.items() if part in touched])
        _write(combine(rows, changes), path, keys, parts, {p: f for p, f in listed.items() if p not in touched})
