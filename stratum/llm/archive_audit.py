"""Fixity audit of web archives by hash trees.

The records of an archive lie at ascending offsets. Hashes of the records in
one range of offsets, in order, make a leaf of the archive's tree, and every
sixteen neighbouring nodes make one of the next level. Two replicas are
compared from their roots down: only branches whose hashes differ are opened,
and only records in differing leaves are compared one by one.

Null contents hash as empty but differ from an empty record. Records without
an archive name or offset have a place of their own (null) and are compared
like others. Identical records at one place count as often as they occur. An
empty replica lacks all records; two empty ones agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import run_folder, stored

LEAF_BITS = 16  # a leaf covers 64 KiB of an archive
FANOUT_BITS = 4


def _differing(nodes: DataFrame) -> DataFrame:
    """Places of a level whose hashes differ between the replicas."""
    sides = [F.max(F.when(F.col("copy") == c, F.col("digest"))) for c in (0, 1)]
    return (nodes.groupBy("archive", "place").agg(sides[0].alias("a"), sides[1].alias("b"))
            .where(~F.col("a").eqNullSafe(F.col("b"))).select("archive", "place"))


def _inside(nodes: DataFrame, parents: DataFrame, bits: int) -> DataFrame:
    """The nodes below the given places."""
    return nodes.alias("n").join(
        parents.alias("p"), F.col("n.archive").eqNullSafe(F.col("p.archive"))
        & F.shiftright("n.place", bits).eqNullSafe(F.col("p.place")), "left_semi")


def audit(primary: DataFrame, replica: DataFrame) -> DataFrame:
    """Records that differ between two replicas (archive, offset, record_id, content).

    Returns archive, offset, record_id, finding (changed, missing or extra in
    the replica) and the hashes expected and found.
    """
    folder = run_folder(primary.sparkSession, "fixity")
    digest = F.sha2(F.coalesce(F.concat(F.lit("+").cast("binary"), F.col("content").cast("binary")),
                               F.lit("").cast("binary")), 256)
    hashed = [df.select(F.lit(c).alias("copy"), "archive", F.col("offset").cast("long").alias("place"), "record_id",
                        digest.alias("digest")) for c, df in ((0, primary), (1, replica))]
    records = stored(hashed[0].union(hashed[1]), folder, "records")

    def level_above(nodes: DataFrame, bits: int) -> DataFrame:
        ordered = F.array_sort(F.collect_list(F.struct("place", "digest")))
        return (nodes.groupBy("copy", "archive", F.shiftright("place", bits).alias("place"))
                .agg(F.sha2(F.to_json(ordered), 256).alias("digest")))

    levels, bits = [records], LEAF_BITS
    span = (records.agg(F.max("place")).first()[0] or 0) >> LEAF_BITS
    levels.append(stored(level_above(records, LEAF_BITS), folder, "level-1"))
    while span:
        span >>= FANOUT_BITS
        levels.append(stored(level_above(levels[-1], FANOUT_BITS), folder, f"level-{len(levels)}"))

    suspects = _differing(levels[-1])
    for nodes in reversed(levels[1:-1]):
        suspects = _differing(_inside(nodes, suspects, FANOUT_BITS))
    suspects = stored(suspects, folder, "differing-leaves")

    copies = _inside(records, suspects, bits).groupBy("archive", "place", "digest").agg(
        F.sum(F.when(F.col("copy") == 0, 1).otherwise(-1)).alias("surplus"), F.min("record_id").alias("record_id"))
    sides = copies.where("surplus != 0").groupBy("archive", "place").agg(
        F.min(F.when(F.col("surplus") > 0, F.struct("digest", "record_id"))).alias("a"),
        F.min(F.when(F.col("surplus") < 0, F.struct("digest", "record_id"))).alias("b"))
    finding = F.when(F.col("b").isNull(), "missing").when(F.col("a").isNull(), "extra").otherwise("changed")
    return sides.select("archive", F.col("place").alias("offset"), F.coalesce("a.record_id", "b.record_id").alias("record_id"),
                        finding.alias("finding"), F.col("a.digest").alias("expected"), F.col("b.digest").alias("found"))
