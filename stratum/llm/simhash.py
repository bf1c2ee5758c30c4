"""Near-duplicate documents by SimHash fingerprints and ring-chain filtering.

A fingerprint has 64 bits, one majority vote a bit over the hashes of all word
shingles. Two documents are linked when their fingerprints differ in at most
two bits; linked documents form components.

Candidates come from the pigeonring principle. Cut the 64 bits into a ring of
segments. If two fingerprints differ in at most ``t`` bits, some start on the
ring exists from which every chain of ``l`` consecutive segments differs in at
most ``l * t / segments`` bits. The first segments of such a chain are equal,
which gives the join key; the longer chains prune before the Hamming check.

Only distinct fingerprints are compared, so exact copies cost one row. Where
very many fingerprints share a key, they are linked through their one-bit
neighbours: two fingerprints are within two bits exactly if they have such a
neighbour, or each other, in common. A neighbour joins at most 65 of them.

Null and empty texts have fingerprint zero and are linked like others. Null
ids stay in the result and never name a component unless it has no other id.
Repeated rows are kept; other input columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.components import components
from stratum.llm.tables import row_key, run_folder, stored
from stratum.llm.workers import tidy

SHINGLE_WORDS = 3
MAX_BITS = 2
SEGMENTS = 8
HASH_SEED = 42
# Keys shared by more fingerprints than this are linked by one-bit neighbours.
PAIRED_FINGERPRINTS = 64

_WIDTH = 64 // SEGMENTS
_EQUAL = (SEGMENTS - 1) // MAX_BITS  # segments that the budget forces to be equal
_BLOCK = 1 << 16  # shingles hashed at a time


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text as a signed 64-bit integer."""
    words = (text or "").encode("utf-8").lower().split()  # bytes: only A-Z and ASCII white space
    total = max(1, len(words) - shingle_words + 1) if words else 0
    votes = np.zeros(64, np.int64)
    for at in range(0, total, _BLOCK):
        block = words[at:at + _BLOCK + shingle_words - 1]
        shingles = zip(*(block[k:] for k in range(shingle_words))) if len(block) >= shingle_words else [block]
        hashes = [xxhash.xxh64_intdigest(b" ".join(s), HASH_SEED) for s in shingles]
        bits = np.unpackbits(np.array(hashes, ">u8").view(np.uint8)).reshape(-1, 64)
        votes += bits.sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > total).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, row key and fingerprint of every document (doc_id, text)."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle_words) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("key"), pa.array(found, pa.int64())],
                                             ["doc_id", "key", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), row_key().alias("key"), F.col("text").cast("string"))
            .mapInArrow(tidy(run), "doc_id long, key long, fingerprint long"))


def _rotated(bits: int) -> F.Column:
    value = F.col("fingerprint")
    return value if not bits else F.shiftleft(value, bits).bitwiseOR(F.shiftrightunsigned(value, 64 - bits))


def near_links(distinct: DataFrame, folder: str) -> DataFrame:
    """Links (a, b) that join all fingerprints within two bits of each other.

    Pairs of crowded keys are replaced by links to the smallest fingerprint
    around a common neighbour, which leaves the components as they are.
    """
    chains = F.array(*(F.struct(F.lit(i).alias("start"), _rotated(i * _WIDTH).alias("ring")) for i in range(SEGMENTS)))
    keyed = distinct.select("fingerprint", F.explode(chains).alias("c")).select(
        "fingerprint", "c.start", "c.ring", F.shiftrightunsigned("c.ring", 64 - _EQUAL * _WIDTH).alias("key"))
    shared = stored(keyed.withColumn("n", F.count("*").over(Window.partitionBy("start", "key"))).where("n > 1"),
                    folder, "shared-keys")

    few = shared.where(F.col("n") <= PAIRED_FINGERPRINTS)
    a, b = few.alias("a"), few.alias("b")
    differing = F.col("a.ring").bitwiseXOR(F.col("b.ring"))
    within = F.bit_count(differing) <= MAX_BITS
    for length in range(_EQUAL + 1, SEGMENTS):
        chain = F.shiftrightunsigned(differing, 64 - length * _WIDTH)
        within = (F.bit_count(chain) <= length * MAX_BITS // SEGMENTS) & within
    pairs = a.join(b, (F.col("a.start") == F.col("b.start")) & (F.col("a.key") == F.col("b.key"))
                   & (F.col("a.fingerprint") < F.col("b.fingerprint")) & within)

    crowded = shared.where(F.col("n") > PAIRED_FINGERPRINTS).select("fingerprint").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.shiftleft(F.lit(1).cast("long"), i) for i in range(64)))
    around = crowded.select("fingerprint", F.explode(F.transform(flips, lambda f: f.bitwiseXOR(F.col("fingerprint"))))
                            .alias("neighbour"))
    met = around.groupBy("neighbour").agg(F.min("fingerprint").alias("a"), F.collect_set("fingerprint").alias("all"))
    return (pairs.select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))
            .union(met.where(F.size("all") > 1).select("a", F.explode("all").alias("b")).where("a != b")))


def _grouped(docs: DataFrame, shingle_words: int) -> DataFrame:
    """doc_id, key, fingerprint, component_id and root (a fingerprint that only this component has) of every document."""
    folder = run_folder(docs.sparkSession, "simhash")
    prints = stored(fingerprints(docs, shingle_words), folder, "fingerprints")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), folder, "distinct")
    roots = components(near_links(distinct, folder), folder).withColumnRenamed("node", "fingerprint")
    labelled = (distinct.join(roots, "fingerprint", "left")
                .withColumn("root", F.coalesce("root", "fingerprint")))
    smallest = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    named = labelled.join(smallest, "root").select("fingerprint", "component_id", "root")
    return prints.join(named, "fingerprint").select("doc_id", "key", "fingerprint", "component_id", "root")


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, fingerprint and component_id (the smallest doc_id linked) of every document."""
    return _grouped(docs, shingle_words).drop("key", "root")


def keep_one(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents without near-duplicates: one row of each component stays.

    That is the row with the smallest id; rows without an id come last. Rows are
    told apart by id and text, so different texts under one id, or without an
    id, are judged each by itself.
    """
    first = (_grouped(docs, shingle_words).groupBy("root")
             .agg(F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")).alias("row"))
             .select(F.col("row.key").alias("__key")))
    kept = docs.withColumn("__key", row_key()).join(first, "__key", "left_semi").dropDuplicates(["__key"])
    return kept.select(docs.columns)
