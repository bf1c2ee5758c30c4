"""Removal of long passages that occur more than once in a corpus.

A byte is removed if a string of ``length`` bytes that covers it also starts
anywhere else, in another document or in the same one. All occurrences go.
Matches never cross documents and are judged on the input.

Suffix sorting finds the repeats, in blocks of bounded size that Spark spreads:

1. Every string of ``length`` bytes has an anchor: its 16 bytes of smallest
   hash, with about half a string of what stands before them or, where they
   stand too early for that, behind them. Equal strings have equal anchors.
   Neighbouring strings mostly share theirs, and together make a segment of a
   document.
2. Segments are counted by anchor and content. Anchors that occur once can't
   hold a repeat and are dropped. Of equal segments one goes on, with its count.
   Everything in a segment that was counted twice is a repeat.
3. Segments that share an anchor are sorted as one text by the two-stage suffix
   sort, if one of them was counted once. Neighbours in that order with a common
   prefix of ``length`` bytes are repeats.

An anchor with more different segments than a task should hold is not sorted:
the digests of its strings are counted by Spark instead, which is exact too.

Null texts count as empty. Repeated rows repeat each other. Texts under
``length`` bytes stay whole. All columns of the input pass through.

Word lengths differ, so one number of bytes can't say how many words make a long
passage. Given ``words``, the search takes a small ``length``, and of the
stretches it finds those go that hold more words than that or ``LENGTH`` bytes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.suffixes import common_prefixes, suffix_array
from stratum.llm.tables import run_folder, stored
from stratum.llm.workers import tidy

LENGTH = 400
_ANCHOR = 16
_CHUNK = 1 << 18  # strings of one document whose anchors are searched at a time
BLOCK_BYTES = 1 << 17  # segments are sorted together up to this size, which fits a core's cache
CROWDED_BYTES = 1 << 21  # an anchor with more bytes of different segments is counted by digests

_SEGMENT = "id long, hash long, first long, strings int, anchor long, segment long"


def _mixed(values: np.ndarray) -> np.ndarray:
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def segments(data: bytes, length: int = LENGTH) -> Iterator[tuple[int, int, int]]:
    """(first string, number of strings, anchor hash) of the segments of one text."""
    view, half = memoryview(data), (length - _ANCHOR) // 2

    def digest(begin: int, end: int) -> int:
        return xxhash.xxh3_64_intdigest(view[begin:end]) - 2**63

    for at in range(0, len(data) - length + 1, _CHUNK):
        hashes = np.frombuffer(data[at:at + _CHUNK + length - 1], np.uint8).astype(np.uint64) + np.uint64(1)
        for k in range(4):  # of 2, 4, 8 and 16 bytes
            hashes = _mixed(hashes[:-(1 << k)] * np.uint64(0x9E3779B97F4A7C15) + hashes[1 << k:])
        smallest = (hashes & ~np.uint64(0x1FFFFF)) | np.arange(len(hashes), dtype=np.uint64)
        reach, span = length - _ANCHOR + 1, 1
        while 2 * span <= reach:
            smallest = np.minimum(smallest[:-span], smallest[span:])
            span *= 2
        if span < reach:
            smallest = np.minimum(smallest[:span - reach], smallest[reach - span:])
        starts = np.flatnonzero(np.append(True, smallest[1:] != smallest[:-1]))
        ends = np.append(starts[1:], len(smallest))
        places = (smallest[starts] & np.uint64(0x1FFFFF)).astype(np.int64)
        middles = np.clip(places - half + 1, starts, ends)  # strings before it hold what precedes the anchor
        for begin, middle, end, place in (np.stack([starts, middles, ends, places], 1) + at).tolist():
            if begin < middle:
                yield begin, middle - begin, digest(place - half, place + _ANCHOR)
            if middle < end:
                yield middle, end - middle, digest(place, place + length - half)


def _segmented(texts: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for key, digest, data in zip(batch.column("id").to_pylist(), batch.column("hash").to_pylist(), batch.column("data")):
                data = data.as_py()
                view = memoryview(data)
                rows += [(key, digest, first, n, anchor, xxhash.xxh3_64_intdigest(view[first:first + n + length - 1]) - 2**63)
                         for first, n, anchor in segments(data, length)]
            columns = list(zip(*rows)) or [[]] * 6
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int32() if k == 3 else pa.int64()) for k, c in enumerate(columns)],
                ["id", "hash", "first", "strings", "anchor", "segment"])

    return texts.mapInArrow(tidy(run), _SEGMENT)


def _with_bytes(wanted: DataFrame, texts: DataFrame, length: int) -> DataFrame:
    """The bytes of segments, cut from a document that has them."""
    lists = wanted.groupBy("id", "hash").agg(F.collect_list(F.struct("first", "strings", "anchor", "segment", "n", "load")).alias("s"))
    cut = F.transform("s", lambda s: F.struct(
        s["anchor"].alias("anchor"), s["segment"].alias("segment"), s["n"].alias("n"), s["load"].alias("load"),
        F.substring(F.col("data"), (s["first"] + 1).cast("int"), s["strings"] + length - 1).alias("data")))
    return texts.join(lists, ["id", "hash"]).select(F.explode(cut).alias("s")).select("s.*")


def _ranges(flags: np.ndarray) -> list[dict[str, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
    return [{"a": int(a), "b": int(b)} for a, b in edges.reshape(-1, 2)]


def repeated_strings(parts: list[bytes], counts: list[int], length: int) -> list[np.ndarray]:
    """For each part, which of its strings of ``length`` bytes occur again in any part."""
    text = np.zeros(sum(map(len, parts)) + len(parts), np.uint16)
    begins = np.cumsum([0] + [len(p) + 1 for p in parts])
    for begin, part in zip(begins, parts):
        text[begin:begin + len(part)] = np.frombuffer(part, np.uint8)
        text[begin:begin + len(part)] += 1  # zero ends a part
    order = suffix_array(text, length)
    shared = common_prefixes(text, order, length) >= length
    again = np.zeros(len(text), bool)
    again[order] = shared | np.append(shared[1:], False)
    return [again[b:b + len(p) - length + 1] | (n > 1) for b, p, n in zip(begins, parts, counts)]


_FOUND = "anchor long, segment long, ranges array<struct<a:int,b:int>>"


def _sorted_repeats(cut: DataFrame, length: int) -> DataFrame:
    """Ranges of repeated strings in each segment, by suffix sorting."""
    def solve(rows: list[tuple[int, int, int, bytes]]) -> pa.RecordBatch:
        parts = [r[3] for r in rows]
        # A part that ends within another part's string can't match across its end.
        found = repeated_strings(parts, [r[2] for r in rows], length) if rows else []
        return pa.RecordBatch.from_arrays(
            [pa.array([r[0] for r in rows], pa.int64()), pa.array([r[1] for r in rows], pa.int64()),
             pa.array([_ranges(f) for f in found], pa.list_(pa.struct([("a", pa.int32()), ("b", pa.int32())])))],
            ["anchor", "segment", "ranges"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "segment", "n", "data"))):
                if size >= BLOCK_BYTES and row[0] != rows[-1][0]:
                    yield solve(rows)
                    rows, size = [], 0
                rows.append(row)
                size += len(row[3])
        yield solve(rows)

    return (cut.select("anchor", "segment", "n", "data").repartition("anchor")
            .sortWithinPartitions("anchor").mapInArrow(tidy(run), _FOUND))


def _counted_repeats(cut: DataFrame, length: int) -> DataFrame:
    """The same for segments of crowded anchors, by counting digests."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, segment, n, data in zip(*(batch.column(c).to_pylist() for c in ("anchor", "segment", "n", "data"))):
                digests = [xxhash.xxh3_128_digest(data[i:i + length]) for i in range(len(data) - length + 1)]
                size = len(digests)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([anchor] * size, pa.int64()), pa.array([segment] * size, pa.int64()),
                     pa.array([n] * size, pa.int64()), pa.array(range(size), pa.int32()), pa.array(digests, pa.binary())],
                    ["anchor", "segment", "n", "at", "digest"])

    strings = cut.select("anchor", "segment", "n", "data").mapInArrow(
        run, "anchor long, segment long, n long, at int, digest binary")
    again = strings.groupBy("digest").agg(F.sum("n").alias("total")).where("total > 1")
    ranges = F.transform(F.collect_set("at"), lambda i: F.struct(i.alias("a"), (i + 1).alias("b")))
    return strings.join(again, "digest").groupBy("anchor", "segment").agg(ranges.alias("ranges"))


_SPANS = "array<struct<begin:long,end:long>>"
_CUT = f"struct<kept:binary,removed:{_SPANS}>"


def _without(data: pd.Series, spans: pd.Series, words: int | None) -> pd.DataFrame:
    kept, removed = [], []
    for text, found in zip(data, spans):
        merged: list[list[int]] = []
        for begin, end in sorted((s["begin"], s["end"]) for s in ([] if found is None else found)):
            if merged and begin <= merged[-1][1]:
                merged[-1][1] = max(merged[-1][1], end)
            else:
                merged.append([begin, end])
        merged = [[a, b] for a, b in merged if words is None or b - a >= LENGTH or len(text[a:b].split()) > words]
        edges = [0, *(x for span in merged for x in span), len(text)]
        kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
        removed.append([{"begin": int(a), "end": int(b)} for a, b in merged])
    return pd.DataFrame({"kept": kept, "removed": removed})


def without_repeats(docs: DataFrame, length: int = LENGTH, name: str = "cut", words: int | None = None) -> DataFrame:
    """All columns of ``docs`` (doc_id, text) with ``cut``, or another ``name``: kept bytes and removed spans."""
    def cut_out(data: pd.Series, spans: pd.Series) -> pd.DataFrame:
        return _without(data, spans, words)

    folder = run_folder(docs.sparkSession, "passages")
    data = F.coalesce(F.col("text").cast("string").cast("binary"), F.lit("").cast("binary"))
    texts = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)).alias("id"), F.xxhash64(data).alias("hash"), data.alias("data"))
    placed = stored(_segmented(texts.where(F.octet_length("data") >= length), length), folder, "segments")

    counted = placed.groupBy("anchor", "segment").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "hash", "first", "strings")).alias("place"))
    together = Window.partitionBy("anchor")
    shared = stored(counted.withColumns({"all": F.sum("n").over(together), "fewest": F.min("n").over(together),
                                         "load": F.sum(F.col("place.strings") + length - 1).over(together)})
                    .where("`all` > 1").select("anchor", "segment", "n", "fewest", "load", "place.*"), folder, "shared")
    cut = stored(_with_bytes(shared.where("fewest = 1").drop("fewest"), texts, length), folder, "shared-segments")
    everything = F.array(F.struct(F.lit(0).alias("a"), F.col("strings").alias("b")))
    found = stored(_sorted_repeats(cut.where(F.col("load") <= CROWDED_BYTES), length).union(
        _counted_repeats(cut.where(F.col("load") > CROWDED_BYTES), length)).where(F.size("ranges") > 0).union(
        shared.where("fewest > 1").select("anchor", "segment", everything.alias("ranges"))), folder, "repeats")

    spans = F.transform("ranges", lambda r: F.struct((F.col("first") + r["a"]).alias("begin"),
                                                     (F.col("first") + r["b"] + length - 1).alias("end")))
    removed = (placed.join(found, ["anchor", "segment"]).select("id", "hash", spans.alias("s")).groupBy("id", "hash")
               .agg(F.flatten(F.collect_list("s")).alias("__spans"))
               .withColumnsRenamed({"id": "__id", "hash": "__hash"}))
    keyed = docs.withColumns({"__id": F.coalesce(F.col("doc_id").cast("long"), F.lit(-1)), "__hash": F.xxhash64(data)})
    joined = keyed.join(removed, ["__id", "__hash"], "left")
    # Only texts with repeats go to Python, and only once: a filter on a deterministic result would compute it again.
    without = F.pandas_udf(cut_out, _CUT).asNondeterministic()
    repeats = F.col("__spans").isNotNull()
    cut = without(F.when(repeats, data).otherwise(F.lit("").cast("binary")), "__spans")
    whole = F.struct(data.alias("kept"), F.array().cast(_SPANS).alias("removed"))
    return joined.select(*docs.columns, F.when(repeats, cut).otherwise(whole).alias(name))


def _decoded(column: pd.Series) -> pd.Series:
    return column.map(lambda data: data.decode("utf-8", "ignore"), na_action="ignore")


def readable(data: F.Column) -> F.Column:
    """Bytes as text, without characters that a cut left incomplete."""
    return F.pandas_udf(_decoded, "string").asNondeterministic()(data)  # computed once, also under a filter
