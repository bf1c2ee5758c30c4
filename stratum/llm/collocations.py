"""Collocations of up to four words, counted on a weighted de Bruijn graph.

Nodes are three words in a row, edges four: the edge "a b c d" leads from
"a b c" to "b c d" and weighs as much as its phrase occurs. Only edges are
counted in the text. All shorter counts follow from them:

* a node occurs as often as text leaves it, plus once for every piece of text
  that ends there; two words and single words follow in the same way;
* chains of frequent edges without a branch are compacted into paths, the fixed
  expressions of the corpus. Each phrase of four words names its path.

Most phrases of a text are too rare to matter. A first pass over the texts adds
up occurrences in a sketch: slots of fixed number, each shared by many phrases. A
phrase whose slot stays below the limit is rare for certain. The second pass
counts a phrase only as far as its beginnings may be frequent, and text ends
there for the graph. Rare phrases that share a full slot are counted on and
dropped later, so results are exact whatever the size of the corpus. The larger
it is for the number of slots, the more rare phrases are counted.

Pieces end at line breaks and at ``.,;:!?``; words are parted by spaces and tabs;
A to Z are lower-cased. Null texts count as empty, a null language is ``und``.
Ids aren't used: repeated rows count each time. An empty table gives no rows.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.tables import run_folder, stored

WORDS = 4  # of the longest phrase
MIN_COUNT = 30
MIN_SHARE = 80  # percent of a phrase's occurrences within one longer phrase that make it part of that
TOP = 2000
SLOTS = 1 << 25  # of the sketch: a byte each in every worker, a bit each in the broadcast
_PART = 1 << 15  # slots merged together
_FLUSH = 400_000  # different phrases that a task counts before it passes them on
_CHUNK = 200_000  # words handled together

_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ\t.,;:!?\x0b\x0c\r", b"abcdefghijklmnopqrstuvwxyz \n\n\n\n\n\n\n\n\n")


class _Hashes(dict):
    """Hashes of words, remembered."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > _FLUSH:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def _chunks(texts: Iterable[str | None]) -> Iterator[tuple[list[bytes], np.ndarray]]:
    """Words of whole pieces, and for each word how many its piece has from there on."""
    words, sizes = [], []

    def chunk() -> tuple[list[bytes], np.ndarray]:
        return words, np.repeat(np.cumsum(sizes, dtype=np.int64), sizes) - np.arange(len(words))

    for text in texts:
        for piece in (text or "").encode("utf-8").translate(_LOWER).split(b"\n"):
            found = piece.split()
            if found:
                words += found
                sizes.append(len(found))
                if len(words) >= _CHUNK:
                    yield chunk()
                    words, sizes = [], []
    if words:
        yield chunk()


def _slots(words: list[bytes], hashes: _Hashes, slots: int) -> Iterator[np.ndarray]:
    """The slots of the phrases of one, two, three and four words that start at each word."""
    single = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    phrase = single
    for size in range(1, WORDS + 1):
        if size > 1:
            phrase = (phrase ^ (phrase >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            phrase[:1 - size] += single[size - 1:]
        yield ((phrase ^ (phrase >> np.uint64(32))) & np.uint64(slots - 1)).astype(np.int64)


def possibly_frequent(texts: DataFrame, min_count: int, slots: int) -> bytes:
    """A bit for every slot whose phrases occur ``min_count`` times or more together."""
    limit, part_slots = min(min_count, 255), min(_PART, slots)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sketch, hashes = np.zeros(slots, np.uint8), _Hashes()
        for words, left in _chunks(text.as_py() for batch in batches for text in batch.column("text")):
            found = np.concatenate([found[left >= size] for size, found in enumerate(_slots(words, hashes, slots), 1)])
            found, times = np.unique(found, return_counts=True)
            sketch[found] = np.minimum(sketch[found] + times, 255)
        for part, values in enumerate(sketch.reshape(-1, part_slots)):
            if values.any():
                yield pa.RecordBatch.from_arrays([pa.array([part]), pa.array([pa.compress(values.tobytes(), "zstd", asbytes=True)])], ["part", "counts"])

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, total = None, np.zeros(part_slots, np.int64)

        def merged() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([current]), pa.array([np.packbits(total >= limit, bitorder="little").tobytes()])], ["part", "bits"])

        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist()):
                if current not in (None, part):
                    yield merged()
                    total[:] = 0
                current = part
                total += np.frombuffer(pa.decompress(counts, part_slots, "zstd"), np.uint8)
        if current is not None:
            yield merged()

    parts = (texts.mapInArrow(add, "part long, counts binary").repartition("part").sortWithinPartitions("part")
             .mapInArrow(merge, "part long, bits binary"))
    whole, size = bytearray(slots // 8), part_slots // 8
    for row in parts.collect():  # together at most the whole map
        whole[row["part"] * size:(row["part"] + 1) * size] = row["bits"]
    return bytes(whole)


def edges(texts: DataFrame, min_count: int, slots: int = SLOTS) -> DataFrame:
    """lang, phrase and n of the possibly frequent text of up to four words that starts at each word.

    Words that are rare themselves count for the empty phrase.
    """
    marks = texts.sparkSession.sparkContext.broadcast(possibly_frequent(texts, min_count, slots))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequent, hashes = np.frombuffer(marks.value, np.uint8), _Hashes()
        counts: dict[str, Counter] = {}

        def passed_on(lang: str) -> pa.RecordBatch:
            found = counts.pop(lang)
            return pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(found), pa.string()), pa.array(list(found), pa.binary()).cast(pa.string()),
                 pa.array(list(found.values()), pa.int64())], ["lang", "phrase", "n"])

        for batch in batches:
            langs = batch.column("lang").to_pylist()
            for lang in dict.fromkeys(langs):
                for words, left in _chunks(text.as_py() for own, text in zip(langs, batch.column("text")) if own == lang):
                    sizes, going_on = np.zeros(len(words), np.int8), np.ones(len(words), bool)
                    for size, at in enumerate(_slots(words, hashes, slots), 1):
                        going_on &= (left >= size) & (frequent[at >> 3] >> (at & 7) & 1 == 1)
                        sizes += going_on
                    counter = counts.setdefault(lang, Counter())
                    counter[b""] += int((sizes == 0).sum())
                    for size in range(1, WORDS + 1):
                        starts = np.flatnonzero(sizes == size).tolist()
                        counter.update([b" ".join(words[i:i + size]) for i in starts])
                    if len(counter) > _FLUSH or len(counts) > _FLUSH // 1000:
                        yield from map(passed_on, list(counts))
        yield from map(passed_on, list(counts))

    return texts.mapInArrow(run, "lang string, phrase string, n long").groupBy("lang", "phrase").agg(F.sum("n").alias("n"))


def _size(phrase: str) -> Column:
    spaces = F.char_length(phrase) - F.char_length(F.replace(F.col(phrase), F.lit(" "), F.lit("")))
    return F.when(F.col(phrase) == "", 0).otherwise(spaces + 1)


def _first(phrase: str, words: int | Column) -> Column:
    """The first words of a phrase; its last ones for a number below zero."""
    return F.call_function("substring_index", F.col(phrase), F.lit(" "), words if isinstance(words, Column) else F.lit(words))


def phrase_counts(edges: DataFrame, min_count: int) -> DataFrame:
    """lang, phrase, size and n of every phrase of one to four words that occurs often enough."""
    level = edges.where(F.col("size") == WORDS).select("lang", "phrase", "n")
    levels = [level.withColumn("size", F.lit(WORDS))]
    for size in range(WORDS - 1, 0, -1):
        # What leaves a node, and the text that ends at it.
        ends = edges.where(F.col("size") == size).select("lang", "phrase", "n")
        level = (level.select("lang", _first("phrase", size).alias("phrase"), "n").union(ends)
                 .groupBy("lang", "phrase").agg(F.sum("n").alias("n")))
        levels.append(level.withColumn("size", F.lit(size)))
    return reduce(DataFrame.union, levels).where(F.col("n") >= min_count)


def paths(frequent: DataFrame, folder: str) -> DataFrame:
    """Frequent edges compacted into paths: lang, phrase, path (its first edge) and path_place, from 0.

    A node with one frequent edge in and one out continues a path. Each step
    doubles how far an edge sees back, so a path takes as many steps as its
    length has binary digits. Rings without a way in have no first edge and are left out.
    """
    ends = frequent.select("lang", "phrase", _first("phrase", WORDS - 1).alias("source"), _first("phrase", 1 - WORDS).alias("target"))
    into = ends.groupBy("lang", F.col("target").alias("node")).agg(F.count("*").alias("n"), F.min("phrase").alias("before"))
    out = ends.groupBy("lang", F.col("source").alias("node")).agg(F.count("*").alias("n"), F.min("phrase").alias("phrase"))
    joined = into.where("n = 1").drop("n").join(out.where("n = 1").drop("n"), ["lang", "node"]).drop("node")
    back = stored(ends.select("lang", "phrase").join(joined, ["lang", "phrase"], "left").select(
        "lang", "phrase", F.coalesce("before", "phrase").alias("path"), F.col("before").isNotNull().cast("long").alias("path_place"),
        F.col("before").isNull().alias("done")), folder, "paths-0")
    open_before, step = None, 0
    while (still_open := back.where("not done").count()) not in (0, open_before):
        open_before, step = still_open, step + 1
        seen = back.select("lang", F.col("phrase").alias("path"), F.col("path").alias("further"),
                           F.col("path_place").alias("more"), F.col("done").alias("arrived"))
        back = stored(back.where("done").union(
            back.where("not done").join(seen, ["lang", "path"]).select(
                "lang", "phrase", F.col("further").alias("path"), (F.col("path_place") + F.col("more")).alias("path_place"),
                F.col("arrived").alias("done"))), folder, f"paths-{step}")
    return back.where("done").drop("done")


def _exact(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(20,0)")


def scored(counts: DataFrame) -> DataFrame:
    """Phrases of two words or more with the counts l and r of their weakest cut and its score.

    Phrases that mostly occur within one longer phrase are left out.
    """
    phrases = counts.where("size > 1")
    cuts = phrases.withColumn("k", F.explode(F.sequence(F.lit(1), F.col("size") - 1)))
    single = counts.select("lang", "phrase", "n")
    whole = (cuts.withColumns({"first": _first("phrase", F.col("k")), "rest": _first("phrase", F.col("k") - F.col("size"))})
             .join(single.select("lang", F.col("phrase").alias("first"), F.col("n").alias("l")), ["lang", "first"])
             .join(single.select("lang", F.col("phrase").alias("rest"), F.col("n").alias("r")), ["lang", "rest"]))
    score = F.expr("cast(2000000 as decimal(7,0)) * cast(n as decimal(20,0)) div (cast(l as decimal(20,0)) + cast(r as decimal(20,0)))")
    weakest = whole.groupBy("lang", "phrase", F.col("n").alias("a")).agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    words = F.split("phrase", " ")
    inner = F.flatten(F.transform(F.sequence(F.lit(2), F.col("size") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.col("size") - size + 1), lambda at: F.array_join(F.slice(words, at, size), " "))))
    longer = phrases.where("size > 2").select("lang", F.explode(inner).alias("phrase"), "n").groupBy("lang", "phrase").agg(F.max("n").alias("within"))
    part_of_longer = F.coalesce(100 * _exact("within") >= MIN_SHARE * _exact("a"), F.lit(False))
    return (weakest.join(longer, ["lang", "phrase"], "left").where(~part_of_longer)
            .select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score"))


def _best(phrases: DataFrame, top: int) -> DataFrame:
    """The first ``top`` phrases of each language with their rank; first within shares of bounded size."""
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    shares = phrases.withColumn("share", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    few = (shares.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order)))
           .where(F.col("rank") <= top).drop("share", "rank"))
    return few.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)


def collocations(docs: DataFrame, min_count: int = MIN_COUNT, top: int = TOP, slots: int = SLOTS) -> DataFrame:
    """The best phrases of each language of documents (text, lang).

    Returns lang, rank, phrase, a (its count), l and r (counts of its two parts
    at the weakest cut), n (all words of the language), score, and for phrases of
    four words path and path_place, the fixed expression they belong to. ``slots``
    is the size of the sketch, a power of two.
    """
    folder = run_folder(docs.sparkSession, "collocations")
    texts = docs.select(F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"), F.col("text").cast("string").alias("text"))
    graph = stored(edges(texts, min_count, slots).withColumn("size", _size("phrase")), folder, "edges")
    totals = graph.groupBy("lang").agg(F.sum("n").alias("total"))  # every word starts one phrase
    counts = stored(phrase_counts(graph, min_count), folder, "counts")
    best = _best(scored(counts), top)
    compacted = paths(counts.where(F.col("size") == WORDS), folder)
    return (best.join(totals, "lang").join(compacted, ["lang", "phrase"], "left")
            .select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score", "path", "path_place"))
