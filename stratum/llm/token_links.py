"""Which tokens of one tokenizer stand for which tokens of another.

Two tokenizers cut the same bytes. A token of the one is linked to every token
of the other that shares bytes with it. How well a link holds is the number of
documents in which its two tokens are linked anywhere.

These numbers come from an inverted index over pairs of tokens. Documents are
numbered in blocks. For every pair a block keeps a bitmap of the documents that
hold it, and one more bitmap for each binary digit of how much more than once
they hold it. A bitmap is a list of document numbers where that is shorter.
Blocks share no documents, so the popcounts of their bitmaps add up to that of
the bitmaps joined by OR. The index is then read backwards: each posting brings
the score of its pair to its documents, block by block.

A block is bounded by its links, so tasks hold no more of a large corpus than of
a small one. Only a single document with more links makes a larger block.

Null and empty texts have no tokens, nor have texts that a tokenizer doesn't
give back byte by byte. Null and repeated ids and repeated rows are documents
like any other. An empty table gives no rows. Other columns are ignored.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import run_folder, stored

BLOCK_LINKS = 4_000_000
BLOCK_DOCUMENTS = 1 << 16
_TEXT_BYTES = 1 << 18  # texts handled together; larger arrays cost more a byte

_DOCUMENT = pa.struct([("slot", pa.int32()), ("doc_id", pa.int64()), ("n_a", pa.int64()), ("n_b", pa.int64()),
                       ("n_groups", pa.int64()), ("n_links", pa.int64()), ("groups", pa.string())])
_POSTING = pa.struct([("pair", pa.int64()), ("plane", pa.int32()), ("n", pa.int32()), ("slots", pa.binary())])
_INDEX = ("block long, document struct<slot:int,doc_id:long,n_a:long,n_b:long,n_groups:long,n_links:long,groups:string>, "
          "posting struct<pair:long,plane:int,n:int,slots:binary>")
_PAIR = 1 << 31  # pair = token of the first * _PAIR + token of the second


def byte_alphabet() -> dict[str, int]:
    """The characters that byte-level vocabularies write for bytes: visible ones for themselves."""
    visible = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


# How byte-level vocabularies part a text into words.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_LONG_SPACE = re.compile(r"\s{10000}")


class TokenizerPair:
    """A byte-level tokenizer and a piece tokenizer, with the bytes of all their tokens."""

    def __init__(self, byte_file: str, piece_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark already runs one worker a core
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.first = Tokenizer.from_file(byte_file)
        self.first.encode_special_tokens = True  # their names in a text are plain text
        self.second = SentencePieceProcessor(model_file=piece_file)
        alphabet = byte_alphabet()
        names = (self.first.id_to_token(i) or "" for i in range(self.first.get_vocab_size()))
        pieces = ((i, self.second.id_to_piece(i)) for i in range(self.second.get_piece_size()))
        self.bytes = ([bytes(alphabet[c] for c in name) if set(name) <= alphabet.keys() else name.encode() for name in names],
                      [bytes([int(p[3:-1], 16)]) if self.second.is_byte(i) else p.replace("▁", " ").encode() for i, p in pieces])
        self.lengths = tuple(np.array([len(b) for b in known], np.int64) for known in self.bytes)

        # Where merges count up like the ids they make, ids are all that the faster encoder needs.
        with open(byte_file, encoding="utf-8") as source:
            model = json.load(source)["model"]
        made = [model["vocab"]["".join(m) if isinstance(m, list) else m.replace(" ", "", 1)] for m in model["merges"]]
        ranks = {self.bytes[0][i]: i for i in model["vocab"].values()}
        self.fast = Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}) if made == sorted(made) else None

    def _first_ids(self, text: str) -> list[int]:
        if self.fast is None or _LONG_SPACE.search(text):  # which would overflow its stack
            return self.first.encode(text, add_special_tokens=False).ids
        return self.fast.encode_ordinary(text)

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Ids by both tokenizers, none where one of them changes the bytes. The first gets a space in front."""
        spaced = [f" {text}" for text in texts]
        pairs = list(zip(map(self._first_ids, spaced), self.second.encode(texts, num_threads=1)))
        # The first tokenizer only ever merges bytes, the second may change some.
        same = [text and b"".join(map(self.bytes[1].__getitem__, ids)) == whole.encode("utf-8")
                for text, whole, (_, ids) in zip(texts, spaced, pairs)]
        return [pair if kept else ([], []) for pair, kept in zip(pairs, same)]


@dataclass
class Links:
    """Linked tokens of several documents, in text order."""

    document: np.ndarray
    first: np.ndarray
    second: np.ndarray
    n_tokens: tuple[np.ndarray, np.ndarray]
    n_groups: np.ndarray
    groups: list[str]  # the groups of each document as text


@lru_cache
def _digits(size: int) -> np.ndarray:
    """Decimal digits of the numbers below ``size``, one row each, filled up with zero bytes."""
    return np.arange(size).astype("S").view(np.uint8).reshape(size, -1)


def linked(encoded: list[tuple[list[int], list[int]]], lengths: tuple[np.ndarray, np.ndarray]) -> Links:
    """Links and groups of documents given as ids of both tokenizers."""
    sizes = np.array([(len(a), len(b)) for a, b in encoded], np.int64).reshape(-1, 2)
    ids = [np.array(list(chain.from_iterable(pair[side] for pair in encoded)), np.int64) for side in (0, 1)]
    ends = [np.cumsum(length[i]) for length, i in zip(lengths, ids)]
    total = int(ends[0][-1]) if len(ends[0]) else 0
    cut = np.zeros((2, total + 1), bool)
    for side in (0, 1):
        cut[side, ends[side]] = True
    # Between two neighbouring cuts of either tokenizer lies exactly one link.
    cut = cut[:, np.flatnonzero(cut[0] | cut[1])]
    token = np.cumsum(cut, axis=1) - cut
    both = cut[0] & cut[1]
    group = np.cumsum(both) - both
    groups_of = [group[cut[side]] for side in (0, 1)]
    n_groups_all = int(both.sum())
    # Documents end with a group, so those of their tokens tell how many they have.
    last = np.cumsum(sizes[:, 0])
    upto = np.where(last > 0, np.append(groups_of[0], -1)[last - 1] + 1, 0)
    n_groups = np.diff(np.append(0, upto))
    document = np.repeat(np.arange(len(encoded)), sizes.sum(axis=1) - n_groups)

    # Text of the groups: first tokens, bar, second tokens, semicolon.
    counts = [np.bincount(g, minlength=n_groups_all) for g in groups_of]
    before = [np.cumsum(counts[1]) - counts[1], np.cumsum(counts[0])]
    digits = [_digits(len(known)) for known in lengths]
    written = np.zeros((len(ids[0]) + len(ids[1]), max(d.shape[1] for d in digits) + 1), np.uint8)
    for side, closing in ((0, b"|"), (1, b";")):
        g = groups_of[side]
        places = np.arange(len(g)) + before[side][g]
        written[places, :digits[side].shape[1]] = digits[side][ids[side]]
        written[places, -1] = np.where(np.append(g[1:] != g[:-1], True)[:len(g)], closing[0], ord(","))
    bounds = np.cumsum(np.append(0, sizes.sum(axis=1)))
    texts = [written[a:b][written[a:b] > 0][:-1].tobytes().decode() for a, b in zip(bounds, bounds[1:])]
    return Links(document, ids[0][token[0]], ids[1][token[1]], (sizes[:, 0].copy(), sizes[:, 1].copy()), n_groups, texts)


def _packed(keys: np.ndarray, plane: int, documents: int) -> Iterator[pa.StructArray]:
    """One bitmap a pair of the documents in ``keys``, which are sorted."""
    pairs, slots = keys // BLOCK_DOCUMENTS, (keys % BLOCK_DOCUMENTS).astype("<u2")
    starts = np.flatnonzero(np.append(True, pairs[1:] != pairs[:-1])[:len(pairs)])
    n = np.diff(np.append(starts, len(pairs)))
    dense = 2 * n > (documents + 7) // 8
    offsets = np.append(0, np.cumsum(2 * n[~dense])).astype(np.int32)
    lists = pa.BinaryArray.from_buffers(
        pa.binary(), len(offsets) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(slots[np.repeat(~dense, n)])])
    bitmaps = []
    for start, size in zip(starts[dense], n[dense]):
        flags = np.zeros(documents, bool)
        flags[slots[start:start + size]] = True
        bitmaps.append(np.packbits(flags).tobytes())
    for chosen, bits in ((~dense, lists), (dense, pa.array(bitmaps, pa.binary()))):
        yield pa.StructArray.from_arrays(
            [pa.array(pairs[starts][chosen]), pa.array(np.full(chosen.sum(), plane, np.int32)),
             pa.array(n[chosen].astype(np.int32)), bits], fields=list(_POSTING))


def postings(keys: np.ndarray, documents: int) -> Iterator[pa.StructArray]:
    """Postings of a block from one key a link: pair * BLOCK_DOCUMENTS + document.

    Plane 0 has the documents with the pair, plane k those in which the number
    of links beyond the first has binary digit k - 1.
    """
    keys, times = np.unique(keys, return_counts=True)
    yield from _packed(keys, 0, documents)
    for digit in range(int(times.max(initial=1) - 1).bit_length()):
        yield from _packed(keys[(times - 1) >> digit & 1 == 1], digit + 1, documents)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[list[int | None], list[str]]]:
    """Ids and texts of the rows, some bytes of text at a time."""
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
            ids.append(doc_id)
            texts.append(text.as_py() or "")
            size += len(texts[-1])
            if size >= _TEXT_BYTES or len(ids) == 1000:
                yield ids, texts
                ids, texts, size = [], [], 0
    if ids:
        yield ids, texts


_pairs: dict[tuple[str, str], TokenizerPair] = {}


def _tokenizers(byte_file: str, piece_file: str) -> TokenizerPair:
    """This worker's tokenizers."""
    if (byte_file, piece_file) not in _pairs:
        _pairs[byte_file, piece_file] = TokenizerPair(byte_file, piece_file)
    return _pairs[byte_file, piece_file]


def _plain(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))


def token_groups(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """doc_id and groups of every document (doc_id, text): ``a1,a2|b1;a3|b2,b3``.

    A group is the shortest stretch of text after which both tokenizers cut.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both = _tokenizers(byte_file, piece_file)
        for ids, texts in _texts(batches):
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids, pa.int64()), pa.array(linked(both.encode(texts), both.lengths).groups)], ["doc_id", "groups"])

    return _plain(docs).mapInArrow(run, "doc_id long, groups string")


def index(docs: DataFrame, byte_file: str, piece_file: str) -> DataFrame:
    """The documents in blocks, and a posting for every pair and plane of a block.

    The result must be stored before use, since another run may form other blocks.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        both, block, documents, links, size = _tokenizers(byte_file, piece_file), TaskContext.get().partitionId() << 32, 0, [], 0

        def rows(documents: pa.StructArray, postings: pa.StructArray) -> pa.RecordBatch:
            n = max(len(documents), len(postings))
            return pa.RecordBatch.from_arrays([pa.array(np.full(n, block)), documents, postings], ["block", "document", "posting"])

        def closed() -> Iterator[pa.RecordBatch]:
            for found in postings(np.concatenate(links), documents):
                for at in range(0, len(found), 100_000):
                    part = found[at:at + 100_000]
                    yield rows(pa.nulls(len(part), _DOCUMENT), part)

        for ids, texts in _texts(batches):
            found = linked(both.encode(texts), both.lengths)
            sizes = np.bincount(found.document, minlength=len(ids))
            if documents and (size + len(found.document) > BLOCK_LINKS or documents + len(ids) > BLOCK_DOCUMENTS):
                yield from closed()
                block, documents, links, size = block + 1, 0, [], 0
            digests = [hashlib.sha256(groups.encode()).hexdigest() if groups else "" for groups in found.groups]
            own = [np.arange(documents, documents + len(ids), dtype=np.int32), pa.array(ids, pa.int64()),
                   *found.n_tokens, found.n_groups, sizes, pa.array(digests, pa.string())]
            yield rows(pa.StructArray.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in own], fields=list(_DOCUMENT)),
                       pa.nulls(len(ids), _POSTING))
            links.append((found.first * _PAIR + found.second) * BLOCK_DOCUMENTS + found.document + documents)
            documents, size = documents + len(ids), size + len(found.document)
        if documents:
            yield from closed()

    return _plain(docs).mapInArrow(run, _INDEX)


def pair_counts(index: DataFrame) -> DataFrame:
    """first, second, documents and links of every pair of linked tokens, and whether it is ``best``.

    The best pairs of a first token are those in the most documents.
    """
    times = F.when(F.col("plane") == 0, 1).otherwise(F.call_function("shiftleft", F.lit(1).cast("long"), F.col("plane") - 1))
    counted = (index.where("posting is not null").select("posting.pair", "posting.plane", "posting.n").groupBy("pair")
               .agg(F.sum(F.when(F.col("plane") == 0, F.col("n"))).alias("documents"), F.sum(times * F.col("n")).alias("links")))
    pairs = counted.withColumn("first", F.shiftright("pair", 31))
    most = pairs.groupBy("first").agg(F.max("documents").alias("most"))
    return pairs.join(most, "first").select("pair", "first", (F.col("pair") % _PAIR).alias("second"), "documents", "links",
                                            (F.col("documents") == F.col("most")).alias("best"))


def _returned(scored: DataFrame) -> DataFrame:
    """block, slot, n_best and count_sum: what the postings of a block bring to its documents."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block, sums = None, np.zeros((2, BLOCK_DOCUMENTS), np.int64)

        def closed() -> pa.RecordBatch:
            slots = np.flatnonzero(sums[1])
            found = pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(slots), block)), pa.array(slots.astype(np.int32)), pa.array(sums[0, slots]), pa.array(sums[1, slots])],
                ["block", "slot", "n_best", "count_sum"])
            sums[:] = 0
            return found

        for batch in batches:
            blocks, plane, n, best, documents = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("block", "plane", "n", "best", "documents"))
            times = 1 << np.maximum(plane.astype(np.int64) - 1, 0)
            values = np.stack([times * best, times * documents])
            slots = batch.column("slots").to_pylist()
            edges = np.flatnonzero(np.append(True, blocks[1:] != blocks[:-1])).tolist() + [len(blocks)]
            for begin, end in zip(edges, edges[1:]):
                if block is not None and blocks[begin] != block:
                    yield closed()
                block = blocks[begin]
                few = [i for i in range(begin, end) if len(slots[i]) == 2 * n[i]]
                places = np.frombuffer(b"".join(slots[i] for i in few), "<u2")
                for side in (0, 1):
                    np.add.at(sums[side], places, np.repeat(values[side, few], n[few]))
                for i in set(range(begin, end)).difference(few):
                    flags = np.unpackbits(np.frombuffer(slots[i], np.uint8))
                    sums[:, :len(flags)] += values[:, i:i + 1] * flags
        if block is not None:
            yield closed()

    return (scored.repartition("block").sortWithinPartitions("block")
            .mapInArrow(run, "block long, slot int, n_best long, count_sum long"))


def scored_documents(index: DataFrame, pairs: DataFrame) -> DataFrame:
    """Every document with its tokens, groups, links and how well these hold.

    ``n_best`` counts the links whose pair is the best of its first token, and
    ``count_sum`` adds up the documents of the pairs over all links.
    """
    found = index.where("posting is not null").select("block", "posting.*").join(pairs.select("pair", "documents", "best"), "pair")
    sums = _returned(found.select("block", "plane", "n", "slots", "documents", "best"))
    own = index.where("document is not null").select("block", "document.*").withColumnRenamed("groups", "groups_sha256")
    return (own.join(sums, ["block", "slot"], "left").drop("block", "slot").na.fill(0, ["n_best", "count_sum"]))


def token_links(docs: DataFrame, byte_file: str, piece_file: str) -> tuple[DataFrame, DataFrame]:
    """The scored documents (doc_id, text) and the pair counts, both stored."""
    folder = run_folder(docs.sparkSession, "token-links")
    blocks = stored(index(docs, byte_file, piece_file), folder, "index")
    pairs = stored(pair_counts(blocks), folder, "pairs")
    return scored_documents(blocks, pairs), pairs
