"""Compressed token files with direct access to single documents.

A store is a folder with these parts:

* ``dictionary``: a zstandard dictionary trained on serialized id arrays;
* ``*.ids``: a 32-byte SHA-256 of that dictionary, then one frame a document,
  each compressed on its own, so that a short document is read alone;
* ``index``: a Parquet table with the file, byte position, size and first
  token number of every document, in ascending order of doc_id.

Tasks write data files under names of their own and the index, committed by
Spark, names the files that count. A task that is run again leaves an unused
file behind, never a wrong one. The folder must be one that all executors and
pyarrow can reach.

A null text counts as empty and still has its end id. Null ids come first,
repeated ids keep all their rows, an empty table gives an empty index.
"""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm.encoding import encoder
from stratum.llm.packing import with_stream_start
from stratum.session import path_join

# The dictionary learns from this many documents, those with the smallest
# hashes and texts of their own, none over this many characters: long texts gain nothing from it.
DICTIONARY_DOCUMENTS = 1000
DICTIONARY_TEXT_CHARS = 20_000
DICTIONARY_BYTES = 64 * 1024
_READ_BYTES = 8 << 20

_INDEX = "doc_id long, file string, position long, size int, n_tokens long, part int, part_start long"


def _filesystem(path: str) -> tuple[pafs.FileSystem, str]:
    return pafs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))


def _narrow(ids: bytes, width: int) -> bytes:
    return np.frombuffer(ids, "<u4").astype(f"<u{width}").tobytes()


def _trained_dictionary(samples: list[bytes]) -> bytes:
    """A dictionary of the samples; their plain bytes where they are too few to train on."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples).as_bytes()
    except zstandard.ZstdError:
        return b"".join(samples)[-DICTIONARY_BYTES:].rjust(8, b"\0")


def write_store(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int) -> None:
    """Encode documents (doc_id, text) and write them as a token store."""
    docs = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    words, end = encoder(tokenizer_file), int(end_id).to_bytes(4, "little")
    width = 2 if words.tokenizer.get_vocab_size() <= 1 << 16 else 4
    hashed = docs.where(F.length("text").between(1, DICTIONARY_TEXT_CHARS)).select("text", F.xxhash64("text").alias("hash"))
    smallest = hashed.select("hash").orderBy("hash").limit(DICTIONARY_DOCUMENTS).distinct()
    found = hashed.join(F.broadcast(smallest), "hash", "left_semi").dropDuplicates(["hash"]).collect()
    sample = sorted(found, key=lambda r: r.hash)
    dictionary = _trained_dictionary([_narrow(words.encode(r.text) + end, width) for r in sample])
    target, root = _filesystem(folder)
    target.create_dir(root, recursive=True)
    with target.open_output_stream(f"{root}/dictionary") as out:
        out.write(bytes([width]) + dictionary)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, part, total = encoder(tokenizer_file).encode, TaskContext.get().partitionId(), 0
        compressor = zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary))
        store, base = _filesystem(folder)
        name = f"{part:06d}-{uuid.uuid4().hex}.ids"
        with store.open_output_stream(f"{base}/{name}") as out:
            out.write(hashlib.sha256(dictionary).digest())
            position = 32
            for batch in batches:
                rows = []
                for text in batch.column("text"):
                    ids = encode_text(text.as_py()) + end
                    frame = compressor.compress(_narrow(ids, width))
                    out.write(frame)
                    rows.append((name, position, len(frame), len(ids) // 4, part, total))
                    position, total = position + len(frame), total + len(ids) // 4
                columns = [pa.array(c) for c in zip(*rows)] or [pa.array([])] * 6
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), *(c.cast(t) for c, t in zip(columns, (
                        pa.string(), pa.int64(), pa.int32(), pa.int64(), pa.int32(), pa.int64())))],
                    ["doc_id", "file", "position", "size", "n_tokens", "part", "part_start"])

    # The hash parts rows that share an id, and orders them alike in every run.
    keyed = docs.withColumn("tie", F.xxhash64("text"))
    ordered = keyed.repartitionByRange("doc_id", "tie").sortWithinPartitions("doc_id", "tie")
    ordered.drop("tie").mapInArrow(write, _INDEX).write.parquet(path_join(folder, "index"))


def read_store(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of a store: doc_id, start (tokens before it), ids (little-endian 32-bit)."""
    index = spark.read.schema(_INDEX).parquet(path_join(folder, "index"))
    placed = with_stream_start(index, F.col("n_tokens"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = _filesystem(folder)
        with store.open_input_stream(f"{base}/dictionary") as source:
            stored = source.read()
        width, dictionary = stored[0], stored[1:]
        digest = hashlib.sha256(dictionary).digest()
        unpack = zstandard.ZstdDecompressor(dict_data=zstandard.ZstdCompressionDict(dictionary)).decompress
        name, source = None, None
        for batch in batches:
            rows, at = batch.to_pylist(), 0
            while at < len(rows):
                first = rows[at]
                if first["file"] != name:
                    name, source = first["file"], store.open_input_file(f"{base}/{first['file']}")
                    if source.read_at(32, 0) != digest:
                        raise ValueError(f"{name} was written with another dictionary")
                upto, stop = at, first["position"]
                while (upto < len(rows) and rows[upto]["file"] == name and rows[upto]["position"] == stop
                       and (upto == at or stop - first["position"] < _READ_BYTES)):
                    stop += rows[upto]["size"]
                    upto += 1
                block, taken = memoryview(source.read_at(stop - first["position"], first["position"])), rows[at:upto]
                ids = []
                for row in taken:
                    begin = row["position"] - first["position"]
                    ids.append(np.frombuffer(unpack(block[begin:begin + row["size"]]), f"<u{width}")
                               .astype("<u4").tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.array([r["doc_id"] for r in taken], pa.int64()),
                     pa.array([r["stream_start"] for r in taken], pa.int64()), pa.array(ids, pa.binary())],
                    ["doc_id", "start", "ids"])
                at = upto

    return placed.mapInArrow(read, "doc_id long, start long, ids binary")
