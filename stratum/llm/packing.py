"""Packing documents into fixed-length training sequences: concatenate and cut.

The token stream of all documents is cut every ``length`` tokens. Two passes
give each document its place in that stream. The first encodes the texts and
stores the ids with each document's offset inside its partition. The second
adds the total of the partitions before it, one number a partition, and cuts
the documents at the sequence borders. Only the last sequence is not full.

A null text counts as empty and still carries its end id. Repeated rows and
null ids are packed like any other row; an empty table gives no pieces. Other
columns of the input are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stratum.llm.encoding import encoder
from stratum.llm.tables import run_folder, stored
from stratum.llm.workers import tidy

SEQUENCE_TOKENS = 4096


def encoded_documents(docs: DataFrame, tokenizer_file: str, end_id: int) -> DataFrame:
    """One row a document: doc_id, ids (little-endian 32-bit), part, part_start.

    ``part_start`` counts the ids before the document in its partition. The
    result must be stored before use, since another run may split differently.
    """
    end = int(end_id).to_bytes(4, "little")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_text, part, total = encoder(tokenizer_file).encode, TaskContext.get().partitionId(), 0
        for batch in batches:
            ids, starts = [], []
            for text in batch.column("text"):
                ids.append(encode_text(text.as_py()) + end)
                starts.append(total)
                total += len(ids[-1]) // 4
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(ids, pa.binary()), pa.array([part] * len(ids), pa.int32()),
                 pa.array(starts, pa.int64())], ["doc_id", "ids", "part", "part_start"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(tidy(encode), "doc_id long, ids binary, part int, part_start long"))


def with_stream_start(parts: DataFrame, tokens: F.Column) -> DataFrame:
    """Add ``stream_start``, the tokens before each row in the whole stream.

    ``parts`` has part and part_start; ``tokens`` counts a row's own tokens.
    The running total goes over one small row a partition, so the broadcast is
    bounded by the number of partitions.
    """
    totals = parts.groupBy("part").agg(F.max(F.col("part_start") + tokens).alias("tokens"))
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("part", F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("part_offset"))
    return (parts.join(F.broadcast(offsets), "part")
            .withColumn("stream_start", F.col("part_offset") + F.col("part_start"))
            .drop("part_offset"))


def pack(docs: DataFrame, tokenizer_file: str, end_id: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of documents (doc_id, text) in sequences of ``length`` tokens.

    Returns doc_id, start and length of the piece in its document, ids
    (little-endian 32-bit), doc_tokens, sequence_id and offset in the sequence.
    """
    folder = run_folder(docs.sparkSession, "packing")
    encoded = stored(encoded_documents(docs, tokenizer_file, end_id), folder, "ids")
    tokens = (F.octet_length("ids") / 4).cast("long")
    placed = with_stream_start(encoded, tokens).select("doc_id", "ids", "stream_start", tokens.alias("doc_tokens"))
    last = F.col("stream_start") + F.col("doc_tokens") - 1

    def piece(sequence: F.Column) -> F.Column:
        begin = F.greatest(sequence * length, F.col("stream_start"))
        size = F.least((sequence + 1) * length - 1, last) - begin + 1
        start = begin - F.col("stream_start")
        ids = F.substring(F.col("ids"), (start * 4 + 1).cast("int"), (size * 4).cast("int"))
        return F.struct(start.alias("start"), size.alias("length"), ids.alias("ids"),
                        sequence.alias("sequence_id"), (begin - sequence * length).alias("offset"))

    sequences = F.sequence(F.floor(F.col("stream_start") / length), F.floor(last / length))
    return (placed.select("doc_id", "doc_tokens", F.transform(sequences, piece).alias("pieces"))
            .select("doc_id", "doc_tokens", F.explode("pieces").alias("piece"))
            .select("doc_id", "piece.start", "piece.length", "piece.ids", "doc_tokens",
                    "piece.sequence_id", "piece.offset"))
