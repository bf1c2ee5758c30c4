"""The corpus pipeline: from raw documents to packed training sequences.

Every stage takes the session, the documents its predecessor kept and the
folder of the stored tables. Results are written as Parquet between stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import decontamination, packing, quality, repeated_passages, simhash
from stratum.llm.tables import run_folder, stored
from stratum.session import data_path

PASSAGE_WORDS = 50  # repeated passages of more words are cut
PASSAGE_BYTES = 200  # the search starts from strings of this size; so many words of prose take more


def _keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    labels = spark.read.parquet(data_path(sf_dir, "labels")).select("doc_id", F.col("quality").alias("label"))
    return quality.accepted(docs, labels)


def _keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.keep_one(docs)


def _cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut long passages that repeat; characters cut in half go, and documents left empty."""
    cut = repeated_passages.without_repeats(docs, PASSAGE_BYTES, "__cut", PASSAGE_WORDS)
    whole = F.size("__cut.removed") == 0
    text = F.when(whole, F.col("text")).otherwise(repeated_passages.readable(F.when(~whole, F.col("__cut.kept"))))
    changed = cut.withColumn("text", text).where("text != '' or size(__cut.removed) = 0")
    return changed.withColumn("n_chars", F.char_length("text").cast("long")).select(docs.columns)


def _drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark items."""
    return decontamination.clean_documents(docs, spark.read.parquet(data_path(sf_dir, "benchmark")))


def _pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode the documents and pack them into sequences."""
    return packing.pack(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2)


STAGES = [
    ("quality", _keep_good),
    ("near duplicates", _keep_one_copy),
    ("repeated passages", _cut_repeats),
    ("decontamination", _drop_leaks),
    ("packing", _pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the stored documents; returns the packed pieces."""
    docs, folder = spark.read.parquet(data_path(sf_dir, "documents")), run_folder(spark, "pipeline")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, sf_dir), folder, f"stage-{number}")
    return docs
