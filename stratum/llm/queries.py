"""The corpus operators applied to the stored tables, one function a query.

Each takes the session and the folder of the tables and returns one row a
document, piece or finding, with checksums in place of long binary columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stratum.llm import collocations as phrases
from stratum.llm import decontamination, language, packing, quality, quality_rules, simhash, token_links, token_store, toxicity
from stratum.llm import repeated_passages as repeats
from stratum.llm.tables import run_folder
from stratum.session import data_path


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(data_path(data_dir, name))


def _tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Place of every piece of every document in sequences of 4096 tokens."""
    pieces = packing.pack(_table(spark, data_dir, "documents"), _tokenizer("word_bpe_49k.json"), end_id=2)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents to a token store and read every one of them back."""
    folder = run_folder(spark, "tokens")
    token_store.write_store(_table(spark, data_dir, "documents"), folder, _tokenizer("byte_bpe_50k.json"), end_id=0)
    return token_store.read_store(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))


def _held_out() -> F.Column:
    """A fifth of the ids, never learned from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, with a fifth of the labels held out."""
    labels = (_table(spark, data_dir, "labels").where(~_held_out())
              .select("doc_id", F.col("quality").alias("label")))
    scored = quality.score(_table(spark, data_dir, "documents"), labels)
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= quality.THRESHOLD).cast("int").alias("predicted"))


def rule_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measures of every document and whether the weighed quality rules keep it.

    Texts under 50 words, or of which more than half the words repeat, fail
    whatever the rules say.
    """
    judged = quality_rules.judged(_table(spark, data_dir, "documents").select("doc_id", "text"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return judged.select("doc_id", *quality_rules.MEASURES[:5], failed.alias("base_failed"),
                         (~failed & (F.col("good_probability") >= 0.5)).alias("kept"), "good_probability")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate component of every document."""
    found = simhash.near_duplicates(_table(spark, data_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, then whether it is toxic junk text.

    The labels name no kinds of toxicity; the second category is made of the
    documents marked both toxic and of low quality.
    """
    documents = _table(spark, data_dir, "documents")
    labels = _table(spark, data_dir, "labels").withColumn(
        "toxic_junk", ((F.col("toxic") == 1) & (F.col("quality") == 0)).cast("int"))
    categories = ["toxic", "toxic_junk"]
    scored = toxicity.score(documents, toxicity.fit(documents, labels, categories), categories)
    return scored.select("doc_id", F.col("toxic").alias("score"), (F.col("toxic") >= toxicity.THRESHOLD).cast("int").alias("toxic"),
                         F.col("toxic_junk").alias("junk_score"), (F.col("toxic_junk") >= toxicity.THRESHOLD).cast("int").alias("toxic_junk"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents and the benchmark items they contain."""
    return decontamination.contained_items(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def page_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language of every page from its text, markup, address and host."""
    return language.page_languages(_table(spark, data_dir, "pages"), _table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document without the passages of 400 bytes that repeat."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    removed = F.col("cut.removed")
    return repeats.without_repeats(docs).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        F.aggregate(removed, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["begin"]).alias("n_removed"),
        F.size(removed).cast("long").alias("n_spans"), F.sha2("cut.kept", 256).alias("kept_sha256"))


def tokenizer_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document, how its tokens by two tokenizers are linked and how well the links hold in the corpus."""
    documents, _ = token_links.token_links(
        _table(spark, data_dir, "documents"), _tokenizer("byte_bpe_50k.json"), _tokenizer("piece_bpe_32k.model"))
    return documents.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 2000 best phrases of each language."""
    return phrases.collocations(_table(spark, data_dir, "documents"))
