"""Corpus jobs: each takes a session and a folder of tables and returns a DataFrame.

The folder holds ``documents``, ``labels``, ``embeddings`` and ``pages`` as
``<name>.parquet``.  Each job applies one operator of this package to its whole
table and returns a compact view of the result.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import (alignment, language, mixing, neighbours, packing, pieces, quality, repeats, resampling, simhash,
                            warc, whitening)
from shopledger.session import scratch_path

# Tokenizer files, in the folder that TOKENIZER_DIR names.
TOKENIZER_FILE = "word_bpe_49k.json"
BYTE_TOKENIZER_FILE = "byte_bpe_50k.json"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
FINGERPRINT_SHINGLE_WORDS = 3
FINGERPRINT_MAX_BITS = 3
# Pages have no capture time of their own.
ARCHIVE_DATE = "2024-01-01T00:00:00Z"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path(name: str = TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts and keep-or-drop verdict of the quality rules for every document."""
    return (quality.judge(table(spark, folder, "documents"))
            .select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                    "base_failed", "kept"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(table(spark, folder, "documents"), FINGERPRINT_SHINGLE_WORDS, FINGERPRINT_MAX_BITS)


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a 150 % mix with source weights 5, 2, 1 takes."""
    return mixing.mix(table(spark, folder, "documents"), weights=(5, 2, 1), volume=1.5, most=2.0)


def repeats_removed(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without lines and sentences that an earlier one has, and what was cut."""
    return repeats.remove_repeats(table(spark, folder, "documents")).select("doc_id", "text", "removed")


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed training sequences."""
    return (packing.pack(table(spark, folder, "documents"), tokenizer_path())
            .select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"))


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A sample of the documents that resembles those labelled good and not toxic.

    As many are drawn as the labels let expect of that kind.
    """
    labels = table(spark, folder, "labels")
    wanted = (F.col("quality") == 1) & (F.col("toxic") == 0)
    share = labels.agg(F.avg(F.when(wanted, 1.0).otherwise(0.0))).first()[0] or 0.0
    return resampling.resample(table(spark, folder, "documents"), labels.where(wanted), share)


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document; a fifth of them is held out from training."""
    documents = table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = language.train(documents.where(~held_out))
    return language.identify(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to deduplicated web archives and list the records read back."""
    path = scratch_path(spark, "archives")
    warc.write_archives(table(spark, folder, "pages"), path, ARCHIVE_DATE, "page_id", "url", "html")
    return (warc.read_archives(spark, path)
            .select(F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest neighbours of every fiftieth vector among all vectors."""
    return neighbours.nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0, count=5)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings along their eight strongest components, in standard deviations."""
    return (whitening.whitened_vectors(table(spark, folder, "embeddings"), components=8)
            .select("vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"))


def tokenizer_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of a byte-level and a SentencePiece tokenizer line up in every document."""
    aligned = alignment.aligned_with_counts(table(spark, folder, "documents"), tokenizer_path(BYTE_TOKENIZER_FILE),
                                            tokenizer_path(PIECE_MODEL_FILE), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def piece_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's SentencePiece ids and of the text they decode to."""
    model = tokenizer_path(PIECE_MODEL_FILE)
    coded = pieces.encode(table(spark, folder, "documents"), model)
    return (pieces.decode(coded, model)
            .select("doc_id", F.expr("octet_length(ids) div 4").alias("n_tokens"), F.sha2("ids", 256).alias("ids_sha256"),
                    F.sha2("text", 256).alias("decoded_sha256")))
