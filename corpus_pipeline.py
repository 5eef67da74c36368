"""From raw documents to packed training sequences, stage by stage.

``STAGES`` lists ``(name, function)``.  Each function takes ``(spark, docs,
folder)``, with the output of the stage before as ``docs``, and returns what it
keeps.  All but the last return the columns of ``documents``.  :func:`run`
writes the result of every stage as Parquet below the checkpoint folder and
reads it back, so a lost executor or a failed stage never costs earlier work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopledger.llm import jobs, mixing, packing, quality, repeats, simhash
from shopledger.session import scratch_path


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality.keep(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The document with the smallest id of every near-duplicate group."""
    groups = simhash.near_duplicates(docs, jobs.FINGERPRINT_SHINGLE_WORDS, jobs.FINGERPRINT_MAX_BITS)
    extra = groups.where(F.col("doc_id") != F.col("component_id")).select("doc_id")
    return docs.join(extra, "doc_id", "left_anti").select(docs.columns)


def remove_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without lines and sentences that an earlier one has."""
    return repeats.remove_repeats(docs).select(_with_length(docs.columns))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """What the source mix takes of every document."""
    return mixing.mix_texts(docs).select(_with_length(docs.columns))


def pack_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token sequences of fixed length, piece by piece."""
    return packing.pack(docs, jobs.tokenizer_path())


def _with_length(columns: list[str]) -> list:
    """The columns, with ``n_chars`` counted anew for a changed text."""
    return [F.length("text").cast("long").alias(c) if c == "n_chars" else F.col(c) for c in columns]


STAGES = [
    ("quality_rules", keep_good_quality),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("repeated_passages", remove_repeated_passages),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of ``folder``."""
    docs = jobs.table(spark, folder, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, f"corpus-{name}")
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
