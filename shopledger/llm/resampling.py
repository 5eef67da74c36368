"""Importance resampling: pick the documents that look most like a target corpus.

Two bag-of-n-grams models over hashed words and word pairs are counted, one
over all documents and one over target documents.  A document's log weight is
the log ratio of its likelihoods under the two, target to raw.  A sum over all its
n-grams would mostly measure its length, so the mean per n-gram is taken and
every text weighs as much as one of ``TEXT_GRAMS``.

Documents are then drawn without replacement by the Gumbel top-k rule: noise
from a Gumbel distribution is added to every log weight, and the k largest stay.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.grams import slices, word_grams
from shopledger.session import checkpoint_dir

BUCKETS = 1 << 20
BLOCK = 1 << 12
# Target documents the target model is counted on; all other counts cover every document.
TARGET_SAMPLE = 50_000
# Occurrences that both models give every n-gram in advance, on the scale of the target's counts.
PRIOR = 5.0
TEXT_GRAMS = 300
SEED = 7


def _count(batches: Iterator[pa.RecordBatch], target_ids: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Counts of one task, in blocks of buckets."""
    raw, target = np.zeros(BUCKETS, np.int64), np.zeros(BUCKETS, np.int64)
    for batch in batches:
        wanted = np.isin(batch.column(0).to_numpy(zero_copy_only=False), target_ids)
        for at, stop in slices(batch.column(1)):
            codes, owner = word_grams(batch.column(1).slice(at, stop - at), BUCKETS)
            raw += np.bincount(codes, minlength=BUCKETS)
            target += np.bincount(codes[wanted[at:stop][owner]], minlength=BUCKETS)
    blocks = range(BUCKETS // BLOCK)
    yield pa.RecordBatch.from_arrays(
        [pa.array(blocks, pa.int32())] + [pa.array([c[b * BLOCK:(b + 1) * BLOCK].astype("<i8").tobytes() for b in blocks])
                                          for c in (raw, target)], ["block", "raw", "target"])


def _add(frame: pd.DataFrame) -> pd.DataFrame:
    total = lambda column: np.sum([np.frombuffer(v, "<i8") for v in frame[column]], axis=0).astype("<i8").tobytes()
    return pd.DataFrame({"block": frame["block"].iloc[:1], "raw": [total("raw")], "target": [total("target")]})


def log_ratios(documents: DataFrame, target_ids: np.ndarray) -> np.ndarray:
    """Log ratio per bucket; all zero if no target document has a word."""
    blocks = (documents.mapInArrow(partial(_count, target_ids=target_ids), "block int, raw binary, target binary")
              .groupBy("block").applyInPandas(_add, "block int, raw binary, target binary").collect())
    raw, target = np.zeros(BUCKETS), np.zeros(BUCKETS)
    for b in blocks:
        at = slice(b["block"] * BLOCK, (b["block"] + 1) * BLOCK)
        raw[at], target[at] = np.frombuffer(b["raw"], "<i8"), np.frombuffer(b["target"], "<i8")
    if not target.sum():
        return np.zeros(BUCKETS, np.float32)
    expected = raw * (target.sum() / raw.sum())
    return np.log((target + PRIOR) / (expected + PRIOR)).astype(np.float32)


def _weigh(batches: Iterator[pa.RecordBatch], ratios) -> Iterator[pa.RecordBatch]:
    table = ratios.value
    for batch in batches:
        for at, stop in slices(batch.column(1)):
            codes, owner = word_grams(batch.column(1).slice(at, stop - at), BUCKETS)
            grams = np.bincount(owner, minlength=stop - at)
            mean = np.bincount(owner, table[codes], stop - at) / np.maximum(grams, 1)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, stop - at), pa.array(grams), pa.array(TEXT_GRAMS * mean)],
                                             ["doc_id", "n_grams", "log_weight"])


def top(rows: DataFrame, key: str, ties: str, count: int) -> DataFrame:
    """The ``count`` rows with the largest ``key``, equal keys by smaller ``ties``; exact for any count.

    Keys are first counted in bins of a fixed scale, a few thousand for any
    table.  Bins above the one where the count runs out stay whole; only that
    one is ranked.
    """
    scaled = F.signum(key) * F.log1p(F.abs(F.col(key)))
    binned = rows.withColumn("_bin", F.floor(scaled * 1000).cast("long"))
    left, edge = count, None
    for row in sorted(binned.groupBy("_bin").count().collect(), key=lambda r: -r["_bin"]):
        if row["count"] >= left:
            edge = row["_bin"]
            break
        left -= row["count"]
    if count <= 0:
        return rows.limit(0)
    if edge is None:
        return rows
    last = (binned.where(F.col("_bin") == edge)
            .withColumn("_place", F.row_number().over(Window.partitionBy("_bin").orderBy(F.desc(key), ties)))
            .where(F.col("_place") <= left).select(rows.columns))
    return binned.where(F.col("_bin") > edge).select(rows.columns).unionByName(last)


def resample(documents: DataFrame, target: DataFrame, share: float, seed: int = SEED,
             doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, n_grams, log_weight, perturbed)`` of the documents drawn.

    ``target`` lists ids of target documents in ``doc_id``; ``share`` is the
    part of all documents to draw.  Null, empty and blank texts have weight 0
    and take part.  Equal rows take part each, and copies of a text differ in
    their noise.  The same input and seed give the same draw.  Other input
    columns are ignored.
    """
    spark = documents.sparkSession
    checkpoint_dir(spark)
    plain = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
    ids = (target.select(F.col("doc_id").cast("long").alias("doc_id")).distinct()
           .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TARGET_SAMPLE).toPandas())
    ratios = spark.sparkContext.broadcast(log_ratios(plain, ids["doc_id"].to_numpy(np.int64)))
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    weighed = (plain.mapInArrow(partial(_weigh, ratios=ratios), "doc_id long, n_grams long, log_weight double")
               .withColumn("perturbed", F.col("log_weight") - F.log(-F.log(uniform))).checkpoint())
    return top(weighed, "perturbed", "doc_id", round(share * weighed.count()))
