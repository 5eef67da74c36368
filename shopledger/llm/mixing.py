"""Mixing sources to target weights, in blocks of a fixed number of words.

Each source's documents are laid end to end and cut into blocks.  The mix is made
of output shards, whose slots hold a block each:

1. Every source gets as many slots as its target asks for.  How many of them each
   shard holds is a multinomial draw, so that every shard is a small sample of the
   whole mix, and a source's counts add up to its slots.
2. The slots of a source are numbered over all shards, and a pseudorandom
   permutation of the source's block indexes says which block each slot takes.
   A second round over the blocks uses another permutation.
3. Slots and documents meet in a join by source and block index.

Sizes alone decide all this; texts are only read to write the shards.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType

from shopledger.llm.words import WORD, word_count
from shopledger.operators.ranking import prefix_sum
from shopledger.session import scratch_path

BLOCK_WORDS = 64
# Slots of a shard on average.
SHARD_SLOTS = 4096
# Shards, or groups of them, among which one draw deals the slots of a source.
DRAW_SHARDS = 4096
# Shards whose slots one task lists.
TASK_SHARDS = 64
SEED = 20240501
# A block is used at most this many times.
MAX_PASSES = 2
# Documents of a source are numbered in this many runs side by side, however large it is.
RUNS = 1024


def _source_key(source: Column) -> Column:
    """A join key that is never null and tells a null source from every name."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit(""))


def sized(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``(doc_id, source_key, size)`` with the size in words; a null text has none."""
    return documents.select(F.col(doc_id).alias("doc_id"), _source_key(F.col(source)).alias("source_key"),
                            word_count(F.col(text)).alias("size"))


def counted(documents: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """:func:`sized`, written below the checkpoint folder so that words are counted once."""
    path = scratch_path(documents.sparkSession, "sizes")
    sized(documents, doc_id, text, source).write.parquet(path)
    return documents.sparkSession.read.parquet(path)


def source_targets(sizes: DataFrame, weights: Iterable[float], volume: float, most: float) -> DataFrame:
    """``(source_key, source_no, source_size, target)`` per source.

    Sources in order of their code points, null last, take the given weights
    in turn, over and over.  ``volume`` is the size of the mix as a multiple of
    all words, ``most`` the cap on a source's target as a multiple of its own,
    which is never above ``MAX_PASSES``.  What a capped source cannot take is
    shared again by weight among the others until none is above its cap.
    """
    pattern, most = F.array(*[F.lit(float(w)) for w in weights]), min(most, MAX_PASSES)
    totals = sizes.groupBy("source_key").agg(F.sum("size").alias("source_size"))
    numbered = prefix_sum(totals, [F.col("source_key") == "", F.col("source_key")], None, "place")
    weighted = numbered.select("source_key", (F.col("place") - 1).alias("source_no"), "source_size",
                               F.get(pattern, (F.col("place") - 1) % F.size(pattern)).alias("weight"),
                               (F.col("source_size") * F.lit(float(most))).alias("cap"))
    level, full = _share_level(weighted.where("source_size > 0 and weight > 0"), volume)
    target = F.when(F.col("weight") <= 0, 0.0).otherwise(F.least("cap", F.col("weight") * level)) if full else F.col("cap")
    return weighted.select("source_key", "source_no", "source_size", target.alias("target")).checkpoint()


def _share_level(sources: DataFrame, volume: float) -> tuple[float, bool]:
    """The size that each unit of weight gets, and whether any source stays below its cap."""
    total = (sources.agg(F.sum("source_size")).first()[0] or 0) * volume
    level, capped = 0.0, -1
    while True:
        at_cap = F.col("weight") * level >= F.col("cap")
        row = sources.agg(F.count_if(at_cap).alias("n"), F.sum(F.when(at_cap, F.col("cap"))).alias("taken"),
                          F.sum(F.when(~at_cap, F.col("weight"))).alias("open")).first()
        if not row["open"]:
            return level, False
        if row["n"] == capped:
            return level, True
        level, capped = (total - (row["taken"] or 0.0)) / row["open"], row["n"]


def _positions(sizes: DataFrame) -> DataFrame:
    """Add ``begin``: where each document starts in its source's row of words.

    A source is numbered in ``RUNS`` runs by a hash of the document id; the
    runs' totals then say where each run starts.
    """
    run = sizes.where(F.col("size") > 0).withColumn("run", F.pmod(F.xxhash64("doc_id"), F.lit(RUNS)))
    within = Window.partitionBy("source_key", "run").orderBy("doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy("source_key").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    starts = (run.groupBy("source_key", "run").agg(F.sum("size").alias("run_size"))
              .select("source_key", "run", F.coalesce(F.sum("run_size").over(before), F.lit(0)).alias("run_begin")))
    return (run.withColumn("inner_begin", F.coalesce(F.sum("size").over(within), F.lit(0)))
            .join(starts, ["source_key", "run"])
            .select("doc_id", "source_key", "size", (F.col("run_begin") + F.col("inner_begin")).alias("begin")))


def source_slots(targets: DataFrame) -> DataFrame:
    """``(source_key, source_no, blocks, slots)`` per source of :func:`source_targets` that the mix takes from.

    Slots are counted in blocks of the source's mean size, as its last block may
    be short.  A source with a target gets at least one.
    """
    blocks = F.ceil(F.col("source_size") / BLOCK_WORDS)
    slots = F.greatest(F.lit(1), F.round(F.col("target") * F.col("blocks") / F.col("source_size")))
    return (targets.where("target > 0 and source_size > 0").withColumn("blocks", blocks)
            .select("source_key", "source_no", "blocks", slots.cast("long").alias("slots")))


def _draw(batches: Iterator[pd.DataFrame], width: int, seed: int) -> Iterator[pd.DataFrame]:
    """Deal the slots of each row over its shards, in groups of ``width`` shards."""
    for frame in batches:
        parts = []
        for row in frame.itertuples(index=False):
            rng = np.random.default_rng([seed, row.source_no, row.shard, width])
            starts = np.arange(row.shard, row.shard_end, width)
            sizes = np.minimum(starts + width, row.shard_end) - starts
            if row.slots < len(starts) // 8:
                # The same draw slot by slot, for sources that reach few shards.
                hit, counts = np.unique(rng.integers(row.shard, row.shard_end, row.slots) // width - row.shard // width,
                                        return_counts=True)
            else:
                counts = rng.multinomial(row.slots, sizes / sizes.sum())
                hit = np.flatnonzero(counts)
                counts = counts[hit]
            parts.append(pd.DataFrame({"source_key": row.source_key, "source_no": row.source_no, "blocks": row.blocks,
                                       "first": row.first + np.cumsum(counts) - counts, "slots": counts,
                                       "shard": starts[hit], "shard_end": starts[hit] + sizes[hit]}))
        if parts:
            yield pd.concat(parts)


DEALT = "source_key string, source_no long, blocks long, first long, slots long, shard long, shard_end long"


def shard_counts(targets: DataFrame, seed: int = SEED) -> DataFrame:
    """``(source_key, source_no, blocks, shard, first, slots)``: how many slots of each source a shard holds.

    ``first`` is the number of its first slot there.  With many shards, slots are
    dealt to groups of shards first and then within each, so no task draws for all.
    """
    known = source_slots(targets)
    shards = max(1, -(-(known.agg(F.sum("slots")).first()[0] or 0) // SHARD_SLOTS))
    dealt = known.select("source_key", "source_no", "blocks", F.lit(0).cast("long").alias("first"), "slots",
                         F.lit(0).cast("long").alias("shard"), F.lit(shards).cast("long").alias("shard_end"))
    widths = [1]
    while widths[-1] * DRAW_SHARDS < shards:
        widths.append(widths[-1] * DRAW_SHARDS)
    return reduce(lambda rows, width: rows.repartition("source_no", "shard").mapInPandas(partial(_draw, width=width, seed=seed), DEALT),
                  reversed(widths), dealt).drop("shard_end").repartition(-(-shards // TASK_SHARDS), "shard")


def _permuted(index: np.ndarray, count: np.ndarray, key: np.ndarray) -> np.ndarray:
    """A pseudorandom permutation of ``0..count-1`` per key, applied to ``index``.

    Four Feistel rounds permute the next power of four; results outside the
    range are permuted again until they fall inside.
    """
    half = np.maximum(1, (np.ceil(np.log2(np.maximum(count, 2))).astype(np.uint64) + np.uint64(1)) // np.uint64(2))
    half = half.astype(np.uint64)
    mask = (np.uint64(1) << half) - np.uint64(1)
    out, todo = index.astype(np.uint64), np.arange(len(index))
    while len(todo):
        left, right = out[todo] >> half[todo], out[todo] & mask[todo]
        for turn in range(4):
            mixed = (right + key[todo] + np.uint64(turn)) * np.uint64(0x9E3779B97F4A7C15)
            mixed = (mixed ^ (mixed >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
            left, right = right, left ^ ((mixed >> np.uint64(32)) & mask[todo])
        out[todo] = (left << half[todo]) | right
        todo = todo[out[todo] >= count[todo].astype(np.uint64)]
    return out.astype(np.int64)


@F.pandas_udf(LongType())
def _block_of(index: pd.Series, count: pd.Series, key: pd.Series) -> pd.Series:
    return pd.Series(_permuted(index.to_numpy(), count.to_numpy(), key.to_numpy().astype(np.uint64)))


def _slots(targets: DataFrame, seed: int) -> DataFrame:
    """``(source_key, block, uses)``: the blocks the mix takes, each with its shard and slot, or two of them."""
    turn = F.floor(F.col("slot") / F.col("blocks"))
    return (shard_counts(targets, seed)
            .select("source_key", "source_no", "blocks", "shard",
                    F.explode(F.sequence("first", F.col("first") + F.col("slots") - 1)).alias("slot"))
            .select("source_key", "shard", "slot",
                    _block_of(F.col("slot") % F.col("blocks"), F.col("blocks"),
                              F.abs(F.hash("source_no", turn, F.lit(seed)).cast("long"))).alias("block"))
            .groupBy("source_key", "block").agg(F.array_sort(F.collect_list(F.struct("slot", "shard"))).alias("uses")))


def mixed_ranges(sizes: DataFrame, targets: DataFrame, seed: int = SEED) -> DataFrame:
    """``(doc_id, source_key, first_word, n_words, uses)``: the word ranges of each document that the mix takes.

    ``sizes`` is a result of :func:`counted`, ``targets`` one of
    :func:`source_targets`.  ``uses`` holds the slot and the shard of each use; a
    range is used once or twice.  The same input and seed give the same mix.
    Documents without words are never taken.
    """
    begin, end = F.col("begin"), F.col("begin") + F.col("size")
    start = F.greatest(begin, F.col("block") * BLOCK_WORDS)
    stop = F.least(end, (F.col("block") + 1) * BLOCK_WORDS)
    held = (_positions(sizes)
            .withColumn("block", F.explode(F.sequence(F.floor(begin / BLOCK_WORDS), F.floor((end - 1) / BLOCK_WORDS))))
            .select("doc_id", "source_key", "block", (start - begin).alias("first_word"), (stop - start).alias("n_words")))
    # Both sides grow with the corpus, however small they look when compressed.
    return held.join(_slots(targets, seed).hint("merge"), ["source_key", "block"]).drop("block")


def mix(documents: DataFrame, weights: Iterable[float] = (5, 2, 1), volume: float = 1.5, most: float = 2.0,
        seed: int = SEED, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``(doc_id, size, source_size, target, taken, first_shard)`` per document, sizes in words.

    ``taken`` counts the words the mix takes of the document, repeats
    included; it is at most twice its size, and a source's total is within
    two blocks of its ``target``.  ``first_shard`` is the first shard with words
    of the document.  Null and empty texts have size 0 and are not taken.  An
    empty table gives no rows.  Other input columns are ignored.  Document ids
    must be distinct.
    """
    sizes = counted(documents, doc_id, text, source)
    targets = source_targets(sizes, weights, volume, most)
    taken = (mixed_ranges(sizes, targets, seed).groupBy("doc_id")
             .agg(F.sum(F.col("n_words") * F.size("uses")).alias("taken"), F.min(F.array_min("uses.shard")).alias("first_shard"))
             .withColumnRenamed("doc_id", "_taken_id"))
    return (sizes.join(targets, "source_key")
            .join(taken.hint("merge"), F.col("doc_id") == F.col("_taken_id"), "left")
            .select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"), "first_shard"))


_WORD = re.compile(WORD)


def _mixed_text(text: str, ranges: list) -> str:
    """The words taken, in reading order: once all of them, then those taken again."""
    ends = np.array([m.span() for m in _WORD.finditer(text)])
    passes = []
    for turn in range(1, MAX_PASSES + 1):
        parts: list[list[int]] = []
        for r in sorted(ranges, key=lambda r: r["first_word"]):
            if len(r["uses"]) >= turn:
                start, stop = ends[r["first_word"]][0], ends[r["first_word"] + r["n_words"] - 1][1]
                if parts and parts[-1][2] == r["first_word"]:
                    parts[-1][1:] = [stop, r["first_word"] + r["n_words"]]
                else:
                    parts.append([start, stop, r["first_word"] + r["n_words"]])
        if parts:
            passes.append("\n".join(text[a:b] for a, b, _ in parts))
    return "\n".join(passes)


@F.pandas_udf(StringType())
def _mixed_texts(texts: pd.Series, ranges: pd.Series) -> pd.Series:
    return pd.Series([_mixed_text(t, r) for t, r in zip(texts, ranges)], dtype=object)


def _with_texts(documents: DataFrame, ranges: DataFrame, doc_id: str) -> DataFrame:
    """``ranges`` with its document's whole row as ``row``, so that no column of the input can clash."""
    return documents.select(F.struct("*").alias("row"), F.col(doc_id).alias("key")).join(ranges.hint("merge"), F.col("key") == F.col("doc_id"))


def mix_texts(documents: DataFrame, weights: Iterable[float] = (5, 2, 1), volume: float = 1.5, most: float = 2.0,
              seed: int = SEED, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """``documents`` with each text made of what the mix of :func:`mix` takes of it.

    Words taken twice appear again at the end of the text.  Documents of which
    nothing is taken are left out.  All other columns stay as they are.
    """
    sizes = counted(documents, doc_id, text, source)
    ranges = (mixed_ranges(sizes, source_targets(sizes, weights, volume, most), seed).groupBy("doc_id")
              .agg(F.collect_list(F.struct("first_word", "n_words", "uses")).alias("ranges")))
    joined = _with_texts(documents, ranges, doc_id).select(
        "row", _mixed_texts(F.col("row").getField(text), "ranges").alias("mixed"))
    return joined.select(*[F.col("mixed").alias(c) if c == text else F.col("row").getField(c).alias(c)
                           for c in documents.columns])


def _cut_text(text: str, first_word: int, n_words: int) -> str:
    spans = [m.span() for m in _WORD.finditer(text)][first_word:first_word + n_words]
    return text[spans[0][0]:spans[-1][1]]


@F.pandas_udf(ArrayType(StringType()))
def _cut_texts(texts: pd.Series, ranges: pd.Series) -> pd.Series:
    return pd.Series([[_cut_text(t, r["first_word"], r["n_words"]) for r in rs] for t, rs in zip(texts, ranges)], dtype=object)


def mix_shards(documents: DataFrame, weights: Iterable[float] = (5, 2, 1), volume: float = 1.5, most: float = 2.0,
               seed: int = SEED, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """The mix itself: ``(shard, slot, source, doc_id, first_word, n_words, text)`` per piece of a document.

    A slot is a block of its source, of one document or of several in a row.  Sort
    a shard by a hash of slot and source to read it well mixed, or write the
    result partitioned by ``shard``.
    """
    sizes = counted(documents, doc_id, text, source)
    ranges = (mixed_ranges(sizes, source_targets(sizes, weights, volume, most), seed).groupBy("doc_id")
              .agg(F.collect_list(F.struct("first_word", "n_words", "uses")).alias("ranges")))
    pieces = (_with_texts(documents, ranges, doc_id)
              .select("doc_id", F.col("row").getField(source).alias("source"), "ranges",
                      _cut_texts(F.col("row").getField(text), "ranges").alias("texts"))
              .select("doc_id", "source", F.explode(F.arrays_zip("ranges", "texts")).alias("piece")))
    return (pieces.select("doc_id", "source", "piece", F.explode("piece.ranges.uses").alias("use"))
            .select("use.shard", "use.slot", "source", "doc_id", "piece.ranges.first_word", "piece.ranges.n_words",
                    F.col("piece.texts").alias("text")))
