"""Alignment of two tokenizers: which tokens of one cover the same text as which of the other.

Both encode a text completely, so their tokens end at known bytes.  The ends of
the shorter list are sought in the longer one by galloping: each search begins
where the end is expected, widens by doubling steps until it has passed it, and
halves what lies between.  Ends found in both lists cut the text into groups;
the ranks of neighbouring ends tell which tokens overlap.

How often two tokens are linked is counted over the whole corpus.  Documents are
handled in blocks that send only their distinct pairs to the count and get back
only those pairs' totals.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopledger.llm import pieces
from shopledger.llm.grams import slices
from shopledger.llm.tokens import ChunkTokenizer, cuts_after_words, text_buffer
from shopledger.session import scratch_path

# Text aligned at a time.
SLICE_BYTES = 2 << 20
# Text whose documents share one table of pair counts.
BLOCK_BYTES = 32 << 20
ALIGNED = ("doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, "
           "pairs binary, times binary, block long, is_total boolean")
COUNTED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string, n_best long, count_sum long"


def gallop(sought: np.ndarray, ends: np.ndarray, guess: np.ndarray) -> np.ndarray:
    """For each sought number the first place in the rising ``ends`` that is not below it.

    ``guess`` says where each search begins; the nearer, the fewer steps.
    """
    padded = np.concatenate([[-1], ends, [np.iinfo(np.int64).max]])
    low, high = np.clip(guess, 0, len(ends)), np.clip(guess, 0, len(ends))
    step, far = 1, np.flatnonzero(padded[low] >= sought)
    while len(far):
        low[far] = np.maximum(low[far] - step, 0)
        step, far = step * 2, far[padded[low[far]] >= sought[far]]
    step, far = 1, np.flatnonzero(padded[high + 1] < sought)
    while len(far):
        high[far] = np.minimum(high[far] + step, len(ends))
        step, far = step * 2, far[padded[high[far] + 1] < sought[far]]
    wide = np.flatnonzero(low < high)
    while len(wide):
        middle = (low[wide] + high[wide]) // 2
        below = padded[middle + 1] < sought[wide]
        low[wide[below]], high[wide[~below]] = middle[below] + 1, middle[~below]
        wide = wide[low[wide] < high[wide]]
    return low


def overlaps(short: np.ndarray, long: np.ndarray, short_stops: np.ndarray,
             long_stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(first, last, shared)`` for every token of the list ``short``.

    Both lists hold the ends of tokens that cover the same bytes; the stops say
    where each text's tokens begin and end.  A token overlaps those of ``long``
    from ``first`` to ``last``, and ``shared`` tells whether both lists end there.
    """
    sizes, others = np.diff(short_stops), np.diff(long_stops)
    within = np.arange(len(short)) - np.repeat(short_stops[:-1], sizes)
    guess = np.repeat(long_stops[:-1], sizes) + within * np.repeat(others, sizes) // np.repeat(np.maximum(sizes, 1), sizes)
    last = gallop(short, long, guess)
    shared = long[last] == short if len(short) else np.zeros(0, bool)
    return np.concatenate([[0], last + shared])[:-1], last, shared


class Aligner:
    """Encodes texts with both tokenizers and aligns the results."""

    def __init__(self, path_a: str, path_b: str) -> None:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        byte_level = Tokenizer.from_file(path_a)
        byte_level.encode_special_tokens = True
        self.a = ChunkTokenizer(lambda chunks: [e.ids for e in byte_level.encode_batch_fast(chunks, add_special_tokens=False)],
                                cuts_after_words())
        model = pieces.encoder(path_b)
        self.b = ChunkTokenizer(model.encode_chunks, model.cuts)
        shown = _shown_bytes()
        names = [byte_level.id_to_token(i) for i in range(byte_level.get_vocab_size())]
        # Special tokens are never used, whatever they are made of.
        spelled = [bytes(shown.get(c, 0) for c in name) for name in names]
        self.spelled_a, self.spelled_b = (pa.array(s, pa.large_binary()) for s in (spelled, model.id_bytes))
        self.size_a, self.size_b = len(spelled), len(model.id_bytes)
        # Every id as text with what may follow it in a list of groups.
        a_ids, b_ids = [str(i) for i in range(self.size_a)], [str(i) for i in range(self.size_b)]
        self.written = pa.array([i + "," for i in a_ids] + [i + "|" for i in a_ids] + [i + "," for i in b_ids]
                                + [i + ";" for i in b_ids] + b_ids, pa.large_string())

    def align(self, texts: pa.Array) -> tuple[list[pa.Array], np.ndarray, np.ndarray]:
        """The columns ``n_a`` to ``times`` of the result, and all pairs with their counts."""
        data, bounds = text_buffer(texts, " ")
        (ids_a, stops_a), (ids_b, stops_b) = self.a.encode(data, bounds), self.b.encode(data, bounds)
        whole = [_bytes_of(spelled.take(pa.array(ids))) for spelled, ids in ((self.spelled_a, ids_a), (self.spelled_b, ids_b))]
        if not all(np.array_equal(w, data) for w in whole):
            lossy = np.zeros(len(texts), bool)
            for w, spelled, ids, stops in zip(whole, (self.spelled_a, self.spelled_b), (ids_a, ids_b), (stops_a, stops_b)):
                at = np.concatenate([[0], np.cumsum(_lengths(spelled)[ids])])[stops]
                lossy |= [not np.array_equal(w[at[k]:at[k + 1]], data[bounds[k]:bounds[k + 1]]) for k in range(len(texts))]
            return self.align(pa.array([None if bad else t for bad, t in zip(lossy, texts.to_pylist())], pa.string()))
        ends_a, ends_b = np.cumsum(_lengths(self.spelled_a)[ids_a]), np.cumsum(_lengths(self.spelled_b)[ids_b])
        a_drives = len(ends_a) <= len(ends_b)
        if a_drives:
            first, last, shared = overlaps(ends_a, ends_b, stops_a, stops_b)
        else:
            first, last, shared = overlaps(ends_b, ends_a, stops_b, stops_a)
        common = np.flatnonzero(shared)
        places = (common, last[common]) if a_drives else (last[common], common)
        # All links: each token of the driving list with the run of others that it overlaps.
        counts = last - first + 1
        token = np.repeat(np.arange(len(counts)), counts)
        other = np.arange(len(token)) + np.repeat(first - (np.cumsum(counts) - counts), counts)
        link_a, link_b = (token, other) if a_drives else (other, token)
        codes = ids_a[link_a].astype(np.int64) * self.size_b + ids_b[link_b]
        owner = np.repeat(np.arange(len(texts)), np.diff(stops_a))[link_a]
        total = self.size_a * self.size_b
        distinct, times = np.unique(owner * total + codes, return_counts=True)
        splits = np.searchsorted(distinct, np.arange(len(texts) + 1) * total)
        distinct %= total
        columns = [np.diff(stops_a), np.diff(stops_b), np.diff(np.searchsorted(places[0], stops_a)),
                   np.bincount(owner, minlength=len(texts))]
        return ([pa.array(c, pa.int64()) for c in columns]
                + [self._groups(ids_a, ids_b, stops_a, stops_b, *places),
                   _binary_slices(distinct.astype("<i8"), splits), _binary_slices(times.astype("<i8"), splits)], distinct, times)

    def _groups(self, ids_a: np.ndarray, ids_b: np.ndarray, stops_a: np.ndarray, stops_b: np.ndarray,
                last_a: np.ndarray, last_b: np.ndarray) -> pa.Array:
        """``a1,a2|b1;a3|b2,b3`` for every text; ``last_a`` and ``last_b`` are the last tokens of each group."""
        ends_group_a, ends_group_b = np.zeros(len(ids_a), bool), np.zeros(len(ids_b), bool)
        ends_group_a[last_a], ends_group_b[last_b] = True, True
        ends_text = np.zeros(len(ids_b) + 1, bool)
        ends_text[stops_b] = True
        # A group's tokens of the first list stand before those of the second.
        group_a = np.cumsum(ends_group_a) - ends_group_a
        group_b = np.cumsum(ends_group_b) - ends_group_b
        order = np.zeros(len(ids_a) + len(ids_b), np.int64)
        order[np.arange(len(ids_a)) + np.concatenate([[0], last_b + 1])[group_a]] = ids_a + ends_group_a * self.size_a
        order[np.arange(len(ids_b)) + (last_a + 1)[group_b]] = (
            ids_b + 2 * self.size_a + self.size_b * (ends_group_b.astype(np.int64) + ends_text[1:]))
        written = self.written.take(pa.array(order))
        offsets = np.frombuffer(written.buffers()[1], np.int64)[stops_a + stops_b] if len(order) else np.zeros(len(stops_a), np.int64)
        return pa.LargeStringArray.from_buffers(len(stops_a) - 1, pa.py_buffer(offsets), written.buffers()[2] or pa.py_buffer(b"")
                                                ).cast(pa.string())


def _shown_bytes() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Printable bytes stand for themselves; the others are written, in order, as
    the characters from 256 on.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def _lengths(spelled: pa.Array) -> np.ndarray:
    return np.diff(np.frombuffer(spelled.buffers()[1], np.int64))


def _bytes_of(spelled: pa.Array) -> np.ndarray:
    return np.frombuffer(spelled.buffers()[2] or b"", np.uint8)


def _binary_slices(values: np.ndarray, splits: np.ndarray) -> pa.Array:
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(splits) - 1, [
        None, pa.py_buffer(splits.astype(np.int64) * values.itemsize), pa.py_buffer(values.tobytes())]).cast(pa.binary())


@cache
def _aligner(path_a: str, path_b: str) -> Aligner:
    """One per Python worker."""
    return Aligner(path_a, path_b)


def _align_batches(batches: Iterator[pa.RecordBatch], path_a: str, path_b: str) -> Iterator[pa.RecordBatch]:
    aligner, names = _aligner(path_a, path_b), [c.split()[0] for c in ALIGNED.split(", ")]
    block, filled = TaskContext.get().partitionId() << 32, 0
    counted: list[tuple[np.ndarray, np.ndarray]] = []

    def totals() -> pa.RecordBatch:
        pairs, times = _summed(counted)
        row = dict.fromkeys(names) | {"pairs": pairs.astype("<i8").tobytes(), "times": times.astype("<i8").tobytes(),
                                      "block": block, "is_total": True}
        types = [pa.int64()] * 5 + [pa.string(), pa.binary(), pa.binary(), pa.int64(), pa.bool_()]
        return pa.RecordBatch.from_arrays([pa.array([row[n]], t) for n, t in zip(names, types)], names)

    for batch in batches:
        for at, stop in slices(batch.column(1), SLICE_BYTES):
            part = batch.slice(at, stop - at)
            columns, pairs, times = aligner.align(part.column(1))
            counted.append((pairs, times))
            if len(counted) > 8:
                counted = [_summed(counted)]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns, pa.array(np.full(len(part), block)),
                                              pa.array(np.zeros(len(part), bool))], names)
            filled += part.column(1).nbytes
            if filled >= BLOCK_BYTES:
                yield totals()
                counted, filled, block = [], 0, block + 1
    if counted:
        yield totals()


def _summed(counted: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    pairs, place = np.unique(np.concatenate([p for p, _ in counted]), return_inverse=True)
    return pairs, np.bincount(place, np.concatenate([t for _, t in counted]), len(pairs)).astype(np.int64)


def align(documents: DataFrame, path_a: str, path_b: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Align two tokenizers over every whole text.

    ``path_a`` names a byte-level tokenizer file and ``path_b`` a SentencePiece
    model, which every executor must have.  Texts are encoded with a leading space
    and without special tokens.  The rows that are not ``is_total`` hold one
    document each: its numbers of tokens, groups and links, its ``groups`` as
    ``a1,a2|b1;a3|b2,b3``, and its distinct linked pairs (id in A times the size of
    B, plus id in B) with their counts as little-endian 64-bit numbers.  Each
    ``block`` has one more row with its documents' pairs added up.

    Null and empty texts, and texts that either tokenizer does not give back
    exactly, have no tokens.  Equal rows count as often as they occur; an empty
    table gives no rows; other input columns are ignored.
    """
    return (documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
            .mapInArrow(partial(_align_batches, path_a=path_a, path_b=path_b), ALIGNED))


def _listed(batches: Iterator[pa.RecordBatch], size_b: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block, pairs, times in zip(*(c.to_pylist() for c in batch.columns)):
            codes = np.frombuffer(pairs, "<i8")
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(codes), block)), pa.array(codes), pa.array(codes % size_b),
                                              pa.array(np.frombuffer(times, "<i8"))], ["block", "pair", "b", "n"])


def _score_block(documents: pa.Table, counts: pa.Table) -> pa.Table:
    order = np.argsort(counts["pair"].to_numpy())
    pairs, total, best = (counts[c].to_numpy()[order] for c in ("pair", "total", "best"))
    held = [np.frombuffer(p, "<i8") for p in documents["pairs"].to_pylist()]
    place = np.searchsorted(pairs, np.concatenate(held))
    times = np.frombuffer(b"".join(documents["times"].to_pylist()), "<i8")
    stops = np.concatenate([[0], np.cumsum([len(h) for h in held])])

    def summed(values: np.ndarray) -> pa.Array:
        return pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[stops]), pa.int64())

    return (documents.drop_columns(["pairs", "times", "block"])
            .append_column("n_best", summed(times * (total == best)[place]))
            .append_column("count_sum", summed(times * total[place])))


def with_link_counts(aligned: DataFrame, size_b: int) -> DataFrame:
    """Add ``n_best`` and ``count_sum`` to the documents of a written result of :func:`align`.

    A pair's count is how many links of the whole corpus hold it.  ``count_sum``
    adds up the counts of a document's links; ``n_best`` is how many of them have
    the highest count that any pair with the same B id has.  ``aligned`` is read
    three times, so write it to storage first; ``size_b`` is the number of B ids.
    """
    listed = (aligned.where("is_total").select("block", "pairs", "times")
              .mapInArrow(partial(_listed, size_b=size_b), "block long, pair long, b long, n long"))
    totals = listed.groupBy("pair", "b").agg(F.sum("n").alias("total"))
    # One row per id of a vocabulary, whatever the size of the corpus.
    best = totals.groupBy("b").agg(F.max("total").alias("best"))
    counts = (listed.select("block", "pair").join(totals.join(F.broadcast(best), "b"), "pair")
              .select("block", "pair", "total", "best"))
    documents = aligned.where(~F.col("is_total")).drop("is_total")
    return documents.groupBy("block").cogroup(counts.groupBy("block")).applyInArrow(_score_block, COUNTED)


def aligned_with_counts(documents: DataFrame, path_a: str, path_b: str, doc_id: str = "doc_id", text: str = "text",
                        digest: bool = False) -> DataFrame:
    """:func:`align` and :func:`with_link_counts` by way of a table below the checkpoint folder.

    With ``digest`` the groups are kept as the SHA-256 of their text only, which
    is empty for a document without tokens.
    """
    aligned = align(documents, path_a, path_b, doc_id, text)
    if digest:
        aligned = aligned.withColumn("groups", F.when(F.col("n_groups") > 0, F.sha2("groups", 256)).otherwise(F.lit("")))
    path = scratch_path(documents.sparkSession, "alignment")
    aligned.write.parquet(path)
    return with_link_counts(documents.sparkSession.read.parquet(path), len(pieces.encoder(path_b).id_bytes))
