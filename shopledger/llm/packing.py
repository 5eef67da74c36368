"""Packing documents into training sequences of a fixed number of tokens.

Documents are tokenised and packed where they lie, partition by partition, so
token ids are never shuffled.  A document gives as many full sequences as it
fills; what remains is cut into pieces, and the pieces of about
``GROUP_SEQUENCES`` sequences at a time are divided by multiway Karmarkar-Karp
differencing into windows of nearly equal length.  If a window comes out over
capacity, the group is divided again into one window more.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Iterator
from functools import cache, partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shopledger.llm.grams import slices
from shopledger.llm.tokens import SLICE_BYTES, ChunkTokenizer, cuts_after_words, text_buffer

CAPACITY = 2048
END_ID = 1
# Sequences packed together, and the longest piece they are made of.
GROUP_SEQUENCES = 128
PIECE_TOKENS = 512
# Bytes in lower case, with a space for all white space.
FOLDED = np.frombuffer(bytes(range(256)).lower().translate(bytes.maketrans(b"\t\n\v\f\r", b"     ")), np.uint8)
SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary")


def differencing(sizes: list[int], windows: int) -> list[list[int]]:
    """Indexes of ``sizes`` in ``windows`` groups with nearly equal sums.

    Every partial partition is a list of ``(sum, indexes)``, largest first,
    with empty windows left out.  The two with the largest imbalance are
    merged, large sums onto small ones, until one is left.
    """
    heap = [(-size, k, [(size, [k])]) for k, size in enumerate(sizes)]
    heapq.heapify(heap)
    serial = len(sizes)
    while len(heap) > 1:
        _, _, a = heapq.heappop(heap)
        _, _, b = heapq.heappop(heap)
        shared = max(0, len(a) + len(b) - windows)
        met = [(x + y, i + j) for (x, i), (y, j) in zip(a[len(a) - shared:], reversed(b[len(b) - shared:]))]
        merged = sorted(a[:len(a) - shared] + b[:len(b) - shared] + met, key=lambda w: -w[0])
        least = merged[-1][0] if len(merged) == windows else 0
        heapq.heappush(heap, (least - merged[0][0], serial, merged))
        serial += 1
    return [members for _, members in heap[0][2]] if heap else []


def windows_within(sizes: list[int], capacity: int) -> list[list[int]]:
    """As few windows by :func:`differencing` as keep every sum within ``capacity``."""
    count = max(1, -(-sum(sizes) // capacity))
    while True:
        groups = differencing(sizes, count)
        if all(sum(sizes[k] for k in group) <= capacity for group in groups):
            return groups
        count += 1


class WordTokenizer:
    """Token ids of whole texts for tokenizers that fold case and white space."""

    def __init__(self, path: str) -> None:
        # Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_file(path)

        def encode_chunks(chunks: list[str]) -> list[list[int]]:
            return [e.ids for e in tokenizer.encode_batch_fast(chunks, add_special_tokens=False)]

        self.special = [str(t).lower().encode() for t in tokenizer.get_added_tokens_decoder().values()]
        self.folded = ChunkTokenizer(encode_chunks, cuts_after_words())
        self.exact = ChunkTokenizer(encode_chunks, cuts_after_words(before_signs=False))

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, bounds)``: the ids of all texts in a row, and where each text begins and ends."""
        data, bounds = text_buffer(texts, " ")
        folded = FOLDED[data]
        # The strings of special tokens are matched as they are written, signs included.
        whole = folded.tobytes()
        return self.exact.encode(data, bounds) if any(s in whole for s in self.special) else self.folded.encode(folded, bounds)


@cache
def _tokenizer(path: str) -> WordTokenizer:
    """One per Python worker, so that later tasks find its words known."""
    return WordTokenizer(path)


class _Packer:
    """Collects pieces of one partition and hands out packed sequences."""

    def __init__(self, capacity: int) -> None:
        self.capacity, self.waiting, self.tokens = capacity, [], 0
        # A little less than the windows hold, so that small imbalances fit.
        self.group_tokens = GROUP_SEQUENCES * (capacity - capacity // 256)
        self.next_id = TaskContext.get().partitionId() << 40
        self.rows: list[tuple] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        full = len(ids) - len(ids) % self.capacity
        for start in range(0, full, self.capacity):
            self._sequence([(doc_id, start, len(ids), ids[start:start + self.capacity])])
        rest = len(ids) - full
        parts = -(-rest // min(PIECE_TOKENS, self.capacity))
        for k in range(parts):
            start, stop = full + rest * k // parts, full + rest * (k + 1) // parts
            if self.tokens + stop - start > self.group_tokens:
                self.flush()
            self.waiting.append((doc_id, start, len(ids), ids[start:stop]))
            self.tokens += stop - start

    def _sequence(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, total, ids in pieces:
            self.rows.append((doc_id, start, len(ids), total, self.next_id, offset, ids.astype("<u4").tobytes()))
            offset += len(ids)
        self.next_id += 1

    def flush(self) -> None:
        for group in windows_within([len(p[3]) for p in self.waiting], self.capacity) if self.waiting else []:
            self._sequence([self.waiting[k] for k in sorted(group)])
        self.waiting, self.tokens = [], 0

    def batch(self) -> pa.RecordBatch:
        columns = list(zip(*self.rows)) or [[]] * 7
        self.rows = []
        return pa.RecordBatch.from_arrays(
            [pa.array(c, pa.int64()) for c in columns[:6]] + [pa.array(columns[6], pa.binary())],
            ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])


def _pack_partition(batches: Iterator[pa.RecordBatch], tokenizer_path: str, capacity: int,
                    end_id: int) -> Iterator[pa.RecordBatch]:
    tokenizer, packer = _tokenizer(tokenizer_path), _Packer(capacity)
    for batch in batches:
        for at, stop in slices(batch.column(1), SLICE_BYTES):
            ids, bounds = tokenizer.encode(batch.column(1).slice(at, stop - at))
            for k, doc_id in enumerate(batch.column(0).slice(at, stop - at).to_pylist()):
                packer.add(doc_id, np.append(ids[bounds[k]:bounds[k + 1]], np.uint32(end_id)))
            yield packer.batch()
    packer.flush()
    yield packer.batch()
    # The worker lives on and shares its machine with the stages that follow.
    pa.default_memory_pool().release_unused()


def pack(documents: DataFrame, tokenizer_path: str, capacity: int = CAPACITY, end_id: int = END_ID,
         doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per piece of a document, placed in a sequence of at most ``capacity`` tokens.

    ``tokenizer_path`` names a tokenizer file that every executor has, of a
    kind that drops white space.  A document's tokens are those of its text and
    then ``end_id``; a null or empty text has only the latter.  ``start`` counts
    the document's tokens before the piece, ``offset`` those of the sequence,
    and ``ids`` holds the piece's token ids as little-endian 32-bit numbers.
    Equal rows are packed like any other; an empty table gives no rows.  Other
    input columns are ignored.
    """
    return (documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
            .mapInArrow(partial(_pack_partition, tokenizer_path=tokenizer_path, capacity=capacity, end_id=end_id), SCHEMA))
