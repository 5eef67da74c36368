"""Token ids of many texts at once, from remembered ids of their chunks.

Subword tokenizers never join what lies on both sides of a word's end, so a text
is cut into chunks there (white space, then a word) and only chunks not seen
before are encoded.  Everything else is array work on whole batches.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Chunks whose ids are remembered; beyond that the less used half is forgotten.
REMEMBERED = 500_000
# Text encoded at a time.
SLICE_BYTES = 4 << 20
_SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
# Last bytes of white space outside ASCII, and of the block that stands for a space in vocabularies.
_WIDE_END = np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])


def text_buffer(texts: pa.Array, lead: str = "") -> tuple[np.ndarray, np.ndarray]:
    """``(bytes, bounds)`` of all texts in a row, ``lead`` before each; null and empty ones have no bytes."""
    full = pc.fill_null(texts, "").cast(pa.large_string())
    if lead:
        empty = pa.scalar("", pa.large_string())
        led = pc.binary_join_element_wise(empty, full, pa.scalar(lead, pa.large_string()))
        full = pc.if_else(pc.equal(pc.binary_length(full), 0), empty, led)
    _, offsets, data = full.buffers()
    bounds = np.frombuffer(offsets, np.int64)[full.offset:full.offset + len(full) + 1]
    return np.frombuffer(data or b"", np.uint8)[bounds[0]:bounds[-1]], bounds - bounds[0]


def cuts_between(pieces: Iterable[str]) -> np.ndarray:
    """For two bytes, whether a text may be cut between them: where a character ends and no piece has both in a row."""
    joined = np.zeros((256, 256), bool)
    for piece in pieces:
        data = np.frombuffer(piece.encode(), np.uint8)
        joined[data[:-1], data[1:]] = True
    cuts = ~joined
    cuts[:, 0x80:0xC0] = False
    return cuts


def cuts_after_words(before_signs: bool = True) -> np.ndarray:
    """Cuts for tokenizers that split texts by a pattern of letters, digits, white space and other characters.

    Always possible are places before a space or line break after anything but
    white space and, with ``before_signs``, after a letter or digit where neither
    follows.
    """
    kinds = np.array([chr(b).isalnum() and b < 128 for b in range(256)])
    cuts = np.outer(kinds, ~kinds & (np.arange(256) < 128)) & before_signs
    cuts[:, [0x20, 0x0A]] = ~_SPACE[:, None]
    return cuts


def chunk_starts(data: np.ndarray, bounds: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Where chunks begin: at every text, and between two bytes that ``cuts`` allows.

    A place after white space outside ASCII is never chosen, as tokenizers take
    such characters together with the spaces that follow.
    """
    if not len(data):
        return np.zeros(0, np.int64)
    begins = np.zeros(len(data) + 1, bool)
    begins[1:-1] = cuts.ravel()[data[:-1].astype(np.uint16) << 8 | data[1:]]
    doubtful = np.flatnonzero(begins[3:-1] & _WIDE_END[data[2:-1]]) + 3
    wide = (data[doubtful - 2] == 0xC2) | ((data[doubtful - 3] >= 0xE1) & (data[doubtful - 3] <= 0xE3))
    begins[doubtful[wide]] = False
    begins[bounds] = True
    return np.flatnonzero(begins[:-1])


class ChunkTokenizer:
    """Encodes batches of texts with any tokenizer that ``encode_chunks`` wraps.

    ``encode_chunks`` gets a list of distinct chunks and gives the ids of each;
    ``cuts`` says where chunks may begin.
    """

    def __init__(self, encode_chunks: Callable[[list[str]], Sequence[Sequence[int]]], cuts: np.ndarray) -> None:
        self.encode_chunks, self.cuts = encode_chunks, cuts
        self.known: dict[str, int] = {}
        self.ids, self.ends, self.uses = np.zeros(0, np.uint32), np.zeros(1, np.int64), np.zeros(0, np.int64)

    def _learn(self, fresh: list[str]) -> None:
        coded = self.encode_chunks(fresh)
        sizes = np.fromiter(map(len, coded), np.int64, len(coded))
        flat = np.fromiter((i for ids in coded for i in ids), np.uint32, int(sizes.sum()))
        self.known.update(zip(fresh, range(len(self.known), len(self.known) + len(fresh))))
        self.ids = np.concatenate([self.ids, flat])
        self.ends = np.concatenate([self.ends, self.ends[-1] + np.cumsum(sizes)])
        self.uses = np.concatenate([self.uses, np.zeros(len(fresh), np.int64)])

    def _forget_rare(self) -> None:
        kept = np.sort(np.argsort(-self.uses, kind="stable")[:REMEMBERED // 2])
        places = dict(zip(kept.tolist(), range(len(kept))))
        sizes = np.diff(self.ends)
        self.known = {c: places[k] for c, k in self.known.items() if k in places}
        self.ids = self.ids[np.repeat(np.isin(np.arange(len(sizes)), kept), sizes)]
        self.ends, self.uses = np.concatenate([[0], np.cumsum(sizes[kept])]), self.uses[kept]

    def encode(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(ids, stops)`` of a :func:`text_buffer`: all ids in a row, and where each text's begin and end."""
        starts = chunk_starts(data, bounds, self.cuts)
        offsets = pa.py_buffer(np.append(starts, len(data)).astype(np.int64))
        chunks = pa.LargeStringArray.from_buffers(len(starts), offsets, pa.py_buffer(data)).dictionary_encode()
        distinct = chunks.dictionary.to_pylist()
        if len(self.known) > REMEMBERED:
            self._forget_rare()
        fresh = [c for c in distinct if c not in self.known]
        if fresh:
            self._learn(fresh)
        place = np.fromiter(map(self.known.__getitem__, distinct), np.int64, len(distinct))
        self.uses[place] += 1
        place = place[chunks.indices.to_numpy()]
        sizes = self.ends[place + 1] - self.ends[place]
        stops = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.ids[np.arange(stops[-1]) + np.repeat(self.ends[place] - stops[:-1], sizes)]
        return ids, stops[np.searchsorted(starts, bounds)]
