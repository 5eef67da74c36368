"""SentencePiece encoding and decoding of whole texts, exact by backtracking.

A byte-pair vocabulary defines its encoding by merges: the pair of neighbours
that forms the best-scored piece is joined first, over and over.  The same
result is found from left to right.  An Aho-Corasick automaton gives the pieces
that begin at each place, longest first.  A piece may follow another only if
merging the text of both anew gives exactly these two; where nothing fits, the
place is marked as failed and the piece before it gives way to a shorter one.
"""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from functools import cache, lru_cache, partial

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from shopledger.llm.grams import slices
from shopledger.llm.tokens import SLICE_BYTES, ChunkTokenizer, cuts_between, text_buffer

# How vocabularies write a space.
SPACE = "▁"
# Pairs of pieces whose verdict is remembered.
KNOWN_PAIRS = 1 << 17


class PieceEncoder:
    """Byte-pair encoding of short texts with the pieces and scores of a model file.

    For models with byte fallback that add a leading space and otherwise leave
    characters as they are.
    """

    def __init__(self, model_path: str) -> None:
        model = SentencePieceProcessor(model_file=model_path)
        ids = range(model.vocab_size())
        if any(model.is_unused(i) for i in ids):
            raise ValueError("models with unused pieces are not supported")
        special = {i for i in ids if model.is_control(i) or model.is_unknown(i)}
        self.begin_id, self.end_id = model.bos_id(), model.eos_id()
        self.byte_ids = [model.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        ordinary = set(ids) - special - set(self.byte_ids)
        self.ids = {model.id_to_piece(i): i for i in sorted(ordinary)}
        self.scores = {piece: model.get_score(i) for piece, i in self.ids.items()}
        # What each id stands for in a text; special ids stand for nothing.
        known_bytes = {i: bytes([b]) for b, i in enumerate(self.byte_ids)}
        self.id_bytes = [known_bytes.get(i, b"") if i not in ordinary else
                         model.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        self.automaton = ahocorasick.Automaton()
        # The longest piece, or else character, that a piece begins with.
        self.shorter: dict[str, str] = {}
        for piece in self.scores:
            if len(piece) > 1:
                self.automaton.add_word(piece, (len(piece) - 1, piece))
                self.shorter[piece] = next(piece[:k] for k in range(len(piece) - 1, 0, -1) if k == 1 or piece[:k] in self.scores)
        self.automaton.make_automaton()
        self.fits = lru_cache(KNOWN_PAIRS)(self._fits)
        # Two bytes that no piece has side by side are never in one piece; a space can be written in two ways.
        spelled = [way for piece in self.scores for way in (piece, piece.replace(SPACE, " "), piece.replace(SPACE * 2, f" {SPACE}"),
                                                            piece.replace(SPACE * 2, f"{SPACE} "))]
        self.cuts = cuts_between(spelled)

    def merged(self, text: str) -> list[str]:
        """Pieces of a short text by merging neighbours, best score first and leftmost among equals."""
        parts = list(text)
        while True:
            found = [(-score, k) for k in range(len(parts) - 1)
                     if (score := self.scores.get(parts[k] + parts[k + 1])) is not None]
            if not found:
                return parts
            k = min(found)[1]
            parts[k:k + 2] = [parts[k] + parts[k + 1]]

    def _fits(self, left: str, right: str) -> bool:
        """Whether ``right`` can follow ``left``, or begin a text if that is empty."""
        return self.merged(left + right) == ([left, right] if left else [right])

    def pieces(self, text: str) -> list[str]:
        """The pieces of a text in which spaces are already written as :data:`SPACE`."""
        # A single character is always possible: if no piece, it is written in bytes.
        longest = list(text)
        for stop, (back, piece) in self.automaton.iter(text):
            longest[stop - back] = piece
        fits, shorter = self.fits, self.shorter
        failed = bytearray(len(text) // 8 + 1)
        chosen, at = [""], 0
        piece = longest[0] if text else None
        while at < len(text):
            while piece is not None:
                end = at + len(piece)
                if not failed[end >> 3] >> (end & 7) & 1 and fits(chosen[-1], piece):
                    break
                piece = shorter.get(piece)
            if piece is not None:
                chosen.append(piece)
                at = end
                piece = longest[at] if at < len(text) else None
            else:
                failed[at >> 3] |= 1 << (at & 7)
                last = chosen.pop()
                at -= len(last)
                piece = shorter.get(last)
        return chosen[1:]

    def encode_chunks(self, chunks: list[str]) -> list[list[int]]:
        """Ids of each chunk, without begin and end ids."""
        coded = []
        for chunk in chunks:
            ids: list[int] = []
            for piece in self.pieces(chunk.replace(" ", SPACE)):
                known = self.ids.get(piece)
                if known is None:
                    ids.extend(self.byte_ids[b] for b in piece.encode())
                else:
                    ids.append(known)
            coded.append(ids)
        return coded


@cache
def encoder(model_path: str) -> PieceEncoder:
    """One per Python worker."""
    return PieceEncoder(model_path)


def _encode_batches(batches: Iterator[pa.RecordBatch], model_path: str) -> Iterator[pa.RecordBatch]:
    model = encoder(model_path)
    tokenizer = ChunkTokenizer(model.encode_chunks, model.cuts)
    for batch in batches:
        for at, stop in slices(batch.column(1), SLICE_BYTES):
            part = batch.slice(at, stop - at)
            ids, stops = tokenizer.encode(*text_buffer(part.column(1), " "))
            coded = [np.concatenate([[model.begin_id], ids[a:b], [model.end_id]]).astype("<u4").tobytes()
                     for a, b in zip(stops[:-1], stops[1:])]
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(coded, pa.binary())], ["doc_id", "ids"])


def encode(documents: DataFrame, model_path: str, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, ids)``: the ids of every whole text, as little-endian unsigned 32-bit numbers.

    ``model_path`` names a SentencePiece byte-pair model that every executor
    has.  Ids begin with the model's begin id and end with its end id; a null or
    empty text has only these two.  Equal rows and ids are kept as they are, an
    empty table gives no rows and other input columns are ignored.
    """
    return (documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
            .mapInArrow(partial(_encode_batches, model_path=model_path), "doc_id long, ids binary"))


def _each_byte_replaced(error: UnicodeError) -> tuple[str, int]:
    return "�", error.start + 1


codecs.register_error("replace_each_byte", _each_byte_replaced)


def _decode_batches(batches: Iterator[pa.RecordBatch], model_path: str) -> Iterator[pa.RecordBatch]:
    table = pa.array(encoder(model_path).id_bytes, pa.large_binary())
    for batch in batches:
        for at, stop in slices(batch.column(1), SLICE_BYTES):
            part = batch.slice(at, stop - at)
            texts = []
            for ids in part.column(1).to_pylist():
                spelled = table.take(pa.array(np.frombuffer(ids or b"", "<u4")))
                written = (spelled.buffers()[2] or pa.py_buffer(b"")).to_pybytes()
                texts.append(written[written.startswith(b" "):].decode("utf-8", "replace_each_byte"))
            yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])


def decode(tokens: DataFrame, model_path: str, doc_id: str = "doc_id", ids: str = "ids") -> DataFrame:
    """``(doc_id, ids, text)``: the texts that ids of :func:`encode` stand for.

    Begin and end ids stand for nothing, the leading space that encoding adds is
    dropped, and bytes that are no UTF-8 become replacement characters.  Null or
    empty ids give an empty text.
    """
    return (tokens.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(ids).alias("ids"))
            .mapInArrow(partial(_decode_batches, model_path=model_path), "doc_id long, ids binary, text string"))
