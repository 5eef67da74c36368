"""Removal of lines and sentences that repeat across documents.

A document is cut into units: its lines, the sentences of lines that hold
several, and runs of neighbours around every piece that cannot stand alone, as
short lines and sentences and the clauses of long sentences.  A unit is normalised (case folded, white space collapsed) and
hashed to 128 bits.  Of all units with the same digest the earliest one, by
document id and then position, stays; the others are cut out of their texts.
Every cut is reported as a character range of the original text.

Lines under ``MIN_LINE_WORDS`` words and sentences under ``MIN_SENTENCE_WORDS``
recur in unrelated texts, and a clause taken out of its sentence leaves a broken
one.  They go only as part of a run of at least ``MIN_RUN_WORDS`` words that
repeats.  One such run starts and one ends at every such piece, so a repeated
passage of whole sentences goes entirely from 40 words on, whatever surrounds it.  A line that stays may lose a sentence,
but only one that an earlier document keeps.
"""

from __future__ import annotations

import re
import struct
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from xxhash import xxh3_128_digest

MIN_LINE_WORDS = 5
MIN_SENTENCE_WORDS = 8
MIN_RUN_WORDS = 16
# The clauses of longer sentences are pieces of their own.
MAX_SENTENCE_WORDS = 25
LINE = re.compile(r"[^\n]+")
# A sentence ends at closing punctuation before white space, at a full-width mark, or at the end of its line.
SENTENCE = re.compile(r"[^\s][^\n]*?(?:[.!?…](?=\s)|[。！？｡]|$)")
CLAUSE = re.compile(r"[^\s].*?(?:[,;:](?=\s)|[，、；：]|$)")
# Letters of scripts without spaces between words: Thai to Tibetan, Burmese, Khmer, kana and Han.
UNSPACED = re.compile("[\u0e00-\u0fff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\uf900-\ufaff\U00020000-\U0003ffff]")
UNSPACED_LETTERS_PER_WORD = 2
UNIT_SCHEMA = "doc_id long, digest binary, start int, stop int, again boolean"
# Units compared with one another before they are handed back to Spark.
BATCH_UNITS = 50_000


# A document id and a position as 16 bytes, like a digest.
_PLACE = struct.Struct("<qq")


def _digest(normal: str) -> bytes:
    return xxh3_128_digest(normal.encode("utf-8", "surrogatepass"))


def _normal(part: str, spaced: bool) -> tuple[str, int]:
    """The normalised text and its number of words."""
    tokens = part.casefold().split()
    return " ".join(tokens), len(tokens) + (0 if spaced else len(UNSPACED.findall(part)) // UNSPACED_LETTERS_PER_WORD)


def _parts(kind: re.Pattern, text: str, at: int, spaced: bool) -> list[tuple[int, int, str, int]]:
    """``(start, stop, normal, words)`` of the parts of a text that begins at ``at``."""
    return [(at + m.start(), at + m.end(), *_normal(m.group(), spaced)) for m in kind.finditer(text)]


def _reach(pieces: list[tuple[str, int, int, int]], k: int, step: int) -> int | None:
    """The last piece of the shortest long enough run from piece ``k`` on, if there is one."""
    words = 0
    while 0 <= k < len(pieces):
        words += pieces[k][1]
        if words >= MIN_RUN_WORDS:
            return k
        k += step
    return None


def _runs(pieces: list[tuple[str, int, int, int]], short: list[int]) -> Iterator[tuple[bytes, int, int]]:
    """Runs that start at each short piece, and one that ends there unless one of those does."""
    found = [(k, end) for k in short if (end := _reach(pieces, k, 1)) is not None]
    ended = {end for _, end in found}
    found += [(start, k) for k in short if k not in ended and (start := _reach(pieces, k, -1)) is not None]
    for first, last in found:
        yield _digest(" ".join(p[0] for p in pieces[first:last + 1])), pieces[first][2], pieces[last][3]


def units(text: str) -> Iterator[tuple[bytes, int, int]]:
    """``(digest, start, stop)`` of the lines, sentences and runs of a text that can repeat."""
    spaced = text.isascii() or not UNSPACED.search(text)
    pieces: list[tuple[str, int, int, int]] = []
    short: list[int] = []
    for found in LINE.finditer(text):
        line, at = found.group(), found.start()
        normal, words = _normal(line, spaced)
        if not normal:
            continue
        if words >= MIN_LINE_WORDS:
            yield _digest(normal), at, found.end()
        if words < MIN_SENTENCE_WORDS:
            if words < MIN_LINE_WORDS:
                short.append(len(pieces))
            pieces.append((normal, words, at, found.end()))
            continue
        for start, stop, normal, words in _parts(SENTENCE, line, at, spaced):
            if words >= MIN_SENTENCE_WORDS and stop - start < len(line):
                yield _digest(normal), start, stop
            clauses = [(start, stop, normal, words)]
            if words > MAX_SENTENCE_WORDS:
                clauses = _parts(CLAUSE, line[start - at:stop - at], start, spaced)
            for start, stop, normal, words in clauses:
                if words < MIN_SENTENCE_WORDS or len(clauses) > 1:
                    short.append(len(pieces))
                pieces.append((normal, words, start, stop))
    yield from _runs(pieces, short)


def _settled(rows: list[tuple[int, bytes, int, int]]) -> pa.RecordBatch:
    """The units of some documents, with ``again`` for those that one of these documents has earlier.

    Such a unit goes whatever other documents hold.  It is dealt out by its place
    instead of its digest, so that a text found everywhere sends few units to
    where its digest is compared."""
    first: dict[bytes, tuple[int, int, int]] = {}
    for doc_id, digest, start, stop in rows:
        known = first.get(digest)
        if known is None or (doc_id, start) < known[:2]:
            first[digest] = doc_id, start, stop
    again = [doc_id != first[digest][0] or start >= first[digest][2] for doc_id, digest, start, _ in rows]
    dealt = [_PLACE.pack(doc_id, start) if later else digest for (doc_id, digest, start, _), later in zip(rows, again)]
    doc_ids, _, starts, stops = zip(*rows)
    return pa.RecordBatch.from_arrays([pa.array(doc_ids, pa.int64()), pa.array(dealt, pa.binary()), pa.array(starts, pa.int32()),
                                       pa.array(stops, pa.int32()), pa.array(again, pa.bool_())],
                                      ["doc_id", "digest", "start", "stop", "again"])


def _unit_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows: list[tuple] = []
    for batch in batches:
        for key, text in zip(batch.column(0), batch.column(1)):
            doc_id = key.as_py()
            if doc_id is None:
                continue
            rows.extend((doc_id, *unit) for unit in units(text.as_py() or ""))
            if len(rows) >= BATCH_UNITS:
                yield _settled(rows)
                rows = []
    if rows:
        yield _settled(rows)


def repeated_units(documents: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, start, stop)``: character ranges whose unit occurs earlier.

    Units are dealt out by digest once.  Both the search for the first place of
    each digest and the join with it read that one shuffle, for which both use all
    columns and the same filter, and the first place takes the digest along under
    another name.  A unit that overlaps the first place of its digest stays.  A
    text null, empty or without long enough units has no ranges, and neither has a
    document without an id.
    """
    # The joins here and by document would else add these filters to one side only.
    filled = F.col("doc_id").isNotNull() & F.col("digest").isNotNull()
    found = (documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"))
             .mapInArrow(_unit_batches, UNIT_SCHEMA).where(filled).repartition("digest"))
    first = (found.groupBy("digest")
             .agg(F.min(F.struct("doc_id", "start", "stop", "again")).alias("first"), F.count(F.lit(1)).alias("places"))
             .where(F.col("places") > 1).select(F.col("digest").alias("repeated"), "first"))
    elsewhere = (F.col("doc_id") != F.col("first.doc_id")) | (F.col("start") >= F.col("first.stop"))
    return (found.join(first, F.col("digest") == F.col("repeated"), "left")
            .where(F.col("again") | F.coalesce(elsewhere, F.lit(False)))
            .select("doc_id", "start", "stop"))


def _without(text: str, spans: list) -> str:
    """The text without the given ranges; a wholly removed line takes its line break along."""
    kept, at = [], 0
    for start, stop in sorted((s["start"], s["stop"]) for s in spans):
        if (start == 0 or text[start - 1] == "\n") and text[stop:stop + 1] == "\n":
            stop += 1
        kept.append(text[at:max(at, start)])
        at = max(at, stop)
    return "".join(kept) + text[at:]


@F.pandas_udf(StringType())
def _cut_ranges(texts: pd.Series, spans: pd.Series) -> pd.Series:
    return pd.Series([None if s is None else _without(t, s) for t, s in zip(texts, spans)], dtype=object)


def remove_repeats(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
                   removed: str = "removed") -> DataFrame:
    """``documents`` with repeated units cut from ``text`` and their ranges in ``removed``.

    ``removed`` is an array of ``(start, stop)`` character offsets into the
    original text, in order, empty if nothing was cut; an input column of that
    name is replaced.  All rows and other columns stay.  A null text stays
    null, and a text made only of repeats becomes empty.  Rows that share a
    document id and text count as one document.
    """
    cuts = (repeated_units(documents, doc_id, text).groupBy("doc_id")
            .agg(F.array_sort(F.collect_set(F.struct("start", "stop"))).alias("spans")))
    # The whole row travels as one struct, so no column of the input can clash.
    joined = (documents.select(F.struct("*").alias("row"), F.col(doc_id).cast("long").alias("key"))
              .join(cuts, F.col("key") == F.col("doc_id"), "left"))
    original = F.col("row").getField(text)
    shortened = _cut_ranges(F.when(F.col("spans").isNotNull(), original), F.col("spans"))
    joined = joined.select("row", "spans", shortened.alias("shortened"))
    columns = [F.coalesce("shortened", original).alias(c) if c == text else F.col("row").getField(c).alias(c)
               for c in documents.columns if c != removed]
    return joined.select(*columns, F.coalesce("spans", F.array().cast("array<struct<start:int,stop:int>>")).alias(removed))
