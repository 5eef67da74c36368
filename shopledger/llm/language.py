"""Language identification in two steps: the family first, then the language within it.

Both steps are linear support vector machines, one for every two classes, over
frequencies of hashed letter trigrams.  A text's margin is the mean weight of
its trigrams, so a whole text of any length is judged in one pass.

The machines are trained on the driver from a bounded sample: at most
``SAMPLE_PER_LANGUAGE`` documents of each language, chosen by a hash.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shopledger.llm.grams import letter_trigrams, slices

BUCKETS = 4096
SAMPLE_PER_LANGUAGE = 500
SAMPLE_PARTS = 8
STEPS, DECAY = 400, 1e-3
UNDETERMINED = "und"
# Language codes by family; a code not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl"),
    "slavic": ("ru", "pl", "cs", "sk", "uk", "bg", "sr", "hr", "sl"),
}


def family(language: str) -> str:
    return next((name for name, members in FAMILIES.items() if language in members), language)


class Duel(NamedTuple):
    """One machine: positive margins speak for ``first``, negative ones for ``second``."""

    first: str
    second: str
    bias: float
    weights: np.ndarray


class Model(NamedTuple):
    """``tree`` maps every family to its languages."""

    tree: dict[str, list[str]]
    duels: list[Duel]


def _frequencies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at, stop in slices(batch.column(1)):
            codes, bounds = letter_trigrams(batch.column(1).slice(at, stop - at), BUCKETS)
            rows = [np.bincount(codes[a:b], minlength=BUCKETS) / (b - a) for a, b in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, stop - at), pa.array([r.astype("<f4").tobytes() for r in rows], pa.binary())],
                ["lang", "frequencies"])


def _duel(first: str, second: str, rows: np.ndarray, labels: np.ndarray) -> Duel:
    """Hinge loss with weight decay, by steps over the whole sample, classes weighing the same."""
    picked = np.isin(labels, [first, second])
    x, y = rows[picked], np.where(labels[picked] == first, 1.0, -1.0)
    scale = 1 / np.sqrt(x.mean(axis=0) + 1e-6)
    x = x * scale
    size = np.sqrt((x ** 2).sum(axis=1).mean())
    x = x / size
    share = np.where(y > 0, 0.5 / max((y > 0).sum(), 1), 0.5 / max((y < 0).sum(), 1))
    centre = share @ x
    x = x - centre
    w = np.zeros(x.shape[1])
    for step in range(STEPS):
        wrong = (y * (x @ w) < 1) * y * share
        w += 20 / np.sqrt(1 + step) * (wrong @ x - DECAY * w)
    return Duel(first, second, float(-centre @ w), (w * scale / size).astype(np.float32))


def _labels_rows(sample: list) -> tuple[np.ndarray, np.ndarray]:
    rows = np.stack([np.frombuffer(r["frequencies"], "<f4") for r in sample])
    return np.array([r["lang"] for r in sample], dtype=object), rows


def train(labelled: DataFrame, doc_id: str = "doc_id", text: str = "text", lang: str = "lang") -> Model:
    """Learn from ``labelled``; rows without a language or a letter are ignored."""
    known = labelled.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang")).where(
        F.col("lang").isNotNull() & has_letter(F.col("text")))
    # First within parts of each language, so that the last choice is among a fixed number of rows.
    chosen = known.select("doc_id", "lang", F.pmod(F.xxhash64("doc_id"), F.lit(SAMPLE_PARTS)).alias("part"))
    for groups in (["lang", "part"], ["lang"]):
        order = Window.partitionBy(*groups).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE_PER_LANGUAGE)
    chosen = chosen.select("doc_id")
    sample = (known.join(F.broadcast(chosen.distinct()), "doc_id", "left_semi").select("lang", "text")
              .mapInArrow(_frequencies, "lang string, frequencies binary").collect())
    if not sample:
        return Model({}, [])
    sample.sort(key=lambda r: (r["lang"], r["frequencies"]))
    languages, rows = _labels_rows(sample)
    families = np.array([family(x) for x in languages], dtype=object)
    tree = {name: sorted(set(languages[families == name])) for name in sorted(set(families))}
    duels = [_duel(a, b, rows, families) for a, b in combinations(tree, 2)]
    for members in tree.values():
        duels += [_duel(a, b, rows, languages) for a, b in combinations(members, 2)]
    return Model(tree, duels)


def _shares(names: list[str], duels: list[tuple[Duel, np.ndarray]], count: int) -> np.ndarray:
    """Per text and class, how far its duels go its way; the rows sum to one."""
    if len(names) == 1:
        return np.ones((count, 1))
    won = np.zeros((count, len(names)))
    for duel, margin in duels:
        if duel.first in names and duel.second in names:
            chance = 1 / (1 + np.exp(-np.clip(3 * margin, -50, 50)))
            won[:, names.index(duel.first)] += chance
            won[:, names.index(duel.second)] += 1 - chance
    return won / won.sum(axis=1, keepdims=True)


def _predict(batches: Iterator[pa.RecordBatch], model: Model) -> Iterator[pa.RecordBatch]:
    across = len(list(combinations(model.tree, 2)))
    for batch in batches:
        for at, stop in slices(batch.column(1)):
            codes, bounds = letter_trigrams(batch.column(1).slice(at, stop - at), BUCKETS)
            margins = []
            for duel in model.duels:
                sums = np.concatenate([[0.0], np.cumsum(duel.weights[codes], dtype=np.float64)])
                margins.append((duel, (sums[bounds[1:]] - sums[bounds[:-1]]) / np.diff(bounds) + duel.bias))
            families = list(model.tree)
            of_family = _shares(families, margins[:across], stop - at)
            best = of_family.argmax(axis=1)
            names, score = np.empty(stop - at, dtype=object), of_family.max(axis=1)
            for k, name in enumerate(families):
                rows = np.flatnonzero(best == k)
                within = _shares(model.tree[name], [(d, m[rows]) for d, m in margins[across:]], len(rows))
                names[rows] = np.array(model.tree[name], dtype=object)[within.argmax(axis=1)]
                # The share of a winner among n classes reaches 2 / n; scaled so that a clear win is 1.
                score[rows] *= np.minimum(1, len(families) / 2 if len(families) > 1 else 1)
                score[rows] *= within.max(axis=1) * (len(model.tree[name]) / 2 if len(model.tree[name]) > 1 else 1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(at, stop - at), batch.column(2).slice(at, stop - at), pa.array(names, pa.string()),
                 pa.array(np.clip(score, 0, 1))], ["doc_id", "lettered", "lang_pred", "score"])


def has_letter(text: Column) -> Column:
    return F.coalesce(text.rlike(r"\p{L}"), F.lit(False))


def identify(documents: DataFrame, model: Model, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)`` per document, repeated rows included.

    ``score`` runs from 0 to 1.  A text that is null or has no letter is
    ``und`` with score 0, as is every text if the model has learned nothing.
    Only the text is looked at; other input columns are ignored.
    """
    plain = documents.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).alias("text"),
                             has_letter(F.col(text)).alias("lettered"))
    if not model.tree:
        return plain.select("doc_id", F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    found = plain.mapInArrow(partial(_predict, model=model), "doc_id long, lettered boolean, lang_pred string, score double")
    return found.select("doc_id", F.when(F.col("lettered"), F.col("lang_pred")).otherwise(UNDETERMINED).alias("lang_pred"),
                        F.when(F.col("lettered"), F.col("score")).otherwise(0.0).alias("score"))
