"""Quality rules: a table of thresholds compiled into one projection.

:data:`RULES` names a ratio and the range a good text keeps it in.
:func:`verdict` turns the table into a single expression, so a rule
is added or tuned by editing a row, and every text is judged in one pass by
built-in expressions.

Besides the rules, a text fails outright when it is very short or when much of
it repeats itself (see :func:`judge`).
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopledger.llm.words import WHITE_SPACE, words

# Frequent function words of English, German, French and Spanish.
STOP_WORDS = (
    "the", "of", "and", "to", "in", "a", "is", "that", "for", "it", "was", "on", "with", "be", "as", "by", "at",
    "der", "die", "das", "und", "ist", "zu", "den", "von", "mit", "ein", "eine", "auf", "für", "im", "dem", "des",
    "le", "la", "les", "de", "du", "et", "un", "une", "est", "que", "pour", "dans", "en", "des", "pas", "sur",
    "el", "los", "las", "y", "se", "del", "por", "con", "una", "su", "para", "es", "no", "al", "lo",
)
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20


class Rule(NamedTuple):
    """``low <= numerator / denominator <= high`` must hold.

    The lower bound counts in whole units (3 % of 20 words is no word), so a
    short text is not judged by a fraction of a word.  A zero denominator passes.
    """

    name: str
    numerator: str
    denominator: str
    low: float
    high: float


RULES = (
    Rule("word_length", "word_chars", "n_words", 2.0, 15.0),
    Rule("symbols_per_word", "n_symbols", "n_words", 0.0, 0.1),
    Rule("stop_word_share", "n_stop_words", "n_words", 0.03, 1.0),
    Rule("duplicate_line_share", "n_dup_lines", "n_lines", 0.0, 0.5),
)


def rule_verdict(counts: Column, rules: Iterable[Rule] = RULES) -> Column:
    """One boolean expression over a struct of counts: true if every rule holds."""
    verdict = F.lit(True)
    for rule in rules:
        top, bottom = counts[rule.numerator], counts[rule.denominator]
        verdict = verdict & (top >= F.floor(F.lit(rule.low) * bottom)) & (top <= F.lit(rule.high) * bottom)
    return verdict


def _bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` mentions it."""
    return F.transform(F.array(value), use)[0]


def _repeated_words(tokens: Column, count: Column) -> Column:
    """Words covered by runs of ``WINDOW`` words that occur twice or more in the text.

    Runs are compared by a 64-bit hash.  Only texts with an equal pair of
    hashes pay for finding where the pairs are: sorting (hash, position)
    brings equal runs together, and the marked positions, sorted again, give
    the covered words as gaps of at most ``WINDOW``.
    """
    starts = F.sequence(F.lit(0), count - WINDOW)
    hashes = F.transform(starts, lambda i: F.xxhash64(*[F.get(tokens, i + k) for k in range(WINDOW)]))

    def covered(runs: Column) -> Column:
        placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

        def marked(p: Column) -> Column:
            def twin(x: Column, k: Column) -> Column:
                before = F.when(k > 0, F.get(p, k - 1)["h"])
                return F.coalesce(x["h"] == before, F.lit(False)) | F.coalesce(
                    x["h"] == F.get(p, k + 1)["h"], F.lit(False))
            return F.sort_array(F.transform(F.filter(p, twin), lambda x: x["i"]))

        def gaps(at: Column) -> Column:
            return F.aggregate(
                F.transform(at, lambda i, k: F.least(F.lit(WINDOW), F.coalesce(F.get(at, k + 1) - i, F.lit(WINDOW)))),
                F.lit(0), lambda total, gap: total + gap)

        return _bind(_bind(placed, marked), gaps)

    found = _bind(hashes, lambda runs: F.when(F.size(F.array_distinct(runs)) < F.size(runs), covered(runs))
                  .otherwise(F.lit(0)))
    return F.when(count > WINDOW, found).otherwise(F.lit(0))


def _counts(text: Column) -> Column:
    """A struct of everything the rules are made of; see :func:`judge`."""
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.btrim(line, F.lit(WHITE_SPACE))) > 0)

    def count(parts: Column) -> Column:
        whole, tokens, lines = parts["whole"], parts["tokens"], parts["lines"]
        columns = {
            "n_words": F.size(tokens),
            "word_chars": F.length(F.array_join(tokens, "")),
            "n_symbols": F.regexp_count(whole, F.lit(SYMBOLS)),
            "n_stop_words": F.size(F.filter(tokens, lambda w: F.lower(w).isin(*STOP_WORDS))),
            "n_lines": F.size(lines),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _repeated_words(tokens, F.size(tokens)),
        }
        return F.struct(*[c.cast("long").alias(name) for name, c in columns.items()])

    return _bind(F.struct(text.alias("whole"), words(text).alias("tokens"), lines.alias("lines")), count)


def verdict(text: Column, rules: Iterable[Rule] = RULES) -> Column:
    """The judgement of :func:`judge` as one struct expression.

    Every part is computed once per text, wherever the optimiser moves the
    expression to, for instance into a filter at the scan.
    """
    def add(counts: Column) -> Column:
        failed = (counts["n_words"] < MIN_WORDS) | (
            100 * counts["n_repeat_words"] > MAX_REPEAT_PERCENT * counts["n_words"])
        return F.struct(counts.alias("counts"), failed.alias("base_failed"),
                        (~failed & rule_verdict(counts, rules)).alias("kept"))

    return _bind(_counts(F.coalesce(text, F.lit(""))), add)


def judge(documents: DataFrame, doc_id: str = "doc_id", text: str = "text",
          rules: Iterable[Rule] = RULES) -> DataFrame:
    """Counts and verdict per document, repeated rows included.

    ``n_words``, ``word_chars`` (characters in words), ``n_symbols``,
    ``n_stop_words``, ``n_lines`` and ``n_dup_lines`` (lines with a word; equal
    to an earlier one), ``n_repeat_words`` (words in 5-word runs found twice or
    more).  ``base_failed``: fewer than 10 words, or over 20 % of the words
    repeat.  ``kept``: not so, and every rule holds.

    A null, empty or blank text counts zero everywhere and is not kept.  Other
    input columns are ignored.
    """
    return (documents.select(F.col(doc_id).alias("doc_id"), verdict(F.col(text), rules).alias("verdict"))
            .select("doc_id", "verdict.counts.*", "verdict.base_failed", "verdict.kept"))


def keep(documents: DataFrame, text: str = "text", rules: Iterable[Rule] = RULES) -> DataFrame:
    """The rows of ``documents`` that :func:`judge` keeps, with all their columns."""
    return documents.where(verdict(F.col(text), rules)["kept"])
