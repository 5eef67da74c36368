"""Tokenizer operators against the tokenizers' own libraries and a plain alignment."""

import os
import random

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from shopledger.llm import alignment, jobs, pieces

BYTE_LEVEL = jobs.tokenizer_path(jobs.BYTE_TOKENIZER_FILE)
MODEL = jobs.tokenizer_path(jobs.PIECE_MODEL_FILE)
# Fragments that texts are made of here: spaces of many kinds, other scripts, and strings that look special.
FRAGMENTS = [" ", "  ", "\n", "\r", "\t", "▁", "é", "à", "the", "ing", " ", "　", "漢字", "😀", "\x00", ";\r", "23", "...",
             "'s", "'", "?", "​", "der", "́", "<s>", "<|endoftext|>", "<0x0A>", " ", "er", "t", "s", "n", "\u0085"]


@pytest.fixture(scope="module")
def texts():
    draw = random.Random(7)
    made = ["".join(draw.choice(FRAGMENTS) for _ in range(draw.randint(1, 40))) for _ in range(3000)]
    runs = ["x" + " " * k + "the" for k in range(40)]
    return [None, "", " ", "a b", "a b", "word " * 50_000, "nospace" * 20_000, *runs, *made]


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(k, t, "ids of another table") for k, t in enumerate(texts)] + [(None, "no id", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids string").repartition(3)


def test_pieces_equal_the_library(documents, texts):
    model = SentencePieceProcessor(model_file=MODEL)
    coded = pieces.encode(documents, MODEL)
    rows = {r["doc_id"]: r for r in pieces.decode(coded, MODEL).collect()}
    assert len(rows) == len(texts) + 1
    for k, text in enumerate(texts):
        want = model.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(rows[k]["ids"], "<u4").tolist() == want
        assert rows[k]["text"] == model.decode(want)


def test_broken_bytes_decode_like_the_library(spark):
    model = SentencePieceProcessor(model_file=MODEL)
    # Byte pieces that are no UTF-8: a cut-off character, then stray bytes.
    ids = [[*map(model.piece_to_id, p)] for p in (["<0xE6>", "<0xBC>", "▁a"], ["<0xFF>", "<0x80>", "▁", "▁b"], [])]
    coded = spark.createDataFrame([(k, np.array(i, "<u4").tobytes()) for k, i in enumerate(ids)], "doc_id long, ids binary")
    got = {r["doc_id"]: r["text"] for r in pieces.decode(coded, MODEL).collect()}
    assert [got[k] for k in range(3)] == [model.decode(i) for i in ids]


def _plain_alignment(text, byte_level, model, aligner):
    """``(n_a, n_b, groups, linked pairs)`` by comparing every token with every other."""
    if not text:
        return 0, 0, "", []
    a, b = byte_level.encode(" " + text, add_special_tokens=False).ids, model.encode(text)
    spelled = [[table[i].as_py() for i in ids] for table, ids in ((aligner.spelled_a, a), (aligner.spelled_b, b))]
    if any(b"".join(s) != (" " + text).encode() for s in spelled):
        return 0, 0, "", []
    ends = [np.cumsum([len(x) for x in s]).tolist() for s in spelled]
    starts = [[0, *e[:-1]] for e in ends]
    common = sorted(set(ends[0]) & set(ends[1]))
    groups = []
    for low, high in zip([0, *common], common):
        inside = [[str(i) for i, e in zip(ids, es) if low < e <= high] for ids, es in ((a, ends[0]), (b, ends[1]))]
        groups.append(",".join(inside[0]) + "|" + ",".join(inside[1]))
    links = [(a[i], b[j]) for i in range(len(a)) for j in range(len(b)) if starts[0][i] < ends[1][j] and starts[1][j] < ends[0][i]]
    return len(a), len(b), ";".join(groups), links


def test_alignment_equals_plain_comparison(documents, texts):
    short = documents.where("length(text) < 2000 or text is null")
    byte_level, model = Tokenizer.from_file(BYTE_LEVEL), SentencePieceProcessor(model_file=MODEL)
    byte_level.encode_special_tokens = True
    aligner = alignment.Aligner(BYTE_LEVEL, MODEL)
    known = [(k, t) for k, t in enumerate(texts) if t is None or len(t) < 2000] + [(None, "no id")]
    plain = {k: _plain_alignment(t, byte_level, model, aligner) for k, t in known}
    counts = {}
    for *_, links in plain.values():
        for link in links:
            counts[link] = counts.get(link, 0) + 1
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    got = {r["doc_id"]: r for r in alignment.aligned_with_counts(short, BYTE_LEVEL, MODEL).collect()}
    assert got.keys() == plain.keys()
    for k, (n_a, n_b, groups, links) in plain.items():
        row = got[k]
        assert (row["n_a"], row["n_b"], row["n_links"], row["groups"]) == (n_a, n_b, len(links), groups)
        assert row["n_groups"] == (groups.count(";") + 1 if groups else 0)
        assert row["count_sum"] == sum(counts[x] for x in links)
        assert row["n_best"] == sum(counts[x] == best[x[1]] for x in links)


def test_gallop_finds_first_place_from_any_guess():
    draw = np.random.default_rng(3)
    for size in (0, 1, 2, 50, 1000):
        ends = np.unique(draw.integers(0, 3000, size))
        sought = np.sort(draw.integers(0, 3100, 200))
        for guess in (np.zeros(200, np.int64), np.full(200, len(ends)), draw.integers(0, len(ends) + 1, 200)):
            assert np.array_equal(alignment.gallop(sought, ends, guess), np.searchsorted(ends, sought))


def test_empty_tables_give_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert pieces.decode(pieces.encode(none, MODEL), MODEL).count() == 0
    assert alignment.aligned_with_counts(none, BYTE_LEVEL, MODEL).count() == 0


def test_jobs_return_digests(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    n = jobs.table(spark, folder, "documents").count()
    assert jobs.piece_round_trips(spark, folder).where("length(ids_sha256) = 64 and n_tokens >= 2").count() == n
    assert jobs.tokenizer_alignment(spark, folder).where("length(groups_sha256) = 64 or n_groups = 0").count() == n
