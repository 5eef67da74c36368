"""Mixing, packing, languages and resampling on small rows."""

import os
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from shopledger.llm import language, mixing, packing, resampling

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


@pytest.fixture(scope="module")
def documents(spark):
    """Made-up documents of four sources, one of them null, with odd texts among them."""
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(["red", "Blue", "it's", "42", "été", "x"], int(n))) for n in rng.integers(1, 900, 300)]
    texts[:6] = [None, "", " \n ", "a\x01b <|endoftext|> c", "ends  ", "word " * 20_000]
    rows = [(k, t, ["a", "b", "é", None][k % 4], 1, "x") for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, taken int, ids string").repartition(3)


def _targets(spark, sizes, weights, volume=1.5):
    rows = spark.createDataFrame([(k, f"={k:03}", n) for k, n in enumerate(sizes)], "doc_id long, source_key string, size long")
    return [r.target for r in mixing.source_targets(rows, weights, volume, 2).orderBy("source_no").collect()]


def test_targets_are_shared_again_above_the_cap(spark):
    assert _targets(spark, [100, 100, 100], [5, 2, 1]) == pytest.approx([200, 500 / 3, 250 / 3])
    assert _targets(spark, [], [5, 2, 1]) == []
    assert sum(_targets(spark, [1, 10, 0, 500], [5, 2, 1, 5])) == pytest.approx(1.5 * 511)
    assert _targets(spark, [10, 20], [1, 1], volume=2) == [20, 40]
    # Sources that reach their caps one after the other.
    assert _targets(spark, [2 ** k for k in range(12)], [1]) == pytest.approx(_plain_targets([2 ** k for k in range(12)], 1.5))


def _plain_targets(sizes, volume):
    """Equal weights: the level at which capped sources and equal shares add up to the whole, by halving."""
    low, high = 0.0, 2.0 * sum(sizes)
    for _ in range(200):
        level = (low + high) / 2
        low, high = (level, high) if sum(min(level, 2 * s) for s in sizes) < volume * sum(sizes) else (low, level)
    return [min(low, 2 * s) for s in sizes]


def test_shards_are_samples_of_the_mix(spark, monkeypatch):
    monkeypatch.setattr(mixing, "DRAW_SHARDS", 4)
    rows = spark.createDataFrame([(0, "=a", 64 * 4096 * 40), (1, "=b", 64 * 4096 * 20), (2, "=c", 700)],
                                 "doc_id long, source_key string, size long")
    targets = mixing.source_targets(rows, (5, 2, 1), 1.5, 2)
    slots = {r.source_key: r.slots for r in mixing.source_slots(targets).collect()}
    drawn = [mixing.shard_counts(targets, seed).collect() for seed in (1, 1, 2)]
    assert sorted(drawn[0]) == sorted(drawn[1]) != sorted(drawn[2])
    shards = {r.shard for r in drawn[0]}
    assert shards == set(range(-(-sum(slots.values()) // mixing.SHARD_SLOTS)))
    for key, total in slots.items():
        mine = sorted((r.first, r.slots, r.shard) for r in drawn[0] if r.source_key == key)
        assert sum(n for _, n, _ in mine) == total
        assert [f for f, _, _ in mine] == [sum(n for _, n, _ in mine[:k]) for k in range(len(mine))]
        expected = total / len(shards)
        if expected > 100:
            # Six standard deviations of a binomial draw.
            assert all(abs(n - expected) < 6 * expected ** 0.5 for _, n, _ in mine) and len(mine) == len(shards)


def test_mix_takes_as_many_sources_as_there_are(spark):
    docs = spark.range(200_000).selectExpr("id as doc_id", "repeat('w ', 3 + id % 5) as text", "concat('site', id) as source")
    row = mixing.mix(docs).selectExpr("count(*) as n", "sum(taken) as taken", "sum(target) as target", "max(taken - 2 * size) as over").first()
    assert row.n == 200_000 and row.over <= 0 and row.taken > 0


def test_shards_hold_the_words_taken(documents):
    pieces = mixing.mix_shards(documents).collect()
    taken = {r.doc_id: r.taken for r in mixing.mix(documents).collect() if r.taken}
    found = {}
    for p in pieces:
        assert len(p.text.encode().split()) == p.n_words
        found[p.doc_id] = found.get(p.doc_id, 0) + p.n_words
    assert found == taken
    # A slot of a source is filled once.
    assert len({(p.source, p.slot, p.doc_id, p.first_word) for p in pieces}) == len(pieces)


def test_permutation_reaches_every_index():
    for count in (1, 2, 3, 17, 1000):
        index = np.arange(count)
        got = mixing._permuted(index, np.full(count, count), np.full(count, 99, np.uint64))
        assert sorted(got) == list(index)


def test_mix_meets_targets_and_repeats_itself(documents):
    found = mixing.mix(documents).collect()
    assert len(found) == 300 and sorted(found) == sorted(mixing.mix(documents.repartition(5)).collect())
    assert all(0 <= r.taken <= 2 * r.size for r in found)
    by_target = {}
    for r in found:
        by_target.setdefault((r.target, r.source_size), []).append(r.taken)
    assert len(by_target) == 4
    for (target, _), taken in by_target.items():
        assert sum(taken) == pytest.approx(target, rel=0.05)


def test_small_sources_meet_their_targets_beside_a_large_one(spark):
    words = {f"s{k:03}": 20 + 7 * k for k in range(60)} | {"t": 600_000}
    docs = spark.createDataFrame([(k, "w " * n, s) for k, (s, n) in enumerate(words.items())], "doc_id long, text string, source string")
    found = mixing.mix(docs).collect()
    assert len(found) == len(words)
    for r in found:
        assert abs(r.taken - r.target) <= (0 if r.target == 2 * r.size else 2 * mixing.BLOCK_WORDS)


def test_mixed_texts_hold_the_words_taken(documents):
    taken = {r.doc_id: r.taken for r in mixing.mix(documents).collect() if r.taken}
    mixed = mixing.mix_texts(documents)
    assert mixed.columns == documents.columns
    assert {r.doc_id: len(r.text.encode().split()) for r in mixed.collect()} == taken


def test_packed_ids_are_those_of_the_tokenizer(documents):
    pieces = packing.pack(documents, TOKENIZER).collect()
    tokenizer, by_doc, by_sequence = Tokenizer.from_file(TOKENIZER), {}, {}
    for p in pieces:
        by_doc.setdefault(p.doc_id, []).append(p)
        by_sequence.setdefault(p.sequence_id, []).append(p)
    for row in documents.collect():
        mine = sorted(by_doc[row.doc_id], key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in mine), "<u4").tolist()
        assert ids == tokenizer.encode(row.text or "", add_special_tokens=False).ids + [1]
        assert [p.start for p in mine] == [sum(q.length for q in mine[:k]) for k in range(len(mine))]
        assert {p.doc_tokens for p in mine} == {len(ids)}
    for packed in by_sequence.values():
        packed.sort(key=lambda p: p.offset)
        assert [p.offset for p in packed] == [sum(q.length for q in packed[:k]) for k in range(len(packed))]
        assert sum(p.length for p in packed) <= packing.CAPACITY


def test_differencing_balances_and_adds_windows():
    sizes = [8, 7, 6, 5, 4]
    assert sorted(sum(sizes[k] for k in g) for g in packing.differencing(sizes, 2)) == [14, 16]
    assert len(packing.windows_within([6, 6, 6], 10)) == 3
    rng = np.random.default_rng(0)
    many = rng.integers(1, 500, 700).tolist()
    sums = [sum(many[k] for k in g) for g in packing.differencing(many, 90)]
    assert sum(sums) == sum(many) and max(sums) - min(sums) < 40


def test_languages_are_told_apart(spark):
    known = {"en": "the house and the garden of this old town", "de": "das haus und der garten in einer alten stadt",
             "fr": "la maison et le jardin dans une vieille ville", "es": "la casa y el jardín de una ciudad vieja"}
    rng = np.random.default_rng(2)
    rows = [(k, " ".join(rng.permutation(t.split())), code) for k in range(40) for code, t in known.items()]
    model = language.train(spark.createDataFrame(rows + [(99, None, "en"), (98, "x", None)], "doc_id long, text string, lang string"))
    asked = list(known.items()) + [("und", None), ("und", ""), ("und", "42 !?")]
    docs = spark.createDataFrame([(k, t, "xx", 5) for k, (_, t) in enumerate(asked)], "doc_id long, text string, lang string, score int")
    found = {r.doc_id: r for r in language.identify(docs, model).collect()}
    assert [found[k].lang_pred for k in range(len(asked))] == [code for code, _ in asked]
    assert all(0 <= r.score <= 1 for r in found.values())
    untaught = language.identify(docs, language.train(docs.limit(0)))
    assert {r.lang_pred for r in untaught.collect()} == {"und"}


def test_resampling_prefers_the_target(spark):
    rng = np.random.default_rng(4)
    good = [" ".join(rng.choice(["tree", "river", "stone", "cloud"], 60)) for _ in range(300)]
    bad = [" ".join(rng.choice(["buy", "click", "tree", "offer"], 60)) for _ in range(100)]
    docs = spark.createDataFrame([(k, t, 1) for k, t in enumerate([*good, *bad, None, ""])], "doc_id long, text string, perturbed int")
    target = docs.where("doc_id < 200").select("doc_id")
    drawn = [r.doc_id for r in resampling.resample(docs, target, 300 / 402).collect()]
    assert len(drawn) == len(set(drawn)) == 300
    assert sum(k < 300 for k in drawn) >= 295
    assert resampling.resample(docs.limit(0), target, 0.5).count() == 0


def test_weights_are_likelihood_ratios(spark):
    texts = ["red Blue red", "blue green", "green green red grey", "grey", None, "", "red Blue red"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    grams = [(w := (t or "").lower().split()) + list(zip(w, w[1:])) for t in texts]
    raw = Counter(g for d in grams for g in d)
    target = Counter(g for k in (0, 1) for g in grams[k])
    scale, prior = sum(target.values()) / sum(raw.values()), resampling.PRIOR
    want = {k: resampling.TEXT_GRAMS * sum(np.log((target[g] + prior) / (raw[g] * scale + prior)) for g in d) / max(len(d), 1)
            for k, d in enumerate(grams)}
    found = resampling.resample(docs, docs.where("doc_id < 2").select("doc_id"), 1.0).collect()
    assert {r.doc_id: r.n_grams for r in found} == {k: len(d) for k, d in enumerate(grams)}
    assert {r.doc_id: r.log_weight for r in found} == pytest.approx(want, abs=1e-3)


def test_top_is_exact_with_ties(spark):
    rows = spark.createDataFrame([(k, float(k % 7) - 3) for k in range(100)], "id long, weight double")
    want = sorted(((w, -k) for k, w in ((k, float(k % 7) - 3) for k in range(100))), reverse=True)
    for count in (0, 1, 20, 99, 100, 200):
        got = {r.id for r in resampling.top(rows, "weight", "id", count).collect()}
        assert got == {-k for _, k in want[:count]}
