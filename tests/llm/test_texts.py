"""Quality rules, near duplicates and repeated lines against brute-force versions on small rows."""

import re
from collections import defaultdict

import pytest

from shopledger.llm import quality, repeats, simhash

PROSE = "the cat sat on the mat and the dog ran to a big red barn in the old town by the sea"
# Made-up texts: ordinary, null, empty, blank, repeated, symbols, other scripts and a very long one.
TEXTS = [PROSE, None, "", " \n\t ", PROSE, PROSE + "!", "a b c d e " * 9, "x\n" * 30, "# $ % & | " * 10,
         "Ä ö ß é the und\x0bder\x0cdie 字 字 of to in", "one two three", PROSE + "\n" + PROSE + "\n\n" + PROSE,
         " ".join(f"word{k} the" for k in range(30_000))]
# "kept", "row", "removed", "component_id", "print" and "size" clash with names the operators use.
COLUMNS = ("doc_id long, text string, source string, kept int, row string, removed string, component_id int, "
           "print string, size int, spans string")


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(k, t, None, 1, "r", "x", 2, "p", 3, "s") for k, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows + rows[:1], COLUMNS).repartition(3)


def brute_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    places = defaultdict(list)
    for k in range(len(words) - 4):
        places[tuple(words[k:k + 5])].append(k)
    repeated = {k + j for found in places.values() if len(found) > 1 for k in found for j in range(5)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(repeated))


def test_quality_counts_equal_brute_force(documents):
    found = quality.judge(documents).collect()
    assert len(found) == len(TEXTS) + 1
    for r in found:
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == brute_counts(TEXTS[r.doc_id])
    kept = {r.doc_id for r in found if r.kept}
    assert {0, 4, 5, 12} <= kept
    assert not kept & {1, 2, 3, 6, 7, 8, 10, 11}


def test_keep_returns_whole_rows_and_runs_no_python(documents, capsys):
    kept = quality.keep(documents)
    assert kept.columns == documents.columns
    assert {r.doc_id for r in kept.select("doc_id").collect()} >= {0, 4, 5}
    kept.explain()
    assert "Python" not in capsys.readouterr().out


def test_near_duplicates_equal_brute_force(documents):
    found = simhash.near_duplicates(documents, 3, 3).collect()
    assert len(found) == len(TEXTS) + 1
    prints = {r.doc_id: int(r.fingerprint, 16) for r in found}
    assert prints[1] == prints[2] == prints[3] == 0
    root = {k: k for k in prints}
    for _ in prints:
        for a in prints:
            for b in prints:
                if bin(prints[a] ^ prints[b]).count("1") <= 3:
                    root[a] = root[b] = min(root[a], root[b])
    assert {r.doc_id: r.component_id for r in found} == root


def test_tree_shards_lose_no_link(spark):
    """Random fingerprints with planted near ones, cut into many shards."""
    import numpy as np
    rng = np.random.default_rng(3)
    base = rng.integers(0, 1 << 63, 3000, np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (600, 3)).astype(np.uint64)
    near = base[:600] ^ flips[:, 0] ^ flips[:, 1] ^ flips[:, 2]
    prints = np.unique(np.concatenate([base, near]))
    points = spark.createDataFrame([(k, int(p)) for k, p in enumerate(prints.view(np.int64))], "node long, print long")
    roots = {r.node: r.root for r in simhash.connected_components(simhash.links(points, 3, 1000, 100)).collect()}
    for a in range(len(prints)):
        for b in np.flatnonzero(np.bitwise_count(prints ^ prints[a]) <= 3):
            assert roots.get(a, a) == roots.get(int(b), int(b))
    assert len(roots) < 1300


def test_chain_is_one_component(spark):
    chain = spark.createDataFrame([(k, k + 1) for k in range(40)] + [(100, 100), (None, 7), (60, 59)], "a long, b long")
    roots = {r.node: r.root for r in simhash.connected_components(chain).collect()}
    assert roots == {**{k: 0 for k in range(1, 41)}, 60: 59}


def test_repeats_go_from_all_but_the_earliest(spark):
    passage = "This passage of many words appears in several of the documents."
    rows = [(3, "Own start here.\n" + passage + "\nOwn end."), (1, passage), (2, "Alpha beta. " + passage + " Omega psi chi."),
            (4, None), (5, ""), (6, "short\nshort"), (7, passage.upper()), (8, passage + "\n" + passage)]
    docs = spark.createDataFrame([(k, t, "clash", "row") for k, t in rows], "doc_id long, text string, removed string, key string")
    found = {r.doc_id: r for r in repeats.remove_repeats(docs).collect()}
    assert {k: r.text for k, r in found.items()} == {
        1: passage, 2: "Alpha beta.  Omega psi chi.", 3: "Own start here.\nOwn end.", 4: None, 5: "", 6: "short\nshort", 7: "", 8: ""}
    original = dict(rows)
    for k in (2, 3, 7, 8):
        for cut in found[k].removed:
            assert original[k][cut.start:cut.stop].casefold() == passage.casefold()
    assert not found[1].removed and found[1].key == "row"


def test_repeats_of_short_pieces_go_whatever_surrounds_them(spark):
    """Made-up passages of short lines, of short sentences inside a line, and in a script without spaces."""
    menu = "\n".join(f"Dish {k}\n\n{k} euros" for k in range(20))
    talk = " ".join(f"He saw {k} birds. She left." for k in range(12))
    script = "今天天气很好我们一起去公园散步然后回家吃饭。"
    rows = [(1, f"Lunch\n{menu}\nBye"), (2, f"Our own long list of dishes follows here\nToday\n{menu}\nSee you"),
            (3, f"One morning. {talk} The end."), (4, f"Then it was told anew. {talk} Nobody knew why."),
            (5, script), (6, "你好。" + script + "再见。"), (7, "yes\n" * 40), (8, "Dish 1\n\n1 euros")]
    found = {r.doc_id: r.text for r in repeats.remove_repeats(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == {**dict(rows), 2: "Our own long list of dishes follows here\nToday\nSee you",
                     4: "Then it was told anew.  Nobody knew why.", 6: "你好。再见。", 7: "yes\n" * 16}


def test_a_changed_word_keeps_only_its_clause(spark):
    clauses = [f"clause {k} tells of the {k} ships that left this harbour" for k in range(5)]
    changed = [*clauses[:2], clauses[2].replace("harbour", "town"), *clauses[3:]]
    docs = spark.createDataFrame([(1, ", ".join(clauses) + "."), (2, ", ".join(changed) + ".")], "doc_id long, text string")
    found = {r.doc_id: r.text.strip() for r in repeats.remove_repeats(docs).collect()}
    assert found == {1: ", ".join(clauses) + ".", 2: changed[2] + ","}


def test_empty_tables_give_no_rows(documents):
    none = documents.limit(0)
    assert quality.judge(none).count() == simhash.near_duplicates(none, 3, 3).count() == repeats.remove_repeats(none).count() == 0
