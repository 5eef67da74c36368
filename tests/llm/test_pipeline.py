"""All stages of the corpus pipeline, one by one and together, on made-up documents."""

import numpy as np
import pytest

import corpus_pipeline
from shopledger.llm import jobs, quality

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = ["the", "and", "of", "river", "stone", "that", "house", "with", "garden", "summer", "light", "water", "to", "old",
         "road", "is", "bridge", "letter", "was", "morning", "in", "paper", "field", "window"]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Plain prose with copies, near copies, a shared passage, junk, a very long text, and empty ones."""
    draw = np.random.default_rng(11)

    def prose(sentences):
        return "\n".join(" ".join(draw.choice(WORDS, 14)).capitalize() + "." for _ in range(sentences))

    texts = [prose(12) for _ in range(120)]
    shared = prose(5)
    texts[20] = texts[40] = texts[60] = texts[3]
    texts[50] = texts[5].replace("stone", "stones", 1)
    texts[70], texts[71] = prose(6) + "\n" + shared, shared + "\n" + prose(6)
    texts[80:84] = [None, "", " \n ", "# $ % " * 40]
    texts[90] = prose(4000)
    rows = [(k, t, None, ["web", "books", None][k % 3], None if t is None else len(t)) for k, t in enumerate(texts)]
    path = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(rows, COLUMNS).repartition(4).write.parquet(f"{path}/documents.parquet")
    return path


def test_each_stage_keeps_its_promise(spark, folder):
    docs = jobs.table(spark, folder, "documents").cache()
    stages = dict(corpus_pipeline.STAGES)
    good = stages["quality_rules"](spark, docs, folder).cache()
    kept = {r.doc_id for r in good.collect()}
    assert kept == {r.doc_id for r in quality.judge(docs).where("kept").select("doc_id").collect()}
    assert not kept & {80, 81, 82, 83} and len(kept) > 100
    single = stages["near_duplicates"](spark, good, folder).cache()
    left = {r.doc_id for r in single.collect()}
    assert kept - left >= {20, 40, 60} and 3 in left
    cut = stages["repeated_passages"](spark, single, folder).cache()
    texts = {r.doc_id: r.text for r in cut.collect()}
    original = {r.doc_id: r.text for r in docs.collect()}
    assert texts.keys() == left and texts[70] == original[70]
    assert texts[71] == "\n".join(original[71].split("\n")[5:])
    mixed = stages["source_mix"](spark, cut, folder).cache()
    assert {r.doc_id for r in mixed.collect()} <= left
    for stage in (good, single, cut, mixed):
        assert stage.columns == docs.columns
        assert stage.where("n_chars != length(text)").count() == 0
    packed = stages["packing"](spark, mixed, folder)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in mixed.collect()}


def test_run_packs_what_the_stages_leave(spark, folder):
    packed = corpus_pipeline.run(spark, folder)
    assert packed.groupBy("sequence_id").agg({"length": "sum"}).where("`sum(length)` > 2048").count() == 0
    assert packed.count() > 100


def test_empty_corpus_gives_nothing(spark, tmp_path):
    spark.createDataFrame([], COLUMNS).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
