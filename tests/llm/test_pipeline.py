import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, secrets string"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame([(1, " ".join(f"item{i}" for i in range(30)))], "item_id long, text string").write.parquet(f"{root}/benchmark.parquet")
    return root


def test_each_stage_removes_what_it_should(spark, folder):
    pick = random.Random(4)
    prose = lambda: " ".join(f"word{pick.choice('abcdefgh')}{pick.choice('klmnop')}{pick.choice('stuv')}" for _ in range(80))
    copied = prose()
    # The token is made up for the test.
    texts = [prose(), copied, copied, f"{copied} end", "", None, "123", " ".join(f"item{i}" for i in range(30)), f"{prose()} token = 0123456789abcdef0123"]
    docs = spark.createDataFrame([(i, t, "en", None, len(t or ""), "kept") for i, t in enumerate(texts)], SCHEMA)
    left = [{0, 1, 2, 3, 7, 8}, {0, 1, 7, 8}, {0, 1, 8}, {0, 1, 8}]
    for (_, stage), ids in zip(corpus_pipeline.STAGES, left):
        columns = docs.columns
        docs = stage(spark, docs, folder)
        assert docs.columns == columns and {r.doc_id for r in docs.collect()} == ids
    cleaned = docs.where("doc_id = 8").first()
    assert cleaned.text.endswith(" [secret]") and cleaned.n_chars == len(cleaned.text) and cleaned.secrets == "kept"
    assert {r.doc_id for r in corpus_pipeline.STAGES[-1][1](spark, docs, folder).collect()} == left[-1]


def test_unlabelled_documents_stay(spark, folder):
    texts = ["some words", None, "123", "", "ñandú"]
    docs = spark.createDataFrame([(i, t, None, None, len(t or ""), None) for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.known_language(spark, docs, folder).collect()} == {0, 4}


def test_an_empty_table_passes_all_stages(spark, folder):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder)
    assert docs.count() == 0
