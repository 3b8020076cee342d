import random

from roostline.llm.passages import PassageParams, _postings, repeated_passages

SCHEMA = "doc_id long, text string, begin string"


def fresh(pick, n):
    return [f"w{pick.randrange(10**9)}" for _ in range(n)]


def test_finds_passages_anywhere_and_leaves_the_rest(spark):
    pick = random.Random(5)
    shared = fresh(pick, 60)
    reworded = [w if i % 30 else f"new{i}" for i, w in enumerate(shared)]
    texts = {1: shared + fresh(pick, 80), 4: fresh(pick, 33) + shared + fresh(pick, 9), 9: fresh(pick, 70) + shared, 12: fresh(pick, 20) + reworded}
    texts |= {20 + i: fresh(pick, 150) + "a common line of some words only".split() + fresh(pick, 60) for i in range(8)}
    texts |= {50: shared[:40] + fresh(pick, 50), 51: fresh(pick, 30) * 4, 52: ["short"]}
    docs = spark.createDataFrame([(d, " ".join(t), None) for d, t in texts.items()] + [(60, None, None), (None, " ".join(shared), None)], SCHEMA)
    found = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert set(found) == {1, 4, 9, 12}
    assert {d for d, r in found.items() if r.kept} == {1} and {r.first_id for r in found.values()} == {1}
    for doc, start in ((1, 0), (4, 33), (9, 70)):
        assert found[doc].begin <= start + 2 and found[doc].end >= start + 58


def test_finds_copies_with_an_inserted_or_deleted_word(spark):
    pick = random.Random(11)
    texts = {}
    for i, at in enumerate(range(8, 52, 2)):
        shared = fresh(pick, 60)
        changed = shared[:at] + ["new"] + shared[at:] if i % 2 else shared[:at] + shared[at + 1 :]
        texts |= {2 * i: fresh(pick, 20) + shared + fresh(pick, 20), 2 * i + 1: fresh(pick, 30) + changed + fresh(pick, 9)}
    docs = spark.createDataFrame([(d, " ".join(t), None) for d, t in texts.items()], SCHEMA)
    # Many bands, so that the copies surely collide and only the comparison decides.
    found = repeated_passages(docs, PassageParams(bands=12)).collect()
    assert {(r.doc_id, r.first_id) for r in found} == {(d, d - d % 2) for d in texts}


def test_finds_a_shared_passage_after_an_earlier_repeat_of_its_words(spark):
    pick = random.Random(13)
    texts = {}
    for i in range(12):
        shared = fresh(pick, 52)
        # Every run of five words of the passage also stands earlier in the first text, in other company.
        early = [w for at in range(0, 48) for w in fresh(pick, 50) + shared[at : at + 5]]
        texts |= {2 * i: early + fresh(pick, 50) + shared, 2 * i + 1: fresh(pick, 20) + shared}
    docs = spark.createDataFrame([(d, " ".join(t), None) for d, t in texts.items()], SCHEMA)
    found = repeated_passages(docs).collect()
    assert {(r.doc_id, r.first_id) for r in found} == {(d, d - d % 2) for d in texts}


def test_groups_larger_than_one_split(spark, monkeypatch):
    monkeypatch.setattr("roostline.llm.passages.SPLIT_ROWS", 4)
    pick = random.Random(7)
    shared = fresh(pick, 70)
    docs = spark.createDataFrame([(i, " ".join(fresh(pick, i) + shared), None) for i in range(30)], SCHEMA)
    found = repeated_passages(docs, PassageParams(bands=1)).collect()
    assert sorted(r.doc_id for r in found) == list(range(30)) and {r.first_id for r in found} == {0}


def test_copies_meet_whatever_split_they_are_in(spark, monkeypatch):
    monkeypatch.setattr("roostline.llm.passages.SPLIT_ROWS", 4)
    pick = random.Random(17)
    line, texts = fresh(pick, 35), {}
    for i in range(40):  # all passages hold one long line, each is shared by two documents only
        shared = fresh(pick, 10) + line + fresh(pick, 10)
        texts |= {2 * i: fresh(pick, 20) + shared, 2 * i + 1: fresh(pick, 60) + shared + fresh(pick, 5)}
    docs = spark.createDataFrame([(d, " ".join(t), None) for d, t in texts.items()], SCHEMA)
    found = repeated_passages(docs).collect()
    assert {(r.doc_id, r.first_id) for r in found} == {(d, d - d % 2) for d in texts}


def test_a_word_repeated_on_and_on_is_posted_once_a_paragraph(spark):
    pick = random.Random(19)
    texts = {i: fresh(pick, 10 + i) + ["again"] * 400 + fresh(pick, 30) for i in range(3)}
    docs = spark.createDataFrame([(d, " ".join(t), None) for d, t in texts.items()], SCHEMA)
    assert _postings(docs.select("doc_id", "text"), PassageParams(bands=1)).where("at between 20 and 390").count() < 40
    found = {r.doc_id: r for r in repeated_passages(docs).collect()}
    assert set(found) == {0, 1, 2} and {r.first_id for r in found.values()} == {0}
    assert all(found[i].begin <= 10 + i and found[i].end >= 410 + i for i in texts)


def test_no_rows(spark):
    assert repeated_passages(spark.createDataFrame([], SCHEMA)).count() == 0
