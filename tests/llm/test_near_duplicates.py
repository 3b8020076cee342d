import random

from roostline.llm import components
from roostline.llm.components import connected_components
from roostline.llm.near_duplicates import NearDuplicateParams, near_duplicates
from roostline.llm.similar_sets import with_texts

SCHEMA = "doc_id long, text string, component_id string"


def components_by_hand(texts, size, percent):
    """Smallest id reachable over links, comparing every two documents."""
    sets = {}
    for doc, text in texts.items():
        own = (text or "").encode().lower().split()
        sets[doc] = {tuple(own[i : i + size]) for i in range(max(1, len(own) - size + 1))} if own else set()
    lowest = {doc: doc for doc in texts}
    changed = True
    while changed:
        changed = False
        for a in texts:
            for b in texts:
                both, union = len(sets[a] & sets[b]), len(sets[a] | sets[b])
                if both and 100 * both >= percent * union and lowest[a] < lowest[b]:
                    lowest[b], changed = lowest[a], True
    return {doc: (len(sets[doc]), lowest[doc]) for doc in texts}


def test_equals_comparing_every_two_documents(spark):
    pick = random.Random(11)
    vocabulary = [f"w{i}" for i in range(400)]
    texts = {}
    for group in range(12):
        base = [pick.choice(vocabulary) for _ in range(pick.choice([4, 30, 120]))]
        for _ in range(pick.choice([1, 3, 9])):
            copy = [pick.choice(vocabulary) if pick.random() < 0.02 else w for w in base]
            texts[len(texts)] = " ".join(copy)
    texts |= {1000: None, 1001: "", 1002: " \n", 1003: "one", 1004: "ONE", 1005: texts[0]}
    docs = spark.createDataFrame([(d, t, "other") for d, t in texts.items()], SCHEMA)
    params = NearDuplicateParams(shingle_words=3, similar_percent=85, min_matches=40)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(docs, params).collect()}
    assert found == components_by_hand(texts, 3, 85)


def test_empty_repeated_and_unnamed_rows(spark):
    assert near_duplicates(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(1, "a b c", None), (1, "a b c", None), (None, "a b c", None), (2, "a b c", None)], SCHEMA)
    rows = sorted((r.doc_id or 0, r.kept) for r in near_duplicates(docs).collect())
    assert [r for r in rows if r[0]] == [(1, True), (1, True), (2, False)] and len(rows) == 4


def test_components_of_paths_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 160)] + [(300, 300), (None, 5), (1, 0)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect())
    assert found == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 160)} | {300: 300}


def test_tables_of_ids_are_not_gathered_on_the_driver(spark, capsys):
    docs = spark.createDataFrame([(1, "a b c", None), (2, "a b c", None)], SCHEMA)
    ids = spark.range(1, 3).withColumnRenamed("id", "doc_id")
    blocks = ids.selectExpr("doc_id", "1L AS component", "0 AS left", "0 AS right")
    signed = ids.selectExpr("doc_id", "array(5L) AS signature")
    texts = ids.selectExpr("doc_id", "'a b c' AS text")
    many = components._to_lowest(ids.selectExpr("doc_id + 1 AS node", "doc_id AS low"), components.BROADCAST_LINKS + 1)
    for joined in (near_duplicates(docs), with_texts(blocks, signed, texts), many):
        capsys.readouterr()
        joined.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_components_of_many_links(spark, monkeypatch):
    monkeypatch.setattr(components, "BROADCAST_LINKS", 0)
    edges = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)]
    found = dict(connected_components(spark.createDataFrame(edges, "a long, b long"), "a", "b").collect())
    assert found == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)}
