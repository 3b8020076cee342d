import random

from roostline.llm.contamination import ContaminationParams, common_subsequence, find_leaks
import numpy as np

DOCS, ITEMS = "doc_id long, text string, item_id string", "item_id long, text string, doc_id string"


def prose(pick, n):
    return [pick.choice(["the", "of", "and", f"word{pick.randrange(4000)}"]) for _ in range(n)]


def test_finds_verbatim_and_reworded_items_only(spark):
    pick = random.Random(3)
    items = {i: prose(pick, pick.randint(15, 60)) for i in range(30)}
    docs = {d: prose(pick, 300) for d in range(200)}
    docs[3][37:37] = items[0]
    docs[4] = items[1] + docs[4]
    docs[5] += [w.upper() + "," for w in items[2]]
    docs[6][100:100] = [w for i, w in enumerate(items[3]) if i % 7]  # every seventh word left out
    docs[7][10:10] = items[4][: len(items[4]) // 3]  # a third is no leak
    planted = {(3, 0), (4, 1), (5, 2), (6, 3)}
    docs = spark.createDataFrame([(d, " ".join(t), None) for d, t in docs.items()] + [(900, None, None), (901, "", None)], DOCS)
    items = spark.createDataFrame([(i, " ".join(t), None) for i, t in items.items()] + [(90, None, None), (91, "", None), (0, "again", None)], ITEMS)
    for params in (ContaminationParams(), ContaminationParams(items_at_once=7)):
        assert {(r.doc_id, r.item_id) for r in find_leaks(docs, items, params).collect()} == planted


def found_in(spark, docs, items, params=ContaminationParams()):
    docs = spark.createDataFrame([(d, " ".join(t), None) for d, t in docs.items()], DOCS)
    items = spark.createDataFrame([(i, " ".join(t), None) for i, t in items.items()], ITEMS)
    return {(r.doc_id, r.item_id) for r in find_leaks(docs, items, params).collect()}


def test_finds_an_item_however_often_it_was_copied_and_however_ordinary_its_words(spark):
    pick = random.Random(8)
    docs = {d: [f"word{int(300 * pick.random() ** 2)}" for _ in range(300)] for d in range(300)}
    items = {0: [f"own{i}" for i in range(30)], 1: [f"word{pick.randrange(20)}" for _ in range(30)]}
    for d in range(0, 300, 3):
        docs[d][d : d + 30] = items[0]
    docs[7][50:50] = items[1]
    assert found_in(spark, docs, items) == {(d, 0) for d in range(0, 300, 3)} | {(7, 1)}


def test_finds_long_items(spark):
    pick = random.Random(9)
    docs = {d: prose(pick, 900) for d in range(60)}
    items = {i: [f"word{pick.randrange(4000)}" for _ in range(600)] for i in range(3)}
    docs[3][100:100] = items[0]
    docs[4][350:350] = [w for i, w in enumerate(items[1]) if i % 7]  # every seventh word left out
    docs[5][10:10] = items[2][:200]  # a third is no leak
    for params in (ContaminationParams(), ContaminationParams(items_at_once=7)):
        assert found_in(spark, docs, items, params) == {(3, 0), (4, 1)}


def test_subsequence_length_equals_the_textbook_one():
    pick = random.Random(1)
    for _ in range(50):
        a, b = ([pick.randrange(5) for _ in range(pick.randint(1, 80))] for _ in range(2))
        row = [0] * (len(b) + 1)
        for x in a:
            row = _next(row, x, b)
        assert common_subsequence(np.array(a), np.array(b)) == row[-1]


def _next(row, x, b):
    new = [0]
    for j, y in enumerate(b):
        new.append(row[j] + 1 if x == y else max(row[j + 1], new[j]))
    return new


def test_no_rows_on_either_side(spark):
    docs, items = spark.createDataFrame([], DOCS), spark.createDataFrame([], ITEMS)
    one = spark.createDataFrame([(1, "some words of text", None)], ITEMS)
    assert find_leaks(docs, items).count() == 0 and find_leaks(docs, one).count() == 0
