import random
from collections import Counter

import pytest

from roostline.llm import spelling
from roostline.llm.spelling import spelling_variants, word_counts


def one_edit(a, b):
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    longer, shorter = (a, b) if len(a) >= len(b) else (b, a)
    cut = {longer[:i] + longer[i + 1 :] for i in range(len(longer))}
    if len(a) != len(b):
        return shorter in cut
    return sum(x != y for x, y in zip(a, b)) == 1


def expected(words, ratio=10):
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    best = {w: min(near[w], key=lambda v: (-words[v], v)) for w in words if near[w]}
    form = {w: b for w, b in best.items() if words[b] >= ratio * words[w]}
    rows = set()
    for w, n in words.items():
        root = w
        while root in form:
            root = form[root]
        rows.add((w, form.get(w), root, n, len(near[w]), words[form[w]] if w in form else None))
    return rows


def made_up_words():
    """Words over few letters, so that many are near each other, with very uneven counts."""
    pick = random.Random(12)
    words = {"".join(pick.choice("abcé") for _ in range(pick.choice([7, 7, 8, 9]))) for _ in range(1500)}
    words |= {"x" * 5000, "x" * 5001, "x" * 4999 + "y", "chained", "chaine", "chainedd", "chaineddd"}
    return {w: pick.choice([2, 3, 30, 400, 5000]) for w in sorted(words)} | {"chained": 50000, "chainedd": 500, "chaineddd": 5}


@pytest.mark.parametrize("part_letters", [spelling.PART_LETTERS, 400])
def test_equals_brute_force(spark, monkeypatch, part_letters):
    monkeypatch.setattr(spelling, "PART_LETTERS", part_letters)  # small parts: most blocks are compared in several pairs
    words = made_up_words()
    table = spark.createDataFrame(list(words.items()), "word string, n long")
    rows = [tuple(r) for r in spelling_variants(table).select("word", "form", "root", "n", "n_near", "form_n").collect()]
    assert len(rows) == len(words)
    assert set(rows) == expected(words)


def test_counts_words_of_whole_texts(spark):
    texts = ["Letters, LETTERS; lettÉrs short", None, "", "letters1letters " * 3, "éèêëàâä " * 2]
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(texts)], "doc_id long, text string, n long")
    assert {tuple(r) for r in word_counts(docs).collect()} == set(Counter({"letters": 8, "éèêëàâä": 2}).items())


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string, n long")).count() == 0
