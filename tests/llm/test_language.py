import random

from pyspark.sql import functions as F

from roostline.llm.language import LanguageParams, gram_counts, identify_languages, learn_profiles

#: Made-up languages: each strings its own syllables together.
SYLLABLES = {"aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "en", "ung", "ber"], "cc": ["é", "eau", "oi", "tre"]}


def sentence(pick, lang, n):
    return " ".join("".join(pick.choice(SYLLABLES[lang]) for _ in range(pick.randint(1, 4))) for _ in range(n))


def test_held_out_accuracy(spark):
    pick = random.Random(2)
    rows = [(i, sentence(pick, lang, pick.randint(4, 60)), lang) for i, lang in enumerate(pick.choices(list(SYLLABLES), k=400))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_languages(docs.drop("lang"), learn_profiles(docs.where("doc_id % 4 != 0")))
    held = docs.where("doc_id % 4 = 0").join(found, "doc_id")
    assert held.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] >= 0.99
    assert found.where("score < 0 or score > 1").count() == 0


def test_texts_without_letters_and_without_labels(spark):
    docs = spark.createDataFrame([(1, None, "aa"), (2, "", "aa"), (3, "12 34!", None), (4, "kato miru", "aa"), (None, "kato", None)], "doc_id long, text string, lang string")
    found = {r.doc_id: (r.lang_pred, r.score) for r in identify_languages(docs, learn_profiles(docs)).collect()}
    assert found[1] == found[2] == found[3] == ("und", 0.0) and found[4] == ("aa", 1.0) and found[None][0] == "aa"
    nothing = learn_profiles(docs.where("false"))
    assert {r.lang_pred for r in identify_languages(docs, nothing).collect()} == {"und"}


def test_profile_size_is_bounded(spark):
    docs = spark.createDataFrame([(i, f"{'abcdefgh'[i % 8]}x{i}", "aa") for i in range(50)], "doc_id long, text string, lang string")
    assert learn_profiles(docs, LanguageParams(profile_grams=5)).count() == 5


def test_slices_of_a_long_text_count_as_a_whole(monkeypatch):
    text = "".join(random.Random(1).choice("ab é.") for _ in range(500))
    whole = gram_counts(text)
    monkeypatch.setattr("roostline.llm.language.SLICE_CHARS", 7)
    assert all((a == b).all() for a, b in zip(whole, gram_counts(text)))
