from pyspark.sql import functions as F

from roostline.llm.fingerprints import as_text, change, fingerprints, likeness

SCHEMA = "doc_id long, text string, part string"


def made(spark, texts):
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA)
    return fingerprints(docs, "doc_id")


def test_order_does_not_matter_but_content_does(spark):
    rows = dict(made(spark, ["one\ntwo\ntwo", "two\none\ntwo", "one\ntwo", "", None, " \n"]).collect())
    assert rows[0] == rows[1] != rows[2] and rows[3] == rows[4] == rows[5] and set(rows[3]) == {0}


def test_paragraphs_can_be_added_and_removed(spark):
    rows = made(spark, ["one\ntwo\nthree", "one\ntwo\nfour", "four", "three"]).groupBy().pivot("doc_id", [0, 1, 2, 3]).agg(F.first("fingerprint"))
    assert rows.select(change(F.col("0"), F.col("2"), F.col("3")) == F.col("1")).first()[0]


def test_paragraphs_can_be_added_where_counts_have_run_over(spark):
    lines = "one\n" * 1_100_000  # each line is a paragraph and a sentence, so its counts pass 2**21
    rows = made(spark, [lines, lines + "two", "two", ""]).groupBy().pivot("doc_id", [0, 1, 2, 3]).agg(F.first("fingerprint"))
    long, longer, two, none = (F.col(str(i)) for i in range(4))
    assert tuple(rows.select(change(long, two, none) == longer, change(longer, none, two) == long, long[0]).first()) == (True, True, 2_200_000)


def test_likeness_follows_the_shared_share(spark):
    lines = [f"paragraph number {i}" for i in range(300)]
    rows = made(spark, ["\n".join(lines[a:b]) for a, b in ((0, 200), (50, 250), (200, 300))] + [""]).groupBy().pivot("doc_id", [0, 1, 2, 3]).agg(F.first("fingerprint"))
    same, near, apart, empty = rows.select(*[likeness(F.col("0"), F.col(str(i))) for i in range(4)]).first()
    assert same == 1.0 and abs(near - 0.75) < 0.15 and apart < 0.3 and empty == 0.0
    assert len(rows.select(as_text(F.col("0"))).first()[0]) == 16 * 43


def test_no_rows(spark):
    assert made(spark, []).count() == 0
