"""Documents read back from JSON hold exactly what was published."""

from helpers import ts

from roostline.plans import documents, status


def test_documents_lose_nothing(spark, sf001):
    pages = documents.coop_pages(status.Live(spark, sf001))
    published = documents.coop_documents(spark, sf001)
    assert published.columns == pages.columns
    assert sorted(map(str, published.collect())) == sorted(map(str, pages.collect()))


def test_lists_are_whole_sorted_and_never_null(spark):
    at = ts("2026-12-30 10:00:00.123456")
    text = ' two  spaces, "quotes",\r\n\ta line break,   and 32 °C '
    rows = [(f"a{i}", at, 1, "heat_stress", "critical", text) for i in range(3)] + [("b", ts("2026-12-31 00:00:00"), 1, "ammonia", "warning", "")]
    table = spark.createDataFrame(rows, "id string, timestamp timestamp, coop_id long, type string, severity string, message string")
    (row,) = documents.listed(table, "alerts", documents.ALERT, ("timestamp", "id"), newest_first=True).collect()
    assert [a.id for a in row.alerts] == ["b", "a2", "a1", "a0"]


def test_json_keeps_texts_and_microseconds(spark, scratch):
    text = ' two  spaces, "quotes",\r\n\ta line break,   and 32 °C '
    rows = spark.createDataFrame([(1, text, ts("2026-12-30 10:00:00.123456")), (2, None, None), (3, "", ts("1970-01-01 00:00:00"))], "a long, b string, c timestamp")
    rows.write.options(**documents.JSON).json(f"{scratch}/json")
    back = spark.read.options(**documents.JSON).schema(rows.schema).json(f"{scratch}/json")
    assert sorted(map(str, back.collect())) == sorted(map(str, rows.collect()))
