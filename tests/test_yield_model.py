import random
from datetime import date, timedelta

from pyspark.sql import functions as F

from roostline.operators import yield_model

DAYS = "date date, coop_id long, eggs long, capacity int, avg_temp double, avg_humidity double, avg_nh3 double, avg_stress double, avg_huddling double"


def test_heat_lowers_what_is_expected_and_drops_stand_out(spark):
    pick = random.Random(3)
    rows = []
    for coop, level in ((1, 1000), (2, 80)):
        for day in range(60):
            heat = pick.uniform(20, 36)
            rows.append((date(2026, 11, 1) + timedelta(days=day), coop, round(level * (1.28 - 0.01 * heat)), level, heat, 50.0, None, 0.2, float("nan")))
    later = [
        (date(2027, 1, 1), 1, 1000, 1000, 28.0, 50.0, None, 0.2, None),
        (date(2027, 1, 2), 1, 700, 1000, 28.0, 50.0, None, 0.2, None),
        (date(2027, 1, 3), 1, 900, 1000, 36.0, None, None, None, None),
        (date(2027, 1, 1), 3, 50, 100, None, None, None, None, None),
        (date(2027, 1, 1), 4, 50, None, None, None, None, None, None),
    ]
    train, later = spark.createDataFrame(rows, DAYS), spark.createDataFrame(later, DAYS)
    model = yield_model.train_model(yield_model.with_levels(train, train))
    found = {(r.coop_id, r.date.day): r for r in yield_model.expected_yield(yield_model.with_levels(later, train), model).collect()}
    assert abs(found[1, 1].expected_eggs - 1000) < 30 and not found[1, 1].yield_drop and found[1, 2].yield_drop
    assert found[1, 3].expected_eggs < found[1, 1].expected_eggs - 40 and not found[1, 3].yield_drop
    assert abs(found[3, 1].expected_eggs - 100) < 10 and found[4, 1].expected_eggs > 400
    everyone = yield_model.expected_yield(yield_model.with_levels(later.withColumn("eggs", F.lit(0).cast("long")), train), model)
    assert {(r.coop_id, r.date.day): r.expected_eggs for r in everyone.collect()} == {k: r.expected_eggs for k, r in found.items()}


def test_a_farm_without_eggs_expects_none(spark):
    rows = [(date(2026, 12, d), 1, 0, 100, 20.0, 50.0, None, 0.2, None) for d in (1, 2, 3)]
    levelled = yield_model.with_levels(*[spark.createDataFrame(rows, DAYS)] * 2)
    model = yield_model.train_model(levelled)
    assert model is None
    assert {(r.expected_eggs, r.yield_drop) for r in yield_model.expected_yield(levelled, model).collect()} == {(0.0, False)}
