"""Small cases worked out by hand, with edges and odd values."""

from decimal import Decimal as D

import pytest
from helpers import acoustic, coops, egg_yield, rows_of, telemetry, ts, vision
from pyspark.sql import functions as F

from roostline import schemas
from roostline.operators import alerts, insights, production, rollups, snapshots, validate

AS_OF = "2026-12-31 00:00:00"
HOUR = ts("2026-12-30 10:00:00")


def at(text):
    return ts(f"2026-12-30 {text}")


@pytest.fixture(scope="module")
def scores(spark):
    rows = [
        (1, at("10:00:00"), 1, 0.745, 500.0, 3),  # rounds up to 0.75
        (2, at("10:59:59"), 1, 0.25, None, None),
        (2, at("10:59:59"), 1, 0.25, None, None),  # a copy
        (3, at("11:00:00"), 1, 0.5, None, None),
        (4, at("10:30:00"), 2, 0.244, 100.0, 0),
        (5, at("10:30:00"), 2, 1.2, 100.0, 9),  # out of range
        (6, at("10:30:00"), 99, 0.9, 100.0, 9),  # not registered
    ]
    return validate.valid_acoustic(acoustic(spark, rows), coops(spark))


@pytest.fixture(scope="module")
def sightings(spark):
    rows = [
        (1, at("00:00:00"), 1, 0.595, 3, 2),  # rounds up to 0.60
        (2, at("23:59:59"), 1, 0.35, 2, 3),
        (3, at("12:00:00"), 2, 0.344, 0, 5),
        (4, at("12:00:00"), 2, 0.0, None, 5),
        (5, at("12:00:00"), 3, 0.2, 8, None),
        (6, at("12:00:00"), 3, None, 8, 1),  # no index
        (7, ts("2026-12-31 00:00:00"), 1, 1.0, 8, 1),
    ]
    return validate.valid_vision(vision(spark, rows), coops(spark))


def test_stress_classes_are_inclusive_on_rounded_scores(scores):
    found = {r.seq: (r.stress_level, r.stress_class) for r in snapshots.stress_class(scores).collect()}
    assert found == {1: (D("0.75"), "HIGH"), 2: (D("0.25"), "LOW"), 3: (D("0.50"), "MODERATE"), 4: (D("0.24"), "CALM")}


def test_huddle_classes_are_inclusive_on_rounded_indices(sightings):
    found = {r.seq: r.huddle_class for r in snapshots.huddle_class(sightings).collect()}
    assert found == {1: "CLUSTERED", 2: "PARTIAL", 3: "DISPERSED", 4: "DISPERSED", 5: "DISPERSED", 7: "CLUSTERED"}


def test_activity_is_a_whole_uncapped_percentage(sightings):
    assert {r.seq: r.activity_pct for r in snapshots.activity_ratio(sightings).collect()} == {1: 67, 2: 150, 3: None, 4: None, 5: None, 7: 13}


def test_acoustic_rollups(scores):
    hourly = {(r.bucket.hour, r.coop_id): tuple(r)[2:] for r in rollups.acoustic_hourly(scores).collect()}
    assert hourly == {(10, 1): (0.5, 500.0, 3), (11, 1): (0.5, None, None), (10, 2): (0.24, 100.0, 0)}
    daily = {r.coop_id: tuple(r)[2:] for r in rollups.acoustic_daily(scores).collect()}
    assert daily == {1: (0.5, 500.0, 3), 2: (0.24, 100.0, 0)}


def test_vision_rollups_and_summary(sightings):
    daily = {(r.bucket.day, r.coop_id): tuple(r)[2:] for r in rollups.vision_daily(sightings).collect()}
    assert daily == {(30, 1): (0.475, 2.5, 2.5), (30, 2): (0.17, 0.0, 5.0), (30, 3): (0.2, 8.0, None), (31, 1): (1.0, 8.0, 1.0)}
    assert len(rollups.vision_hourly(sightings).collect()) == 5
    summary = {(r.bucket.day, r.coop_id): tuple(r)[2:] for r in rollups.vision_summary_daily(sightings).collect()}
    assert summary[30, 1] == (0.475, D("0.60"), 3, 3) and summary[30, 3] == (0.2, D("0.20"), 8, None)


@pytest.fixture(scope="module")
def climate(spark):
    rows = [
        (1, at("10:00:00"), 2, 20.005, 50.0, 3.0),
        (2, at("10:30:00"), 2, 30.0, 50.0, None),
        (3, at("10:30:00"), 3, None, None, None),
        (4, at("10:00:00"), 1, 25.0, 50.0, None),
        (5, at("23:00:00"), 2, 20.0, 50.0, 3.0),
        (6, at("23:00:01"), 1, 20.0, 50.0, 3.0),
        (7, ts("2027-03-01 00:00:00"), 3, 20.0, 50.0, 3.0),
    ]
    return telemetry(spark, rows)


def test_extremes_of_deep_litter_houses_only(spark, climate):
    houses = coops(spark, [(1, "A", "cage", 1, None), (2, "B", "deep_litter", 1, None), (3, "C", "Deep Litter", 1, None)])
    found = rollups.telemetry_extremes_hourly(validate.valid_telemetry(climate, houses), houses).orderBy("bucket").collect()
    assert [(r.bucket.hour, r.coop_id, r.max_temp, r.min_temp) for r in found] == [(10, 2, D("30.00"), D("20.01")), (23, 2, D("20.00"), D("20.00"))]


def test_silent_coops_have_an_open_lower_bound(spark, climate):
    houses = coops(spark)
    found = {r.coop_id: r.last_seen for r in snapshots.silent_coops(houses, validate.valid_telemetry(climate, houses), AS_OF).collect()}
    assert set(found) == {2, 3} and found[2].hour == 23 and found[3].hour == 10


def test_freshness_counts_copies_and_future_rows(spark, climate):
    found = rows_of(insights.ingest_freshness({"telemetry": climate.unionAll(climate)}), "table_name", "coop_id", "rows")
    assert found == [("telemetry", 1, 4), ("telemetry", 2, 6), ("telemetry", 3, 4)]


def test_registry_is_returned_as_stored(spark):
    houses = coops(spark, [(3, " SPACED ", "CAGE ", None, None), (1, "Zoë", "cage", -1, None)])
    assert [tuple(r) for r in snapshots.coop_registry(houses).collect()] == [(1, "Zoë", "cage", -1), (3, " SPACED ", "CAGE ", None)]


def test_yield_history_bounds_are_inclusive(spark):
    rows = [(ts("2026-12-01 00:00:00"), 1, 5, None, 1), (ts("2026-11-30 23:59:59"), 1, 6, 0, 0), (ts(AS_OF), 2, 7, 0, None), (ts(AS_OF), 2, -7, 0, 0), (ts("2026-12-31 00:00:01"), 2, 8, 0, 0)]
    valid = validate.valid_egg_yield(egg_yield(spark, rows + rows[:1]), coops(spark))
    assert [tuple(r)[1:] for r in production.yield_history(valid, AS_OF).collect()] == [(1, 5, 0, 1), (2, 7, 0, 0)]


def test_correlation_and_slope(spark):
    days = spark.createDataFrame([(f"2026-12-0{d}", c, e) for d, c, e in ((1, 1, 10), (2, 1, 20), (3, 1, 30), (1, 2, 5), (2, 2, 9))], "date string, coop_id long, eggs long").withColumn("date", F.to_date("date"))
    facts = [(1, 1, "t", 1.0), (2, 1, "t", 2.0), (3, 1, "t", 3.0), (1, 2, "t", 4.0), (2, 2, "t", 4.0), (1, 1, "h", 2.0), (2, 1, "h", None), (9, 1, "h", 7.0)]
    factors = spark.createDataFrame([(f"2026-12-0{d}", c, f, v) for d, c, f, v in facts], "date string, coop_id long, factor string, value double").withColumn("date", F.to_date("date"))
    found = {(r.coop_id, r.factor): tuple(r)[2:] for r in production.yield_correlation(days, factors).collect()}
    assert found == {(1, "t"): (3, 1.0, 10.0), (2, "t"): (2, None, None), (1, "h"): (1, None, None)}


def test_triage_keeps_chunks_with_a_score_inside(spark, scores, sightings):
    chunks = [(1, at("09:55:00"), 1), (2, at("09:55:01"), 1), (3, at("10:00:00"), 1), (4, at("10:00:00"), 2), (5, at("00:00:00"), 1), (5, at("00:00:00"), 1)]
    catalog = spark.createDataFrame([(i, t, c, 1, "v", None, 0, False, 99) for i, t, c in chunks], schemas.MEDIA_CATALOG)
    assert rows_of(insights.media_triage(catalog, scores, sightings), "id", "keep") == [(1, False), (2, True), (3, True), (4, False), (5, True)]


def test_review_counts_each_recording_once(spark, scores, sightings):
    houses = coops(spark)
    readings = [(1, at("10:00:00"), 1, 32.01, 1.0, 20.0), (2, at("10:01:00"), 1, 40.0, 1.0, 21.0), (3, at("10:02:00"), 1, 32.0, 1.0, None), (4, ts("2026-12-23 23:59:59"), 1, 50.0, 1.0, 50.0)]
    catalog = spark.createDataFrame([(i, t, 1, 1, "v", None, 0, False, None) for i, t in ((7, at("09:57:00")), (8, at("10:01:00")), (8, at("10:01:00")), (9, at("10:02:00")))], schemas.MEDIA_CATALOG)
    valid = validate.valid_telemetry(telemetry(spark, readings), houses)
    review = insights.anomaly_review(valid, scores, sightings, catalog, alerts.coop_names(houses), AS_OF)
    found = {(r.coop_id, r.kind): (r.readings, r.anomalies, r.peak, r.recordings) for r in review.collect()}
    assert found == {(1, "heat"): (3, 2, D("40.00"), 2), (1, "ammonia"): (2, 1, D("21.00"), 2), (1, "stress"): (3, 1, D("0.75"), 1), (1, "huddling"): (3, 2, D("1.00"), 0)}


def test_gaps_and_runs_across_slices(spark):
    times = ["2026-12-01 05:50:00", "2026-12-01 06:10:00", "2026-12-01 13:00:00", "2026-12-01 13:00:00", "2026-12-04 00:00:00"]
    rows = telemetry(spark, [(i, ts(t), 1, 33.0, 1.0, None) for i, t in enumerate(times)])
    gaps = insights.reading_gaps(rows).collect()
    assert sorted((r.gap_start.hour, r.gap_end.day, r.gap_seconds) for r in gaps) == [(6, 1, 24600), (13, 4, 212400)]
    runs = insights.heat_episodes(rows).collect()
    assert sorted((r.start_time.hour, r.end_time.hour, r.readings) for r in runs) == [(0, 0, 1), (5, 6, 2), (13, 13, 2)]
