from decimal import Decimal

import pytest
from helpers import acoustic, coops, egg_yield, rows_of, telemetry, ts, vision

from roostline.operators import alerts, production, rollups, snapshots, validate
from roostline.plans import production as production_jobs
from roostline.plans import status as status_jobs
from roostline.sources.tables import Tables

AS_OF = "2026-12-31 00:00:00"


def test_latest_ties_and_nulls(spark):
    t = telemetry(
        spark,
        [
            (1, ts("2026-12-30 10:00:00"), 1, 30.0, 50.0, None),
            (2, ts("2026-12-30 11:00:00"), 1, 31.0, 50.0, None),
            (3, ts("2026-12-30 11:00:00"), 1, None, None, None),
            (4, ts("2027-01-05 00:00:00"), 1, 40.0, 50.0, None),
            (5, ts("2026-12-29 00:00:00"), 2, 20.0, 50.0, 9.0),
        ],
    )
    latest = snapshots.telemetry_latest(validate.valid_telemetry(t, coops(spark)), AS_OF)
    assert rows_of(latest, "coop_id", "seq", "temperature") == [(1, 3, None), (2, 5, Decimal("20.00"))]


def test_stress_live_zeros_and_matrix_defaults(spark):
    reg = coops(spark)
    a = acoustic(spark, [(1, ts("2026-12-30 00:00:00"), 1, 0.4, 900.0, 3), (2, ts("2026-12-30 01:00:00"), 1, 0.5, None, 2)])
    v = vision(spark, [(1, ts("2026-12-30 00:00:00"), 2, 0.6, 100, 20)])
    va, vv = validate.valid_acoustic(a, reg), validate.valid_vision(v, reg)
    live = {r.coop_id: r for r in snapshots.stress_live(reg, va, vv, AS_OF).collect()}
    assert live[1].acoustic_stress == Decimal("0.50") and live[1].peak_frequency == Decimal("0.00")
    assert live[2].huddling_index == Decimal("0.60") and live[3].bird_count == 0
    t = telemetry(spark, [(1, ts("2026-12-30 00:00:00"), 1, 33.0, None, 21.0)])
    latest = snapshots.telemetry_latest(validate.valid_telemetry(t, reg), AS_OF)
    m = {r.coop_id: r for r in snapshots.coop_matrix(reg, latest, va, vv, AS_OF).collect()}
    assert m[1].has_telemetry and m[1].humidity is None and m[1].any_warning
    assert not m[2].has_telemetry and m[2].temperature == Decimal("24.00") and m[2].acoustic_stress == Decimal("0.10")
    assert m[2].huddling_index == Decimal("0.60") and not m[2].any_warning
    status = snapshots.coop_status(reg, latest, snapshots.stress_live(reg, va, vv, AS_OF))
    bands = snapshots.status_bands(status).collect()
    assert [(b.temp_band, b.stress_band, b.stress_label, b.huddle_label) for b in bands] == [
        ("critical", "elevated", "STABLE", "DISPERSED")
    ]


def test_forecast_examples(spark):
    rows = [(ts(f"2026-12-0{i + 1} 06:00:00"), 1, q, 0, 0) for i, q in enumerate([10, 90, 91, 93])]
    rows += [(ts(f"2026-12-0{i + 1} 06:00:00"), 2, q, 0, 0) for i, q in enumerate([90, 91])]
    eggs = validate.valid_egg_yield(egg_yield(spark, rows), coops(spark))
    assert rows_of(production.yield_forecast(eggs, AS_OF)) == [(1, 91), (2, 91)]


def test_money_examples(spark):
    totals = spark.createDataFrame([(32680, 114, 182)], "total_eggs bigint, total_cracked bigint, total_dirty bigint")
    incidents = spark.createDataFrame([(3,)], "incidents bigint")
    r = production.financial_summary(totals, incidents).collect()[0]
    assert r.revenue == Decimal("59804.40") and r.revenue_protected == Decimal("889.38")
    assert round(r.percent_of_target, 2) == 100.68 and round(r.capital_progress_percent, 2) == 135.00
    assert (r.standard_months, r.heat_stress_days) == (7.4, 22)
    q = production.egg_quality_rates(totals).collect()[0]
    assert (q.cracked_pct, q.dirty_pct) == (0.35, 0.56)


def test_empty_totals_give_one_row(spark):
    eggs = validate.valid_egg_yield(egg_yield(spark, []), coops(spark))
    assert rows_of(production.yield_totals(eggs, AS_OF)) == [(0, 0, 0)]
    q = production.egg_quality_rates(production.yield_totals(eggs, AS_OF)).collect()
    assert (q[0].cracked_pct, q[0].dirty_pct) == (None, None)


def test_incidents_and_alert_edges(spark):
    reg = coops(spark)
    t = telemetry(
        spark,
        [
            (1, ts("2026-12-30 00:00:00"), 1, 32.0, 50.0, 20.0),
            (2, ts("2026-12-30 00:00:00"), 2, 34.2, 50.0, 22.4),
            (3, ts("2026-11-01 00:00:00"), 3, 40.0, 50.0, None),
        ],
    )
    valid = validate.valid_telemetry(t, reg)
    assert rows_of(production.incident_count(valid, AS_OF)) == [(1,)]
    latest = snapshots.telemetry_latest(valid, AS_OF)
    got = rows_of(alerts.threshold_alerts(latest, reg), "coop_id", "type", "severity", "value")
    assert got == [(2, "ammonia", "warning", Decimal("22.40")), (2, "heat_stress", "critical", Decimal("34.20")), (3, "heat_stress", "critical", Decimal("40.00"))]


def test_daily_means_from_raw_rows(spark):
    t = telemetry(
        spark,
        [
            (1, ts("2026-12-01 10:00:00"), 1, 20.0, None, None),
            (2, ts("2026-12-01 10:10:00"), 1, 20.0, None, None),
            (3, ts("2026-12-01 10:20:00"), 1, 20.0, None, None),
            (4, ts("2026-12-01 11:00:00"), 1, 30.0, None, None),
        ],
    )
    daily = rollups.telemetry_daily(validate.valid_telemetry(t, coops(spark))).collect()
    assert daily[0].avg_temp == 22.5 and daily[0].avg_humidity is None


def test_history_drops_partial_first_bucket(spark):
    t = telemetry(
        spark,
        [
            (1, ts("2026-12-29 12:30:00"), 1, 20.0, 50.0, None),
            (2, ts("2026-12-29 13:05:00"), 1, 21.0, 50.0, None),
            (3, ts("2026-12-30 12:10:00"), 1, 22.0, 50.0, None),
        ],
    )
    valid = validate.valid_telemetry(t, coops(spark))
    hist = rollups.telemetry_history(valid, "2026-12-30 12:20:00", "24h").collect()
    assert [r.time for r in hist] == [ts("2026-12-29 13:00:00").replace(tzinfo=None), ts("2026-12-30 12:00:00").replace(tzinfo=None)]


def test_stress_history_is_a_left_join(spark):
    reg = coops(spark)
    a = acoustic(spark, [(1, ts("2026-12-30 10:05:00"), 1, 0.4, 900.0, 3)])
    v = vision(spark, [(1, ts("2026-12-30 10:30:00"), 2, 0.6, 100, 20), (2, ts("2026-12-30 11:30:00"), 1, 0.2, 100, 20)])
    got = rollups.stress_history(validate.valid_acoustic(a, reg), validate.valid_vision(v, reg), AS_OF).collect()
    assert [(r.coop_id, r.huddling_index) for r in got] == [(1, None)]


def test_coop_lookup(spark):
    reg = coops(
        spark,
        [
            (1, "Cage Coop A", "cage", 10, None),
            (2, "Cage Coop B", "cage", 10, None),
            (3, "Litter Coop 1", "deep_litter", 10, None),
            (5, "Litter Coop 3", "deep_litter", 10, None),
        ],
    )
    # Search terms as a person might type them; made up for the test.
    req = spark.createDataFrame(
        [(1, None, "u", "3"), (2, None, "u", " coop 3 "), (3, None, "u", "LITTER"), (4, None, "u", "Cage A"),
         (5, None, "u", "  "), (6, None, "u", None)],
        "request_id bigint, received_at timestamp, sender string, term string",
    )
    got = rows_of(alerts.coop_lookup(req, reg), "request_id", "coop_id")
    assert got == [(1, 3), (2, 5), (3, 3), (4, None), (5, None), (6, None)]


def test_open_alerts_order(spark):
    from roostline import schemas

    rows = [
        ("a", ts("2026-12-30 00:00:00"), 1, "n", "heat_stress", "critical", "climate", "m", True, False),
        ("b", ts("2026-12-30 00:00:00"), 1, "n", "heat_stress", "critical", "climate", "m", True, False),
        ("c", ts("2026-12-31 00:00:00"), 1, "n", "ammonia", "warning", "climate", "m", True, None),
        ("d", ts("2026-12-29 00:00:00"), 1, "n", "ammonia", "warning", "climate", "m", True, True),
    ]
    df = spark.createDataFrame(rows, schemas.ALERTS)
    assert [r.id for r in alerts.open_alerts(df, 10).collect()] == ["b", "a"]
    assert [r.id for r in alerts.open_alerts(df, 1).collect()] == ["b"]


@pytest.mark.parametrize("capacity,below", [(300, True), (100, False), (None, None)])
def test_lay_rate(spark, capacity, below):
    reg = coops(spark, [(1, "A", "cage", capacity, None)])
    eggs = validate.valid_egg_yield(egg_yield(spark, [(ts("2026-12-01 06:00:00"), 1, 95, 0, 0)]), reg)
    r = production.lay_rate(eggs, snapshots.registry_by_id(reg)).collect()[0]
    assert (r.eggs, r.trays, r.loose_eggs, r.below_target) == (95, 3, 5, below)


def test_daily_digest_sections_agree_with_their_sources(spark, sf001):
    digest = status_jobs.daily_digest(spark, sf001).collect()
    by = {}
    for r in digest:
        by.setdefault(r.section, []).append(r)
    assert set(by) == {"header", "coop", "production", "alerts"}
    coops_reporting = {r.coop_id for r in status_jobs.coop_status(spark, sf001).collect()}
    assert {r.coop_id for r in by["coop"]} == coops_reporting and len(by["coop"]) == len(coops_reporting)
    money = production_jobs.financial_summary(spark, sf001).first()
    assert len(by["production"]) == 1 and by["production"][0].amount == float(money.revenue)
    unresolved = [r for r in Tables(spark, sf001).alerts.collect() if r.resolved is False]
    assert len(unresolved) > 10 and max(len(r.message) for r in unresolved) > 60
    lines = sorted(by["alerts"], key=lambda r: r.position)
    assert lines[0].amount == len(unresolved) == len(lines) - 1
    assert sorted(r.detail for r in lines[1:]) == sorted(r.message for r in unresolved)
    assert lines[1].detail == max(unresolved, key=lambda r: r.timestamp).message


def test_daily_digest_names_failed_values(spark):
    status = spark.createDataFrame([(1, "House", None, None, None, None)], "coop_id long, name string, temperature decimal(4,2), humidity decimal(5,2), nh3_level decimal(5,2), acoustic_stress decimal(3,2)")
    money = spark.createDataFrame([(0, 0.0, 0.0)], "eggs_produced long, revenue double, percent_of_target double")
    none = spark.createDataFrame([], "timestamp timestamp, coop_id long, type string, message string")
    (line,) = alerts.daily_digest(status, money, none, "2026-12-31 00:00:00").where("section = 'coop'").collect()
    assert line.detail == "n/a C, n/a% humidity, n/a ppm NH3, stress 0.00"


def test_lookup_in_a_very_long_name(spark):
    houses = coops(spark, [(1, "x" * 5_000 + " Needle", "cage", 1, None), (2, "Needle 12", "cage", 1, None)])
    asked = spark.createDataFrame([(1, " NEEDLE"), (2, "12"), (3, "2"), (4, "xy"), (5, " "), (6, None), (7, "x" * 6_000)], "request_id long, term string")
    found = {r.request_id: r.coop_id for r in alerts.coop_lookup(asked, houses).collect()}
    assert found == {1: 1, 2: 2, 3: 2, 4: None, 5: None, 6: None, 7: None}


def test_camera_status_joins_each_camera_to_its_coop_now(spark, sf001):
    got = status_jobs.camera_status(spark, sf001).collect()
    media = Tables(spark, sf001).media_catalog.collect()
    cameras = {(r.camera_id, r.coop_id) for r in media}
    assert len(got) == len(cameras) and {(r.camera_id, r.coop_id) for r in got} == cameras
    temp = {r.coop_id: r.temperature for r in status_jobs.telemetry_latest(spark, sf001).collect()}
    stress = {r.coop_id: r.acoustic_stress for r in status_jobs.stress_live(spark, sf001).collect()}
    for r in got:
        assert r.current_temp == temp.get(r.coop_id) and r.current_stress == stress.get(r.coop_id)
        chunks = {m.id for m in media if (m.camera_id, m.coop_id) == (r.camera_id, r.coop_id)}
        assert r.chunks == len(chunks)
    assert [(r.coop_id, r.camera_id) for r in got] == sorted((r.coop_id, r.camera_id) for r in got)
