from decimal import Decimal

from helpers import acoustic, coops, egg_yield, rows_of, telemetry, ts, vision
from pyspark.sql import functions as F

from roostline.operators import validate

T0 = ts("2026-12-01 10:00:00")


def test_telemetry_rounding_overflow_and_repeats(spark):
    rows = [
        (1, T0, 1, 99.994, 55.0, None),
        (2, T0, 1, 99.995, 55.0, None),
        (3, T0, 1, float("nan"), 150.0, 1250.0),
        (4, T0, 9, 20.0, 60.0, 5.0),
        (5, T0, 2, 21.0, 60.0, 5.0),
        (5, T0, 2, 21.0, 60.0, 5.0),
        (5, T0, 2, 21.0, 60.0, 5.0),
        (6, T0, 2, None, None, None),
    ]
    tagged = validate.validate_telemetry(telemetry(spark, rows), coops(spark))
    got = rows_of(tagged, "seq", "temperature", "reasons")
    assert got == [
        (1, Decimal("99.99"), []),
        (2, None, ["temperature_overflow"]),
        (3, None, ["nh3_overflow", "temperature_overflow"]),
        (4, Decimal("20.00"), ["unknown_coop"]),
        (5, Decimal("21.00"), []),
        (5, Decimal("21.00"), ["repeat"]),
        (5, Decimal("21.00"), ["repeat"]),
        (6, None, []),
    ]
    valid = validate.valid_telemetry(telemetry(spark, rows), coops(spark))
    assert sorted(r.seq for r in valid.collect()) == [1, 5, 6]
    accepted, quarantined = validate.split_valid(tagged)
    assert accepted.count() + quarantined.count() == len(rows)


def test_many_copies_come_back_whole(spark):
    # one row replayed across several explode chunks, one unknown-coop row replayed a chunk and one more
    hot = [(7, T0, 1, 22.0, 50.0, 1.0)] * 9000
    orphan = [(8, T0, 9, 22.0, 50.0, 1.0)] * 4097
    tagged = validate.validate_telemetry(telemetry(spark, hot + orphan + [(9, T0, 2, None, None, None)]), coops(spark))
    counts = {(r.seq, tuple(r.reasons)): r["count"] for r in tagged.groupBy("seq", "reasons").count().collect()}
    assert counts == {
        (7, ()): 1,
        (7, ("repeat",)): 8999,
        (8, ("unknown_coop",)): 1,
        (8, ("repeat", "unknown_coop")): 4096,
        (9, ()): 1,
    }


def test_acoustic_rules(spark):
    rows = [
        (1, T0, 1, 1.004, 400.0, 3),
        (2, T0, 1, 1.01, 400.0, 3),
        (3, T0, 1, None, 400.0, 3),
        (4, T0, 1, 0.5, float("nan"), -1),
        (5, T0, 1, 0.5, None, None),
    ]
    tagged = validate.validate_acoustic(acoustic(spark, rows), coops(spark))
    got = rows_of(tagged, "seq", "stress_level", "reasons")
    assert got == [
        (1, Decimal("1.00"), []),
        (2, Decimal("1.01"), ["stress_range"]),
        (3, None, ["stress_null"]),
        (4, Decimal("0.50"), ["peak_overflow", "vocalization_range"]),
        (5, Decimal("0.50"), []),
    ]


def test_vision_rules(spark):
    rows = [
        (1, T0, 1, 0.6, 300, 400),
        (2, T0, 1, 1.2, 300, 10),
        (3, T0, 1, float("nan"), -1, -2),
    ]
    got = rows_of(validate.validate_vision(vision(spark, rows), coops(spark)), "seq", "reasons")
    assert got == [
        (1, []),
        (2, ["huddling_range"]),
        (3, ["active_birds_range", "bird_count_range", "huddling_null"]),
    ]


def test_egg_yield_fill_and_distinct(spark):
    rows = [
        (T0, 1, 270, None, 2),
        (T0, 1, 270, None, 2),
        (T0, 1, 275, 1, 2),
        (T0, 1, -5, 0, 0),
        (T0, 7, 90, 0, -1),
    ]
    got = rows_of(validate.validate_egg_yield(egg_yield(spark, rows), coops(spark)), "quantity", "cracked", "reasons")
    assert got == [(-5, 0, ["quantity_range"]), (90, 0, ["dirty_range", "unknown_coop"]), (270, 0, []), (275, 1, [])]


def test_coops_validate_and_keys(spark):
    reg = coops(
        spark,
        [
            (1, "A", "cage", 10, None),
            (2, "A", "Deep Litter", 0, None),
            (3, "x" * 51, "deep_litter", None, None),
            (3, "B", "cage", 5, None),
        ],
    )
    got = rows_of(validate.validate_coops(reg), "id", "reasons")
    assert got == [
        (1, ["name_duplicate"]),
        (2, ["capacity_range", "name_duplicate", "type_enum"]),
        (3, []),
        (3, ["capacity_range", "name_length"]),
    ]
    eggs = egg_yield(spark, [(T0, 1, 1, 0, 0), (ts("2026-12-01 18:00:00"), 1, 2, 0, 0), (T0, 2, 1, 0, 0)])
    keys = rows_of(validate.key_check(reg, eggs))
    assert keys == [("coops.id", "3", 2), ("coops.name", "A", 2), ("egg_yield.coop_day", "1 2026-12-01", 2)]


def test_orphans_plus_known_equal_input(spark):
    rows = [(i, T0, i % 5, 20.0, 50.0, None) for i in range(40)]
    t = telemetry(spark, rows)
    reg = coops(spark)
    orphans = validate.orphan_check({"telemetry": t}, reg)
    assert rows_of(orphans, "coop_id", "orphan_rows") == [(0, 8), (4, 8)]
    assert validate.known_rows(t, reg).count() + validate.orphan_rows(t, reg).count() == t.count()
    assert validate.orphan_rows(t, reg).where(F.col("coop_id").isin(1, 2, 3)).count() == 0


def test_copies_do_not_change_newest_rows(spark, odd):
    from roostline.operators import snapshots
    from roostline.sources.tables import Tables

    t = Tables(spark, odd)
    cases = [
        ("telemetry", t.telemetry, validate.valid_telemetry, validate.TELEMETRY_COLUMNS),
        ("acoustic", t.acoustic_stress, validate.valid_acoustic, validate.ACOUSTIC_COLUMNS),
        ("vision", t.vision_inference, validate.valid_vision, validate.VISION_COLUMNS),
    ]
    for kind, raw, valid, cols in cases:
        once = snapshots.newest_per_coop(valid(raw, t.coops), cols)
        copies = snapshots.newest_per_coop(validate.valid_with_copies(kind, raw, t.coops), cols)
        assert once.count() > 0
        assert once.exceptAll(copies).count() == 0 and copies.exceptAll(once).count() == 0
