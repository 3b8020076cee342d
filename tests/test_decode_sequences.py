import random
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal

from helpers import acoustic, coops, rows_of, telemetry, ts
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roostline import schemas
from roostline.operators import decode, insights, validate

T0 = ts("2026-12-01 10:00:00")


def sensors(spark):
    return spark.createDataFrame(
        [(10, 1, "climate"), (20, 2, " Climate"), (21, 2, "nh3 ")], schemas.SENSOR_MAP
    )


def test_register_decode_examples(spark):
    log = spark.createDataFrame(
        [
            (T0, 10, 4, 1, 65486),
            (T0, 10, 4, 2, 553),
            (T0, 21, 3, 0, 22),
            (T0, 21, 3, 0, 22),
            (T0, 99, 4, 1, 65535),
            (T0, 10, 4, 7, 5),
        ],
        schemas.REGISTER_LOG,
    )
    got = rows_of(decode.register_decode(log, sensors(spark)), "slave_addr", "coop_id", "metric", "value")
    assert got == [(10, 1, "humidity", 55.3), (10, 1, "temperature", -5.0), (21, 2, "nh3_level", 22.0),
                   (99, None, "temperature", -0.1)]


def test_assemble_failed_reads(spark):
    t1 = T0 + timedelta(seconds=10)
    log = spark.createDataFrame(
        [
            (T0, 20, 4, 1, 250),
            (T0, 20, 4, 2, None),
            (T0, 21, 3, 0, 0),
            (t1, 10, 4, 1, 300),
            (t1, 10, 4, 2, 500),
            (t1, 10, 4, 2, 510),
            (t1, 20, 4, 1, None),
            (t1, 20, 4, 2, None),
            (t1, 21, 3, 0, None),
        ],
        schemas.REGISTER_LOG,
    )
    s = sensors(spark)
    got = rows_of(decode.reading_assemble(decode.register_decode(log, s), s))
    assert got == [(T0.replace(tzinfo=None), 2, None, None, 0.0), (t1.replace(tzinfo=None), 1, 30.0, 51.0, None)]


def _random_readings(seed=5, n=400):
    rng = random.Random(seed)
    rows, t = [], {1: ts("2026-12-01 20:00:00"), 2: ts("2026-12-01 22:00:00")}
    for seq in range(n):
        coop = rng.choice([1, 2])
        t[coop] += timedelta(minutes=rng.choice([5, 10, 20, 40, 400]))
        temp = rng.choice([None, 25.0, 32.0, 33.5, 35.0])
        nh3 = rng.choice([None, 10.0, 20.0, 25.0])
        rows.append((seq, t[coop], coop, temp, 50.0 if temp is not None else None, nh3))
        if rng.random() < 0.1:
            rows.append((seq + 10_000, t[coop], coop, 36.0, 50.0, None))  # same time, higher seq
    return rows


def test_reading_gaps_brute_force(spark):
    rows = _random_readings()
    valid = validate.valid_telemetry(telemetry(spark, rows), coops(spark))
    got = rows_of(insights.reading_gaps(valid, "6 hours"))
    want = []
    for coop in (1, 2):
        times = sorted({r[1] for r in rows if r[2] == coop})
        for a, b in zip(times, times[1:]):
            if (b - a) > timedelta(hours=6):
                want.append((coop, a.replace(tzinfo=None), b.replace(tzinfo=None), int((b - a).total_seconds())))
    assert got == sorted(want)


def test_heat_episodes_brute_force(spark):
    rows = _random_readings(seed=9, n=600)
    valid = validate.valid_telemetry(telemetry(spark, rows), coops(spark))
    got = rows_of(insights.heat_episodes(valid, "30 minutes"))
    want = []
    for coop in (1, 2):
        seqd = sorted((r for r in rows if r[2] == coop and (r[3] is not None or r[5] is not None)),
                      key=lambda r: (r[1], r[0]))
        run, prev = [], None
        for r in seqd:
            hot = (r[3] is not None and r[3] > 32) or (r[5] is not None and r[5] > 20)
            if hot and run and prev is not None and prev[1] and r[1] - prev[0] <= timedelta(minutes=30):
                run.append(r)
            elif hot:
                if run:
                    want.append(run)
                run = [r]
            else:
                if run:
                    want.append(run)
                run = []
            prev = (r[1], hot)
        if run:
            want.append(run)
    expected = []
    for run in want:
        temps = [Decimal(str(r[3])).quantize(Decimal("0.01")) for r in run if r[3] is not None]
        nh3 = [Decimal(str(r[5])).quantize(Decimal("0.01")) for r in run if r[5] is not None]
        expected.append((run[0][2], run[0][1].replace(tzinfo=None), run[-1][1].replace(tzinfo=None), len(run),
                         max(temps) if temps else None, max(nh3) if nh3 else None))
    assert got == sorted(expected)
    assert valid.where(F.col("coop_id") == 1).count() > 0


def _random_scores(seed=11, n=700):
    rng = random.Random(seed)
    rows, t = [], {1: ts("2026-12-01 23:30:00"), 2: ts("2026-12-01 23:50:00")}
    for seq in range(n):
        coop = rng.choice([1, 2])
        t[coop] += timedelta(seconds=rng.choice([26, 30, 60, 300, 900]))
        # edge values: 0.745 rounds up to HIGH, 0.7449 stays below; NULL and out-of-range scores are invalid
        stress = rng.choice([0.1, 0.6, 0.7449, 0.745, 0.75, 0.9, 1.0, None, 1.2])
        rows.append((seq, t[coop], coop, stress, 400.0, rng.randint(0, 50)))
        if rng.random() < 0.1:
            rows.append((seq, t[coop], coop, stress, 400.0, rows[-1][5]))  # a replayed copy of the same seq
        if rng.random() < 0.05:
            rows.append((seq + 10_000, t[coop], coop, 0.2, 300.0, 1))  # same time, higher seq, calm
    return rows


def test_stress_episodes_brute_force(spark):
    rows = _random_scores()
    valid = validate.valid_acoustic(acoustic(spark, rows), coops(spark))
    got = rows_of(insights.stress_episodes(valid, "10 minutes"))

    def rounded(v):
        return Decimal(str(v)).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)

    distinct = {r[0]: r for r in rows}.values()
    kept = [r for r in distinct if r[3] is not None and rounded(r[3]) <= 1]
    expected = []
    for coop in (1, 2):
        run, prev = [], None
        for r in sorted((r for r in kept if r[2] == coop), key=lambda r: (r[1], r[0])):
            high = rounded(r[3]) >= Decimal("0.75")
            if high and run and prev[1] and r[1] - prev[0] <= timedelta(minutes=10):
                run.append(r)
            else:
                if run:
                    expected.append(run)
                run = [r] if high else []
            prev = (r[1], high)
        if run:
            expected.append(run)
    want = [
        (run[0][2], run[0][1].replace(tzinfo=None), run[-1][1].replace(tzinfo=None), len(run),
         max(rounded(r[3]) for r in run), float(sum(rounded(r[3]) for r in run)) / len(run), sum(r[5] for r in run))
        for run in expected
    ]
    assert [g[:5] + g[6:] for g in got] == sorted(w[:5] + w[6:] for w in want)
    assert all(abs(g[5] - w[5]) < 1e-12 for g, w in zip(got, sorted(want)))
    assert len(want) > 5 and any(len(run) > 1 for run in expected)


def test_stress_climate_overlap_edges(spark):
    h = T.StructType([T.StructField("coop_id", T.LongType()), T.StructField("start_time", T.TimestampType()),
                      T.StructField("end_time", T.TimestampType())])
    heat = spark.createDataFrame([
        (1, ts("2026-12-01 10:50:00"), ts("2026-12-01 13:10:00")),  # spans four hours
        (2, ts("2026-12-01 08:00:00"), ts("2026-12-01 08:00:00")),
    ], h)
    starts = [
        (1, ts("2026-12-01 10:49:59")),  # just before: no
        (1, ts("2026-12-01 12:00:00")),  # inside: yes
        (1, ts("2026-12-01 14:10:00")),  # exactly end + 1 h: yes
        (1, ts("2026-12-01 14:10:00.000001")),  # just after: no
        (2, ts("2026-12-01 08:30:00")),  # within the hour after a one-reading episode: yes
        (3, ts("2026-12-01 12:00:00")),  # a coop with no heat: no
    ]
    stress = spark.createDataFrame(starts, T.StructType(h.fields[:2]))
    got = rows_of(insights.stress_climate_overlap(stress, heat, "1 hour"))
    assert got == [(1, 4, 2, 0.5), (2, 1, 1, 1.0), (3, 1, 0, 0.0)]
