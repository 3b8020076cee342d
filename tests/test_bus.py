from helpers import rows_of, ts

from roostline.operators.bus import bus_health


def test_outages_run_over_gaps_and_days(spark):
    """Made-up polls of four sensors: g(ood), f(ailed) and h(alf failed), eight hours apart."""
    polls = {1: "gffgfhfg", 2: "fff", 3: "gg", 4: "ffgffgg"}
    rows = []
    for addr, outcomes in polls.items():
        for i, outcome in enumerate(outcomes):
            at = ts(f"2026-12-{1 + i // 3:02d} {i % 3 * 8:02d}:00:00")
            rows += [(at, addr, 4, 1, None if outcome == "f" else 65535), (at, addr, 4, 2, 500 if outcome == "g" else None)] * 2
    log = spark.createDataFrame(rows, "time timestamp, slave_addr long, function_code int, register int, raw int")
    sensors = spark.createDataFrame([(1, 10, "climate"), (2, 20, "climate"), (9, 90, "ammonia")], "slave_addr long, coop_id long, kind string")
    got = {r[0]: r[1:4] + (r[5],) for r in rows_of(bus_health(log, sensors))}
    assert got == {1: (10, 8, 5, 3), 2: (20, 3, 3, 3), 3: (None, 2, 0, 0), 4: (None, 7, 4, 2), 9: (90, 0, 0, 0)}
    times = {r.slave_addr: (r.last_good, r.outage_start) for r in bus_health(log, sensors).collect()}
    assert times[2][0] is None and times[3][1] is None and times[9] == (None, None)
    assert [times[a][1].astimezone(ts("2026-12-01").tzinfo) for a in (1, 4)] == [ts("2026-12-02 08:00:00"), ts("2026-12-01 00:00:00")]
