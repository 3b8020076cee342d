"""Compaction runs write only days that are new or have changed."""

from datetime import date

from helpers import telemetry, ts

from roostline import schemas
from roostline.plans.compaction import CompactedStore, near_days
from roostline.plans.maintenance import write_clustered


def written(store, spark, run):
    return {(str(r.date), r.rows, r.new_rows) for r in store.record(spark).where(f"run = {run}").collect()}


def test_runs_continue_where_the_last_one_stopped(spark, scratch):
    rows = [(i, ts(f"2026-12-{1 + i % 5:02d} 08:00:00"), 1 + i % 2, float("nan"), None, 150.0) for i in range(20)]
    rows += [rows[0], (90, ts("1970-01-01 00:00:05"), 1, 1.0, 1.0, 1.0), (91, ts("2027-03-01 00:00:00"), 1, 1.0, 1.0, 1.0)]
    store = CompactedStore(f"{scratch}/compacted")
    store.compact(telemetry(spark, rows), 1, "2026-12-10 12:00:00", "7 days")
    assert written(store, spark, 1) == {("1970-01-01", 1, 1), ("2026-12-01", 5, 5), ("2026-12-02", 4, 4)}

    store.compact(telemetry(spark, rows), 2, "2026-12-10 23:00:00", "7 days")
    assert written(store, spark, 2) == set()
    late = [*rows, (95, ts("2026-12-02 23:59:59"), 2, 20.0, None, None)]
    store.compact(telemetry(spark, late), 3, "2026-12-11 00:00:00", "7 days")
    assert written(store, spark, 3) == {("2026-12-02", 5, 1), ("2026-12-03", 4, 4)}

    cold = store.read(spark, schemas.TELEMETRY).drop("date")
    recent = telemetry(spark, late).where("time >= '2026-12-04'")
    both = cold.unionByName(recent)
    assert both.exceptAll(telemetry(spark, late)).count() == 0 and telemetry(spark, late).exceptAll(both).count() == 0


def test_whole_rows_are_read_only_around_the_days_that_have_changed(spark, scratch, monkeypatch):
    rows = [(i, ts(f"2026-11-{1 + i:02d} 08:00:00"), 1, None, None, None) for i in range(30)]
    rows += [(90, ts("1970-01-01 00:00:05"), 1, 1.0, 1.0, 1.0), (90, ts("1970-01-01 00:00:05"), 1, 1.0, 1.0, 1.0)]
    late = [(100 + i, ts(f"2026-11-{1 + i:02d} 23:59:59"), 2, None, None, None) for i in range(0, 30, 2)]
    store, plans = CompactedStore(f"{scratch}/compacted"), []

    def noted(days, dst):
        plans.append(days._jdf.queryExecution().executedPlan().toString())
        write_clustered(days, dst)

    monkeypatch.setattr("roostline.plans.compaction.write_clustered", noted)
    for run, arrived in enumerate((rows, rows + late[:1], rows + late), 1):
        telemetry(spark, arrived).write.parquet(f"{scratch}/telemetry/{run}")
        store.compact(spark.read.parquet(f"{scratch}/telemetry/{run}"), run, "2026-12-31 00:00:00")
    assert "GreaterThanOrEqual(time,2026-11-01" in plans[1] and "GreaterThanOrEqual(time,2026-11-03" in plans[2]
    assert written(store, spark, 2) == {("2026-11-01", 2, 1)}
    assert written(store, spark, 3) == {(f"2026-11-{1 + i:02d}", 2, 1) for i in range(2, 30, 2)}
    cold, want = store.read(spark, schemas.TELEMETRY).drop("date"), telemetry(spark, rows + late)
    assert cold.exceptAll(want).count() == 0 and want.exceptAll(cold).count() == 0


def test_bounds_hold_all_the_days_and_leave_out_wide_gaps(spark):
    days = [date(1500, 1, 1), date(1969, 12, 31), date(1970, 1, 1), *(date(2026, 1, 1 + i) for i in range(0, 30, 2)), date(2026, 12, 31)]
    times = spark.createDataFrame([(day,) for day in days], "day date").selectExpr("day", "explode(array(-1, 0, 86399999999, 86400000000)) AS shift")
    moved = times.selectExpr("day", "shift", "timestamp_micros(unix_date(day) * 86400000000 + shift) AS time")
    near = moved.where(near_days(days))
    assert near.where("shift in (0, 86399999999)").count() == 2 * len(days)
    assert {str(r.day) for r in near.where("shift = 86400000000").collect()} & {"1500-01-01", "1970-01-01", "2026-12-31"} == set()
