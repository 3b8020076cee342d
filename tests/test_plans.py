"""Plan shapes that keep the jobs scalable: no pair joins, partial top-k, pushed filters, map-side newest rows."""

import pytest

from roostline.plans import climate, production, status


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("module,name", [(production, "yield_forecast")])
def test_top_k_is_limited_before_the_shuffle(spark, sf001, module, name):
    plan = plan_of(getattr(module, name)(spark, sf001))
    assert plan.count("WindowGroupLimit") == 2


@pytest.mark.parametrize(
    "module,name,table",
    [(climate, "telemetry_history", "telemetry"), (production, "yield_history", "egg_yield"),
     (production, "incident_count", "telemetry")],
)
def test_time_bounds_reach_the_scan(spark, sf001, module, name, table):
    df = getattr(module, name)(spark, sf001)
    scans = [line for line in df._jdf.queryExecution().executedPlan().toString().splitlines()
             if f"{table}.parquet" in line]
    assert scans and all("GreaterThanOrEqual(time" in s and "LessThanOrEqual(time" in s for s in scans)


def test_newest_rows_aggregate_on_the_map_side(spark, sf001):
    lines = plan_of(status.telemetry_latest(spark, sf001)).splitlines()
    shuffles = [i for i, line in enumerate(lines) if "Exchange hashpartitioning" in line]
    # every shuffle carries map-side aggregates only, never the readings themselves
    assert all("Aggregate(" in lines[i + 1] for i in shuffles)
    assert any("partial_max_by" in lines[i + 1] for i in shuffles)
