"""The exact median equals Spark's percentile and a brute-force median."""

import math
import random

import pytest
from helpers import ts
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roostline import schemas
from roostline.operators import median, spatial

SCHEMA = T.StructType([T.StructField("g", T.LongType()), T.StructField("v", T.DoubleType())])


def _groups():
    rng = random.Random(7)
    rows = []
    # odd and even sizes, many repeats, a constant group, a single value, a two-value group
    for g, n in enumerate([1, 2, 3, 10, 101, 500, 999]):
        rows += [(g, float(rng.randint(0, 40))) for _ in range(n)]
    rows += [(20, 5.0)] * 300
    rows += [(21, rng.random() * 1e-300) for _ in range(200)] + [(21, 1e300)] * 3
    rows += [(22, 1.0), (22, 1.0 + 2**-52), (22, 1.0 + 2**-51), (22, 1.0 + 3 * 2**-52)] * 50
    # odd values: infinities, NaN and NULL, which Spark orders -inf < finite < +inf < NaN
    rows += [(30, float("-inf"))] * 3 + [(30, 2.0)] * 2 + [(30, float("inf"))] * 4 + [(30, float("nan"))] * 2
    rows += [(31, float("nan"))] * 4 + [(31, 1.0)] * 4 + [(31, None)] * 9
    rows += [(32, float("inf")), (32, 3.0)]
    return rows


def _brute(rows):
    by = {}
    for g, v in rows:
        if v is not None:
            by.setdefault(g, []).append(v)
    out = {}
    for g, vs in by.items():
        key = sorted(vs, key=lambda x: (math.isnan(x), x))
        lo, hi = key[(len(key) - 1) // 2], key[len(key) // 2]
        same = lo == hi or (math.isnan(lo) and math.isnan(hi))
        out[g] = lo if same else 0.5 * lo + 0.5 * hi
    return out


def _same(a, b):
    return (math.isnan(a) and math.isnan(b)) or a == b


def test_median_matches_percentile_and_brute_force(spark):
    rows = _groups()
    df = spark.createDataFrame(rows, SCHEMA)
    want = {r.g: r.m for r in df.where("v is not null").groupBy("g").agg(F.percentile("v", 0.5).alias("m")).collect()}
    brute = _brute(rows)
    for bins in (1, 4, 4096):
        got = {r.g: r.median for r in median.group_median(df, "g", "v", bins).collect()}
        assert set(got) == set(want) == set(brute)
        for g in want:
            assert _same(got[g], want[g]) and _same(got[g], brute[g]), (g, got[g], want[g], brute[g])


@pytest.mark.parametrize("points, active", [([(0, 0), (10, 0), (20, 0)], 2), ([(0, 0), (0, 9), (9, 0), (9, 9)], 4), ([(3, 3), (3, 3)], 0), ([(5, 5)], 1)])
def test_active_birds_of_small_frames(spark, points, active):
    rows = [(1, ts("2026-12-01 00:00:00"), 1, i, float(x), float(y)) for i, (x, y) in enumerate(points)]
    found = spatial.active_birds(spark.createDataFrame(rows + rows[:1], schemas.DETECTIONS)).collect()
    assert [(r.bird_count, r.active_birds) for r in found] == [(len(points), active)]


def test_percentile_disc_matches_spark(spark):
    df = spark.createDataFrame(_groups(), SCHEMA)
    for share in (0.0, 0.3, 0.5, 0.95, 1.0):
        got = {r.g: r.percentile for r in median.percentile_disc(df, "g", "v", share, bins=4).collect()}
        exact = df.groupBy("g").agg(F.expr(f"percentile_disc({share}) WITHIN GROUP (ORDER BY v)").alias("p")).collect()
        want = {r.g: r.p for r in exact if r.p is not None}
        assert set(got) == set(want)
        assert all(_same(got[g], want[g]) for g in want), share


def test_percentile_disc_of_a_whole_column(spark):
    seqs = spark.range(0, 1003).select(F.lit(0).alias("t"), (F.col("id") * 7 % 1003).alias("seq"))
    got = median.percentile_disc(seqs, "t", "seq", 0.95, bins=16).first().percentile
    assert got == sorted(range(1003))[math.ceil(0.95 * 1003) - 1]


def test_values_of_a_whole_column_are_not_shuffled(spark):
    seqs = spark.range(10**9).select(F.lit(0).alias("t"), F.col("id").alias("seq"))
    lines = median.percentile_disc(seqs, "t", "seq", 0.95)._jdf.queryExecution().executedPlan().toString().splitlines()
    below = [next(x for x in lines[i + 1 :] if "Project" not in x and "Filter" not in x) for i, line in enumerate(lines) if "Exchange" in line]
    # only counts are exchanged, and the values of the bin that holds the wanted rank
    assert below and not any(word in line for line in below for word in ("Join", "CartesianProduct", "Range"))


def test_rows_without_a_group_have_no_median(spark):
    df = spark.createDataFrame([(None, 1.0), (None, 2.0), (1, -0.0), (1, 0.0), (2, None)], SCHEMA)
    assert [tuple(r) for r in median.group_median(df, "g", "v").collect()] == [(1, 0.0)]
