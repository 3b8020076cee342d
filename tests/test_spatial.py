import math

import numpy as np
import pytest
from helpers import ts

from roostline import schemas
from roostline.operators import spatial

T0 = ts("2026-12-01 00:00:00")


def frame_rows(fid, points, start_id=0):
    return [(fid, T0, 1, start_id + i, float(x), float(y)) for i, (x, y) in enumerate(points)]


# (points, huddling index, class, active birds), from the formulas.
CASES = [
    ([(5, 5)], 0.0, "DISPERSED", 1),
    ([(5, 5), (5, 5)], 1.0, "CLUSTERED", 0),
    ([(0, 0), (10, 0), (20, 0)], 0.94, "CLUSTERED", 2),
    ([(0, 0), (10, 0), (0, 10), (10, 10)], 0.93, "CLUSTERED", 4),
    ([(0, 0), (80, 0), (0, 80), (80, 80)], 0.42, "PARTIAL", 4),
    ([(0, 0), (640, 0), (0, 480), (640, 480)], 0.0, "DISPERSED", 4),
]


def test_hand_frames(spark):
    rows = []
    for fid, (pts, *_) in enumerate(CASES):
        rows += frame_rows(fid, pts, start_id=fid * 100)
    df = spark.createDataFrame(rows, schemas.DETECTIONS)
    got = {r.frame_id: r for r in spatial.vision_scoring(df).collect()}
    for fid, (pts, index, cls, active) in enumerate(CASES):
        r = got[fid]
        assert (r.huddling_index, r.huddle_class, r.active_birds, r.bird_count) == (index, cls, active, len(pts)), fid


def test_sample_order_and_cap(spark):
    rng = np.random.default_rng(3)
    pts = rng.uniform(0, 640, size=(360, 2))
    rows = frame_rows(1, pts, start_id=10_000) + frame_rows(2, pts[:50], start_id=50_000)
    rows += rows[:5]  # exact repeats count once
    df = spark.createDataFrame(rows, schemas.DETECTIONS)
    sample = spatial.frame_sample(df)
    kept = sorted(r.det_id for r in sample.where("frame_id = 1").collect())

    def h(i):
        return ((i % 2**31) * 2654435761) % 2**32

    expected = sorted(sorted(range(10_000, 10_360), key=lambda i: (h(i), i))[:200])
    assert kept == expected
    assert sample.where("frame_id = 2").count() == 50


def test_nearest_neighbour_brute_force(spark):
    rng = np.random.default_rng(11)
    rows = []
    for fid in range(6):
        n = int(rng.integers(1, 40))
        pts = rng.integers(0, 30, size=(n, 2))  # small grid: coincident points happen
        rows += frame_rows(fid, pts, start_id=fid * 1000)
    df = spark.createDataFrame(rows, schemas.DETECTIONS)
    got = {r.det_id: r.nn_distance for r in spatial.nearest_neighbour(spatial.frame_sample(df)).collect()}
    by_frame = {}
    for fid, _, _, det, x, y in rows:
        by_frame.setdefault(fid, []).append((det, x, y))
    for pts in by_frame.values():
        for det, x, y in pts:
            others = [math.hypot(x - a, y - b) for d, a, b in pts if d != det]
            want = min(others) if others else None
            if want is None:
                assert got[det] is None
            else:
                assert got[det] == pytest.approx(want, abs=1e-12)
