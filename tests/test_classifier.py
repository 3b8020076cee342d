"""The learned stress classifier predicts the rule's class on frames it has not seen."""

import math
from collections import Counter

import numpy as np
from helpers import ts
from pyspark.sql import functions as F

from roostline import schemas
from roostline.operators import classifier

RATE, N = 8000, 8000
T = np.arange(N) / RATE


def _frames(count=150, seed=3):
    # made-up recordings for the test: three tones, one per band, with random loudness
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(count):
        purr, cluck, alarm = rng.uniform(0, 1, 3) * rng.choice([0.0, 1.0], 3, p=[0.15, 0.85])
        signal = (purr * np.sin(2 * math.pi * 120 * T) + cluck * np.sin(2 * math.pi * 400 * T)
                  + alarm * np.sin(2 * math.pi * 2500 * T))
        rows.append((i, ts("2026-12-01 10:00:00"), 1 + i % 3, RATE, [float(v) for v in signal.astype(np.float32)]))
    return rows


def test_held_out_accuracy_beats_the_majority_class(spark):
    frames = spark.createDataFrame(_frames(), schemas.AUDIO_FRAMES)
    predictions = classifier.acoustic_classifier(frames)
    rows = predictions.collect()
    assert len(rows) == 150 and {r.frame_id for r in rows} == set(range(150))
    test = [r for r in rows if r.split == "test"]
    assert len(test) >= 15 and len({r.stress_class for r in rows}) >= 3
    majority = Counter(r.stress_class for r in test).most_common(1)[0][1] / len(test)
    got = classifier.held_out_accuracy(predictions).first()
    assert got.test_frames == len(test)
    assert got.accuracy == sum(r.stress_class == r.predicted_class for r in test) / len(test)
    assert got.accuracy >= 0.7 and got.accuracy > majority
    assert predictions.where(F.col("predicted_class").isNull()).count() == 0
