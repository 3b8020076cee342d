"""Small builders for hand-made test tables."""

from __future__ import annotations

from datetime import datetime, timezone

from roostline import schemas


def ts(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def coops(spark, rows=None):
    rows = rows or [
        (1, "Cage House 1", "cage", 300, None),
        (2, "Litter House 2", "deep_litter", 100, None),
        (3, "Litter House 3", "deep_litter", 100, None),
    ]
    return spark.createDataFrame(rows, schemas.COOPS)


def telemetry(spark, rows):
    return spark.createDataFrame(rows, schemas.TELEMETRY)


def acoustic(spark, rows):
    return spark.createDataFrame(rows, schemas.ACOUSTIC_STRESS)


def vision(spark, rows):
    return spark.createDataFrame(rows, schemas.VISION_INFERENCE)


def egg_yield(spark, rows):
    return spark.createDataFrame(rows, schemas.EGG_YIELD)


def rows_of(df, *cols):
    cols = cols or df.columns
    return sorted(tuple(r[c] for c in cols) for r in df.collect())
