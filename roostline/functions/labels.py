"""Label expressions: classes, bands and alert identifiers.

Two threshold families exist on purpose. The scorers use inclusive edges
(an index of 0.60 is CLUSTERED), the status views use strict ones (0.60 is
DISPERSED there). Both are kept because both are shown to users.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from roostline.config import ClimateLimits, HuddleClasses, StatusBands, StressClasses
from roostline.functions.columns import col_of


def stress_class(score: str | Column, edges: StressClasses = StressClasses()) -> Column:
    """HIGH, MODERATE, LOW or CALM from a rounded stress score (inclusive edges)."""
    s = col_of(score)
    return (
        F.when(s >= edges.high, "HIGH")
        .when(s >= edges.moderate, "MODERATE")
        .when(s >= edges.low, "LOW")
        .otherwise("CALM")
    )


def huddle_class(index: str | Column, edges: HuddleClasses = HuddleClasses()) -> Column:
    """CLUSTERED, PARTIAL or DISPERSED from a rounded huddling index (inclusive edges)."""
    h = col_of(index)
    return F.when(h >= edges.clustered, "CLUSTERED").when(h >= edges.partial, "PARTIAL").otherwise("DISPERSED")


def temp_band(temp: str | Column, limits: ClimateLimits = ClimateLimits()) -> Column:
    t = col_of(temp)
    return F.when(t > limits.heat_celsius, "critical").when(t > limits.warm_celsius, "warning").otherwise("normal")


def stress_band(score: str | Column, bands: StatusBands = StatusBands()) -> Column:
    s = col_of(score)
    return F.when(s > bands.stress_high, "high").when(s > bands.stress_elevated, "elevated").otherwise("normal")


def stress_label(score: str | Column, bands: StatusBands = StatusBands()) -> Column:
    return F.when(col_of(score) > bands.stress_high, "HIGH STRESS").otherwise("STABLE")


def huddle_label(index: str | Column, bands: StatusBands = StatusBands()) -> Column:
    return F.when(col_of(index) > bands.huddling, "HUDDLING").otherwise("DISPERSED")


def is_hot(temp: str | Column, nh3: str | Column, limits: ClimateLimits = ClimateLimits()) -> Column:
    """True when a reading is over a climate limit; NULL values never qualify."""
    t, n = col_of(temp), col_of(nh3)
    return F.coalesce(t > limits.heat_celsius, F.lit(False)) | F.coalesce(n > limits.ammonia_ppm, F.lit(False))


def alert_id(coop_id: str | Column, ts: str | Column, kind: str | Column) -> Column:
    """Stable alert id from coop, reading time and alert type, so replays repeat it."""
    micros = F.unix_micros(col_of(ts)).cast("string")
    return F.concat_ws("-", col_of(kind), col_of(coop_id).cast("string"), micros)
