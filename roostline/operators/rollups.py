"""Hourly and daily rollups of the fact tables, and the history views on them.

Every rollup groups valid rows by (UTC bucket start, coop_id). Means are an
exact decimal sum divided by a count, taken from raw rows at every grain, so a
daily mean is never a mean of hourly means. Aggregation is partial on the map
side, so a coop holding a large share of the rows does not make a hot reducer.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostline.functions.columns import bucket_start, mean, round_half_up
from roostline.functions.time import ceil_to, floor_to, history_grain, minus, ts_lit


def rollup(valid: DataFrame, span: str, aggs: list[Column], ts: str = "time") -> DataFrame:
    """Group rows by the UTC bucket of ``span`` and coop; empty buckets give no row."""
    return valid.groupBy(bucket_start(ts, span).alias("bucket"), "coop_id").agg(*aggs)


def telemetry_measures() -> list[Column]:
    return [
        mean("temperature").alias("avg_temp"),
        mean("humidity").alias("avg_humidity"),
        mean("nh3_level").alias("avg_nh3"),
    ]


def acoustic_measures() -> list[Column]:
    return [
        mean("stress_level").alias("avg_stress"),
        mean("peak_frequency").alias("avg_peak_freq"),
        F.sum("vocalization_count").cast("bigint").alias("total_vocalizations"),
    ]


def vision_measures() -> list[Column]:
    return [
        mean("huddling_index").alias("avg_huddling"),
        mean("bird_count").alias("avg_bird_count"),
        mean("active_birds").alias("avg_active_birds"),
    ]


def telemetry_hourly(valid: DataFrame) -> DataFrame:
    return rollup(valid, "1 hour", telemetry_measures())


def telemetry_daily(valid: DataFrame) -> DataFrame:
    return rollup(valid, "1 day", telemetry_measures())


def acoustic_hourly(valid: DataFrame) -> DataFrame:
    return rollup(valid, "1 hour", acoustic_measures())


def acoustic_daily(valid: DataFrame) -> DataFrame:
    return rollup(valid, "1 day", acoustic_measures())


def vision_hourly(valid: DataFrame) -> DataFrame:
    return rollup(valid, "1 hour", vision_measures())


def vision_daily(valid: DataFrame) -> DataFrame:
    return rollup(valid, "1 day", vision_measures())


def telemetry_extremes_hourly(valid: DataFrame, coops: DataFrame, coop_type: str = "deep_litter") -> DataFrame:
    """Hourly climate means plus the highest and lowest temperature, for one coop type.

    The type must match exactly; off-list spellings do not count.
    """
    ids = coops.where(F.col("type") == coop_type).select(F.col("id").alias("coop_id"))
    rows = valid.join(ids, "coop_id", "left_semi")
    return rollup(
        rows,
        "1 hour",
        telemetry_measures() + [F.max("temperature").alias("max_temp"), F.min("temperature").alias("min_temp")],
    )


def vision_summary_daily(valid: DataFrame) -> DataFrame:
    """Daily huddling mean and peak, and whole-number mean bird counts (half away from zero)."""
    return rollup(
        valid,
        "1 day",
        [
            mean("huddling_index").alias("avg_huddling"),
            F.max("huddling_index").alias("peak_huddling"),
            round_half_up(mean("bird_count")).cast("int").alias("avg_birds"),
            round_half_up(mean("active_birds")).cast("int").alias("avg_active"),
        ],
    )


def window_rows(valid: DataFrame, as_of: str | datetime, span: str, back: str) -> DataFrame:
    """Rows feeding the buckets of ``span`` that start at or after ``as_of - back``.

    The bucket-start bound becomes a raw time bound rounded up to a bucket
    boundary, which is equivalent and reaches the Parquet scan as a filter.
    """
    lower = ceil_to(minus(as_of, back), span)
    return valid.where((F.col("time") >= F.lit(lower)) & (F.col("time") <= ts_lit(as_of)))


def telemetry_history(
    valid: DataFrame, as_of: str | datetime, range_: str = "7d", coop_id: int | None = None
) -> DataFrame:
    """Dashboard climate history: hourly for '7d', daily for '30d', else 24 hours hourly.

    A first bucket that is only partly inside the range is dropped whole,
    because the range tests the bucket start.
    """
    span, back = history_grain(range_)
    rows = window_rows(valid, as_of, span, back)
    if coop_id is not None:
        rows = rows.where(F.col("coop_id") == coop_id)
    return (
        rollup(rows, span, telemetry_measures())
        .select(F.col("bucket").alias("time"), "coop_id", "avg_temp", "avg_humidity", "avg_nh3")
        .orderBy("time", "coop_id")
    )


def stress_history(
    valid_acoustic: DataFrame,
    valid_vision: DataFrame,
    as_of: str | datetime,
    range_: str = "7d",
    coop_id: int | None = None,
) -> DataFrame:
    """Acoustic rollup joined to the huddling index of the same bucket and coop.

    Buckets with only vision data are dropped (a left join from the acoustic side).
    """
    span, back = history_grain(range_)
    a_rows = window_rows(valid_acoustic, as_of, span, back)
    v_rows = window_rows(valid_vision, as_of, span, back)
    if coop_id is not None:
        a_rows = a_rows.where(F.col("coop_id") == coop_id)
        v_rows = v_rows.where(F.col("coop_id") == coop_id)
    a = rollup(a_rows, span, acoustic_measures())
    v = rollup(v_rows, span, [mean("huddling_index").alias("huddling_index")])
    return (
        a.join(v, ["bucket", "coop_id"], "left")
        .select(
            F.col("bucket").alias("time"),
            "coop_id",
            F.col("avg_stress").alias("acoustic_stress"),
            "total_vocalizations",
            "huddling_index",
        )
        .orderBy("time", "coop_id")
    )


def refresh_window(as_of: str | datetime, span: str, start_offset: str, end_offset: str) -> tuple[datetime, datetime]:
    """[first, stop): the buckets lying wholly inside [as_of - start_offset, as_of - end_offset]."""
    first = ceil_to(minus(as_of, start_offset), span)
    stop = floor_to(minus(as_of, end_offset), span)
    return first, max(first, stop)


def rollup_refresh(
    valid: DataFrame,
    stored: DataFrame,
    as_of: str | datetime,
    span: str = "1 hour",
    start_offset: str = "3 hours",
    end_offset: str = "1 hour",
    measures: list[Column] | None = None,
) -> DataFrame:
    """A stored rollup with the buckets of the refresh window recomputed and all others kept.

    Buckets inside the window are rebuilt from the valid rows with time up to
    ``as_of`` (rows appear or vanish accordingly); every other bucket stays
    exactly as stored, even if later rows would change it.
    """
    first, stop = refresh_window(as_of, span, start_offset, end_offset)
    in_window = (F.col("bucket") >= F.lit(first)) & (F.col("bucket") < F.lit(stop))
    kept = stored.where(~in_window)
    rows = valid.where((F.col("time") >= F.lit(first)) & (F.col("time") < F.lit(stop)) & (F.col("time") <= ts_lit(as_of)))
    fresh = rollup(rows, span, measures or telemetry_measures())
    return kept.unionByName(fresh.select(*stored.columns))
