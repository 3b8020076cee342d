"""Rollups that can be added up: hourly sums and counts per coop, from which every coarser mean follows exactly.

Two sets of sums over different rows are merged by adding them, so stored sums
and those of a few new rows give the same means as all rows together.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roostline.functions.columns import bucket_start, ratio
from roostline.functions.time import ceil_to, history_grain, minus, ts_lit

#: Per fact table: each measure with the column it sums up; totals are sums, all others means.
MEASURES = {
    "telemetry": {"avg_temp": "temperature", "avg_humidity": "humidity", "avg_nh3": "nh3_level"},
    "acoustic_stress": {"avg_stress": "stress_level", "avg_peak_freq": "peak_frequency", "total_vocalizations": "vocalization_count"},
    "vision_inference": {"avg_huddling": "huddling_index", "avg_bird_count": "bird_count", "avg_active_birds": "active_birds"},
}
KEYS = [T.StructField("bucket", T.TimestampType()), T.StructField("coop_id", T.LongType())]
SUM = T.DecimalType(28, 2)  # exact for integers and for the two decimals that the stores keep


def schema_of(table: str) -> T.StructType:
    """Columns of the hourly sums of a fact table: the values' sum and count for each measure."""
    return T.StructType(KEYS + [T.StructField(f"{part}_{m}", t) for m in MEASURES[table] for part, t in (("sum", SUM), ("n", T.LongType()))])


def hourly_sums(valid: DataFrame, table: str) -> DataFrame:
    """Sum and count of every measure per hour and coop."""
    sums = [a for m, c in MEASURES[table].items() for a in (F.sum(c).cast(SUM).alias(f"sum_{m}"), F.count(c).alias(f"n_{m}"))]
    return valid.groupBy(bucket_start("time", "1 hour").alias("bucket"), "coop_id").agg(*sums)


def merged_rollup(sums: DataFrame, table: str, span: str = "1 hour") -> DataFrame:
    """The rollup of ``span`` (whole hours) that any number of hourly sums add up to."""
    def measure(name: str):
        total = F.sum(f"sum_{name}")
        value = total.cast("bigint") if name.startswith("total_") else ratio(total, F.sum(f"n_{name}"))
        return value.alias(name)

    return sums.groupBy(bucket_start("bucket", span).alias("bucket"), "coop_id").agg(*map(measure, MEASURES[table]))


def history_rollup(stored: DataFrame, valid: DataFrame, table: str, as_of: str | datetime, range_: str, fresh_from: datetime) -> DataFrame:
    """The rollup behind a history chart: stored sums up to ``fresh_from``, a whole hour, and raw rows from there to ``as_of``.

    Only the tail of ``valid`` is read, as its time bound reaches the scan. A
    bucket that ``fresh_from`` cuts in two is put together from both.
    """
    span, back = history_grain(range_)
    first = ceil_to(minus(as_of, back), span)
    finished = stored.where((F.col("bucket") >= F.lit(first)) & (F.col("bucket") < F.lit(fresh_from)))
    tail = valid.where((F.col("time") >= F.lit(max(first, fresh_from))) & (F.col("time") <= ts_lit(as_of)))
    names = schema_of(table).fieldNames()
    return merged_rollup(finished.select(names).unionByName(hourly_sums(tail, table).select(names)), table, span)
