"""Exact medians and percentiles per group as one lazy plan, for groups of any size.

A group's values are counted in bins of equal width. These counts tell which
bin holds the wanted rank, and only the values between that bin's lowest and
highest are put in order. So no group is gathered whole, and no job runs before
the query. The values are read three times, which costs less than shuffling them:
store them first if they are costly to compute.
Values order as Spark orders them: -inf, finite, +inf, NaN.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BINS = 4096


def values_at_ranks(values: DataFrame, key: str, value: str, ranks: Callable[[Column], list[Column]], bins: int = BINS) -> DataFrame:
    """(_key, _which, _value): per group, the value at each 0-based rank of ``ranks(n)``, n being its non-NULL values."""
    v, infinity = F.col("_v"), float("inf")
    finite = ~F.isnan(v) & (F.abs(v) != infinity)
    plain = values.select(F.col(key).alias("_key"), F.col(value).cast("double").alias("_v")).where(v.isNotNull())
    sizes = plain.groupBy("_key").agg(F.count("*").alias("_n"), F.min(F.when(finite, v)).alias("_low"), F.max(F.when(finite, v)).alias("_high"))

    # Halves keep the width finite; a width of 0 puts all finite values into one bin.
    share = F.coalesce((v / 2 - F.col("_low") / 2) / F.nullif(F.col("_high") / 2 - F.col("_low") / 2, F.lit(0.0)), F.lit(0.0))
    place = F.when(F.isnan(v), bins + 1).when(v == infinity, bins).when(v == -infinity, -1).otherwise(F.least(F.floor(share * bins), F.lit(bins - 1)))
    binned = plain.join(sizes, "_key").withColumn("_bin", place.cast("int"))

    def before(*keys: str) -> Column:
        order = Window.partitionBy(*keys).orderBy("_bin" if len(keys) == 1 else "_v")
        return F.coalesce(F.sum("_times").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    wanted = F.posexplode(F.array(*[r.cast("long") for r in ranks(F.col("_n"))])).alias("_which", "_rank")
    holds = (F.col("_rank") >= F.col("_before")) & (F.col("_rank") < F.col("_before") + F.col("_times"))
    counts = [F.count("*").alias("_times"), F.first("_n").alias("_n"), F.min("_v").alias("_from"), F.max("_v").alias("_to")]
    per_bin = binned.groupBy("_key", "_bin").agg(*counts).withColumn("_before", before("_key"))
    chosen = per_bin.select("*", wanted).where(holds).select("_key", "_which", "_from", "_to", (F.col("_rank") - F.col("_before")).alias("_rank"))
    inside = plain.join(chosen, "_key").where(v.between(F.col("_from"), F.col("_to")))
    counted = inside.groupBy("_key", "_which", "_rank", "_v").agg(F.count("*").alias("_times"))
    return counted.withColumn("_before", before("_key", "_which")).where(holds).select("_key", "_which", v.alias("_value"))


def group_median(values: DataFrame, key: str, value: str, bins: int = BINS) -> DataFrame:
    """``key``, ``median``: the exact median per group; for an even count, the mean of the two middle values."""
    middle = values_at_ranks(values, key, value, lambda n: [F.floor((n - 1) / 2), F.floor(n / 2)], bins)
    low, high = F.min("_value"), F.max("_value")
    return middle.groupBy(F.col("_key").alias(key)).agg(F.when(low == high, low).otherwise(0.5 * low + 0.5 * high).alias("median"))


def percentile_disc(values: DataFrame, key: str, value: str, share: float, bins: int = BINS) -> DataFrame:
    """``key``, ``percentile``: per group, the smallest value with at least ``share`` of the values at or below it."""
    found = values_at_ranks(values, key, value, lambda n: [F.greatest(F.ceil(F.lit(float(share)) * n) - 1, F.lit(0))], bins)
    return found.select(F.col("_key").alias(key), F.col("_value").alias("percentile"))
