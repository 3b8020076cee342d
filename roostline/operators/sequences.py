"""Ordered scans per key that do not put a whole key into one task.

A window partitioned by coop alone would send every reading of a large coop
to one task. These scans order the rows once within (key, time slice), reduce
each slice to the few rows that can matter beyond it, and then stitch slices
together in a second scan over only those.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roostline.functions.columns import MICROS_PER_SECOND, bucket_start, seconds_of


def micros_between(later: str, earlier: str) -> Column:
    return F.unix_micros(later) - F.unix_micros(earlier)


def gaps(times: DataFrame, key: str, max_gap: str, span: str = "6 hours") -> DataFrame:
    """(key, prev_time, time): neighbouring distinct times of a key that are more than ``max_gap`` apart.

    Of each slice of length ``span``, only its first and last time and the
    times after an inner gap go on to the scan of the whole key.
    """
    sliced = times.select(key, "time").distinct().withColumn("_slice", bucket_start("time", span))
    inside = Window.partitionBy(key, "_slice").orderBy("time")
    rows = sliced.select(key, "time", F.lag("time").over(inside).alias("_before"), F.lead("time").over(inside).alias("_after"))
    limit = seconds_of(max_gap) * MICROS_PER_SECOND
    edges = rows.where(F.col("_before").isNull() | F.col("_after").isNull() | (micros_between("time", "_before") > limit))
    # The last time of the slice before is the row before a slice's first time.
    stitched = edges.withColumn("prev_time", F.coalesce("_before", F.lag("time").over(Window.partitionBy(key).orderBy("time"))))
    return stitched.where(micros_between("time", "prev_time") > limit).select(key, "prev_time", "time")


def passed_before(rows: DataFrame, key: str, counts: Column, span: str = "1 day") -> DataFrame:
    """Add ``passed``: how many earlier rows of the key ``counts`` is true for, in order of time.

    Rows are counted per slice first; only these counts are added up over the whole key.
    """
    sliced = rows.withColumn("_slice", bucket_start("time", span)).withColumn("_counts", F.when(counts, 1).otherwise(0))
    totals = sliced.groupBy(key, "_slice").agg(F.sum("_counts").alias("_total"))
    earlier = Window.partitionBy(key).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    inside = Window.partitionBy(key, "_slice").orderBy("time").rowsBetween(Window.unboundedPreceding, -1)
    placed = sliced.join(totals.select(key, "_slice", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_base")), [key, "_slice"])
    return placed.withColumn("passed", F.col("_base") + F.coalesce(F.sum("_counts").over(inside), F.lit(0))).drop("_slice", "_counts", "_base")


def runs(
    rows: DataFrame, key: str, flag: str, max_gap: str, measures: dict[str, tuple[Column, Column]], span: str = "1 hour"
) -> DataFrame:
    """(key, start_time, end_time, measures): maximal runs of flagged rows, in order of time and seq.

    A run ends at an unflagged row, or where the next row is more than
    ``max_gap`` later. ``measures`` names aggregates: one over the rows of a part
    of a run, and one over the parts, which bear the same name. Parts are built
    in slices of length ``span``, which must not be shorter than ``max_gap``: so
    if two parts are close enough to join, no slice with other rows lies between.
    """
    if seconds_of(span) < seconds_of(max_gap):
        raise ValueError("a slice must be at least as long as the largest gap in a run")
    limit = seconds_of(max_gap) * MICROS_PER_SECOND
    inside = Window.partitionBy(key, "_slice").orderBy("time", "seq")
    ordered = rows.withColumn("_slice", bucket_start("time", span)).select(
        "*",
        F.lag(F.struct("time", flag)).over(inside).alias("_before"),
        F.lead("time").over(inside).isNull().alias("_last"),
    )
    broken = F.col("_before").isNull() | ~F.col("_before")[flag] | (F.unix_micros("time") - F.unix_micros("_before.time") > limit)
    numbered = ordered.withColumn("_part", F.sum(F.when(broken, 1).otherwise(0)).over(inside)).where(F.col(flag))
    parts = numbered.groupBy(key, "_slice", "_part").agg(
        F.min("time").alias("start_time"),
        F.max("time").alias("end_time"),
        F.bool_or(F.col("_before").isNull()).alias("_opens"),  # whether it holds the first row of its slice
        F.bool_or("_last").alias("_closes"),
        *[part.alias(name) for name, (part, _) in measures.items()],
    )
    whole = Window.partitionBy(key).orderBy("_slice", "_part")
    before = F.lag(F.struct("end_time", "_closes")).over(whole)
    joined = parts.withColumn("_previous", before).withColumn(
        "_joins", F.col("_opens") & F.col("_previous._closes") & (F.unix_micros("start_time") - F.unix_micros("_previous.end_time") <= limit)
    )
    run = F.sum(F.when(F.col("_joins"), 0).otherwise(1)).over(whole)
    return joined.withColumn("_run", run).groupBy(key, "_run").agg(
        F.min("start_time").alias("start_time"), F.max("end_time").alias("end_time"), *[merge.alias(name) for name, (_, merge) in measures.items()]
    ).drop("_run")
