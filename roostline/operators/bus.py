"""Health of the sensor bus: failed polls and outages of every sensor."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostline.operators.sequences import passed_before


def sensor_polls(register_log: DataFrame) -> DataFrame:
    """(slave_addr, time, failed): one row per poll; it failed if any of its registers has no value."""
    return register_log.groupBy("slave_addr", "time").agg(F.bool_or(F.col("raw").isNull()).alias("failed"))


def outages(polls: DataFrame) -> DataFrame:
    """(slave_addr, start, polls): longest runs of failed polls; all polls of a run have the same good polls before them."""
    failed = passed_before(polls, "slave_addr", ~F.col("failed")).where("failed")
    return failed.groupBy("slave_addr", "passed").agg(F.min("time").alias("start"), F.count(F.lit(1)).alias("polls")).drop("passed")


def bus_health(register_log: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """One row per sensor that was polled or is mapped: polls, failed polls, last good poll and longest outage.

    A sensor that was never polled has zeros. Of equally long outages the earliest is named.
    """
    polls = sensor_polls(register_log)
    counts = polls.groupBy("slave_addr").agg(
        F.count(F.lit(1)).alias("polls"), F.count_if("failed").alias("failed_polls"), F.max(F.when(~F.col("failed"), F.col("time"))).alias("last_good")
    )
    longest = F.max(F.struct("polls", (-F.unix_micros("start")).alias("earliest"))).alias("longest")
    worst = outages(polls).groupBy("slave_addr").agg(longest).select(
        "slave_addr", F.col("longest.polls").alias("longest_outage"), F.timestamp_micros(-F.col("longest.earliest")).alias("outage_start")
    )
    known = sensor_map.select("slave_addr", "coop_id").join(counts, "slave_addr", "full").join(worst, "slave_addr", "left")
    zeros = {name: F.coalesce(name, F.lit(0).cast("long")) for name in ("polls", "failed_polls", "longest_outage")}
    return known.withColumns(zeros).select("slave_addr", "coop_id", "polls", "failed_polls", "last_good", "longest_outage", "outage_start")
