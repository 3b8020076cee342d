"""Compaction that continues where the last run stopped.

Cold days are rewritten into files clustered by coop. A record next to the
compacted copies says, for each day, which copy holds it, with how many rows and
a checksum of their seqs. A run compares the record with the table's cold days
and rewrites only those that are new or have changed, such as by late rows. Each
run writes copies of its own and then adds to the record, so what a failed run
has left is never read, and no path that is read is overwritten.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roostline.functions.columns import MICROS_PER_DAY
from roostline.plans.maintenance import cold_days, write_clustered

RECORD = "run int, copy string, date date, rows long, new_rows long, checksum decimal(38,0)"
MOST_GAPS = 10  # a longer filter would cost more than the few row groups that it still skips


def near_days(days: list[date]) -> Column:
    """Whether ``time`` lies between the first and last of the UTC ``days``, and outside the widest gaps between them.

    These are plain bounds of ``time``, so the Parquet scan skips row groups that hold none of the days.
    """

    def midnight(day: date) -> Column:
        return F.timestamp_micros(F.lit((day - date(1970, 1, 1)).days * MICROS_PER_DAY))

    days, time, after = sorted(days), F.col("time"), timedelta(days=1)
    near = (time >= midnight(days[0])) & (time < midnight(days[-1] + after))
    gaps = [(last + after, first) for last, first in zip(days, days[1:]) if first - last > after]
    for start, end in sorted(gaps, key=lambda gap: gap[0] - gap[1])[:MOST_GAPS]:
        near &= (time < midnight(start)) | (time >= midnight(end))
    return near


@dataclass(frozen=True)
class CompactedStore:
    """The compacted copies of one fact table's cold days, under ``path``."""

    path: str

    def record(self, spark: SparkSession) -> DataFrame:
        """One row per run and day written; ``new_rows`` counts the rows that no earlier run had compacted."""
        return spark.read.schema(RECORD).parquet(f"{self.path}/record/*")

    def current(self, spark: SparkSession) -> DataFrame:
        """The newest entry of each compacted day."""
        newest = F.max_by(F.struct("copy", "rows", "checksum"), "run").alias("newest")
        return self.record(spark).groupBy("date").agg(newest).select("date", "newest.*")

    def read(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """All compacted rows with their ``date``, each day from its newest copy."""
        full = T.StructType([*schema.fields, T.StructField("copy", T.StringType()), T.StructField("date", T.DateType())])
        rows = spark.read.schema(full).parquet(f"{self.path}/days")
        return rows.join(self.current(spark).select("copy", "date"), ["copy", "date"], "left_semi").select(*schema.fieldNames(), "date")

    def compact(self, fact: DataFrame, run: int, as_of: str | datetime, age: str = "7 days") -> None:
        """Write the cold days of ``fact`` that hold rows not yet compacted; runs are numbered upwards from 1.

        To find these days, only the times and seqs of cold rows are read and added up
        per day. A checksum sums up hashes, so copies of a row count as often as they occur.
        Whole rows are then read only around the days found.
        """
        spark, cold = fact.sparkSession, cold_days(fact, as_of, age)
        seqs = F.sum(F.xxhash64("seq").cast("decimal(38,0)"))
        found = cold.groupBy("date").agg(F.count(F.lit(1)).alias("rows"), seqs.alias("checksum"))
        if run > 1:
            known = self.current(spark).select("date", F.col("rows").alias("had"), F.col("checksum").alias("was"))
            found = found.join(known, "date", "left").where("had is null or rows != had or checksum != was")
        else:
            found = found.withColumn("had", F.lit(0))
        copy = f"{run}-{uuid.uuid4().hex}"
        new_rows = (F.col("rows") - F.coalesce("had", F.lit(0))).cast("long")
        due = found.select(F.lit(run), F.lit(copy), "date", "rows", new_rows, F.col("checksum").cast("decimal(38,0)")).collect()  # one row per changed day
        if due:
            days = [row.date for row in due]
            write_clustered(cold.where(near_days(days) & F.col("date").isin(days)), f"{self.path}/days/copy={copy}")
        spark.createDataFrame(due, RECORD).coalesce(1).write.parquet(f"{self.path}/record/{run}")
