"""The reading store: day-partitioned Parquet tables with idempotent batch appends.

Parquet has no transactions, so appends are made idempotent in one of two ways.
Plain batches are partitioned by batch_id and written with dynamic partition
overwrite, so writing a batch again replaces the partitions it writes again.

Jobs that check their input write accepted and quarantined rows in one pass, as
the ``outcome`` partitions of one table. Each attempt at a batch gets partitions
of its own, and a commit row written after them names the attempt that counts.
So a rerun replaces the whole batch, even if rows have moved from one outcome to
the other, and what a failed attempt has left behind is never read.

Stores live under a shared folder named by the session: the setting
``roostline.store.dir`` if present, else the session's checkpoint folder. Only
a session on one machine may do without either and use its warehouse folder.
Each job run takes a fresh sub-folder, so a job never overwrites a path it is
reading.
"""

from __future__ import annotations

import re
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roostline.functions.columns import utc_date

BATCH = "batch_id"
ATTEMPT = "attempt"
OUTCOME = "outcome"
ACCEPTED = "accepted"
QUARANTINED = "quarantined"
COMMITS = "batch_id string, attempt string, committed long"


def store_root(spark: SparkSession) -> str:
    """The shared folder under which stores and stream checkpoints are kept; ValueError on a cluster that names none."""
    for key in ("roostline.store.dir", "spark.checkpoint.dir"):
        value = spark.conf.get(key, None)
        if value:
            return value.rstrip("/")
    cp = spark.sparkContext.getCheckpointDir()
    if cp:
        return cp.rstrip("/")
    if not re.fullmatch(r"local(\[[^\]]*\])?", spark.sparkContext.master):
        raise ValueError("set spark.checkpoint.dir or roostline.store.dir to a folder that all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new, empty folder for one run of ``job`` under the store root."""
    return f"{store_root(spark)}/{job}/{uuid.uuid4().hex}"


def with_date(df: DataFrame, ts: str = "time") -> DataFrame:
    """Add ``date``, the UTC calendar date of ``ts``."""
    return df.withColumn("date", utc_date(ts))


def gathered(df: DataFrame, partition: tuple[str, ...]) -> DataFrame:
    """Bring the rows of each partition together, so that small ones get one file and large ones are split by size."""
    return df.hint("rebalance", *map(F.col, partition)) if partition else df


def append_batch(df: DataFrame, path: str, batch_id: str | int, partition: tuple[str, ...] = ("date",)) -> None:
    """Append ``df`` as batch ``batch_id``; repeating a batch id replaces that batch."""
    (
        gathered(df.withColumn(BATCH, F.lit(str(batch_id))), partition)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .option("compression", "zstd")
        .partitionBy(*partition, BATCH)
        .parquet(path)
    )


def read_store(spark: SparkSession, path: str, schema: T.StructType, partition: tuple[str, ...] = ("date",)) -> DataFrame:
    """Read a store back with its declared schema; the batch column is dropped."""
    parts = [T.StructField(p, T.DateType() if p == "date" else T.StringType()) for p in partition]
    full = T.StructType(list(schema.fields) + parts + [T.StructField(BATCH, T.StringType())])
    return spark.read.schema(full).parquet(path).drop(BATCH)


def append_checked(
    tagged: DataFrame,
    path: str,
    batch_id: str | int,
    quarantine_only: tuple[str, ...] = (),
    partition: tuple[str, ...] = ("date",),
) -> None:
    """Append one batch of tagged rows: an empty ``reasons`` goes to ``accepted``, the rest to ``quarantined``.

    Accepted rows keep ``reasons`` and the ``quarantine_only`` columns as NULL,
    so they cost nothing in the accepted files.
    """
    ok = F.size("reasons") == 0
    routed = tagged.withColumn(OUTCOME, F.when(ok, F.lit(ACCEPTED)).otherwise(F.lit(QUARANTINED)))
    for name in ("reasons", *quarantine_only):
        routed = routed.withColumn(name, F.when(~ok, F.col(name)))
    attempt, keys = uuid.uuid4().hex, (OUTCOME, *partition)
    rows = gathered(routed, keys).withColumn(ATTEMPT, F.lit(attempt))
    rows.write.mode("append").option("compression", "zstd").partitionBy(*keys, ATTEMPT).parquet(f"{path}/rows")
    commit = [(str(batch_id), attempt, time.time_ns())]
    tagged.sparkSession.createDataFrame(commit, COMMITS).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def read_checked(spark: SparkSession, path: str, schema: T.StructType, partition: tuple[str, ...] = ("date",)) -> DataFrame:
    """Both outcomes of a checked store: the columns of ``schema`` with ``outcome`` and the partition columns."""
    keys = [T.StructField(p, T.DateType() if p == "date" else T.StringType()) for p in (OUTCOME, *partition, ATTEMPT)]
    commits = spark.read.schema(COMMITS).parquet(f"{path}/commits")
    current = commits.groupBy(BATCH).agg(F.max_by(ATTEMPT, "committed").alias(ATTEMPT))
    rows = spark.read.schema(T.StructType(schema.fields + keys)).parquet(f"{path}/rows")
    return rows.join(current, ATTEMPT, "left_semi").drop(ATTEMPT)


def read_outcome(
    spark: SparkSession, path: str, outcome: str, schema: T.StructType, partition: tuple[str, ...] = ("date",)
) -> DataFrame:
    """The ``outcome`` rows of a checked store; the filter prunes the other outcome's folders."""
    return read_checked(spark, path, schema, partition).where(F.col(OUTCOME) == F.lit(outcome)).drop(OUTCOME)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a new folder and return the written table, for steps that several others read."""
    path = run_folder(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def write_table(df: DataFrame, path: str, partition: tuple[str, ...] = (), laid_out: bool = False) -> None:
    """Write ``df`` as a new table at ``path`` (which must not exist yet); rows that are ``laid_out`` stay where they are."""
    writer = (df if laid_out else gathered(df, partition)).write.mode("errorifexists").option("compression", "zstd")
    if partition:
        writer = writer.partitionBy(*partition)
    writer.parquet(path)
