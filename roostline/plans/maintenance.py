"""Store maintenance and table analytics: compaction, purge, rollup refresh, gaps, episodes."""

from __future__ import annotations

from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roostline import schemas
from roostline.functions.columns import seconds_of, utc_date
from roostline.functions.time import floor_to, minus
from roostline.operators import alerts, insights, rollups, validate
from roostline.sources import store
from roostline.sources.tables import Tables

AS_OF = "2026-12-31 00:00:00"

HOURLY_ROLLUP = T.StructType(
    [
        T.StructField("bucket", T.TimestampType()),
        T.StructField("coop_id", T.LongType()),
        T.StructField("avg_temp", T.DoubleType()),
        T.StructField("avg_humidity", T.DoubleType()),
        T.StructField("avg_nh3", T.DoubleType()),
    ]
)


def cold_days(fact: DataFrame, as_of: str | datetime, age: str = "7 days") -> DataFrame:
    """The rows of the whole UTC days that ended at or before ``as_of - age``, with their ``date``."""
    cutoff = floor_to(minus(as_of, age), "1 day")
    return fact.where(F.col("time") < F.lit(cutoff)).withColumn("date", utc_date("time"))


def write_clustered(days: DataFrame, dst: str) -> None:
    """Write whole days into ``dst``, clustered by coop.

    Rows are unchanged; files are range-partitioned by (date, coop_id, time) and
    sorted newest first within each coop, so Parquet min/max statistics skip
    well for per-coop, recent-first reads, and a coop's crowded day, such as
    that of all reset clocks, is split.
    """
    laid_out = days.repartitionByRange("date", "coop_id", "time").sortWithinPartitions("date", "coop_id", F.desc("time"))
    store.write_table(laid_out, dst, ("date",), laid_out=True)


def compact_cold_days(fact: DataFrame, dst: str, as_of: str | datetime, age: str = "7 days") -> None:
    """Rewrite the cold days of ``fact`` into ``dst``, see ``cold_days`` and ``write_clustered``."""
    write_clustered(cold_days(fact, as_of, age), dst)


def cold_compact(spark: SparkSession, root: str) -> DataFrame:
    """Compact the cold days of the telemetry table into a new location; read it back."""
    dst = store.run_folder(spark, "cold_compact")
    compact_cold_days(Tables(spark, root).telemetry, dst, AS_OF, "7 days")
    schema = T.StructType(list(schemas.TELEMETRY.fields) + [T.StructField("date", T.DateType())])
    return spark.read.schema(schema).parquet(dst)


def cold_compact_roundtrip(spark: SparkSession, root: str) -> DataFrame:
    """All readings after a compaction: cold days from their compacted copy, the others from where they lay."""
    telemetry = Tables(spark, root).telemetry
    recent = telemetry.where(F.col("time") >= F.lit(floor_to(minus(AS_OF, "7 days"), "1 day"))).withColumn("date", utc_date("time"))
    compacted = cold_compact(spark, root).withColumn("compacted", F.lit(True))
    return compacted.unionByName(recent.withColumn("compacted", F.lit(False)))


def purge_removed_coops(fact: DataFrame, coops: DataFrame, dst: str) -> None:
    """Write ``fact`` without the rows of coops that are no longer registered."""
    store.write_table(validate.known_rows(fact, coops), dst)


def cascade_purge(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    dst = store.run_folder(spark, "cascade_purge")
    purge_removed_coops(t.telemetry, t.coops, dst)
    return spark.read.schema(schemas.TELEMETRY).parquet(dst)


def write_rollup(rollup: DataFrame, path: str) -> None:
    """Store a rollup partitioned by the UTC date of its bucket."""
    store.write_table(rollup.withColumn("date", utc_date("bucket")), path, ("date",))


def read_rollup(spark: SparkSession, path: str, schema: T.StructType = HOURLY_ROLLUP) -> DataFrame:
    full = T.StructType(list(schema.fields) + [T.StructField("date", T.DateType())])
    return spark.read.schema(full).parquet(path)


def refresh_rollup_store(
    spark: SparkSession,
    stored_path: str,
    valid: DataFrame,
    as_of: str | datetime,
    span: str = "1 hour",
    start_offset: str = "3 hours",
    end_offset: str = "1 hour",
    schema: T.StructType = HOURLY_ROLLUP,
) -> DataFrame:
    """Refresh a stored rollup; only the dates holding refreshed buckets are rewritten.

    The rewritten dates are staged in a new location next to the stored one,
    which is only read, never overwritten. Returns the refreshed rollup: the
    untouched dates from the stored table and the staged dates.
    """
    first, stop = rollups.refresh_window(as_of, span, start_offset, end_offset)
    step = seconds_of(span)
    touched = sorted({(first + timedelta(seconds=s)).date() for s in range(0, int((stop - first).total_seconds()), step)})
    stored = read_rollup(spark, stored_path, schema)
    if not touched:
        return stored.drop("date")
    in_touched = F.col("date").isin(touched)
    refreshed = rollups.rollup_refresh(
        valid, stored.where(in_touched).drop("date"), as_of, span, start_offset, end_offset
    )
    staged = store.run_folder(spark, "rollup_refresh")
    write_rollup(refreshed, staged)
    return stored.where(~in_touched).unionByName(read_rollup(spark, staged, schema)).drop("date")


def ingest_freshness(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    facts = {
        "telemetry": t.telemetry,
        "acoustic_stress": t.acoustic_stress,
        "vision_inference": t.vision_inference,
        "egg_yield": t.egg_yield,
    }
    return insights.ingest_freshness(facts)


def reading_gaps(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return insights.reading_gaps(validate.valid_with_copies("telemetry", t.telemetry, t.coops), "6 hours")


def heat_episodes(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return insights.heat_episodes(validate.valid_telemetry(t.telemetry, t.coops), "30 minutes")


def stress_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of HIGH acoustic stress per coop, from the valid stored scores."""
    t = Tables(spark, root)
    return insights.stress_episodes(validate.valid_acoustic(t.acoustic_stress, t.coops), "10 minutes")


def stress_climate_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Per coop: stress episodes that start during a heat episode or within an hour after it."""
    t = Tables(spark, root)
    heat = insights.heat_episodes(validate.valid_telemetry(t.telemetry, t.coops), "30 minutes")
    stress = insights.stress_episodes(validate.valid_acoustic(t.acoustic_stress, t.coops), "10 minutes")
    return insights.stress_climate_overlap(stress, heat, "1 hour")


def media_triage(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return insights.media_triage(
        t.media_catalog,
        validate.valid_with_copies("acoustic", t.acoustic_stress, t.coops),
        validate.valid_with_copies("vision", t.vision_inference, t.coops),
    )


def anomaly_review(spark: SparkSession, root: str) -> DataFrame:
    """The weekly review of heat, ammonia, stress and huddling anomalies."""
    t = Tables(spark, root)
    return insights.anomaly_review(
        validate.valid_telemetry(t.telemetry, t.coops),
        validate.valid_acoustic(t.acoustic_stress, t.coops),
        validate.valid_vision(t.vision_inference, t.coops),
        t.media_catalog,
        alerts.coop_names(t.coops),
        AS_OF,
    )


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Which rules the rows of each coop break in all stored tables, how often and since when."""
    t, parts = Tables(spark, root), []
    for table in ("telemetry", "acoustic_stress", "vision_inference", "media_catalog"):
        time = "timestamp" if table == "media_catalog" else "time"
        parts.append((table, validate.broken_rules(validate.counted_rows(table, getattr(t, table), t.coops), time=time)))
    for table, tagged in (("egg_yield", validate.validate_egg_yield(t.egg_yield, t.coops)), ("coops", validate.validate_coops(t.coops))):
        once = tagged.withColumnRenamed("reasons", "_reasons").withColumn("_copies", F.lit(1).cast("long"))
        parts.append((table, validate.broken_rules(once, *(("id", "created_at") if table == "coops" else ()))))
    return reduce(DataFrame.unionByName, [part.select(F.lit(table).alias("table_name"), "*") for table, part in parts])
