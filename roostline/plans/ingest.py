"""Ingest jobs: register log to readings, batch appends and the yield store.

Every job writes accepted rows and rejected rows, with their reasons, to one
day-partitioned store in a single pass; the two sets are its ``outcome``
partitions. Appends are idempotent per batch id, so rerunning a job on the
same input leaves the store unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roostline import schemas
from roostline.operators import bus, decode, validate
from roostline.sources import store
from roostline.sources.tables import Tables

READINGS = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("coop_id", T.LongType()),
        T.StructField("temperature", schemas.TEMPERATURE),
        T.StructField("humidity", schemas.HUMIDITY),
        T.StructField("nh3_level", schemas.NH3),
    ]
)

STORED_TELEMETRY = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("coop_id", T.LongType()),
        T.StructField("temperature", schemas.TEMPERATURE),
        T.StructField("humidity", schemas.HUMIDITY),
        T.StructField("nh3_level", schemas.NH3),
    ]
)

STORED_YIELD = T.StructType(
    [
        T.StructField("time", T.TimestampType()),
        T.StructField("coop_id", T.LongType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("cracked", T.IntegerType()),
        T.StructField("dirty", T.IntegerType()),
    ]
)


STORED_ACOUSTIC = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("coop_id", T.LongType()),
        T.StructField("stress_level", schemas.STRESS),
        T.StructField("peak_frequency", schemas.PEAK),
        T.StructField("vocalization_count", T.IntegerType()),
    ]
)

STORED_VISION = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("time", T.TimestampType()),
        T.StructField("coop_id", T.LongType()),
        T.StructField("huddling_index", schemas.HUDDLING),
        T.StructField("bird_count", T.IntegerType()),
        T.StructField("active_birds", T.IntegerType()),
    ]
)

QUARANTINE_REASONS = T.StructField("reasons", T.ArrayType(T.StringType()))


@dataclass(frozen=True)
class CheckedStore:
    """The folder where a job keeps its accepted rows and its quarantine, as two outcomes of one table."""

    root: str

    @classmethod
    def fresh(cls, spark: SparkSession, job: str) -> "CheckedStore":
        return cls(store.run_folder(spark, job))

    def accepted(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        return store.read_outcome(spark, self.root, store.ACCEPTED, schema)

    def everything(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Accepted and quarantined rows with ``outcome``; ``reasons`` is empty for accepted ones."""
        rows = store.read_checked(spark, self.root, T.StructType(schema.fields + [QUARANTINE_REASONS]))
        return rows.withColumn("reasons", F.coalesce("reasons", F.array().cast("array<string>")))

    def quarantined(self, spark: SparkSession, schema: T.StructType) -> DataFrame:
        """Rejected rows with ``reasons``; ``schema`` names the other columns to read."""
        return store.read_outcome(spark, self.root, store.QUARANTINED, T.StructType(schema.fields + [QUARANTINE_REASONS]))


def ingest_registers(
    register_log: DataFrame, sensor_map: DataFrame, coops: DataFrame, target: CheckedStore, batch_id: str | int
) -> None:
    """Decode, assemble and check one batch of register reads, then store it; raw values are kept for rejects."""
    assembled = decode.reading_assemble(decode.register_decode(register_log, sensor_map), sensor_map)
    checked = decode.check_readings(assembled, coops)
    raw = tuple(c for c in checked.columns if c.startswith("raw_"))
    store.append_checked(store.with_date(checked), target.root, batch_id, quarantine_only=raw)


def register_decode(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return decode.register_decode(t.register_log, t.sensor_map)


def reading_assemble(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return decode.reading_assemble(decode.register_decode(t.register_log, t.sensor_map), t.sensor_map)


def bus_health(spark: SparkSession, root: str) -> DataFrame:
    """Failed polls, longest outage and last good answer of every sensor."""
    t = Tables(spark, root)
    return bus.bus_health(t.register_log, t.sensor_map)


def telemetry_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Register log to stored readings; returns the store read back."""
    t = Tables(spark, root)
    target = CheckedStore.fresh(spark, "telemetry_ingest")
    ingest_registers(t.register_log, t.sensor_map, t.coops, target, "register_log")
    return target.accepted(spark, READINGS).drop("date")


def append_telemetry(telemetry: DataFrame, coops: DataFrame, target: CheckedStore, batch_id: str | int) -> None:
    """Validate a batch of readings; append the valid ones and quarantine the rest, in one pass."""
    store.append_checked(store.with_date(validate.validate_telemetry(telemetry, coops)), target.root, batch_id)


def fact_table_append(spark: SparkSession, root: str) -> DataFrame:
    """The whole telemetry table as one batch appended to an empty store; the store read back."""
    t = Tables(spark, root)
    target = CheckedStore.fresh(spark, "telemetry_store")
    append_telemetry(t.telemetry, t.coops, target, "telemetry")
    return target.accepted(spark, STORED_TELEMETRY)


def append_yield(egg_yield: DataFrame, coops: DataFrame, target: CheckedStore, batch_id: str | int) -> None:
    store.append_checked(store.with_date(validate.validate_egg_yield(egg_yield, coops)), target.root, batch_id)


def yield_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Egg entries into the yield store, omitted counts as 0, bad entries quarantined."""
    t = Tables(spark, root)
    target = CheckedStore.fresh(spark, "yield_store")
    append_yield(t.egg_yield, t.coops, target, "egg_yield")
    return target.accepted(spark, STORED_YIELD)


def checked_rows(tagged: DataFrame, schema: T.StructType, job: str) -> DataFrame:
    """Split tagged rows into an accepted and a quarantined set in a new store; return both with their reasons."""
    target = CheckedStore.fresh(tagged.sparkSession, job)
    store.append_checked(store.with_date(tagged), target.root, job)
    return target.everything(tagged.sparkSession, schema).select(*schema.fieldNames(), "reasons")


def append_scores(acoustic: DataFrame, vision: DataFrame, coops: DataFrame, stores: dict[str, CheckedStore], batch_id: str | int) -> None:
    """Validate a batch of acoustic and vision scores; each goes to its own store, rejects to that store's quarantine."""
    tagged = {"acoustic_stress": validate.validate_acoustic(acoustic, coops), "vision_inference": validate.validate_vision(vision, coops)}
    for source, rows in tagged.items():
        store.append_checked(store.with_date(rows), stores[source].root, batch_id)


def read_scores(spark: SparkSession, stores: dict[str, CheckedStore]) -> DataFrame:
    """Both score stores and their quarantines in one table; the values of the other source are NULL."""
    parts = [
        stores[source].everything(spark, schema).select(F.lit(source).alias("source"), (F.col(store.OUTCOME) == store.ACCEPTED).alias("accepted"), "*")
        for source, schema in (("acoustic_stress", STORED_ACOUSTIC), ("vision_inference", STORED_VISION))
    ]
    values = [f.name for schema in (STORED_ACOUSTIC, STORED_VISION) for f in schema.fields[3:]]
    return parts[0].unionByName(parts[1], allowMissingColumns=True).select("source", "accepted", "seq", "time", "coop_id", "date", *values, "reasons")


def score_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Both score tables as one batch into empty stores; accepted and quarantined rows read back."""
    t = Tables(spark, root)
    stores = {source: CheckedStore.fresh(spark, source) for source in ("acoustic_stress", "vision_inference")}
    append_scores(t.acoustic_stress, t.vision_inference, t.coops, stores, "scores")
    return read_scores(spark, stores)
