"""Climate jobs over a table folder: validation, rollups and history views.

Each function takes a SparkSession and the folder holding the tables and
returns a DataFrame; nothing is collected to the driver. The validation jobs
write accepted and quarantined rows to a store and return both sets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roostline.operators import rollups, validate
from roostline.plans import ingest
from roostline.sources.tables import Tables

AS_OF = "2026-12-31 00:00:00"


def valid_readings(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return validate.valid_telemetry(t.telemetry, t.coops)


def telemetry_validate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.checked_rows(validate.validate_telemetry(t.telemetry, t.coops), ingest.STORED_TELEMETRY, "telemetry_validate")


def acoustic_validate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.checked_rows(validate.validate_acoustic(t.acoustic_stress, t.coops), ingest.STORED_ACOUSTIC, "acoustic_validate")


def vision_validate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.checked_rows(validate.validate_vision(t.vision_inference, t.coops), ingest.STORED_VISION, "vision_validate")


def coops_validate(spark: SparkSession, root: str) -> DataFrame:
    return validate.validate_coops(Tables(spark, root).coops)


def key_check(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return validate.key_check(t.coops, t.egg_yield)


def orphan_check(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    facts = {
        "telemetry": t.telemetry,
        "acoustic_stress": t.acoustic_stress,
        "vision_inference": t.vision_inference,
        "egg_yield": t.egg_yield,
    }
    return validate.orphan_check(facts, t.coops)


def telemetry_hourly(spark: SparkSession, root: str) -> DataFrame:
    return rollups.telemetry_hourly(valid_readings(spark, root))


def telemetry_daily(spark: SparkSession, root: str) -> DataFrame:
    return rollups.telemetry_daily(valid_readings(spark, root))


def acoustic_hourly(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rollups.acoustic_hourly(validate.valid_acoustic(t.acoustic_stress, t.coops))


def acoustic_daily(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rollups.acoustic_daily(validate.valid_acoustic(t.acoustic_stress, t.coops))


def vision_hourly(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rollups.vision_hourly(validate.valid_vision(t.vision_inference, t.coops))


def vision_daily(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rollups.vision_daily(validate.valid_vision(t.vision_inference, t.coops))


def telemetry_history(spark: SparkSession, root: str) -> DataFrame:
    """Last seven days of hourly climate means, as the dashboard chart shows them."""
    return rollups.telemetry_history(valid_readings(spark, root), AS_OF, "7d")


def telemetry_extremes_hourly(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rollups.telemetry_extremes_hourly(validate.valid_telemetry(t.telemetry, t.coops), t.coops)


def vision_summary_daily(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return rollups.vision_summary_daily(validate.valid_vision(t.vision_inference, t.coops))


def stress_history(spark: SparkSession, root: str) -> DataFrame:
    """Last seven days of hourly acoustic stress with the matching huddling index."""
    t = Tables(spark, root)
    return rollups.stress_history(
        validate.valid_acoustic(t.acoustic_stress, t.coops),
        validate.valid_vision(t.vision_inference, t.coops),
        AS_OF,
        "7d",
    )
