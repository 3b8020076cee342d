"""Current state per coop: newest readings, live stress, status views and labels.

"Newest" always means the newest whole row: every column is taken with
``max_by`` over one number made of the row's time and seq. Such numbers, unlike
structs, fit Spark's hash aggregate, so each task keeps one row per coop and
sorts nothing, and a coop with a large share of the rows never lands on one
reducer. A value that is NULL in the newest row stays NULL.
"""

from __future__ import annotations

from datetime import datetime
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostline import schemas
from roostline.config import ClimateLimits, DashboardDefaults, HuddleClasses, StatusBands, StressClasses
from roostline.functions import labels
from roostline.functions.columns import round_half_up
from roostline.functions.time import minus, ts_lit


def newest_per_coop(valid: DataFrame, columns: list[str], as_of: str | datetime | None = None) -> DataFrame:
    """The newest row of each coop (largest time, then largest seq), as flat columns."""
    rows = valid if as_of is None else valid.where(F.col("time") <= ts_lit(as_of))
    # Micros have up to 18 digits and seq up to 19, so both fit into 38.
    age = F.unix_micros("time").cast("decimal(18,0)") * F.lit(Decimal(10**19)) + F.col("seq").cast("decimal(19,0)")
    payload = [c for c in columns if c != "coop_id"]
    newest = rows.withColumn("_age", age.cast("decimal(38,0)")).groupBy("coop_id").agg(*[F.max_by(c, "_age").alias(c) for c in payload])
    return newest.select("coop_id", *payload)


def telemetry_latest(valid: DataFrame, as_of: str | datetime | None = None) -> DataFrame:
    """Newest valid climate reading per coop, however old; NULLs in it stay NULL."""
    latest = newest_per_coop(valid, ["coop_id", "time", "seq", "temperature", "humidity", "nh3_level"], as_of)
    return latest.select("time", "coop_id", "seq", "temperature", "humidity", "nh3_level")


def registry_by_id(coops: DataFrame) -> DataFrame:
    """One registry row per id; if an id repeats, the row with the smallest name is kept."""
    return (
        coops.where(F.col("id").isNotNull())
        .groupBy("id")
        .agg(F.min_by(F.struct("name", "type", "capacity"), F.struct("name", "type", "capacity")).alias("_c"))
        .select("id", "_c.name", "_c.type", "_c.capacity")
    )


def stress_live(
    coops: DataFrame, valid_acoustic: DataFrame, valid_vision: DataFrame, as_of: str | datetime | None = None
) -> DataFrame:
    """Every coop with its newest acoustic and vision scores; a missing row or NULL gives 0.

    The acoustic and vision rows are found independently and may differ in time.
    """
    a = newest_per_coop(valid_acoustic, ["coop_id", "time", "seq", "stress_level", "peak_frequency"], as_of)
    v = newest_per_coop(
        valid_vision, ["coop_id", "time", "seq", "huddling_index", "bird_count", "active_birds"], as_of
    )
    a = a.select("coop_id", "stress_level", "peak_frequency")
    v = v.select("coop_id", "huddling_index", "bird_count", "active_birds")
    base = coops.select(F.col("id").alias("coop_id"), F.col("name").alias("coop_name"), F.col("type").alias("coop_type"))
    zero = F.lit(0)
    return (
        base.join(a, "coop_id", "left")
        .join(v, "coop_id", "left")
        .select(
            "coop_id",
            "coop_name",
            "coop_type",
            F.coalesce("stress_level", zero.cast(schemas.STRESS)).alias("acoustic_stress"),
            F.coalesce("peak_frequency", zero.cast(schemas.PEAK)).alias("peak_frequency"),
            F.coalesce("huddling_index", zero.cast(schemas.HUDDLING)).alias("huddling_index"),
            F.coalesce("bird_count", zero).alias("bird_count"),
            F.coalesce("active_birds", zero).alias("active_birds"),
        )
        .orderBy("coop_id")
    )


def coop_status(coops: DataFrame, latest: DataFrame, live: DataFrame) -> DataFrame:
    """Current climate and stress of the registered coops that have a climate reading."""
    reg = registry_by_id(coops).withColumnRenamed("id", "coop_id")
    stress = live.select("coop_id", "acoustic_stress", "huddling_index").dropDuplicates(["coop_id"])
    return (
        latest.join(reg, "coop_id", "inner")
        .join(stress, "coop_id", "left")
        .select(
            "coop_id",
            "name",
            "type",
            "time",
            "temperature",
            "humidity",
            "nh3_level",
            "acoustic_stress",
            "huddling_index",
        )
    )


def coop_matrix(
    coops: DataFrame,
    latest: DataFrame,
    valid_acoustic: DataFrame,
    valid_vision: DataFrame,
    as_of: str | datetime | None = None,
    defaults: DashboardDefaults = DashboardDefaults(),
    limits: ClimateLimits = ClimateLimits(),
) -> DataFrame:
    """Every registered coop with the dashboard's defaults for missing rows and warning flags.

    Defaults replace a missing row, never a NULL inside an existing row;
    ``has_telemetry`` tells a coop with a dead sensor from a healthy one.
    """
    a = newest_per_coop(valid_acoustic, ["coop_id", "time", "seq", "stress_level"], as_of).select(
        "coop_id", F.col("stress_level").alias("_stress"), F.lit(True).alias("_has_a")
    )
    v = newest_per_coop(valid_vision, ["coop_id", "time", "seq", "huddling_index"], as_of).select(
        "coop_id", F.col("huddling_index").alias("_huddle"), F.lit(True).alias("_has_v")
    )
    t = latest.select(
        "coop_id",
        F.col("temperature").alias("_t"),
        F.col("humidity").alias("_h"),
        F.col("nh3_level").alias("_n"),
        F.lit(True).alias("_has_t"),
    )
    base = coops.select(F.col("id").alias("coop_id"), "name", "type", "capacity")
    j = base.join(t, "coop_id", "left").join(a, "coop_id", "left").join(v, "coop_id", "left")
    has_t = F.coalesce(F.col("_has_t"), F.lit(False))
    temp = F.when(has_t, F.col("_t")).otherwise(F.lit(defaults.temperature).cast(schemas.TEMPERATURE))
    hum = F.when(has_t, F.col("_h")).otherwise(F.lit(defaults.humidity).cast(schemas.HUMIDITY))
    nh3 = F.when(has_t, F.col("_n")).otherwise(F.lit(defaults.nh3_level).cast(schemas.NH3))
    stress = F.when(F.col("_has_a"), F.col("_stress")).otherwise(F.lit(defaults.score).cast(schemas.STRESS))
    huddle = F.when(F.col("_has_v"), F.col("_huddle")).otherwise(F.lit(defaults.score).cast(schemas.HUDDLING))
    out = j.select(
        "coop_id",
        "name",
        "type",
        "capacity",
        has_t.alias("has_telemetry"),
        temp.alias("temperature"),
        hum.alias("humidity"),
        nh3.alias("nh3_level"),
        stress.alias("acoustic_stress"),
        huddle.alias("huddling_index"),
    )
    heat = F.coalesce(F.col("temperature") > limits.heat_celsius, F.lit(False))
    ammonia = F.coalesce(F.col("nh3_level") > limits.ammonia_ppm, F.lit(False))
    return out.select(
        "*", heat.alias("heat_warning"), ammonia.alias("ammonia_warning"), (heat | ammonia).alias("any_warning")
    )


def status_bands(
    status: DataFrame, limits: ClimateLimits = ClimateLimits(), bands: StatusBands = StatusBands()
) -> DataFrame:
    """Strict-threshold labels of the status views; NULL falls to the last choice."""
    return status.select(
        "coop_id",
        labels.temp_band("temperature", limits).alias("temp_band"),
        labels.stress_band("acoustic_stress", bands).alias("stress_band"),
        labels.stress_label("acoustic_stress", bands).alias("stress_label"),
        labels.huddle_label("huddling_index", bands).alias("huddle_label"),
    )


def activity_ratio(valid_vision: DataFrame) -> DataFrame:
    """Active birds as a whole-number percentage of birds counted; not capped at 100."""
    count = F.col("bird_count")
    pct = F.try_divide(F.lit(100.0) * F.col("active_birds"), F.when(count != 0, count).cast("double"))
    return valid_vision.select("seq", "time", "coop_id", round_half_up(pct).cast("bigint").alias("activity_pct"))


def stress_class(valid_acoustic: DataFrame, edges: StressClasses = StressClasses()) -> DataFrame:
    """Inclusive-edge stress class of each stored, rounded acoustic score."""
    return valid_acoustic.select(
        "seq", "time", "coop_id", "stress_level", labels.stress_class("stress_level", edges).alias("stress_class")
    )


def huddle_class(valid_vision: DataFrame, edges: HuddleClasses = HuddleClasses()) -> DataFrame:
    """Inclusive-edge huddling class of each stored, rounded vision score."""
    return valid_vision.select(
        "seq", "time", "coop_id", "huddling_index", labels.huddle_class("huddling_index", edges).alias("huddle_class")
    )


def coop_registry(coops: DataFrame) -> DataFrame:
    """The registry's typed core columns exactly as stored, ordered by id."""
    return coops.select("id", "name", "type", "capacity").orderBy("id")


def silent_coops(coops: DataFrame, valid: DataFrame, as_of: str | datetime, within: str = "1 hour") -> DataFrame:
    """Registered coops with no valid reading in (as_of - within, as_of], with their last reading time."""
    last = (
        valid.where(F.col("time") <= ts_lit(as_of))
        .groupBy("coop_id")
        .agg(F.max("time").alias("last_seen"))
    )
    base = coops.select(F.col("id").alias("coop_id"), "name")
    return (
        base.join(last, "coop_id", "left")
        .where(F.col("last_seen").isNull() | (F.col("last_seen") <= F.lit(minus(as_of, within))))
        .select("coop_id", "name", "last_seen")
    )


def camera_registry(media_catalog: DataFrame) -> DataFrame:
    """Cameras known from the media they recorded: coop, first and last chunk, chunk count."""
    return media_catalog.groupBy("camera_id", "coop_id").agg(
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
        F.count_distinct("id").alias("chunks"),
    )


def camera_status(cameras: DataFrame, latest: DataFrame, live: DataFrame) -> DataFrame:
    """Cameras ordered by coop, with the coop's current temperature and acoustic stress."""
    t = latest.select("coop_id", F.col("temperature").alias("current_temp"))
    s = live.select("coop_id", F.col("acoustic_stress").alias("current_stress")).dropDuplicates(["coop_id"])
    return (
        cameras.join(t, "coop_id", "left")
        .join(s, "coop_id", "left")
        .orderBy("coop_id", "camera_id")
    )
