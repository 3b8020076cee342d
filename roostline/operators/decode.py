"""From raw Modbus register reads to climate readings.

Climate sensors answer function 4: register 1 is temperature as a signed
16-bit value in tenths of a degree, register 2 is humidity, unsigned, in
tenths of a percent. Ammonia sensors answer function 3, register 0, in whole
ppm. A failed read is logged with a NULL raw value. The sensor error word
65535 is not special and decodes like any other value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostline import schemas
from roostline.functions.columns import reasons, round_decimal
from roostline.operators.validate import with_registered

# (function code, register) -> (metric, signed, divisor), as the sensors define them.
REGISTER_SPEC = {
    (4, 1): ("temperature", True, 10.0),
    (4, 2): ("humidity", False, 10.0),
    (3, 0): ("nh3_level", False, 1.0),
}

CLIMATE_KINDS = ("climate",)
AMMONIA_KINDS = ("ammonia", "nh3")


def _spec_case(pick) -> Column:
    expr = None
    for (fc, reg), spec in REGISTER_SPEC.items():
        cond = (F.col("function_code") == fc) & (F.col("register") == reg)
        expr = F.when(cond, pick(spec)) if expr is None else expr.when(cond, pick(spec))
    return expr


def sensor_lookup(sensor_map: DataFrame) -> DataFrame:
    """One row per sensor address with its coop and normalised kind (trimmed, lower case)."""
    return (
        sensor_map.where(F.col("slave_addr").isNotNull())
        .groupBy("slave_addr")
        .agg(F.min_by(F.struct("coop_id", "kind"), F.struct("coop_id", "kind")).alias("_s"))
        .select("slave_addr", F.col("_s.coop_id").alias("coop_id"), F.lower(F.trim("_s.kind")).alias("kind"))
    )


def register_decode(register_log: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """Distinct register reads of known registers as (time, slave_addr, coop_id, metric, value)."""
    raw = F.col("raw").cast("double")
    signed = F.when(F.col("raw") >= 32768, raw - 65536.0).otherwise(raw)
    metric = _spec_case(lambda s: F.lit(s[0]))
    divisor = _spec_case(lambda s: F.lit(s[2]))
    is_signed = _spec_case(lambda s: F.lit(s[1]))
    value = F.when(is_signed, signed).otherwise(raw) / divisor
    regs = (
        register_log.select("time", "slave_addr", "function_code", "register", "raw")
        .distinct()
        .select("time", "slave_addr", metric.alias("metric"), value.alias("value"))
        .where(F.col("metric").isNotNull())
    )
    sensors = sensor_lookup(sensor_map).select("slave_addr", "coop_id")
    return regs.join(sensors, "slave_addr", "left").select("time", "slave_addr", "coop_id", "metric", "value")


def reading_assemble(decoded: DataFrame, sensor_map: DataFrame) -> DataFrame:
    """One climate reading per (time, coop_id), applying the failed-read rules.

    Temperature and humidity come from the same poll of the climate sensor, so
    if either register failed or is missing, both are NULL. Ammonia fails on
    its own. A reading whose three values are all NULL is dropped. If a
    register was logged twice with different values, the larger one is used.
    """
    kinds = sensor_lookup(sensor_map).select("slave_addr", "kind")
    rows = decoded.where(F.col("coop_id").isNotNull()).join(kinds, "slave_addr", "inner")
    climate = F.col("kind").isin(*CLIMATE_KINDS)
    ammonia = F.col("kind").isin(*AMMONIA_KINDS)

    def pick(kind_ok: Column, metric: str) -> Column:
        return F.max(F.when(kind_ok & (F.col("metric") == metric), F.col("value")))

    grouped = rows.groupBy("time", "coop_id").agg(
        pick(climate, "temperature").alias("_t"),
        pick(climate, "humidity").alias("_h"),
        pick(ammonia, "nh3_level").alias("_n"),
    )
    both = F.col("_t").isNotNull() & F.col("_h").isNotNull()
    out = grouped.select(
        "time",
        "coop_id",
        F.when(both, F.col("_t")).alias("temperature"),
        F.when(both, F.col("_h")).alias("humidity"),
        F.col("_n").alias("nh3_level"),
    )
    return out.dropna(how="all", subset=["temperature", "humidity", "nh3_level"])


def check_readings(assembled: DataFrame, coops: DataFrame) -> DataFrame:
    """Assembled readings as store decimals, tagged with the reasons they cannot be stored."""
    flagged = with_registered(assembled, coops)
    temp, t_over = round_decimal("temperature", schemas.TEMPERATURE, 100)
    hum, h_over = round_decimal("humidity", schemas.HUMIDITY, 1000)
    nh3, n_over = round_decimal("nh3_level", schemas.NH3, 1000)
    return flagged.select(
        "time",
        "coop_id",
        temp.alias("temperature"),
        hum.alias("humidity"),
        nh3.alias("nh3_level"),
        F.col("temperature").alias("raw_temperature"),
        F.col("humidity").alias("raw_humidity"),
        F.col("nh3_level").alias("raw_nh3_level"),
        reasons(
            ("unknown_coop", ~F.col("_registered")),
            ("temperature_overflow", t_over),
            ("humidity_overflow", h_over),
            ("nh3_overflow", n_over),
        ).alias("reasons"),
    )
