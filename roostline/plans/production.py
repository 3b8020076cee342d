"""Production jobs over a table folder: yield history, forecast, totals and money."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roostline.functions.columns import utc_date
from roostline.operators import production, rollups, snapshots, validate
from roostline.operators import yield_model as learned
from roostline.plans import ingest
from roostline.sources import store
from roostline.sources.tables import Tables

AS_OF = "2026-12-31 00:00:00"


def _eggs(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return validate.valid_egg_yield(t.egg_yield, t.coops)


def egg_yield_validate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return ingest.checked_rows(validate.validate_egg_yield(t.egg_yield, t.coops), ingest.STORED_YIELD, "egg_yield_validate")


def yield_history(spark: SparkSession, root: str) -> DataFrame:
    return production.yield_history(_eggs(spark, root), AS_OF, 30)


def yield_forecast(spark: SparkSession, root: str) -> DataFrame:
    return production.yield_forecast(_eggs(spark, root), AS_OF, 3)


def yield_totals(spark: SparkSession, root: str) -> DataFrame:
    return production.yield_totals(_eggs(spark, root), AS_OF, 30)


def incident_count(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return production.incident_count(validate.valid_telemetry(t.telemetry, t.coops), AS_OF, 30)


def financial_summary(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    totals = production.yield_totals(validate.valid_egg_yield(t.egg_yield, t.coops), AS_OF, 30)
    incidents = production.incident_count(validate.valid_telemetry(t.telemetry, t.coops), AS_OF, 30)
    return production.financial_summary(totals, incidents)


def egg_quality_rates(spark: SparkSession, root: str) -> DataFrame:
    return production.egg_quality_rates(production.yield_totals(_eggs(spark, root), AS_OF, 30))


def lay_rate(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    eggs = validate.valid_egg_yield(t.egg_yield, t.coops)
    return production.lay_rate(eggs, snapshots.registry_by_id(t.coops))


def yield_correlation(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    eggs = production.daily_eggs(validate.valid_egg_yield(t.egg_yield, t.coops))
    factors = production.daily_factors(
        rollups.telemetry_daily(validate.valid_telemetry(t.telemetry, t.coops)),
        rollups.acoustic_daily(validate.valid_acoustic(t.acoustic_stress, t.coops)),
        rollups.vision_daily(validate.valid_vision(t.vision_inference, t.coops)),
    )
    return production.yield_correlation(eggs, factors)


def yield_model(spark: SparkSession, root: str, first_day: str = "2026-12-17") -> DataFrame:
    """Learn daily eggs from the days before ``first_day``; flag later days on which a coop laid less than expected.

    The model and its mean absolute error on the later days are kept in the job's store folder.
    """
    t = Tables(spark, root)
    days = lay_rate(spark, root).select("date", "coop_id", "eggs", "capacity")
    means = (
        (rollups.telemetry_daily(validate.valid_telemetry(t.telemetry, t.coops)), ["avg_temp", "avg_humidity", "avg_nh3"]),
        (rollups.acoustic_daily(validate.valid_acoustic(t.acoustic_stress, t.coops)), ["avg_stress"]),
        (rollups.vision_daily(validate.valid_vision(t.vision_inference, t.coops)), ["avg_huddling"]),
    )
    for daily, columns in means:
        days = days.join(daily.select(utc_date("bucket").alias("date"), "coop_id", *columns), ["date", "coop_id"], "left")
    folder = store.run_folder(spark, "yield_model")
    store.write_table(days, f"{folder}/days")
    days = spark.read.schema(days.schema).parquet(f"{folder}/days")
    train, later = days.where(F.col("date") < first_day), days.where(F.col("date") >= first_day)
    if train.isEmpty():
        unknown = {"expected_eggs": F.lit(None).cast("double"), "yield_drop": F.lit(None).cast("boolean")}
        return later.select("date", "coop_id", "eggs").withColumns(unknown)
    model = learned.train_model(learned.with_levels(train, train))
    model.write().save(f"{folder}/model")
    found = learned.expected_yield(learned.with_levels(later, train), model)
    store.write_table(found.agg(F.avg(F.abs(F.col("eggs") - F.col("expected_eggs"))).alias("mean_absolute_error")), f"{folder}/error")
    return found
