"""Nested answers: one JSON document per coop with everything its dashboard page shows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roostline.operators import alerts, production, validate
from roostline.plans.status import Live
from roostline.sources import store

#: Times keep their microseconds and name their offset, whatever the session's time zone.
JSON = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}
CLIMATE = ("time", "temperature", "humidity", "nh3_level")
STRESS = ("acoustic_stress", "huddling_index", "bird_count", "active_birds")
YIELD = ("time", "quantity", "cracked", "dirty")
ALERT = ("id", "timestamp", "type", "severity", "message")


def listed(rows: DataFrame, name: str, columns: tuple[str, ...], order: tuple[str, ...] = (), newest_first: bool = False) -> DataFrame:
    """(coop_id, ``name``): each coop's rows as an array of structs, sorted by ``order`` and then by the other columns."""
    sorted_by = (*order, *[c for c in columns if c not in order])
    items = F.sort_array(F.collect_list(F.struct(*sorted_by)), asc=not newest_first)
    return rows.groupBy("coop_id").agg(F.transform(items, lambda item: F.struct(*[item[c].alias(c) for c in columns])).alias(name))


def coop_pages(live: Live) -> DataFrame:
    """One row per registered coop, nested: climate, stress, yields of the last 30 days, forecast and open alerts.

    A coop without a climate reading has no climate at all; lists without entries are empty. Nothing is cut.
    """
    eggs = validate.valid_egg_yield(live.t.egg_yield, live.coops)
    climate = live.latest().select("coop_id", F.struct(*CLIMATE).alias("climate"))
    stress = live.live().select("coop_id", F.struct(*STRESS).alias("stress"))
    yields = listed(production.yield_history(eggs, live.as_of, 30), "yields", YIELD)
    forecast = production.yield_forecast(eggs, live.as_of).select("coop_id", F.col("forecasted_yield").cast("long").alias("forecast"))
    unresolved = listed(alerts.unresolved(live.t.alerts), "alerts", ALERT, ("timestamp", "id"), newest_first=True)
    pages = live.coops.select(F.col("id").alias("coop_id"), "name", "type", "capacity")
    for part in (climate, stress, yields, forecast, unresolved):
        pages = pages.join(part, "coop_id", "left")
    return pages.withColumns({name: F.coalesce(name, F.array()) for name in ("yields", "alerts")})


def coop_documents(spark: SparkSession, root: str) -> DataFrame:
    """Publish the coops' pages as JSON, one document per line, and read them back."""
    pages, path = coop_pages(Live(spark, root)), store.run_folder(spark, "coop_documents")
    pages.write.options(**JSON).json(path)
    return spark.read.options(**JSON).schema(pages.schema).json(path)
