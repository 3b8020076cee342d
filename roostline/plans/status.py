"""Live-status jobs over a table folder: snapshots, labels, alerts and chat answers."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from roostline.operators import alerts, production, snapshots, validate
from roostline.sources.tables import Tables

AS_OF = "2026-12-31 00:00:00"


class Live:
    """The valid fact tables of one folder and the snapshots built on them.

    Newest-row snapshots read the valid rows with exact copies kept, which
    cannot change a newest row or a latest time, so they skip the shuffle of
    the whole table that removing copies takes. Each table is planned on
    first use only.
    """

    def __init__(self, spark: SparkSession, root: str, as_of: str = AS_OF):
        self.t = Tables(spark, root)
        self.as_of = as_of
        self.coops = self.t.coops

    @cached_property
    def telemetry(self) -> DataFrame:
        return validate.valid_telemetry(self.t.telemetry, self.coops)

    @cached_property
    def acoustic(self) -> DataFrame:
        return validate.valid_acoustic(self.t.acoustic_stress, self.coops)

    @cached_property
    def vision(self) -> DataFrame:
        return validate.valid_vision(self.t.vision_inference, self.coops)

    @cached_property
    def telemetry_copies(self) -> DataFrame:
        return validate.valid_with_copies("telemetry", self.t.telemetry, self.coops)

    @cached_property
    def acoustic_copies(self) -> DataFrame:
        return validate.valid_with_copies("acoustic", self.t.acoustic_stress, self.coops)

    @cached_property
    def vision_copies(self) -> DataFrame:
        return validate.valid_with_copies("vision", self.t.vision_inference, self.coops)

    def latest(self) -> DataFrame:
        return snapshots.telemetry_latest(self.telemetry_copies, self.as_of)

    def live(self) -> DataFrame:
        return snapshots.stress_live(self.coops, self.acoustic_copies, self.vision_copies, self.as_of)

    def status(self) -> DataFrame:
        return snapshots.coop_status(self.coops, self.latest(), self.live())

    def matrix(self) -> DataFrame:
        return snapshots.coop_matrix(self.coops, self.latest(), self.acoustic_copies, self.vision_copies, self.as_of)


def telemetry_latest(spark: SparkSession, root: str) -> DataFrame:
    return Live(spark, root).latest()


def stress_live(spark: SparkSession, root: str) -> DataFrame:
    return Live(spark, root).live()


def coop_status(spark: SparkSession, root: str) -> DataFrame:
    return Live(spark, root).status()


def coop_matrix(spark: SparkSession, root: str) -> DataFrame:
    return Live(spark, root).matrix()


def status_bands(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.status_bands(Live(spark, root).status())


def activity_ratio(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.activity_ratio(Live(spark, root).vision)


def stress_class(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.stress_class(Live(spark, root).acoustic)


def huddle_class(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.huddle_class(Live(spark, root).vision)


def coop_registry(spark: SparkSession, root: str) -> DataFrame:
    return snapshots.coop_registry(Tables(spark, root).coops)


def silent_coops(spark: SparkSession, root: str) -> DataFrame:
    lv = Live(spark, root)
    return snapshots.silent_coops(lv.coops, lv.telemetry_copies, lv.as_of, "1 hour")


def camera_status(spark: SparkSession, root: str) -> DataFrame:
    """Cameras, known from the media catalog they record to, with their coop's live climate."""
    lv = Live(spark, root)
    cameras = snapshots.camera_registry(lv.t.media_catalog)
    return snapshots.camera_status(cameras, lv.latest(), lv.live())


def threshold_alerts(spark: SparkSession, root: str) -> DataFrame:
    lv = Live(spark, root)
    return alerts.threshold_alerts(lv.latest(), lv.coops).select(*alerts.ALERT_COLUMNS)


def open_alerts(spark: SparkSession, root: str) -> DataFrame:
    return alerts.open_alerts(Tables(spark, root).alerts, 10)


def coop_lookup(spark: SparkSession, root: str) -> DataFrame:
    t = Tables(spark, root)
    return alerts.coop_lookup(t.chat_requests, t.coops)


def coop_detail(spark: SparkSession, root: str) -> DataFrame:
    lv = Live(spark, root)
    resolved = alerts.coop_lookup(lv.t.chat_requests, lv.coops)
    return alerts.coop_detail(
        resolved,
        snapshots.registry_by_id(lv.coops),
        lv.latest(),
        lv.live(),
        alerts.open_alerts(lv.t.alerts, 10),
    )


def daily_digest(spark: SparkSession, root: str) -> DataFrame:
    """The morning report: per-coop status, 30-day production and revenue, open alerts."""
    lv = Live(spark, root)
    eggs = validate.valid_egg_yield(lv.t.egg_yield, lv.coops)
    totals = production.yield_totals(eggs, lv.as_of, 30)
    incidents = production.incident_count(lv.telemetry, lv.as_of, 30)
    money = production.financial_summary(totals, incidents)
    return alerts.daily_digest(lv.status(), money, alerts.unresolved(lv.t.alerts), lv.as_of)
