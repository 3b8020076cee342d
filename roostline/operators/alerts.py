"""Alerts, chat lookups and the morning report.

Alert ids derive from coop, reading time and alert type, so replaying the
same readings yields the same ids and an alert log can be appended to
idempotently.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostline import schemas
from roostline.config import ClimateLimits
from roostline.functions.labels import alert_id

ALERT_COLUMNS = ["id", "timestamp", "coop_id", "coop_name", "type", "severity", "value", "mitigated", "resolved"]


def coop_names(coops: DataFrame) -> DataFrame:
    """(coop_id, coop_name), one row per registered id."""
    return (
        coops.where(F.col("id").isNotNull())
        .groupBy(F.col("id").alias("coop_id"))
        .agg(F.min("name").alias("coop_name"))
    )


def raise_alerts(readings: DataFrame, limits: ClimateLimits = ClimateLimits()) -> DataFrame:
    """Up to two alerts per reading: heat stress (critical) and ammonia (warning).

    A value exactly at its limit, or NULL, raises nothing. The heat message
    carries the temperature, the ammonia message the ppm.
    """
    heat_msg = F.format_string(
        "Temperature %s C in %s; ventilation and misting engaged",
        F.col("temperature").cast("string"),
        F.coalesce(F.col("coop_name"), F.concat(F.lit("Coop "), F.col("coop_id").cast("string"))),
    )
    nh3_msg = F.format_string(
        "Ammonia %s ppm in %s; extraction fans engaged",
        F.col("nh3_level").cast("string"),
        F.coalesce(F.col("coop_name"), F.concat(F.lit("Coop "), F.col("coop_id").cast("string"))),
    )

    def alert(cond: Column, kind: str, severity: str, tab: str, value: Column, msg: Column) -> Column:
        return F.when(
            F.coalesce(cond, F.lit(False)),
            F.struct(
                F.lit(kind).alias("type"),
                F.lit(severity).alias("severity"),
                F.lit(tab).alias("target_tab"),
                value.cast(schemas.NH3).alias("value"),
                msg.alias("message"),
            ),
        )

    fired = F.array_compact(
        F.array(
            alert(F.col("temperature") > limits.heat_celsius, "heat_stress", "critical", "climate",
                  F.col("temperature"), heat_msg),
            alert(F.col("nh3_level") > limits.ammonia_ppm, "ammonia", "warning", "climate",
                  F.col("nh3_level"), nh3_msg),
        )
    )
    exploded = readings.select("coop_id", "coop_name", F.col("time").alias("timestamp"), F.explode(fired).alias("_a"))
    return exploded.select(
        alert_id("coop_id", "timestamp", F.col("_a.type")).alias("id"),
        "timestamp",
        "coop_id",
        "coop_name",
        "_a.type",
        "_a.severity",
        "_a.value",
        F.lit(True).alias("mitigated"),
        F.lit(False).alias("resolved"),
        "_a.target_tab",
        "_a.message",
    )


def threshold_alerts(latest: DataFrame, coops: DataFrame, limits: ClimateLimits = ClimateLimits()) -> DataFrame:
    """Alerts raised by each coop's newest climate reading; the name is NULL if unregistered."""
    named = latest.join(coop_names(coops), "coop_id", "left")
    return raise_alerts(named, limits)


def unresolved(alerts: DataFrame) -> DataFrame:
    """Alerts that are marked as not resolved; NULL is not such a mark."""
    return alerts.where(F.col("resolved") == F.lit(False))


def open_alerts(alerts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` newest unresolved alerts (NULL is not unresolved); ties go to the higher id."""
    return unresolved(alerts).orderBy(F.desc("timestamp"), F.desc("id")).limit(k)


def normalise_term(term: str | Column) -> Column:
    """Search term as the chat bot reads it: surrounding white space removed, lower case."""
    c = F.col(term) if isinstance(term, str) else term
    space = r"[\s\u00a0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000\ufeff]"
    return F.lower(F.regexp_replace(c, f"^{space}+|{space}+$", ""))


def matching_names(coops: DataFrame, terms: DataFrame) -> DataFrame:
    """(key, coop_id): for each of the distinct ``terms`` (key), the lowest id whose name contains it or whose id it is.

    Names are cut into substrings of just the lengths that occur among the
    terms, which makes "name contains the term" an equi-join, and substrings
    that nobody asked for end in that join, before anything is grouped.
    """
    lengths = terms.agg(F.collect_set(F.length("key"))).scalar()  # no more values than the longest term has characters
    name = F.lower(F.col("name"))
    sized = (
        coops.where(F.col("id").isNotNull() & F.col("name").isNotNull())
        .select("id", name.alias("_n"), F.length(name).alias("_len"), F.explode(lengths).alias("_size"))
        .where(F.col("_size") <= F.col("_len"))
        .withColumn("_start", F.explode(F.sequence(F.lit(1), F.col("_len") - F.col("_size") + 1)))
    )
    parts = sized.select(F.substring(F.col("_n"), F.col("_start"), F.col("_size")).alias("key"), "id")
    ids = coops.where(F.col("id").isNotNull()).select(F.col("id").cast("string").alias("key"), "id")
    return parts.unionByName(ids).join(terms, "key", "left_semi").groupBy("key").agg(F.min("id").alias("coop_id"))


def coop_lookup(requests: DataFrame, coops: DataFrame) -> DataFrame:
    """Resolve each search term to the lowest-id coop whose name contains it or whose id it is.

    No Unicode normalisation is applied; an empty or NULL term matches nothing.
    """
    keyed = requests.select("request_id", "term", normalise_term("term").alias("key"))
    keyed = keyed.withColumn("key", F.when(F.length("key") > 0, F.col("key")))
    found = matching_names(coops, keyed.where(F.col("key").isNotNull()).select("key").distinct())
    return keyed.join(found, "key", "left").select("request_id", "term", "coop_id")


def coop_detail(
    resolved: DataFrame,
    registry: DataFrame,
    latest: DataFrame,
    live: DataFrame,
    top_alerts: DataFrame,
) -> DataFrame:
    """A chat lookup answer: coop facts, newest climate, stress, activity and newest open alert.

    Only the alerts in ``top_alerts`` (the newest open ones) are consulted.
    """
    reg = registry.select(F.col("id").alias("coop_id"), "name", "type", "capacity")
    t = latest.select("coop_id", "temperature", "humidity", "nh3_level")
    s = live.select("coop_id", "acoustic_stress", "huddling_index", "bird_count", "active_birds").dropDuplicates(
        ["coop_id"]
    )
    a = top_alerts.groupBy("coop_id").agg(
        F.max_by(F.struct(F.col("id").alias("alert_id"), F.col("message").alias("alert_message")),
                 F.struct("timestamp", "id")).alias("_a")
    ).select("coop_id", "_a.alert_id", "_a.alert_message")
    return (
        resolved.where(F.col("coop_id").isNotNull())
        .select("request_id", "coop_id")
        .join(reg, "coop_id", "left")
        .join(t, "coop_id", "left")
        .join(s, "coop_id", "left")
        .join(a, "coop_id", "left")
        .select(
            "request_id", "coop_id", "name", "type", "capacity", "temperature", "humidity", "nh3_level",
            "acoustic_stress", "huddling_index", "bird_count", "active_birds", "alert_id", "alert_message",
        )
    )


def daily_digest(
    status: DataFrame,
    financials: DataFrame,
    open_alerts: DataFrame,
    report_date: str | datetime,
) -> DataFrame:
    """The morning report as rows of (section, position, coop_id, title, detail, amount).

    Sections: 'header' (the date), 'coop' (one line per coop with a climate
    reading), 'production' (30-day eggs, revenue and target progress) and
    'alerts' (how many alerts are open, then each of them with its whole
    message). ``position`` orders the lines of a section; alerts come newest first.
    """
    date_text = F.date_format(F.lit(report_date).cast("timestamp"), "EEEE, d MMMM yyyy")
    header = financials.select(
        F.lit("header").alias("section"), F.lit(0).cast("bigint").alias("position"),
        F.lit(None).cast("bigint").alias("coop_id"), F.lit("Daily farm report").alias("title"),
        date_text.alias("detail"), F.lit(None).cast("double").alias("amount"),
    )
    name = F.coalesce(F.col("name"), F.concat(F.lit("Coop "), F.col("coop_id").cast("string")))
    coop_lines = status.select(
        F.lit("coop").alias("section"), F.col("coop_id").alias("position"), "coop_id", name.alias("title"),
        F.format_string(
            "%s C, %s%% humidity, %s ppm NH3, stress %s",
            *[F.coalesce(F.col(value).cast("string"), F.lit("n/a")) for value in ("temperature", "humidity", "nh3_level")],
            F.coalesce(F.col("acoustic_stress"), F.lit(0).cast(schemas.STRESS)).cast("string"),
        ).alias("detail"),
        F.col("temperature").cast("double").alias("amount"),
    )
    production = financials.select(
        F.lit("production").alias("section"), F.lit(1).cast("bigint").alias("position"),
        F.lit(None).cast("bigint").alias("coop_id"), F.lit("30-day production").alias("title"),
        F.format_string(
            "%s eggs, R%s revenue, %s%% of target",
            F.format_number("eggs_produced", 0), F.format_number("revenue", 2),
            F.format_number("percent_of_target", 1),
        ).alias("detail"),
        F.col("revenue").cast("double").alias("amount"),
    )
    count = open_alerts.agg(F.count(F.lit(1)).alias("n")).select(
        F.lit("alerts").alias("section"), F.lit(0).cast("bigint").alias("position"),
        F.lit(None).cast("bigint").alias("coop_id"), F.lit("Open alerts").alias("title"),
        F.col("n").cast("string").alias("detail"), F.col("n").cast("double").alias("amount"),
    )
    end_of_time = F.unix_micros(F.lit("9999-12-31").cast("timestamp"))
    alert_lines = open_alerts.select(
        F.lit("alerts").alias("section"), (end_of_time - F.unix_micros("timestamp")).alias("position"), "coop_id",
        F.col("type").alias("title"), F.col("message").alias("detail"), F.lit(None).cast("double").alias("amount"),
    )
    return header.unionByName(coop_lines).unionByName(production).unionByName(count).unionByName(alert_lines)
