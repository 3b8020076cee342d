"""Table analytics over the reading store: gaps, heat and stress episodes, media triage, freshness."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostline.config import ClimateLimits, HuddleClasses, StressClasses
from roostline.functions.columns import MICROS_PER_SECOND, bucket_start, seconds_of
from roostline.functions.labels import is_hot
from roostline.functions.time import minus, ts_lit
from roostline.operators import sequences as seq


def reading_gaps(valid: DataFrame, max_gap: str = "6 hours") -> DataFrame:
    """Consecutive distinct reading times of a coop that are more than ``max_gap`` apart; copies of rows do no harm."""
    return seq.gaps(valid, "coop_id", max_gap).select(
        "coop_id",
        F.col("prev_time").alias("gap_start"),
        F.col("time").alias("gap_end"),
        (seq.micros_between("time", "prev_time") / MICROS_PER_SECOND).cast("bigint").alias("gap_seconds"),
    )


def heat_episodes(valid: DataFrame, max_gap: str = "30 minutes", limits: ClimateLimits = ClimateLimits()) -> DataFrame:
    """Maximal runs of over-limit readings per coop, with start, end, count and peaks.

    Readings are ordered by time then seq. A run breaks at a reading that is
    not over a limit, or where two neighbouring hot readings are more than
    ``max_gap`` apart. Readings with no temperature and no ammonia are skipped.
    """
    rows = valid.where(F.col("temperature").isNotNull() | F.col("nh3_level").isNotNull()).select(
        "coop_id", "time", "seq", "temperature", "nh3_level", is_hot("temperature", "nh3_level", limits).alias("hot")
    )
    measures = {
        "readings": (F.count("*"), F.sum("readings")),
        "max_temp": (F.max("temperature"), F.max("max_temp")),
        "max_nh3": (F.max("nh3_level"), F.max("max_nh3")),
    }
    return seq.runs(rows, "coop_id", "hot", max_gap, measures)


def stress_episodes(
    valid_acoustic: DataFrame, max_gap: str = "10 minutes", classes: StressClasses = StressClasses()
) -> DataFrame:
    """Maximal runs of HIGH acoustic stress scores per coop, to set flock distress beside climate events.

    A score is HIGH when its rounded stress level reaches the HIGH edge (the
    analyser's inclusive rule). Scores are ordered by time then seq; a run
    breaks at a score below HIGH or where two neighbouring HIGH scores are
    more than ``max_gap`` apart. Each episode gives its start and end, the
    number of scores, the peak and mean stress and the summed vocalizations.
    """
    rows = valid_acoustic.select(
        "coop_id", "time", "seq", "stress_level", "vocalization_count",
        (F.col("stress_level") >= F.lit(classes.high)).alias("high"),
    )
    measures = {
        "scores": (F.count("*"), F.sum("scores")),
        "peak_stress": (F.max("stress_level"), F.max("peak_stress")),
        "_stress": (F.sum("stress_level"), F.sum("_stress")),
        "total_vocalizations": (F.sum("vocalization_count"), F.sum("total_vocalizations")),
    }
    mean = (F.col("_stress").cast("double") / F.col("scores")).alias("mean_stress")
    return seq.runs(rows, "coop_id", "high", max_gap, measures).select(
        "coop_id", "start_time", "end_time", "scores", "peak_stress", mean, "total_vocalizations"
    )


def stress_climate_overlap(stress_eps: DataFrame, heat_eps: DataFrame, after: str = "1 hour") -> DataFrame:
    """Per coop with stress episodes: how many start during a heat episode or within ``after`` of its end.

    An interval join on (coop, hour bin): each heat episode is listed in every
    hour bin that its window [start, end + after] touches, so a stress episode
    meets only the heat episodes of its own coop and hour, never all pairs.
    """
    hour = "1 hour"
    window_end = F.timestamp_micros(F.unix_micros("end_time") + F.lit(seconds_of(after) * MICROS_PER_SECOND))
    heat = heat_eps.select("coop_id", F.col("start_time").alias("_hs"), window_end.alias("_he"))
    bins = F.sequence(bucket_start("_hs", hour), bucket_start("_he", hour), F.expr("INTERVAL 1 HOUR"))
    heat_bins = heat.select("coop_id", "_hs", "_he", F.explode(bins).alias("_bin"))
    starts = stress_eps.select("coop_id", "start_time").withColumn("_bin", bucket_start("start_time", hour))
    during = F.col("start_time").between(F.col("_hs"), F.col("_he"))
    # A stress episode meets each heat episode of its hour; coop and start time tell episodes apart.
    flagged = starts.join(heat_bins, ["coop_id", "_bin"], "left").groupBy("coop_id", "start_time").agg(F.count_if(during).alias("_hits"))
    return flagged.groupBy("coop_id").agg(
        F.count("*").alias("stress_episodes"), F.count_if(F.col("_hits") > 0).alias("during_heat")
    ).withColumn("share", F.col("during_heat").cast("double") / F.col("stress_episodes"))


def media_triage(
    media_catalog: DataFrame,
    valid_acoustic: DataFrame,
    valid_vision: DataFrame,
    chunk: str = "5 minutes",
    stress: StressClasses = StressClasses(),
    huddle: HuddleClasses = HuddleClasses(),
) -> DataFrame:
    """Mark each media chunk keep when its coop has a high-stress or clustered score inside it.

    An interval join: scores and chunks meet on (coop, time bin); a chunk that
    does not start on a bin boundary spans two bins, so it is listed in both.
    The exact condition timestamp <= t < timestamp + chunk then filters.
    """
    length = seconds_of(chunk) * MICROS_PER_SECOND
    events = (
        valid_acoustic.where(F.col("stress_level") >= stress.high).select("coop_id", "time")
        .unionByName(valid_vision.where(F.col("huddling_index") >= huddle.clustered).select("coop_id", "time"))
        .distinct()
        .withColumn("_bin", bucket_start("time", chunk))
    )
    chunks = media_catalog.select("id", "coop_id", "timestamp").dropDuplicates(["id"])
    first_bin = bucket_start("timestamp", chunk)
    spans = chunks.withColumn(
        "_bin",
        F.explode(F.array(first_bin, F.timestamp_micros(F.unix_micros(first_bin) + F.lit(length)))),
    )
    cond = (
        (spans["coop_id"] == events["coop_id"])
        & (spans["_bin"] == events["_bin"])
        & (events["time"] >= spans["timestamp"])
        & (F.unix_micros(events["time"]) < F.unix_micros(spans["timestamp"]) + F.lit(length))
    )
    kept = spans.join(events, cond, "left_semi").select("id").distinct().withColumn("keep", F.lit(True))
    return chunks.join(kept, "id", "left").select(
        "id", "coop_id", "timestamp", F.coalesce(F.col("keep"), F.lit(False)).alias("keep")
    )


def anomaly_review(
    telemetry: DataFrame,
    acoustic: DataFrame,
    vision: DataFrame,
    media_catalog: DataFrame,
    names: DataFrame,
    as_of: str | datetime,
    days: str = "7 days",
    chunk: str = "5 minutes",
    climate: ClimateLimits = ClimateLimits(),
    stress: StressClasses = StressClasses(),
    huddle: HuddleClasses = HuddleClasses(),
) -> DataFrame:
    """Per coop and kind of anomaly in the days up to ``as_of``: how many, when, how high, and on how many recordings.

    Takes valid rows without copies; ``names`` has (coop_id, coop_name). A
    recording shows an anomaly that falls into its ``chunk``. Anomalies meet
    recordings on coop and time bin, and each recording counts once.
    """

    def week(rows: DataFrame, *measures: tuple[str, str, Column]) -> DataFrame:
        recent = rows.where(F.col("time").between(ts_lit(minus(as_of, days)), ts_lit(as_of)))
        kinds = [F.struct(F.lit(kind).alias("kind"), F.col(c).cast("decimal(5,2)").alias("value"), odd.alias("odd")) for kind, c, odd in measures]
        return recent.select("coop_id", "time", F.explode(F.array(*kinds)).alias("_m")).select("coop_id", "time", "_m.*").where(F.col("value").isNotNull())

    values = (
        week(telemetry, ("heat", "temperature", F.col("temperature") > climate.heat_celsius), ("ammonia", "nh3_level", F.col("nh3_level") > climate.ammonia_ppm))
        .unionByName(week(acoustic, ("stress", "stress_level", F.col("stress_level") >= stress.high)))
        .unionByName(week(vision, ("huddling", "huddling_index", F.col("huddling_index") >= huddle.clustered)))
    )
    odd_time = F.when(F.col("odd"), F.col("time"))
    summary = values.groupBy("coop_id", "kind").agg(
        F.count("*").alias("readings"), F.count(odd_time).alias("anomalies"),
        F.min(odd_time).alias("first_time"), F.max(odd_time).alias("last_time"), F.max("value").alias("peak"),
    ).where(F.col("anomalies") > 0)

    length = seconds_of(chunk) * MICROS_PER_SECOND
    first_bin = bucket_start("timestamp", chunk)
    bins = F.array(first_bin, F.timestamp_micros(F.unix_micros(first_bin) + length))
    chunks = media_catalog.select("id", "coop_id", "timestamp").dropDuplicates(["id"]).withColumn("_bin", F.explode(bins))
    times = values.where("odd").select("coop_id", "kind", "time").distinct().withColumn("_bin", bucket_start("time", chunk))
    into = F.unix_micros("time") - F.unix_micros("timestamp")
    shown = times.join(chunks, ["coop_id", "_bin"]).where((into >= 0) & (into < length))
    recordings = shown.select("coop_id", "kind", "id").distinct().groupBy("coop_id", "kind").agg(F.count("*").alias("recordings"))
    return summary.join(recordings, ["coop_id", "kind"], "left").join(names, "coop_id", "left").select(
        "coop_id", "kind", "coop_name", "readings", "anomalies", "first_time", "last_time", "peak", F.coalesce("recordings", F.lit(0)).alias("recordings")
    )


def ingest_freshness(facts: dict[str, DataFrame], ts: str = "time") -> DataFrame:
    """Per fact table and coop: row count (repeats included) and newest time."""
    parts = [
        df.groupBy("coop_id")
        .agg(F.count(F.lit(1)).alias("rows"), F.max(ts).alias("newest"))
        .select(F.lit(name).alias("table_name"), "coop_id", "rows", "newest")
        for name, df in facts.items()
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
