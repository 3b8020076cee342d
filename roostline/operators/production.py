"""Egg production: history, forecast, totals, incidents, money and lay rate.

The money figures follow the farm's dashboard: revenue is eggs times the egg
price, with no deduction for cracked or dirty eggs, and every over-limit
*reading* counts as one incident (readings, not episodes). At one reading per
ten seconds, one hot hour is 360 incidents; that is the dashboard's rule and it
is kept so the numbers agree with what farmers already see.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roostline import schemas
from roostline.config import ClimateLimits, Prices
from roostline.functions.columns import ratio, round_half_up, utc_date
from roostline.functions.labels import is_hot
from roostline.functions.time import minus, ts_lit


def trailing(df: DataFrame, as_of: str | datetime, days: int = 30, ts: str = "time") -> DataFrame:
    """Rows with as_of - days <= time <= as_of, on the raw time."""
    lower = minus(as_of, f"{days} days")
    return df.where((F.col(ts) >= F.lit(lower)) & (F.col(ts) <= ts_lit(as_of)))


def yield_history(valid_yield: DataFrame, as_of: str | datetime, days: int = 30) -> DataFrame:
    """Valid collection entries of the trailing period, oldest first."""
    return (
        trailing(valid_yield, as_of, days)
        .select("time", "coop_id", "quantity", "cracked", "dirty")
        .orderBy("time", "coop_id")
    )


def yield_forecast(valid_yield: DataFrame, as_of: str | datetime, n: int = 3) -> DataFrame:
    """Next collection per coop: rounded mean quantity of its ``n`` newest entries.

    Entries are records, not days, with no age limit. The rank filter is a
    literal, so Spark limits each coop to ``n`` rows on the map side before the
    shuffle and a large coop never reaches one task whole.
    """
    w = Window.partitionBy("coop_id").orderBy(F.desc("time"), F.desc("quantity"))
    recent = (
        valid_yield.where(F.col("time") <= ts_lit(as_of))
        .select("coop_id", "time", "quantity", F.row_number().over(w).alias("_rank"))
        .where(F.col("_rank") <= n)
    )
    return recent.groupBy("coop_id").agg(
        round_half_up(F.avg(F.col("quantity").cast("double"))).cast("bigint").alias("forecasted_yield")
    )


def yield_totals(valid_yield: DataFrame, as_of: str | datetime, days: int = 30) -> DataFrame:
    """One row of total eggs, cracked and dirty over the period; zeros when empty."""
    rows = trailing(valid_yield, as_of, days)
    return rows.agg(
        *[
            F.coalesce(F.sum(c).cast("bigint"), F.lit(0).cast("bigint")).alias(f"total_{name}")
            for c, name in [("quantity", "eggs"), ("cracked", "cracked"), ("dirty", "dirty")]
        ]
    )


def incident_count(
    valid: DataFrame, as_of: str | datetime, days: int = 30, limits: ClimateLimits = ClimateLimits()
) -> DataFrame:
    """One row: the number of over-limit readings in the period (each reading once)."""
    rows = trailing(valid, as_of, days)
    return rows.agg(F.count_if(is_hot("temperature", "nh3_level", limits)).cast("bigint").alias("incidents"))


def financial_summary(totals: DataFrame, incidents: DataFrame, prices: Prices = Prices()) -> DataFrame:
    """Revenue, protected revenue and progress to target and capital, as one row.

    The two one-row inputs are stacked and summed rather than joined.
    """
    stacked = totals.select(
        "total_eggs", "total_cracked", "total_dirty", F.lit(None).cast("bigint").alias("incidents")
    ).unionByName(
        incidents.select(
            F.lit(None).cast("bigint").alias("total_eggs"),
            F.lit(None).cast("bigint").alias("total_cracked"),
            F.lit(None).cast("bigint").alias("total_dirty"),
            "incidents",
        )
    )
    one = stacked.agg(
        *[F.coalesce(F.sum(c), F.lit(0)).cast("bigint").alias(c) for c in ["total_eggs", "total_cracked", "total_dirty", "incidents"]]
    )
    price = F.lit(prices.egg_price).cast("decimal(10,2)")
    revenue = (F.col("total_eggs").cast("decimal(20,0)") * price).cast(schemas.MONEY)
    protected = (
        F.col("incidents").cast("decimal(20,0)") * F.lit(prices.eggs_per_incident).cast("decimal(10,0)") * price
    ).cast(schemas.MONEY)
    return one.select(
        F.col("total_eggs").alias("eggs_produced"),
        F.col("total_cracked").alias("cracked"),
        F.col("total_dirty").alias("dirty"),
        revenue.alias("revenue"),
        F.col("incidents").alias("mitigation_events"),
        protected.alias("revenue_protected"),
        (revenue.cast("double") / float(prices.monthly_target) * 100.0).alias("percent_of_target"),
        (revenue.cast("double") / float(prices.capital_cost) * 100.0).alias("capital_progress_percent"),
        F.lit(prices.standard_months).cast("double").alias("standard_months"),
        F.lit(prices.heat_stress_days).cast("int").alias("heat_stress_days"),
    )


def egg_quality_rates(totals: DataFrame) -> DataFrame:
    """Cracked and dirty eggs as percentages of all eggs, two decimals; NULL with no eggs."""
    return totals.select(
        round_half_up(ratio("total_cracked", "total_eggs") * 100.0, 2).alias("cracked_pct"),
        round_half_up(ratio("total_dirty", "total_eggs") * 100.0, 2).alias("dirty_pct"),
    )


def daily_eggs(valid_yield: DataFrame) -> DataFrame:
    """Eggs per UTC date and coop."""
    return valid_yield.groupBy(utc_date("time").alias("date"), "coop_id").agg(
        F.sum("quantity").cast("bigint").alias("eggs")
    )


def lay_rate(valid_yield: DataFrame, registry: DataFrame, target: float = 0.87, tray: int = 30) -> DataFrame:
    """Daily eggs against capacity and the lay-rate target, with trays and loose eggs."""
    cap = registry.select(F.col("id").alias("coop_id"), "capacity")
    eggs = F.col("eggs")
    capacity = F.col("capacity")
    rate = F.when(capacity > 0, eggs.cast("double") / capacity.cast("double"))
    loose = F.pmod(eggs, F.lit(tray).cast("bigint"))
    return (
        daily_eggs(valid_yield)
        .join(cap, "coop_id", "left")
        .select(
            "date",
            "coop_id",
            "eggs",
            "capacity",
            rate.alias("lay_rate"),
            (rate < target).alias("below_target"),
            ((eggs - loose) / tray).cast("bigint").alias("trays"),
            loose.cast("bigint").alias("loose_eggs"),
        )
    )


def yield_correlation(daily_yield: DataFrame, factors: DataFrame) -> DataFrame:
    """Per coop and factor: days, Pearson correlation and least-squares slope of yield on the factor.

    ``daily_yield`` has (date, coop_id, eggs); ``factors`` has (date, coop_id,
    factor, value). Correlation is NULL with fewer than two days or a constant
    side; the slope is NULL with fewer than two days or a constant factor.
    """
    pairs = (
        factors.join(daily_yield, ["date", "coop_id"], "inner")
        .where(F.col("value").isNotNull() & F.col("eggs").isNotNull())
        .select("coop_id", "factor", F.col("value").alias("x"), F.col("eggs").cast("double").alias("y"))
    )
    agg = pairs.groupBy("coop_id", "factor").agg(
        F.count(F.lit(1)).alias("n_days"),
        F.covar_samp("x", "y").alias("_cov"),
        F.var_samp("x").alias("_vx"),
        F.var_samp("y").alias("_vy"),
    )
    enough = F.col("n_days") >= 2
    vx, vy = F.col("_vx"), F.col("_vy")
    corr = F.when(enough & (vx > 0) & (vy > 0), F.col("_cov") / F.sqrt(vx * vy))
    slope = F.when(enough & (vx > 0), F.col("_cov") / vx)
    return agg.select("coop_id", "factor", "n_days", corr.alias("correlation"), slope.alias("slope"))


def daily_factors(telemetry_daily: DataFrame, acoustic_daily: DataFrame, vision_daily: DataFrame) -> DataFrame:
    """Daily climate and stress means per coop in long form: (date, coop_id, factor, value)."""

    def longform(df: DataFrame, cols: list[str]) -> DataFrame:
        return df.select(utc_date("bucket").alias("date"), "coop_id", *cols).unpivot(
            ["date", "coop_id"], cols, "factor", "value"
        )

    return (
        longform(telemetry_daily, ["avg_temp", "avg_humidity", "avg_nh3"])
        .unionByName(longform(acoustic_daily, ["avg_stress"]))
        .unionByName(longform(vision_daily, ["avg_huddling"]))
    )
