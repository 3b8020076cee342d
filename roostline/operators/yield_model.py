"""Expected daily eggs per coop, learned from its own history and the day's climate and stress.

A coop's level is its mean over the training days. A linear model over all
coops then says by what share a day should differ from that level, given how far
the day's means lie from the coop's usual ones.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FACTORS = ("avg_temp", "avg_humidity", "avg_nh3", "avg_stress", "avg_huddling")
LARGEST_SHIFT = 0.5  # no day is expected to differ from the coop's level by more than this share


def with_levels(days: DataFrame, train: DataFrame) -> DataFrame:
    """Add ``level``, the coop's usual eggs, and for each factor the day's distance from the coop's usual value.

    A coop without training days is expected to lay as the others do for its
    capacity or, if that is unknown, as many eggs as they do. A missing factor
    counts as usual.
    """
    usual = train.groupBy("coop_id").agg(F.avg("eggs").alias("own"), *[F.avg(f).alias(f"usual_{f}") for f in FACTORS])
    sized = F.col("capacity") > 0
    rate = F.sum(F.when(sized, F.col("eggs"))) / F.sum(F.when(sized, F.col("capacity")))
    everyone = train.agg(F.avg("eggs").alias("all_eggs"), rate.alias("all_rate"))  # one row
    level = F.coalesce("own", F.when(sized, F.col("all_rate") * F.col("capacity")), "all_eggs")
    distances = [F.coalesce(F.nanvl(F.col(f).cast("double"), F.lit(None)) - F.col(f"usual_{f}"), F.lit(0.0)).alias(f"from_{f}") for f in FACTORS]
    return days.join(usual, "coop_id", "left").join(F.broadcast(everyone)).select("date", "coop_id", "eggs", level.alias("level"), *distances)


def train_model(levelled: DataFrame) -> PipelineModel | None:
    """Fit the share by which a day differs from its coop's level; None if no coop has laid an egg."""
    shares = levelled.where("level > 0").withColumn("shift", F.col("eggs") / F.col("level") - 1)
    if shares.isEmpty():
        return None
    assembler = VectorAssembler(inputCols=[f"from_{f}" for f in FACTORS], outputCol="features")
    return Pipeline(stages=[assembler, LinearRegression(labelCol="shift", regParam=0.01)]).fit(shares)


def expected_yield(levelled: DataFrame, model: PipelineModel | None, drop_below: float = 0.9) -> DataFrame:
    """(date, coop_id, eggs, expected_eggs, yield_drop): a drop is a day below ``drop_below`` of what was expected.

    Without a model, each day is expected to reach its coop's level.
    """
    shift = F.greatest(F.lit(-LARGEST_SHIFT), F.least(F.lit(LARGEST_SHIFT), "prediction"))
    expected = F.greatest(F.lit(0.0), F.col("level") * (1 + shift))
    predicted = levelled.withColumn("prediction", F.lit(0.0)) if model is None else model.transform(levelled)
    found = predicted.select("date", "coop_id", "eggs", expected.alias("expected_eggs"))
    return found.withColumn("yield_drop", F.col("eggs") < drop_below * F.col("expected_eggs"))
