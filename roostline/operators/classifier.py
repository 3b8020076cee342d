"""A learned stress classifier over spectral audio features.

The rule-based scorer labels each frame from its band energies. This job
trains a Spark ML decision tree on features that do not include the rule's own
ratio (log band energies, peak frequency, strong-bin count), on a fixed hash
split of frames, and reports each frame's rule label and predicted label. The
held-out share measures how well the spectrum predicts the class.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostline.config import Bands
from roostline.functions.labels import stress_class
from roostline.operators.acoustics import spectral_features, stress_score
from roostline.sources.store import written

FEATURE_COLUMNS = ["log_purr", "log_cluck", "log_alarm", "peak_frequency", "vocalization_count"]


def frame_features(frames: DataFrame, bands: Bands = Bands()) -> DataFrame:
    """Per frame: model features and the rule's stress class as the label."""
    f = spectral_features(frames, bands)
    return f.select(
        "frame_id",
        *[F.log10(F.col(f"_f.{b}") + F.lit(1.0)).alias(f"log_{b}") for b in ("purr", "cluck", "alarm")],
        F.coalesce(F.col("_f.peak_frequency"), F.lit(0.0)).alias("peak_frequency"),
        F.col("_f.vocalization_count").cast("double").alias("vocalization_count"),
        stress_class(stress_score(F.col("_f.purr"), F.col("_f.cluck"), F.col("_f.alarm"), bands)).alias("stress_class"),
    )


def split_of(frame_id: str = "frame_id", test_share: int = 5) -> F.Column:
    """'test' for one frame in ``test_share`` (by a hash of its id), else 'train'."""
    return F.when(F.pmod(F.xxhash64(frame_id), F.lit(test_share)) == 0, "test").otherwise("train")


def acoustic_classifier(frames: DataFrame, max_depth: int = 5, seed: int = 42) -> DataFrame:
    """Train on the train split and predict every frame: frame_id, split, stress_class, predicted_class."""
    data = written(frame_features(frames).withColumn("split", split_of()), "audio_features")  # each pass of the fit reads them
    indexer = StringIndexer(inputCol="stress_class", outputCol="label", handleInvalid="keep")
    assembler = VectorAssembler(inputCols=FEATURE_COLUMNS, outputCol="features")
    tree = DecisionTreeClassifier(maxDepth=max_depth, seed=seed)
    model = Pipeline(stages=[indexer, assembler, tree]).fit(data.where(F.col("split") == "train"))
    labels = model.stages[0].labels
    back = IndexToString(inputCol="prediction", outputCol="predicted_class", labels=labels + ["unknown"])
    scored = back.transform(model.transform(data))
    return scored.select("frame_id", "split", "stress_class", "predicted_class")


def held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """One row: the share of test frames whose predicted class equals the rule's class."""
    test = predictions.where(F.col("split") == "test")
    return test.agg(
        F.count(F.lit(1)).alias("test_frames"),
        F.avg((F.col("stress_class") == F.col("predicted_class")).cast("double")).alias("accuracy"),
    )
