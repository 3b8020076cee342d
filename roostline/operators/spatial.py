"""Vision scoring from bird positions: sample, nearest neighbours, huddling and activity.

The huddling index is Clark and Evans' nearest-neighbour ratio (1954): the mean
distance to the nearest other bird against the distance expected for the same
density spread at random, 0.5 * sqrt(area / m). It is computed on a sample of
at most 200 birds per frame, taken in a fixed hash order so that results
repeat. The sample bounds the quadratic nearest-neighbour work per frame.

Activity uses all birds of a frame: a bird is active when it is farther from
the flock's centroid than a share of the median distance.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roostline.config import HuddleClasses, VisionParams
from roostline.functions.labels import huddle_class
from roostline.operators.median import group_median
from roostline.sources.store import written

DETECTION_COLUMNS = ["frame_id", "time", "coop_id", "det_id", "x", "y"]


def sample_order(det_id: str = "det_id", params: VisionParams = VisionParams()):
    """Knuth multiplicative hash of the id: ((id mod 2^31) * 2654435761) mod 2^32."""
    low = F.pmod(F.col(det_id), F.lit(2**31).cast("long"))
    return F.pmod(low * F.lit(params.hash_multiplier).cast("long"), F.lit(2**32).cast("long"))


def distinct_detections(detections: DataFrame) -> DataFrame:
    return detections.select(*DETECTION_COLUMNS).distinct()


def frame_sample(detections: DataFrame, params: VisionParams = VisionParams()) -> DataFrame:
    """At most ``sample_size`` distinct detections per frame, first in hash order then id.

    The rank filter is a literal, so Spark keeps only the first ``k`` rows of
    each frame on the map side before the shuffle.
    """
    w = Window.partitionBy("frame_id").orderBy(sample_order("det_id", params), F.col("det_id"))
    return (
        distinct_detections(detections)
        .withColumn("_rank", F.row_number().over(w))
        .where(F.col("_rank") <= params.sample_size)
        .drop("_rank")
    )


@F.pandas_udf(T.ArrayType(T.DoubleType()))
def _nearest_distances(ids: pd.Series, xs: pd.Series, ys: pd.Series) -> pd.Series:
    """For each frame, each point's distance to the nearest point with another id.

    A frame holds at most the sample size of points, so the full distance
    matrix of one frame is small (200 x 200).
    """
    out = []
    for i, x, y in zip(ids, xs, ys):
        i = np.asarray(i)
        x = np.asarray(x, dtype=np.float64)
        y = np.asarray(y, dtype=np.float64)
        dx = x[:, None] - x[None, :]
        dy = y[:, None] - y[None, :]
        d = np.sqrt(dx * dx + dy * dy)
        d[i[:, None] == i[None, :]] = np.inf
        best = d.min(axis=1) if len(i) else np.zeros(0)
        out.append(np.where(np.isinf(best), np.nan, best))
    return pd.Series(out)


def _with_nearest(frames: DataFrame) -> DataFrame:
    nn = _nearest_distances(F.col("_pts.det_id"), F.col("_pts.x"), F.col("_pts.y"))
    return frames.withColumn("_nn", nn)


def sampled_frames(sample: DataFrame) -> DataFrame:
    """One row per frame with its sampled points as an array (at most the sample size)."""
    return sample.groupBy("frame_id").agg(
        F.collect_list(F.struct("det_id", "x", "y")).alias("_pts"), F.count(F.lit(1)).alias("m")
    )


def nearest_neighbour(sample: DataFrame) -> DataFrame:
    """Distance from each sampled detection to the nearest other one of its frame; NULL if alone."""
    frames = _with_nearest(sampled_frames(sample))
    pairs = F.arrays_zip(F.col("_pts.det_id").alias("det_id"), F.col("_nn").alias("nn_distance"))
    return frames.select("frame_id", F.explode(pairs).alias("_p")).select(
        "frame_id", F.col("_p.det_id").alias("det_id"), F.nanvl(F.col("_p.nn_distance"), F.lit(None)).alias("nn_distance")
    )


def huddling_index(sample: DataFrame, params: VisionParams = VisionParams()) -> DataFrame:
    """Per frame: 1 - mean nearest distance / (0.5 * sqrt(area / m)), clamped to [0, 1].

    Rounded half to even to two decimals; 0 for a frame with fewer than two birds.
    """
    frames = _with_nearest(sampled_frames(sample))
    mean_nn = F.aggregate(F.col("_nn"), F.lit(0.0), lambda acc, d: acc + d) / F.col("m")
    expected = F.lit(0.5) * F.sqrt(F.lit(params.plane_width * params.plane_height) / F.col("m"))
    raw = F.lit(1.0) - mean_nn / expected
    clamped = F.when(raw < 0, 0.0).when(raw > 1, 1.0).otherwise(raw)
    index = F.when(F.col("m") < 2, F.lit(0.0)).otherwise(F.bround(clamped, 2))
    return frames.select("frame_id", index.alias("huddling_index"))


def active_birds(detections: DataFrame, params: VisionParams = VisionParams()) -> DataFrame:
    """Per frame: bird count and birds strictly farther than share * median from the centroid.

    Uses every distinct detection of the frame. Centroid and median are
    aggregates, joined back to the points, so no frame is gathered into an
    array; a frame with fewer than two birds counts all of them as active.
    """
    dets = distinct_detections(detections).select("frame_id", "x", "y")
    centre = dets.groupBy("frame_id").agg(
        F.avg("x").alias("_cx"), F.avg("y").alias("_cy"), F.count(F.lit(1)).alias("_n")
    )
    dist = dets.join(centre, "frame_id").select(
        "frame_id",
        "_n",
        F.sqrt((F.col("x") - F.col("_cx")) ** 2 + (F.col("y") - F.col("_cy")) ** 2).alias("_d"),
    )
    dist = written(dist, "bird_distances")  # the median reads them several times
    median = group_median(dist, "frame_id", "_d").withColumnRenamed("median", "_median")
    counted = (
        dist.join(median, "frame_id")
        .groupBy("frame_id")
        .agg(
            F.first("_n").alias("_n"),
            F.count_if(F.col("_d") > F.lit(params.active_share) * F.col("_median")).alias("_active"),
        )
    )
    n = F.col("_n")
    return counted.select(
        "frame_id",
        n.cast("int").alias("bird_count"),
        F.when(n < 2, n).otherwise(F.col("_active")).cast("int").alias("active_birds"),
    )


def vision_scoring(
    detections: DataFrame, params: VisionParams = VisionParams(), classes: HuddleClasses = HuddleClasses()
) -> DataFrame:
    """Score every frame present in the detections: huddling index, counts and class."""
    keys = detections.groupBy("frame_id").agg(F.min("time").alias("time"), F.min("coop_id").alias("coop_id"))
    hud = huddling_index(frame_sample(detections, params), params)
    act = active_birds(detections, params)
    return (
        keys.join(hud, "frame_id")
        .join(act, "frame_id")
        .select(
            "frame_id",
            "time",
            "coop_id",
            "huddling_index",
            "bird_count",
            "active_birds",
            huddle_class("huddling_index", classes).alias("huddle_class"),
        )
    )
