"""WAV recordings to timed audio frames.

Recordings are read with Spark's ``binaryFile`` source, one file per row, and
cut into frames by an Arrow-batched ``mapInPandas`` using the standard
``wave`` module. A recording's coop and start time come from the media
catalog (its ``audio_path``), so the file itself needs no naming convention.
PCM16 samples are scaled by 1/32768 to [-1, 1). What gives no frame is returned
too, without samples but with the reason: recordings that are not mono PCM16 or
cannot be read, those that the catalog does not know, and tails shorter than one
frame.
"""

from __future__ import annotations

import io
import wave
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roostline.functions.columns import MICROS_PER_SECOND

FRAMES = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("frame_index", T.IntegerType()),
        T.StructField("sample_rate", T.IntegerType()),
        T.StructField("samples", T.ArrayType(T.FloatType())),
        T.StructField("reason", T.StringType()),
    ]
)


def read_recordings(spark: SparkSession, folder: str, pattern: str = "*.wav") -> DataFrame:
    """The WAV files under ``folder`` as (path, content)."""
    return (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", "true")
        .load(folder)
        .select("path", "content")
    )


def _frames(path: str, content: bytes, seconds: float) -> Iterator[tuple]:
    """The frames of one recording, then what is left of it."""
    try:
        with wave.open(io.BytesIO(content)) as w:
            rate = w.getframerate()
            if w.getnchannels() != 1 or w.getsampwidth() != 2:
                yield path, 0, rate, None, "not_mono_pcm16"
                return
            pcm = np.frombuffer(w.readframes(w.getnframes()), dtype="<i2")
    except (wave.Error, EOFError):
        yield path, 0, None, None, "unreadable"
        return
    size = max(1, round(seconds * rate))
    whole = len(pcm) // size
    for i in range(whole):
        yield path, i, rate, pcm[i * size : (i + 1) * size].astype(np.float32) / np.float32(32768.0), None
    if len(pcm) % size or not whole:
        yield path, whole, rate, None, "short_tail"


def _cut(seconds: float):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, content in zip(batch["path"], batch["content"]):
                found = pd.DataFrame(_frames(path, bytes(content), seconds), columns=FRAMES.fieldNames())
                yield found.astype({"sample_rate": "Int32"})

    return cut


def audio_frames(recordings: DataFrame, catalog: DataFrame, seconds: float = 2.0) -> DataFrame:
    """Cut recordings into frames of ``seconds``, timed from the catalog's chunk start.

    ``catalog`` maps ``audio_path`` to ``coop_id`` and the chunk's ``timestamp``.
    Returns frame_id, time, coop_id, sample_rate, samples and reason, where
    frame_id is a 64-bit hash of the path and the frame's position. ``reason`` is
    NULL for a frame; other rows say what could not be used, and have no samples.
    """
    frames = recordings.mapInPandas(_cut(seconds), FRAMES)
    starts = catalog.select(F.col("audio_path").alias("path"), "coop_id", F.col("timestamp").alias("_start")).dropDuplicates(["path"])
    offset = (F.col("frame_index").cast("long") * F.lit(int(seconds * MICROS_PER_SECOND)))
    unknown = F.col("_start").isNull()
    return frames.join(starts, "path", "left").select(
        F.xxhash64("path", "frame_index").alias("frame_id"),
        F.timestamp_micros(F.unix_micros("_start") + offset).alias("time"),
        "coop_id",
        "sample_rate",
        F.when(~unknown, F.col("samples")).alias("samples"),
        F.coalesce("reason", F.when(unknown, F.lit("not_in_catalog"))).alias("reason"),
    )
