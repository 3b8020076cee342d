"""Declared schemas of the stored tables.

Tables are read with these schemas rather than inferred ones, so a file with a
drifting type fails loudly at the scan instead of deep inside a job.
"""

from __future__ import annotations

from pyspark.sql import types as T

TEMPERATURE = T.DecimalType(4, 2)
HUMIDITY = T.DecimalType(5, 2)
NH3 = T.DecimalType(5, 2)
STRESS = T.DecimalType(3, 2)
PEAK = T.DecimalType(6, 2)
HUDDLING = T.DecimalType(3, 2)
MONEY = T.DecimalType(18, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


COOPS = _struct(
    ("id", T.LongType()),
    ("name", T.StringType()),
    ("type", T.StringType()),
    ("capacity", T.IntegerType()),
    ("created_at", T.TimestampType()),
)

SENSOR_MAP = _struct(
    ("slave_addr", T.LongType()),
    ("coop_id", T.LongType()),
    ("kind", T.StringType()),
)

REGISTER_LOG = _struct(
    ("time", T.TimestampType()),
    ("slave_addr", T.LongType()),
    ("function_code", T.IntegerType()),
    ("register", T.IntegerType()),
    ("raw", T.IntegerType()),
)

TELEMETRY = _struct(
    ("seq", T.LongType()),
    ("time", T.TimestampType()),
    ("coop_id", T.LongType()),
    ("temperature", T.DoubleType()),
    ("humidity", T.DoubleType()),
    ("nh3_level", T.DoubleType()),
)

ACOUSTIC_STRESS = _struct(
    ("seq", T.LongType()),
    ("time", T.TimestampType()),
    ("coop_id", T.LongType()),
    ("stress_level", T.DoubleType()),
    ("peak_frequency", T.DoubleType()),
    ("vocalization_count", T.IntegerType()),
)

VISION_INFERENCE = _struct(
    ("seq", T.LongType()),
    ("time", T.TimestampType()),
    ("coop_id", T.LongType()),
    ("huddling_index", T.DoubleType()),
    ("bird_count", T.IntegerType()),
    ("active_birds", T.IntegerType()),
)

EGG_YIELD = _struct(
    ("time", T.TimestampType()),
    ("coop_id", T.LongType()),
    ("quantity", T.IntegerType()),
    ("cracked", T.IntegerType()),
    ("dirty", T.IntegerType()),
)

ALERTS = _struct(
    ("id", T.StringType()),
    ("timestamp", T.TimestampType()),
    ("coop_id", T.LongType()),
    ("coop_name", T.StringType()),
    ("type", T.StringType()),
    ("severity", T.StringType()),
    ("target_tab", T.StringType()),
    ("message", T.StringType()),
    ("mitigated", T.BooleanType()),
    ("resolved", T.BooleanType()),
)

AUDIO_FRAMES = _struct(
    ("frame_id", T.LongType()),
    ("time", T.TimestampType()),
    ("coop_id", T.LongType()),
    ("sample_rate", T.IntegerType()),
    ("samples", T.ArrayType(T.FloatType(), True)),
)

DETECTIONS = _struct(
    ("frame_id", T.LongType()),
    ("time", T.TimestampType()),
    ("coop_id", T.LongType()),
    ("det_id", T.LongType()),
    ("x", T.DoubleType()),
    ("y", T.DoubleType()),
)

MEDIA_CATALOG = _struct(
    ("id", T.LongType()),
    ("timestamp", T.TimestampType()),
    ("coop_id", T.LongType()),
    ("camera_id", T.LongType()),
    ("video_path", T.StringType()),
    ("audio_path", T.StringType()),
    ("file_size_bytes", T.LongType()),
    ("processed", T.BooleanType()),
    ("inference_score", T.IntegerType()),
)

CHAT_REQUESTS = _struct(
    ("request_id", T.LongType()),
    ("received_at", T.TimestampType()),
    ("sender", T.StringType()),
    ("term", T.StringType()),
)

CAMERAS = _struct(
    ("coop_id", T.LongType()),
    ("rtsp", T.StringType()),
    ("protocol", T.StringType()),
    ("status", T.StringType()),
    ("resolution", T.StringType()),
)

TABLES: dict[str, T.StructType] = {
    "coops": COOPS,
    "sensor_map": SENSOR_MAP,
    "register_log": REGISTER_LOG,
    "telemetry": TELEMETRY,
    "acoustic_stress": ACOUSTIC_STRESS,
    "vision_inference": VISION_INFERENCE,
    "egg_yield": EGG_YIELD,
    "alerts": ALERTS,
    "audio_frames": AUDIO_FRAMES,
    "detections": DETECTIONS,
    "media_catalog": MEDIA_CATALOG,
    "chat_requests": CHAT_REQUESTS,
    "cameras": CAMERAS,
}
