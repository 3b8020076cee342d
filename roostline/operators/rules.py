"""The stores' rules as data, and the one operator that applies them.

A rule is a reason and the SQL condition under which a row breaks it; a
condition that is NULL is not broken. Conditions see the table's raw columns and
``registered``, whether the row's coop is in the registry. Another table is
checked by giving it rules, not code.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roostline.functions.columns import reasons

RULES: dict[str, dict[str, str]] = {
    "telemetry": {
        "unknown_coop": "not registered",
        "temperature_overflow": "isnan(temperature) or abs(round(temperature, 2)) >= 100",
        "humidity_overflow": "isnan(humidity) or abs(round(humidity, 2)) >= 1000",
        "nh3_overflow": "isnan(nh3_level) or abs(round(nh3_level, 2)) >= 1000",
    },
    "acoustic_stress": {
        "unknown_coop": "not registered",
        "stress_null": "stress_level is null or isnan(stress_level)",
        "stress_range": "not isnan(stress_level) and round(stress_level, 2) not between 0 and 1",
        "peak_overflow": "isnan(peak_frequency) or abs(round(peak_frequency, 2)) >= 10000",
        "vocalization_range": "vocalization_count < 0",
    },
    "vision_inference": {
        "unknown_coop": "not registered",
        "huddling_null": "huddling_index is null or isnan(huddling_index)",
        "huddling_range": "not isnan(huddling_index) and round(huddling_index, 2) not between 0 and 1",
        "bird_count_range": "bird_count < 0",
        "active_birds_range": "active_birds < 0",
    },
    "egg_yield": {
        "unknown_coop": "not registered",
        "quantity_range": "quantity is null or quantity < 0",
        "cracked_range": "cracked < 0",
        "dirty_range": "dirty < 0",
    },
    "coops": {
        "name_length": "length(name) > 50",
        "name_duplicate": "rows_of_name > 1",
        "type_enum": "type is null or type not in ('cage', 'deep_litter')",
        "capacity_range": "capacity is null or capacity <= 0",
    },
    "media_catalog": {
        "unknown_coop": "not registered",
        "audio_path_null": "audio_path is null",
        "score_range": "inference_score not between 0 and 100",
    },
}


def constraint_check(df: DataFrame, rules: Mapping[str, str], column: str = "reasons") -> DataFrame:
    """Add ``column``, the sorted reasons why each row breaks ``rules``; empty for a row that breaks none."""
    return df.withColumn(column, reasons(*[(reason, F.expr(condition)) for reason, condition in rules.items()]))
