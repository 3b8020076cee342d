"""Store rules as operators: validation, key checks and orphan checks.

Parquet enforces no constraints, so the rules of the reading store are applied
here. Each validator tags every input row with a sorted array of violation
names; a row is valid exactly when that array is empty. ``split_valid`` turns
the tagged rows into the accepted and the quarantined sets.

Exact copies (replays) are found with an aggregate over the whole row, which
combines copies on the map side before the shuffle, so a key copied millions
of times costs one row per map task rather than one hot reducer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roostline import schemas
from roostline.functions.columns import round_decimal, utc_date
from roostline.operators.rules import RULES, constraint_check

_COPIES = "_copies"
_REPEAT_CHUNK = 4096


def coop_ids(coops: DataFrame) -> DataFrame:
    """Distinct registered ids as ``coop_id``. Small; the planner may broadcast it."""
    return coops.select(F.col("id").alias("coop_id")).where(F.col("coop_id").isNotNull()).distinct()


def with_registered(df: DataFrame, coops: DataFrame, key: str = "coop_id") -> DataFrame:
    """Add boolean ``_registered``: whether ``key`` is an id of ``coops``.

    A left join to the distinct ids keeps every input row exactly once even if
    the registry repeats an id. Spark broadcasts the ids when their measured
    size is under the broadcast threshold and falls back to a shuffle join
    above it, so no unchecked size is ever broadcast.
    """
    ids = coop_ids(coops).withColumnRenamed("coop_id", "_rid").withColumn("_registered", F.lit(True))
    joined = df.join(ids, df[key] == ids["_rid"], "left").drop("_rid")
    return joined.withColumn("_registered", F.coalesce(F.col("_registered"), F.lit(False)))


def _count_copies(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(_COPIES))


def _expand_repeats(base: DataFrame, cols: list[str]) -> DataFrame:
    """One tagged row per row of the input: the first copy plain, the rest 'repeat'.

    A single pass over the counted rows: each is exploded back into its copies,
    in chunks, so that no single array holds more than a few thousand
    elements however often a row was replayed.
    """
    copies = F.col(_COPIES)
    chunk = F.explode(F.sequence(F.lit(0).cast("long"), F.floor((copies - 1) / _REPEAT_CHUNK))).alias("_chunk")
    first_i = F.col("_chunk") * _REPEAT_CHUNK
    last_i = F.least(first_i + _REPEAT_CHUNK, copies) - 1
    repeated = F.array_sort(F.concat(F.col("_reasons"), F.array(F.lit("repeat"))))
    return (
        base.select(*cols, "_reasons", copies, chunk)
        .select(*cols, "_reasons", F.explode(F.sequence(first_i, last_i)).alias("_i"))
        .select(*cols, F.when(F.col("_i") == 0, F.col("_reasons")).otherwise(repeated).alias("reasons"))
    )


def check_rows(kind: str, df: DataFrame, coops: DataFrame) -> DataFrame:
    """Row-by-row checks without the repeat count, for streams: rounded values and ``reasons``.

    ``kind`` is 'telemetry', 'acoustic' or 'vision'. Each row is checked on its
    own, so this also works on a streaming DataFrame (with a static registry).
    """
    checked = {"telemetry": _telemetry_checked, "acoustic": _acoustic_checked, "vision": _vision_checked}[kind](
        df, coops, copies=False
    )
    return checked.withColumnRenamed("_reasons", "reasons").drop(_COPIES)


def valid_with_copies(kind: str, df: DataFrame, coops: DataFrame) -> DataFrame:
    """Rows that pass every rule but the repeat rule: the valid rows, with exact copies kept.

    For aggregates that copies cannot change (newest row, max, min,
    existence) this gives the same result as the valid rows, without the
    whole-row shuffle that removes copies, so a newest-row query shuffles one
    row per coop and map task instead of the table.
    """
    return check_rows(kind, df, coops).where(F.size("reasons") == 0).drop("reasons")


def split_valid(tagged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted rows without ``reasons``, quarantined rows with them)."""
    ok = F.size("reasons") == 0
    return tagged.where(ok).drop("reasons"), tagged.where(~ok)


def counted_rows(table: str, df: DataFrame, coops: DataFrame, copies: bool = True) -> DataFrame:
    """Distinct rows of a table with ``_copies``, how often each occurs, and ``_reasons``, the rules that it breaks.

    Without ``copies`` every row is taken as it comes, as from a stream.
    """
    base = df.select(*schemas.TABLES[table].fieldNames())
    counted = with_registered(_count_copies(base) if copies else base.withColumn(_COPIES, F.lit(1).cast("long")), coops)
    return constraint_check(counted.withColumnRenamed("_registered", "registered"), RULES[table], "_reasons").drop("registered")


# --- telemetry ---------------------------------------------------------------


def _telemetry_checked(telemetry: DataFrame, coops: DataFrame, copies: bool = True) -> DataFrame:
    temp, _ = round_decimal("temperature", schemas.TEMPERATURE, 100)
    hum, _ = round_decimal("humidity", schemas.HUMIDITY, 1000)
    nh3, _ = round_decimal("nh3_level", schemas.NH3, 1000)
    return counted_rows("telemetry", telemetry, coops, copies).withColumns({"temperature": temp, "humidity": hum, "nh3_level": nh3})


TELEMETRY_COLUMNS = ["seq", "time", "coop_id", "temperature", "humidity", "nh3_level"]


def validate_telemetry(telemetry: DataFrame, coops: DataFrame) -> DataFrame:
    """Every telemetry row, repeats included, rounded and tagged with its violations.

    Values are rounded half away from zero to two decimals; a NaN, infinite or
    too large value becomes NULL and is flagged as an overflow. Humidity above
    100 and negative values are allowed by the store.
    """
    return _expand_repeats(_telemetry_checked(telemetry, coops), TELEMETRY_COLUMNS)


def valid_telemetry(telemetry: DataFrame, coops: DataFrame) -> DataFrame:
    """The accepted readings: one copy per row, registered coop, values in range."""
    checked = _telemetry_checked(telemetry, coops)
    return checked.where(F.size("_reasons") == 0).select(*TELEMETRY_COLUMNS)


# --- acoustic scores ---------------------------------------------------------

ACOUSTIC_COLUMNS = ["seq", "time", "coop_id", "stress_level", "peak_frequency", "vocalization_count"]


def _acoustic_checked(acoustic: DataFrame, coops: DataFrame, copies: bool = True) -> DataFrame:
    stress, _ = round_decimal("stress_level", schemas.STRESS, 10)
    peak, _ = round_decimal("peak_frequency", schemas.PEAK, 10000)
    return counted_rows("acoustic_stress", acoustic, coops, copies).withColumns({"stress_level": stress, "peak_frequency": peak})


def validate_acoustic(acoustic: DataFrame, coops: DataFrame) -> DataFrame:
    """Every stored acoustic score, repeats included, rounded and tagged."""
    return _expand_repeats(_acoustic_checked(acoustic, coops), ACOUSTIC_COLUMNS)


def valid_acoustic(acoustic: DataFrame, coops: DataFrame) -> DataFrame:
    checked = _acoustic_checked(acoustic, coops)
    return checked.where(F.size("_reasons") == 0).select(*ACOUSTIC_COLUMNS)


# --- vision scores -----------------------------------------------------------

VISION_COLUMNS = ["seq", "time", "coop_id", "huddling_index", "bird_count", "active_birds"]


def _vision_checked(vision: DataFrame, coops: DataFrame, copies: bool = True) -> DataFrame:
    index, _ = round_decimal("huddling_index", schemas.HUDDLING, 10)
    return counted_rows("vision_inference", vision, coops, copies).withColumn("huddling_index", index)


def validate_vision(vision: DataFrame, coops: DataFrame) -> DataFrame:
    """Every stored vision score, repeats included, rounded and tagged."""
    return _expand_repeats(_vision_checked(vision, coops), VISION_COLUMNS)


def valid_vision(vision: DataFrame, coops: DataFrame) -> DataFrame:
    checked = _vision_checked(vision, coops)
    return checked.where(F.size("_reasons") == 0).select(*VISION_COLUMNS)


# --- egg yield ---------------------------------------------------------------

YIELD_COLUMNS = ["time", "coop_id", "quantity", "cracked", "dirty"]


def validate_egg_yield(egg_yield: DataFrame, coops: DataFrame) -> DataFrame:
    """One row per distinct entry with omitted counts filled with 0, tagged.

    Exact repeats count once. Several distinct entries for one coop and day
    (a later correction, say) are all kept.
    """
    checked = counted_rows("egg_yield", egg_yield, coops)
    filled = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("cracked", "dirty")}
    return checked.withColumns(filled).select(*YIELD_COLUMNS, F.col("_reasons").alias("reasons"))


def valid_egg_yield(egg_yield: DataFrame, coops: DataFrame) -> DataFrame:
    return split_valid(validate_egg_yield(egg_yield, coops))[0]


# --- registry ----------------------------------------------------------------


def validate_coops(coops: DataFrame) -> DataFrame:
    """Every registry row tagged with its violations of the declared rules.

    Names are compared exactly, with no trimming, case folding or Unicode
    normalisation; every row sharing a repeated name is flagged.
    """
    base = coops.select(*schemas.COOPS.fieldNames())
    counts = base.where("name is not null").groupBy("name").agg(F.count(F.lit(1)).alias("rows_of_name"))
    return constraint_check(base.join(counts, "name", "left"), RULES["coops"]).select(*schemas.COOPS.fieldNames(), "reasons")


def key_check(coops: DataFrame, egg_yield: DataFrame) -> DataFrame:
    """Key values held by more than one row: coops.id, coops.name and the yield coop-day."""

    def dupes(df: DataFrame, name: str, value: Column) -> DataFrame:
        return (
            df.select(value.alias("key_value"))
            .groupBy("key_value")
            .agg(F.count(F.lit(1)).alias("rows"))
            .where(F.col("rows") > 1)
            .select(F.lit(name).alias("key_name"), "key_value", "rows")
        )

    coop_day = F.concat_ws(" ", F.col("coop_id").cast("string"), F.date_format(utc_date("time"), "yyyy-MM-dd"))
    return (
        dupes(coops, "coops.id", F.col("id").cast("string"))
        .unionByName(dupes(coops, "coops.name", F.col("name")))
        .unionByName(dupes(egg_yield, "egg_yield.coop_day", coop_day))
    )


def broken_rules(checked: DataFrame, coop_id: str = "coop_id", time: str = "time") -> DataFrame:
    """Per coop and reason of ``counted_rows``: how many rows have it, and the first and last time among them.

    Copies are counted without being laid out one by one; all but one of them have the reason 'repeat'.
    """
    per_reason = F.transform("_reasons", lambda reason: F.struct(reason.alias("reason"), F.col(_COPIES).alias("rows")))
    repeats = F.when(F.col(_COPIES) > 1, F.array(F.struct(F.lit("repeat").alias("reason"), (F.col(_COPIES) - 1).alias("rows"))))
    found = checked.select(F.col(coop_id).alias("coop_id"), F.col(time).alias("_time"), F.explode(F.concat(per_reason, F.coalesce(repeats, F.array()))).alias("_broken"))
    spans = [F.sum("_broken.rows").alias("rows"), F.min("_time").alias("first_time"), F.max("_time").alias("last_time")]
    return found.groupBy("coop_id", F.col("_broken.reason").alias("reason")).agg(*spans)


def orphan_rows(fact: DataFrame, coops: DataFrame) -> DataFrame:
    """Rows of ``fact`` whose coop is not registered (anti join to the registry ids)."""
    return fact.join(coop_ids(coops), "coop_id", "left_anti")


def known_rows(fact: DataFrame, coops: DataFrame) -> DataFrame:
    """Rows of ``fact`` whose coop is registered (semi join to the registry ids)."""
    return fact.join(coop_ids(coops), "coop_id", "left_semi")


def orphan_check(facts: dict[str, DataFrame], coops: DataFrame) -> DataFrame:
    """Per fact table and unregistered coop: orphan row count and time span."""
    parts = []
    for name, fact in facts.items():
        parts.append(
            orphan_rows(fact.select("coop_id", "time"), coops)
            .groupBy("coop_id")
            .agg(
                F.count(F.lit(1)).alias("orphan_rows"),
                F.min("time").alias("first_time"),
                F.max("time").alias("last_time"),
            )
            .select(F.lit(name).alias("table_name"), "coop_id", "orphan_rows", "first_time", "last_time")
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
