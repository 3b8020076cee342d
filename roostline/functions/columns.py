"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. None depends on the session time zone: buckets and dates are
computed from the UTC epoch.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

_UNITS = {
    "second": 1,
    "seconds": 1,
    "minute": 60,
    "minutes": 60,
    "hour": 3600,
    "hours": 3600,
    "day": 86400,
    "days": 86400,
}


def seconds_of(span: str) -> int:
    """Length of a span written as '<n> <unit>', e.g. '7 days' or '1 hour'."""
    n, unit = span.split()
    return int(n) * _UNITS[unit.lower()]


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bucket_start(ts: str | Column, span: str) -> Column:
    """Start of the UTC-aligned bucket of length ``span`` holding ``ts``."""
    step = F.lit(seconds_of(span) * MICROS_PER_SECOND)
    micros = F.unix_micros(col_of(ts))
    return F.timestamp_micros(micros - F.pmod(micros, step))


def utc_date(ts: str | Column) -> Column:
    """UTC calendar date of a timestamp."""
    micros = F.unix_micros(col_of(ts))
    day = F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


def shift(ts: Column, span: str, sign: int = 1) -> Column:
    """``ts`` moved by ``span`` (sign -1 moves it back)."""
    return F.timestamp_micros(F.unix_micros(ts) + F.lit(sign * seconds_of(span) * MICROS_PER_SECOND))


def at(as_of: str) -> Column:
    """A UTC timestamp literal, e.g. ``at('2026-12-31 00:00:00')``."""
    return F.to_timestamp(F.lit(as_of.replace(" UTC", "") + "+00:00"), "yyyy-MM-dd HH:mm:ssXXX")


def round_decimal(value: str | Column, dtype: T.DecimalType, limit: float) -> tuple[Column, Column]:
    """Round a double half away from zero to the type's scale.

    Returns ``(decimal_value, overflow)``. ``overflow`` is true when the value is
    NaN, infinite or its rounded magnitude reaches ``limit``; the decimal value is
    then NULL. NULL input gives NULL and no overflow.
    """
    v = col_of(value)
    rounded = F.round(v, dtype.scale)
    overflow = v.isNotNull() & (F.isnan(v) | (F.abs(rounded) >= F.lit(limit)))
    dec = F.when(~overflow, rounded.try_cast(dtype))
    return dec, F.coalesce(overflow, F.lit(False))


def mean(value: str | Column) -> Column:
    """Mean of the non-NULL values as DOUBLE, from an exact sum and a count."""
    v = col_of(value)
    return F.try_divide(F.sum(v).cast("double"), F.nullif(F.count(v), F.lit(0)).cast("double"))


def reasons(*checks: tuple[str, Column]) -> Column:
    """Sorted array of the names whose check is true; empty when none is."""
    ordered = sorted(checks, key=lambda kv: kv[0])
    return F.array_compact(F.array(*[F.when(cond, F.lit(name)) for name, cond in ordered]))


def round_half_up(value: str | Column, scale: int = 0) -> Column:
    """Round half away from zero (2.5 gives 3, -2.5 gives -3)."""
    return F.round(col_of(value), scale)


def ratio(numer: str | Column, denom: str | Column) -> Column:
    """numer / denom as DOUBLE, NULL for a zero or NULL denominator."""
    d = col_of(denom).cast("double")
    return F.try_divide(col_of(numer).cast("double"), F.when(d != 0, d))
