"""Reporting times.

Jobs take ``as_of`` instead of reading the clock, so a result can be repeated.
Times are written ``'YYYY-MM-DD HH:MM:SS'`` and always mean UTC. Bounds are
computed here in Python so they reach the plan as literals, where Catalyst
folds them and pushes them into the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from roostline.functions.columns import seconds_of


def parse_utc(ts: str | datetime) -> datetime:
    """A timezone-aware UTC datetime from text or a datetime."""
    if isinstance(ts, datetime):
        return ts if ts.tzinfo else ts.replace(tzinfo=timezone.utc)
    text = ts.strip().removesuffix("UTC").strip().replace("T", " ")
    return datetime.fromisoformat(text).replace(tzinfo=timezone.utc)


def minus(ts: str | datetime, span: str) -> datetime:
    return parse_utc(ts) - timedelta(seconds=seconds_of(span))


def plus(ts: str | datetime, span: str) -> datetime:
    return parse_utc(ts) + timedelta(seconds=seconds_of(span))


def ceil_to(ts: datetime, span: str) -> datetime:
    """``ts`` rounded up to the next UTC-aligned bucket boundary of ``span``."""
    step = seconds_of(span)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    secs = (ts - epoch).total_seconds()
    n = -(-secs // step)
    return epoch + timedelta(seconds=n * step)


def floor_to(ts: datetime, span: str) -> datetime:
    step = seconds_of(span)
    epoch = datetime(1970, 1, 1, tzinfo=timezone.utc)
    secs = (ts - epoch).total_seconds()
    return epoch + timedelta(seconds=(secs // step) * step)


def ts_lit(ts: str | datetime) -> Column:
    """A timestamp literal for a UTC time."""
    return F.lit(parse_utc(ts))


def history_grain(range_: str) -> tuple[str, str]:
    """(bucket span, look-back span) for a dashboard range: '7d', '30d' or else 24 h."""
    if range_ == "7d":
        return "1 hour", "7 days"
    if range_ == "30d":
        return "1 day", "30 days"
    return "1 hour", "24 hours"
