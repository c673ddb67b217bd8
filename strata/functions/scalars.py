"""Typed scalar functions used by the silver layer and load handling."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StringType, TimestampNTZType, TimestampType

_LEADING_DATE = r"^\s*\d{4}-\d{2}-\d{2}"

# Full-time winner codes and their readable labels.
RESULT_LABELS = {"HOME_TEAM": "Home Win", "AWAY_TEAM": "Away Win", "DRAW": "Draw"}


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cast_int64(col: Column | str) -> Column:
    """Strict text-to-integer cast: NULL passes, other non-integer text fails
    the job (under ANSI mode)."""
    return _col(col).cast("long")


def utc_timestamp(col: Column | str) -> Column:
    """Parse ISO text into an instant; an offset is honoured, none means UTC."""
    return _col(col).cast("timestamp")


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of an ISO timestamp or date text."""
    return F.to_date(utc_timestamp(col))


def load_timestamp(col: Column | str, dtype=StringType()) -> Column:
    """Lenient instant of a load-time column of any type.

    Text must start with ``yyyy-MM-dd``; anything else, NULL included, gives
    NULL. Offsets are converted, text without one is UTC.
    """
    c = _col(col)
    if isinstance(dtype, TimestampType):
        return c
    if isinstance(dtype, (TimestampNTZType, DateType)):
        return c.cast("timestamp")
    return F.when(c.rlike(_LEADING_DATE), c.try_cast("timestamp"))


def load_day(col: Column | str, dtype=StringType()) -> Column:
    """UTC calendar date of a load-time column; NULL when unreadable."""
    return F.to_date(load_timestamp(col, dtype))


def safe_timestamp_date(col: Column | str) -> Column:
    """Date of a lenient timestamp cast; NULL when the text does not parse."""
    return F.to_date(_col(col).try_cast("timestamp"))


def int_difference(a: Column | str, b: Column | str) -> Column:
    """a - b, NULL when either side is NULL."""
    return _col(a) - _col(b)


def safe_divide(a: Column | str, b: Column | str) -> Column:
    """a / b as double; NULL on a NULL operand or a zero divisor."""
    return F.try_divide(_col(a).cast("double"), _col(b).cast("double"))


def map_labels(col: Column | str, labels: Mapping[str, str]) -> Column:
    """Map exact values to labels; anything else gives NULL."""
    c = _col(col)
    out = None
    for key, label in labels.items():
        out = F.when(c == key, label) if out is None else out.when(c == key, label)
    return out if out is not None else F.lit(None).cast("string")


def result_label(col: Column | str) -> Column:
    """Readable label of a full-time winner code."""
    return map_labels(col, RESULT_LABELS)
