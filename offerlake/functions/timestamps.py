"""Publication-time parsing that does not depend on the session time zone."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time with an optional fraction and a 'Z' or +HH:MM / -HH:MM suffix.
ISO_INSTANT = r"^(\d{4}-\d{2}-\d{2})T(\d{2}:\d{2}:\d{2}(?:\.\d+)?)(Z|[+-](?:[01]\d|2[0-3]):[0-5]\d)\z"


def parse_instant_utc(text: Column) -> Column:
    """ISO text such as ``2023-01-01T12:00:00.000+02:00`` -> UTC ``timestamp_ntz``.

    One regex validates the shape; the wall-clock part and the offset are then
    cut at fixed positions from the end, and the offset is subtracted
    arithmetically, so the result is the same whatever the session zone is.
    Absent, empty or invalid text (``soon``, month 13) gives NULL.
    """
    matched = text.rlike(ISO_INSTANT)
    zulu = text.endswith("Z")
    zone_len = F.when(zulu, F.lit(1)).otherwise(F.lit(6))
    wall = F.translate(F.substr(text, F.lit(1), F.length(text) - zone_len), "T", " ")
    local = wall.try_cast("timestamp_ntz")
    sign = F.when(F.substring(text, -6, 1) == "-", F.lit(-1)).otherwise(F.lit(1))
    offset_minutes = F.when(zulu, F.lit(0)).otherwise(
        sign
        * (
            F.substring(text, -5, 2).try_cast("int") * 60
            + F.substring(text, -2, 2).try_cast("int")
        )
    )
    return F.when(matched, F.timestamp_add("MINUTE", -offset_minutes, local))


def parse_day(value: str | None, name: str) -> _dt.date | None:
    """Validate an optional ``YYYY-MM-DD`` bound; a malformed one raises ValueError."""
    if value is None or value == "":
        return None
    if isinstance(value, _dt.datetime):
        return value.date()
    if isinstance(value, _dt.date):
        return value
    try:
        if not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", value):
            raise ValueError(value)
        return _dt.date.fromisoformat(value)
    except ValueError as err:
        raise ValueError(f"{name} must be a YYYY-MM-DD date, got {value!r}") from err


def ntz_literal(moment: _dt.date | _dt.datetime) -> Column:
    """A ``timestamp_ntz`` literal built from text, independent of any time zone."""
    if not isinstance(moment, _dt.datetime):
        moment = _dt.datetime(moment.year, moment.month, moment.day)
    return F.lit(moment.strftime("%Y-%m-%d %H:%M:%S")).cast("timestamp_ntz")


def year_month(ts: Column) -> Column:
    """``yyyy-MM`` of a timestamp; NULL stays NULL."""
    return F.date_format(ts, "yyyy-MM")
