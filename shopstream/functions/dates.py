"""Strict calendar dates and ages."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
_ISO_DATE = re.compile(ISO_DATE_PATTERN)


def strict_date(text: Column) -> Column:
    """DATE of text written exactly ``yyyy-MM-dd`` that names a real calendar day,
    else null ('0000-00-00', '1990/5/3', '2026-5-7' and Feb 30 all give null)."""
    parsed = F.try_to_date(text, "yyyy-MM-dd")
    ok = text.rlike(ISO_DATE_PATTERN) & (parsed.cast("string") == text)
    return F.when(ok, parsed)


def is_strict_date(text: Column) -> Column:
    return strict_date(text).isNotNull()


def check_date(date: str) -> str:
    """Validate a ``yyyy-MM-dd`` parameter on the driver; raise ``ValueError`` otherwise."""
    if not isinstance(date, str) or not _ISO_DATE.match(date):
        raise ValueError(f"date must be yyyy-MM-dd, got {date!r}")
    try:
        _dt.date.fromisoformat(date)
    except ValueError as exc:
        raise ValueError(f"not a calendar date: {date!r}") from exc
    return date


def previous_day(date: str) -> str:
    return (_dt.date.fromisoformat(check_date(date)) - _dt.timedelta(days=1)).isoformat()


def age_in_365_day_years(birthday: Column, as_of: str) -> Column:
    """Whole 365-day periods from ``birthday`` text to ``as_of``, truncated toward zero;
    negative for birthdays after ``as_of``; null for text that is not a strict date."""
    check_date(as_of)
    days = F.datediff(F.lit(as_of).cast("date"), strict_date(birthday))
    # Casting the quotient to INT truncates toward zero, as required.
    return (days / F.lit(365)).cast("int")
