"""Column expressions for dates, durations and other text fields of the feeds."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE_PATTERN = r"^\d{4}-\d{2}-\d{2}$"
WHOLE_NUMBER_PATTERN = r"^\s*(\d+)\s*$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number(text: Column | str) -> Column:
    """Integer value of text made of digits with optional surrounding spaces, else null."""
    return F.regexp_extract(_col(text), WHOLE_NUMBER_PATTERN, 1).try_cast("int")


def iso_date(text: Column | str) -> Column:
    """``YYYY-MM-DD`` text as a date; any other text, an impossible day, or null gives null."""
    text = _col(text)
    return F.when(text.rlike(ISO_DATE_PATTERN), F.try_to_date(text, "yyyy-MM-dd"))


def duration_minutes(duration: Column | str) -> Column:
    """``"H:M"`` (or ``"H:M:S"``, seconds ignored) as ``60 * H + M`` minutes, a double.

    Both fields must be whole numbers; null, junk, or text without a colon gives null.
    """
    parts = F.split(_col(duration), ":")
    hours = whole_number(F.get(parts, 0))
    minutes = whole_number(F.get(parts, 1))
    return (hours * 60 + minutes).cast("double")


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), _col(ts)))


def date_literal(value: str | dt.date) -> Column:
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def days_since(as_of: str | dt.date, day: Column | str) -> Column:
    """Whole days from ``day`` to the ``as_of`` date, as an int."""
    return F.datediff(date_literal(as_of), _col(day)).cast("int")


def normalised_side(side: Column | str) -> Column:
    """Playing side compared across records: lower-cased and trimmed."""
    return F.lower(F.trim(_col(side)))
