"""Delivery dates: day-first text to dates, and the production date before delivery."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from karatflow.profile import DEFAULT, Profile

_MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

# Accepted written forms as (pattern, group of day, month, year); each matches the whole text.
# Covers dd-MM-yyyy and d-M-yyyy, dd/MM/yyyy and d/M/yyyy, dd.MM.yyyy, d-M-yy (20yy),
# dd-MMM-yyyy with an English month abbreviation and yyyy-MM-dd.
_NUMERIC_FORMS = (
    (r"^(\d{1,2})-(\d{1,2})-(\d{4})$", 1, 2, 3, ""),
    (r"^(\d{1,2})/(\d{1,2})/(\d{4})$", 1, 2, 3, ""),
    (r"^(\d{2})\.(\d{2})\.(\d{4})$", 1, 2, 3, ""),
    (r"^(\d{1,2})-(\d{1,2})-(\d{2})$", 1, 2, 3, "20"),
    (r"^(\d{4})-(\d{2})-(\d{2})$", 3, 2, 1, ""),
)
_NAMED_MONTH = r"^(\d{2})-([A-Za-z]{3})-(\d{4})$"


def _iso(y: Column, m: Column, d: Column) -> Column:
    return F.concat_ws("-", y, F.lpad(m, 2, "0"), F.lpad(d, 2, "0"))


def parse_delivery_date(text: Column) -> Column:
    """Calendar date of a day-first delivery date; null for TBD, impossible dates and other text."""
    s = F.regexp_replace(F.trim(text), r" 00:00:00$", "")
    iso = F.lit(None).cast("string")
    for pattern, di, mi, yi, century in reversed(_NUMERIC_FORMS):
        y = F.regexp_extract(s, pattern, yi)
        if century:
            y = F.concat(F.lit(century), y)
        iso = F.when(s.rlike(pattern),
                     _iso(y, F.regexp_extract(s, pattern, mi), F.regexp_extract(s, pattern, di))).otherwise(iso)
    month_no = F.array_position(F.array(*[F.lit(m) for m in _MONTHS]),
                                F.upper(F.regexp_extract(s, _NAMED_MONTH, 2)))
    named = _iso(F.regexp_extract(s, _NAMED_MONTH, 3), month_no.cast("string"),
                 F.regexp_extract(s, _NAMED_MONTH, 1))
    iso = F.when(s.rlike(_NAMED_MONTH) & (month_no > 0), named).otherwise(iso)
    return F.try_to_date(iso, "yyyy-MM-dd")


def day_first(d: Column) -> Column:
    return F.date_format(d, "dd-MM-yyyy")


def expected_date(text: Column) -> Column:
    """The delivery date written dd-MM-yyyy (null when unreadable)."""
    return day_first(parse_delivery_date(text))


def production_date(text: Column, profile: Profile = DEFAULT) -> Column:
    """The production date: ``lead_days`` calendar days before delivery, dd-MM-yyyy."""
    return day_first(F.date_sub(parse_delivery_date(text), profile.lead_days))


def moment(text: str) -> Column:
    """The instant that an ISO text names, in UTC unless it has a zone, whatever the session's time zone."""
    at = datetime.fromisoformat(text)
    return F.timestamp_seconds(F.lit((at if at.tzinfo else at.replace(tzinfo=timezone.utc)).timestamp()))


def utc_date(at: Column) -> Column:
    """The UTC calendar date of an instant, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(at) / 86400).cast("int"))


def utc_hour(at: Column) -> Column:
    """The start of an instant's UTC hour, whatever the session's time zone."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(at) / 3600) * 3600)
