"""Parsing of order times that arrive in several text formats.

All parsing is built from regular expressions and ``make_timestamp`` with an
explicit UTC zone, so the result does not depend on the session time zone and
stays in generated code.  Accepted forms:

* ``YYYY-MM-DDTHH:MM:SS`` with an optional trailing ``Z``
* ``YYYY/MM/DD HH:MM:SS``
* ``DD.MM.YYYY`` (midnight)
* a 13-digit count of milliseconds since 1970-01-01
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_PATTERN = r"^([0-9]{4})-([0-9]{2})-([0-9]{2})T([0-9]{2}):([0-9]{2}):([0-9]{2})Z?$"
SLASH_PATTERN = r"^([0-9]{4})/([0-9]{2})/([0-9]{2}) ([0-9]{2}):([0-9]{2}):([0-9]{2})$"
DOTTED_PATTERN = r"^([0-9]{2})[.]([0-9]{2})[.]([0-9]{4})$"
EPOCH_MS_PATTERN = r"^[0-9]{13}$"


def _parts(c: Column, pattern: str, groups: list[int]) -> list[Column]:
    return [F.regexp_extract(c, pattern, g).cast("int") for g in groups]


def _from_fields(c: Column, pattern: str, y: int, mo: int, d: int, time_groups=None) -> Column:
    yy, mm, dd = _parts(c, pattern, [y, mo, d])
    if time_groups:
        hh, mi, ss = _parts(c, pattern, time_groups)
    else:
        hh, mi, ss = F.lit(0), F.lit(0), F.lit(0)
    return F.try_make_timestamp(yy, mm, dd, hh, mi, ss.cast("decimal(8,6)"), F.lit("UTC"))


def parse_time_basic(c: Column) -> Column:
    """UTC timestamp from the ISO and slash forms only; NULL for anything else."""
    return (
        F.when(c.rlike(ISO_PATTERN), _from_fields(c, ISO_PATTERN, 1, 2, 3, [4, 5, 6]))
        .when(c.rlike(SLASH_PATTERN), _from_fields(c, SLASH_PATTERN, 1, 2, 3, [4, 5, 6]))
    )


def parse_order_time(c: Column) -> Column:
    """UTC timestamp from any of the four accepted forms; NULL otherwise."""
    return (
        F.when(c.rlike(ISO_PATTERN), _from_fields(c, ISO_PATTERN, 1, 2, 3, [4, 5, 6]))
        .when(c.rlike(SLASH_PATTERN), _from_fields(c, SLASH_PATTERN, 1, 2, 3, [4, 5, 6]))
        .when(c.rlike(DOTTED_PATTERN), _from_fields(c, DOTTED_PATTERN, 3, 2, 1))
        .when(c.rlike(EPOCH_MS_PATTERN), F.timestamp_millis(c.cast("bigint")))
    )


def utc_date(ts: Column) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


def utc_month_start(ts: Column) -> Column:
    d = utc_date(ts)
    return F.make_date(F.year(d), F.month(d), F.lit(1))
