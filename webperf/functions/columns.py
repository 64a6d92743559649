"""Scalar Column functions: dates, URLs and the falsy-to-null rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def strip_trailing_slash(url: Column) -> Column:
    """Remove exactly one final ``/``; scheme, case, path and spaces stay.

    ``\\z`` anchors at the very end, so a URL ending in a line break keeps it.
    """
    return F.regexp_replace(url, r"/\z", "")


def trim_blanks(text: Column) -> Column:
    """Strip leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(text, r"^\s+|\s+\z", "")


def month_start(year_month: Column) -> Column:
    """Day 1 of a ``yyyyMM`` month: first four and last two characters."""
    return F.make_date(
        F.substring(year_month, 1, 4).cast("int"),
        F.substring(year_month, -2, 2).cast("int"),
        F.lit(1),
    )


def utc_wall_clock(instant: Column) -> Column:
    """An instant as a UTC wall-clock ``timestamp_ntz``, independent of the session zone."""
    return F.convert_timezone(None, F.lit("UTC"), instant)


def utc_date(instant: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.to_date(utc_wall_clock(instant))


def utc_hour(instant: Column) -> Column:
    """An instant truncated to its UTC hour (still an instant)."""
    micros = F.unix_micros(instant)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(3_600_000_000)))


def local_date(instant: Column, zone: str) -> Column:
    """Calendar date of an instant in a named time zone."""
    return F.to_date(F.convert_timezone(None, F.lit(zone), instant))


def year_month_of(day: Column) -> Column:
    """``yyyyMM`` of a date."""
    return F.date_format(day, "yyyyMM")


def shift_month(year_month: Column, months: int) -> Column:
    """The ``yyyyMM`` month ``months`` away from ``year_month``."""
    return F.date_format(F.add_months(month_start(year_month), months), "yyyyMM")


def url_origin(url: Column) -> Column:
    """Text before the third ``/``: scheme and host of an absolute URL."""
    return F.substring_index(url, "/", 3)


def url_host(url: Column) -> Column:
    """Text after the first ``://`` up to the next ``/``, ``?`` or ``#``; empty without ``://``."""
    return F.regexp_extract(url, "://([^/?#]*)", 1)


def falsy_to_null(value: Column, keep_zeros: bool = False) -> Column:
    """Zero becomes NULL, so a measured 0 is stored as missing; with ``keep_zeros`` it stays."""
    return value if keep_zeros else F.when(value != 0, value)


def empty_to_null(text: Column) -> Column:
    """The empty string becomes NULL."""
    return F.when(text != "", text)


def truncate_bytes(value: Column) -> Column:
    """Truncate a double toward zero; a result of 0 (or none) is NULL: 0.9 -> NULL."""
    whole = value.try_cast("long")
    return F.when(whole != 0, whole)
