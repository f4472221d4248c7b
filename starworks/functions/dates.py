"""Date expressions: strict parsing, integer date keys and calendar attributes.

All of them are native Spark expressions, so they stay inside whole-stage codegen.
None depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_DATE = "yyyy-MM-dd"
#: The whole text, without a line break at its end.
_ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def parse_date(text: Column | str, fmt: str = ISO_DATE) -> Column:
    """The date named by ``text`` when it is exactly ``yyyy-MM-dd`` and a real calendar
    date; NULL for any other text (blanks, other layouts, 2025-02-30, empty).

    Text of that layout is cast, which takes a fraction of the time that a formatter needs."""
    c = F.col(text) if isinstance(text, str) else text
    if fmt == ISO_DATE:
        return F.when(c.rlike(_ISO_DATE_TEXT), c.try_cast("date"))
    return F.try_to_date(c, fmt)


def date_key(d: Column | str) -> Column:
    """Integer yyyymmdd of a date."""
    c = F.col(d) if isinstance(d, str) else d
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def date_from_key(k: Column | str) -> Column:
    c = F.col(k) if isinstance(k, str) else k
    return F.make_date(
        F.floor(c / 10000).cast("int"), (F.floor(c / 100) % 100).cast("int"), (c % 100).cast("int")
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / 86400).cast("int"))


def utc_midnight(d: Column | str) -> Column:
    """00:00 UTC of a date, as a timestamp instant."""
    c = F.col(d) if isinstance(d, str) else d
    return F.timestamp_seconds(F.unix_date(c).cast("long") * 86400)


def iso_week_start(d: Column | str) -> Column:
    """The Monday of the ISO week holding ``d``."""
    c = F.col(d) if isinstance(d, str) else d
    return F.date_sub(c, (F.dayofweek(c) + 5) % 7)


def calendar_columns(d: Column | str) -> list[Column]:
    """The calendar attributes of a date, named as the calendar dimension names them.

    Month and day names are the full English names; week_of_year is the ISO 8601 week
    while year stays the calendar year; Saturday and Sunday are the weekend.
    """
    c = F.col(d) if isinstance(d, str) else d
    return [
        date_key(c).alias("date_key"),
        c.alias("full_date"),
        F.dayofmonth(c).cast("short").alias("day"),
        F.month(c).cast("short").alias("month"),
        F.date_format(c, "MMMM").alias("month_name"),
        F.quarter(c).cast("short").alias("quarter"),
        F.year(c).cast("short").alias("year"),
        F.weekofyear(c).cast("short").alias("week_of_year"),
        F.date_format(c, "EEEE").alias("day_of_week"),
        F.dayofweek(c).isin(1, 7).alias("is_weekend"),
    ]
