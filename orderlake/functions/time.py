"""Event-time reading that never depends on the session time zone.

Tills type times in two formats: ``yyyy-MM-dd HH:mm:ss`` and ``MM/dd/yyyy HH:mm``.
Leading zeros are optional, the year has four digits, surrounding U+0020 spaces are
ignored and only valid calendar values count. Anything else reads as NULL.

The shape is checked with an anchored regular expression; a value of the first shape
is then cast to ``timestamp_ntz`` with ``try_cast`` (which returns NULL for impossible
dates and times), and a value of the second shape is first rearranged into the first
by one regular-expression replacement. Casting to a zone-less type keeps the result
free of the session zone: no daylight-saving gap can shift a value. Every step is a
built-in expression, so parsing stays inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regular expressions; \z anchors at the very end, so a trailing newline fails.
YMD_HMS = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{1,2}:[0-9]{1,2}:[0-9]{1,2}\z"
MDY_HM = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) ([0-9]{1,2}):([0-9]{1,2})\z"
MDY_AS_YMD = "$3-$1-$2 $4:$5:00"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def _trimmed(col: Column | str) -> Column:
    return F.btrim(_c(col), F.lit(" "))


def _ymd_hms(text: Column) -> Column:
    return text.try_cast("timestamp_ntz")


def _mdy_hm(text: Column) -> Column:
    return F.regexp_replace(text, MDY_HM, MDY_AS_YMD).try_cast("timestamp_ntz")


def parse_event_time(col: Column | str) -> Column:
    """Read a raw event time as ``timestamp_ntz``: first format, else second, else NULL."""
    text = _trimmed(col)
    return (
        F.when(text.rlike(YMD_HMS), _ymd_hms(text))
        .when(text.rlike(MDY_HM), _mdy_hm(text))
        .cast("timestamp_ntz")
    )


def event_time_format(col: Column | str) -> Column:
    """Classify a raw event time as ``ymd_hms``, ``mdy_hm`` or ``unparsed``.

    A value is of a format only when it reads as a valid time in it, so an
    impossible date of the right shape is ``unparsed``.
    """
    text = _trimmed(col)
    return (
        F.when(text.rlike(YMD_HMS) & _ymd_hms(text).isNotNull(), F.lit("ymd_hms"))
        .when(text.rlike(MDY_HM) & _mdy_hm(text).isNotNull(), F.lit("mdy_hm"))
        .otherwise(F.lit("unparsed"))
    )


def month_of(col: Column | str) -> Column:
    """First day of the month of a zone-less timestamp, as a date."""
    return F.trunc(_c(col).cast("date"), "month")


def utc_date(col: Column | str) -> Column:
    """UTC calendar date of an instant (``timestamp``), whatever the session zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(col)) / F.lit(86_400_000_000)).cast("int"))


def epoch_micros_ntz(col: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a zone-less timestamp read as UTC."""
    col = _c(col)
    seconds = F.unix_date(col.cast("date")).cast("long") * 86_400 + F.hour(col) * 3_600 + F.minute(col) * 60
    return seconds * 1_000_000 + (F.date_part(F.lit("SECOND"), col) * 1_000_000).cast("long")
