"""Date and time expressions: days since 1900, spud dates, run dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from liftwise.functions.clean import col_of

# English month abbreviations of DD-MON-RR text, January first.
MONTHS = ("JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC")

# Two-digit years below this pivot are 20xx, the others 19xx.
CENTURY_PIVOT = 50

ORIGIN = "1900-01-01 00:00:00"

DD_MON_RR = r"^(\d{2})-([A-Za-z]{3})-(\d{2})$"


def days_since_1900(ts) -> Column:
    """Fractional days from 1900-01-01 00:00 to a zone-less timestamp, in double precision."""
    seconds = F.timestamp_diff("SECOND", F.lit(ORIGIN).cast("timestamp_ntz"), col_of(ts))
    return seconds.cast("double") / F.lit(86400.0)


def date_days_since_1900(d) -> Column:
    """Whole days from 1900-01-01 to a date, as double."""
    return F.datediff(col_of(d), F.lit("1900-01-01").cast("date")).cast("double")


def parse_dd_mon_rr(text) -> Column:
    """Read 'DD-MON-RR' (month in any case); years 00-49 are 20xx, 50-99 are 19xx.

    Text not of that form, or naming a day that does not exist, gives NULL.
    """
    t = col_of(text)
    day = F.regexp_extract(t, DD_MON_RR, 1)
    mon = F.upper(F.regexp_extract(t, DD_MON_RR, 2))
    yy = F.regexp_extract(t, DD_MON_RR, 3).cast("int")
    month = F.array_position(F.array(*[F.lit(m) for m in MONTHS]), mon)
    year = F.when(yy < CENTURY_PIVOT, yy + 2000).otherwise(yy + 1900)
    iso = F.format_string("%04d-%02d-%s", year, month.cast("int"), day)
    return F.when(t.rlike(DD_MON_RR) & (month > 0), F.try_to_date(iso, "yyyy-MM-dd"))


def utc_date(ts) -> Column:
    """Calendar date in UTC of a zoned timestamp, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(col_of(ts), F.current_timezone()))


def minutes_between(earlier, later) -> Column:
    """Minutes, with fraction, from one timestamp to another."""
    return (F.unix_micros(col_of(later)) - F.unix_micros(col_of(earlier))).cast("double") / F.lit(6e7)
