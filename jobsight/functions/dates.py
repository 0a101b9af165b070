"""Date parsing and posting-age expressions (UTC throughout)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date texts, read as UTC:
#   YYYY-MM-DD
#   YYYY-MM-DD HH:MM:SS or YYYY-MM-DDTHH:MM:SS, optionally with fractional
#   seconds (kept to the microsecond), optionally ending in 'Z' or '+00:00'
#   YYYYMMDD
_DASHED = r"^\d{4}-\d{2}-\d{2}([ T]\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|\+00:00)?)?$"
_COMPACT = r"^\d{8}$"

_MICROS_PER_DAY = 86_400_000_000


def parse_utc(col: Column) -> Column:
    """Parse a posting date text to a UTC timestamp; anything else is null.

    A gate regex accepts only the forms above; the strict datetime parser
    then rejects impossible calendar dates (month 13, 30 February, day 00).
    """
    canonical = F.regexp_replace(F.regexp_replace(col, "T", " "), r"(Z|\+00:00)$", "")
    canonical = F.regexp_replace(canonical, r"(\.\d{6})\d+$", "$1")
    # The offset is parsed too, so the session's time zone plays no part.
    dashed = F.try_to_timestamp(F.concat(canonical, F.lit("Z")), F.lit("yyyy-MM-dd[ HH:mm:ss[.SSSSSS]]X"))
    compact = F.try_to_timestamp(F.concat(col, F.lit("Z")), F.lit("yyyyMMddX"))
    return F.when(col.rlike(_DASHED), dashed).when(col.rlike(_COMPACT), compact)


def whole_days_between(start: Column, end: Column) -> Column:
    """Floor of (end - start) in days of 86,400 seconds; null if either is null.

    23:00 to 01:00 the next day is 0 days, and one hour backwards is -1.
    """
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(_MICROS_PER_DAY)).cast("bigint")


def utc_day(col: Column) -> Column:
    """The day of a timestamp in UTC, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / F.lit(86_400)).cast("int"))


def period_of_file(col: Column) -> Column:
    """First day of the month named by the first YYYY-MM in a file name."""
    ym = F.regexp_extract(col, r"(\d{4}-\d{2})", 1)
    return F.try_to_date(F.concat(ym, F.lit("-01")), "yyyy-MM-dd")


def period_of_path(col: Column) -> Column:
    """First day of the month of the first 20YY-MM in a path with a valid month.

    Paths without such a match (an undated folder, month 13) give null.
    """
    ym = F.regexp_extract(col, r"(20\d{2}-(0[1-9]|1[0-2]))", 1)
    return F.when(ym != "", F.to_date(F.concat(ym, F.lit("-01")), "yyyy-MM-dd"))
