"""Parse the service's date and timestamp strings. Results never depend on the run date."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

DAYS_PER_YEAR = 365.25

# Supported date formats. Year 0000 is invalid.
_YEAR_PATTERN = "(?!0000)[0-9]{4}"
_YEAR_FIRST_PATTERN = rf"\A{_YEAR_PATTERN}(-[0-9]{{1,2}}){{0,2}}\z"
_DAY_FIRST_PATTERN = rf"\A([0-9]{{1,2}})([-/.])([0-9]{{1,2}})\2({_YEAR_PATTERN})\z"
_TIMESTAMP_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\dT\d\d:\d\d:\d\d(Z|[+-]\d\d:\d\d)\z"


def parse_date(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Parse `text` as a date, returning null if it is invalid or in an unsupported format.

    Tries yyyy-M-d, yyyy-M, yyyy, d/M/yyyy, d-M-yyyy and d.M.yyyy, then `extra_formats`
    (Spark datetime patterns). A missing month or day defaults to 1. The input is not trimmed.
    """
    year_first = F.when(text.rlike(_YEAR_FIRST_PATTERN), text).when(
        text.rlike(_DAY_FIRST_PATTERN),
        F.regexp_replace(text, _DAY_FIRST_PATTERN, "$4-$3-$1"),
    )
    return F.coalesce(
        year_first.try_cast("date"),
        *[F.try_to_date(text, fmt) for fmt in extra_formats],
    )


def detect_date_format(text: Column, extra_formats: Sequence[str] = ()) -> Column:
    """Return the `parse_date` format: full, year_month, year, day_first, custom or invalid."""
    builtin_format = (
        F.when(text.rlike(_DAY_FIRST_PATTERN), "day_first")
        .when(text.like("%-%-%"), "full")
        .when(text.contains("-"), "year_month")
        .otherwise("year")
    )
    return (
        F.when(parse_date(text).isNotNull(), builtin_format)
        .when(parse_date(text, extra_formats).isNotNull(), "custom")
        .when(text.isNotNull(), "invalid")
    )


def parse_timestamp(text: Column) -> Column:
    """Parse yyyy-MM-ddTHH:mm:ss followed by Z, +HH:MM or -HH:MM, returning null if invalid."""
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ltz"))


def duration_years(start: Column, end: Column) -> Column:
    """Return the years from `start` to `end`, negative if `end` is earlier."""
    return F.datediff(end, start) / DAYS_PER_YEAR


def period_start(timestamp: Column, seconds: int) -> Column:
    """Floor `timestamp` to a UTC interval of `seconds`, regardless of the session time zone."""
    micros = F.unix_micros(timestamp)
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(seconds * 1_000_000)))


def utc_day(timestamp: Column) -> Column:
    """Return the UTC date of `timestamp`, regardless of the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / 86_400).cast("int")
    )
