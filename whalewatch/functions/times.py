"""Timestamp parsing and arithmetic in UTC, independent of the session and system time zones."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone

from pyspark.sql import Column
from pyspark.sql import functions as F

from whalewatch.functions.numbers import floor_div

TIME_SCALES = ("AllTime", "YearMonth", "YearQuarter", "HalfYear", "FullYear")

_EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)

# Regex fragments for the supported timestamp formats.
_ISO_DATE = r"(?!0000)\d{4}-\d\d-\d\d"
_US_DATE = r"\d\d/\d\d/(?!0000)\d{4}"
_TIME_OF_DAY = r"\d\d:\d\d:\d\d"
_FRACTION = r"(?:\.\d{1,6})?"
_ZONE = r"(?:Z| UTC|[+-]\d\d:\d\d)"


def utc(moment: str | date | datetime) -> datetime:
    """Convert a date, datetime or ISO string to a UTC datetime. Naive values are treated as UTC."""
    if not isinstance(moment, datetime):
        moment = datetime.fromisoformat(str(moment))
    if moment.tzinfo is None:
        return moment.replace(tzinfo=timezone.utc)
    return moment.astimezone(timezone.utc)


def date_spine(
    start_date: str | date, end_date: str | date, step_days: int = 7
) -> tuple[datetime, ...]:
    """Return UTC datetimes from `start_date` to `end_date` inclusive, `step_days` days apart."""
    if step_days < 1:
        raise ValueError("the step must be at least one day")
    start = utc(start_date)
    offsets = range(0, (utc(end_date) - start).days + 1, step_days)
    return tuple(start + timedelta(days=offset) for offset in offsets)


def micros(value: datetime | timedelta) -> int:
    """Convert a duration to microseconds, or a datetime to microseconds since the epoch."""
    duration = utc(value) - _EPOCH if isinstance(value, datetime) else value
    return duration // timedelta(microseconds=1)


def in_range(column: str, start: datetime, end: datetime) -> Column:
    """Return `start <= column < end` in a form that supports Parquet predicate pushdown."""
    return (F.col(column) >= utc(start)) & (F.col(column) < utc(end))


def add_duration(timestamp: Column | str, duration: timedelta) -> Column:
    """Add a fixed duration to a timestamp. Adding an interval would be affected by DST."""
    return F.timestamp_micros(F.unix_micros(timestamp) + micros(duration))


def whole_days_between(start: Column | str, end: Column | str) -> Column:
    """Count the 24-hour days from `start` to `end`, rounding down (minus one hour yields -1)."""
    return floor_div(
        F.unix_micros(end) - F.unix_micros(start), micros(timedelta(days=1))
    )


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    epoch_days = floor_div(F.unix_micros(timestamp), micros(timedelta(days=1)))
    return F.date_from_unix_date(epoch_days.cast("int"))


def period_number(epoch_micros: Column, length: timedelta) -> Column:
    """Return the index of the fixed-length period containing a timestamp, counted from the epoch."""
    return floor_div(epoch_micros, micros(length))


def snap_to_hour_grid(timestamp: Column | str) -> Column:
    """Snap a timestamp to the middle of its hour, unless it is exactly on the hour.

    This preserves the result of any comparison with an hour boundary.
    """
    hour = micros(timedelta(hours=1))
    remainder = F.pmod(F.unix_micros(timestamp), F.lit(hour))
    return F.timestamp_micros(
        F.unix_micros(timestamp)
        + F.when(remainder > 0, hour // 2 - remainder).otherwise(0)
    )


def utc_month(timestamp: Column | str) -> Column:
    """Return the first day of a timestamp's UTC month."""
    return F.trunc(utc_date(timestamp), "month")


def period_label(day: Column | str, time_scale: str) -> Column:
    """Return a date's period label: `All Time`, `2021-03`, `2021-Q1`, `2021-H1` or `2021`.

    A null date yields `All Time` for the `AllTime` scale and null for all other scales.
    """
    if time_scale == "AllTime":
        return F.lit("All Time")
    if time_scale == "YearMonth":
        return F.date_format(day, "yyyy-MM")
    if time_scale == "YearQuarter":
        return F.date_format(day, "yyyy-'Q'Q")
    if time_scale == "HalfYear":
        half = F.when(F.month(day) <= 6, "-H1").otherwise("-H2")
        return F.concat(F.date_format(day, "yyyy"), half)
    if time_scale == "FullYear":
        return F.date_format(day, "yyyy")
    raise ValueError(
        f"unknown time scale {time_scale!r}; choose from {', '.join(TIME_SCALES)}"
    )


def explode_periods(day: Column | str, time_scales: Sequence[str]) -> Column:
    """Generate `time_scale` and `period_label`, one row per scale; see `period_label`."""
    labels = [
        F.struct(
            F.lit(scale).alias("time_scale"),
            period_label(day, scale).alias("period_label"),
        )
        for scale in time_scales
    ]
    return F.inline(F.array(*labels))


def local_time_to_utc(local_time: Column | str, zone: str = "UTC") -> Column:
    """Convert a timezone-naive timestamp, interpreted as local time in `zone`, to a UTC instant."""
    utc_ntz = F.convert_timezone(F.lit(zone), F.lit("UTC"), local_time)
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, utc_ntz))


def parse_timestamp(column: Column | str, strict: bool = False) -> Column:
    """Parse mixed-format timestamp strings. Values without a time zone are treated as UTC.

    After trimming spaces, three formats are supported: `yyyy-MM-dd`, `MM/dd/yyyy HH:mm:ss`, and
    `yyyy-MM-dd HH:mm:ss` with a space or `T`, optional fractional seconds and an optional zone.
    Anything else yields null, or fails the job if `strict` is set. Null input is never an error.
    """
    text = F.trim(column)
    iso_pattern = f"{_ISO_DATE}[ T]{_TIME_OF_DAY}{_FRACTION}"
    normalized = (
        F.when(text.rlike(rf"^{iso_pattern}{_ZONE}\z"), text)
        .when(text.rlike(rf"^{iso_pattern}\z"), F.concat(text, F.lit("Z")))
        .when(text.rlike(rf"^{_ISO_DATE}\z"), F.concat(text, F.lit(" 00:00:00Z")))
        .when(
            text.rlike(rf"^{_US_DATE} {_TIME_OF_DAY}\z"),
            F.regexp_replace(text, "^(..)/(..)/(....)(.*)", "$3-$1-$2$4Z"),
        )
    )
    parsed = normalized.try_cast("timestamp")
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("unreadable time text: "), text))
    return F.coalesce(parsed, F.when(text.isNotNull(), parse_error))
