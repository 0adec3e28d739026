"""Date and time expressions. They use epoch microseconds and explicit time zones, never the session time zone."""

from __future__ import annotations

from datetime import date, datetime, time, timedelta, timezone
from zoneinfo import ZoneInfo

from meterflow.functions.sql import all_of, from_micros, literal, to_micros

# Durations in microseconds.
SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR


def span(duration: timedelta) -> int:
    """Convert a duration to microseconds."""
    return duration // timedelta(microseconds=1)


def add_micros(ts: str, micros: int | str) -> str:
    """Add a number of microseconds to a timestamp."""
    return f"timestamp_micros(unix_micros({ts}) + ({micros}))"


def floor_to(micros: str, width: int | str) -> str:
    """Round `micros` down to a multiple of `width`."""
    return f"({micros} - pmod({micros}, {width}))"


def bucket_start(ts: str, width: int | str) -> str:
    """Round a timestamp down to the start of its UTC bucket of `width` microseconds."""
    return f"timestamp_micros({floor_to(f'unix_micros({ts})', width)})"


def _local_micros(ts: str, zone: str) -> str:
    return f"unix_micros({ts if zone == 'UTC' else f'from_utc_timestamp({ts}, {literal(zone)})'})"


def to_local_date(ts: str, zone: str = "UTC") -> str:
    """Return the calendar date of a timestamp in the given time zone."""
    return (
        f"date_from_unix_date(int({floor_to(_local_micros(ts, zone), DAY)} div {DAY}))"
    )


def to_local_hour(ts: str, zone: str) -> str:
    """Return the hour of day (0-23) of a timestamp in the given time zone."""
    return f"(pmod({_local_micros(ts, zone)}, {DAY}) div {HOUR})"


def hour_start(ts: str, zone: str) -> str:
    """Truncate a timestamp to the hour in the given time zone."""
    return add_micros(ts, f"-pmod({_local_micros(ts, zone)}, {HOUR})")


def day_start(day: str, zone: str) -> str:
    """Return the timestamp at which a calendar date starts in the given time zone."""
    return (
        f"to_utc_timestamp(timestamp_micros(unix_date({day}) * {DAY}), {literal(zone)})"
    )


def start_of_week(day: str) -> str:
    """Return the Monday that starts the date's week."""
    return f"date_sub({day}, weekday({day}))"


def format_iso_timestamp(ts: str) -> str:
    """Format a timestamp as ISO 8601 in UTC, e.g. 2025-01-02T03:04:05.678901Z."""

    def zero_pad(unit: int, modulus: int, width: int) -> str:
        return (
            f"lpad(string(pmod(unix_micros({ts}), {modulus}) div {unit}), {width}, '0')"
        )

    time_of_day = f"concat_ws(':', {zero_pad(HOUR, DAY, 2)}, {zero_pad(MINUTE, HOUR, 2)}, {zero_pad(SECOND, MINUTE, 2)})"
    return f"concat(string({to_local_date(ts)}), 'T', {time_of_day}, '.', {zero_pad(1, SECOND, 6)}, 'Z')"


def in_time_range(
    ts: str, start: date | None, end: date | None, *, end_included: bool = False
) -> str:
    """Check whether a timestamp is in [start, end), or [start, end] with `end_included`. None means unbounded."""
    return all_of(
        start and f"{ts} >= {literal(start)}",
        end and f"{ts} {'<=' if end_included else '<'} {literal(end)}",
    )


def local_date(dt: datetime, zone: str) -> date:
    """Return the calendar date of a Python datetime in the given time zone."""
    return from_micros(to_micros(dt)).astimezone(ZoneInfo(zone)).date()


def start_of_day(dt: datetime, zone: str, offset_days: int = 0) -> datetime:
    """Return the start of a datetime's day in the given time zone, shifted by `offset_days` calendar days, as UTC."""
    day = local_date(dt, zone) + timedelta(days=offset_days)
    return datetime.combine(day, time(), ZoneInfo(zone)).astimezone(timezone.utc)


def start_of_hour(dt: datetime, zone: str) -> datetime:
    """Truncate a Python datetime to the hour in the given time zone and return it as UTC."""
    return (
        dt.astimezone(ZoneInfo(zone))
        .replace(minute=0, second=0, microsecond=0)
        .astimezone(timezone.utc)
    )


def floor_datetime(dt: datetime, width: int) -> datetime:
    """Round a Python datetime down to the start of its UTC bucket of `width` microseconds."""
    return from_micros(to_micros(dt) // width * width)


def ceil_datetime(dt: datetime, width: int) -> datetime:
    """Return the first UTC bucket boundary at or after a Python datetime."""
    return from_micros(-(-to_micros(dt) // width) * width)
