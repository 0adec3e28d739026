"""Default job parameters. No job reads the system clock, so every run is reproducible."""

from datetime import datetime, timezone


def utc(*components: int) -> datetime:
    """Build a UTC datetime from year, month, day and optional time components."""
    return datetime(*components, tzinfo=timezone.utc)


# Time zone that defines calendar days for customer billing and reporting. Reliability metrics use UTC.
BUSINESS_ZONE = "Asia/Shanghai"

# Default reporting time for jobs called without `now`. Scheduled runs pass their own.
AS_OF = utc(2025, 1, 10, 12)
