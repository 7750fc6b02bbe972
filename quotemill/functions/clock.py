"""Arithmetic on UTC ``TIMESTAMP_NTZ`` values, independent of the session time zone.

``date_trunc``, ``date_format`` and ``unix_micros`` first convert to the session time zone, which
shifts any timestamp that falls in a daylight-saving gap. These expressions avoid that conversion.
"""

from datetime import UTC, datetime, timedelta


def utc_now() -> datetime:
    """Return the current UTC time as a naive datetime."""
    return datetime.now(UTC).replace(tzinfo=None)


def timestamp(moment: datetime) -> str:
    """Return a UTC ``TIMESTAMP_NTZ`` literal for ``moment``. Naive datetimes are assumed to be UTC."""
    if moment.tzinfo:
        moment = moment.astimezone(UTC).replace(tzinfo=None)
    return f"TIMESTAMP_NTZ '{moment.isoformat(sep=' ')}'"


def interval(duration: timedelta) -> str:
    """Return an ``INTERVAL`` literal for ``duration``."""
    return f"INTERVAL '{duration.total_seconds():.6f}' SECOND"


def hour_start(moment: str) -> str:
    """Truncate a timestamp to the hour."""
    return (
        f"(cast(date({moment}) AS timestamp_ntz) + make_dt_interval(0, hour({moment})))"
    )


def minute_start(moment: str) -> str:
    """Truncate a timestamp to the minute."""
    return f"({hour_start(moment)} + make_dt_interval(0, 0, minute({moment})))"


def week_start(day: str) -> str:
    """Return the Monday of the week containing ``day``."""
    return f"date_sub({day}, weekday({day}))"


def seconds_between(start: str, end: str) -> str:
    """Return the elapsed time from ``start`` to ``end`` in fractional seconds."""
    return f"double(cast({end} - {start} AS decimal(20, 6)))"


def compact_time(moment: str) -> str:
    """Format a timestamp as ``yyyyMMdd-HHmmss``, truncated to whole seconds."""
    return f"translate(left(string({moment}), 19), ' -:', '-')"
