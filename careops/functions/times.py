"""Arithmetic on dates and timestamps without a time zone (``TIMESTAMP_NTZ``).

Differences count unit boundaries crossed rather than elapsed units: 10:00:59 to 10:16:00 is 16 minutes.
``date_trunc`` and ``timestampdiff`` are avoided because they convert through the session time zone, which shifts
wall-clock times that fall in a daylight saving time gap.
"""

# An epoch in year 1 keeps all offsets non-negative, so integer division always rounds down.
EPOCH = "TIMESTAMP_NTZ '0001-01-01 00:00:00'"

TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d\z"


def _seconds_since_epoch(time: str) -> str:
    return f"CAST(CAST({time} AS TIMESTAMP_NTZ) - {EPOCH} AS BIGINT)"


def hour_number(time: str) -> str:
    """Return the number of whole hours since ``EPOCH``."""
    return f"({_seconds_since_epoch(time)} DIV 3600)"


def microsecond_number(time: str) -> str:
    """Return the number of microseconds since ``EPOCH``, preserving sort order and full precision."""
    return f"CAST(CAST(CAST({time} AS TIMESTAMP_NTZ) - {EPOCH} AS DECIMAL(18, 6)) * 1000000 AS BIGINT)"


def minutes_between(start: str, end: str) -> str:
    """Return the signed number of minute boundaries from ``start`` to ``end``."""
    return (
        f"({_seconds_since_epoch(end)} DIV 60 - {_seconds_since_epoch(start)} DIV 60)"
    )


def hours_between(start: str, end: str) -> str:
    """Return the signed number of hour boundaries from ``start`` to ``end``. Dates are treated as midnight."""
    return f"({hour_number(end)} - {hour_number(start)})"


def days_between(start: str, end: str) -> str:
    """Return the signed number of calendar days from ``start`` to ``end``."""
    return f"CAST(datediff({end}, {start}) AS BIGINT)"


def falls_within(day: str, start: str, days: int) -> str:
    """Check whether ``day`` is between 0 and ``days`` days after ``start``, inclusive. Never returns null."""
    return f"coalesce({day} BETWEEN {start} AND date_add({start}, {days}), false)"


def hour_start(time: str) -> str:
    """Truncate a timestamp to the hour."""
    return (
        f"(CAST(to_date({time}) AS TIMESTAMP_NTZ) + make_dt_interval(0, hour({time})))"
    )


def parse_timestamp(text: str) -> str:
    """Parse ``yyyy-MM-dd HH:mm:ss`` with a space or ``T`` separator. Other formats and invalid dates yield null."""
    return f"if(trim({text}) RLIKE r'{TIMESTAMP_PATTERN}', try_cast({text} AS TIMESTAMP_NTZ), NULL)"
