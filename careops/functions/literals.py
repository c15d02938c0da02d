"""Conversion of Python values to Spark SQL literals."""

from datetime import date, datetime


def literal(value: str | int | float | date | datetime | None) -> str:
    """Format a value as a SQL literal. A datetime becomes a ``TIMESTAMP_NTZ``."""
    if value is None:
        return "NULL"
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'"
    if isinstance(value, date):
        return f"DATE '{value.isoformat()}'"
    if isinstance(value, str):
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    if isinstance(value, float):
        return f"{value!r}D"
    return str(value)


def today(as_of: datetime) -> str:
    """Return the date of ``as_of`` as a literal, which allows constant folding and predicate pushdown."""
    return literal(as_of.date())
