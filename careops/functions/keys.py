"""Deterministic surrogate keys."""

KEY_SEPARATOR = "||"


def surrogate_key(*parts: str) -> str:
    """Return the SHA-256 hex digest of the string parts joined by ``||``, or null if any part is null."""
    concat_args = f", '{KEY_SEPARATOR}', ".join(parts)
    return f"sha2(concat({concat_args}), 256)"


def millisecond_text(time: str) -> str:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss.SSS`` for use in a surrogate key.

    Uses a plain cast because ``date_format`` would make keys depend on the session time zone.
    """
    time_str = f"CAST({time} AS STRING)"
    return f"concat(substr({time_str}, 1, 19), '.', rpad(substr({time_str}, 21, 3), 3, '0'))"
