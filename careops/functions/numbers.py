"""Expressions for ratios and for parsing numeric strings."""

DECIMAL_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)\z"


def ratio(part: str, whole: str) -> str:
    """Return the unrounded quotient as a double, or null when the divisor is 0."""
    return f"try_divide(CAST({part} AS DOUBLE), {whole})"


def rounded_ratio(part: str, whole: str, decimals: int) -> str:
    """Divide two integers, rounding half away from zero. Returns null unless the divisor is positive.

    Rounding uses integer arithmetic because floating-point error can round an exact tie in the wrong direction.
    """
    part = f"CAST({part} AS BIGINT)"
    whole = f"CAST({whole} AS BIGINT)"
    scale = 10**decimals
    adjusted_numerator = f"{2 * scale} * {part} + if({part} < 0, -{whole}, {whole})"
    return (
        f"if({whole} > 0, (({adjusted_numerator}) DIV (2 * {whole})) / {scale}D, NULL)"
    )


def parse_whole_number(text: str) -> str:
    """Parse a plain decimal as an integer, rounding half away from zero (``12.5`` is 13). Null if invalid or too large."""
    return f"if(trim({text}) RLIKE r'{DECIMAL_PATTERN}', try_cast(try_cast({text} AS DECIMAL(18, 0)) AS INT), NULL)"
