"""Count the active periods on each day with a sweep line, without exploding date ranges or self-joining.

Each period emits +1 on its first day and -1 on the day after its last. These deltas are aggregated per key and day
before any window function runs, so even a heavily skewed key has at most one row per calendar day.
"""

from pyspark.sql import DataFrame

from careops.operators.shaping import derive_columns, summarize


def day_window(key: str) -> str:
    """Return an ``OVER`` clause partitioned by the space-separated ``key`` columns and ordered by ``day``."""
    return f"OVER (PARTITION BY {', '.join(key.split())} ORDER BY day)"


def compute_period_deltas(
    periods: DataFrame, key: str, start_col: str, end_col: str, at_least: int = 1
) -> DataFrame:
    """Return one row per key and ``day`` that is the first day of a period or the day after its last.

    ``step`` is the net change in the number of active periods. ``change`` is 1 when that number reaches ``at_least``,
    -1 when it drops below, and 0 otherwise. A period runs from ``start_col`` through ``end_col`` inclusive, and is
    open-ended if the end is null. Periods that have a null start or end before they start are ignored.
    """
    boundaries = periods.filter(
        f"{start_col} <= coalesce({end_col}, {start_col})"
    ).selectExpr(
        *key.split(),
        f"stack(2, {start_col}, 1, date_add({end_col}, 1), -1) AS (day, step)",
    )
    deltas = summarize(
        boundaries.filter("day IS NOT NULL"), f"{key} day", step="sum(step)"
    )
    active_count = f"sum(step) {day_window(key)}"
    return derive_columns(
        deltas,
        change=f"if({active_count} >= {at_least}, 1, 0) - if({active_count} - step >= {at_least}, 1, 0)",
    )
