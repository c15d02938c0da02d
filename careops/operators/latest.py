"""Deduplicate records to one row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row per key according to the given ``ORDER BY`` terms. Null is treated as a regular key.

    Spark applies the one-row limit both before and after the shuffle, so even a key with many versions shuffles at most
    one row per input split. The window is partitioned by the key's hash first so that both sorts mostly compare a
    single integer; IDs tend to share a long prefix, which makes them slow to compare.
    """
    key_columns = ", ".join(key)
    row_number = f"row_number() OVER (PARTITION BY xxhash64({key_columns}), {key_columns} ORDER BY {', '.join(order_by)})"
    return (
        df.selectExpr("*", f"{row_number} AS _place")
        .filter("_place = 1")
        .drop("_place")
    )


def latest_per_key(
    df: DataFrame, key: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``recency_cols``. Null is treated as greater than any value."""
    return first_per_key(
        df, key, [f"{column} DESC NULLS FIRST" for column in recency_cols]
    )
