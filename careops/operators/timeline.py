"""Backward and forward as-of lookups per key that avoid range joins and handle skewed keys."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.functions import hour_number, microsecond_number
from careops.operators.joins import (
    ROWS_PER_SALT_BUCKET,
    find_skewed_keys,
    has_small_inputs,
    count_rows_per_key,
    salted_join,
)
from careops.operators.shaping import derive_columns, project, union_by_name, summarize
from careops.sources.scratch import materialize


def with_nearest_value(
    rows: DataFrame,
    key: str,
    time: str,
    value: str,
    output: str,
    *,
    forward: bool = False,
    inclusive: bool = True,
    rows_per_slice: int = ROWS_PER_SALT_BUCKET,
) -> DataFrame:
    """Add a column with the nearest non-null value among earlier (or later) rows with the same key.

    The lookup is a running maximum over a window partitioned by key. That would send all rows of a skewed key through
    one task, so skewed keys are aggregated to their distinct timestamps and windowed by hour. A timestamp with no match
    in its own hour falls back to the value carried over from other hours. The results are then joined back to the rows.

    Args:
        rows: The input DataFrame. Rows with a null key or time neither supply nor receive a value.
        key: The column to partition by.
        time: A date or timestamp column.
        value: The expression to look up. Ties on timestamp resolve to the greatest value.
        output: The name of the added column.
        forward: Search later rows instead of earlier ones.
        inclusive: Whether to include rows with the same timestamp, including the current row.
        rows_per_slice: The row count above which a key is treated as skewed.
    """
    has_key_and_time = f"{key} IS NOT NULL AND {time} IS NOT NULL"
    sign = "-" if forward else ""
    sort_key = f"{sign}{microsecond_number(time)}"
    candidate_expr = f"if({has_key_and_time} AND {value} IS NOT NULL, struct({sort_key} AS position, {value} AS value), NULL)"
    window_frame = f"ORDER BY {sort_key} RANGE BETWEEN UNBOUNDED PRECEDING AND {'CURRENT ROW' if inclusive else '1 PRECEDING'}"
    nearest_expr = f"if({has_key_and_time}, max({candidate_expr}) OVER (PARTITION BY {key} {window_frame}), NULL).value AS {output}"
    if has_small_inputs(rows):
        return rows.selectExpr("*", nearest_expr)

    # Materialize the input to avoid recomputing it, as it is read several times below.
    materialized_df = materialize(rows)
    skewed_keys_df = find_skewed_keys(
        count_rows_per_key(materialized_df, key), key, rows_per_slice
    )
    if skewed_keys_df is None:
        return materialized_df.selectExpr("*", nearest_expr)
    flagged_df = materialized_df.join(
        skewed_keys_df, F.expr(f"{key} <=> _busy_key"), "left"
    )
    non_skewed_result_df = flagged_df.filter("_slices IS NULL").selectExpr(
        *rows.columns, nearest_expr
    )
    skewed_df = project(
        flagged_df.filter("_slices IS NOT NULL"),
        " ".join(rows.columns),
        _instant=f"struct({key}, {time})",
    )

    bucketed_df = derive_columns(
        skewed_df.filter(has_key_and_time), _hour=f"{sign}{hour_number(time)}"
    )
    timestamp_max_df = summarize(
        bucketed_df, f"{key} _hour {time}", _best=f"max({candidate_expr})"
    )
    hourly_max_df = summarize(
        bucketed_df, f"{key} _hour", _best=f"max({candidate_expr})"
    )
    preceding_hours_window = f"PARTITION BY {key} ORDER BY _hour ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    carryover_df = project(
        hourly_max_df,
        f"{key} _hour",
        _carried=f"max(_best) OVER ({preceding_hours_window})",
    )
    lookup_df = timestamp_max_df.join(carryover_df, [key, "_hour"]).selectExpr(
        f"struct({key}, {time}) AS _instant",
        f"coalesce(max(_best) OVER (PARTITION BY {key}, _hour {window_frame}), _carried).value AS {output}",
    )
    skewed_result_df = salted_join(
        skewed_df, lookup_df, "_instant", "left", rows_per_slice=rows_per_slice
    )
    return non_skewed_result_df.unionByName(skewed_result_df.drop("_instant"))


def asof_join(
    rows: DataFrame,
    events_df: DataFrame,
    key: str,
    *,
    time: str,
    event_time: str,
    value: str,
    output: str,
    forward: bool = False,
) -> DataFrame:
    """Add to each row the value of its key's last event at or before its time (or first event at or after it).

    Rows are never duplicated or dropped, and each row is matched to at most one event, with no intermediate fan-out.

    Args:
        rows: The DataFrame to enrich.
        events_df: The events to search.
        key: The join key, present on both sides.
        time: The time column of ``rows``. Dates are treated as midnight.
        event_time: The time column of ``events_df``.
        value: An expression over ``events_df``. Ties on timestamp resolve to the greatest value.
        output: The name of the added column, which is null where no event matches.
        forward: Match the next event instead of the previous one.
    """
    timeline_df = union_by_name(
        [
            project(
                rows, key, _time=f"CAST({time} AS TIMESTAMP_NTZ)", _row="struct(*)"
            ),
            project(
                events_df,
                key,
                _time=f"CAST({event_time} AS TIMESTAMP_NTZ)",
                _value=value,
            ),
        ]
    )
    filled_df = with_nearest_value(
        timeline_df, key, "_time", "_value", output, forward=forward
    )
    return filled_df.filter("_row IS NOT NULL").selectExpr("_row.*", output)
