"""SCD Type 2 history: one row per record version, valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive)."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame

from careops.functions import literal, surrogate_key
from careops.operators.merging import align_to_schema
from careops.operators.shaping import derive_columns
from careops.operators.timeline import with_nearest_value


def open_versions(snapshot: DataFrame, key: str, snapshot_time: datetime) -> DataFrame:
    """Convert each snapshot row into an open version that is valid from ``snapshot_time``."""
    return derive_columns(
        snapshot,
        version_id=surrogate_key(key, literal(snapshot_time.isoformat())),
        valid_from=literal(snapshot_time),
        valid_to="CAST(NULL AS TIMESTAMP_NTZ)",
        is_current="true",
        end_reason="CAST(NULL AS STRING)",
    )


def apply_snapshot(
    current: DataFrame,
    snapshot: DataFrame,
    key: str,
    tracked: Sequence[str],
    snapshot_time: datetime,
) -> DataFrame:
    """Merge a snapshot into the open SCD Type 2 versions.

    A new key opens a version. A change in a tracked column closes the open version as ``changed`` and opens a new one.
    A key missing from the snapshot has its version closed as ``deleted``. Changes to untracked columns are ignored.
    Closed versions are immutable and need not be read, so the cost does not grow with the length of the history.

    Args:
        current: The open versions.
        snapshot: The latest state of the records, with one row per non-null key.
        key: The business key column.
        tracked: Columns to compare for changes, using null-safe equality.
        snapshot_time: When the snapshot was taken. Must be later than the start of every open version.

    Returns:
        The rows that replace ``current``: unchanged, newly closed and newly opened versions.
    """
    new_versions = open_versions(snapshot, key, snapshot_time)
    state = f"struct({', '.join(tracked)})"
    window = f"(PARTITION BY {key} ORDER BY valid_from)"
    compared = derive_columns(
        align_to_schema(current, new_versions.schema).unionByName(new_versions),
        _continued=f"{state} <=> lead({state}) OVER {window}",
        _redundant=f"{state} <=> lag({state}) OVER {window}",
        _still_there=f"lead({key}) OVER {window} IS NOT NULL",
    )
    should_close = f"valid_from < {literal(snapshot_time)} AND NOT _continued"
    return derive_columns(
        compared.filter("NOT _redundant"),
        valid_to=f"if({should_close}, {literal(snapshot_time)}, NULL)",
        is_current=f"NOT ({should_close})",
        end_reason=f"if({should_close}, if(_still_there, 'changed', 'deleted'), NULL)",
    ).drop("_continued", "_redundant", "_still_there")


def versions_from_changes(
    change_log: DataFrame, key: str, time_col: str, tracked: Sequence[str]
) -> DataFrame:
    """Build SCD Type 2 history from a change log with at most one row per key and timestamp.

    A version starts at each key's first row and at every row whose tracked values differ from the previous row's.
    """
    states = change_log.selectExpr(
        key, f"{time_col} AS valid_from", f"struct({', '.join(tracked)}) AS state"
    )
    with_previous = with_nearest_value(
        states, key, "valid_from", "state", "previous", inclusive=False
    )
    changes = with_previous.filter("NOT (state <=> previous)").drop("previous")
    versions = with_nearest_value(
        changes,
        key,
        "valid_from",
        "valid_from",
        "valid_to",
        forward=True,
        inclusive=False,
    )
    return versions.selectExpr(
        key, "valid_from", "valid_to", "valid_to IS NULL AS is_current", "state.*"
    )
