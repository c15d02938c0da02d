"""Shared first step for cleansed tables: deduplicate records, normalise columns and add a surrogate key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from careops.functions import clean, millisecond_text, surrogate_key
from careops.operators.latest import latest_per_key
from careops.operators.shaping import project, build_normalization_rules

LOAD_TIMESTAMP = millisecond_text("_loaded_at")


def get_latest_versions(staged: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Return the latest row per raw ID by load timestamp.

    Ties are broken by the highest ``record_no``, or by the last ``_source_file`` if the feed has no record numbers.
    """
    tiebreaker = "record_no" if "record_no" in staged.columns else "_source_file"
    return latest_per_key(staged, id_cols, ["_loaded_at", tiebreaker])


def cleanse_latest_records(
    staged: DataFrame,
    id_cols: Sequence[str],
    key_col: str,
    *,
    key_parts: Sequence[str] | None = None,
    codes: str = "",
    text: str = "",
    names: str = "",
) -> DataFrame:
    """Keep the latest version of each record and normalise its columns. Nulls are preserved.

    Records are deduplicated before IDs are normalised, so ``p1`` and ``P1`` remain two records. ``raw_id``
    distinguishes them: it holds the original ID or, for a composite key, a JSON array of the original values.

    Args:
        staged: A staged feed.
        id_cols: The natural key columns that identify a record.
        key_col: The name of the surrogate key column.
        key_parts: Expressions used to build the surrogate key. Defaults to the raw IDs and the load timestamp.
        codes: Additional ID and code columns to trim and upper-case.
        text: Free-text columns to trim.
        names: Name columns to trim and capitalise.
    """
    exprs = {
        key_col: surrogate_key(*(key_parts or [*id_cols, LOAD_TIMESTAMP])),
        "raw_id": (
            id_cols[0] if len(id_cols) == 1 else f"to_json(array({', '.join(id_cols)}))"
        ),
    }
    exprs |= {
        column: column
        for column in staged.columns
        if column not in ("_loaded_at", "_source_file")
    }
    exprs |= {column: clean(column) for column in (*id_cols, "source_system")}
    exprs |= build_normalization_rules(codes=codes, text=text, names=names)
    return project(
        get_latest_versions(staged, id_cols),
        **exprs,
        loaded_timestamp="_loaded_at",
        source_file="_source_file",
    )
