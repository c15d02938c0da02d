"""Building blocks for incremental loads: high-water marks, upserts and schema evolution.

All key comparisons are null-safe. With plain equality, a row with a null key would be inserted again on every run.
The keys of a large batch are shuffled, never collected to the driver for a broadcast.
"""

import math
from collections.abc import Iterable, Sequence
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from careops.functions import literal
from careops.operators.joins import (
    SMALL_LOOKUP_FRACTION,
    fits_broadcast,
    has_small_inputs,
)
from careops.operators.shaping import derive_columns, project, union_by_name, summarize

# Maximum number of keys to collect and push down as an IN list, and maximum number of ranges to group them into.
MAX_PUSHDOWN_KEYS = 1000
MAX_PUSHDOWN_RANGES = 64

# Maximum Bloom filter size in 64-bit words. A few million values saturate it, which adds false positives but does not
# change results.
BLOOM_FILTER_WORDS = 2**17


def get_high_water_mark(target: DataFrame, column: str) -> datetime | None:
    """Return the latest load timestamp in a table, or None if the table is empty."""
    return target.selectExpr(f"max({column})").first()[0]


def filter_loaded_after(
    rows: DataFrame, column: str, high_water_mark: datetime | None
) -> DataFrame:
    """Return rows loaded strictly after the high-water mark, or all rows if it is None. Uses a literal for pushdown."""
    return (
        rows
        if high_water_mark is None
        else rows.filter(f"{column} > {literal(high_water_mark)}")
    )


def _filter_by_join(
    rows: DataFrame,
    other: DataFrame,
    key: Sequence[str],
    how: str,
    extra_condition: str = "true",
) -> DataFrame:
    condition = " AND ".join(
        [*(f"own.{column} <=> other.{column}" for column in key), extra_condition]
    )
    if not fits_broadcast(other.selectExpr(*key), SMALL_LOOKUP_FRACTION):
        other = other.hint("merge")
    return rows.alias("own").join(other.alias("other"), F.expr(condition), how)


def matching(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key exists in ``other`` (null-safe semi join)."""
    return _filter_by_join(rows, other, key, "left_semi")


def not_matching(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return the rows whose key does not exist in ``other`` (null-safe anti join)."""
    return _filter_by_join(rows, other, key, "left_anti")


def split_by_bloom_filter(
    rows: DataFrame, other: DataFrame, key: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows, without shuffling them, into possible matches and definite non-matches for the keys in ``other``.

    Only the possible matches need an exact join. Uses a size-bounded broadcast Bloom filter on the first key column.
    All rows are possible matches if that column is not a string, or if either side is small enough to join cheaply.
    """
    column = key[0]
    is_string = dict(rows.dtypes)[column] == dict(other.dtypes)[column] == "string"
    if (
        not is_string
        or has_small_inputs(rows)
        or fits_broadcast(other.selectExpr(*key), SMALL_LOOKUP_FRACTION)
    ):
        return rows, rows.limit(0)
    word_index = f"pmod(shiftright(xxhash64({column}), 18), {BLOOM_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, CAST(shiftright(xxhash64({column}), {shift}) & 63 AS INT))"
        for shift in (0, 6, 12)
    )
    bloom_filter = F.broadcast(
        summarize(
            project(other, _word=word_index, _bits=bitmask),
            "_word",
            _bits="bit_or(_bits)",
        )
    )
    might_contain = F.expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0")
    return rows.join(bloom_filter, might_contain, "left_semi"), rows.join(
        bloom_filter, might_contain, "left_anti"
    )


def bloom_semi_join(rows: DataFrame, other: DataFrame, key: Sequence[str]) -> DataFrame:
    """Like :func:`matching`, but for selective joins: only rows that pass a Bloom filter are shuffled."""
    candidates, _ = split_by_bloom_filter(rows, other, key)
    return matching(candidates, other, key)


def filter_newer_than_stored(
    batch: DataFrame, target: DataFrame, key: Sequence[str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the batch rows that have a new key or are strictly newer than the target row with the same key.

    Merging only these rows makes the load idempotent and independent of arrival order.
    """
    batch_recency, target_recency = (
        ", ".join(f"{alias}.{column}" for column in recency_cols)
        for alias in ("own", "other")
    )
    return _filter_by_join(
        batch,
        target,
        key,
        "left_anti",
        f"struct({target_recency}) >= struct({batch_recency})",
    )


def collect_distinct_values(rows: DataFrame, expression: str) -> set:
    """Collect the distinct values of an expression. Intended for low-cardinality values such as days, months or flags."""
    return {value for (value,) in rows.selectExpr(expression).distinct().collect()}


def build_key_predicate(
    batch: DataFrame, key: str, max_keys: int = MAX_PUSHDOWN_KEYS
) -> str:
    """Build a predicate that matches all of the batch's string keys and can be pushed down to a Parquet scan.

    A small batch produces an IN list. A large batch produces a min/max range, so an exact join is still required.
    Keys are hex-encoded, so special characters need no escaping.
    """

    def to_string_expr(hex_key: str) -> str:
        return f"CAST(X'{hex_key}' AS STRING)"

    def build_range(hex_keys: Sequence[str]) -> str:
        return f"({key} >= {to_string_expr(hex_keys[0])} AND {key} <= {to_string_expr(hex_keys[-1])})"

    distinct_keys = {
        hex_key
        for (hex_key,) in batch.selectExpr(f"hex({key})")
        .distinct()
        .limit(max_keys + 1)
        .collect()
    }
    if len(distinct_keys) > max_keys:
        return f"({build_range(batch.selectExpr(f'hex(min({key}))', f'hex(max({key}))').first())} OR {key} IS NULL)"
    null_predicate = f"{key} IS NULL" if None in distinct_keys else "false"
    if not (sorted_keys := sorted(distinct_keys - {None})):
        return null_predicate
    # Parquet can skip row groups using the IN list and its Bloom filters, but needs range predicates to skip pages.
    ranges = " OR ".join(
        map(
            build_range,
            batched(sorted_keys, math.ceil(len(sorted_keys) / MAX_PUSHDOWN_RANGES)),
        )
    )
    return f"({key} IN ({', '.join(map(to_string_expr, sorted_keys))}) AND ({ranges}) OR {null_predicate})"


def lookup_by_keys(target: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Return the target rows whose string key is in the batch, pushing the batch's keys down to the scan."""
    return bloom_semi_join(target.filter(build_key_predicate(batch, key)), batch, [key])


def _row_hash(columns: Iterable[str]) -> str:
    # Spark's hash skips nulls, so include null flags to detect a value moving to an adjacent column.
    hash_inputs = ", ".join(
        f"`{column}`, `{column}` IS NULL" for column in sorted(columns)
    )
    return f"CAST(xxhash64({hash_inputs}) AS DECIMAL(28))"


def compute_partition_digests(rows: DataFrame, partition_col: str) -> dict:
    """Return an order-independent digest of the rows for each value of the partition column."""
    digest = f"concat(count(*), ':', sum({_row_hash(rows.columns)}))"
    return dict(rows.groupBy(partition_col).agg(F.expr(digest)).collect())


def find_changed_keys(
    before: DataFrame, after: DataFrame, key: str, columns: Iterable[str]
) -> DataFrame:
    """Return the keys whose row count or values in ``columns`` changed. Only keys and digests are shuffled."""
    digest = _row_hash({key, *columns})
    signed_digests = union_by_name(
        [project(before, key, digest=f"-{digest}"), project(after, key, digest=digest)]
    )
    return (
        summarize(signed_digests, key, difference="sum(digest)")
        .filter("difference != 0")
        .drop("difference")
    )


def compute_adjustments(expected: DataFrame, current: DataFrame, key: str) -> DataFrame:
    """Return the non-zero deltas from the current totals to the expected totals. All non-key columns must be sums."""
    sum_columns = [column for column in expected.columns if column not in key.split()]
    signed_totals = union_by_name(
        [
            expected,
            derive_columns(current, **{name: f"-{name}" for name in sum_columns}),
        ]
    )
    deltas = summarize(
        signed_totals, key, **{name: f"sum({name})" for name in sum_columns}
    )
    return deltas.filter(" OR ".join(f"{name} != 0" for name in sum_columns)).select(
        expected.columns
    )


def diff_schemas(target_schema: StructType, batch_schema: StructType) -> dict[str, str]:
    """Map each column where the batch schema differs from the target's to ``added``, ``removed`` or ``retyped``."""
    before, after = (
        {field.name: field.dataType.simpleString() for field in schema}
        for schema in (target_schema, batch_schema)
    )
    return {
        name: (
            "added"
            if name not in before
            else "removed" if name not in after else "retyped"
        )
        for name in before | after
        if before.get(name) != after.get(name)
    }


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Conform ``df`` to a schema: fill added columns with null, drop removed columns and cast retyped columns."""
    changes = diff_schemas(df.schema, schema)

    def build_column_expr(field: StructField) -> str:
        quoted_name = f"`{field.name}`"
        if field.name not in changes:
            return quoted_name
        source = "NULL" if changes[field.name] == "added" else quoted_name
        return f"CAST({source} AS {field.dataType.simpleString()}) AS {quoted_name}"

    return df.selectExpr(*map(build_column_expr, schema))


def upsert(target: DataFrame, batch: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert the batch into the target by key, using the batch's schema. Unmatched target rows are kept."""
    return not_matching(align_to_schema(target, batch.schema), batch, key).unionByName(
        batch
    )
