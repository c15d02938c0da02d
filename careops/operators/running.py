"""Running aggregates per key, for skewed keys that are too large to sort in a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from careops.operators.joins import (
    has_small_inputs,
    repartition_if_needed,
    estimate_num_partitions,
)
from careops.operators.shaping import derive_columns, project, summarize
from careops.sources.scratch import materialize

# SQL templates that combine the aggregate of preceding slices with the one within a slice. Either may be null.
_COMBINE_TEMPLATES = {
    "sum": "coalesce({0} + {1}, {0}, {1})",
    "max": "greatest({0}, {1})",
    "min": "least({0}, {1})",
}


def with_preceding_aggregates(
    rows: DataFrame, key: str, order: str, **aggregates: tuple[str, str]
) -> DataFrame:
    """Add running aggregates over the preceding rows with the same key. They are null for each key's first row.

    Rows are range-partitioned by key and order into equal-sized slices, so a skewed key spans many slices and is never
    sorted in a single task. Each slice is aggregated to one row per key, and these partial aggregates are carried
    forward to later slices. The number of slices grows with the input, so the sort size per task stays bounded.

    Args:
        rows: The input DataFrame.
        key: Space-separated columns to partition by. Null is treated as a regular value.
        order: Space-separated columns to sort by, ascending with nulls last. They should be unique within a key.
        aggregates: Maps each output column to a function (``sum``, ``max`` or ``min``) and the expression to aggregate.
    """

    def build_preceding_window(partition_by: str, order_by: str) -> str:
        sort_terms = ", ".join(f"{column} NULLS LAST" for column in order_by.split())
        return f"OVER (PARTITION BY {partition_by} ORDER BY {sort_terms} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    key_columns = ", ".join(key.split())
    if has_small_inputs(rows):
        return derive_columns(
            rows,
            **{
                name: f"{func}({expr}) {build_preceding_window(key_columns, order)}"
                for name, (func, expr) in aggregates.items()
            },
        )

    # Materialize the slices: range boundaries come from sampling, and both consumers must see the same ones.
    num_partitions = estimate_num_partitions(rows)
    sort_exprs = map(F.asc_nulls_last, f"{key} {order}".split())
    partitioned = (
        rows.repartitionByRange(num_partitions, *sort_exprs)
        if num_partitions
        else rows.repartitionByRange(*sort_exprs)
    )
    sliced = materialize(
        derive_columns(
            partitioned,
            _slice=f"struct(struct({key_columns}) AS key, spark_partition_id() AS number)",
        )
    )
    slice_aggs = summarize(
        sliced,
        "_slice",
        **{name: f"{func}({expr})" for name, (func, expr) in aggregates.items()},
    )
    slice_window = build_preceding_window("_slice.key", "_slice.number")
    prefix_aggs = project(
        slice_aggs,
        "_slice",
        **{
            f"_{name}": f"{func}({name}) {slice_window}"
            for name, (func, _) in aggregates.items()
        },
    )
    combined_exprs = {
        name: _COMBINE_TEMPLATES[func].format(
            f"_{name}", f"{func}({expr}) {build_preceding_window('_slice', order)}"
        )
        for name, (func, expr) in aggregates.items()
    }
    joined = repartition_if_needed(sliced, num_partitions, "_slice").join(
        prefix_aggs.hint("merge") if num_partitions else prefix_aggs, "_slice"
    )
    return derive_columns(joined, **combined_exprs).drop(*prefix_aggs.columns)
