"""Shared helpers for keying documents, materializing intermediate results, and joining results to the input rows."""

from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from functools import wraps

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from careops.operators.joins import fits_broadcast
from careops.operators.shaping import project
from careops.sources.scratch import (
    discarding_steps,
    materialize,
    materialize_with_metrics,
)

# Distinguishes rows with a duplicate or null ``doc_id``. Rows with the same id and text get the same key.
DOC_KEY = "xxhash64(CAST(doc_id AS BIGINT), text)"

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_with_doc_key(docs: DataFrame, columns: str = "text") -> DataFrame:
    """Select only ``doc_id``, ``doc_key`` and the given columns."""
    return project(docs, columns, doc_id="CAST(doc_id AS BIGINT)", doc_key=DOC_KEY)


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with an existing column."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def join_findings(docs: DataFrame, findings: DataFrame) -> tuple[DataFrame, str]:
    """Left-join the findings to the documents as a struct column, and return the result and that column's name.

    The struct is null for documents without findings. ``findings`` must have at most one row per ``doc_id`` and
    ``doc_key``. It grows with the corpus and is never broadcast, but is much smaller than the texts, so a shuffle hash
    join is used to avoid sorting them.
    """
    key_col = unique_column_name(docs, "key")
    struct_col = unique_column_name(docs, "found")
    struct_df = findings.selectExpr(f"struct(*) AS {struct_col}").hint("shuffle_hash")
    join_condition = F.expr(
        f"{key_col} = {struct_col}.doc_key AND doc_id <=> {struct_col}.doc_id"
    )
    return (
        docs.withColumn(key_col, F.expr(DOC_KEY))
        .join(struct_df, join_condition, "left")
        .drop(key_col),
        struct_col,
    )


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes each write's shuffle files as soon as the write finishes."""
    return with_setting(spark, _SHUFFLE_CLEANUP, "true")


def store(rows: DataFrame, **parquet_options: str) -> DataFrame:
    """Materialize a DataFrame to shared storage and let Spark delete its shuffle files, which are no longer needed."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialize(rows, **parquet_options)


def store_and_aggregate(rows: DataFrame, **aggregations: str) -> tuple[DataFrame, dict]:
    """:func:`store` the rows and compute aggregates over them in the same pass."""
    with eager_shuffle_cleanup(rows.sparkSession):
        return materialize_with_metrics(rows, **aggregations)


def storing_only_result(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Decorate an operator to materialize its final result and then delete its intermediate results."""

    @wraps(operator)
    def wrapper(docs: DataFrame, *args, **kwargs) -> DataFrame:
        outer_context = copy_context()
        with discarding_steps(docs.sparkSession):
            return outer_context.run(store, operator(docs, *args, **kwargs))

    return wrapper


def broadcast_if_small(materialized_df: DataFrame) -> DataFrame:
    """Hint a broadcast join if the materialized DataFrame is small, otherwise a sort-merge join.

    Use this when joining with the output of a map function such as ``mapInArrow``. Spark estimates the size of that
    output from its input, so it could wrongly choose to broadcast it.
    """
    return materialized_df.hint(
        "broadcast" if fits_broadcast(materialized_df) else "merge"
    )
