"""Data quality reports for raw feeds: dropped rows, referential integrity and late-arriving data."""

from collections import defaultdict
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from careops.functions import clean, holds, literal
from careops.operators.joins import salted_join
from careops.operators.shaping import (
    derive_columns,
    create_literal_df,
    project,
    union_by_name,
    summarize,
)
from careops.sources.feeds import FEEDS
from careops.sources.staging import has_required_fields

FeedReader = Callable[[str], DataFrame]


class ForeignKey(NamedTuple):
    """A feed column that references the ID column of the same name in a parent feed."""

    feed: str
    column: str
    parent: str


FOREIGN_KEYS = (
    ForeignKey("task_instance", "care_plan_activity_id", "care_plan_activity"),
    ForeignKey("task_instance", "task_template_id", "task_template"),
    ForeignKey("clinical_visit", "participant_id", "participant"),
    ForeignKey("clinical_visit", "appointment_id", "appointment"),
    ForeignKey("medication", "provider_id", "provider"),
    ForeignKey("transportation", "appointment_id", "appointment"),
    ForeignKey("caregiver_assignment", "caregiver_id", "caregiver"),
    ForeignKey("violation", "rule_id", "governance_rule"),
)


def reconcile_staging_counts(read_feed: FeedReader) -> DataFrame:
    """Count the rows read, kept and dropped by staging for each feed."""
    flagged_df = union_by_name(
        project(read_feed(feed), feed=literal(feed), kept=has_required_fields(feed))
        for feed in FEEDS
    )
    all_feeds_df = create_literal_df(
        flagged_df.sparkSession, "feed string", [(feed,) for feed in FEEDS]
    )
    return summarize(
        union_by_name([flagged_df, all_feeds_df]),
        "feed",
        rows_read="count(kept)",
        rows_kept="count_if(kept)",
        rows_dropped="count_if(NOT kept)",
    )


def check_referential_integrity(
    read_feed: FeedReader, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Count the rows per foreign key that are null, match exactly, match after cleaning, or are orphaned.

    Each feed is scanned once. Child rows and parent IDs are aggregated together by key value, which avoids a join and
    lets partial aggregation collapse skewed keys before the shuffle.
    """
    structs_by_feed = defaultdict(list)
    for key_no, fk in enumerate(foreign_keys):
        structs_by_feed[fk.feed].append(
            f"struct({key_no} AS key_no, {fk.column} AS value, false AS is_parent)"
        )
        structs_by_feed[fk.parent].append(
            f"struct({key_no} AS key_no, {fk.column} AS value, true AS is_parent)"
        )
    key_values_df = union_by_name(
        read_feed(feed).selectExpr(f"inline(array({', '.join(structs)}))")
        for feed, structs in structs_by_feed.items()
    )

    raw_counts_df = summarize(
        key_values_df,
        "key_no value",
        referring="count_if(NOT is_parent)",
        exists="bool_or(is_parent)",
    )
    cleaned_counts_df = summarize(
        derive_columns(raw_counts_df, value=clean("value")),
        "key_no value",
        exact="sum(if(exists, referring, 0))",
        inexact="sum(if(exists, 0, referring))",
        exists="bool_or(exists)",
    )
    totals_df = summarize(
        cleaned_counts_df,
        "key_no",
        null_rows="sum(if(value IS NULL, exact + inexact, 0))",
        exact_rows="sum(if(value IS NOT NULL, exact, 0))",
        cleaned_rows="sum(if(value IS NOT NULL AND exists, inexact, 0))",
        orphan_rows="sum(if(value IS NOT NULL AND NOT exists, inexact, 0))",
    )
    key_names_df = create_literal_df(
        totals_df.sparkSession,
        "key_no int, dataset string, column_name string",
        [(key_no, fk.feed, fk.column) for key_no, fk in enumerate(foreign_keys)],
    )
    return key_names_df.join(totals_df, "key_no", "left").drop("key_no").fillna(0)


def count_skipped_by_watermark(staged_df: DataFrame) -> DataFrame:
    """Count the rows per delivery date that an incremental load would skip as at or before its high watermark."""
    timestamp_counts_df = summarize(
        derive_columns(staged_df, delivery="left(_source_file, 10)"),
        "delivery _loaded_at",
        copies="count(*)",
    )
    # The window is unpartitioned, but its input has only one row per day.
    watermarks_df = project(
        summarize(timestamp_counts_df, "delivery", newest="max(_loaded_at)"),
        "delivery",
        high_water="max(newest) OVER (ORDER BY delivery ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)",
    )
    is_skipped = holds("_loaded_at <= high_water")
    return summarize(
        salted_join(timestamp_counts_df, watermarks_df, "delivery"),
        "delivery high_water",
        rows_offered="sum(copies)",
        rows_taken=f"sum(if({is_skipped}, 0, copies))",
        rows_skipped=f"sum(if({is_skipped}, copies, 0))",
        oldest_skipped=f"min(if({is_skipped}, _loaded_at, NULL))",
    )
