"""Staging: drop rows missing a required key, and cast or normalize feeds that have no cleansed table of their own.

Staging uses only row-level transformations and never deduplicates, so it works for both batch and streaming reads.
"""

from pyspark.sql import DataFrame

from careops.functions import holds, parse_timestamp, parse_whole_number
from careops.operators.shaping import derive_columns, build_normalization_rules
from careops.sources.feeds import FEEDS

METADATA_RENAMES = {"_loaded_at": "loaded_at", "_source_file": "source_file"}

STAGING_RULES = {
    "audit_log": {
        "raw_id": "audit_log_id",
        **build_normalization_rules(
            codes="""audit_log_id participant_id center_id actor_id actor_type actor_role action entity_type entity_id
                field_changed module source_system""",
            text="""actor_name event_description old_value new_value change_reason ip_address user_agent session_id
                request_id""",
        ),
        "is_phi_access": holds("is_phi_access"),
        "is_sensitive": holds("is_sensitive"),
    },
    "care_plan_activity": build_normalization_rules(
        codes="care_plan_activity_id participant_id source_system", text="activity_type"
    ),
    "center": build_normalization_rules(codes="center_id", text="center_name region"),
    "task_instance": {
        **build_normalization_rules(
            codes="task_instance_id care_plan_activity_id task_template_id source_system"
        ),
        "actual_duration_minutes": parse_whole_number("actual_duration_minutes"),
        "performed_at": parse_timestamp("performed_at"),
    },
}

STAGING_RENAMES = {
    "audit_log": METADATA_RENAMES,
    "care_plan_activity": METADATA_RENAMES,
    "center": METADATA_RENAMES,
    "task_instance": METADATA_RENAMES,
    "task_template": METADATA_RENAMES,
    "transportation": {
        "transport_id": "transportation_id",
        "transport_status": "trip_status",
        "pickup_address": "pickup_location",
        "dropoff_address": "dropoff_location",
        "scheduled_pickup_time": "ride_date",
    },
}


def has_required_fields(feed: str) -> str:
    """Return a SQL predicate checking that the feed's required fields are not null. Blank strings pass."""
    return (
        " AND ".join(f"{field} IS NOT NULL" for field in FEEDS[feed].required) or "true"
    )


def stage(feed: str, raw: DataFrame) -> DataFrame:
    """Drop rows with null required fields, then apply the feed's staging rules and column renames."""
    staged_df = raw.filter(has_required_fields(feed)) if FEEDS[feed].required else raw
    if feed in STAGING_RULES:
        staged_df = derive_columns(staged_df, **STAGING_RULES[feed])
    if feed in STAGING_RENAMES:
        staged_df = staged_df.withColumnsRenamed(STAGING_RENAMES[feed])
    return staged_df
