"""Audit log transformations: user activity and access to protected health information (PHI)."""

from pyspark.sql import DataFrame

from careops.domains.caregivers import deduplicate_caregivers, compute_caseload_changes
from careops.functions import hour_start, lookup, vocabulary
from careops.operators.latest import latest_per_key
from careops.operators.periods import day_window
from careops.operators.shaping import derive_columns, project, union_by_name, summarize

# Maps each known action to its category and display verb.
ACTIONS = {
    "CREATE": ("write", "created"),
    "UPDATE": ("write", "updated"),
    "DELETE": ("write", "deleted"),
    "VIEW": ("read", "viewed"),
    "APPROVE": ("workflow", "approved"),
    "REJECT": ("workflow", "rejected"),
}


def cleanse_audit_log(staged: DataFrame) -> DataFrame:
    """Return the latest row for each event. Unlike in other feeds, IDs are normalised before deduplication."""
    events = latest_per_key(
        staged, ["audit_log_id"], ["loaded_at", "source_file", "raw_id"]
    )
    return derive_columns(
        events.withColumnRenamed("loaded_at", "updated_at"),
        action=vocabulary("action", ACTIONS, missing="OTHER"),
        event_category=lookup(
            "action",
            {action: category for action, (category, _) in ACTIONS.items()},
            "other",
        ),
        event_date="to_date(event_timestamp)",
        event_month="trunc(event_timestamp, 'month')",
    )


def audit_feed(events: DataFrame) -> DataFrame:
    """Add a display description to each event. The description is null if the actor name or entity type is null."""
    verb = lookup(
        "action",
        {action: verb for action, (_, verb) in ACTIONS.items()},
        "performed action on",
    )
    detail = (
        "if(action = 'UPDATE', ' (' || coalesce(field_changed, 'field') || ')', '')"
    )
    return derive_columns(
        events.drop("event_description", "event_month"),
        event_description_ui=f"concat(actor_name, ' ', {verb}, ' ', entity_type, {detail})",
    )


def extract_phi_accesses(staged: DataFrame) -> DataFrame:
    """Return distinct PHI accesses. A later version of an event never retracts an access."""
    accesses = project(
        staged.filter("is_phi_access"), "audit_log_id actor_id event_timestamp"
    )
    return accesses.dropna().distinct()


def count_hourly_phi_accesses(accesses: DataFrame) -> DataFrame:
    """Count PHI accesses per actor and clock hour."""
    return summarize(
        derive_columns(accesses, hour_start=hour_start("event_timestamp")),
        "actor_id hour_start",
        accesses="count(*)",
        first_access="min(event_timestamp)",
        last_access="max(event_timestamp)",
    )


def access_review(
    events: DataFrame, staff: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Count each caregiver's PHI accesses, those made without an active assignment, and those after termination.

    To avoid a range join, accesses and assignment changes are unioned and aggregated to one row per caregiver,
    participant and day. A running sum of the changes then determines whether an assignment is active.
    """
    keys = "caregiver_id participant_id"
    accesses = project(
        events.filter("is_phi_access"),
        "participant_id",
        caregiver_id="actor_id",
        day="to_date(event_timestamp)",
    )
    timeline = summarize(
        union_by_name(
            [
                derive_columns(accesses.dropna(), is_access="true", change="0"),
                compute_caseload_changes(assignments),
            ]
        ),
        f"{keys} day",
        uses="count(is_access)",
        change="sum(change)",
    )
    access_days = derive_columns(
        timeline, unassigned=f"sum(change) {day_window(keys)} = 0"
    ).filter("uses > 0")
    flagged = derive_columns(
        access_days,
        first_lapse=f"unassigned AND count_if(unassigned) {day_window(keys)} = 1",
    )
    daily_counts = summarize(
        flagged,
        "caregiver_id day",
        uses="sum(uses)",
        lapses="sum(if(unassigned, uses, 0))",
        new="count_if(first_lapse)",
    )
    return summarize(
        daily_counts.join(deduplicate_caregivers(staff), "caregiver_id"),
        "caregiver_id",
        accesses="sum(uses)",
        unassigned_accesses="sum(lapses)",
        unassigned_participants="sum(new)",
        after_termination_accesses="sum(if(day > termination_date, uses, 0))",
    )
