"""Appointment transformations: types, outcomes, late starts and recurring series."""

from pyspark.sql import DataFrame

from careops.domains.cleansing import cleanse_latest_records
from careops.functions import (
    first_match,
    holds,
    indicator,
    minutes_between,
    value_flags,
    vocabulary,
)
from careops.operators.graphs import find_roots, with_group_size
from careops.operators.latest import first_per_key, latest_per_key
from careops.operators.shaping import derive_columns, project

# Maps each appointment type to the keyword that identifies it in the free-text type column. The first match wins.
TYPE_KEYWORDS = {
    "MEDICAL_VISIT": "MEDICAL",
    "THERAPY": "THERAP",
    "ASSESSMENT": "ASSESS",
    "DENTAL": "DENTAL",
    "SOCIAL_WORK": "SOCIAL",
    "NUTRITION": "NUTRI",
    "TRANSPORTATION": "TRANSPORT",
}

# Controlled vocabularies of the appointment feed.
STATUSES = ("SCHEDULED", "COMPLETED", "CANCELLED", "NO_SHOW")
LOCATIONS = ("CENTER", "HOME", "TELEHEALTH", "HOSPITAL")

LATE_START_MINUTES = 15


def cleanse_appointments(staged: DataFrame) -> DataFrame:
    """Cleanse the latest appointment records and derive type, status flags, actual duration and start delay."""
    appointments = cleanse_latest_records(
        staged,
        ["appointment_id"],
        "appointment_sk",
        codes="""participant_id caregiver_id provider_id center_id parent_appointment_id appointment_type
            appointment_status location_type recurrence_pattern""",
        text="cancellation_reason location_address notes",
    )
    type_rules = {
        label: f"contains(appointment_type, '{keyword}')"
        for label, keyword in TYPE_KEYWORDS.items()
    }
    start_delay = minutes_between("scheduled_date", "actual_start_time")
    return derive_columns(
        appointments,
        appointment_type=first_match(
            {"UNKNOWN": "appointment_type IS NULL", **type_rules}, "OTHER"
        ),
        appointment_status=vocabulary(
            "appointment_status", STATUSES, unlisted="UNKNOWN"
        ),
        location_type=vocabulary("location_type", LOCATIONS),
        **value_flags("appointment_status", ("COMPLETED", "CANCELLED", "NO_SHOW")),
        duration_minutes_actual=minutes_between("actual_start_time", "actual_end_time"),
        late_start_minutes=start_delay,
        is_late_start_flag=holds(f"{start_delay} > {LATE_START_MINUTES}"),
        is_recurring_flag="recurrence_pattern IS NOT NULL",
    )


def appointment_fact(appointments: DataFrame) -> DataFrame:
    """Build the appointment fact table with the latest row per normalised ID, breaking ties deterministically."""
    order_by = [
        "loaded_timestamp DESC",
        *(
            f"{column} NULLS LAST"
            for column in ("participant_id", "provider_id", "center_id")
        ),
        "raw_id DESC",
    ]
    return project(
        first_per_key(appointments, ["appointment_id"], order_by),
        "appointment_id participant_id provider_id center_id appointment_status loaded_timestamp",
        appointment_date="scheduled_date",
        appointment_month="trunc(scheduled_date, 'month')",
        completed_flag=indicator("is_completed_flag"),
        no_show_flag=indicator("is_no_show_flag"),
    )


def appointment_series(appointments: DataFrame) -> DataFrame:
    """Resolve each appointment to the root of its recurring series, with its depth and the series size."""
    latest = latest_per_key(
        appointments, ["appointment_id"], ["loaded_timestamp", "source_file", "raw_id"]
    )
    hierarchy = find_roots(
        project(latest, node="appointment_id", parent="parent_appointment_id")
    )
    return with_group_size(hierarchy, "root", "series_size").selectExpr(
        "node AS appointment_id",
        "root AS series_id",
        "depth",
        "series_size",
        "reaches_cycle",
    )
