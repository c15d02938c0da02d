"""Caregiver transformations: roster, licences, assignments, SCD history and supervisor hierarchy."""

from datetime import datetime

from pyspark.sql import DataFrame

from careops.domains.cleansing import cleanse_latest_records
from careops.functions import (
    clean,
    days_between,
    falls_within,
    first_match,
    holds,
    literal,
    surrogate_key,
    today,
    value_flags,
    vocabulary,
)
from careops.operators.graphs import count_descendants, find_roots
from careops.operators.latest import latest_per_key
from careops.operators.periods import day_window, compute_period_deltas
from careops.operators.shaping import derive_columns, project, summarize

# Controlled vocabularies of the caregiver and assignment feeds.
CAREGIVER_TYPES = (
    "NURSE",
    "SOCIAL_WORKER",
    "THERAPIST",
    "HOME_AIDE",
    "PHYSICIAN",
    "DIETITIAN",
    "DRIVER",
)
EMPLOYMENT_STATUSES = ("ACTIVE", "TERMINATED", "ON_LEAVE")
ASSIGNMENT_TYPES = ("PRIMARY", "BACKUP", "SPECIALIST")

LICENSE_EXPIRY_WARNING_DAYS = 30

# A change in any of these columns creates a new SCD Type 2 version in the caregiver history.
SCD_TRACKED_COLUMNS = (
    "employment_status",
    "center_id",
    "supervisor_id",
    "license_expiry_date",
    "is_license_expired_flag",
    "max_participant_load",
)


def cleanse_caregivers(staged: DataFrame) -> DataFrame:
    """Cleanse the latest caregiver records and standardise caregiver type and employment status."""
    staff = cleanse_latest_records(
        staged,
        ["caregiver_id"],
        "caregiver_sk",
        codes="center_id supervisor_id caregiver_type license_number license_state employment_status",
        names="first_name last_name specialty",
    )
    return derive_columns(
        staff,
        full_name="concat(first_name, ' ', last_name)",
        caregiver_type=vocabulary("caregiver_type", CAREGIVER_TYPES),
        employment_status=vocabulary("employment_status", EMPLOYMENT_STATUSES),
        **value_flags("employment_status", EMPLOYMENT_STATUSES),
        is_capacity_undefined_flag="coalesce(max_participant_load, 0) = 0",
    )


def age_caregivers(staff: DataFrame, as_of: datetime) -> DataFrame:
    """Add licence status and tenure relative to ``as_of``.

    On the first day of the expiry warning period, the expiring flag is already set while the status is still VALID.
    """
    days_to_expiry = days_between(today(as_of), "license_expiry_date")
    status_rules = {
        "NO_LICENSE": "license_expiry_date IS NULL",
        "EXPIRED": f"{days_to_expiry} < 0",
        "EXPIRING_SOON": f"{days_to_expiry} < {LICENSE_EXPIRY_WARNING_DAYS}",
    }
    return derive_columns(
        staff,
        license_status=first_match(status_rules, "VALID"),
        is_license_expired_flag=holds(status_rules["EXPIRED"]),
        is_license_expiring_soon_flag=falls_within(
            "license_expiry_date", today(as_of), LICENSE_EXPIRY_WARNING_DAYS
        ),
        tenure_days=days_between(
            "hire_date", f"coalesce(termination_date, {today(as_of)})"
        ),
    )


def cleanse_assignments(staged: DataFrame) -> DataFrame:
    """Cleanse the latest version of each caregiver-to-participant assignment."""
    assignments = cleanse_latest_records(
        staged,
        ["assignment_id"],
        "assignment_sk",
        codes="caregiver_id participant_id assignment_type",
    )
    return derive_columns(
        assignments,
        assignment_type=vocabulary("assignment_type", ASSIGNMENT_TYPES),
        is_primary_flag="assignment_type = 'PRIMARY'",
    )


def age_assignments(assignments: DataFrame, as_of: datetime) -> DataFrame:
    """Add duration and status flags. An assignment is active only if ``is_active`` is true and it has not expired."""
    is_expired = holds(f"end_date < {today(as_of)}")
    duration = days_between("effective_date", f"coalesce(end_date, {today(as_of)})")
    return derive_columns(
        assignments,
        is_active_flag=f"{holds('is_active')} AND NOT {is_expired}",
        is_expired_flag=is_expired,
        assignment_duration_days=duration,
        is_long_term_assignment_flag=holds(f"{duration} > 365"),
    ).drop("is_active")


def caregiver_snapshot(staged: DataFrame, as_of: datetime) -> DataFrame:
    """Build a point-in-time snapshot with one row per normalised caregiver ID, from rows loaded before ``as_of``."""
    records = derive_columns(
        staged.filter(f"_loaded_at < {literal(as_of)}"),
        caregiver_id=clean("caregiver_id"),
    )
    return age_caregivers(cleanse_caregivers(records), as_of).drop(
        "raw_id", "caregiver_sk"
    )


def caregiver_dimension(history: DataFrame) -> DataFrame:
    """Build the SCD Type 2 dimension. ``caregiver_sk`` identifies the caregiver and ``caregiver_hk`` the version."""
    return project(
        history,
        f"""caregiver_id valid_from valid_to is_current {" ".join(SCD_TRACKED_COLUMNS)} first_name last_name full_name
        caregiver_type specialty license_number license_state hire_date termination_date source_system
        loaded_timestamp""",
        caregiver_sk=surrogate_key("caregiver_id"),
        caregiver_hk=surrogate_key("caregiver_id", "version_id"),
    )


def supervisor_chains(caregivers: DataFrame) -> DataFrame:
    """Return each caregiver's top-level supervisor, hierarchy depth and number of direct and indirect reports."""
    edges = project(
        deduplicate_caregivers(caregivers), node="caregiver_id", parent="supervisor_id"
    )
    hierarchy = find_roots(edges).join(count_descendants(edges), "node")
    return hierarchy.selectExpr(
        "node AS caregiver_id",
        "root AS top_supervisor_id",
        "depth",
        "reaches_cycle",
        "descendants AS total_reports",
    )


def deduplicate_caregivers(staff: DataFrame) -> DataFrame:
    """Return the latest record for each normalised caregiver ID."""
    return latest_per_key(staff, ["caregiver_id"], ["loaded_timestamp", "record_no"])


def compute_caseload_changes(assignments: DataFrame) -> DataFrame:
    """Return caseload deltas by ``day``: ``change`` is 1 when an assignment starts and -1 once it has ended.

    Only the assignment dates are considered. Overlapping assignments for the same caregiver and participant count once.
    """
    return compute_period_deltas(
        assignments, "caregiver_id participant_id", "effective_date", "end_date"
    ).drop("step")


def caseload(staff: DataFrame, assignments: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each caregiver's current caseload, peak caseload and number of days over capacity."""
    changes = compute_caseload_changes(assignments).filter(f"day <= {today(as_of)}")
    running_loads = project(
        summarize(changes, "caregiver_id day", change="sum(change)"),
        "caregiver_id day",
        load=f"sum(change) {day_window('caregiver_id')}",
        days=f"datediff(lead(day, 1, date_add({today(as_of)}, 1)) {day_window('caregiver_id')}, day)",
    )
    return summarize(
        deduplicate_caregivers(staff).join(running_loads, "caregiver_id", "left"),
        "caregiver_id center_id max_participant_load",
        current_load="coalesce(max_by(load, day), 0)",
        peak_load="coalesce(max(load), 0)",
        peak_date="min(struct(-load, day)).day",
        days_over_capacity="if(max_participant_load > 0, sum(if(load > max_participant_load, days, 0)), NULL)",
    )
