"""Jobs for participant master data, enrollment and history."""

from pyspark.sql import DataFrame, SparkSession

from careops.operators.shaping import project
from careops.plans.backfill import dated_monthly_runs, take_quarterly_snapshots
from careops.plans.warehouse import Warehouse
from careops.settings import DEFAULT_SETTINGS, Settings


def silver_participant(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the silver participant table and return its identifying and validated columns."""
    participants = Warehouse.from_raw(spark, raw_dir, settings).publish(
        "silver_participant"
    )
    return project(
        participants,
        """raw_id participant_id center_id first_name last_name date_of_birth gender program_status
        enrollment_duration_days secondary_diagnosis_count is_dual_eligible_flag zip_code zip5 phone_number""",
    )


def participant_segments(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return participants segmented by age, tenure and clinical complexity, flagging overdue care reviews."""
    participants = Warehouse.from_raw(spark, raw_dir, settings).read(
        "silver_participant"
    )
    return project(
        participants,
        """raw_id participant_id center_id age_at_load age_band enrollment_tenure_band complexity_tier
        is_care_review_overdue_flag""",
    )


def fact_enrollment_event(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the enrollment status of every ingested participant row."""
    events = Warehouse.from_raw(spark, raw_dir, settings).publish(
        "fact_enrollment_event"
    )
    return project(
        events,
        "participant_id enrollment_date disenrollment_date enrolled_flag disenrolled_flag",
    )


def participant_history_snapshots(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Take the past year's quarterly snapshots, write both participant dimensions, and return all versions."""
    warehouse = Warehouse.from_raw(spark, raw_dir, settings)
    take_quarterly_snapshots(warehouse, "history_participant")
    versions = warehouse.publish("dim_participant_history", "dim_participant")
    return project(
        versions,
        """participant_id record_start_date record_end_date record_status program_status center_id primary_diagnosis
        preferred_language disenrollment_date address_line1 zip_code phone_number""",
    )


def participant_history_backfill(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Snapshot participants over the last three monthly runs, then backfill a snapshot from six months ago.

    Each monthly snapshot is replayed with only the data delivered by its run date, so late-arriving rows do not
    rewrite existing versions.
    """
    warehouse = Warehouse.from_raw(spark, raw_dir, settings)
    for run in [*dated_monthly_runs(warehouse), warehouse.at(settings.month_start(6))]:
        run.refresh("history_participant")
    versions = warehouse.read("history_participant")
    return project(
        versions,
        "participant_id valid_from valid_to program_status center_id loaded_timestamp",
    )


def participant_dimension(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Take a single participant snapshot and write the current version of each participant."""
    current_versions = Warehouse.from_raw(spark, raw_dir, settings).publish(
        "dim_participant", "history_participant"
    )
    return project(
        current_versions,
        """participant_id record_start_date program_status center_id primary_diagnosis preferred_language
        disenrollment_date address_line1 zip_code phone_number""",
    )


def roster_history_hard_deletes(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Take the past year's quarterly snapshots of the active roster and return its validity intervals.

    A participant who leaves the roster and later rejoins has a gap between intervals.
    """
    warehouse = Warehouse.from_raw(spark, raw_dir, settings)
    take_quarterly_snapshots(warehouse, "history_roster")
    roster_history = warehouse.read("history_roster")
    return project(
        roster_history, "participant_id valid_from valid_to center_id end_reason"
    )


def participant_care_profile(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one row per participant summarizing visits, prescriptions, appointments, trips and meals."""
    return Warehouse.from_raw(spark, raw_dir, settings).read("participant_care_profile")


def participant_timeline(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write each participant's full care history in chronological order, for audit response and care coordination."""
    return (
        Warehouse.from_raw(spark, raw_dir, settings)
        .publish("participant_timeline")
        .drop("processed_at")
    )


def participants_served_estimate(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the estimated distinct count of participants served per center and month, with totals over both."""
    return Warehouse.from_raw(spark, raw_dir, settings).read("participants_served")


def center_census_monthly(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return monthly enrollment per center, with emergency and hospital utilization per 1,000 enrolled days."""
    return Warehouse.from_raw(spark, raw_dir, settings).read("center_census_monthly")
