"""Streaming jobs. Each processes the files that have arrived since its last run and returns its sink table."""

from pyspark.sql import DataFrame, SparkSession

from careops.operators.shaping import project
from careops.plans.warehouse import Warehouse
from careops.settings import DEFAULT_SETTINGS, Settings
from careops.streaming.runner import process_available_files
from careops.streaming.sinks import (
    AuditFeed,
    CenterNotifications,
    CurrentTrips,
    HourlyPhiAccess,
    ParticipantChanges,
)


def stream_trip_upsert(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Cleanse new trip files and upsert them into the current trips table."""
    warehouse = Warehouse(spark, raw_dir, settings)
    trips_df = process_available_files(warehouse, CurrentTrips(warehouse))
    return project(
        trips_df,
        """raw_id transportation_id participant_id trip_status ride_date pickup_delay_minutes is_late_pickup_flag
        loaded_timestamp""",
    )


def stream_audit_feed(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Update the date-partitioned audit feed from new audit files."""
    warehouse = Warehouse(spark, raw_dir, settings)
    audit_df = process_available_files(warehouse, AuditFeed(warehouse))
    return project(
        audit_df,
        """audit_log_id participant_id actor_id action event_category entity_type entity_id event_timestamp event_date
        is_phi_access is_sensitive updated_at""",
    )


def stream_center_notifications_daily(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Update the daily notification metrics per center. Status updates supersede earlier record versions."""
    warehouse = Warehouse(spark, raw_dir, settings)
    return process_available_files(warehouse, CenterNotifications(warehouse)).drop(
        "month"
    )


def stream_participant_changes(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Maintain a continuous history of participant status and center, handling out-of-order rows."""
    warehouse = Warehouse(spark, raw_dir, settings)
    return process_available_files(warehouse, ParticipantChanges(warehouse)).drop(
        "ended_month"
    )


def stream_phi_access_hourly(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count accesses to protected health information (PHI) per actor and hour as audit files arrive."""
    warehouse = Warehouse(spark, raw_dir, settings)
    hourly_access_df = process_available_files(warehouse, HourlyPhiAccess(warehouse))
    return project(
        hourly_access_df, "actor_id hour_start accesses first_access last_access"
    )
