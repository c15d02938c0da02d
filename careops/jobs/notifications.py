"""Jobs for participant and staff notifications."""

from pyspark.sql import DataFrame, SparkSession

from careops.operators.shaping import project
from careops.plans.backfill import dated_monthly_runs
from careops.plans.datasets import IS_CURRENT_VERSION
from careops.plans.warehouse import Warehouse
from careops.settings import DEFAULT_SETTINGS, Settings


def silver_notification(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the silver notification table with contact details masked, and return its recipient and delay columns."""
    notifications = Warehouse.from_raw(spark, raw_dir, settings).publish(
        "silver_notification"
    )
    return project(
        notifications,
        """raw_id notification_id center_id recipient_type channel delivery_status recipient_phone_masked
        recipient_email_masked send_delay_minutes hours_to_read retry_count is_unread_flag""",
    )


def notification_daily_performance(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return delivery, failure and read metrics for sent notifications per day, center and channel."""
    metrics = Warehouse.from_raw(spark, raw_dir, settings).read(
        "mart_notification_daily"
    )
    return project(
        metrics,
        """notification_date center_id channel total_notifications delivered_count failed_count read_count
        avg_send_delay_minutes avg_hours_to_read delivery_rate failure_rate read_rate high_retry_count""",
    )


def center_notifications_daily(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return delivery, failure and read metrics per center and day, including unsent notifications."""
    metrics = Warehouse.from_raw(spark, raw_dir, settings).read("mart_center_daily")
    return project(
        metrics,
        """metric_date center_id total_notifications delivered_count failed_count read_count avg_send_delay_minutes
        avg_hours_to_read delivery_rate failure_rate read_rate""",
    )


def notification_engagement(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return read and unread rates by notification type, category and channel."""
    engagement = Warehouse.from_raw(spark, raw_dir, settings).read(
        "mart_notification_engagement"
    )
    return project(
        engagement,
        """notification_type notification_category channel total_notifications delivered_count read_count unread_count
        avg_time_to_read_hours read_rate unread_rate""",
    )


def notification_issues(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return notifications that failed, have a high retry count, are stuck or were sent late."""
    issues = Warehouse.from_raw(spark, raw_dir, settings).read(
        "mart_notification_issues"
    )
    return project(
        issues,
        """raw_id notification_id center_id channel delivery_status retry_count send_delay_minutes is_failed_flag
        is_high_retry_flag is_stuck_flag is_late_send_flag""",
    )


def notification_by_entity(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return notification delivery metrics per related entity, such as an appointment, visit or trip."""
    metrics = Warehouse.from_raw(spark, raw_dir, settings).read(
        "mart_notification_by_entity"
    )
    return project(
        metrics,
        """related_entity_type related_entity_id total_notifications delivered_count failed_count delivery_rate
        failure_rate""",
    )


def notification_versions(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Load notifications over the last three monthly runs, and return all current and superseded versions."""
    warehouse = Warehouse.from_raw(spark, raw_dir, settings)
    for run in dated_monthly_runs(warehouse):
        run.refresh("silver_notification")
    versions = warehouse.read("silver_notification")
    return project(
        versions,
        "raw_id loaded_timestamp sent_at read_at is_stuck_flag",
        is_current=IS_CURRENT_VERSION,
    )
