"""Notification transformations: contact masking, delivery and engagement metrics, and delivery issues.

READ is a separate status and does not count as delivered, so read rates can exceed 1.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from careops.domains.cleansing import cleanse_latest_records
from careops.functions import (
    first_match,
    holds,
    hours_between,
    literal,
    minutes_between,
    one_of,
    ratio,
    value_flags,
    vocabulary,
)
from careops.operators.shaping import derive_columns, project, summarize

# Controlled vocabularies for the notification feed.
TYPES = (
    "APPOINTMENT_REMINDER",
    "CARE_ALERT",
    "MED_REFILL",
    "COMPLIANCE_ALERT",
    "FOLLOW_UP_DUE",
    "LAB_RESULT",
    "TRANSPORTATION_UPDATE",
    "MEAL_DELIVERY_UPDATE",
    "SYSTEM_ALERT",
)
CATEGORIES = ("CLINICAL", "OPERATIONAL", "COMPLIANCE", "SYSTEM")
CHANNELS = ("SMS", "EMAIL", "PHONE", "IN_APP", "PORTAL")
STATUSES = ("SENT", "DELIVERED", "FAILED", "BOUNCED", "READ")
RELATED_ENTITIES = (
    "APPOINTMENT",
    "CLINICAL_VISIT",
    "TRANSPORTATION",
    "MEDICATION",
    "MEAL_DELIVERY",
    "COMPLIANCE_VIOLATION",
)

RECIPIENT_TYPE_RULES = {
    "BOTH": "participant_id IS NOT NULL AND caregiver_id IS NOT NULL",
    "PARTICIPANT": "participant_id IS NOT NULL",
    "STAFF": "caregiver_id IS NOT NULL",
}
ISSUE_FLAGS = (
    "is_failed_flag",
    "is_high_retry_flag",
    "is_stuck_flag",
    "is_late_send_flag",
)

# Additive aggregates and derived metrics shared by the notification marts. Each mart selects a subset by name.
AGGREGATES = {
    "total_notifications": "count(*)",
    "delivered_count": "count_if(is_delivered_flag)",
    "failed_count": "count_if(is_failed_flag)",
    "read_count": "count_if(is_read_flag)",
    "unread_count": "count_if(is_unread_flag)",
    "high_retry_count": "count_if(is_high_retry_flag)",
    "stuck_count": "count_if(is_stuck_flag)",
    "timed_sends": "count(send_delay_minutes)",
    "total_send_delay_minutes": "sum(ifnull(send_delay_minutes, 0))",
    "timed_reads": "count(hours_to_read)",
    "total_hours_to_read": "sum(ifnull(hours_to_read, 0))",
}
OUTCOME_RATES = {
    "delivery_rate": ratio("delivered_count", "total_notifications"),
    "failure_rate": ratio("failed_count", "total_notifications"),
}
READ_RATE = ratio("read_count", "delivered_count")
MEAN_HOURS_TO_READ = ratio("total_hours_to_read", "timed_reads")
DAILY_AGGREGATE_COLUMNS = """total_notifications delivered_count failed_count read_count timed_sends total_send_delay_minutes
    timed_reads total_hours_to_read"""
CENTER_METRIC_COLUMNS = """metric_date center_id total_notifications delivered_count failed_count read_count
    avg_send_delay_minutes avg_hours_to_read delivery_rate failure_rate read_rate"""

NOTIFICATION_DIMENSION_COLUMNS = "notification_type notification_category channel"


def cleanse_notifications(staged_df: DataFrame) -> DataFrame:
    """Cleanse the latest version of each notification, keeping the recipient's phone and email only in masked form."""
    notifications_df = cleanse_latest_records(
        staged_df,
        ["notification_id"],
        "notification_sk",
        codes="""participant_id caregiver_id center_id related_entity_type related_entity_id notification_type
            notification_category channel delivery_status""",
        text="recipient_phone recipient_email message_subject message_body",
    )
    delay_minutes = minutes_between("scheduled_send_at", "sent_at")
    return derive_columns(
        notifications_df,
        notification_type=vocabulary("notification_type", TYPES),
        notification_category=vocabulary("notification_category", CATEGORIES),
        channel=vocabulary("channel", CHANNELS),
        delivery_status=vocabulary("delivery_status", STATUSES),
        related_entity_type=vocabulary(
            "related_entity_type", RELATED_ENTITIES, missing="NONE"
        ),
        recipient_type=first_match(RECIPIENT_TYPE_RULES, "SYSTEM"),
        recipient_phone_masked="'***-***-' || right(recipient_phone, 4)",
        recipient_email_masked="'***@' || split_part(recipient_email, '@', 2)",
        **value_flags(
            "notification_category", ("CLINICAL", "OPERATIONAL", "COMPLIANCE")
        ),
        **value_flags("delivery_status", ("DELIVERED", "READ")),
        is_failed_flag=one_of("delivery_status", ("FAILED", "BOUNCED")),
        is_unread_flag=holds("delivery_status = 'DELIVERED' AND read_at IS NULL"),
        send_delay_minutes=delay_minutes,
        is_late_send_flag=holds(f"{delay_minutes} > 15"),
        hours_to_read=hours_between("sent_at", "read_at"),
        retry_count="coalesce(retry_count, 0)",
        is_high_retry_flag=holds("retry_count >= 3"),
    ).drop("recipient_phone", "recipient_email")


def age_notifications(notifications_df: DataFrame, as_of: datetime) -> DataFrame:
    """Flag notifications as stuck if they are still unsent after their scheduled send time."""
    return derive_columns(
        notifications_df,
        is_stuck_flag=holds(
            f"sent_at IS NULL AND scheduled_send_at < {literal(as_of)}"
        ),
    )


def _aggregate_notifications(
    notifications_df: DataFrame, group_keys: str, metric_names: str
) -> DataFrame:
    return summarize(
        notifications_df,
        group_keys,
        **{name: AGGREGATES[name] for name in metric_names.split()},
    )


def daily_by_center(notifications_df: DataFrame) -> DataFrame:
    """Aggregate outcomes per center and send date. Unsent notifications are grouped under a null date."""
    dated_df = derive_columns(
        notifications_df.filter("center_id IS NOT NULL"), metric_date="to_date(sent_at)"
    )
    return _aggregate_notifications(
        dated_df, "metric_date center_id", DAILY_AGGREGATE_COLUMNS
    )


def daily_by_channel(notifications_df: DataFrame) -> DataFrame:
    """Aggregate sent notifications per date, center and channel. These are never stuck, regardless of the run date."""
    sent_df = notifications_df.filter("sent_at IS NOT NULL")
    sent_df = derive_columns(
        sent_df, notification_date="to_date(sent_at)", is_stuck_flag="false"
    )
    return _aggregate_notifications(
        sent_df,
        "notification_date center_id channel",
        f"{DAILY_AGGREGATE_COLUMNS} high_retry_count stuck_count",
    )


def daily_rates(days: DataFrame) -> DataFrame:
    """Add the average send delay and time to read, and the delivery, failure and read rates, to daily aggregates."""
    return derive_columns(
        days,
        avg_send_delay_minutes=ratio("total_send_delay_minutes", "timed_sends"),
        avg_hours_to_read=MEAN_HOURS_TO_READ,
        **OUTCOME_RATES,
        read_rate=READ_RATE,
    )


def engagement(notifications_df: DataFrame) -> DataFrame:
    """Aggregate read counts and time to read per notification type, category and channel."""
    metric_names = "total_notifications delivered_count read_count unread_count timed_reads total_hours_to_read"
    return _aggregate_notifications(
        notifications_df, NOTIFICATION_DIMENSION_COLUMNS, metric_names
    )


def reading_rates(engagement_df: DataFrame) -> DataFrame:
    """Add the average time to read, and the read and unread rates relative to delivered notifications."""
    unread_rate = ratio("unread_count", "delivered_count")
    return derive_columns(
        engagement_df,
        avg_time_to_read_hours=MEAN_HOURS_TO_READ,
        read_rate=READ_RATE,
        unread_rate=unread_rate,
    )


def outcomes_by_entity(notifications_df: DataFrame) -> DataFrame:
    """Compute delivery and failure counts and rates per related entity."""
    outcomes_df = _aggregate_notifications(
        notifications_df.filter("related_entity_type != 'NONE'"),
        "related_entity_type related_entity_id",
        "total_notifications delivered_count failed_count",
    )
    return derive_columns(outcomes_df, **OUTCOME_RATES)


def issues(notifications_df: DataFrame) -> DataFrame:
    """Return notifications that failed, have a high retry count, are stuck or were sent late."""
    return project(
        notifications_df.filter(" OR ".join(ISSUE_FLAGS)),
        """raw_id notification_id center_id channel delivery_status scheduled_send_at sent_at retry_count
        send_delay_minutes""",
        **{flag: holds(flag) for flag in ISSUE_FLAGS},
    )
