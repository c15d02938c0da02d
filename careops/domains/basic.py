"""The basic, first-generation tables and their KPIs.

These apply far fewer rules than the cleansed tables: rows are not filtered, IDs are not normalised, and only visits,
participants and providers are deduplicated to their latest row. The 0/1 status flags are case-insensitive but do not
trim whitespace. Each cleansing function expects the simple schema defined in :mod:`careops.sources.basic_layouts`.
"""

from datetime import datetime

from pyspark.sql import DataFrame

from careops.functions import (
    clean,
    days_between,
    digits,
    first_match,
    indicator,
    one_of,
    rounded_ratio,
    today,
)
from careops.operators.latest import latest_per_key
from careops.operators.shaping import (
    derive_columns,
    project,
    union_by_name,
    summarize,
    build_normalization_rules,
)

# Channels recognised by the basic notification table.
CHANNELS = ("SMS", "EMAIL", "PHONE")


def _indicator_columns(column: str, *values: str) -> dict[str, str]:
    return {
        f"{value.lower()}_flag": indicator(f"upper({column}) = '{value}'")
        for value in values
    }


def _due_status(
    date_column: str, as_of: datetime, *, done: str, missed: str, otherwise: str
) -> str:
    """Build a SQL expression that labels a row as missed (past due and not done), due today or upcoming."""
    return first_match(
        {
            missed: f"{date_column} < {today(as_of)} AND upper(status) != '{done}'",
            "TODAY": f"{date_column} = {today(as_of)}",
            "UPCOMING": f"{date_column} > {today(as_of)}",
        },
        otherwise,
    )


def _get_latest_records(rows: DataFrame, id_column: str) -> DataFrame:
    return latest_per_key(rows, [id_column], ["created_ts", "arrival"])


def appointments(rows: DataFrame, as_of: datetime) -> DataFrame:
    """Normalise all appointment rows. A past appointment is overdue unless completed, even if it was cancelled."""
    return project(
        rows,
        "appointment_id participant_id provider_id appointment_date",
        service_type=clean("service_type"),
        appointment_status=clean("status"),
        **_indicator_columns("status", "COMPLETED", "CANCELLED"),
        appointment_category=_due_status(
            "appointment_date",
            as_of,
            done="COMPLETED",
            missed="OVERDUE",
            otherwise="UNKNOWN",
        ),
        source_created_ts="created_ts",
    )


def caregivers(rows: DataFrame) -> DataFrame:
    """Normalise all caregiver rows and add status flags."""
    return project(
        rows,
        "caregiver_id",
        **build_normalization_rules(codes="caregiver_name specialization"),
        phone=digits("phone"),
        caregiver_status=clean("status"),
        **_indicator_columns("status", "ACTIVE", "INACTIVE"),
        source_created_ts="created_ts",
    )


def visits(rows: DataFrame) -> DataFrame:
    """Return the latest row for each visit. A null status defaults to COMPLETED."""
    return project(
        _get_latest_records(rows, "visit_id"),
        "visit_id participant_id provider_id visit_date created_ts",
        **build_normalization_rules(codes="service_type diagnosis_code"),
        visit_status="coalesce(upper(status), 'COMPLETED')",
    )


def governance_rules(rows: DataFrame, as_of: datetime) -> DataFrame:
    """Normalise all governance rule rows and classify each as current, future or expired."""
    age_days = days_between("effective_date", today(as_of))
    return project(
        rows,
        "rule_id effective_date",
        **build_normalization_rules(codes="rule_name rule_type"),
        rule_description="trim(description)",
        rule_status=clean("status"),
        **_indicator_columns("status", "ACTIVE", "INACTIVE"),
        rule_lifecycle_status=first_match(
            {
                "FUTURE": f"{age_days} < 0",
                "CURRENT": f"{age_days} >= 0 AND upper(status) = 'ACTIVE'",
            },
            "EXPIRED",
        ),
        days_since_effective=age_days,
        source_created_ts="created_ts",
    )


def meals(rows: DataFrame, as_of: datetime) -> DataFrame:
    """Normalise all meal rows. A past meal is classified as missed unless it was delivered."""
    return project(
        rows,
        "meal_id participant_id delivery_date",
        meal_type=clean("meal_type"),
        meal_status=clean("status"),
        **_indicator_columns("status", "DELIVERED", "PENDING", "CANCELLED"),
        delivery_category=_due_status(
            "delivery_date",
            as_of,
            done="DELIVERED",
            missed="MISSED",
            otherwise="COMPLETED",
        ),
        days_since_delivery=days_between("delivery_date", today(as_of)),
        source_created_ts="created_ts",
    )


def notifications(rows: DataFrame) -> DataFrame:
    """Normalise all notification rows and classify their channel and outcome."""
    outcomes = {
        "SUCCESS": one_of("upper(status)", ("SENT", "DELIVERED")),
        "FAILURE": "upper(status) = 'FAILED'",
    }
    return project(
        rows,
        "notification_id participant_id",
        notification_type=clean("notification_type"),
        notification_channel=clean("channel"),
        notification_status=clean("status"),
        **_indicator_columns("status", "SENT", "DELIVERED", "FAILED"),
        **_indicator_columns("channel", *CHANNELS),
        channel_category=f"if(NOT {one_of('upper(channel)', CHANNELS)}, 'OTHER', upper(channel))",
        notification_outcome=first_match(outcomes, "PENDING"),
        source_created_ts="created_ts",
    )


def participants(rows: DataFrame) -> DataFrame:
    """Return the latest row for each participant. A null status defaults to ACTIVE."""
    return project(
        _get_latest_records(rows, "participant_id"),
        "participant_id gender created_ts",
        **build_normalization_rules(codes="first_name last_name"),
        email="lower(email)",
        phone=digits("phone"),
        participant_status="coalesce(status, 'ACTIVE')",
    )


def providers(rows: DataFrame) -> DataFrame:
    """Return the latest row for each provider. A null status defaults to ACTIVE."""
    return project(
        _get_latest_records(rows, "provider_id"),
        "provider_id license_number created_ts",
        **build_normalization_rules(codes="provider_name specialty"),
        phone=digits("phone"),
        provider_status="coalesce(upper(status), 'ACTIVE')",
    )


def trips(rows: DataFrame) -> DataFrame:
    """Normalise the status of all trip rows and add status flags."""
    return project(
        rows,
        "transport_id participant_id pickup_location destination pickup_time created_ts",
        trip_status="coalesce(upper(status), 'UNKNOWN')",
        **_indicator_columns("status", "COMPLETED", "CANCELLED"),
    )


def appointment_kpis(appointments_df: DataFrame) -> DataFrame:
    """Aggregate appointment outcomes by day, provider and service in a single scan.

    Only the provider grain ignores leading and trailing whitespace in the status.
    """
    stacked = appointments_df.selectExpr(
        """stack(3,
            'day', CAST(appointment_date AS STRING), completed_flag = 1, cancelled_flag = 1,
            'provider', provider_id, appointment_status = 'COMPLETED', appointment_status = 'CANCELLED',
            'service', service_type, completed_flag = 1, cancelled_flag = 1
        ) AS (grain, grain_value, is_completed, is_cancelled)""",
        "appointment_category",
    )
    return summarize(
        stacked,
        "grain grain_value",
        total_appointments="count(*)",
        completed="count_if(is_completed)",
        cancelled="count_if(is_cancelled)",
        completion_rate=rounded_ratio("100 * count_if(is_completed)", "count(*)", 2),
        cancellation_rate=rounded_ratio("100 * count_if(is_cancelled)", "count(*)", 2),
        overdue_count="count_if(appointment_category = 'OVERDUE')",
    )


def daily_kpis(kpis: DataFrame) -> DataFrame:
    """Return appointment KPIs per day."""
    daily = derive_columns(
        kpis.filter("grain = 'day'"), appointment_date="try_cast(grain_value AS DATE)"
    )
    return daily.drop("grain", "grain_value")


def provider_kpis(kpis: DataFrame) -> DataFrame:
    """Return appointment KPIs per provider."""
    return project(
        kpis.filter("grain = 'provider'"),
        provider_id="grain_value",
        total_appointments="total_appointments",
        completed_appointments="completed",
        cancelled_appointments="cancelled",
        completion_rate_pct="completion_rate",
        cancellation_rate_pct="cancellation_rate",
        overdue_appointments="overdue_count",
    )


def service_kpis(kpis: DataFrame) -> DataFrame:
    """Return usage and success rate per service type."""
    return project(
        kpis.filter("grain = 'service'"),
        service_type="grain_value",
        total_usage="total_appointments",
        successful_services="completed",
        success_rate_pct="completion_rate",
    )


def engagement(
    people: DataFrame,
    appointments_df: DataFrame,
    meals_df: DataFrame,
    trips_df: DataFrame,
) -> DataFrame:
    """Score each participant's engagement: one point per appointment, plus at most one each for trips and meals."""
    usage = union_by_name(
        [
            project(appointments_df, "participant_id appointment_id"),
            project(trips_df, "participant_id", trip="1L"),
            project(meals_df, "participant_id", meal="1L"),
        ]
    )
    counts = summarize(
        union_by_name(
            [
                usage.filter("participant_id IS NOT NULL"),
                project(people, "participant_id", registered="true"),
            ]
        ),
        "participant_id",
        registered="bool_or(registered)",
        total_appointments="count(DISTINCT appointment_id)",
        total_transport_trips="coalesce(max(trip), 0)",
        total_meals="coalesce(max(meal), 0)",
    )
    score = "total_appointments + total_transport_trips + total_meals"
    return derive_columns(
        counts.filter("registered").drop("registered"),
        total_services_used=score,
        engagement_level=first_match(
            {"HIGH": f"{score} >= 10", "MEDIUM": f"{score} >= 5"}, "LOW"
        ),
    )


def participant_trips(trips_df: DataFrame) -> DataFrame:
    """Aggregate trip outcomes per participant, with the earliest and latest trip creation timestamps."""
    return summarize(
        trips_df,
        "participant_id",
        total_trips="count(*)",
        completed_trips="sum(completed_flag)",
        cancelled_trips="sum(cancelled_flag)",
        completion_rate=rounded_ratio("sum(completed_flag)", "count(*)", 2),
        cancellation_rate=rounded_ratio("sum(cancelled_flag)", "count(*)", 2),
        first_trip_date="min(created_ts)",
        last_trip_date="max(created_ts)",
    )


def participant_count(people: DataFrame) -> DataFrame:
    """Return a single row with the participant count."""
    return summarize(people, total_participants="count(*)")


def dashboard(
    people: DataFrame, appointments_df: DataFrame, meals_df: DataFrame, seen: DataFrame
) -> DataFrame:
    """Return a single row of programme totals, even when the inputs are empty."""
    combined = union_by_name(
        [
            project(people, kind="'participant'"),
            project(
                appointments_df, "completed_flag cancelled_flag", kind="'appointment'"
            ),
            project(meals_df, kind="'meal'"),
            project(seen, kind="'visit'"),
        ]
    )
    return summarize(
        combined,
        total_participants="count_if(kind = 'participant')",
        total_appointments="count_if(kind = 'appointment')",
        total_meals="count_if(kind = 'meal')",
        total_clinical_visits="count_if(kind = 'visit')",
        completed_appointments="sum(completed_flag)",
        cancelled_appointments="sum(cancelled_flag)",
        overall_completion_rate=rounded_ratio(
            "100 * sum(completed_flag)", "count_if(kind = 'appointment')", 2
        ),
    )
