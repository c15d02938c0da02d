"""Cross-domain views that combine visits, prescriptions, appointments, trips and meals."""

from pyspark.sql import DataFrame

from careops.functions import clean, days_between, literal, parse_timestamp
from careops.operators.joins import (
    repartition_if_needed,
    estimate_num_partitions,
    salted_join,
)
from careops.operators.running import with_preceding_aggregates
from careops.operators.shaping import derive_columns, project, union_by_name, summarize

# HyperLogLog (HLL) sketches use 2^14 registers, which gives a standard error below 1%.
SKETCH_PRECISION = 14


def care_profile(
    participants: DataFrame,
    visits: DataFrame,
    medications: DataFrame,
    appointments: DataFrame,
    trips: DataFrame,
    meals: DataFrame,
) -> DataFrame:
    """Aggregate usage of each service into one row per participant in ``participants``."""
    events = union_by_name(
        [
            project(participants, "participant_id", registered="true"),
            project(
                visits,
                "participant_id visit_date is_high_acuity_location_flag",
                visited="true",
            ),
            project(medications, "participant_id is_currently_active_flag"),
            project(appointments, "participant_id is_no_show_flag"),
            project(trips, "participant_id is_completed_flag"),
            project(meals, "participant_id is_delivered_flag"),
        ]
    )
    profiles = summarize(
        events,
        "participant_id",
        registered="bool_or(registered)",
        total_visits="count(visited)",
        hospital_visits="count_if(is_high_acuity_location_flag)",
        last_visit_date="max(visit_date)",
        active_medications="count_if(is_currently_active_flag)",
        no_show_appointments="count_if(is_no_show_flag)",
        completed_trips="count_if(is_completed_flag)",
        delivered_meals="count_if(is_delivered_flag)",
    )
    return profiles.filter("registered").drop("registered")


def participants_served(
    visits: DataFrame, meals: DataFrame, trips: DataFrame
) -> DataFrame:
    """Count services and approximate distinct participants per center and month, per center, per month and overall.

    The inputs are scanned once to build an HLL sketch per center and month. The coarser grains merge those sketches.
    """
    services = union_by_name(
        project(
            df, "participant_id center_id", service_month=f"trunc({date_col}, 'month')"
        )
        for df, date_col in (
            (visits, "visit_date"),
            (meals.filter("is_delivered_flag"), "meal_date"),
            (trips.filter("is_completed_flag"), "ride_date"),
        )
    )
    monthly_sketches = summarize(
        services.filter("center_id IS NOT NULL AND service_month IS NOT NULL"),
        "center_id service_month",
        services="count(*)",
        # Hash the id first because HLL sketches ignore empty strings.
        people=f"hll_sketch_agg(xxhash64(participant_id), {SKETCH_PRECISION})",
    )
    sketches_by_grain = monthly_sketches.selectExpr(
        """stack(4, 'center_month', center_id, service_month, 'center', center_id, NULL,
            'month', NULL, service_month, 'all', NULL, NULL) AS (grain, center_id, service_month)""",
        "services",
        "people",
    )
    return summarize(
        sketches_by_grain,
        "grain center_id service_month",
        services="sum(services)",
        approx_participants="hll_sketch_estimate(hll_union_agg(people))",
    )


def _task_events(raw_tasks: DataFrame, activities: DataFrame) -> DataFrame:
    """Join tasks to participants through their activity, and deduplicate on task, timestamp and participant."""
    tasks = project(
        raw_tasks.filter("task_instance_id IS NOT NULL"),
        raw_id="task_instance_id",
        care_plan_activity_id=clean("care_plan_activity_id"),
        performed_at=parse_timestamp("performed_at"),
    )
    activity_participants = (
        project(activities, "care_plan_activity_id participant_id").dropna().distinct()
    )
    events = salted_join(tasks, activity_participants, "care_plan_activity_id").drop(
        "care_plan_activity_id"
    )
    return repartition_if_needed(
        events, estimate_num_partitions(tasks), *events.columns
    ).distinct()


def timeline(
    visits: DataFrame,
    appointments: DataFrame,
    medications: DataFrame,
    trips: DataFrame,
    meals: DataFrame,
    assessments: DataFrame,
    raw_tasks: DataFrame,
    activities: DataFrame,
) -> DataFrame:
    """Build each participant's event timeline, numbered chronologically, with the days since the previous event.

    Events with a null timestamp sort last. The house account is a hot key with a large share of all events, so its
    rows are numbered in chunks to mitigate skew.
    """
    event_sources = {
        "VISIT": (visits, "visit_date"),
        "APPOINTMENT": (appointments, "scheduled_date"),
        "PRESCRIPTION": (medications, "prescribed_date"),
        "TRIP": (trips, "ride_date"),
        "MEAL": (meals, "meal_date"),
        "ASSESSMENT": (assessments, "assessment_date"),
        "TASK": (_task_events(raw_tasks, activities), "performed_at"),
    }
    events = union_by_name(
        project(
            df,
            "participant_id raw_id",
            event_type=literal(event_type),
            event_time=f"CAST({time_col} AS TIMESTAMP_NTZ)",
        )
        for event_type, (df, time_col) in event_sources.items()
    )
    windowed = with_preceding_aggregates(
        events,
        "participant_id",
        "event_time event_type raw_id",
        earlier=("sum", "1"),
        previous=("max", "event_time"),
    )
    numbered = derive_columns(
        windowed,
        event_no="coalesce(earlier, 0) + 1",
        days_since_previous=days_between("previous", "event_time"),
    )
    return project(
        numbered,
        "participant_id event_no event_type raw_id event_time days_since_previous",
    )
