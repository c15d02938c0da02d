"""Clinical visits: the cleansed table, the visit fact table, and the derived workload, quality and risk marts."""

from datetime import datetime

from pyspark.sql import DataFrame

from careops.domains.cleansing import cleanse_latest_records
from careops.functions import (
    clean,
    first_match,
    holds,
    lookup,
    one_of,
    part_count,
    ratio,
    rounded_ratio,
    today,
    vocabulary,
)
from careops.operators.latest import latest_per_key
from careops.operators.shaping import (
    derive_columns,
    project,
    summarize,
    build_normalization_rules,
)
from careops.operators.timeline import asof_join, with_nearest_value

# Controlled vocabularies of the visit feed.
VISIT_TYPES = (
    "ASSESSMENT",
    "FOLLOW_UP",
    "URGENT",
    "SPECIALIST",
    "ROUTINE",
    "TELEHEALTH",
)
LOCATIONS = ("CENTER", "HOME", "ER", "HOSPITAL", "TELEHEALTH")
ACUTE_LOCATIONS = ("ER", "HOSPITAL")

# ICD-10 chapters by the first letter of the code.
DIAGNOSIS_CHAPTERS = {
    "A": "INFECTIOUS_PARASITIC",
    "B": "INFECTIOUS_PARASITIC",
    "C": "NEOPLASMS",
    "D": "BLOOD_IMMUNE",
    "E": "ENDOCRINE_METABOLIC",
    "F": "MENTAL_BEHAVIORAL",
    "G": "NERVOUS_SYSTEM",
    "H": "EYE_EAR",
    "I": "CIRCULATORY",
    "J": "RESPIRATORY",
    "K": "DIGESTIVE",
    "L": "SKIN",
    "M": "MUSCULOSKELETAL",
    "N": "GENITOURINARY",
    "Z": "FACTORS_HEALTH_STATUS",
}

ABNORMAL_VITAL_COUNTS = {
    "hr_abnormal_count": "count_if(is_heart_rate_abnormal_flag)",
    "temp_abnormal_count": "count_if(is_temperature_abnormal_flag)",
    "o2_low_count": "count_if(is_o2_low_flag)",
}
VISIT_DURATION_AGGREGATES = {
    "total_visits": "count(*)",
    "total_visit_minutes": "sum(ifnull(visit_duration_minutes, 0))",
    "timed_visits": "count(visit_duration_minutes)",
}
MEAN_DURATION = ratio("total_visit_minutes", "timed_visits")


def cleanse_visits(staged_visits: DataFrame) -> DataFrame:
    """Return the latest record per visit with its diagnosis chapter and location, vital sign and follow-up columns.

    The chapter is derived from the code before normalization, so a lowercase code maps to OTHER.
    """
    visits = cleanse_latest_records(
        staged_visits,
        ["visit_id"],
        "visit_sk",
        codes="appointment_id participant_id provider_id caregiver_id center_id visit_type location_type",
        text="chief_complaint primary_diagnosis_desc clinical_notes",
    )
    chapter_expr = lookup(
        "left(primary_diagnosis_code, 1)", DIAGNOSIS_CHAPTERS, "OTHER"
    )
    return derive_columns(
        visits,
        visit_type=vocabulary("visit_type", VISIT_TYPES),
        location_type=vocabulary("location_type", LOCATIONS),
        is_scheduled_visit_flag="appointment_id IS NOT NULL",
        is_high_acuity_location_flag=one_of("location_type", ACUTE_LOCATIONS),
        is_long_visit_flag=holds("visit_duration_minutes > 60"),
        primary_diagnosis_code=clean("primary_diagnosis_code"),
        primary_diagnosis_chapter=f"if(primary_diagnosis_code IS NULL, 'UNKNOWN', {chapter_expr})",
        secondary_diagnosis_count=f"coalesce({part_count('secondary_diagnosis_codes')}, 0)",
        procedure_count=f"coalesce({part_count('procedures_performed')}, 0)",
        has_procedures_flag="procedures_performed IS NOT NULL",
        is_vitals_complete_flag=" AND ".join(
            f"vitals_{vital} IS NOT NULL"
            for vital in ("heart_rate", "temperature", "weight_lbs", "o2_saturation")
        ),
        is_heart_rate_abnormal_flag="vitals_heart_rate NOT BETWEEN 60 AND 100",
        is_temperature_abnormal_flag="vitals_temperature NOT BETWEEN 96.8D AND 100.4D",
        is_o2_low_flag=holds("vitals_o2_saturation < 95"),
        follow_up_due_date="if(follow_up_required, date_add(to_date(visit_date), follow_up_timeframe_days), NULL)",
    )


def age_visits(visits: DataFrame, as_of: datetime) -> DataFrame:
    """Flag follow-ups that are past their due date. See :func:`follow_up_closure` for whether they took place."""
    return derive_columns(
        visits, is_follow_up_overdue_flag=holds(f"follow_up_due_date < {today(as_of)}")
    )


def visit_fact(visits: DataFrame) -> DataFrame:
    """Select the visit fact columns: keys, timing, diagnosis and flags, excluding notes and vital sign readings."""
    return project(
        visits,
        """visit_sk raw_id visit_id participant_id provider_id caregiver_id center_id visit_date visit_type
        location_type visit_duration_minutes primary_diagnosis_code primary_diagnosis_chapter secondary_diagnosis_count
        procedure_count has_procedures_flag is_high_acuity_location_flag is_long_visit_flag is_vitals_complete_flag
        is_heart_rate_abnormal_flag is_temperature_abnormal_flag is_o2_low_flag follow_up_required
        follow_up_due_date loaded_timestamp""",
    )


def provider_days(visits: DataFrame) -> DataFrame:
    """Aggregate visit counts and minutes per provider, center and day."""
    return summarize(
        derive_columns(visits, activity_date="to_date(visit_date)"),
        "provider_id center_id activity_date",
        daily_visits="count(*)",
        total_minutes="sum(visit_duration_minutes)",
        high_acuity_visits="count_if(is_high_acuity_location_flag)",
        timed_visits="count(visit_duration_minutes)",
    )


def known_minutes(days: DataFrame) -> DataFrame:
    """Set ``total_minutes`` to null for days with no timed visits, including days that previously had some."""
    return derive_columns(
        days, total_minutes="if(timed_visits > 0, total_minutes, NULL)"
    )


def follow_up_counts(visits: DataFrame) -> DataFrame:
    """Count required and overdue follow-ups per participant and center. ``total_followups`` counts all visits."""
    return summarize(
        visits,
        "participant_id center_id",
        total_followups="count(*)",
        required_followups="count_if(follow_up_required)",
        overdue_followups="count_if(is_follow_up_overdue_flag)",
    )


def clinical_quality(visits: DataFrame) -> DataFrame:
    """Count visits with complete vital signs and with abnormal vital signs per center."""
    return summarize(
        visits,
        "center_id",
        total_visits="count(*)",
        complete_vitals="count_if(is_vitals_complete_flag)",
        abnormal_hr="count_if(is_heart_rate_abnormal_flag)",
        abnormal_temp="count_if(is_temperature_abnormal_flag)",
        low_o2="count_if(is_o2_low_flag)",
    )


def completeness(center_counts: DataFrame) -> DataFrame:
    """Add the percentage of visits with all vital signs recorded."""
    return derive_columns(
        center_counts,
        vitals_completeness_pct=rounded_ratio(
            "100 * complete_vitals", "total_visits", 2
        ),
    )


def _aggregate_visit_performance(visits: DataFrame, group_by: str) -> DataFrame:
    return summarize(
        visits,
        group_by,
        **VISIT_DURATION_AGGREGATES,
        long_visit_count="count_if(is_long_visit_flag)",
        follow_up_count="count_if(follow_up_required)",
    )


def performance_rates(totals: DataFrame) -> DataFrame:
    """Add the mean duration of timed visits and the fraction of all visits that require a follow-up."""
    return derive_columns(
        totals,
        avg_visit_duration=MEAN_DURATION,
        follow_up_rate=ratio("follow_up_count", "total_visits"),
    )


def performance_by_day(visits: DataFrame) -> DataFrame:
    """Aggregate visit volume, duration and follow-up counts per center and day."""
    return _aggregate_visit_performance(
        derive_columns(visits, visit_day="to_date(visit_date)"), "center_id visit_day"
    )


def performance_by_time(visits: DataFrame) -> DataFrame:
    """Aggregate visit volume, duration and follow-up counts per center and visit timestamp."""
    return _aggregate_visit_performance(visits, "center_id visit_date")


def caregiver_visit_time(visits: DataFrame) -> DataFrame:
    """Aggregate visit counts and minutes per caregiver."""
    return summarize(
        visits.filter("caregiver_id IS NOT NULL"),
        "caregiver_id",
        **VISIT_DURATION_AGGREGATES,
    )


def time_per_visit(totals: DataFrame) -> DataFrame:
    """Add the average minutes over timed visits and over all visits. The two differ when durations are missing."""
    return derive_columns(
        totals,
        total_visit_minutes="if(timed_visits > 0, total_visit_minutes, NULL)",
        avg_visit_minutes=MEAN_DURATION,
        avg_time_per_visit=f"if(timed_visits > 0, {ratio('total_visit_minutes', 'total_visits')}, NULL)",
    )


def risk_level(acute_visits: str, missed_follow_ups: str) -> str:
    """Build an expression that classifies hospitalization risk from acute visit and missed follow-up counts."""
    return first_match(
        {"HIGH_RISK": f"{acute_visits} > 2", "MEDIUM_RISK": f"{missed_follow_ups} > 1"},
        "LOW_RISK",
    )


def hospitalization_risk(visits: DataFrame) -> DataFrame:
    """Aggregate the risk factors used to classify each participant's hospitalization risk."""
    risk_factors = summarize(
        visits,
        "participant_id",
        total_visits="count(*)",
        hospital_visits="count_if(is_high_acuity_location_flag)",
        missed_followups="count_if(is_follow_up_overdue_flag)",
        **ABNORMAL_VITAL_COUNTS,
    )
    return risk_factors.withColumnRenamed("o2_low_count", "respiratory_risk")


def graded_risk(risk_factors: DataFrame) -> DataFrame:
    """Add the total count of abnormal vital signs and a risk level based on acute visits and missed follow-ups."""
    return derive_columns(
        risk_factors,
        total_risk_events="respiratory_risk + hr_abnormal_count + temp_abnormal_count",
        risk_level=risk_level("hospital_visits", "missed_followups"),
    )


def vitals_risk(visits: DataFrame) -> DataFrame:
    """Count abnormal vital signs per participant."""
    return summarize(
        visits,
        "participant_id",
        total_visits="count(*)",
        total_risk_events=" + ".join(ABNORMAL_VITAL_COUNTS.values()),
        **ABNORMAL_VITAL_COUNTS,
    )


def risk_summary(participant_risks: DataFrame) -> DataFrame:
    """Return a single row with the participant count at each risk level."""
    level_counts = {
        level.lower(): f"count_if(risk_level = '{level}')"
        for level in ("HIGH_RISK", "MEDIUM_RISK", "LOW_RISK")
    }
    return summarize(participant_risks, total_participants="count(*)", **level_counts)


def follow_up_closure(visits: DataFrame, as_of: datetime) -> DataFrame:
    """Return each required follow-up with the participant's next visit and its outcome relative to the due date."""
    timeline = project(
        visits.filter("visit_date IS NOT NULL"),
        "raw_id participant_id visit_date follow_up_due_date",
    )
    with_next_visit = with_nearest_value(
        timeline,
        "participant_id",
        "visit_date",
        "visit_date",
        "next_visit_date",
        forward=True,
        inclusive=False,
    )
    outcome_conditions = {
        "MET": "to_date(next_visit_date) <= follow_up_due_date",
        "LATE": "next_visit_date IS NOT NULL",
        "OVERDUE": f"follow_up_due_date < {today(as_of)}",
    }
    return project(
        with_next_visit.filter("follow_up_due_date IS NOT NULL"),
        "raw_id participant_id follow_up_due_date next_visit_date",
        outcome=first_match(outcome_conditions, "PENDING"),
    )


def visits_in_context(visits: DataFrame, participant_versions: DataFrame) -> DataFrame:
    """Enrich each visit with the participant's center and status as known at visit time, using an as-of join."""
    versions = derive_columns(
        participant_versions,
        raw_id="participant_id",
        **build_normalization_rules(codes="participant_id center_id program_status"),
    )
    matched = asof_join(
        project(visits, "raw_id participant_id visit_date"),
        latest_per_key(
            versions, ["participant_id", "_loaded_at"], ["_source_file", "raw_id"]
        ),
        "participant_id",
        time="visit_date",
        event_time="_loaded_at",
        value="struct(_loaded_at, center_id, program_status AS status)",
        output="known",
    )
    return project(
        matched,
        "raw_id participant_id visit_date",
        known_since="known._loaded_at",
        home_center_id="known.center_id",
        status_at_visit="known.status",
        is_outside_enrollment_flag=holds(
            one_of("known.status", ("DISENROLLED", "DECEASED"))
        ),
    )
