"""Jobs for clinical visits and assessments."""

from pyspark.sql import DataFrame, SparkSession

from careops.operators.shaping import project
from careops.plans.backfill import dated_monthly_runs
from careops.plans.warehouse import Warehouse
from careops.settings import DEFAULT_SETTINGS, Settings


def silver_visit(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the silver visit table and return its care setting, vital sign and follow-up flags."""
    visits = Warehouse.from_raw(spark, raw_dir, settings).publish("silver_visit")
    return project(
        visits,
        """raw_id visit_id participant_id center_id visit_type location_type is_high_acuity_location_flag
        is_heart_rate_abnormal_flag is_temperature_abnormal_flag is_o2_low_flag is_vitals_complete_flag
        is_long_visit_flag follow_up_due_date is_follow_up_overdue_flag""",
    )


def fact_visit(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the visit fact table, which excludes notes and vital readings, and return its keys and diagnoses."""
    visits = Warehouse.from_raw(spark, raw_dir, settings).publish("fact_visit")
    return project(
        visits,
        """raw_id visit_id participant_id provider_id caregiver_id center_id visit_date visit_duration_minutes
        primary_diagnosis_code primary_diagnosis_chapter secondary_diagnosis_count procedure_count
        has_procedures_flag""",
    )


def fact_assessment(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the assessment fact table with cognitive and functional score bands."""
    assessments = Warehouse.from_raw(spark, raw_dir, settings).publish(
        "fact_assessment"
    )
    return project(
        assessments,
        """raw_id assessment_id participant_id clinician_id assessment_date assessment_day cognitive_score
        functional_score cognitive_band functional_band loaded_timestamp""",
    )


def latest_assessments(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the latest assessment for each participant."""
    return Warehouse.from_raw(spark, raw_dir, settings).read("int_latest_assessment")


def assessment_visit_latency(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the number of days from each assessment to the participant's next visit."""
    latencies = Warehouse.from_raw(spark, raw_dir, settings).read(
        "mart_assessment_latency"
    )
    return project(
        latencies,
        """raw_id assessment_id participant_id assessment_day first_visit_date days_to_first_visit
        no_follow_up_visit_flag delayed_visit_flag""",
    )


def provider_daily_visits(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return clinical workload per provider, center and day."""
    daily_workload = Warehouse.from_raw(spark, raw_dir, settings).read(
        "fact_provider_day"
    )
    return project(
        daily_workload,
        "provider_id center_id activity_date daily_visits total_minutes high_acuity_visits",
    )


def follow_up_tracking(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return required and overdue follow-up counts per participant and center."""
    counts = Warehouse.from_raw(spark, raw_dir, settings).read("fact_follow_up")
    return project(
        counts,
        "participant_id center_id total_followups required_followups overdue_followups",
    )


def follow_up_closure(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each required follow-up and whether a later visit closed it by its due date."""
    return Warehouse.from_raw(spark, raw_dir, settings).read("follow_up_closure")


def clinical_quality_by_center(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return vital sign completeness and abnormal reading counts per center."""
    metrics = Warehouse.from_raw(spark, raw_dir, settings).read("fact_clinical_quality")
    return project(
        metrics,
        "center_id total_visits complete_vitals abnormal_hr abnormal_temp low_o2 vitals_completeness_pct",
    )


def visit_performance_daily(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write per-center visit performance at daily and timestamp grain, and return the daily metrics."""
    metrics = Warehouse.from_raw(spark, raw_dir, settings).publish(
        "mart_visit_daily", "mart_clinical_performance"
    )
    return project(
        metrics,
        "center_id visit_day total_visits avg_visit_duration long_visit_count follow_up_count follow_up_rate",
    )


def visit_performance_by_time(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return visit volume, duration and follow-up rate per center and visit timestamp."""
    metrics = Warehouse.from_raw(spark, raw_dir, settings).read(
        "mart_clinical_performance"
    )
    return project(
        metrics,
        "center_id visit_date total_visits avg_visit_duration long_visit_count follow_up_count follow_up_rate",
    )


def hospitalization_risk(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the hospitalization risk mart and its single-row summary, and return the risk per participant."""
    warehouse = Warehouse.from_raw(spark, raw_dir, settings)
    risks = warehouse.publish(
        "mart_hospitalization_risk", "mart_hospitalization_summary"
    )
    return project(
        risks,
        """participant_id total_visits hospital_visits missed_followups respiratory_risk hr_abnormal_count
        temp_abnormal_count total_risk_events risk_level""",
    )


def hospitalization_summary(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a single row with the participant count for each hospitalization risk level."""
    summary = Warehouse.from_raw(spark, raw_dir, settings).read(
        "mart_hospitalization_summary"
    )
    return project(summary, "total_participants high_risk medium_risk low_risk")


def visits_with_participant_history(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return visits with the participant's point-in-time center and status, to detect visits outside enrollment."""
    return Warehouse.from_raw(spark, raw_dir, settings).read("visits_in_context")


def acute_care_episodes(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each participant's emergency and hospital care episodes, flagging 30-day readmissions."""
    return Warehouse.from_raw(spark, raw_dir, settings).read("acute_care_episodes")


def assessment_trends(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return cognitive and functional score trends per participant, to detect decline and measure its rate."""
    return Warehouse.from_raw(spark, raw_dir, settings).read("assessment_trends")


def _read_after_monthly_loads(warehouse: Warehouse, mart: str) -> DataFrame:
    for run in dated_monthly_runs(warehouse):
        run.refresh("silver_visit", "fact_visit", mart)
    return warehouse.read(mart)


def follow_up_merge(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Update follow-up counts over the last three monthly runs, recomputing only changed and newly overdue visits."""
    counts = _read_after_monthly_loads(
        Warehouse.from_raw(spark, raw_dir, settings), "fact_follow_up"
    )
    return project(
        counts,
        "participant_id center_id total_followups required_followups overdue_followups",
    )


def provider_day_merge(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Incrementally update daily provider workload over the last three monthly runs.

    A corrected visit is removed from the totals for its previous date.
    """
    daily_workload = _read_after_monthly_loads(
        Warehouse.from_raw(spark, raw_dir, settings), "fact_provider_day"
    )
    return project(
        daily_workload,
        "provider_id center_id activity_date daily_visits total_minutes high_acuity_visits",
    )
