"""Jobs for prescriptions and medication dispensers."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from careops.domains.medications import COST_METRIC_COLUMNS, SAFETY_METRIC_COLUMNS
from careops.operators.shaping import project
from careops.plans.backfill import dated_monthly_runs
from careops.plans.warehouse import Warehouse
from careops.settings import DEFAULT_SETTINGS, Settings

COST_AND_SAFETY_COLUMNS = (
    f"participant_id total_medications {COST_METRIC_COLUMNS} {SAFETY_METRIC_COLUMNS}"
)


def dispenser_candidates(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write automatic dispenser eligibility decisions and a single-row summary, and return the decisions."""
    warehouse = Warehouse.from_raw(spark, raw_dir, settings)
    decisions = warehouse.publish("mart_dispenser_candidates", "mart_dispenser_summary")
    return project(
        decisions,
        """raw_id participant_id cognitive_score functional_score has_high_risk_timed_med can_administer_meds
        eligible_flag priority_band decision_reason""",
    )


def dispenser_summary(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return a single row with the count and percentage of participants eligible for a dispenser."""
    summary = Warehouse.from_raw(spark, raw_dir, settings).read(
        "mart_dispenser_summary"
    )
    return project(summary, "total_participants total_candidates candidate_percentage")


def silver_medication(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the silver medication table and return its prior authorization, safety and cost attributes."""
    prescriptions = Warehouse.from_raw(spark, raw_dir, settings).publish(
        "silver_medication"
    )
    return project(
        prescriptions,
        """raw_id medication_id participant_id medication_name drug_class prior_authorization_status
        is_high_risk_controlled_flag is_prior_auth_at_risk_flag has_adverse_reactions_flag has_contraindications_flag
        has_interaction_alerts_flag is_off_formulary_flag total_cost cost_tier""",
    )


def fact_medication(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the medication fact table and return the columns used by the demand and complexity marts."""
    prescriptions = Warehouse.from_raw(spark, raw_dir, settings).publish(
        "fact_medication"
    )
    return project(
        prescriptions,
        """medication_id participant_id center_id medication_name drug_class medication_status prescribed_day
        days_supply is_controlled_substance is_pa_required is_formulary is_refill_required_flag total_cost""",
    )


def medication_lifecycle(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the medication mart and return each prescription's lifecycle status and refill flags."""
    prescriptions = Warehouse.from_raw(spark, raw_dir, settings).publish(
        "mart_medication"
    )
    return project(
        prescriptions,
        """raw_id medication_id participant_id center_id medication_status medication_lifecycle_status days_until_expiry
        is_refills_exhausted_flag is_refill_due_soon_flag needs_refill_attention_flag""",
    )


def medication_adherence(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write each participant's recommended dispenser size and medication risk level, clustered by participant."""
    regimens = Warehouse.from_raw(spark, raw_dir, settings).publish(
        "mart_medication_adherence"
    )
    return project(
        regimens,
        """participant_id total_active_medications recommended_dispenser_size medication_risk_level
        medications_needing_refill_count prior_auth_risk_count total_medication_cost avg_medication_cost""",
    )


def medication_complexity(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the medication fact table and return each participant's regimen complexity score derived from it."""
    warehouse = Warehouse.from_raw(spark, raw_dir, settings)
    warehouse.publish("fact_medication")
    scores = warehouse.read("mart_medication_complexity")
    return project(
        scores,
        """participant_id total_medications unique_drug_classes controlled_medications refill_pressure
        medication_complexity_score avg_days_supply""",
    )


def medication_cost_and_safety(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each participant's drug costs and exposure to controlled drugs, interactions and adverse reactions."""
    return project(
        Warehouse.from_raw(spark, raw_dir, settings).read("int_medication_exposure"),
        COST_AND_SAFETY_COLUMNS,
    )


def medication_demand(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return prescription and refill demand per center and drug class."""
    demand = Warehouse.from_raw(spark, raw_dir, settings).read("mart_medication_demand")
    return project(
        demand,
        "center_id drug_class total_prescriptions avg_days_supply controlled_count refill_needed_count",
    )


def medication_by_site(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return drug cost, off-formulary prescribing and high-risk controlled drug metrics per center."""
    metrics = Warehouse.from_raw(spark, raw_dir, settings).read(
        "mart_medication_by_site"
    )
    return project(
        metrics,
        "center_id total_medications avg_cost off_formulary_count high_risk_count off_formulary_rate",
    )


def medication_overlap(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each participant's concurrent prescription count and duration of overlap within a drug class."""
    return Warehouse.from_raw(spark, raw_dir, settings).read("medication_overlap")


def refill_supply_gaps(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the proportion of days covered and supply gap duration per participant and drug class."""
    return Warehouse.from_raw(spark, raw_dir, settings).read("refill_supply_gaps")


def medication_upsert(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert prescriptions over the last three monthly runs, and return their current status regardless of row age."""
    warehouse = Warehouse.from_raw(
        spark, raw_dir, replace(settings, keep_versions=False)
    )
    for run in dated_monthly_runs(warehouse):
        run.refresh("silver_medication")
    return project(
        warehouse.current("silver_medication"),
        "raw_id participant_id load_month is_currently_active_flag is_refill_due_soon_flag days_until_expiry",
    )


def medication_exposure_merge(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge new and corrected prescriptions into participant cost and safety metrics over the last three monthly runs."""
    warehouse = Warehouse.from_raw(spark, raw_dir, settings)
    for run in dated_monthly_runs(warehouse):
        run.refresh("silver_medication", "int_medication_exposure")
    return project(warehouse.read("int_medication_exposure"), COST_AND_SAFETY_COLUMNS)
