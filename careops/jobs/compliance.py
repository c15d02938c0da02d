"""Jobs for governance rules, violations, identity resolution and the audit trail."""

from pyspark.sql import DataFrame, SparkSession

from careops.operators.shaping import project
from careops.plans.backfill import monthly_runs
from careops.plans.warehouse import Warehouse
from careops.settings import DEFAULT_SETTINGS, Settings


def governance_rule_status(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the silver rule table and the enforceable rule dimension, and return the status of every rule."""
    rules = Warehouse.from_raw(spark, raw_dir, settings).publish(
        "silver_governance_rule", "dim_governance_rule"
    )
    return project(
        rules,
        """raw_id rule_id rule_category enforcement_level enforcement_rank is_regulatory_flag rule_status
        is_currently_enforceable_flag rule_age_days""",
    )


def enforceable_rules(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the currently enforceable rules with their domain and upcoming expiry flag."""
    rules = Warehouse.from_raw(spark, raw_dir, settings).read("dim_governance_rule")
    return project(
        rules,
        "rule_sk rule_id rule_name rule_subcategory applies_to_domain is_hard_block_flag is_expiring_soon_flag",
    )


def silver_violation(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the silver violation table and return its resolution times and SLA breach flags."""
    violations = Warehouse.from_raw(spark, raw_dir, settings).publish(
        "silver_violation"
    )
    return project(
        violations,
        """raw_id violation_id rule_id entity_id center_id severity severity_rank status is_open_critical_flag
        resolution_hours resolution_days open_age_days is_sla_breached_flag""",
    )


def fact_violation(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write every ingested violation row, with its rule's category and enforcement level if the rule is enforceable."""
    violations = Warehouse.from_raw(spark, raw_dir, settings).publish("fact_violation")
    return project(
        violations,
        "violation_id rule_id entity_id is_open_flag is_high_flag rule_category enforcement_level",
    )


def compliance_dashboard(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write the violation fact table and dashboard mart, and return counts and rates per entity and rule category."""
    dashboard = Warehouse.from_raw(spark, raw_dir, settings).publish(
        "mart_compliance_dashboard", "fact_violation"
    )
    return project(
        dashboard,
        """entity_id rule_category total_violations open_violations high_severity_violations open_violation_rate
        high_severity_rate""",
    )


def violation_metrics(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return violation counts per entity and rule category as ingested, including rules no longer enforceable."""
    counts = Warehouse.from_raw(spark, raw_dir, settings).read("int_violation_metrics")
    return project(
        counts,
        "entity_id rule_category total_violations open_violations high_severity_violations",
    )


def identity_resolution(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Write EHR and platform ID links with their match confidence, per participant and source system."""
    links = Warehouse.from_raw(spark, raw_dir, settings).publish(
        "mart_identity_resolution"
    )
    return project(
        links,
        """identity_sk participant_id source_system ehr_id platform_id match_confidence_score match_confidence_level
        is_strong_match_flag is_low_confidence_flag is_cross_system_link_flag identity_link_type""",
    )


def identity_cross_system_map(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return one EHR and platform ID pair per participant, with an overall match confidence."""
    mapping = Warehouse.from_raw(spark, raw_dir, settings).read("mart_identity_map")
    return project(
        mapping,
        """participant_id unified_identity_sk ehr_id platform_id max_match_confidence_score mapping_confidence_level
        is_cross_system_link_flag is_strong_match_flag""",
    )


def identity_clusters(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return clusters of duplicate participant registrations linked by shared external IDs."""
    return Warehouse.from_raw(spark, raw_dir, settings).read("identity_clusters")


def audit_feed_refresh(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert the silver audit log and the audit feed over the last three monthly runs, and return the feed."""
    warehouse = Warehouse.from_raw(spark, raw_dir, settings)
    for run in monthly_runs(warehouse):
        run.refresh("silver_audit_log", "mart_audit_feed")
    feed = warehouse.read("mart_audit_feed")
    return project(
        feed,
        """audit_log_id participant_id actor_id action event_category event_description_ui event_timestamp event_date
        is_phi_access is_sensitive updated_at""",
    )


def phi_access_review(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return caregiver access to protected health information (PHI) outside assignments or after termination."""
    return Warehouse.from_raw(spark, raw_dir, settings).read("phi_access_review")


def credential_lapse_audit(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return visits, completed appointments and prescriptions provided without valid credentials."""
    return Warehouse.from_raw(spark, raw_dir, settings).read("credential_lapses")
