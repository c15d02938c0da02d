"""Data quality checks for the warehouse datasets, and the runner that evaluates them."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from careops.operators.quality import (
    NOT_NULL,
    UNIQUE,
    Check,
    build_check_report,
    offending_rows,
    find_violations,
)
from careops.plans.catalog import DATASETS, STAGED_FEEDS
from careops.plans.warehouse import Warehouse
from careops.sources.feeds import FEEDS
from careops.sources.staging import STAGING_RENAMES

VIOLATIONS_TABLE = "check_offenders"

# Primary key column per dataset, which must be unique and non-null.
KEY_COLUMNS = {
    "stg_assessment": "assessment_id",
    "stg_family_support": "support_id",
    "stg_task_template": "task_template_id",
    "stg_center": "center_id",
    "int_family_support": "participant_id",
    "dim_participant": "participant_id",
    "dim_caregiver": "caregiver_hk",
    "silver_care_plan_activity": "care_plan_activity_id",
    "int_valid_task": "task_instance_id",
    "silver_task": "task_instance_id",
    "silver_task_instance": "task_instance_id",
    "fact_task": "task_id",
    "fact_caregiver_activity": "caregiver_activity_sk",
    "fact_assessment": "assessment_id",
    "fact_visit": "visit_id",
    "mart_assessment_latency": "assessment_id",
    "mart_caregiver_efficiency": "caregiver_id",
    "mart_vitals_risk": "participant_id",
    "int_medication_risk": "participant_id",
    "fact_medication": "medication_id",
    "mart_medication": "medication_sk",
    "mart_medication_adherence": "participant_id",
    "mart_medication_complexity": "participant_id",
    "mart_dispenser_candidates": "participant_id",
    "fact_meal_delivery": "meal_delivery_sk",
    "mart_meal_delivery": "delivery_date",
    "silver_trip": "transport_sk",
    "mart_participant_trips": "participant_id",
    "mart_trip_performance": "ride_date",
    "mart_notification_issues": "notification_id",
    "silver_organization": "organization_sa_sk",
    "silver_center": "center_id",
    "mart_center_comparison": "center_id",
    "mart_center_quality": "center_id",
    "mart_center_utilization": "center_id",
    "mart_organization_compliance": "organization_id",
    "mart_organization_performance": "organization_id",
    "mart_provider_compliance": "provider_sk",
    "silver_governance_rule": "rule_sk",
    "dim_governance_rule": "rule_sk",
    "fact_violation": "violation_id",
    "mart_identity_resolution": "identity_sk",
    "mart_identity_map": "unified_identity_sk",
    "silver_audit_log": "audit_log_id",
    "mart_audit_feed": "audit_log_id",
}

# Additional columns per dataset that must be non-null.
REQUIRED_COLUMNS = {
    "stg_task_instance": "care_plan_activity_id task_instance_id",
    "stg_audit_log": "audit_log_id event_timestamp",
    "stg_care_plan_activity": "participant_id care_plan_activity_id",
    "stg_assessment": "assessment_date",
    "stg_center": "center_name loaded_at",
    "silver_participant": "participant_id",
    "fact_enrollment_event": "participant_id",
    "dim_participant_history": "participant_id",
    "silver_caregiver": "caregiver_id",
    "silver_caregiver_assignment": "assignment_id",
    "dim_caregiver": "caregiver_sk",
    "int_task_with_template": "task_instance_id",
    "int_homecare_task": "task_instance_id task_category",
    "silver_task": "task_template_id",
    "mart_homecare_share": "task_category program_year total_minutes grand_total_minutes pct_of_total_minutes",
    "mart_task_daily": "task_date",
    "mart_caregiver_daily": "activity_date",
    "mart_caregiver_weekly": "caregiver_id week_start_date",
    "mart_caregiver_performance": "caregiver_id",
    "silver_visit": "participant_id",
    "int_latest_assessment": "participant_id assessment_id assessment_date",
    "fact_provider_day": "provider_id",
    "fact_follow_up": "participant_id",
    "fact_clinical_quality": "center_id",
    "mart_clinical_performance": "visit_date center_id",
    "mart_hospitalization_risk": "participant_id",
    "silver_medication": "medication_id",
    "mart_medication": "participant_id medication_id is_currently_active_flag",
    "mart_medication_demand": "drug_class center_id",
    "mart_medication_cost": "participant_id",
    "mart_medication_safety": "participant_id",
    "mart_medication_by_site": "center_id",
    "mart_dispenser_summary": "total_participants total_candidates",
    "silver_appointment": "appointment_id",
    "silver_meal_delivery": "participant_id meal_delivery_id",
    "fact_meal_delivery": "participant_id delivery_id",
    "silver_notification": "notification_id",
    "mart_center_daily": "metric_date center_id",
    "mart_notification_daily": "delivery_rate",
    "mart_notification_engagement": "notification_type",
    "mart_notification_by_entity": "related_entity_type",
    "silver_organization": "organization_id",
    "silver_center": "center_name",
    "silver_provider": "provider_id",
    "mart_provider_compliance": "provider_id",
    "mart_provider_network": "center_id provider_type",
    "mart_provider_coverage": "center_id",
    "silver_governance_rule": "rule_id",
    "dim_governance_rule": "rule_id rule_category",
    "silver_violation": "rule_id violation_id",
    "int_violation_metrics": "rule_category entity_id total_violations",
    "fact_violation": "entity_id",
    "mart_compliance_dashboard": "rule_category entity_id total_violations",
    "silver_identity_link": "participant_id",
    "mart_identity_resolution": "participant_id",
    "mart_identity_map": "participant_id",
    "mart_audit_feed": "participant_id event_timestamp event_date",
}


def _to_column_pairs(columns_by_dataset: Mapping[str, str]) -> list[tuple[str, str]]:
    return [
        (name, column)
        for name, columns in columns_by_dataset.items()
        for column in columns.split()
    ]


def declared_checks() -> list[Check]:
    """Return the full check suite, covering the columns above, all version keys and all required staging fields."""
    version_keys = [
        (name, key)
        for name, dataset in DATASETS.items()
        if (key := getattr(dataset, "version_key", None))
    ]
    required_staging_columns = [
        (name, STAGING_RENAMES.get(feed, {}).get(field, field))
        for name, feed in STAGED_FEEDS.items()
        for field in FEEDS[feed].required
    ]
    unique_keys = _to_column_pairs(KEY_COLUMNS) + version_keys
    not_null_checks = [
        Check(*pair, NOT_NULL)
        for pair in unique_keys
        + required_staging_columns
        + _to_column_pairs(REQUIRED_COLUMNS)
    ]
    return list(
        dict.fromkeys(not_null_checks + [Check(*pair, UNIQUE) for pair in unique_keys])
    )


class CheckRun:
    """A single run of data quality checks. Every check is evaluated, regardless of failures.

    Args:
        warehouse: The warehouse to read datasets from. Violations are written to its ``check_offenders`` table.
        checks: The checks to evaluate.
        aliases: A mapping from dataset names that the checks use but the catalog lacks to their catalog names.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        checks: Sequence[Check],
        aliases: Mapping[str, str] | None = None,
    ):
        self._warehouse = warehouse
        self._checks = checks
        dataset_names = list(dict.fromkeys(check.dataset for check in checks))
        dfs = warehouse.concurrently(
            lambda name: warehouse.read((aliases or {}).get(name, name)), dataset_names
        )
        self._datasets = dict(zip(dataset_names, dfs, strict=True))

    def report(self) -> DataFrame:
        """Overwrite the violations table with each check's failing values and return one row per check."""
        violations_table = self._warehouse.table(VIOLATIONS_TABLE)
        violations_table.replace(find_violations(self._datasets, self._checks))
        return build_check_report(violations_table.read(), self._checks)

    def offending_rows(self, check: Check) -> DataFrame:
        """Return the full rows that fail the given check."""
        return offending_rows(self._datasets[check.dataset], check)
