"""Governance rules and their violations."""

from datetime import datetime

from pyspark.sql import DataFrame

from careops.domains.cleansing import cleanse_latest_records
from careops.functions import (
    days_between,
    falls_within,
    first_match,
    holds,
    hours_between,
    indicator,
    lookup,
    one_of,
    rank_of,
    rounded_ratio,
    today,
    value_flags,
    vocabulary,
)
from careops.operators.joins import salted_join
from careops.operators.shaping import derive_columns, project, summarize

# Controlled vocabularies for the rule feed. Enforcement levels are ordered from most to least strict.
REGULATORY_CATEGORIES = ("HIPAA", "CMS", "STATE_REGULATION")
CATEGORIES = (*REGULATORY_CATEGORIES, "INTERNAL")
SUBCATEGORIES = (
    "ENROLLMENT",
    "BILLING",
    "CARE_PLAN",
    "REPORTING",
    "MEDICATION",
    "STAFFING",
)
DOMAINS = (
    "PARTICIPANT",
    "APPOINTMENT",
    "CAREGIVER",
    "CLINICAL",
    "BILLING",
    "TRANSPORTATION",
    "MEAL_DELIVERY",
)
ENFORCEMENT_LEVELS = ("HARD_BLOCK", "SOFT_WARNING", "AUDIT_ONLY")

# Controlled vocabularies for the violation feed.
ENTITY_TYPES = (
    "PARTICIPANT",
    "APPOINTMENT",
    "CLINICAL_VISIT",
    "CAREGIVER",
    "MEDICATION",
    "CARE_PLAN",
)
VIOLATION_STATUSES = ("OPEN", "RESOLVED", "WAIVED", "ESCALATED")

# Maximum days a violation may stay open, ordered from most to least severe.
RESOLUTION_SLA_DAYS = {"CRITICAL": 1, "HIGH": 3, "MEDIUM": 7, "LOW": 7}
SEVERITIES = tuple(RESOLUTION_SLA_DAYS)

RULE_EXPIRY_WARNING_DAYS = 30

# The dashboards use raw violations: values are not trimmed, and CRITICAL does not count as high severity.
RAW_IS_OPEN = "lower(status) = 'open'"
RAW_IS_HIGH_SEVERITY = "lower(severity) = 'high'"


def cleanse_rules(staged_df: DataFrame, as_of: datetime) -> DataFrame:
    """Cleanse the latest version of each rule and derive its enforcement rank and lifecycle status."""
    rules_df = cleanse_latest_records(
        staged_df,
        ["rule_id"],
        "rule_sk",
        codes="rule_category rule_subcategory applies_to_domain enforcement_level",
        text="rule_name rule_description rule_logic regulatory_reference created_by last_updated_by",
    )
    age_days = days_between("effective_date", today(as_of))
    days_to_expiry = days_between(today(as_of), "expiry_date")
    status_conditions = {
        "INACTIVE": "NOT is_active",
        "PENDING": f"{age_days} < 0",
        "EXPIRED": f"{days_to_expiry} < 0",
        "EXPIRING_SOON": f"{days_to_expiry} < {RULE_EXPIRY_WARNING_DAYS}",
    }
    return derive_columns(
        rules_df,
        rule_category=vocabulary("rule_category", CATEGORIES),
        rule_subcategory=vocabulary("rule_subcategory", SUBCATEGORIES),
        applies_to_domain=vocabulary(
            "applies_to_domain", DOMAINS, missing="CROSS_DOMAIN"
        ),
        enforcement_level=vocabulary("enforcement_level", ENFORCEMENT_LEVELS),
        enforcement_rank=rank_of("enforcement_level", ENFORCEMENT_LEVELS),
        **value_flags("enforcement_level", ENFORCEMENT_LEVELS),
        is_regulatory_flag=one_of("rule_category", REGULATORY_CATEGORIES),
        rule_status=first_match(status_conditions, "ACTIVE"),
        is_currently_enforceable_flag=f"is_active AND {age_days} >= 0 AND NOT {holds(status_conditions['EXPIRED'])}",
        is_expiring_soon_flag=falls_within(
            "expiry_date", today(as_of), RULE_EXPIRY_WARNING_DAYS
        ),
        rule_age_days=age_days,
    ).drop("is_active")


def rule_dimension(rules_df: DataFrame) -> DataFrame:
    """Build the rule dimension from the currently enforceable rules."""
    return project(
        rules_df.filter("is_currently_enforceable_flag"),
        """rule_sk rule_id rule_name rule_category rule_subcategory rule_description applies_to_domain
        enforcement_level effective_date expiry_date enforcement_rank is_hard_block_flag is_soft_warning_flag
        is_audit_only_flag is_regulatory_flag rule_status is_currently_enforceable_flag is_expiring_soon_flag
        rule_age_days""",
    )


def cleanse_violations(staged_df: DataFrame) -> DataFrame:
    """Cleanse the latest version of each violation and derive its severity attributes and resolution time."""
    violations_df = cleanse_latest_records(
        staged_df,
        ["violation_id"],
        "violation_sk",
        codes="rule_id entity_id center_id entity_type severity status",
        text="violation_description resolved_by",
    )
    return derive_columns(
        violations_df,
        entity_type=vocabulary("entity_type", ENTITY_TYPES),
        severity=vocabulary("severity", SEVERITIES),
        status=vocabulary("status", VIOLATION_STATUSES),
        severity_rank=rank_of("severity", SEVERITIES),
        **value_flags("status", VIOLATION_STATUSES),
        is_critical_flag="severity = 'CRITICAL'",
        is_high_severity_flag="severity = 'HIGH'",
        is_open_critical_flag=f"status = 'OPEN' AND {one_of('severity', ('CRITICAL', 'HIGH'))}",
        resolution_hours=hours_between("violation_date", "resolved_at"),
        resolution_days=days_between("violation_date", "resolved_at"),
    )


def age_violations(violations_df: DataFrame, as_of: datetime) -> DataFrame:
    """Add each violation's days open and SLA breach flag. The SLA check treats a null status as open."""
    age_days = days_between("violation_date", today(as_of))
    sla_days = lookup("severity", RESOLUTION_SLA_DAYS, None)
    return derive_columns(
        violations_df,
        open_age_days=f"if(is_open_flag, {age_days}, NULL)",
        is_sla_breached_flag=holds(
            f"is_open_flag IS NOT FALSE AND {age_days} > {sla_days}"
        ),
    )


def violation_fact(staged_df: DataFrame, enforceable_rules_df: DataFrame) -> DataFrame:
    """Build the violation fact from all staged rows. Rule attributes are null unless the rule is enforceable today."""
    violations_df = project(
        staged_df,
        "violation_id rule_id entity_id center_id violation_date resolved_at",
        is_open_flag=indicator(RAW_IS_OPEN),
        is_high_flag=indicator(RAW_IS_HIGH_SEVERITY),
    )
    rules_df = project(
        enforceable_rules_df, "rule_id rule_sk rule_category enforcement_level"
    )
    return salted_join(violations_df, rules_df, "rule_id", "left")


def compliance_dashboard(fact_df: DataFrame) -> DataFrame:
    """Compute violation counts and rates per entity and rule category."""
    return summarize(
        fact_df,
        "entity_id rule_category",
        total_violations="count(*)",
        open_violations="sum(is_open_flag)",
        high_severity_violations="sum(is_high_flag)",
        open_violation_rate=rounded_ratio("sum(is_open_flag)", "count(*)", 4),
        high_severity_rate=rounded_ratio("sum(is_high_flag)", "count(*)", 4),
    )


def violation_metrics(violations_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Count violations per entity and rule category from the raw violation and rule feeds.

    A violation counts once per matching rule row. Rule rows are pre-aggregated and their count is used as a weight.
    """
    rule_counts_df = summarize(rules_df, "rule_id rule_category", copies="count(*)")
    weighted_df = salted_join(
        project(violations_df, "rule_id entity_id status severity"),
        rule_counts_df,
        "rule_id",
        "left",
    )
    return summarize(
        derive_columns(weighted_df, copies="coalesce(copies, 1)"),
        "entity_id rule_category",
        total_violations="sum(copies)",
        open_violations=f"sum(if({RAW_IS_OPEN}, copies, 0))",
        high_severity_violations=f"sum(if({RAW_IS_HIGH_SEVERITY}, copies, 0))",
    )
