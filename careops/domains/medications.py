"""Medication lifecycle, refill, safety and cost metrics by prescription, participant and center."""

from datetime import datetime

from pyspark.sql import DataFrame

from careops.domains.cleansing import cleanse_latest_records, get_latest_versions
from careops.functions import (
    days_between,
    first_match,
    has_text,
    holds,
    one_of,
    ratio,
    today,
    value_flags,
    vocabulary,
)
from careops.operators.latest import latest_per_key
from careops.operators.periods import day_window, compute_period_deltas
from careops.operators.shaping import (
    derive_columns,
    project,
    summarize,
    build_normalization_rules,
)

# Controlled vocabularies for the medication feed.
STATUSES = ("ACTIVE", "DISCONTINUED", "COMPLETED", "ON_HOLD", "CANCELLED", "EXPIRED")
AUTHORIZATION_STATUSES = ("APPROVED", "PENDING", "DENIED", "NOT_REQUIRED")
COVERAGE_TYPES = (
    "MEDICARE",
    "MEDICAID",
    "PROGRAM_PLAN",
    "PATIENT_PAY",
    "GRANT",
    "UNINSURED",
)

COST_TIERS = {
    "UNKNOWN": "total_cost IS NULL",
    "ZERO_COST": "total_cost = 0",
    "LOW": "total_cost < 50",
    "MEDIUM": "total_cost <= 500",
}
REFILL_WARNING_DAYS = 7

# Maximum number of prescriptions that fit in the small dispenser.
DISPENSER_SLOTS = 5

# Divide the exact decimal sum by the count; Spark's avg() would round the result to six decimal places.
MEAN_COST = ratio("sum(total_cost)", "count(total_cost)")
COST_AGGREGATES = {
    "total_medications": "count(*)",
    "total_cost": "sum(total_cost)",
    "priced_medications": "count(total_cost)",
}

COST_METRIC_COLUMNS = "total_cost avg_cost high_cost_meds high_cost_rate"
SAFETY_METRIC_COLUMNS = """controlled_med_count high_risk_controlled_count interaction_alerts_count adverse_reactions_count
    controlled_med_rate high_risk_med_rate"""


def cleanse_medications(staged_df: DataFrame) -> DataFrame:
    """Cleanse the latest prescriptions and derive status, authorization, safety, formulary and cost attributes."""
    prescriptions_df = cleanse_latest_records(
        staged_df,
        ["medication_id"],
        "medication_sk",
        codes="""participant_id provider_id visit_id pharmacy_id center_id ndc_code dosage_unit frequency
            route_of_administration medication_status pharmacy_npi dea_schedule prior_authorization_status
            formulary_tier coverage_type""",
        text="""dosage pharmacy_phone pharmacy_address adverse_reactions contraindications interaction_alerts
            administration_instructions special_handling_notes""",
        names="medication_name generic_name brand_name drug_class pharmacy_name",
    )
    auth_status = vocabulary("prior_authorization_status", AUTHORIZATION_STATUSES)
    waived_auth_status = vocabulary(
        "prior_authorization_status",
        AUTHORIZATION_STATUSES,
        missing="NOT_REQUIRED",
        unlisted="NOT_REQUIRED",
    )
    return derive_columns(
        prescriptions_df,
        medication_status=vocabulary("medication_status", STATUSES),
        **value_flags("medication_status", ("ACTIVE", "DISCONTINUED", "ON_HOLD")),
        is_refills_exhausted_flag="refills_remaining = 0",
        is_controlled_substance_flag=holds("is_controlled_substance"),
        is_high_risk_controlled_flag="is_controlled_substance AND dea_schedule = 'II'",
        is_prior_auth_required_flag=holds("prior_authorization_required"),
        prior_authorization_status=f"if(NOT prior_authorization_required, {waived_auth_status}, {auth_status})",
        is_prior_auth_at_risk_flag=(
            f"prior_authorization_required AND {one_of('prior_authorization_status', ('PENDING', 'DENIED'))}"
        ),
        has_adverse_reactions_flag=has_text("adverse_reactions"),
        has_contraindications_flag=has_text("contraindications"),
        has_interaction_alerts_flag=has_text("interaction_alerts"),
        is_formulary_flag=holds("is_formulary"),
        is_off_formulary_flag="is_formulary IS NOT TRUE",
        cost_tier=first_match(COST_TIERS, "HIGH"),
        coverage_type=vocabulary("coverage_type", COVERAGE_TYPES),
    ).drop("is_controlled_substance", "prior_authorization_required", "is_formulary")


def age_medications(medications_df: DataFrame, as_of: datetime) -> DataFrame:
    """Add days until expiry and the active, stale and refill-due flags. Stale means still ACTIVE after the end date."""
    has_ended = holds(f"end_date < {today(as_of)}")
    days_since_refill = days_between("last_refill_date", today(as_of))
    return derive_columns(
        medications_df,
        is_currently_active_flag=f"medication_status = 'ACTIVE' AND start_date IS NOT NULL AND NOT {has_ended}",
        is_stale_active_flag=f"medication_status = 'ACTIVE' AND {has_ended}",
        days_until_expiry=f"if({has_ended}, NULL, {days_between(today(as_of), 'end_date')})",
        is_refill_due_soon_flag=holds(
            f"{days_since_refill} + {REFILL_WARNING_DAYS} >= days_supply"
        ),
    )


def medication_fact(staged_df: DataFrame) -> DataFrame:
    """Build the medication fact from the latest prescriptions, uppercasing drug names and classes for grouping."""
    return project(
        get_latest_versions(staged_df, ["medication_id"]),
        """dosage dosage_unit frequency route_of_administration prescribed_date start_date end_date refills_authorized
        refills_remaining last_refill_date days_supply dispensed_quantity cost_per_unit total_cost source_system""",
        **build_normalization_rules(
            codes="""medication_id participant_id provider_id visit_id center_id medication_name generic_name drug_class
                medication_status"""
        ),
        prescribed_day="prescribed_date",
        is_controlled_substance=holds("is_controlled_substance"),
        is_pa_required=holds("prior_authorization_required"),
        is_formulary=holds("is_formulary"),
        is_refill_required_flag="refills_remaining = 0",
        loaded_timestamp="_loaded_at",
    )


def medication_lifecycle(medications_df: DataFrame) -> DataFrame:
    """Select the reporting columns, excluding free text. Lifecycle status is added by :func:`age_lifecycle`."""
    return project(
        medications_df,
        """medication_sk raw_id medication_id participant_id provider_id center_id medication_name generic_name
        brand_name ndc_code drug_class dosage dosage_unit frequency route_of_administration prescribed_date start_date
        end_date medication_status refills_remaining last_refill_date days_supply total_cost coverage_type source_system
        loaded_timestamp is_active_flag is_refills_exhausted_flag is_controlled_substance_flag
        is_high_risk_controlled_flag is_prior_auth_required_flag is_prior_auth_at_risk_flag has_contraindications_flag
        has_interaction_alerts_flag is_formulary_flag is_off_formulary_flag cost_tier""",
    )


def age_lifecycle(prescriptions_df: DataFrame, as_of: datetime) -> DataFrame:
    """Add the date-dependent flags, then derive each prescription's lifecycle status and refill attention flag."""
    return derive_columns(
        age_medications(prescriptions_df, as_of),
        medication_lifecycle_status=first_match(
            {"ACTIVE": "is_currently_active_flag", "STALE": "is_stale_active_flag"},
            "INACTIVE",
        ),
        needs_refill_attention_flag=holds(
            "is_refills_exhausted_flag OR is_refill_due_soon_flag"
        ),
    )


def adherence(lifecycle_df: DataFrame) -> DataFrame:
    """Compute dispenser size, risk level and cost from each participant's currently active prescriptions."""
    return summarize(
        lifecycle_df.filter("is_currently_active_flag"),
        "participant_id",
        total_active_medications="count(*)",
        recommended_dispenser_size=first_match(
            {"SMALL": "count(*) <= 5", "MEDIUM": "count(*) <= 10"}, "LARGE"
        ),
        medication_risk_level=first_match(
            {
                "HIGH": "bool_or(is_high_risk_controlled_flag) OR count_if(has_interaction_alerts_flag) > 2"
            },
            "NORMAL",
        ),
        medications_needing_refill_count="count_if(needs_refill_attention_flag)",
        prior_auth_risk_count="count_if(is_prior_auth_at_risk_flag)",
        total_medication_cost="sum(total_cost)",
        avg_medication_cost=MEAN_COST,
    )


def regimen_complexity(fact_df: DataFrame) -> DataFrame:
    """Score each participant's regimen: one point per prescription, drug class, controlled drug and exhausted refill."""
    counts_df = summarize(
        fact_df,
        "participant_id",
        total_medications="count(*)",
        unique_drug_classes="count(DISTINCT drug_class)",
        controlled_medications="count_if(is_controlled_substance)",
        refill_pressure="count_if(is_refill_required_flag)",
        avg_days_supply="avg(days_supply)",
    )
    score_columns = (
        "total_medications",
        "unique_drug_classes",
        "controlled_medications",
        "refill_pressure",
    )
    return derive_columns(
        counts_df, medication_complexity_score=" + ".join(score_columns)
    )


def demand(fact_df: DataFrame) -> DataFrame:
    """Aggregate prescription counts and refill demand per center and drug class."""
    return summarize(
        fact_df,
        "center_id drug_class",
        total_prescriptions="count(*)",
        avg_days_supply="avg(days_supply)",
        controlled_count="count_if(is_controlled_substance)",
        refill_needed_count="count_if(is_refill_required_flag)",
    )


def cost_and_safety(medications_df: DataFrame) -> DataFrame:
    """Aggregate medication cost and safety counts per participant, regardless of prescription status."""
    return summarize(
        medications_df,
        "participant_id",
        **COST_AGGREGATES,
        high_cost_meds="count_if(cost_tier = 'HIGH')",
        controlled_med_count="count_if(is_controlled_substance_flag)",
        high_risk_controlled_count="count_if(is_high_risk_controlled_flag)",
        interaction_alerts_count="count_if(has_interaction_alerts_flag)",
        adverse_reactions_count="count_if(has_adverse_reactions_flag)",
    )


def _add_mean_cost_and_rates(totals_df: DataFrame, **numerators: str) -> DataFrame:
    """Add the average cost and the given rates over all prescriptions. Total cost is null if none has a price."""
    rate_exprs = {
        name: ratio(numerator, "total_medications")
        for name, numerator in numerators.items()
    }
    total_cost_expr = "if(priced_medications > 0, total_cost, NULL)"
    return derive_columns(
        totals_df,
        total_cost=total_cost_expr,
        avg_cost=ratio("total_cost", "priced_medications"),
        **rate_exprs,
    )


def exposure_rates(totals_df: DataFrame) -> DataFrame:
    """Add the average cost and the rates of high-cost, controlled and high-risk prescriptions."""
    return _add_mean_cost_and_rates(
        totals_df,
        high_cost_rate="high_cost_meds",
        controlled_med_rate="controlled_med_count",
        high_risk_med_rate="high_risk_controlled_count",
    )


def cost(exposure_df: DataFrame) -> DataFrame:
    """Select the cost metrics of :func:`cost_and_safety` for finance."""
    return project(
        exposure_df, f"participant_id total_medications {COST_METRIC_COLUMNS}"
    )


def safety(exposure_df: DataFrame) -> DataFrame:
    """Select the safety metrics of :func:`cost_and_safety` for clinical staff."""
    return project(
        exposure_df, f"participant_id total_medications {SAFETY_METRIC_COLUMNS}"
    )


def prescribing_by_site(medications_df: DataFrame) -> DataFrame:
    """Aggregate cost and counts of off-formulary and high-risk controlled prescriptions per center."""
    return summarize(
        medications_df,
        "center_id",
        **COST_AGGREGATES,
        off_formulary_count="count_if(is_off_formulary_flag)",
        high_risk_count="count_if(is_high_risk_controlled_flag)",
    )


def prescribing_rates(totals_df: DataFrame) -> DataFrame:
    """Add the average cost and the off-formulary rate."""
    return _add_mean_cost_and_rates(totals_df, off_formulary_rate="off_formulary_count")


def overlap(staged_df: DataFrame, as_of: datetime) -> DataFrame:
    """Compute each participant's peak concurrent prescriptions and the days on which two or more shared a drug class.

    Cancelled prescriptions are excluded. Those with no end date count through ``as_of`` if active and are excluded
    otherwise.
    """
    latest_df = derive_columns(
        get_latest_versions(staged_df, ["medication_id"]),
        **build_normalization_rules(
            codes="participant_id medication_status drug_class"
        ),
    )
    eligible_df = latest_df.filter(
        "if(end_date IS NULL, medication_status = 'ACTIVE', NOT medication_status <=> 'CANCELLED')"
    )
    deltas_df = compute_period_deltas(
        eligible_df,
        "participant_id drug_class",
        "start_date",
        f"least(end_date, {today(as_of)})",
        at_least=2,
    )
    running_window = day_window("participant_id")
    intervals_df = project(
        summarize(
            deltas_df,
            "participant_id day",
            step="sum(step)",
            change="sum(if(drug_class != '', change, 0))",
        ),
        "participant_id day",
        running=f"sum(step) {running_window}",
        doubled_classes=f"sum(change) {running_window}",
        days=f"datediff(lead(day) {running_window}, day)",
    )
    return summarize(
        intervals_df.filter("running > 0"),
        "participant_id",
        covered_days="sum(days)",
        peak_prescriptions="max(running)",
        peak_date="min(struct(-running, day)).day",
        days_above_five=f"sum(if(running > {DISPENSER_SLOTS}, days, 0))",
        duplicate_class_days="sum(if(doubled_classes > 0, days, 0))",
    )


def fills(staged_df: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per prescription and past fill ``day``, using the latest version that records that fill.

    Each version holds only the last refill date, so the fill history is reconstructed from all versions.
    """
    fill_versions_df = project(
        staged_df.filter(f"to_date(last_refill_date) < {today(as_of)}"),
        "days_supply _loaded_at _source_file",
        raw_id="medication_id",
        **build_normalization_rules(codes="medication_id participant_id drug_class"),
        day="to_date(last_refill_date)",
    )
    latest_df = latest_per_key(
        fill_versions_df,
        ["medication_id", "day"],
        ["_loaded_at", "_source_file", "raw_id"],
    )
    valid_df = latest_df.filter("drug_class != '' AND days_supply > 0")
    return project(valid_df, "medication_id participant_id drug_class day days_supply")


def supply_gaps(fills_df: DataFrame, as_of: datetime) -> DataFrame:
    """Compute the days covered since the first fill and the longest supply gap per participant and drug class.

    Unused supply carries forward. The run-out date is therefore the maximum, over all fills so far, of the fill date
    plus the supply received from that date on. A running maximum computes this without generating a row per day.
    """
    group_keys = "participant_id drug_class"
    running_window = day_window(group_keys)
    as_of_day = f"unix_date({today(as_of)})"
    daily_fills_df = summarize(
        fills_df, f"{group_keys} day", fills="count(*)", supply="sum(days_supply)"
    )
    coverage_df = derive_columns(
        derive_columns(daily_fills_df, received=f"sum(supply) {running_window}"),
        runs_out=f"received + max(unix_date(day) - received + supply) {running_window}",
        next_fill=f"lead(unix_date(day), 1, {as_of_day}) {running_window}",
    )
    observed_days = days_between("min(day)", today(as_of))
    return summarize(
        derive_columns(coverage_df, gap="greatest(next_fill - runs_out, 0)"),
        group_keys,
        fills="sum(fills)",
        first_fill_date="min(day)",
        covered_days=f"{observed_days} - sum(gap)",
        coverage_rate=f"({observed_days} - sum(gap)) / {observed_days}",
        longest_gap_days="max(gap)",
        supply_left_days=f"greatest(max(runs_out) - {as_of_day}, 0)",
    )
