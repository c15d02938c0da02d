"""Eligibility rules for automatic medication dispensers.

A candidate has moderate cognitive impairment, takes a high-risk drug on a schedule, and has no family member who can
administer it.
"""

from pyspark.sql import DataFrame

from careops.functions import first_match, indicator, rounded_ratio
from careops.operators.shaping import derive_columns, project, summarize

# Keywords for drug classes where a missed or doubled dose is dangerous, and for scheduled dosing frequencies.
HIGH_RISK_DRUG_CLASSES = ("anticoagulant", "insulin", "opioid")
SCHEDULE_KEYWORDS = ("daily", "twice", "every")

# Exclusion reasons, in evaluation order.
EXCLUSION_RULES = {
    "missing_cognitive": "cognitive_score IS NULL",
    "invalid_range": "cognitive_score < 40",
    "too_high_function": "cognitive_score > 65",
    "no_med_risk": "has_high_risk_timed_med = 0",
    "has_family_support": "can_administer_meds = 1",
}
PRIORITY_RULES = {
    "high_priority": "cognitive_score <= 55",
    "medium_priority": "cognitive_score BETWEEN 56 AND 70",
}


def _contains_any(column: str, keywords: tuple[str, ...]) -> str:
    return (
        "("
        + " OR ".join(f"contains(lower({column}), '{keyword}')" for keyword in keywords)
        + ")"
    )


def medication_risk(staged: DataFrame) -> DataFrame:
    """Return a 0/1 flag per participant for whether any prescription ever loaded is a scheduled high-risk drug."""
    is_high_risk = f"{_contains_any('drug_class', HIGH_RISK_DRUG_CLASSES)} AND {_contains_any('frequency', SCHEDULE_KEYWORDS)}"
    return summarize(
        staged,
        "participant_id",
        has_high_risk_timed_med=f"max({indicator(is_high_risk)})",
    )


def candidates(
    participants: DataFrame, scores: DataFrame, risks: DataFrame, support: DataFrame
) -> DataFrame:
    """Return every participant with their eligibility flag, priority band and decision reason.

    ``scores``, ``risks`` and ``support`` must each have at most one row per participant.
    """
    enriched = project(participants, "raw_id participant_id")
    for lookup in (scores, risks, support):
        enriched = enriched.join(lookup, "participant_id", "left")
    enriched = project(
        enriched,
        "raw_id participant_id cognitive_score functional_score",
        has_high_risk_timed_med="coalesce(has_high_risk_timed_med, 0)",
        can_administer_meds="coalesce(can_administer_meds, 0)",
    )
    decision = first_match(EXCLUSION_RULES, "eligible")
    return derive_columns(
        enriched,
        eligible_flag=indicator(f"{decision} = 'eligible'"),
        priority_band=first_match(PRIORITY_RULES, "low_priority"),
        decision_reason=decision,
    )


def candidate_summary(decisions: DataFrame) -> DataFrame:
    """Return a single row with the participant count, candidate count and candidate percentage."""
    return summarize(
        decisions,
        total_participants="count(*)",
        total_candidates="count_if(eligible_flag = 1)",
        candidate_percentage=rounded_ratio(
            "100 * count_if(eligible_flag = 1)", "count(*)", 2
        ),
    )
