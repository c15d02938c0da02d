"""Predict each participant's risk of an emergency or hospital visit in the coming months."""

from datetime import datetime

from pyspark.sql import DataFrame

from careops.domains.visits import risk_level
from careops.functions import indicator, today
from careops.operators.shaping import derive_columns, project, summarize
from careops.prediction.logistic import fit_logistic_regression, sigmoid
from careops.sources.scratch import materialize

HORIZON_MONTHS = 3

# Prediction origins for training, in months before the cutoff. Chosen so that every label is known by the cutoff.
TRAINING_ORIGINS = (3, 4, 5, 6)

# Rates and means are smoothed with a pseudo-count of two normal visits so that a single outlier does not dominate.
FEATURES = (
    "ln(1 + recent_visits)",
    "ln(1 + days_since_visit / 30)",
    "ln(1 + prior_acute_visits)",
    "3 * prior_acute_visits / (visits + 2)",
    "3 * urgent_visits / (visits + 2)",
    "oxygen_shortfall / (visits + 2)",
    "pulse_excess / (visits + 2) / 10",
)
L2_PENALTY = 10.0


def _build_visit_histories(visits: DataFrame, cutoff: datetime) -> DataFrame:
    """Aggregate prior visits per participant and origin, labeled by whether an acute visit followed in the horizon."""
    origins = ", ".join(
        f"add_months({today(cutoff)}, -{months})" for months in (0, *TRAINING_ORIGINS)
    )
    visits_by_origin = project(
        visits.filter("visit_date IS NOT NULL"),
        "*",
        origin=f"explode(array({origins}))",
    )
    is_acute = "is_high_acuity_location_flag"
    in_horizon = (
        f"age <= 0 AND to_date(visit_date) < add_months(origin, {HORIZON_MONTHS})"
    )

    def sum_clipped_deviation(column: str, deviation: str, limit: int) -> str:
        clipped = (
            f"CAST(least(greatest({deviation}, -{limit}), {limit}) AS DECIMAL(5, 2))"
        )
        return (
            f"CAST(sum(if(age > 0 AND {column} IS NOT NULL, {clipped}, 0)) AS DOUBLE)"
        )

    return summarize(
        derive_columns(visits_by_origin, age="datediff(origin, visit_date)"),
        "participant_id origin",
        visits="count_if(age > 0)",
        recent_visits="count_if(age BETWEEN 1 AND 90)",
        days_since_visit="min(if(age > 0, age, NULL))",
        prior_acute_visits=f"count_if(age > 0 AND {is_acute})",
        missed_follow_ups="count_if(age > 0 AND follow_up_due_date < origin)",
        urgent_visits="count_if(age > 0 AND visit_type = 'URGENT')",
        oxygen_shortfall=sum_clipped_deviation(
            "vitals_o2_saturation", "97 - vitals_o2_saturation", 10
        ),
        pulse_excess=sum_clipped_deviation(
            "vitals_heart_rate", "vitals_heart_rate - 75D", 40
        ),
        had_acute_visit=f"max({indicator(f'{in_horizon} AND {is_acute}')})",
    ).filter("visits > 0")


def score_acute_risk(visits: DataFrame, cutoff: datetime) -> DataFrame:
    """Predict the probability of an acute visit within the horizon for each participant seen before the cutoff.

    The result includes the actual outcome and, as a baseline, the rule-based risk level at the cutoff.
    """
    histories = materialize(_build_visit_histories(visits, cutoff))
    log_odds = fit_logistic_regression(
        histories.filter(f"origin < {today(cutoff)}"),
        "had_acute_visit",
        FEATURES,
        L2_PENALTY,
    )
    return project(
        histories.filter(f"origin = {today(cutoff)}"),
        "participant_id prior_acute_visits",
        risk_level=risk_level("prior_acute_visits", "missed_follow_ups"),
        had_acute_visit="had_acute_visit",
        acute_probability=sigmoid(log_odds),
    )
