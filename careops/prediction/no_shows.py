"""Predict appointment no-shows."""

from datetime import datetime

from pyspark.sql import DataFrame

from careops.domains.appointments import LOCATIONS, TYPE_KEYWORDS
from careops.functions import indicator, literal
from careops.operators.shaping import derive_columns, project
from careops.prediction.logistic import (
    add_group_effect,
    fit_logistic_regression,
    sigmoid,
)
from careops.sources.scratch import materialize

# Use only features known at booking time, to avoid leakage.
FEATURES = (
    *(f"location_type = '{location}'" for location in LOCATIONS),
    *(f"appointment_type = '{appointment_type}'" for appointment_type in TYPE_KEYWORDS),
    *(f"weekday(scheduled_date) {days}" for days in ("= 0", "= 4", ">= 5")),
    *(
        f"hour(scheduled_date) {hours}"
        for hours in ("< 9", "BETWEEN 12 AND 14", ">= 15")
    ),
    "is_recurring_flag",
)
L2_PENALTY = 4.0

# Number of appointments at which a participant's or center's observed rate has the same weight as the predicted rate.
PRIOR_APPOINTMENTS = {"participant_id": 8, "center_id": 200}


def score_no_shows(appointments: DataFrame, cutoff: datetime) -> DataFrame:
    """Train on completed and no-show appointments before the cutoff, and score those on or after it.

    A logistic regression on location, type and schedule gives a base score, which is then adjusted for the
    participant's and the center's no-show history.
    """
    labeled_df = materialize(
        project(
            appointments.filter("is_completed_flag OR is_no_show_flag"),
            "raw_id participant_id center_id location_type appointment_type scheduled_date is_recurring_flag",
            is_no_show=indicator("is_no_show_flag"),
        )
    )
    train_filter = f"scheduled_date < {literal(cutoff)}"
    features = [indicator(condition) for condition in FEATURES]
    scored_df = derive_columns(
        labeled_df,
        log_odds=fit_logistic_regression(
            labeled_df.filter(train_filter), "is_no_show", features, L2_PENALTY
        ),
    )
    for group_col, prior_weight in PRIOR_APPOINTMENTS.items():
        scored_df = add_group_effect(
            scored_df, group_col, "is_no_show", train_filter, prior_weight
        )
    return project(
        scored_df.filter(f"NOT {train_filter}"),
        "raw_id participant_id is_no_show",
        no_show_probability=sigmoid("log_odds"),
    )
