"""Cognitive and functional assessments, score trends and follow-up visit latency."""

from pyspark.sql import DataFrame

from careops.domains.cleansing import get_latest_versions
from careops.functions import days_between, first_match, holds, rank_of
from careops.operators.latest import latest_per_key
from careops.operators.running import with_preceding_aggregates
from careops.operators.shaping import (
    derive_columns,
    project,
    summarize,
    build_normalization_rules,
)
from careops.operators.timeline import asof_join

SCORE_BANDS_ASCENDING = ("LOW", "MODERATE", "HIGH")

# Yearly slopes with an absolute value below this are treated as floating-point noise.
SLOPE_TOLERANCE = 1e-6


def latest_assessments(staged: DataFrame) -> DataFrame:
    """Return the latest assessment for each participant. A null assessment date ranks as the latest."""
    latest = latest_per_key(
        staged, ["participant_id"], ["assessment_date", "_loaded_at", "record_no"]
    )
    return project(
        latest,
        "participant_id assessment_id assessment_date cognitive_score functional_score",
    )


def current_scores(latest: DataFrame) -> DataFrame:
    """Return each participant's current scores and assessment date."""
    return latest.drop("assessment_id")


def _score_band(score: str) -> str:
    return first_match(
        {
            "UNKNOWN": f"{score} IS NULL",
            "HIGH": f"{score} >= 80",
            "MODERATE": f"{score} >= 50",
        },
        "LOW",
    )


def assessment_fact(staged: DataFrame) -> DataFrame:
    """Build the assessment fact table from the latest version of each assessment, with a band for each score."""
    return project(
        get_latest_versions(staged, ["assessment_id"]),
        "assessment_date cognitive_score functional_score source_system",
        raw_id="assessment_id",
        **build_normalization_rules(codes="assessment_id participant_id clinician_id"),
        assessment_day="to_date(assessment_date)",
        cognitive_band=_score_band("cognitive_score"),
        functional_band=_score_band("functional_score"),
        loaded_timestamp="_loaded_at",
    )


def visit_latency(assessments: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute the days from each assessment to the participant's first visit on or after the assessment date."""
    joined = asof_join(
        project(assessments, "raw_id assessment_id participant_id assessment_day"),
        visits,
        "participant_id",
        time="assessment_day",
        event_time="visit_date",
        value="visit_date",
        output="first_visit_date",
        forward=True,
    )
    latency_days = days_between("assessment_day", "first_visit_date")
    return derive_columns(
        joined,
        days_to_first_visit=latency_days,
        no_follow_up_visit_flag="first_visit_date IS NULL",
        delayed_visit_flag=holds(f"{latency_days} > 7"),
    )


def score_trends(assessments: DataFrame) -> DataFrame:
    """Compute the first and latest score, largest drop, slope and band trend per participant and score type.

    The largest drop is measured from any reading to any later one, using a running maximum to avoid a self-join.
    """
    scores = assessments.selectExpr(
        "participant_id",
        "assessment_date",
        "raw_id",
        "stack(2, 'cognitive', cognitive_score, 'functional', functional_score) AS (score_type, score)",
    )
    readings = with_preceding_aggregates(
        scores.filter(
            "assessment_date IS NOT NULL AND abs(score) < double('Infinity')"
        ),
        "participant_id score_type",
        "assessment_date raw_id",
        best_before=("max", "score"),
        began=("min", "assessment_date"),
    )
    reading_struct = "struct(assessment_date, raw_id, score)"
    trends = summarize(
        readings,
        "participant_id score_type",
        readings="count(*)",
        first_score=f"min({reading_struct}).score",
        latest_score=f"max({reading_struct}).score",
        largest_drop="greatest(max(best_before - score), 0)",
        slope_per_year="365 * regr_slope(score, datediff(assessment_date, coalesce(began, assessment_date)))",
    )
    first, latest = (
        rank_of(_score_band(score), SCORE_BANDS_ASCENDING)
        for score in ("first_score", "latest_score")
    )
    return derive_columns(
        trends,
        slope_per_year=f"if(abs(slope_per_year) < {SLOPE_TOLERANCE}, 0, slope_per_year)",
        band_trend=first_match(
            {"DECLINED": f"{latest} < {first}", "IMPROVED": f"{latest} > {first}"},
            "STABLE",
        ),
    )
