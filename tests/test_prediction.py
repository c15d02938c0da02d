"""Test holdout accuracy of the models against simple baselines, and check for data leakage past the cutoff."""

from datetime import date, timedelta

import pandas as pd
import pytest

from careops import Warehouse
from careops.jobs import prepend_shared_sql
from careops.jobs.predictions import (
    acute_visit_model,
    center_workload_forecast,
    no_show_model,
)
from careops.operators.shaping import derive_columns
from careops.prediction.acute_visits import score_acute_risk
from careops.prediction.logistic import fit_logistic_regression, sigmoid
from careops.prediction.no_shows import score_no_shows
from careops.prediction.task_volume import forecast_tasks
from tests.support import at, rows, run_sql

CUTOFF = at("2023-11-01")
FIRST_WEEK = date(2024, 1, 1)

# Minimum ROC AUC gain over the baseline. On small datasets, a model may score slightly below the baseline.
MARGINS = {"sf0.01": -0.03, "sf0.1": 0.0}


def roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = (labels == 1).sum()
    negatives = (labels == 0).sum()
    return (scores.rank()[labels == 1].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


@pytest.mark.parametrize("scale", MARGINS)
def test_no_show_model_beats_location_rate_baseline(spark, data_dir, scale):
    query = """SELECT raw_id, missed, coalesce(
            avg(missed) FILTER (early) OVER (PARTITION BY location_type),
            avg(missed) FILTER (early) OVER ()) AS baseline
        FROM (
            SELECT *, if(appointment_status = 'NO_SHOW', 1, 0) AS missed, scheduled_date < '2023-11-01' AS early
            FROM current_appointments WHERE appointment_status IN ('COMPLETED', 'NO_SHOW')
        )
        QUALIFY NOT early"""
    truth = run_sql(prepend_shared_sql(query), data_dir / scale).to_pandas()
    scored = (
        no_show_model(spark, str(data_dir / scale))
        .toPandas()
        .merge(truth, on="raw_id", how="outer")
    )

    assert len(scored) == len(truth) and (scored.is_no_show == scored.missed).all()
    assert scored.no_show_probability.between(0, 1).all()
    assert abs(scored.no_show_probability.mean() - scored.missed.mean()) < 0.06
    auc_gain = roc_auc(scored.no_show_probability, scored.missed) - roc_auc(
        scored.baseline, scored.missed
    )
    assert auc_gain > MARGINS[scale]


@pytest.mark.parametrize("scale", MARGINS)
def test_acute_visit_model_beats_prior_acute_visit_count_baseline(
    spark, data_dir, scale
):
    query = """SELECT participant_id, count(*) FILTER (acute AND visit_date < '2023-11-01') AS before,
            max(if(acute AND visit_date::DATE BETWEEN '2023-11-01' AND '2024-01-31', 1, 0)) AS after,
            if(before > 2, 'HIGH_RISK', if(count(*) FILTER (visit_date < '2023-11-01' AND due < '2023-11-01') >= 2,
                'MEDIUM_RISK', 'LOW_RISK')) AS by_rule
        FROM (SELECT *, location_type IN ('ER', 'HOSPITAL') AS acute FROM current_visits)
        GROUP BY participant_id HAVING min(visit_date) < '2023-11-01'"""
    truth = run_sql(prepend_shared_sql(query), data_dir / scale).to_pandas()
    scored = (
        acute_visit_model(spark, str(data_dir / scale))
        .toPandas()
        .merge(truth, on="participant_id", how="outer")
    )

    assert len(scored) == len(truth)
    assert (scored.prior_acute_visits == scored.before).all() and (
        scored.had_acute_visit == scored.after
    ).all()
    assert (scored.risk_level == scored.by_rule).all()
    assert scored.acute_probability.between(0, 1).all()
    assert abs(scored.acute_probability.mean() - scored.after.mean()) < 0.1
    assert (
        roc_auc(scored.acute_probability, scored.after)
        - roc_auc(scored.before, scored.after)
        > MARGINS[scale]
    )


@pytest.mark.parametrize("scale", MARGINS)
def test_forecast_error_is_within_tolerance_of_four_week_mean_baseline(
    spark, data_dir, scale
):
    query = """WITH weeks AS (
            SELECT center_id, date_trunc('week', done_at)::DATE AS week
            FROM parsed_tasks
            JOIN (SELECT DISTINCT ON (activity_id) * FROM plan_activities ORDER BY _loaded_at DESC, record_no DESC)
                USING (activity_id)
            JOIN (SELECT DISTINCT ON (participant_id) * FROM current_participants
                ORDER BY _loaded_at DESC, _source_file DESC, raw_id DESC) USING (participant_id)
            WHERE center_id IS NOT NULL
        )
        SELECT center_id, week_start_date, count(*) FILTER (week = week_start_date) AS tasks,
            count(*) FILTER (week BETWEEN '2023-12-04' AND '2023-12-25') / 4 AS baseline
        FROM (SELECT *, DATE '2024-01-01' + unnest([0, 7, 14, 21]) AS week_start_date FROM weeks)
        GROUP BY ALL HAVING min(week) < '2024-01-01'"""
    truth = run_sql(prepend_shared_sql(query), data_dir / scale).to_pandas()
    forecast = center_workload_forecast(spark, str(data_dir / scale)).toPandas()
    joined = forecast.merge(truth, on=["center_id", "week_start_date"], how="outer")

    assert len(joined) == len(truth) and (joined.actual_tasks == joined.tasks).all()
    assert (joined.forecast_tasks >= 0).all()
    assert (joined.forecast_tasks - joined.tasks).abs().sum() <= 1.2 * (
        joined.baseline - joined.tasks
    ).abs().sum()


def test_no_show_scores_ignore_outcomes_after_cutoff(spark, data_dir):
    appointments_df = Warehouse(spark, str(data_dir / "sf0.01")).read(
        "silver_appointment"
    )
    is_holdout = "scheduled_date >= '2023-11-01'"
    flipped_df = derive_columns(
        appointments_df,
        is_no_show_flag=f"if({is_holdout}, is_completed_flag, is_no_show_flag)",
        is_completed_flag=f"if({is_holdout}, is_no_show_flag, is_completed_flag)",
    )
    scores = [
        rows(score_no_shows(df, CUTOFF), "raw_id no_show_probability")
        for df in (appointments_df, flipped_df)
    ]
    assert scores[0] == scores[1]


def test_acute_scores_ignore_visits_after_cutoff(spark, data_dir):
    visits_df = Warehouse(spark, str(data_dir / "sf0.01")).read("silver_visit")
    prior_df = visits_df.where("visit_date < '2023-11-01'").repartition(5)
    scores = [
        rows(score_acute_risk(df, CUTOFF), "participant_id acute_probability")
        for df in (visits_df, prior_df)
    ]
    assert scores[0] == scores[1]


def test_no_show_probability_is_one_half_without_training_data(landing):
    landing.deliver(
        "appointment",
        {
            "appointment_id": "A",
            "participant_id": "P",
            "scheduled_date": at("2024-01-05"),
        },
        appointment_status="NO_SHOW",
    )
    assert rows(landing.run(no_show_model)) == [("A", "P", 1, 0.5)]


@pytest.mark.parametrize(
    ("examples", "low", "high"),
    [
        pytest.param(
            [(1.0, 0), (1.0, 1), (1.0, 1), (1.0, 1)], 0.74, 0.76, id="constant feature"
        ),
        pytest.param([(0.0, 0), (1.0, 1)], 0.5, 0.6, id="two separable examples"),
        pytest.param(
            [(0.0, 0)] * 5000 + [(1.0, 1)] * 500, 0.9, 1.0, id="many separable examples"
        ),
    ],
)
def test_logistic_regression_handles_degenerate_training_sets(
    spark, examples, low, high
):
    train_df = spark.createDataFrame(examples, "x double, outcome int")
    log_odds = fit_logistic_regression(
        train_df, "outcome", ["x", "x", "0"], penalty=4.0
    )
    assert (
        low < train_df.where("x = 1").selectExpr(sigmoid(log_odds)).first()[0] <= high
    )


def test_constant_history_gives_constant_forecast_regardless_of_future_actuals(spark):
    history = [
        ("STEADY", FIRST_WEEK - timedelta(weeks=lag), 10) for lag in range(1, 30)
    ]
    weekly_df = spark.createDataFrame(
        [*history, ("STEADY", FIRST_WEEK, 999), ("NEW", FIRST_WEEK, 5)],
        "center_id string, week_start_date date, tasks long",
    )
    forecast = rows(forecast_tasks(weekly_df, FIRST_WEEK))
    assert [row[0] for row in forecast] == ["STEADY"] * 4
    assert [row[2:] for row in forecast] == [
        (actual, pytest.approx(10)) for actual in (999, 0, 0, 0)
    ]
