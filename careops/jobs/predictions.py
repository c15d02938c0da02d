"""Backtesting jobs that train a model on historical data and return its predictions alongside actual outcomes."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from careops.plans.warehouse import Warehouse
from careops.prediction.acute_visits import HORIZON_MONTHS, score_acute_risk
from careops.prediction.no_shows import score_no_shows
from careops.prediction.task_volume import HORIZON_WEEKS, forecast_tasks, weekly_tasks
from careops.settings import DEFAULT_SETTINGS, Settings


def no_show_model(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict no-show probability for appointments in the last three months, to help target reminders and rides."""
    appointments = Warehouse.from_raw(spark, raw_dir, settings).read(
        "silver_appointment"
    )
    return score_no_shows(appointments, cutoff=settings.month_start(3))


def acute_visit_model(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Predict each participant's probability of an emergency or hospital visit in the last three full months.

    Predictions are made as of the start of that period.
    """
    visits = Warehouse.from_raw(spark, raw_dir, settings).read("silver_visit")
    return score_acute_risk(visits, cutoff=settings.month_start(HORIZON_MONTHS))


def center_workload_forecast(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return out-of-sample forecasts and actual task counts per center for the last four full weeks."""
    warehouse = Warehouse.from_raw(spark, raw_dir, settings)
    weekly = weekly_tasks(
        *map(
            warehouse.read,
            ["stg_task_instance", "stg_care_plan_activity", "silver_participant"],
        )
    )
    today = settings.as_of.date()
    return forecast_tasks(
        weekly, first_week=today - timedelta(days=today.weekday(), weeks=HORIZON_WEEKS)
    )
