"""Jobs that build the caregiver and workload tables and reports."""

from pyspark.sql import DataFrame, SparkSession

from careops.functions import literal
from careops.operators.shaping import project
from careops.plans.backfill import (
    pending_monthly_runs,
    monthly_runs,
    take_quarterly_snapshots,
)
from careops.plans.change_feed import (
    CREDIT_TABLES,
    FEED_TABLE,
    publish_workload_changes,
    get_last_published_run,
)
from careops.plans.warehouse import Warehouse
from careops.settings import DEFAULT_SETTINGS, Settings


def silver_caregiver(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the cleansed caregivers and return their license status, tenure and undefined-capacity flag."""
    caregivers_df = Warehouse.from_raw(spark, raw_dir, settings).publish(
        "silver_caregiver"
    )
    return project(
        caregivers_df,
        """raw_id caregiver_id center_id supervisor_id full_name caregiver_type employment_status license_status
        is_license_expiring_soon_flag tenure_days is_capacity_undefined_flag""",
    )


def silver_caregiver_assignment(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the cleansed assignments and return them with their active, expired and long-term flags."""
    assignments_df = Warehouse.from_raw(spark, raw_dir, settings).publish(
        "silver_caregiver_assignment"
    )
    return project(
        assignments_df,
        """raw_id assignment_id caregiver_id participant_id assignment_type is_primary_flag is_active_flag
        is_expired_flag assignment_duration_days is_long_term_assignment_flag""",
    )


def caregiver_history_snapshots(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Take the past year's quarterly caregiver snapshots and publish the SCD Type 2 dimension.

    An expired license counts as a change.
    """
    warehouse = Warehouse.from_raw(spark, raw_dir, settings)
    take_quarterly_snapshots(warehouse, "history_caregiver")
    versions_df = warehouse.publish("dim_caregiver")
    return project(
        versions_df,
        """caregiver_id valid_from valid_to is_current caregiver_sk caregiver_hk employment_status center_id
        supervisor_id license_expiry_date is_license_expired_flag max_participant_load hire_date""",
    )


def supervisor_chains(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each caregiver's supervisor hierarchy and span of control, with cycles flagged."""
    return Warehouse.from_raw(spark, raw_dir, settings).read("supervisor_chains")


def fact_caregiver_activity(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the caregiver activity fact table, with one row per task and assignment of the task's participant."""
    activity_df = Warehouse.from_raw(spark, raw_dir, settings).publish(
        "fact_caregiver_activity"
    )
    return project(
        activity_df,
        """caregiver_activity_sk caregiver_id task_instance_id center_id performed_at task_name task_category
        task_minutes is_active_flag is_long_task_flag""",
    )


def caregiver_activity_merge(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Merge the last three monthly deliveries into the activity fact table. Former caregivers' rows are retained.

    Each run processes only new tasks and existing tasks whose template, activity, center or care team has changed.
    """
    warehouse = Warehouse.from_raw(spark, raw_dir, settings)
    fact_table = "fact_caregiver_activity"
    for run in pending_monthly_runs(warehouse, fact_table):
        run.refresh(
            "int_task",
            "int_task_template",
            "int_care_plan_activity",
            "int_care_team",
            fact_table,
        )
    columns = "caregiver_id task_instance_id center_id performed_at task_name task_minutes is_active_flag"
    return project(warehouse.read(fact_table), columns)


def workload_change_feed(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Update the weekly workload for each of the last three monthly runs and return the change feed.

    Runs that are already published are skipped. If all are, one additional run processes any data delivered since.
    """
    warehouse = Warehouse.from_raw(spark, raw_dir, settings)
    for run in list(monthly_runs(warehouse))[get_last_published_run(warehouse) :] or [
        warehouse
    ]:
        publish_workload_changes(run)
    changes_df = warehouse.read(FEED_TABLE)
    return project(
        changes_df,
        "run_no caregiver_id center_id week_start_date change_type tasks_before tasks_after",
    )


def caregiver_daily_workload(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the task count and minutes attributed to each caregiver per center and day."""
    daily_df = Warehouse.from_raw(spark, raw_dir, settings).read("mart_caregiver_daily")
    return project(
        daily_df, "caregiver_id center_id activity_date daily_tasks daily_task_minutes"
    )


def caregiver_weekly_workload(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the task count and minutes attributed to each caregiver per center and week."""
    weekly_df = Warehouse.from_raw(spark, raw_dir, settings).read(
        "mart_caregiver_weekly"
    )
    return project(
        weekly_df,
        "caregiver_id center_id week_start_date weekly_tasks weekly_task_minutes",
    )


def caregiver_task_performance(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish task counts, durations and the long-task rate, clustered by center and caregiver."""
    rates_df = Warehouse.from_raw(spark, raw_dir, settings).publish(
        "mart_caregiver_task_rates"
    )
    return project(
        rates_df,
        """caregiver_id center_id total_tasks total_task_minutes avg_task_minutes long_tasks_count avg_minutes_per_task
        long_task_rate""",
    )


def caregiver_visit_efficiency(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each caregiver's visit count and time per visit."""
    visit_times_df = Warehouse.from_raw(spark, raw_dir, settings).read(
        "int_caregiver_visit_time"
    )
    return project(
        visit_times_df,
        "caregiver_id total_visits total_visit_minutes avg_visit_minutes avg_time_per_visit",
    )


def caregiver_visits_and_tasks(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the visit count and attributed task metrics for each caregiver with visits."""
    efficiency_df = Warehouse.from_raw(spark, raw_dir, settings).read(
        "mart_caregiver_efficiency"
    )
    return project(
        efficiency_df,
        "caregiver_id total_visits total_tasks avg_task_duration tasks_per_visit",
    )


def center_operations_merge(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Upsert each center's workload into the mart. Centers with no remaining activity retain their last metrics.

    A new mart first gets an initial load of the data as delivered eight months ago. ``last_run`` is 1 for rows still
    from the initial load and 2 for rows written by a later run.
    """
    warehouse = Warehouse.from_raw(spark, raw_dir, settings)
    mart_table = "mart_center_operations"
    initial_cutoff = settings.month_start(8)
    initial_run = warehouse.at(initial_cutoff).with_deliveries_before(
        f"{initial_cutoff:%Y-%m}"
    )
    for run in (
        [warehouse]
        if warehouse.table(mart_table).exists()
        else [initial_run, warehouse]
    ):
        run.refresh(*CREDIT_TABLES, "int_caregiver_totals")
        run.update(mart_table, incremental=True, tracked=False)
    return project(
        warehouse.read(mart_table),
        "center_id total_caregivers total_tasks total_task_minutes",
        last_run=f"if(processed_at > {literal(initial_cutoff)}, 2, 1)",
    )


def caregiver_caseload(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each caregiver's current, peak and maximum allowed participant counts, for capacity planning."""
    return Warehouse.from_raw(spark, raw_dir, settings).read("caregiver_caseload")
