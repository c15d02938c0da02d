"""Jobs that build the care task tables and reports."""

from pyspark.sql import DataFrame, SparkSession

from careops.operators.joins import salted_join
from careops.operators.shaping import derive_columns, project
from careops.plans.backfill import pending_monthly_runs
from careops.plans.warehouse import Warehouse
from careops.settings import DEFAULT_SETTINGS, Settings


def fact_task(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the task fact table, with parsed durations and timestamps and each task's name and category."""
    tasks_df = Warehouse.from_raw(spark, raw_dir, settings).publish("fact_task")
    return project(
        tasks_df,
        """task_id care_plan_activity_id task_template_id actual_duration_minutes performed_at performed_date
        is_completed_flag is_valid_duration_flag task_name_clean task_category_clean""",
    )


def silver_task(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the cleansed tasks, enriched with the participant's center."""
    tasks_df = Warehouse.from_raw(spark, raw_dir, settings).publish("silver_task")
    return project(
        tasks_df,
        "task_instance_id care_plan_activity_id center_id task_name task_category duration_minutes performed_at",
    )


def task_file_append(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Append the task files from the last three monthly runs to the task tables and return the cleansed tasks.

    Each file is parsed once. ``load_no`` identifies the load that ingested the task's file. A later participant
    transfer still updates the task's center.
    """
    warehouse = Warehouse.from_raw(spark, raw_dir, settings)
    for run in pending_monthly_runs(warehouse, "int_task"):
        run.update("silver_participant")
        run.refresh(
            "int_task",
            "int_task_template",
            "int_care_plan_activity",
            "silver_task",
            "fact_task",
        )
    file_loads_df = project(warehouse.read("int_task_files"), "source_file load_no")
    tasks_df = salted_join(warehouse.read("silver_task"), file_loads_df, "source_file")
    return project(
        tasks_df,
        "task_instance_id center_id task_name duration_minutes performed_at source_file load_no",
    )


def valid_tasks(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the tasks with a parseable, non-negative duration."""
    tasks_df = Warehouse.from_raw(spark, raw_dir, settings).read("int_valid_task")
    return project(
        tasks_df,
        "task_instance_id care_plan_activity_id task_template_id actual_duration_minutes performed_at",
    )


def homecare_tasks(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return the task-level detail for the home-care shares, with participant, program year, name and category."""
    tasks_df = Warehouse.from_raw(spark, raw_dir, settings).read("int_homecare_task")
    return project(
        tasks_df,
        """task_instance_id care_plan_activity_id task_template_id actual_duration_minutes performed_at program_year
        participant_id task_category task_name source_system loaded_at""",
    )


def homecare_task_share(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each task category's share of minutes per program year, with medication assistance as its own group."""
    shares_df = Warehouse.from_raw(spark, raw_dir, settings).read("mart_homecare_share")
    return project(
        shares_df,
        "program_year task_category total_minutes grand_total_minutes pct_of_total_minutes category_group",
    )


def task_duration_by_site(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish the cleansed tasks and aggregate their durations by center and task type."""
    warehouse = Warehouse.from_raw(spark, raw_dir, settings)
    task_counts_df = derive_columns(warehouse.publish("silver_task"), tasks="1")
    durations_df = warehouse.using({"int_task_durations": task_counts_df}).read(
        "mart_task_by_site"
    )
    return project(durations_df, "center_id task_type avg_time min_time max_time")


def task_daily_metrics(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return daily task counts and duration statistics across the whole program."""
    daily_df = Warehouse.from_raw(spark, raw_dir, settings).read("mart_task_daily")
    return project(
        daily_df, "task_date total_tasks avg_duration min_duration max_duration"
    )


def task_duration_percentiles(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return median and upper-percentile durations per center and task category, to identify outlier sites."""
    return Warehouse.from_raw(spark, raw_dir, settings).read(
        "task_duration_percentiles"
    )


def task_assignment_coverage(
    spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Report, per participant, the tasks performed on days with no assigned caregiver or with more than one."""
    return Warehouse.from_raw(spark, raw_dir, settings).read("task_assignment_coverage")
