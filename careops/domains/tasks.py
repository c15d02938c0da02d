"""Transforms for care tasks, the largest feed: template and center enrichment, and duration metrics.

Tasks, templates and care-plan activities are not deduplicated, so a duplicate activity fans out its tasks in a join.
Row-level tables keep every duplicate; aggregates use the duplicate count as a weight instead. One catch-all activity
accounts for a large share of all tasks, so joins on the activity key are salted to mitigate skew.

The marts are built from partial aggregates. A group may have several of these, including negative ones that retract
tasks. Durations are stored as a histogram, so that even a minimum or maximum can be retracted.
"""

from pyspark.sql import DataFrame

from careops.functions import holds, ratio
from careops.operators.joins import salted_join
from careops.operators.shaping import derive_columns, project, summarize

TASK_COLUMNS = """task_instance_id care_plan_activity_id task_template_id actual_duration_minutes performed_at
    source_system loaded_at source_file"""

DURATION_GROUP_COLUMNS = "task_date center_id task_category duration_minutes"
PERCENTILES = (50, 90, 99)


def parsed_tasks(staged: DataFrame) -> DataFrame:
    """Select all tasks with their parsed durations and timestamps. Parsing happens once per file."""
    return project(staged, TASK_COLUMNS)


def planned_activities(staged: DataFrame) -> DataFrame:
    """Select all care-plan activities, which link tasks to participants."""
    columns = "care_plan_activity_id participant_id program_year activity_type source_system loaded_at source_file"
    return project(staged, columns)


def task_templates(staged: DataFrame) -> DataFrame:
    """Select the name and category of each task template."""
    return project(staged, "task_template_id task_name task_category")


def valid_tasks(staged: DataFrame) -> DataFrame:
    """Return the tasks with a non-null, non-negative duration."""
    return project(staged.filter("actual_duration_minutes >= 0"), TASK_COLUMNS)


def join_task_template(df: DataFrame, templates: DataFrame) -> DataFrame:
    """Left join the task name and category. The join key is not normalised, so template ids must match exactly."""
    return salted_join(df, task_templates(templates), "task_template_id", "left")


def described_tasks(staged: DataFrame, templates: DataFrame) -> DataFrame:
    """Enrich all tasks with their template's name and category."""
    return join_task_template(project(staged, TASK_COLUMNS), templates)


def homecare_tasks(tasks: DataFrame, activities: DataFrame) -> DataFrame:
    """Add the activity's participant and programme year to template-enriched tasks."""
    activity_lookup = project(
        activities, "care_plan_activity_id participant_id program_year"
    )
    return salted_join(tasks, activity_lookup, "care_plan_activity_id", "left")


def activity_centers(activities: DataFrame, participants: DataFrame) -> DataFrame:
    """Map each activity to its participant's center. Joining these first means tasks are shuffled at most once."""
    participant_centers = project(participants, "participant_id center_id")
    activity_participants = project(activities, "care_plan_activity_id participant_id")
    return salted_join(
        activity_participants, participant_centers, "participant_id", "left"
    ).drop("participant_id")


def tasks_with_center(tasks: DataFrame, centers: DataFrame) -> DataFrame:
    """Add the activity's center and the task month to template-enriched tasks."""
    joined = salted_join(tasks, centers, "care_plan_activity_id", "left", measure=True)
    with_month = derive_columns(joined, task_month="trunc(performed_at, 'month')")
    return with_month.withColumnRenamed("actual_duration_minutes", "duration_minutes")


def task_fact(tasks: DataFrame) -> DataFrame:
    """Build the task fact table from template-enriched tasks. A task is completed if its duration is not null."""
    return derive_columns(
        tasks.withColumnRenamed("task_instance_id", "task_id"),
        performed_date="to_date(performed_at)",
        is_completed_flag="actual_duration_minutes IS NOT NULL",
        is_valid_duration_flag=holds("actual_duration_minutes >= 0"),
        task_name_clean="coalesce(task_name, 'UNKNOWN')",
        task_category_clean="coalesce(task_category, 'UNKNOWN')",
    )


def _weight_by_join_fanout(
    tasks: DataFrame,
    task_columns: str,
    templates: DataFrame,
    activities: DataFrame,
    activity_columns: str,
) -> DataFrame:
    """Return ``task_columns`` with the task category, ``activity_columns`` and a ``copies`` weight.

    The weight is the number of rows a join would produce if the templates and activities were not pre-aggregated.
    """
    template_counts = summarize(
        templates, "task_template_id task_category", template_copies="count(*)"
    )
    activity_counts = summarize(
        activities, f"care_plan_activity_id {activity_columns}", plan_copies="count(*)"
    )
    projected = project(tasks, f"care_plan_activity_id task_template_id {task_columns}")
    categorized = salted_join(projected, template_counts, "task_template_id", "left")
    joined = salted_join(
        categorized, activity_counts, "care_plan_activity_id", "left", measure=True
    )
    return derive_columns(
        joined, copies="coalesce(template_copies, 1) * coalesce(plan_copies, 1)"
    )


def homecare_minutes(
    staged: DataFrame, templates: DataFrame, activities: DataFrame
) -> DataFrame:
    """Aggregate task count, count of tasks with a duration, and total minutes per programme year and category."""
    weighted = _weight_by_join_fanout(
        staged, "actual_duration_minutes", templates, activities, "program_year"
    )
    return summarize(
        weighted.filter("program_year IS NOT NULL"),
        "program_year task_category",
        tasks="sum(copies)",
        timed_tasks="sum(if(actual_duration_minutes IS NULL, 0, copies))",
        minutes="sum(copies * actual_duration_minutes)",
    )


def homecare_share(parts: DataFrame) -> DataFrame:
    """Merge partial aggregates and compute each task category's share of the programme year's total minutes."""
    total_minutes_expr = "if(sum(timed_tasks) > 0, sum(minutes), NULL)"
    totals = summarize(
        parts,
        "program_year task_category",
        tasks="sum(tasks)",
        total_minutes=total_minutes_expr,
    )
    category_minutes = totals.filter("tasks > 0").drop("tasks")
    yearly_total_expr = "sum(total_minutes) OVER (PARTITION BY program_year)"
    return derive_columns(
        category_minutes,
        grand_total_minutes=yearly_total_expr,
        pct_of_total_minutes=ratio("100 * total_minutes", yearly_total_expr),
        category_group="if(task_category = 'MEDICATION_ASSISTANCE', 'medication', 'other')",
    )


def duration_counts(
    staged: DataFrame, templates: DataFrame, centers: DataFrame
) -> DataFrame:
    """Count tasks per day, center, category and duration. Group cardinality stays low regardless of task volume."""
    with_date = derive_columns(
        staged,
        task_date="to_date(performed_at)",
        duration_minutes="actual_duration_minutes",
    )
    weighted = _weight_by_join_fanout(
        with_date, "task_date duration_minutes", templates, centers, "center_id"
    )
    return summarize(weighted, DURATION_GROUP_COLUMNS, tasks="sum(copies)")


def _aggregate_duration_stats(
    counts: DataFrame, group_by: str, **aliases: str
) -> DataFrame:
    """Compute the requested duration statistics per group.

    ``aliases`` maps any of ``total``, ``mean``, ``shortest`` and ``longest`` to its output column name.
    """
    histogram = summarize(
        counts, f"{group_by} duration_minutes", tasks="sum(tasks)"
    ).filter("tasks > 0")
    stat_exprs = {
        "total": "sum(tasks)",
        "mean": ratio(
            "sum(tasks * duration_minutes)",
            "sum(if(duration_minutes IS NULL, 0, tasks))",
        ),
        "shortest": "min(duration_minutes)",
        "longest": "max(duration_minutes)",
    }
    return summarize(
        histogram,
        group_by,
        **{alias: stat_exprs[stat] for stat, alias in aliases.items()},
    )


def durations_by_site(counts: DataFrame) -> DataFrame:
    """Compute the mean, minimum and maximum duration per center and task type."""
    counts_by_type = counts.withColumnRenamed("task_category", "task_type")
    return _aggregate_duration_stats(
        counts_by_type,
        "center_id task_type",
        mean="avg_time",
        shortest="min_time",
        longest="max_time",
    )


def daily_metrics(counts: DataFrame) -> DataFrame:
    """Compute the task count and duration statistics per day. Tasks with a null timestamp are grouped into one row."""
    return _aggregate_duration_stats(
        counts,
        "task_date",
        total="total_tasks",
        mean="avg_duration",
        shortest="min_duration",
        longest="max_duration",
    )


def duration_percentiles(
    tasks: DataFrame, templates: DataFrame, centers: DataFrame
) -> DataFrame:
    """Compute the median and tail percentiles of valid task durations per center and category.

    Durations are whole minutes, so a group of any size reduces to a small histogram that gives exact percentiles.
    """
    histogram = summarize(
        _weight_by_join_fanout(
            tasks, "actual_duration_minutes", templates, centers, "center_id"
        ),
        "center_id task_category actual_duration_minutes",
        tasks="sum(copies)",
    )
    partition_clause = "PARTITION BY center_id, task_category"
    cumulative = derive_columns(
        histogram,
        so_far=f"sum(tasks) OVER ({partition_clause} ORDER BY actual_duration_minutes)",
        total=f"sum(tasks) OVER ({partition_clause})",
    )
    percentile_exprs = {
        f"p{percentile}_minutes": f"min(if(100 * so_far >= {percentile} * total, actual_duration_minutes, NULL))"
        for percentile in PERCENTILES
    }
    return summarize(
        cumulative,
        "center_id task_category",
        task_count="sum(tasks)",
        **percentile_exprs,
    )
