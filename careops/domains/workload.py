"""Caregiver workload.

A task is credited to every assignment of its participant, including ended ones, so totals across caregivers exceed the
task count. Only :func:`caregiver_activity` produces one row per credit (a task-assignment pair). The marts
pre-aggregate tasks and multiply by the assignment count, which gives the same results without the many-to-many fan-out.

Daily, weekly and all-time totals are merged from partial aggregates. A partial aggregate may be negative, to retract
credits that no longer apply, and previous totals may themselves be passed in as partial aggregates.
"""

from pyspark.sql import DataFrame

from careops.domains.caregivers import compute_caseload_changes
from careops.functions import first_match, ratio, surrogate_key
from careops.operators.joins import (
    estimate_num_partitions,
    salted_join,
    should_broadcast,
)
from careops.operators.shaping import derive_columns, project, union_by_name, summarize

LONG_TASK_MINUTES = 480

WEEKLY_KEY_COLUMNS = "caregiver_id center_id week_start_date"

# Additive measures, which can be summed and weighted by the number of times a task is credited.
TASK_AGGREGATES = {
    "credits": "count(*)",
    "tasks": "count(task_instance_id)",
    "minutes": "sum(actual_duration_minutes)",
    "timed_tasks": "count(actual_duration_minutes)",
    "long_tasks": f"count_if(actual_duration_minutes > {LONG_TASK_MINUTES})",
}


def care_teams(assignments: DataFrame, participants: DataFrame) -> DataFrame:
    """Join each assignment to its participant's center."""
    return salted_join(
        project(assignments, "participant_id caregiver_id is_active_flag"),
        project(participants, "participant_id center_id"),
        "participant_id",
        "left",
    )


def caregiver_activity(
    tasks: DataFrame, activities: DataFrame, teams: DataFrame
) -> DataFrame:
    """Return one row per credit. The key is not unique when a caregiver has two assignments for one participant.

    The output is much larger than the task input and is sorted by month on write, so the join uses small partitions.
    """
    activity_caregivers = salted_join(
        project(activities, "care_plan_activity_id participant_id"),
        teams,
        "participant_id",
    )
    task_details = project(
        tasks,
        "care_plan_activity_id task_instance_id task_template_id task_name task_category performed_at",
        task_minutes="actual_duration_minutes",
    )
    credited_tasks = salted_join(
        task_details,
        activity_caregivers.drop("participant_id"),
        "care_plan_activity_id",
        measure=True,
        tasks=estimate_num_partitions(tasks),
    )
    return project(
        credited_tasks,
        """caregiver_id task_instance_id care_plan_activity_id task_template_id center_id performed_at task_name
        task_category task_minutes is_active_flag""",
        activity_month="trunc(performed_at, 'month')",
        is_long_task_flag=f"task_minutes > {LONG_TASK_MINUTES}",
        caregiver_activity_sk=surrogate_key("caregiver_id", "task_instance_id"),
    )


def credited_days(
    tasks: DataFrame, activities: DataFrame, teams: DataFrame
) -> DataFrame:
    """Aggregate credited tasks per caregiver, center and day, so the workload marts are cheap to derive.

    Tasks are pre-aggregated to one row per join key and day before each join, so no salting is needed.
    Activities and teams grow with the data, so they are not broadcast for a small incremental batch of tasks.
    """
    weighted_sums = {name: f"sum({name} * copies)" for name in TASK_AGGREGATES}
    activity_counts = summarize(
        activities, "care_plan_activity_id participant_id", copies="count(*)"
    )
    team_counts = summarize(
        teams, "participant_id caregiver_id center_id", copies="count(*)"
    )
    activity_counts, team_counts = (
        df if should_broadcast(df, tasks) else df.hint("merge")
        for df in (activity_counts, team_counts)
    )

    dated_tasks = derive_columns(tasks, activity_date="to_date(performed_at)")
    participant_tasks = summarize(
        dated_tasks, "care_plan_activity_id activity_date", **TASK_AGGREGATES
    ).join(activity_counts, "care_plan_activity_id")
    caregiver_tasks = summarize(
        participant_tasks, "participant_id activity_date", **weighted_sums
    ).join(team_counts, "participant_id")
    days = summarize(
        caregiver_tasks, "caregiver_id center_id activity_date", **weighted_sums
    )
    return derive_columns(days, week_start_date="trunc(activity_date, 'week')")


def _merge_partial_aggregates(partials: DataFrame, group_by: str) -> DataFrame:
    """Sum partial aggregates, dropping fully retracted groups and nulling minutes where no timed tasks remain."""
    totals = summarize(
        partials, group_by, **{name: f"sum({name})" for name in TASK_AGGREGATES}
    )
    return derive_columns(
        totals.filter("credits > 0"), minutes="if(timed_tasks > 0, minutes, NULL)"
    )


def daily_workload(days: DataFrame) -> DataFrame:
    """Aggregate tasks and minutes per caregiver, center and day."""
    totals = _merge_partial_aggregates(days, "caregiver_id center_id activity_date")
    return derive_columns(totals, daily_tasks="tasks", daily_task_minutes="minutes")


def weekly_workload(days: DataFrame) -> DataFrame:
    """Aggregate tasks and minutes per caregiver, center and week. Weeks start on Monday."""
    totals = _merge_partial_aggregates(days, WEEKLY_KEY_COLUMNS)
    return derive_columns(totals, weekly_tasks="tasks", weekly_task_minutes="minutes")


def diff_weekly_workload(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare task counts between two weekly workload snapshots and return the inserts, updates and deletes."""
    snapshots = [
        project(before, WEEKLY_KEY_COLUMNS, was="weekly_tasks"),
        project(after, WEEKLY_KEY_COLUMNS, now="weekly_tasks"),
    ]
    weekly_counts = summarize(
        union_by_name(snapshots),
        WEEKLY_KEY_COLUMNS,
        tasks_before="coalesce(sum(was), 0)",
        tasks_after="coalesce(sum(now), 0)",
    )
    change_type_expr = first_match(
        {"INSERT": "tasks_before = 0", "DELETE": "tasks_after = 0"}, "UPDATE"
    )
    changes = derive_columns(
        weekly_counts.filter("tasks_before != tasks_after"),
        change_type=change_type_expr,
    )
    return project(
        changes, f"{WEEKLY_KEY_COLUMNS} change_type tasks_before tasks_after"
    )


def caregiver_totals(days: DataFrame) -> DataFrame:
    """Aggregate all-time totals per caregiver and center."""
    return _merge_partial_aggregates(days, "caregiver_id center_id")


def task_performance(totals: DataFrame) -> DataFrame:
    """Return task volume, duration and long-task count per caregiver and center."""
    return project(
        totals,
        "caregiver_id center_id",
        total_tasks="tasks",
        total_task_minutes="minutes",
        avg_task_minutes=ratio("minutes", "timed_tasks"),
        long_tasks_count="long_tasks",
    )


def task_rates(performance: DataFrame) -> DataFrame:
    """Add the average minutes per task and the long-task rate."""
    return derive_columns(
        performance,
        avg_minutes_per_task=ratio("total_task_minutes", "total_tasks"),
        long_task_rate=ratio("long_tasks_count", "total_tasks"),
    )


def utilization(performance: DataFrame) -> DataFrame:
    """Return task volume and duration per caregiver and center."""
    return performance.drop("long_tasks_count")


def center_operations(totals: DataFrame) -> DataFrame:
    """Aggregate caregiver count, tasks and minutes per center."""
    return summarize(
        totals,
        "center_id",
        total_caregivers="count(*)",
        total_tasks="sum(tasks)",
        total_task_minutes="sum(minutes)",
    )


def caregiver_efficiency(visit_time: DataFrame, totals: DataFrame) -> DataFrame:
    """Left join each caregiver's visit time metrics to their credited task totals, and add tasks per visit."""
    task_totals = summarize(
        totals,
        "caregiver_id",
        total_tasks="sum(tasks)",
        avg_task_duration=ratio("sum(minutes)", "sum(timed_tasks)"),
    )
    return derive_columns(
        visit_time.join(task_totals, "caregiver_id", "left"),
        total_tasks="coalesce(total_tasks, 0)",
        tasks_per_visit=ratio("coalesce(total_tasks, 0)", "total_visits"),
    )


def assignment_coverage(
    tasks: DataFrame, activities: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Count each participant's tasks performed on days with no assigned caregiver or with more than one.

    Avoids a range join between tasks and assignment periods by computing a running caregiver count over one row per
    participant and day. This bounds each window partition by the number of calendar days, even for skewed participants.
    """
    dated_tasks = derive_columns(tasks, day="to_date(performed_at)")
    task_counts = summarize(
        dated_tasks, "care_plan_activity_id day", tasks="count(day)"
    ).filter("tasks > 0")
    activity_participants = project(
        activities.filter("participant_id IS NOT NULL"),
        "care_plan_activity_id participant_id",
    ).distinct()
    days = summarize(
        union_by_name(
            [
                activity_participants.join(task_counts, "care_plan_activity_id"),
                compute_caseload_changes(assignments),
            ]
        ),
        "participant_id day",
        tasks="sum(tasks)",
        change="coalesce(sum(change), 0)",
    )
    daily_coverage = derive_columns(
        days, caregivers="sum(change) OVER (PARTITION BY participant_id ORDER BY day)"
    )
    return summarize(
        daily_coverage.filter("tasks IS NOT NULL"),
        "participant_id",
        total_tasks="sum(tasks)",
        uncovered_tasks="sum(if(caregivers = 0, tasks, 0))",
        shared_tasks="sum(if(caregivers > 1, tasks, 0))",
        first_uncovered_date="min(if(caregivers = 0, day, NULL))",
    )
