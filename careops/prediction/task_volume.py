"""Forecast weekly task volume per center.

The forecast is an exponentially weighted mean of a center's past weekly counts. The decay factor is selected by
backtesting each candidate on the weeks before the cutoff.
"""

from datetime import date

from pyspark.sql import DataFrame

from careops.functions import literal
from careops.operators.joins import salted_join
from careops.operators.latest import latest_per_key
from careops.operators.shaping import derive_columns, project, summarize
from careops.sources.scratch import materialize

HORIZON_WEEKS = 4

# Candidate values for the weight of a week relative to the following week.
DECAY_FACTORS = (0.5, 0.6, 0.7, 0.8, 0.9)

# Backtest forecast origins, in weeks before the cutoff. Chosen so that all actuals are known by the cutoff.
BACKTEST_ORIGINS = (4, 6, 8, 10, 12, 14, 16)


def weekly_tasks(
    tasks: DataFrame, activities: DataFrame, participants: DataFrame
) -> DataFrame:
    """Count tasks per center and week, attributing each once to the current center of its activity's participant."""
    latest_activities = latest_per_key(
        activities, ["care_plan_activity_id"], ["loaded_at", "record_no"]
    )
    latest_participants = latest_per_key(
        participants, ["participant_id"], ["loaded_timestamp", "source_file", "raw_id"]
    )
    activity_centers = salted_join(
        project(latest_activities, "care_plan_activity_id participant_id"),
        project(
            latest_participants.filter("center_id IS NOT NULL"),
            "participant_id center_id",
        ),
        "participant_id",
    )
    activity_counts = summarize(
        derive_columns(tasks, week_start_date="trunc(performed_at, 'week')"),
        "care_plan_activity_id week_start_date",
        tasks="count(week_start_date)",
    ).filter("tasks > 0")
    counts_with_center = activity_counts.join(activity_centers, "care_plan_activity_id")
    return summarize(
        counts_with_center, "center_id week_start_date", tasks="sum(tasks)"
    )


def _compute_forecasts(
    weekly_df: DataFrame, origins: tuple[int, ...], decays: tuple[float, ...]
) -> DataFrame:
    """Return the forecast and actual per center, origin, decay and horizon step, forecasting from pre-origin weeks.

    A week without tasks has no row and contributes nothing to the weighted sum. The weights are normalized by a
    geometric series over all weeks since the center's first task.
    """
    param_grid = ", ".join(
        f"struct({origin} AS start, {literal(decay)} AS decay)"
        for origin in origins
        for decay in decays
    )
    expanded_df = derive_columns(
        weekly_df.selectExpr("*", f"inline(array({param_grid}))"), age="-start - week"
    )
    weighted_sums = summarize(
        expanded_df,
        "center_id start decay",
        weighted="CAST(sum(CAST(if(age > 0, tasks * pow(decay, age - 1), 0) AS DECIMAL(24, 6))) AS DOUBLE)",
        span="max(age)",
        actuals=f"array({', '.join(f'sum(if(age = -{step}, tasks, 0))' for step in range(HORIZON_WEEKS))})",
    )
    return weighted_sums.filter("span > 0").selectExpr(
        "center_id",
        "decay",
        "weighted * (1 - decay) / (1 - pow(decay, span)) AS forecast_tasks",
        "posexplode(actuals) AS (step, actual_tasks)",
    )


def forecast_tasks(weekly_df: DataFrame, first_week: date) -> DataFrame:
    """Return forecast and actual weekly task counts from ``first_week`` (a Monday) for each center active before it."""
    week_offset = f"datediff(week_start_date, {literal(first_week)}) DIV 7"
    indexed_df = materialize(project(weekly_df, "center_id tasks", week=week_offset))
    backtest_errors = summarize(
        _compute_forecasts(indexed_df, BACKTEST_ORIGINS, DECAY_FACTORS),
        "decay",
        error="sum(CAST(abs(forecast_tasks - actual_tasks) AS DECIMAL(24, 6)))",
    )
    _, best_decay = min(
        ((row.error, row.decay) for row in backtest_errors.collect()),
        default=(None, DECAY_FACTORS[len(DECAY_FACTORS) // 2]),
    )
    return _compute_forecasts(indexed_df, (0,), (best_decay,)).selectExpr(
        "center_id",
        f"date_add({literal(first_week)}, 7 * step) AS week_start_date",
        "actual_tasks",
        "forecast_tasks",
    )
