"""Participant census and acute (emergency and hospital) care utilisation."""

from datetime import datetime

from pyspark.sql import DataFrame

from careops.functions import days_between, first_match, today
from careops.operators.latest import latest_per_key
from careops.operators.periods import day_window
from careops.operators.shaping import derive_columns, project, union_by_name, summarize

READMISSION_WINDOW_DAYS = 30


def _aggregate_daily_acute_visits(
    visits: DataFrame, **extra_aggregates: str
) -> DataFrame:
    """Aggregate acute visits per participant and day, which limits even a hot key to one row per calendar day."""
    acute_visits = derive_columns(
        visits.filter("is_high_acuity_location_flag AND visit_date IS NOT NULL"),
        day="to_date(visit_date)",
    )
    return summarize(
        acute_visits, "participant_id day", acute_visits="count(*)", **extra_aggregates
    )


def acute_episodes(visits: DataFrame, as_of: datetime) -> DataFrame:
    """Group consecutive days with acute visits into episodes, and classify each by readmission within 30 days."""
    daily_visits = _aggregate_daily_acute_visits(
        visits, opening="min(struct(visit_date, raw_id, center_id))"
    )
    # Gaps and islands: the date minus its row number is constant within a run of consecutive days.
    islands = derive_columns(
        daily_visits,
        run=f"date_sub(day, row_number() {day_window('participant_id')})",
        gap=days_between("day", f"lead(day) {day_window('participant_id')}"),
    )
    episodes = summarize(
        islands,
        "participant_id run",
        episode_start="min(day)",
        episode_end="max(day)",
        center_id="min(opening).center_id",
        acute_visits="sum(acute_visits)",
        days_to_next_episode="max_by(gap, day)",
    )
    outcomes = {
        "RETURNED": f"days_to_next_episode <= {READMISSION_WINDOW_DAYS}",
        "PENDING": f"episode_end >= date_sub({today(as_of)}, {READMISSION_WINDOW_DAYS})",
    }
    return derive_columns(
        episodes.drop("run"), outcome=first_match(outcomes, "NO_RETURN")
    )


def monthly_census(
    participants: DataFrame, visits: DataFrame, as_of: datetime
) -> DataFrame:
    """Compute the census, enrolments, disenrolments and acute visits per 1,000 enrolled days by center and month.

    Covers dates up to the day before ``as_of``. The enrolment period comes from the dates on each participant's latest
    record, regardless of its status.
    """
    latest = latest_per_key(
        participants, ["participant_id"], ["loaded_timestamp", "source_file", "raw_id"]
    )
    enrolled = project(
        latest,
        "participant_id center_id enrollment_date disenrollment_date",
        enrolled_until=f"least(disenrollment_date, date_sub({today(as_of)}, 1))",
    ).filter("enrollment_date <= enrolled_until")

    month_diff = " - ".join(
        f"(12 * year({date_col}) + month({date_col}))"
        for date_col in ("enrolled_until", "enrollment_date")
    )
    months = f"transform(sequence(0, {month_diff}), number -> add_months(trunc(enrollment_date, 'month'), number))"
    participant_months = project(
        project(enrolled, "*", census_month=f"explode({months})"),
        "center_id census_month",
        days="datediff(least(enrolled_until, last_day(census_month)), greatest(enrollment_date, census_month)) + 1",
        joined="trunc(enrollment_date, 'month') = census_month",
        departed="trunc(disenrollment_date, 'month') = census_month",
    )
    daily_visits = (
        _aggregate_daily_acute_visits(visits)
        .join(enrolled, "participant_id")
        .filter("day BETWEEN enrollment_date AND enrolled_until")
    )
    return summarize(
        union_by_name(
            [
                participant_months,
                project(
                    daily_visits,
                    "center_id",
                    visits="acute_visits",
                    census_month="trunc(day, 'month')",
                ),
            ]
        ),
        "center_id census_month",
        participants="count(days)",
        enrolled_days="sum(days)",
        enrollments="count_if(joined)",
        disenrollments="count_if(departed)",
        acute_visits="coalesce(sum(visits), 0)",
        acute_visits_per_1000_days="1000 * coalesce(sum(visits), 0) / sum(days)",
    )
