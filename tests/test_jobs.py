"""Test each job against its independent reference SQL on sample and corrupted feeds, and test empty-feed handling."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor

import pyarrow.parquet as pq
import pytest

from careops.jobs import discover_jobs, load_expected_sql, prepend_shared_sql
from careops.jobs.participants import participants_served_estimate
from tests.roughening import corrupt_table
from tests.support import (
    RAW_TABLES,
    LandingZone,
    assert_matches_sql,
    rows,
    run_sql,
    disable_broadcast_joins,
)

JOBS = discover_jobs()
EXPECTED_SQL = load_expected_sql()

# The two excluded jobs each run several full builds, so they are compared with their SQL in the build tests.
SQL_COMPARED_JOBS = [
    name
    for name in EXPECTED_SQL
    if name not in ("warehouse_clock_advance", "warehouse_refresh_cycle")
]

# Jobs that use a different execution path when no input is small enough to broadcast.
SIZE_DEPENDENT_JOBS = """appointment_series assessment_trends assessment_visit_latency caregiver_daily_workload
    compliance_dashboard credential_lapse_audit fact_caregiver_activity follow_up_closure high_water_skipped_rows
    homecare_task_share identity_clusters participant_timeline silver_task stream_participant_changes
    task_assignment_coverage task_daily_metrics visits_with_participant_history workload_change_feed""".split()

# Expected row counts for jobs that produce output even when every feed is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "basic_kpi_build": 1,
    "data_quality_report": 17,
    "dispenser_summary": 1,
    "hospitalization_summary": 1,
    "orphan_reference_report": 8,
    "staging_validation": 21,
    "warehouse_full_build": 15,
    "warehouse_incremental_refresh": 27,
}

# Jobs that do more than run a single query, so empty input is an edge case that needs its own test.
STATEFUL_JOBS = """acute_visit_model appointment_series audit_feed_refresh center_operations_merge center_workload_forecast
    identity_clusters late_row_repair no_show_model organization_rollup participant_history_snapshots stream_audit_feed
    stream_center_notifications_daily stream_participant_changes stream_phi_access_hourly stream_trip_upsert
    supervisor_chains task_file_append trip_incremental_upsert workload_change_feed""".split()


def test_every_expected_sql_query_has_a_job():
    assert EXPECTED_SQL.keys() <= JOBS.keys()


def _run_cases_concurrently(
    request, test_func, run_case: Callable[[str], int]
) -> dict[str, Future]:
    """Run a test's selected cases in a thread pool, since jobs on small datasets spend most of their time waiting."""
    job_names = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.function is test_func
    ]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_case, name) for name in job_names}


def _make_sql_comparator(spark, raw_dir: str) -> Callable[[str], int]:
    return lambda name: assert_matches_sql(
        JOBS[name](spark, raw_dir), EXPECTED_SQL[name], raw_dir
    )


@pytest.fixture(scope="module")
def compared(request, spark, data_dir):
    return _run_cases_concurrently(
        request,
        test_job_matches_its_statement,
        _make_sql_comparator(spark, str(data_dir / "sf0.01")),
    )


@pytest.fixture(scope="module")
def rough_feeds(spark, data_dir, tmp_path_factory) -> str:
    landing = LandingZone(spark, tmp_path_factory.mktemp("rough"))
    for seed, table in enumerate(RAW_TABLES):
        landing.add_file(
            table,
            corrupt_table(
                pq.read_table(data_dir / "sf0.01" / f"{table}.parquet"), seed
            ),
        )
    return landing.raw_dir


@pytest.fixture(scope="module")
def compared_on_rough_feeds(request, spark, rough_feeds):
    return _run_cases_concurrently(
        request,
        test_job_matches_its_statement_on_rough_feeds,
        _make_sql_comparator(spark, rough_feeds),
    )


@pytest.fixture(scope="module")
def compared_without_broadcasts(request, spark, rough_feeds):
    compare = _make_sql_comparator(spark, rough_feeds)
    with disable_broadcast_joins(spark):
        return _run_cases_concurrently(
            request, test_job_matches_its_statement_without_broadcasts, compare
        )


@pytest.fixture(scope="module")
def sizes_without_data(request, spark, tmp_path_factory):
    landing = LandingZone(spark, tmp_path_factory.mktemp("empty"))
    landing.add_empty_tables()
    return _run_cases_concurrently(
        request,
        test_job_copes_with_empty_feeds,
        lambda name: len(JOBS[name](spark, landing.raw_dir).collect()),
    )


@pytest.mark.parametrize("name", SQL_COMPARED_JOBS)
def test_job_matches_its_statement(compared, name):
    assert compared[name].result() > 0


@pytest.mark.parametrize("name", SQL_COMPARED_JOBS)
def test_job_matches_its_statement_on_rough_feeds(compared_on_rough_feeds, name):
    assert compared_on_rough_feeds[name].result() > 0


@pytest.mark.parametrize("name", SIZE_DEPENDENT_JOBS)
def test_job_matches_its_statement_without_broadcasts(
    compared_without_broadcasts, name
):
    assert compared_without_broadcasts[name].result() > 0


@pytest.mark.parametrize("name", [*EMPTY_INPUT_ROW_COUNTS, *STATEFUL_JOBS])
def test_job_copes_with_empty_feeds(sizes_without_data, name):
    assert sizes_without_data[name].result() == EMPTY_INPUT_ROW_COUNTS.get(name, 0)


def test_participants_served_estimate_is_within_tolerance(spark, data_dir):
    exact_counts = run_sql(
        prepend_shared_sql(
            """SELECT center_id, date_trunc('month', day)::DATE AS month, count(*), count(DISTINCT participant_id)
            FROM (
                SELECT center_id, participant_id, visit_date AS day FROM current_visits
                UNION ALL SELECT center_id, participant_id, meal_date FROM current_meals
                    WHERE delivery_status = 'DELIVERED'
                UNION ALL SELECT center_id, participant_id, scheduled_pickup_time FROM current_trips
                    WHERE transport_status = 'COMPLETED'
            )
            WHERE center_id IS NOT NULL AND day IS NOT NULL
            GROUP BY CUBE (center_id, month)"""
        ),
        data_dir / "sf0.1",
    )
    expected = {
        (center, month): counts
        for center, month, *counts in zip(
            *exact_counts.to_pydict().values(), strict=True
        )
    }
    estimates = rows(participants_served_estimate(spark, str(data_dir / "sf0.1")))

    assert len(estimates) == len(expected)
    for grain, center, month, service_count, estimated_participants in estimates:
        expected_services, expected_participants = expected[center, month]
        assert ("center" in grain, "month" in grain) == (
            center is not None,
            month is not None,
        )
        assert service_count == expected_services
        assert abs(estimated_participants - expected_participants) <= max(
            2, 0.05 * expected_participants
        )
