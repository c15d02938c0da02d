"""End-to-end build tests: dependency order, status, resuming, refreshes and data quality checks."""

import os
import shutil
from dataclasses import replace
from pathlib import Path

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from careops import Warehouse
from careops.jobs import discover_jobs, load_expected_sql
from careops.jobs.builds import warehouse_clock_advance, warehouse_refresh_cycle
from careops.jobs.quality import published_table_checks
from careops.operators.quality import (
    NOT_NULL,
    ChecksFailedError,
    raise_on_failed_checks,
)
from careops.plans.catalog import (
    DATASETS,
    MAIN,
    stored,
    upstream,
    group_by_dependency_level,
)
from careops.plans.checks import declared_checks
from careops.plans.clock import day_dependent_tables
from careops.plans.datasets import IncrementalTable, VersionedTable
from careops.plans.followers import TaskJournal
from careops.sources.feeds import ALL_FEEDS, FEEDS
from tests.support import RAW_TABLES, LandingZone, assert_matches_sql, at, rows

VISIT_TABLES = ["silver_visit", "fact_visit", "fact_follow_up", "silver_notification"]

# Jobs that keep state between runs by design, or that run an entire build.
STATEFUL_JOBS = """appointment_versioned_merge audit_feed_refresh caregiver_activity_merge caregiver_history_snapshots
    center_operations_merge follow_up_merge late_row_repair meal_performance_merge medication_exposure_merge
    medication_upsert notification_versions participant_dimension participant_history_backfill
    participant_history_snapshots provider_day_merge roster_history_hard_deletes task_file_append
    trip_incremental_upsert warehouse_clock_advance warehouse_full_build warehouse_incremental_refresh
    warehouse_refresh_cycle""".split()

# Tables that retain state from earlier runs, so they intentionally differ from a recomputation of their current inputs.
STATEFUL_TABLES = """dim_caregiver dim_participant dim_participant_history fact_caregiver_activity history_caregiver
    history_participant history_roster mart_center_operations""".split()


def test_datasets_are_topologically_sorted_and_every_feed_is_used():
    assert {f"raw_{feed}" for feed in FEEDS} <= set().union(
        *map(upstream, stored(MAIN))
    )
    seen = {f"raw_{feed}" for feed in ALL_FEEDS}
    for name, dataset in DATASETS.items():
        assert set(dataset.inputs.split()) <= seen, name
        seen.add(name)


def test_dependency_levels_respect_transitive_dependencies():
    levels = group_by_dependency_level(
        ["fact_follow_up", "silver_trip", "silver_visit"]
    )
    assert levels == [["silver_trip", "silver_visit"], ["fact_follow_up"]]


@pytest.fixture(scope="module")
def refreshed(spark, data_dir, tmp_path_factory) -> LandingZone:
    """Build a warehouse through three monthly runs, holding back the last ten days of source files."""
    landing = LandingZone(spark, tmp_path_factory.mktemp("refreshed"))
    for table in RAW_TABLES:
        feed = pq.read_table(data_dir / "sf0.001" / f"{table}.parquet")
        landing.add_file(table, feed.filter(pc.field("_source_file") < "2024-01-22"))
    landing.run(warehouse_refresh_cycle)
    return landing


def _find_mismatched_tables(
    target: Warehouse, source: Warehouse, names: list[str]
) -> list[str]:
    """Return the names of the tables in ``target`` that differ from a recomputation from ``source``."""

    def has_mismatch(name: str) -> bool:
        dataset = DATASETS[name]
        expected = dataset.compute(source)
        expected = (
            dataset.ageing(expected, source.settings.as_of)
            if dataset.ageing
            else expected
        )
        columns = " ".join(
            f"round({column},9)" if dtype == "double" else column
            for column, dtype in expected.dtypes
        )
        return rows(target.current(name), columns) != rows(expected, columns)

    return [
        name
        for name, differs in zip(
            names, target.concurrently(has_mismatch, names), strict=True
        )
        if differs
    ]


def test_facts_and_marts_match_recomputation_after_refresh_cycle(refreshed):
    # Incremental loads skip late-arriving rows and journals hold several rows per group,
    # so compare their downstream tables instead.
    derived = [
        name
        for name in stored(MAIN)
        if not isinstance(DATASETS[name], IncrementalTable | TaskJournal)
    ]
    names = [name for name in derived if name not in STATEFUL_TABLES]
    assert (
        _find_mismatched_tables(refreshed.warehouse(), refreshed.warehouse(), names)
        == []
    )


def test_date_dependent_values_of_earlier_records_match_full_build_after_refresh_cycle(
    refreshed,
):
    incremental = refreshed.warehouse()
    full = Warehouse(refreshed.spark, refreshed.raw_dir)

    def compare(name: str) -> None:
        expected_df = full.read(name)
        version_key = DATASETS[name].version_key
        actual_df = incremental.current(name).join(
            expected_df, [version_key, "source_file"], "left_semi"
        )
        assert not actual_df.filter(
            "processed_at < TIMESTAMP_NTZ '2024-02-01'"
        ).isEmpty()
        assert set(rows(actual_df.select(expected_df.columns))) <= set(
            rows(expected_df)
        ), name

    incremental.concurrently(
        compare,
        [
            name
            for name, ds in MAIN.items()
            if isinstance(ds, VersionedTable) and ds.ageing
        ],
    )


def test_resumed_clock_advance_matches_full_build_and_only_rewrites_day_dependent_tables(
    landing, data_dir, stopping
):
    landing.raw_dir = str(data_dir / "sf0.001")
    with stopping("clock_log", write=3):
        landing.run(warehouse_clock_advance)
    log_df = landing.run(warehouse_clock_advance)
    assert (
        assert_matches_sql(
            log_df, load_expected_sql()["warehouse_clock_advance"], landing.raw_dir
        )
        > 0
    )

    resumed, full = (
        wh.at(at("2024-03-01"))
        for wh in (landing.warehouse(), Warehouse(landing.spark, landing.raw_dir))
    )
    day_dependent = [
        name
        for name in day_dependent_tables()
        if name not in ("history_caregiver", "dim_caregiver")
    ]
    assert (
        _find_mismatched_tables(
            resumed, full, [*day_dependent, "fact_visit", "silver_medication"]
        )
        == []
    )
    assert resumed.table("history_caregiver").note("snapshots").count("2024-") == 3
    rewritten = {
        name
        for name in stored(MAIN)
        if not resumed.table(name).edition.startswith("1-")
    }
    assert (
        "mart_medication_adherence" in rewritten
        and "mart_caregiver_weekly" not in rewritten
    )
    assert rewritten <= set(day_dependent_tables())

    paths_before_rerun = set(Path(landing.settings.warehouse_dir).rglob("*"))
    landing.run(warehouse_clock_advance)
    assert set(Path(landing.settings.warehouse_dir).rglob("*")) == paths_before_rerun


def test_marts_count_versioned_records_once(refreshed):
    read = refreshed.warehouse().read
    participants_df = read("silver_participant").select("raw_id")
    assert (
        read("mart_dispenser_candidates").count()
        == participants_df.distinct().count()
        < participants_df.count()
    )


def test_failure_counts_match_arrow_for_all_declared_checks(refreshed):
    report_df = refreshed.run(published_table_checks)
    failures = {
        (dataset, column, kind): count
        for dataset, column, kind, count, _ in rows(report_df)
    }
    assert len(failures) == len(declared_checks())

    warehouse: Warehouse = refreshed.warehouse()
    names = list({check.dataset for check in declared_checks()})
    tables = dict(
        zip(
            names,
            warehouse.concurrently(lambda name: warehouse.read(name).toArrow(), names),
            strict=True,
        )
    )
    for check in declared_checks():
        values = tables[check.dataset][check.column]
        duplicate_count = sum(
            entry["counts"] > 1
            for entry in values.drop_null().value_counts().to_pylist()
        )
        expected = values.null_count if check.kind == NOT_NULL else duplicate_count
        assert failures[check.dataset, check.column, check.kind] == expected, check

    with pytest.raises(ChecksFailedError, match="fact_task.task_id unique"):
        raise_on_failed_checks(report_df)


def test_stateless_jobs_are_unaffected_by_warehouse_state_after_new_files_arrive(
    refreshed, data_dir
):
    for table in RAW_TABLES:
        feed = pq.read_table(data_dir / "sf0.001" / f"{table}.parquet")
        refreshed.add_file(table, feed.filter(pc.field("_source_file") >= "2024-01-22"))
    jobs = discover_jobs()
    expected_sql = load_expected_sql()

    def compare(name: str) -> None:
        # Tables do not support concurrent writers, so each job gets its own copy of the warehouse.
        copy_dir = f"{refreshed.settings.warehouse_dir}-{name}"
        shutil.copytree(
            refreshed.settings.warehouse_dir, copy_dir, copy_function=os.link
        )
        result_df = jobs[name](
            refreshed.spark,
            refreshed.raw_dir,
            replace(refreshed.settings, warehouse_dir=copy_dir),
        )
        assert_matches_sql(result_df, expected_sql[name], refreshed.raw_dir)

    refreshed.warehouse().concurrently(compare, expected_sql.keys() - STATEFUL_JOBS)
