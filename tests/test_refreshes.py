"""Tests that incremental refreshes match a full recompute and read and write only the affected data."""

import json
import random
import re
import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from careops import Warehouse
from careops.jobs.builds import warehouse_refresh_cycle
from careops.jobs.workforce import workload_change_feed
from careops.plans.backfill import monthly_runs
from careops.plans.catalog import DATASETS, MAIN, stored, with_inputs
from careops.plans.datasets import MonthlyFact, Table, VersionedTable
from careops.plans.repair import repair_late_rows
from tests.support import at, rows

AGGREGATE_TABLES = """mart_caregiver_daily mart_caregiver_weekly int_caregiver_totals mart_homecare_share mart_task_by_site
    mart_task_daily""".split()
TASK_TABLES = stored(
    with_inputs(
        [
            *AGGREGATE_TABLES,
            "silver_task",
            "fact_task",
            "fact_caregiver_activity",
            "mart_center_operations",
        ]
    )
)


def folders(files: set[str]) -> set[str]:
    return {Path(file).parent.name for file in files}


def list_data_files(landing) -> set[Path]:
    return set(Path(landing.settings.warehouse_dir).rglob("*.parquet"))


def assert_matches_full_recompute(landing, *table_names: str) -> None:
    incremental = landing.warehouse()
    recomputed = Warehouse(landing.spark, landing.raw_dir)

    def assert_table_matches(name: str) -> None:
        expected_df = recomputed.read(name)
        assert rows(incremental.current(name).select(expected_df.columns)) == rows(
            expected_df
        ), name

    incremental.concurrently(assert_table_matches, table_names)


@pytest.fixture
def only_following(monkeypatch):
    """Return a function that makes any subsequent full recompute of an incremental table fail."""

    def forbid_full_recompute() -> None:
        for dataset_cls, method_name in ((Table, "rebuild"), (MonthlyFact, "refresh")):

            def guarded_method(
                dataset, *args, original=getattr(dataset_cls, method_name), **kwargs
            ):
                assert type(dataset) is Table, f"{dataset.summary} was computed in full"
                original(dataset, *args, **kwargs)

            monkeypatch.setattr(dataset_cls, method_name, guarded_method)

    return forbid_full_recompute


@pytest.fixture
def cared_for(landing):
    """Seed tasks for participants P (caregiver G, center A, January) and Q (caregiver H, center B, March)."""
    initial_load = {"loaded": "2023-06-01"}
    landing.deliver(
        "task_template", {"task_template_id": "W", "task_name": "Wash"}, **initial_load
    )
    for participant, caregiver, center, day in (
        ("P", "G", "A", "2023-01-09"),
        ("Q", "H", "B", "2023-03-06"),
    ):
        common = initial_load | {
            "participant_id": participant,
            "care_plan_activity_id": f"PLAN-{participant}",
        }
        task = {"task_template_id": "W", "performed_at": f"{day} 10:00:00"}
        landing.deliver("participant", {"center_id": center}, **common)
        landing.deliver(
            "caregiver_assignment",
            {"assignment_id": participant, "caregiver_id": caregiver},
            **common,
        )
        landing.deliver("care_plan_activity", {}, **common)
        landing.deliver(
            "task_instance",
            task,
            task,
            task_instance_id=participant,
            actual_duration_minutes="30",
            **common,
        )
    return landing


@pytest.mark.parametrize("keep_versions", [False, True])
def test_updated_record_rewrites_only_its_load_month_partition(landing, keep_versions):
    landing.settings = replace(landing.settings, keep_versions=keep_versions)
    for month in (1, 2, 3):
        landing.deliver(
            "notification",
            *({"notification_id": f"{month}{n}"} for n in "ab"),
            loaded=f"2023-0{month}-09",
        )
    landing.warehouse().refresh("silver_notification")
    files_before = landing.files("silver_notification")

    landing.deliver("notification", {"notification_id": "2a", "retry_count": 1})
    landing.warehouse().refresh("silver_notification")

    assert folders(files_before - landing.files("silver_notification")) == {
        "load_month=2023-02-01"
    }
    assert rows(
        landing.warehouse().current("silver_notification"), "count(*) sum(retry_count)"
    ) == [(6, 1)]
    assert landing.warehouse().read("silver_notification").count() == 6 + keep_versions


def test_reading_versioned_tables_requires_no_deduplication(landing, data_dir):
    landing.raw_dir = str(data_dir / "sf0.001")
    warehouse = landing.warehouse()
    versioned_tables = [n for n in MAIN if isinstance(DATASETS[n], VersionedTable)]
    for run in (warehouse.with_deliveries_before("2023-10"), warehouse):
        run.refresh(*versioned_tables)
    assert (
        warehouse.current("silver_participant").count()
        < warehouse.read("silver_participant").count()
    )

    def get_physical_plan(df) -> str:
        return df._jdf.queryExecution().executedPlan().toString()

    for name in versioned_tables:
        plan = get_physical_plan(warehouse.current(name))
        assert "PartitionFilters: [isnotnull(load_month" in plan and not re.search(
            "Exchange|Window", plan
        ), name
    for name in (
        name for name in stored(MAIN) if DATASETS[name].inputs == "silver_notification"
    ):
        plan = get_physical_plan(warehouse.read(name))
        assert "Window" not in plan and plan.count("Exchange") <= 1, name


def test_late_row_repair_recomputes_only_affected_partitions(landing, only_following):
    appointments = [
        {"appointment_id": f"A{n}", "scheduled_date": at(f"2023-0{n}-09")}
        for n in (1, 2, 3)
    ]
    landing.deliver(
        "appointment", *appointments, participant_id="P", loaded="2024-01-02"
    )
    landing.deliver(
        "appointment",
        appointments[2] | {"appointment_id": "MARK"},
        participant_id="P",
        loaded="2024-01-20",
    )
    landing.warehouse().refresh("silver_appointment", "fact_appointment")
    files_before = landing.files("fact_appointment")

    only_following()
    landing.deliver(
        "appointment",
        appointments[0] | {"scheduled_date": at("2023-05-09")},
        participant_id="P",
    )
    repair_late_rows(landing.warehouse(), {"appointment": "silver_appointment"})
    landing.warehouse().refresh("fact_appointment")

    files_after = landing.files("fact_appointment")
    assert folders(files_before ^ files_after) == {
        "appointment_month=2023-01-01",
        "appointment_month=2023-05-01",
    }
    assert_matches_full_recompute(landing, "fact_appointment")


def test_file_based_loads_ingest_late_rows_and_skip_stale_versions(
    landing, stopping, only_following
):
    def deliver_trip(transport_id: str, month: int, load_date: str) -> None:
        record = {
            "transport_id": transport_id,
            "scheduled_pickup_time": at(f"2023-0{month}-09"),
        }
        landing.deliver("transportation", record, participant_id="P", loaded=load_date)

    def refresh() -> None:
        landing.warehouse().refresh("silver_trip", "fact_trip")

    deliver_trip("ON TIME", 1, "2024-01-20")
    refresh()
    deliver_trip("SKIPPED", 2, "2024-01-10")
    refresh()
    landing.settings = replace(landing.settings, take_late_rows=True)
    only_following()
    refresh()
    files_before = landing.files("fact_trip")

    deliver_trip("ON TIME", 3, "2024-01-05")
    deliver_trip("LATE", 4, "2024-01-05")
    with stopping("silver_trip"):
        refresh()
    refresh()
    assert folders(files_before ^ landing.files("fact_trip")) == {
        "trip_month=2023-04-01"
    }
    assert_matches_full_recompute(landing, "silver_trip", "fact_trip")


def test_file_based_loads_match_current_records_of_full_recompute(landing, data_dir):
    landing.raw_dir, landing.settings = str(data_dir / "sf0.001"), replace(
        landing.settings, take_late_rows=True
    )
    tables = [
        "silver_caregiver",
        "silver_identity_link",
        "silver_medication",
        "silver_audit_log",
        "mart_audit_feed",
    ]
    for run in monthly_runs(landing.warehouse(), 2):
        run.refresh(*tables)
    assert_matches_full_recompute(landing, *tables)


def test_task_tables_append_new_files_and_rewrite_only_affected_partitions(
    cared_for, only_following
):
    cared_for.warehouse().refresh(*TASK_TABLES)
    initial_files = list_data_files(cared_for)
    detail_tables = ["int_task", "fact_task", "silver_task", "fact_caregiver_activity"]
    only_following()
    cared_for.warehouse().refresh(*TASK_TABLES)
    assert list_data_files(cared_for) == initial_files

    files_before = cared_for.files(*detail_tables)
    late_task = {
        "task_instance_id": "LATE",
        "care_plan_activity_id": "plan-q",
        "performed_at": "2023-03-07 09:00:00",
    }
    cared_for.deliver("task_instance", late_task, loaded="2023-03-08")
    cared_for.warehouse().refresh(*TASK_TABLES)
    added_files = cared_for.files(*detail_tables) - files_before
    assert files_before < cared_for.files(*detail_tables)
    assert cared_for.spark.read.load(
        list(added_files), recursiveFileLookup=True
    ).count() == len(detail_tables)
    assert rows(cared_for.warehouse().read("int_task_files"), "load_no row_count") == [
        (1, 2),
        (1, 2),
        (2, 1),
    ]

    files_before = cared_for.files(
        *detail_tables, "int_caregiver_days", "mart_caregiver_daily"
    )
    cared_for.deliver("participant", {"participant_id": "P", "center_id": "C"})
    cared_for.warehouse().refresh(*TASK_TABLES)
    replaced_files = files_before - cared_for.files(
        *detail_tables, "int_caregiver_days", "mart_caregiver_daily"
    )
    assert folders(replaced_files) == {
        "activity_month=2023-01-01",
        "task_month=2023-01-01",
        "month=2023-01-01",
    }
    assert_matches_full_recompute(cared_for, *detail_tables, *AGGREGATE_TABLES)
    centers = rows(
        cared_for.warehouse().read("mart_center_operations"),
        "center_id total_tasks total_task_minutes",
    )
    assert centers == [("A", 2, 60), ("B", 3, 60), ("C", 2, 60)]


def test_random_incremental_loads_match_full_recompute(landing, only_following):
    random_choice = random.Random(4).choice
    participant_ids = ["P", "p", "Q", "R", None]
    activity_ids = ["A", "b ", "B", "C", None]
    timestamps = [
        "2023-01-31 10:00:00",
        "2023-02-01 10:00:00",
        "2023-04-04 10:00:00",
        "unknown",
    ]
    feed_specs = {
        "participant": (
            2,
            {"participant_id": participant_ids, "center_id": ["X", "Y", None]},
        ),
        "caregiver_assignment": (
            4,
            {
                "assignment_id": "1234",
                "caregiver_id": "GHg",
                "participant_id": participant_ids,
            },
        ),
        "care_plan_activity": (
            3,
            {
                "care_plan_activity_id": activity_ids,
                "participant_id": participant_ids,
                "program_year": [1, 2],
            },
        ),
        "task_template": (
            1,
            {
                "task_template_id": "UV",
                "task_name": ["Wash", "Cook"],
                "task_category": "KL",
            },
        ),
        "task_instance": (
            12,
            {
                "task_instance_id": ["1", "2", "3", None],
                "care_plan_activity_id": activity_ids,
                "task_template_id": ["U", "v", None],
                "actual_duration_minutes": ["-5", "500", "n/a", None],
                "performed_at": timestamps,
            },
        ),
    }
    for day in range(1, 5):
        for feed, (count, fields) in feed_specs.items():
            records = (
                {field: random_choice(values) for field, values in fields.items()}
                for _ in range(count)
            )
            landing.deliver(feed, *records, loaded=f"2024-01-0{day}")
        landing.warehouse().refresh(*TASK_TABLES)
        only_following()
    assert (
        landing.warehouse().read("int_caregiver_days").filter("credits < 0").count() > 0
    )
    assert_matches_full_recompute(
        landing, "silver_task", "fact_task", *AGGREGATE_TABLES
    )


def test_failure_between_file_log_and_table_writes_does_not_lose_or_duplicate_rows(
    cared_for, stopping
):
    cared_for.warehouse().refresh("int_task")
    cared_for.deliver("task_instance", {"task_instance_id": "SECOND"})
    with stopping("int_task"):
        cared_for.warehouse().refresh("int_task")
    cared_for.deliver("task_instance", {"task_instance_id": "THIRD"})
    cared_for.warehouse().refresh("int_task")
    assert_matches_full_recompute(cared_for, "int_task")


def test_redelivered_file_with_different_rows_rebuilds_table(landing):
    for task_id in ("FIRST", "SECOND"):
        landing.deliver(
            "task_instance",
            {"task_instance_id": task_id},
            _source_file="2024-01-15/tasks.csv",
        )
        landing.warehouse().refresh("int_task")
    assert rows(landing.warehouse().read("int_task"), "task_instance_id") == [
        ("FIRST",),
        ("SECOND",),
    ]


def test_change_feed_recovers_after_failure_and_vacuum_and_is_idempotent(
    cared_for, stopping
):
    january = date(2023, 1, 9)
    march = date(2023, 3, 6)
    cared_for.deliver(
        "participant", {"participant_id": "P", "center_id": "C"}, loaded="2023-12-09"
    )
    with stopping("workload_changes", write=2):
        cared_for.run(workload_change_feed)
    for folder in (
        cared_for.warehouse().table("mart_caregiver_weekly").superseded_folders()
    ):
        shutil.rmtree(folder)
    expected_changes = [
        (1, "G", "A", january, "INSERT", 0, 2),
        (1, "H", "B", march, "INSERT", 0, 2),
        (2, "G", "A", january, "DELETE", 2, 0),
        (2, "G", "C", january, "INSERT", 0, 2),
    ]
    assert rows(cared_for.run(workload_change_feed)) == expected_changes

    paths_before = set(Path(cared_for.settings.warehouse_dir).rglob("*"))
    assert rows(cared_for.run(workload_change_feed)) == expected_changes
    assert set(Path(cared_for.settings.warehouse_dir).rglob("*")) == paths_before

    cared_for.deliver(
        "caregiver_assignment",
        {"assignment_id": "AGAIN", "caregiver_id": "H", "participant_id": "Q"},
    )
    assert rows(cared_for.run(workload_change_feed)) == [
        *expected_changes,
        (4, "H", "B", march, "UPDATE", 2, 4),
    ]


def test_snapshot_replay_uses_data_available_at_each_snapshot(landing):
    def take_snapshot(as_of: str) -> list[tuple]:
        landing.warehouse().at(at(as_of)).refresh("history_participant")
        return rows(
            landing.warehouse().read("history_participant"),
            "participant_id month(valid_from) center_id",
        )

    landing.deliver(
        "participant", {"participant_id": "P", "center_id": "A"}, loaded="2023-01-09"
    )
    landing.deliver(
        "participant", {"participant_id": "P", "center_id": "B"}, loaded="2023-06-09"
    )
    take_snapshot("2023-05-01")
    assert take_snapshot("2023-08-01") == [("P", 5, "A"), ("P", 8, "B")]

    late_records = [
        {"participant_id": "P", "center_id": "LATE"},
        {"participant_id": "Q", "center_id": "LATE"},
    ]
    landing.deliver("participant", *late_records, loaded="2023-03-09")
    assert take_snapshot("2023-11-01") == [
        ("P", 5, "A"),
        ("P", 8, "B"),
        ("Q", 11, "LATE"),
    ]
    assert take_snapshot("2023-07-01") == [
        ("P", 5, "A"),
        ("P", 7, "B"),
        ("Q", 11, "LATE"),
    ]


def deliver_visits(landing, participant_id: str, *load_dates: str) -> None:
    landing.deliver(
        "participant", {"participant_id": participant_id}, loaded=load_dates[0]
    )
    for day in load_dates:
        landing.deliver(
            "clinical_visit",
            {"visit_id": participant_id + day, "participant_id": participant_id},
            loaded=day,
        )
