"""Tests for multi-run incremental loads and snapshots, covering late-arriving rows, reruns and interruptions."""

import re
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest

from careops.jobs.clinical import fact_visit, follow_up_tracking, silver_visit
from careops.jobs.logistics import fact_appointment
from careops.jobs.participants import (
    participant_dimension,
    participant_history_snapshots,
    roster_history_hard_deletes,
)
from careops.jobs.workforce import center_operations_merge
from careops.plans.repair import repair_late_rows
from careops.sources.scratch import new_scratch_dir
from tests.support import at, rows, disable_broadcast_joins

APPOINTMENT = {
    "appointment_id": "A1",
    "participant_id": "P",
    "scheduled_date": at("2024-01-20"),
}


@pytest.mark.parametrize(
    ("keep_versions", "statuses"),
    [(True, ["COMPLETED", "SCHEDULED"]), (False, ["COMPLETED"])],
)
def test_new_version_is_appended_or_upserted(landing, keep_versions, statuses):
    landing.settings = replace(landing.settings, keep_versions=keep_versions)
    for day, status in (("2024-01-01", "SCHEDULED"), ("2024-01-02", "COMPLETED")):
        landing.deliver(
            "appointment", APPOINTMENT, appointment_status=status, loaded=day
        )
        landing.warehouse().refresh("silver_appointment", "fact_appointment")
    landing.warehouse().refresh("silver_appointment", "fact_appointment")

    assert rows(
        landing.warehouse().read("silver_appointment"), "appointment_status"
    ) == [(s,) for s in statuses]
    assert rows(
        landing.warehouse().read("fact_appointment"), "appointment_id completed_flag"
    ) == [("A1", 1)]


def test_same_millisecond_versions_are_deduplicated_only_for_appointments(landing):
    for ts, status in (
        ("2024-01-01 10:00:00.000100", "SCHEDULED"),
        ("2024-01-01 10:00:00.000900", "COMPLETED"),
    ):
        landing.deliver(
            "appointment", APPOINTMENT, appointment_status=status, loaded=ts
        )
        landing.deliver("notification", {"notification_id": "N"}, loaded=ts)
        landing.warehouse().refresh("silver_appointment", "silver_notification")
    assert rows(
        landing.warehouse().read("silver_appointment"), "appointment_status"
    ) == [("COMPLETED",)]
    assert landing.warehouse().read("silver_notification").count() == 2


def test_late_arriving_row_is_skipped_until_full_rebuild(landing):
    landing.deliver("appointment", APPOINTMENT, loaded="2024-01-02")
    landing.warehouse().refresh("silver_appointment")
    landing.deliver(
        "appointment", APPOINTMENT | {"appointment_id": "LATE"}, loaded="2024-01-02"
    )

    landing.warehouse().refresh("silver_appointment")
    assert landing.warehouse().read("silver_appointment").count() == 1
    assert landing.warehouse().publish("silver_appointment").count() == 2


@pytest.mark.parametrize("stopped_at", ["silver_trip", "fact_trip"])
def test_interrupted_trip_load_recovers_on_next_run(landing, stopping, stopped_at):
    january = at("2024-01-10")
    february = at("2024-02-10")
    march = at("2024-03-10")
    landing.deliver(
        "transportation",
        {"transport_id": "T1", "scheduled_pickup_time": march},
        {"transport_id": "t1", "scheduled_pickup_time": february},
        participant_id="P",
        loaded="2024-01-01",
    )
    landing.warehouse().refresh("silver_trip", "fact_trip")
    landing.deliver(
        "transportation",
        {"transport_id": "T1", "scheduled_pickup_time": january},
        participant_id="P",
    )
    with stopping(stopped_at):
        landing.warehouse().refresh("silver_trip", "fact_trip")
    landing.warehouse().refresh("silver_trip", "fact_trip")

    # "T1" moved to January, so its duplicate "t1", which was not reloaded, now has the latest pickup.
    assert rows(landing.warehouse().read("silver_trip"), "raw_id ride_date") == [
        ("T1", january),
        ("t1", february),
    ]
    assert rows(
        landing.warehouse().read("fact_trip"), "transportation_id ride_date"
    ) == [("T1", february)]


def test_corrected_audit_event_moves_to_new_date_partition(landing, stopping):
    landing.deliver(
        "audit_log",
        {"audit_log_id": "e1", "event_timestamp": at("2024-01-01 09:00")},
        loaded="2024-01-01",
    )
    landing.warehouse().refresh("silver_audit_log", "mart_audit_feed")
    landing.deliver(
        "audit_log",
        {
            "audit_log_id": "E1 ",
            "event_timestamp": at("2024-01-03 09:00"),
            "action": "update",
        },
        actor_name=" Made Up ",
        entity_type="visit",
    )
    with stopping("mart_audit_feed"):
        landing.warehouse().refresh("silver_audit_log", "mart_audit_feed")
    landing.warehouse().refresh("silver_audit_log", "mart_audit_feed")

    feed_df = landing.warehouse().read("mart_audit_feed")
    assert rows(feed_df, "event_date event_description_ui") == [
        (date(2024, 1, 3), "Made Up updated VISIT (field)")
    ]
    assert all("event_date=2024-01-03" in file for file in feed_df.inputFiles())


def test_center_with_no_remaining_tasks_retains_last_metrics(landing):
    landing.deliver(
        "task_instance", {"task_instance_id": "T", "care_plan_activity_id": "A"}
    )
    landing.deliver(
        "care_plan_activity", {"care_plan_activity_id": "A", "participant_id": "P"}
    )
    landing.deliver(
        "caregiver_assignment",
        {"assignment_id": "1", "caregiver_id": "G", "participant_id": "P"},
    )
    for day, center in (
        ("2024-01-01", "OLD"),
        ("2024-01-02", None),
        ("2024-01-03", None),
    ):
        landing.deliver(
            "participant", {"participant_id": "P", "center_id": center}, loaded=day
        )
        landing.warehouse().refresh("mart_center_operations")
    assert rows(
        landing.warehouse().read("mart_center_operations"), "center_id total_tasks"
    ) == [("OLD", 1), (None, 1)]


def test_roster_history_keeps_gap_for_returning_participant_after_interruption(
    landing, stopping
):
    for day, status in (
        ("2023-04-01", "ACTIVE"),
        ("2023-08-01", "ON_LEAVE"),
        ("2023-12-01", " active"),
    ):
        landing.deliver(
            "participant", {"participant_id": "P", "program_status": status}, loaded=day
        )
    landing.warehouse().at(at("2023-05-01")).refresh("history_roster")
    with stopping("history_roster"):
        landing.run(roster_history_hard_deletes)

    for _ in range(2):
        assert rows(
            landing.run(roster_history_hard_deletes), "valid_from valid_to end_reason"
        ) == [
            (at("2023-05-01"), at("2023-11-01"), "deleted"),
            (at("2024-02-01"), None, None),
        ]


def test_license_expiry_opens_new_version_but_name_change_does_not(landing):
    caregiver = {"caregiver_id": "G", "license_expiry_date": date(2023, 9, 1)}
    landing.deliver("caregiver", caregiver, last_name="before", loaded="2023-01-01")
    landing.deliver("caregiver", caregiver, last_name="after", loaded="2023-06-01")
    for day in ("2023-05-01", "2023-08-01", "2023-11-01"):
        landing.warehouse().at(at(day)).refresh("history_caregiver")
    assert rows(
        landing.warehouse().publish("dim_caregiver"),
        "valid_from is_license_expired_flag last_name",
    ) == [
        (at("2023-05-01"), False, "Before"),
        (at("2023-11-01"), True, "After"),
    ]


def test_facts_insert_new_id_with_older_load_timestamp(landing):
    for record_id, day in (("EARLY", "2024-01-10"), ("LATE", "2024-01-05")):
        landing.deliver(
            "appointment", APPOINTMENT | {"appointment_id": record_id}, loaded=day
        )
        landing.deliver(
            "transportation",
            {"transport_id": record_id, "participant_id": "P"},
            loaded=day,
        )
        appointments_df = landing.run(fact_appointment)
        landing.warehouse().refresh("silver_trip", "fact_trip")
    assert rows(appointments_df, "appointment_id") == [("EARLY",), ("LATE",)]
    assert rows(landing.warehouse().read("fact_trip"), "transportation_id") == [
        ("EARLY",)
    ]

    landing.warehouse().publish("silver_trip")
    landing.warehouse().refresh("fact_trip")
    assert rows(landing.warehouse().read("fact_trip"), "transportation_id") == [
        ("EARLY",),
        ("LATE",),
    ]


def test_job_uses_new_files_and_as_of_time_instead_of_stale_input(landing):
    visit = {
        "participant_id": "P",
        "visit_date": at("2024-01-30"),
        "follow_up_required": True,
    }
    landing.deliver("clinical_visit", visit, visit_id="V1", follow_up_timeframe_days=7)
    landing.run(silver_visit)
    landing.deliver("clinical_visit", visit, visit_id="V2")
    assert landing.run(fact_visit).count() == 2

    initial_rows = rows(landing.run(follow_up_tracking))
    landing.settings = replace(landing.settings, as_of=at("2024-03-01"))
    assert rows(landing.run(follow_up_tracking)) != initial_rows


@pytest.mark.parametrize(
    ("tables", "untouched"),
    [
        (["fact_appointment"], "2023-03-01"),
        (["silver_appointment", "fact_appointment"], "2023-0[23]-01"),
    ],
)
def test_updated_appointment_rewrites_only_affected_partitions(
    landing, tables, untouched
):
    records = [
        APPOINTMENT | {"appointment_id": f"A{n}", "scheduled_date": at(f"2023-0{n}-09")}
        for n in (1, 2, 3)
    ]
    landing.deliver("appointment", *records, loaded="2024-01-01")
    landing.warehouse().refresh(*tables)
    before = landing.files("fact_appointment")
    landing.deliver("appointment", *records, loaded="2024-01-01")
    landing.warehouse().refresh(*tables)
    assert landing.files("fact_appointment") == before

    landing.deliver("appointment", records[0] | {"scheduled_date": at("2023-02-10")})
    landing.warehouse().refresh(*tables)
    assert rows(
        landing.warehouse().read("fact_appointment"), "month(appointment_date)"
    ) == [(2,), (2,), (3,)]
    assert landing.files("fact_appointment") & before == {
        file for file in before if re.search(untouched, file)
    }


def test_orphaned_caregiver_activity_is_retained_without_repeated_rewrites(landing):
    tasks = (
        {"performed_at": time}
        for time in ("2023-01-09 10:00:00", "2023-02-09 10:00:00", None)
    )
    landing.deliver(
        "task_instance", *tasks, task_instance_id="T", care_plan_activity_id="A"
    )
    landing.deliver(
        "care_plan_activity", {"care_plan_activity_id": "A", "participant_id": "P"}
    )
    landing.deliver("participant")
    landing.deliver("task_template")
    for day, caregiver in (("2024-01-01", "FIRST"), ("2024-01-02", "SECOND")):
        assignment = {
            "assignment_id": "1",
            "caregiver_id": caregiver,
            "participant_id": "P",
        }
        landing.deliver("caregiver_assignment", assignment, loaded=day)
        landing.warehouse().refresh("fact_caregiver_activity")
    before = landing.files("fact_caregiver_activity")
    landing.warehouse().refresh("fact_caregiver_activity")

    activity_df = landing.warehouse().read("fact_caregiver_activity")
    assert rows(activity_df, "caregiver_id") == [("FIRST",)] * 3 + [("SECOND",)] * 3
    assert landing.files("fact_caregiver_activity") == before


def test_center_missing_from_source_is_not_reverted_to_initial_metrics(landing):
    initial_load = {
        "loaded": "2023-03-01",
        "participant_id": "P",
        "care_plan_activity_id": "A",
    }
    landing.deliver("task_instance", {"task_instance_id": "T"}, **initial_load)
    landing.deliver("care_plan_activity", {}, **initial_load)
    landing.deliver(
        "caregiver_assignment",
        {"assignment_id": "1", "caregiver_id": "G"},
        **initial_load,
    )
    landing.deliver("participant", {"center_id": "OLD"}, **initial_load)
    landing.deliver(
        "task_instance",
        *({"task_instance_id": str(n)} for n in range(4)),
        care_plan_activity_id="A",
    )
    landing.run(center_operations_merge)

    landing.deliver("participant", {"participant_id": "P", "center_id": "NEW"})
    landing.warehouse().refresh("mart_center_operations")
    centers_df = landing.run(center_operations_merge)
    assert rows(centers_df, "center_id total_tasks last_run") == [
        ("NEW", 5, 2),
        ("OLD", 5, 2),
    ]


def test_earlier_snapshots_are_backfilled(landing):
    for day, center in (("2023-04-01", "A"), ("2023-09-01", "B")):
        landing.deliver(
            "participant", {"participant_id": "P", "center_id": center}, loaded=day
        )
    landing.run(participant_dimension)
    assert rows(
        landing.run(participant_history_snapshots),
        "record_start_date record_end_date center_id",
    ) == [
        (at("2023-05-01"), at("2023-11-01"), "A"),
        (at("2023-11-01"), None, "B"),
    ]


@pytest.mark.parametrize("stopped_at", ["repair_log", "silver_appointment"])
def test_repair_recovers_from_interruption_and_is_idempotent(
    landing, stopping, stopped_at
):
    tables = {"appointment": "silver_appointment"}
    landing.deliver("appointment", APPOINTMENT, appointment_status="SCHEDULED")
    landing.warehouse().refresh("silver_appointment")
    landing.deliver(
        "appointment",
        APPOINTMENT,
        APPOINTMENT | {"appointment_id": "A2"},
        appointment_status="COMPLETED",
    )
    with stopping(stopped_at):
        repair_late_rows(landing.warehouse(), tables)
    repair_late_rows(landing.warehouse(), tables)
    files = landing.files("silver_appointment")

    assert rows(repair_late_rows(landing.warehouse(), tables), "raw_id defect") == [
        ("A1", "stale"),
        ("A2", "missing"),
    ]
    assert (
        rows(landing.warehouse().read("silver_appointment"), "appointment_status")
        == [("COMPLETED",)] * 2
    )
    assert landing.files("silver_appointment") == files


def test_table_writes_clean_up_scratch_data(landing, spark):
    landing.add_empty_tables()
    scratch_root = Path(new_scratch_dir(spark, "step")).parent
    before = set(scratch_root.glob("step-*"))
    with disable_broadcast_joins(spark):
        landing.warehouse().publish("silver_task", "int_care_team")
        landing.warehouse().refresh("silver_task")
    assert set(scratch_root.glob("step-*")) == before
