"""Test that incrementally patched facts and marts match a full rebuild without reading or writing unaffected data."""

import random
import shutil
from dataclasses import replace
from datetime import date
from decimal import Decimal
from pathlib import Path
from urllib.parse import unquote, urlparse

import pytest

from careops import Warehouse
from careops.plans.catalog import DATASETS, MAIN, stored, with_inputs
from careops.plans.datasets import Table
from careops.plans.patches import AdditiveMart, SingleInputTable
from tests.support import at, rows

PATCHED_TABLES = [
    name for name, dataset in MAIN.items() if isinstance(dataset, SingleInputTable)
]
VISIT_TABLES = ["silver_visit", "fact_visit", "fact_provider_day", "fact_follow_up"]


def assert_matches_full_rebuild(
    warehouse: Warehouse, raw_dir: str, names: list[str]
) -> None:
    fresh_warehouse = Warehouse(warehouse.spark, raw_dir).at(warehouse.settings.as_of)

    def assert_table_matches(name: str) -> None:
        expected_df = fresh_warehouse.read(name)
        actual_df = warehouse.read(name).select(expected_df.columns)
        assert (actual_df.dtypes, rows(actual_df)) == (
            expected_df.dtypes,
            rows(expected_df),
        ), name

    warehouse.concurrently(assert_table_matches, names)


@pytest.fixture
def only_patching(monkeypatch):
    """Fail the test if a patched table is fully rebuilt after its initial load."""
    original_rebuild = Table.rebuild

    def guarded_rebuild(dataset, source, table, **kwargs):
        assert not (
            isinstance(dataset, SingleInputTable) and table.exists()
        ), f"{table.name} was computed in full"
        original_rebuild(dataset, source, table, **kwargs)

    monkeypatch.setattr(Table, "rebuild", guarded_rebuild)


def visit(month: int, **overrides) -> dict:
    """Return a record for a 30-minute visit on the 9th of the month, with a follow-up due on the 19th."""
    fields = {
        "visit_id": f"V{month}",
        "visit_date": at(f"2023-0{month}-09"),
        "visit_duration_minutes": 30,
    }
    return (
        {
            "participant_id": "P",
            "follow_up_required": True,
            "follow_up_timeframe_days": 10,
        }
        | fields
        | overrides
    )


@pytest.fixture
def visited(landing):
    for month in (1, 2, 3):
        landing.deliver("clinical_visit", visit(month), loaded=f"2023-0{month}-10")
    landing.warehouse().refresh(*VISIT_TABLES)
    return landing


def test_additive_marts_have_key_columns_followed_by_exact_numeric_sums(
    spark, data_dir
):
    warehouse = Warehouse(spark, str(data_dir / "sf0.001"))
    for name, mart in (
        (name, mart) for name, mart in MAIN.items() if isinstance(mart, AdditiveMart)
    ):
        key_cols, sums_df = mart.key.split(), mart.transform(
            warehouse.current(mart.inputs)
        )
        assert sums_df.columns[: len(key_cols)] == key_cols, name
        assert all(
            dtype.startswith(("bigint", "decimal"))
            for _, dtype in sums_df.dtypes[len(key_cols) :]
        ), name
        assert mart.aged == mart.follows_clock and bool(mart.period) == bool(
            mart.layout.partition_by
        ), name


def test_patches_match_full_rebuild_for_random_batches_and_varying_as_of_times(
    landing, only_patching
):
    pick = random.Random(7).choice
    times = [at("2023-12-31 23:30"), at("2024-01-01"), at("2024-01-20 10:00"), None]
    ids = ["1", "2", "3", "a", "A", "a ", "b", "B"]
    flags = [True, False, None]
    shared_fields = {"participant_id": "PpQR", "center_id": ["X", "Y", None]}
    choices_by_feed = {
        "clinical_visit": {
            "visit_id": ids,
            "caregiver_id": ["G", "H", None],
            "visit_date": times,
            "visit_duration_minutes": [-5, 5, 90, None, None],
            "location_type": ["ER", "HOME"],
            "vitals_heart_rate": [40, 70, None],
            "follow_up_required": [True, *flags],
            "follow_up_timeframe_days": [0, 1, 9, 30],
        },
        "medication": {
            "medication_id": ids,
            "medication_status": ["ACTIVE", None],
            "start_date": [date(2024, 1, 1)],
            "end_date": [date(2024, 1, 5), None],
            "total_cost": [
                Decimal("-0.10"),
                Decimal("0.10"),
                Decimal("999.99"),
                None,
                None,
            ],
            "is_controlled_substance": flags,
        },
        "meal_delivery": {
            "meal_delivery_id": ids,
            "meal_type": ["LUNCH", "SNACK", None],
            "delivery_status": ["DELIVERED", "REFUSED", None],
            "meal_date": [date(2024, 1, 1), date(2024, 1, 2), None],
            "delivered_at": times,
        },
        "transportation": {
            "transport_id": ids,
            "scheduled_pickup_time": times,
            "transport_status": ["COMPLETED", ""],
        },
        "notification": {
            "notification_id": ids,
            "delivery_status": ["DELIVERED", "READ", "FAILED"],
            "scheduled_send_at": times,
            "sent_at": times,
            "read_at": times,
        },
    }
    runs = {
        "2023-11-01": "2024-01-01",
        "2023-12-01": "2024-02-01",
        "2023-12-02": "2024-01-10",
    }
    for load_date, as_of in runs.items():
        for feed, fields in choices_by_feed.items():
            records = (
                {
                    field: pick(values)
                    for field, values in (fields | shared_fields).items()
                }
                for _ in range(8)
            )
            landing.deliver(
                feed,
                *{next(iter(row.values())): row for row in records}.values(),
                loaded=load_date,
            )
        warehouse = landing.warehouse().at(at(as_of))
        warehouse.refresh(*stored(with_inputs(PATCHED_TABLES)))
    assert_matches_full_rebuild(warehouse, landing.raw_dir, PATCHED_TABLES)


def test_corrected_visit_reads_and_rewrites_only_affected_partitions(
    visited, only_patching
):
    visited.deliver("clinical_visit", visit(2, visit_date=at("2023-05-09")))
    visited.warehouse().refresh("silver_visit")
    before = visited.files("fact_visit", "fact_provider_day")

    # Temporarily corrupt the unaffected month partitions so that any scan of them fails.
    files = (
        Path(unquote(urlparse(file).path))
        for file in visited.files("silver_visit", "fact_visit")
    )
    backups = {
        file: file.read_bytes()
        for file in files
        if file.parent.name.endswith(("2023-01-01", "2023-03-01"))
    }
    for file, content in backups.items():
        file.write_bytes(bytes(len(content)))
    visited.warehouse().refresh(*VISIT_TABLES)
    for file, content in backups.items():
        file.write_bytes(content)

    rewritten = {
        Path(file).parent.name
        for file in before ^ visited.files("fact_visit", "fact_provider_day")
    }
    assert len(backups) == 4
    assert rewritten == {
        "load_month=2023-02-01",
        "load_month=2024-01-01",
        "month=2023-02-01",
        "month=2023-05-01",
    }
    assert_matches_full_rebuild(visited.warehouse(), visited.raw_dir, VISIT_TABLES[1:])


def test_retracting_last_value_makes_sum_null_without_rewriting_other_marts(
    visited, only_patching
):
    before = visited.files("fact_follow_up")
    visited.deliver("clinical_visit", visit(2, visit_duration_minutes=None))
    visited.warehouse().refresh(*VISIT_TABLES)
    assert rows(visited.warehouse().read("fact_provider_day"), "total_minutes") == [
        (30,),
        (30,),
        (None,),
    ]
    assert visited.files("fact_follow_up") == before


def test_overdue_counts_update_when_as_of_time_moves_forward_or_backward(
    visited, only_patching
):
    for as_of, overdue in {
        "2023-02-19": 1,
        "2023-02-20": 2,
        "2023-01-19 23:59": 0,
        "2023-03-20": 3,
    }.items():
        visited.warehouse().at(at(as_of)).refresh("fact_follow_up")
        assert rows(
            visited.warehouse().read("fact_follow_up"),
            "total_followups overdue_followups",
        ) == [(3, overdue)]


def test_interrupted_patch_recovers_on_next_run_without_double_counting(
    visited, stopping, only_patching
):
    visited.deliver("clinical_visit", visit(1, participant_id="Q"), loaded="2024-01-02")
    with stopping("fact_follow_up"):
        visited.warehouse().at(at("2023-02-01")).refresh(*VISIT_TABLES)
    visited.deliver(
        "clinical_visit", visit(1, participant_id="R"), visit(4), loaded="2024-01-03"
    )
    visited.warehouse().refresh(*VISIT_TABLES)
    assert rows(
        visited.warehouse().read("fact_follow_up"), "participant_id overdue_followups"
    ) == [("P", 3), ("R", 1)]


def test_deletes_in_rebuilt_input_propagate_downstream(
    landing, tmp_path, only_patching
):
    names = ["fact_meal_delivery", "mart_meal_delivery", "dim_meal"]
    for day, meal_type in enumerate(("LUNCH", "SNACK"), start=1):
        landing.raw_dir = str(tmp_path / meal_type)
        meal = {
            "meal_delivery_id": meal_type,
            "meal_type": meal_type,
            "meal_date": date(2024, 1, day),
        }
        landing.deliver("meal_delivery", meal, participant_id="P")
        landing.warehouse().update("silver_meal_delivery")
        landing.warehouse().refresh(*names)
    assert_matches_full_rebuild(landing.warehouse(), landing.raw_dir, names)


@pytest.mark.parametrize("obstacle", ["housekeeping", "other columns"])
def test_falls_back_to_full_rebuild_when_table_cannot_be_patched(
    visited, monkeypatch, obstacle
):
    visited.deliver("clinical_visit", visit(2, visit_duration_minutes=45))
    visited.warehouse().refresh("silver_visit", "fact_visit")
    if obstacle == "housekeeping":
        for folder in visited.warehouse().table("fact_visit").superseded_folders():
            shutil.rmtree(folder)
    else:
        wider_mart = replace(
            DATASETS["fact_provider_day"],
            rates=lambda df: df.selectExpr("*", "total_minutes / 60 h"),
        )
        monkeypatch.setitem(DATASETS, "fact_provider_day", wider_mart)
    visited.warehouse().refresh("fact_provider_day")
    assert_matches_full_rebuild(
        visited.warehouse(), visited.raw_dir, ["fact_provider_day"]
    )
