"""Tests for the physical plan properties that determine whether a dataset scales."""

import re

import pytest

from careops import Warehouse
from careops.operators.merging import filter_loaded_after
from careops.plans.catalog import BASIC, MAIN, stored
from tests.support import at

UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|BroadcastNestedLoopJoin|EvalPython|InPandas|collect_list|collect_set"
)

# Single-row global aggregates, whose partial results are merged in a single partition.
SINGLE_ROW_TABLES = {
    "mart_hospitalization_summary",
    "mart_dispenser_summary",
    "kpi_participants",
    "kpi_dashboard",
}


@pytest.fixture
def warehouse(spark, data_dir):
    return Warehouse(spark, str(data_dir / "sf0.001"))


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("either_join", ["shuffle"], indirect=True)
def test_plans_avoid_unscalable_operators_single_partitions_and_unbounded_broadcasts(
    warehouse, plan, either_join
):
    names = stored(MAIN | BASIC)
    for name, df in zip(
        names, warehouse.concurrently(warehouse.read, names), strict=True
    ):
        plan_text = plan(df)
        assert not UNSCALABLE_OPERATORS.search(plan_text), name
        assert ("SinglePartition" in plan_text) == (name in SINGLE_ROW_TABLES), name
        for columns in re.findall(
            r"\) BroadcastExchange\nInput \[\d+\]: (.*)", plan_text
        ):
            assert "_busy_key" in columns, name


@pytest.mark.parametrize("either_join", ["shuffle"], indirect=True)
@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("mart_caregiver_weekly", 4, 12),
        ("fact_caregiver_activity", 3, 4),
        ("silver_task", 3, 4),
    ],
)
def test_large_inputs_are_scanned_once_and_not_sorted_for_salting(
    warehouse, plan, either_join, name, scans, shuffles
):
    plan_text = plan(warehouse.read(name))
    assert len(re.findall(r"\) Scan parquet", plan_text)) == scans
    assert len(re.findall(r"\) Exchange\n", plan_text)) <= shuffles
    assert "_slice" not in plan_text


def test_build_parses_tasks_once():
    assert [
        name
        for name, dataset in MAIN.items()
        if "stg_task_instance" in dataset.inputs.split()
    ] == ["int_task"]


def test_mart_prunes_unused_raw_columns(warehouse, plan):
    (columns,) = re.findall(
        "ReadSchema: struct<(.*)>", plan(warehouse.read("mart_trip_performance"))
    )
    assert set(re.findall(r"(\w+):", columns)) == set(
        "transport_id participant_id transport_status scheduled_pickup_time _loaded_at _source_file".split()
    )


def test_unused_columns_of_shared_table_are_pruned(warehouse, plan):
    assert "support_frequency:" not in plan(warehouse.read("int_family_support"))


def test_partial_deduplication_runs_before_shuffle(warehouse, plan):
    plan_text = plan(warehouse.read("silver_visit"))
    assert "row_number(), 1, Partial" in plan_text
    assert len(re.findall(r"\) Exchange\n", plan_text)) == 1


def test_high_water_mark_filter_is_pushed_down_to_scan(warehouse, plan):
    plan_text = plan(
        filter_loaded_after(
            warehouse.read("stg_audit_log"), "loaded_at", at("2024-01-01")
        )
    )
    assert re.search(r"PushedFilters: .*GreaterThan\(_loaded_at", plan_text)
