"""Tests for driver and task memory safeguards in large refreshes, using small datasets and low thresholds."""

from collections import Counter
from pathlib import Path
from uuid import uuid4

import pytest
from pyspark.sql import DataFrameWriter

from careops.operators.joins import salted_join
from careops.operators.merging import matching, not_matching
from careops.operators.quality import NOT_NULL, UNIQUE, Check, find_violations
from careops.operators.running import with_preceding_aggregates
from careops.plans.catalog import DATASETS
from careops.plans.repair import repair_late_rows
from careops.sources.files import Folder
from careops.sources.tables import StoredTable
from tests.support import rows, setting, disable_broadcast_joins

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


@pytest.fixture
def numbered(spark, tmp_path):
    """Create DataFrames from expressions over ``id``, backed by Parquet so that Spark has size statistics."""

    def create_parquet_df(num_rows: int, *exprs: str):
        path = str(tmp_path / uuid4().hex)
        spark.range(0, num_rows, 1, 1).selectExpr(*exprs).write.parquet(path)
        return spark.read.parquet(path)

    return create_parquet_df


def get_executed_plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    ("keep", "expected"), [(matching, 20_000), (not_matching, 10_000)]
)
def test_keys_small_on_disk_but_large_in_memory_are_not_broadcast(
    spark, numbered, keep, expected
):
    target_df, source_df, small_df = (
        numbered(count, "concat('ID-', id) AS key") for count in (30_000, 20_000, 5)
    )
    with setting(spark, BROADCAST_THRESHOLD_KEY, "256k"):
        filtered_df = keep(target_df, source_df, ["key"])
        assert "BroadcastExchange" not in get_executed_plan(filtered_df)
        assert filtered_df.count() == expected
        assert "BroadcastExchange" in get_executed_plan(
            keep(target_df, small_df, ["key"])
        )


def test_large_lookup_is_not_broadcast_for_similarly_sized_input(spark, numbered):
    lookup_df = numbered(20_000, "concat('ID-', id) AS key", "id % 2 AS extra")
    source_df = numbered(20_000, "concat('ID-', 2 * id) AS key")
    with setting(spark, BROADCAST_THRESHOLD_KEY, "256k"):
        joined_df = salted_join(source_df, lookup_df, "key", "left", measure=True)
        assert "BroadcastExchange" not in get_executed_plan(joined_df)
        assert rows(joined_df, "count(*) count(extra)") == [(20_000, 10_000)]


def count_shuffled_rows(df) -> int:
    """Execute the query and return the total shuffle records written. Requires a non-adaptive plan."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            sum_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())


def test_large_merge_does_not_shuffle_unchanged_rows(
    spark, numbered, tmp_path, monkeypatch
):
    key_exprs = (
        "nullif(concat('PLAN-', id DIV 4), 'PLAN-0') AS plan",
        "id % 4 AS part",
    )
    table = StoredTable(Folder(spark, str(tmp_path)), "credits")
    table.replace(numbered(20_000, *key_exprs, "0 AS version"))
    original_write, shuffle_counts = table._write, []

    def write_and_count_shuffled_rows(df):
        shuffle_counts.append(count_shuffled_rows(df))
        return original_write(df)

    monkeypatch.setattr(table, "_write", write_and_count_shuffled_rows)
    with disable_broadcast_joins(spark), setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        table.merge(
            numbered(400, *key_exprs, "1 AS version").filter("part < 3"),
            ["plan", "part"],
        )

    assert sum(shuffle_counts) < 2_000
    assert rows(table.read()) == rows(
        numbered(20_000, *key_exprs, "if(id < 400 AND id % 4 < 3, 1, 0) AS version")
    )


def test_repair_shuffles_ids_once_and_full_rows_only_for_late_records(
    spark, landing, monkeypatch
):
    trips = [{"transport_id": f"T{n}"} for n in range(3_000)]
    landing.deliver("transportation", *trips, {"transport_id": " "}, participant_id="P")
    landing.warehouse().refresh("silver_trip")
    landing.deliver(
        "transportation", trips[0], {"transport_id": "LATE"}, participant_id="Q"
    )
    landing.deliver(
        "transportation", trips[1], participant_id="OUTDATED", loaded="2024-01-01"
    )
    shuffle_counts = Counter()
    original_write = DataFrameWriter.parquet

    def write_and_count_shuffled_rows(writer, path, **options):
        shuffle_counts[
            "silver_trip" if "/silver_trip/" in path else "search"
        ] += count_shuffled_rows(writer._df)
        original_write(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_count_shuffled_rows)
    with disable_broadcast_joins(spark), setting(
        spark, "spark.sql.adaptive.enabled", "false"
    ):
        repair_log_df = repair_late_rows(
            landing.warehouse(), {"transportation": "silver_trip"}
        )

    assert shuffle_counts["search"] < 6_500 and shuffle_counts["silver_trip"] < 500
    assert rows(repair_log_df, "raw_id defect") == [
        ("LATE", "missing"),
        ("T0", "stale"),
    ]
    repaired_df = landing.warehouse().read("silver_trip")
    assert rows(repaired_df.groupBy("participant_id").count()) == [
        ("P", 2_999),
        ("Q", 2),
    ]


@pytest.fixture
def busy_warehouse(landing, numbered):
    """Return a warehouse with 20,000 tasks across 5,000 activities and two caregivers per participant."""
    activity_expr = "concat('PLAN-', id % 5000) AS care_plan_activity_id"
    participant_expr = "concat('P-', id % 5000) AS participant_id"
    task_exprs = (
        "concat('T-', id) AS task_instance_id",
        "TIMESTAMP_NTZ '2023-01-09 10:00:00' AS performed_at",
    )
    template_expr = "'W' AS task_template_id"
    caregiver_exprs = (
        "concat('G-', id) AS caregiver_id",
        "'A' AS center_id",
        "true AS is_active_flag",
    )
    landing.add_empty_tables()
    return landing.warehouse().using(
        {
            "int_task": numbered(
                20_000,
                activity_expr,
                template_expr,
                *task_exprs,
                "30 AS actual_duration_minutes",
            ).selectExpr(
                "*",
                "'TEST' AS source_system",
                "performed_at AS loaded_at",
                "'tasks.csv' AS source_file",
            ),
            "int_task_template": numbered(
                1, template_expr, "'Wash' AS task_name", "'CARE' AS task_category"
            ),
            "silver_care_plan_activity": numbered(
                5_000, activity_expr, participant_expr
            ),
            "int_care_team": numbered(10_000, participant_expr, *caregiver_exprs),
        }
    )


def test_caregiver_activity_row_is_smaller_on_disk_than_its_hex_key(
    busy_warehouse, landing
):
    assert busy_warehouse.publish("fact_caregiver_activity").count() == 40_000
    assert (
        sum(
            file.stat().st_size
            for file in Path(landing.settings.warehouse_dir).rglob("*.parquet")
        )
        < 40_000 * 64
    )


def test_running_total_parallelism_scales_with_input_size(spark, numbered):
    events_df = numbered(40_000, "if(id % 10 = 0, 0, id % 1000) AS key", "id AS place")
    with disable_broadcast_joins(spark), setting(spark, MAX_PARTITION_BYTES_KEY, "64k"):
        running_totals_df = with_preceding_aggregates(
            events_df, "key", "place", earlier=("sum", "1")
        )
        results = rows(
            running_totals_df, "place coalesce(earlier,0) spark_partition_id()"
        )
    assert [total for _, total, _ in results] == [
        n // 1000 if n % 10 else n // 10 for n in range(40_000)
    ]
    assert max(Counter(partition_id for *_, partition_id in results).values()) < 4_000


def test_weekly_totals_refresh_incrementally_without_broadcast(
    spark, busy_warehouse, monkeypatch
):
    changelog = "int_caregiver_days"
    weekly_mart = "mart_caregiver_weekly"
    busy_warehouse.refresh(changelog, weekly_mart)
    original_write, plans = StoredTable._write, []

    def write_and_capture_plan(table, df):
        plans.append(get_executed_plan(df))
        return original_write(table, df)

    monkeypatch.setattr(StoredTable, "_write", write_and_capture_plan)
    with setting(spark, BROADCAST_THRESHOLD_KEY, "256k"):
        changes_df = DATASETS[changelog].stored_form(
            DATASETS[changelog].compute(busy_warehouse), busy_warehouse.settings
        )
        busy_warehouse.table(changelog).append(changes_df)
        busy_warehouse.refresh(weekly_mart)

    assert plans and not any("BroadcastExchange" in plan for plan in plans)
    assert rows(
        busy_warehouse.read(weekly_mart), "count(*) min(weekly_tasks) max(weekly_tasks)"
    ) == [(10_000, 8, 8)]


def test_caregiver_activity_parallelism_scales_with_input_size(
    spark, busy_warehouse, either_join
):
    with setting(spark, MAX_PARTITION_BYTES_KEY, "64k"):
        results = rows(
            busy_warehouse.read("fact_caregiver_activity"),
            "caregiver_activity_sk spark_partition_id()",
        )
    assert len(results) == len({key for key, _ in results}) == 40_000
    assert max(Counter(partition_id for _, partition_id in results).values()) < 2_000


def test_quality_checks_exclude_check_name_from_shuffle_keys(numbered):
    visits_df = numbered(1_000, "nullif(least(id, 998), 0) AS visit_id")
    violations_df = find_violations(
        {"visits": visits_df},
        [Check("visits", "visit_id", check_type) for check_type in (NOT_NULL, UNIQUE)],
    )
    shuffles = [
        line
        for line in get_executed_plan(violations_df).splitlines()
        if "Exchange hashpartitioning" in line
    ]
    assert shuffles and not any("check_name" in line for line in shuffles)
    assert rows(violations_df) == [
        ("visits", "visit_id", NOT_NULL, None, 1),
        ("visits", "visit_id", UNIQUE, "998", 2),
    ]
