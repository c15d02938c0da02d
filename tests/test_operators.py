"""Test the generic operators against brute-force reference implementations in plain Python."""

import random
from collections import Counter
from datetime import timedelta

import pytest

from careops.operators.history import (
    apply_snapshot,
    open_versions,
    versions_from_changes,
)
from careops.operators.joins import salted_join
from careops.operators.latest import latest_per_key
from careops.operators.merging import (
    diff_schemas,
    get_high_water_mark,
    filter_loaded_after,
    filter_newer_than_stored,
    upsert,
)
from careops.operators.timeline import asof_join, with_nearest_value
from tests.support import at, sort_rows, rows

START = at("2023-03-11 22:00")


def test_latest_per_key_groups_null_keys_and_treats_null_time_as_latest(spark):
    versions_df = spark.createDataFrame(
        [
            ("a", 1, 1),
            ("a", 2, 1),
            ("a", 2, 2),
            ("a", 2, 2),
            ("b", 9, 1),
            ("b", None, 1),
            (None, 1, 1),
            (None, 3, 1),
        ],
        "id string, time int, file int",
    )
    assert rows(latest_per_key(versions_df, ["id"], ["time", "file"])) == [
        ("a", 2, 2),
        ("b", None, 1),
        (None, 3, 1),
    ]


def test_high_water_mark_is_exclusive_and_empty_target_filters_nothing(spark):
    df = spark.createDataFrame(
        [(START,), (START + timedelta(microseconds=1),)], "stamp timestamp_ntz"
    )
    assert filter_loaded_after(df, "stamp", START).count() == 1
    assert (
        filter_loaded_after(df, "stamp", get_high_water_mark(df, "stamp")).count() == 0
    )
    assert (
        filter_loaded_after(
            df, "stamp", get_high_water_mark(df.filter("false"), "stamp")
        ).count()
        == 2
    )


def test_upsert_matches_null_keys_and_uses_batch_schema(spark):
    stored = spark.createDataFrame(
        [("a", 1, "x"), ("b", 1, "x"), (None, 1, "x")], "id string, n int, old string"
    )
    batch = spark.createDataFrame(
        [("b", 2, True), ("c", 2, True), (None, 2, True)],
        "id string, n long, new boolean",
    )
    assert diff_schemas(stored.schema, batch.schema) == {
        "n": "retyped",
        "old": "removed",
        "new": "added",
    }
    assert rows(upsert(stored, batch, ["id"])) == [
        ("a", 1, None),
        ("b", 2, True),
        ("c", 2, True),
        (None, 2, True),
    ]


def test_filter_newer_than_stored_keeps_only_strictly_newer_rows(spark):
    schema = "id string, time int, file string"
    stored = spark.createDataFrame(
        [("a", 5, "m"), ("b", 5, "m"), ("c", 5, "m"), (None, 5, None)], schema
    )
    batch = spark.createDataFrame(
        [("a", 4, "z"), ("b", 5, "m"), ("c", 5, "n"), ("d", 0, "a"), (None, 5, None)],
        schema,
    )
    assert rows(
        filter_newer_than_stored(batch, stored, ["id"], ["time", "file"]), "id"
    ) == [("c",), ("d",)]


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_plain_join(spark, either_join, how):
    # There are more hot keys than the hot key list can hold, and null is one of them.
    keys = (
        ["hot"] * 300
        + [None] * 80
        + ["unmatched"] * 40
        + [f"k{n % 12}" for n in range(120)]
        + ["rare"]
    )
    left = [(key, n % 3) for n, key in enumerate(keys)]
    right = [("hot", 1), ("hot", 1), ("hot", 2), (None, 3), ("rare", 4), ("unused", 5)]
    right += [(f"k{n}", n) for n in range(12)]
    matches = {
        key: [
            extra for right_key, extra in right if key is not None and right_key == key
        ]
        for key in keys
    }
    expected = [
        (key, n, extra)
        for key, n in left
        for extra in matches[key] or ([None] if how == "left" else [])
    ]

    joined_df = salted_join(
        spark.createDataFrame(left, "id string, n int"),
        spark.createDataFrame(right, "id string, extra int"),
        "id",
        how,
        rows_per_slice=5,
    )
    assert rows(joined_df) == sort_rows(expected)


def test_salted_join_broadcasts_lookup_when_measured_size_is_small(spark, capsys):
    large_df = spark.range(10**9).selectExpr("id % 100 AS key")
    lookup_df = (
        spark.range(100)
        .join(spark.range(10**6), "id")
        .selectExpr("id AS key", "id AS extra")
    )
    salted_join(large_df, lookup_df, "key", measure=True).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


@pytest.fixture
def fixed_partitions(spark):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.enabled")


def _largest_partition_fraction(df) -> float:
    sizes = Counter(
        row[0] for row in df.selectExpr("spark_partition_id()", "*").collect()
    )
    return max(sizes.values()) / sizes.total()


@pytest.mark.parametrize("either_join", ["shuffle"], indirect=True)
def test_hot_key_is_distributed_across_partitions(spark, either_join, fixed_partitions):
    every_minute = "TIMESTAMP_NTZ '2024-01-01' + make_dt_interval(0, 0, id)"
    skewed_df = spark.range(6000).selectExpr("'hot' AS key", f"{every_minute} AS time")
    lookup_df = spark.createDataFrame([("hot", 1)], "key string, extra int")
    assert (
        _largest_partition_fraction(
            salted_join(skewed_df, lookup_df, "key", rows_per_slice=50)
        )
        < 0.35
    )
    same_time_df = spark.range(6000).selectExpr(
        "id", "'hot' AS key", "TIMESTAMP_NTZ '2024-01-01' AS time"
    )
    duplicates_df = skewed_df.selectExpr("key", "to_date(time) AS time").filter(
        "time = '2024-01-01'"
    )
    for df in (skewed_df, same_time_df, duplicates_df):
        assert (
            _largest_partition_fraction(
                with_nearest_value(
                    df, "key", "time", "time", "found", rows_per_slice=50
                )
            )
            < 0.35
        )


@pytest.mark.parametrize("either_join", ["shuffle"], indirect=True)
def test_salted_join_partitioning_is_deterministic_for_any_input_order(
    spark, either_join, fixed_partitions
):
    records = [("hot", n % 40, None) for n in range(200)] + [
        ("hot", None, n % 40) for n in range(200)
    ]
    records += [(f"rare{n}", n, n) for n in range(30)]
    lookup_df = spark.createDataFrame([("hot", 1)], "key string, extra int")

    def get_partition_assignments(seed: int) -> list[tuple]:
        shuffled = random.Random(seed).sample(records, len(records))
        input_df = spark.createDataFrame(shuffled, "key string, a int, b int").coalesce(
            1
        )
        return rows(
            salted_join(input_df, lookup_df, "key", "left", rows_per_slice=10),
            "spark_partition_id() *",
        )

    assert get_partition_assignments(1) == get_partition_assignments(2)


@pytest.mark.parametrize("forward", [False, True])
@pytest.mark.parametrize("inclusive", [False, True])
def test_nearest_value_matches_brute_force_search(
    spark, tmp_path, either_join, forward, inclusive
):
    rng = random.Random(7)
    times = [
        START + timedelta(minutes=20 * n, microseconds=n % 2) for n in range(60)
    ] + [None] * 5
    keys = ["hot"] * 12 + ["a", "b", "c", None]
    timeline = [
        (n, rng.choice(keys), rng.choice(times), rng.choice([None] * 6 + [n]))
        for n in range(300)
    ]

    def find_nearest_value(key, time):
        if key is None or time is None:
            return None
        candidates = [
            ((other_time - time if forward else time - other_time), -value)
            for _, other_key, other_time, value in timeline
            if other_key == key and other_time is not None and value is not None
        ]
        eligible = [
            pair
            for pair in candidates
            if pair[0] > timedelta() or inclusive and not pair[0]
        ]
        return -min(eligible)[1] if eligible else None

    path = str(tmp_path / "timeline")
    spark.createDataFrame(
        timeline, "n int, id string, time timestamp_ntz, reading int"
    ).write.parquet(path)
    options = {"forward": forward, "inclusive": inclusive, "rows_per_slice": 40}
    result_df = with_nearest_value(
        spark.read.parquet(path), "id", "time", "reading", "found", **options
    )
    assert rows(result_df, "n found") == [
        (n, find_nearest_value(key, time)) for n, key, time, _ in timeline
    ]


def test_asof_join_keeps_duplicate_and_unmatched_rows(spark):
    later = START + timedelta(days=400)
    left_df = spark.createDataFrame(
        [("a", later), ("a", later), ("a", None), ("b", later), (None, None)],
        "id string, time timestamp_ntz",
    )
    events_df = spark.createDataFrame(
        [("a", START, 1), ("a", START, 2)], "id string, seen timestamp_ntz, n int"
    )
    joined_df = asof_join(
        left_df,
        events_df,
        "id",
        time="time",
        event_time="seen",
        value="n",
        output="found",
    )
    assert rows(joined_df, "id found") == [
        ("a", 2),
        ("a", 2),
        ("a", None),
        ("b", None),
        (None, None),
    ]


def test_apply_snapshot_handles_inserts_updates_and_deletes(spark):
    schema = "id string, center string, name string"
    earlier = START
    now = START + timedelta(days=1)
    before = [
        ("same", None, "old"),
        ("moved", "C1", "old"),
        ("cleared", "C1", "old"),
        ("gone", None, "old"),
    ]
    after = [
        ("same", None, "new"),
        ("moved", "C2", "new"),
        ("cleared", None, "new"),
        ("joined", None, "new"),
    ]
    current_df = open_versions(spark.createDataFrame(before, schema), "id", earlier)

    versions_df = apply_snapshot(
        current_df, spark.createDataFrame(after, schema), "id", ["center"], now
    )
    assert rows(versions_df, "id valid_from valid_to is_current end_reason name") == [
        ("cleared", earlier, now, False, "changed", "old"),
        ("cleared", now, None, True, None, "new"),
        ("gone", earlier, now, False, "deleted", "old"),
        ("joined", now, None, True, None, "new"),
        ("moved", earlier, now, False, "changed", "old"),
        ("moved", now, None, True, None, "new"),
        ("same", earlier, None, True, None, "old"),
    ]


def test_versions_open_only_on_state_change(spark):
    days = [START + timedelta(days=n) for n in range(5)]
    changelog_df = spark.createDataFrame(
        [
            ("a", day, state)
            for day, state in zip(days, [None, None, "x", "x", None], strict=True)
        ],
        "id string, time timestamp_ntz, status string",
    )
    assert rows(versions_from_changes(changelog_df, "id", "time", ["status"])) == [
        ("a", days[0], days[2], False, None),
        ("a", days[2], days[4], False, "x"),
        ("a", days[4], None, True, None),
    ]
