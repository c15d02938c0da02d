"""Tests for stored tables: atomic writes, merges that minimize rewrites, and storage layouts."""

import shutil
from datetime import date
from pathlib import Path
from urllib.parse import unquote, urlparse

import pyarrow.parquet as pq
import pytest

from careops.operators.merging import build_key_predicate
from careops.sources.files import Folder
from careops.sources.tables import UNPARTITIONED, Layout, StoredTable
from tests.support import rows, count_scanned_rows

DAILY_PARTITION_LAYOUT = Layout(partition_by="day", gather=True)
MONDAY = date(2024, 1, 1)
TUESDAY = date(2024, 1, 2)
FRIDAY = date(2024, 1, 5)


@pytest.fixture
def open_table(spark, tmp_path):
    return lambda layout=UNPARTITIONED: StoredTable(
        Folder(spark, str(tmp_path / "ware house")), "events", layout
    )


@pytest.fixture
def events(spark):
    return lambda *records: spark.createDataFrame(
        list(records), "id string, day date, n int"
    ).coalesce(1)


def _files(table: StoredTable) -> set[Path]:
    return {Path(unquote(urlparse(file).path)) for file in table.read().inputFiles()}


def test_reading_unwritten_table_raises_file_not_found(open_table):
    assert not open_table().exists()
    with pytest.raises(FileNotFoundError, match="events has not been written"):
        open_table().read()


def test_failed_write_preserves_previous_version(open_table, events):
    open_table().replace(events(("a", MONDAY, 1)), build="first")
    with pytest.raises(Exception, match="stopped"):
        open_table().replace(
            events(("b", MONDAY, 2)).filter("assert_true(n < 0, 'stopped') IS NULL"),
            build="second",
        )
    assert rows(open_table().read()) == [("a", MONDAY, 1)]
    assert open_table().note("build") == "first"


def test_stale_writer_fails_without_overwriting_concurrent_commit(
    open_table, events, monkeypatch
):
    open_table().replace(events(("a", MONDAY, 1)))
    original_arrange = Layout.arrange

    def arrange_with_concurrent_append(layout, df):
        monkeypatch.undo()
        open_table().append(events(("b", MONDAY, 2)))
        return original_arrange(layout, df)

    monkeypatch.setattr(Layout, "arrange", arrange_with_concurrent_append)
    with pytest.raises(FileExistsError):
        open_table().merge(events(("c", MONDAY, 3)), ["id"])
    assert rows(open_table().read(), "id") == [("a",), ("b",)]


def test_merge_with_duplicate_keys_replaces_all_matching_rows(open_table, events):
    table = open_table()
    table.replace(events(("a", MONDAY, 1), ("a", MONDAY, 1), ("b", MONDAY, 1)))
    table.merge(
        events(("a", MONDAY, 2), ("a", MONDAY, 3), ("a", MONDAY, 3)),
        ["id"],
        repeated_keys=True,
    )
    assert rows(table.read(), "id n") == [("a", 2), ("a", 3), ("a", 3), ("b", 1)]


def test_overwriting_table_from_itself_preserves_earlier_snapshot(open_table, events):
    table = open_table()
    table.replace(events(("a", MONDAY, 1)))
    snapshot_df = table.read()
    open_table().replace(snapshot_df.selectExpr("id", "day", "n + 1 AS n"))
    assert (rows(snapshot_df, "n"), rows(table.read(), "n")) == ([(1,)], [(2,)])


def test_merge_rewrites_only_partitions_with_matched_rows(open_table, events):
    table = open_table(DAILY_PARTITION_LAYOUT)
    table.merge(
        events(("a", MONDAY, 1), ("b", TUESDAY, 1), ("c", None, 1), (None, None, 1)),
        ["id"],
    )
    files_before = _files(table)

    batch_df = events(("b", FRIDAY, 2), (None, MONDAY, 2))
    expected_rows = [
        ("a", MONDAY, 1),
        ("b", FRIDAY, 2),
        ("c", None, 1),
        (None, MONDAY, 2),
    ]
    for _ in range(2):
        table.merge(batch_df, ["id"])
        assert rows(open_table(DAILY_PARTITION_LAYOUT).read()) == expected_rows
    assert [file.parent.name for file in files_before & _files(table)] == [
        "day=2024-01-01"
    ]
    assert all(file.exists() for file in files_before)


def test_superseded_folders_contain_exactly_the_unreferenced_files(
    open_table, events, tmp_path
):
    table = open_table(DAILY_PARTITION_LAYOUT)
    table.replace(events(("z", FRIDAY, 0)))
    table.replace(events(("a", MONDAY, 1), ("b", TUESDAY, 1)))
    table.merge(events(("b", TUESDAY, 2)), ["id"])
    superseded_files = {
        file
        for folder in table.superseded_folders()
        for file in Path(folder).rglob("*.parquet")
    }
    assert superseded_files == set(tmp_path.rglob("*.parquet")) - _files(table)


def test_merge_applies_schema_change_to_all_files(open_table, events):
    table = open_table()
    table.replace(events(("a", MONDAY, 1)))
    table.merge(
        events(("b", MONDAY, 2)).selectExpr("id", "n", "true AS urgent"), ["id"]
    )
    assert rows(table.read()) == [("a", 1, None), ("b", 2, True)]
    assert {tuple(pq.read_schema(file).names) for file in _files(table)} == {
        ("id", "n", "urgent")
    }


def test_merge_applies_new_partition_layout(open_table, events):
    open_table().replace(events(("a", MONDAY, 1)))
    open_table(DAILY_PARTITION_LAYOUT).merge(events(("b", TUESDAY, 2)), ["id"])
    assert {
        file.parent.name for file in _files(open_table(DAILY_PARTITION_LAYOUT))
    } == {"day=2024-01-01", "day=2024-01-02"}


def test_partitioned_table_can_be_empty(open_table, events):
    table = open_table(DAILY_PARTITION_LAYOUT)
    table.replace(events())
    table.merge(events(), ["id"])
    assert (table.read().columns, rows(table.read())) == (["id", "day", "n"], [])


def test_compaction_reduces_file_count_and_preserves_rows_and_metadata(
    open_table, events
):
    table = open_table()
    for n in range(3):
        table.append(events((str(n), MONDAY, n)), last=str(n))
    table.compact()
    assert (len(_files(table)), rows(table.read(), "n"), table.note("last")) == (
        1,
        [(0,), (1,), (2,)],
        "2",
    )


def test_clustered_files_have_sorted_non_overlapping_key_ranges(spark, open_table):
    table = open_table(Layout(cluster_by=("key",)))
    table.replace(spark.range(400_000).selectExpr("xxhash64(id) AS key"))
    keys_per_file = sorted(
        pq.ParquetFile(file).read()["key"].to_pylist() for file in _files(table)
    )
    keys = [key for file_keys in keys_per_file for key in file_keys]
    assert len(keys_per_file) > 1
    assert keys == sorted(keys)


def test_changes_since_version_come_from_rewritten_folders(open_table, events):
    table = open_table(DAILY_PARTITION_LAYOUT)
    table.replace(events(("a", MONDAY, 1), ("b", TUESDAY, 1)))
    initial_version = table.edition
    table.annotate(seen="yes")
    assert table.edition == initial_version

    table.append(events(("c", TUESDAY, 1)))
    assert table.since(initial_version).is_append
    table.merge(events(("b", FRIDAY, 2)), ["id"])
    change = table.since(initial_version)
    actual_rows = [
        rows(df, "id n") for df in (change.before, change.removed, change.added)
    ]
    assert (
        actual_rows == [[("a", 1), ("b", 1)], [("b", 1)], [("b", 2), ("c", 1)]]
        and not change.is_append
    )

    assert (
        table.since("") is None
        and table.since("1-of another table") is None
        and table.since("99-x") is None
    )
    for folder in table.superseded_folders():
        shutil.rmtree(folder)
    assert table.since(initial_version) is None


@pytest.mark.parametrize("most_keys", [2, 100])
def test_key_predicate_matches_all_batch_keys(events, most_keys):
    batch_keys = [None, "", "it's", "${env:HOME}", "back\\slash", "é😀"]
    target_df = events(*((key, None, 0) for key in [*batch_keys, "😀 outside"]))
    predicate = build_key_predicate(
        events(*((key, None, 0) for key in batch_keys)), "id", most_keys
    )
    assert {row.id for row in target_df.filter(predicate).collect()} == set(batch_keys)
    assert target_df.filter(build_key_predicate(events(), "id")).isEmpty()


def test_rows_scanned_for_small_batch_stay_bounded_as_table_grows_tenfold(
    spark, open_table, events
):
    table = open_table(Layout(partition_by="day", lookup_by="id"))
    scanned_row_counts = []
    batch_df = events(*((f"T-{n * 37}", None, 0) for n in range(3)), ("T-new", None, 0))
    for num_rows in (60_000, 600_000):
        ids_df = spark.range(0, num_rows, numPartitions=4)
        table.replace(
            ids_df.selectExpr(
                "'T-' || id AS id", "date_add(DATE '2024-01-01', int(id % 3)) AS day"
            )
        )
        matched_df = table.read().filter(build_key_predicate(batch_df, "id"))
        scanned_row_counts.append(count_scanned_rows(matched_df))
        assert matched_df.count() == 3
    # The scan reads at most one Parquet page per key from each of the three files that contain a match.
    assert max(scanned_row_counts) <= 4 * 3 * 2000
