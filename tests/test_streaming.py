"""Streaming results must converge to the batch result regardless of arrival order or interruptions."""

import os
import random
import re
from collections.abc import Iterator
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from careops.jobs import load_expected_sql, streams
from careops.plans.catalog import get_layout
from careops.sources.feeds import FEEDS
from careops.streaming import sinks
from careops.streaming.runner import process_available_files, start
from tests.support import assert_matches_sql, at, rows

# (sink class, job, last table written in each micro-batch)
STREAMS = [
    (sinks.CurrentTrips, streams.stream_trip_upsert, "live_trip"),
    (sinks.AuditFeed, streams.stream_audit_feed, "live_audit_feed"),
    (
        sinks.CenterNotifications,
        streams.stream_center_notifications_daily,
        "live_notification",
    ),
    (sinks.HourlyPhiAccess, streams.stream_phi_access_hourly, "live_phi_access_hourly"),
    (
        sinks.ParticipantChanges,
        streams.stream_participant_changes,
        "live_participant_history",
    ),
]


@pytest.mark.parametrize(("sink", "job", "last_table"), STREAMS)
def test_matches_batch_after_reordering_redelivery_and_restart(
    landing, data_dir, stopping, sink, job, last_table
):
    table_name = FEEDS[sink.feed].table
    feed = pq.read_table(data_dir / "sf0.01" / f"{table_name}.parquet")
    shuffled_indices = random.Random(11).sample(range(feed.num_rows), feed.num_rows)
    first_batch, second_batch, third_batch = (
        feed.take(shuffled_indices[offset::3]) for offset in range(3)
    )

    landing.add_file(table_name, first_batch)
    landing.run(job)
    landing.add_file(table_name, second_batch)
    with stopping(last_table):
        landing.run(job)
    landing.add_file(table_name, third_batch)
    landing.add_file(table_name, first_batch)
    warehouse = landing.warehouse()
    process_available_files(warehouse, sink(warehouse), max_files_per_batch=1)

    assert_matches_sql(
        landing.run(job), load_expected_sql()[job.__name__], data_dir / "sf0.01"
    )


def iter_table_scans(df: DataFrame) -> Iterator[tuple[str, bool]]:
    """Yield each sink table scan's table name and whether it uses partition pruning or key predicate pushdown."""
    leaves = df._jdf.queryExecution().sparkPlan().collectLeaves()
    for leaf in map(leaves.apply, range(leaves.size())):
        if leaf.getClass().getSimpleName() == "FileSourceScanExec":
            if table_match := re.search(
                r"/(live_\w+)/data/", leaf.relation().location().rootPaths().toString()
            ):
                key = get_layout(table_match[1]).lookup_by
                has_key_filter = bool(
                    re.search(
                        rf"\b(In|EqualTo)\({key},",
                        leaf.metadata().apply("PushedFilters"),
                    )
                )
                yield table_match[
                    1
                ], leaf.partitionFilters().nonEmpty() or has_key_filter


@pytest.mark.parametrize("sink", sinks.SINKS.values())
def test_micro_batch_avoids_full_table_scans(landing, data_dir, monkeypatch, sink):
    table_name = FEEDS[sink.feed].table
    warehouse = landing.warehouse()
    scans = []
    feed = pq.read_table(data_dir / "sf0.001" / f"{table_name}.parquet")
    landing.add_file(table_name, feed[::2])
    process_available_files(warehouse, sink(warehouse))

    def record_scans(action):
        def wrapper(target, *args, **kwargs):
            scans.extend(
                iter_table_scans(
                    target if isinstance(target, DataFrame) else target._df
                )
            )
            return action(target, *args, **kwargs)

        return wrapper

    monkeypatch.setattr(
        DataFrameWriter, "parquet", record_scans(DataFrameWriter.parquet)
    )
    monkeypatch.setattr(DataFrame, "collect", record_scans(DataFrame.collect))
    landing.add_file(table_name, feed[1::2])
    process_available_files(warehouse, sink(warehouse))

    assert scans and [name for name, is_pruned in scans if not is_pruned] == []


def test_aggregate_row_is_deleted_when_last_notification_changes_group(landing):
    landing.deliver(
        "notification", {"notification_id": "N", "center_id": "A"}, loaded="2024-01-01"
    )
    assert rows(
        landing.run(streams.stream_center_notifications_daily), "metric_date center_id"
    ) == [(None, "A")]
    landing.deliver(
        "notification",
        {"notification_id": "N", "center_id": "B", "sent_at": at("2024-01-02 08:00")},
    )
    updated_df = landing.run(streams.stream_center_notifications_daily)
    assert rows(updated_df, "metric_date center_id") == [(date(2024, 1, 2), "B")]


def test_late_arriving_record_backdates_valid_from(landing):
    for load_date, center_id in (
        ("2024-01-01", "A"),
        ("2024-01-09", "B"),
        ("2024-01-05", "B"),
    ):
        landing.deliver(
            "participant",
            {"participant_id": "P", "center_id": center_id},
            loaded=load_date,
        )
        history_df = landing.run(streams.stream_participant_changes)
    assert rows(history_df, "valid_from valid_to center_id") == [
        (at("2024-01-01"), at("2024-01-05"), "A"),
        (at("2024-01-05"), None, "B"),
    ]


def test_stream_starts_with_empty_source_directory(landing):
    Path(landing.raw_dir, "raw_transportation.parquet").mkdir(parents=True)
    assert landing.run(streams.stream_trip_upsert).count() == 0
    landing.deliver("transportation", {"transport_id": "T", "participant_id": "P"})
    assert rows(landing.run(streams.stream_trip_upsert), "raw_id") == [("T",)]


def test_stream_ingests_file_with_old_modification_time(landing):
    landing.deliver("transportation", {"transport_id": "NEW", "participant_id": "P"})
    landing.run(streams.stream_trip_upsert)
    landing.deliver(
        "transportation", {"transport_id": "RESTORED", "participant_id": "P"}
    )
    old_mtime = at("2020-01-01").timestamp()
    os.utime(max(Path(landing.raw_dir).rglob("part-*")), (old_mtime, old_mtime))
    assert rows(landing.run(streams.stream_trip_upsert), "raw_id") == [
        ("NEW",),
        ("RESTORED",),
    ]


def test_running_stream_ingests_new_files(landing):
    landing.deliver(
        "transportation",
        {"transport_id": "T", "participant_id": "P"},
        loaded="2024-01-01",
    )
    warehouse = landing.warehouse()
    query = start(warehouse, sinks.CurrentTrips(warehouse), interval="1 second")
    try:
        query.processAllAvailable()
        landing.deliver(
            "transportation",
            {"transport_id": "T", "participant_id": "P"},
            transport_status="COMPLETED",
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert rows(landing.warehouse().read("live_trip"), "trip_status") == [
        ("COMPLETED",)
    ]


def test_backlog_is_processed_in_multiple_micro_batches(landing):
    landing.settings = replace(landing.settings, files_per_batch=2)
    for n in range(5):
        landing.deliver(
            "transportation", {"transport_id": str(n), "participant_id": "P"}
        )
    assert landing.run(streams.stream_trip_upsert).count() == 5
    assert len(landing.warehouse().folder.glob("live_trip/versions/*.json")) == 3


def test_notification_update_does_not_rewrite_other_month_partitions(landing):
    pending = [
        {"notification_id": str(n), "scheduled_send_at": at(f"2023-0{n}-09")}
        for n in (1, 2)
    ]
    landing.deliver(
        "notification",
        *pending,
        {"notification_id": "3", "sent_at": at("2023-03-09")},
        center_id="A",
    )
    landing.run(streams.stream_center_notifications_daily)
    tables = ("live_notification", "live_center_daily")
    files_before = {
        file for name in tables for file in landing.warehouse().read(name).inputFiles()
    }

    landing.deliver(
        "notification",
        pending[0],
        sent_at=at("2023-01-09"),
        center_id="A",
        loaded="2024-01-16",
    )
    assert landing.run(streams.stream_center_notifications_daily).count() == 3
    reused_files = files_before & {
        file for name in tables for file in landing.warehouse().read(name).inputFiles()
    }
    assert sorted(Path(file).parent.name for file in reused_files) == [
        "month=2023-02-28",
        *["month=2023-03-01"] * 2,
    ]
