"""Streaming sinks that apply micro-batches to warehouse tables.

Rows can arrive weeks late and must not be dropped, so there is no watermark and a state store would grow without bound.
State is kept in tables instead. Every sink resolves conflicts by the rows' load timestamps and can safely be stopped
between any two writes, so its output does not depend on arrival order, batch boundaries, replays or restarts.
"""

from abc import ABC, abstractmethod
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame

from careops.domains import audit, notifications, transport
from careops.functions import holds, null_safe_one_of
from careops.operators.history import versions_from_changes
from careops.operators.latest import latest_per_key
from careops.operators.merging import (
    collect_distinct_values,
    lookup_by_keys,
    matching,
    filter_newer_than_stored,
    not_matching,
    upsert,
)
from careops.operators.shaping import derive_columns, project, union_by_name
from careops.plans.warehouse import Warehouse
from careops.sources.scratch import materialize
from careops.sources.tables import StoredTable


class Sink(ABC):
    """Base class for sinks that incrementally update one output table from one feed."""

    feed: str
    output: StoredTable

    @abstractmethod
    def absorb(self, staged_df: DataFrame) -> None:
        """Process a micro-batch of staged rows."""


def _lookup_stored_rows(
    table: StoredTable, batch_df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return the key, partition and requested columns of the existing rows that match the batch's keys.

    The table's files are sorted by the key and have Bloom filters, so a small batch reads only a few pages. If the
    batch is materialized, Spark knows whether its keys are small enough to broadcast, which avoids shuffling the table.
    """
    return materialize(
        lookup_by_keys(
            table.read().select(*key, *columns, table.layout.partition_by),
            batch_df,
            *key,
        )
    )


def _replace(
    table: StoredTable,
    updates_df: DataFrame,
    outdated_df: DataFrame,
    key: Sequence[str],
) -> None:
    """Replace the rows in ``outdated_df`` with ``updates_df``, scanning only the partitions of the outdated rows."""
    partition_col = table.layout.partition_by
    table.merge(
        updates_df,
        key,
        replacing=outdated_df,
        among=null_safe_one_of(
            partition_col, collect_distinct_values(outdated_df, partition_col)
        ),
    )


def _upsert_latest(
    table: StoredTable, batch_df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> None:
    """Upsert the batch, skipping rows for which the table already has the same or a newer version."""
    if not table.exists():
        table.replace(batch_df)
        return
    batch_df = materialize(batch_df)
    existing_df = _lookup_stored_rows(table, batch_df, key, order_by)
    updates_df = filter_newer_than_stored(batch_df, existing_df, key, order_by)
    _replace(table, updates_df, matching(existing_df, updates_df, key), key)


def _month_predicate(days: set[date]) -> str:
    return null_safe_one_of("month", {day.replace(day=1) for day in days})


def _day_predicate(timestamp_col: str, days: set[date]) -> str:
    """Return a SQL predicate that selects the given days from a month-partitioned table and prunes other months."""
    return f"({_month_predicate(days)} AND {null_safe_one_of(f'to_date({timestamp_col})', days)})"


class CurrentTrips(Sink):
    """Maintains the latest cleansed record for each trip."""

    feed = "transportation"

    def __init__(self, warehouse: Warehouse):
        self.output = warehouse.table("live_trip")

    def absorb(self, staged_df: DataFrame) -> None:
        _upsert_latest(
            self.output,
            transport.cleanse_trips(staged_df),
            ["raw_id"],
            ["loaded_timestamp", "source_file"],
        )


class AuditFeed(Sink):
    """Maintains the human-readable audit feed by event date. Correcting an event's time moves it to its new date."""

    feed = "audit_log"

    def __init__(self, warehouse: Warehouse):
        self.output = warehouse.table("live_audit_feed")

    def absorb(self, staged_df: DataFrame) -> None:
        events_df = audit.audit_feed(audit.cleanse_audit_log(staged_df))
        _upsert_latest(
            self.output,
            events_df,
            ["audit_log_id"],
            ["updated_at", "source_file", "raw_id"],
        )


class CenterNotifications(Sink):
    """Maintains daily notification metrics per center, recomputing the old and new dates of each changed notification.

    Metrics are written before the notifications are merged, because after the merge a replay could no longer determine
    their old dates. A sent notification is partitioned by the first day of the month it was sent in, and an unsent one
    by the last day of the month it is scheduled for.
    """

    feed = "notification"

    def __init__(self, warehouse: Warehouse):
        self.output = warehouse.table("live_center_daily")
        self._current = warehouse.table("live_notification")

    def absorb(self, staged_df: DataFrame) -> None:
        key = ["raw_id"]
        order_by = ["loaded_timestamp", "source_file"]
        batch_df = project(
            notifications.cleanse_notifications(staged_df),
            """raw_id loaded_timestamp source_file center_id sent_at is_delivered_flag is_read_flag is_failed_flag
            send_delay_minutes hours_to_read""",
            month="coalesce(trunc(sent_at, 'month'), last_day(scheduled_send_at))",
        )
        batch_df = materialize(batch_df)
        if not self._current.exists():
            self.output.replace(self._figures(batch_df))
            self._current.replace(batch_df)
            return

        existing_df = _lookup_stored_rows(
            self._current, batch_df, key, [*order_by, "sent_at"]
        )
        updates_df = filter_newer_than_stored(batch_df, existing_df, key, order_by)
        outdated_df = matching(existing_df, updates_df, key)
        days = collect_distinct_values(
            union_by_name([updates_df, outdated_df]), "to_date(sent_at)"
        )
        unsent_predicate = (
            "month IS NULL OR day(month) > 1" if None in days else "false"
        )
        affected_df = self._current.read().filter(
            f"{_day_predicate('sent_at', days - {None})} OR {unsent_predicate}"
        )

        months = {day and day.replace(day=1) for day in days}
        unchanged_metrics_df = self.output.read().filter(
            f"{null_safe_one_of('month', months)} AND NOT {holds(null_safe_one_of('metric_date', days))}"
        )
        metrics_df = union_by_name(
            [unchanged_metrics_df, self._figures(upsert(affected_df, updates_df, key))]
        )
        self.output.replace_partitions(months, metrics_df.hint("rebalance", "month"))
        _replace(self._current, updates_df, outdated_df, key)

    def _figures(self, notifications_df: DataFrame) -> DataFrame:
        metrics_df = notifications.daily_rates(
            notifications.daily_by_center(notifications_df)
        )
        return project(
            metrics_df,
            notifications.CENTER_METRIC_COLUMNS,
            month="trunc(metric_date, 'month')",
        )


class HourlyPhiAccess(Sink):
    """Maintains hourly protected health information (PHI) access counts per actor, recomputing each day in a batch."""

    feed = "audit_log"

    def __init__(self, warehouse: Warehouse):
        self.output = warehouse.table("live_phi_access_hourly")
        self._accesses = warehouse.table("live_phi_access")

    def absorb(self, staged_df: DataFrame) -> None:
        batch_df = derive_columns(
            audit.extract_phi_accesses(staged_df),
            month="trunc(event_timestamp, 'month')",
        )
        days = collect_distinct_values(batch_df, "to_date(event_timestamp)")
        date_predicate = _day_predicate("event_timestamp", days)
        if self._accesses.exists():
            batch_df = not_matching(
                batch_df, self._accesses.read().filter(date_predicate), batch_df.columns
            )
        self._accesses.append(batch_df)

        counts_df = audit.count_hourly_phi_accesses(
            self._accesses.read().filter(date_predicate)
        )
        counts_df = derive_columns(counts_df, month="trunc(hour_start, 'month')")
        self.output.merge(
            counts_df, ["actor_id", "hour_start"], among=_month_predicate(days)
        )


class ParticipantChanges(Sink):
    """Maintains an SCD Type 2 history of status and center, rebuilt for the participants in each batch.

    A late-arriving row can split a version or make one redundant, so every state received is kept in a log. Only
    changed versions are merged. The history is partitioned by end month, with open versions in a separate partition.
    """

    feed = "participant"
    tracked = ("program_status", "center_id")

    def __init__(self, warehouse: Warehouse):
        self.output = warehouse.table("live_participant_history")
        self._log = warehouse.table("live_participant_state")

    def absorb(self, staged_df: DataFrame) -> None:
        key = ["participant_id", "_loaded_at"]
        states_df = latest_per_key(
            staged_df.selectExpr(*key, "_source_file", *self.tracked),
            key,
            ["_source_file"],
        )
        states_df = materialize(
            derive_columns(states_df, month="trunc(_loaded_at, 'month')")
        )
        if not self.output.exists():
            self._log.merge(states_df, key)
            self.output.replace(self._versions(self._log.read()))
            return

        participant_ids_df = materialize(
            project(states_df, "participant_id").distinct()
        )
        existing_df = materialize(
            lookup_by_keys(self._log.read(), participant_ids_df, "participant_id")
        )
        updates_df = filter_newer_than_stored(
            states_df, existing_df, key, ["_source_file"]
        )
        _replace(self._log, updates_df, matching(existing_df, updates_df, key), key)

        old_history_df = materialize(
            lookup_by_keys(self.output.read(), participant_ids_df, "participant_id")
        )
        new_history_df = materialize(
            self._versions(upsert(existing_df, updates_df, key))
        )
        changed_df = not_matching(
            new_history_df, old_history_df, new_history_df.columns
        )
        outdated_df = not_matching(
            old_history_df, new_history_df, new_history_df.columns
        )
        _replace(self.output, changed_df, outdated_df, ["participant_id", "valid_from"])

    def _versions(self, log_df: DataFrame) -> DataFrame:
        versions_df = versions_from_changes(
            log_df, "participant_id", "_loaded_at", self.tracked
        )
        return derive_columns(versions_df, ended_month="trunc(valid_to, 'month')")


SINKS = {
    "trips": CurrentTrips,
    "audit-feed": AuditFeed,
    "center-notifications": CenterNotifications,
    "phi-access": HourlyPhiAccess,
    "participant-changes": ParticipantChanges,
}
