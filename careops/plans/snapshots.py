"""Snapshot-based SCD Type 2 history tables with point-in-time replay."""

import json
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame

from careops.operators.history import apply_snapshot, open_versions
from careops.operators.shaping import union_by_name
from careops.plans.datasets import InputProvider, Table
from careops.sources.scratch import materialize
from careops.sources.tables import Layout, StoredTable


class SnapshotCutoff(NamedTuple):
    """The deliveries visible to a snapshot: those up to a file log load number and before an optional cutoff date."""

    load_no: int
    delivered_before: str | None


@dataclass(frozen=True, kw_only=True)
class History(Table):
    """An SCD Type 2 table. The transform returns a snapshot, and every run, full or incremental, applies one.

    The timestamp and cutoff of each snapshot are stored in the table metadata.

    Attributes:
        key: The column that identifies a record.
        tracked: The columns whose changes open a new version.
    """

    key: str
    tracked: tuple[str, ...]
    dated: bool = True
    layout: Layout = Layout(partition_by="is_current")

    def compute(self, source: InputProvider) -> DataFrame:
        """Compute the initial history from a single snapshot."""
        return open_versions(super().compute(source), self.key, source.settings.as_of)

    def rebuild(
        self, source: InputProvider, table: StoredTable, **metadata: str
    ) -> None:
        """Take a snapshot, unless one already exists for this ``as_of`` time.

        Closed versions are rewritten only when a snapshot predates the latest one, in which case the history is
        replayed. Existing snapshots keep their original cutoffs and the backfilled snapshot uses the cutoff of the
        next one, so rows delivered since then cannot alter past versions.
        """
        as_of = source.settings.as_of
        snapshots = self._snapshots(table)
        if as_of in snapshots:
            table.annotate(**metadata)
        elif later_times := [
            snapshot_time for snapshot_time in snapshots if snapshot_time > as_of
        ]:
            self._replay(
                snapshots | {as_of: snapshots[min(later_times)]},
                source,
                table,
                **metadata,
            )
        else:
            file_log, metadata["logged_input"] = source.file_log(
                table
            ), source.input_digest([self.inputs])
            if table.note("logged_input") != metadata["logged_input"]:
                file_log.extend(source.read(self.inputs))
            metadata["snapshots"] = self._noted(
                snapshots
                | {as_of: SnapshotCutoff(file_log.last_load, source.delivered_before)}
            )
            if snapshots:
                table.replace_partitions(
                    [True], self._advance(table.read(), source), **metadata
                )
            else:
                table.replace(self.compute(source), **metadata)

    def restate(self, source: InputProvider, table: StoredTable) -> None:
        """Replay all snapshots from a restated feed. If its files differ, every snapshot uses the new files."""
        if snapshots := self._snapshots(table):
            file_log = source.file_log(table)
            input_df = source.with_deliveries_before(None).read(self.inputs)
            if not file_log.extend(input_df):
                file_log.start(input_df)
            self._replay(snapshots, source, table, logged_input="")

    def _replay(
        self,
        snapshots: dict[datetime, SnapshotCutoff],
        source: InputProvider,
        table: StoredTable,
        **metadata: str,
    ) -> None:
        file_log = source.file_log(table)
        history_df = None
        for snapshot_time, cutoff in sorted(snapshots.items()):
            as_of_source = source.at(snapshot_time).with_deliveries_before(
                cutoff.delivered_before
            )
            load_filter = f"load_no <= {max(cutoff.load_no, file_log.first_load)}"
            snapshot_source = as_of_source.using(
                {
                    self.inputs: file_log.of_loads(
                        as_of_source.read(self.inputs), load_filter
                    )
                }
            )
            if history_df is None:
                history_df = self.compute(snapshot_source)
            else:
                history_df = materialize(history_df)
                history_df = union_by_name(
                    [
                        history_df.filter("NOT is_current"),
                        self._advance(history_df, snapshot_source),
                    ]
                )
        table.replace(history_df, snapshots=self._noted(snapshots), **metadata)

    def _advance(self, history_df: DataFrame, source: InputProvider) -> DataFrame:
        """Apply a snapshot at the source's ``as_of`` time and return the rows that replace the open versions."""
        current_df, snapshot_df = history_df.filter("is_current"), super().compute(
            source
        )
        return apply_snapshot(
            current_df, snapshot_df, self.key, self.tracked, source.settings.as_of
        )

    @staticmethod
    def _snapshots(table: StoredTable) -> dict[datetime, SnapshotCutoff]:
        if table.exists() and table.note("snapshots") is None:
            raise ValueError(
                f"Table {table.name} has no record of its snapshots, so it cannot be continued"
            )
        raw_snapshots = json.loads(table.note("snapshots") or "{}")
        return {
            datetime.fromisoformat(snapshot_time): SnapshotCutoff(*cutoff)
            for snapshot_time, cutoff in raw_snapshots.items()
        }

    @staticmethod
    def _noted(snapshots: dict[datetime, SnapshotCutoff]) -> str:
        return json.dumps(
            {
                snapshot_time.isoformat(): cutoff
                for snapshot_time, cutoff in sorted(snapshots.items())
            }
        )
