"""Base dataset types and their refresh strategies."""

import inspect
import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial
from typing import Protocol, Self

from pyspark.sql import DataFrame

from careops.functions import literal, null_safe_one_of
from careops.operators.merging import (
    get_high_water_mark,
    filter_loaded_after,
    lookup_by_keys,
    matching,
    filter_newer_than_stored,
    not_matching,
    compute_partition_digests,
)
from careops.operators.shaping import derive_columns, project, union_by_name, summarize
from careops.settings import Settings
from careops.sources.file_log import FileLog
from careops.sources.scratch import materialize, materialize_with_metrics
from careops.sources.tables import UNPARTITIONED, TableChange, Layout, StoredTable

LOAD_MONTH = "load_month"
IS_CURRENT_VERSION = f"{LOAD_MONTH} IS NOT NULL"

Changes = Mapping[str, TableChange]


class InputProvider(Protocol):
    """Provides a dataset's inputs and settings."""

    settings: Settings
    delivered_before: str | None

    def read(self, name: str) -> DataFrame:
        """Read a dataset by name."""

    def current(self, name: str, *, aged: bool = True) -> DataFrame:
        """Read a dataset by name, excluding superseded versions."""

    def file_log(self, table: StoredTable) -> FileLog:
        """Return the log of source files processed for a table."""

    def input_digest(self, names: Iterable[str]) -> str:
        """Return a digest that changes whenever the raw files behind the named datasets change."""

    def at(self, as_of: datetime) -> Self:
        """Return a provider for the same inputs with a different ``as_of`` time."""

    def with_deliveries_before(self, cutoff_date: str | None) -> Self:
        """Return a provider limited to deliveries before the cutoff date."""

    def using(self, overrides: Mapping[str, DataFrame]) -> Self:
        """Return a provider that overrides the named datasets with the given DataFrames."""


def with_run_timestamp(df: DataFrame, settings: Settings) -> DataFrame:
    """Add a ``processed_at`` column set to the run's ``as_of`` time."""
    return derive_columns(df, processed_at=literal(settings.as_of))


@dataclass(frozen=True)
class View:
    """A dataset that is computed on every read.

    Attributes:
        transform: Takes one DataFrame per input, followed by ``as_of`` if ``dated`` is set.
        inputs: Whitespace-separated names of the input datasets.
        dated: Whether the transform takes ``as_of``.
        aged: Whether the transform reads input columns derived from ``as_of``. If not, those columns are omitted,
            which guarantees that the dataset does not change with time alone.
    """

    transform: Callable[..., DataFrame]
    inputs: str
    dated: bool = False
    aged: bool = False

    @property
    def summary(self) -> str:
        """A one-line description of the dataset, taken from the transform's docstring."""
        function = (
            self.transform.func
            if isinstance(self.transform, partial)
            else self.transform
        )
        return inspect.getdoc(function).splitlines()[0]

    def compute(self, source: InputProvider) -> DataFrame:
        """Compute the full dataset from its current inputs."""
        return self.apply(
            [source.current(name, aged=self.aged) for name in self.inputs.split()],
            source.settings,
        )

    def apply(self, input_dfs: list[DataFrame], settings: Settings) -> DataFrame:
        """Apply the transform to the given input DataFrames."""
        return (
            self.transform(*input_dfs, settings.as_of)
            if self.dated
            else self.transform(*input_dfs)
        )


@dataclass(frozen=True, kw_only=True)
class Table(View):
    """A materialized dataset that is overwritten whenever its inputs change.

    Attributes:
        layout: The physical file layout.
        ageing: Takes a DataFrame and ``as_of``, and adds the time-dependent columns. It is applied at read time, so
            these columns are never stale and advancing ``as_of`` requires no rewrite.
    """

    layout: Layout = UNPARTITIONED
    ageing: Callable[[DataFrame, datetime], DataFrame] | None = None

    def stored_form(self, df: DataFrame, settings: Settings) -> DataFrame:
        """Add the columns required for storage to the computed rows."""
        return with_run_timestamp(df, settings)

    def current_rows(self, stored_df: DataFrame) -> DataFrame:
        """Return the stored rows, excluding superseded versions."""
        return stored_df

    def rebuild(
        self, source: InputProvider, table: StoredTable, **metadata: str
    ) -> None:
        """Recompute the dataset and overwrite the table in a full build."""
        table.replace(
            self.stored_form(self.compute(source), source.settings), **metadata
        )

    def refresh(
        self, source: InputProvider, table: StoredTable, **metadata: str
    ) -> None:
        """Update the table in an incremental run when the input changes are unknown."""
        self.rebuild(source, table, **metadata)


class ChangeDrivenTable(Table, ABC):
    """A table that can be updated incrementally from the changes to its stored inputs, when those are available."""

    @property
    def follows_clock(self) -> bool:
        """Whether :meth:`follow` also handles a change in ``as_of``, with or without input changes."""
        return False

    def can_follow(self, changes: Changes) -> bool:
        """Return whether :meth:`follow` supports the given changes."""
        return True

    @abstractmethod
    def follow(
        self,
        changes: Changes,
        source: InputProvider,
        table: StoredTable,
        **metadata: str,
    ) -> None:
        """Apply the changes to the stored table."""


@dataclass(frozen=True, kw_only=True)
class MergedTable(Table):
    """A table that incremental runs recompute and upsert by ``key``, retaining rows whose key is no longer produced."""

    key: str

    def refresh(
        self, source: InputProvider, table: StoredTable, **metadata: str
    ) -> None:
        table.merge(
            with_run_timestamp(self.compute(source), source.settings),
            self.key.split(),
            repeated_keys=True,
            **metadata,
        )


@dataclass(frozen=True, kw_only=True)
class MonthlyFact(MergedTable):
    """A merged table partitioned by month, where each run overwrites only the changed partitions.

    It is recomputed from its full input, so late-arriving rows need no special handling. Partitions are compared by
    digest to avoid a join. The previous run's digests are stored in the table metadata.
    """

    def rebuild(
        self, source: InputProvider, table: StoredTable, **metadata: str
    ) -> None:
        super().rebuild(source, table, digests="", **metadata)

    def refresh(
        self, source: InputProvider, table: StoredTable, **metadata: str
    ) -> None:
        recomputed_df = self.compute(source)
        if not table.has_form_of(with_run_timestamp(recomputed_df, source.settings)):
            table.merge(
                with_run_timestamp(recomputed_df, source.settings),
                self.key.split(),
                repeated_keys=True,
                digests="",
                **metadata,
            )
            return
        old_digests = self._last_digests(table)
        new_digests = compute_partition_digests(recomputed_df, self.layout.partition_by)
        changed_months = {
            month for month, _ in old_digests.items() ^ new_digests.items()
        }
        metadata["digests"] = json.dumps(
            {str(month or ""): digest for month, digest in new_digests.items()},
            sort_keys=True,
        )
        if not changed_months:
            table.annotate(**metadata)
            return
        partition_filter = null_safe_one_of(self.layout.partition_by, changed_months)
        changed_df = materialize(
            with_run_timestamp(recomputed_df.filter(partition_filter), source.settings)
        )
        retained_df = self._vanished(
            table.read().filter(partition_filter), changed_df, recomputed_df
        )
        table.replace_partitions(
            changed_months, union_by_name([changed_df, retained_df]), **metadata
        )

    def _last_digests(self, table: StoredTable) -> dict[date | None, str]:
        if not (digests_json := table.note("digests")):
            return compute_partition_digests(
                table.read().drop("processed_at"), self.layout.partition_by
            )
        return {
            date.fromisoformat(month) if month else None: digest
            for month, digest in json.loads(digests_json).items()
        }

    def _vanished(
        self, stored_df: DataFrame, changed_df: DataFrame, recomputed_df: DataFrame
    ) -> DataFrame:
        """Return the stored rows whose key is absent from the recomputed data.

        Other partitions are searched only for keys that are missing from the changed partitions.
        """
        combined_df = union_by_name(
            [
                project(stored_df, self.key, is_fresh="false"),
                project(changed_df, self.key, is_fresh="true"),
            ]
        )
        keys_df = summarize(combined_df, self.key, is_fresh="bool_or(is_fresh)")
        key_columns = self.key.split()
        missing_keys_df, metrics = materialize_with_metrics(
            keys_df.filter("NOT is_fresh"), keys="count(*)"
        )
        if not metrics["keys"]:
            return stored_df.limit(0)
        moved_keys_df = matching(
            recomputed_df.select(key_columns), missing_keys_df, key_columns
        ).distinct()
        return matching(
            stored_df,
            materialize(not_matching(missing_keys_df, moved_keys_df, key_columns)),
            key_columns,
        )


@dataclass(frozen=True, kw_only=True)
class FileAppendTable(Table):
    """A table for an unversioned feed, where each run appends the rows from files that have not been loaded yet.

    Late-arriving rows are included. Only the file name column is read from previously loaded files. If one of those
    files is missing or its row count has changed, the feed is treated as restated and the table is rebuilt.
    """

    def rebuild(
        self, source: InputProvider, table: StoredTable, **metadata: str
    ) -> None:
        file_log = source.file_log(table)
        file_log.start(source.read(self.inputs))
        super().rebuild(source, table, load_no=str(file_log.last_load), **metadata)

    def refresh(
        self, source: InputProvider, table: StoredTable, **metadata: str
    ) -> None:
        file_log = source.file_log(table)
        committed_load_no = int(table.note("load_no") or 0)
        if (
            pending_df := file_log.pending(source.read(self.inputs), committed_load_no)
        ) is None:
            self.rebuild(source, table, **metadata)
        elif committed_load_no == file_log.last_load:
            table.annotate(**metadata)
        else:
            batch_df = self.stored_form(
                self.apply([pending_df], source.settings), source.settings
            )
            table.append(batch_df, load_no=str(file_log.last_load), **metadata)


@dataclass(frozen=True, kw_only=True)
class IncrementalTable(Table):
    """A table into which an incremental run upserts only the input rows loaded after its high-water mark.

    Rows that arrive with an older load timestamp are skipped until a repair or a full build. With ``take_late_rows``
    enabled, a run instead loads all rows from unprocessed files, including late-arriving ones.

    Attributes:
        key: The column that identifies a record.
        input_stamp: The load timestamp column in the input.
        stamp: The corresponding column in the table.
    """

    key: str = "raw_id"
    input_stamp: str = "_loaded_at"
    stamp: str = "loaded_timestamp"

    def rebuild(
        self, source: InputProvider, table: StoredTable, **metadata: str
    ) -> None:
        super().rebuild(source, table, load_no="", **metadata)

    def refresh(
        self, source: InputProvider, table: StoredTable, **metadata: str
    ) -> None:
        if source.settings.take_late_rows:
            self._load_new_files(source, table, **metadata)
        else:
            self.load_after(self.mark(table), source, table, **metadata)

    def mark(self, table: StoredTable) -> datetime | None:
        """Return the high-water mark. It only advances when a merge completes, so interrupted runs are safe to retry."""
        return (
            get_high_water_mark(self.current_rows(table.read()), self.stamp)
            if table.exists()
            else None
        )

    def load_after(
        self,
        high_water_mark: datetime | None,
        source: InputProvider,
        table: StoredTable,
        **metadata: str,
    ) -> None:
        """Transform and upsert the input rows loaded after the high-water mark."""
        self.load(
            filter_loaded_after(
                source.read(self.inputs), self.input_stamp, high_water_mark
            ),
            source.settings,
            table,
            **metadata,
        )

    def load(
        self, taken: DataFrame, settings: Settings, table: StoredTable, **metadata: str
    ) -> None:
        """Transform and upsert the given input rows, which must not be older than their stored records."""
        self._merge(
            self.stored_form(self.apply([taken], settings), settings),
            settings,
            table,
            **metadata,
        )

    def _load_new_files(
        self, source: InputProvider, table: StoredTable, **metadata: str
    ) -> None:
        file_log = source.file_log(table)
        input_df = source.read(self.inputs)
        if (
            pending_df := file_log.pending(input_df, int(table.note("load_no") or 0))
        ) is None:
            file_log.start(pending_df := input_df)
        batch_df = self.stored_form(
            self.apply([pending_df], source.settings), source.settings
        )
        if table.exists():
            batch_df = materialize(batch_df)
            order_columns = [
                self.stamp,
                "record_no" if "record_no" in batch_df.columns else "source_file",
                "raw_id",
            ]
            existing_df = lookup_by_keys(
                self.current_rows(table.read()), batch_df, self.key
            )
            batch_df = filter_newer_than_stored(
                batch_df, existing_df, [self.key], order_columns
            )
        self._merge(
            batch_df,
            source.settings,
            table,
            load_no=str(file_log.last_load),
            **metadata,
        )

    def _merge(
        self,
        batch_df: DataFrame,
        settings: Settings,
        table: StoredTable,
        **metadata: str,
    ) -> None:
        table.merge(batch_df, [self.key], **metadata)


@dataclass(frozen=True, kw_only=True)
class VersionedTable(IncrementalTable):
    """An incremental table that can retain superseded record versions.

    Current versions are partitioned by load month, so a correction rewrites only its record's partition and leaves
    other months untouched. Superseded versions move to a separate partition where ``load_month`` is null. Readers
    exclude it with a partition filter and never need to compare versions.

    Attributes:
        version_key: A key derived from the ID and the load timestamp.
        merges_on_version_key: Whether a version replaces one with the same version key, which has only millisecond
            precision. Otherwise, versions are distinguished by the exact timestamp.
    """

    version_key: str
    merges_on_version_key: bool = False
    layout: Layout = Layout(partition_by=LOAD_MONTH)

    def stored_form(self, df: DataFrame, settings: Settings) -> DataFrame:
        return derive_columns(
            with_run_timestamp(df, settings),
            **{LOAD_MONTH: f"trunc({self.stamp}, 'month')"},
        )

    def current_rows(self, stored_df: DataFrame) -> DataFrame:
        return stored_df.filter(IS_CURRENT_VERSION)

    def _merge(
        self,
        batch_df: DataFrame,
        settings: Settings,
        table: StoredTable,
        **metadata: str,
    ) -> None:
        if settings.keep_versions:
            table.merge(
                batch_df,
                [self.key],
                among=IS_CURRENT_VERSION,
                retire=self._superseded,
                **metadata,
            )
        else:
            table.merge(batch_df, [self.key], **metadata)

    def _superseded(self, replaced_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        version_column = self.version_key if self.merges_on_version_key else self.stamp
        return derive_columns(
            not_matching(replaced_df, batch_df, [self.key, version_column]),
            **{LOAD_MONTH: "CAST(NULL AS DATE)"},
        )
