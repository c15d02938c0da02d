"""Single-input facts and marts, updated incrementally from the rows added to and removed from that input.

Unchanged input partitions are not reprocessed, and the result is identical to a full rebuild: rows and groups are
deleted when their source records are removed.
"""

from abc import abstractmethod
from collections.abc import Callable
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame

from careops.functions import holds, literal, null_safe_one_of
from careops.operators.merging import (
    find_changed_keys,
    compute_adjustments,
    collect_distinct_values,
    build_key_predicate,
    lookup_by_keys,
    align_to_schema,
)
from careops.operators.shaping import derive_columns, project, union_by_name, summarize
from careops.plans.datasets import (
    LOAD_MONTH,
    Changes,
    ChangeDrivenTable,
    InputProvider,
    with_run_timestamp,
)
from careops.settings import Settings
from careops.sources.scratch import materialize_with_metrics
from careops.sources.tables import TableChange, Layout, StoredTable


class SingleInputTable(ChangeDrivenTable):
    """A follower of a single input. If it is stored with other columns or in another layout, it is rebuilt instead."""

    def can_follow(self, changes: Changes) -> bool:
        return changes.keys() <= {self.inputs}

    def follow(
        self,
        changes: Changes,
        source: InputProvider,
        table: StoredTable,
        **metadata: str,
    ) -> None:
        if not table.has_form_of(
            self.stored_form(self.compute(source), source.settings)
        ):
            self.rebuild(source, table, **metadata)
        elif changes:
            self.patch(changes[self.inputs], source, table, **metadata)
        else:
            input_df = source.current(self.inputs, aged=False)
            self.patch(
                TableChange(
                    input_df, input_df.limit(0), input_df.limit(0), is_append=True
                ),
                source,
                table,
                **metadata,
            )

    @abstractmethod
    def patch(
        self,
        change: TableChange,
        source: InputProvider,
        table: StoredTable,
        **metadata: str,
    ) -> None:
        """Apply the input change, which is empty if only ``as_of`` has changed."""


@dataclass(frozen=True, kw_only=True)
class RecordTable(SingleInputTable):
    """A table computed per record and partitioned by load month, like its input.

    Partitions with removed input rows are recomputed, and new rows in other partitions are appended. No join is needed.
    """

    layout: Layout = Layout(partition_by=LOAD_MONTH)

    def stored_form(self, df: DataFrame, settings: Settings) -> DataFrame:
        return derive_columns(
            with_run_timestamp(df, settings),
            **{LOAD_MONTH: "trunc(loaded_timestamp, 'month')"},
        )

    def patch(
        self,
        change: TableChange,
        source: InputProvider,
        table: StoredTable,
        **metadata: str,
    ) -> None:
        months = collect_distinct_values(change.removed, LOAD_MONTH)
        partition_filter = null_safe_one_of(LOAD_MONTH, months)
        reprocess_df = source.current(self.inputs, aged=False).filter(partition_filter)
        input_df = union_by_name(
            [reprocess_df, change.added.filter(f"NOT {holds(partition_filter)}")]
        )
        table.replace_partitions(
            months, self._rows_of(input_df, source.settings), **metadata
        )

    def _rows_of(self, input_df: DataFrame, settings: Settings) -> DataFrame:
        return self.stored_form(self.apply([input_df], settings), settings)


@dataclass(frozen=True, kw_only=True)
class DeduplicatedTable(RecordTable):
    """A record table deduplicated to one row per ``key``. Only changed keys are recomputed.

    Attributes:
        key: A string column in the input.
        stored_key: The corresponding column in the table.
    """

    key: str
    stored_key: str

    def patch(
        self,
        change: TableChange,
        source: InputProvider,
        table: StoredTable,
        **metadata: str,
    ) -> None:
        changed_keys_df = find_changed_keys(
            change.removed,
            change.added,
            self.key,
            set(change.added.columns) - {"processed_at"},
        )
        keys_df, metrics = materialize_with_metrics(changed_keys_df, size="count(*)")
        if not metrics["size"]:
            table.annotate(**metadata)
            return
        updates_df = self._rows_of(
            lookup_by_keys(source.current(self.inputs, aged=False), keys_df, self.key),
            source.settings,
        )
        stale_keys_df = project(keys_df, **{self.stored_key: self.key})
        table.merge(
            updates_df,
            [self.stored_key],
            among=build_key_predicate(stale_keys_df, self.stored_key),
            replacing=stale_keys_df,
            **metadata,
        )


@dataclass(frozen=True, kw_only=True)
class AdditiveMart(SingleInputTable):
    """Per-group sums, updated by adding the sums of new records and subtracting those of removed records.

    The transform returns the ``key`` columns and exact sums, the first of which is the group's record count. Averages
    and rates are derived from the sums and stored alongside them, so rounding errors do not accumulate across runs.

    Attributes:
        key: The grouping columns.
        rates: Adds the metrics derived from the sums.
        period: A date or timestamp column in the key whose month is used to partition the table. Only changed
            partitions are rewritten.
        due_by: For an ``aged`` mart, the input column holding the date on which a record's time-dependent columns
            change. When ``as_of`` changes, only records due between the old and new dates are re-aggregated.
    """

    key: str
    rates: Callable[[DataFrame], DataFrame] | None = None
    period: str | None = None
    due_by: str | None = None

    @property
    def follows_clock(self) -> bool:
        return self.due_by is not None

    def apply(self, input_dfs: list[DataFrame], settings: Settings) -> DataFrame:
        return self._with_rates(super().apply(input_dfs, settings))

    def stored_form(self, df: DataFrame, settings: Settings) -> DataFrame:
        return derive_columns(
            with_run_timestamp(df, settings),
            **dict.fromkeys(self.layout.partition_columns, self._month),
        )

    def rebuild(
        self, source: InputProvider, table: StoredTable, **metadata: str
    ) -> None:
        super().rebuild(
            source, table, counted_at=source.settings.as_of.isoformat(), **metadata
        )

    def follow(
        self,
        changes: Changes,
        source: InputProvider,
        table: StoredTable,
        **metadata: str,
    ) -> None:
        if table.note("counted_at"):
            super().follow(changes, source, table, **metadata)
        else:
            self.rebuild(source, table, **metadata)

    def patch(
        self,
        change: TableChange,
        source: InputProvider,
        table: StoredTable,
        **metadata: str,
    ) -> None:
        previous_as_of = datetime.fromisoformat(table.note("counted_at"))
        as_of = source.settings.as_of
        metadata["counted_at"] = as_of.isoformat()
        sums_to_add = [self._sums(change.added, source)]
        sums_to_subtract = [self._sums(change.removed, source)]
        if self.follows_clock and previous_as_of != as_of:
            start_date, end_date = (
                literal(timestamp.date())
                for timestamp in sorted((previous_as_of, as_of))
            )
            due_df = change.before.filter(
                f"{self.due_by} BETWEEN {start_date} AND {end_date}"
            )
            sums_to_add.append(self._sums(due_df, source))
            sums_to_subtract.append(self._sums(due_df, source.at(previous_as_of)))

        adjustments_df, metrics = materialize_with_metrics(
            compute_adjustments(
                union_by_name(sums_to_add), union_by_name(sums_to_subtract), self.key
            ),
            size="count(*)",
        )
        if metrics["size"]:
            self._book(
                align_to_schema(adjustments_df, sums_to_add[0].schema),
                source.settings,
                table,
                **metadata,
            )
        else:
            table.annotate(**metadata)

    def _book(
        self,
        entries: DataFrame,
        settings: Settings,
        table: StoredTable,
        **metadata: str,
    ) -> None:
        def apply_adjustments(stored_df: DataFrame) -> DataFrame:
            sum_columns = [
                column for column in entries.columns if column not in self.key.split()
            ]
            totals_df = summarize(
                union_by_name([stored_df, entries]),
                self.key,
                **{name: f"sum({name})" for name in sum_columns},
            )
            nonempty_groups_df = align_to_schema(
                totals_df.filter(f"{sum_columns[0]} > 0"), entries.schema
            )
            return self.stored_form(self._with_rates(nonempty_groups_df), settings)

        if self.period:
            months = collect_distinct_values(entries, self._month)
            affected_df = table.read().filter(
                null_safe_one_of(self.layout.partition_by, months)
            )
            table.replace_partitions(months, apply_adjustments(affected_df), **metadata)
        else:
            table.replace(apply_adjustments(table.read()), **metadata)

    def _sums(self, input_df: DataFrame, source: InputProvider) -> DataFrame:
        return self.transform(
            source.using({self.inputs: input_df}).current(self.inputs, aged=self.aged)
        )

    def _with_rates(self, sums_df: DataFrame) -> DataFrame:
        return self.rates(sums_df) if self.rates else sums_df

    @property
    def _month(self) -> str:
        return f"trunc({self.period}, 'month')"
