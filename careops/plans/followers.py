"""Tables updated incrementally from changes to their stored inputs, so refresh cost scales with delivery size.

Each table applies its regular transform to only the affected input rows. Changes are detected from the inputs'
directories rather than load timestamps, so late-arriving and repaired rows are included. If changes are unavailable,
because an input is not materialized or its previous data has been cleaned up, the table is computed from its full input.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame

from careops.functions import null_safe_one_of
from careops.operators.merging import (
    find_changed_keys,
    compute_adjustments,
    collect_distinct_values,
    build_key_predicate,
    lookup_by_keys,
    matching,
    not_matching,
)
from careops.operators.shaping import derive_columns, union_by_name
from careops.plans.datasets import (
    Changes,
    ChangeDrivenTable,
    InputProvider,
    MonthlyFact,
    with_run_timestamp,
)
from careops.settings import Settings
from careops.sources.scratch import materialize, materialize_with_metrics
from careops.sources.tables import StoredTable

TASKS = "int_task"
ACTIVITIES = "int_care_plan_activity"
TEMPLATE = "task_template_id"
ACTIVITY = "care_plan_activity_id"
PARTICIPANT = "participant_id"


def _materialize_if_nonempty(dfs: list[DataFrame]) -> DataFrame | None:
    if not dfs:
        return None
    materialized_df, metrics = materialize_with_metrics(
        union_by_name(dfs), size="count(*)"
    )
    return materialized_df if metrics["size"] else None


@dataclass(frozen=True, kw_only=True)
class KeyedFact(ChangeDrivenTable, MonthlyFact):
    """A fact table where each row depends only on input rows with the same ``key``. Only changed keys are recomputed."""

    def follow(
        self,
        changes: Changes,
        source: InputProvider,
        table: StoredTable,
        **metadata: str,
    ) -> None:
        change = changes[self.inputs]
        compare_columns = set(change.added.columns) - {"processed_at"}
        if (
            keys_df := _materialize_if_nonempty(
                [
                    find_changed_keys(
                        change.removed, change.added, self.key, compare_columns
                    )
                ]
            )
        ) is None:
            table.annotate(**metadata)
            return
        key_predicate = build_key_predicate(keys_df, self.key)
        input_df = matching(
            source.current(self.inputs, aged=self.aged).filter(key_predicate),
            keys_df,
            [self.key],
        )
        updates_df = with_run_timestamp(
            self.apply([input_df], source.settings), source.settings
        )
        table.merge(updates_df, [self.key], among=key_predicate, digests="", **metadata)


class TaskChanges(NamedTuple):
    """Newly appended tasks and existing tasks affected by lookup changes. ``None`` means there are no such tasks."""

    new: DataFrame | None
    touched: DataFrame | None


@dataclass(frozen=True, kw_only=True)
class TaskDrivenTable(ChangeDrivenTable):
    """A table derived from tasks and their lookups, updated incrementally as long as task changes are append-only.

    Attributes:
        watched: The lookup columns that the table depends on.
    """

    watched: str

    def can_follow(self, changes: Changes) -> bool:
        return TASKS not in changes or changes[TASKS].is_append

    def changed_tasks(self, changes: Changes, source: InputProvider) -> TaskChanges:
        """Propagate changed keys from participants to activities, then from activities and templates to tasks."""
        changed_keys = {TEMPLATE: [], ACTIVITY: [], PARTICIPANT: []}
        for change in (change for name, change in changes.items() if name != TASKS):
            key = next(key for key in changed_keys if key in change.added.columns)
            compare_columns = set(self.watched.split()) & set(change.added.columns)
            changed_keys[key].append(
                find_changed_keys(
                    change.removed, change.added, key, compare_columns
                ).dropna()
            )
        for participant_ids_df in changed_keys.pop(PARTICIPANT):
            changed_keys[ACTIVITY].append(
                matching(source.current(ACTIVITIES), participant_ids_df, [PARTICIPANT])
                .select(ACTIVITY)
                .dropna()
            )

        remaining_tasks_df = (
            changes[TASKS].before if TASKS in changes else source.current(TASKS)
        )
        affected_dfs = []
        for key, key_dfs in changed_keys.items():
            if (
                keys_df := _materialize_if_nonempty([df.distinct() for df in key_dfs])
            ) is not None:
                affected_dfs.append(lookup_by_keys(remaining_tasks_df, keys_df, key))
                remaining_tasks_df = not_matching(remaining_tasks_df, keys_df, [key])
        return TaskChanges(
            changes[TASKS].added if TASKS in changes else None,
            _materialize_if_nonempty(affected_dfs),
        )


@dataclass(frozen=True, kw_only=True)
class TaskTable(TaskDrivenTable):
    """A table computed per task. Rows for new tasks are appended, and rows for affected tasks are replaced.

    Attributes:
        key: The merge key columns. Tasks that share a key are always recomputed together.
        repeated_keys: Whether many rows typically share a key.
    """

    key: str = f"{ACTIVITY} {TEMPLATE}"
    repeated_keys: bool = True

    def follow(
        self,
        changes: Changes,
        source: InputProvider,
        table: StoredTable,
        **metadata: str,
    ) -> None:
        def compute_for_tasks(tasks_df: DataFrame) -> DataFrame:
            return with_run_timestamp(
                self.compute(source.using({TASKS: tasks_df})), source.settings
            )

        task_changes = self.changed_tasks(changes, source)
        new_dfs = (
            [] if task_changes.new is None else [compute_for_tasks(task_changes.new)]
        )
        if task_changes.touched is not None:
            recomputed_df = materialize(compute_for_tasks(task_changes.touched))
            partition_column = self.layout.partition_by
            partition_filter = (
                null_safe_one_of(
                    partition_column,
                    collect_distinct_values(recomputed_df, partition_column),
                )
                if partition_column
                else "true"
            )
            updates_df = union_by_name([recomputed_df, *new_dfs])
            key_columns = self.key.split()
            table.merge(
                updates_df,
                key_columns,
                among=partition_filter,
                replacing=recomputed_df,
                repeated_keys=self.repeated_keys,
                **metadata,
            )
        elif new_dfs:
            table.append(*new_dfs, **metadata)
        else:
            table.annotate(**metadata)


@dataclass(frozen=True, kw_only=True)
class CreditFact(TaskTable, MonthlyFact):
    """A task table that is upserted, so a credit is retained after its caregiver is unassigned."""

    key: str = f"{ACTIVITY} {TEMPLATE} caregiver_activity_sk"
    repeated_keys: bool = False

    def follow(
        self,
        changes: Changes,
        source: InputProvider,
        table: StoredTable,
        **metadata: str,
    ) -> None:
        super().follow(changes, source, table, digests="", **metadata)


@dataclass(frozen=True, kw_only=True)
class TaskJournal(TaskDrivenTable):
    """An append-only journal of partial sums over tasks, grouped by ``key``.

    New tasks append their sums. For affected tasks, the sums based on the previous lookups are retracted and those
    based on the current lookups are added. A full build compacts the journal back to one row per group.
    """

    key: str

    def follow(
        self,
        changes: Changes,
        source: InputProvider,
        table: StoredTable,
        **metadata: str,
    ) -> None:
        task_changes = self.changed_tasks(changes, source)
        entry_dfs = (
            []
            if task_changes.new is None
            else [self.compute(source.using({TASKS: task_changes.new}))]
        )
        if task_changes.touched is not None:
            current_source = source.using({TASKS: task_changes.touched})
            previous_source = current_source.using(
                {
                    name: change.before
                    for name, change in changes.items()
                    if name != TASKS
                }
            )
            entry_dfs.append(
                compute_adjustments(
                    self.compute(current_source),
                    self.compute(previous_source),
                    self.key,
                )
            )
        if (entries_df := _materialize_if_nonempty(entry_dfs)) is None:
            table.annotate(**metadata)
        else:
            table.append(with_run_timestamp(entries_df, source.settings), **metadata)


@dataclass(frozen=True, kw_only=True)
class JournalTotalsTable(ChangeDrivenTable):
    """Journal totals, updated by adding new entries to the stored group totals without rereading old entries.

    Months with new entries are re-aggregated from those entries and their stored totals, which avoids a join.

    Attributes:
        key: The grouping columns. The transform must accept its own output unioned with journal entries.
        period: A date column in the key whose month is used to partition the table.
    """

    key: str
    period: str | None = None

    def stored_form(self, df: DataFrame, settings: Settings) -> DataFrame:
        return derive_columns(
            with_run_timestamp(df, settings),
            **dict.fromkeys(self.layout.partition_columns, self._month),
        )

    def can_follow(self, changes: Changes) -> bool:
        return self.inputs in changes and changes[self.inputs].is_append

    def follow(
        self,
        changes: Changes,
        source: InputProvider,
        table: StoredTable,
        **metadata: str,
    ) -> None:
        entries_df = changes[self.inputs].added
        partition_column = self.layout.partition_by

        def compute_totals(*stored_dfs: DataFrame) -> DataFrame:
            return self.stored_form(
                self.apply([union_by_name([entries_df, *stored_dfs])], source.settings),
                source.settings,
            )

        if not table.has_form_of(compute_totals()):
            self.rebuild(source, table, **metadata)
        elif partition_column:
            months = collect_distinct_values(entries_df, self._month)
            table.replace_partitions(
                months,
                compute_totals(
                    table.read().filter(null_safe_one_of(partition_column, months))
                ),
                **metadata,
            )
        else:
            table.replace(compute_totals(table.read()), **metadata)

    @property
    def _month(self) -> str:
        return f"trunc({self.period}, 'month')"
