"""The entry point that jobs use to read and write datasets."""

import copy
import json
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from datetime import datetime
from functools import partial
from typing import Self, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from careops.functions import literal
from careops.plans.catalog import (
    DATASETS,
    get_layout,
    upstream,
    group_by_dependency_level,
)
from careops.plans.datasets import Changes, ChangeDrivenTable, IncrementalTable, Table
from careops.settings import DEFAULT_SETTINGS, Settings
from careops.sources.file_log import FileLog
from careops.sources.files import Folder
from careops.sources.raw import open_feeds
from careops.sources.scratch import discarding_steps, new_scratch_dir
from careops.sources.tables import TableChange, StoredTable

# Write independent tables concurrently so that one table's straggler tasks do not leave the cluster idle.
MAX_CONCURRENT_WRITES = 8

AS_OF_KEY = "as_of"

Result = TypeVar("Result")


class Warehouse:
    """Provides access to the raw feeds and the tables derived from them.

    A dataset is read from its stored table if one exists, and is otherwise computed from its inputs. Any dataset can
    therefore be read from an empty warehouse, and after a build the same call only scans the stored result. That
    result reflects the last build or refresh; use :meth:`from_raw` to avoid reading stale data.

    Each table records its input versions in its metadata. A refresh skips the table if they are unchanged, and
    otherwise propagates the input changes to it.
    """

    def __init__(
        self, spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self.spark = spark
        self.settings = settings
        self.feeds = open_feeds(spark, raw_dir)
        self.folder = Folder(
            spark, settings.warehouse_dir or new_scratch_dir(spark, "warehouse")
        )
        self.delivered_before: str | None = None
        self._tables: dict[str, StoredTable] = {}
        self._trusts_earlier_runs = True
        self._updated: set[str] = set()
        self._stand_ins: dict[str, DataFrame] = {}

    @classmethod
    def from_raw(
        cls, spark: SparkSession, raw_dir: str, settings: Settings = DEFAULT_SETTINGS
    ) -> Self:
        """Create a warehouse that recomputes each dataset unless this instance has updated its stored table."""
        warehouse = cls(spark, raw_dir, settings)
        warehouse._trusts_earlier_runs = False
        return warehouse

    def at(self, as_of: datetime) -> Self:
        """Return a shallow copy with a different ``as_of`` time."""
        clone = copy.copy(self)
        clone.settings = replace(self.settings, as_of=as_of)
        return clone

    def with_deliveries_before(self, cutoff: str | None) -> Self:
        """Return a copy limited to raw files delivered before ``yyyy-MM`` or ``yyyy-MM-dd``. None removes the limit."""
        clone = copy.copy(self)
        clone.delivered_before = cutoff
        return clone

    def using(self, overrides: Mapping[str, DataFrame]) -> Self:
        """Return a copy that overrides the given datasets, for example with only their new or previous rows."""
        clone = copy.copy(self)
        clone._stand_ins = self._stand_ins | dict(overrides)
        return clone

    def raw(self, feed: str) -> DataFrame:
        """Read a raw feed, applying the delivery cutoff if one is set."""
        df = self.feeds.read(feed)
        return (
            df.filter(f"_source_file < {literal(self.delivered_before)}")
            if self.delivered_before
            else df
        )

    def input_digest(self, names: Iterable[str]) -> str:
        """Return a fingerprint that changes whenever the raw files upstream of the named datasets change."""
        feeds = {
            feed.removeprefix("raw_")
            for name in names
            for feed in upstream(name)
            if feed.startswith("raw_")
        }
        return f"{self.feeds.listing_digest(feeds)} before {self.delivered_before}"

    def made_from(self, name: str) -> dict[str, str]:
        """Return a dataset's current input versions: table versions, raw file digests and, if relevant, ``as_of``."""
        dataset = DATASETS[name]
        input_versions = (
            {AS_OF_KEY: self.settings.as_of.isoformat()}
            if dataset.dated or dataset.aged
            else {}
        )
        if self.settings.take_late_rows and isinstance(dataset, IncrementalTable):
            input_versions["late_rows"] = "taken"
        for source in dataset.inputs.split():
            if source.startswith("raw_"):
                input_versions[source] = self.input_digest([name])
            elif self._is_served_from_table(source):
                input_versions[source] = self.table(source).edition
            else:
                input_versions |= self.made_from(source)
        return input_versions

    def read(self, name: str) -> DataFrame:
        """Read a dataset, any other stored table, or a raw feed named ``raw_<feed>``."""
        return self._aged(name, self._rows(name, superseded=True))

    def current(self, name: str, *, aged: bool = True) -> DataFrame:
        """Like :meth:`read`, but return only the latest version of each record. Downstream datasets build on this.

        If ``aged`` is false, the columns that a table derives from ``as_of`` at read time are omitted.
        """
        df = self._rows(name, superseded=False)
        return self._aged(name, df) if aged else df

    def table(self, name: str) -> StoredTable:
        """Return a handle to a stored table, which may not exist yet."""
        return self._tables.setdefault(
            name, StoredTable(self.folder, name, get_layout(name))
        )

    def file_log(self, table: StoredTable) -> FileLog:
        """Return the log of source files seen by a table, stored as ``<table>_files``."""
        return FileLog(self.table(f"{table.name}_files"), self.settings.as_of)

    def update(
        self,
        name: str,
        *,
        incremental: bool = False,
        tracked: bool = True,
        **metadata: str,
    ) -> bool:
        """Write one table, clean up its scratch data, and return whether the table's data changed.

        Args:
            name: The dataset name.
            incremental: Refresh the table incrementally instead of rebuilding it.
            tracked: Compare and record the table's input versions, which requires listing the raw files. If false,
                both this call and the next refresh write the table even if its inputs are unchanged.
            metadata: Key-value metadata to store with the table.
        """
        dataset, table = DATASETS[name], self.table(name)
        previous_version = table.edition
        previous_inputs = json.loads(table.note("made_from") or "{}")
        current_inputs = self.made_from(name) if tracked else {}
        metadata["made_from"] = json.dumps(current_inputs)
        with discarding_steps(self.spark):
            if not incremental:
                dataset.rebuild(self, table, **metadata)
            elif not tracked or current_inputs != previous_inputs:
                changes = (
                    self._changes(dataset, previous_inputs, current_inputs)
                    if isinstance(dataset, ChangeDrivenTable)
                    else None
                )
                if changes is not None and dataset.can_follow(changes):
                    dataset.follow(changes, self, table, **metadata)
                else:
                    dataset.refresh(self, table, **metadata)
        self._updated.add(name)
        return table.edition != previous_version

    def publish(self, *names: str) -> DataFrame:
        """Fully rebuild the named tables in dependency order and return the first one named."""
        for level in group_by_dependency_level(names):
            self.concurrently(partial(self.update, tracked=False), level)
        return self.read(names[0])

    def refresh(self, *names: str) -> None:
        """Incrementally refresh the named tables in dependency order."""
        for level in group_by_dependency_level(names):
            self.concurrently(partial(self.update, incremental=True), level)

    def tables(self) -> list[StoredTable]:
        """List all existing stored tables."""
        return [
            table for table in map(self.table, self.folder.glob("*")) if table.exists()
        ]

    def register_views(self, *names: str) -> None:
        """Register the named datasets or stored tables as temporary views for ``spark.sql``."""
        for name in names:
            self.read(name).createOrReplaceTempView(name)

    def concurrently(
        self, func: Callable[[str], Result], names: Iterable[str]
    ) -> list[Result]:
        """Run independent Spark jobs concurrently in the caller's job group."""
        names = list(names)
        if len(names) < 2:
            return [func(name) for name in names]
        with ThreadPoolExecutor(MAX_CONCURRENT_WRITES) as pool:
            futures = [
                pool.submit(inheritable_thread_target(self.spark)(func), name)
                for name in names
            ]
            return [future.result() for future in futures]

    def _rows(self, name: str, superseded: bool) -> DataFrame:
        if name in self._stand_ins:
            return self._stand_ins[name]
        if name.startswith("raw_"):
            return self.raw(name.removeprefix("raw_"))
        if name in DATASETS and not self._is_served_from_table(name):
            return DATASETS[name].compute(self)
        stored_df = self.table(name).read()
        return (
            stored_df
            if superseded or name not in DATASETS
            else DATASETS[name].current_rows(stored_df)
        )

    def _aged(self, name: str, df: DataFrame) -> DataFrame:
        dataset = DATASETS.get(name)
        return (
            dataset.ageing(df, self.settings.as_of)
            if isinstance(dataset, Table) and dataset.ageing
            else df
        )

    def _changes(
        self,
        dataset: ChangeDrivenTable,
        previous_inputs: dict[str, str],
        current_inputs: dict[str, str],
    ) -> Changes | None:
        """Return the changes to the input tables' current rows, or None if unavailable or other inputs changed."""
        if (
            previous_inputs == current_inputs
            or previous_inputs.keys() != current_inputs.keys()
        ):
            return None
        changed_inputs = {
            name
            for name in current_inputs
            if current_inputs[name] != previous_inputs[name]
        } - ({AS_OF_KEY} if dataset.follows_clock else set())
        if not DATASETS.keys() >= changed_inputs:
            return None
        changes = {}
        for name in changed_inputs:
            if (change := self.table(name).since(previous_inputs[name])) is None:
                return None
            change_dfs = map(
                DATASETS[name].current_rows,
                (change.before, change.removed, change.added),
            )
            changes[name] = TableChange(*change_dfs, change.is_append)
        return changes

    def _is_served_from_table(self, name: str) -> bool:
        can_reuse = self._trusts_earlier_runs or name in self._updated
        return (
            can_reuse
            and isinstance(DATASETS[name], Table)
            and self.table(name).exists()
        )
