"""Versioned Parquet tables with atomic commits and copy-on-write updates.

A plain ``overwrite`` leaves a partial table when a job fails, and cannot replace a table that is being read. Instead,
every write goes to a new directory, and a small manifest, written last, lists the directories in the table::

    <table>/data/write_id=<id>/[<partition column>=<value>/]part-*.parquet
    <table>/versions/<number>.json

A failed job leaves the previous version current. Tables support one writer at a time; a writer fails if another commits
first. Nothing is ever deleted: :meth:`StoredTable.superseded_folders` lists the paths that a retention job can remove.
"""

import json
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, field
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from careops.functions import one_of
from careops.operators.merging import (
    diff_schemas,
    matching,
    not_matching,
    split_by_bloom_filter,
    align_to_schema,
)
from careops.session import compilable_methods
from careops.sources.files import Folder

WRITE_ID = "write_id"
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

PartitionValue = date | bool | int | None


@dataclass(frozen=True)
class Layout:
    """A table's physical layout: partitioning, sort order and compression.

    Attributes:
        partition_by: The date, boolean or integer column to partition by.
        gather: Rebalance by the partition column before writing, to avoid small files when it has high cardinality.
            For a low-cardinality column it is cheaper to let every task write to every partition.
        cluster_by: Columns to range-partition and sort by, so that filters on them can skip files.
        lookup_by: A key column to optimize for point lookups. Each file is sorted by it and written with small pages
            and a Bloom filter, so looking up a few keys reads only a few pages of the matching files, regardless of
            table size. This requires no shuffle.
        dense: Compress with Zstandard. It halves the size of hex keys, which Spark's default codec does not shrink.
    """

    partition_by: str | None = None
    gather: bool = False
    cluster_by: tuple[str, ...] = ()
    lookup_by: str | None = None
    dense: bool = False

    @property
    def partition_columns(self) -> list[str]:
        """The partition column as a list, empty for an unpartitioned table."""
        return [self.partition_by] if self.partition_by else []

    @property
    def parquet_options(self) -> dict[str, str]:
        """The Parquet writer options for this layout."""
        codec_options = (
            {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}
            if self.dense
            else {}
        )
        if not self.lookup_by:
            return codec_options
        return codec_options | {
            f"parquet.bloom.filter.enabled#{self.lookup_by}": "true",
            f"parquet.bloom.filter.fpp#{self.lookup_by}": "0.0001",
            f"parquet.bloom.filter.candidates.number#{self.lookup_by}": "8",
            "parquet.bloom.filter.adaptive.enabled": "true",
            "parquet.block.row.count.limit": "250000",
            "parquet.page.row.count.limit": "2000",
        }

    def arrange(self, rows: DataFrame) -> DataFrame:
        """Repartition and sort the rows for writing, as the layout requires."""
        if self.cluster_by:
            sort_columns = [*self.partition_columns, *self.cluster_by]
            return rows.repartitionByRange(*sort_columns).sortWithinPartitions(
                *sort_columns
            )
        # Unlike repartition, rebalance splits a skewed partition across multiple tasks.
        df = rows.hint("rebalance", *self.partition_columns) if self.gather else rows
        return (
            df.sortWithinPartitions(*self.partition_columns, self.lookup_by)
            if self.lookup_by
            else df
        )


UNPARTITIONED = Layout()


def _digest_write_options(rows: DataFrame) -> dict[str, str]:
    """Return Parquet options that disable dictionary encoding and column statistics for surrogate keys.

    Surrogate keys are high-cardinality, unordered hashes, so they benefit from neither.
    """
    surrogate_keys = [column for column in rows.columns if column.endswith("_sk")]
    disabled_options = (
        "parquet.enable.dictionary",
        "parquet.column.statistics.enabled",
    )
    return {
        f"{option}#{key}": "false"
        for key in surrogate_keys
        for option in disabled_options
    }


@dataclass(frozen=True)
class _TableVersion:
    """The manifest of one table version. Version 0 represents a table that has not been written yet."""

    number: int = 0
    schema: dict = field(default_factory=dict)
    partition_by: str | None = None
    folders: list[str] = field(default_factory=list)
    notes: dict[str, str] = field(default_factory=dict)
    edition: str = ""


@dataclass(frozen=True)
class TableChange:
    """The changes to a table since an earlier snapshot. A row rewritten unchanged appears as both removed and added.

    Attributes:
        before: All rows of the earlier snapshot.
        removed: The rows in directories removed since that snapshot.
        added: The rows in directories added since that snapshot.
        is_append: Whether the change is append-only, meaning no directory was removed.
    """

    before: DataFrame
    removed: DataFrame
    added: DataFrame
    is_append: bool


class StoredTable:
    """A versioned Parquet table in a warehouse directory.

    Every write accepts optional key-value metadata as ``notes``, such as the build it belongs to. Notes are committed
    atomically with the data and carry over to later versions until overwritten.
    """

    def __init__(self, warehouse: Folder, name: str, layout: Layout = UNPARTITIONED):
        self.name = name
        self.layout = layout
        self._warehouse = warehouse
        self._version = _TableVersion()
        self._scanned: tuple[int, DataFrame] | None = None

    def exists(self) -> bool:
        """Return whether the table has a committed version."""
        return self._current().number > 0

    def note(self, name: str) -> str | None:
        """Return a metadata value from the current version, or None if it is not set."""
        return self._current().notes.get(name)

    @property
    def edition(self) -> str:
        """The ID of the current data snapshot. Metadata-only commits do not change it."""
        return self._current().edition

    def read(self) -> DataFrame:
        """Read the current snapshot. Later writes do not affect the returned DataFrame."""
        version = self._current()
        if not version.number:
            raise FileNotFoundError(
                f"Table {self.name} has not been written in {self._warehouse.location}"
            )
        return self._as_written(version, self._scan_all(version))

    def since(self, edition: str) -> TableChange | None:
        """What has changed since an edition. None if that is unknown, had other columns, or has been cleared away."""
        if not edition:
            return None
        current = self._current()
        previous = self._numbered(int(edition.partition("-")[0]))
        removed = set(previous.folders) - set(current.folders)
        added = set(current.folders) - set(previous.folders)
        if previous.edition != edition or not all(
            self._warehouse.glob(f"{self.name}/data/{folder}") for folder in removed
        ):
            return None
        schemas = map(StructType.fromJson, (previous.schema, current.schema))
        if previous.partition_by != current.partition_by or diff_schemas(*schemas):
            return None
        dfs = (
            self._as_written(current, self._scan(current.schema, folders))
            for folders in (previous.folders, removed, added)
        )
        return TableChange(*dfs, is_append=not removed)

    def replace(self, rows: DataFrame, **notes: str) -> None:
        """Overwrite the entire table with ``rows``."""
        self._commit(self._current(), rows, self._write(rows), notes)

    def replace_partitions(
        self, values: Iterable[PartitionValue], rows: DataFrame, **notes: str
    ) -> None:
        """Drop the partitions with the given values and append ``rows``, which may belong to any partition."""
        version = self._current()
        if version.folders and version.partition_by != self.layout.partition_by:
            raise ValueError(
                f"Table {self.name} is not stored by {self.layout.partition_by}; compact it first"
            )
        dropped_partitions = {self._partition_folder(value) for value in values}
        retained_folders = [
            folder
            for folder in version.folders
            if folder.rpartition("/")[2] not in dropped_partitions
        ]
        self._commit(version, rows, retained_folders + self._write(rows), notes)

    def annotate(self, **notes: str) -> None:
        """Commit metadata without changing the data."""
        version = self._current()
        if not notes.items() <= version.notes.items():
            self._commit(version, self.read(), version.folders, notes)

    def has_form_of(self, rows: DataFrame) -> bool:
        """Return whether the table exists with its declared partitioning and the same schema as ``rows``."""
        version = self._current()
        partitioning_matches = (
            version.number > 0 and version.partition_by == self.layout.partition_by
        )
        return partitioning_matches and not diff_schemas(
            StructType.fromJson(version.schema), rows.schema
        )

    def append(self, rows: DataFrame, **notes: str) -> None:
        """Append rows without rewriting existing data."""
        self.replace_partitions([], rows, **notes)

    def merge(
        self,
        batch_df: DataFrame,
        key: Sequence[str],
        *,
        among: str = "true",
        replacing: DataFrame | None = None,
        repeated_keys: bool = False,
        retire: Callable[[DataFrame, DataFrame], DataFrame] | None = None,
        **notes: str,
    ) -> None:
        """Upsert a batch: delete existing rows that match its keys (null-safe), then insert the batch.

        Only directories that contain a matched row are rewritten, so a batch of new keys is a plain append. If the
        schemas differ, the whole table is rewritten with the batch's schema. Of the rewritten rows, only those that
        pass a Bloom filter on the first key column are shuffled (see :func:`split_by_bloom_filter`).

        Args:
            batch_df: The rows to upsert. They are computed only once.
            key: The merge key columns.
            among: A SQL predicate that every existing match is known to satisfy, used to prune the search for matches.
                Unless ``replacing`` is given, the matching batch row must satisfy it too.
            replacing: The keys to delete. Defaults to the keys of the batch.
            repeated_keys: Whether many rows may share a key, making it worth deduplicating the keys before the search.
            retire: A callback that takes the replaced rows and the batch, and returns rows to keep in place of the
                replaced ones.
            notes: Metadata to commit with the new version.
        """
        version = self._current()
        new_folders = self._write(batch_df)
        affected_folders = set(version.folders)
        if affected_folders:
            written_df = self._scan(batch_df.schema.jsonValue(), new_folders)
            if replacing is None:
                replacing = written_df.filter(among)
            keys_df = (
                replacing.selectExpr(*key).distinct()
                if repeated_keys
                else replacing.selectExpr(*key)
            )
            affected_df = self._scan_all(version)
            if self.has_form_of(batch_df):
                candidates_df, _ = split_by_bloom_filter(
                    affected_df.filter(among), keys_df, key
                )
                affected_folders = self._folders_of(
                    matching(candidates_df, keys_df, key)
                )
                affected_df = affected_df.filter(
                    one_of(self._folder_of_row, sorted(affected_folders))
                )
            if affected_folders:
                candidates_df, unmatched_df = split_by_bloom_filter(
                    align_to_schema(affected_df, batch_df.schema), keys_df, key
                )
                retained_df = not_matching(candidates_df, keys_df, key).unionByName(
                    unmatched_df
                )
                if retire:
                    retained_df = retained_df.unionByName(
                        retire(matching(candidates_df, keys_df, key), written_df)
                    )
                new_folders += self._write(retained_df)
        self._commit(
            version,
            batch_df,
            [folder for folder in version.folders if folder not in affected_folders]
            + new_folders,
            notes,
        )

    def compact(self) -> None:
        """Rewrite the table to compact the small files left by repeated merges."""
        self.replace(self.read().hint("rebalance", *self.layout.partition_columns))

    def superseded_folders(self) -> list[str]:
        """Return data paths not referenced by the current version. They are safe to delete while no job is running."""
        active_folders = set(self._current().folders)
        active_write_dirs = {folder.partition("/")[0] for folder in active_folders}
        unreferenced_folders = []
        for write_dir in self._warehouse.glob(f"{self.name}/data/{WRITE_ID}=*"):
            if write_dir not in active_write_dirs:
                unreferenced_folders.append(write_dir)
            elif write_dir not in active_folders:
                unreferenced_folders += [
                    folder
                    for folder in self._partitions_in(write_dir)
                    if folder not in active_folders
                ]
        return [self._data_path(folder) for folder in unreferenced_folders]

    def _current(self) -> _TableVersion:
        latest_manifest = self._warehouse.last(f"{self.name}/versions/*.json")
        if latest_manifest is None:
            return _TableVersion()
        if self._version.number != (
            version_number := int(latest_manifest.removesuffix(".json"))
        ):
            self._version = self._numbered(version_number)
        return self._version

    def _numbered(self, version_number: int) -> _TableVersion:
        manifest_path = self._record(version_number)
        return (
            _TableVersion(**json.loads(self._warehouse.read_text(manifest_path)))
            if self._warehouse.last(manifest_path)
            else _TableVersion()
        )

    def _record(self, version_number: int) -> str:
        return f"{self.name}/versions/{version_number:010d}.json"

    def _commit(
        self,
        base: _TableVersion,
        rows: DataFrame,
        folders: list[str],
        notes: dict[str, str],
    ) -> None:
        version_number = base.number + 1
        schema = rows.schema.jsonValue()
        edition = (
            base.edition
            if base.edition and folders == base.folders
            else f"{version_number}-{uuid.uuid4().hex[:12]}"
        )
        version = _TableVersion(
            version_number,
            schema,
            self.layout.partition_by,
            folders,
            base.notes | notes,
            edition,
        )
        self._warehouse.create_text(
            self._record(version_number), json.dumps(asdict(version))
        )
        self._version = version

    def _write(self, rows: DataFrame) -> list[str]:
        write_dir = f"{WRITE_ID}={uuid.uuid4().hex}"
        writer = self.layout.arrange(rows).write.options(
            **self.layout.parquet_options, **_digest_write_options(rows)
        )
        with compilable_methods(rows.sparkSession):
            writer.parquet(
                self._data_path(write_dir), partitionBy=self.layout.partition_by
            )
        return (
            self._partitions_in(write_dir) if self.layout.partition_by else [write_dir]
        )

    @staticmethod
    def _as_written(version: _TableVersion, scan_df: DataFrame) -> DataFrame:
        if version.partition_by:
            # Spark moves the partition column to the end on read, so restore the original column order.
            return scan_df.selectExpr(
                *(f"`{column['name']}`" for column in version.schema["fields"])
            )
        return scan_df.drop(WRITE_ID)

    def _scan(self, schema: dict, folders: Iterable[str]) -> DataFrame:
        reader = self._warehouse.spark.read.schema(
            StructType.fromJson(schema).add(WRITE_ID, "string")
        )
        return reader.option("basePath", self._data_path("")).parquet(
            *map(self._data_path, sorted(folders))
        )

    def _scan_all(self, version: _TableVersion) -> DataFrame:
        """Scan all directories of a version, reusing the DataFrame so that its files are listed only once."""
        cached_scan = self._scanned
        if cached_scan is None or cached_scan[0] != version.number:
            cached_scan = self._scanned = (
                version.number,
                self._scan(version.schema, version.folders),
            )
        return cached_scan[1]

    @property
    def _folder_of_row(self) -> str:
        """A SQL expression for a row's directory. It uses only partition columns, so filters on it prune partitions."""
        parts = [f"'{WRITE_ID}='", WRITE_ID]
        for column in self.layout.partition_columns:
            parts += [
                f"'/{column}='",
                f"coalesce(CAST({column} AS STRING), '{NULL_PARTITION}')",
            ]
        return f"concat({', '.join(parts)})"

    def _folders_of(self, scan_df: DataFrame) -> set[str]:
        """Return the directories the rows were read from. Only one row per directory is collected to the driver."""
        return {
            folder
            for (folder,) in scan_df.selectExpr(self._folder_of_row)
            .distinct()
            .collect()
        }

    def _partitions_in(self, write_dir: str) -> list[str]:
        return [
            f"{write_dir}/{partition}"
            for partition in self._warehouse.glob(f"{self.name}/data/{write_dir}/*=*")
        ]

    def _partition_folder(self, value: PartitionValue) -> str:
        return f"{self.layout.partition_by}={NULL_PARTITION if value is None else str(value).lower()}"

    def _data_path(self, folder: str) -> str:
        return self._warehouse.path(f"{self.name}/data/{folder}")
