"""Batch and streaming readers for raw feeds. Every read applies the feed's declared schema."""

import threading
from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from careops.functions import literal
from careops.operators.shaping import (
    create_literal_df,
    project,
    union_by_name,
    summarize,
)
from careops.sources.feeds import ALL_FEEDS, Feed
from careops.sources.files import Folder

CATALOG_PREFIX = "catalog:"


class FeedSchemaError(ValueError):
    """Raised when a raw table is missing columns declared in its feed's schema."""


class RawFeeds(ABC):
    """Base class for reading raw tables from a landing zone."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._frames: dict[str, DataFrame] = {}
        self._columns: dict[str, set[str] | None] = {}
        self._digests: dict[str, str] = {}
        self._digesting = threading.Lock()

    def read(self, name: str) -> DataFrame:
        """Read all rows of a feed. The file listing is cached so that every step of a run sees the same snapshot."""
        if (df := self._frames.get(name)) is None:
            feed = self._checked(name)
            df = self._frames.setdefault(
                name, _extract_feed_rows(self._read_table(feed), feed)
            )
        return df

    def stream(self, name: str, max_files_per_batch: int | None = None) -> DataFrame:
        """Read a feed as a streaming DataFrame."""
        feed = self._checked(name)
        # By default, the file source ignores files modified more than a week before the newest one.
        reader = self._spark.readStream.option("maxFileAge", "36500d")
        if max_files_per_batch:
            reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
        return _extract_feed_rows(self._stream_table(feed, reader), feed)

    def listing(self, names: Iterable[str]) -> DataFrame:
        """List the feeds' files (``raw_table``, ``path``, ``length``, ``modified``) without opening them."""
        listing_dfs = [
            create_literal_df(
                self._spark,
                "raw_table string, path string, length long, modified long",
                [],
            )
        ]
        for table in sorted({ALL_FEEDS[name].table for name in names}):
            if paths := self._locations(table):
                files_df = self._spark.read.load(
                    paths, "binaryFile", recursiveFileLookup=True
                )
                metadata_exprs = {
                    "raw_table": literal(table),
                    "modified": "unix_millis(modificationTime)",
                }
                listing_dfs.append(project(files_df, "path length", **metadata_exprs))
        return union_by_name(listing_dfs)

    def listing_digest(self, names: Iterable[str]) -> str:
        """Return a digest of the feeds' :meth:`listing`, computed once per raw table.

        Computing it invalidates the table's cached DataFrames, so the digest never covers a file that later reads miss.
        """
        table_by_feed = {name: ALL_FEEDS[name].table for name in names}
        with self._digesting:
            if uncached_feeds := [
                name
                for name, table in table_by_feed.items()
                if table not in self._digests
            ]:
                digest_expr = (
                    "concat(count(*), ':', bit_xor(xxhash64(path, length, modified)))"
                )
                digests = dict(
                    summarize(
                        self.listing(uncached_feeds), "raw_table", digest=digest_expr
                    ).collect()
                )
                for feed in ALL_FEEDS.values():
                    if feed.table in digests:
                        self._frames.pop(feed.name, None)
                self._digests |= {
                    table_by_feed[name]: digests.get(table_by_feed[name], "none")
                    for name in uncached_feeds
                }
        return " ".join(
            self._digests[table] for table in sorted(set(table_by_feed.values()))
        )

    def _checked(self, name: str) -> Feed:
        """Return the feed definition after validating that its raw table has all declared columns.

        Spark would read a missing column as nulls, which would silently empty every downstream table.
        """
        feed = ALL_FEEDS[name]
        if feed.table not in self._columns:
            self._columns[feed.table] = self._column_paths(feed.table)
        actual_columns = self._columns[feed.table]
        if actual_columns is not None:
            lowercase_columns = {path.lower() for path in actual_columns}
            missing = [
                path for path in feed.column_paths if path not in lowercase_columns
            ]
            if missing:
                raise FeedSchemaError(
                    f"Feed {name}: {feed.table} lacks the declared columns {', '.join(missing)}"
                )
        return feed

    @abstractmethod
    def _locations(self, table: str) -> list[str]:
        """Return the paths of a table's existing files or directories."""

    @abstractmethod
    def _column_paths(self, table: str) -> set[str] | None:
        """Return a table's dotted column paths, or None if its schema is not known yet."""

    @abstractmethod
    def _read_table(self, feed: Feed) -> DataFrame:
        """Read a feed's table with its declared schema."""

    @abstractmethod
    def _stream_table(self, feed: Feed, reader: DataStreamReader) -> DataFrame:
        """Stream a feed's table with its declared schema."""


class ParquetFeeds(RawFeeds):
    """Reads raw tables from one directory, where each is a file or subdirectory named ``<table>.parquet``."""

    def __init__(self, spark: SparkSession, raw_dir: str):
        super().__init__(spark)
        self._folder = Folder(spark, raw_dir)

    def _locations(self, table: str) -> list[str]:
        return [
            self._folder.path(name) for name in self._folder.glob(f"{table}.parquet")
        ]

    def _column_paths(self, table: str) -> set[str] | None:
        return self._folder.parquet_columns(f"{table}.parquet")

    def _read_table(self, feed: Feed) -> DataFrame:
        return self._spark.read.schema(feed.table_schema).parquet(
            self._folder.path(f"{feed.table}.parquet")
        )

    def _stream_table(self, feed: Feed, reader: DataStreamReader) -> DataFrame:
        # The file source rejects a path to a single file, so use a glob, which matches either a file or a directory.
        return reader.schema(feed.table_schema).parquet(
            self._folder.path(f"{{{feed.table}.parquet}}")
        )


class CatalogFeeds(RawFeeds):
    """Reads raw tables of any storage format from one database in the session's catalog."""

    def __init__(self, spark: SparkSession, database: str):
        super().__init__(spark)
        self._database = database

    def _locations(self, table: str) -> list[str]:
        qualified_name = f"{self._database}.{table}"
        return (
            self._spark.table(qualified_name).inputFiles()
            if self._spark.catalog.tableExists(qualified_name)
            else []
        )

    def _column_paths(self, table: str) -> set[str]:
        schema = self._spark.table(f"{self._database}.{table}").schema
        structs = [
            column for column in schema if isinstance(column.dataType, StructType)
        ]
        return {
            *schema.names,
            *(
                f"{column.name}.{field}"
                for column in structs
                for field in column.dataType.names
            ),
        }

    def _read_table(self, feed: Feed) -> DataFrame:
        return self._spark.table(f"{self._database}.{feed.table}").to(
            StructType.fromDDL(feed.table_schema)
        )

    def _stream_table(self, feed: Feed, reader: DataStreamReader) -> DataFrame:
        return reader.table(f"{self._database}.{feed.table}").to(
            StructType.fromDDL(feed.table_schema)
        )


def open_feeds(spark: SparkSession, location: str) -> RawFeeds:
    """Return a raw feed reader for a directory path or a ``catalog:<database>`` location."""
    location = str(location)
    if location.startswith(CATALOG_PREFIX):
        return CatalogFeeds(spark, location.removeprefix(CATALOG_PREFIX))
    return ParquetFeeds(spark, location)


def _extract_feed_rows(table_df: DataFrame, feed: Feed) -> DataFrame:
    if not feed.shared_table:
        return table_df
    return table_df.filter(f"{feed.name} IS NOT NULL").selectExpr(
        f"{feed.name}.*", "record_no", "source_system", "_loaded_at", "_source_file"
    )
