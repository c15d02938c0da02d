"""Helpers for creating raw feeds and comparing results. All people, IDs and contact details in tests are synthetic."""

import math
from collections.abc import Iterable
from contextlib import contextmanager
from datetime import datetime
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from careops import Settings, Warehouse
from careops.sources.feeds import ALL_FEEDS

RAW_TABLES = sorted({feed.table for feed in ALL_FEEDS.values()})


class LandingZone:
    """A raw directory for test input files, with a sibling warehouse directory."""

    def __init__(self, spark: SparkSession, root: Path):
        self.spark = spark
        self.raw_dir = str(root / "raw")
        self.settings = Settings(warehouse_dir=str(root / "warehouse"))
        self._numbers = count(1)

    def warehouse(self) -> Warehouse:
        """Return a fresh Warehouse instance, as a new run would create."""
        return Warehouse(self.spark, self.raw_dir, self.settings)

    def run(self, job) -> DataFrame:
        return job(self.spark, self.raw_dir, self.settings)

    def deliver(
        self, feed_name: str, *records: dict, loaded: str = "2024-01-15", **defaults
    ) -> None:
        """Add one file to a feed. Fields missing from a record fall back to ``defaults``, then to null."""
        feed = ALL_FEEDS[feed_name]
        metadata = {
            "source_system": "TEST",
            "_loaded_at": datetime.fromisoformat(loaded),
            "_source_file": f"{loaded[:10]}/{feed_name}_{next(self._numbers):05d}.csv",
        }
        rows = [metadata | defaults | record for record in records]
        if feed.shared_table:
            rows = [
                row | {feed.name: row, "record_no": next(self._numbers)} for row in rows
            ]
        self.add_file(
            feed.table, pa.Table.from_pylist(rows, schema=table_schema(feed.table))
        )

    def files(self, *names: str) -> set[str]:
        """Return the current data files of the given tables."""
        return {
            file
            for name in names
            for file in self.warehouse().table(name).read().inputFiles()
        }

    def add_empty_tables(self) -> None:
        for table in RAW_TABLES:
            self.add_file(table, table_schema(table).empty_table())

    def add_file(self, table: str, rows: pa.Table) -> None:
        table_dir = Path(self.raw_dir) / f"{table}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        # Write to a hidden file and then rename it, so a running stream never reads a partial file.
        name = f"part-{next(self._numbers):05d}.parquet"
        pq.write_table(rows, table_dir / f".{name}")
        (table_dir / f".{name}").rename(table_dir / name)


def table_schema(table: str) -> pa.Schema:
    feeds = (feed for feed in ALL_FEEDS.values() if feed.table == table)
    return pa.unify_schemas(
        [to_arrow_schema(StructType.fromDDL(feed.table_schema)) for feed in feeds]
    )


@contextmanager
def setting(spark: SparkSession, name: str, value: str):
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def disable_broadcast_joins(spark: SparkSession):
    """Return a context manager that disables automatic broadcast joins."""
    return setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1")


def at(text: str) -> datetime:
    return datetime.fromisoformat(text)


def _row_sort_key(row: tuple) -> tuple:
    return tuple(
        (value is None, float(f"{value:.9g}") if isinstance(value, float) else value)
        for value in row
    )


def sort_rows(records: Iterable[Iterable]) -> list[tuple]:
    """Return the rows as tuples in a deterministic order, with nulls last."""
    return sorted(map(tuple, records), key=_row_sort_key)


def rows(df: DataFrame, columns: str = "*") -> list[tuple]:
    return sort_rows(df.selectExpr(*columns.split()).collect())


def count_scanned_rows(df: DataFrame) -> int:
    """Run a query and return the number of rows read by its Parquet scans. The query must not shuffle."""
    df.collect()
    leaves = df._jdf.queryExecution().executedPlan().collectLeaves()
    return sum(
        leaves.apply(index).metrics().apply("numOutputRows").value()
        for index in range(leaves.size())
    )


def run_sql(query: str, raw_dir: str | Path) -> pa.Table:
    """Run a query in an in-memory DuckDB database against the Parquet tables in ``raw_dir``."""
    with duckdb.connect() as conn:
        for path in Path(raw_dir).glob("*.parquet"):
            conn.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(path.stem)
        return pa.table(conn.sql(query).arrow())


def assert_matches_sql(df: DataFrame, query: str, raw_dir: str | Path) -> int:
    """Assert that ``df`` has the same columns, types and rows as the query result, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(query, raw_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert actual.num_rows == expected.num_rows
    tables = (
        sort_rows(zip(*table.to_pydict().values(), strict=True))
        for table in (actual, expected)
    )
    for got, wanted in zip(*tables, strict=True):
        assert got == wanted or all(
            map(_values_match, got, wanted)
        ), f"{actual.column_names}: {got} instead of {wanted}"
    return actual.num_rows


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-12, abs_tol=1e-12)
    return got == wanted
