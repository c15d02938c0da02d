"""Backfill late-arriving records that incremental loads skipped, without running a full build."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from careops.functions import literal
from careops.operators.merging import filter_newer_than_stored, bloom_semi_join
from careops.operators.shaping import derive_columns, project, union_by_name, summarize
from careops.plans.catalog import DATASETS
from careops.plans.warehouse import Warehouse
from careops.sources.scratch import (
    discarding_steps,
    materialize,
    materialize_with_metrics,
)

LOG_TABLE = "repair_log"


def _get_tiebreaker_column(df: DataFrame) -> str:
    return "record_no" if "record_no" in df.columns else "source_file"


def _find_candidate_ids(warehouse: Warehouse, feed: str, table_name: str) -> DataFrame:
    """Scan the full feed and return the ID of each row that is newer than all stored rows with that ID.

    IDs and timestamps are shuffled once. The ID hash comes first in the join key, so the join's sorts mostly compare
    a single integer.
    """
    staged_df = warehouse.read(DATASETS[table_name].inputs)
    incoming_df = derive_columns(
        staged_df,
        raw_id=staged_df.columns[0],
        loaded_timestamp="_loaded_at",
        source_file="_source_file",
    )
    hashed_dfs = (
        derive_columns(df, id_hash="xxhash64(raw_id)")
        for df in (incoming_df, warehouse.table(table_name).read())
    )
    newer_df = filter_newer_than_stored(
        *hashed_dfs,
        ["id_hash", "raw_id"],
        ["loaded_timestamp", _get_tiebreaker_column(staged_df), "source_file"],
    )
    return project(newer_df, "raw_id", dataset=literal(feed))


def _read_feed_rows(
    warehouse: Warehouse, table_name: str, ids_df: DataFrame
) -> DataFrame:
    """Return all rows in the table's feed that match the given ``raw_id`` values."""
    staged_df = warehouse.read(DATASETS[table_name].inputs)
    id_column = staged_df.columns[0]
    return bloom_semi_join(
        staged_df, project(ids_df, **{id_column: "raw_id"}), [id_column]
    )


def _find_missing_or_stale(
    warehouse: Warehouse, feed: str, table_name: str, candidates_df: DataFrame
) -> DataFrame:
    """Return candidates whose latest cleansed row is newer than any stored row. Only IDs and timestamps are read."""
    ids_df = candidates_df.filter(f"dataset = {literal(feed)}")
    stored_df = bloom_semi_join(warehouse.table(table_name).read(), ids_df, ["raw_id"])
    expected_df = DATASETS[table_name].apply(
        [_read_feed_rows(warehouse, table_name, ids_df)], warehouse.settings
    )
    version_expr = f"struct(loaded_timestamp, {_get_tiebreaker_column(expected_df)} AS tie_break, source_file)"
    versions_df = union_by_name(
        [
            project(stored_df, "raw_id", stored=version_expr),
            project(expected_df, "raw_id", due=version_expr),
        ]
    )
    return project(
        summarize(versions_df, "raw_id", stored="max(stored)", due="max(due)").filter(
            "stored IS NULL OR due > stored"
        ),
        dataset=literal(feed),
        raw_id="raw_id",
        defect="if(stored IS NULL, 'missing', 'stale')",
        stored_loaded_at="stored.loaded_timestamp",
        repaired_loaded_at="due.loaded_timestamp",
        repaired_source_file="due.source_file",
    )


def repair_late_rows(
    warehouse: Warehouse, tables_by_feed: Mapping[str, str]
) -> DataFrame:
    """Cleanse and upsert each feed's missing and stale records into its table, and return the repair log.

    The log holds the latest repair for each record. It is written first because an interrupted repair detects the same
    defects on retry, whereas a defect fixed before being logged would never be recorded.
    """
    log_table = warehouse.table(LOG_TABLE)
    with discarding_steps(warehouse.spark):
        candidates_df = materialize(
            union_by_name(
                _find_candidate_ids(warehouse, feed, table_name)
                for feed, table_name in tables_by_feed.items()
            )
        )
        defects_df, metrics = materialize_with_metrics(
            union_by_name(
                _find_missing_or_stale(warehouse, feed, table_name, candidates_df)
                for feed, table_name in tables_by_feed.items()
            ),
            feeds="collect_set(dataset)",
        )

        def repair_feed(feed: str) -> None:
            input_df = _read_feed_rows(
                warehouse,
                tables_by_feed[feed],
                defects_df.filter(f"dataset = {literal(feed)}"),
            )
            DATASETS[tables_by_feed[feed]].load(
                input_df, warehouse.settings, warehouse.table(tables_by_feed[feed])
            )

        if metrics["feeds"] or not log_table.exists():
            log_table.merge(defects_df, ["dataset", "raw_id"])
        warehouse.concurrently(repair_feed, metrics["feeds"])
    return log_table.read()
